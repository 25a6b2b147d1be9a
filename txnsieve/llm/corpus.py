"""Uniquely keyed document table used by the operators, and helpers for joining their results back to it."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    transform,
)

from txnsieve.functions.columns import column
from txnsieve.operators.joins import (
    GROUP_ROWS,
    GroupTable,
    broadcast_if_small,
    group_sizes,
    is_broadcastable,
    null_safe_join,
)
from txnsieve.workspace import materialize

# Composite key that uniquely identifies a row. ``twin`` is 0 unless several rows share an ID.
DOC_KEY_COLUMNS = ("doc_id", "twin")


def text_or_empty(name: str) -> Column:
    """Return a text column with its bytes unchanged and nulls replaced by the empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def valid_utf8_text(name: str) -> Column:
    """Like ``text_or_empty``, but replace invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(text_or_empty(name))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than per element of a higher-order function in ``func``."""
    return transform(array(value), func)[0]


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a materialized lookup table to skewed data, broadcasting it if small and salting hot keys otherwise."""
    if is_broadcastable(lookup_df):
        return null_safe_join(df, broadcast(lookup_df), join_keys, how)
    return GroupTable.store(
        null_safe_join(lookup_df, group_sizes(df, join_keys), join_keys, "inner"),
        join_keys,
    ).join_to(df, how)


def with_duplicate_index(df: DataFrame, above: int = 1) -> DataFrame:
    """Add ``twin``: a unique index for rows whose ``doc_id`` occurs more than ``above`` times, and 0 otherwise.

    Only those duplicates are indexed and materialized, so that their indexes stay stable across task retries.
    """
    duplicate_ids_df = materialize(
        group_sizes(df, ["doc_id"]).filter(col(GROUP_ROWS) > above), "shared_ids"
    )
    default_index = lit(0).cast("bigint")
    if duplicate_ids_df.isEmpty():
        return df.withColumn("twin", default_index)
    groups = GroupTable.measure(duplicate_ids_df, ["doc_id"])
    duplicates_df = groups.join_to(df, "left_semi").withColumn(
        "twin", monotonically_increasing_id()
    )
    return (
        groups.join_to(df, "left_anti")
        .withColumn("twin", default_index)
        .unionByName(materialize(duplicates_df, "twins"))
    )


@dataclass(frozen=True)
class Corpus:
    """Documents uniquely keyed by ``DOC_KEY_COLUMNS``, with the input columns aliased to avoid name collisions."""

    rows: DataFrame
    names: tuple[str, ...]

    @classmethod
    def of(cls, docs_df: DataFrame, id_column: str, **fields: Column) -> "Corpus":
        """Assign a unique key to each row of ``docs_df`` and add ``fields``. Null and duplicate IDs are preserved."""
        column_names = ["doc_id", *fields, *cls._carried(docs_df.columns)]
        corpus_df = docs_df.select(column(id_column), *fields.values(), "*").toDF(
            *column_names
        )
        return cls(with_duplicate_index(corpus_df), tuple(docs_df.columns))

    @staticmethod
    def _carried(names: Sequence[str]) -> list[str]:
        return [f"carried_{index}" for index in range(len(names))]

    def joined(self, results_df: DataFrame, how: str = "left") -> DataFrame:
        """Join results (at most one per document) to the corpus. Texts are shuffled only if the results cannot be broadcast."""
        return null_safe_join(
            self.rows,
            broadcast_if_small(materialize(results_df, "decisions")),
            DOC_KEY_COLUMNS,
            how,
        )

    def restored(self, df: DataFrame) -> DataFrame:
        """Select the input columns from ``df`` and restore their original names."""
        return df.select(*self._carried(self.names)).toDF(*self.names)

    def without(self, dropped_df: DataFrame) -> DataFrame:
        """Return the input table, excluding rows whose keys appear in ``dropped_df``."""
        return self.restored(
            self.joined(dropped_df.select(*DOC_KEY_COLUMNS), "left_anti")
        )

"""Skew-aware joins of per-group aggregates back to their rows, for any number of groups.

A window aggregate would put all rows of a group in one task. Instead, groups are aggregated with
map-side combining and joined back: with a broadcast join when the estimated result size is small,
and otherwise with a shuffle join that salts skewed keys to spread them over several tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import BooleanType, NumericType

from txnsieve.functions.columns import TEMPORAL_TYPES, as_text, column
from txnsieve.workspace import materialize

BROADCAST_BYTES_SETTING = "spark.txnsieve.broadcastBytes"
SLICE_ROWS_SETTING = "spark.txnsieve.sliceRows"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
DEFAULT_SLICE_ROWS = 100_000

# Per-group row count column, present in every table of group aggregates.
GROUP_ROWS = "group_rows"

# A group counts as skewed only above 1/100,000 of all rows, which caps the number of skewed groups.
_MAX_SKEWED_GROUPS = 100_000
_ROW_OVERHEAD_BYTES = 32
_SALT = "_salt"


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the size of a row in a broadcast hash table, in bytes."""
    row_bytes = lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns)).cast("bigint")
    for field in df.schema:
        if not isinstance(field.dataType, (NumericType, BooleanType, *TEMPORAL_TYPES)):
            row_bytes += coalesce(
                octet_length(as_text(column(field.name), field.dataType)), lit(0)
            )
    return row_bytes


def _fits_broadcast(df: DataFrame, size_bytes: int) -> bool:
    return size_bytes <= int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Scan a materialized DataFrame and return whether its size is within the broadcast threshold."""
    return _fits_broadcast(df, df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Scan a materialized DataFrame and hint a broadcast join if it is small, or a sort-merge join if not."""
    return broadcast(df) if is_broadcastable(df) else df.hint("merge")


def get_slice_rows(spark: SparkSession) -> int:
    """Return the target number of rows per slice (salt bucket) of a skewed group."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join with null-safe equality. Join keys appear once, in their positions in ``left``."""
    aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    conditions = [column(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


@dataclass(frozen=True)
class GroupTable:
    """A materialized table with one row per group, including ``group_rows``, and its estimated size."""

    table: DataFrame
    keys: tuple[str, ...]
    size_bytes: int
    total_rows: int

    @classmethod
    def measure(cls, groups_df: DataFrame, keys: Sequence[str]) -> "GroupTable":
        """Compute size statistics for group aggregates that are already materialized."""
        size_bytes, total_rows = groups_df.agg(
            F.sum(estimate_row_bytes(groups_df)), F.sum(GROUP_ROWS)
        ).first()
        return cls(groups_df, tuple(keys), size_bytes or 0, total_rows or 0)

    @classmethod
    def store(cls, groups_df: DataFrame, keys: Sequence[str]) -> "GroupTable":
        """Materialize group aggregates and compute their size statistics."""
        return cls.measure(materialize(groups_df, "groups"), keys)

    def join_to(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join each group's aggregates to its rows in ``df``."""
        if _fits_broadcast(self.table, self.size_bytes):
            return null_safe_join(
                df, broadcast(self.table.drop(GROUP_ROWS)), self.keys, how
            )
        replicated_df = (
            self._with_slices(self.table)
            .withColumn(_SALT, explode(sequence(lit(0), col("_slices") - 1)))
            .drop("_slices", GROUP_ROWS)
        )
        return null_safe_join(
            self.salt(df, _SALT), replicated_df.hint("merge"), [*self.keys, _SALT], how
        ).drop(_SALT)

    def salt(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Add a salt column that splits each skewed group into slices and is 0 for all other groups.

        The salt is derived from the input partition ID, so it spreads even identical rows and is
        stable across task retries.
        """
        return (
            self._with_slices(df)
            .withColumn(salt_col, spark_partition_id() % col("_slices"))
            .drop("_slices")
        )

    def _with_slices(self, df: DataFrame) -> DataFrame:
        """Add the slice count of each row's group. Only the hashes of skewed keys are broadcast."""
        rows_per_slice = max(
            get_slice_rows(df.sparkSession), self.total_rows // _MAX_SKEWED_GROUPS + 1
        )
        key_hash = xxhash64(*map(column, self.keys))
        skewed_keys_df = (
            self.table.filter(col(GROUP_ROWS) > rows_per_slice)
            .groupBy(key_hash.alias("_key_hash"))
            .agg(ceil(F.max(GROUP_ROWS) / rows_per_slice).cast("int").alias("_slices"))
        )
        joined_df = df.join(
            broadcast(skewed_keys_df), key_hash == col("_key_hash"), "left"
        )
        return joined_df.withColumn("_slices", coalesce("_slices", lit(1))).drop(
            "_key_hash"
        )


def group_sizes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows in each group as ``group_rows``."""
    return df.groupBy(*map(column, keys)).agg(count("*").alias(GROUP_ROWS))

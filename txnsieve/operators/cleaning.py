"""Deduplicate raw rows by ID and drop those with an invalid amount or missing required values."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, expr, row_number, to_json

from txnsieve.functions.columns import (
    column,
    is_orderable,
    existing_columns,
    quoted,
    get_column_type,
)
from txnsieve.functions.parsing import read_amount, read_time
from txnsieve.functions.payments import is_valid_amount
from txnsieve.operators.roles import FEATURE_ROLES

RANKING_COLUMNS = ("transaction_id", "timestamp", "amount")
# These columns must be non-null in a clean row. The year is nullable.
REQUIRED_COLUMNS = ("transaction_id", "amount", "region", "month", "day")

_PARSERS = {"timestamp": read_time, "amount": read_amount}


def _parsed_columns(df: DataFrame) -> dict[str, Column]:
    return {
        name: _PARSERS[name](col(name), get_column_type(df, name))
        for name in existing_columns(df, _PARSERS)
    }


def parse_role_columns(df: DataFrame) -> DataFrame:
    """Parse string amounts and times into numbers and UTC timestamps. Unparseable values become null."""
    return df.withColumns(_parsed_columns(df))


def dedupe_order(df: DataFrame) -> list[Column]:
    """Return the sort order for duplicates: earliest timestamp, largest amount, then the other columns; nulls last.

    Every column is used, so the result does not depend on row order or partitioning.
    """
    parsed = _parsed_columns(df)
    order = [parsed["timestamp"].asc_nulls_last()] if "timestamp" in parsed else []
    order.append(parsed["amount"].desc_nulls_last())
    tie_breakers = [name for name in df.columns if name not in RANKING_COLUMNS]
    unparsed_columns = [
        name for name, dtype in df.dtypes if name in parsed and dtype == "string"
    ]
    for name in tie_breakers + unparsed_columns:
        order.append(
            asc_nulls_last(
                quoted(name)
                if is_orderable(get_column_type(df, name))
                else to_json(column(name))
            )
        )
    return order


def dedupe_transactions(df: DataFrame) -> DataFrame:
    """Keep the top-ranked row for each ``transaction_id``. All null IDs are treated as one key.

    Spark plans this filter as a window group limit on both sides of the shuffle, so each input
    partition shuffles one row per ID regardless of how many duplicates it contains.
    """
    rank = row_number().over(
        Window.partitionBy("transaction_id").orderBy(*dedupe_order(df))
    )
    return df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def input_columns(df: DataFrame, output_columns: Iterable[str]) -> list[str]:
    """Return the input columns needed to clean a row and compute ``output_columns``."""
    dependencies = {*RANKING_COLUMNS, *REQUIRED_COLUMNS}
    for name in output_columns:
        dependencies.update(FEATURE_ROLES.get(name, (name.lower(),)))
    return [name for name in df.columns if name.lower() in dependencies]


def dedupe_input_columns(df: DataFrame, output_columns: Iterable[str]) -> list[str]:
    """Return the input columns plus the tie-breakers that can affect their deduplicated values.

    Ties are broken in schema order. Duplicates still tied at the last input column match on every
    input column, so later columns cannot change the result.
    """
    names = df.columns
    last_index = max(
        (
            names.index(name)
            for name in input_columns(df, output_columns)
            if name not in RANKING_COLUMNS
        ),
        default=-1,
    )
    return [
        name
        for index, name in enumerate(names)
        if index <= last_index or name in RANKING_COLUMNS
    ]


def dedupe_for_columns(df: DataFrame, output_columns: Sequence[str]) -> DataFrame:
    """:func:`dedupe_transactions`, reading and shuffling only what the ``wanted`` columns depend on."""
    deduped_df = dedupe_transactions(
        df.select(*map(quoted, dedupe_input_columns(df, output_columns)))
    )
    return deduped_df.select(*map(quoted, input_columns(df, output_columns)))


def clean_amount(df: DataFrame) -> DataFrame:
    """Cast ``amount`` to double and keep the rows where it is finite and positive."""
    amount = read_amount(col("amount"), get_column_type(df, "amount")).cast("double")
    return df.withColumn("amount", amount).filter(is_valid_amount(col("amount")))


def is_complete(df: DataFrame) -> Column:
    """Return a predicate that is true when all required columns present in the schema are non-null."""
    return expr(
        " AND ".join(
            f"{name} IS NOT NULL" for name in existing_columns(df, REQUIRED_COLUMNS)
        )
    )


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null ID, amount, region, month or day."""
    return df.filter(is_complete(df))

"""Row-level features. Each transform is a no-op if its required input columns are missing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, year
from pyspark.sql.types import NumericType

from txnsieve.functions import clock, payments
from txnsieve.functions.columns import has_columns, get_column_type
from txnsieve.functions.parsing import read_time


def _has_numeric_timestamp(rows: DataFrame) -> bool:
    return has_columns(rows, "timestamp") and isinstance(
        get_column_type(rows, "timestamp"), NumericType
    )


def _parsed_timestamp(rows: DataFrame) -> Column | None:
    if not has_columns(rows, "timestamp") or _has_numeric_timestamp(rows):
        return None
    return read_time(col("timestamp"), get_column_type(rows, "timestamp"))


def _id_number(rows: DataFrame) -> Column:
    if not has_columns(rows, "transaction_id"):
        return lit(0)
    return payments.id_number(
        col("transaction_id"), get_column_type(rows, "transaction_id")
    )


def mask_card(rows: DataFrame, keep_card_number: bool = False) -> DataFrame:
    """Add ``card_masked``, and drop ``card_number`` unless ``keep_card_number`` is set."""
    if not has_columns(rows, "card_number"):
        return rows
    masked_df = rows.withColumn(
        "card_masked",
        payments.masked_card(col("card_number"), get_column_type(rows, "card_number")),
    )
    return masked_df if keep_card_number else masked_df.drop("card_number")


def offset_time_features(rows: DataFrame) -> DataFrame:
    """Add hour, weekend flag, month and day when the timestamp is a numeric offset in seconds."""
    return (
        rows.withColumns(clock.time_features_from_seconds(col("timestamp")))
        if _has_numeric_timestamp(rows)
        else rows
    )


def calendar_time_features(rows: DataFrame) -> DataFrame:
    """Add hour, weekend flag, month and day in UTC from a date, timestamp or datetime string."""
    timestamp = _parsed_timestamp(rows)
    return (
        rows
        if timestamp is None
        else rows.withColumns(clock.time_features_from_timestamp(timestamp))
    )


def amount_bucket(
    rows: DataFrame, edges: tuple[float, float] = payments.BUCKET_EDGES
) -> DataFrame:
    """Add ``amount_bucket``: low, medium or high."""
    if not has_columns(rows, "amount"):
        return rows
    return rows.withColumn(
        "amount_bucket", payments.bucketize_amount(col("amount"), edges)
    )


def amount_deviation(rows: DataFrame) -> DataFrame:
    """Add ``amount_deviation``: the relative deviation of the amount from ``merchant_avg_amount``."""
    if not has_columns(rows, "amount", "merchant_avg_amount"):
        return rows
    deviation = payments.relative_deviation(col("amount"), col("merchant_avg_amount"))
    return rows.withColumn("amount_deviation", deviation)


def geo_flag(rows: DataFrame) -> DataFrame:
    """Add ``geo_flag``: whether the row's two addresses differ."""
    if not has_columns(rows, "address_1", "address_2"):
        return rows
    address_mismatch = payments.addresses_differ(
        col("address_1"),
        get_column_type(rows, "address_1"),
        col("address_2"),
        get_column_type(rows, "address_2"),
    )
    return rows.withColumn("geo_flag", address_mismatch)


def partition_dates(
    rows: DataFrame,
    default_year: int = payments.DEFAULT_YEAR,
    year_from_timestamp: bool = True,
) -> DataFrame:
    """Add any missing ``year``, ``month`` and ``day`` partition columns."""
    timestamp = _parsed_timestamp(rows) if year_from_timestamp else None
    date_parts = {
        "year": lit(default_year) if timestamp is None else year(timestamp),
        **payments.synthetic_date_from_id(_id_number(rows)),
    }
    return rows.withColumns(
        {name: part for name, part in date_parts.items() if not has_columns(rows, name)}
    )


def assign_region(
    rows: DataFrame, labels: Sequence[str] = payments.REGIONS
) -> DataFrame:
    """Add a synthetic ``region`` derived from the transaction ID, unless the column already exists."""
    if has_columns(rows, "region"):
        return rows
    return rows.withColumn(
        "region", payments.synthetic_region_from_id(_id_number(rows), labels)
    )

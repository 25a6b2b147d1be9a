"""Per-card transaction velocity, with exact counts even when the data is heavily skewed to one card."""

import secrets

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sha2,
    timestamp_diff,
    unhex,
    when,
)
from pyspark.sql.types import NumericType

from txnsieve.functions.clock import HOUR_SECONDS
from txnsieve.functions.columns import get_column_type
from txnsieve.operators.joins import GROUP_ROWS, GroupTable, group_sizes
from txnsieve.workspace import materialize


def trailing_counts(per_second_df: DataFrame, window_seconds: int) -> DataFrame:
    """For each card and second with data, count the card's rows in the trailing window ending at that second.

    Time is bucketed into periods of ``window_seconds``. A trailing window covers the current period up
    to its offset, and the previous period after that offset. Each second is therefore replicated into
    the next period, and no window partition exceeds ``2 * window_seconds`` rows, regardless of skew.
    """
    period = expr(f"second DIV {window_seconds}") - (
        col("second") % window_seconds < 0
    ).cast("int")
    replicated_df = per_second_df.withColumn(
        "lent", explode(lit([False, True]))
    ).withColumns(
        {
            "period": period + col("lent").cast("int"),
            "offset": pmod("second", lit(window_seconds)),
        }
    )
    running_window = Window.partitionBy("card", "period").orderBy("offset")
    period_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    previous_period_count = F.sum(when(col("lent"), col(GROUP_ROWS)).otherwise(0)).over(
        period_window
    )
    net_change = F.sum(
        when(col("lent"), -col(GROUP_ROWS)).otherwise(col(GROUP_ROWS))
    ).over(running_window)
    counts_df = replicated_df.withColumn(
        "trailing_rows", previous_period_count + net_change
    )
    return counts_df.filter(~col("lent")).select(
        *per_second_df.columns, "trailing_rows"
    )


def card_velocity(clean: DataFrame) -> DataFrame:
    """For each transaction, count its card's transactions in the same hour of day and in the trailing hour.

    ``clean`` must contain ``card_number``. Intermediate tables hold only a keyed hash of it, and the key
    is never stored. All null cards form one group, and timestamps are truncated to whole seconds.
    """
    if isinstance(get_column_type(clean, "timestamp"), NumericType):
        second = floor("timestamp").cast("bigint")
    else:
        second = timestamp_diff(
            "SECOND", lit("0001-01-01").cast("timestamp_ntz"), col("timestamp")
        )
    card_hash = unhex(
        sha2(concat(lit(secrets.token_hex(16)), col("card_number").cast("string")), 256)
    )
    txns_df = clean.select(
        "transaction_id",
        card_hash.alias("card"),
        "transaction_hour",
        second.alias("second"),
    )
    txns_df = materialize(txns_df, "cards")

    hour_keys = ["card", "transaction_hour"]
    counts_df = trailing_counts(
        group_sizes(txns_df, [*hour_keys, "second"]), HOUR_SECONDS
    )
    by_second = GroupTable.store(
        counts_df.withColumnRenamed("trailing_rows", "last_hour_count"),
        [*hour_keys, "second"],
    )
    hourly_df = by_second.table.groupBy(*hour_keys).agg(
        F.sum(GROUP_ROWS).alias(GROUP_ROWS)
    )
    by_hour = GroupTable.store(
        hourly_df.withColumn("card_hour_velocity", col(GROUP_ROWS)), hour_keys
    )
    return by_hour.join_to(by_second.join_to(txns_df)).select(
        "transaction_id", "transaction_hour", "card_hour_velocity", "last_hour_count"
    )

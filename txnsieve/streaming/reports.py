"""Reports maintained incrementally from a stream of raw files.

Each refresh adds its new rows to a table of running aggregates and retracts the rows they replaced.
The report is then computed from the aggregates alone, without rescanning old transactions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log10, when
from pyspark.sql.types import DecimalType

from txnsieve.functions.columns import get_column_type
from txnsieve.functions.numeric import rounded_ratio, stable_sum
from txnsieve.functions.payments import relative_deviation
from txnsieve.operators.cleaning import drop_incomplete, is_complete, parse_role_columns
from txnsieve.operators.etl import add_row_features
from txnsieve.operators.joins import GROUP_ROWS, GroupTable
from txnsieve.operators.reports import (
    DATE_COLUMNS,
    RANKED_MERCHANTS,
    is_suspicious,
    rank_merchants,
)
from txnsieve.operators.roles import Overrides
from txnsieve.plans.journal import Journal
from txnsieve.sources import files
from txnsieve.sources.outputs import OutputFolder
from txnsieve.sources.tables import read_table, write_table
from txnsieve.streaming.arrivals import Arrivals, merge_arrivals
from txnsieve.workspace import materialize


def _signed_rows(journal: Journal, since: int) -> DataFrame:
    """Return changes with valid amounts, with ``_rows`` (1 or -1) and signed ``_money`` (decimal if the input is)."""
    changes_df = journal.added(since).withColumn("_rows", lit(1))
    if since:
        changes_df = changes_df.unionByName(
            journal.replaced(since).withColumn("_rows", lit(-1))
        )
    parsed_df = parse_role_columns(changes_df)
    amount = (
        col("amount")
        if isinstance(get_column_type(parsed_df, "amount"), DecimalType)
        else col("amount").cast("double")
    )
    return add_row_features(
        parsed_df.withColumn(
            "_money", when(col("_rows") > 0, amount).otherwise(-amount)
        )
    )


def _money_sum(df: DataFrame) -> Column:
    money_type = get_column_type(df, "_money")
    if isinstance(money_type, DecimalType):
        return F.sum(col("_money").cast(DecimalType(38, money_type.scale)))
    return stable_sum(col("_money"))


def _update_aggregates(
    changes_df: DataFrame, group_keys: dict[str, Column], path: str, since: int
) -> DataFrame:
    """Merge signed rows into the stored sums of ``_rows`` and ``_money``, and return the updated aggregates.

    Amounts of very different magnitudes are aggregated separately, and empty groups are dropped.
    Retracting an extreme outlier therefore leaves no rounding error in the other totals.
    """
    spark = changes_df.sparkSession
    group_keys = {**group_keys, "magnitude": floor(log10("amount") / 6)}
    entries_df = changes_df.select(
        *(key.alias(name) for name, key in group_keys.items()), "_rows", "_money"
    )
    if since:
        entries_df = entries_df.unionByName(read_table(spark, path))
    aggregates_df = entries_df.groupBy(*group_keys).agg(
        F.sum("_rows").alias("_rows"), _money_sum(entries_df).alias("_money")
    )
    write_table(materialize(aggregates_df.filter(col("_rows") > 0), "tallies"), path)
    return read_table(spark, path)


def follow_daily_volume(
    stream: Arrivals, output: str, overrides: Overrides = None
) -> None:
    """Incrementally update the daily volume report; a corrected payment is retracted from its previous day."""

    def update(journal: Journal, since: int) -> None:
        changes_df = drop_incomplete(_signed_rows(journal, since))
        group_keys = {name: col(name) for name in DATE_COLUMNS}
        aggregates_df = _update_aggregates(
            changes_df, group_keys, files.join(journal.folder, "daily_tallies"), since
        )
        daily_df = aggregates_df.groupBy(*DATE_COLUMNS).agg(
            F.sum("_rows").alias("txn_count"), _money_sum(aggregates_df).alias("total")
        )
        is_decimal = isinstance(get_column_type(daily_df, "total"), DecimalType)
        total, count = col("total"), col("txn_count")
        report_df = daily_df.select(
            *DATE_COLUMNS,
            count,
            F.round(total, 2).cast("double").alias("total_amount"),
            (
                rounded_ratio(total, count) if is_decimal else F.round(total / count, 2)
            ).alias("avg_amount"),
        )
        write_table(report_df.orderBy(*DATE_COLUMNS), OutputFolder(output).daily_volume)

    merge_arrivals(stream, output, overrides).publish("daily_volume", update)


def follow_fraud_merchants(
    stream: Arrivals,
    output: str,
    overrides: Overrides = None,
    limit: int = RANKED_MERCHANTS,
) -> None:
    """Incrementally update the ranking of suspicious merchant categories.

    New data changes a product's mean, and with it the deviation of every earlier suspicious row.
    Suspicious rows are therefore aggregated by product and amount, and all others by product only.
    """

    def update(journal: Journal, since: int) -> None:
        changes_df = _signed_rows(journal, since)
        group_keys = {
            "merchant_category": col("product_code"),
            "suspicious_amount": when(
                is_suspicious() & is_complete(changes_df), col("amount")
            ),
        }
        aggregates_df = _update_aggregates(
            changes_df,
            group_keys,
            files.join(journal.folder, "merchant_tallies"),
            since,
        )
        row_count = col("_rows")
        amount = col("suspicious_amount")
        means_df = aggregates_df.groupBy("merchant_category").agg(
            (_money_sum(aggregates_df).cast("double") / F.sum(row_count)).alias("mean"),
            F.count(amount).alias(GROUP_ROWS),
        )
        suspicious_df = GroupTable.store(means_df, ["merchant_category"]).join_to(
            aggregates_df.filter(amount.isNotNull())
        )
        total_deviation = stable_sum(
            row_count * relative_deviation(amount, col("mean"))
        )
        categories_df = suspicious_df.groupBy("merchant_category").agg(
            F.sum(row_count).alias("suspicious_txns"),
            F.round(_money_sum(aggregates_df), 2)
            .cast("double")
            .alias("total_suspicious_amount"),
            F.round(total_deviation / F.sum(row_count), 4).alias("avg_deviation"),
        )
        write_table(
            rank_merchants(categories_df, limit), OutputFolder(output).fraud_merchants
        )

    required_roles = ("address_1", "address_2", "product_code")
    merge_arrivals(stream, output, overrides, required_roles).publish(
        "fraud_merchants", update, limit
    )

"""Features based on whole-table aggregates: transaction count per hour and mean amount per product."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, grouping, lit, when

from txnsieve.functions.columns import has_columns, existing_columns
from txnsieve.functions.numeric import stable_mean
from txnsieve.operators.cleaning import is_complete
from txnsieve.operators.features import amount_deviation
from txnsieve.operators.joins import GROUP_ROWS, GroupTable, estimate_row_bytes
from txnsieve.workspace import materialize

# Maps each grouping key to its baseline feature.
BASELINE_FEATURES = {
    "transaction_hour": "txn_velocity",
    "product_code": "merchant_avg_amount",
}

Baselines = dict[str, GroupTable]


@dataclass(frozen=True)
class BaselineStats:
    """Baselines keyed by feature and the clean row count, computed in one pass over the deduplicated rows."""

    baselines: Baselines
    clean_count: int


def compute_baseline_stats(df: DataFrame, within: Sequence[str] = ()) -> BaselineStats:
    """Compute all baselines in one aggregation over deduplicated rows with valid amounts.

    Rows missing an ID or timestamp have not been dropped yet, so they contribute to the product means.
    ``within`` lists additional grouping columns; each group gets its own baselines.
    """
    keys = existing_columns(df, BASELINE_FEATURES)
    clean_count_expr = count_if(is_complete(df))
    if not keys:
        return BaselineStats({}, df.agg(clean_count_expr).first()[0])
    grouped_by = coalesce(*(when(grouping(key) == 0, key) for key in keys))
    agg_df = df.groupingSets([[*within, key] for key in keys], *within, *keys).agg(
        grouped_by.alias("grouped_by"),
        count("*").alias(GROUP_ROWS),
        clean_count_expr.alias("clean_rows"),
        count("transaction_id").alias("txn_velocity"),
        stable_mean(col("amount")).alias("merchant_avg_amount"),
    )
    agg_df = materialize(agg_df, "baselines")

    def sum_for_key(value: Column, key: str = keys[0]) -> Column:
        return coalesce(F.sum(when(col("grouped_by") == key, value)), lit(0))

    clean_count, total_rows, *sizes = agg_df.agg(
        sum_for_key(col("clean_rows")),
        sum_for_key(col(GROUP_ROWS)),
        *(sum_for_key(estimate_row_bytes(agg_df), key) for key in keys)
    ).first()
    baselines = {}
    for key, size_bytes in zip(keys, sizes):
        feature = BASELINE_FEATURES[key]
        baseline_df = agg_df.filter(col("grouped_by") == key).select(
            *within, key, feature, GROUP_ROWS
        )
        baselines[feature] = GroupTable(
            baseline_df, (*within, key), size_bytes, total_rows
        )
    return BaselineStats(baselines, clean_count)


def extract_baselines(clean_df: DataFrame) -> dict[str, DataFrame]:
    """Extract the baseline lookup tables from a clean table, keyed by feature."""
    return {
        feature: clean_df.groupBy(key).agg(
            F.max(feature).alias(feature), count("*").alias(GROUP_ROWS)
        )
        for key, feature in BASELINE_FEATURES.items()
        if has_columns(clean_df, key, feature)
    }


def _join_baseline(
    df: DataFrame, feature: str, baselines: Baselines | None
) -> DataFrame:
    baseline = (
        compute_baseline_stats(df).baselines if baselines is None else baselines
    ).get(feature)
    if baseline is None or not has_columns(df, *baseline.keys):
        return df
    return baseline.join_to(df.drop(feature))


def txn_velocity(df: DataFrame, baselines: Baselines | None = None) -> DataFrame:
    """Add the transaction count for the row's hour of day, across all cards and days."""
    return _join_baseline(df, "txn_velocity", baselines)


def merchant_avg_amount(df: DataFrame, baselines: Baselines | None = None) -> DataFrame:
    """Add the mean amount for the row's product. Null product codes form their own group."""
    return _join_baseline(df, "merchant_avg_amount", baselines)


def add_baseline_features(df: DataFrame, baselines: Baselines) -> DataFrame:
    """Add all available baseline features. Hours and products missing from the baselines get null."""
    enriched_df = merchant_avg_amount(txn_velocity(df, baselines), baselines)
    return (
        amount_deviation(enriched_df)
        if "merchant_avg_amount" in baselines
        else enriched_df
    )

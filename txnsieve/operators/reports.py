"""Business reports computed from a clean table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    percentile_approx,
    try_divide,
)

from txnsieve.functions.columns import column
from txnsieve.functions.numeric import stable_mean, stable_sum

LABEL = "isFraud"
RANKED_MERCHANTS = 20
DATE_COLUMNS = ("year", "month", "day")
AMOUNT_PERCENTILES = (25, 50, 75, 90, 98)


def _total_amount(alias: str) -> Column:
    return F.round(stable_sum(col("amount")), 2).alias(alias)


def _average_amount(alias: str) -> Column:
    return F.round(stable_mean(col("amount")), 2).alias(alias)


def _category() -> Column:
    return col("product_code").alias("merchant_category")


def is_suspicious() -> Column:
    """Return the heuristic fraud rule: a high amount combined with an address mismatch."""
    return (col("amount_bucket") == "high") & (col("geo_flag") == 1)


def daily_volume(clean: DataFrame) -> DataFrame:
    """Return the transaction count, total amount and mean amount per day, ordered by date."""
    daily_df = clean.groupBy(*DATE_COLUMNS).agg(
        count("*").alias("txn_count"),
        _total_amount("total_amount"),
        _average_amount("avg_amount"),
    )
    return daily_df.orderBy(*DATE_COLUMNS)


def peak_hours(clean: DataFrame) -> DataFrame:
    """Return volume, mean amount and address mismatch count per hour. The mismatch count is null if unknown."""
    hourly_df = clean.groupBy("transaction_hour").agg(
        count("*").alias("txn_volume"),
        _average_amount("avg_amount"),
        F.sum("geo_flag").alias("geo_flagged_count"),
    )
    return hourly_df.orderBy("transaction_hour")


def rank_merchants(categories_df: DataFrame, limit: int) -> DataFrame:
    """Return the categories with the most suspicious transactions, breaking ties by name."""
    return categories_df.orderBy(
        desc("suspicious_txns"), asc_nulls_last("merchant_category")
    ).limit(limit)


def fraud_merchants(clean: DataFrame, limit: int = RANKED_MERCHANTS) -> DataFrame:
    """Rank merchant categories by suspicious transaction count, using neither labels nor the model."""
    categories_df = (
        clean.filter(is_suspicious())
        .groupBy(_category())
        .agg(
            count("*").alias("suspicious_txns"),
            _total_amount("total_suspicious_amount"),
            F.round(stable_mean(col("amount_deviation")), 4).alias("avg_deviation"),
        )
    )
    return rank_merchants(categories_df, limit)


def settlement_report(clean: DataFrame, label: str = LABEL) -> DataFrame:
    """Return the settlement amount per merchant category. Only rows labelled as non-fraud are settled."""
    categories_df = (
        clean.filter(column(label) == 0)
        .groupBy(_category())
        .agg(
            count("*").alias("total_txns"),
            _total_amount("settlement_amount"),
            _average_amount("avg_txn_value"),
        )
    )
    return categories_df.orderBy(
        desc("settlement_amount"), asc_nulls_last("merchant_category")
    )


def settlement_restatement(
    before_df: DataFrame, after_df: DataFrame, label: str = LABEL
) -> DataFrame:
    """Compare monthly settlements per merchant category between two versions of a clean table."""

    def get_settled(clean: DataFrame, version: str) -> DataFrame:
        return clean.filter(column(label) == 0).select(
            "month", _category(), col("amount").alias(version)
        )

    versions = ("before", "after")
    combined_df = get_settled(before_df, "before").unionByName(
        get_settled(after_df, "after"), allowMissingColumns=True
    )
    return combined_df.groupBy("month", "merchant_category").agg(
        *(count(version).alias(f"txns_{version}") for version in versions),
        *(
            coalesce(stable_sum(col(version)), lit(0.0)).alias(f"amount_{version}")
            for version in versions
        ),
    )


def rule_vs_labels(clean: DataFrame, label: str = LABEL) -> DataFrame:
    """Compute the heuristic rule's precision and recall per merchant category, as a baseline for the model."""
    is_fraud = column(label) == 1
    counts_df = (
        clean.filter(column(label).isin(0, 1))
        .groupBy(_category())
        .agg(
            count("*").alias("labelled_rows"),
            count_if(is_fraud).alias("fraud_rows"),
            count_if(is_suspicious()).alias("suspicious_txns"),
            count_if(is_suspicious() & is_fraud).alias("true_positives"),
        )
    )
    return counts_df.select(
        "*",
        try_divide("true_positives", "suspicious_txns").alias("rule_precision"),
        try_divide("true_positives", "fraud_rows").alias("rule_recall"),
    )


def approx_amount_quantiles(
    clean: DataFrame,
    percentiles: tuple[int, ...] = AMOUNT_PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate amount percentiles per product with mergeable sketches. Rank error is at most rows / ``accuracy``."""
    quantiles_df = clean.groupBy("product_code").agg(
        count("*").alias("txn_count"),
        percentile_approx("amount", [pct / 100 for pct in percentiles], accuracy).alias(
            "amount"
        ),
    )
    pairs = arrays_zip(lit(list(percentiles)).alias("pct"), "amount")
    exploded_df = quantiles_df.select("product_code", "txn_count", inline(pairs))
    return exploded_df.select("product_code", "pct", "txn_count", "amount")

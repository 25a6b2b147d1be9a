"""Build the review list and dashboard tables from scored transactions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    least,
    lit,
    pmod,
    rint,
    row_number,
    try_divide,
    when,
    width_bucket,
)

from txnsieve.functions.columns import existing_columns
from txnsieve.functions.payments import hash_id
from txnsieve.operators.ranking import top_rows, with_rank

# Row limit and columns of the review list.
TOP_ANOMALIES = 1000
REVIEW_COLUMNS = (
    "transaction_id",
    "amount",
    "anomaly_score",
    "geo_flag",
    "transaction_hour",
    "amount_bucket",
    "txn_velocity",
    "product_code",
)
FLAGGED_TABLE_COLUMNS = (
    "transaction_id",
    "amount",
    "anomaly_score",
    "product_code",
    "transaction_hour",
)
FILTER_COLUMNS = ("amount_bucket", "region", "day")


def _score_desc_order() -> list[Column]:
    return [desc("anomaly_score"), asc("transaction_id")]


def _is_flagged() -> Column:
    return col("is_anomaly") == 1


def _counts() -> list[Column]:
    return [count("*").alias("txn_count"), count_if(_is_flagged()).alias("anomalies")]


def _score_hundredths() -> Column:
    """Sum scores as integer hundredths. Scores have two decimal places, so the sum is exact in any order."""
    return F.sum(rint(col("anomaly_score") * 100).cast("bigint"))


def _mean_score(total_hundredths: Column, row_count: Column) -> Column:
    return (try_divide(total_hundredths, row_count) / 100).alias("avg_anomaly_score")


def top_anomalies(scored: DataFrame, limit: int = TOP_ANOMALIES) -> DataFrame:
    """Return the top ``limit`` flagged rows in descending score order, breaking ties by ascending ID."""
    flagged_df = scored.filter(_is_flagged()).select(
        *existing_columns(scored, REVIEW_COLUMNS)
    )
    return top_rows(flagged_df, _score_desc_order(), limit)


def rank_review_list(review_df: DataFrame, limit: int = TOP_ANOMALIES) -> DataFrame:
    """Return the top ``limit`` rows of a review list with their ``rank_no``."""
    order = _score_desc_order()
    top_df = review_df.orderBy(*order).limit(limit)
    return top_df.select(
        row_number().over(Window.orderBy(*order)).alias("rank_no"), "*"
    )


def top_fraud_transactions(scored: DataFrame) -> DataFrame:
    """Return every flagged row with its ``rank_no``, highest score first."""
    flagged_df = scored.filter(_is_flagged()).select(
        *existing_columns(scored, FLAGGED_TABLE_COLUMNS)
    )
    return with_rank(flagged_df, _score_desc_order(), "rank_no").orderBy("rank_no")


def score_histogram(scored: DataFrame, bins: int = 20) -> DataFrame:
    """Count rows per score bin, including empty bins. A score of 100 falls in the last bin."""
    bin_number = least(
        width_bucket("anomaly_score", lit(0), lit(100), lit(bins)), lit(bins)
    )
    binned_df = scored.select(bin_number.cast("int").alias("bin"), lit(1).alias("rows"))
    all_bins_df = scored.sparkSession.range(1, bins + 1, 1, 1).select(
        col("id").cast("int"), lit(0)
    )
    counts_df = (
        binned_df.union(all_bins_df)
        .groupBy("bin")
        .agg(F.sum("rows").alias("txn_count"))
    )
    return counts_df.select(
        "bin",
        ((col("bin") - 1) * 100 / bins).alias("score_from"),
        (col("bin") * 100 / bins).alias("score_to"),
        "txn_count",
    ).orderBy("bin")


def anomalies_by_product(scored: DataFrame) -> DataFrame:
    """Count transactions and anomalies per product."""
    return scored.groupBy("product_code").agg(*_counts())


def anomalies_by_region(scored: DataFrame) -> DataFrame:
    """Count transactions and anomalies per region."""
    return scored.groupBy("region").agg(*_counts())


def score_kpis(scored: DataFrame) -> DataFrame:
    """Compute the dashboard KPIs: scored row count, mean score and anomaly count."""
    return scored.agg(
        count("*").alias("total_scored"),
        _mean_score(_score_hundredths(), count("*")),
        count_if(_is_flagged()).alias("anomalies"),
    )


def amount_vs_score(scored: DataFrame) -> DataFrame:
    """Return one scatter plot point per transaction."""
    return scored.select("transaction_id", "amount", "anomaly_score", "is_anomaly")


def scatter_sample(scored: DataFrame, downsample_factor: int = 100) -> DataFrame:
    """Return all flagged points and a deterministic sample of the rest, weighted by inverse sampling rate."""
    is_sampled = (
        pmod(hash_id(col("transaction_id"), "scatter"), lit(downsample_factor)) == 0
    )
    points_df = amount_vs_score(scored).filter(_is_flagged() | is_sampled)
    return points_df.withColumn(
        "weight", when(_is_flagged(), 1).otherwise(downsample_factor)
    )


def dashboard_filter(
    scored: DataFrame,
    amount_buckets: Sequence[str] | None = None,
    regions: Sequence[str] | None = None,
    days: tuple[int, int] | None = None,
) -> DataFrame:
    """Filter by amount bucket, region and an inclusive day range. Filters set to None are skipped.

    On a stored table, the region filter enables partition pruning.
    """
    if amount_buckets is not None:
        scored = scored.filter(col("amount_bucket").isin(list(amount_buckets)))
    if regions is not None:
        scored = scored.filter(col("region").isin(list(regions)))
    if days is not None:
        scored = scored.filter(col("day").between(*days))
    return scored


def dashboard_slices(scored: DataFrame) -> DataFrame:
    """Compute the KPIs for every combination of the three filters, where null means all values.

    Rows are pre-aggregated at the finest grain because the cube expands its input eightfold.
    """
    agg_df = scored.groupBy(*FILTER_COLUMNS).agg(
        *_counts(), _score_hundredths().alias("hundredths")
    )
    return agg_df.cube(*FILTER_COLUMNS).agg(
        F.sum("txn_count").alias("txn_count"),
        F.sum("anomalies").alias("anomalies"),
        _mean_score(F.sum("hundredths"), F.sum("txn_count")),
    )

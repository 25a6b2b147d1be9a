"""Dashboard panel queries for the card feed."""

from pyspark.sql import DataFrame, SparkSession

from txnsieve.operators import dashboard
from txnsieve.queries.feeds import score_cards
from txnsieve.queries.scoring import publish_card_scores
from txnsieve.sources.tables import read_table


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 20-bin histogram of anomaly scores."""
    return dashboard.score_histogram(score_cards(spark, data_dir).rows)


def anomalies_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged transactions per product category."""
    return dashboard.anomalies_by_product(
        score_cards(spark, data_dir, "product_code").rows
    )


def anomalies_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged transactions per region."""
    return dashboard.anomalies_by_region(score_cards(spark, data_dir, "region").rows)


def score_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean anomaly score and the number of flagged transactions."""
    return dashboard.score_kpis(score_cards(spark, data_dir).rows)


def top_fraud_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flagged transactions, highest score first."""
    columns = ("transaction_id", "amount", "product_code", "transaction_hour")
    return dashboard.top_fraud_transactions(score_cards(spark, data_dir, *columns).rows)


def amount_vs_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's amount, anomaly score and flag."""
    return dashboard.amount_vs_score(
        score_cards(spark, data_dir, "transaction_id", "amount").rows
    )


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the scatter plot data to all flagged transactions and 1% of the rest."""
    return dashboard.scatter_sample(
        score_cards(spark, data_dir, "transaction_id", "amount").rows
    )


def dashboard_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scorecard metrics for every combination of amount bucket, region and day."""
    return dashboard.dashboard_slices(
        score_cards(spark, data_dir, *dashboard.FILTER_COLUMNS).rows
    )


def dashboard_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mid-month transactions with medium or high amounts in two regions, using partition pruning."""
    scored_df = read_table(spark, publish_card_scores(spark, data_dir).scored)
    filtered_df = dashboard.dashboard_filter(
        scored_df, ("medium", "high"), ("us-east-1", "eu-west-1"), days=(10, 20)
    )
    return filtered_df.select(
        "transaction_id",
        "amount",
        "amount_bucket",
        "region",
        "day",
        "anomaly_score",
        "is_anomaly",
    )

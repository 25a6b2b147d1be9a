"""Queries for the anomaly model's stages and diagnostics on the card feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from txnsieve.model import diagnostics, features, forest
from txnsieve.model.scoring import MODEL_INPUTS, TrainingSet
from txnsieve.operators.etl import clean_columns
from txnsieve.operators.reports import LABEL
from txnsieve.queries.cleaning import CLEAN_WALLET_TABLE_SQL
from txnsieve.queries.feeds import (
    CLEAN_CARDS_SQL,
    WALLET,
    clean_cards,
    read_feed,
    score_cards,
)
from txnsieve.workspace import materialize


def _flatten_features(features_df: DataFrame) -> DataFrame:
    return features_df.select("transaction_id", f"{features.FEATURES_COLUMN}.*")


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six model features for each clean card transaction."""
    return _flatten_features(
        features.with_features(clean_cards(spark, data_dir, *MODEL_INPUTS))
    )


FEATURE_MATRIX_SQL = f"""
WITH {CLEAN_CARDS_SQL}
SELECT transaction_id, txn_velocity::DOUBLE AS txn_velocity,
       coalesce((amount - merchant_avg_amount) / (stddev_samp(merchant_avg_amount) OVER () + 1e-9), 0)
           AS amount_z_score,
       coalesce(geo_flag, 0)::DOUBLE AS geo_jump_score,
       if(transaction_hour BETWEEN 5 AND 22, 1, 1.5)::DOUBLE AS hour_risk_score,
       (amount >= 50)::DOUBLE + (amount >= 500)::DOUBLE AS amount_bucket_enc, is_weekend::DOUBLE AS is_weekend
FROM clean
"""


def feature_matrix_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for the wallet feed, falling back to the amount z-score because it has too few columns."""
    clean_df = clean_columns(
        read_feed(spark, data_dir, WALLET),
        ("transaction_id", "amount", "amount_bucket"),
    )
    return _flatten_features(features.with_features(materialize(clean_df, WALLET)))


FALLBACK_FEATURES_SQL = f"""
SELECT transaction_id, (amount >= 50)::DOUBLE + (amount >= 500)::DOUBLE AS amount_bucket_enc,
       coalesce((amount - avg(amount) OVER ()) / (stddev_samp(amount) OVER () + 1e-9), 0) AS amount_z_fallback
FROM ({CLEAN_WALLET_TABLE_SQL})
"""


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the card features to zero mean and unit variance."""
    return _flatten_features(
        TrainingSet.prepare(clean_cards(spark, data_dir, *MODEL_INPUTS)).rows
    )


STANDARDIZED_FEATURES_SQL = f"""
WITH cells AS (
    SELECT transaction_id, feature, coalesce((x - avg(x) OVER each) / nullif(stddev_pop(x) OVER each, 0), 0) AS z
    FROM ({FEATURE_MATRIX_SQL}) UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE transaction_id)))
    WINDOW each AS (PARTITION BY feature)
)
FROM cells PIVOT (first(z) FOR feature IN (
    'txn_velocity', 'amount_z_score', 'geo_jump_score', 'hour_risk_score', 'amount_bucket_enc', 'is_weekend'
))
"""


def tree_subsamples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training subsample for each tree."""
    clean_df = materialize(
        clean_cards(spark, data_dir, "transaction_id", "amount"), "cards"
    )
    return forest.assign_tree_subsamples(clean_df, clean_df.count())


def fit_isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isolation forest to the card feed and return one row per node."""
    training_set = TrainingSet.prepare(clean_cards(spark, data_dir, *MODEL_INPUTS))
    return forest.fit_isolation_forest(training_set.rows, training_set.row_count)


def isolation_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's mean path length and raw score, with the derived anomaly score and flag."""
    scored_df = score_cards(spark, data_dir, "transaction_id").rows
    return scored_df.select(
        "transaction_id", "mean_path", "raw_score", "anomaly_score", "is_anomaly"
    )


def flag_anomalies_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalies using an approximate threshold computed in a single pass."""
    settings = forest.ForestSettings(approximate_cut=True)
    result = score_cards(spark, data_dir, "transaction_id", "amount", settings=settings)
    threshold_col = lit(result.model.scale.cut).alias("cut")
    return result.rows.select(
        "transaction_id", "amount", "raw_score", threshold_col, "is_anomaly"
    )


def forest_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure score convergence as trees are added in batches of 50."""
    return diagnostics.forest_convergence(clean_cards(spark, data_dir, *MODEL_INPUTS))


def seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of five forests with different seeds flag each transaction."""
    return diagnostics.seed_stability(clean_cards(spark, data_dir, *MODEL_INPUTS))


def flags_vs_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the unsupervised scores and flags against the fraud labels."""
    return diagnostics.flags_vs_labels(score_cards(spark, data_dir, LABEL).rows)


def contamination_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare review volume with detected fraud at five contamination rates."""
    return diagnostics.contamination_sweep(score_cards(spark, data_dir, LABEL).rows)


def anomaly_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how flagged transactions differ from the rest on each feature."""
    return diagnostics.anomaly_feature_profile(
        score_cards(spark, data_dir, *MODEL_INPUTS)
    )

"""Queries that run the scoring jobs on each feed and read back the published results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from txnsieve.model.features import (
    FEATURES_COLUMN,
    with_features,
    get_available_features,
)
from txnsieve.model.scoring import PASSTHROUGH_COLUMNS, SCORING_INPUTS
from txnsieve.model.store import load_model
from txnsieve.operators.dashboard import TOP_ANOMALIES
from txnsieve.plans import scoring
from txnsieve.plans.cleaning import clean_source
from txnsieve.plans.end_to_end import process_upload
from txnsieve.queries import feeds
from txnsieve.queries.feeds import CARDS, FOLLOWUP, OVERRIDES, WALLET, WIDE, store_clean
from txnsieve.sources import catalog, files, outputs
from txnsieve.sources.literals import small_table
from txnsieve.sources.outputs import OutputFolder
from txnsieve.sources.tables import PARTITION_COLUMNS, read_table
from txnsieve.workspace import new_folder_path


def store_scores(spark: SparkSession, data_dir: str, name: str) -> OutputFolder:
    """Run the cleaning and scoring jobs on a feed, writing both outputs to the same new folder."""
    folder = store_clean(spark, data_dir, name)
    scoring.score_clean_table(spark, folder.root, folder.root)
    return folder


def publish_card_scores(spark: SparkSession, data_dir: str) -> OutputFolder:
    """Publish the card feed's scores to a new folder, for callers that do not need the clean table."""
    folder = OutputFolder(new_folder_path(spark, CARDS))
    scores = feeds.score_cards(spark, data_dir, *PASSTHROUGH_COLUMNS)
    scoring.publish_scores(
        scores, files.basename(feeds.feed_path(data_dir, CARDS)), folder.root
    )
    return folder


def store_card_model(spark: SparkSession, data_dir: str) -> str:
    """Fit a model to the card feed and save it in a new folder."""
    model_path = new_folder_path(spark, "model")
    scoring.train_model(feeds.clean_cards(spark, data_dir, *SCORING_INPUTS), model_path)
    return model_path


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every clean card transaction and flag the most anomalous 2%."""
    return read_table(spark, store_scores(spark, data_dir, CARDS).scored)


def score_minimal_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the wallet feed using only amount-based features."""
    columns = (
        "transaction_id",
        "amount",
        "amount_bucket",
        "anomaly_score",
        "is_anomaly",
    )
    return read_table(spark, store_scores(spark, data_dir, WALLET).scored, columns)


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported top 1,000 flagged card transactions, ranked for review."""
    _, anomalies_df = outputs.read_results(
        spark, publish_card_scores(spark, data_dir).root, TOP_ANOMALIES
    )
    return anomalies_df


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the card feed and return the stored run summary, with zero counts if there are no clean rows."""
    folder = OutputFolder(new_folder_path(spark, CARDS))
    report = clean_source(
        spark, feeds.feed_source(spark, data_dir, CARDS), folder.root, OVERRIDES[CARDS]
    )
    if report.clean_count:
        scoring.score_clean_table(spark, folder.root, folder.root)
    else:
        features = get_available_features(
            [*report.roles.columns, *report.roles.features]
        )
        outputs.write_summary(spark, folder, outputs.empty_summary(features))
    summary = outputs.read_summary(spark, folder)
    row = (
        summary.total_scored,
        summary.anomalies_detected,
        summary.anomaly_rate_pct,
        summary.source_file,
        ",".join(summary.features_used),
    )
    schema = """
        total_scored bigint, anomalies_detected bigint, anomaly_rate_pct double,
        source_file string, features_used string
    """
    return small_table(spark, [row], schema)


def read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results page data for a completed run and for a folder with no results.

    Rank 0 is a summary-only row, so a folder without anomalies still produces a row.
    """

    def build_results_page(label: str, output_path: str) -> DataFrame:
        summary, preview_df = outputs.read_results(spark, output_path)
        page_df = small_table(spark, [(0,)], "rank_no int").unionByName(
            preview_df, allowMissingColumns=True
        )
        return page_df.select(
            lit(label).alias("folder"),
            "rank_no",
            lit(summary.total_scored).cast("bigint").alias("total_scored"),
            lit(summary.anomalies_detected).cast("bigint").alias("anomalies_detected"),
            lit(summary.anomaly_rate_pct).alias("anomaly_rate_pct"),
            lit(summary.source_file).alias("source_file"),
            "transaction_id",
            "amount",
            "anomaly_score",
        )

    finished_df = build_results_page(
        "finished", store_scores(spark, data_dir, CARDS).root
    )
    return finished_df.union(
        build_results_page("missing", new_folder_path(spark, "unused"))
    )


def register_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the output tables and query per-partition clean and scored row counts through the catalog."""
    folder = store_scores(spark, data_dir, CARDS)
    clean, scored, _ = catalog.register_tables(
        spark, folder.root, database=files.basename(folder.root)
    )
    return spark.sql(f"""
        SELECT year, month, region, clean_rows, scored_rows, total_amount
        FROM (SELECT year, month, region, count(*) AS clean_rows, sum(amount) AS total_amount FROM {clean} GROUP BY ALL)
        FULL JOIN (SELECT year, month, region, count(*) AS scored_rows FROM {scored} GROUP BY ALL)
        USING (year, month, region)
    """)


PARTITION_COUNTS_SQL = f"""
WITH {feeds.CLEAN_CARDS_SQL}
SELECT year, month, region, count(*) AS clean_rows, count(*) AS scored_rows, sum(amount) AS total_amount
FROM clean GROUP BY ALL
"""


def rescore_replaces_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the scored card table by partition after follow-up scores overwrite the matching partitions."""
    folder = publish_card_scores(spark, data_dir)
    followup_folder = store_clean(spark, data_dir, FOLLOWUP)
    scoring.score_clean_table(
        spark, followup_folder.root, folder.root, keep_other_partitions=True
    )
    by_partition = read_table(spark, folder.scored).groupBy(*PARTITION_COLUMNS)
    return by_partition.agg(
        count("*").alias("row_count"),
        F.sum("amount").alias("total_amount"),
        F.min("transaction_id").alias("first_id"),
    )


RESCORED_PARTITIONS_SQL = f"""
WITH {feeds.CLEAN_CARDS_SQL}, {feeds.CLEAN_FOLLOWUP_SQL}
SELECT year, month, region, count(*) AS row_count, sum(amount) AS total_amount, min(transaction_id) AS first_id
FROM (FROM followup UNION ALL FROM clean ANTI JOIN followup USING (year, month, region)) GROUP BY ALL
"""


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the follow-up feed with the saved card model, including two unscaled features in the output."""
    saved = load_model(spark, store_card_model(spark, data_dir))
    scored_df = scoring.score_with_saved_model(
        feeds.read_feed(spark, data_dir, FOLLOWUP), saved, OVERRIDES[FOLLOWUP]
    )
    return with_features(scored_df, saved.model.amounts).select(
        "transaction_id",
        "amount",
        f"{FEATURES_COLUMN}.txn_velocity",
        f"{FEATURES_COLUMN}.amount_z_score",
        "raw_score",
        "anomaly_score",
        "is_anomaly",
    )


def upload_to_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the restartable end-to-end pipeline on the wide export and return its run metrics."""
    folder = OutputFolder(new_folder_path(spark, WIDE))
    run = process_upload(
        spark,
        feeds.feed_path(data_dir, WIDE),
        folder.root,
        database=files.basename(folder.root),
    )
    row = (
        run.raw_count,
        run.manifest.record_count,
        run.summary.total_scored,
        ",".join(run.summary.features_used),
        run.summary.anomalies_detected,
        outputs.read_top_anomalies(spark, folder).count(),
    )
    schema = """
        raw_count bigint, clean_count bigint, total_scored bigint, features_used string,
        anomalies_detected bigint, top_rows bigint
    """
    return small_table(spark, [row], schema)

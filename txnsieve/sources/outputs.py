"""Output folder layout, and I/O for the manifest, summary, alert and review list."""

from dataclasses import asdict, dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txnsieve.functions.numeric import rounded_ratio
from txnsieve.operators.dashboard import rank_review_list, score_kpis
from txnsieve.sources import files
from txnsieve.sources.literals import small_table
from txnsieve.sources.tables import check_replaceable, read_schema, write_schema

UNKNOWN_SOURCE = "unknown"
PREVIEW_ROWS = 100

_EXPORT_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Reading with a null marker that never occurs in the data distinguishes quoted empty strings from nulls.
_NO_NULL_MARKER = "\x01null"


def _path_property(name: str) -> property:
    return property(lambda folder: files.join(folder.root, name))


@dataclass(frozen=True)
class OutputFolder:
    """Paths of all job outputs under a common root."""

    root: str

    # Cleaning
    validation = _path_property("validation.json")
    clean = _path_property("clean")
    manifest = _path_property("manifest.json")
    manifests = _path_property("manifests")
    quarantine = _path_property("quarantine")
    changes = _path_property("changes")
    unified = _path_property("unified")

    # Scoring
    scored = _path_property("scored")
    top_anomalies = _path_property("top_anomalies")
    summary = _path_property("summary.json")
    top_per_upload = _path_property("top_anomalies_per_upload")
    summaries = _path_property("summaries")
    alert = _path_property("alert.txt")
    progress = _path_property("progress.json")

    # Streaming
    current = _path_property("current")
    alerts = _path_property("alerts")
    daily_volume = _path_property("daily_volume")
    fraud_merchants = _path_property("fraud_merchants")
    staging = _path_property("staging")
    dead_letters = _path_property("dead_letters")
    state = _path_property("state")
    stream_checkpoint = _path_property("state/checkpoint")


@dataclass(frozen=True)
class Manifest:
    """Metadata about a cleaning run's output, for the scoring job and for manual inspection."""

    source_file: str
    source_format: str
    column_roles: dict[str, str]
    renamed_columns: dict[str, str]
    detected_features: list[str]
    partition_columns: list[str]
    record_count: int

    @property
    def columns(self) -> list[str]:
        """The columns of the clean table that the manifest describes."""
        return [
            *self.column_roles,
            *self.detected_features,
            *self.partition_columns,
            "day",
        ]


@dataclass(frozen=True)
class RunSummary:
    """The outcome of a scoring run. The defaults mean that no run has completed."""

    total_scored: int = 0
    anomalies_detected: int = 0
    anomaly_rate_pct: float = 0.0
    source_file: str = UNKNOWN_SOURCE
    features_used: list[str] = field(default_factory=list)
    completed_at: str | None = None


def write_manifest(
    spark: SparkSession, folder: OutputFolder, manifest: Manifest
) -> None:
    """Write the manifest as JSON next to the clean table."""
    files.write_document(spark, folder.manifest, asdict(manifest))


def read_manifest(spark: SparkSession, folder: OutputFolder) -> Manifest | None:
    """Read the manifest, or return None if there is none."""
    document = files.read_document(spark, folder.manifest)
    return Manifest(**document) if document else None


def build_run_summary(
    scored_df: DataFrame, source_file: str, features: list[str]
) -> RunSummary:
    """Summarize the row and anomaly counts of a scored DataFrame, with a UTC completion timestamp."""
    rate = rounded_ratio(col("anomalies") * 100, col("total_scored"))
    total, anomaly_count, rate_pct = (
        score_kpis(scored_df).select("total_scored", "anomalies", rate).first()
    )
    return RunSummary(
        total, anomaly_count, rate_pct or 0.0, source_file, features, _utc_now_iso()
    )


def empty_summary(features: list[str]) -> RunSummary:
    """Return the summary for a run with no clean rows to score, and therefore no manifest."""
    return RunSummary(features_used=features, completed_at=_utc_now_iso())


def _utc_now_iso() -> str:
    return datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def format_alert(summary: RunSummary, folder: OutputFolder) -> str:
    """Format the alert message for reviewers of flagged transactions."""
    return (
        f"Anomaly scoring of {summary.source_file} finished at {summary.completed_at}.\n\n"
        f"Flagged {summary.anomalies_detected:,} of {summary.total_scored:,} transactions"
        f" ({summary.anomaly_rate_pct:.2f}%), judged by {', '.join(summary.features_used)}.\n\n"
        f"Start with the review list in {folder.top_anomalies}\n"
        f"Every score is in {folder.scored}\n"
    )


def write_summary(
    spark: SparkSession, folder: OutputFolder, summary: RunSummary
) -> None:
    """Write the alert and then the summary, which serves as the run's completion marker."""
    files.write_text(spark, folder.alert, format_alert(summary, folder))
    files.write_document(spark, folder.summary, asdict(summary))


def read_summary(spark: SparkSession, folder: OutputFolder) -> RunSummary:
    """Read the run summary, or return one with zero counts if no run has completed."""
    return RunSummary(**(files.read_document(spark, folder.summary) or {}))


def export_top_anomalies(review_df: DataFrame, folder: OutputFolder) -> None:
    """Overwrite the review list with a single ordered CSV file. It holds only the top k rows, so one task suffices."""
    check_replaceable(review_df.sparkSession, folder.top_anomalies)
    review_df.coalesce(1).write.options(**_EXPORT_OPTIONS).csv(
        folder.top_anomalies, mode="overwrite"
    )
    write_schema(review_df.sparkSession, folder.top_anomalies, review_df.schema)


def export_read_options() -> dict[str, str]:
    """Return the CSV reader options that round-trip the exported review list losslessly."""
    options = {**_EXPORT_OPTIONS, "multiLine": True, "nullValue": _NO_NULL_MARKER}
    return {name: str(value) for name, value in options.items()}


def read_top_anomalies(spark: SparkSession, folder: OutputFolder) -> DataFrame:
    """Read the review list with its stored schema, or return an empty DataFrame if no run has completed."""
    schema = read_schema(spark, folder.top_anomalies)
    if schema is None or read_summary(spark, folder).completed_at is None:
        return small_table(
            spark, [], "transaction_id bigint, amount double, anomaly_score double"
        )
    return (
        spark.read.schema(schema)
        .options(**export_read_options())
        .csv(files.escape_glob(folder.top_anomalies))
    )


def read_results(
    spark: SparkSession, output_path: str, limit: int = PREVIEW_ROWS
) -> tuple[RunSummary, DataFrame]:
    """Read a completed run's summary and the top ``limit`` rows of its review list. Missing output is not an error."""
    folder = OutputFolder(output_path)
    return read_summary(spark, folder), rank_review_list(
        read_top_anomalies(spark, folder), limit
    )

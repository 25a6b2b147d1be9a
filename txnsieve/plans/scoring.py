"""Scoring jobs: score a stored clean table and publish the results, or train a model for later uploads."""

from pyspark.sql import DataFrame, SparkSession

from txnsieve.errors import MissingRolesError, NoDataError
from txnsieve.functions.columns import column, has_columns, existing_columns
from txnsieve.model.forest import ForestSettings
from txnsieve.model.scoring import (
    PASSTHROUGH_COLUMNS,
    SCORING_INPUTS,
    ScoringResult,
    run_scoring,
    select_scored_columns,
)
from txnsieve.model.store import SavedModel, load_model, save_model
from txnsieve.operators.cleaning import dedupe_for_columns
from txnsieve.operators.dashboard import top_anomalies
from txnsieve.operators.etl import CleanSettings, canonicalize_rows
from txnsieve.operators.roles import Overrides, infer_roles
from txnsieve.session import tune_shuffle_partitions
from txnsieve.sources import files, outputs
from txnsieve.sources.landing import Source, as_source
from txnsieve.sources.outputs import OutputFolder, RunSummary
from txnsieve.sources.tables import (
    PARTITION_COLUMNS,
    conform_to_table,
    read_table,
    write_table,
)
from txnsieve.workspace import materialize, scratch_scope


def read_for_scoring(
    spark: SparkSession, cleaned: str, label_column: str | None = None
) -> tuple[DataFrame, str]:
    """Return the scoring input columns from a cleaning run's output, along with the source name.

    If a manifest exists, only the columns it lists are read, so a source column that shares a
    feature's name is not mistaken for that feature. Otherwise the table schema is used.
    ``label_column`` is passed through for evaluation and is never used as a feature.
    """
    folder = OutputFolder(cleaned)
    manifest = outputs.read_manifest(spark, folder)
    if manifest is None and files.exists(spark, folder.manifest):
        raise NoDataError(f"the cleaning run in {cleaned} has not finished")
    columns = [
        name for name in SCORING_INPUTS if manifest is None or name in manifest.columns
    ]
    tune_shuffle_partitions(spark, [folder.clean])
    table_df = read_table(spark, folder.clean)
    clean_df = table_df.select(
        *existing_columns(table_df, columns),
        *([column(label_column)] if label_column else []),
    )
    if not has_columns(clean_df, "transaction_id"):
        raise MissingRolesError(["transaction_id"])
    return clean_df, manifest.source_file if manifest else outputs.UNKNOWN_SOURCE


def publish_scores(
    result: ScoringResult,
    source_file: str,
    output: str,
    keep_other_partitions: bool = False,
) -> RunSummary:
    """Write the scored table, the top anomalies, the alert and, last, the run summary."""
    scored_df = result.rows
    spark = result.rows.sparkSession
    folder = OutputFolder(output)
    output_df = select_scored_columns(scored_df)
    if keep_other_partitions:
        output_df = conform_to_table(output_df, folder.scored)
    files.invalidate_document(spark, folder.summary)
    write_table(output_df, folder.scored, PARTITION_COLUMNS, keep_other_partitions)
    outputs.export_top_anomalies(top_anomalies(scored_df), folder)
    summary = outputs.build_run_summary(
        scored_df, source_file, list(result.model.forest.features)
    )
    outputs.write_summary(spark, folder, summary)
    return summary


def score_clean_table(
    spark: SparkSession,
    cleaned: str,
    output: str,
    settings: ForestSettings = ForestSettings(),
    keep_other_partitions: bool = False,
) -> RunSummary:
    """Score the clean table that a cleaning run wrote to ``cleaned``, and publish to ``output``.

    With ``keep_other_partitions``, only partitions that have rows in this run are overwritten.
    If the existing column types are incompatible with this run's, nothing is written.
    The top anomalies and the summary always cover this run only.
    """
    clean_df, source_file = read_for_scoring(spark, cleaned)
    with scratch_scope(spark):
        result = run_scoring(
            clean_df, settings, keep=existing_columns(clean_df, PASSTHROUGH_COLUMNS)
        )
        return publish_scores(result, source_file, output, keep_other_partitions)


def train_model(
    clean_df: DataFrame, model_folder: str, settings: ForestSettings = ForestSettings()
) -> None:
    """Fit a model to stored clean rows and save it."""
    with scratch_scope(clean_df.sparkSession):
        save_model(
            run_scoring(clean_df, settings, keep=()).model, clean_df, model_folder
        )


def score_with_saved_model(
    raw_df: DataFrame,
    saved_model: SavedModel,
    overrides: Overrides = None,
    settings: CleanSettings = CleanSettings(),
) -> DataFrame:
    """Clean raw rows and score them using a saved model's trees, baselines, scale and threshold."""
    deduped_df = dedupe_for_columns(
        canonicalize_rows(raw_df, infer_roles(raw_df, overrides)), SCORING_INPUTS
    )
    return saved_model.score_kept(deduped_df, settings)


def apply_model(
    spark: SparkSession,
    source: Source | str,
    model_folder: str,
    output: str,
    overrides: Overrides = None,
) -> RunSummary:
    """Score a raw source with a saved model instead of fitting one, and publish to ``output``."""
    saved_model = load_model(spark, model_folder)
    with scratch_scope(spark):
        source = as_source(spark, source)
        scored_df = materialize(
            score_with_saved_model(source.rows, saved_model, overrides), "scores"
        )
        return publish_scores(
            ScoringResult(scored_df, saved_model.model), source.name, output
        )

"""Resumable end-to-end pipeline from a landing folder to published results."""

from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from txnsieve.errors import NoDataError
from txnsieve.model.forest import ForestSettings
from txnsieve.operators.etl import CleanSettings
from txnsieve.operators.roles import Overrides, parse_overrides
from txnsieve.operators.validation import validate_dataset
from txnsieve.plans.cleaning import clean_source
from txnsieve.plans.scoring import score_clean_table
from txnsieve.sources import files
from txnsieve.sources.catalog import DEFAULT_DATABASE, register_tables
from txnsieve.sources.landing import as_source, fingerprint
from txnsieve.sources.outputs import (
    Manifest,
    OutputFolder,
    RunSummary,
    read_manifest,
    read_summary,
)
from txnsieve.workspace import scratch_scope


@dataclass(frozen=True)
class RunResult:
    """The outputs of a completed pipeline run."""

    raw_count: int
    manifest: Manifest
    summary: RunSummary
    tables: list[str]


def _validate_and_clean(
    spark: SparkSession,
    landing: str,
    folder: OutputFolder,
    overrides: Overrides,
    settings: CleanSettings,
) -> int:
    """Write the validation results and the clean table, and return the raw row count."""
    with scratch_scope(spark):
        source = as_source(spark, landing)
        readiness = validate_dataset(source.rows, overrides).require()
        files.write_document(spark, folder.validation, asdict(readiness))
        if not clean_source(
            spark, source, folder.root, readiness.roles.columns, settings
        ).clean_count:
            raise NoDataError(
                f"{source.name} has no valid rows; the earlier results were left in place"
            )
    return readiness.records


def process_upload(
    spark: SparkSession,
    landing: str,
    output: str,
    overrides: Overrides = None,
    database: str = DEFAULT_DATABASE,
    cleaning: CleanSettings = CleanSettings(),
    forest: ForestSettings = ForestSettings(),
) -> RunResult:
    """Validate, clean, catalogue and score the files in ``landing``.

    Each stage fully overwrites its output and then records its inputs. A restart with the same
    files and settings skips completed stages, and any change reruns the affected ones.
    """
    folder = OutputFolder(output)
    progress = files.read_document(spark, folder.progress) or {}

    inputs = [fingerprint(spark, landing), parse_overrides(overrides), repr(cleaning)]
    manifest = read_manifest(spark, folder)
    if progress.get("cleaned_from") != inputs or progress.get("manifest") != repr(
        manifest
    ):
        raw_count = _validate_and_clean(spark, landing, folder, overrides, cleaning)
        manifest = read_manifest(spark, folder)
        progress = {
            "cleaned_from": inputs,
            "manifest": repr(manifest),
            "raw_count": raw_count,
        }
        files.write_document(spark, folder.progress, progress)

    summary = read_summary(spark, folder)
    if progress.get("scored_with") != [repr(forest), summary.completed_at]:
        files.invalidate_document(spark, folder.summary)
        register_tables(spark, output, database)
        summary = score_clean_table(spark, output, output, forest)
        files.write_document(
            spark,
            folder.progress,
            {**progress, "scored_with": [repr(forest), summary.completed_at]},
        )

    return RunResult(
        progress["raw_count"],
        manifest,
        summary,
        register_tables(spark, output, database),
    )

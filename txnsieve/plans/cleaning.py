"""Cleaning jobs that turn a source into a partitioned clean table and its manifest."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from txnsieve.errors import NoDataError, SettingError
from txnsieve.operators.audit import rejected_rows
from txnsieve.operators.cleaning import dedupe_for_columns, drop_incomplete
from txnsieve.operators.etl import (
    CleanResult,
    CleanSettings,
    canonicalize_rows,
    add_row_features,
    run_etl,
)
from txnsieve.operators.roles import Overrides, Roles, infer_roles, normalize_columns
from txnsieve.sources import files
from txnsieve.sources.landing import Source, as_source
from txnsieve.sources.outputs import Manifest, OutputFolder, write_manifest
from txnsieve.sources.schemas import conform
from txnsieve.sources.tables import PARTITION_COLUMNS, read_table, write_table
from txnsieve.workspace import scratch_scope

UNIFIED_SCHEMA = """
    source_name string, transaction_id string, amount double, amount_bucket string, transaction_hour int,
    card_masked string, year int, month int, day int, region string
"""

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningReport:
    """The raw and clean row counts of a run, and the roles it used."""

    raw_count: int
    clean_count: int
    roles: Roles


def build_manifest(
    result: CleanResult, source_name: str, source_format: str
) -> Manifest:
    """Build the manifest for a cleaning run."""
    return Manifest(
        source_file=source_name,
        source_format=source_format,
        column_roles=dict(result.roles.columns),
        renamed_columns=result.roles.renamed,
        detected_features=result.roles.features,
        partition_columns=list(PARTITION_COLUMNS),
        record_count=result.count,
    )


def publish_clean(
    result: CleanResult, source_name: str, source_format: str, folder: OutputFolder
) -> None:
    """Overwrite the clean table. The manifest is invalidated first, so it never describes a partial write."""
    spark = result.rows.sparkSession
    files.invalidate_document(spark, folder.manifest)
    write_table(result.rows, folder.clean, PARTITION_COLUMNS)
    write_manifest(spark, folder, build_manifest(result, source_name, source_format))


def clean_source(
    spark: SparkSession,
    source: Source | str,
    output: str,
    overrides: Overrides = None,
    settings: CleanSettings = CleanSettings(),
) -> CleaningReport:
    """Clean a file or landing folder into ``output``, overwriting the existing clean table.

    A source with no valid rows is most likely a bad upload, so in that case the existing table
    is left unchanged.
    """
    folder = OutputFolder(output)
    if not isinstance(source, Source) and files.contains(spark, folder.clean, source):
        raise SettingError(
            f"the source {source} lies in the table that this run would replace"
        )
    with scratch_scope(spark):
        source = as_source(spark, source)
        result = run_etl(source.rows, overrides, settings)
        report = CleaningReport(source.rows.count(), result.count, result.roles)
        log.info(
            "%s: %d raw rows, %d clean rows",
            source.name,
            report.raw_count,
            report.clean_count,
        )
        if result.count:
            publish_clean(result, source.name, source.format, folder)
        else:
            log.warning(
                "%s has no valid rows; nothing was written to %s", source.name, output
            )
    return report


def quarantine_source(
    spark: SparkSession, source: Source | str, output: str, overrides: Overrides = None
) -> DataFrame:
    """Write and return the rows rejected by cleaning, partitioned by reason and with their source column names."""
    folder = OutputFolder(output)
    with scratch_scope(spark):
        raw_df = as_source(spark, source).rows
        normalized_df = normalize_columns(
            raw_df, infer_roles(raw_df, overrides).require()
        )
        rejected_df = rejected_rows(normalized_df)
        raw_names = dict(zip(normalized_df.columns, raw_df.columns))
        write_table(
            rejected_df.toDF(*(raw_names.get(c, c) for c in rejected_df.columns)),
            folder.quarantine,
            ["reason"],
        )
    return read_table(spark, folder.quarantine)


def _clean_to_unified_schema(
    name: str, raw_df: DataFrame, overrides: Overrides
) -> DataFrame | None:
    """Clean a source and conform it to the unified schema, or return None if required roles are missing."""
    schema = StructType.fromDDL(UNIFIED_SCHEMA)
    roles = infer_roles(raw_df, overrides)
    if roles.missing:
        log.error(
            "%s was left out: no column found for %s", name, ", ".join(roles.missing)
        )
        return None
    clean_df = drop_incomplete(
        add_row_features(
            dedupe_for_columns(canonicalize_rows(raw_df, roles), schema.names)
        )
    )
    return conform(clean_df.withColumn("source_name", lit(name)), schema)


def unify_sources(
    spark: SparkSession,
    sources: Mapping[str, Source | str],
    output: str,
    overrides: Mapping[str, Overrides] | None = None,
) -> DataFrame:
    """Clean each named source independently, then write and return their union under the unified schema.

    A source without an ID or amount column is logged and skipped, so that it does not block the others.
    """
    folder, overrides = OutputFolder(output).unified, overrides or {}
    if unknown := sorted(set(overrides) - set(sources)):
        raise SettingError(
            f"overrides are given for unknown sources: {', '.join(unknown)}"
        )
    with scratch_scope(spark):
        dfs = [
            _clean_to_unified_schema(
                name, as_source(spark, sources[name]).rows, overrides.get(name)
            )
            for name in sources
        ]
        valid_dfs = [df for df in dfs if df is not None]
        if not valid_dfs:
            raise NoDataError("none of the sources has both an id and an amount")
        write_table(reduce(DataFrame.union, valid_dfs), folder, PARTITION_COLUMNS)
    return read_table(spark, folder)

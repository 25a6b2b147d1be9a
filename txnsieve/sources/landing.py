"""Load a landing folder of CSV, JSON and Parquet files, detecting formats and schemas automatically."""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import NullType, StringType, StructField, StructType

from txnsieve.errors import NoDataError
from txnsieve.functions.columns import column
from txnsieve.session import run_concurrently, tune_shuffle_partitions
from txnsieve.sources import files
from txnsieve.sources.formats import (
    FORMATS,
    Scan,
    csv_scans,
    format_of,
    json_scans,
    parquet_scans,
)
from txnsieve.sources.literals import small_table
from txnsieve.sources.schemas import common_schema, conform
from txnsieve.workspace import materialize


@dataclass(frozen=True)
class Source:
    """Raw input rows, with the source name and format recorded in the manifest."""

    rows: DataFrame
    name: str
    format: str = "parquet"
    parses_text: bool = False

    def parsed_once(self) -> "Source":
        """Materialize text input as Parquet for multi-pass jobs, since text formats are not columnar."""
        return (
            replace(self, rows=materialize(self.rows, "parsed"), parses_text=False)
            if self.parses_text
            else self
        )


def list_data_files(spark: SparkSession, path: str) -> list[files.FileEntry]:
    """List the data files directly in a folder, or the single file at ``path``.

    A folder with a data file extension, as written by Spark, counts as one file.
    """
    if format_of(files.basename(path)) and files.exists(spark, path):
        return [files.get_entry(spark, path)]
    data_files = [
        entry for entry in files.list_entries(spark, path) if format_of(entry.name)
    ]
    if not data_files:
        raise NoDataError(f"there is no data file ({', '.join(FORMATS)}) at {path}")
    return data_files


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a digest that changes when a data file is added, removed or replaced."""
    listing = [
        (
            entry.path,
            files.total_size(spark, entry.path) if entry.is_folder else entry.size,
            entry.modified,
        )
        for entry in list_data_files(spark, path)
    ]
    return hashlib.sha256(repr(listing).encode()).hexdigest()


def _plan_scans(spark: SparkSession, entries: Sequence[files.FileEntry]) -> list[Scan]:
    scans = []
    for file_format, build_scans in {
        "parquet": parquet_scans,
        "csv": csv_scans,
        "json": json_scans,
    }.items():
        if paths := [
            entry.path for entry in entries if format_of(entry.name) == file_format
        ]:
            scans += build_scans(spark, paths)
    return scans


def _read_with_schema(
    spark: SparkSession, scan: Scan, inferred_df: DataFrame, target_schema: StructType
) -> DataFrame:
    """Conform a scan to the target schema, reading string columns as strings to preserve their formatting."""
    string_columns = {
        field.name.lower()
        for field in target_schema
        if isinstance(field.dataType, StringType)
    }
    fields = [
        StructField(
            f.name, StringType() if f.name.lower() in string_columns else f.dataType
        )
        for f in inferred_df.schema
    ]
    needs_reread = scan.format != "parquet" and fields != inferred_df.schema.fields
    return conform(
        scan.read(spark, StructType(fields)) if needs_reread else inferred_df,
        target_schema,
    )


def _observed_schema(df: DataFrame, non_string_columns: set[str]) -> StructType:
    """Return the schema with NullType for all-null string columns that have a non-string type in other files."""
    candidates = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and name.lower() in non_string_columns
    ]
    counts = (
        df.agg(*(F.count(column(name)) for name in candidates)).first()
        if candidates
        else ()
    )
    null_columns = {name for name, count in zip(candidates, counts) if not count}
    return StructType(
        [
            StructField(f.name, NullType() if f.name in null_columns else f.dataType)
            for f in df.schema
        ]
    )


def _read_inferred(spark: SparkSession, scans: Sequence[Scan]) -> dict[Scan, DataFrame]:
    """Conform all readable scans to a merged schema, using the column order of the scan with the most columns."""
    dfs = run_concurrently(spark, lambda scan: scan.read(spark), scans)
    dfs_by_scan = {scan: df for scan, df in zip(scans, dfs) if df.columns}
    non_string_columns = {
        name.lower()
        for df in dfs_by_scan.values()
        for name, dtype in df.dtypes
        if dtype != "string"
    }
    schemas = run_concurrently(
        spark,
        lambda df: _observed_schema(df, non_string_columns),
        list(dfs_by_scan.values()),
    )
    target_schema = common_schema(sorted(schemas, key=len, reverse=True))
    return {
        scan: _read_with_schema(spark, scan, df, target_schema)
        for scan, df in dfs_by_scan.items()
    }


def read_source(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    format_column: str | None = None,
) -> Source:
    """Read a data file, or all data files directly in a folder, into one DataFrame.

    Formats are detected by extension, and files are unioned by column name. Column order is preserved,
    since role inference depends on it. Unless ``schema`` is given, types are inferred, which costs an
    extra pass over text files. ``format_column`` names an optional column holding each row's source format.
    """
    tune_shuffle_partitions(spark, [path])
    return read_files(spark, list_data_files(spark, path), path, schema, format_column)


def read_files(
    spark: SparkSession,
    entries: Sequence[files.FileEntry],
    path: str,
    schema: StructType | None = None,
    format_column: str | None = None,
) -> Source:
    """Read a subset of the data files at ``path``. See :func:`read_source`."""
    scans = _plan_scans(spark, entries)
    if schema is None:
        dfs_by_scan = _read_inferred(spark, scans)
    else:
        dfs = run_concurrently(
            spark,
            lambda scan: conform(scan.read_without_inference(spark, schema), schema),
            scans,
        )
        dfs_by_scan = dict(zip(scans, dfs)) or {
            Scan("parquet", ()): small_table(spark, [], schema.toDDL())
        }
    if not dfs_by_scan:
        raise NoDataError(f"the data files at {path} are empty or unreadable")
    if format_column:
        dfs_by_scan = {
            scan: df.withColumn(format_column, lit(scan.format))
            for scan, df in dfs_by_scan.items()
        }
    name = entries[0].name if len(entries) == 1 else files.basename(path)
    formats = sorted({format_of(entry.name) for entry in entries})
    return Source(
        reduce(DataFrame.union, dfs_by_scan.values()),
        name,
        ",".join(formats),
        formats != ["parquet"],
    )


def as_source(spark: SparkSession, source: Source | str) -> Source:
    """Resolve a job's input, either a path or an already loaded source, to a :class:`Source`.

    Text input is materialized in the shared folder, so call this inside the job's ``scratch_scope``.
    """
    return (
        source if isinstance(source, Source) else read_source(spark, source)
    ).parsed_once()

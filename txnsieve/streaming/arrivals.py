"""Ingest data that has arrived since the last run, exactly once.

Input comes from any Structured Streaming source or from a watched folder. Each call processes the
available data and returns, so trigger it from an upload notification or a schedule. Calling it again
after an interruption resumes processing.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from txnsieve.errors import SettingError
from txnsieve.operators.roles import Overrides, infer_roles
from txnsieve.plans.journal import Journal
from txnsieve.sources import files
from txnsieve.sources.formats import FORMATS, format_of
from txnsieve.sources.landing import read_files
from txnsieve.sources.literals import small_table
from txnsieve.sources.outputs import OutputFolder
from txnsieve.workspace import scratch_scope

_ARRIVAL_BATCH = "arrival_batch"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WatchedFolder:
    """A folder of data files, with columns matched by name and formats inferred from file extensions.

    Spark's file stream source supports one format, matches CSV columns by position and never rereads a
    file name. New files are therefore detected by comparing listings and loaded with the batch readers.
    """

    spark: SparkSession
    path: str
    schema: StructType
    formats: frozenset[str]

    def list_files(self) -> list[files.FileEntry]:
        """List the data files currently in the folder. A subfolder with a data file extension counts as one file."""
        entries = [
            entry
            for entry in files.list_entries(self.spark, self.path)
            if format_of(entry.name) in self.formats
        ]
        return [
            (
                replace(entry, size=files.total_size(self.spark, entry.path))
                if entry.is_folder
                else entry
            )
            for entry in entries
        ]


Arrivals = DataFrame | WatchedFolder


def watch_folder(
    spark: SparkSession,
    landing_path: str,
    schema: StructType | str,
    file_format: str | None = None,
) -> WatchedFolder:
    """Watch a folder for data files with the given schema, optionally restricted to one format."""
    if file_format not in (None, *FORMATS.values()):
        raise SettingError(f"cannot watch for files of format {file_format}")
    parsed_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return WatchedFolder(
        spark,
        landing_path,
        parsed_schema,
        frozenset([file_format] if file_format else FORMATS.values()),
    )


def parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Stream the Parquet files that another job appends to a folder."""
    return spark.readStream.schema(schema).options(**options).parquet(path)


def write_available_rows(
    stream: DataFrame, table_path: str, checkpoint: str, partition_by: Sequence[str]
) -> DataFrame:
    """Append all available rows to a Parquet table, and return the table's committed rows.

    The file sink's metadata log makes the append exactly-once: files from an interrupted batch are never read.
    """
    writer = stream.writeStream.format("parquet").option(
        "checkpointLocation", checkpoint
    )
    writer.partitionBy(*partition_by).trigger(availableNow=True).start(
        table_path
    ).awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(table_path)


def _ingest_stream(stream: DataFrame, journal: Journal, folder: OutputFolder) -> None:
    """Stage the available rows and append them to the journal.

    Staged rows use the next delivery number as their batch id. Restarts reuse that id until the
    delivery is committed, so rows staged before an interruption are included in the same batch.
    """
    batch_id = journal.deliveries + 1
    tagged_df = stream.withColumn(_ARRIVAL_BATCH, lit(batch_id))
    staged_df = write_available_rows(
        tagged_df,
        files.join(folder.state, "staged"),
        folder.stream_checkpoint,
        [_ARRIVAL_BATCH],
    )
    batch_df = staged_df.filter(col(_ARRIVAL_BATCH) == batch_id).drop(_ARRIVAL_BATCH)
    if not batch_df.isEmpty():
        journal.append(batch_df)


def _ingest_files(source: WatchedFolder, journal: Journal) -> None:
    """Append new files to the journal, or reload the whole folder if an ingested file has changed.

    A full reload needs every previously ingested file. Once some are archived, a modified file's rows
    are appended alongside those of its earlier version.
    """
    all_files = source.list_files()
    ingested_versions = journal.files_taken()
    pending_files = [
        entry
        for entry in all_files
        if ingested_versions.get(entry.name) != entry.version
    ]
    modified_names = [
        entry.name for entry in pending_files if entry.name in ingested_versions
    ]
    full_reload = (
        bool(modified_names)
        and journal.holds_only_files
        and set(ingested_versions) <= {entry.name for entry in all_files}
    )
    if modified_names and not full_reload:
        log.warning(
            "%s: earlier rows stay beside the new ones, as not all arrivals are in the folder",
            modified_names,
        )
    if entries := all_files if full_reload else pending_files:
        with scratch_scope(source.spark):
            batch_df = (
                read_files(source.spark, entries, source.path, source.schema)
                .parsed_once()
                .rows
            )
            journal.append(
                batch_df, {entry.name: entry.version for entry in entries}, full_reload
            )


def merge_arrivals(
    source: Arrivals,
    output: str,
    overrides: Overrides = None,
    required_roles: Sequence[str] = (),
) -> Journal:
    """Merge new data into the journal. ``required_roles`` lists the roles needed in addition to id and amount."""
    is_folder = isinstance(source, WatchedFolder)
    schema = source.schema
    folder = OutputFolder(output)
    spark = source.spark if is_folder else source.sparkSession
    roles = infer_roles(
        small_table(spark, [], schema.toDDL()), overrides, probe=False
    ).require(*required_roles)
    journal = Journal.open(spark, folder.state) or Journal.start(
        spark, folder.state, schema, roles
    )
    if (journal.roles.columns, journal.schema.simpleString()) != (
        roles.columns,
        schema.simpleString(),
    ):
        raise SettingError(
            f"{output} was started with another schema or other roles; use a new output folder"
        )
    if is_folder:
        _ingest_files(source, journal)
    else:
        _ingest_stream(source, journal, folder)
    return journal

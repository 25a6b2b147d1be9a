"""Keep a clean table up to date as files of any format arrive and corrected files replace earlier ones.

A newer upload of a file name retracts all records of the older one, and a retracted id falls back to
its best remaining duplicate. Every record is therefore parsed once and staged with its upload id, whereas
the journal used by the other streams keeps only the best record per id. A refresh cleans the records
of the current uploads.

Staged records contain full card numbers, as the landing folder does, and need the same protection.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    sort_array,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from txnsieve.errors import SettingError
from txnsieve.operators.etl import CleanSettings, clean_with_roles
from txnsieve.operators.roles import Overrides, infer_roles
from txnsieve.plans.cleaning import publish_clean
from txnsieve.session import tune_shuffle_partitions
from txnsieve.sources import files
from txnsieve.sources.catalog import DEFAULT_DATABASE, register_tables
from txnsieve.sources.outputs import OutputFolder, read_manifest
from txnsieve.streaming.arrivals import write_available_rows, watch_folder
from txnsieve.uploads.discovery import (
    file_format,
    read_files_as_uploads,
    materialize_ready_ids,
)
from txnsieve.uploads.records import read_records_with_schema
from txnsieve.workspace import scratch_scope

_UPLOAD_COLUMNS = ("upload_id", "file_name", "uploaded_at")


def _staged_rows(
    uploads_df: DataFrame, schema: StructType, folder: OutputFolder
) -> DataFrame:
    """Return one row per upload, including empty or malformed ones, plus one row per record."""
    spark = uploads_df.sparkSession
    metadata_path = files.join(folder.state, "records.json")
    metadata = {"schema": schema.simpleString(), "is_stream": uploads_df.isStreaming}
    if (files.read_document(spark, metadata_path) or metadata) != metadata:
        raise SettingError(
            f"{folder.root} was started with another schema or source; use a new output folder"
        )
    files.write_document(spark, metadata_path, metadata)
    staged_df = uploads_df.select(*_UPLOAD_COLUMNS).unionByName(
        read_records_with_schema(uploads_df, schema), allowMissingColumns=True
    )
    return staged_df.withColumn(
        "part", when(col("file_name").isNull(), "records").otherwise("uploads")
    )


def _refresh(
    staged_df: DataFrame,
    folder: OutputFolder,
    source_name: str,
    overrides: Overrides,
    database: str,
    settings: CleanSettings,
) -> None:
    """Publish the clean table from the current uploads, unless it is already up to date."""
    spark = staged_df.sparkSession
    uploads_df = staged_df.filter(col("part") == "uploads").select(*_UPLOAD_COLUMNS)
    roles = infer_roles(staged_df.select("record.*"), overrides, probe=False).require()
    upload_count, formats = uploads_df.agg(
        count("*"), sort_array(collect_set(file_format()))
    ).first()
    progress = {"uploads": upload_count, "made_with": repr((roles.columns, settings))}
    if (
        files.read_document(spark, folder.progress) != progress
        or read_manifest(spark, folder) is None
    ):
        tune_shuffle_partitions(spark, [folder.state])
        with scratch_scope(spark):
            records_df = staged_df.filter(col("part") == "records").join(
                materialize_ready_ids(uploads_df), "upload_id", "left_semi"
            )
            cleaned = clean_with_roles(records_df.select("record.*"), roles, settings)
            publish_clean(cleaned, source_name, ",".join(formats), folder)
        files.write_document(spark, folder.progress, progress)
    register_tables(spark, folder.root, database)


def ingest_upload_stream(
    uploads_df: DataFrame,
    schema: StructType,
    output: str,
    overrides: Overrides = None,
    database: str = DEFAULT_DATABASE,
    settings: CleanSettings = CleanSettings(),
) -> None:
    """Ingest a stream of uploads exactly once, and refresh the clean table, manifest and catalog entry.

    The current upload for a file name depends only on ``uploaded_at``, so uploads may arrive out of order.
    """
    folder = OutputFolder(output)
    staged_df = _staged_rows(uploads_df, schema, folder)
    staged_df = write_available_rows(
        staged_df,
        files.join(folder.state, "records"),
        folder.stream_checkpoint,
        ["part"],
    )
    _refresh(staged_df, folder, "uploads", overrides, database, settings)


def ingest_landing_folder(
    spark: SparkSession,
    landing_path: str,
    schema: StructType | str,
    output: str,
    overrides: Overrides = None,
    database: str = DEFAULT_DATABASE,
    settings: CleanSettings = CleanSettings(),
) -> None:
    """Ingest a folder's top-level files like ``ingest_upload_stream``, inferring formats from extensions.

    A file whose size or modification time has changed since it was last read counts as a new upload.
    Removing a file does not retract its records, so old files can be archived. A delivery is committed
    once its commit log entry is written; an interrupted delivery is staged again on the next run.
    """
    folder = OutputFolder(output)
    source = watch_folder(spark, landing_path, schema)
    commits_path, records_path = (
        files.join(folder.state, name) for name in ("deliveries", "records")
    )
    ingested_versions, delivery_dirs = {}, []
    while commit := files.read_document(
        spark, files.join(commits_path, str(len(delivery_dirs)))
    ):
        ingested_versions |= commit["files"]
        delivery_dirs.append(commit["folder"])

    if pending_files := [
        entry
        for entry in source.list_files()
        if not entry.is_folder and ingested_versions.get(entry.name) != entry.version
    ]:
        commit = {
            "folder": f"delivery={uuid.uuid4()}",
            "files": {entry.name: entry.version for entry in pending_files},
        }
        batch_id = lit(len(delivery_dirs))
        metadata_columns = {
            "upload_id": xxhash64("file_name", batch_id),
            "uploaded_at": batch_id,
        }
        batch_df = _staged_rows(
            read_files_as_uploads(spark, pending_files).withColumns(metadata_columns),
            source.schema,
            folder,
        )
        batch_df.write.parquet(
            files.join(records_path, commit["folder"]), partitionBy="part"
        )
        files.write_document(
            spark, files.join(commits_path, str(len(delivery_dirs))), commit
        )
        delivery_dirs.append(commit["folder"])
    if delivery_dirs:
        paths = [
            files.escape_glob(files.join(records_path, delivery_dir))
            for delivery_dir in delivery_dirs
        ]
        staged_df = spark.read.option("basePath", records_path).parquet(*paths)
        _refresh(
            staged_df,
            folder,
            files.basename(landing_path),
            overrides,
            database,
            settings,
        )

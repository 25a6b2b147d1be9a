"""Identify which uploads are the current data files in the landing folder."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    create_map,
    lit,
    lower,
    make_valid_utf8,
    max_by,
    octet_length,
    struct,
    substr,
    substring_index,
    try_element_at,
    when,
    xxhash64,
)

from txnsieve.functions.parsing import to_utc_ntz
from txnsieve.operators.joins import broadcast_if_small
from txnsieve.sources import files
from txnsieve.sources.formats import FORMATS
from txnsieve.sources.literals import small_table
from txnsieve.workspace import materialize


def file_format() -> Column:
    """Infer the format from the extension of ``file_name``; sender-provided content types are not trusted."""
    format_map = create_map(*(lit(text) for pair in FORMATS.items() for text in pair))
    extension = when(
        col("file_name").contains("."), lower(substring_index("file_name", ".", -1))
    )
    return try_element_at(format_map, extension)


def join_parquet_contents(uploads_df: DataFrame, contents_df: DataFrame) -> DataFrame:
    """Join ``content`` to the Parquet uploads on ``upload_id``, without shuffling the bodies of other uploads."""
    is_parquet = file_format().eqNullSafe("parquet")
    parquet_df = uploads_df.filter(is_parquet).join(
        contents_df.select("upload_id", "content").hint("merge"), "upload_id", "left"
    )
    return uploads_df.filter(~is_parquet).unionByName(
        parquet_df, allowMissingColumns=True
    )


def _body_and_content_columns() -> list[Column]:
    """Return a file's bytes as ``body`` for CSV or JSON, and as ``content`` for Parquet."""
    return [
        when(
            file_format().isin("csv", "json"),
            make_valid_utf8(col("content").cast("string")),
        ).alias("body"),
        when(file_format() == "parquet", col("content")).alias("content"),
    ]


def read_uploads_from_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or all non-empty files under a folder, as a table of uploads. Ids are hashes of the file names."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(files.escape_glob(path))
    )
    relative_path = substr(
        "path", lit(len(files.join(files.qualify_path(spark, path), "")) + 1)
    )
    file_name = when(relative_path != "", relative_path).otherwise(files.basename(path))
    return files_df.withColumn("file_name", file_name).select(
        xxhash64("file_name").alias("upload_id"),
        "file_name",
        to_utc_ntz(col("modificationTime")).alias("uploaded_at"),
        *_body_and_content_columns(),
    )


def read_files_as_uploads(
    spark: SparkSession, entries: Sequence[files.FileEntry]
) -> DataFrame:
    """Read the ``file_name``, ``body`` and ``content`` of the given files, including empty ones."""
    files_df = small_table(
        spark,
        [(entry.name, None) for entry in entries if not entry.size],
        "file_name string, content binary",
    )
    if paths := [files.escape_glob(entry.path) for entry in entries if entry.size]:
        non_empty_df = spark.read.format("binaryFile").load(paths)
        files_df = files_df.union(
            non_empty_df.select(substring_index("path", "/", -1), "content")
        )
    return files_df.select("file_name", *_body_and_content_columns())


def _with_status(uploads_df: DataFrame) -> DataFrame:
    """Add a ``status`` column. The latest upload per file name is joined back by id to avoid skew on common names."""
    latest_id = max_by("upload_id", struct("uploaded_at", "upload_id")).alias(
        "upload_id"
    )
    latest_df = (
        uploads_df.groupBy("file_name")
        .agg(latest_id)
        .select("upload_id", lit(True).alias("is_latest"))
    )
    status = (
        when(col("file_name").contains("/"), "nested")
        .when(file_format().isNull(), "unsupported")
        .when(col("is_latest").isNull(), "replaced")
        .otherwise("ready")
    )
    return uploads_df.join(latest_df, "upload_id", "left").withColumn("status", status)


def discover_uploads(uploads_df: DataFrame) -> DataFrame:
    """Return each upload with its format and status: nested, unsupported, replaced by a later upload, or ready."""
    status_df = _with_status(
        uploads_df.withColumn("body_bytes", octet_length("body").cast("bigint"))
    )
    return status_df.select(
        "upload_id",
        "file_name",
        file_format().alias("file_format"),
        "status",
        "body_bytes",
    )


def materialize_ready_ids(uploads_df: DataFrame) -> DataFrame:
    """Materialize the ids of ready uploads, adding a broadcast hint if the result is small."""
    ready_ids_df = (
        _with_status(uploads_df).filter(col("status") == "ready").select("upload_id")
    )
    return broadcast_if_small(materialize(ready_ids_df, "ready"))


def filter_ready_uploads(uploads_df: DataFrame) -> DataFrame:
    """Return the uploads whose status is ready, keeping all columns."""
    return uploads_df.join(materialize_ready_ids(uploads_df), "upload_id", "left_semi")

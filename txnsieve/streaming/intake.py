"""Ingest a stream of uploaded files: stage their records once and dead-letter the unusable files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, get, transform, when

from txnsieve.sources import files
from txnsieve.sources.outputs import OutputFolder
from txnsieve.streaming.arrivals import write_available_rows
from txnsieve.uploads.discovery import file_format
from txnsieve.uploads.records import explode_records, read_text_blocks

DEAD_LETTER_STATUSES = ("unsupported", "no_records")


def _intake_rows(uploads_df: DataFrame) -> DataFrame:
    """Return one row per record with its column ``names`` and ``values``, plus one per upload without records."""
    records_df = explode_records(read_text_blocks(uploads_df), keep_empty_files=True)
    member_names = transform(
        "record.places", lambda position: get("columns", position - 1)
    )
    parsed_df = records_df.select(
        "upload_id",
        when(col("record_no").isNull(), "no_records")
        .otherwise("staged")
        .alias("status"),
        "record_no",
        coalesce(member_names, F.slice("columns", 1, array_size("record.texts"))).alias(
            "names"
        ),
        col("record.texts").alias("values"),
    )
    status = when(file_format().isNull(), "unsupported").when(
        file_format() == "parquet", "binary"
    )
    unparsed_df = uploads_df.select("upload_id", status.alias("status")).dropna(
        subset="status"
    )
    return parsed_df.unionByName(unparsed_df, allowMissingColumns=True)


def ingest_uploads(uploads_df: DataFrame, output: str) -> DataFrame:
    """Process the available uploads, and return the status and record count of every upload so far.

    One streaming query parses each body once into the staging table, which is partitioned by status.
    A second reads that table and records the unusable uploads in the dead-letter folder.
    """
    folder = OutputFolder(output)
    intake_df = _intake_rows(uploads_df)
    staged_df = write_available_rows(
        intake_df, folder.staging, files.join(folder.state, "staging"), ["status"]
    )
    staged_stream = uploads_df.sparkSession.readStream.schema(intake_df.schema).parquet(
        folder.staging
    )
    dead_letter_df = staged_stream.filter(
        col("status").isin(*DEAD_LETTER_STATUSES)
    ).select("upload_id", "status")
    write_available_rows(
        dead_letter_df,
        folder.dead_letters,
        files.join(folder.state, "dead_letters"),
        ["status"],
    )
    return staged_df.groupBy("upload_id", "status").agg(
        count("record_no").alias("staged_records")
    )

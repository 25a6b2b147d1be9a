"""Cleaning and scoring jobs for a table of uploaded files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, get
from pyspark.sql.types import StructType

from txnsieve.errors import NoDataError
from txnsieve.model.forest import ForestSettings
from txnsieve.operators.roles import DATE_REGION_COLUMNS, ROLES, Overrides
from txnsieve.plans.cleaning import CleaningReport, clean_source
from txnsieve.session import tune_shuffle_partitions
from txnsieve.sources import files
from txnsieve.sources.landing import Source
from txnsieve.sources.outputs import OutputFolder
from txnsieve.sources.tables import (
    PARTITION_COLUMNS,
    check_replaceable,
    read_schema,
    read_table,
    write_schema,
    write_table,
)
from txnsieve.uploads.cleaning import clean_each_upload, build_upload_manifests
from txnsieve.uploads.discovery import file_format, filter_ready_uploads
from txnsieve.uploads.records import read_records_with_schema
from txnsieve.uploads.scoring import (
    score_each_upload,
    top_anomalies_per_upload,
    build_upload_summaries,
)
from txnsieve.workspace import materialize, scratch_scope

# Decimals can have arbitrary precision, so they are returned as strings.
_SQL_TYPES = {
    "bigint": "bigint",
    "double": "double",
    "decimal": "string",
    "timestamp": "timestamp_ntz",
    "string": "string",
}


def clean_uploads_together(
    uploads_df: DataFrame,
    schema: StructType,
    output: str,
    overrides: Overrides = None,
    name: str = "uploads",
) -> CleaningReport:
    """Read the current uploads with a shared schema and clean them into one table."""
    spark = uploads_df.sparkSession
    with scratch_scope(spark):
        ready_df = filter_ready_uploads(uploads_df)
        formats = set(ready_df.agg(collect_set(file_format())).first()[0])
        if "content" not in uploads_df.columns:
            formats.discard("parquet")
        if not formats:
            raise NoDataError(f"{name} holds no current data file")
        raw_df = materialize(
            read_records_with_schema(ready_df, schema).select("record.*"), "records"
        )
        return clean_source(
            spark, Source(raw_df, name, ",".join(sorted(formats))), output, overrides
        )


def clean_uploads_separately(uploads_df: DataFrame, output: str) -> None:
    """Clean each upload using its own types and roles, and write its clean table and manifest.

    Most uploads have only a few rows, so a folder per upload would cause a small files problem.
    Instead, the tables share one partitioned dataset, sorted by ``upload_id``, and the manifests share
    one JSON dataset. :func:`read_upload_table` restores an upload's table with its own schema.
    """
    spark = uploads_df.sparkSession
    folder = OutputFolder(output)
    with scratch_scope(spark):
        cleaned = clean_each_upload(uploads_df)
        write_table(
            cleaned.rows, folder.clean, PARTITION_COLUMNS, sort_by=["upload_id"]
        )
        _write_documents(
            build_upload_manifests(
                uploads_df, cleaned.layouts, read_table(spark, folder.clean)
            ),
            folder.manifests,
        )


def score_uploads_separately(
    spark: SparkSession,
    cleaned: str,
    output: str,
    settings: ForestSettings = ForestSettings(),
) -> None:
    """Score each upload written by :func:`clean_uploads_separately` with its own forest.

    The scored rows and the top anomalies are stored like the clean rows, sorted by ``upload_id``.
    The summaries are written last, as one JSON dataset.
    """
    folder = OutputFolder(output)
    manifests_df = read_upload_manifests(spark, cleaned)
    tune_shuffle_partitions(spark, [OutputFolder(cleaned).clean])
    with scratch_scope(spark):
        scored_df = score_each_upload(
            read_table(spark, OutputFolder(cleaned).clean), manifests_df, settings
        )
        write_table(scored_df, folder.scored, PARTITION_COLUMNS, sort_by=["upload_id"])
    scored_df = read_table(spark, folder.scored)
    write_table(
        top_anomalies_per_upload(scored_df),
        folder.top_per_upload,
        sort_by=["upload_id", "rank_no"],
    )
    _write_documents(build_upload_summaries(scored_df, manifests_df), folder.summaries)


def _write_documents(df: DataFrame, folder: str) -> None:
    check_replaceable(df.sparkSession, folder)
    df.write.json(folder, mode="overwrite")
    write_schema(df.sparkSession, folder, df.schema)


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    schema = read_schema(spark, folder)
    if schema is None:
        raise NoDataError(f"no finished run has left anything in {folder}")
    return spark.read.schema(schema).json(files.escape_glob(folder))


def read_upload_manifests(spark: SparkSession, output: str) -> DataFrame:
    """Read the manifests written by :func:`clean_uploads_separately`."""
    return _read_documents(spark, OutputFolder(output).manifests)


def read_upload_summaries(spark: SparkSession, output: str) -> DataFrame:
    """Read the summaries written by :func:`score_uploads_separately`."""
    return _read_documents(spark, OutputFolder(output).summaries)


def read_upload_table(spark: SparkSession, output: str, upload_id: int) -> DataFrame:
    """Read one upload's clean table, with the columns, types and features listed in its manifest."""
    upload_filter = col("upload_id") == upload_id
    manifest = read_upload_manifests(spark, output).filter(upload_filter).first()
    if manifest is None or not manifest.record_count:
        raise NoDataError(f"upload {upload_id} has no clean table")

    role_types = {
        role: _SQL_TYPES[type_name]
        for role, type_name in manifest.role_types.items()
        if role != "card_number"
    }
    role_types["amount"] = "double"
    if manifest.role_types.get("timestamp") == "string":
        role_types["timestamp"] = "timestamp_ntz"
    role_columns = [
        col(role).cast(role_types[role]) for role in ROLES if role in role_types
    ]
    other_columns = [
        get("other_values", index).cast(_SQL_TYPES[field["type"]]).alias(field["name"])
        for index, field in enumerate(manifest.other_columns)
        if field["name"].lower() not in manifest.detected_features
    ]
    clean_df = read_table(spark, OutputFolder(output).clean).filter(upload_filter)
    return clean_df.select(
        *role_columns, *other_columns, *manifest.detected_features, *DATE_REGION_COLUMNS
    )

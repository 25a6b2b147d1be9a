"""Queries for landing folder uploads: discovery, parsing, schema inference, validation and cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, to_json
from pyspark.sql.types import StructType

from txnsieve.plans.uploads import (
    clean_uploads_separately,
    clean_uploads_together,
    read_upload_manifests,
    score_uploads_separately,
)
from txnsieve.queries.cleaning import stored_columns
from txnsieve.queries.feeds import (
    DECIMAL_PATTERN_SQL,
    UPLOAD_CONTENTS,
    UPLOADS,
    read_feed,
)
from txnsieve.sources.outputs import OutputFolder
from txnsieve.sources.tables import read_table
from txnsieve.uploads import discovery, layouts, records
from txnsieve.workspace import new_folder_path

CARD_SCHEMA = """
    transactionid bigint, isfraud bigint, transactiondt bigint, transactionamt double, productcd string,
    card1 bigint, addr1 bigint, addr2 bigint
"""


def read_uploads_with_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploads and join the binary contents of the Parquet files."""
    return discovery.join_parquet_contents(
        read_feed(spark, data_dir, UPLOADS), read_feed(spark, data_dir, UPLOAD_CONTENTS)
    )


def discover_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's file format and status: ready, replaced, nested or unsupported."""
    return discovery.discover_uploads(read_feed(spark, data_dir, UPLOADS))


UPLOAD_STATUS_SQL = rf"""
SELECT upload_id, file_name,
       CASE lower(regexp_extract(file_name, '\.([^.]*)$', 1))
            WHEN 'csv' THEN 'csv' WHEN 'json' THEN 'json' WHEN 'parquet' THEN 'parquet' WHEN 'pq' THEN 'parquet'
       END AS file_format,
       CASE WHEN contains(file_name, '/') THEN 'nested' WHEN file_format IS NULL THEN 'unsupported'
            WHEN row_number() OVER (PARTITION BY file_name ORDER BY uploaded_at DESC, upload_id DESC) > 1
            THEN 'replaced' ELSE 'ready' END AS status,
       strlen(body) AS body_bytes
FROM {UPLOADS}
"""


def read_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each CSV upload using its own header and return one row per field."""
    return records.read_csv_uploads(read_feed(spark, data_dir, UPLOADS))


# Defines the CTE csv_cells: one row per field of the CSV uploads, with the header as record 0.
CSV_CELLS_SQL = rf"""
csv_bodies AS (
    SELECT upload_id,
           list_filter(string_split_regex(regexp_replace(body, '^\x{{FEFF}}', ''), '\r?\n'), lambda l: l <> '') AS lines
    FROM {UPLOADS} WHERE lower(file_name) LIKE '%.csv'
), csv_lines AS (
    SELECT upload_id, record_no, [
        if(regexp_full_match(field, '"([^"]|"")*"'), replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM (SELECT upload_id, unnest(lines) AS line, unnest(range(len(lines)))::INT AS record_no FROM csv_bodies)
), csv_cells AS (
    SELECT upload_id, record_no, column_no, column_name, nullif(fields[column_no], '') AS field_value
    FROM csv_lines JOIN (
        SELECT upload_id, unnest(fields) AS column_name, generate_subscripts(fields, 1)::INT AS column_no
        FROM csv_lines WHERE record_no = 0
    ) USING (upload_id)
)"""
CSV_FIELDS_SQL = f"WITH {CSV_CELLS_SQL} FROM csv_cells WHERE record_no > 0"


def read_json_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON uploads and return the fields of every record."""
    return records.read_json_uploads(read_feed(spark, data_dir, UPLOADS))


def read_parquet_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all values from each Parquet upload using its own schema."""
    return records.read_parquet_uploads(read_uploads_with_contents(spark, data_dir))


def infer_upload_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV upload."""
    return layouts.infer_upload_schemas(read_feed(spark, data_dir, UPLOADS))


CSV_COLUMN_TYPES_SQL = rf"""
WITH {CSV_CELLS_SQL}
SELECT upload_id, column_no, column_name,
       CASE count(v)
            WHEN 0 THEN 'string'
            WHEN count(TRY_CAST(v AS BIGINT)) FILTER (regexp_full_match(v, '[+-]?\d+')) THEN 'bigint'
            WHEN count(v) FILTER (regexp_full_match(v, {DECIMAL_PATTERN_SQL})) THEN 'double'
            WHEN count(TRY_CAST(v AS TIMESTAMP)) FILTER (
                regexp_full_match(v, '\d{{4}}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')) THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       count(v) AS filled_values
FROM (SELECT *, if(record_no > 0, field_value, NULL) AS v FROM csv_cells) GROUP BY upload_id, column_no, column_name
"""


def normalize_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the records of all uploads to canonical ID, amount and time columns."""
    return layouts.normalize_uploads(read_feed(spark, data_dir, UPLOADS))


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each upload has the ID and amount columns required for cleaning."""
    return layouts.validate_uploads(read_feed(spark, data_dir, UPLOADS))


def etl_landing_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the current uploads with the card schema as one batch, writing a single table."""
    folder = OutputFolder(new_folder_path(spark, UPLOADS))
    input_schema = StructType.fromDDL(CARD_SCHEMA)
    clean_uploads_together(
        read_feed(spark, data_dir, UPLOADS),
        input_schema,
        folder.root,
        {"product_code": "productcd"},
    )
    output_schema = """
        transaction_id bigint, isfraud int, amount double, product_code string,
        transaction_hour int, txn_velocity bigint
    """
    return stored_columns(spark, folder.clean, output_schema)


def etl_each_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each upload using its own schema and column roles, and return the stored rows."""
    folder = OutputFolder(new_folder_path(spark, UPLOADS))
    clean_uploads_separately(read_uploads_with_contents(spark, data_dir), folder.root)
    return read_table(spark, folder.clean).withColumn(
        "other_values", to_json("other_values")
    )


def upload_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each upload and return its stored manifest: outcome, roles, types, features and row counts."""
    output_path = new_folder_path(spark, UPLOADS)
    clean_uploads_separately(read_uploads_with_contents(spark, data_dir), output_path)
    nested_columns = (
        "column_roles",
        "role_types",
        "other_columns",
        "detected_features",
    )
    return read_upload_manifests(spark, output_path).withColumns(
        {name: to_json(name) for name in nested_columns}
    )


def score_each_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each upload, score it with its own isolation forest, and return the stored scores."""
    folder = OutputFolder(new_folder_path(spark, UPLOADS))
    clean_uploads_separately(read_uploads_with_contents(spark, data_dir), folder.root)
    score_uploads_separately(spark, folder.root, folder.root)
    features = array_join("features_used", ",").alias("features_used")
    return read_table(spark, folder.scored).select(
        "upload_id",
        "transaction_id",
        "amount",
        "total_scored",
        features,
        "raw_score",
        "anomaly_score",
        "is_anomaly",
    )

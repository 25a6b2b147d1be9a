"""Register stored outputs in the Spark catalog so they can be queried with SQL."""

from pyspark.sql import SparkSession

from txnsieve.errors import SettingError
from txnsieve.functions.columns import quoted
from txnsieve.sources import files
from txnsieve.sources.outputs import OutputFolder, export_read_options
from txnsieve.sources.tables import PARTITION_COLUMNS, read_schema

DEFAULT_DATABASE = "payments"


def _sql_string_literal(value: str) -> str:
    """Escape and quote a SQL string literal for clauses that do not support parameter markers."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _drop_external_table(spark: SparkSession, name: str) -> None:
    """Drop an external table if it exists. Reject other types, since dropping a managed table deletes its files."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise SettingError(
                f"{name} exists and is not an external table; choose another database"
            )
        spark.sql(f"DROP TABLE {name}")


def register_tables(
    spark: SparkSession, output_path: str, database: str = DEFAULT_DATABASE
) -> list[str]:
    """Register any existing clean, scored and top-anomalies outputs, and return their table names.

    Each output is registered as an external table over the stored files. Re-registering picks up new
    columns and partitions and removes those that no longer exist.
    """
    folder = OutputFolder(output_path)
    parquet_clause = f"USING parquet PARTITIONED BY ({', '.join(PARTITION_COLUMNS)})"
    csv_options = ", ".join(
        f"{key} {_sql_string_literal(value)}"
        for key, value in export_read_options().items()
    )
    table_specs = {
        "clean_transactions": (folder.clean, parquet_clause),
        "scored": (folder.scored, parquet_clause),
        "top_anomalies": (folder.top_anomalies, f"USING csv OPTIONS ({csv_options})"),
    }
    database_location = _sql_string_literal(
        files.qualify_path(spark, files.join(output_path, "catalog"))
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {database_location}"
    )
    registered_tables = []
    for table, (location, storage_clause) in table_specs.items():
        schema = read_schema(spark, location)
        if schema is None:
            continue
        qualified_name = f"{quoted(database)}.{table}"
        _drop_external_table(spark, qualified_name)
        columns_ddl = schema.toNullable().toDDL()
        location = _sql_string_literal(files.qualify_path(spark, location))
        spark.sql(
            f"CREATE TABLE {qualified_name} ({columns_ddl}) {storage_clause} LOCATION {location}"
        )
        if storage_clause == parquet_clause:
            spark.catalog.recoverPartitions(qualified_name)
        registered_tables.append(f"{database}.{table}")
    return registered_tables

"""Read and write partitioned and unpartitioned Parquet tables.

Each table stores its schema in a metadata file. This preserves partition column types, so a
region named ``007`` is not read as the number 7, and keeps empty tables readable.
"""

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, nullif, pmod
from pyspark.sql.types import DataType, DecimalType, StructType

from txnsieve.errors import NoDataError, SettingError
from txnsieve.functions.columns import existing_columns, quoted
from txnsieve.operators.joins import broadcast_if_small, null_safe_join
from txnsieve.sources import files
from txnsieve.sources.schemas import conform_strict, widen_schema, unknown_columns
from txnsieve.workspace import materialize

PARTITION_COLUMNS = ("year", "month", "region")

_SCHEMA_FILE = "_table.json"
_PRUNING_BUCKETS = 65_536
# Lossless type widenings supported by Spark's Parquet reader.
_READABLE_AS = dict.fromkeys(
    ("byte", "short", "integer"), ("long", "double", "decimal")
)
_READABLE_AS |= {"long": ("decimal",), "float": ("double",), "decimal": ("decimal",)}


def write_schema(spark: SparkSession, folder: str, schema: StructType) -> None:
    """Write a folder's schema file. It is written after the data, so it also serves as a completion marker."""
    files.write_document(
        spark, files.join(folder, _SCHEMA_FILE), json.loads(schema.json())
    )


def read_schema(spark: SparkSession, folder: str) -> StructType | None:
    """Read the stored schema, or return None if the folder is incomplete or was written by another tool."""
    document = files.read_document(spark, files.join(folder, _SCHEMA_FILE))
    return StructType.fromJson(document) if document else None


def check_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise if a folder is unsafe to overwrite because it contains more than partitions and part files."""
    names = (entry.name for entry in files.list_entries(spark, folder))
    if unexpected := next(
        (name for name in names if not name.startswith("part-") and "=" not in name),
        None,
    ):
        raise SettingError(
            f"{folder} holds {unexpected}, which is not part of a table; choose another output folder"
        )


def _is_readable_as(stored_type: DataType, wider_type: DataType) -> bool:
    if isinstance(wider_type, DecimalType):
        integer_digits = (
            stored_type.precision - stored_type.scale
            if isinstance(stored_type, DecimalType)
            else 20
        )
        if wider_type.precision - wider_type.scale < integer_digits:
            return False
    return wider_type.typeName() in _READABLE_AS.get(stored_type.typeName(), ())


def conform_to_table(df: DataFrame, folder: str) -> DataFrame:
    """Conform ``df`` to a schema that also reads the files in ``folder`` losslessly. Raise if there is none.

    Columns missing from either side are filled with nulls.
    """
    spark = df.sparkSession
    if read_schema(spark, folder) is None and not files.list_entries(spark, folder):
        return df
    schema = widen_schema(df, read_table(spark, folder).schema, _is_readable_as)
    return conform_strict(
        df, StructType([*schema, *unknown_columns(df, schema)]).toNullable()
    )


def write_table(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    keep_other_partitions: bool = False,
    sort_by: Sequence[str] = (),
) -> None:
    """Overwrite a table, or only the partitions present in ``df`` if ``keep_other_partitions`` is set.

    The rebalance hint coalesces small partitions into few files and splits large ones across tasks.
    """
    check_replaceable(df.sparkSession, folder)
    if keep_other_partitions:
        df = conform_to_table(df, folder)
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    if sort_by:
        output_df = output_df.sortWithinPartitions(*partition_by, *sort_by)
    writer = output_df.write.option(
        "partitionOverwriteMode", "dynamic" if keep_other_partitions else "static"
    )
    writer.parquet(folder, mode="overwrite", partitionBy=list(partition_by))
    write_schema(df.sparkSession, folder, df.schema)


def read_table(
    spark: SparkSession, folder: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read all partitions of a table. If ``columns`` is given, select those that exist in the table."""
    schema = read_schema(spark, folder)
    if schema is None and not files.list_entries(spark, folder):
        raise NoDataError(f"there is no table in {folder}")
    df = (spark.read if schema is None else spark.read.schema(schema)).parquet(
        files.escape_glob(folder)
    )
    columns = (
        (schema or df.schema).names
        if columns is None
        else existing_columns(df, columns)
    )
    return df.selectExpr(*map(quoted, columns))


def _truncate_partitions(
    spark: SparkSession,
    folder: str,
    partition_by: Sequence[str],
    partitions_df: DataFrame,
) -> None:
    """Truncate the given partitions with a static overwrite, since dynamic overwrite cannot empty a partition."""
    view = f"table_{uuid.uuid4().hex}"
    reader = spark.read.schema(read_table(spark, folder).schema)
    df = reader.option("partitionOverwriteMode", "static").parquet(
        files.escape_glob(folder)
    )
    df.createTempView(view)
    partition_spec = ", ".join(f"{quoted(name)} = ?" for name in partition_by)
    empty_query = f"SELECT {', '.join(['NULL'] * (len(df.columns) - len(partition_by)))} WHERE false"
    try:
        for row in partitions_df.toLocalIterator():
            spark.sql(
                f"INSERT OVERWRITE {view} PARTITION ({partition_spec}) {empty_query}",
                list(row),
            )
    finally:
        spark.catalog.dropTempView(view)


def replace_rows(
    folder: str,
    deletes_df: DataFrame,
    inserts_df: DataFrame,
    key: str,
    partition_by: Sequence[str],
) -> None:
    """Delete any rows matching ``deletes_df`` from a table and insert ``inserts_df``. Both should be materialized.

    ``deletes_df`` needs only the key and partition columns. Only affected partitions are rewritten.
    Partition pruning uses hash buckets, so the filter size is bounded regardless of the number of partitions.
    """
    spark = inserts_df.sparkSession
    target_df = read_table(spark, folder)
    # Nulls and empty strings are written to the same folder, so they must be treated as one partition.
    partition_keys = {
        f"_value_{i}": nullif(col(name).cast("string"), lit(""))
        for i, name in enumerate(partition_by)
    }
    bucket = pmod(F.hash(*partition_keys), lit(_PRUNING_BUCKETS))

    def get_partitions(df: DataFrame) -> DataFrame:
        return df.withColumns(partition_keys).select(*partition_keys).distinct()

    def read_pruned(partitions_df: DataFrame) -> DataFrame:
        return target_df.withColumns(partition_keys).filter(
            bucket.isin(partitions_df.agg(collect_set(bucket)).first()[0])
        )

    keys_df = broadcast_if_small(deletes_df.select(quoted(key)))
    matched_df = null_safe_join(
        read_pruned(get_partitions(deletes_df)), keys_df, [key], "left_semi"
    ).drop(*partition_keys)
    affected_partitions = materialize(
        get_partitions(matched_df.unionByName(inserts_df)), "touched"
    )
    if affected_partitions.isEmpty():
        return
    existing_df = null_safe_join(
        read_pruned(affected_partitions),
        broadcast_if_small(affected_partitions),
        list(partition_keys),
        "left_semi",
    ).drop(*partition_keys)
    merged_df = materialize(
        null_safe_join(existing_df, keys_df, [key], "left_anti").unionByName(
            inserts_df
        ),
        "partitions",
    )
    write_table(merged_df, folder, partition_by, keep_other_partitions=True)
    empty_partitions = null_safe_join(
        affected_partitions,
        get_partitions(merged_df),
        list(partition_keys),
        "left_anti",
    )
    _truncate_partitions(spark, folder, partition_by, empty_partitions)

"""Helpers for DataFrames whose schema is not known in advance."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, spark_partition_id, to_json
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

FLOATING_TYPES = (FloatType, DoubleType)
NESTED_TYPES = (StructType, ArrayType, MapType, VariantType)
TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quoted(name))


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Filter ``names`` to the columns present in ``df``, preserving their order."""
    available = set(df.columns)
    return [name for name in names if name in available]


def has_columns(df: DataFrame, *names: str) -> bool:
    """Return whether ``df`` contains all of the given columns."""
    return set(names) <= set(df.columns)


def get_column_type(df: DataFrame, name: str) -> DataType:
    """Return the data type of a top-level column."""
    return df.schema[name].dataType


def is_orderable(dtype: DataType) -> bool:
    """Return whether Spark can sort by this type; a map or variant at any depth makes it unorderable."""
    if isinstance(dtype, StructType):
        return all(is_orderable(field.dataType) for field in dtype)
    if isinstance(dtype, ArrayType):
        return is_orderable(dtype.elementType)
    return not isinstance(dtype, (MapType, VariantType))


def partition_group_key(partitions_per_group: int) -> Column:
    """Return a grouping key shared by ``partitions_per_group`` consecutive input partitions.

    Pre-aggregating by this key prevents a single task from receiving every partition's partial results.
    """
    return floor(spark_partition_id() / partitions_per_group)


def as_text(value: Column, dtype: DataType) -> Column:
    """Cast a column to string, serializing nested types as JSON."""
    return to_json(value) if isinstance(dtype, NESTED_TYPES) else value.cast("string")

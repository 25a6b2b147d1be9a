"""Merge independently inferred schemas and conform DataFrames to a common schema."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, from_json, lit
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from txnsieve.errors import SchemaMismatchError
from txnsieve.functions.columns import NESTED_TYPES, TEMPORAL_TYPES, as_text, column
from txnsieve.functions.parsing import to_utc_ntz


def common_type(left: DataType, right: DataType) -> DataType:
    """Return a common supertype of two data types, falling back to string."""

    def both_are(types: type | tuple[type, ...]) -> bool:
        return isinstance(left, types) and isinstance(right, types)

    if left == right or isinstance(right, NullType):
        return left
    if isinstance(left, NullType):
        return right
    if both_are(IntegralType):
        return LongType()
    if both_are((IntegralType, DecimalType)):
        return DecimalType(
            38, max(getattr(left, "scale", 0), getattr(right, "scale", 0))
        )
    if both_are(NumericType):
        return DoubleType()
    if both_are(TEMPORAL_TYPES):
        return TimestampNTZType()
    if both_are(StructType):
        return common_schema([left, right])
    if both_are(ArrayType):
        return ArrayType(common_type(left.elementType, right.elementType))
    return StringType()


def common_schema(schemas: Sequence[StructType]) -> StructType:
    """Merge schemas by case-insensitive column name, keeping columns in order of first appearance."""
    fields: dict[str, StructField] = {}
    for schema in schemas:
        for field in schema:
            existing = fields.get(field.name.lower(), field)
            fields[field.name.lower()] = StructField(
                existing.name, common_type(existing.dataType, field.dataType)
            )
    return StructType(list(fields.values()))


def _convert(value: Column, source_type: DataType, target_type: DataType) -> Column:
    if source_type == target_type:
        return value
    if isinstance(source_type, TimestampType):
        value = to_utc_ntz(value)
    if isinstance(target_type, NESTED_TYPES):
        return from_json(as_text(value, source_type), target_type)
    return (
        as_text(value, source_type) if isinstance(source_type, NESTED_TYPES) else value
    ).try_cast(target_type)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``. Missing columns and failed casts become null."""
    if df.schema.toNullable() == schema.toNullable():
        return df
    source_fields = {field.name.lower(): field for field in df.schema}

    def conform_column(target: StructField) -> Column:
        source = source_fields.get(target.name.lower())
        if source is None:
            return lit(None).cast(target.dataType)
        return _convert(column(source.name), source.dataType, target.dataType)

    return df.select(*(conform_column(field).alias(field.name) for field in schema))


def _incompatible_fields(df: DataFrame, schema: StructType) -> list[StructField]:
    """Return the fields of ``df`` with values that cannot be cast losslessly to their type in ``schema``."""
    target_types = {field.name.lower(): field.dataType for field in schema}

    def is_lossy(field: StructField) -> Column:
        value = column(field.name)
        target_type = target_types[field.name.lower()]
        round_tripped = _convert(
            _convert(value, field.dataType, target_type), target_type, field.dataType
        )
        return bool_or(
            ~as_text(round_tripped, field.dataType).eqNullSafe(
                as_text(value, field.dataType)
            )
        )

    cast_fields = [
        field
        for field in df.schema
        if field.dataType != target_types.get(field.name.lower(), field.dataType)
    ]
    lossy_flags = df.agg(*map(is_lossy, cast_fields)).first() if cast_fields else ()
    return [field for field, lossy in zip(cast_fields, lossy_flags) if lossy]


def widen_schema(
    df: DataFrame,
    stored_schema: StructType,
    can_widen: Callable[[DataType, DataType], bool],
) -> StructType:
    """Widen the stored types only where the values in ``df`` require it. Raise if widening is not allowed."""
    incompatible_types = {
        field.name.lower(): field.dataType
        for field in _incompatible_fields(df, stored_schema)
    }

    def widen(field: StructField) -> StructField:
        wider_type = common_type(field.dataType, incompatible_types[field.name.lower()])
        if wider_type == field.dataType or not can_widen(field.dataType, wider_type):
            raise SchemaMismatchError(
                f"values of {field.name} do not fit the stored {field.dataType.simpleString()}"
            )
        return StructField(field.name, wider_type)

    return StructType(
        [
            widen(field) if field.name.lower() in incompatible_types else field
            for field in stored_schema
        ]
    )


def unknown_columns(df: DataFrame, schema: StructType) -> list[StructField]:
    """Return the fields of ``df`` that are not in ``schema``."""
    known_names = {name.lower() for name in schema.names}
    return [field for field in df.schema if field.name.lower() not in known_names]


def conform_strict(df: DataFrame, schema: StructType) -> DataFrame:
    """Like :func:`conform`, but raise instead of dropping a column or applying a lossy cast."""
    if extra_fields := unknown_columns(df, schema):
        raise SchemaMismatchError(
            f"the stored table has no column {', '.join(field.name for field in extra_fields)}"
        )
    return conform(df, widen_schema(df, schema, lambda *_: False))

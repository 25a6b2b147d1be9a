"""Column statistics for role inference. Each probe covers all its columns in one scan.

Per-column expressions are written as SQL strings, because building hundreds of ``Column`` objects
costs more than running the query on a small table.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
    posexplode_outer,
)
from pyspark.sql.types import IntegralType, StringType, StructField, TimestampType

from txnsieve.functions.columns import (
    FLOATING_TYPES,
    NESTED_TYPES,
    partition_group_key,
    quoted,
)

# An amount column must be positive in more than 90% of the rows.
POSITIVE_PERCENT = 90
# A product category column's distinct count must be below 100 and below 10% of the row count.
CATEGORY_LIMIT = 100
CATEGORY_PERCENT = 10

# 2**14 registers give a standard error of 0.8%, so the candidate key cutoff has a margin of 25 standard errors.
_SKETCH_BITS = 14
_SHORTLIST_SHARE = 0.8
_PARTITIONS_PER_MERGE = 64

FieldSql = Callable[[StructField], str]


def is_mostly_positive(positive_count: Column, row_count: Column) -> Column:
    """Check whether a column qualifies as an amount. Uses integer arithmetic so that exactly 90% fails."""
    return positive_count * 100 > row_count * POSITIVE_PERCENT


def is_low_cardinality(distinct_count: Column, row_count: Column) -> Column:
    """Check whether a column has few enough distinct values to be a product category."""
    return (distinct_count < CATEGORY_LIMIT) & (
        distinct_count * 100 < row_count * CATEGORY_PERCENT
    )


def _array_of(
    table: DataFrame, names: Sequence[str], to_sql: FieldSql, element_type: str
) -> Column:
    """Build an array with one expression per probed column. A column's array index is its ``slot``."""
    fields = {field.name: field for field in table.schema}
    return expr(f"array({', '.join(to_sql(fields[name]) for name in names)})").cast(
        f"array<{element_type}>"
    )


def _explode_cells(table: DataFrame, values: Column) -> DataFrame:
    """Explode an array into ``slot, value`` rows. Projecting only the array first enables codegen downstream."""
    return table.select(values.alias("values")).select(
        posexplode_outer("values").alias("slot", "value")
    )


def _with_column_names(
    table: DataFrame, names: Sequence[str], stats_df: DataFrame
) -> DataFrame:
    """Replace ``slot`` with the probed column's name and 1-based position in the table."""
    positions = {name: position for position, name in enumerate(table.columns, start=1)}
    position_array = _array_of(
        table, names, lambda field: str(positions[field.name]), "int"
    )
    return stats_df.select(
        get(lit(list(names)).cast("array<string>"), "slot").alias("column_name"),
        get(position_array, "slot").alias("column_no"),
        "*",
    ).drop("slot")


def _sum_by_column(
    table: DataFrame, names: Sequence[str], counts_df: DataFrame, alias: str
) -> DataFrame:
    """Sum ``slot, rows, hits`` records per column. An empty table still yields zero counts for each column."""
    zeros_df = table.sparkSession.range(0, len(names), 1, 1).selectExpr(
        "int(id) AS slot", "0L AS rows", "0L AS hits"
    )
    padded_df = zeros_df.union(counts_df) if names else zeros_df
    totals_df = padded_df.groupBy("slot").agg(
        F.sum("rows").alias("row_count"), F.sum("hits").alias(alias)
    )
    return _with_column_names(table, names, totals_df)


def count_cells(
    table: DataFrame, names: Sequence[str], condition: FieldSql, alias: str
) -> DataFrame:
    """Count the values matching a condition per column, as ``column_name, column_no, row_count, <alias>``."""
    cells_df = _explode_cells(table, _array_of(table, names, condition, "boolean"))
    return _sum_by_column(
        table, names, cells_df.groupBy("slot").agg(count("*"), count_if("value")), alias
    )


def _equality_key_sql(field: StructField) -> str:
    """Return SQL for a scalar key that is equal for two values if and only if the values are equal."""
    name = quoted(field.name)
    if isinstance(field.dataType, NESTED_TYPES):
        return f"to_json({name})"
    if isinstance(field.dataType, FLOATING_TYPES):
        return f"({name} + 0D)"
    if isinstance(field.dataType, TimestampType):
        return f"unix_micros({name})"
    return name


def approx_column_cardinality(
    table: DataFrame, names: Sequence[str] | None = None
) -> DataFrame:
    """Estimate the distinct count per column with fixed-size HyperLogLog sketches. Null counts as a value."""
    names = table.columns if names is None else names

    def build_sketch_sql(field: StructField) -> str:
        return f"hll_sketch_agg(xxhash64({_equality_key_sql(field)}), {_SKETCH_BITS})"

    grouped = table.withColumn(
        "_group", partition_group_key(_PARTITIONS_PER_MERGE)
    ).groupBy("_group")
    partial_df = grouped.agg(
        count("*").alias("rows"),
        _array_of(table, names, build_sketch_sql, "binary").alias("sketches"),
    )
    sketches_df = partial_df.select(
        "rows", posexplode("sketches").alias("slot", "sketch")
    )
    estimates_df = sketches_df.groupBy("slot").agg(
        F.sum("rows"), hll_sketch_estimate(hll_union_agg("sketch"))
    )
    return _sum_by_column(table, names, estimates_df, "approx_distinct")


def column_cardinality(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the exact distinct count per column, including null. Duplicates are combined before the shuffle."""
    values = _array_of(
        table, names, lambda field: f"string({_equality_key_sql(field)})", "string"
    )
    value_counts_df = _explode_cells(table, values).groupBy("slot", "value").count()
    return _sum_by_column(
        table, names, value_counts_df.select("slot", "count", lit(1)), "distinct_values"
    )


def probe_unique_key(table: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Flag the columns that have no duplicate values, and mark the first as ``chosen``.

    Approximate counts rule out columns that clearly have duplicates, so only the remaining
    candidates are shuffled for an exact count.
    """
    estimates = approx_column_cardinality(table, names).toArrow()
    candidate_keys = [
        estimate["column_name"]
        for estimate in estimates.to_pylist()
        if estimate["approx_distinct"] >= _SHORTLIST_SHARE * estimate["row_count"] - 1
    ]
    exact_counts_df = column_cardinality(table, candidate_keys).drop("column_name")
    columns_df = table.sparkSession.createDataFrame(
        estimates.select(["column_name", "column_no"])
    )
    is_unique = coalesce(col("distinct_values") == col("row_count"), lit(False))
    unique_rank = count_if(is_unique).over(Window.orderBy("column_no"))
    return columns_df.join(exact_counts_df, "column_no", "left").select(
        "column_name",
        "column_no",
        is_unique.alias("is_unique"),
        (is_unique & (unique_rank == 1)).alias("chosen"),
    )


def probe_positive_numeric(
    table: DataFrame, names: Sequence[str] | None = None
) -> DataFrame:
    """Check whether each integer or floating-point column is positive in nearly all rows."""
    numeric_cols = _columns_of_type(table, names, (IntegralType, *FLOATING_TYPES))
    counts_df = count_cells(
        table,
        numeric_cols,
        lambda field: f"nanvl(double({quoted(field.name)}), 0D) > 0",
        "positive_rows",
    )
    return counts_df.withColumn(
        "accepted", is_mostly_positive(col("positive_rows"), col("row_count"))
    )


def probe_low_cardinality(
    table: DataFrame, names: Sequence[str] | None = None
) -> DataFrame:
    """Check whether each named column (by default, each string column) has low enough cardinality for a category."""
    counts_df = column_cardinality(
        table, _columns_of_type(table, None, StringType) if names is None else names
    )
    return counts_df.withColumn(
        "accepted", is_low_cardinality(col("distinct_values"), col("row_count"))
    )


def _columns_of_type(
    table: DataFrame, names: Sequence[str] | None, types: type | tuple[type, ...]
) -> list[str]:
    selected = set(table.columns if names is None else names)
    return [
        field.name
        for field in table.schema
        if field.name in selected and isinstance(field.dataType, types)
    ]

"""Infer the column types and roles of every uploaded file, in one job rather than one per file."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_repeat,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    get,
    greatest,
    length,
    lit,
    lower,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from txnsieve.functions.parsing import (
    DECIMAL_PATTERN,
    LOCAL_TIMESTAMP_PATTERN,
    INTEGER_PATTERN,
    is_full_match,
    parse_decimal,
)
from txnsieve.operators.probes import is_low_cardinality, is_mostly_positive
from txnsieve.operators.roles import REQUIRED_ROLES, ROLE_KEYWORDS
from txnsieve.uploads.records import (
    read_csv_blocks,
    build_dense_record,
    explode_cells,
    explode_records,
    find_column_position,
    scalar_at,
    read_text_blocks,
)

# Bit flags for the types a value cannot be parsed as. A column gets the first type that no value excludes.
_TYPE_BITS = {"bigint": 1, "double": 2, "timestamp": 4}
# Integers with 16 or more digits may lose precision as doubles.
_LONG_INTEGER_PATTERN = r"[+-]?\d{16,}+"


def role_place(role: str) -> Column:
    """Return the 1-based column position that :func:`assign_roles` chose for a role, or null if unassigned."""
    return col(f"{role}_at")


def role_column(role: str) -> Column:
    """Return the original name of the column assigned to a role."""
    return get("columns", role_place(role) - 1)


def has_roles(roles: Sequence[str]) -> Column:
    """Check whether a file has a column for each of the given roles."""
    return reduce(and_, (role_place(role).isNotNull() for role in roles))


def has_required_roles() -> Column:
    """Check whether a file has both an ID and an amount column."""
    return has_roles(REQUIRED_ROLES)


def _find_positions(array_column: str, predicate: Callable[[Column], Column]) -> Column:
    return array_compact(
        transform(
            array_column, lambda element, index: when(predicate(element), index + 1)
        )
    )


def _role_keyword_matcher(role: str) -> Callable[[Column], Column]:
    return lambda name: lower(name).rlike("|".join(ROLE_KEYWORDS[role]))


def assign_roles(
    files: DataFrame, roles: Sequence[str], probe: bool = False
) -> DataFrame:
    """Map roles to columns in each file, using the rules that ``infer_roles`` applies to a single table.

    By default only the names in ``columns`` are used. Setting ``probe`` also checks column statistics,
    which requires a ``profile`` column.
    """
    record_count = col("record_count").cast("bigint")
    fallbacks = {
        "transaction_id": lambda stats: stats.distinct_values == record_count,
        "amount": lambda stats: stats.all_numbers
        & is_mostly_positive(stats.positives, record_count),
    }
    files = files.withColumns(
        {f"{role}_at": find_column_position(role) for role in roles}
    )
    for role in roles:
        candidates = _find_positions("columns", _role_keyword_matcher(role))
        if probe and role in fallbacks:
            candidates = concat(candidates, _find_positions("profile", fallbacks[role]))
        position = get(array_except(candidates, array(*map(role_place, roles))), 0)
        if probe and role == "product_code":
            position = when(
                is_low_cardinality(
                    get("profile", position - 1).distinct_values, record_count
                ),
                position,
            )
        files = files.withColumn(f"{role}_at", coalesce(role_place(role), position))
    return files


def _explode_cells_with_placeholders(blocks: DataFrame) -> DataFrame:
    """Explode blocks into cells, adding a null placeholder per column to preserve empty columns and files."""
    null_record = build_dense_record(
        array_repeat(lit(None), greatest(size("columns"), lit(1)))
    )
    placeholders = array_repeat(null_record, (col("first_record") == 1).cast("int"))
    return explode_cells(
        explode_records(blocks.withColumn("records", concat("records", placeholders)))
    )


def _excluded_types_mask(text: Column) -> Column:
    bigint, double, timestamp = _TYPE_BITS.values()
    return (
        when(
            is_full_match(text, INTEGER_PATTERN) & text.try_cast("bigint").isNotNull(),
            timestamp,
        )
        .when(is_full_match(text, DECIMAL_PATTERN), bigint | timestamp)
        .when(
            is_full_match(text, LOCAL_TIMESTAMP_PATTERN)
            & text.try_cast("timestamp_ntz").isNotNull(),
            bigint | double,
        )
        .when(text.isNotNull(), bigint | double | timestamp)
    )


def _parse_number(text: Column, excluded_types: Column) -> Column:
    """Parse like ``parse_decimal``, reusing the type mask so only space-padded values need another regex match."""
    is_number = excluded_types.bitwiseAND(_TYPE_BITS["double"]) == 0
    return when(is_number, text.try_cast("double")).when(
        trim(text) != text, parse_decimal(text)
    )


def _narrowest_type(excluded_types: Column) -> Column:
    candidates = (
        when(excluded_types.bitwiseAND(bit) == 0, name)
        for name, bit in _TYPE_BITS.items()
    )
    return coalesce(*candidates, lit("string"))


def _resolve_cleaning_type(excluded_types: Column, has_long_numbers: Column) -> Column:
    """Return the declared or inferred type, or ``decimal`` if neither bigint nor double would preserve precision."""
    declared = col("declared_type")
    inferred = _narrowest_type(excluded_types)
    needs_decimal = (
        (inferred == "double")
        & has_long_numbers
        & coalesce(declared == "bigint", lit(True))
    )
    return (
        when(needs_decimal, "decimal")
        .when(declared == "other", "string")
        .otherwise(coalesce(declared, inferred))
    )


def infer_upload_schemas(uploads: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits every value, for each column of each CSV upload."""
    return (
        _explode_cells_with_placeholders(read_csv_blocks(uploads))
        .dropna(subset="column_name")
        .groupBy("upload_id", "column_no", "column_name")
        .agg(
            _narrowest_type(bit_or(_excluded_types_mask(col("text")))).alias(
                "inferred_type"
            ),
            F.count("text").alias("filled_values"),
        )
    )


def profile_files(blocks: DataFrame, roles: Sequence[str]) -> DataFrame:
    """Return one row per file with its ``columns``, their ``profile`` and the column position of each role.

    Values are shuffled only when role inference needs a distinct count: in files with no ID column
    identifiable by name, and in columns matching a product keyword. Otherwise the distinct count is null.
    """
    text = col("text")
    declared = col("declared_type")
    needs_distinct_count = role_place("transaction_id").isNull()
    if "product_code" in roles:
        blocks = blocks.withColumn(
            "suggests_product",
            transform("columns", _role_keyword_matcher("product_code")),
        )
        needs_distinct_count |= get("suggests_product", col("column_no") - 1)
    cells = _explode_cells_with_placeholders(assign_roles(blocks, ["transaction_id"]))
    cells = cells.withColumns(
        {"counted": needs_distinct_count, "ruled_out": _excluded_types_mask(text)}
    )
    cells = cells.withColumn("number", _parse_number(text, col("ruled_out")))
    column_keys = (
        "upload_id",
        "record_count",
        "column_no",
        "column_name",
        "declared_type",
        "counted",
    )
    value_stats = cells.groupBy(
        *column_keys, when(col("counted"), text).alias("value")
    ).agg(
        F.count(text).alias("filled"),
        F.count("number").alias("numbers"),
        count_if(
            (col("number") > 0) | ((declared == "double") & (text == "inf"))
        ).alias("positives"),
        bool_or((length(text) > 15) & is_full_match(text, _LONG_INTEGER_PATTERN)).alias(
            "has_long_numbers"
        ),
        bit_or("ruled_out").alias("ruled_out"),
    )
    has_nulls = F.sum("filled") < col("record_count")
    column_stats = value_stats.groupBy(*column_keys).agg(
        struct(
            "column_no",
            col("column_name").alias("name"),
            _resolve_cleaning_type(
                bit_or("ruled_out"), bool_or("has_long_numbers")
            ).alias("inferred_type"),
            F.sum("filled").alias("filled"),
            coalesce(
                declared.isin("bigint", "double"), F.sum("numbers") == F.sum("filled")
            ).alias("all_numbers"),
            F.sum("positives").alias("positives"),
            when(col("counted"), F.count("value") + has_nulls.cast("int")).alias(
                "distinct_values"
            ),
        ).alias("column")
    )
    profile = sort_array(
        collect_list(when(col("column_name").isNotNull(), col("column")))
    )
    files = column_stats.groupBy("upload_id", "record_count").agg(
        profile.alias("profile")
    )
    return assign_roles(
        files.withColumn("columns", col("profile.name")), roles, probe=True
    )


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Report each CSV and JSON upload's shape, missing cell count and whether it has ID and amount columns."""
    record_count = col("record_count").cast("bigint")
    non_null_count = aggregate(
        "profile.filled", lit(0).cast("bigint"), lambda total, count: total + count
    )
    return profile_files(read_text_blocks(uploads), REQUIRED_ROLES).select(
        "upload_id",
        record_count,
        size("columns").alias("column_count"),
        (record_count * size("columns") - non_null_count).alias("missing_cells"),
        role_column("transaction_id").alias("id_column"),
        role_column("amount").alias("amount_column"),
        has_required_roles().alias("passed"),
    )


def normalize_uploads(uploads: DataFrame) -> DataFrame:
    """Extract each record's ID, amount and time from files whose ID and amount columns are identifiable by name."""
    blocks = assign_roles(read_text_blocks(uploads), [*REQUIRED_ROLES, "timestamp"])
    usable_blocks = blocks.withColumn(
        "records", when(has_required_roles(), col("records"))
    )
    return explode_records(usable_blocks).select(
        "upload_id",
        "record_no",
        role_column("transaction_id").alias("id_column"),
        role_column("amount").alias("amount_column"),
        scalar_at(role_place("transaction_id")).alias("transaction_id"),
        parse_decimal(scalar_at(role_place("amount"))).alias("amount"),
        scalar_at(role_place("timestamp")).alias("time_text"),
    )

"""Clean each uploaded file as an independent table, all in one job.

Each file yields the same rows as it would with ``run_etl``. Since types and roles differ between
files, they are treated as data: each value is stored in a *cell*, a struct of the representations its
column type supports, and each feature selects its expression per row.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count,
    desc_nulls_last,
    exists,
    get,
    lit,
    lower,
    map_filter,
    map_from_arrays,
    regexp_replace,
    row_number,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import DoubleType, StringType

from txnsieve.functions import clock, payments
from txnsieve.functions.parsing import parse_decimal, parse_timestamp
from txnsieve.operators.baselines import add_baseline_features, compute_baseline_stats
from txnsieve.operators.cleaning import clean_amount, drop_incomplete
from txnsieve.operators.features import amount_bucket
from txnsieve.operators.joins import GROUP_ROWS, GroupTable
from txnsieve.operators.roles import FEATURE_ROLES, DATE_REGION_COLUMNS, ROLES
from txnsieve.uploads.discovery import file_format
from txnsieve.uploads.layouts import (
    has_required_roles,
    has_roles,
    profile_files,
    role_column,
    role_place,
)
from txnsieve.uploads.records import (
    explode_records,
    find_column_position,
    text_at,
    read_upload_blocks,
)
from txnsieve.workspace import materialize


@dataclass(frozen=True)
class CleanedUploads:
    """The clean rows of all files, and one row per file that describes its layout."""

    rows: DataFrame
    layouts: DataFrame


def _type_at(position: Column) -> Column:
    return get("types", position - 1)


def _source_column_position(name: str) -> Column:
    """Return the position of a file's year, month, day or region column. The date parts must be integers."""
    position = get(
        array_except(array(find_column_position(name)), array(*map(role_place, ROLES))),
        0,
    )
    return (
        position if name == "region" else when(_type_at(position) == "bigint", position)
    )


def _passthrough_columns() -> Column:
    """Return the position (``place``) and ``name`` of each column without a role; conflicting names get a suffix."""
    used_positions = array_compact(
        array(*map(role_place, (*ROLES, *DATE_REGION_COLUMNS)))
    )

    def build_entry(name: Column, index: Column) -> Column:
        position = index + 1
        is_duplicate = exists(
            F.slice("columns", 1, index),
            lambda earlier_name: lower(earlier_name) == lower(name),
        )
        suffix = when(is_duplicate, position.cast("string")).when(
            lower(name).isin(*DATE_REGION_COLUMNS), "source"
        )
        entry = struct(
            position.alias("place"), concat_ws("_", name, suffix).alias("name")
        )
        return when(~array_contains(used_positions, position), entry)

    return array_compact(transform("columns", build_entry))


def _infer_layouts(blocks_df: DataFrame) -> DataFrame:
    return (
        profile_files(blocks_df, ROLES)
        .withColumn("types", col("profile.inferred_type"))
        .withColumns(
            {
                f"{name}_at": _source_column_position(name)
                for name in DATE_REGION_COLUMNS
            }
        )
        .withColumn("passed_through", _passthrough_columns())
        .drop("profile")
    )


def _typed_cell(kind: Column, text: Column) -> Column:
    """Build a cell by casting a value to its column's type. The field order sorts cells by value, nulls last.

    A decimal keeps its original digits, so long ids and card numbers do not lose precision as doubles.
    """
    as_bigint = when(kind == "bigint", text.cast("bigint"))
    as_double = when(kind.isin("double", "decimal"), text.cast("double"))
    as_timestamp = when(kind == "timestamp", text.try_cast("timestamp_ntz"))
    normalized_texts = (
        value.cast("string")
        for value in (as_bigint, when(kind == "double", as_double), as_timestamp)
    )
    return struct(
        text.isNull().alias("missing"),
        as_bigint.alias("whole"),
        coalesce(as_bigint.cast("double"), as_double).alias("number"),
        coalesce(*normalized_texts, text).alias("text"),
    )


def _cell_for_role(name: str) -> Column:
    """Return a record's cell for the column with role ``name``."""
    return get("cells", role_place(name) - 1)


def _is_double(name: str) -> Column:
    return _type_at(role_place(name)) == "double"


def _cell_text(name: str) -> Column:
    """Return a cell's text, stripping an all-zero fractional part from decimals."""
    text = _cell_for_role(name).text
    return when(
        _type_at(role_place(name)) == "decimal", regexp_replace(text, r"\.0*$", "")
    ).otherwise(text)


def _typed_records(blocks_df: DataFrame) -> DataFrame:
    """Return one row per record with its ``cells``, id, amount and, for non-numeric timestamps, parsed ``moment``."""
    amount = _cell_for_role("amount")
    timestamp = _cell_for_role("timestamp")
    parsed_columns = {
        "transaction_id": _cell_for_role("transaction_id").text,
        "amount": coalesce(amount.number, parse_decimal(amount.text)),
        "moment": when(timestamp.number.isNull(), parse_timestamp(timestamp.text)),
    }
    raw_values = transform("types", lambda _, index: text_at(index + 1))
    return (
        explode_records(blocks_df)
        .withColumn("cells", zip_with("types", raw_values, _typed_cell))
        .withColumns(parsed_columns)
    )


def _deduplicate_records(records_df: DataFrame) -> DataFrame:
    """Keep the earliest record per file and id, breaking ties by largest amount and then by cell values."""
    timestamp = _cell_for_role("timestamp")
    sort_order = [
        *map(asc_nulls_last, (timestamp.whole, timestamp.number, "moment")),
        desc_nulls_last("amount"),
        asc("cells"),
    ]
    rank = row_number().over(
        Window.partitionBy("upload_id", "transaction_id").orderBy(*sort_order)
    )
    return records_df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def _time_and_partition_columns() -> dict[str, Column]:
    """Derive the hour, weekend flag and partition values from the timestamp, else the source columns, else the id."""
    id_cell = _cell_for_role("transaction_id")
    numeric_id = when(
        _is_double("transaction_id"), payments.id_number(id_cell.number, DoubleType())
    ).otherwise(
        coalesce(
            id_cell.whole,
            payments.id_number(_cell_text("transaction_id"), StringType()),
        )
    )
    year = coalesce(F.year("moment"), lit(payments.DEFAULT_YEAR))
    derived = {
        "year": year,
        **payments.synthetic_date_from_id(numeric_id),
        "region": payments.synthetic_region_from_id(numeric_id),
    }
    from_source = {
        name: _cell_for_role(name).whole.try_cast("int") for name in derived
    } | {"region": _cell_for_role("region").text}
    fallbacks = {
        name: when(has_roles([name]), from_source[name]).otherwise(derived[name])
        for name in derived
    }
    from_seconds = clock.time_features_from_seconds(_cell_for_role("timestamp").number)
    from_timestamp = clock.time_features_from_timestamp(col("moment"))
    time_features = {
        name: when(
            has_roles(["timestamp"]), coalesce(feature, from_timestamp[name])
        ).otherwise(fallbacks.get(name))
        for name, feature in from_seconds.items()
    }
    return {**fallbacks, **time_features}


def _derive_row_features(deduped_df: DataFrame) -> DataFrame:
    timestamp, card, address_1, address_2 = map(
        _cell_for_role, ("timestamp", "card_number", "address_1", "address_2")
    )
    masked_card = when(
        _is_double("card_number"), payments.masked_card(card.number, DoubleType())
    )
    output_columns = {
        "timestamp": when(timestamp.number.isNotNull(), timestamp.text).otherwise(
            col("moment").cast("string")
        ),
        "address_1": address_1.text,
        "address_2": address_2.text,
        "product_code": _cell_for_role("product_code").text,
        "other_values": transform(
            "passed_through", lambda entry: get("cells", entry.place - 1).text
        ),
        "card_masked": masked_card.otherwise(
            payments.masked_card(_cell_text("card_number"), StringType())
        ),
        "geo_flag": coalesce(
            *(
                address_1[field] != address_2[field]
                for field in ("whole", "number", "text")
            )
        ).cast("int"),
        "has_product": has_roles(["product_code"]),
        **_time_and_partition_columns(),
    }
    return deduped_df.withColumns(output_columns).select(
        "upload_id", "transaction_id", "amount", *output_columns
    )


def clean_each_upload(uploads_df: DataFrame) -> CleanedUploads:
    """Clean each CSV, JSON and Parquet upload independently of the others.

    A feature is null if the file lacks the roles it requires. A file's remaining columns are kept in
    ``other_values``, in the order of its layout's ``passed_through``. Card numbers are always masked.
    """
    blocks_df = materialize(read_upload_blocks(uploads_df), "blocks")
    layouts_df = materialize(_infer_layouts(blocks_df), "layouts")
    valid_layouts_df = (
        layouts_df.filter(has_required_roles())
        .withColumnRenamed("record_count", GROUP_ROWS)
        .drop("columns")
    )
    records_df = _typed_records(
        GroupTable.measure(valid_layouts_df, ["upload_id"]).join_to(blocks_df, "inner")
    )
    features_df = amount_bucket(
        clean_amount(
            materialize(_derive_row_features(_deduplicate_records(records_df)), "kept")
        )
    )

    clean_df = add_baseline_features(
        drop_incomplete(features_df),
        compute_baseline_stats(features_df, within=["upload_id"]).baselines,
    )
    product_features = [
        name
        for name, required_roles in FEATURE_ROLES.items()
        if "product_code" in required_roles
    ]
    clean_df = clean_df.withColumns(
        {name: when(col("has_product"), col(name)) for name in product_features}
    )
    return CleanedUploads(clean_df.drop("has_product"), layouts_df)


def build_upload_manifests(
    uploads_df: DataFrame, layouts_df: DataFrame, clean_df: DataFrame
) -> DataFrame:
    """Build one manifest row per upload. If an upload has no clean rows, ``status`` gives the reason."""

    def build_role_map(values: list[Column]) -> Column:
        role_map = map_from_arrays(lit(list(ROLES)), array(*values))
        return map_filter(role_map, lambda _, value: value.isNotNull())

    def with_type(entry: Column) -> Column:
        return struct(entry["name"].alias("name"), _type_at(entry.place).alias("type"))

    joined_df = (
        uploads_df.select(
            "upload_id",
            col("file_name").alias("source_file"),
            file_format().alias("source_format"),
        )
        .join(layouts_df, "upload_id", "left")
        .join(
            clean_df.groupBy("upload_id").agg(count("*").alias("clean_rows")),
            "upload_id",
            "left",
        )
    )
    status = (
        when(col("source_format").isNull(), "unsupported")
        .when(col("record_count").isNull(), "no_content")
        .when(col("record_count") == 0, "no_records")
        .when(~has_required_roles(), "missing_roles")
        .when(col("clean_rows").isNull(), "no_valid_rows")
        .otherwise("cleaned")
    )
    features = array(
        *(
            when(has_roles(required_roles), name)
            for name, required_roles in FEATURE_ROLES.items()
        )
    )
    return joined_df.select(
        "upload_id",
        "source_file",
        "source_format",
        status.alias("status"),
        build_role_map([role_column(role) for role in ROLES]).alias("column_roles"),
        build_role_map([_type_at(role_place(role)) for role in ROLES]).alias(
            "role_types"
        ),
        transform("passed_through", with_type).alias("other_columns"),
        array_compact(features).alias("detected_features"),
        coalesce("record_count", lit(0)).cast("bigint").alias("raw_count"),
        coalesce("clean_rows", lit(0)).alias("record_count"),
    )

"""Read records from many files with different schemas at once.

Each file is split into *blocks* of up to 1,000 records, which are repartitioned across the cluster
so that no later step processes a large file in a single task. A block includes its file's ``columns``
and ``record_count``, so per-file logic is evaluated once per block and needs no join. A record stores
its values as strings in ``texts``; a JSON record also stores each field's column position and JSON type.
Parquet blocks also include the ``declared`` type of each column.
"""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    get,
    greatest,
    inline_outer,
    length,
    lit,
    lower,
    nullif,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    trim,
    when,
)
from pyspark.sql.types import IntegralType, NumericType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_type

from txnsieve.functions.parsing import is_full_match, parse_decimal, parse_integer
from txnsieve.sources.formats import BYTE_ORDER_MARK
from txnsieve.uploads.discovery import file_format
from txnsieve.uploads.json_bodies import read_body
from txnsieve.uploads.parquet_bodies import read_content

BLOCK_RECORDS = 1000
RECORD_TYPE = "struct<places: array<int>, kinds: array<string>, texts: array<string>>"

_BLOCK_SCHEMA = f"""
    upload_id bigint, columns array<string>, declared array<string>, record_count int, first_record int,
    records array<{RECORD_TYPE}>
"""
_RECORDS_PER_BATCH = 20_000
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_NEXT_FIELD = rf",({_QUOTED_FIELD}(?=,|\z)|[^,]*+)"


def _select_bodies(uploads: DataFrame, target_format: str) -> DataFrame:
    body = coalesce("body", lit(""))
    body_without_bom = when(
        body.startswith(BYTE_ORDER_MARK), substr(body, lit(2))
    ).otherwise(body)
    return uploads.where(file_format() == target_format).select(
        "upload_id", body_without_bom.alias("body")
    )


def _split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields. ``from_csv`` would require the same schema for all files."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(is_full_match(field, _QUOTED_FIELD), unescaped).otherwise(field)

    fields = regexp_extract_all(concat(lit(","), line), lit(_NEXT_FIELD))
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ",")
    )


def build_dense_record(texts: Column) -> Column:
    """Build a record from string values that are already in column order."""
    return struct(lit(None), lit(None), texts).cast(RECORD_TYPE)


def _repartition_blocks(blocks: DataFrame) -> DataFrame:
    return blocks.repartition("upload_id", "first_record")


def read_csv_blocks(uploads: DataFrame) -> DataFrame:
    """Read CSV uploads into blocks."""
    lines = _select_bodies(uploads, "csv").select(
        "upload_id", array_remove(split("body", r"\r?\n"), "").alias("lines")
    )
    record_count = greatest(size("lines") - 1, lit(0))
    starts = sequence(lit(1), greatest(record_count, lit(1)), lit(BLOCK_RECORDS))
    blocks = lines.select(
        "upload_id",
        coalesce(_split_csv_line(get("lines", 0)), array()).alias("columns"),
        lit(None).cast("array<string>").alias("declared"),
        record_count.alias("record_count"),
        transform(
            starts,
            lambda start: struct(start, F.slice("lines", start + 1, BLOCK_RECORDS)),
        ).alias("blocks"),
    )
    blocks = blocks.select(
        "*", inline_outer("blocks").alias("first_record", "content")
    ).drop("blocks")

    def parse_record(line: Column) -> Column:
        fields = F.slice(_split_csv_line(line), 1, size("columns"))
        return build_dense_record(
            transform(fields, lambda field: when(field != "", field))
        )

    return (
        _repartition_blocks(blocks)
        .withColumn("records", transform("content", parse_record))
        .drop("content")
    )


def _decode_blocks(
    files: DataFrame, parse_file: Callable[[str | bytes], tuple]
) -> DataFrame:
    """Decode ``(upload_id, file content)`` rows into blocks. ``parse_file`` returns columns, types and records."""
    schema = StructType.fromDDL(_BLOCK_SCHEMA)
    block_type = to_arrow_type(schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, buffered_count = [], 0
        for upload_id, content in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            columns, declared, records = parse_file(content.as_py())
            for start in range(0, len(records) or 1, BLOCK_RECORDS):
                block = records[start : start + BLOCK_RECORDS]
                blocks.append(
                    (
                        upload_id.as_py(),
                        columns,
                        declared,
                        len(records),
                        start + 1,
                        block,
                    )
                )
                if (
                    buffered_count := buffered_count + len(block) + 1
                ) > _RECORDS_PER_BATCH:
                    yield pa.RecordBatch.from_struct_array(pa.array(blocks, block_type))
                    blocks, buffered_count = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(blocks, block_type))

    return _repartition_blocks(files.mapInArrow(decode, schema))


def read_json_blocks(uploads: DataFrame, fold_case: bool = False) -> DataFrame:
    """Read JSON uploads into blocks, parsing each as a single document or as JSON Lines.

    With ``fold_case``, fields whose names differ only in case map to the same column.
    """
    return _decode_blocks(
        _select_bodies(uploads, "json"), partial(read_body, fold_case=fold_case)
    )


def read_parquet_blocks(uploads: DataFrame) -> DataFrame:
    """Read Parquet uploads into blocks from the binary ``content`` column."""
    return _decode_blocks(
        uploads.where(file_format() == "parquet").select("upload_id", "content"),
        read_content,
    )


def read_text_blocks(uploads: DataFrame, fold_case: bool = False) -> DataFrame:
    """Read all CSV and JSON uploads into blocks."""
    return read_csv_blocks(uploads).unionByName(read_json_blocks(uploads, fold_case))


def read_upload_blocks(uploads: DataFrame) -> DataFrame:
    """Read blocks for cleaning with case-insensitive names, including Parquet if there is a ``content`` column."""
    blocks = read_text_blocks(uploads, fold_case=True)
    return (
        blocks.unionByName(read_parquet_blocks(uploads))
        if "content" in uploads.columns
        else blocks
    )


def explode_records(blocks: DataFrame, keep_empty_files: bool = False) -> DataFrame:
    """Return one row per ``record`` with its ``record_no`` in the file; both are null for a retained empty file."""
    records = blocks.select("*", posexplode_outer("records").alias("_offset", "record"))
    records = records.withColumn("record_no", col("first_record") + col("_offset"))
    records = records.drop("records", "first_record", "_offset")
    return records if keep_empty_files else records.where(col("record_no").isNotNull())


def explode_cells(records: DataFrame) -> DataFrame:
    """Return one row per value, with ``column_no``, ``column_name``, ``kind``, ``declared_type`` and ``text``."""
    cells = records.select("*", posexplode("record.texts").alias("_slot", "text"))
    column_no = coalesce(get("record.places", "_slot"), col("_slot") + 1)
    return cells.withColumns(
        {
            "column_no": column_no,
            "column_name": get("columns", column_no - 1),
            "kind": get("record.kinds", "_slot"),
            "declared_type": get("declared", column_no - 1),
        }
    ).drop("record", "columns", "declared", "_slot")


def _value_index(position: Column) -> Column:
    return coalesce(array_position("record.places", position), position).cast("int") - 1


def text_at(position: Column) -> Column:
    """Return a record's string value at a 1-based column position, or null if it is missing."""
    return get("record.texts", _value_index(position))


def scalar_at(position: Column) -> Column:
    """Return the same value as :func:`text_at`, but null for booleans and nested values."""
    kind = coalesce(
        get("record.kinds", _value_index(position)),
        get("declared", position - 1),
        lit("string"),
    )
    return when(~kind.isin("boolean", "object", "array", "other"), text_at(position))


def find_column_position(name: str) -> Column:
    """Return the 1-based position of the first column matching ``name`` case-insensitively, or null if absent."""
    lowercase_names = transform("columns", lambda column_name: lower(column_name))
    return nullif(array_position(lowercase_names, name.lower()), lit(0)).cast("int")


def read_csv_uploads(uploads: DataFrame) -> DataFrame:
    """Return one row per CSV record and header column. Empty or missing fields are null."""
    records = explode_records(read_csv_blocks(uploads))
    cells = records.select(
        "upload_id",
        "record_no",
        "record",
        posexplode("columns").alias("slot", "column_name"),
    )
    return cells.select(
        "upload_id",
        "record_no",
        (col("slot") + 1).alias("column_no"),
        "column_name",
        get("record.texts", "slot").alias("field_value"),
    )


def read_json_uploads(uploads: DataFrame) -> DataFrame:
    """Return one row per JSON record and top-level field, with its JSON type and string or numeric value."""
    kind, text = col("kind"), col("text")
    return explode_cells(explode_records(read_json_blocks(uploads))).select(
        "upload_id",
        "record_no",
        "column_name",
        kind.alias("value_kind"),
        when(kind == "string", text).alias("text_value"),
        when(kind == "number", text.cast("double")).alias("number_value"),
    )


def read_parquet_uploads(uploads: DataFrame) -> DataFrame:
    """Return one row per Parquet record and top-level column, with its type and string, numeric or timestamp value."""
    declared = col("declared_type")
    text = col("text")
    return explode_cells(explode_records(read_parquet_blocks(uploads))).select(
        "upload_id",
        "record_no",
        "column_no",
        "column_name",
        declared.alias("column_type"),
        when(declared.isin("string", "bigint", "decimal"), text).alias("text_value"),
        when(declared.isin("bigint", "double", "decimal"), text.cast("double")).alias(
            "number_value"
        ),
        when(declared == "timestamp", text.try_cast("timestamp_ntz")).alias(
            "time_value"
        ),
    )


def read_records_with_schema(uploads: DataFrame, schema: StructType) -> DataFrame:
    """Return each ``record`` cast to ``schema``, with its ``upload_id``. Column names match case-insensitively.

    Missing or unparseable values are null. A Parquet number keeps its value in any type that can represent it.
    """

    def cast_field(field: StructField, position: Column) -> Column:
        text = scalar_at(position)
        declared = get("declared", position - 1)
        if isinstance(field.dataType, IntegralType):
            decimal_value = when(
                declared.isin("double", "decimal"), text.try_cast("decimal(38, 18)")
            )
            text = coalesce(
                parse_integer(text),
                when(decimal_value % 1 == 0, decimal_value.try_cast("bigint")),
            )
        elif isinstance(field.dataType, NumericType):
            text = when(
                parse_decimal(text).isNotNull() | (declared == "double"), trim(text)
            )
        return text.try_cast(field.dataType).alias(field.name)

    positions = {
        f"_place_{index}": find_column_position(field.name)
        for index, field in enumerate(schema)
    }
    records = explode_records(read_upload_blocks(uploads).withColumns(positions))
    return records.select(
        "upload_id",
        struct(*map(cast_field, schema, map(col, positions))).alias("record"),
    )

"""Decode the bytes of Parquet uploads into records on the executors.

Spark reads Parquet only from paths and with one schema per scan. This module serializes each value to
an exact string representation, so that all upload formats share the same downstream steps. The module
is pickled by value, so executors do not need this package installed.
"""

import json
import sys

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _map_arrow_type(arrow_type: pa.DataType) -> str:
    type_matches = {
        "bigint": pa.types.is_integer(arrow_type),
        "double": pa.types.is_floating(arrow_type),
        "decimal": pa.types.is_decimal(arrow_type),
        "timestamp": pa.types.is_timestamp(arrow_type) or pa.types.is_date(arrow_type),
        "string": arrow_type in (pa.string(), pa.large_string(), pa.string_view()),
    }
    return next((name for name, is_match in type_matches.items() if is_match), "other")


def _serialize_other_value(value: pa.Scalar) -> str | None:
    try:
        return (
            json.dumps(value.as_py(), default=str, separators=(",", ":"))
            if value.is_valid
            else None
        )
    except (ValueError, OverflowError):
        return pa.repeat(value, 1).to_string(skip_new_lines=True)


def _serialize_values(values: pa.ChunkedArray, declared: str) -> list[str | None]:
    """Serialize values to strings. Numbers round-trip exactly; timestamps are in UTC, truncated to microseconds."""
    if declared == "other":
        return list(map(_serialize_other_value, values))
    if declared == "decimal":
        return [None if value is None else f"{value:f}" for value in values.to_pylist()]
    if declared == "string":
        raw_values = values.cast(pa.large_binary()).to_pylist()
        return [
            None if value is None else value.decode(errors="replace")
            for value in raw_values
        ]
    if declared == "double":
        values = values.cast(pa.float64())
    if declared == "timestamp":
        if getattr(values.type, "unit", None) == "ns":
            values = pc.floor_temporal(
                values.cast(pa.timestamp("ns")), unit="microsecond"
            )
        values = values.cast(pa.timestamp("us"), safe=False)
    return values.cast(pa.string()).to_pylist()


def read_content(content: bytes | None) -> tuple[list[str], list[str], list[tuple]]:
    """Return a Parquet file's column names, declared types and records, or empty lists if it is unreadable."""
    try:
        parquet_file = pq.ParquetFile(
            pa.BufferReader(content or b""), coerce_int96_timestamp_unit="us"
        )
        table = parquet_file.read(use_threads=False)
        names = table.column_names
    except (pa.ArrowException, OSError, UnicodeDecodeError):
        return [], [], []
    columns = [
        col.cast(col.type.value_type) if pa.types.is_dictionary(col.type) else col
        for col in table.columns
    ]
    declared = [_map_arrow_type(values.type) for values in columns]
    return (
        names,
        declared,
        [
            (None, None, texts)
            for texts in zip(*map(_serialize_values, columns, declared))
        ],
    )

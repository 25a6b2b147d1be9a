"""Recover the key order of JSON files. Role inference depends on it, but Spark's schema inference discards it."""

import json
import sys
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    json_object_keys,
    make_valid_utf8,
    posexplode,
    xxhash64,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# JSON truncated inside a number, literal or escape sequence fails to parse within this many characters of its end.
_MAX_STUB_LENGTH = 16


def _iter_object_keys(chunks: Iterable[str]) -> Iterator[tuple[str, ...]]:
    """Yield the keys of each outermost object in a JSON fragment, which may start and end at any offset."""
    decoder = json.JSONDecoder(parse_int=len, parse_float=len, strict=False)
    buffer = ""
    for chunk in chunks:
        buffer, position = buffer + chunk, 0
        while (position := buffer.find("{", position)) >= 0:
            try:
                record, position = decoder.raw_decode(buffer, position)
                yield tuple(record)
            except json.JSONDecodeError as error:
                if (
                    error.msg.startswith("Unterminated")
                    or error.pos > len(buffer) - _MAX_STUB_LENGTH
                ):
                    break
                position += 1
            except RecursionError:
                position += 1
        buffer = buffer[position:] if position >= 0 else ""


def _count_key_pairs(
    batches: Iterator[pa.RecordBatch], known_keys: set[str] | None
) -> Iterator[pa.RecordBatch]:
    def iter_chunks() -> Iterator[tuple[int, str]]:
        for batch in batches:
            rows = zip(batch["split"].to_pylist(), batch["piece"].to_pylist())
            for split_id, split_rows in groupby(rows, lambda row: row[0]):
                yield split_id, "".join(fragment + "}" for _, fragment in split_rows)

    counts = Counter()
    for _, split_chunks in groupby(iter_chunks(), lambda chunk: chunk[0]):
        for keys, group in groupby(_iter_object_keys(text for _, text in split_chunks)):
            if known_keys is None or known_keys.issuperset(keys):
                counts.update(
                    dict.fromkeys(pairwise((None, *keys)), sum(1 for _ in group))
                )
    schema = pa.struct(
        {"before": pa.string(), "name": pa.string(), "records": pa.int64()}
    )
    yield pa.RecordBatch.from_struct_array(
        pa.array([(*pair, count) for pair, count in counts.items()], schema)
    )


def key_pairs_in_documents(
    spark: SparkSession, paths: Sequence[str], known_keys: set[str] | None
) -> DataFrame:
    """Count adjacent key pairs in JSON documents. Documents are read in fragments, so they can be any size.

    A fragment may start mid-record. If the top-level ``known_keys`` are given, objects with other keys are skipped.
    """
    split_id = xxhash64("_metadata.file_path", "_metadata.file_block_start").alias(
        "split"
    )
    fragments_df = spark.read.text(list(paths), lineSep="}").select(
        split_id, make_valid_utf8("value").alias("piece")
    )
    return fragments_df.mapInArrow(
        lambda it: _count_key_pairs(it, known_keys),
        "before string, name string, records bigint",
    )


def key_pairs_in_lines(lines_df: DataFrame) -> DataFrame:
    """Count adjacent key pairs in JSON Lines records."""
    keys_df = (
        lines_df.select(json_object_keys("line").alias("names"))
        .groupBy("names")
        .count()
    )
    keys_df = keys_df.select("*", posexplode("names").alias("place", "name"))
    return keys_df.select(
        get("names", col("place") - 1).alias("before"),
        "name",
        col("count").alias("records"),
    )


def merge_key_orders(key_pairs_df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Topologically sort the keys into an order consistent with every record, even if records omit keys.

    When records conflict, pick the key that least often follows a key that has not been ordered yet.
    Only one count per key pair is collected to the driver.
    """
    successors = {key: Counter() for key in keys}
    occurrences = Counter()
    in_degree = Counter()
    for previous_key, key, count in (
        key_pairs_df.groupBy("before", "name").sum("records").collect()
    ):
        occurrences[key] += count
        if previous_key in successors and previous_key != key:
            successors[previous_key][key] += count
            in_degree[key] += count
    order = []
    remaining = [key for key in keys if occurrences[key]]
    while remaining:
        order.append(
            min(
                remaining,
                key=lambda key: (in_degree[key] / occurrences[key], -occurrences[key]),
            )
        )
        remaining.remove(order[-1])
        in_degree.subtract(successors[order[-1]])
    return order + [key for key in keys if not occurrences[key]]

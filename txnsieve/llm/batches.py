"""Run NumPy code on the Arrow batches of a task, in slices of bounded size."""

import io
import re
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from txnsieve.sources import files
from txnsieve.workspace import get_shared_folder

SLICE_BYTES = 2 * 1024 * 1024
BATCH_BYTES = 4 * SLICE_BYTES
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]

# Matches a space followed by a UTF-8 lead byte that cannot start a whitespace character.
_WORD_BOUNDARY_PATTERN = re.compile(rb" [A-Za-z\xc3-\xe0\xe4-\xf4]")
_contexts_with_package = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip this package into the shared folder and distribute it so that executors can import it."""
    spark_context = spark.sparkContext
    if spark_context in _contexts_with_package:
        return
    package_dir = Path(__file__).resolve().parents[1]
    if package_dir.is_dir():
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = files.join(
            get_shared_folder(spark),
            f"{package_dir.name}-{spark_context.applicationId}.zip",
        )
        files.write_bytes(spark, path, zip_buffer.getvalue())
        spark_context.addPyFile(files.qualify_path(spark, path))
    _contexts_with_package.add(spark_context)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields lists of columns in ``schema`` order.

    Several copies of each batch are held off-heap, on both the JVM and Python sides. Unless the session
    already sets a batch size, this lowers it from Spark's 64 MiB to ``BATCH_BYTES`` to limit memory use.
    """
    spark = df.sparkSession
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(
                list(columns), names=[str(index) for index in range(len(columns))]
            )
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Replace the ``text`` column with the columns that ``func`` computes from an array of texts."""
    passthrough_columns = [name for name in df.columns if name != "text"]

    def process_partition(batches: Batches) -> Iterator[Sequence]:
        for batch in slice_text_batches(batches):
            yield [*(batch[name] for name in passthrough_columns), *func(batch["text"])]

    return map_batches(
        df,
        process_partition,
        ", ".join(filter(None, [declared(df, passthrough_columns), schema])),
    )


def declared(df: DataFrame, names: Sequence[str]) -> str:
    """Return the DDL schema string for the given passthrough columns."""
    return ", ".join(
        f"{name} {df.schema[name].dataType.simpleString()}" for name in names
    )


def slice_text_batches(batches: Batches) -> Batches:
    """Split batches into slices of about ``SLICE_BYTES`` of text. An oversized text gets its own slice."""
    for batch in batches:
        for start, end in blocks(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
        ):
            yield batch.slice(start, end - start)


def split_oversized_text(texts: pa.Array) -> list[pa.Array]:
    """Split a single oversized text at word boundaries into chunks of about ``SLICE_BYTES``.

    Returns an empty list for any other slice. Chunking limits memory use, since per-character
    arrays are many times larger than the text itself.
    """
    data, split_offsets = flatten_bytes(texts)[0], [0]
    while len(texts) == 1 and (
        boundary := _WORD_BOUNDARY_PATTERN.search(data, split_offsets[-1] + SLICE_BYTES)
    ):
        split_offsets.append(boundary.start())
    chunks = unflatten_bytes(data, np.array([*split_offsets, len(data)]), pa.string())
    return (
        [chunks.slice(index, 1) for index in range(len(chunks))]
        if len(chunks) > 1
        else []
    )


def align_batches_to_groups(batches: Batches, keys: Sequence[str]) -> Batches:
    """Rebatch input sorted by ``keys`` so that no group spans batches. Each group must fit in memory."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_group_start = int(
            np.flatnonzero(
                group_start_mask(*(batch[key].to_numpy() for key in keys))
            ).max(initial=0)
        )
        if last_group_start:
            yield batch.slice(0, last_group_start)
        pending = [batch.slice(last_group_start)]
    yield from filter(len, pending)


def group_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any of ``keys``."""
    is_group_start = np.arange(len(keys[0])) == 0
    for key in keys:
        is_group_start[1:] |= key[1:] != key[:-1]
    return is_group_start


def blocks(costs: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges with a total cost within ``budget``. An item over budget gets its own range."""
    cumulative_costs = lengths_to_offsets(costs)
    start = 0
    while start < len(costs):
        end = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_costs, cumulative_costs[start] + budget, "right"
                )
            )
            - 1,
        )
        yield start, end
        start = end


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes and value offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.binary()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets without copying ``data``. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)

"""Pack documents into training sequences using best-fit decreasing bin packing.

Following Ding et al., "Fewer Truncations Improve Language Modeling" (ICML 2024), a document is split
only when necessary: into full windows and one remainder. These pieces are hash-partitioned into shards
of bounded size, Spark sorts each shard by descending length, and a single pass assigns each piece to
the open sequence with the least remaining capacity that fits it. Token IDs are computed once and
shuffled once.
"""

import functools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, octet_length, pmod, xxhash64

from txnsieve.errors import SettingError
from txnsieve.functions.columns import column
from txnsieve.llm.batches import (
    Batches,
    unflatten_bytes,
    declared,
    flatten_bytes,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    group_start_mask,
    slice_text_batches,
    align_batches_to_groups,
)
from txnsieve.llm.corpus import valid_utf8_text, with_duplicate_index
from txnsieve.llm.tokenizer import TokenizerFile, load

ID_TYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 24 * 1024 * 1024
_ROW_BYTES = 64
# Identical rows hash to one shard. Document IDs with more rows than this are salted with a duplicate index.
_COPIES_PER_SHARD = 256


class Encoder:
    """Encodes texts as token IDs, caching the results per pre-token until the cache is full."""

    def __init__(self, file: TokenizerFile):
        self._tokenizer = load(file)
        self._pre_tokens = pa.array([], pa.string())
        self._ids = pa.array([], pa.large_list(pa.from_numpy_dtype(ID_TYPE)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and each text's offset into them."""
        pre_tokens, offsets = self._tokenizer.pre_tokens(texts)
        dict_encoded = pre_tokens.cast(pa.string()).dictionary_encode()
        # Look up cached pre-tokens in the batch's dictionary, so the hash table is built on the smaller side.
        dict_indices = pc.index_in(self._pre_tokens, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            dict_indices.is_valid()
        )
        cache_misses = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._ids) + np.arange(len(cache_misses))
        id_lookup = pa.concat_arrays(
            [
                self._ids,
                pa.array(
                    self._tokenizer.encode(cache_misses.to_pylist()), self._ids.type
                ),
            ]
        )
        if (
            id_lookup.nbytes + self._pre_tokens.nbytes + cache_misses.nbytes
            <= _MAX_CACHE_BYTES
        ):
            self._pre_tokens, self._ids = (
                pa.concat_arrays([self._pre_tokens, cache_misses]),
                id_lookup,
            )
        token_ids = id_lookup.take(cache_indices).take(dict_encoded.indices)
        return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[offsets]


_get_encoder = functools.lru_cache(maxsize=1)(Encoder)


class BestFitPacker:
    """Best-fit bin packer that indexes open sequences by remaining capacity in a segment tree.

    Leaf ``r`` stores ``r`` while some sequence has exactly that capacity left, and each parent stores the
    maximum of its children. The leaf for a full window is always set and represents a new sequence.
    """

    def __init__(self, window: int):
        self._window = window
        self._leaves = 1 << window.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)
        self._opened = 0
        self._set(window, window)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting sequence and return the sequence index and the piece's offset."""
        capacity = self._tightest(length)
        if capacity == self._window:
            sequence_index, self._opened = self._opened, self._opened + 1
        else:
            sequence_index = self._with_room[capacity].pop()
            if not self._with_room[capacity]:
                self._set(capacity, 0)
        if remaining := capacity - length:
            self._with_room[remaining].append(sequence_index)
            self._set(remaining, remaining)
        return sequence_index, self._window - capacity

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        return node - self._leaves

    def _set(self, capacity: int, value: int) -> None:
        node = self._leaves + capacity
        self._tree[node] = value
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])


def _tokenize_and_split(
    batches: Batches, tokenizer: TokenizerFile, window: int, eos_id: int
) -> Iterator[list]:
    for batch in slice_text_batches(batches):
        token_ids, offsets = _get_encoder(tokenizer).encode(batch["text"])
        token_ids = np.insert(token_ids, offsets[1:], eos_id)
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // window)
        row_indices = np.repeat(np.arange(len(batch)), piece_counts)
        starts = concat_ranges(0, piece_counts) * window
        lengths = np.minimum(token_counts[row_indices] - starts, window)
        pieces = unflatten_bytes(
            token_ids, lengths_to_offsets(lengths) * ID_TYPE.itemsize
        )
        yield [
            batch["doc_id"].take(row_indices),
            starts,
            lengths,
            token_counts[row_indices],
            pieces,
            batch["twin"].take(row_indices),
        ]


def _assign_to_sequences(batches: Batches, window: int, shards: int) -> Iterator[list]:
    current_shard, packer = None, None
    # Buffer the task's single shard before yielding: the worker socket can deadlock if both directions fill up.
    for batch in list(batches):
        assignments = np.empty((2, len(batch)), np.int64)
        for row_index, (shard, length) in enumerate(
            zip(batch["shard"].to_pylist(), batch["length"].to_pylist())
        ):
            if shard != current_shard:
                current_shard = shard
                packer = BestFitPacker(window)
            sequence_index, offset = packer.place(length)
            assignments[:, row_index] = sequence_index * shards + shard, offset
        yield [*batch.drop_columns("shard").columns, *assignments]


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    window: int = 1024,
    eos_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = 16 * 1024 * 1024,
) -> DataFrame:
    """Tokenize documents, split them into pieces and assign each piece to a sequence.

    Returns one row per piece: ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``ids``,
    ``sequence_id`` and ``offset``.

    ``eos_id`` is appended to every document, so a null or empty text produces only that token. Every
    token belongs to exactly one piece, regardless of text length; ``ids`` stores them as little-endian
    32-bit integers. A sequence's pieces are contiguous from offset 0. Sequence IDs are unique but not
    consecutive.

    All rows are packed, including those with null or duplicate IDs. Pieces of equal length are ordered
    by ``doc_id`` and ``start``, so the result is deterministic. Other columns are ignored, and empty input
    returns no rows. Each shard covers about ``shard_bytes`` of text, even with heavily duplicated rows.
    """
    if window < 1 or shard_bytes < 1:
        raise SettingError("window and shard_bytes must be positive")
    texts = docs.select(column(id_column), valid_utf8_text(text_column)).toDF(
        "doc_id", "text"
    )
    num_shards = (
        texts.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 0
    ) // shard_bytes + 1
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    schema = f"{declared(texts, ['doc_id'])}, start bigint, length bigint, doc_tokens bigint, ids binary"
    texts = with_duplicate_index(texts, above=_COPIES_PER_SHARD)
    pieces = (
        map_batches(
            texts,
            lambda batches: _tokenize_and_split(
                batches, broadcast_tokenizer.value, window, eos_id
            ),
            f"{schema}, twin bigint",
        )
        .withColumn(
            "shard",
            pmod(
                xxhash64(col("doc_id").cast("string"), "twin", "start", "ids"),
                lit(num_shards),
            ),
        )
        .drop("twin")
        .repartitionById(num_shards, col("shard").cast("int"))
        .sortWithinPartitions(
            "shard", desc("length"), "doc_id", "start", "doc_tokens", "ids"
        )
    )
    pack_partition = functools.partial(
        _assign_to_sequences, window=window, shards=num_shards
    )
    return map_batches(
        pieces, pack_partition, f"{schema}, sequence_id bigint, offset bigint"
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return ``sequence_id``, ``n_tokens``, ``piece_offsets`` and the padded ``input_ids`` for each sequence.

    A sequence is padded to ``window`` unless its length is a power of two.
    """

    def assemble_partition(batches: Batches) -> Iterator[list]:
        for batch in align_batches_to_groups(batches, ["sequence_id"]):
            sequence_ids = batch["sequence_id"].to_numpy()
            boundaries = np.append(
                np.flatnonzero(group_start_mask(sequence_ids)), len(batch)
            )
            token_bytes, byte_offsets = flatten_bytes(batch["ids"])
            lengths = np.diff(byte_offsets[boundaries]) // ID_TYPE.itemsize
            padded_offsets = lengths_to_offsets(
                np.where(np.bitwise_count(lengths) == 1, lengths, window)
            )
            input_ids = np.full(padded_offsets[-1], pad_id, np.int32)
            input_ids[concat_ranges(padded_offsets[:-1], lengths)] = token_bytes.view(
                ID_TYPE
            )
            piece_offsets = pa.ListArray.from_arrays(boundaries, batch["offset"])
            yield [
                sequence_ids[boundaries[:-1]],
                lengths,
                piece_offsets,
                pa.ListArray.from_arrays(padded_offsets, input_ids),
            ]

    partitioned_pieces = pieces.select("sequence_id", "offset", "ids").repartition(
        "sequence_id"
    )
    schema = "sequence_id bigint, n_tokens bigint, piece_offsets array<bigint>, input_ids array<int>"
    return map_batches(
        partitioned_pieces.sortWithinPartitions("sequence_id", "offset"),
        assemble_partition,
        schema,
    )

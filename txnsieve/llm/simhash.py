"""Near-duplicate detection by SimHash, with a byte-position inverted index and count filtering.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. The index
maps each (position, byte) to a posting list of fingerprints. Pair co-occurrences are counted across
these lists, and candidates that reach the threshold are verified by exact Hamming distance.

A single posting list would hold 1/256 of the corpus, so the index is sharded. A qualifying pair has at
least half its matches in one half of the fingerprint, so it shares a shard keyed by that many bytes of
that half: 8 keys of 24 bits for ``d = 3``. An oversized shard is split by extending its key by one byte
in ``d + 1`` ways, at least one of which keeps the pair together. Sharding therefore loses no edges,
and each task emits a spanning forest.
"""

import itertools
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    lpad,
    struct,
    transform,
)

from txnsieve.errors import SettingError
from txnsieve.llm.batches import (
    Batches,
    blocks,
    declared,
    map_batches,
    map_texts,
    concat_ranges,
    group_start_mask,
    align_batches_to_groups,
)
from txnsieve.llm.components import connected_components, merge_roots
from txnsieve.llm.corpus import DOC_KEY_COLUMNS, Corpus, text_or_empty
from txnsieve.operators.joins import (
    GROUP_ROWS,
    GroupTable,
    broadcast_if_small,
    group_sizes,
)
from txnsieve.workspace import materialize

HASH_SEED = 42

_BYTES = 8
_SHARD = ("mask", "key")
_SHINGLES_AT_ONCE = 65_535
_TALLIES_AT_ONCE = 1_000_000


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a text's SimHash as an unsigned integer, by strict bitwise majority of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only A-Z is lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes())


def _fingerprints(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    return [
        np.array(
            [fingerprint(text, shingle_words) for text in texts.to_pylist()], np.uint64
        ).view(np.int64)
    ]


def _masks(position_sets: list[tuple[int, ...]]) -> Column:
    """Build an array column with one bitmask per set of byte positions."""
    masks = np.array(
        [
            sum(0xFF << 8 * position for position in positions)
            for positions in position_sets
        ],
        np.uint64,
    )
    return array(*(lit(mask).cast("bigint") for mask in masks.view(np.int64).tolist()))


def _sharded(nodes: DataFrame, max_distance: int, shard_size: int) -> DataFrame:
    """Assign fingerprints to shards so that every pair within ``max_distance`` shares at least one shard."""
    min_matches = _BYTES - max_distance
    key_bytes = (min_matches + 1) // 2
    keys = [
        positions
        for half in (range(4), range(4, 8))
        for positions in itertools.combinations(half, key_bytes)
    ]
    entries = nodes.select("node", "fingerprint", explode(_masks(keys)).alias("mask"))
    mask = col("mask")
    is_oversized = col("is_crowded")
    non_key_bytes = F.filter(
        _masks([(position,) for position in range(_BYTES)]),
        lambda byte: byte.bitwiseAND(mask) == 0,
    )
    extended_masks = transform(
        F.slice(non_key_bytes, 1, max_distance + 1), lambda byte: byte.bitwiseOR(mask)
    )
    completed_shards = []
    while True:
        entries = entries.withColumn("key", col("fingerprint").bitwiseAND(mask))
        shards = group_sizes(entries, _SHARD).filter(col(GROUP_ROWS) > 1)
        shards = shards.withColumn(
            "is_crowded", (col(GROUP_ROWS) > shard_size) & lit(key_bytes < min_matches)
        )
        shards = GroupTable.store(shards, _SHARD)
        entries = shards.join_to(entries, "inner")
        if shards.table.filter(is_oversized).isEmpty():
            return reduce(DataFrame.unionByName, completed_shards, entries).drop(
                "is_crowded"
            )
        entries = materialize(entries, "shards")
        completed_shards.append(entries.filter(~is_oversized))
        entries = entries.filter(is_oversized).select(
            "node", "fingerprint", explode(extended_masks).alias("mask")
        )
        entries, key_bytes = entries.distinct(), key_bytes + 1


def _qualifying_pairs(
    batch: pa.RecordBatch, min_matches: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of candidate row pairs that share a shard and match in at least ``min_matches`` byte positions."""
    masks, keys, fingerprints = (
        batch[name].to_numpy() for name in (*_SHARD, "fingerprint")
    )
    shard_ids = np.cumsum(group_start_mask(masks, keys))
    # Key bytes always match within a shard and need no posting lists, but every pair must still appear in some list.
    is_key_byte = masks.view(np.uint8).reshape(-1, _BYTES) > 0
    is_implied_match = is_key_byte & (np.cumsum(is_key_byte, axis=1) < min_matches)
    required_matches = min_matches - is_implied_match.sum(axis=1)

    rows, positions = np.nonzero(~is_implied_match)
    index_keys = (shard_ids[rows] * _BYTES + positions) * 256 + fingerprints.view(
        np.uint8
    ).reshape(-1, _BYTES)[rows, positions]
    order = np.argsort(index_keys, kind="stable")
    postings = rows[order]
    hit_starts = np.argsort(order) + 1
    hit_counts = np.searchsorted(index_keys[order], index_keys, "right") - hit_starts

    for block in blocks(np.bincount(rows, hit_counts), _TALLIES_AT_ONCE):
        span = slice(*np.searchsorted(rows, block))
        hits = (
            np.repeat(rows[span], hit_counts[span]) * len(batch)
            + postings[concat_ranges(hit_starts[span], hit_counts[span])]
        )
        pairs, match_counts = np.unique(hits, return_counts=True)
        yield np.divmod(
            pairs[match_counts >= required_matches[pairs // len(batch)]], len(batch)
        )


def _spanning_links(batches: Batches, max_distance: int) -> Iterator[list]:
    for batch in align_batches_to_groups(batches, _SHARD):
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        roots = np.arange(len(batch))
        for left, right in _qualifying_pairs(batch, _BYTES - max_distance):
            is_match = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                <= max_distance
            )
            roots = merge_roots(roots, left[is_match], right[is_match])
        non_root_rows = np.flatnonzero(roots != np.arange(len(batch)))
        yield [
            batch["node"].take(non_root_rows),
            batch["node"].take(roots[non_root_rows]),
        ]


def near_links(
    nodes: DataFrame, max_distance: int = 3, shard_size: int = 4096
) -> DataFrame:
    """Return edges ``(node, other)`` with the same connected components as all pairs within ``max_distance`` bits.

    ``nodes`` must contain ``node`` and a unique bigint ``fingerprint``. A shard larger than ``shard_size`` is
    split until its key covers all but ``max_distance`` bytes, which caps it at 256 ** max_distance rows.
    """
    if not 0 <= max_distance < _BYTES:
        raise SettingError(f"max_distance must be from 0 to {_BYTES - 1}")
    entries = (
        _sharded(nodes, max_distance, shard_size)
        .repartition(*_SHARD)
        .sortWithinPartitions(*_SHARD, "node")
    )
    schema = declared(nodes.withColumn("other", col("node")), ["node", "other"])
    return map_batches(
        entries, partial(_spanning_links, max_distance=max_distance), schema
    )


def _components(corpus: Corpus, shingle_words: int, max_distance: int) -> DataFrame:
    if shingle_words < 1:
        raise SettingError("shingle_words must be positive")
    texts = corpus.rows.select(*DOC_KEY_COLUMNS, col("text").cast("binary"))
    fingerprints = map_texts(
        texts, partial(_fingerprints, shingle_words=shingle_words), "fingerprint bigint"
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    doc_key = struct(*DOC_KEY_COLUMNS)
    nodes = fingerprints.groupBy("fingerprint").agg(
        F.min(doc_key).alias("node"), count("*").alias(GROUP_ROWS)
    )
    nodes = materialize(nodes, "nodes")
    roots = connected_components(near_links(nodes, max_distance))
    duplicate_groups = (
        nodes.join(broadcast_if_small(roots), "node", "left")
        .filter(col("root").isNotNull() | (col(GROUP_ROWS) > 1))
        .select("fingerprint", coalesce("root", "node").alias("root"), GROUP_ROWS)
    )
    root = coalesce("root", doc_key)
    return (
        GroupTable.store(duplicate_groups, ["fingerprint"])
        .join_to(fingerprints)
        .select(
            *DOC_KEY_COLUMNS,
            lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
            root.doc_id.alias("component_id"),
            root.eqNullSafe(doc_key).alias("kept"),
        )
    )


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Return one row per document with ``doc_id``, hex ``fingerprint``, ``component_id`` and ``kept``.

    Documents are connected when their fingerprints differ in at most ``max_distance`` bits. Each component
    is identified by its smallest id, and that row is kept. Null ids sort first, and exactly one copy of a
    duplicated row is kept. Null texts and texts with no words have fingerprint 0 and are matched normally.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    corpus = Corpus.of(docs, id_column, text=text_or_empty(text_column))
    return _components(corpus, shingle_words, max_distance).drop("twin")


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Return the rows that ``near_duplicates`` marks as kept, with all columns unchanged."""
    corpus = Corpus.of(docs, id_column, text=text_or_empty(text_column))
    return corpus.without(
        _components(corpus, shingle_words, max_distance).filter(~col("kept"))
    )

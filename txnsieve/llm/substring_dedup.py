"""Exact substring deduplication by suffix sorting (Lee et al., "Deduplicating Training Data", ACL 2022).

Equal substrings are adjacent in the corpus's suffix order, which ``prefix_free`` builds from the
suffix arrays of a dictionary and a parse. They also begin with the same phrase suffix and so share
its closing trigger. The sort is therefore sharded by trigger, and phrases with a unique trigger are
skipped. The remaining data is highly repetitive, which is where prefix-free parsing is most effective.

Long texts are split into overlapping segments, so row and task sizes do not grow with a text's phrase count.
Hashes are used only to partition phrases; equality is checked on bytes. A trigger too frequent for one
shard is distributed across the cluster by grouping on individual substrings, with map-side aggregation.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from txnsieve.llm.batches import (
    Batches,
    declared,
    flatten_bytes,
    map_batches,
    group_start_mask,
    slice_text_batches,
    align_batches_to_groups,
)
from txnsieve.llm.corpus import DOC_KEY_COLUMNS, Corpus, evaluate_once, text_or_empty
from txnsieve.llm.prefix_free import PrefixFreeParser, sliding_byte_view
from txnsieve.operators.joins import GROUP_ROWS, null_safe_join
from txnsieve.workspace import materialize, materialize_step

# A segment contains the substrings that start within this many bytes of its ``base`` offset.
_SEGMENT_BYTES = 32_768
_SEGMENT_KEYS = (*DOC_KEY_COLUMNS, "base")

# A run represents the substrings at ``strings`` consecutive byte offsets of a segment, beginning at ``start``.
# Each phrase has one run, and its closing trigger starts ``gap`` bytes into the phrase.
_RUN_COLUMNS = ("start", "strings")
_PHRASE_COLUMNS = (*_RUN_COLUMNS, "gap", "is_frequent")

# Tasks identify frequent triggers by hash modulo this number, which bounds the lookup size for any corpus.
# A rarer trigger that collides with one is also treated as frequent, which does not affect the result.
_TRIGGER_SLOTS = 2**22


def _split_into_segments(texts: DataFrame, length: int) -> DataFrame:
    """Split texts into overlapping segments so that each substring of ``length`` bytes belongs to exactly one."""

    def split_text(text: Column) -> Column:
        def build_segment(base: Column) -> Column:
            return struct(
                base.alias("base"),
                substring(text, base + 1, _SEGMENT_BYTES + length - 1).alias("text"),
            )

        last_start = greatest(F.length(text) - length, lit(0))
        return transform(
            sequence(lit(0), last_start, lit(_SEGMENT_BYTES)), build_segment
        )

    return texts.select(
        *DOC_KEY_COLUMNS, inline(evaluate_once(col("text"), split_text))
    )


def _find_unique_phrase_starts(
    segments: DataFrame, parser: PrefixFreeParser, shard_size: int
) -> DataFrame:
    """For each segment, collect into ``lone`` the start offsets of phrases whose closing trigger is globally unique.

    Phrase locations are aggregated with the trigger counts to avoid joining the counts back to all phrases.
    Each frequent trigger's slot is listed in the ``frequent`` column of an arbitrary row.
    """

    def parse_batches(batches: Batches) -> Iterator[list]:
        for batch in slice_text_batches(batches):
            rows, starts, _, _, triggers = parser.phrases(*flatten_bytes(batch["text"]))
            doc_offsets = batch["base"].to_numpy()[rows] + starts
            yield [
                *batch.select(DOC_KEY_COLUMNS).take(rows).columns,
                doc_offsets.astype(np.int32),
                triggers,
            ]

    phrases = map_batches(
        segments,
        parse_batches,
        f"{declared(segments, DOC_KEY_COLUMNS)}, place int, trigger bigint",
    )
    location_aggs = (F.max(name).alias(name) for name in (*DOC_KEY_COLUMNS, "place"))
    trigger_counts = phrases.groupBy("trigger").agg(
        count("*").alias(GROUP_ROWS), *location_aggs
    )
    is_unique = col(GROUP_ROWS) == 1
    is_frequent = col(GROUP_ROWS) > shard_size
    start = col("place") % _SEGMENT_BYTES
    selected_triggers = trigger_counts.filter(is_unique | is_frequent).withColumn(
        "base", col("place") - start
    )
    return selected_triggers.groupBy(*_SEGMENT_KEYS).agg(
        collect_list(when(is_unique, start.cast("smallint"))).alias("lone"),
        collect_list(
            when(is_frequent, pmod("trigger", lit(_TRIGGER_SLOTS)).cast("int"))
        ).alias("frequent"),
    )


def _find_shared_phrases(
    segments: DataFrame, parser: PrefixFreeParser, shard_size: int
) -> DataFrame:
    """Return segments containing phrases with a repeated closing trigger, with those phrases as parallel arrays."""
    trigger_stats = materialize(
        _find_unique_phrase_starts(segments, parser, shard_size), "tally"
    )
    frequent_slots = (
        trigger_stats.select(explode("frequent")).distinct().toArrow()[0].to_numpy()
    )

    def parse_batches(batches: Batches) -> Iterator[list]:
        for batch in slice_text_batches(batches):
            rows, starts, *other_fields = parser.phrases(*flatten_bytes(batch["text"]))
            unique_starts = (
                batch["lone"].value_parent_indices().to_numpy() * _SEGMENT_BYTES
                + batch["lone"].flatten().to_numpy()
            )
            is_shared = np.isin(
                rows * _SEGMENT_BYTES + starts,
                unique_starts,
                assume_unique=True,
                invert=True,
            )
            rows, *int_fields, triggers = (
                values[is_shared] for values in (rows, starts, *other_fields)
            )
            fields = [
                *np.array(int_fields, np.int16),
                np.isin(triggers % _TRIGGER_SLOTS, frequent_slots, kind="table"),
            ]
            group_starts = np.flatnonzero(group_start_mask(rows))
            list_offsets = np.append(group_starts, len(rows)).astype(np.int32)
            parent_segments = batch.select([*_SEGMENT_KEYS, "text"]).take(
                rows[group_starts]
            )
            yield [
                *parent_segments.columns,
                *(pa.ListArray.from_arrays(list_offsets, values) for values in fields),
            ]

    phrase_schema = "start array<smallint>, strings array<smallint>, gap array<smallint>, is_frequent array<boolean>"
    joined = null_safe_join(
        segments, trigger_stats.drop("frequent").hint("merge"), _SEGMENT_KEYS, "left"
    )
    return map_batches(
        joined,
        parse_batches,
        f"{declared(segments, [*_SEGMENT_KEYS, 'text'])}, {phrase_schema}",
    )


def _extract_fragments(
    shared_phrases: DataFrame, length: int, is_frequent: bool
) -> DataFrame:
    """Return one row per shared phrase matching ``is_frequent``, with the ``fragment`` covering its substrings."""

    def extract_from_text(text: Column) -> Column:
        def add_fragment(phrase: Column) -> Column:
            return phrase.withField(
                "fragment",
                substring(text, phrase.start + 1, phrase.strings + (length - 1)),
            )

        return transform(
            F.filter(
                arrays_zip(*_PHRASE_COLUMNS),
                lambda phrase: phrase.is_frequent == is_frequent,
            ),
            add_fragment,
        )

    segments = shared_phrases.filter(array_contains("is_frequent", is_frequent))
    return segments.select(
        *_SEGMENT_KEYS, inline(evaluate_once(col("text"), extract_from_text))
    ).drop("is_frequent", "strings")


def _first_occurrences_by_suffix_order(
    fragments: DataFrame, parser: PrefixFreeParser
) -> DataFrame:
    """Find the first occurrence of each substring by suffix sorting, and return these occurrences as runs."""

    def find_first_runs(batches: Batches) -> Iterator[list]:
        for batch in align_batches_to_groups(batches, ["trigger"]):
            # Fragments are in corpus order within each trigger, so deduplication keeps the earliest occurrence.
            batch = batch.take(
                pc.index_in(batch["fragment"].unique(), batch["fragment"])
            )
            data, offsets = flatten_bytes(batch["fragment"])
            positions, order = parser.suffix_order(data, offsets)
            suffix_array = positions[order]
            group_starts = np.flatnonzero(
                group_start_mask(
                    sliding_byte_view(data, f"S{parser.length}")[suffix_array]
                )
            )
            is_first = np.zeros(len(data), np.int8)
            is_first[np.minimum.reduceat(suffix_array, group_starts)] = 1
            starts, ends = (
                np.flatnonzero(np.diff(is_first, prepend=np.int8(0))).reshape(-1, 2).T
            )
            rows = np.searchsorted(offsets, starts, "right") - 1
            starts_in_segment = batch["start"].to_numpy()[rows] + starts - offsets[rows]
            yield [
                *batch.select(_SEGMENT_KEYS).take(rows).columns,
                *np.array([starts_in_segment, ends - starts], np.int32),
            ]

    trigger_hash = xxhash64(substring("fragment", col("gap") + 1, lit(parser.width)))
    shards = fragments.repartition(trigger_hash).withColumn("trigger", trigger_hash)
    shards = shards.sortWithinPartitions("trigger", *_SEGMENT_KEYS, "start")
    return map_batches(
        shards,
        find_first_runs,
        f"{declared(fragments, _SEGMENT_KEYS)}, start int, strings int",
    )


def _first_occurrences_by_aggregation(fragments: DataFrame, length: int) -> DataFrame:
    """Find first-occurrence runs for frequent triggers by deduplicating fragments, then substrings."""
    earliest = F.min(struct(*_SEGMENT_KEYS, "start")).alias("earliest")
    deduplicated = fragments.groupBy("fragment").agg(earliest)
    offsets = explode(sequence(lit(0), F.length("fragment") - length)).alias("step")
    substrings = deduplicated.select("fragment", "earliest.*", offsets).withColumn(
        "start", col("start") + col("step")
    )
    first_occurrences = substrings.groupBy(
        substring("fragment", col("step") + 1, lit(length))
    ).agg(earliest)
    return first_occurrences.select("earliest.*", lit(1).alias("strings"))


def _find_spans(batches: Batches, length: int) -> Iterator[list]:
    """Yield each segment's maximal byte ranges covered by substrings in a shared run but no first-occurrence run."""
    stride = _SEGMENT_BYTES + 2 * length
    for batch in batches:
        boundaries, deltas = [], []
        for prefix, delta in (("", 1), ("first_", -1)):
            starts, counts = (
                batch[prefix + name].flatten().to_numpy() for name in _RUN_COLUMNS
            )
            starts = (
                batch[prefix + "start"].value_parent_indices().to_numpy() * stride
                + starts
            )
            boundaries += [starts, starts + counts]
            deltas += [np.full(len(starts), delta), np.full(len(starts), -delta)]
        positions, position_indices = np.unique(
            np.concatenate(boundaries), return_inverse=True
        )
        duplicate_indices = np.flatnonzero(
            np.cumsum(np.bincount(position_indices, np.concatenate(deltas)))
        )
        if len(duplicate_indices):
            starts = positions[duplicate_indices]
            ends = positions[duplicate_indices + 1] + length - 1
            has_gap = starts[1:] > ends[:-1]
            spans = np.array(
                [starts[np.append(True, has_gap)], ends[np.append(has_gap, True)]]
            )
            rows = spans[0] // stride
            spans += batch["base"].to_numpy()[rows] - rows * stride
            yield [
                *batch.select(DOC_KEY_COLUMNS).take(rows).columns,
                *spans.astype(np.int32),
            ]


def _find_duplicate_spans(
    segments: DataFrame, parser: PrefixFreeParser, shard_size: int
) -> DataFrame:
    """Return sorted ``spans`` for each document with duplicate text. Spans from adjacent segments may overlap."""
    length = parser.length
    shared = materialize_step(
        segments.sparkSession,
        partial(_find_shared_phrases, segments, parser, shard_size),
        "shared",
    )
    first_runs = materialize(
        _first_occurrences_by_suffix_order(
            _extract_fragments(shared, length, is_frequent=False), parser
        ),
        "firsts",
    )
    first_runs = first_runs.union(
        _first_occurrences_by_aggregation(
            _extract_fragments(shared, length, is_frequent=True), length
        )
    )
    first_runs = first_runs.groupBy(*_SEGMENT_KEYS).agg(
        collect_list(struct(*_RUN_COLUMNS)).alias("all")
    )
    first_runs = first_runs.select(
        *_SEGMENT_KEYS,
        *(col(f"all.{name}").alias(f"first_{name}") for name in _RUN_COLUMNS),
    )
    runs = null_safe_join(
        shared.select(*_SEGMENT_KEYS, *_RUN_COLUMNS),
        first_runs.hint("merge"),
        _SEGMENT_KEYS,
        "left",
    )
    spans = map_batches(
        runs,
        partial(_find_spans, length=length),
        f"{declared(runs, DOC_KEY_COLUMNS)}, start int, end int",
    )
    return spans.groupBy(*DOC_KEY_COLUMNS).agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans, which must be sorted and not nested. Null input returns an empty array."""

    def has_gap_before(index: Column) -> Column:
        return coalesce(get(spans, index).start > get(spans, index - 1).end, lit(True))

    first_spans = F.filter(spans, lambda _, index: has_gap_before(index))
    last_spans = F.filter(spans, lambda _, index: has_gap_before(index + 1))
    merged = zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last.end)
    )
    return coalesce(merged, array())


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the given byte spans from ``text``. Spans must be sorted and disjoint."""

    # Join the parts as strings, which preserves their bytes. Reducing with concat would take quadratic time.
    def join_remaining_parts(text: Column) -> Column:
        starts = array_prepend(spans.end, 0)
        ends = array_append(spans.start, F.length(text))
        parts = zip_with(
            starts,
            ends,
            lambda start, end: substring(text, start + 1, end - start).cast("string"),
        )
        return array_join(parts, "").cast("binary")

    return when(size(spans) == 0, text).otherwise(
        evaluate_once(text, join_remaining_parts)
    )


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_size: int = 8192,
) -> DataFrame:
    """Return one row per input row with ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes.

    A byte is removed if it is part of a substring of ``length`` bytes that also occurs earlier, either in a
    document with a smaller id or at a lower offset in the same document. Substrings may overlap, never cross
    documents, and are matched against the original input. Spans are maximal, zero-based and end-exclusive.
    A span boundary can split a multi-byte character, so ``kept`` is binary.

    Null text is treated as empty, texts shorter than ``length`` are unchanged, and long texts are not truncated.
    Null ids sort first. Rows that share an id are treated as separate documents in read order, so a duplicate
    row is deduplicated like any other copy. Other columns are ignored, and empty input returns no rows.
    ``shard_size`` caps the number of phrases per trigger in a task and does not affect the result.
    """
    corpus = Corpus.of(docs, id_column, text=text_or_empty(text_column).cast("binary"))
    spans = _find_duplicate_spans(
        _split_into_segments(corpus.rows, length), PrefixFreeParser(length), shard_size
    )
    docs_with_spans = corpus.joined(spans).select(
        "doc_id", "text", _merge_spans(col("spans")).alias("spans")
    )
    n_bytes = F.length("text").cast("bigint")
    deduplicated_text = _remove_spans(col("text"), col("spans"))
    return docs_with_spans.select(
        "doc_id", n_bytes.alias("n_bytes"), "spans", deduplicated_text.alias("kept")
    )

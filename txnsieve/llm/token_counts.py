"""Count tokens without storing token ids.

The tokenizer runs once per distinct pre-token in the corpus, and only the token count (``pieces``) is
kept. A document's total is the sum of frequency times token count over its pre-tokens.

The join between frequencies and token counts is split to handle skew. The most frequent pre-tokens,
up to a fixed byte budget, are broadcast and joined map-side. Only the long tail is shuffled.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, log2, octet_length, when

from txnsieve.llm.batches import Batches, declared, map_batches, slice_text_batches
from txnsieve.llm.corpus import DOC_KEY_COLUMNS, Corpus, valid_utf8_text, text_or_empty
from txnsieve.llm.tokenizer import TokenizerFile, load
from txnsieve.operators.joins import GROUP_ROWS, GroupTable
from txnsieve.workspace import materialize

_ENTRY_OVERHEAD_BYTES = 12


def _count_pre_tokens(texts: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Return each distinct ``pre_token`` with its token count (``pieces``) and frequency (``group_rows``)."""

    def count_occurrences(batches: Batches) -> Iterator[list]:
        for batch in slice_text_batches(batches):
            yield pc.value_counts(
                load(tokenizer.value).pre_tokens(batch["text"])[0]
            ).flatten()

    def add_token_counts(batches: Batches) -> Iterator[list]:
        for batch in slice_text_batches(batches):
            token_counts = map(
                len, load(tokenizer.value).encode(batch["text"].to_pylist())
            )
            yield [*batch.columns, np.fromiter(token_counts, np.int64)]

    partial_counts = map_batches(
        texts.select("text"), count_occurrences, "text string, occurrences bigint"
    )
    frequencies = partial_counts.groupBy("text").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return map_batches(
        frequencies,
        add_token_counts,
        f"pre_token string, {GROUP_ROWS} bigint, pieces bigint",
    )


def _split_by_frequency(
    pre_tokens: DataFrame, broadcast_bytes: int
) -> tuple[pa.Table, DataFrame]:
    """Split pre-tokens into the most frequent per byte that fit within ``broadcast_bytes``, and the remainder."""
    entry_bytes = octet_length("pre_token") + _ENTRY_OVERHEAD_BYTES
    tier = floor(8 * log2(col(GROUP_ROWS) / entry_bytes))
    tier_sizes = sorted(
        pre_tokens.groupBy(tier).agg(F.sum(entry_bytes)).collect(), reverse=True
    )
    cumulative_bytes = itertools.accumulate(tier_bytes for _, tier_bytes in tier_sizes)
    broadcast_tiers = [
        tier_id
        for (tier_id, _), total in zip(tier_sizes, cumulative_bytes)
        if total <= broadcast_bytes
    ]
    is_common = tier >= broadcast_tiers[-1] if broadcast_tiers else lit(False)
    return pre_tokens.filter(is_common).select(
        "pre_token", "pieces"
    ).toArrow().combine_chunks(), pre_tokens.filter(~is_common)


def _count_pre_tokens_per_document(
    texts: DataFrame, tokenizer: Broadcast, common: Broadcast
) -> DataFrame:
    """For each document, return one token subtotal row for common pre-tokens and one row per rare pre-token."""

    def join_common(batches: Batches) -> Iterator[list]:
        for batch in slice_text_batches(batches):
            pre_tokens, offsets = load(tokenizer.value).pre_tokens(batch["text"])
            encoded = pre_tokens.dictionary_encode()
            composite_keys = (
                np.repeat(np.arange(len(batch)) << 32, np.diff(offsets))
                | encoded.indices.to_numpy()
            )
            composite_keys, frequencies = np.unique(composite_keys, return_counts=True)
            rows, codes = np.divmod(composite_keys, 1 << 32)
            counts_by_code = common.value["pieces"].take(
                pc.index_in(encoded.dictionary, common.value["pre_token"])
            )
            token_counts = counts_by_code.fill_null(-1).to_numpy()[codes]
            is_rare = token_counts < 0

            subtotals = np.bincount(
                rows, frequencies * token_counts.clip(0), len(batch)
            ).astype(np.int64)
            yield [
                *batch.select(DOC_KEY_COLUMNS).columns,
                batch["n_bytes"],
                pa.nulls(len(batch), pa.string()),
                subtotals,
            ]
            doc_keys = batch.select(DOC_KEY_COLUMNS).take(rows[is_rare])
            rare = encoded.dictionary.take(codes[is_rare])
            yield [
                *doc_keys.columns,
                pa.nulls(len(rare), pa.int64()),
                rare,
                frequencies[is_rare],
            ]

    return map_batches(
        texts,
        join_common,
        f"{declared(texts, DOC_KEY_COLUMNS)}, n_bytes bigint, pre_token string, amount bigint",
    )


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    id_column: str = "doc_id",
    text_column: str = "text",
    broadcast_bytes: int = 6 * 1024 * 1024,
) -> DataFrame:
    """Return one row per input row with ``doc_id``, ``n_bytes`` and ``n_tokens``.

    Counts match the tokenizer library's output for the full text, without truncation or added special tokens.
    A special token in the text counts as one. Null and empty texts count as 0, and invalid UTF-8 is decoded as
    U+FFFD. Rows with null or duplicate ids are counted separately, other columns are ignored, and
    empty input returns no rows. ``broadcast_bytes`` affects performance only, not the result.
    """
    n_bytes = octet_length(text_or_empty(text_column)).cast("bigint")
    corpus = Corpus.of(
        docs, id_column, n_bytes=n_bytes, text=valid_utf8_text(text_column)
    )
    texts = corpus.rows.select(*DOC_KEY_COLUMNS, "n_bytes", "text")
    broadcast = docs.sparkSession.sparkContext.broadcast
    tokenizer_bc = broadcast(tokenizer)
    common, rare = _split_by_frequency(
        materialize(_count_pre_tokens(texts, tokenizer_bc), "pieces"), broadcast_bytes
    )

    # Subtotal rows have a null pre-token and never match. Salt their join key to avoid a skewed partition.
    salt = when(col("pre_token").isNull(), F.hash(*DOC_KEY_COLUMNS)).otherwise(0)
    frequencies = _count_pre_tokens_per_document(
        texts, tokenizer_bc, broadcast(common)
    ).withColumn("spread", salt)
    joined = GroupTable.measure(
        rare.withColumn("spread", lit(0)), ["pre_token", "spread"]
    ).join_to(frequencies)
    n_tokens = col("amount") * coalesce("pieces", lit(1))
    return (
        joined.groupBy(*DOC_KEY_COLUMNS)
        .agg(F.sum("n_bytes").alias("n_bytes"), F.sum(n_tokens).alias("n_tokens"))
        .drop("twin")
    )

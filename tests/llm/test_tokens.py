"""Test pre-tokenization, token counts and packing against the tokenizer libraries run on full texts."""

import itertools
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    library_ids,
    generate_text,
)
from tests.support import FORCE_SHUFFLE_CONF, assert_rows_equal, configured
from txnsieve.errors import SettingError
from txnsieve.llm import queries
from txnsieve.llm.packing import (
    BestFitPacker,
    Encoder,
    assemble_sequences,
    pack_documents,
)
from txnsieve.llm.token_counts import count_tokens
from txnsieve.llm.tokenizer import TokenizerFile, load

TEXT_FRAGMENTS = [
    *" \n\t\xa0 \x1c\x85'sStdm1²!é́日😀\U00031350",
    "  ",
    "re",
    "ve",
    "ll",
    "'s",
    "<|",
    "endoftext|",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=12
).map("".join)
HYPOTHESIS_SETTINGS = settings(
    max_examples=500, deadline=None, database=None, derandomize=True
)


@HYPOTHESIS_SETTINGS
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_pre_tokens_match_library(byte_bpe, texts):
    pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False)
    actual, offsets = load(byte_bpe).pre_tokens(pa.array(texts))
    for text, (start, end) in zip(texts, itertools.pairwise(offsets), strict=True):
        assert actual[start:end].to_pylist() == [
            text[slice(*span)] for _, span in pre_tokenizer.pre_tokenize_str(text)
        ]


@HYPOTHESIS_SETTINGS
@given(
    texts=st.lists(
        st.lists(TEXT_STRATEGY, max_size=3).map("<|endoftext|>".join),
        min_size=1,
        max_size=3,
    )
)
def test_token_ids_around_special_tokens_match_library(byte_bpe, texts):
    texts = [*texts, "<|endof", "text|>"]
    ids, offsets = Encoder(byte_bpe).encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        library_ids(byte_bpe, text) for text in texts
    ]


def reference_token_counts(tokenizer_file, rows):
    return [
        (doc_id, len((text or "").encode()), len(library_ids(tokenizer_file, text)))
        for doc_id, text, *_ in rows
    ]


def test_token_counts_query_matches_reference(spark, corpus_folder, corpus, byte_bpe):
    expected = [
        (*row, row[2] > 512)
        for row in reference_token_counts(byte_bpe, zip(corpus.doc_id, corpus.text))
    ]
    assert_rows_equal(queries.token_counts(spark, corpus_folder), expected)


@pytest.mark.parametrize("broadcast_bytes", [0, 2000])
def test_edge_case_counts_are_independent_of_broadcast_threshold(
    spark, odd_docs, byte_bpe, broadcast_bytes
):
    with configured(spark, {**FORCE_SHUFFLE_CONF, "spark.txnsieve.sliceRows": 500}):
        counts_df = count_tokens(odd_docs, byte_bpe, broadcast_bytes=broadcast_bytes)
        assert_rows_equal(
            counts_df, reference_token_counts(byte_bpe, EDGE_CASE_DOCUMENTS)
        )


def test_word_bpe_and_sentencepiece_counts_match_libraries(table):
    rows = EDGE_CASE_DOCUMENTS[3:9]
    docs_df = table(rows, DOCUMENT_SCHEMA)
    word_bpe, piece_bpe = map(
        TokenizerFile.read, ("word_bpe_49k.json", "piece_bpe_32k.model")
    )
    assert_rows_equal(
        count_tokens(docs_df.coalesce(1), word_bpe),
        reference_token_counts(word_bpe, rows),
    )
    processor = sentencepiece.SentencePieceProcessor(model_proto=piece_bpe.content)
    expected = [(row[0], len(processor.encode(row[1] or ""))) for row in rows]
    assert_rows_equal(
        count_tokens(docs_df.coalesce(1), piece_bpe).drop("n_bytes"), expected
    )
    with pytest.raises(SettingError):
        TokenizerFile.read("absent.json")


@pytest.mark.parametrize("window", [1, 7, 64])
def test_packer_places_each_piece_in_best_fit_sequence(window):
    rng = random.Random(window)
    packer = BestFitPacker(window)
    free_space = []
    for length in sorted((rng.randint(1, window) for _ in range(400)), reverse=True):
        best_fit = min(
            (space for space in free_space if space >= length), default=window
        )
        if best_fit == window:
            free_space.append(window)
        sequence_id, offset = packer.place(length)
        assert free_space[sequence_id] == best_fit == window - offset
        free_space[sequence_id] -= length


def reference_pieces(tokenizer_file, rows, window):
    for doc_id, text, *_ in rows:
        ids = np.array([*library_ids(tokenizer_file, text), 0], "<u4")
        for start in range(0, len(ids), window):
            yield doc_id, start, len(ids[start : start + window]), len(ids), ids[
                start : start + window
            ].tobytes()


def assert_contiguous(pieces, window):
    pieces = pieces.sort_values(["sequence_id", "offset"])
    end_offsets = pieces.groupby("sequence_id").length.cumsum()
    assert (
        pieces.offset + pieces.length == end_offsets
    ).all() and end_offsets.max() <= window


def test_packed_pieces_query_matches_reference(spark, corpus_folder, corpus, byte_bpe):
    pieces = queries.packed_pieces(spark, corpus_folder).toArrow()
    expected = reference_pieces(byte_bpe, zip(corpus.doc_id, corpus.text), 1024)
    actual_df = spark.createDataFrame(pieces).select(
        "doc_id", "start", "length", "doc_tokens", "ids_crc32"
    )
    assert_rows_equal(
        actual_df, [(*piece[:4], zlib.crc32(piece[4])) for piece in expected]
    )
    pieces = pieces.to_pandas()
    assert_contiguous(pieces, 1024)
    assert pieces.length.sum() > 0.99 * 1024 * pieces.sequence_id.nunique()


def test_edge_case_documents_round_trip_through_padded_sequences(odd_docs, byte_bpe):
    packed_df = pack_documents(odd_docs, byte_bpe, window=96, shard_bytes=100_000)
    pieces = packed_df.toArrow()
    assert_contiguous(pieces.to_pandas(), 96)
    assert_rows_equal(
        pack_documents(
            odd_docs.repartition(2), byte_bpe, window=96, shard_bytes=100_000
        ),
        pieces,
    )

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 96, pad_id=-1).collect()
    }
    unpacked = Counter()
    for piece in pieces.to_pylist():
        ids = sequences[piece["sequence_id"]].input_ids[piece["offset"] :][
            : piece["length"]
        ]
        unpacked[
            piece["doc_id"],
            piece["start"],
            len(ids),
            piece["doc_tokens"],
            np.array(ids, "<u4").tobytes(),
        ] += 1
    assert unpacked == Counter(reference_pieces(byte_bpe, EDGE_CASE_DOCUMENTS, 96))


def test_sequence_is_padded_unless_length_is_power_of_two(table):
    rows = [(0, 0, bytes(12)), (0, 3, bytes(4)), (1, 0, bytes(12))]
    sequences_df = assemble_sequences(
        table(rows, "sequence_id bigint, offset bigint, ids binary"), 6, pad_id=9
    )
    assert_rows_equal(
        sequences_df, [(0, 4, [0, 3], [0, 0, 0, 0]), (1, 3, [0], [0, 0, 0, 9, 9, 9])]
    )


def test_invalid_utf8_is_decoded_as_replacement_characters(table, byte_bpe):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs_df = table([(1, b"a \xff b")], "doc_id int, text binary")
    assert_rows_equal(
        count_tokens(docs_df, byte_bpe), [(1, 5, len(library_ids(byte_bpe, "a � b")))]
    )


def test_empty_input_returns_no_rows(no_docs, byte_bpe):
    assert count_tokens(no_docs, byte_bpe).count() == 0
    assert assemble_sequences(pack_documents(no_docs, byte_bpe)).count() == 0


def test_duplicate_rows_do_not_skew_shards(table, byte_bpe):
    rows = [(None, generate_text(0, 20))] * 2000 + [
        (n, generate_text(n, 20)) for n in range(1, 200)
    ]
    docs_df = table(rows, "doc_id bigint, text string")
    pieces_df = pack_documents(
        docs_df, byte_bpe, shard_bytes=sum(len(text) for _, text in rows) // 5
    )
    partition_sizes = [
        size for _, size in pieces_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == len(rows) and max(partition_sizes) < len(rows) / 4

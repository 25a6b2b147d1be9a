"""Test substring deduplication against a set-based reference, and suffix ordering against a naive sort."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_DOCUMENTS, id_sort_key, generate_text
from tests.support import (
    FORCE_SHUFFLE_CONF,
    assert_rows_equal,
    configured,
    get_physical_plan,
)
from txnsieve import workspace
from txnsieve.llm import queries, substring_dedup
from txnsieve.llm.batches import lengths_to_offsets
from txnsieve.llm.prefix_free import PrefixFreeParser
from txnsieve.llm.substring_dedup import remove_duplicate_substrings


def reference_substring_dedup(rows, length):
    seen = set()
    for doc_id, text, *_ in sorted(rows, key=lambda row: id_sort_key(row[0])):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", duplicate_mask)
        ]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def flatten_texts(texts):
    return np.frombuffer(b"".join(texts), np.uint8), lengths_to_offsets(
        [len(text) for text in texts]
    )


TEXTS_STRATEGY = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abaab", b"\0" * 9, b"the same"]),
    max_size=30,
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(TEXTS_STRATEGY.map(b"".join), max_size=5), length=st.integers(12, 21)
)
def test_phrases_cover_each_substring_once_and_suffixes_are_sorted(texts, length):
    parser = PrefixFreeParser(length)
    phrases = list(zip(*parser.phrases(*flatten_texts(texts))))
    covered_positions = [
        (text_idx, start + offset)
        for text_idx, start, count, *_ in phrases
        for offset in range(count)
    ]
    assert covered_positions == [
        (n, start)
        for n, text in enumerate(texts)
        for start in range(len(text) - length + 1)
    ]
    if fragments := [
        texts[text_idx][start : start + count + length - 1]
        for text_idx, start, count, *_ in phrases
    ]:
        suffixes = [
            fragment[offset:]
            for fragment in fragments
            for offset in range(len(fragment) - length + 1)
        ]
        _, order = parser.suffix_order(*flatten_texts(fragments))
        assert [suffixes[n] for n in order] == sorted(suffixes)


def test_query_matches_reference(spark, corpus_folder, corpus):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduped_bytes in reference_substring_dedup(
            zip(corpus.doc_id, corpus.text), 100
        )
    ]
    assert_rows_equal(queries.repeats_removed(spark, corpus_folder), expected)


def test_handles_edge_case_documents(odd_docs):
    assert_rows_equal(
        remove_duplicate_substrings(odd_docs),
        reference_substring_dedup(EDGE_CASE_DOCUMENTS, 100),
    )


@pytest.mark.parametrize(("length", "shard_size"), [(100, 8192), (100, 3), (13, 8)])
def test_handles_boundaries_overlaps_and_frequent_triggers(
    spark, table, length, shard_size
):
    rng = random.Random(length)
    text = generate_text(7, 200)
    texts = [
        text[:150],
        text[150:300],
        text[100:200],
        f"<{text[:99]}>",
        f"<{text[1:101]}>",
        text[400:470] * 4,
    ]
    texts += [
        generate_text(n, 5) + text[500 : 560 + 3 * n] + generate_text(-n, 9)
        for n in range(30)
    ]
    texts += ["".join(rng.choices("aé", k=rng.randint(0, 300))) for _ in range(30)]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    with configured(
        spark, {**FORCE_SHUFFLE_CONF, "spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    ):
        result_df = remove_duplicate_substrings(
            table(rows, "doc_id int, text string").coalesce(2),
            length,
            shard_size=shard_size,
        )
        assert_rows_equal(result_df, reference_substring_dedup(rows, length))


def test_removes_duplicates_across_segment_boundaries(table):
    passage = generate_text(8, 40)[:100]
    boundary = 32_768
    rows = [
        (0, passage),
        *(
            (n, generate_text(10 + n, 7000)[: boundary - n] + passage + "é" * (n % 2))
            for n in (1, 50, 99, 100)
        ),
    ]
    rows += [(200, generate_text(9, 7000)[:boundary] + passage), (201, "ab" * boundary)]
    assert_rows_equal(
        remove_duplicate_substrings(table(rows, "doc_id int, text string").coalesce(2)),
        reference_substring_dedup(rows, 100),
    )


def test_phrases_are_shuffled_once_when_broadcast_is_disabled(
    spark, table, monkeypatch
):
    plans, original_store = [], workspace._store
    monkeypatch.setattr(
        workspace,
        "_store",
        lambda df, folder: plans.append(get_physical_plan(df))
        or original_store(df, folder),
    )
    rows = [
        (n, generate_text(n, 40) + generate_text(100 + n % 3, 60)) for n in range(9)
    ]
    with configured(spark, FORCE_SHUFFLE_CONF):
        assert_rows_equal(
            remove_duplicate_substrings(
                table(rows, "doc_id int, text string").coalesce(2)
            ),
            reference_substring_dedup(rows, 100),
        )
    assert (
        len(re.findall(r"hashpartitioning\((?:coalesce\()?trigger#", "\n".join(plans)))
        == 1
    )


def test_removes_duplicates_when_rare_and_frequent_triggers_share_hash_bucket(
    table, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "_TRIGGER_SLOTS", 16)
    rows = [
        (
            f"id {n:02}",
            generate_text(n, 40)
            + generate_text(100 + n // 2, 60)
            + generate_text(200, 40),
        )
        for n in range(12)
    ]
    result_df = remove_duplicate_substrings(
        table(rows, "doc_id string, text string").coalesce(2), shard_size=4
    )
    assert_rows_equal(result_df, reference_substring_dedup(rows, 100))


def test_handles_empty_input(no_docs):
    assert remove_duplicate_substrings(no_docs).count() == 0


def test_removes_spans_ending_mid_character_without_python_udfs(table):
    # The two accented characters share their first UTF-8 byte, so the duplicate span ends inside the second one.
    docs = table(
        [(1, "twelve bytesé."), (2, "ütwelve bytesè!")], "doc_id bigint, text string"
    )
    result_df = remove_duplicate_substrings(docs, length=12)
    assert "Arrow" not in get_physical_plan(result_df)
    assert {row.doc_id: row.kept for row in result_df.collect()} == {
        1: "twelve bytesé.".encode(),
        2: b"\xc3\xbc\xa8!",
    }

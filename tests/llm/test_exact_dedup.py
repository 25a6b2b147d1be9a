"""Test exact deduplication against a reference implementation that groups by full text."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    id_sort_key,
    generate_text,
)
from tests.support import (
    FORCE_SHUFFLE_CONF,
    assert_matches_sql,
    assert_rows_equal,
    configured,
    get_physical_plan,
)
from txnsieve.llm import exact_dedup, queries
from txnsieve.llm.exact_dedup import (
    content_defined_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from txnsieve.workspace import materialize


def reference_duplicate_groups(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: id_sort_key(row[0]), reverse=True):
        groups[row[1] or ""].append(row)
    return groups


def reference_exact_duplicates(rows):
    return [
        (
            row[0],
            group[0][0],
            len(group),
            rank == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, group in reference_duplicate_groups(rows).items()
        for rank, row in enumerate(group)
    ]


def test_query_matches_sql_without_python_udfs(spark, corpus_folder, monkeypatch):
    intermediate_dfs = []
    monkeypatch.setattr(
        exact_dedup,
        "materialize",
        lambda df, name: intermediate_dfs.append(df) or materialize(df, name),
    )
    result_df = queries.exact_duplicates(spark, corpus_folder)
    assert_matches_sql(result_df, queries.EXACT_DUPLICATES_SQL, corpus_folder)
    assert not any(
        keyword in get_physical_plan(df)
        for df in [*intermediate_dfs, result_df]
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_handles_edge_case_documents(odd_docs):
    assert_rows_equal(
        find_exact_duplicates(odd_docs), reference_exact_duplicates(EDGE_CASE_DOCUMENTS)
    )


def test_dedup_keeps_one_complete_row_per_text(odd_docs):
    with configured(odd_docs.sparkSession, FORCE_SHUFFLE_CONF):
        deduped_df = drop_exact_duplicates(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes
    expected = [
        (*group[0], "mine")
        for group in reference_duplicate_groups(EDGE_CASE_DOCUMENTS).values()
    ]
    assert_rows_equal(deduped_df.select(*deduped_df.columns[:4], "kept"), expected)


@pytest.mark.parametrize(
    "settings", [{}, FORCE_SHUFFLE_CONF], ids=["broadcast", "salted"]
)
def test_hash_collisions_and_reordered_chunks_cause_no_false_positives(
    spark, table, settings
):
    texts = [
        "a.b.",
        "b.a.",
        "a.b",
        "a.a.b.",
        "a.b.",
        *(generate_text(n % 20, 20) for n in range(30)),
        *["hot."] * 20,
    ]
    rows = [(n, text, None, None) for n, text in enumerate(texts)]
    with configured(spark, settings):
        assert_rows_equal(
            find_exact_duplicates(
                table(rows, DOCUMENT_SCHEMA), chunk_bytes=2, digest_bits=1
            ),
            reference_exact_duplicates(rows),
        )


def test_texts_differing_only_in_invalid_utf8_are_not_duplicates(table):
    # Synthetic text with deliberately invalid UTF-8 bytes.
    docs = table(
        [(1, b"a.\xff"), (2, b"a.\xfe"), (3, b"a.\xff")], "doc_id int, text binary"
    )
    assert_rows_equal(
        find_exact_duplicates(docs).select("doc_id", "keep_id"),
        [(1, 3), (2, 2), (3, 3)],
    )


def test_chunking_is_lossless_and_stable_under_insertion(table):
    texts = [LONG_TEXT, "A new start. " + LONG_TEXT, "é" * 40_000, ""]
    chunked_df = table([(text,) for text in texts], "text string").select(
        content_defined_chunks(col("text"), 1024)
    )
    chunks = chunked_df.toArrow()[0].to_pylist()
    assert [b"".join(doc_chunks).decode() for doc_chunks in chunks] == texts
    assert len(chunks[0]) > 200 and len(set(chunks[1]) - set(chunks[0])) == 1
    assert max(map(len, chunks[2])) == 16 * 1024


def test_handles_empty_input(no_docs):
    assert find_exact_duplicates(no_docs).count() == 0

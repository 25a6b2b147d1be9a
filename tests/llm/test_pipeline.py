"""End-to-end pipeline tests that validate each stage against the output of the previous stage."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    library_ids,
    plain_fingerprint,
    reference_near_duplicate_roots,
    split_words,
)
from txnsieve.llm.queries import read_table
from txnsieve.workspace import materialize


def run_stages(spark, docs):
    results = []
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, "unused"), name)
        results.append(docs)
    return results


def test_each_stage_produces_expected_output(
    spark, table, corpus_folder, corpus, byte_bpe
):
    near_duplicate = (10**9, max(corpus.text, key=len) + " ending")
    extra_docs = table(
        [(-1, None), (-2, "1 2 3"), near_duplicate], "doc_id bigint, text string"
    )
    docs = read_table(spark, corpus_folder, "documents").unionByName(
        extra_docs, allowMissingColumns=True
    )
    results = run_stages(spark, docs)
    assert all(df.dtypes == docs.dtypes for df in results[:-1])
    lang_filtered, exact_deduped, near_deduped, mixed, packed = (
        df.toArrow().to_pandas().sort_values("doc_id") for df in results
    )

    assert set(lang_filtered.doc_id) <= {*corpus.doc_id, near_duplicate[0]} and len(
        lang_filtered
    ) > 0.99 * len(corpus)
    assert list(exact_deduped.doc_id) == sorted(
        lang_filtered.groupby("text").doc_id.max()
    )
    roots = reference_near_duplicate_roots(
        list(map(plain_fingerprint, exact_deduped.text))
    )
    assert (
        list(near_deduped.doc_id)
        == list(exact_deduped.doc_id.iloc[sorted(set(roots))])
        != list(exact_deduped.doc_id)
    )

    words_before, words_after = (
        sum(len(split_words(text)) for text in pdf.text)
        for pdf in (near_deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.005)
    assert (
        set(mixed.doc_id) < set(near_deduped.doc_id)
        and mixed.doc_id.value_counts().max() == 2
    )

    token_counts = Counter()
    for doc_id, text in zip(mixed.doc_id, mixed.text):
        token_counts[doc_id] += len(library_ids(byte_bpe, text)) + 1
    assert packed.groupby("doc_id").length.sum().to_dict() == token_counts


def test_all_stages_handle_edge_case_documents(spark, odd_docs):
    *intermediate_dfs, packed_df = run_stages(spark, odd_docs)
    assert all(df.dtypes == odd_docs.dtypes for df in intermediate_dfs)
    assert packed_df.where("start = 0").count() == intermediate_dfs[-1].count() > 0


def test_empty_corpus_produces_empty_output(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

"""Test toxic segment detection against a brute-force search, and toxicity scores against held-out labels."""

import itertools
import zlib

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import explode, lit

from tests.llm.corpora import LONG_TEXT, EDGE_CASE_DOCUMENTS, generate_text
from tests.support import assert_rows_equal, get_data_folder
from txnsieve.llm import queries
from txnsieve.llm.toxicity import (
    fit_toxicity_model,
    find_maximal_segments,
    score_toxicity,
)

# Nonsense words used as synthetic insults.
TOXIC_TEXT = "Zorb you grüx, BLAP"


def reference_maximal_segments(scores, start, end):
    """Find the highest-scoring positive segment (shortest on ties), then recurse on both sides of it."""
    spans = itertools.combinations(range(start, end + 1), 2)
    score, _, best_start, best_end = max(
        ((sum(scores[a:b]), a - b, a, b) for a, b in spans), default=(0, 0, 0, 0)
    )
    if score <= 0:
        return []
    return [
        *reference_maximal_segments(scores, start, best_start),
        (best_start, best_end - 1, score),
        *reference_maximal_segments(scores, best_end, end),
    ]


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(scores=st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(np.array(scores, float)) == reference_maximal_segments(
        scores, 0, len(scores)
    )


@pytest.fixture(scope="module")
def model(table):
    non_toxic_rows = [(generate_text(n, 20 + n) + " you", 0) for n in range(300)]
    toxic_rows = [
        (
            f"{generate_text(1000 + n, 5 * n)} {TOXIC_TEXT} {generate_text(2000 + n, 30)}",
            1,
        )
        for n in range(60)
    ]
    return fit_toxicity_model(
        table(
            [*non_toxic_rows, *toxic_rows, (None, 0), ("", 1), (TOXIC_TEXT, None)],
            "text string, toxic int",
        )
    )


def test_finds_toxic_passages_at_both_ends_of_long_text(table, model):
    text = f"😀 {TOXIC_TEXT}! {LONG_TEXT} {TOXIC_TEXT}"
    (row,) = score_toxicity(
        table([(1, text)], "doc_id int, text string"), model
    ).collect()
    assert row.score > 0.9
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        TOXIC_TEXT
    ] * 2
    assert all(passage.e_value <= 0.05 for passage in row.passages)


def test_edge_case_documents_are_not_toxic(odd_docs, model):
    actual_df = score_toxicity(odd_docs, model).selectExpr(
        "doc_id", "score BETWEEN 0 AND 0.49", "size(passages)"
    )
    assert_rows_equal(actual_df, [(row[0], True, 0) for row in EDGE_CASE_DOCUMENTS])


def test_fit_handles_empty_single_class_and_conflicting_labels(odd_docs, no_docs):
    def fit_and_score(labelled_df):
        return (
            score_toxicity(odd_docs, fit_toxicity_model(labelled_df))
            .select("score")
            .distinct()
        )

    assert_rows_equal(fit_and_score(no_docs.withColumn("toxic", lit(1))), [(1 / 3,)])
    assert_rows_equal(
        fit_and_score(odd_docs.withColumn("toxic", lit(True))).selectExpr(
            "score > 0.9"
        ),
        [(True,)],
    )
    assert_rows_equal(
        fit_and_score(odd_docs.withColumn("toxic", explode(lit([0, 1])))),
        [(0.5,)],
        {"score": 0.02},
    )


def test_empty_input_returns_no_rows(no_docs, model):
    assert score_toxicity(no_docs, model).count() == 0


def test_precision_and_recall_on_held_out_set(spark):
    folder = get_data_folder("sf0.1")
    predictions = (
        queries.toxicity_scores(spark, folder).drop("passages").toArrow().to_pandas()
    )
    assert list(predictions.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in predictions.doc_id
    ]
    assert (
        predictions.score.between(0, 1).all()
        and (predictions.predicted == (predictions.score >= 0.5)).all()
    )
    held_out = predictions[predictions.held_out].merge(
        pd.read_parquet(f"{folder}/labels.parquet")
    )
    assert (
        held_out.toxic[held_out.predicted == 1].mean() > 0.95
        and held_out.predicted[held_out.toxic == 1].mean() > 0.85
    )


def test_held_out_labels_do_not_leak_into_training(
    spark, corpus_folder, corpus, tmp_path
):
    labels = pd.read_parquet(f"{corpus_folder}/labels.parquet")
    is_held_out = [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels.doc_id
    ]
    labels.assign(toxic=labels.toxic.mask(is_held_out, 1 - labels.toxic)).to_parquet(
        tmp_path / "labels.parquet"
    )
    corpus[::-1].assign(lang="xx", source="yy").to_parquet(
        tmp_path / "documents.parquet"
    )
    before_df, after_df = (
        queries.toxicity_scores(spark, folder).drop("passages")
        for folder in (corpus_folder, tmp_path)
    )
    assert_rows_equal(after_df, before_df)

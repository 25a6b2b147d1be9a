"""Test language identification for held-out accuracy and agreement with a reference naive Bayes classifier."""

import math
import zlib
from collections import Counter

import pytest

from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS
from tests.support import assert_rows_equal
from txnsieve.errors import SettingError
from txnsieve.llm import queries
from txnsieve.llm.language import (
    NGrams,
    filter_by_language,
    fit_language_model,
    identify_languages,
)


def has_letter(text):
    return any(map(str.isalpha, text or ""))


def test_accuracy_on_held_out_documents(spark, corpus_folder, corpus):
    predictions = (
        queries.languages(spark, corpus_folder).toArrow().to_pandas().merge(corpus)
    )
    assert list(predictions.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predictions.doc_id
    ]
    assert len(predictions) == len(corpus) and predictions.score.between(0, 1).all()
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.98


def test_held_out_labels_do_not_leak_into_training(spark, corpus, tmp_path):
    is_held_out = [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in corpus.doc_id
    ]
    corpus.assign(lang=corpus.lang.mask(is_held_out, "leaked")).to_parquet(
        tmp_path / "documents.parquet"
    )
    assert (
        queries.languages(spark, str(tmp_path)).where("lang_pred = 'leaked'").count()
        == 0
    )


def test_posteriors_match_naive_bayes_on_unhashed_ngrams(table):
    def count_ngrams(text):
        padded = [f" {word} " for word in text.lower().split()]
        ngrams = (
            word[n : n + size]
            for word in padded
            for size in (1, 2, 3)
            for n in range(len(word) - size + 1)
        )
        return Counter(ngram for ngram in ngrams if ngram != " ")

    training_rows = [
        (1, "the cat sat", "en", None),
        (2, "then that", "en", None),
        (3, "Der KÄTER sah", "de", None),
    ]
    counts = {
        "en": count_ngrams("the cat sat then that"),
        "de": count_ngrams("der käter sah"),
    }
    vocabulary = counts["en"] + counts["de"]

    def joint_likelihood(text, language, prior):
        total = counts[language].total() + 0.1 * len(vocabulary)
        known_ngrams = (
            ngram for ngram in count_ngrams(text).elements() if ngram in vocabulary
        )
        return prior * math.prod(
            (counts[language][ngram] + 0.1) / total for ngram in known_ngrams
        )

    texts, expected = ["sa", "Ä", "her", "ωω"], []
    for n, text in enumerate(texts):
        en_score = joint_likelihood(text, "en", 2)
        de_score = joint_likelihood(text, "de", 1)
        expected.append(
            (
                n,
                "en" if en_score > de_score else "de",
                max(en_score, de_score) / (en_score + de_score),
            )
        )
    model = fit_language_model(table(training_rows, DOCUMENT_SCHEMA))
    predictions_df = identify_languages(
        table(list(enumerate(texts)), "doc_id int, text string"), model
    )
    assert_rows_equal(predictions_df, expected, {"score": 1e-5})


def test_handles_edge_case_documents(odd_docs):
    model = fit_language_model(odd_docs)
    predictions_df = identify_languages(odd_docs, model)
    expected = [
        (row[0], has_letter(row[1]), has_letter(row[1])) for row in EDGE_CASE_DOCUMENTS
    ]
    assert_rows_equal(
        predictions_df.selectExpr("doc_id", "lang_pred <> 'und'", "score > 0"), expected
    )

    filtered_df = filter_by_language(odd_docs, model)
    assert filtered_df.dtypes == odd_docs.dtypes
    assert_rows_equal(
        filtered_df.select(filtered_df.columns[:4]),
        [row for row in EDGE_CASE_DOCUMENTS if has_letter(row[1])],
    )
    german_rows = (
        predictions_df.where("lang_pred = 'de'")
        .selectExpr("doc_id", "'mine'")
        .collect()
    )
    assert (8, "mine") in german_rows and (1, "mine") not in german_rows
    assert_rows_equal(
        filter_by_language(odd_docs, model, languages=("de",)).select(
            "doc_id", "score"
        ),
        german_rows,
    )


def test_breaks_ties_alphabetically_by_language(table):
    docs = table([(1, "same", "nl", None), (2, "same", "af", None)], DOCUMENT_SCHEMA)
    assert_rows_equal(
        identify_languages(docs, fit_language_model(docs)),
        [(1, "af", 0.5), (2, "af", 0.5)],
    )


def test_handles_empty_input_and_model_without_labels(odd_docs, no_docs):
    model = fit_language_model(no_docs)
    assert (
        identify_languages(no_docs, model).count()
        == filter_by_language(no_docs, model).count()
        == 0
    )
    assert_rows_equal(
        identify_languages(odd_docs, model).select("lang_pred", "score").distinct(),
        [("und", 0.0)],
    )
    assert filter_by_language(odd_docs, model).count() == sum(
        has_letter(row[1]) for row in EDGE_CASE_DOCUMENTS
    )


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(SettingError):
        fit_language_model(
            spark.range(9).selectExpr("'a' AS text", "id AS lang"),
            ngrams=NGrams(bits=22),
        )

"""Test source mixing targets against exact rational arithmetic, and sampling rates against their constraints."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS, split_words
from tests.support import FORCE_SHUFFLE_CONF, assert_rows_equal, configured
from txnsieve.errors import SettingError
from txnsieve.llm import queries
from txnsieve.llm.mixing import Mixture, fixed_weights, mix_sources, plan_mixture
from txnsieve.llm.queries import TRAINING_MIXTURE


def reference_targets(rows):
    """Return (doc_id, size, source_size, target) for each (doc_id, text, source) row, with sizes in words."""
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        remaining_budget = Fraction(3, 2) * sizes.total() - sum(capped_targets.values())
        targets = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        } | capped_targets
        sources_over_cap = [
            source for source in weights if targets[source] > 2 * sizes[source]
        ]
        if not sources_over_cap:
            return [
                (doc_id, len(split_words(text)), sizes[source], float(targets[source]))
                for doc_id, text, source in rows
            ]
        for source in sources_over_cap:
            capped_targets[source] = 2 * sizes[source]
            del weights[source]


def test_query_meets_targets_and_is_deterministic(spark, corpus_folder, corpus):
    plan = queries.source_mixture(spark, corpus_folder).toArrow()
    expected = reference_targets(list(zip(corpus.doc_id, corpus.text, corpus.source)))
    assert_rows_equal(
        spark.createDataFrame(plan).select("doc_id", "size", "source_size", "target"),
        expected,
    )
    plan_pdf = plan.to_pandas()
    assert (
        plan_pdf.taken == plan_pdf.copies * plan_pdf["size"]
    ).all() and plan_pdf.copies.between(0, 2).all()
    assert ((plan_pdf.copies - plan_pdf.rate).abs() < 1).all()
    for _, source_pdf in plan_pdf.groupby("source"):
        assert source_pdf.taken.sum() == pytest.approx(
            source_pdf.target.iloc[0], rel=0.01
        )

    repartitioned_df = queries.read_table(
        spark, corpus_folder, "documents"
    ).repartition(3)
    with configured(spark, FORCE_SHUFFLE_CONF):
        rerun_df = plan_mixture(repartitioned_df, TRAINING_MIXTURE)
        assert_rows_equal(
            rerun_df.select("doc_id", "copies"), plan.select(["doc_id", "copies"])
        )


@pytest.mark.parametrize("size_power", [1.0, 0.0])
def test_sampling_rates_are_exponentially_tilted_and_satisfy_constraints(
    table, size_power
):
    sizes = [*range(1, 120), 5000, *[7] * 400]
    rows = [
        (n * 3 + s, "w " * size, None, source)
        for n, size in enumerate(sizes)
        for s, source in enumerate("abc")
    ]
    mixture = Mixture(
        fixed_weights({"a": 1, "b": 29}),
        volume=1.0,
        max_epochs=3,
        size_power=size_power,
    )
    plan_pdf = plan_mixture(table(rows, DOCUMENT_SCHEMA), mixture).toArrow().to_pandas()
    assert not plan_pdf.copies[plan_pdf.source == "c"].any()
    for name, epochs in (("a", 0.1), ("b", 2.9)):
        source_pdf = plan_pdf[plan_pdf.source == name]
        assert (source_pdf.rate * source_pdf["size"]).sum() == pytest.approx(
            epochs * sum(sizes), rel=1e-5
        )
        assert (source_pdf.copies * source_pdf["size"]).sum() == pytest.approx(
            epochs * sum(sizes), abs=7
        )
        unclipped_pdf = source_pdf[source_pdf.rate.between(1e-30, 3, "neither")]
        tilts = np.log(unclipped_pdf.rate) / unclipped_pdf["size"] ** size_power
        assert len(unclipped_pdf) > 400 and np.ptp(tilts) < 1e-6


def test_handles_edge_case_documents(odd_docs):
    plan_df = plan_mixture(odd_docs, TRAINING_MIXTURE)
    expected = reference_targets(
        [(doc_id, text, source) for doc_id, text, _, source in EDGE_CASE_DOCUMENTS]
    )
    assert_rows_equal(
        plan_df.select("doc_id", "size", "source_size", "target"), expected
    )

    mixed_df = mix_sources(odd_docs, TRAINING_MIXTURE)
    assert mixed_df.dtypes == odd_docs.dtypes
    expected_copies = [
        (row.doc_id, row.source, "mine")
        for row in plan_df.collect()
        for _ in range(row.copies)
    ]
    assert_rows_equal(mixed_df.select("doc_id", "source", "copies"), expected_copies)


def test_handles_empty_input_and_rejects_invalid_settings(no_docs):
    assert mix_sources(no_docs, TRAINING_MIXTURE).count() == 0
    with pytest.raises(SettingError):
        fixed_weights({"a": -1})
    with pytest.raises(SettingError):
        Mixture(fixed_weights({}), max_epochs=0)

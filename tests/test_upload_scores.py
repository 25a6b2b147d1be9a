"""Tests for per-upload scoring against a reference isolation forest and the score scaling and flagging rules."""

import tracemalloc

import numpy as np
import pytest

from tests.plain_forest import reference_scores
from tests.support import (
    FORCE_SHUFFLE_CONF,
    assert_rows_equal,
    configured,
    get_physical_plan,
)
from txnsieve.model.forest import ForestSettings
from txnsieve.model.trees import fit_and_score_local
from txnsieve.plans import uploads as jobs
from txnsieve.queries.uploads import read_uploads_with_contents
from txnsieve.sources.outputs import OutputFolder
from txnsieve.sources.tables import read_table
from txnsieve.uploads.scoring import _with_raw_scores, score_each_upload

KEY_COLUMNS = ["upload_id", "transaction_id"]


@pytest.fixture(scope="module")
def folder(spark, awkward_feeds, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("each"))
    jobs.clean_uploads_separately(
        read_uploads_with_contents(spark, awkward_feeds), output_dir
    )
    jobs.score_uploads_separately(spark, output_dir, output_dir)
    return OutputFolder(output_dir)


@pytest.fixture(scope="module")
def scored(spark, folder):
    clean_pdf, scores_pdf = (
        read_table(spark, path).toArrow().to_pandas()
        for path in (folder.clean, folder.scored)
    )
    joined_pdf = clean_pdf.merge(
        scores_pdf[[*KEY_COLUMNS, *scores_pdf.columns.difference(clean_pdf.columns)]],
        on=KEY_COLUMNS,
        validate="1:1",
    )
    assert len(joined_pdf) == len(clean_pdf) == len(scores_pdf)
    return joined_pdf


def reference_features(pdf, roles):
    features = {
        "txn_velocity": ("timestamp" in roles, pdf.txn_velocity),
        "amount_z_score": (
            "product_code" in roles,
            pdf.amount - pdf.merchant_avg_amount,
        ),
        "geo_jump_score": (
            {"address_1", "address_2"} <= set(roles),
            pdf.geo_flag.fillna(0),
        ),
        "hour_risk_score": ("timestamp" in roles, ~pdf.transaction_hour.between(5, 22)),
        "amount_bucket_enc": (True, np.digitize(pdf.amount, [50, 500])),
        "is_weekend": ("timestamp" in roles, pdf.is_weekend),
    }
    available = {
        name: values
        for name, (is_available, values) in features.items()
        if is_available
    }
    return (
        available
        if len(available) > 1
        else available | {"amount_z_fallback": pdf.amount}
    )


def test_scores_match_reference_forest_and_flags_match_percentile(
    spark, folder, scored
):
    roles_by_upload = dict(
        jobs.read_upload_manifests(spark, folder.root)
        .select("upload_id", "column_roles")
        .collect()
    )
    abs_errors = []
    for upload_id, pdf in scored.groupby("upload_id"):
        features = reference_features(pdf, roles_by_upload[upload_id])
        raw_scores = pdf.raw_score.to_numpy()
        assert (
            list(pdf.features_used.iloc[0]) == list(features)
            and (pdf.total_scored == len(pdf)).all()
        )
        assert list(pdf.is_anomaly) == list(raw_scores > np.quantile(raw_scores, 0.98))
        assert np.allclose(
            pdf.anomaly_score,
            100 * (raw_scores - raw_scores.min()) / (np.ptp(raw_scores) or 1),
            atol=0.0051,
        )
        if len(pdf) > 1:
            abs_errors += list(
                np.abs(
                    raw_scores
                    - reference_scores(
                        np.column_stack(list(features.values())).astype(float)
                    )
                )
            )
    assert np.mean(abs_errors) < 0.02


def test_every_upload_has_summary_and_top_anomalies(spark, folder, scored):
    summaries_df = jobs.read_upload_summaries(spark, folder.root)
    manifests_df = jobs.read_upload_manifests(spark, folder.root).select(
        "upload_id", "source_file", "record_count"
    )
    assert_rows_equal(
        summaries_df.select("upload_id", "source_file", "total_scored"), manifests_df
    )
    flagged_pdf = scored[scored.is_anomaly == 1]
    anomaly_counts_df = summaries_df.where("anomaly_rate_pct > 0").select(
        "upload_id", "anomalies_detected"
    )
    assert (
        dict(anomaly_counts_df.collect())
        == flagged_pdf.upload_id.value_counts().to_dict()
    )
    assert_rows_equal(
        read_table(spark, folder.top_per_upload, KEY_COLUMNS),
        zip(flagged_pdf.upload_id, flagged_pdf.transaction_id),
    )


def test_scores_are_independent_of_slicing_and_other_uploads(spark, folder, scored):
    clean_df = read_table(spark, folder.clean)
    manifests_df = jobs.read_upload_manifests(spark, folder.root)
    largest_upload_filter = f"upload_id = {scored.upload_id.mode()[0]}"
    settings = ForestSettings(n_trees=5, max_samples=32)
    expected_df = score_each_upload(clean_df, manifests_df, settings).where(
        largest_upload_filter
    )
    with configured(spark, {**FORCE_SHUFFLE_CONF, "spark.txnsieve.sliceRows": 300}):
        sliced_df = score_each_upload(
            clean_df.where(largest_upload_filter).repartition(5), manifests_df, settings
        )
        assert_rows_equal(sliced_df, expected_df)


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_uploads_share_arrow_batches_and_batch_size_does_not_affect_scores(
    spark, table, batch_rows
):
    rng = np.random.default_rng(1)
    rows = []
    expected = []
    for upload_id, size in enumerate([1, 6, 7, 30, 2, 3, 14, 5]):
        matrix = rng.integers(0, 4, (size, 2 + upload_id % 3)).astype(float)
        rows += [
            (upload_id, f"{n:02}", size, features)
            for n, features in enumerate(matrix.tolist())
        ]
        scores = fit_and_score_local(matrix, matrix, n_trees=5, max_samples=8, seed=42)
        expected += [
            (upload_id, f"{n:02}", size, score)
            for n, score in enumerate(scores.tolist())
        ]
    schema = "upload_id bigint, transaction_id string, total_scored bigint, features array<double>"
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        actual_df = _with_raw_scores(
            table(rows[::-1], schema), ForestSettings(n_trees=5, max_samples=8, seed=42)
        )
        assert "FlatMapGroups" not in get_physical_plan(actual_df)
        assert_rows_equal(actual_df, expected)


def test_identical_rows_are_deduplicated_to_limit_memory():
    features = np.tile(np.eye(6)[:2], (128, 1))
    fit_and_score_local(features, features, n_trees=1, max_samples=256, seed=42)
    tracemalloc.start()
    fit_and_score_local(features, features, n_trees=100, max_samples=256, seed=42)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 100 * features.nbytes


@pytest.mark.parametrize(
    ("max_samples", "expected"),
    [
        (
            256,
            [
                0.397168776259,
                0.397168776259,
                0.459581888852,
                0.476306436460,
                0.657049896725,
            ],
        ),
        (
            4,
            [
                0.413358409045,
                0.413358409045,
                0.453910393188,
                0.467709292780,
                0.553520906289,
            ],
        ),
    ],
)
def test_scores_are_deterministic_for_fixed_seed(max_samples, expected):
    features = np.array([[1.0, 0], [1, 0], [2, 5], [3, 5], [40, -1]])
    assert fit_and_score_local(
        features, features, 100, max_samples, seed=42
    ) == pytest.approx(expected, abs=1e-11)

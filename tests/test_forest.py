"""Test Isolation Forest subsampling, tree building and scoring against naive and independent implementations."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.plain_forest import expected_path_length, reference_scores, rank_correlation
from tests.support import (
    CARD_SCHEMA,
    CARD_OVERRIDES,
    assert_rows_equal,
    make_card_rows,
    get_data_folder,
    run_sql,
    to_sorted_tuples,
)
from txnsieve.errors import NoDataError, SettingError
from txnsieve.model.features import with_features, get_available_features, standardize
from txnsieve.model.forest import ForestSettings, assign_tree_subsamples
from txnsieve.model.scoring import ScoreScale, TrainingSet, flag_anomalies, run_scoring
from txnsieve.model.store import load_model
from txnsieve.model.trees import PATH_UNIT, LeafBoxes, LeafFinder, grow_tree
from txnsieve.operators.etl import run_etl
from txnsieve.plans.scoring import score_with_saved_model, train_model
from txnsieve.queries import model, scoring
from txnsieve.queries.feeds import CLEAN_CARDS_SQL, CLEAN_FOLLOWUP_SQL


def index_by_id(table):
    table = table.toArrow() if hasattr(table, "toArrow") else table
    return table.to_pandas().set_index("transaction_id").sort_index()


def reference_path_length(nodes, row):
    """Traverse the tree node by node and return the path length of the row's leaf."""
    node = nodes[0]
    while node.get("feature") is not None:
        node = nodes[
            (
                node["left_id"]
                if row[node["feature"]] <= node["threshold"]
                else node["right_id"]
            )
        ]
    return node["path_length"]


def test_leaf_finder_matches_tree_traversal_including_at_thresholds():
    rng = np.random.default_rng(0)
    feature_names = ["even", "steps", "constant"]
    sample = np.column_stack([rng.random(256), rng.integers(0, 3, 256), np.zeros(256)])
    trees = [
        [
            {"feature": None, **node}
            for node in grow_tree(sample, feature_names, 1, tree_id)
        ]
        for tree_id in range(12)
    ]
    trees.append([{"feature": None, **grow_tree(sample[:1], feature_names, 1, 12)[0]}])
    assert max(len(tree) for tree in trees) > 128
    boundary_rows = [[node["threshold"]] * 3 for node in trees[0] if node["feature"]]
    rows = np.vstack([sample, boundary_rows, [[-1e300] * 3, [1e300] * 3]])
    total_path_lengths = (
        LeafFinder(LeafBoxes(trees, feature_names)).total_units(list(rows.T))
        * PATH_UNIT
    )
    assert total_path_lengths == pytest.approx(
        [
            sum(
                reference_path_length(tree, dict(zip(feature_names, row)))
                for tree in trees
            )
            for row in rows
        ],
        abs=1e-9,
    )


def test_tree_splits_adjacent_doubles():
    sample = np.array([[1.0], [math.nextafter(1.0, 2)]])
    assert all(
        [node["row_count"] for node in grow_tree(sample, ["x"], 0, n)] == [2, 1, 1]
        for n in range(20)
    )


@pytest.mark.parametrize("rows", [1, 255, 300, 25_601, 200_000])
def test_subsamples_are_full_size_distinct_and_uniform(spark, rows):
    subsamples = (
        assign_tree_subsamples(spark.range(rows).toDF("transaction_id"), rows)
        .toArrow()
        .to_pandas()
    )
    sample_size = min(256, rows)
    assert sorted(zip(subsamples.tree_id, subsamples.draw_no)) == [
        (tree_id, draw_no) for tree_id in range(100) for draw_no in range(sample_size)
    ]
    assert not subsamples.duplicated(["tree_id", "transaction_id"]).any()
    empirical_cdf = np.searchsorted(
        np.sort(subsamples.transaction_id), np.arange(rows)
    ) / len(subsamples)
    assert np.abs(empirical_cdf - np.arange(rows) / rows).max() < 0.02


def test_subsamples_contain_only_clean_rows(spark, feeds):
    clean_rows = set(
        to_sorted_tuples(
            run_sql(
                f"WITH {CLEAN_CARDS_SQL} SELECT transaction_id, amount FROM clean",
                feeds,
            )
        )
    )
    sampled_rows = to_sorted_tuples(model.tree_subsamples(spark, feeds))
    assert (
        len(sampled_rows) == 25_600 and {row[2:] for row in sampled_rows} <= clean_rows
    )


def test_node_table_is_well_formed_and_reproduces_scores(spark):
    folder = get_data_folder("sf0.001")
    trees = [{} for _ in range(100)]
    for node in model.fit_isolation_forest(spark, folder).toArrow().to_pylist():
        trees[node["tree_id"]][node["node_id"]] = node
    for nodes in trees:
        assert (nodes[0]["depth"], nodes[0]["row_count"]) == (0, 256)
        for node in nodes.values():
            if node["feature"] is None:
                assert node["threshold"] is node["left_id"] is node["right_id"] is None
                assert node["depth"] <= 8 and node["row_count"] > 0
                assert math.isclose(
                    node["path_length"],
                    node["depth"] + expected_path_length(node["row_count"]),
                )
            else:
                left = nodes[node["left_id"]]
                right = nodes[node["right_id"]]
                assert (
                    left["depth"] == right["depth"] == node["depth"] + 1
                    and node["path_length"] is None
                )
                assert left["row_count"] + right["row_count"] == node["row_count"]

    features = index_by_id(model.standardize_features(spark, folder))
    scores = index_by_id(model.isolation_score(spark, folder))
    mean_path_lengths = np.array(
        [
            np.mean([reference_path_length(nodes, row) for nodes in trees])
            for row in features.to_dict("records")
        ]
    )
    raw_scores = scores.raw_score.to_numpy()
    assert scores.mean_path.to_numpy() == pytest.approx(mean_path_lengths, abs=1e-11)
    assert raw_scores == pytest.approx(
        2 ** (-mean_path_lengths / expected_path_length(256)), abs=1e-12
    )
    assert (
        scores.anomaly_score.tolist()
        == np.round(
            100 * (raw_scores - raw_scores.min()) / np.ptp(raw_scores), 2
        ).tolist()
    )
    assert (
        scores.is_anomaly.tolist()
        == (raw_scores > np.percentile(raw_scores, 98)).astype(int).tolist()
    )
    assert scores.is_anomaly.sum() == math.ceil(0.02 * (len(raw_scores) - 1))


def test_card_scores_agree_with_reference_forest(spark):
    folder = get_data_folder("sf0.01")
    scores = index_by_id(model.isolation_score(spark, folder))
    reference = reference_scores(
        index_by_id(run_sql(model.STANDARDIZED_FEATURES_SQL, folder)).to_numpy()
    )
    assert rank_correlation(scores.raw_score, reference) > 0.9
    assert np.abs(scores.raw_score - reference).mean() < 0.03
    assert (
        reference[scores.is_anomaly == 1] >= np.percentile(reference, 95)
    ).mean() >= 0.8
    transaction_scores = index_by_id(scoring.score_transactions(spark, folder))
    assert transaction_scores[["anomaly_score", "is_anomaly"]].equals(
        scores[["anomaly_score", "is_anomaly"]]
    )


def test_wallet_flags_agree_with_reference_forest(spark):
    folder = get_data_folder("sf0.01")
    scores = index_by_id(scoring.score_minimal_source(spark, folder))
    reference = reference_scores(
        index_by_id(run_sql(model.FALLBACK_FEATURES_SQL, folder)).to_numpy()
    )
    assert (
        reference[scores.is_anomaly == 1] >= np.percentile(reference, 95)
    ).mean() >= 0.8
    assert scores.groupby("amount").anomaly_score.nunique().max() == 1


def test_approximate_threshold_flags_about_two_percent(spark, feeds):
    flags = index_by_id(model.flag_anomalies_approx(spark, feeds))
    assert (
        flags.cut.nunique() == 1
        and (flags.is_anomaly == (flags.raw_score > flags.cut)).all()
    )
    assert flags.is_anomaly.sum() <= 0.021 * len(flags) + 1
    assert (flags.raw_score >= flags.cut).sum() >= 0.019 * len(flags) - 1


def test_flags_exactly_the_injected_outliers(table):
    rows = [(n, 100 + n % 49 / 10) for n in range(980)] + [
        (-n, 1000.0 * n * n) for n in range(1, 21)
    ]
    scored_df = run_scoring(table(rows, "transaction_id int, amount double")).rows
    assert_rows_equal(
        scored_df.where("is_anomaly = 1").select("transaction_id"),
        [(-n,) for n in range(1, 21)],
    )


@pytest.mark.parametrize("rows", [1, 2, 500])
def test_constant_amounts_score_zero_and_are_not_flagged(table, rows):
    scored_df = run_scoring(
        table([(n, 0.1) for n in range(rows)], "transaction_id int, amount double")
    ).rows
    assert_rows_equal(
        scored_df.select("anomaly_score", "is_anomaly"), [(0.0, 0)] * rows
    )


def test_scoring_handles_amounts_near_double_limits(table):
    rows = [
        (n, 0, n * 999, [1.7e308, 5e-324, 3.0][n % 3], "WH"[n % 2], 1, n % 2, 1)
        for n in range(60)
    ]
    scored_df = run_scoring(run_etl(table(rows, CARD_SCHEMA), CARD_OVERRIDES).rows).rows
    assert scored_df.where("anomaly_score BETWEEN 0 AND 100").count() == 60


def test_forest_depends_on_seed_but_not_order_partitioning_or_duplicates(table):
    def fit(rows, num_partitions, seed):
        clean_df = run_etl(table(rows, CARD_SCHEMA), CARD_OVERRIDES).rows.repartition(
            num_partitions
        )
        result = run_scoring(clean_df, ForestSettings(seed=seed))
        return result.model, Counter(result.rows.collect())

    rows = make_card_rows(600)
    baseline = fit(rows, 1, 42)
    assert fit(rows[::-1] + rows[:50], 7, 42) == baseline
    assert fit(rows, 1, 43)[0].forest != baseline[0].forest


def test_trees_are_independent_of_forest_size_and_batch_training(spark):
    training_set = TrainingSet.prepare(
        spark.range(9000).selectExpr("id AS transaction_id", "sqrt(id) AS amount")
    )
    small_settings = ForestSettings(n_trees=5)
    large_settings = ForestSettings(n_trees=40)
    small_forest = training_set.grow(small_settings)
    assert training_set.grow(large_settings).trees[:5] == small_forest.trees
    assert (
        training_set.grow_several([ForestSettings(n_trees=5, seed=1), small_settings])[
            1
        ]
        == small_forest
    )


def test_available_features_depend_on_schema(table):
    def get_feature_names(schema):
        return get_available_features(table([], schema).columns)

    assert get_feature_names("amount double") == ["amount_z_fallback"]
    assert get_feature_names("amount double, amount_bucket string") == [
        "amount_bucket_enc",
        "amount_z_fallback",
    ]
    assert get_feature_names("amount double, amount_bucket string, geo_flag int") == [
        "geo_jump_score",
        "amount_bucket_enc",
    ]
    with pytest.raises(NoDataError):
        get_feature_names("note string")


def test_missing_values_use_defaults_and_constant_features_standardize_to_zero(table):
    rows = [
        (None, "odd", None),
        (4, "high", 1),
        (5, None, 1),
        (22, "low", 1),
        (23, "medium", 1),
        (-3, "low", 1),
    ]
    features_df = with_features(
        table(rows, "transaction_hour int, amount_bucket string, is_weekend int")
    )
    expected = [
        (1.0, 0, 0),
        (1.5, 2, 1),
        (1.0, 0, 1),
        (1.0, 0, 1),
        (1.5, 1, 1),
        (1.5, 0, 1),
    ]
    assert features_df.select("features.*").collect() == expected
    assert_rows_equal(
        standardize(features_df.dropna()).select("features.is_weekend"), [(0.0,)] * 4
    )


def test_scoring_empty_input_raises_error(table):
    with pytest.raises(NoDataError):
        run_scoring(table([], "transaction_id int, amount double"))


@pytest.mark.parametrize(
    "bad",
    [{"n_trees": 0}, {"max_samples": 10**6}, {"contamination": 0.0}, {"seed": -1}],
)
def test_invalid_forest_settings_raise_error(bad):
    with pytest.raises(SettingError):
        ForestSettings(**bad)


def test_scores_outside_training_range_are_clipped(table):
    raw_scores_df = table(
        [(0.1,), (0.25,), (0.5,), (0.625,), (0.9,)], "raw_score double"
    )
    scored_df = flag_anomalies(
        raw_scores_df, ScoreScale(lowest=0.25, cut=0.5, highest=0.75)
    ).drop("raw_score")
    assert scored_df.collect() == [(0.0, 0), (0.0, 0), (50.0, 0), (75.0, 1), (100.0, 1)]


def test_saved_model_reproduces_training_scores(spark, table, tmp_path):
    raw_df = table(make_card_rows(400), CARD_SCHEMA)
    clean_df = run_etl(raw_df, CARD_OVERRIDES).rows
    with pytest.raises(NoDataError):
        load_model(spark, str(tmp_path))
    train_model(clean_df, str(tmp_path))
    saved_model = load_model(spark, str(tmp_path))

    columns = ("transaction_id", "raw_score", "anomaly_score", "is_anomaly")
    unseen_df = table([(-1, 0, -7200, 1e7, "new", 1, 1, 2)], CARD_SCHEMA)
    rescored_df = score_with_saved_model(
        raw_df.union(unseen_df), saved_model, CARD_OVERRIDES
    )
    assert to_sorted_tuples(
        rescored_df.where("transaction_id >= 0").select(*columns)
    ) == to_sorted_tuples(run_scoring(clean_df).rows[columns])
    unseen_row = with_features(
        rescored_df.where("transaction_id < 0"), saved_model.model.amounts
    ).first()
    assert (
        unseen_row.features[:2] == (0.0, 0.0) and 0 <= unseen_row.anomaly_score <= 100
    )
    with pytest.raises(NoDataError, match="geo_flag"):
        score_with_saved_model(raw_df.drop("addr2"), saved_model, CARD_OVERRIDES)


def test_followup_scores_agree_with_reference_forest(spark):
    folder = get_data_folder("sf0.01")
    sql = f"""
        WITH {CLEAN_CARDS_SQL}, {CLEAN_FOLLOWUP_SQL}
        SELECT transaction_id, coalesce(hours.n, 0)::DOUBLE AS txn_velocity,
               coalesce((amount - means.m) / ((SELECT stddev_samp(merchant_avg_amount) FROM clean) + 1e-9), 0) AS z,
               coalesce(geo_flag, 0), if(f.transaction_hour BETWEEN 5 AND 22, 1, 1.5)::DOUBLE,
               (amount >= 50)::INT + (amount >= 500)::INT, is_weekend
        FROM followup AS f
        LEFT JOIN (SELECT transaction_hour, count(*) AS n FROM clean GROUP BY 1) AS hours USING (transaction_hour)
        LEFT JOIN (SELECT productcd, max(merchant_avg_amount) AS m FROM clean GROUP BY 1) AS means
               ON means.productcd IS NOT DISTINCT FROM f.productcd
    """
    features = index_by_id(run_sql(sql, folder))
    scores = index_by_id(scoring.score_with_saved_model(spark, folder))
    assert scores.index.equals(features.index) and scores.txn_velocity.equals(
        features.txn_velocity
    )
    assert scores.amount_z_score.to_numpy() == pytest.approx(
        features.z.to_numpy(), abs=1e-9
    )
    reference = reference_scores(
        features.to_numpy(float),
        index_by_id(run_sql(model.FEATURE_MATRIX_SQL, folder)).to_numpy(),
    )
    assert rank_correlation(scores.raw_score, reference) > 0.9

"""Test nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows_equal, get_data_folder
from txnsieve.llm import queries
from txnsieve.llm.neighbours import build_index, recall, search_index
from txnsieve.llm.vantage_tree import KnnSearch, build_vp_tree

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"
NEIGHBOUR_SCHEMA = "query_id bigint, rank int, vec_id bigint, distance double"


def reference_neighbours(vectors: dict, query_ids, k=10):
    for query_id in query_ids:
        nearest = sorted(
            (math.dist(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(nearest[:k], 1)
        )


def test_query_meets_recall_target_with_exact_distances(spark, table):
    embeddings = pq.read_table(
        f"{get_data_folder('sf0.1')}/embeddings.parquet"
    ).to_pydict()
    vectors = dict(zip(embeddings["vec_id"], embeddings["embedding"]))
    expected = list(reference_neighbours(vectors, [n for n in vectors if n % 100 == 0]))
    actual = queries.nearest_neighbours(spark, get_data_folder("sf0.1")).collect()
    assert (
        len(actual) == len(expected)
        and recall(table(actual, NEIGHBOUR_SCHEMA), table(expected, NEIGHBOUR_SCHEMA))
        >= 0.95
    )
    for row in actual:
        assert row.score == pytest.approx(
            math.dist(vectors[row.query_id], vectors[row.vec_id]), 1e-12
        )


def test_unrelaxed_search_is_exact_with_ties_and_duplicate_vectors(table):
    points = np.random.default_rng(1).integers(1, 8, (1500, 3)).astype(float)
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist(), -700))
    vectors_df = table(list(vectors.items()), VECTOR_SCHEMA)
    result_df = search_index(
        build_index(vectors_df, shard_size=500),
        vectors_df.filter("vec_id % 10 = 0"),
        relaxation=1,
        block_size=60,
    )
    assert_rows_equal(
        result_df, reference_neighbours(vectors, [n for n in vectors if n % 10 == 0])
    )


def test_higher_relaxation_scans_fewer_rows_within_approximation_bound(monkeypatch):
    points = np.random.default_rng(2).normal(size=(4000, 6))
    order, radii = build_vp_tree(points)
    scan_counts, original_scan = [], KnnSearch._scan

    def counting_scan(search, start, end, active):
        scan_counts[-1] += (end - start) * len(active)
        original_scan(search, start, end, active)

    def run_search(relaxation):
        scan_counts.append(0)
        return KnnSearch(order, points[order], radii, 10, relaxation).run(
            np.arange(200), points[:200]
        )

    monkeypatch.setattr(KnnSearch, "_scan", counting_scan)
    exact, default, relaxed = map(run_search, (1, 1.5, 5))
    assert 0.5 * 4000 * 200 > scan_counts[0] > scan_counts[1] > scan_counts[2]
    assert (default[2] <= 1.5 * exact[2]).all() and (relaxed[2] <= 5 * exact[2]).all()
    assert len(set(zip(*default[:2])) & set(zip(*exact[:2]))) >= 0.9 * 2000


def test_handles_edge_case_vectors(table):
    valid = {1: [1.0, 0.0], 2: [0.0, 1.0], 3: [0.0, -1.0], 2**63 - 1: [1e150, 0.0]}
    high_dim = {20: [1.0] * 5000, 21: [2.0] * 5000}
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
    rows = [
        *valid.items(),
        *high_dim.items(),
        *enumerate(invalid, 4),
        (1, [1.0, 0.0]),
        (None, [1.0, 1.0]),
        (30, [5.0]),
    ]
    vectors_df = with_conflicting_columns(table(rows, VECTOR_SCHEMA))
    expected = [
        *reference_neighbours(valid, valid),
        *reference_neighbours(high_dim, high_dim),
    ]
    assert_rows_equal(search_index(build_index(vectors_df), vectors_df), expected)


def test_handles_empty_index_and_empty_queries(table):
    empty_df = table([], VECTOR_SCHEMA)
    single_row_df = table([(1, [1.0])], VECTOR_SCHEMA)
    assert (
        search_index(build_index(empty_df), single_row_df).count()
        == search_index(build_index(single_row_df), empty_df).count()
        == 0
    )

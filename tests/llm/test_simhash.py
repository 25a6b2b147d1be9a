"""Test SimHash deduplication against a brute-force pairwise comparison."""

import random

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    id_sort_key,
    plain_fingerprint,
    reference_near_duplicate_roots,
    reference_component_roots,
)
from tests.support import FORCE_SHUFFLE_CONF, assert_rows_equal, configured
from txnsieve.llm import queries
from txnsieve.llm.components import connected_components
from txnsieve.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicates,
    near_links,
)


def reference_near_duplicates(rows):
    rows = sorted(rows, key=lambda row: id_sort_key(row[0]))
    fingerprints = [plain_fingerprint(row[1]) for row in rows]
    roots = reference_near_duplicate_roots(fingerprints)
    return [
        (rows[n][0], f"{fingerprints[n]:016x}", rows[root][0], root == n)
        for n, root in enumerate(roots)
    ]


@pytest.mark.parametrize(
    "text",
    ["", "One", "one\tTWO", "a b c", "a b c d", "a a a a b", "É\xa0é \x1c   x y"],
)
def test_short_text_fingerprints_match_reference(text):
    assert fingerprint(text.encode()) == plain_fingerprint(text)


def test_query_matches_brute_force_components(spark, corpus_folder, corpus):
    assert_rows_equal(
        queries.near_duplicates(spark, corpus_folder),
        reference_near_duplicates(zip(corpus.doc_id, corpus.text)),
    )


def test_handles_edge_case_documents(odd_docs):
    expected = reference_near_duplicates(EDGE_CASE_DOCUMENTS)
    assert_rows_equal(near_duplicates(odd_docs), expected)
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes
    assert_rows_equal(
        deduped_df.select("doc_id", "fingerprint"),
        [(row[0], "mine") for row in expected if row[3]],
    )


@pytest.mark.parametrize(
    ("distance", "shard_size"), [(3, 4096), (3, 2), (1, 5), (6, 50), (7, 4096)]
)
def test_sharding_preserves_connected_components(table, distance, shard_size):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(150)]

    def flip_random_bits(centre, num_bits):
        return centre ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    dense_cluster = [
        flip_random_bits(centres[0], rng.randint(1, distance + 2)) for _ in range(200)
    ]
    fingerprints = sorted(
        {
            *centres,
            *dense_cluster,
            *(
                flip_random_bits(centre, distance + n % 2)
                for n, centre in enumerate(centres)
            ),
        }
    )
    nodes_df = table(
        list(enumerate(np.array(fingerprints, np.uint64).view(np.int64))),
        "node int, fingerprint bigint",
    )
    edges = near_links(nodes_df, distance, shard_size).collect()
    assert reference_component_roots(
        len(fingerprints), edges
    ) == reference_near_duplicate_roots(fingerprints, distance)


@pytest.mark.parametrize(
    "settings", [{}, FORCE_SHUFFLE_CONF], ids=["broadcast", "salted"]
)
def test_connected_components_handles_paths_stars_and_cycles(spark, table, settings):
    path = [3, 9, 1, 8, 2, 7, 0, 4, 5, 6]
    edges = [
        *zip(path, path[1:]),
        *((39, n) for n in range(20, 39)),
        (15, 15),
        (16, 17),
        (17, 16),
    ]
    expected = [
        (node, root)
        for node, root in enumerate(reference_component_roots(40, edges))
        if root != node
    ]
    with configured(spark, settings):
        assert_rows_equal(
            connected_components(table(edges, "node int, other int")), expected
        )


def test_handles_empty_input(no_docs):
    assert near_duplicates(no_docs).count() == 0

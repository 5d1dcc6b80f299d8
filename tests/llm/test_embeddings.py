import math

import numpy as np

from msgflow.llm.embeddings import find_near_duplicate_vectors, plan_passes
from tests.llm.corpora import sort_rows, table, with_conflicting_columns
from tests.llm.test_components import reference_components

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_clusters(sizes, noise):
    rng = np.random.default_rng(len(sizes))
    vectors = rng.standard_normal((len(sizes), 32)).repeat(sizes, axis=0)
    vectors += noise * rng.standard_normal(vectors.shape)
    vectors = np.vstack([vectors, vectors[:20], vectors[:5]])
    return vectors, rng.integers(2, size=len(vectors))


def brute_force_adjacency(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    candidate_mask = (labels[:, None] == labels) & ~np.eye(len(labels), dtype=bool)
    return candidate_mask & (unit_vectors @ unit_vectors.T >= 0.98)


def search(spark, vectors, labels, window):
    df = table(
        spark, zip(range(len(labels)), vectors.tolist(), labels.tolist()), VECTOR_SCHEMA
    )
    return sorted(find_near_duplicate_vectors(df, window=window).collect())


def test_finds_all_edges_in_clusters_much_larger_than_window(spark):
    vectors, labels = make_clusters([300, 40, 7, *[1] * 100], noise=0.04)
    adjacency = brute_force_adjacency(vectors, labels)
    roots = reference_components(range(len(labels)), zip(*adjacency.nonzero()))
    expected = [
        (n, adjacency[n].sum(), root, n == root) for n, root in sorted(roots.items())
    ]
    assert search(spark, vectors, labels, window=32) == expected


def test_recall_near_similarity_threshold(spark):
    vectors, labels = make_clusters([6] * 250, noise=0.14)
    expected = brute_force_adjacency(vectors, labels).sum(axis=1)
    actual = np.array(
        [row.n_links for row in search(spark, vectors, labels, window=32)]
    )
    assert (actual <= expected).all()
    assert actual.sum() >= 0.99 * expected.sum() > 1000


def test_prefix_length_and_pass_count_grow_with_row_count():
    small, large = (
        plan_passes(num_rows, 0.98, 256, 0.999) for num_rows in (10**4, 10**9)
    )
    assert small[0] < large[0] and small[1] < large[1] < 50


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors * 2, 100)]
    rows += [
        (1, [1.0, 1.0], 0),
        (1, [1.0, 1.0], 0),
        (2, [1e300, 1e300], 0),
        (3, [1.0, 1.0], 0),
    ]
    rows += [(4, [1.0, 1.0], 1), (5, [1.0, 1.0], None), (6, [1.0, 1.0], None)]
    rows += [(7, [1.0, 1.0, 0.0], 0), (8, [-1.0, -1.0], 0), (None, [1.0, 1.0], 0)]
    embeddings = with_conflicting_columns(
        table(spark, rows, VECTOR_SCHEMA), "n_links", "kept", "node", "rank"
    )

    actual = find_near_duplicate_vectors(embeddings).collect()

    singletons = [(n, 0, n, True) for n in [*range(4, 9), *range(100, 112)]]
    duplicates = [(n, 2, 1, n == 1) for n in (1, 2, 3)]
    assert sort_rows(actual) == sort_rows(
        [*singletons, *duplicates, (None, 0, None, True)]
    )

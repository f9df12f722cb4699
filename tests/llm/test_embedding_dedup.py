import math

import numpy as np
from pyspark.sql.functions import lit

from streamtally.llm.embedding_dedup import (
    VectorDedupConfig,
    find_near_duplicate_vectors,
)
from tests.llm.support import index_by_id, reference_components
from tests.support import bag, create_df

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def reference_groups(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    components = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in components.items()
    ]


def table(spark, vectors: np.ndarray, labels: np.ndarray):
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True)
    return create_df(spark, rows, VECTOR_SCHEMA).repartition(3)


def test_recall_against_brute_force_near_threshold(spark):
    rng = np.random.default_rng(0)
    originals = rng.normal(size=(1500, 48))
    vectors = np.vstack([originals, originals + rng.normal(0, 0.19, originals.shape)])
    labels = np.zeros(len(vectors), int)
    actual = index_by_id(
        find_near_duplicate_vectors(table(spark, vectors, labels)), "vec_id"
    )
    expected = reference_groups(vectors, labels)
    assert all(actual[vec_id].n_links <= degree for vec_id, degree, _, _ in expected)
    total_degree = sum(degree for _, degree, _, _ in expected)
    assert 1000 < total_degree < 2800
    assert sum(row.n_links for row in actual.values()) >= 0.99 * total_degree


def test_dense_cluster_split_across_tiles_counts_each_edge_once(spark):
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=9) + rng.normal(0, 0.12, (300, 9))
    duplicates = cluster[:40], 3 * cluster[:5], [cluster[0]] * 60
    vectors = np.vstack([cluster, *duplicates, rng.normal(size=(200, 9))])
    labels = rng.integers(2, size=len(vectors))
    config = VectorDedupConfig(recall=1, block_vectors=25)
    actual = find_near_duplicate_vectors(table(spark, vectors, labels), config)
    assert bag(actual) == bag(reference_groups(vectors, labels))


def test_invalid_or_incomparable_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [(12, [1.0, 1.0], None), (13, [1.0, 1.0], None), (None, [1.0, 1.0], 1)]
    rows += [(14, [1.0, 1.0, 0.0], 1), (15, [1.0], 1)]
    rows += [(20, [1.0, 1.0], 1), (20, [1.0, 1.0], 1), (21, [1e300, 1e300], 1)]
    vectors_df = create_df(spark, rows, VECTOR_SCHEMA).withColumns(
        {"point": lit(0), "n_links": lit("mine")}
    )
    unmatched_rows = [(vec_id, 0, vec_id, True) for vec_id in range(16)]
    matched_rows = [(20, 1, 20, True), (21, 1, 20, False)]
    assert bag(find_near_duplicate_vectors(vectors_df)) == bag(
        unmatched_rows + matched_rows
    )


def test_empty_input(spark):
    assert (
        find_near_duplicate_vectors(create_df(spark, [], VECTOR_SCHEMA)).collect() == []
    )

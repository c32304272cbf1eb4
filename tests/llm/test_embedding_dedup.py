import numpy as np

from membermix.llm.embedding_dedup import cluster_by_cosine_similarity
from tests.llm.support import sorted_rows, connected_components

SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_clusters_and_link_counts_match_brute_force(spark, small_blocks):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(60, 16))
    near_duplicates = base_vectors[0] + rng.normal(scale=0.25, size=(40, 16))
    angles = np.arange(12) * 0.2
    chain = np.outer(np.cos(angles), np.eye(16)[0]) + np.outer(
        np.sin(angles), np.eye(16)[1]
    )
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                near_duplicates,
                chain,
                [base_vectors[0]] * 50,
                7 * base_vectors[:5],
            ]
        )
    )
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    component_ids = connected_components(
        list(range(len(vectors))), np.argwhere(adjacency).tolist()
    )
    result = cluster_by_cosine_similarity(
        spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    )
    assert sorted_rows(result) == sorted_rows(
        [
            (n, int(adjacency[n].sum()), component_id, n == component_id)
            for n, component_id in component_ids.items()
        ]
    )


def test_recall_is_high_for_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(1)
    originals = l2_normalize(rng.normal(size=(3000, 64)))
    orthogonal = rng.normal(size=(3000, 64))
    orthogonal = l2_normalize(
        orthogonal - originals * (orthogonal * originals).sum(axis=1, keepdims=True)
    )
    vectors = np.vstack(
        [originals, 0.901 * originals + np.sqrt(1 - 0.901**2) * orthogonal]
    )
    n_true_links = (vectors @ vectors.T >= 0.9).sum() - len(vectors)
    result = cluster_by_cosine_similarity(
        spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    )
    assert (
        0.95 * n_true_links
        <= sum(row.n_links for row in result.collect())
        <= n_true_links
    )


def test_link_counts_are_exact_for_large_near_duplicate_cluster(spark):
    near_duplicates = np.ones(32) + np.random.default_rng(2).normal(
        scale=0.01, size=(2500, 32)
    )
    unrelated = np.random.default_rng(3).normal(size=(5000, 32))
    rows = list(enumerate([*near_duplicates.tolist(), *unrelated.tolist()]))
    result = cluster_by_cosine_similarity(spark.createDataFrame(rows, SCHEMA)).filter(
        "n_links > 0"
    )
    assert sorted_rows(result.groupBy("component_id", "n_links").count()) == [
        (0, 2499, 2500)
    ]


def test_zero_and_invalid_vectors_have_no_links(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2
    singletons = [
        *enumerate(invalid_vectors, 10),
        (30, [1.0, 1.0, 0.0]),
        (31, [-1.0, -1.0]),
    ]
    duplicates = [
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (1, None),
        (2, [1e300, 1e300]),
        (3, [1e-300] * 2),
    ]
    df = spark.createDataFrame([*singletons, *duplicates, (None, [1.0, 1.0])], SCHEMA)
    result = cluster_by_cosine_similarity(
        df.selectExpr("*", "0 AS payload", "0 AS node", "0 AS kept")
    )
    assert sorted_rows(result) == sorted_rows(
        [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False)]
        + [(n, 0, n, True) for n, _ in singletons]
    )

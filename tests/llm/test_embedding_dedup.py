"""Tests for embedding clustering against a brute-force pairwise comparison."""

import numpy as np

from salecast.llm.embedding_dedup import PivotIndex, cluster_embeddings
from tests.llm.corpus import collect_by_id, classes, with_conflicting_columns


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(
            rows, "vec_id long, embedding array<double>, label int"
        ).coalesce(3)
    )


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors, cosine, rng):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_recall_at_threshold_and_in_dense_cluster(spark):
    rng = np.random.default_rng(1)
    base = normalize(rng.standard_normal((1200, 64)))
    dense_cluster = rotate_vectors(np.repeat(base[-1:], 1000, axis=0), 0.989, rng)
    matches = rotate_vectors(base[:600], 0.9801, rng)
    non_matches = rotate_vectors(base[600:900], 0.9799, rng)
    vectors = np.vstack(
        [
            base,
            matches,
            non_matches,
            dense_cluster,
            dense_cluster[:1].repeat(30, axis=0),
        ]
    )
    labels = np.concatenate([np.arange(2100) % 3, np.zeros(1030, int)])
    adjacency = (
        (vectors @ vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )

    rows = list(zip(range(len(labels)), (vectors * 3).tolist(), labels.tolist()))
    actual = (
        cluster_embeddings(table(spark, rows), index=PivotIndex(tile_rows=256))
        .toPandas()
        .sort_values("vec_id")
    )
    assert (actual["n_links"] <= adjacency.sum(axis=1)).all()
    assert actual["n_links"][:600].mean() >= 0.99
    assert actual["n_links"].sum() >= 0.99 * adjacency.sum()
    assert (
        actual["component_id"]
        == list(classes(range(len(labels)), np.argwhere(adjacency)).values())
    ).mean() >= 0.99
    assert (actual["kept"] == (actual["vec_id"] == actual["component_id"])).all()


def test_invalid_vectors_are_singletons_and_clustering_is_scale_invariant(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 1),
    ]
    rows += [
        (30, [1e-300, 0.0], 1),
        (31, [1e300, 1.5e299], 1),
        (32, [1.0, 0.3], 1),
        (None, [-1.0, 0.0], 1),
    ]
    rows += [(40, [0.0, 0.0, 0.0, 1.0], 1), (41, [0.0, 0.0, 0.1, 1.0], 1)]
    actual = {
        key: row[1:]
        for key, row in collect_by_id(
            cluster_embeddings(table(spark, rows)), "vec_id"
        ).items()
    }
    clustered = {
        30: (1, 30, True),
        31: (2, 30, False),
        32: (1, 30, False),
        40: (1, 40, True),
        41: (1, 40, False),
    }
    assert actual == {row[0]: (0, row[0], True) for row in rows} | clustered


def test_duplicate_rows_cluster_together(spark):
    actual = cluster_embeddings(
        table(spark, [(5, [1.0, 2.0], 1)] * 2 + [(3, [1.0, 2.0], 1)])
    )
    assert sorted(actual.collect()) == [
        (3, 2, 3, True),
        (5, 2, 3, False),
        (5, 2, 3, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(table(spark, [])).collect() == []

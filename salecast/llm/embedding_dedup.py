"""Cluster near-duplicate embeddings using a pivot-permutation index.

Each vector is represented by its nearest pivots, ordered by distance, and added to the inverted lists of the first
few. Vectors in the same list that share enough pivots are candidate pairs, which are verified by cosine similarity.
Long lists are split into tiles. Each tile emits link counts and a spanning forest rather than all of its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    mode,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from salecast.llm import arrays
from salecast.llm.components import connected_components, local_connected_components
from salecast.llm.joins import skew_aware_join
from salecast.runtime import broadcast_if_small, materialize, get_shuffle_partitions

MIN_COSINE = 0.98
TILE_KEYS = ["list_id", "low_block", "high_block"]
PIVOTS_PER_ROOT = 4
MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class PivotIndex:
    """Configuration for the pivot-permutation index.

    Each vector is represented by its ``described`` nearest pivots and indexed under the first ``listed``. Candidate
    pairs must share at least ``min_shared`` pivots. Pivots are selected from a sample of ``4 * sqrt(n)`` vectors,
    capped at ``sample_cells`` values in total.
    """

    described: int = 12
    listed: int = 5
    min_shared: int = 4
    sample_cells: int = 1 << 22
    tile_rows: int = 1024


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    index: PivotIndex = PivotIndex(),
) -> DataFrame:
    """Cluster ``(vec_id, embedding, label)`` rows and return ``(vec_id, n_links, component_id, kept)`` for each.

    Two vectors with the same label and dimension are linked if the index pairs them and their cosine similarity, in
    double precision, is at least ``min_cosine``. ``n_links`` counts the other rows linked directly. ``component_id``
    is the smallest id in the connected component, and the vector with that id is marked ``kept``.

    A row has no links if its label is null, or its vector is null, empty, all zeros or contains a null or non-finite
    value. Duplicate rows are all returned and link to each other. Rows with a null id are linked as usual. Other
    columns are ignored.
    """
    vector = col("embedding")
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = col("label").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    digest = when(
        is_valid,
        struct(*(xxhash64(lit(seed), "label", vector).alias(seed) for seed in "ab")),
    )
    rows = embeddings.select("vec_id", "label", vector, digest.alias("digest"))
    rows = materialize(rows.withColumn("row", monotonically_increasing_id()))
    groups = rows.filter(col("digest").isNotNull()).groupBy("digest")
    groups = groups.agg(
        F.min("row").alias("node"),
        F.min("vec_id").alias("first_id"),
        F.count("*").alias("copies"),
    )
    groups = materialize(groups)
    nodes = rows.selectExpr("row AS node", "label", "embedding").join(
        broadcast_if_small(groups), "node"
    )

    edges = materialize(
        _find_similarity_edges(
            _with_permutations(nodes, groups.count(), min_cosine, index),
            min_cosine,
            index,
        )
    )
    components = connected_components(edges.filter("node != partner"))
    link_counts = (
        edges.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(components, "node")
    )
    clusters = groups.join(link_counts, "node", "left").select(
        "digest",
        "first_id",
        (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
        coalesce("component", "node").alias("component"),
    )
    clusters = materialize(clusters)
    min_ids = materialize(
        clusters.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    clusters = materialize(
        skew_aware_join(clusters, min_ids, ["component"], "digest").drop(
            "component", "first_id"
        )
    )
    component_id = coalesce("component_id", "vec_id")
    return skew_aware_join(rows, clusters, ["digest"], "row", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _with_permutations(
    nodes: DataFrame, n_nodes: int, min_cosine: float, index: PivotIndex
) -> DataFrame:
    """Select pivots from a bounded sample and materialize each node with the ``permutation`` of its nearest pivots."""
    dim = min(
        nodes.agg(mode(size("embedding"), True)).first()[0] or 1, index.sample_cells
    )
    n_sampled = min(
        math.ceil(PIVOTS_PER_ROOT * math.sqrt(n_nodes)), index.sample_cells // dim
    )
    sample = nodes.select(
        "digest", F.slice("embedding", 1, dim).alias("embedding")
    ).orderBy("digest")
    candidates = _project_to_pivot_space(
        sample.limit(n_sampled).toArrow()["embedding"].combine_chunks(), dim
    )
    pivots = nodes.sparkSession.sparkContext.broadcast(
        _select_separated_pivots(candidates, min_cosine)
    )

    def add_permutations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, MATRIX_CELLS // max(pivots.value.shape))
        for chunk in (
            batch[start : start + step]
            for batch in batches
            for start in range(0, len(batch), step)
        ):
            distance = (
                -_project_to_pivot_space(chunk["embedding"], dim) @ pivots.value.T
            )
            k = min(index.described, distance.shape[1])
            nearest = np.argpartition(distance, k - 1, axis=1)[:, :k]
            order = np.take_along_axis(distance, nearest, axis=1).argsort(axis=1)
            permutations = np.take_along_axis(nearest, order, axis=1).astype(np.int32)
            yield chunk.append_column("permutation", arrays.to_list_array(permutations))

    nodes = nodes.select(
        "node", "copies", "label", "embedding", size("embedding").alias("width")
    )
    schema = StructType(
        [*nodes.schema, StructField("permutation", ArrayType(IntegerType()))]
    )
    return materialize(nodes.mapInArrow(add_permutations, schema))


def _find_similarity_edges(
    nodes: DataFrame, min_cosine: float, index: PivotIndex
) -> DataFrame:
    """Return ``(node, n_links, partner)`` per linked node and tile; the partners form the tile's spanning forest."""
    keys = ["label", "width", "pivot"]
    postings = nodes.withColumn(
        "pivot", explode(F.slice("permutation", 1, index.listed))
    )
    lists = postings.groupBy(*keys).count().filter("count > 1")
    n_blocks = ceil(col("count") / index.tile_rows)
    lists = materialize(
        lists.select(
            *keys,
            n_blocks.alias("blocks"),
            monotonically_increasing_id().alias("list_id"),
        )
    )
    postings = skew_aware_join(postings, lists, keys, "node").withColumn(
        "block", pmod(xxhash64("node"), "blocks")
    )
    tiles = postings.withColumn("met", explode(sequence(lit(0), col("blocks") - 1)))
    tiles = tiles.withColumns(
        {"low_block": least("block", "met"), "high_block": greatest("block", "met")}
    )
    tiles = tiles.drop("label", "width", "blocks", "met").repartition(
        get_shuffle_partitions(nodes.sparkSession), *TILE_KEYS
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in arrays.rebatch_by_group(batches, TILE_KEYS):
            left, right = _find_tile_pairs(tile, min_cosine, index)
            if len(left):
                ids = tile["node"].to_numpy()
                copies = tile["copies"].to_numpy()
                n_links = np.bincount(left, copies[right], len(ids)) + np.bincount(
                    right, copies[left], len(ids)
                )
                partners = ids[local_connected_components(len(ids), left, right)]
                edges = pa.record_batch(
                    {
                        "node": ids,
                        "n_links": n_links.astype(np.int64),
                        "partner": partners,
                    }
                )
                yield edges.filter(pa.array(n_links > 0))

    return tiles.sortWithinPartitions(*TILE_KEYS).mapInArrow(
        find_edges, "node long, n_links long, partner long"
    )


def _find_tile_pairs(
    tile: pa.RecordBatch, min_cosine: float, index: PivotIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's linked pairs.

    To avoid double counting, a pair that shares several inverted lists is only emitted for the lowest pivot id.
    """
    pivot, low, high = (
        tile[name][0].as_py() for name in ("pivot", "low_block", "high_block")
    )
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
    )
    permutations = arrays.to_matrix(tile["permutation"])
    pivots, local_ids = np.unique(permutations, return_inverse=True)

    def count_shared(length: int, pivot_mask: np.ndarray) -> np.ndarray:
        inverted = np.zeros((len(pivots), len(right)), np.uint8)
        inverted[local_ids[right, :length], np.arange(len(right))[:, None]] = (
            pivot_mask[local_ids[right, :length]]
        )
        return inverted[local_ids[left, :length]].sum(axis=1, dtype=np.uint16)

    is_candidate = count_shared(index.described, pivots >= 0) >= min(
        index.min_shared, permutations.shape[1]
    )
    is_candidate &= (count_shared(index.listed, pivots < pivot) == 0) & (
        (low != high) | (left[:, None] < right)
    )
    rows = is_candidate.any(axis=1)
    columns = is_candidate.any(axis=0)
    left, right, normalized = (
        left[rows],
        right[columns],
        _l2_normalize(arrays.to_matrix(tile["embedding"])),
    )
    i, j = np.nonzero(
        is_candidate[np.ix_(rows, columns)]
        & (normalized[left] @ normalized[right].T >= min_cosine)
    )
    return left[i], right[j]


def _select_separated_pivots(candidates: np.ndarray, min_cosine: float) -> np.ndarray:
    """Greedily select pivots separated by at least three times the ``min_cosine`` angle, capped at 60 degrees.

    Multiple pivots within one cluster of near-duplicates would split that cluster across their inverted lists.
    """
    max_cosine = math.cos(min(3 * math.acos(min_cosine), math.pi / 3))
    pivots, count = np.empty_like(candidates), 0
    for candidate in candidates:
        if not (pivots[:count] @ candidate > max_cosine).any():
            pivots[count] = candidate
            count += 1
    return pivots[:count]


def _project_to_pivot_space(vectors: pa.Array, dim: int) -> np.ndarray:
    """Zero-pad or truncate vectors to the pivot dimension ``dim``, then L2-normalize them."""
    values = pc.list_flatten(
        pc.list_slice(vectors, 0, dim, return_fixed_size_list=True)
    ).fill_null(0)
    return _l2_normalize(values.to_numpy().reshape(-1, dim))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, rescaling by a power of two first so squaring cannot overflow."""
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(vectors, -np.frexp(abs(vectors).max(axis=1, keepdims=True))[1])
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 0.5)

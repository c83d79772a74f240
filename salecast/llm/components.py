"""Connected components for graphs that may contain high-degree nodes and long chains."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from salecast.llm.joins import skew_aware_join
from salecast.runtime import materialize

MAX_EDGES_PER_TASK = 500_000

_EDGE_COLUMNS = ("node", "partner")


def connected_components(
    edges: DataFrame, task_links: int = MAX_EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Return ``(node, component)`` for every endpoint of the materialized ``(node, partner)`` edges.

    A component is identified by its smallest node ID. Each round merges every node into the lowest-ranked of itself
    and its neighbours. Ranks are random, so this removes at least a quarter of the nodes on average. The contracted
    graph is solved recursively, finishing in a single task once at most ``task_links`` edges remain. The result does
    not depend on that threshold or on the seed.
    """
    if edges.count() <= task_links:
        return materialize(
            edges.select("node", "partner")
            .coalesce(1)
            .mapInArrow(_label_partition_components, "node long, component long")
        )
    best_endpoint = least(
        *(
            struct(xxhash64(lit(seed), column).alias("rank"), col(column).alias("id"))
            for column in _EDGE_COLUMNS
        )
    )
    endpoints = edges.select(
        best_endpoint.alias("best"), explode(array(*_EDGE_COLUMNS)).alias("node")
    )
    leaders = materialize(
        endpoints.groupBy("node").agg(F.min("best")["id"].alias("leader"))
    )
    for _ in _EDGE_COLUMNS:
        edges = skew_aware_join(edges, leaders, ["node"], "partner").selectExpr(
            "partner AS node", "leader AS partner"
        )
    contracted = (
        edges.filter("node != partner")
        .select(greatest(*_EDGE_COLUMNS), least(*_EDGE_COLUMNS))
        .toDF(*_EDGE_COLUMNS)
        .distinct()
    )
    leader_labels = connected_components(
        materialize(contracted), task_links, seed + 1
    ).toDF("leader", "label")
    labelled = skew_aware_join(leaders, leader_labels, ["leader"], "node", "left")
    labelled = materialize(
        labelled.select("node", coalesce("label", "leader").alias("label"))
    )
    component_ids = materialize(
        labelled.groupBy("label").agg(F.min("node").alias("component"))
    )
    return materialize(
        skew_aware_join(labelled, component_ids, ["label"], "node").select(
            "node", "component"
        )
    )


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes ``0 .. n_nodes - 1`` with the smallest node in their component, given edges ``(src[i], dst[i])``."""
    labels = np.arange(n_nodes)
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
    return labels


def _label_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_arrays := [
        np.column_stack([batch[column].to_numpy() for column in _EDGE_COLUMNS])
        for batch in batches
    ]:
        nodes, node_indices = np.unique(
            np.concatenate(edge_arrays).ravel(), return_inverse=True
        )
        labels = local_connected_components(
            len(nodes), node_indices[0::2], node_indices[1::2]
        )
        yield pa.record_batch({"node": nodes, "component": nodes[labels]})

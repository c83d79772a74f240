"""Tests for connected components and the skew-aware lookup join."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id, when

from salecast.llm import joins
from salecast.llm.components import connected_components, local_connected_components
from salecast.runtime import materialize
from tests.llm.corpus import classes


@given(
    st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), min_size=1, max_size=40)
)
@settings(deadline=None)
def test_local_components_assign_smallest_reachable_node(edges):
    assert dict(
        enumerate(local_connected_components(30, *np.array(edges).T))
    ) == classes(range(30), edges)


def test_graph_contraction_handles_chains_and_hubs(spark):
    chain = random.Random(1).sample(range(-500, 500), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((9000, leaf) for leaf in range(2000, 2300)),
        (7000, 7001),
        (7001, 7000),
    ]
    actual = connected_components(
        materialize(spark.createDataFrame(edges, "node long, partner long")),
        task_links=30,
    )
    assert dict(actual.collect()) == classes(
        {node for edge in edges for node in edge}, edges
    )


def test_hot_key_is_salted_when_lookup_is_too_large_to_broadcast(
    spark, setting, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    skewed = spark.range(9000).withColumn(
        "key", when(col("id") < 6000, 0).otherwise(col("id"))
    )
    lookup = spark.range(8000).selectExpr("id AS key", "id + 1 AS value")
    joined = (
        joins.skew_aware_join(skewed, lookup, ["key"], "id", "left")
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert sorted(joined["id"]) == list(range(9000))
    assert (
        joined["value"].fillna(0) == (joined["key"] + 1) * (joined["key"] < 8000)
    ).all()
    assert joined["task"].value_counts().max() < 3000

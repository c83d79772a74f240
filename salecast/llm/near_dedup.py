"""Cluster near-duplicate documents using MinHash LSH with tensored banding.

1. Sketch every text in a single scan. Documents with identical shingle sets collapse into one node.
2. An LSH table key is a pair of half keys, so only nodes that share two half keys can collide. Only half keys are
   shuffled, and the tables are built inside tasks.
3. Compare each node with the first members of its buckets, which connects a group of near-duplicates in linear time.
4. Split buckets that still span several clusters into tiles, where nodes outside the largest cluster probe the
   tables. Each node's nearest candidates are verified first; the limit then grows until no candidate is left out.

No step holds an entire bucket in memory, and pairs within a known cluster are never enumerated.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from salecast.llm.components import connected_components
from salecast.llm.joins import skew_aware_join
from salecast.llm.tensored_bands import TILE_KEYS, TensoredBands
from salecast.runtime import broadcast_if_small, materialize, get_shuffle_partitions

TILE_ROWS = 1024
LEADERS_PER_NODE = 2
WIDENING = 16


def cluster_near_duplicates(
    documents: DataFrame, bands: TensoredBands = TensoredBands()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each ``(doc_id, text)`` row, ignoring other columns.

    Documents are linked if their word shingle sets meet the similarity threshold of ``bands``, and every edge is
    verified on the full sets. ``component_id`` is the smallest id in the connected component, and that document is
    marked ``kept``.

    A text with too few words forms a single shingle. Null or blank text has no shingles and matches nothing. Duplicate
    rows are returned once per occurrence. A row with a null id is matched as usual, and is kept if its cluster has no
    non-null id.
    """
    return _assign_clusters(documents, bands).drop("row_key")


def drop_near_duplicates(
    documents: DataFrame, bands: TensoredBands = TensoredBands()
) -> DataFrame:
    """Return the rows kept by :func:`cluster_near_duplicates`, with all columns, deduplicated on id and text.

    The sketches show whether any row is duplicated. If none is, the sort needed to deduplicate full rows is skipped.
    """
    row_counts = _assign_clusters(documents, bands).groupBy("row_key", "kept").count()
    duplicates = materialize(row_counts.filter("NOT kept OR count > 1"))
    rows = documents.select(_row_key(), struct("*").alias("row"))
    if not duplicates.filter("count > 1").isEmpty():
        rows = rows.dropDuplicates(["row_key"])
    dropped_keys = duplicates.filter("NOT kept").select("row_key")
    return rows.join(broadcast_if_small(dropped_keys), "row_key", "left_anti").select(
        "row.*"
    )


def _row_key() -> Column:
    return concat_ws(":", "doc_id", xxhash64("text")).alias("row_key")


def _assign_clusters(documents: DataFrame, bands: TensoredBands) -> DataFrame:
    keyed_docs = documents.select(
        col("doc_id").cast("long"), _row_key(), col("text").cast("string")
    )
    schema = "doc_id long, row_key string, n_shingles long, digest binary, half_keys array<long>, parity binary"
    sketches = materialize(
        keyed_docs.mapInArrow(bands.sketch, schema).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
    digests = materialize(
        by_digest.agg(F.min("row").alias("node"), F.min("doc_id").alias("first_id"))
    )
    nodes = sketches.withColumnRenamed("row", "node")

    components = _find_components(
        nodes.join(broadcast_if_small(digests.select("node")), "node", "left_semi"),
        keyed_docs,
        bands,
    )
    digests = _with_component(digests, components)
    component_ids = materialize(
        digests.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    digests = materialize(
        skew_aware_join(digests, component_ids, ["component"], "node").select(
            "digest", "component_id"
        )
    )
    component_id = coalesce("component_id", "doc_id")
    return skew_aware_join(sketches, digests, ["digest"], "row", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        col("doc_id").eqNullSafe(component_id).alias("kept"),
        "row_key",
    )


def _find_components(
    nodes: DataFrame, documents: DataFrame, bands: TensoredBands
) -> DataFrame:
    """Return ``(node, component)`` for nodes with at least one verified edge."""
    candidates = _find_candidate_nodes(nodes)
    candidate_keys = candidates.select("row_key", "node")
    texts = materialize(
        documents.join(broadcast_if_small(candidate_keys), "row_key")
        .select("node", "text")
        .distinct()
    )
    leader_pairs = candidates.select("node", explode("leaders").alias("partner"))
    edges = _verify_pairs(leader_pairs, texts, bands)
    components = connected_components(edges)
    limit = WIDENING
    while True:
        pairs = _nearest_pairs(_with_component(candidates, components), bands, limit)
        max_rank = pairs.agg(F.max("rank")).first()[0] or 0
        if max_rank:
            edges = edges.union(_verify_pairs(pairs, texts, bands))
            components = connected_components(edges)
        if max_rank < limit:
            return components
        limit *= WIDENING


def _find_candidate_nodes(nodes: DataFrame) -> DataFrame:
    """Return nodes that share at least two half keys, with those keys' positions (``places``) and top ``leaders``.

    The leader of a half key is the smallest node that has it. A node collides in an LSH table with any leader of two
    of its half keys.
    """
    half_keys = nodes.select("node", posexplode("half_keys").alias("place", "half_key"))
    by_key = half_keys.groupBy("half_key").agg(
        F.min("node").alias("leader"), count("*").alias("n")
    )
    shared_keys = skew_aware_join(
        half_keys, materialize(by_key.filter("n > 1").drop("n")), ["half_key"], "node"
    )
    by_leader = shared_keys.groupBy("node", "leader").agg(
        collect_list("place").alias("places")
    )
    collides_with_leader = (size("places") > 1) & (col("leader") != col("node"))
    ranked_leaders = sort_array(
        collect_list(when(collides_with_leader, struct(-size("places"), "leader")))
    )
    by_node = by_leader.groupBy("node").agg(
        flatten(collect_list("places")).alias("places"),
        F.slice(ranked_leaders["leader"], 1, LEADERS_PER_NODE).alias("leaders"),
    )
    return materialize(
        nodes.drop("doc_id", "digest").join(by_node.filter(size("places") > 1), "node")
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    labelled = nodes.join(broadcast_if_small(components), "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def _nearest_pairs(
    candidates: DataFrame, bands: TensoredBands, limit: int
) -> DataFrame:
    """Return ``(node, partner, rank)`` for up to ``limit`` candidates per node from other clusters, nearest first."""
    key_position = explode("places").alias("place")
    members = candidates.select(
        "node", "component", "n_shingles", "half_keys", "parity", key_position
    )
    members = members.withColumn("half_key", get("half_keys", "place"))
    buckets = members.groupBy("half_key", "component").count().groupBy("half_key")
    buckets = buckets.agg(
        max_by("component", "count").alias("main_class"),
        ceil((F.sum("count") - F.max("count")) / TILE_ROWS).alias("probe_blocks"),
        ceil(F.sum("count") / TILE_ROWS).alias("target_blocks"),
    )
    members = skew_aware_join(
        members, materialize(buckets.filter("probe_blocks > 0")), ["half_key"], "node"
    )

    probe_flags = when(col("component") == col("main_class"), lit([False])).otherwise(
        lit([False, True])
    )
    is_probe = col("is_probe")
    n_replicas = when(is_probe, col("target_blocks")).otherwise(col("probe_blocks"))
    replicas = members.withColumn("is_probe", explode(probe_flags))
    replicas = replicas.withColumn("met", explode(sequence(lit(0), n_replicas - 1)))
    tiles = replicas.withColumns(
        {
            "probe_block": when(
                is_probe, pmod(xxhash64("node"), "probe_blocks")
            ).otherwise(col("met")),
            "target_block": when(is_probe, col("met")).otherwise(
                pmod(xxhash64("node"), "target_blocks")
            ),
        }
    ).drop("met", "probe_blocks", "target_blocks")
    tiles = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), *TILE_KEYS
    ).sortWithinPartitions(*TILE_KEYS)
    pairs = tiles.mapInArrow(
        partial(bands.nearest_partners, limit=limit),
        "node long, partner long, distance long",
    )
    rank = row_number().over(Window.partitionBy("node").orderBy("distance", "partner"))
    return materialize(
        pairs.select("node", "partner", rank.alias("rank")).filter(col("rank") <= limit)
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, bands: TensoredBands
) -> DataFrame:
    pairs = texts.join(pairs.select("node", "partner"), "node")
    pairs = skew_aware_join(
        pairs, texts.toDF("partner", "partner_text"), ["partner"], "node"
    )
    return materialize(pairs.mapInArrow(bands.confirm, "node long, partner long"))

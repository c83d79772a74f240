"""Mix sources to target weights with hash thresholds, in built-in functions only.

Every document has a fixed hash. A source is taken whole as often as its target allows, and once more up to a hash
threshold. The threshold comes from a histogram of sizes by hash bucket, of which only the bucket that holds the
boundary is refined. Documents are never sorted or shuffled, and a smaller mix is always part of a larger one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from salecast.llm.joins import skew_aware_join
from salecast.llm.words import WORD_PATTERN
from salecast.runtime import materialize

HASH_BITS = 60
BUCKET_BITS = 10


def document_sizes(documents: DataFrame) -> DataFrame:
    """A stored ``(doc_id, source, size)`` table, where the size is the number of words; 0 for a null text."""
    size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    return materialize(
        documents.select("doc_id", col("source").cast("string"), size.alias("size"))
    )


def weights_by_source(weights: Mapping[str | None, float]) -> Column:
    """Weights by source name, for :func:`plan_mix`. Other sources weigh nothing."""
    named = (
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return coalesce(*named, lit(0.0))


def round_robin_weights(*weights: float) -> Column:
    """Weights for :func:`plan_mix` that are dealt in turn to the sources in code-point order, null last."""
    turn = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return get(lit([float(weight) for weight in weights]), turn % len(weights))


def plan_mix(
    sizes: DataFrame,
    weight: Column,
    budgets: Sequence[float] = (1.0,),
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """One row per source and budget: ``source_size``, ``target``, whole ``epochs`` and the hash ``threshold``.

    ``sizes`` has ``(doc_id, source, size)``, and a budget is a multiple of all sizes together. Sources share it by
    ``weight``, an expression over one row per source. A target stops at ``max_epochs`` times the source's size, and
    the excess goes to the others by weight. What is taken misses the target by at most half of one document.

    Null is a source like any other. A source without weight or words gets nothing. Rows with the same id, null
    included, have the same hash and count as one document. An empty table gives an empty plan.
    """
    hashed = sizes.filter("size > 0").select(
        _source_key(), "size", _sampling_hash(lit(seed)).alias("hash")
    )
    targets = _allocate_budgets(sizes, weight, budgets, max_epochs).select(
        "*", _source_key(), lit(seed).alias("seed")
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = materialize(targets.withColumn("epochs", epochs))

    wanted = col("target") - col("epochs") * col("source_size")
    searched = targets.select(
        "source_key", "budget", lit(0).alias("bucket"), wanted.alias("wanted")
    )
    searched = searched.filter("wanted > 0")
    found = None
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        boundaries = materialize(_refine_boundary_buckets(hashed, searched, shift))
        settled = boundaries.filter("lowest = highest")
        found = settled if found is None else found.union(settled)
        searched = boundaries.filter("lowest < highest").select(*searched.columns)
        if searched.isEmpty():
            break
    threshold = col("lowest") + (2 * col("wanted") >= col("size")).cast("long")
    thresholds = found.select("source_key", "budget", threshold.alias("threshold"))
    return materialize(
        targets.join(thresholds, ["source_key", "budget"], "left").fillna(
            0, ["threshold"]
        )
    )


def mix_report(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Per row of ``sizes`` and budget, the ``copies`` that the mix holds and the words thereby ``taken``."""
    rows = _with_copy_counts(sizes.select("doc_id", "size", _source_key()), plan)
    taken = (col("copies") * col("size")).alias("taken")
    return rows.select(
        "doc_id", "size", "source_size", "target", taken, "copies", "source", "budget"
    )


def apply_mix(documents: DataFrame, plan: DataFrame, budget: float = 1.0) -> DataFrame:
    """The mix for one of the plan's budgets: each row, with all its columns, as many times as it is taken."""
    rows = documents.select("doc_id", _source_key(), struct("*").alias("row"))
    rows = _with_copy_counts(rows, plan.filter(col("budget") == budget)).filter(
        "copies > 0"
    )
    return rows.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _source_key() -> Column:
    return coalesce(concat(lit("="), col("source").cast("string")), lit("")).alias(
        "source_key"
    )


def _sampling_hash(seed: Column) -> Column:
    return shiftrightunsigned(xxhash64(seed, "doc_id"), 64 - HASH_BITS)


def _with_copy_counts(rows: DataFrame, plan: DataFrame) -> DataFrame:
    once_more = _sampling_hash(col("seed")) < col("threshold")
    return skew_aware_join(rows, plan, ["source_key"], "doc_id").withColumn(
        "copies", col("epochs") + once_more.cast("long")
    )


def _allocate_budgets(
    sizes: DataFrame, weight: Column, budgets: Sequence[float], max_epochs: float
) -> DataFrame:
    """Share each budget by weight among the sources, one row each, without passing any source's ceiling.

    Sources reach their ceilings in the order of ceiling per weight. Supposing that those before some source are full
    gives a rate per weight for the rest, and the highest of these rates is the one at which resharing ends.
    """
    sources = sizes.groupBy("source").agg(
        coalesce(F.sum("size"), lit(0)).alias("source_size")
    )
    sources = sources.withColumn("weight", weight).withColumn(
        "weight", greatest("weight", lit(0.0))
    )
    sources = sources.withColumn(
        "budget", explode(lit(sorted({float(budget) for budget in budgets})))
    )
    ceiling = when(col("weight") > 0, col("source_size") * float(max_epochs)).otherwise(
        0.0
    )
    mix = Window.partitionBy("budget")
    order = mix.orderBy(try_divide(ceiling, col("weight")), "source")
    full = coalesce(
        F.sum(ceiling).over(order.rowsBetween(Window.unboundedPreceding, -1)), lit(0.0)
    )
    reverse = mix.orderBy(try_divide(ceiling, col("weight")).desc(), desc("source"))
    rate = try_divide(
        col("budget") * F.sum("source_size").over(mix) - full,
        F.sum("weight").over(reverse),
    )
    target = least(ceiling, F.max("rate").over(mix) * col("weight"))
    return sources.withColumn("rate", rate).select(
        "source", "budget", "source_size", "weight", target.alias("target")
    )


def _refine_boundary_buckets(
    hashed: DataFrame, searched: DataFrame, shift: int
) -> DataFrame:
    """Split each searched bucket by the next bits of the hash, and keep the part in which ``wanted`` runs out."""
    inside = skew_aware_join(hashed, searched, ["source_key"], "hash")
    inside = inside.filter(shiftright("hash", shift + BUCKET_BITS) == col("bucket"))
    histogram = inside.groupBy(
        "source_key", "budget", "wanted", shiftright("hash", shift).alias("bucket")
    ).agg(
        F.sum("size").alias("size"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    before = F.sum("size").over(
        Window.partitionBy("source_key", "budget").orderBy("bucket")
    ) - col("size")
    return histogram.withColumn("wanted", col("wanted") - before).filter(
        "wanted > 0 AND wanted <= size"
    )

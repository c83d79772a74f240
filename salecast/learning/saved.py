"""Score with and inspect saved models, stored as one manifest row per model and one row per tree with named features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    posexplode,
    row_number,
    stddev_pop,
    struct,
)

from salecast.functions.names import SHARE_PREFIX
from salecast.functions.trees import tree_depth
from salecast.functions.values import string_array_literal
from salecast.learning.classifiers import CLASSIFIER_KEYS, Classifiers
from salecast.operators.features import FeatureTable
from salecast.runtime import broadcast_if_small, materialize
from salecast.sources.models import Manifest, SavedModels

_OTHER_FIELDS = "node.cut, node.below, node.above, node.missing, node.gain, node.leaf"


def to_saved_trees(classifiers: DataFrame, features: Sequence[str]) -> DataFrame:
    """Explode fitted classifiers into one row per tree, numbered from 1, replacing feature indices with names."""
    nodes_sql = f"transform(col, node -> struct(get(names, node.slot) AS feature, {_OTHER_FIELDS})) AS nodes"
    trees = classifiers.select(
        *CLASSIFIER_KEYS,
        posexplode("trees"),
        string_array_literal(features).alias("names"),
    )
    return trees.selectExpr(*CLASSIFIER_KEYS, "pos + 1 AS tree_no", nodes_sql)


def build_feature_vector(table: FeatureTable, model: Manifest) -> Column:
    """Build a day's feature vector in the model's order, masking shares of products that the model does not list."""
    excluded_shares = {
        SHARE_PREFIX + product
        for product in table.products
        if product not in model.products
    }
    return table.vector(
        [None if name in excluded_shares else name for name in model.features]
    )


def load_classifiers(models: SavedModels, wanted: Sequence[Manifest]) -> Classifiers:
    """Load the requested models' trees for scoring. A split feature absent from the manifest evaluates to null."""
    trees = models.trees.filter(
        col("model_id").isin([model.model_id for model in wanted])
    )
    slot_sql = "int(array_position(features, node.feature)) - 1 AS slot"
    tree_sql = f"struct(tree_no, transform(nodes, node -> struct({slot_sql}, {_OTHER_FIELDS})) AS nodes)"
    trees_with_features = trees.join(
        broadcast_if_small(models.manifests.select("model_id", "features")), "model_id"
    )
    table = trees_with_features.groupBy(*CLASSIFIER_KEYS).agg(
        expr(f"sort_array(collect_list({tree_sql})).nodes AS trees")
    )
    (max_depth,) = trees.agg(F.max(tree_depth())).first()
    return Classifiers(
        materialize(table),
        sum(len(model.companies) for model in wanted),
        max_depth or 0,
    )


def score_days(
    table: FeatureTable, wanted: Sequence[Manifest], classifiers: Classifiers
) -> DataFrame:
    """Return ``probability`` and ``label`` for each requested model's companies on every day in the feature table."""
    model_structs = (
        struct(
            lit(model.model_id).cast("bigint").alias("model_id"),
            string_array_literal(model.companies).alias("companies"),
            build_feature_vector(table, model).alias("features"),
        )
        for model in wanted
    )
    model_inputs = table.days.select(
        "trade_date", "sellers", inline(array(*model_structs))
    )
    company_inputs = model_inputs.selectExpr("*", "explode(companies) AS company")
    label_sql = "int(array_contains(sellers, company)) AS label"
    return classifiers.score(
        company_inputs.selectExpr(*CLASSIFIER_KEYS, "trade_date", label_sql, "features")
    )


def feature_importances(manifests: DataFrame, trees: DataFrame) -> DataFrame:
    """Compute ``n_splits`` and ``importance`` (mean split gain) per model, company and feature; 0 if unused."""
    split_stats = (
        trees.selectExpr(*CLASSIFIER_KEYS, "inline(nodes)")
        .filter("feature IS NOT NULL")
        .groupBy(*CLASSIFIER_KEYS, "feature")
        .agg(count("*").alias("n_splits"), avg("gain").alias("importance"))
    )
    model_companies = manifests.selectExpr(
        "model_id", "explode(companies) AS company", "features"
    )
    all_features = model_companies.selectExpr(
        *CLASSIFIER_KEYS, "explode(features) AS feature"
    )
    return all_features.join(split_stats, [*CLASSIFIER_KEYS, "feature"], "left").fillna(
        0, ["n_splits", "importance"]
    )


def importance_summary(importances: DataFrame) -> DataFrame:
    """Compute each feature's mean, population stddev and max importance across a model's companies; rank by mean."""
    summary = importances.groupBy("model_id", "feature").agg(
        avg("importance").alias("mean_importance"),
        stddev_pop("importance").alias("std_importance"),
        F.max("importance").alias("max_importance"),
    )
    rank_window = Window.partitionBy("model_id").orderBy(
        desc("mean_importance"), "feature"
    )
    return summary.withColumn("feature_rank", row_number().over(rank_window))


def vocabulary_drift(
    manifest: DataFrame, classes: DataFrame, products: DataFrame
) -> DataFrame:
    """Compare a model's companies and products with the current ones, marking each 'kept', 'new' or 'gone'."""
    saved = manifest.selectExpr(
        "stack(2, 'company', companies, 'product', products) AS (kind, subjects)"
    )
    current = classes.selectExpr("'company' AS kind", "company AS subject").union(
        products.selectExpr("'product'", "product")
    )
    combined = saved.selectExpr(
        "kind", "explode(subjects) AS subject", "true AS saved"
    ).unionByName(current.withColumn("saved", lit(False)))
    status_sql = "CASE WHEN bool_and(saved) THEN 'gone' WHEN bool_or(saved) THEN 'kept' ELSE 'new' END AS status"
    return combined.groupBy("kind", "subject").agg(expr(status_sql))

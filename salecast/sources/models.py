"""Model storage: ``saved_models`` has one manifest row per model and ``model_trees`` has one row per tree."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit, xxhash64

from salecast.errors import ModelNotFoundError
from salecast.functions.names import companies_from_features
from salecast.functions.values import string_array_literal
from salecast.sources import files
from salecast.sources.schemas import conform_to_schema
from salecast.sources.tables import read_table, table_path

# Published model names are this prefix plus a timestamp, so the latest model sorts last.
NAME_PREFIX = "model_"


@dataclass(frozen=True)
class Manifest:
    """A model's training metadata: its classes, top products and features in input order."""

    model_id: int
    model_name: str
    companies: list[str]
    products: list[str]
    features: list[str]

    @property
    def subjects(self) -> set[str]:
        """The companies that the model predicts or references in its features."""
        return {*self.companies, *companies_from_features(self.features)}

    def as_row(self, spark: SparkSession) -> DataFrame:
        """Return this manifest as a single-row DataFrame."""
        return spark.range(1, numPartitions=1).select(
            lit(self.model_id).cast("bigint").alias("model_id"),
            lit(self.model_name).alias("model_name"),
            string_array_literal(self.companies).alias("companies"),
            string_array_literal(self.products).alias("products"),
            string_array_literal(self.features).alias("features"),
        )


@dataclass(frozen=True)
class SavedModels:
    """A snapshot of the models in a directory, taken on first read."""

    spark: SparkSession
    folder: str

    @cached_property
    def manifests(self) -> DataFrame:
        """All manifests, including those of unpublished model copies."""
        if not files.has_data(self.spark, table_path(self.folder, "saved_models")):
            raise ModelNotFoundError(
                f"No model has been saved in {self.folder}. Train one first."
            )
        return read_table(self.spark, self.folder, "saved_models")

    @cached_property
    def trees(self) -> DataFrame:
        """The trees of all saved models."""
        return read_table(self.spark, self.folder, "model_trees")

    @cached_property
    def latest(self) -> Manifest:
        """The manifest of the latest published model, ordered by name."""
        published = self.manifests.filter(col("model_name").startswith(NAME_PREFIX))
        latest_row = published.orderBy(desc("model_name"), desc("model_id")).first()
        if latest_row is None:
            raise ModelNotFoundError(
                f"No model in {self.folder} has a name that starts with '{NAME_PREFIX}'."
            )
        return Manifest(**latest_row.asDict())

    def require_latest(self) -> Manifest:
        """Load :attr:`latest` eagerly so that a job fails fast if there is no model."""
        return self.latest

    def all(self) -> list[Manifest]:
        """Return all manifests, one per training run, regardless of model name."""
        if not (rows := self.manifests.collect()):
            raise ModelNotFoundError(
                f"No model has been saved in {self.folder}. Train one first."
            )
        return [Manifest(**row.asDict()) for row in rows]

    @property
    def latest_manifest(self) -> DataFrame:
        """The manifest row of :attr:`latest`."""
        return self.manifests.filter(col("model_id") == self.latest.model_id)

    def describe_latest(self) -> DataFrame:
        """Return one row per classifier in the latest model, with its class index, tree count and node count."""
        classifiers = self.latest_manifest.selectExpr(
            "model_id",
            "model_name",
            "posexplode(companies) AS (class_index, company)",
            "size(features) AS n_features",
        )
        tree_stats = self.trees.groupBy("model_id", "company").agg(
            expr("count(*) AS n_trees"), expr("sum(size(nodes)) AS n_nodes")
        )
        summary = classifiers.join(tree_stats, ["model_id", "company"], "left").fillna(
            0, ["n_trees", "n_nodes"]
        )
        return summary.select(
            "model_id",
            "model_name",
            "company",
            "class_index",
            "n_features",
            "n_trees",
            "n_nodes",
        )


def reserve_model_name(spark: SparkSession, folder: str) -> tuple[int, str]:
    """Reserve a model ID and a timestamped name that are unique within ``folder``."""
    timestamp = files.reserve_timestamp(spark, folder)
    return int(timestamp), NAME_PREFIX + timestamp


def save_model(manifest: Manifest, trees: DataFrame, folder: str) -> None:
    """Append a model to ``folder``. The manifest is written last, so scoring never loads a partially saved model."""
    model_trees = trees.withColumn("model_id", lit(manifest.model_id))
    trees_with_ids = model_trees.withColumn(
        "tree_id", xxhash64("model_id", "company", "tree_no")
    )
    conform_to_schema(trees_with_ids, "model_trees").hint("rebalance").write.mode(
        "append"
    ).parquet(table_path(folder, "model_trees"))
    manifest.as_row(trees.sparkSession).write.mode("append").parquet(
        table_path(folder, "saved_models")
    )

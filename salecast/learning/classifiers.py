"""Fit and score many classifiers in parallel.

A *classifier* is a row of ``model_id``, ``company`` and ``trees``. Its training set has one row per calendar day
regardless of trade volume, so the workload scales with the number of classifiers: companies times folds, products
or refit dates. Spark groups the examples by classifier and fits all groups in parallel in a single stage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from types import SimpleNamespace

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, inline
from pyspark.sql.pandas.types import from_arrow_schema

from salecast.errors import HistoryError
from salecast.functions.trees import log_loss, next_node
from salecast.functions.values import typed_literal
from salecast.learning import boosting
from salecast.learning.settings import DEFAULT_SETTINGS, BoostSettings
from salecast.operators.calendar import Fold
from salecast.operators.features import FeatureTable
from salecast.runtime import materialize, get_shuffle_partitions

CLASSIFIER_KEYS = ("model_id", "company")
TASKS_PER_PARTITION = 3

_NODE_TYPE = pa.struct(
    {
        "slot": pa.int32(),
        "cut": pa.float64(),
        "below": pa.int32(),
        "above": pa.int32(),
        "missing": pa.int32(),
        "gain": pa.float64(),
        "leaf": pa.float64(),
    }
)
_FITTED_SCHEMA = pa.schema(
    {
        "model_id": pa.int64(),
        "company": pa.string(),
        "trees": pa.list_(pa.list_(_NODE_TYPE)),
    }
)

# Pickle the module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(boosting)


@dataclass(frozen=True)
class Examples:
    """Labelled examples: ``rows`` holds ``is_train``, ``label`` and ``features`` per classifier and day.

    The ``turn`` column indexes the ``count`` classifiers for round-robin assignment to partitions.
    """

    rows: DataFrame
    count: int

    @staticmethod
    def of(
        table: FeatureTable,
        folds: Sequence[Fold],
        known_classes_only: bool = False,
        allow_untrained: bool = False,
    ) -> Examples:
        """Build examples for one classifier per fold and class, using the fold number as ``model_id``.

        With ``known_classes_only``, a fold excludes companies whose first sale is after its training period.
        With ``allow_untrained``, a fold may have no training days, in which case its classifiers have no trees.
        """
        activity, specs = table.activity, []
        for fold in folds:
            if fold.train_end <= activity.calendar.first and not allow_untrained:
                raise HistoryError("The history leaves no day to train on.")
            classes = activity.classes(fold.train_end if known_classes_only else None)
            for classifier_index, company in enumerate(
                classes, fold.number * len(classes)
            ):
                specs.append(
                    {
                        "model_id": fold.number,
                        "company": company,
                        "turn": classifier_index,
                        **fold._asdict(),
                    }
                )
        exploded_specs = inline(
            typed_literal(
                specs,
                "array<struct<model_id:bigint,company:string,turn:int,train_end:date,end:date>>",
            )
        )
        df = table.days.select("*", exploded_specs).where("trade_date < `end`")
        is_train_sql = "trade_date < train_end AS is_train"
        label_sql = "int(array_contains(sellers, company)) AS label"
        return Examples(
            df.selectExpr(
                *CLASSIFIER_KEYS,
                "turn",
                "trade_date",
                is_train_sql,
                label_sql,
                "features",
            ),
            len(specs),
        )

    def __add__(self, other: Examples) -> Examples:
        return Examples(self.rows.unionByName(other.rows), self.count + other.count)


@dataclass(frozen=True)
class Classifiers:
    """A ``table`` of up to ``count`` fitted classifiers whose ``trees`` are at most ``depth`` splits deep."""

    table: DataFrame
    count: int
    depth: int

    def score(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with the sale ``probability`` (0.5 if there are no trees). Rows must be distinct."""
        group_cols = [name for name in df.columns if name != "features"]
        return (
            self._leaves(df)
            .groupBy(*group_cols)
            .agg(expr("1 / (1 + exp(-coalesce(sum(leaf), 0))) AS probability"))
        )

    def loss_curve(self, df: DataFrame) -> DataFrame:
        """Compute each classifier's mean train and test log loss after each boosting round (``n_trees``)."""
        example_window = Window.partitionBy("trade_date", *CLASSIFIER_KEYS).orderBy(
            "position"
        )
        margin = F.sum("leaf").over(
            example_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        losses = (
            self._leaves(df).withColumn("margin", margin).withColumn("loss", log_loss())
        )
        return losses.groupBy(*CLASSIFIER_KEYS, expr("position + 1 AS n_trees")).agg(
            expr("avg(loss) FILTER (WHERE is_train) AS train_loss"),
            expr("avg(loss) FILTER (WHERE NOT is_train) AS test_loss"),
            expr("avg(label) FILTER (WHERE is_train) AS train_sale_share"),
        )

    def _leaves(self, df: DataFrame) -> DataFrame:
        """Return the ``leaf`` reached per input row and tree, in tree order. Traversal is unrolled for codegen."""
        repartitioned = df.repartition(_task_count(df, self.count), *CLASSIFIER_KEYS)
        trees = repartitioned.join(
            self.table, list(CLASSIFIER_KEYS), "left"
        ).selectExpr(*df.columns, "posexplode_outer(trees) AS (position, nodes)")
        traversal = trees.selectExpr("*", "nodes[0] AS node")
        next_node_expr = next_node()
        for _ in range(self.depth):
            traversal = traversal.withColumn("node", next_node_expr)
        return traversal.selectExpr("* EXCEPT (features, nodes, node)", "node.leaf")


def fit_classifiers(
    examples: Examples, settings: BoostSettings = DEFAULT_SETTINGS
) -> Classifiers:
    """Fit every classifier on its training rows and materialize the trees."""
    serializable_settings = SimpleNamespace(**asdict(settings))

    def fit_group(group: pa.Table) -> pa.Table:
        train_data = group.sort_by("trade_date").combine_chunks()
        matrix = (
            train_data["features"]
            .chunk(0)
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(train_data), -1)
        )
        trees = boosting.fit_trees(
            matrix, train_data["label"].to_numpy(), serializable_settings
        )
        (classifier_key,) = train_data.select(CLASSIFIER_KEYS)[:1].to_pylist()
        return pa.Table.from_pylist(
            [{**classifier_key, "trees": trees}], _FITTED_SCHEMA
        )

    # Groups are small but slow to fit, so assign them round-robin rather than hash partitioning and coalescing by size.
    repartitioned = examples.rows.where("is_train").repartitionById(
        _task_count(examples.rows, examples.count), "turn"
    )
    fitted = repartitioned.groupBy("turn", *CLASSIFIER_KEYS).applyInArrow(
        fit_group, from_arrow_schema(_FITTED_SCHEMA)
    )
    return Classifiers(materialize(fitted), examples.count, settings.max_depth)


def _task_count(df: DataFrame, n_classifiers: int) -> int:
    return min(
        max(n_classifiers, 1),
        TASKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
    )

"""Queries that prepare model inputs: features, labels and temporal splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salecast.operators import activity, features
from salecast.operators.market import History
from salecast.plans import merged
from salecast.queries import ingest
from salecast.queries.outputs import resolve_output_folder, get_output_store
from salecast.queries.shared_sql import (
    CALENDAR,
    FEATURES,
    KNOWN_HISTORY,
    NEXT_DAY_HISTORY,
    SALES,
    TOP_PRODUCTS,
)
from salecast.sources.tables import read_table

_DENSE_FEATURES = f"""{KNOWN_HISTORY}, {CALENDAR}, {TOP_PRODUCTS}, share_products AS (FROM top_products), {FEATURES},
dense AS (
    SELECT trade_date, feature, value, grid.position
    FROM (SELECT * FROM calendar, (SELECT DISTINCT feature, position FROM features)) grid
    LEFT JOIN features USING (trade_date, feature)
)"""

_FOLDS = f"""{CALENDAR},
folds AS (
    SELECT fold::INT AS fold, trade_date, n_train - (6 - fold) * (n_train // 6) AS train_days,
           CASE WHEN day_no < train_days THEN 'train' ELSE 'validate' END AS fold_role
    FROM calendar, range(1, 6) numbers(fold) WHERE day_no < train_days + n_train // 6
)"""


def _load_activity(spark: SparkSession, data_dir: str) -> activity.Activity:
    return activity.Activity.of(read_table(spark, data_dir, "trades"))


def build_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build features for every calendar day, write the wide ``features`` table and return it in long format."""
    return merged.store_features(
        History.read(spark, data_dir), resolve_output_folder(spark, output_dir)
    ).long()


BUILD_FEATURES_SQL = (
    f"WITH {_DENSE_FEATURES} SELECT trade_date, feature, value FROM dense"
)


def features_from_merged_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the merged workbook rows to a table, then build and write the features from that table alone."""
    folder = resolve_output_folder(spark, output_dir)
    ingest.merge_workbooks(spark, data_dir, folder)
    return merged.features_from_merged(spark, folder, folder).long()


def build_training_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each day's feature vector, label vector and split. Write the vector element names to ``layout``."""
    feature_table = features.build_features(History.read(spark, data_dir))
    get_output_store(spark, output_dir).add({"layout": feature_table.layout()})
    return feature_table.training_set()


BUILD_TRAINING_SET_SQL = f"""
WITH {_DENSE_FEATURES}, {SALES},
vectors AS (SELECT trade_date, list(value ORDER BY position) AS features FROM dense GROUP BY trade_date),
sold AS (SELECT trade_date, list(company) AS sellers FROM sales GROUP BY trade_date),
classes AS (SELECT coalesce(list(DISTINCT company ORDER BY company), []) AS names FROM sales)
SELECT trade_date, split, features, [coalesce(list_contains(sellers, name)::INT, 0) FOR name IN names] AS labels
FROM calendar JOIN vectors USING (trade_date) LEFT JOIN sold USING (trade_date), classes"""


def future_date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for the day after the last trade date by forward-filling the latest merged row."""
    return (
        features.future_features(History.read(spark, data_dir))
        .long()
        .withColumnRenamed("trade_date", "target_date")
    )


FUTURE_DATE_FEATURES_SQL = f"""
WITH {NEXT_DAY_HISTORY},
share_products AS (
    SELECT product, 0 AS product_rank FROM history WHERE product IS NOT NULL
    GROUP BY product ORDER BY count(*) DESC, product LIMIT 5
), {FEATURES}
SELECT trade_date AS target_date, feature, value FROM features
WHERE trade_date > (SELECT max(trade_date) FROM trades)"""


def lagged_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each day's features using only data available before that day, to avoid label leakage."""
    return features.lagged_features(History.read(spark, data_dir)).long()


LAGGED_FEATURES_SQL = f"""
WITH {KNOWN_HISTORY}, {CALENDAR},
training AS (SELECT * FROM merged JOIN calendar USING (trade_date) WHERE split = 'train'),
share_products AS (
    SELECT product, 0 AS product_rank FROM training WHERE product IS NOT NULL
    GROUP BY product ORDER BY count(*) DESC, product LIMIT 5
), {FEATURES},
names AS (
    SELECT DISTINCT feature FROM features
    WHERE feature <> 'avg_days_to_last' AND (position[1] <> 4 OR position[2] IN (SELECT company FROM training))
),
cells AS (
    SELECT trade_date, feature, (SELECT max(d.trade_date) FROM daily d WHERE d.trade_date < c.trade_date) AS source
    FROM calendar c, names
)
SELECT g.trade_date, g.feature,
       CASE g.feature WHEN 'weekday' THEN isodow(g.trade_date) - 1 WHEN 'month' THEN month(g.trade_date)
                      WHEN 'quarter' THEN quarter(g.trade_date) ELSE f.value END AS value
FROM cells g LEFT JOIN features f ON f.trade_date = g.source AND f.feature = g.feature"""


def multilabel_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a binary sale label for each selling company and calendar day."""
    return activity.multilabel_targets(_load_activity(spark, data_dir))


MULTILABEL_TARGETS_SQL = f"""
WITH {CALENDAR}, {SALES}
SELECT c.trade_date, company, max(s.trade_date = c.trade_date)::INT AS label
FROM calendar c, sales s GROUP BY c.trade_date, company"""


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the calendar chronologically into train and test sets, holding out the last 20% of days."""
    return activity.temporal_split(_load_activity(spark, data_dir))


TEMPORAL_SPLIT_SQL = f"""
WITH {CALENDAR}
SELECT trade_date, day_no, split, count(txn_id) AS n_trades FROM calendar LEFT JOIN trades USING (trade_date)
GROUP BY ALL"""


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training days into five expanding-window cross-validation folds."""
    return activity.expanding_folds(_load_activity(spark, data_dir))


EXPANDING_FOLDS_SQL = f"WITH {_FOLDS} SELECT fold, trade_date, fold_role FROM folds"


def fold_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sale days per fold and company, and flag those with a constant training label."""
    return activity.fold_label_balance(_load_activity(spark, data_dir))


FOLD_LABEL_BALANCE_SQL = f"""
WITH {_FOLDS}, {SALES},
grid AS (SELECT * FROM folds, (SELECT DISTINCT company FROM sales))
SELECT fold, company, train_days, count(sales.company) FILTER (fold_role = 'train') AS train_sale_days,
       count(sales.company) FILTER (fold_role = 'validate') AS validate_sale_days,
       train_sale_days IN (0, train_days) AS constant_label
FROM grid LEFT JOIN sales USING (trade_date, company) GROUP BY fold, company, train_days"""

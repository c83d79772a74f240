"""Build the feature table, which holds all model inputs for each calendar day.

Two independent passes over the history, one by route and one by company, aggregate it into small materialized tables
whose size depends only on the number of days, companies and products. The feature table is assembled from those.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    col,
    collect_list,
    concat,
    get,
    inline,
    isnotnull,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from salecast.functions.names import (
    COMPANY_FEATURES,
    ROLLING_FEATURES,
    ROUTE_FEATURES,
    VOLUME_FEATURES,
    column_names,
    feature_names,
)
from salecast.functions.values import (
    date_in,
    calendar_features,
    typed_literal,
    string_array_literal,
)
from salecast.operators.activity import Activity
from salecast.operators.calendar import TEST_FRACTION, distinct_days
from salecast.operators.daily import (
    RECENT_DAYS,
    daily_features,
    aggregate_market_totals,
    top_product_names,
)
from salecast.operators.future import extend_to_dates
from salecast.operators.market import History, merged_totals
from salecast.operators.panel import (
    collect_company_entries,
    company_sale_recency,
    with_dominance,
    with_recent_amount,
)
from salecast.operators.rolling import (
    LONG_WINDOW,
    company_day_trends,
    rolling_means,
    with_days_to_last,
)
from salecast.runtime import run_concurrently, materialize


@dataclass(frozen=True)
class Companies:
    """Companies to compute features for. Names are collected lazily, only for formats with per-company positions."""

    rows: DataFrame

    @cached_property
    def names(self) -> list[str]:
        """Company names, sorted in code point order."""
        return sorted(company for (company,) in self.rows.collect())


@dataclass(frozen=True)
class FeatureTable:
    """Daily features. ``sources`` maps each output date to the source date of its values, if any.

    For each source date, ``market`` holds market-wide values and ``panel`` one row for each of the ``companies``.
    Weekday, month and quarter always come from the output date. ``sales`` records actual sales by company and date.
    """

    market: DataFrame
    panel: DataFrame
    sales: DataFrame
    companies: Companies
    products: list[str]
    activity: Activity
    sources: Mapping[date, date | None]
    rolling: tuple[str, ...] = ROLLING_FEATURES
    stored_days: DataFrame | None = None

    @property
    def names(self) -> list[str]:
        """All feature names, in the order used for training."""
        return feature_names(self.products, self.companies.names, self.rolling)

    @property
    def days(self) -> DataFrame:
        """One row per ``trade_date``, with its ``sellers`` and a ``features`` array in :attr:`names` order."""
        if self.stored_days is not None:
            return self.stored_days
        entries_df = self.panel.groupBy(col("trade_date").alias("source")).agg(
            collect_company_entries()
        )
        sellers_df = self.sales.groupBy("trade_date").agg(
            sort_array(collect_list("company")).alias("sellers")
        )
        fields = ", ".join(f"entry.{name}" for name in COMPANY_FEATURES)
        null_array = f"array_repeat(double(NULL), {len(COMPANY_FEATURES) * len(self.companies.names)})"
        vector_expr = self._vector(
            f"coalesce(flatten(transform(entries, entry -> array({fields}))), {null_array})"
        )
        daily_df = (
            self._market_days()
            .join(entries_df, "source", "left")
            .join(sellers_df, "trade_date", "left")
        )
        return daily_df.selectExpr(
            "trade_date",
            "coalesce(sellers, array()) AS sellers",
            f"{vector_expr} AS features",
        )

    def vector(self, names: Sequence[str | None]) -> Column:
        """Reorder the feature vector to match ``names``, with null for features missing from this table."""
        index_by_name = {name: i for i, name in enumerate(self.names)}
        indices = typed_literal(
            [index_by_name.get(name) for name in names], "array<int>"
        )
        # Bind the vector to a lambda variable so the optimizer does not rebuild it for every element access.
        return transform(
            array("features"),
            lambda features: transform(indices, lambda i: get(features, i)),
        )[0]

    def with_own_calendar(self, daily_df: DataFrame, where: Column) -> FeatureTable:
        """Return a copy using ``daily_df`` as :attr:`days`, recomputing calendar fields for rows matching ``where``."""
        calendar_cols = {
            VOLUME_FEATURES.index(name): value
            for name, value in calendar_features().items()
        }
        start = min(calendar_cols)
        end = max(calendar_cols) + 1
        prefix = F.slice("features", 1, start)
        suffix = F.slice("features", end + 1, size("features"))
        features = when(
            where, concat(prefix, array(*calendar_cols.values()), suffix)
        ).otherwise(col("features"))
        return replace(self, stored_days=daily_df.withColumn("features", features))

    def long(self) -> DataFrame:
        """Return one row per day and feature. Scales to any number of companies, as no row or list holds them all."""
        names = string_array_literal(feature_names(self.products, [], self.rolling))
        feature_values = inline(
            arrays_zip(names, F.expr(self._vector("array()")))
        ).alias("feature", "value")
        panel_df = self.panel.withColumnRenamed("trade_date", "source")
        grid_df = self.companies.rows.select("company", inline(self._spine())).join(
            panel_df, ["company", "source"], "left"
        )
        stack_args = ", ".join(
            f"'{name}:' || company, double({name})" for name in COMPANY_FEATURES
        )
        company_features_df = grid_df.selectExpr(
            "trade_date", f"stack({len(COMPANY_FEATURES)}, {stack_args})"
        )
        return (
            self._market_days()
            .select("trade_date", feature_values)
            .union(company_features_df)
        )

    def wide(self) -> DataFrame:
        """Return one row per day, with its sellers and one column per feature, using sanitized column names."""
        feature_exprs = (
            f"features[{i}] AS {column}"
            for i, column in enumerate(column_names(self.names))
        )
        return self.days.selectExpr("trade_date", "sellers", *feature_exprs)

    def training_set(self, test_share: float = TEST_FRACTION) -> DataFrame:
        """Return each day's ``split``, ``features`` and 0/1 ``labels``. Column metadata names the array elements."""
        classes = self.activity.classes()
        labels = transform(
            string_array_literal(classes),
            lambda company: array_contains("sellers", company).cast("int"),
        )
        return self.days.select(
            "trade_date",
            self.activity.calendar.split_side(test_share).alias("split"),
            col("features").alias("features", metadata={"names": self.names}),
            labels.alias("labels", metadata={"names": classes}),
        )

    def layout(self) -> DataFrame:
        """Return one row listing the ``features`` and ``classes`` in the order of the training set's vectors."""
        columns = string_array_literal(self.names).alias(
            "features"
        ), string_array_literal(self.activity.classes()).alias("classes")
        return self.market.sparkSession.range(1, numPartitions=1).select(*columns)

    def stored(self) -> FeatureTable:
        """Return a copy with :attr:`days` materialized for reuse across actions."""
        return replace(self, stored_days=materialize(self.days))

    def _spine(self) -> Column:
        date_pairs = [
            {"trade_date": day, "source": source}
            for day, source in self.sources.items()
        ]
        return typed_literal(date_pairs, "array<struct<trade_date:date,source:date>>")

    def _market_days(self) -> DataFrame:
        market_df = self.market.withColumnRenamed("trade_date", "source")
        daily_df = market_df.sparkSession.tvf.inline(self._spine()).join(
            market_df, "source", "left"
        )
        is_same_day = col("source") == col("trade_date")
        return daily_df.withColumns(
            {
                name: when(is_same_day, col(name)).otherwise(expr)
                for name, expr in calendar_features().items()
            }
        )

    def _vector(self, company_features_expr: str) -> str:
        volume, route, rolling = (
            ", ".join(names)
            for names in (VOLUME_FEATURES, ROUTE_FEATURES, self.rolling)
        )
        shares_expr = (
            f"coalesce(shares, array_repeat(double(NULL), {len(self.products)}))"
        )
        return f"concat(array({volume}), {shares_expr}, array({route}), {company_features_expr}, array({rolling}))"


def build_features(
    history: History,
    products: Sequence[str] | None = None,
    between: tuple[date, date] | None = None,
    companies: Collection[str] | None = None,
    future_days: Sequence[date] = (),
    chosen_before: date | None = None,
) -> FeatureTable:
    """Build features for every calendar day. They use same-day data and therefore leak the label.

    ``products`` (default: top five) get one share feature each, and ``companies`` (default: all) six features each.
    Defaults are selected from all rows, or from those dated before ``chosen_before``. Other companies still count
    toward daily aggregates. Each of the ``future_days`` is appended to the history as a copy of its latest row.

    ``between`` limits the table to an inclusive date range. Values match those of the full table, but the dates they
    depend on are materialized once, and all further processing reads that subset.
    """
    known_until = history.activity.calendar.last if future_days else date.max
    before_cutoff = col("trade_date") < chosen_before if chosen_before else lit(True)
    in_range = col("trade_date").between(*between) if between else lit(True)
    if between:
        products = (
            top_product_names(merged_totals(history).filter(before_cutoff))
            if products is None
            else products
        )
        required_days = _lookback_days(history.activity, *between)
        history = history.excerpt(required_days)
    history = (
        extend_to_dates(history, future_days) if future_days else history
    ).with_quote_counts()
    activity = history.activity
    is_selected = company_filter(companies)
    selected_companies = Companies(
        activity.days.filter(is_selected & before_cutoff).select("company").distinct()
    )

    def build_market_features() -> tuple[DataFrame, list[str]]:
        totals_df = (
            materialize(aggregate_market_totals(history))
            if products is None
            else aggregate_market_totals(history).filter(in_range)
        )
        selected_products = (
            top_product_names(totals_df.filter(before_cutoff))
            if products is None
            else list(products)
        )
        return (
            materialize(daily_features(totals_df, selected_products)),
            selected_products,
        )

    def build_company_trends() -> DataFrame:
        trends_df = company_day_trends(history)
        if between:
            other_days_df = activity.days.filter(
                ~date_in("trade_date", [*required_days, *future_days])
            )
            trends_df = trends_df.unionByName(
                other_days_df.withColumnRenamed("n_trades", "n_rows"),
                allowMissingColumns=True,
            )
        return materialize(with_dominance(with_days_to_last(trends_df, known_until)))

    # An explicit company list bounds the number of names, so they can be collected while both passes run.
    (daily_df, selected_products), trends_df, _ = run_concurrently(
        build_market_features,
        build_company_trends,
        lambda: companies and selected_companies.names,
    )
    selected_df = (
        trends_df.join(selected_companies.rows, "company", "left_semi")
        if chosen_before
        else trends_df.filter(is_selected)
    )
    recency_df = company_sale_recency(
        selected_df.select("trade_date", "company", "amount", "sold", "dominant"),
        activity.calendar,
    )
    return FeatureTable(
        market=daily_df.join(
            trends_df.filter(in_range).groupBy("trade_date").agg(*rolling_means()),
            "trade_date",
        ),
        panel=with_recent_amount(recency_df).fillna({"dominant": 0}).filter(in_range),
        sales=activity.sales().filter(is_selected & in_range),
        companies=selected_companies,
        products=selected_products,
        activity=activity,
        sources={day: day for day in activity.calendar.days(*between or ())},
    )


def company_filter(companies: Collection[str] | None) -> Column:
    """Return a predicate matching the given ``companies``, or any non-null company if ``companies`` is None."""
    return (
        isnotnull("company")
        if companies is None
        else array_contains(string_array_literal(companies), col("company"))
    )


def _lookback_days(activity: Activity, start_date: date, end_date: date) -> set[date]:
    """Return the dates whose rows a range's features depend on. For other dates, trade and sale activity is enough.

    A future date copies a row from the last observed date, so it needs no more lookback than that date does.
    """
    start_date = min(start_date, activity.calendar.last)
    desc_window = "OVER (PARTITION BY company ORDER BY trade_date DESC)"
    prior_trades = f"IF(trade_date < DATE '{start_date}', n_trades, 0)"
    latest_expr = f"max(trade_date) {desc_window} AS latest"
    gap_expr = f"sum({prior_trades}) {desc_window} - {prior_trades} AS gap"
    gaps_df = activity.days.filter(col("trade_date") <= end_date).selectExpr(
        "trade_date", latest_expr, gap_expr
    )
    row_lookback_df = gaps_df.filter(
        f"latest >= DATE '{start_date}' AND gap < {LONG_WINDOW - 1}"
    )
    recent_days = [day for day in activity.calendar.observed if day < start_date][
        1 - RECENT_DAYS :
    ]
    return distinct_days(row_lookback_df).union(recent_days)


def future_features(history: History, days_ahead: int = 1) -> FeatureTable:
    """Build features for one future date. Its synthetic row counts as a regular row, including in product ranking."""
    calendar = history.activity.calendar
    if not calendar.observed:
        return build_features(history)
    target_date = calendar.ahead(days_ahead)
    products = top_product_names(merged_totals(extend_to_dates(history, [target_date])))
    return build_features(
        history, products, (target_date, target_date), future_days=[target_date]
    )


def lagged_features(
    history: History, test_share: float = TEST_FRACTION, days_ahead: int = 0
) -> FeatureTable:
    """Build lagged features for forecasting without label leakage.

    Each day keeps its calendar fields and takes all other features from the previous trading day, so the table can
    extend ``days_ahead`` past the history without synthetic trades. Products and companies are selected from the
    training period, and ``avg_days_to_last`` is dropped because it uses future data.
    """
    calendar = history.activity.calendar
    table = build_features(
        history,
        chosen_before=(
            calendar.holdout(test_share).train_end if calendar.observed else None
        ),
    )
    backward_looking = tuple(
        name for name in ROLLING_FEATURES if name != "avg_days_to_last"
    )
    return replace(
        table, sources=calendar.last_known_days(days_ahead), rolling=backward_looking
    )

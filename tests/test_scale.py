"""Tests that force the code paths for large or skewed data on small tables and check the query plans."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Observation
from pyspark.sql.functions import count, expr, spark_partition_id

from salecast import History, merged_rows, runtime
from salecast.functions.sliding import append_rolling_statistics
from salecast.operators import blocks, market, skew
from salecast.operators.blocks import BLOCK, HOME, split_into_blocks
from salecast.operators.daily import route_totals
from salecast.operators.market import merged_totals
from salecast.operators.routes import approx_daily_routes
from salecast.queries.catalog import QUERIES
from salecast.sources.tables import read_table
from tests.support.tables import assert_matches_sql, quote, trade, write_tables

DAY = date(2024, 10, 1)


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    """Write tables with hot join keys in trades (one with no quotes), in quotes (one with no trades) and in both."""
    rng = random.Random(1)
    trade_days = (
        [DAY] * 3_000
        + [DAY + timedelta(1)] * 900
        + [DAY + timedelta(2)] * 3
        + [None] * 300
    )
    quote_days = (
        [DAY] * 2
        + [DAY + timedelta(2)] * 900
        + [DAY + timedelta(3)] * 200
        + [None] * 60
    )
    trade_days += [DAY - timedelta(rng.randrange(1, 60)) for _ in range(1_000)]
    quote_days += [DAY - timedelta(rng.randrange(1, 60)) for _ in range(100)]
    amounts = [None, 0.0, -3.0, 1e6, *range(1, 30)]
    trades = [
        trade(
            txn_id,
            day,
            rng.choice(["A", "A", "A", "B", None]),
            rng.choice(amounts),
            price=9.0,
        )
        for txn_id, day in enumerate(rng.sample(trade_days, len(trade_days)))
    ]
    quotes = [
        quote(quote_id, day, rng.choice(["X", "Y", None]))
        for quote_id, day in enumerate(quote_days)
    ]
    return write_tables(
        tmp_path_factory.mktemp("skewed"),
        trades=trades,
        market_quotes=quotes,
        fx_quotes=[],
    )


@pytest.fixture
def small_blocks(monkeypatch):
    """Lower the minimum block size so that even small tables are split into many blocks."""
    monkeypatch.setattr(blocks, "MIN_BLOCK_ROWS", 1)


@pytest.fixture
def as_if_large(monkeypatch, setting, small_blocks):
    """Force hot key detection and paged boundary lookups, and disable size-based broadcast joins."""
    monkeypatch.setattr(skew, "SKEW_SEARCH_BYTES", 0)
    monkeypatch.setattr(skew, "BROADCAST_BUILD_BYTES", 0)
    monkeypatch.setattr(blocks, "MARKS_PER_PAGE", 5)
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", -1)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "37")


@pytest.mark.parametrize(
    "name",
    [
        "enrich_transactions",
        "rolling_amount_stats",
        "chronological_order",
        "build_features",
        "stream_trade_quote_join",
    ],
)
def test_results_are_independent_of_partitioning(spark, skewed_dir, as_if_large, name):
    assert_matches_sql(spark, skewed_dir, name)


@pytest.mark.parametrize("name", ["amount_trend", "daily_rolling_summary", "pr_curve"])
def test_block_partitioned_windows_match_reference_sql(
    spark, medium_dir, small_blocks, name
):
    assert_matches_sql(spark, medium_dir, name)


def test_skew_join_spreads_hot_keys_across_partitions(spark, skewed_dir, as_if_large):
    history = History.read(spark, skewed_dir)
    assert {key.trade_date for key in history.hot_trade_keys} == {
        DAY,
        DAY + timedelta(1),
        None,
    }
    assert {key.trade_date for key in history.hot_quote_keys} == {
        DAY + timedelta(2),
        DAY + timedelta(3),
        None,
    }
    partitions_df = (
        merged_rows(history)
        .select("trade_date", spark_partition_id().alias("task"))
        .distinct()
    )
    partition_counts = dict(partitions_df.groupBy("trade_date").count().collect())
    assert min(partition_counts[day] for day in (DAY, DAY + timedelta(2))) >= 6


def test_single_key_is_split_into_balanced_blocks_with_bounded_overlap(
    spark, small_blocks
):
    df = spark.range(200_000).selectExpr(
        "'A' AS company", "IF(id < 190000, id, id * id) AS txn_id"
    )
    blocks_df = split_into_blocks(df, ["company"], ["txn_id"], lead_in=29).rows
    block_sizes = (
        blocks_df.groupBy(BLOCK)
        .agg(count("*"), expr(f"count_if({BLOCK} = {HOME})"))
        .collect()
    )
    assert sum(n_owned for _, _, n_owned in block_sizes) == 200_000
    assert max(size for _, size, _ in block_sizes) < 5_000
    assert sum(size for _, size, _ in block_sizes) < 230_000
    assert all(
        size - n_owned >= 29
        for block_id, size, n_owned in block_sizes
        if block_id and n_owned
    )


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", "b", None]),
            st.none() | st.integers(-9, 9),
            st.sampled_from([1, 1, 2, 5, 9]),
        ),
        min_size=1,
        max_size=25,
    ),
    st.integers(1, 9),
)
def test_batched_rolling_statistics_match_pandas_on_expanded_rows(rows, batch_size):
    key, amount, n_rows = zip(*sorted(rows, key=lambda row: str(row[0])), strict=True)
    table = pa.table(
        {
            "key": pa.array(key, pa.string()),
            "amount": pa.array(amount, pa.float64()),
            "n_rows": n_rows,
        }
    )
    actual = pa.Table.from_batches(
        append_rolling_statistics(iter(table.to_batches(batch_size)), ["key"], 5, 2)
    ).to_pandas()

    expanded_pdf = (
        table.to_pandas()
        .fillna({"key": "none"})
        .loc[np.arange(len(rows)).repeat(n_rows)]
    )
    amounts = expanded_pdf.groupby("key")["amount"]
    expected = pd.DataFrame(
        {
            "long_sum": amounts.transform(lambda values: values.rolling(5, 1).sum()),
            "long_std": amounts.transform(
                lambda values: values.rolling(5, 2).std()
            ).fillna(0),
            "trend": amounts.transform(
                lambda values: values.rolling(2, 1).mean() - values.rolling(5, 1).mean()
            ),
        }
    ).groupby(level=0)
    pd.testing.assert_frame_equal(
        actual[["long_sum", "long_std", "trend"]], expected.mean(), atol=1e-6
    )
    assert list(actual["n_trends"]) == list(expected["trend"].count())


def test_merged_totals_avoid_join_fanout(spark):
    key_exprs = (
        f"DATE '{DAY}'",
        "'soy' AS product",
        "'Sorriso' AS origin_city",
        "'MT' AS origin_state",
    )
    df = spark.range(1_000_000)
    trades = df.selectExpr(
        f"{key_exprs[0]} AS trade_date", *key_exprs[1:], "2D AS amount", "5D AS price"
    )
    quotes = df.selectExpr(
        f"{key_exprs[0]} AS quote_date", *key_exprs[1:], "1D AS cbot"
    )
    (totals,) = merged_totals(History(trades, quotes)).collect()
    assert (totals.n_rows, totals.amount, totals.spread_sum) == (10**12, 2e12, 4e12)


@pytest.fixture
def small_join_tasks(monkeypatch, setting):
    """Size join tasks for 1,000 spark.range rows (8 bytes each) and disable broadcast joins."""
    monkeypatch.setattr(skew, "JOIN_TASK_BYTES", 8_000)
    monkeypatch.setattr(skew, "BROADCAST_BUILD_BYTES", 0)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


def _make_one_to_one_history(spark, n_keys):
    day = f"DATE '{DAY}' + int(id % 40)"
    key = ("'soy' AS product", "string(id) AS origin_city", "'MT' AS origin_state")
    df = spark.range(n_keys)
    trades = df.selectExpr(
        f"{day} AS trade_date", *key, "'A' AS company", "2D AS amount", "5D AS price"
    )
    return History(
        trades,
        df.selectExpr(
            f"{day} AS quote_date", *key, "'X' AS destination_city", "1D AS cbot"
        ),
    )


@pytest.mark.parametrize(
    "split", [{"by_quote": ["destination_city"]}, {"by_trade": ["company"]}, {}]
)
def test_totals_partition_size_stays_bounded_as_history_grows(
    spark, small_join_tasks, split
):
    for keys_per_core in (2_000, 8_000):
        n_keys = keys_per_core * max(spark.sparkContext.defaultParallelism, 8)
        totals = merged_totals(_make_one_to_one_history(spark, n_keys), **split)
        rows_per_task = dict(
            totals.withColumn("task", spark_partition_id())
            .groupBy("task")
            .sum("n_rows")
            .collect()
        )
        assert sum(rows_per_task.values()) == n_keys
        assert max(rows_per_task.values()) < 700


def test_route_sketches_use_small_partitions_for_large_history(spark, small_join_tasks):
    per_day = 100 * max(spark.sparkContext.defaultParallelism, 8)
    obs = Observation()
    totals = route_totals(_make_one_to_one_history(spark, 40 * per_day)).withColumn(
        "task", spark_partition_id()
    )
    rows = sorted(
        approx_daily_routes(
            totals.observe(obs, expr("size(collect_set(task)) AS n_tasks"))
        ).collect()
    )
    assert 40 * per_day / obs.get["n_tasks"] <= 500
    assert [(row.trade_date, row.n_rows) for row in rows] == [
        (DAY + timedelta(i), per_day) for i in range(40)
    ]
    for n_days, row in enumerate(rows, 1):
        assert (row.n_routes, row.n_routes_30) == pytest.approx(
            (per_day, per_day * min(n_days, 30)), rel=0.05
        )


@pytest.mark.parametrize("keys_per_task", [500, 1_500])
@pytest.mark.parametrize("totals_of", [route_totals, merged_totals])
def test_totals_use_all_shuffle_partitions_with_one_shuffle_per_table(
    spark, small_join_tasks, setting, capsys, totals_of, keys_per_task
):
    n_partitions = 4 * spark.sparkContext.defaultParallelism
    setting("spark.sql.shuffle.partitions", str(n_partitions))
    totals = totals_of(_make_one_to_one_history(spark, keys_per_task * n_partitions))
    assert _explain_plan(totals, capsys).count("hashpartitioning(") == 2
    rows_per_task = dict(
        totals.withColumn("task", spark_partition_id())
        .groupBy("task")
        .sum("n_rows")
        .collect()
    )
    assert (len(rows_per_task), sum(rows_per_task.values())) == (
        n_partitions,
        keys_per_task * n_partitions,
    )


@pytest.mark.parametrize("search_bytes", [0, skew.SKEW_SEARCH_BYTES])
@pytest.mark.parametrize(
    "name",
    [
        "approx_top_routes",
        "daily_features",
        "company_daily_totals",
        "join_fanout_audit",
    ],
)
def test_partitioned_totals_match_reference_sql(
    spark, skewed_dir, small_join_tasks, monkeypatch, name, search_bytes
):
    monkeypatch.setattr(skew, "JOIN_TASK_BYTES", 1_000)
    monkeypatch.setattr(skew, "SKEW_SEARCH_BYTES", search_bytes)
    assert_matches_sql(spark, skewed_dir, name)


def test_unreliable_size_estimates_do_not_inflate_join_partitions(spark):
    df = spark.range(10_000)
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,)]), "id bigint"
    )
    assert (
        skew.estimate_join_partitions(df.join(df, "id").join(df, "id"), unknown_size_df)
        is None
    )


@pytest.mark.parametrize(
    ("name", "trade_scans", "quote_scans"),
    [
        ("predict_future_date", 2, 1),
        ("build_features", 4, 2),
        ("rolling_amount_stats", 2, 2),
    ],
)
def test_input_scan_counts(
    spark, small_dir, small_blocks, monkeypatch, name, trade_scans, quote_scans
):
    scan_counters = {
        table: spark.sparkContext.accumulator(0)
        for table in ("trades", "market_quotes")
    }

    def read_and_count_scans(spark, data_dir, table):
        df = read_table(spark, data_dir, table).coalesce(1)
        counter = scan_counters[table]
        return df.mapInArrow(lambda batches: counter.add(1) or batches, df.schema)

    monkeypatch.setattr(market, "read_table", read_and_count_scans)
    monkeypatch.setattr(skew, "SKEW_SEARCH_BYTES", 0)
    QUERIES[name](spark, small_dir).write.format("noop").mode("append").save()
    assert [counter.value for counter in scan_counters.values()] == [
        trade_scans,
        quote_scans,
    ]


def _explain_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_predicate_pushdown_and_column_pruning_apply_to_both_scans(
    spark, small_dir, capsys
):
    plan = _explain_plan(
        merged_totals(
            History.read(spark, small_dir).on_days([DAY, DAY + timedelta(1)])
        ),
        capsys,
    )
    assert "PushedFilters: [In(trade_date" in plan
    assert "PushedFilters: [In(quote_date" in plan
    assert "seller_id" not in plan
    assert "destination_state" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "enrich_transactions",
        "fx_convert_by_day",
        "company_day_panel",
        "multilabel_targets",
        "score_history",
    ],
)
def test_grids_and_lookups_avoid_cartesian_joins_and_row_wise_python_udfs(
    spark, small_dir, capsys, name
):
    plan = _explain_plan(QUERIES[name](spark, small_dir), capsys)
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]

"""Tests for incremental processing and failure recovery in streaming and refresh jobs."""

import random
import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from salecast import Store
from salecast.cli import main
from salecast.errors import SetupError
from salecast.queries import refresh, streams
from salecast.queries.catalog import QUERIES, get_query_sql
from salecast.sources import files
from salecast.sources.tables import stream_table
from salecast.streaming.feeds import fx_rates
from tests.support.tables import (
    assert_matches_sql,
    assert_same_rows,
    append_to_tables,
    quote,
    collect_rows,
    run_sql,
    trade,
    write_tables,
)
from tests.support.xlsx import expected_rows

STREAM_INPUTS = {
    "stream_enrich_trades": ["trades"],
    "stream_trade_quote_join": ["trades", "market_quotes"],
    "stream_daily_summary": ["trades"],
    "stream_company_state": ["trades"],
    "stream_rolling_amount": ["trades"],
    "stream_workbook_ingest": ["workbooks"],
    "stream_fx_rate": ["fx_quotes"],
    "stream_forecast_requests": ["forecast_requests"],
    "stream_score_monitor": ["score_log"],
}


@pytest.fixture(scope="module")
def stops():
    """Map an output directory to where its next load fails: 'before' or 'after' writing the commit marker."""
    failure_points = {}
    create_marker = files.create_marker

    def create_marker_with_failure(spark, path):
        failure_point = failure_points.pop(path.partition("/_loads/")[0], None)
        created = failure_point != "before" and create_marker(spark, path)
        if failure_point:
            raise InterruptedError("stopped by the test")
        return created

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(files, "create_marker", create_marker_with_failure)
        yield failure_points


def _expected_output(name, data_dir):
    if get_query_sql(name):
        return run_sql(data_dir, get_query_sql(name))
    current_workbooks = collect_rows(
        run_sql(data_dir, "FROM workbooks WHERE file_id IN (0, 4, 6)")
    )
    columns = "row_no", "file_id", "trade_date", "company", "product", "price", "amount"
    return [
        {
            "file_path": workbook["file_path"],
            **{column: row[column] for column in columns},
        }
        for workbook in current_workbooks
        for row in expected_rows(workbook)
        if row["status"] == "ok"
    ]


def _run_in_three_batches(spark, odd_dir, folder, stops, name):
    data_dir = folder / "data"
    output_dir = str(folder / "output")
    shutil.copytree(
        odd_dir,
        data_dir,
        ignore=shutil.ignore_patterns(
            *(f"{table}.parquet" for table in STREAM_INPUTS[name])
        ),
    )
    for table in STREAM_INPUTS[name]:
        (data_dir / f"{table}.parquet").mkdir()
    initial_df = QUERIES[name](spark, str(data_dir), output_dir)
    assert initial_df.isEmpty()
    for batch_id, failure_point in enumerate(["after", "before", None]):
        for table in STREAM_INPUTS[name]:
            rows = pq.read_table(f"{odd_dir}/{table}.parquet")
            permutation = random.Random(3).sample(range(len(rows)), len(rows))
            pq.write_table(
                rows.take(permutation[batch_id::3]),
                data_dir / f"{table}.parquet" / f"{batch_id}.parquet",
            )
        if failure_point:
            stops[output_dir] = failure_point
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                QUERIES[name](spark, str(data_dir), output_dir)
    result_df = QUERIES[name](spark, str(data_dir), output_dir)
    assert_same_rows(result_df, _expected_output(name, odd_dir))
    assert result_df.dtypes == initial_df.dtypes
    assert len(list(Path(output_dir).glob("_loads/*-[0-9]/[0-9a-f]*"))) == 3


@pytest.fixture(scope="module")
def deliveries(request, spark, odd_dir, tmp_path_factory, stops):
    """Run the selected streaming queries concurrently and yield their futures, keyed by query name."""
    selected_items = (
        item for item in request.session.items if "deliveries" in item.fixturenames
    )
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                _run_in_three_batches,
                spark,
                odd_dir,
                tmp_path_factory.mktemp(name),
                stops,
                name,
            )
            for name in (item.callspec.params["name"] for item in selected_items)
        }


@pytest.mark.parametrize("name", STREAM_INPUTS)
def test_stream_handles_empty_input_out_of_order_data_and_commit_failures(
    deliveries, name
):
    deliveries[name].result()


def _corrupt_files(folder, pattern):
    """Corrupt the matching Parquet files so that any attempt to read them fails."""
    parquet_files = list(Path(folder).glob(f"{pattern}/*.parquet"))
    assert parquet_files
    for file in parquet_files:
        file.write_bytes(b"unreadable")


def test_later_batch_reads_only_matching_quote_partitions(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = f"{tmp_path}/output"
    days = [date(2024, 1, day) for day in (1, 2, 3)]

    def ingest_trade(txn_id, day):
        merged_df = streams.stream_enrich_trades(
            spark, append_to_tables(data_dir, trades=[trade(txn_id, day)]), output_dir
        )
        return sorted(merged_df.select("txn_id", "quote_id").collect())

    append_to_tables(
        data_dir,
        market_quotes=[
            quote(quote_id, day) for quote_id, day in enumerate([*days, None])
        ],
    )
    ingest_trade(0, days[0])
    ingest_trade(1, days[1])
    _corrupt_files(output_dir, "_quotes/*/quotes/*/*/day=2024-*")
    assert ingest_trade(2, None) == [(0, 0), (1, 1), (2, 3)]
    append_to_tables(data_dir, market_quotes=[quote(4, days[2])])
    assert ingest_trade(3, days[2])[3:] == [(3, 2), (3, 4)]


def test_finds_latest_load_without_listing_all_loads(spark, tmp_path, monkeypatch):
    for load_id in range(300):
        (tmp_path / "table" / f"load={load_id:010d}").mkdir(parents=True)
    store, accessed = Store(spark, str(tmp_path)), []
    store.add({"table": spark.range(7)})
    monkeypatch.setattr(
        files,
        "hadoop_path",
        lambda *args, fn=files.hadoop_path: accessed.append(args[1]) or fn(*args),
    )
    assert store.newest("table").count() == 7
    assert len(accessed) < 30
    assert not [path for path in accessed if path.endswith(("table", "_loads"))]


def test_stream_join_reads_only_matching_partitions_within_join_window(spark, tmp_path):
    output_dir = f"{tmp_path}/output"
    day = date(2024, 1, 1)

    def ingest_batch(row_id, loaded_at, *extra_trades):
        trades = [trade(row_id, day, loaded_at=loaded_at)]
        quotes = [quote(row_id, day, loaded_at=loaded_at)]
        data_dir = append_to_tables(
            tmp_path / "data", trades=[*trades, *extra_trades], market_quotes=quotes
        )
        return streams.stream_trade_quote_join(spark, data_dir, output_dir)

    ingest_batch(0, datetime(2024, 1, 1))
    _corrupt_files(output_dir, "*_arrivals/*/*/*")
    ingest_batch(
        1,
        datetime(2024, 1, 8, 0, 0, 1),
        trade(9, date(2024, 1, 2), loaded_at=datetime(2024, 1, 9)),
    )
    _corrupt_files(output_dir, "trade_arrivals/*/*/day=2024-01-02")
    pairs = (
        ingest_batch(2, datetime(2024, 1, 15, 0, 0, 1))
        .select("txn_id", "quote_id", "quote_delay_s")
        .collect()
    )
    assert sorted(map(tuple, pairs)) == [
        (0, 0, 0),
        (1, 1, 0),
        (1, 2, 604_800),
        (2, 1, -604_800),
        (2, 2, 0),
    ]


def test_undated_rows_join_across_time_buckets(spark, tmp_path):
    load_times = [
        datetime(2024, 1, 1) + timedelta(hours=12 * step, seconds=step % 3 // 2)
        for step in range(120)
    ]
    trades, quotes = (
        [factory(i, None, loaded_at=ts) for i, ts in enumerate(load_times)]
        for factory in (trade, quote)
    )
    assert_matches_sql(
        spark,
        write_tables(tmp_path, trades=trades, market_quotes=quotes),
        "stream_trade_quote_join",
    )


def test_running_stream_reads_one_file_per_batch_and_deduplicates(
    spark, odd_dir, tmp_path
):
    (tmp_path / "fx_quotes.parquet").mkdir()
    for i in range(3):
        shutil.copy(
            f"{odd_dir}/fx_quotes.parquet",
            tmp_path / "fx_quotes.parquet" / f"{i}.parquet",
        )
    store = Store(spark, f"{tmp_path}/output")
    query = fx_rates(
        stream_table(spark, str(tmp_path), "fx_quotes", files_per_batch=1), store
    ).start("1 second")
    query.processAllAvailable()
    query.stop()
    assert len(store.loads("rates")) == 3
    assert_same_rows(
        store.newest("rates").drop("last_poll"),
        _expected_output("stream_fx_rate", odd_dir),
    )


def test_workbook_stream_skips_files_loaded_by_batch_ingest(spark, odd_dir, tmp_path):
    QUERIES["ingest_trade_workbooks"](spark, odd_dir, str(tmp_path))
    result_df = streams.stream_workbook_ingest(spark, odd_dir, str(tmp_path))
    assert_same_rows(result_df, _expected_output("stream_workbook_ingest", odd_dir))


def test_stream_rejects_existing_output_without_checkpoint(spark, odd_dir, tmp_path):
    Store(spark, str(tmp_path)).add({"rates": spark.range(1)}, "fx_rates-0")
    with pytest.raises(SetupError, match="cannot resume"):
        streams.stream_fx_rate(spark, odd_dir, str(tmp_path))


@pytest.mark.parametrize("name", ["refresh_merged_table", "refresh_daily_features"])
def test_refresh_is_idempotent_across_failures_and_reruns(
    spark, odd_dir, tmp_path, stops, name
):
    for _ in range(2):
        stops[str(tmp_path)] = "before"
        with pytest.raises(InterruptedError):
            QUERIES[name](spark, odd_dir, str(tmp_path), refresh.CUTOFF)
        assert_same_rows(
            QUERIES[name](spark, odd_dir, str(tmp_path), refresh.CUTOFF),
            _expected_output(name, odd_dir),
        )
    assert_same_rows(
        QUERIES[name](spark, odd_dir, str(tmp_path)), _expected_output(name, odd_dir)
    )


def test_successive_refreshes_report_only_incremental_changes(spark, tmp_path):
    day1 = date(2024, 9, 1)
    day2 = date(2024, 9, 2)
    output_dir = f"{tmp_path}/output"

    def append_and_refresh(**tables):
        data_dir = append_to_tables(tmp_path / "data", **tables)
        merged_df = refresh.refresh_merged_table(spark, data_dir, output_dir).select(
            "txn_id", "quote_id", "outcome"
        )
        daily_df = refresh.refresh_daily_features(spark, data_dir, output_dir).sort(
            "trade_date"
        )
        return (
            set(merged_df.collect()),
            daily_df.select("total_amount", "refreshed").collect(),
        )

    trades = [
        trade(1, day1, amount=2.0),
        trade(2, day2, amount=5.0, loaded_at=datetime(2024, 10, 2)),
    ]
    assert append_and_refresh(trades=trades, market_quotes=[]) == (
        {(1, None, "kept"), (2, None, "inserted")},
        [(2, False), (5, True)],
    )
    assert append_and_refresh(
        market_quotes=[quote(i, day1, loaded_at=datetime(2024, 10, 3)) for i in (7, 8)]
    ) == (
        {
            (1, None, "deleted"),
            (1, 7, "inserted"),
            (1, 8, "inserted"),
            (2, None, "kept"),
        },
        [(4, True), (5, False)],
    )
    _corrupt_files(output_dir, "merged_history/load=0000000000/*/*")
    _corrupt_files(output_dir, "daily_features/load=0000000000/*")
    assert append_and_refresh(
        trades=[trade(3, day2, loaded_at=datetime(2024, 10, 4))]
    ) == (
        {(1, 7, "kept"), (1, 8, "kept"), (2, None, "kept"), (3, None, "inserted")},
        [(4, False), (6, True)],
    )
    command = [
        "query",
        "refresh_daily_features",
        "--data",
        f"{tmp_path}/data",
        "--output",
        output_dir,
    ]
    assert (
        main([*command, "--cutoff", "2024-10-03", "--result", f"{tmp_path}/again"]) == 0
    )
    assert [
        row.refreshed for row in spark.read.parquet(f"{tmp_path}/again").collect()
    ] == [True, True]


def test_refresh_writes_only_affected_dates(spark, small_dir, tmp_path):
    refreshed_df = QUERIES["refresh_daily_features"](
        spark, small_dir, str(tmp_path)
    ).filter("refreshed")
    written_df = Store(spark, str(tmp_path)).newest("daily_features")
    assert_same_rows(written_df.select("trade_date"), refreshed_df.select("trade_date"))
    assert len(list(Path(tmp_path, "daily_features").iterdir())) == 2

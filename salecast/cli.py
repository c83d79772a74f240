"""Command-line interface: ``train``, ``predict``, ``features``, ``query`` and ``list``."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from salecast.errors import SalecastError
from salecast.learning.settings import BoostSettings
from salecast.operators.calendar import N_FOLDS, TEST_FRACTION
from salecast.operators.market import History
from salecast.operators.reports import MICRO_METRICS
from salecast.plans.forecast import parse_target_date, predict_and_write
from salecast.plans.ingest import workbook_history
from salecast.plans.merged import read_merged_table, store_features
from salecast.plans.training import train
from salecast.queries.catalog import QUERIES
from salecast.runtime import scratch_scope
from salecast.session import get_session
from salecast.sources.models import SavedModels
from salecast.sources.store import Store
from salecast.sources.tables import read_table
from salecast.sources.workbooks import read_workbook_files


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    try:
        options.run(options)
    except SalecastError as error:
        print(f"salecast: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="salecast", description="Forecast which companies sell on a given day."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    job_parser = argparse.ArgumentParser(add_help=False)
    source_group = job_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--data",
        metavar="DIR",
        help="folder with trades.parquet and market_quotes.parquet",
    )
    source_group.add_argument(
        "--workbooks", metavar="DIR", help="folder with workbooks.parquet"
    )
    source_group.add_argument(
        "--xlsx",
        nargs=2,
        metavar=("TRADES", "MARKET"),
        help="an .xlsx file or folder of each kind",
    )
    source_group.add_argument(
        "--csv",
        nargs=2,
        metavar=("TRADES", "MARKET"),
        help="CSV exports with the sheets' headers",
    )
    source_group.add_argument(
        "--merged",
        metavar="DIR",
        help="a merged table, or the output folder of a job that stores one",
    )
    job_parser.add_argument(
        "--output",
        required=True,
        metavar="DIR",
        help="folder for models, reports and predictions",
    )

    train_parser = subparsers.add_parser(
        "train", parents=[job_parser], help="validate, fit and publish a model"
    )
    train_parser.add_argument(
        "--folds",
        type=int,
        default=N_FOLDS,
        help="validation folds (default: %(default)s)",
    )
    train_parser.add_argument(
        "--test-share",
        type=float,
        default=TEST_FRACTION,
        help="days held out (default: %(default)s)",
    )
    train_parser.add_argument(
        "--trees",
        type=int,
        default=BoostSettings.n_trees,
        help="per company (default: %(default)s)",
    )
    train_parser.set_defaults(run=_run_train)

    predict_parser = subparsers.add_parser(
        "predict",
        parents=[job_parser],
        help="score a past or future day with the newest model",
    )
    predict_parser.add_argument("date", help="the day to score, as YYYY-MM-DD")
    predict_parser.add_argument(
        "--until", metavar="DATE", help="also score every later day up to this one"
    )
    predict_parser.add_argument(
        "--models", metavar="DIR", help="model folder (default: OUTPUT/models)"
    )
    predict_parser.set_defaults(run=_run_predict)

    subparsers.add_parser(
        "features", parents=[job_parser], help="store the wide feature table"
    ).set_defaults(run=_run_features)

    query_parser = subparsers.add_parser("query", help="run a ready-made query")
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of those that 'list' shows"
    )
    query_parser.add_argument(
        "--data", required=True, metavar="DIR", help="folder with the input tables"
    )
    query_parser.add_argument(
        "--output",
        metavar="DIR",
        help="folder for what the query stores; streams resume from it",
    )
    query_parser.add_argument(
        "--result",
        metavar="PATH",
        help="write the result there as Parquet instead of showing it",
    )
    query_parser.add_argument(
        "--cutoff",
        type=_parse_timestamp,
        help="for a refresh: apply the rows loaded since this UTC time",
    )
    query_parser.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        run=_list_queries
    )
    return parser


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _load_history(spark: SparkSession, options: argparse.Namespace) -> History:
    if options.data:
        return History.read(spark, options.data)
    if options.merged:
        return History.of_merged(read_merged_table(spark, options.merged))
    if options.csv:
        reader = spark.read.options(header=True, escape='"', mode="FAILFAST")
        return History.of_sheets(*map(reader.csv, options.csv))
    if options.workbooks:
        workbooks = read_table(spark, options.workbooks, "workbooks")
    else:
        trades_path, market_path = options.xlsx
        workbooks = read_workbook_files(spark, trades_path, "trades").union(
            read_workbook_files(spark, market_path, "market")
        )
    return workbook_history(workbooks, Store(spark, options.output))


def _run_train(options: argparse.Namespace) -> None:
    spark = get_session()
    with scratch_scope(spark):
        history = _load_history(spark, options)
        # Rows with a null date count toward product ranking when read from the trades table, but not from sheets.
        history = history if options.data else history.dated()
        run = train(
            history,
            options.folds,
            options.test_share,
            BoostSettings(n_trees=options.trees),
        )
        published = run.publish(options.output)
    by_fold = published.report.filter("section IN ('cv', 'holdout')").groupBy(
        "section", "fold"
    )
    by_fold.pivot("metric", list(MICRO_METRICS)).max("value").orderBy(
        "section", "fold"
    ).show(options.folds + 1)
    print(f"Published {published.manifest.model_name} in {options.output}")


def _run_predict(options: argparse.Namespace) -> None:
    start_date = parse_target_date(options.date)
    end_date = parse_target_date(options.until or options.date)
    spark = get_session()
    models = SavedModels(spark, options.models or f"{options.output}/models")
    print(f"Scoring with {models.latest.model_name}")
    with scratch_scope(spark):
        predictions = predict_and_write(
            _load_history(spark, options),
            models,
            f"{options.output}/predictions",
            start_date,
            end_date,
        )
    n_rows = len(models.latest.companies) * ((end_date - start_date).days + 1)
    predictions.orderBy("target_date", "company").show(n_rows, truncate=False)


def _run_features(options: argparse.Namespace) -> None:
    spark = get_session()
    with scratch_scope(spark):
        table = store_features(_load_history(spark, options), options.output)
        print(
            f"Stored {len(table.names)} features of {len(table.sources)} days in {options.output}"
        )


def _run_query(options: argparse.Namespace) -> None:
    spark = get_session()
    query = QUERIES[options.name]
    optional_kwargs = {"output_dir": options.output, "cutoff": options.cutoff}
    query_kwargs = {
        name: value
        for name, value in optional_kwargs.items()
        if name in inspect.signature(query).parameters
    }
    with scratch_scope(spark):
        result = query(spark, options.data, **query_kwargs)
        if options.result:
            result.write.parquet(options.result)
        else:
            result.show()


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name:28} {inspect.getdoc(query).splitlines()[0].replace('``', '')}")

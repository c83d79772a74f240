"""Command-line interface for the corpus operators. Each command reads one input and writes to a new directory."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from salecast.errors import SalecastError, SetupError
from salecast.llm import mixing, packing
from salecast.llm.embedding_dedup import MIN_COSINE, cluster_embeddings
from salecast.llm.fingerprints import fingerprint_documents
from salecast.llm.html_extraction import extract_main_text, fit_extractor
from salecast.llm.language_id import MIN_CONFIDENCE, fit_language_identifier
from salecast.llm.language_model import score_documents
from salecast.llm.licenses import scan_licenses
from salecast.llm.near_dedup import drop_near_duplicates
from salecast.llm.warc import normalize_archives
from salecast.runtime import scratch_scope
from salecast.session import get_session
from salecast.sources.files import hadoop_path

Step = Callable[[DataFrame, argparse.Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Paths are validated up front, and output is never overwritten."""
    options = _build_parser().parse_args(argv)
    spark = get_session()
    try:
        if not _path_exists(spark, options.input):
            raise SetupError(f"{options.input} does not exist.")
        if _path_exists(spark, options.output):
            raise SetupError(
                f"{options.output} exists already; results are only written to a new folder."
            )
        with scratch_scope(spark):
            options.run(spark, options)
    except SalecastError as error:
        print(f"salecast.llm: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="salecast.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, step: Step, columns: str = "doc_id, text"
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=step.__doc__, description=step.__doc__
        )
        subparser.add_argument("input", help=f"Parquet table with {columns}")
        subparser.add_argument("output", help="new folder for the result, as Parquet")
        subparser.set_defaults(run=_run_transform, step=step)
        return subparser

    archives = subparsers.add_parser(
        "archives",
        help=_run_normalize_archives.__doc__,
        description=_run_normalize_archives.__doc__,
    )
    archives.add_argument("input", help="a web archive, or a folder of them")
    archives.add_argument(
        "output", help="new folder for the archives and their indexes"
    )
    archives.set_defaults(run=_run_normalize_archives)

    extract = add_command("extract", _extract_text_step, "page_id, url, html")
    extract.add_argument(
        "--labelled",
        required=True,
        metavar="TABLE",
        help="html and the text to extract from it",
    )

    languages = add_command("languages", _filter_languages_step, "doc_id, text, lang")
    languages.add_argument(
        "--labelled",
        metavar="TABLE",
        help="documents to learn from (default: the input)",
    )
    languages.add_argument(
        "--min-confidence",
        type=float,
        default=MIN_CONFIDENCE,
        help="default: %(default)s",
    )

    add_command("licenses", _scan_licenses_step)
    add_command("fingerprint", _fingerprint_step)
    add_command("dedup", _dedup_step)

    vectors = add_command(
        "vector-classes", _cluster_embeddings_step, "vec_id, embedding, label"
    )
    vectors.add_argument(
        "--min-cosine", type=float, default=MIN_COSINE, help="default: %(default)s"
    )

    score = add_command("score", _score_step)
    score.add_argument(
        "--held-out",
        default="false",
        metavar="SQL",
        help="condition for rows not to learn from",
    )

    mix = add_command("mix", _mix_step, "doc_id, text, source")
    mix.add_argument(
        "--weight",
        type=_parse_weight,
        action="append",
        required=True,
        help="SOURCE=NUMBER; others weigh 0",
    )
    mix.add_argument(
        "--budget",
        type=float,
        default=1.0,
        help="words of the mix per word of the input (default: 1)",
    )

    pack = add_command("pack", _pack_step)
    pack.add_argument(
        "--tokenizer", required=True, metavar="FILE", help="a tokenizers JSON file"
    )
    pack.add_argument(
        "--end-id", type=int, required=True, help="the token that ends every document"
    )
    pack.add_argument(
        "--tokens",
        type=int,
        default=packing.SEQUENCE_TOKENS,
        help="per sequence (default: %(default)s)",
    )
    return parser


def _parse_weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


def _path_exists(spark: SparkSession, path: str) -> bool:
    fs, fs_path = hadoop_path(spark, path)
    return fs.exists(fs_path)


def _run_normalize_archives(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite web archives with a gzip member per record and an offset index."""
    corrupt_archives = normalize_archives(spark, options.input, options.output).filter(
        "error IS NOT NULL"
    )
    if n_corrupt := corrupt_archives.count():
        corrupt_archives.select("source", "n_records", "error").show(truncate=False)
        raise SalecastError(
            f"Damaged archives: {n_corrupt}. The records before the damage were written."
        )


def _run_transform(spark: SparkSession, options: argparse.Namespace) -> None:
    options.step(spark.read.parquet(options.input), options).write.parquet(
        options.output
    )


def _extract_text_step(pages: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Extract the main text of web pages."""
    return extract_main_text(
        pages, fit_extractor(pages.sparkSession.read.parquet(options.labelled))
    )


def _filter_languages_step(
    documents: DataFrame, options: argparse.Namespace
) -> DataFrame:
    """Keep the documents that are clearly in one of the labelled languages."""
    labelled = (
        documents.sparkSession.read.parquet(options.labelled)
        if options.labelled
        else documents
    )
    return fit_language_identifier(
        labelled, min_confidence=options.min_confidence
    ).drop_rejected(documents)


def _scan_licenses_step(documents: DataFrame, _: argparse.Namespace) -> DataFrame:
    """Find the license notices in documents."""
    return scan_licenses(documents)


def _fingerprint_step(documents: DataFrame, _: argparse.Namespace) -> DataFrame:
    """Build the Merkle tree of every document."""
    return fingerprint_documents(documents)


def _dedup_step(documents: DataFrame, _: argparse.Namespace) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(documents)


def _cluster_embeddings_step(
    embeddings: DataFrame, options: argparse.Namespace
) -> DataFrame:
    """Group the near-equal vectors of each label."""
    return cluster_embeddings(embeddings, options.min_cosine)


def _score_step(documents: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Score every document with a language model of the corpus."""
    return score_documents(documents, expr(options.held_out))


def _mix_step(documents: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Take and repeat documents until their sources have the given weights."""
    weights = mixing.weights_by_source(dict(options.weight))
    plan = mixing.plan_mix(mixing.document_sizes(documents), weights, [options.budget])
    return mixing.apply_mix(documents, plan, options.budget)


def _pack_step(documents: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Tokenize documents and write them as training sequences, ids included."""
    pieces = packing.tokenize_into_pieces(
        documents, options.tokenizer, options.end_id, options.tokens
    )
    return packing.assemble_sequences(packing.pack_pieces(pieces, options.tokens))

"""Turn raw documents into packed training sequences: language filtering, near-deduplication, source mixing, packing.

Each stage consumes the previous stage's output. All stages but the last return input rows with the schema unchanged,
and an empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salecast.llm import mixing, queries
from salecast.llm.language_id import fit_language_identifier
from salecast.llm.near_dedup import drop_near_duplicates
from salecast.runtime import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop texts that do not clearly match a known language.

    Null texts and texts with no letters are dropped. A row's own ``lang``, null or not, is ignored when classifying
    it, and duplicate rows get the same result. If no row is labelled, every text containing a letter is kept.
    """
    return fit_language_identifier(docs).drop_rejected(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Texts with no words are not duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, preserving total size. Each row appears zero to three times.

    A null source is treated as a separate source, and rows with the same id are sampled the same number of times.
    """
    plan = mixing.plan_mix(
        mixing.document_sizes(docs), mixing.round_robin_weights(*queries.SOURCE_WEIGHTS)
    )
    return mixing.apply_mix(docs, plan)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates, and pack them into sequences. A null text yields only the end token."""
    return queries.packing_manifest(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = queries.read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

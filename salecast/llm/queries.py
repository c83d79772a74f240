"""Predefined corpus queries. Each takes a SparkSession and a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from salecast.llm import mixing, packing
from salecast.llm.embedding_dedup import cluster_embeddings
from salecast.llm.language_id import fit_language_identifier
from salecast.llm.language_model import score_documents
from salecast.llm.licenses import scan_licenses
from salecast.llm.near_dedup import cluster_near_duplicates
from salecast.sources.tables import table_path

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table: ``documents``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(table_path(data_dir, table))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for license notices."""
    return scan_licenses(read_corpus(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document for a corpus-sized mix with round-robin source weights 1, 2, 3."""
    sizes = mixing.document_sizes(read_corpus(spark, data_dir))
    return mixing.mix_report(
        sizes, mixing.plan_mix(sizes, mixing.round_robin_weights(*SOURCE_WEIGHTS))
    ).drop("budget")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's matches and cluster within its label, at a cosine similarity of at least 0.98."""
    return cluster_embeddings(read_corpus(spark, data_dir, "embeddings"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a language model trained on 90% of the corpus."""
    return score_documents(read_corpus(spark, data_dir), _in_fold(0, of=10))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the corpus from classifier training."""
    documents = read_corpus(spark, data_dir)
    held_out = _in_fold(2, of=4)
    predictions = fit_language_identifier(documents.filter(~held_out)).identify(
        documents
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 4,096-token sequences and return the position of each document piece."""
    return packing_manifest(read_corpus(spark, data_dir))


def packing_manifest(documents: DataFrame) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with a checksum."""
    pieces = packing.tokenize_into_pieces(
        documents, packing.resolve_tokenizer_path(TOKENIZER), END_OF_DOCUMENT_ID
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity of at least 0.75."""
    return cluster_near_duplicates(read_corpus(spark, data_dir))


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)

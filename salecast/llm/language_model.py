"""Score texts with a context-tree weighting model trained on the corpus, using a word unigram model as the baseline."""

from __future__ import annotations

import math
from functools import partial
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log10, struct

from salecast.llm.arrays import lengths_to_bounds, row_sums
from salecast.llm.context_tree import MAX_DEPTH, byte_ngrams, ngram_log_probabilities
from salecast.llm.text_blocks import BLOCK_BYTES, TextBlocks, lookup_block_values
from salecast.llm.words import LOWER_CASE, split_words, encode_utf8

END_BYTE = b"\n"
END_TOKEN = 0
SMOOTHING = 0.1


def score_documents(
    documents: DataFrame,
    held_out: Column,
    depth: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on all texts that are not ``held_out``, then score every ``(doc_id, text)`` row.

    Both models split text into words, lowercase A-Z and append an end-of-text marker. ``score`` is the log10
    probability of the resulting ``n_bytes`` bytes, mixed over all contexts of up to ``depth`` bytes, and
    ``bits_per_byte`` is the corresponding code length. ``base_score`` is the log10 unigram probability of the
    ``n_tokens`` tokens, including the end marker, with additive smoothing of 0.1. ``n_known`` counts those tokens
    that were seen in training, and ``train_tokens`` is the total number of training tokens.

    Null or blank text is scored as just the end marker. A null ``held_out`` is treated as false. Every row is counted
    and scored regardless of its id, and other columns are ignored. With no training data, each byte costs eight bits.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"The depth must be from 0 to {MAX_DEPTH}.")
    columns = (
        col("doc_id").cast("long"),
        held_out.eqNullSafe(True).alias("held_out"),
        col("text").cast("string"),
    )
    blocks = TextBlocks.of(documents.select(*columns), block_bytes)
    n_blocks = blocks.count
    make_ngrams = partial(_ngram_keys, depth=depth)

    ngrams = blocks.parcels(make_ngrams)
    tokens = blocks.parcels(_token_keys)
    token_counts = blocks.totals(tokens)
    lookups = blocks.answers(
        ngrams,
        ngram_log_probabilities(blocks.totals(ngrams), depth, 4 * n_blocks),
        "grams",
    )
    lookups = lookups.union(
        blocks.answers(tokens, token_counts.toDF("key", "value"), "tokens")
    )

    def score_block(block: pa.Table, block_lookups: pa.Table) -> pa.Table:
        byte_scores = starmap(
            _sum_byte_scores,
            lookup_block_values(block, block_lookups, "grams", make_ngrams),
        )
        token_scores = starmap(
            _sum_token_counts,
            lookup_block_values(block, block_lookups, "tokens", _token_keys),
        )
        tables = (
            block.select(["doc_id", "held_out"]),
            pa.concat_tables(byte_scores),
            pa.concat_tables(token_scores),
        )
        return pa.table(
            {name: table[name] for table in tables for name in table.column_names}
        )

    schema = "doc_id long, held_out boolean, n_bytes long, score double, n_tokens long, n_known long, log_counts double"
    scored = blocks.rows.groupBy("block").cogroup(
        lookups.repartitionById(n_blocks, "sender").groupBy("sender")
    )
    stats = struct(
        coalesce(F.sum("n"), lit(0)).alias("tokens"),
        count_if(col("n") > 0).alias("distinct"),
    )
    scored = scored.applyInArrow(score_block, schema).withColumn(
        "learned", token_counts.select(stats).scalar()
    )
    smoothed_total = col("learned.tokens") + SMOOTHING * (col("learned.distinct") + 1)
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        col("learned.tokens").alias("train_tokens"),
        (col("log_counts") - col("n_tokens") * log10(smoothed_total)).alias(
            "base_score"
        ),
        "score",
        "n_bytes",
        (-col("score") / math.log10(2) / col("n_bytes")).alias("bits_per_byte"),
    )


def _ngram_keys(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    lines = [text.translate(LOWER_CASE).strip(b" ") for text in encode_utf8(texts)]
    lines = [
        (b" ".join(line.split()) if b"  " in line else line) + END_BYTE
        for line in lines
    ]
    return byte_ngrams(lines, depth, END_BYTE), lengths_to_bounds(
        [len(line) for line in lines]
    )


def _token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    tokens = np.insert(words.hashes().view(np.int64), words.bounds[1:], END_TOKEN)
    return tokens, words.bounds + np.arange(len(words.bounds))


def _sum_byte_scores(logs: np.ndarray, bounds: np.ndarray) -> pa.Table:
    return pa.table({"n_bytes": np.diff(bounds), "score": row_sums(logs, bounds)})


def _sum_token_counts(counts: np.ndarray, bounds: np.ndarray) -> pa.Table:
    log_counts = row_sums(np.log10(counts + SMOOTHING), bounds)
    return pa.table(
        {
            "n_tokens": np.diff(bounds),
            "n_known": row_sums(counts > 0, bounds),
            "log_counts": log_counts,
        }
    )

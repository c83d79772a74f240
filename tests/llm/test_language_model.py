"""Tests for language model scores against a context tree weighting (CTW) reference that uses exact fractions."""

import math
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from salecast.llm.language_model import score_documents
from salecast.llm.queries import document_scores, read_corpus
from salecast.llm.text_blocks import TextBlocks
from tests.llm.corpus import collect_by_id, make_documents, plain_words, random_text


def bit_contexts(text, depth):
    """Yield (earlier bits of the byte, previous `depth` bytes in reverse, bit) for each bit of the normalized text."""
    data = b"\n" * depth + " ".join(plain_words(text)).encode() + b"\n"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        yield from (
            (bits[:i], data[offset - depth : offset][::-1], int(bits[i]))
            for i in range(8)
        )


def reference_scorer(texts, depth):
    """Build a CTW scorer. A bit's probability is the ratio of the root's weighted probability with and without it."""
    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for prefix, context, bit in (
        event for text in texts for event in bit_contexts(text, depth)
    ):
        for length in range(depth + 1):
            counts[prefix, context[:length]][bit] += 1
            children[prefix, context[:length]].add(context[: length + 1])

    @cache
    def kt_estimate(zeros, ones):
        numerator = math.prod(range(1, 2 * zeros, 2)) * math.prod(range(1, 2 * ones, 2))
        return Fraction(numerator, 2 ** (zeros + ones) * math.factorial(zeros + ones))

    @cache
    def weighted_prob(prefix, node, context=None, bit=None):
        zeros, ones = counts[prefix, node]
        node_prob = kt_estimate(zeros + (bit == 0), ones + (bit == 1))
        if len(node) == depth:
            return node_prob
        path_child = context and context[: len(node) + 1]
        off_path_prob = math.prod(
            weighted_prob(prefix, child)
            for child in children[prefix, node] - {path_child}
        )
        return (
            node_prob
            + off_path_prob
            * (weighted_prob(prefix, path_child, context, bit) if path_child else 1)
        ) / 2

    return lambda text: sum(
        math.log10(
            weighted_prob(prefix, b"", context, bit) / weighted_prob(prefix, b"")
        )
        for prefix, context, bit in bit_contexts(text, depth)
    )


def unigram_scorer(texts):
    counts = Counter(token for text in texts for token in [*plain_words(text), None])
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    def score(text):
        token_counts = [counts[token] for token in [*plain_words(text), None]]
        log_prob = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            pytest.approx(log_prob),
        )

    return score


@pytest.mark.parametrize("depth", [0, 5])
def test_scores_match_reference_model(spark, depth):
    edge_cases = [None, "", " \t", "ABC  abc\nAbc", "É 😀\x00", "a" * 600]
    rows = list(
        enumerate([*edge_cases, *(random_text(6, seed, "abc") for seed in range(9))])
    )
    rows += [rows[4], (None, "cab"), (30, "unseen bytes: ÿ"), (33, rows[7][1])]
    train_texts = [text for doc_id, text in rows if doc_id is None or doc_id % 3]
    score_ctw = reference_scorer(train_texts, depth)
    score_unigram = unigram_scorer(train_texts)
    result = score_documents(
        make_documents(spark, rows), col("doc_id") % 3 == 0, depth, block_bytes=1500
    ).collect()
    assert Counter(row.doc_id for row in result) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in result:
        text = dict(rows)[row.doc_id]
        assert row[2:7] == (
            *score_unigram(text),
            pytest.approx(score_ctw(text), rel=1e-9),
        )


def test_heavily_duplicated_row_does_not_skew_blocks(spark):
    rows = (
        [(doc_id, random_text(5, doc_id)) for doc_id in range(300)]
        + [(7, random_text(5, 7))] * 301
        + [(None, None)] * 30
    )
    df = make_documents(spark, rows).select(
        "doc_id", lit(False).alias("held_out"), "text"
    )
    blocks = TextBlocks.of(df, block_bytes=16_000)
    partitioned_rows = blocks.rows.withColumn(
        "partition", spark_partition_id()
    ).collect()
    assert Counter((row.doc_id, row.text) for row in partitioned_rows) == Counter(rows)
    assert all(row.block == row.partition for row in partitioned_rows)
    assert (
        max(Counter(row.block for row in partitioned_rows).values())
        < 1.5 * len(rows) / blocks.count
    )


def test_trains_on_and_scores_all_duplicates_across_blocks(spark):
    rows = [(1, "ab ba")] * 23 + [(2, "abc"), (3, "ab c"), (None, None)]
    train_texts = [text for doc_id, text in rows if doc_id != 3]
    score_ctw = reference_scorer(train_texts, 2)
    score_unigram = unigram_scorer(train_texts)
    result = score_documents(
        make_documents(spark, rows), col("doc_id") == 3, 2, block_bytes=1500
    ).collect()
    assert Counter(row.doc_id for row in result) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in result:
        text = dict(rows)[row.doc_id]
        assert row[2:7] == (
            *score_unigram(text),
            pytest.approx(score_ctw(text), rel=1e-9),
        )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    result = collect_by_id(
        score_documents(make_documents(spark, ["ab", "long " * 600_000]), lit(True))
    )
    assert (result[0].n_bytes, result[1].n_bytes) == (3, 3_000_000)
    assert {(row.n_known, row.train_tokens) for row in result.values()} == {(0, 0)}
    assert [row.bits_per_byte for row in result.values()] == pytest.approx([8, 8])


def test_empty_input(spark):
    assert score_documents(make_documents(spark, []), lit(False)).collect() == []


def test_compresses_held_out_documents_in_sample_corpus(spark, small_dir):
    texts = dict(read_corpus(spark, small_dir).select("doc_id", "text").collect())
    held_out = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    score_unigram = unigram_scorer(
        text for doc_id, text in texts.items() if doc_id not in held_out
    )
    result = collect_by_id(document_scores(spark, small_dir))
    assert {doc_id: row[1:6] for doc_id, row in result.items()} == {
        doc_id: (doc_id in held_out, *score_unigram(text))
        for doc_id, text in texts.items()
    }
    assert (
        sorted(result[doc_id].bits_per_byte for doc_id in held_out)[len(held_out) // 2]
        < 3
    )

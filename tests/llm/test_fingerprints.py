"""Tests for Merkle fingerprints against a pure-Python reference implementation."""

import hashlib
import re

import pytest
from pyspark.sql.functions import col

from salecast.llm.fingerprints import (
    edited_paragraphs,
    fingerprint_documents,
    tree_similarity,
    merkle_tree,
)
from salecast.llm.queries import read_corpus
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    random_text,
    has_python_stage,
)

LINES = [f"{random_text(6, seed)}. {random_text(9, -seed)}." for seed in range(1, 61)]


def digest(*parts):
    return hashlib.sha256(" ".join(parts).encode()).hexdigest()


def plain_root(text):
    sections = [[]]
    for line in (text or "").split("\n"):
        sentences = [
            part for part in re.split(r"(?<=[.!?] )|(?<=[。！？])", line) if part
        ]
        sections[-1].append(
            digest("paragraph", *(f"{digest(part)}{len(part)}" for part in sentences))
        )
        if not sentences or sections[-1][-1] < "2":
            sections.append([])
    return digest(
        "root", *(digest("section", *section) for section in sections if section)
    )


def compare(spark, pairs):
    df = spark.createDataFrame(
        [("\n".join(old), "\n".join(new)) for old, new in pairs],
        "old string, new string",
    )
    trees = df.select(*(merkle_tree(col(name)).alias(name) for name in df.columns))
    old, new = col("old"), col("new")
    return trees.select(
        tree_similarity(old, new),
        edited_paragraphs(new, old),
        edited_paragraphs(old, new),
    ).collect()


def test_root_hashes_match_only_for_identical_texts(spark):
    texts = [
        None,
        "",
        "\n",
        " ",
        "a",
        "a\n",
        "\na",
        "a\na",
        "a. b",
        "a. \nb",
        "a.\nb",
        "a. ",
        "😀。é",
    ]
    texts.append("\n".join(LINES))
    actual = collect_by_id(fingerprint_documents(make_documents(spark, texts)))
    assert [actual[doc_id].fingerprint for doc_id in range(len(texts))] == list(
        map(plain_root, texts)
    )
    assert len({row.fingerprint for row in actual.values()}) == len(texts) - 1


def test_tree_diff_locates_edited_paragraphs(spark):
    changed = [*LINES[:20], "changed", *LINES[21:]]
    inserted = ["first", *LINES[:40], "more", *LINES[40:]]
    actual = compare(
        spark,
        [(LINES, new) for new in (LINES, changed, inserted, LINES[:58], ["other"])],
    )
    expected = [
        ([], []),
        ([20], [20]),
        ([0, 41], []),
        ([], [58, 59]),
        ([0], list(range(60))),
    ]
    assert [row[1:] for row in actual] == expected
    assert [row[0] for row in actual] == [1, *[pytest.approx(0.98, abs=0.0199)] * 3, 0]


def test_similarity_weights_distinct_sentences_by_length(spark):
    pairs = [
        (["One. Two", "Three"], ["One. Four"]),
        (["a", "b"], ["b", "a"]),
        ([""], [""]),
        ([""], ["", ""]),
    ]
    assert [row[0] for row in compare(spark, pairs)] == pytest.approx(
        [5 / 18, 2 / 3, 1, 0]
    )


def test_detects_edit_at_end_of_long_text(spark):
    lines = [f"Line {i}" for i in range(40_000)]
    ((similarity, added, removed),) = compare(spark, [(lines, [*lines[:-1], "other"])])
    assert 0.999 < similarity < 1
    assert added == removed == [39_999]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    actual = fingerprint_documents(
        make_documents(spark, [(1, "a"), (1, "a"), (None, "a")])
    ).collect()
    assert [row[:2] for row in actual] == [
        (doc_id, plain_root("a")) for doc_id in (1, 1, None)
    ]
    assert fingerprint_documents(make_documents(spark, [])).isEmpty()


def test_fingerprints_sample_corpus_without_python_udfs(spark, small_dir):
    corpus = read_corpus(spark, small_dir)
    actual = fingerprint_documents(corpus).drop("tree")
    assert not has_python_stage(actual)
    assert dict(actual.collect()) == {
        row.doc_id: plain_root(row.text) for row in corpus.collect()
    }

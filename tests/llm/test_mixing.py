"""Tests for source mixing against a reference budget allocation and a full sort by hash."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from salecast.llm import mixing
from salecast.llm.queries import read_corpus, source_mix
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    plain_words,
    has_python_stage,
)


def reference_allocation(sizes, weights, total):
    targets, uncapped = {}, dict(weights)
    while True:
        rate = (total - sum(targets.values())) / sum(uncapped.values())
        capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if rate * uncapped[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | {
                source: rate * weight for source, weight in uncapped.items()
            }
        targets, uncapped = targets | capped, {
            source: weight
            for source, weight in uncapped.items()
            if source not in capped
        }


def test_caps_targets_at_three_epochs_and_redistributes_excess(spark):
    sizes = {"": 100, "B": 5, "a": 150, "b": 0, "é": 1000, None: 40}
    rows = [
        (doc_id, "w\t" * size or None, None, source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    sizes_df = mixing.document_sizes(make_documents(spark, rows))
    report = collect_by_id(
        mixing.mix_report(
            sizes_df, mixing.plan_mix(sizes_df, mixing.round_robin_weights(1, 2, 3))
        ),
        "source",
    )
    expected = {"": 710 / 3, "B": 15, "a": 450, "b": 0, "é": 1420 / 3, None: 120}
    assert {source: row.target for source, row in report.items()} == pytest.approx(
        expected
    )
    assert expected == pytest.approx(
        reference_allocation(sizes, dict(zip(sizes, [1, 2, 3] * 2)), 1295)
    )
    assert [report[source].taken for source in sizes] == [200, 15, 450, 0, 0, 120]


def test_thresholds_match_full_sort_and_samples_are_nested_across_budgets(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, rng.choice(["hot"] * 8 + ["b", "c", None]), rng.randint(0, 90))
        for doc_id in range(12_000)
    ]
    sizes_df = spark.createDataFrame(
        rows, "doc_id long, source string, size long"
    ).coalesce(3)
    plan = mixing.plan_mix(
        sizes_df,
        mixing.weights_by_source({"hot": 5, "b": 3, None: 1}),
        budgets=(0.3, 1.1),
    )
    report_df = mixing.mix_report(sizes_df, plan).orderBy(
        shiftrightunsigned(xxhash64(lit(0), "doc_id"), 4)
    )
    groups = defaultdict(list)
    copies = defaultdict(dict)
    for row in report_df.filter("size > 0").collect():
        groups[row.source, row.budget].append(row)
        copies[row.doc_id][row.budget] = row.copies
    for group in groups.values():
        epochs, remaining = divmod(group[0].target, group[0].source_size)
        for row in group:
            assert row.copies == epochs + (2 * remaining >= row.size)
            remaining -= row.size
        assert abs(sum(row.taken for row in group) - group[0].target) <= 45
    assert all(row.copies == 0 for row in groups["c", 1.1])
    assert all(
        copies_by_budget[0.3] <= copies_by_budget[1.1]
        for copies_by_budget in copies.values()
    )


def test_apply_mix_preserves_schema_and_upsamples_duplicate_ids_equally(spark):
    rows = [
        (1, "a b", None, "x"),
        (1, "a b", None, "x"),
        (None, "c d", None, "x"),
        (2, "w " * 200_000, None, "y"),
    ]
    df = make_documents(spark, rows)
    plan = mixing.plan_mix(
        mixing.document_sizes(df), mixing.weights_by_source({"x": 1, "y": 1})
    )
    mixed_df = mixing.apply_mix(df, plan)
    assert mixed_df.dtypes == df.dtypes
    assert Counter(row.doc_id for row in mixed_df.collect()) == {1: 6, None: 3, 2: 1}


def test_empty_input(spark):
    df = make_documents(spark, [])
    assert mixing.apply_mix(
        df, mixing.plan_mix(mixing.document_sizes(df), mixing.round_robin_weights(1))
    ).isEmpty()


def test_mixes_sample_corpus_without_python_stage(spark, small_dir):
    corpus = collect_by_id(read_corpus(spark, small_dir))
    report_df = source_mix(spark, small_dir)
    sizes = Counter()
    for row in corpus.values():
        sizes[row.source] += len(plain_words(row.text))
    targets = reference_allocation(
        sizes,
        {source: i % 3 + 1 for i, source in enumerate(sorted(sizes))},
        sizes.total(),
    )
    assert not has_python_stage(report_df)
    assert {doc_id: row[1:4] for doc_id, row in collect_by_id(report_df).items()} == {
        doc_id: (
            len(plain_words(row.text)),
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        for doc_id, row in corpus.items()
    }

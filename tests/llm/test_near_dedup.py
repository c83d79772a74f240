"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pyarrow as pa

from salecast import runtime
from salecast.llm import joins, near_dedup
from salecast.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from salecast.llm.queries import near_duplicates, read_corpus
from salecast.llm.tensored_bands import TensoredBands, _symmetric_difference_lower_bound
from tests.llm.corpus import (
    collect_by_id,
    classes,
    make_documents,
    plain_words,
    random_text,
    words,
)


def shingle_set(text):
    tokens = plain_words(text)
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def brute_force_dedup(texts):
    shingles = {doc_id: shingle_set(text) for doc_id, text in texts.items()}
    edges = [
        (left, right)
        for left, right in combinations(shingles, 2)
        if (overlap := len(shingles[left] & shingles[right]))
        and 100 * overlap >= 75 * len(shingles[left] | shingles[right])
    ]
    return {
        doc_id: (doc_id, len(shingles[doc_id]), min_id, doc_id == min_id)
        for doc_id, min_id in classes(shingles, edges).items()
    }


def mutate_text(base_words, n_changes, rng):
    mutated_words = list(base_words)
    for i in rng.sample(range(len(mutated_words)), n_changes):
        mutated_words[i] = f"new{rng.random()}"
    return " ".join(mutated_words)


def test_handles_threshold_boundaries_transitive_matches_and_edge_case_texts(spark):
    base_words = words(104, 1)
    long_doc = words(120_000, 2)
    texts = [
        *(
            None,
            None,
            "",
            " \n\t",
            "two words",
            "TWO\t words\n",
            "two words more",
            "É",
            "é",
        ),
        " ".join(base_words),
        " ".join(base_words[:79]),
        " ".join(base_words[30:]),
        *(" ".join(words(200, 3)[start : start + 100]) for start in range(0, 100, 10)),
        *(
            " ".join(long_doc),
            " ".join(["start", *long_doc[5000:]]),
            " ".join(long_doc[:60_000] + words(60_000, 4)),
        ),
        *("la " * 500, "la " * 6),
    ]
    result = collect_by_id(cluster_near_duplicates(make_documents(spark, texts)))
    assert result == brute_force_dedup(dict(enumerate(texts)))
    assert [result[doc_id].component_id for doc_id in range(12)] == [
        0,
        1,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        9,
        11,
    ]
    assert result[21].component_id == 12


def test_skewed_buckets_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE_ROWS", 60)
    monkeypatch.setattr(near_dedup, "WIDENING", 3)
    rng = random.Random(5)
    base_words = words(150, 6)
    shared_prefix = random_text(90, 7)
    texts = [mutate_text(base_words, rng.randint(2, 5), rng) for _ in range(200)]
    texts += [
        f"{shared_prefix} {random_text(rng.randint(10, 60), seed)}"
        for seed in range(100, 220)
    ]
    texts += [random_text(40, 8)] * 100
    rng.shuffle(texts)
    assert collect_by_id(
        cluster_near_duplicates(make_documents(spark, texts))
    ) == brute_force_dedup(dict(enumerate(texts)))


def test_sample_corpus_matches_brute_force(spark, small_dir):
    texts = dict(read_corpus(spark, small_dir).select("doc_id", "text").collect())
    assert collect_by_id(near_duplicates(spark, small_dir)) == brute_force_dedup(texts)


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    text_a = random_text(50, 1)
    text_b = random_text(50, 2)
    rows = [
        (4, text_a),
        (4, text_a),
        (None, text_a),
        (9, f"{text_a} x"),
        (4, random_text(50, 3)),
        (None, text_b),
        (7, None),
        (8, None),
    ]
    df = make_documents(spark, rows)
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.dtypes == df.dtypes
    assert sorted(str(row[:2]) for row in deduped_df.collect()) == sorted(
        str(rows[i]) for i in (0, 4, 5, 6, 7)
    )


def test_plan_has_no_sort_without_exact_duplicate_rows(spark):
    deduped_df = drop_near_duplicates(
        make_documents(
            spark, [random_text(50, 1), random_text(50, 1), random_text(50, 2), None]
        )
    )
    assert sorted(collect_by_id(deduped_df)) == [0, 2, 3]
    assert "Sort" not in deduped_df._jdf.queryExecution().executedPlan().toString()


def test_deduplicates_with_broadcast_joins_disabled(spark, setting, monkeypatch):
    for module in (joins, runtime):
        monkeypatch.setattr(module, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng, base_words = random.Random(9), words(150, 10)
    texts = (
        [mutate_text(base_words, 2, rng) for _ in range(40)]
        + [random_text(40, 11)] * 40
        + [None, random_text(40, 12)]
    )
    rows = list(enumerate(texts))
    result = collect_by_id(
        drop_near_duplicates(make_documents(spark, rows + rows[:1] * 40))
    )
    assert set(result) == {
        doc_id
        for doc_id, *_, is_kept in brute_force_dedup(dict(rows)).values()
        if is_kept
    }


def test_empty_input(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).collect() == []


def test_default_lsh_tables_have_low_miss_probability_at_threshold():
    assert TensoredBands().miss_probability(0.75) < 1e-5
    assert TensoredBands().miss_probability(0.1) > 0.9999


def test_parity_bitmaps_give_lower_bound_on_symmetric_difference():
    rng, base_words = random.Random(1), words(400, 1)
    texts = [
        mutate_text(base_words[: rng.randint(10, 400)], rng.randint(0, 9), rng)
        for _ in range(40)
    ]
    (sketches,) = TensoredBands().sketch([pa.record_batch({"text": texts})])
    bitmaps = [
        (8 * len(raw), int.from_bytes(raw, "little"))
        for raw in sketches["parity"].to_pylist()
    ]
    for (left, left_bitmap), (right, right_bitmap) in combinations(
        zip(map(shingle_set, texts), bitmaps), 2
    ):
        assert _symmetric_difference_lower_bound(*left_bitmap, *right_bitmap) <= len(
            left ^ right
        )

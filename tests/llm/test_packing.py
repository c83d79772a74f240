"""Tests for sequence packing against an exhaustive search, and for token ids against the reference tokenizer."""

import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from salecast.llm import packing, tokens
from salecast.llm.bin_completion import (
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_lengths,
)
from salecast.llm.queries import TOKENIZER, packed_sequences, read_corpus
from tests.llm.corpus import make_documents, random_text, with_conflicting_columns

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's 12 o'clock",
    "a ^ b ^^",
    "é ́x İ ΣΑΣ\xa0b",
    "x<|endoftext|>y 😀漢字\x00",
]


def optimal_bin_count(lengths, capacity):
    """Return the minimum number of bins, using dynamic programming over item subsets."""
    best = {0: (1, 0)}
    for mask in range(1 << len(lengths)):
        n_bins, load = best[mask]
        for item, length in enumerate(lengths):
            if not mask >> item & 1:
                state = (
                    (n_bins, load + length)
                    if load + length <= capacity
                    else (n_bins + 1, length)
                )
                best[mask | 1 << item] = min(state, best.get(mask | 1 << item, state))
    return best[(1 << len(lengths)) - 1][0]


def count_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@given(st.lists(st.integers(1, 60) | st.integers(12, 32), min_size=1, max_size=11))
@settings(deadline=None, max_examples=300)
def test_search_finds_optimal_packing(lengths):
    bins = pack_lengths(lengths, 60, 10_000)
    assert sorted(length for bin_items in bins for length in bin_items) == sorted(
        lengths
    )
    assert max(map(sum, bins)) <= 60
    assert (
        bin_count_lower_bound(lengths, 60)
        <= len(bins)
        == optimal_bin_count(lengths, 60)
    )


@pytest.mark.parametrize("seed", range(10))
def test_search_finds_perfect_packings_that_best_fit_misses(seed):
    pairs = (
        np.random.default_rng(seed).integers([380, 251], [450, 290], (12, 2)).tolist()
    )
    lengths = [length for pair in pairs for length in (*pair, 1000 - sum(pair))]
    assert (
        len(pack_lengths(lengths, 1000, 100_000))
        == 12
        < len(best_fit_decreasing(lengths, 1000))
    )


def test_falls_back_to_best_fit_when_search_budget_is_exhausted():
    lengths = [5, 4, 3, 3, 3, 2]
    assert sorted(pack_lengths(lengths, 10, 0)) == [[2], [3, 3, 3], [5, 4]]
    assert sorted(pack_lengths(lengths, 10, 100)) == [[4, 3, 3], [5, 3, 2]]


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_ids_match_tokenizer_before_and_after_cache_eviction(name, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_IDS", 3000)
    tokenizer_json = Path(packing.resolve_tokenizer_path(name)).read_text("utf-8")
    encoder = tokens.TokenEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.drops_spacing == (name == TOKENIZER)
    for texts in (
        EDGE_CASE_TEXTS,
        [None],
        [random_text(500, 1)],
        [random_text(900, 1), *EDGE_CASE_TEXTS],
        [random_text(300, 1)],
        [random_text(300, 1)],
    ):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_sequences_contain_every_token_exactly_once(spark):
    path = packing.resolve_tokenizer_path(TOKENIZER)
    short_texts = [random_text(seed % 20, seed) for seed in range(150)]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "a " * 63,
                "a " * 64,
                random_text(20_000, 0),
                *short_texts,
            ]
        )
    )
    rows += [(None, "no id"), rows[3]]
    packed_df = packing.pack_pieces(
        packing.tokenize_into_pieces(make_documents(spark, rows), path, 1, 64),
        64,
        shard_pieces=500,
    )
    pieces = packed_df.collect()
    sequences = dict(
        packing.assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert (
        count_sequences(pieces, 64)
        == len(sequences)
        <= bin_count_lower_bound([row.length for row in pieces], 64) + 8
    )

    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, start // 64, start, *ids[start : start + 64])
            for start in range(0, len(ids), 64)
        )
    stored_ids = (
        np.frombuffer(sequences[row.sequence_id], "<u4")[row.offset :][: row.length]
        for row in pieces
    )
    assert (
        Counter((*row[:3], *ids.tolist()) for row, ids in zip(pieces, stored_ids))
        == expected
    )


def test_preserves_extra_columns_and_overwrites_existing_sequence_assignment(spark):
    pieces_df = (
        with_conflicting_columns(spark.range(1, 5))
        .withColumnRenamed("length", "old")
        .withColumnRenamed("id", "length")
    )
    packed_rows = packing.pack_pieces(pieces_df, 5).collect()
    assert count_sequences(packed_rows, 5) == 2
    assert {(row.row, row.piece) for row in packed_rows} == {("extra", "extra")}


def test_empty_input(spark):
    pieces_df = packing.tokenize_into_pieces(
        make_documents(spark, []), packing.resolve_tokenizer_path(TOKENIZER), 1
    )
    assert packing.pack_pieces(pieces_df).isEmpty()


def test_packs_sample_corpus_into_minimum_number_of_sequences(spark, small_dir):
    tokenizer = Tokenizer.from_file(packing.resolve_tokenizer_path(TOKENIZER))
    pieces = packed_sequences(spark, small_dir).collect()
    texts = read_corpus(spark, small_dir).select("doc_id", "text").collect()
    ids = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for doc_id, text in texts
    }
    assert all(
        row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start :][:4096])
        for row in pieces
    )
    assert count_sequences(pieces, 4096) == -(-sum(map(len, ids.values())) // 4096)

"""Tests for the word splitting, shingling and MinHash utilities shared by several operators."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salecast.llm import arrays
from salecast.llm.words import minhash_bands, shingle_sets, split_words
from tests.llm.corpus import plain_words

TEXTS = st.lists(
    st.none() | st.text("abAB É\t\n\r\x0b\x1c\xa0\x00😀", max_size=40),
    min_size=1,
    max_size=6,
)


@given(TEXTS)
@settings(deadline=None)
def test_split_words_matches_reference(texts):
    result = split_words(pa.array(texts, pa.string()))
    decoded = [
        word.decode() for word in result.vocabulary.take(result.codes).to_pylist()
    ]
    assert [
        decoded[start:stop] for start, stop in zip(result.bounds, result.bounds[1:])
    ] == list(map(plain_words, texts))


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None)
def test_hashed_shingle_overlap_matches_word_ngram_overlap(texts, size):
    values, offsets = shingle_sets(pa.array(texts, pa.string()), size)
    hashed = [part.tolist() for part in np.split(values, offsets[1:-1])]
    expected = [
        {
            tuple(words[i : i + size])
            for i in range(max(len(words) - size + 1, bool(words)))
        }
        for words in map(plain_words, texts)
    ]
    assert list(map(len, hashed)) == list(map(len, expected))
    assert [len(set(hashes) & set(hashed[0])) for hashes in hashed] == [
        len(ngrams & expected[0]) for ngrams in expected
    ]


@pytest.mark.parametrize("size", [4, 40, 400])
def test_band_collisions_match_binomial_mean_and_variance(size):
    supersets = (
        np.random.default_rng(size)
        .integers(1 << 63, size=(1000, size))
        .astype(np.uint64)
    )
    subsets = supersets[:, : 3 * size // 4]
    keys = [
        minhash_bands(sets.ravel(), np.arange(1001) * sets.shape[1], 40, 4)
        for sets in (supersets, subsets)
    ]
    collisions = (keys[0] == keys[1]).sum(axis=1)
    collision_prob = 0.75**4
    assert collisions.mean() == pytest.approx(40 * collision_prob, rel=0.03)
    assert collisions.var() == pytest.approx(
        40 * collision_prob * (1 - collision_prob), rel=0.2
    )


def test_rebatch_merges_groups_split_across_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1, 2], [], [2], [2, 3])
    ]
    assert [
        group["key"].to_pylist() for group in arrays.rebatch_by_group(batches, ["key"])
    ] == [[1, 1], [2, 2, 2], [3]]

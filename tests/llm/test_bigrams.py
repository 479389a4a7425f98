"""Test the correctness and memory usage of bigram counting, sharding and deserialization."""

import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from wattmill.llm import bigrams
from wattmill.llm.batches import GOLDEN_RATIO, mix64
from wattmill.llm.parcels import RecordType

PAIRS = RecordType("pairs", context="u8", word="u8")


def measure_peak_memory(func, *args):
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def make_random_pairs(n_pairs):
    return np.random.default_rng(0).integers(
        0, 2 * bigrams.HEAD_WORDS, (2, n_pairs), np.uint64
    )


def test_shard_assignment_uses_less_memory_than_word_array():
    context, word = make_random_pairs(1_000_001)
    shard_ids, peak_bytes = measure_peak_memory(
        bigrams.ShardLayout(word[:0], 7).pair_home, context, word
    )
    pair_hashes = mix64(mix64(context) + word * GOLDEN_RATIO)
    assert np.array_equal(
        shard_ids, np.where(word <= bigrams.HEAD_WORDS, pair_hashes, word) % 7
    )
    assert peak_bytes < word.nbytes


def test_deserializes_records_without_extra_copy():
    context, word = make_random_pairs(500_000)
    pairs, peak_bytes = measure_peak_memory(
        PAIRS.read, PAIRS.send(word % 300, context=context, word=word)
    )
    order = np.argsort(word % 300, stable=True)
    assert np.array_equal([pairs.context, pairs.word], [context[order], word[order]])
    assert peak_bytes < 1.2 * (context.nbytes + word.nbytes)


@pytest.mark.parametrize("n_keys", [0, 1, 5_000])
def test_sum_by_key_and_stable_argsort_match_reference(n_keys):
    keys, counts = make_random_pairs(n_keys)
    keys = mix64(keys % 100)
    counts = (2**32 - 1 - counts).astype(np.uint32)
    expected = Counter()
    for key, count in zip(keys.tolist(), counts.tolist(), strict=True):
        expected[key] += count
    key_indices, sums = bigrams.sum_by_key(keys, counts)
    assert list(zip(keys[key_indices].tolist(), sums.tolist(), strict=True)) == sorted(
        expected.items()
    )
    assert np.array_equal(bigrams.stable_argsort(keys), np.argsort(keys, stable=True))

"""Tokenize texts into (context, word) bigrams and assign bigrams and words to shards.

Texts are split on ASCII whitespace, with only A to Z lowercased. A boundary token ends each text and is the context
of its first word. The most frequent words, the *head*, use their rank as their id; all others use a 64-bit hash.

Bigrams are sharded by word. To avoid skew from frequent words or contexts, bigrams of head words are instead
distributed across all shards by a hash that includes the context.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from wattmill.llm.batches import GOLDEN_RATIO, chunks, hash_strings, mix64, split_words

BOUNDARY = 0
HEAD_WORDS = 2**16 - 1
CHUNK_BYTES = 8 * 2**20

_MIN_CHUNK_COUNT = 4
_SLICE_LENGTH = 2**14


class TokenBatch(NamedTuple):
    """Dictionary-encoded tokens: the sorted word ids, each token's index into them, and token counts per text."""

    vocabulary: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    @property
    def context_codes(self) -> np.ndarray:
        """The vocabulary index of each token's context. The final boundary wraps around to precede the first text."""
        return np.roll(self.codes, 1)


@dataclass(frozen=True)
class ShardLayout:
    """Sharding scheme for a corpus: the head word hashes in rank order and the number of shards."""

    head: np.ndarray
    shards: int

    def tokens(self, texts: pa.Array) -> TokenBatch:
        """Tokenize texts into word ids, appending a boundary token to each text."""
        words = split_words(pc.ascii_lower(texts))
        hashes = hash_strings(words.distinct)
        rank = lookup_indices(hashes, self.head)
        word_ids = np.where(
            rank >= 0, (rank + 1).astype(np.uint64), np.maximum(hashes, HEAD_WORDS + 1)
        )
        vocabulary, inverse = np.unique(
            np.append(word_ids, np.uint64(BOUNDARY)), return_inverse=True
        )
        codes = np.insert(
            inverse.astype(np.int32)[words.codes], np.cumsum(words.counts), inverse[-1]
        )
        return TokenBatch(vocabulary, codes, words.counts + 1)

    def home(self, word: np.ndarray) -> np.ndarray:
        """Return the shard id of each word."""
        return (word % np.uint64(self.shards)).astype(np.int32)

    def pair_home(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Return the shard id of each bigram."""

        def assign_shards(context: np.ndarray, word: np.ndarray) -> np.ndarray:
            return self.home(
                np.where(word <= HEAD_WORDS, pair_hash(context, word), word)
            )

        return apply_in_slices(assign_shards, context, word)


def plan_shard_layout(texts: DataFrame, shard_bytes: int) -> ShardLayout:
    """Compute the head words and corpus size in one pass. The head only affects routing, so it can be approximate."""
    counts = (
        texts.mapInArrow(_count_frequent_words, "word bigint, count bigint")
        .groupBy("word")
        .sum("count")
    )
    top_words = (
        counts.orderBy(col("word").isNotNull(), desc("sum(count)"), "word")
        .limit(HEAD_WORDS + 1)
        .toArrow()
    )
    corpus_bytes = top_words["sum(count)"][0].as_py() if len(top_words) else 0
    n_shards = max(
        math.ceil(corpus_bytes / shard_bytes),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    return ShardLayout(
        top_words["word"].drop_null().to_numpy().view(np.uint64), n_shards
    )


def apply_in_slices(
    func: Callable[..., np.ndarray], *columns: np.ndarray
) -> np.ndarray:
    """Apply an element-wise function one slice at a time so that intermediate arrays fit in the CPU cache."""
    first_result = func(*(column[:_SLICE_LENGTH] for column in columns))
    if len(first_result) == len(columns[0]):
        return first_result
    result = np.empty(len(columns[0]), first_result.dtype)
    result[:_SLICE_LENGTH] = first_result
    for start in range(_SLICE_LENGTH, len(result), _SLICE_LENGTH):
        row_slice = slice(start, start + _SLICE_LENGTH)
        result[row_slice] = func(*(column[row_slice] for column in columns))
    return result


def pair_hash(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Return the 64-bit hash that identifies each bigram within its shard."""
    return apply_in_slices(
        lambda contexts, words: mix64(mix64(contexts) + words * GOLDEN_RATIO),
        context,
        word,
    )


def lookup_indices(keys: np.ndarray, dictionary: np.ndarray) -> np.ndarray:
    """Return each key's index in ``dictionary``, an array of distinct values, or -1 if it is missing."""
    return pc.index_in(keys, pa.array(dictionary)).fill_null(-1).to_numpy()


def find_run_ends(values: np.ndarray) -> np.ndarray:
    """Return the last index of each run of consecutive equal values."""
    is_end = np.ones(len(values), bool)
    np.not_equal(values[:-1], values[1:], out=is_end[:-1])
    return np.flatnonzero(is_end)


def diff_cumulative(cumulative: np.ndarray, start: int = 0) -> np.ndarray:
    """Convert a cumulative sum to per-element deltas, using ``start`` as the initial total."""
    deltas = np.empty_like(cumulative)
    deltas[:1] = cumulative[:1] - start
    np.subtract(cumulative[1:], cumulative[:-1], out=deltas[1:])
    return deltas


def stable_argsort(words: np.ndarray) -> np.ndarray:
    """Return the indices that sort ``words``, preserving the order of equal values.

    Packing each word's rank and index into one integer sort key is several times faster than a stable sort of hashes.
    """
    encoded = pc.dictionary_encode(words)
    _, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    keys = (ranks << 32)[encoded.indices.to_numpy()]
    keys |= np.arange(len(keys), dtype=np.uint32)
    keys.sort()
    keys &= 2**32 - 1
    return keys


def sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sum integer columns by key. Return a representative row index per key, then each column's sums, in key order."""
    order = np.argsort(keys)
    run_ends = find_run_ends(keys[order])

    def sum_column(column: np.ndarray) -> np.ndarray:
        sorted_values = column[order].astype(np.int64, copy=False)
        return diff_cumulative(np.cumsum(sorted_values, out=sorted_values)[run_ends])

    return order[run_ends], *map(sum_column, columns)


def _count_frequent_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the frequent words in each chunk. An extra row with a null word holds the chunk's size in bytes."""
    for chunk in chunks(batches, CHUNK_BYTES):
        words = split_words(pc.ascii_lower(chunk["text"]))
        counts = np.bincount(words.codes)
        frequent = np.flatnonzero(counts >= _MIN_CHUNK_COUNT)
        n_bytes = pc.sum(pc.binary_length(chunk["text"])).as_py() + len(chunk)
        hashes = pa.array(hash_strings(words.distinct.take(frequent)).view(np.int64))
        yield pa.record_batch(
            {
                "word": pa.concat_arrays([hashes, pa.nulls(1, pa.int64())]),
                "count": np.append(counts[frequent], n_bytes),
            }
        )

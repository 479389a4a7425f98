"""Word n-gram hashing, MinHash banding and exact Jaccard similarity for the texts within one task."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattmill.llm.batches import (
    GOLDEN_RATIO,
    factorize,
    hash_strings,
    mix64,
    segment_offsets,
    segment_ids,
    concat_ranges,
    split_words,
)


class Banding(NamedTuple):
    """LSH parameters. Two sets are candidates if all ``rows`` MinHash values match in any of the ``bands``."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity become candidates."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(threshold: float, recall: float, max_hashes: int) -> Banding:
    """Return the most selective banding within ``max_hashes`` that achieves the target recall at the threshold."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
    for rows in range(max_hashes, 0, -1):
        if Banding(max_hashes // rows, rows).recall(threshold) >= recall:
            collision_prob = threshold**rows
            return Banding(
                (
                    math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
                    if collision_prob < 1
                    else 1
                ),
                rows,
            )
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
    )


def hash_ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct lowercase word n-grams, and the count per text.

    A text with fewer than ``n`` words produces a single n-gram containing all its words.
    """
    words = split_words(texts)
    padded_lengths = np.maximum(words.counts, n)
    starts = segment_offsets(padded_lengths)[:-1]
    word_hashes = np.zeros(padded_lengths.sum(), np.uint64)
    word_hashes[concat_ranges(starts, words.counts)] = hash_strings(
        pc.utf8_lower(words.distinct)
    )[words.codes]
    ngram_hashes = np.zeros(len(word_hashes) - n + 1, np.uint64)
    for offset in range(n):
        ngram_hashes = (
            ngram_hashes * GOLDEN_RATIO
            + word_hashes[offset : offset + len(ngram_hashes)]
        )
    ngram_hashes = mix64(ngram_hashes)
    ngram_sets = [
        _distinct(ngram_hashes[start : start + length - n + 1])
        for start, length in zip(starts, padded_lengths, strict=True)
    ]
    return np.concatenate(ngram_sets), np.fromiter(map(len, ngram_sets), np.int64)


def compute_band_hashes(
    ngrams: np.ndarray, sizes: np.ndarray, banding: Banding
) -> np.ndarray:
    """Compute one signed hash per band for each set. Equal values in different bands hash differently."""
    keys = ngrams.astype(np.uint32)
    starts = segment_offsets(sizes)[:-1]
    seeds = mix64(
        np.arange(1, banding.bands * banding.rows + 1, dtype=np.uint64) * GOLDEN_RATIO
    ).reshape(banding)
    permuted = np.empty_like(keys)
    hashes = np.tile(seeds[:, 0], (len(sizes), 1))
    for (band, _), multiplier in np.ndenumerate(seeds.astype(np.uint32) | 1):
        min_hashes = np.minimum.reduceat(
            np.multiply(keys, multiplier, out=permuted), starts
        )
        hashes[:, band] = mix64(hashes[:, band] + min_hashes)
    return hashes.view(np.int64)


def compute_jaccard_similarities(
    ngrams: np.ndarray, sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, for each set, its exact Jaccard similarity to every set.

    Each set is first delta-encoded against the n-grams present in most sets, which preserves pairwise symmetric
    differences. Near-duplicates have small deltas, so comparing those through an inverted index is much cheaper
    than comparing the full sets.
    """
    n_sets, codes = len(sizes), factorize(ngrams)
    set_ids = segment_ids(sizes)
    is_common = np.bincount(codes) > n_sets / 2
    common_codes = np.flatnonzero(is_common)
    common_mask = is_common[codes]
    is_missing = np.ones((n_sets, len(common_codes)), bool)
    is_missing[set_ids[common_mask], (np.cumsum(is_common) - 1)[codes[common_mask]]] = (
        False
    )
    missing_set_ids, missing_indices = np.nonzero(is_missing)
    set_ids = np.concatenate([set_ids[~common_mask], missing_set_ids])
    codes = np.concatenate([codes[~common_mask], common_codes[missing_indices]])

    delta_sizes = np.bincount(set_ids, minlength=n_sets)
    is_shared = np.bincount(codes)[codes] > 1
    set_ids = set_ids[is_shared]
    codes = codes[is_shared]
    postings = set_ids[np.argsort(codes)]
    lengths = np.bincount(codes)
    starts = segment_offsets(lengths)
    deltas_by_set = np.split(
        codes[np.argsort(set_ids)],
        np.cumsum(np.bincount(set_ids, minlength=n_sets))[:-1],
    )
    for set_id, delta in enumerate(deltas_by_set):
        overlap_counts = np.bincount(
            postings[concat_ranges(starts[delta], lengths[delta])], minlength=n_sets
        )
        sym_diff_sizes = delta_sizes[set_id] + delta_sizes - 2 * overlap_counts
        size_sums = sizes[set_id] + sizes
        yield (size_sums - sym_diff_sizes) / (size_sums + sym_diff_sizes)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])]

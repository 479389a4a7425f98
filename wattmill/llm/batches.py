"""Array helpers for tasks that process Arrow batches of text.

Ragged arrays are stored as flat values plus segment lengths: for example, all words in a batch and the word
count of each text.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 * 2**20
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class WordBatch(NamedTuple):
    """Dictionary-encoded words: the distinct words, each occurrence's dictionary index, and word counts per text."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with about ``max_bytes`` of ``text`` to bound task memory."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        starts, lengths = find_runs(segment_offsets(sizes)[:-1] // max_bytes)
        for start, length in zip(starts, lengths, strict=True):
            yield batch.slice(start, length)


def release_memory() -> None:
    """Release unused Arrow and NumPy memory. A reused worker would otherwise retain both allocators' peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts on ASCII whitespace (space and U+0009 to U+000D)."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = (
        words if non_empty.all() else words.filter(non_empty)
    ).dictionary_encode()
    return WordBatch(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        segment_sums(non_empty, list_lengths(word_lists)),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the unsigned 64-bit hash of each string."""
    raw = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_segments(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Combine the hashes in each segment into one order-sensitive hash."""
    return segment_sums(
        mix64(hashes + segment_positions(lengths).view(np.uint64) * GOLDEN_RATIO),
        lengths,
    )


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment."""
    return concat_ranges(np.zeros(len(lengths), np.int64), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = segment_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(values))


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment, returning 0 for empty segments. Unsigned 64-bit sums wrap on overflow."""
    sums = np.zeros(len(lengths), np.uint64 if values.dtype == np.uint64 else np.int64)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, segment_offsets(lengths)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode values as zero-based integer codes."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(
        pa.array(segment_offsets(lengths), pa.int32()), values
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the raw bytes of each segment."""
    offsets = pa.array(segment_offsets(lengths) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list in a list column."""
    return pc.list_value_length(lists).to_numpy()


def list_values(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a numeric list column into a NumPy array."""
    return pc.list_flatten(lists).to_numpy()

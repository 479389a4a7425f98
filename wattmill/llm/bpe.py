"""Byte-level BPE that encodes each distinct word of the corpus only once.

1. Texts are split into pre-tokens, here called words, in blocks of several megabytes. Each block is dictionary-encoded:
   every distinct word gets an index (its slot), and the layout records the slot at each position.
2. The block dictionaries are exploded, shuffled and sorted by word. Each distinct word is encoded, and its token ids
   are mapped back to its slots. Even the most frequent word has only one row per block, so there are no hot keys.
3. The token ids are cogrouped with the bucketed blocks, which need no shuffle, and reassembled in position order.

Decoding looks up token ids in a broadcast table of token bytes.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, posexplode

from wattmill.llm.batches import (
    chunks,
    list_lengths,
    list_values,
    segment_offsets,
    find_runs,
    segment_sums,
    to_binary_array,
    to_list_array,
)
from wattmill.llm.corpus import doc_id, sanitized_text
from wattmill.llm.staging import get_shuffle_partitions, stage_bucketed
from wattmill.llm.vocabularies import resolve_vocabulary_path

# The pre-tokenization pattern used with the public rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_TOKENS = 2**21
BLOCK_BYTES = 32 * 2**20

_CHUNKS_PER_BLOCK = 16
_TOKENS_PER_PROBE = 500_000
_SLOT_ESCAPE = 255
_SLOT_IDS_TYPE = "owner bigint, slots array<int>, ids array<int>"
_BLOCKS_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "words": pa.list_(pa.binary()),
        "doc_ids": pa.list_(pa.int64()),
        "n_words": pa.list_(pa.int32()),
        "layout": pa.binary(),
    }
)
_BLOCKS_TYPE = "block bigint, words array<binary>, doc_ids array<bigint>, n_words array<int>, layout binary"

Ranks = Mapping[bytes, int]


def read_ranks(path: str | Path = "byte_bpe_50k.tiktoken") -> dict[bytes, int]:
    """Load a rank file in which each line holds a base64-encoded token and its id."""
    lines = map(bytes.split, resolve_vocabulary_path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def encode(docs: DataFrame, ranks: Ranks, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Encode each text, pre-tokenizing with `SPLIT_PATTERN`. Special token strings are treated as ordinary text.

    Returns:
        One row per input row: ``doc_id`` and the array ``ids``, which is empty for a null or empty text.
    """
    _validate_ranks(ranks)
    spark = docs.sparkSession
    texts = docs.select(doc_id(), sanitized_text())
    block_rows = texts.mapInArrow(
        partial(_split_into_blocks, block_bytes=block_bytes), _BLOCKS_TYPE
    )
    blocks = stage_bucketed(block_rows, "block", get_shuffle_partitions(spark))
    slots = blocks.select("block", posexplode("words").alias("slot", "word"))
    sorted_slots = slots.repartition("word").sortWithinPartitions("word")
    token_ids = sorted_slots.mapInArrow(
        partial(_encode_slots, ranks=spark.sparkContext.broadcast(dict(ranks))),
        _SLOT_IDS_TYPE,
    )
    layouts = blocks.drop("words").filter(col("layout").isNotNull())
    cogrouped = layouts.groupBy("block").cogroup(token_ids.groupBy("owner"))
    return cogrouped.applyInArrow(_reassemble, "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, ranks: Ranks, ids_col: str = "ids") -> DataFrame:
    """Replace a column of token ids with the binary column ``decoded``.

    This is a broadcast hash join that probes whole arrays, so it needs no explode or shuffle. Null or empty
    arrays decode to empty bytes, and unknown or null ids decode to U+FFFD. Other columns are preserved.
    """
    _validate_ranks(ranks)
    vocabulary = pa.table(
        {
            "id": pa.array(ranks.values(), pa.int32()),
            "bytes": pa.array(ranks.keys(), pa.binary()),
        }
    )
    broadcast_vocabulary = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        starts, lengths = find_runs(
            segment_offsets(list_lengths(id_lists))[:-1] // _TOKENS_PER_PROBE
        )
        id_chunks = (
            id_lists.slice(start, length)
            for start, length in zip(starts, lengths, strict=True)
        )
        return pa.concat_arrays(
            [_join_bytes(chunk, broadcast_vocabulary.value) for chunk in id_chunks]
        )

    return encoded.withColumn(
        "decoded", decode_ids(coalesce(col(ids_col).cast("array<int>"), array()))
    ).drop(ids_col)


def encode_word(word: bytes, ranks: Ranks) -> list[int]:
    """Apply BPE merges to a word, lowest rank first and leftmost on ties. Uses a heap to stay fast on long words."""
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size - 1))
    merges = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapq.heapify(merges)
    while merges:
        _, start, end = heapq.heappop(merges)
        right_start = ends[start]
        if not 0 < right_start < end or ends[right_start] != end:
            continue
        ends[start], ends[right_start] = end, 0
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heapq.heappush(merges, (rank, prev_starts[start], end))
        if end < size:
            prev_starts[end] = start
            if (rank := get_rank(word[start : ends[end]])) is not None:
                heapq.heappush(merges, (rank, start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def _join_bytes(id_lists: pa.Array, vocabulary: pa.Table) -> pa.Array:
    matched = vocabulary["bytes"].take(
        pc.index_in(pc.list_flatten(id_lists), vocabulary["id"])
    )
    token_bytes = matched.fill_null(
        "\N{REPLACEMENT CHARACTER}".encode()
    ).combine_chunks()
    return pc.binary_join(to_list_array(token_bytes, list_lengths(id_lists)), b"")


def _validate_ranks(ranks: Ranks) -> None:
    if len(ranks) > MAX_TOKENS:
        raise ValueError(
            f"a vocabulary is broadcast, and may have at most {MAX_TOKENS} tokens"
        )
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    blocks = batched(
        chunks(batches, max(block_bytes // _CHUNKS_PER_BLOCK, 1)), _CHUNKS_PER_BLOCK
    )
    for block_id, block_chunks in enumerate(
        blocks, TaskContext.get().partitionId() << 32
    ):
        yield from _build_block_rows(block_id, block_chunks)
        pa.default_memory_pool().release_unused()


def _build_block_rows(
    block_id: int, block_chunks: Sequence[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row with the block's distinct words in descending frequency, then one layout row per chunk."""
    segments, counts = zip(
        *(_split_at_word_boundaries(chunk["text"]) for chunk in block_chunks),
        strict=True,
    )
    starts = segment_offsets(list(map(len, segments)))[:-1]
    segments = pa.concat_arrays(segments).dictionary_encode()
    pretokenized = _pretokenize(segments.dictionary)
    words = pretokenized.flatten().dictionary_encode()
    words_per_segment = list_lengths(pretokenized)
    frequency = np.bincount(
        words.indices, np.repeat(np.bincount(segments.indices), words_per_segment)
    )
    frequency_order = np.argsort(-frequency, stable=True)
    sorted_words = to_list_array(
        words.dictionary.take(frequency_order), [len(frequency)]
    )
    yield pa.record_batch(
        [[block_id], sorted_words, [None], [None], [None]], _BLOCKS_SCHEMA
    )

    slots = to_list_array(np.argsort(frequency_order)[words.indices], words_per_segment)
    for chunk, n_segments, start in zip(block_chunks, counts, starts, strict=True):
        chunk_slots = slots.take(segments.indices[start : start + n_segments.sum()])
        n_words = segment_sums(list_lengths(chunk_slots), n_segments)
        layout = _pack_slots(list_values(chunk_slots))
        yield pa.record_batch(
            [
                [block_id],
                [None],
                [chunk["doc_id"].to_pylist()],
                [n_words.tolist()],
                [layout],
            ],
            _BLOCKS_SCHEMA,
        )


def _pretokenize(texts: pa.Array) -> pa.ListArray:
    split = regex.compile(SPLIT_PATTERN).findall
    words_type = pa.list_(pa.binary())
    batches = (
        texts[i : i + 10_000].to_numpy(zero_copy_only=False)
        for i in range(0, len(texts) + 1, 10_000)
    )
    return pa.concat_arrays(
        [pa.array(map(split, batch), words_type) for batch in batches]
    )


def _split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space adjacent to a visible ASCII character. Return the segments and counts per text.

    `SPLIT_PATTERN` always starts a new word at these positions, so it only needs to run on distinct segments.
    """
    data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    offsets = segment_offsets(pc.binary_length(texts).to_numpy())
    is_visible = (data > 32) & (data < 127)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == 32) & (is_visible[:-2] | is_visible[2:])
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, np.diff(boundaries)).view(pa.string()), np.diff(
        np.searchsorted(boundaries, offsets)
    )


def _encode_slots(
    batches: Iterator[pa.RecordBatch], ranks: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Encode each run of identical words once and yield the token ids of every slot, grouped by block."""
    vocabulary = ranks.value
    last_word = None
    last_ids = None
    for slots in map(pa.concat_batches, batched(batches, 16)):
        words = slots["word"].dictionary_encode()
        encoded = []
        for word in words.dictionary.to_numpy(zero_copy_only=False):
            last_word, last_ids = word, (
                last_ids if word == last_word else encode_word(word, vocabulary)
            )
            encoded.append(last_ids)
        order = np.lexsort((slots["slot"].to_numpy(), slots["block"].to_numpy()))
        ids = pa.array(encoded, pa.list_(pa.int32())).take(words.indices.take(order))
        block, slot = (
            np.repeat(slots[name].to_numpy()[order], list_lengths(ids))
            for name in ("block", "slot")
        )
        starts, lengths = find_runs(block)
        yield pa.record_batch(
            {
                "owner": block[starts],
                "slots": to_list_array(slot, lengths),
                "ids": to_list_array(ids.flatten(), lengths),
            }
        )


def _pack_slots(slots: np.ndarray) -> bytes:
    """Pack and compress slots as one byte per position, followed by the byte planes of slots that overflow it."""
    planes = slots[slots >= _SLOT_ESCAPE].astype("<u4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(
        np.minimum(slots, _SLOT_ESCAPE).astype(np.uint8).tobytes() + planes.tobytes(), 1
    )


def _unpack_slots(layout: bytes, n_positions: int) -> np.ndarray:
    raw = np.frombuffer(zstandard.decompress(layout), np.uint8)
    slots = raw[:n_positions].astype(np.uint32)
    slots[slots == _SLOT_ESCAPE] = (
        raw[n_positions:].reshape(4, -1).T.ravel().view("<u4")
    )
    return slots


def _reassemble(layouts: pa.Table, encoded: pa.Table) -> pa.Table:
    slots = list_values(encoded["slots"])
    ids_by_slot = to_list_array(
        list_values(encoded["ids"])[np.argsort(slots, stable=True)], np.bincount(slots)
    )
    batches = []
    for doc_ids, counts, layout in zip(
        layouts["doc_ids"], layouts["n_words"], layouts["layout"], strict=True
    ):
        n_words = counts.values.to_numpy()
        word_tokens = ids_by_slot.take(_unpack_slots(layout.as_py(), n_words.sum()))
        ids = to_list_array(
            word_tokens.flatten(), segment_sums(list_lengths(word_tokens), n_words)
        )
        batches.append(pa.record_batch({"doc_id": doc_ids.values, "ids": ids}))
    return pa.Table.from_batches(batches)

"""Tokenize documents and split them into pieces that fit in a training sequence."""

import re
from collections.abc import Iterator
from functools import partial
from itertools import batched
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from wattmill.llm.batches import (
    chunks,
    list_lengths,
    segment_ids,
    segment_positions,
    segment_sums,
    split_words,
    to_binary_array,
)
from wattmill.llm.corpus import doc_id, sanitized_text
from wattmill.llm.vocabularies import resolve_vocabulary_path

SEQUENCE_LENGTH = 2048
MAX_CACHED_WORDS = 1_000_000

_CHUNK_BYTES = 4 * 2**20
_LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([.,]?)")
_SPACING_PROBE = " Two  words,\tit's 12\r\n\nlines. "


def tokenize_and_split(
    docs: DataFrame,
    tokenizer: str | Path = "word_bpe_49k.json",
    max_length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into pieces of ``max_length`` tokens plus any remainder.

    Args:
        tokenizer: A tokenizer file for the ``tokenizers`` library. Each distinct word is tokenized independently,
            so tokenizers that do not discard whitespace are rejected.

    Returns:
        One row per piece: ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and
        ``ids`` (little-endian unsigned 32-bit integers). A null or empty text yields one piece with only ``end_id``.
    """
    if max_length < 1:
        raise ValueError("max_length must be positive")
    definition = resolve_vocabulary_path(tokenizer).read_text(encoding="utf-8")
    encode = partial(_load_tokenizer(definition).encode, add_special_tokens=False)
    if (
        encode(_SPACING_PROBE).ids
        != encode(_SPACING_PROBE.split(), is_pretokenized=True).ids
    ):
        raise ValueError(
            f"{tokenizer} does not tokenise words independently of the white space between them"
        )
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)
    return docs.select(doc_id(), sanitized_text()).mapInArrow(
        partial(
            _tokenize_batches,
            definition=broadcast_definition,
            max_length=max_length,
            end_id=end_id,
        ),
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


class _WordCache:
    """Per-task cache of token IDs by word, limited to roughly `MAX_CACHED_WORDS` entries.

    A tokenizer spends most of its time tracking offsets during normalization. As a fast path, plain words of Latin
    letters are normalized with a translation table and passed directly to the model. The fast path is only enabled
    if it matches the full tokenizer on a set of probe words.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._spelling = {ord(letter): self._prepared(letter) for letter in _LETTERS}
        self._endings = {
            suffix: self._encode_in_full(suffix) for suffix in ("", ".", ",")
        }
        self._tokenize = tokenizer.model.tokenize
        probes = [
            f"{letters}{suffix}"
            for letters in (_LETTERS, "The")
            for suffix in self._endings
        ]
        if any(
            self._encode_plain(probe) != self._encode_in_full(probe) for probe in probes
        ):
            self._encode = self._encode_in_full
        else:
            self._encode = self._encode_plain

    def ids_of(self, words: pa.Array) -> pa.ListArray:
        indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        cache_misses = np.flatnonzero(indices < 0)
        indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses).cast(pa.string())
        encoded = batched(
            map(self._encode, new_words.to_numpy(zero_copy_only=False)), 500
        )
        ids = pa.concat_arrays(
            [self._ids, *(pa.array(batch, self._ids.type) for batch in encoded)]
        )
        if len(self._words) < MAX_CACHED_WORDS:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(indices)

    def _encode_plain(self, word: str) -> list[int]:
        if match := _PLAIN_WORD.fullmatch(word):
            return [
                token.id for token in self._tokenize(match[1].translate(self._spelling))
            ] + self._endings[match[2]]
        return self._encode_in_full(word)

    def _encode_in_full(self, word: str) -> list[int]:
        return self._tokenizer.encode(word, add_special_tokens=False).ids

    def _prepared(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            letter
            if pre_tokenizer is None
            else "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(letter))
        )


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
    definition: Broadcast,
    max_length: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    cache = None
    for chunk in chunks(batches, _CHUNK_BYTES):
        cache = cache or _WordCache(_load_tokenizer(definition.value))
        words = split_words(chunk["text"])
        tokens = cache.ids_of(words.distinct).take(words.codes)
        n_tokens = segment_sums(list_lengths(tokens), words.counts)
        ids = np.insert(
            tokens.flatten().to_numpy(), np.cumsum(n_tokens), end_id
        ).astype("<u4", copy=False)
        n_pieces = n_tokens // max_length + 1
        doc_indices = segment_ids(n_pieces)
        piece_indices = segment_positions(n_pieces)
        lengths = np.minimum(
            n_tokens[doc_indices] + 1 - piece_indices * max_length, max_length
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * max_length,
                "length": lengths,
                "ids": to_binary_array(ids, lengths),
            }
        )

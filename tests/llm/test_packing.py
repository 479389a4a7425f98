"""Tests that packing preserves all tokens, respects capacity, and approximates sequential best-fit decreasing."""

import bisect
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import assert_same_rows, collect_rows
from tests.llm.texts import EDGE_CASE_ROWS, write_documents, read_document_rows
from wattmill.llm import queries
from wattmill.llm.packing import assemble_sequences, pack_best_fit
from wattmill.llm.pieces import _WordCache, tokenize_and_split
from wattmill.llm.vocabularies import resolve_vocabulary_path
from wattmill.operators.frames import create_literal_frame
from wattmill.session import run_concurrently


def count_best_fit_bins(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def assert_well_packed(packed_rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    assert (
        len(sequence_lengths)
        <= 1.02 * count_best_fit_bins([row.length for row in packed_rows], capacity) + 1
    )


def test_packed_pieces_report_matches_reference(spark, documents, typical, tmp_path):
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path("word_bpe_49k.json")))
    rows = [
        *EDGE_CASE_ROWS,
        *read_document_rows(typical),
        *((-n, "a " * n) for n in (2_047, 2_048, 50_000)),
    ]
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        pieces = enumerate(np.split(ids, range(2_048, len(ids), 2_048)))
        expected += [
            (doc_id, n, n * 2_048, len(piece), zlib.crc32(piece)) for n, piece in pieces
        ]
    report = queries.packed_pieces(spark, write_documents(documents(rows), tmp_path))
    assert report.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    packed_rows = report.collect()
    assert_same_rows([row[:5] for row in packed_rows], expected)
    assert_well_packed(packed_rows, 2_048)


def test_word_cache_matches_tokenizer_ids():
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path("word_bpe_49k.json")))
    cache = _WordCache(tokenizer)
    latin_words = st.text(
        st.characters(min_codepoint=33, max_codepoint=0x17F, categories=["L"]),
        min_size=1,
    )

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.text()
            | st.tuples(latin_words, st.sampled_from(["", ".", ",", "'s"])).map(
                "".join
            ),
            unique=True,
        )
    )
    def assert_ids_match(words):
        assert cache.ids_of(pa.array(words, pa.string())).to_pylist() == [
            tokenizer.encode(word).ids for word in words
        ]

    assert_ids_match()


def test_packing_small_and_equal_length_pieces_is_independent_of_partitioning(spark):
    rng = random.Random(1)
    lengths = [*[1] * 5_000, *[500] * 300, *(rng.randint(1, 1_000) for _ in range(300))]
    pieces = create_literal_frame(
        spark, {"id": "long", "length": "long"}, list(enumerate(lengths))
    )
    single_partition_rows, multi_partition_rows = run_concurrently(
        spark,
        [
            lambda n=n: pack_best_fit(pieces.repartition(n), 1_000).collect()
            for n in (1, 5)
        ],
    )
    assert_well_packed(single_partition_rows, 1_000)
    assert sorted(single_partition_rows) == sorted(multi_partition_rows)
    assert len(single_partition_rows) == len(lengths)


def test_packs_by_best_fit_and_preserves_token_order(spark):
    rows = [
        (n, length, bytes([n]) * length, "clashes")
        for n, length in enumerate([7, 6, 4, 3])
    ]
    pieces = create_literal_frame(
        spark,
        {"doc_id": "long", "length": "long", "ids": "binary", "offset": "string"},
        rows,
    )
    sequences = collect_rows(
        assemble_sequences(pack_best_fit(pieces, 10)).drop("sequence_id")
    )
    assert sorted(sequences) == [
        (b"\0" * 7 + b"\3" * 3, [0, 3], [7, 3]),
        (b"\1" * 6 + b"\2" * 4, [1, 2], [6, 4]),
    ]


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(Exception, match="lengths must be from 1 to 10"):
        pack_best_fit(spark.range(10, 12).toDF("length"), 10)


def test_rejects_whitespace_preserving_tokenizer(documents):
    with pytest.raises(ValueError, match="white space"):
        tokenize_and_split(documents([]), "byte_bpe_50k.json")

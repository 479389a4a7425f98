"""Test that byte-level BPE produces the same token IDs as tiktoken and decodes to the original text."""

from hashlib import sha256

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, get_executed_plan
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    write_documents,
    generate_text,
    read_document_rows,
)
from wattmill.llm import bpe, queries


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks()


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_encode_word_matches_tiktoken(ranks):
    unsplit_encoding = tiktoken.Encoding(
        "unsplit", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}
    )

    @settings(max_examples=500, deadline=None, database=None)
    @given(st.text(min_size=1) | st.text("aelnst .=", min_size=1))
    def check(word):
        assert bpe.encode_word(
            word.encode(), ranks
        ) == unsplit_encoding.encode_ordinary(word)

    check()


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.text("  \n\u00a0as'1.é", max_size=12), min_size=1, max_size=4))
def test_splitting_at_word_boundaries_preserves_pretokenization(texts):
    segments, counts = bpe._split_at_word_boundaries(pa.array(texts))
    segment_iter = iter(segments.to_pylist())
    for text, count in zip(texts, counts, strict=True):
        words = [
            word
            for _ in range(count)
            for word in regex.findall(bpe.SPLIT_PATTERN, next(segment_iter))
        ]
        assert words == regex.findall(bpe.SPLIT_PATTERN, text)


def test_encode_with_small_blocks_matches_tiktoken(documents, ranks, library):
    rows = [*EDGE_CASE_ROWS, *((n, generate_text(20 * n, n)) for n in range(30))]
    encoded_df = bpe.encode(documents(rows), ranks, block_bytes=2_000)
    assert get_executed_plan(encoded_df).count("Exchange ") == 2
    assert_same_rows(
        encoded_df,
        [(doc_id, library.encode_ordinary(text or "")) for doc_id, text in rows],
    )


def test_token_ids_are_shuffled_back_as_typed_columns(documents, ranks):
    plan = get_executed_plan(bpe.encode(documents([(1, "a few words")]), ranks))
    assert regex.search(r"MapInArrow .*slots#\d+, ids#\d+\]", plan)
    assert "parcel#" not in plan


def test_round_trip_report_matches_tiktoken(
    spark, documents, library, typical, tmp_path
):
    rows = [
        *EDGE_CASE_ROWS,
        *read_document_rows(typical)[:200],
        (-10, generate_text(60_000, 1)),
        (-11, "ab" * 10_000),
    ]

    def get_expected_values(text):
        ids = library.encode_ordinary(text)
        return (
            len(ids),
            sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    report_df = queries.bpe_round_trip(
        spark, write_documents(documents(rows), tmp_path)
    )
    assert report_df.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert_same_rows(
        report_df, [(doc_id, *get_expected_values(text or "")) for doc_id, text in rows]
    )


def test_decode_handles_null_empty_and_invalid_ids(spark, ranks):
    encoded_df = spark.sql(
        "VALUES (1, NULL), (2, array()), (3, array(64, -7, NULL, 65)) AS t(position, ids)"
    )
    assert_same_rows(
        bpe.decode(encoded_df, ranks), [(1, b""), (2, b""), (3, "a��b".encode())]
    )


def test_encode_handles_null_and_empty_text(documents, ranks):
    assert_same_rows(
        bpe.encode(documents([(1, None), (2, "")]), ranks), [(1, []), (2, [])]
    )


def test_rejects_vocabulary_with_missing_bytes(documents):
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.encode(documents([]), {b"a": 0})

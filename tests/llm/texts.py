"""Synthetic text helpers and edge-case rows that every operator must handle."""

import random
import re

import pyarrow.parquet as pq

EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (None, "a row without an id"),
    (None, None),
    (-4, "the same row twice"),
    (-4, "the same row twice"),
    (-4, "the same id with another text"),
    (
        -5,
        "İstanbul ΟΔΟΣ K 日本語 👩‍👩‍👧 é non-breaking it's 1,000\x00\x1c  \n\n x　<|endoftext|>",
    ),
]


def generate_text(n_words: int, seed: int, vocab_size: int = 5_000) -> str:
    """Generate alphabetic words with a long-tailed frequency distribution, averaging about 12 words per line."""
    rng = random.Random(seed)
    word_ids = (int(vocab_size ** rng.random()) for _ in range(n_words))
    words = (
        str(word_id).translate(str.maketrans("0123456789", "ntseirlomu"))
        for word_id in word_ids
    )
    return "".join(
        word + ("\n" if rng.random() < 0.08 else " ") for word in words
    ).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def read_document_rows(data_dir: str, *extra_columns: str) -> list[tuple]:
    """Read (doc_id, text, *extra_columns) tuples from the documents table in `data_dir`."""
    table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text", *extra_columns]
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def format_spans(spans) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def write_documents(docs, data_dir) -> str:
    """Write `docs` to documents.parquet in `data_dir` and return the directory path."""
    docs.write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)

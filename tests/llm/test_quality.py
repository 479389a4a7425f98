"""Test quality metrics against reference counts, and boilerplate removal against hand-computed examples."""

from collections import Counter

from tests.helpers import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    write_documents,
    generate_text,
    read_document_rows,
    split_words,
)
from wattmill.llm import queries
from wattmill.llm.quality import assess_quality, clean_documents


def measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len({*lines}),
        n_repeated,
        failed,
    )


def make_single_line_text(n_words, seed):
    return generate_text(n_words, seed).replace("\n", " ")


def test_quality_report_matches_reference(spark, documents, typical, tmp_path):
    edge_case_texts = [
        "a a a",
        "a a a a",
        "a b c\n\n\na b c\na b c \n \n <#>",
        "x y",
        "z x y z",
        generate_text(400_000, 1),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *read_document_rows(typical, "source"),
        *enumerate(edge_case_texts, 10**6),
    ]
    results = queries.quality_verdicts(
        spark, write_documents(documents(rows), tmp_path)
    ).collect()
    assert_same_rows(
        [row[:7] for row in results], [(row[0], *measures(row[1])) for row in rows]
    )
    assert not any(row.kept for row in results if row.base_failed)
    assert sum(not row.kept for row in results if not row.base_failed) <= 5


def test_removes_per_host_boilerplate_and_drops_mostly_boilerplate_documents(documents):
    menu = make_single_line_text(70, 0)
    bodies = [make_single_line_text(80, n) for n in range(1, 8)]
    site_pages = [
        (n, f"{menu}\n{body}\n\n  Page {n * 11} OF 99", "site")
        for n, body in enumerate(bodies)
    ]
    boilerplate_page = (10, f"{menu.upper()}\n{make_single_line_text(20, 9)}", "site")
    below_threshold_pages = [
        (20 + n, f"{menu}\n{body}\n{make_single_line_text(200, 20 + n)}\n{menu}", None)
        for n, body in enumerate(bodies[:5])
    ]
    duplicate_pages = [
        (30 + n // 2, make_single_line_text(60, 30), "site") for n in range(20)
    ]
    docs = documents(
        [
            *EDGE_CASE_ROWS,
            *site_pages,
            boilerplate_page,
            *below_threshold_pages,
            *duplicate_pages,
        ]
    )

    cleaned = clean_documents(docs)
    assert cleaned.dtypes == docs.dtypes
    expected = [
        *((n, f"{body}\n") for n, body in enumerate(bodies)),
        *below_threshold_pages,
        *duplicate_pages,
    ]
    assert_same_rows(
        cleaned.select("doc_id", "text", "n_chars", "kept"),
        [(*row[:2], len(row[1]), "extra") for row in expected],
    )


def test_removes_frequent_lines_on_large_host_regardless_of_document_fraction(
    documents,
):
    passage = make_single_line_text(70, 0)
    footer = make_single_line_text(8, 1)
    quote = make_single_line_text(8, 2)
    bodies = [make_single_line_text(60, 10 + n) for n in range(301)]
    shared_lines = [passage] * 200 + [footer] * 51 + [quote] * 50
    pages = [
        (n, f"{body}\n{shared_lines[n]}", "large") for n, body in enumerate(bodies)
    ]
    boilerplate_page = (500, f"{passage}\nlittle else", "large")
    short_pages = [
        (n, make_single_line_text(8, n), "large") for n in range(1_000, 13_000)
    ]
    docs = documents([*pages, boilerplate_page, *short_pages])

    assert [
        row.doc_id for row in assess_quality(docs).filter("depleted").collect()
    ] == [500]
    expected = [*enumerate(bodies[:251]), *(page[:2] for page in pages[251:])]
    assert_same_rows(clean_documents(docs).select("doc_id", "text"), expected)

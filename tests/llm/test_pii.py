"""Test PII patterns against a reference regex search, and the model against brute force and held-out sentences.

All names, addresses and numbers in this file are synthetic.
"""

import itertools
import re
from hashlib import sha256

import numpy as np
import pytest

from tests.helpers import assert_same_rows, get_executed_plan, collect_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    write_documents,
    format_spans,
    generate_text,
    read_document_rows,
)
from wattmill.llm import pii, queries, span_crf
from wattmill.llm.pii_examples import generate_synthetic_examples
from wattmill.llm.span_crf import Segment, SpanModel

EDGE_CASE_TEXTS = [
    "a@b.c_d@e.f and x@y and @@ü@a.b.",
    "😀 1.2.3.4.5.6.7.8 256.1.1.1 0000001.02.3.255\n999.1.2.3.4",
    "4111 1111 1111 1111, 4111-1111-1111-1112, 4111 1111 1111 1111 1111 1",
    "+1 (415) 555-0199 or +49 30 1234 or +378282246310005\r\n+1.212.55.50.199",
]


def find_reference_spans(text):
    def passes_luhn(digits):
        return (
            sum(
                d if i % 2 == 0 else d * 2 - 9 * (d > 4)
                for i, d in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    def extract_digits(match):
        return [int(c) for c in match if c.isdigit()]

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda m: all(int(octet) <= 255 for octet in m.split(".")),
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda m: 14 <= len(extract_digits(m)) <= 19
            and passes_luhn(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda m: 10 <= len(extract_digits(m)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def enumerate_labellings(model, segments):
    """Yield (score, spans) for every non-overlapping labelling of the segments."""
    scores = model.scores(segments)
    for states in itertools.product(range(len(model.labels) + 1), repeat=len(segments)):
        selected = sorted(
            (*segments[n][:2], state, scores[n, state - 1])
            for n, state in enumerate(states)
            if state
        )
        if all(left[1] <= right[0] for left, right in itertools.pairwise(selected)):
            path, prev_end = [0], -1
            for start, end, state, _ in selected:
                path, prev_end = [*path, *[0] * (start > prev_end), state], end
            transition_score = sum(
                model.transitions[transition]
                for transition in itertools.pairwise([*path, 0])
            )
            yield transition_score + sum(span[3] for span in selected), [
                (a, b, model.labels[state - 1]) for a, b, state, _ in selected
            ]


def make_random_case(seed):
    rng = np.random.default_rng(seed)
    spans = rng.permutation(list(itertools.combinations(range(5), 2)))[:6].tolist()
    transitions = rng.normal(size=(3, 3))
    transitions[0, 0] = 0
    model = SpanModel(
        ("a", "b"),
        {str(n): n for n in range(6)},
        rng.normal(size=(6, 2)) * 3,
        transitions,
    )
    return model, [
        Segment(start, end, [str(n)]) for n, (start, end) in enumerate(spans)
    ]


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_finds_highest_scoring_labelling(seed):
    model, segments = make_random_case(seed)
    assert (
        model.best_labelling(segments) == max(enumerate_labellings(model, segments))[1]
    )


@pytest.mark.parametrize("seed", range(3))
def test_expected_counts_match_log_partition_gradient(seed):
    model, segments = make_random_case(seed)
    lattice = span_crf._Lattice([(segments, {(8, 9): "a", (9, 10): "b"})])

    def compute_log_partition():
        return np.logaddexp.reduce(
            [score for score, _ in enumerate_labellings(model, segments)]
        )

    parameters = (model.weights, model.transitions)
    baseline = compute_log_partition()
    for values, expected in zip(
        parameters, lattice.expected_counts(*parameters), strict=True
    ):
        for index in list(np.ndindex(values.shape))[1:]:
            values[index] += 1e-6
            assert (compute_log_partition() - baseline) / 1e-6 == pytest.approx(
                expected[index], abs=1e-4
            )
            values[index] -= 1e-6


def test_model_precision_and_recall_on_held_out_sentences():
    expected, predicted = set(), set()
    for n, (sentence, spans) in enumerate(generate_synthetic_examples(600, seed=99)):
        expected |= {(n, *span) for span in spans}
        predicted |= {
            (n, *span)
            for span in pii.find_line_spans(sentence, pii.default_model())
            if span[0] not in pii.PATTERNS
        }
    assert len(expected & predicted) / len(predicted) > 0.95
    assert len(expected & predicted) / len(expected) > 0.9


@pytest.mark.parametrize(
    ("sentence", "expected"),
    [
        (
            "Please ask Dr. Okafor or Maria Lopez about it.",
            [("person", "Okafor"), ("person", "Maria Lopez")],
        ),
        (
            "Our flat is at 221 Baker Street, next to the park.",
            [("address", "221 Baker Street")],
        ),
        (
            "She was born on 3 March 1984; SSN 000-12-3456.",
            [("birth_date", "3 March 1984"), ("national_id", "000-12-3456")],
        ),
        ("You can ring (415) 555-0199 after five.", [("telephone", "(415) 555-0199")]),
        ("The United Nations met in New York on 12 March 2020 with 193 members.", []),
        ("Upgrade to version 2.4.1, see order 1234567812345678.", []),
        ("St " * 40, []),
    ],
)
def test_detected_spans_match_hand_labelled_sentences(sentence, expected):
    assert [
        (kind, sentence[start:end])
        for kind, start, end in pii.find_line_spans(sentence, pii.default_model())
    ] == expected


def test_report_includes_all_regex_matches_and_does_not_flag_clean_texts(
    spark, documents, typical, tmp_path
):
    rows = [
        *EDGE_CASE_ROWS,
        *read_document_rows(typical),
        *enumerate(EDGE_CASE_TEXTS, 10**6),
        (-10, f"{generate_text(50_000, 1)} a@b.co"),
    ]
    report = queries.personal_data(spark, write_documents(documents(rows), tmp_path))
    assert "Exchange" not in get_executed_plan(report)
    expected = []
    for doc_id, text in rows:
        spans = find_reference_spans(text or "")
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        expected.append(
            (doc_id, *counts, sha256(format_spans(spans).encode()).hexdigest())
        )
    results = collect_rows(report)
    texts_by_id = dict(rows)
    assert_same_rows([row[:6] for row in results], expected)
    assert all(re.search("[0-9@]", texts_by_id[row[0]]) for row in results if row[6])


def test_long_character_runs_are_scanned_in_linear_time():
    assert (
        pii.find_line_spans(
            f"{'a' * 300_000} @ {'7' * 300_000}.1.1.1", pii.default_model()
        )
        == []
    )


def test_model_fitted_on_labelled_rows_masks_custom_entity_type(spark, documents):
    training_rows = [
        (f"{prefix} {n} waits", [("badge", 6, 9)] * (prefix == "badge"))
        for n in range(100, 130)
        for prefix in ("badge", "train")
    ]
    model = pii.fit_model(
        spark.createDataFrame(
            training_rows,
            "text string, spans array<struct<kind: string, start: int, end: int>>",
        )
    )
    docs = documents([(1, "é badge 777 waits\ntrain 777 waits for a@b.co"), (2, None)])
    masked = pii.mask_pii(docs, "#", model)
    assert masked.dtypes == docs.dtypes
    expected = "é badge # waits\ntrain 777 waits for #"
    assert_same_rows(
        masked.select("text", "n_chars"), [(expected, len(expected)), (None, None)]
    )


def test_masks_uppercase_and_non_ascii_names(documents):
    name_cases = [
        ("Name: ", "JOHN SMITH"),
        ("my name is ", "Łukasz Nowak"),
        ("меня зовут ", "Иван Петров"),
        ("Όνομα: ", "Νίκος Παπαδόπουλος"),
        ("ask Dr. ", "Żak"),
        ("my name is ", "E\u0301mile Dvor\u030ca\u0301k"),
    ]
    clean_texts = [
        "THE SOFTWARE IS PROVIDED AS IS",
        "the name of the game",
        "Ж" * 300_000,
    ]
    docs = documents(enumerate([*map("".join, name_cases), *clean_texts]))
    expected = [*(f"{prefix}#" for prefix, _ in name_cases), *clean_texts]
    assert_same_rows(
        pii.mask_pii(docs, "#").select("doc_id", "text"), list(enumerate(expected))
    )


@pytest.mark.parametrize(
    ("before", "name"),
    [
        ("ask ", "JOHN SMITH"),
        ("это ", "Иван Петров"),
        ("name is ", "john smith"),
        ("氏名：", "山田 太郎"),
    ],
)
def test_model_learns_names_in_any_case_and_script(before, name):
    line = before + name
    spans = [("person", len(before), len(before + name))]
    assert pii.find_line_spans(line, pii.fit_on_examples([(line, spans)] * 10)) == spans

"""Detect PII with regular expressions and a semi-Markov conditional random field, without a shuffle.

The patterns match well-formed email addresses, IPv4 addresses, card numbers and international phone numbers. The
model labels the remaining text, adding entities identifiable only by context or overall shape: names, street
addresses, birth dates, local phone numbers, account and ID numbers, IPv6 and spelled-out email addresses.
"""

import re
from collections.abc import Iterable, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, size, struct, when, xxhash64

from wattmill.llm import span_crf
from wattmill.llm.batches import list_lengths, segment_offsets, segment_ids
from wattmill.llm.corpus import doc_id, sanitized_text, replace_text
from wattmill.llm.pii_examples import generate_synthetic_examples
from wattmill.llm.pii_features import (
    TRIGGER_PATTERN,
    generate_candidate_segments,
    passes_luhn,
)
from wattmill.llm.span_crf import SpanModel
from wattmill.llm.spans import mask_spans

MAX_EXAMPLES = 20_000
DEFAULT_EXAMPLES = 1_500

Span = tuple[str, int, int]
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in text.split(".")
    )


def _is_card(text: str) -> bool:
    return 14 <= len(digits := _extract_digits(text)) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 10 <= len(_extract_digits(text)) <= 15


# The pattern and match validator for each PII type. The lookbehinds do not affect the matches: they only stop the
# search from restarting at every character of a long run, which would take quadratic time.
PATTERNS = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
        ),
        bool,
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip),
    "card": (re.compile(r"[0-9](?:[\x20-]?[0-9])+"), _is_card),
    "phone": (re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), _is_phone),
}


def detect_pii(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Detect PII spans in each document, using `default_model` if no model is given.

    Spans from different patterns may overlap. Model spans never overlap another span or cross a line break.

    Returns:
        One row per input row: ``doc_id`` and ``spans``, an array of ``kind``, ``start`` and ``end`` (code points,
        end exclusive), sorted by start and then in the order of `PATTERNS`. It is empty for a null or empty text.
    """
    return docs.select(
        doc_id(),
        _detect_spans(sanitized_text(), model or default_model()).alias("spans"),
    )


def mask_pii(
    docs: DataFrame, mask: str = "[PERSONAL]", model: SpanModel | None = None
) -> DataFrame:
    """Replace the spans that `detect_pii` reports with ``mask``, preserving all rows and columns."""
    text_df = docs.select(struct("*").alias("row"), sanitized_text())
    spans_df = text_df.withColumn(
        "spans", _detect_spans(col("text"), model or default_model())
    )
    return replace_text(
        spans_df, when(size("spans") > 0, mask_spans(col("text"), col("spans"), mask))
    )


def fit_model(labelled_df: DataFrame, max_examples: int = MAX_EXAMPLES) -> SpanModel:
    """Fit a model on at most ``max_examples`` rows, each a line of ``text`` with its ground-truth ``spans``."""
    sample_df = (
        labelled_df.select(sanitized_text(), "spans")
        .orderBy(xxhash64("text"))
        .limit(max_examples)
    )
    return fit_on_examples(
        (text, [(span.kind, span.start, span.end) for span in spans or ()])
        for text, spans in sample_df.collect()
    )


@cache
def default_model() -> SpanModel:
    """Return a model fitted on synthetic sentences. Prefer `fit_model` when labelled corpus text is available."""
    return fit_on_examples(generate_synthetic_examples(DEFAULT_EXAMPLES))


def fit_on_examples(examples: Iterable[tuple[str, Sequence[Span]]]) -> SpanModel:
    """Fit a model on lines and their ground-truth spans."""
    return span_crf.train(
        [
            (
                [*generate_candidate_segments(line)],
                {(start, end): kind for kind, start, end in spans},
            )
            for line, spans in examples
        ]
    )


def find_line_spans(line: str, model: SpanModel) -> list[Span]:
    """Return the pattern matches in a line, plus the spans the model predicts in the remaining text."""
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in pattern.finditer(line)
        if is_valid(match[0])
    ]
    segments = generate_candidate_segments(
        line, [(start, end) for _, start, end in spans]
    )
    spans += [(kind, start, end) for start, end, kind in model.best_labelling(segments)]
    return sorted(spans, key=lambda span: span[1])


def _detect_spans(text: Column, model: SpanModel) -> Column:
    @arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def detect_spans_udf(texts: pa.Array) -> pa.Array:
        lines_by_doc = pc.split_pattern(texts, "\n")
        lines = pc.list_flatten(lines_by_doc)
        n_lines = list_lengths(lines_by_doc)
        doc_indices = segment_ids(n_lines)
        line_starts = segment_offsets(pc.utf8_length(lines).to_numpy() + 1)
        offsets = line_starts[:-1] - line_starts[segment_offsets(n_lines)[doc_indices]]
        spans_by_doc = [[] for _ in range(len(texts))]
        for i in np.flatnonzero(pc.match_substring_regex(lines, TRIGGER_PATTERN)):
            spans = find_line_spans(lines[i].as_py(), model)
            spans_by_doc[doc_indices[i]] += [
                (kind, start + offsets[i], end + offsets[i])
                for kind, start, end in spans
            ]
        return pa.array(spans_by_doc, _SPANS_TYPE)

    return detect_spans_udf(text)

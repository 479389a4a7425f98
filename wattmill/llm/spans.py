"""Column expressions that find, format and mask text spans, evaluated entirely in the JVM."""

import json
import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_max,
    coalesce,
    concat_ws,
    from_json,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    substr,
    transform,
    when,
    zip_with,
)

from wattmill.operators.frames import struct_of


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, which can use it inside lambdas without recomputing it."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def typed_literal(value: object, data_type: str) -> Column:
    """Convert nested lists and dicts to a single literal of type ``data_type``."""
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the cumulative sum, or another associative scan, of an array without nulls.

    The stride doubles in each pass. Appending to an array in one `aggregate` would take quadratic time.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: coalesce(combine(get(acc, i - stride), x), x)
        )

    def scan(array: Column) -> Column:
        passes = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(
            transform(passes, lambda i: F.pow(lit(2), i).cast("int")), array, scan_step
        )

    return let(values, scan)


def matches(
    text: Column, pattern: Column, length_fn: Callable[[Column], Column] = length
) -> Column:
    """Return the leftmost non-overlapping matches of a pattern, as structs of ``start``, ``end`` and ``match``.

    Offsets are in code points unless ``length_fn`` measures strings in another unit. The pattern must
    not match the empty string.
    """

    def add_offsets(found: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(found))
        ends = prefix_scan(
            zip_with(gaps, found, lambda gap, match: length_fn(gap) + length_fn(match))
        )
        return zip_with(
            found,
            ends,
            lambda match, end: struct_of(
                start=end - length_fn(match), end=end, match=match
            ),
        )

    return let(regexp_extract_all(text, pattern, 0), add_offsets)


def listing(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each span with ``mask``. Spans must be sorted by start; overlapping or adjacent spans share one mask."""

    def apply_mask(max_ends: Column) -> Column:
        def text_before(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            return when(
                (i == 0) | (span.start > prev_end),
                substr(text, prev_end + 1, span.start - prev_end),
            )

        suffix = substr(text, coalesce(array_max(max_ends), lit(0)) + 1)
        return array_join(array_append(transform(spans, text_before), suffix), mask)

    return let(
        prefix_scan(transform(spans, lambda span: span.end), greatest), apply_mask
    )

"""Field-level validation rules, shared by the quality gate and the quality reports."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import isnull

from wattmill.feeds import Feed

_INTEGER_TYPES = ("smallint", "int", "bigint")


class Rule(NamedTuple):
    """A validation rule for one field. ``fault`` is the file's rejection reason if any row violates the rule."""

    name: str
    fault: str
    field: str
    is_broken: Callable[[Column], Column]


def required_rules(feed: Feed) -> list[Rule]:
    """Return not-null rules for the feed's required fields."""
    return [Rule("required", "null_value", name, isnull) for name in feed.required]


def bound_rules(feed: Feed) -> list[Rule]:
    """Return range checks for the feed's measures. Bounds are inclusive and nulls pass."""
    return [
        Rule(rule_name, "out_of_range", name, partial(is_out_of_range, bound=bound))
        for name, (low, high) in feed.bounds.items()
        for rule_name, is_out_of_range, bound in (
            ("below", _is_below, low),
            ("above", _is_above, high),
        )
        if bound is not None
    ]


def table_rules(feed: Feed, area_names: Sequence[str]) -> list[Rule]:
    """Return the fact table's additional constraints: known areas, non-null measures and no integer overflow."""
    rules = []
    if "area_id" in feed.table.columns:
        rules.append(
            Rule(
                "unknown_area",
                "unknown_area",
                "area_name",
                partial(_is_not_allowed, names=area_names),
            )
        )
    for name in feed.measures:
        if name not in feed.optional:
            rules.append(Rule("not_null", "constraint", name, isnull))
        if (data_type := feed.table.columns.get(name)) in _INTEGER_TYPES:
            rules.append(
                Rule(
                    "overflow",
                    "constraint",
                    name,
                    partial(_overflows, data_type=data_type),
                )
            )
    return rules


def _is_below(value: Column, bound: float) -> Column:
    return value < bound


def _is_above(value: Column, bound: float) -> Column:
    return value > bound


def _is_not_allowed(value: Column, names: Sequence[str]) -> Column:
    return value.isNull() | ~value.isin(list(names))


def _overflows(value: Column, data_type: str) -> Column:
    return value.isNotNull() & value.try_cast(data_type).isNull()

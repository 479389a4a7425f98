"""JSON serialization of feed declarations for warehouse storage and CLI input."""

import json
from dataclasses import asdict
from functools import cache

from wattmill.feeds import AssetSpec, Feed, Header, Market, Retention, ColumnRole
from wattmill.schema import FACT_TABLES, Fact


def feed_to_json(feed: Feed) -> str:
    """Serialize a full feed declaration to JSON. Identical declarations produce identical strings."""
    return json.dumps(asdict(feed), default=lambda role: role.name, ensure_ascii=False)


@cache
def feed_from_json(text: str) -> Feed:
    """Parse a feed declaration from JSON. Fields with defaults may be omitted."""
    parsers = {
        "table": _parse_fact,
        "headers": lambda headers: tuple(
            Header(text, ColumnRole[role], *name) for text, role, *name in headers
        ),
        "bounds": _lists_to_tuples,
        "market": lambda market: Market(*market),
        "asset": lambda asset: AssetSpec(**_lists_to_tuples(asset)),
        "retention": lambda retention: Retention(**retention),
    }
    try:
        members = _lists_to_tuples(json.loads(text))
        return Feed(
            **members
            | {
                name: parse(members[name])
                for name, parse in parsers.items()
                if members.get(name)
            }
        )
    except (KeyError, TypeError) as error:
        raise ValueError(f"not a feed declaration: {error}") from error


def _parse_fact(members: dict) -> Fact:
    parsed_fact = Fact(**_lists_to_tuples(members))
    return next(
        (fact for fact in FACT_TABLES if asdict(fact) == asdict(parsed_fact)),
        parsed_fact,
    )


def _lists_to_tuples(members: dict) -> dict:
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in members.items()
    }

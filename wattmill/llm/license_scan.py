"""License detection with ordered signature rules, using only DataFrame functions and no shuffle.

Each text is tokenized into words, and a keyword prefilter selects the few rules that could match. Those rules run
as regular expressions, and overlapping detections are then resolved: "GNU Lesser General Public License" is not
also reported as "General Public License", and "not in the public domain" is not reported as a license.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from importlib import resources
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_max,
    coalesce,
    concat,
    exists,
    flatten,
    get,
    greatest,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    transform,
    translate,
    when,
)

from wattmill.llm.corpus import doc_id, sanitized_text
from wattmill.llm.spans import typed_literal, let, matches, prefix_scan
from wattmill.operators.frames import struct_of, with_struct_fields

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NO_LICENSE = "-"

# Literal phrases and their labels. Every occurrence is reported, regardless of rule matches.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Regex expansions for the angle-bracket macros in a rule file.
PATTERN_MACROS = {
    "<license>": "licen[cs]e",
    "<v>": "(?:version |ver |v ?)?",
    "<later>": "(?:of the licen[cs]e )?or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?",
    "<under>": (
        "(?:licen[cs]ed|released|distributed|published|available|provided) under (?:the terms of )?(?:the |an? )?"
    ),
    "<fsf>": "(?:as published by the free software foundation )?(?:either )?",
    "<nc>": "non ?commercial",
    "<sa>": "share ?alike",
    "<nd>": "no ?deriv(?:s|atives|ative works)",
}

_RULES_TYPE = "map<string, array<struct<rank: int, label: string, priority: int, pattern: string>>>"


class LicenseRule(NamedTuple):
    """A rule for detecting a license.

    Attributes:
        label: Label reported for a match. `NO_LICENSE` marks a phrase that only suppresses other matches.
        priority: Confidence, from 0 to 100, that a matching text is under the license.
        keyword: A word that every match contains.
        pattern: A regular expression over whole lowercase words joined by single spaces.
    """

    label: str
    priority: int
    keyword: str
    pattern: str


def parse_rules(rules_text: str) -> list[LicenseRule]:
    """Parse ``label keyword pattern`` lines, taking priorities from section headers such as ``[priority 80]``."""
    rules, priority = [], 0
    for line in map(str.strip, rules_text.splitlines()):
        if line.startswith("[priority "):
            priority = int(line.removeprefix("[priority ").removesuffix("]"))
        elif line and not line.startswith("#"):
            label, keyword, pattern = line.split(maxsplit=2)
            for macro, expansion in PATTERN_MACROS.items():
                pattern = pattern.replace(macro, expansion)
            rules.append(LicenseRule(label, priority, keyword, pattern))
    return rules


def load_default_rules() -> list[LicenseRule]:
    """Load the bundled rules from ``license_rules.txt``."""
    return parse_rules(
        resources.files(__package__)
        .joinpath("license_rules.txt")
        .read_text(encoding="utf-8")
    )


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[LicenseRule] | None = None,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Find the license statements in each text.

    Only A to Z are lowercased. Words are split on any non-alphanumeric ASCII character, so line breaks, comment
    markers and punctuation are ignored. A detection contained in another is suppressed. Any remaining detection
    that overlaps a higher-ranked one is also suppressed, ranking by highest priority and then by rule order.

    Returns:
        One row per input row: ``doc_id``; ``n_words``; ``phrases`` and ``detections``, arrays of ``label``,
        ``start``, ``end`` (zero-based word offsets, end exclusive) and ``priority``; and ``score``, the highest
        detection priority as a fraction. A null or empty text has no words, empty arrays and a score of 0.
    """
    ranked_rules = sorted(
        load_default_rules() if rules is None else rules,
        key=lambda rule: -rule.priority,
    )
    phrase_rules = [
        LicenseRule(label, 0, max(phrase.split(), key=len), phrase)
        for phrase, label in phrases.items()
    ]
    keywords = typed_literal(
        sorted({rule.keyword for rule in (*ranked_rules, *phrase_rules)}),
        "array<string>",
    )

    # Unicode lowercasing is much faster than translating A to Z. It finds the same words and misses no keywords.
    prefilter = let(
        _words(lower("text")),
        lambda words: struct_of(
            n_words=size(words).cast("bigint"),
            keywords=array_intersect(words, keywords),
        ),
    )
    docs_with_keywords = with_struct_fields(
        docs.select(doc_id(), sanitized_text()), prefilter
    )
    exact_words = _words(translate("text", ascii_uppercase, ascii_lowercase))
    normalized_text = when(
        size("keywords") > 0, concat(lit(" "), array_join(exact_words, " "))
    )
    scan_result = let(
        normalized_text,
        lambda text: struct_of(
            phrases=_format_matches(_match_rules(text, phrase_rules)),
            detections=_format_matches(
                _resolve_overlaps(_match_rules(text, ranked_rules))
            ),
        ),
    )
    max_priority = array_max(
        transform("detections", lambda detection: detection.priority)
    )
    return with_struct_fields(docs_with_keywords, scan_result).select(
        "doc_id",
        "n_words",
        "phrases",
        "detections",
        coalesce(max_priority / 100, lit(0.0)).alias("score"),
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def _count_spaces(text: Column) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(" ")))


def _match_rules(normalized_text: Column, rules: Sequence[LicenseRule]) -> Column:
    """Apply the rules selected by the row's ``keywords`` to text in which each word is preceded by one space.

    Matches are sorted by start, then descending length, then rank, so each comes after all matches that contain it.
    """
    rules_by_keyword = defaultdict(list)
    for rank, rule in enumerate(rules):
        pattern = f" (?:{rule.pattern})(?![^ ])"
        rules_by_keyword[rule.keyword].append(
            {
                "rank": rank,
                "label": rule.label,
                "priority": rule.priority,
                "pattern": pattern,
            }
        )
    rule_lookup = typed_literal(rules_by_keyword, _RULES_TYPE)

    def apply_rule(rule: Column) -> Column:
        return transform(
            matches(normalized_text, rule.pattern, _count_spaces),
            lambda hit: struct_of(
                start=hit.start,
                shortness=-hit.end,
                rank=rule.rank,
                end=hit.end,
                label=rule.label,
                priority=rule.priority,
            ),
        )

    candidate_rules = flatten(
        transform("keywords", lambda keyword: coalesce(rule_lookup[keyword], array()))
    )
    return sort_array(flatten(transform(candidate_rules, apply_rule)))


def _resolve_overlaps(detections: Column) -> Column:
    def drop_contained(hits: Column) -> Column:
        running_max_end = prefix_scan(transform(hits, lambda hit: hit.end), greatest)
        return let(
            running_max_end,
            lambda ends: F.filter(
                hits, lambda hit, index: (index == 0) | (hit.end > get(ends, index - 1))
            ),
        )

    def drop_outranked(hits: Column) -> Column:
        def is_top_ranked(hit: Column, index: Column) -> Column:
            # Starts and ends are now strictly increasing, so overlapping hits are fewer than ``width`` positions away.
            width = hit.end - hit.start
            neighbors = F.slice(
                hits, greatest(index + 1 - width, lit(1)), 2 * width + 1
            )
            return ~exists(
                neighbors,
                lambda other: (other.rank < hit.rank)
                & (other.start < hit.end)
                & (hit.start < other.end),
            )

        return F.filter(hits, is_top_ranked)

    return F.filter(
        let(let(detections, drop_contained), drop_outranked),
        lambda hit: hit.label != NO_LICENSE,
    )


def _format_matches(hits: Column) -> Column:
    return transform(
        hits,
        lambda hit: struct_of(
            label=hit.label, start=hit.start, end=hit.end, priority=hit.priority
        ),
    )

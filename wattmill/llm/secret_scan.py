"""Detect credentials by pairing their components, using only DataFrame functions.

A 40-character alphanumeric string or ``user=alice`` is inconclusive alone, but together they indicate a credential.
Each text is scanned for identifiers, secrets and endpoints. Strong matches are always reported. A weak match is
reported only if it has a complementary match in the same scope (paragraph, INI section or YAML document). Matches
from the same provider are paired across the whole scope. Generic matches are weaker evidence, so an interval join
pairs them only with nearby matches. Detection shuffles only match offsets, never the text or the secret values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    contains,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    lit,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_like,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from wattmill.llm.corpus import row_key, sanitized_text, replace_text
from wattmill.llm.secret_rules import (
    ANY_PROVIDER,
    MARKER_PATTERN,
    CREDENTIAL_RULES,
    SECRET,
    CredentialRule,
)
from wattmill.llm.spans import typed_literal, let, mask_spans, matches, prefix_scan
from wattmill.llm.staging import stage
from wattmill.operators.frames import struct_of, with_struct_fields

MAX_LINK_DISTANCE = 300
SCOPE_BOUNDARY = r"\n(?=[ \t\r]*+\n|\[[^\]\n]{1,200}\][ \t\r]*+\n|---[ \t\r]*+\n)"

_RULES_TYPE = (
    "array<struct<rank: int, kind: string, role: string, provider: string, weak: boolean,"
    " hint: string, pattern: string, check: string, marked: boolean>>"
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[CredentialRule] = CREDENTIAL_RULES,
    reach: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Find the spans of credential components in each document.

    A secret pairs with an identifier or an endpoint, and vice versa. Both matches must share a scope and must not
    overlap. Matches from the same named provider may be any distance apart; if either uses `ANY_PROVIDER`, the
    maximum distance is ``reach`` code points. Two weak matches can confirm each other.

    Returns:
        One row per input row: ``doc_id``, ``row_key`` and ``spans``, an array of ``kind``, ``start`` and ``end``
        (code points, end exclusive), sorted by start and then in the order of ``rules``. The array is empty if the
        text is null, empty or has no findings.
    """
    if reach < 1:
        raise ValueError("reach must be positive")
    rule_table = typed_literal(
        [{"rank": rank, **rule._asdict()} for rank, rule in enumerate(rules)],
        _RULES_TYPE,
    )
    texts = docs.select(inline(array(struct(row_key(), sanitized_text()))))
    with_candidates = with_struct_fields(
        texts, struct_of(found=_find_candidates(col("text"), rule_table))
    )
    scoped_candidates = _with_scopes(col("text"), col("found"))
    scanned = stage(
        with_candidates.select(
            "row_key",
            monotonically_increasing_id().alias("row"),
            scoped_candidates.alias("found"),
        )
    )

    candidates = scanned.select("row", inline("found")).withColumn(
        "part", rule_table[col("rank")]
    )
    candidates = candidates.select("*", "part.role", "part.provider", "part.weak").drop(
        "part"
    )
    paired = _find_paired_in_scope(candidates).unionByName(
        _find_paired_nearby(candidates, reach)
    )
    paired_by_row = paired.groupBy("row").agg(
        collect_set(struct("start", "rank", "end", "scope")).alias("linked")
    )
    strong_matches = F.filter("found", lambda match: ~rule_table[match.rank].weak)
    findings = sort_array(concat(strong_matches, coalesce("linked", array())))
    spans = transform(
        findings,
        lambda match: struct_of(
            kind=rule_table[match.rank].kind, start=match.start, end=match.end
        ),
    )
    return scanned.join(paired_by_row, "row", "left").select(
        "row_key.doc_id", "row_key", spans.alias("spans")
    )


def redact_secrets(
    docs: DataFrame,
    mask: str = "[REDACTED]",
    rules: Sequence[CredentialRule] = CREDENTIAL_RULES,
) -> DataFrame:
    """Replace the spans reported by `find_secrets` with ``mask``, preserving all rows and columns."""
    findings = (
        find_secrets(docs, rules)
        .filter(size("spans") > 0)
        .select("row_key", "spans")
        .distinct()
    )
    joined = docs.select(row_key(), struct("*").alias("row")).join(
        findings.hint("shuffle_hash"), "row_key", "left"
    )
    redacted = let(
        make_valid_utf8("row.text"), lambda text: mask_spans(text, col("spans"), mask)
    )
    return replace_text(joined, when(col("spans").isNotNull(), redacted))


def _find_candidates(text: Column, rule_table: Column) -> Column:
    """Return the ``start``, ``rank`` (rule index) and ``end`` of each match that passes its rule's validation check."""

    def find_spans(rule: Column) -> Column:
        valid_matches = F.filter(
            matches(text, rule.pattern),
            lambda span: regexp_like(span.match, rule.check),
        )
        return transform(
            valid_matches,
            lambda span: struct_of(start=span.start, rank=rule.rank, end=span.end),
        )

    eligible_rules = let(
        text.rlike(MARKER_PATTERN),
        lambda has_marker: F.filter(rule_table, lambda rule: has_marker | ~rule.marked),
    )
    prefiltered_rules = let(
        lower(text),
        lambda lower_text: F.filter(
            eligible_rules, lambda rule: contains(lower_text, rule.hint)
        ),
    )
    return flatten(
        transform(
            F.filter(prefiltered_rules, lambda rule: regexp_like(text, rule.pattern)),
            find_spans,
        )
    )


def _with_scopes(text: Column, candidates: Column) -> Column:
    """Add a ``scope`` field to each candidate, equal to the number of preceding scope boundaries."""
    boundaries = transform(
        matches(text, lit(SCOPE_BOUNDARY)),
        lambda span: struct_of(start=span.start, rank=lit(-1), end=span.end),
    )

    def assign_scopes(spans: Column) -> Column:
        scopes = prefix_scan(transform(spans, lambda span: (span.rank < 0).cast("int")))
        scoped_spans = zip_with(
            spans, scopes, lambda span, scope: span.withField("scope", scope)
        )
        return F.filter(scoped_spans, lambda span: span.rank >= 0)

    return when(
        size(candidates) > 0,
        let(sort_array(concat(candidates, boundaries)), assign_scopes),
    ).otherwise(array())


def _find_paired_in_scope(candidates: DataFrame) -> DataFrame:
    """Return weak candidates that have a complementary match from the same named provider anywhere in their scope.

    A non-overlapping match exists if and only if the earliest-ending or latest-starting match does not overlap the
    candidate. Each candidate therefore joins to at most one aggregated row, however many matches its scope has.
    """
    provider_matches = candidates.filter(col("provider") != ANY_PROVIDER)
    is_secret = col("role") == SECRET
    join_keys = ["row", "scope", "provider", "wants_secret"]
    grouped = provider_matches.withColumn("wants_secret", is_secret).groupBy(*join_keys)
    bounds = grouped.agg(
        F.min("end").alias("first_end"), F.max("start").alias("last_start")
    )
    joined = (
        provider_matches.filter("weak")
        .withColumn("wants_secret", ~is_secret)
        .join(bounds, join_keys)
    )
    has_disjoint_match = (col("first_end") <= col("start")) | (
        col("last_start") >= col("end")
    )
    return joined.filter(has_disjoint_match).select(candidates.columns)


def _find_paired_nearby(candidates: DataFrame, max_distance: int) -> DataFrame:
    """Return weak candidates that have a complementary match within ``max_distance``. May contain duplicates.

    The interval join uses bins of ``max_distance`` code points. Each bin holds a bounded number of matches, so the
    join scales linearly even when a text consists entirely of matches.
    """

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        first_bin = floor((col("start") - margin) / max_distance)
        last_bin = floor((col("end") + margin) / max_distance)
        return df.withColumn("bin", explode(sequence(first_bin, last_bin)))

    weak = explode_bins(candidates.filter("weak"), max_distance).alias("weak")
    other = explode_bins(candidates, 0).alias("other")
    same_bin = [
        col(f"weak.{name}") == col(f"other.{name}") for name in ("row", "scope", "bin")
    ]
    distance = greatest(
        col("other.start") - col("weak.end"), col("weak.start") - col("other.end")
    )
    roles_complementary = (col("weak.role") == SECRET) != (col("other.role") == SECRET)
    providers = col("weak.provider"), col("other.provider")
    providers_compatible = (providers[0] == providers[1]) | lit(ANY_PROVIDER).isin(
        *providers
    )
    paired = weak.join(
        other,
        [
            *same_bin,
            distance.between(0, max_distance),
            roles_complementary,
            providers_compatible,
        ],
        "left_semi",
    )
    return paired.drop("bin")

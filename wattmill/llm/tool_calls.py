"""Format chat logs with tool calls as canonical JSON, using only DataFrame functions.

A log has one row per message: ``conv_id``, ``turn``, ``role``, ``text``, and optionally ``tool_calls`` and
``tool_call_id``. ``tool_calls`` is a JSON list of the message's calls, each with an ``id``, a ``name``,
``arguments`` (an object or a JSON string) and optional ``depends_on`` ids. ``tool_call_id`` marks a message as
the result of a call. Results are logged on arrival, so they can appear anywhere in the log.

Calls and results are hash-joined on conversation and id. Each result is then placed after the calling message,
and each message's calls are sorted topologically by dependency. Linking shuffles only ids and sort keys. Message
text is shuffled twice: once to join the linking results, and once to assemble the transcript.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_size,
    array_union,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    flatten,
    floor,
    forall,
    from_json,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    parse_json,
    pmod,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
    xxhash64,
)

from wattmill.llm.corpus import sanitized_text
from wattmill.llm.json_schema import find_schema_violations
from wattmill.llm.spans import let
from wattmill.llm.staging import stage
from wattmill.operators.frames import is_small, struct_of, with_struct_fields
from wattmill.operators.skew import salted_join

TURNS_PER_PART = 1_024

_CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
_LINK_KEY = ["conversation", "id"]
_MESSAGE_KEY = ["conversation", "place"]


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Link, order and validate the tool calls in a log. ``tools`` maps each tool name to its JSON Schema.

    Identical rows are deduplicated. Messages within a turn are ordered by content hash, and those without a turn
    sort last. Rows without a ``conv_id`` form one conversation. Null text becomes an empty string and a null
    role becomes ``unknown``. If an id is duplicated, the first call is linked to the first result.

    Invalid messages are kept and flagged with these faults: ``unreadable_calls``,
    ``missing_id``, ``duplicate_id``, ``missing_result``, ``orphan_result``, ``unknown_tool``, ``malformed_arguments``,
    ``invalid_arguments`` with the violated rule, ``unmet_dependency`` (no matching call in this or an earlier
    message), and ``cyclic_dependency``.

    Returns:
        One row per message: ``conv_id``, ``turn``, ``place`` (a sort key that orders a result after its call),
        ``n_calls``, ``is_result`` (whether it is linked to a call), ``faults`` and ``json``. The JSON has
        recursively sorted keys, no optional whitespace, and no null fields.
    """
    validated = stage(_validate_messages(messages, tools))
    refs = validated.select(*_MESSAGE_KEY, inline("mentions"))
    links = stage(
        _match_calls_to_results(refs, validated.filter(isnotnull("tool_call_id")))
    )
    content = struct("role", "text", "tool_call_id", "json", "n_calls", "faults")
    deduplicated = validated.groupBy(*_MESSAGE_KEY).agg(
        collect_set(content).alias("contents")
    )
    linked = deduplicated.join(
        _validate_links(refs, links), _MESSAGE_KEY, "left"
    ).select("*", inline("contents"))

    call = col("call")
    sort_key = coalesce(call.place, "place")
    orphan_faults = _collect_flags(
        orphan_result=isnotnull("tool_call_id") & call.isNull()
    )
    role = when(call.isNull(), col("role")).otherwise("tool")
    result_json = _to_json(
        content=col("text"),
        name=call["name"],
        role=role,
        tool_call_id=col("tool_call_id"),
    )
    return linked.select(
        "conversation.conv_id",
        "place.turn",
        sort_key.withField("depth", call.depth)
        .withField("index", call.index)
        .alias("place"),
        "n_calls",
        call.isNotNull().alias("is_result"),
        sort_array(array_union("faults", coalesce("link_faults", orphan_faults))).alias(
            "faults"
        ),
        coalesce("json", result_json).alias("json"),
    )


def build_transcripts(
    messages: DataFrame, tools: Mapping[str, Mapping], part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Build one JSON document per conversation from `link_tool_calls`, splitting long conversations into parts.

    A part covers ``part_turns`` turn numbers. If repeated turn numbers give it more messages than that, it is split
    further into ordered slices, so no conversation has to fit in a single task.

    Returns:
        ``conv_id``, ``part`` (null for the messages without a turn), ``slice``, ``n_messages``, ``n_calls``,
        ``n_results``, ``valid``, the sorted distinct ``faults``, and ``json``.
    """
    linked = link_tool_calls(messages, tools).withColumn("turn", col("place.turn"))
    part_key = struct("conv_id", floor(col("turn") / part_turns).alias("part")).alias(
        "span"
    )
    part_sizes = (
        _normalize_messages(messages)
        .groupBy(part_key)
        .agg(count_distinct("place").alias("count"))
    )
    oversized_parts = stage(part_sizes.filter(col("count") > part_turns))
    keyed = linked.select("*", part_key)
    if is_small(oversized_parts):
        with_sizes = keyed.join(broadcast(oversized_parts), "span", "left")
    else:
        with_sizes = salted_join(
            keyed, oversized_parts, ["span"], "place", "left", sizes=oversized_parts
        )
    slices_per_turn = ceil(col("count") / part_turns)
    slice_offset = floor(
        shiftright(col("place.digest"), 32) / 2**32 * slices_per_turn
        + slices_per_turn / 2
    )
    slice_id = coalesce(
        pmod(coalesce("turn", lit(0)), part_turns) * slices_per_turn + slice_offset,
        lit(0),
    )
    parts = with_sizes.groupBy("span", slice_id.alias("slice")).agg(
        sort_array(collect_list(struct("place", "json"))).alias("messages"),
        F.sum("n_calls").alias("n_calls"),
        count_if("is_result").alias("n_results"),
        sort_array(array_distinct(flatten(collect_set("faults")))).alias("faults"),
    )
    return parts.select(
        "span.*",
        "slice",
        size("messages").cast("bigint").alias("n_messages"),
        "n_calls",
        "n_results",
        (size("faults") == 0).alias("valid"),
        "faults",
        concat(lit('{"messages":['), array_join("messages.json", ","), lit("]}")).alias(
            "json"
        ),
    )


def _normalize_messages(messages: DataFrame) -> DataFrame:
    """Cast the log columns to fixed types and add ``place``, each message's sort key within its conversation."""
    tool_calls, tool_call_id = (
        (col(name) if name in messages.columns else lit(None))
        .cast("string")
        .alias(name)
        for name in ("tool_calls", "tool_call_id")
    )
    role = coalesce(col("role").cast("string"), lit("unknown")).alias("role")
    typed = messages.select(
        "conv_id",
        col("turn").cast("bigint"),
        role,
        sanitized_text(),
        tool_calls,
        tool_call_id,
    )
    digest = xxhash64(to_json(struct("role", "text", "tool_calls", "tool_call_id")))
    return typed.withColumn(
        "place", struct_of(unnumbered=isnull("turn"), turn=col("turn"), digest=digest)
    )


def _validate_messages(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Validate each message in isolation, deriving its ``faults``, referenced call ids (``mentions``) and ``json``.

    A result keeps its ``text`` instead, because its JSON needs the tool name from the linked call. A message that
    makes calls is never treated as a result.
    """
    parsed = with_struct_fields(
        _normalize_messages(messages),
        struct_of(calls=from_json("tool_calls", _CALLS_TYPE)),
    )
    calls = coalesce(array_compact("calls"), array())
    validated = with_struct_fields(
        parsed,
        struct_of(checked=let(calls, lambda bound: _validate_calls(bound, tools))),
    )
    result_call_id = when(
        isnull("tool_calls") | (array_size("calls") == 0), col("tool_call_id")
    )
    parse_faults = _collect_flags(
        unreadable_calls=isnotnull("tool_calls") & isnull("calls")
    )
    return validated.select(
        struct("conv_id").alias("conversation"),
        "place",
        "role",
        when(result_call_id.isNotNull(), col("text")).alias("text"),
        result_call_id.alias("tool_call_id"),
        when(result_call_id.isNull(), _message_json()).alias("json"),
        size("checked").alias("n_calls"),
        concat(
            parse_faults, flatten(transform("checked", lambda call: call.faults))
        ).alias("faults"),
        _extract_call_references(col("checked")).alias("mentions"),
    )


def _extract_call_references(validated_calls: Column) -> Column:
    """Return the ``id`` of each call in a message (with ``made`` set) and of each dependency outside the message."""

    def to_ref(entry: Column) -> Column:
        return struct_of(
            id=entry.call.id,
            made=struct_of(
                index=entry.index, depth=entry.depth, name=entry.call["name"]
            ),
        )

    dep_ids = flatten(
        array_compact(transform(validated_calls, lambda entry: entry.call.depends_on))
    )
    external_ids = array_except(
        dep_ids, transform(validated_calls, lambda entry: entry.call.id)
    )
    external_refs = transform(
        external_ids, lambda dep_id: struct_of(id=dep_id, made=lit(None))
    )
    return F.filter(
        concat(transform(validated_calls, to_ref), external_refs),
        lambda ref: ref.id.isNotNull(),
    )


def _match_calls_to_results(refs: DataFrame, results: DataFrame) -> DataFrame:
    """Join each id's first ``call`` to its first result. Both sides are pre-aggregated to avoid join key skew."""
    call = when(
        isnotnull("made"), struct("place", "made.index", "made.depth", "made.name")
    )
    first_calls = refs.groupBy(*_LINK_KEY).agg(
        F.min(call).alias("call"), count("*").alias("count")
    )
    keyed_results = results.withColumnRenamed("tool_call_id", "id")
    first_results = keyed_results.groupBy(*_LINK_KEY).agg(
        F.min("place").alias("answered_at")
    )
    return first_calls.join(first_results.hint("shuffle_hash"), _LINK_KEY, "left")


def _validate_links(refs: DataFrame, links: DataFrame) -> DataFrame:
    """Return one row per linked result, with its ``call``, and one per message that has ``link_faults``."""
    call = col("call")
    made = col("made")
    place = col("place")
    is_first = when(
        made.isNotNull(), (call.place == place) & (call.index == made.index)
    )
    faults = _collect_flags(
        duplicate_id=~is_first,
        missing_result=is_first & isnull("answered_at"),
        unmet_dependency=call.isNull() | (call.place > place),
    )
    flagged = salted_join(refs, links, _LINK_KEY, "place", sizes=links).withColumn(
        "fault", explode(faults)
    )
    invalid = flagged.groupBy(*_MESSAGE_KEY).agg(
        collect_set("fault").alias("link_faults")
    )
    results = links.select("conversation", col("answered_at").alias("place"), "call")
    return results.filter(place.isNotNull() & call.isNotNull()).unionByName(
        invalid, allowMissingColumns=True
    )


def _compute_dependency_depths(calls: Column) -> Column:
    """Return each call's longest dependency chain length in its message; null if it is in or depends on a cycle."""

    def resolve_depths(dep_graph: Column) -> Column:
        def update_depths(depths: Column, _: Column) -> Column:
            def compute_depth(deps: Column) -> Column:
                max_depth = aggregate(
                    deps, lit(0), lambda acc, dep: greatest(acc, depths[dep] + 1)
                )
                return when(
                    forall(deps, lambda dep: depths[dep].isNotNull()), max_depth
                )

            return transform(dep_graph, compute_depth)

        initial_depths = transform(dep_graph, lambda deps: when(size(deps) == 0, 0))
        return aggregate(
            F.filter(dep_graph, lambda deps: size(deps) > 0),
            initial_depths,
            update_depths,
        )

    def find_local_deps(call: Column) -> Column:
        indices = transform(
            coalesce(call.depends_on, array()),
            lambda dep: array_position(calls.id, dep) - 1,
        )
        return F.filter(indices, lambda index: index >= 0)

    return let(transform(calls, find_local_deps), resolve_depths)


def _validate_calls(calls: Column, tools: Mapping[str, Mapping]) -> Column:
    """Return a message's calls in topological order, each with canonical ``arguments`` and its own ``faults``."""

    def validate_call(
        call: Column, index: Column, depth: Column, arguments: Column
    ) -> Column:
        violations = when(lit(False), array().cast("array<string>"))
        for name, schema in tools.items():
            violations = violations.when(
                call["name"] == name, find_schema_violations(arguments, schema)
            )
        faults = _collect_flags(
            missing_id=call.id.isNull(),
            unknown_tool=~coalesce(call["name"].isin(*tools), lit(False)),
            malformed_arguments=arguments.isNull(),
            unmet_dependency=exists(call.depends_on, isnull),
            cyclic_dependency=depth.isNull(),
        )
        arg_faults = transform(
            violations.otherwise(array()),
            lambda rule: concat(lit("invalid_arguments "), rule),
        )
        return struct_of(
            depth=coalesce(depth, size(calls)),
            index=index,
            call=call.withField(
                "arguments",
                to_json(coalesce(arguments, call.arguments.cast("variant"))),
            ),
            faults=concat(faults, arg_faults),
        )

    def validate_all(depths: Column) -> Column:
        return transform(
            calls,
            lambda call, index: let(
                try_parse_json(coalesce(call.arguments, lit("{}"))),
                lambda arguments: validate_call(call, index, depths[index], arguments),
            ),
        )

    return sort_array(let(_compute_dependency_depths(calls), validate_all))


def _collect_flags(**conditions: Column) -> Column:
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def _message_json() -> Column:
    def format_call(entry: Column) -> Column:
        call = entry.call
        deps = when(
            size(call.depends_on) > 0, sort_array(array_distinct(call.depends_on))
        )
        return struct_of(
            arguments=parse_json(call.arguments),
            depends_on=deps,
            id=call.id,
            name=call["name"],
        )

    calls = when(size("checked") > 0, transform("checked", format_call))
    return _to_json(content=col("text"), role=col("role"), tool_calls=calls)


def _to_json(**fields: Column) -> Column:
    return to_json(
        struct_of(**dict(sorted(fields.items()))), {"ignoreNullFields": "true"}
    )

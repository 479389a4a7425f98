"""JSON Schema validation as a single column expression over Spark's variant type."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    flatten,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    parse_json,
    substring,
    to_json,
    transform,
    try_variant_get,
    when,
)

from wattmill.llm.spans import typed_literal, let
from wattmill.operators.frames import any_of

# Possible first characters of a serialized JSON value, by type.
FIRST_CHARS_BY_TYPE = {
    "object": "{",
    "array": "[",
    "string": '"',
    "boolean": "tf",
    "null": "n",
    "number": "-0123456789",
}
SUPPORTED_KEYWORDS = {
    *(
        "type",
        "enum",
        "properties",
        "required",
        "additionalProperties",
        "items",
        "pattern",
    ),
    *("minimum", "maximum", "minLength", "maxLength", "minItems", "maxItems"),
    *("title", "description", "default", "examples", "format", "$schema"),
}


def find_schema_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Return a variant's schema violations as an array such as ``["$.limit: maximum"]``, empty for SQL NULL.

    Raises ValueError if the schema uses a keyword outside `SUPPORTED_KEYWORDS`, so no constraint is silently ignored.
    """
    if unsupported := schema.keys() - SUPPORTED_KEYWORDS:
        raise ValueError(
            f"unsupported keywords in the schema of {path}: {', '.join(sorted(unsupported))}"
        )
    return let(
        value,
        lambda variant: when(
            variant.isNotNull(), _collect_violations(variant, schema, path)
        ).otherwise(array()),
    )


def _collect_violations(value: Column, schema: Mapping, path: str) -> Column:
    json_text = to_json(value)

    def has_type(json_type: str) -> Column:
        if json_type == "integer":
            return coalesce(cast_if_type("number", "double") % 1 == 0, lit(False))
        return substring(json_text, 1, 1).isin(*FIRST_CHARS_BY_TYPE[json_type])

    def cast_if_type(json_type: str, data_type: str) -> Column:
        return when(has_type(json_type), try_variant_get(value, "$", data_type))

    number = cast_if_type("number", "double")
    string = cast_if_type("string", "string")
    items = cast_if_type("array", "array<variant>")
    fields = cast_if_type("object", "map<string, variant>")
    violation_checks = {
        "type": lambda json_types: ~any_of(
            map(has_type, [json_types] if isinstance(json_types, str) else json_types)
        ),
        "enum": lambda options: ~json_text.isin(
            *(to_json(parse_json(lit(json.dumps(option)))) for option in options)
        ),
        "pattern": lambda pattern: ~string.rlike(pattern),
        "minimum": lambda bound: number < bound,
        "maximum": lambda bound: number > bound,
        "minLength": lambda bound: length(string) < bound,
        "maxLength": lambda bound: length(string) > bound,
        "minItems": lambda bound: array_size(items) < bound,
        "maxItems": lambda bound: array_size(items) > bound,
    }
    violations = [
        when(check(schema[keyword]), f"{path}: {keyword}")
        for keyword, check in violation_checks.items()
        if keyword in schema
    ]
    violations += [
        when(~map_contains_key(fields, name), f"{path}.{name}: required")
        for name in schema.get("required", ())
    ]

    properties = schema.get("properties", {})
    additional = schema.get("additionalProperties", True)
    nested_violations = [
        find_schema_violations(fields[name], subschema, f"{path}.{name}")
        for name, subschema in properties.items()
    ]
    declared_names = typed_literal(list(properties), "array<string>")
    undeclared_values = map_values(
        map_filter(fields, lambda name, _: ~array_contains(declared_names, name))
    )
    if additional is False:
        violations.append(
            when(array_size(undeclared_values) > 0, f"{path}: additionalProperties")
        )
    elif additional is not True:
        nested_violations.append(
            flatten(
                transform(
                    undeclared_values,
                    lambda field: find_schema_violations(
                        field, additional, f"{path}.*"
                    ),
                )
            )
        )
    if "items" in schema:
        nested_violations.append(
            flatten(
                transform(
                    items,
                    lambda item: find_schema_violations(
                        item, schema["items"], f"{path}[]"
                    ),
                )
            )
        )
    violation_arrays = array_compact(
        array(array(*violations).cast("array<string>"), *nested_violations)
    )
    return array_distinct(array_compact(flatten(violation_arrays)))

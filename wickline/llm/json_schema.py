"""Checking variants against a JSON Schema with built-in functions alone.

Supported are `type`, `enum`, `required`, `properties`, `additionalProperties`, `items`, `minimum`, `maximum`,
`minLength`, `maxLength`, `minItems`, `maxItems` and `pattern`. Any other constraint is an error, not ignored.
"""

import json
from collections.abc import Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

_ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}

# The characters with which the JSON text of each type can start.
_FIRST_CHARACTERS = {
    "object": "{",
    "array": "[",
    "string": '"',
    "boolean": "tf",
    "null": "n",
    "number": "-0123456789",
}


def parse_strict_json(text: Column) -> Column:
    """The variant of a text that is exactly one JSON value with no key twice in an object, else null.

    The parser alone ignores whatever follows a value. So the text is read as the first of two array elements, of
    which the second is its own digest; no text can bring that along.
    """
    digest = F.sha2(text, 256)
    pair = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]'))
    ).try_cast("array<variant>")

    def first_if_whole(values: Column) -> Column:
        return F.when(
            (F.size(values) == 2) & (F.get(values, 1).try_cast("string") == digest),
            F.get(values, 0),
        )

    return F.transform(F.array(pair), first_if_whole)[0]


def matches_schema(value: Column, schema: Mapping | bool) -> Column:
    """Whether a non-null variant meets the schema."""
    if isinstance(schema, bool):
        return F.lit(schema)
    checks = (
        _satisfies_keyword(value, keyword, schema)
        for keyword in schema
        if keyword not in _ANNOTATIONS
    )
    return reduce(and_, checks, F.lit(True))


def _satisfies_keyword(value: Column, keyword: str, schema: Mapping) -> Column:
    """As in the standard, a constraint on one type holds for the values of all other types."""
    rule = schema[keyword]
    members = value.try_cast("map<string, variant>")
    items = value.try_cast("array<variant>")
    number = value.try_cast("double")
    text = value.try_cast("string")
    match keyword:
        case "type":
            return reduce(
                or_,
                (
                    _has_type(value, name)
                    for name in ([rule] if isinstance(rule, str) else rule)
                ),
            )
        case "enum":
            return F.to_json(value).isin(
                [F.to_json(F.parse_json(F.lit(json.dumps(option)))) for option in rule]
            )
        case "required":
            kind = "object"
            met = reduce(
                and_, (F.map_contains_key(members, name) for name in rule), F.lit(True)
            )
        case "properties":
            each = (
                ~F.map_contains_key(members, name) | matches_schema(members[name], own)
                for name, own in rule.items()
            )
            kind = "object"
            met = reduce(and_, each, F.lit(True))
        case "additionalProperties":
            others = F.map_filter(
                members, lambda name, _: ~name.isin(list(schema.get("properties", ())))
            )
            kind = "object"
            met = F.forall(
                F.map_values(others), lambda member: matches_schema(member, rule)
            )
        case "items":
            kind = "array"
            met = F.forall(items, lambda item: matches_schema(item, rule))
        case "minItems" | "maxItems":
            kind = "array"
            met = _within_bound(F.size(items), keyword, rule)
        case "minLength" | "maxLength":
            kind = "string"
            met = _within_bound(F.length(text), keyword, rule)
        case "minimum" | "maximum":
            kind = "number"
            met = _within_bound(number, keyword, rule)
        case "pattern":
            kind, met = "string", text.rlike(rule)
        case _:
            raise ValueError(f"unsupported JSON Schema keyword: {keyword}")
    return ~_has_type(value, kind) | met


def _has_type(value: Column, name: str) -> Column:
    if name == "integer":
        return _has_type(value, "number") & (value.try_cast("double") % 1 == 0)
    return (
        F.coalesce(F.to_json(value), F.lit("null"))
        .substr(1, 1)
        .isin(*_FIRST_CHARACTERS[name])
    )


def _within_bound(measure: Column, keyword: str, bound: float) -> Column:
    return measure >= bound if keyword.startswith("min") else measure <= bound

"""JSON Schema validation of tool call arguments. Values and schemas can be nested to any depth."""

from __future__ import annotations

import re
from collections.abc import Generator, Iterator
from decimal import Decimal
from graphlib import CycleError, TopologicalSorter
from typing import NamedTuple
from urllib.parse import unquote

from shelfpulse.llm.json_values import canonical, is_multiple

_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    int: "integer",
    Decimal: "number",
}
_NUMBER = int | Decimal

# Keywords that constrain a single value, mapped to (applicable types, predicate).
_CONSTRAINTS = {
    "enum": (
        object,
        lambda value, options: any(_json_equal(value, option) for option in options),
    ),
    "const": (object, lambda value, expected: _json_equal(value, expected)),
    "minimum": (_NUMBER, lambda value, limit: value >= limit),
    "maximum": (_NUMBER, lambda value, limit: value <= limit),
    "exclusiveMinimum": (_NUMBER, lambda value, limit: value > limit),
    "exclusiveMaximum": (_NUMBER, lambda value, limit: value < limit),
    "multipleOf": (_NUMBER, is_multiple),
    "minLength": (str, lambda value, limit: len(value) >= limit),
    "maxLength": (str, lambda value, limit: len(value) <= limit),
    "pattern": (str, lambda value, pattern: re.search(pattern, value)),
    "minItems": (list, lambda value, limit: len(value) >= limit),
    "maxItems": (list, lambda value, limit: len(value) <= limit),
    "uniqueItems": (
        list,
        lambda value, unique: not unique
        or len(set(map(canonical, value))) == len(value),
    ),
    "minProperties": (dict, lambda value, limit: len(value) >= limit),
    "maxProperties": (dict, lambda value, limit: len(value) <= limit),
    "required": (dict, lambda value, names: value.keys() >= set(names)),
}
# Keywords that contain subschemas: applied to the same value, applied to its children, or keyed by name.
_IN_PLACE_APPLICATORS = ("allOf", "anyOf", "oneOf", "not", "if", "then", "else")
_CHILD_APPLICATORS = ("items", "prefixItems", "additionalProperties", "propertyNames")
_SCHEMA_MAP_KEYWORDS = ("properties", "patternProperties", "$defs", "definitions")
_ANNOTATIONS = (
    *(
        "$schema",
        "$id",
        "$comment",
        "title",
        "description",
        "default",
        "examples",
        "format",
    ),
    *(
        "deprecated",
        "readOnly",
        "writeOnly",
        "discriminator",
        "contentEncoding",
        "contentMediaType",
    ),
)
_KEYWORDS = {
    "type",
    "nullable",
    "$ref",
    *_CONSTRAINTS,
    *_IN_PLACE_APPLICATORS,
    *_CHILD_APPLICATORS,
    *_SCHEMA_MAP_KEYWORDS,
    *_ANNOTATIONS,
}


class _Violation(NamedTuple):
    """A schema violation. `path` is a linked list of (parent path, segment), formatted only when reported."""

    path: tuple | None
    keyword: str

    def __str__(self) -> str:
        path, segments = self.path, []
        while path:
            path, segment = path
            segments.append(
                f"[{segment}]" if isinstance(segment, int) else f".{segment}"
            )
        return f"${''.join(reversed(segments))}:{self.keyword}"


def check_schema(root: dict | bool) -> None:
    """Raise `ValueError` for a keyword that `iter_violations` does not support, or a `$ref` that it cannot follow."""
    stack, in_place_graph = [root], {}
    while stack:
        if isinstance(schema := stack.pop(), dict) and id(schema) not in in_place_graph:
            if unknown := [
                keyword
                for keyword in schema
                if keyword not in _KEYWORDS and not keyword.startswith("x-")
            ]:
                raise ValueError(f"unsupported schema keywords: {sorted(unknown)}")
            if any(
                isinstance(schema.get(bound), bool)
                for bound in ("exclusiveMinimum", "exclusiveMaximum")
            ):
                raise ValueError("an exclusive bound must be a number")
            in_place_schemas = _keyword_values(schema, _IN_PLACE_APPLICATORS) + (
                [_resolve_ref(root, schema["$ref"])] if "$ref" in schema else []
            )
            in_place_graph[id(schema)] = list(map(id, in_place_schemas))
            named_schemas = (
                subschema
                for keyword in _SCHEMA_MAP_KEYWORDS
                for subschema in schema.get(keyword, {}).values()
            )
            stack += (
                *in_place_schemas,
                *_keyword_values(schema, _CHILD_APPLICATORS),
                *named_schemas,
            )
    try:
        TopologicalSorter(in_place_graph).prepare()
    except CycleError:
        raise ValueError(
            "a $ref leads back to itself without entering the value"
        ) from None


def iter_violations(value, root: dict | bool) -> Iterator[str]:
    """Validate a parsed value against a parsed schema, yielding each violation as `path:keyword`.

    A combinator such as `anyOf` is reported once rather than per branch. Branch results are cached, so each
    branch is evaluated only once per value.
    """
    stack = [(None, _validate(value, root, root))]
    cache = {}
    is_valid = None
    while stack:
        cache_key, validator = stack[-1]
        try:
            event, is_valid = validator.send(is_valid), None
        except StopIteration:
            event = None
        if isinstance(event, _Violation) and cache_key is None:
            yield str(event)
        elif isinstance(event, _Violation | None):
            stack.pop()
            is_valid = cache[cache_key] = event is None
        elif (is_valid := cache.get(branch_key := tuple(map(id, event)))) is None:
            stack.append((branch_key, _validate(*event, root)))


def _validate(
    value, schema: dict | bool, root: dict | bool
) -> Generator[_Violation | tuple, bool | None, None]:
    """Yield violations and `(value, schema)` requests. For a request, the caller sends back whether it is valid."""
    stack = [(value, schema, None)]
    while stack:
        value, schema, path = stack.pop()
        if isinstance(schema, bool) or not _has_type(value, schema):
            if schema is not True:
                yield _Violation(path, "type" if schema else "unexpected")
            continue
        for keyword, (types, predicate) in _CONSTRAINTS.items():
            applies = keyword in schema and (
                types is object or isinstance(value, types) and type(value) is not bool
            )
            if applies and not predicate(value, schema[keyword]):
                yield _Violation(path, keyword)
        for keyword in filter(schema.__contains__, ("anyOf", "oneOf", "not")):
            match_count = 0
            for branch in _keyword_values(schema, [keyword]):
                match_count += yield value, branch
            if not {
                "anyOf": match_count > 0,
                "oneOf": match_count == 1,
                "not": match_count == 0,
            }[keyword]:
                yield _Violation(path, keyword)
        in_place_schemas = [
            *schema.get("allOf", ()),
            *([_resolve_ref(root, schema["$ref"])] if "$ref" in schema else ()),
        ]
        if "if" in schema:
            in_place_schemas.append(
                schema.get("then" if (yield value, schema["if"]) else "else", True)
            )
        members = (
            (member, subschema, (path, key))
            for key, member, subschema in _iter_member_schemas(value, schema)
        )
        stack += reversed(
            [*((value, subschema, path) for subschema in in_place_schemas), *members]
        )


def _json_equal(value, other) -> bool:
    """Compare by type and canonical form, because Python's `==` treats `True` as equal to 1."""
    return type(value) is type(other) and canonical(value) == canonical(other)


def _has_type(value, schema: dict) -> bool:
    if "type" not in schema or (value is None and schema.get("nullable")):
        return True
    json_type = _TYPES.get(type(value), "null")
    allowed = _keyword_values(schema, ["type"])
    if json_type in ("integer", "number"):
        return "number" in allowed or (
            "integer" in allowed and (json_type == "integer" or is_multiple(value, 1))
        )
    return json_type in allowed


def _iter_member_schemas(
    value, schema: dict
) -> Iterator[tuple[str | int, object, dict | bool]]:
    """Yield `(name or index, member, subschema)` for every subschema that applies to an object or array member."""
    if isinstance(value, dict):
        properties = schema.get("properties", {})
        patterns = schema.get("patternProperties", {})
        for name in sorted(value):
            matched = [properties[name]] if name in properties else []
            matched += (
                subschema
                for pattern, subschema in patterns.items()
                if re.search(pattern, name)
            )
            yield from (
                (name, value[name], subschema)
                for subschema in matched
                or _keyword_values(schema, ["additionalProperties"])
            )
            yield from (
                (name, name, subschema)
                for subschema in _keyword_values(schema, ["propertyNames"])
            )
    elif isinstance(value, list):
        prefix_schemas, item_schema = schema.get("prefixItems", ()), schema.get(
            "items", True
        )
        prefix_schemas, item_schema = (
            (item_schema, True)
            if isinstance(item_schema, list)
            else (prefix_schemas, item_schema)
        )
        yield from (
            (i, item, prefix_schemas[i] if i < len(prefix_schemas) else item_schema)
            for i, item in enumerate(value)
        )


def _keyword_values(schema: dict, keywords) -> list:
    """Return the values of the given keywords as one list, flattening any list values."""
    values = (schema[keyword] for keyword in keywords if keyword in schema)
    return [
        item
        for value in values
        for item in (value if isinstance(value, list) else [value])
    ]


def _resolve_ref(root: dict | bool, reference: str) -> dict | bool:
    base, *segments = unquote(reference).split("/")
    try:
        node = {"#": root}[base]
        for segment in segments:
            node = node[
                (
                    int(segment)
                    if isinstance(node, list)
                    else segment.replace("~1", "/").replace("~0", "~")
                )
            ]
    except (LookupError, TypeError, ValueError):
        raise ValueError(
            f"$ref {reference!r} points at nothing in this schema"
        ) from None
    return node

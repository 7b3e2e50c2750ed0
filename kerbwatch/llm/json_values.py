"""Strict JSON parsing, canonical serialisation and JSON Schema validation."""

import json
import math
import re
from collections.abc import Iterator, Mapping
from operator import ge, gt, le, lt
from typing import Any

Schema = Mapping[str, Any] | bool

_TYPES = {
    type(None): {"null"},
    bool: {"boolean"},
    int: {"integer", "number"},
    float: {"number"},
    str: {"string"},
    list: {"array"},
    dict: {"object"},
}
_NUMBER_LIMITS = {
    "minimum": ge,
    "maximum": le,
    "exclusiveMinimum": gt,
    "exclusiveMaximum": lt,
}
_LIMITS = {
    int: _NUMBER_LIMITS,
    float: _NUMBER_LIMITS,
    str: {"minLength": ge, "maxLength": le},
    list: {"minItems": ge, "maxItems": le},
}
_KEYWORDS = {
    *("type", "enum", "const", "pattern", "items", "anyOf"),
    *("properties", "required", "additionalProperties"),
    *("$schema", "title", "description", "default", "examples", "format"),
    *(keyword for limits in _LIMITS.values() for keyword in limits),
}


def parse(text: str) -> Any:
    """Parse a JSON string, converting whole numbers to integers.

    Raises:
        ValueError: If the input is malformed or nested too deeply, or contains a duplicate key, a
            non-finite number or an unpaired surrogate.
    """
    try:
        value = json.loads(
            text,
            parse_float=_parse_number,
            parse_constant=_parse_number,
            object_pairs_hook=_parse_object,
        )
        to_canonical_json(value).encode()
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    return value


def to_canonical_json(value: Any) -> str:
    """Serialise a value as canonical JSON: sorted keys, no whitespace and minimal escaping."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def require_supported(schema: Schema) -> None:
    """Raise ``ValueError`` for keywords that :func:`iter_violations` would silently ignore."""
    if isinstance(schema, bool):
        return
    if unknown := schema.keys() - _KEYWORDS:
        raise ValueError(f"Unsupported schema keywords: {sorted(unknown)}")
    nested = [schema.get("items", True), schema.get("additionalProperties", True)]
    for subschema in (
        *nested,
        *schema.get("anyOf", ()),
        *schema.get("properties", {}).values(),
    ):
        require_supported(subschema)


def get_reference_id(value: Any) -> str | None:
    """Return the id of a ``{"$ref": id}`` placeholder for an unresolved value, or ``None``."""
    is_reference = (
        isinstance(value, dict) and len(value) == 1 and type(value.get("$ref")) is str
    )
    return value["$ref"] if is_reference else None


def collect_reference_ids(value: Any) -> set[str]:
    """Return the ids of all references in a value, at any depth."""
    reference_ids, stack = set(), [value]
    while stack:
        item = stack.pop()
        if (reference_id := get_reference_id(item)) is not None:
            reference_ids.add(reference_id)
        elif isinstance(item, dict | list):
            stack += item.values() if isinstance(item, dict) else item
    return reference_ids


def iter_violations(value: Any, schema: Schema, path: str = "$") -> Iterator[str]:
    """Yield each JSON Schema violation as ``keyword:path``.

    A reference satisfies any schema except ``False``.
    """
    if schema is False:
        yield f"unexpected:{path}"
    if isinstance(schema, bool) or get_reference_id(value) is not None:
        return
    for keyword, constraint in schema.items():
        if not _satisfies_keyword(keyword, constraint, value):
            yield f"{keyword}:{path}"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    elif isinstance(value, dict):
        missing = (key for key in schema.get("required", ()) if key not in value)
        yield from (f"required:{path}.{key}" for key in missing)
        properties = schema.get("properties", {})
        additional = schema.get("additionalProperties", True)
        for key, item in value.items():
            yield from iter_violations(
                item, properties.get(key, additional), f"{path}.{key}"
            )


def _satisfies_keyword(keyword: str, constraint: Any, value: Any) -> bool:
    if keyword == "type":
        return not _TYPES[type(value)].isdisjoint(
            [constraint] if isinstance(constraint, str) else constraint
        )
    if keyword in ("enum", "const"):
        choices = constraint if keyword == "enum" else [constraint]
        return any(
            c == value and isinstance(c, bool) == isinstance(value, bool)
            for c in choices
        )
    if keyword == "pattern":
        return not isinstance(value, str) or bool(re.search(constraint, value))
    if keyword == "anyOf":
        return any(
            not any(iter_violations(value, subschema)) for subschema in constraint
        )
    compare = _LIMITS.get(type(value), {}).get(keyword)
    return not compare or compare(
        len(value) if isinstance(value, str | list) else value, constraint
    )


def _parse_number(text: str) -> int | float:
    value = float(text)
    if not math.isfinite(value):
        raise ValueError(f"{text} is not finite")
    return int(value) if value.is_integer() and abs(value) <= 2**53 else value


def _parse_object(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    if len(members := dict(pairs)) < len(pairs):
        raise ValueError("a key is repeated")
    return members

"""A plain parser of strict JSON lines, which tests compare the library's own with."""

from __future__ import annotations

import json


class Number(str):
    """A JSON number kept as the text it was written with."""


def parse_line(line: str | None):
    """(kind, parsed object or None) for one line."""

    def reject(name: str):
        raise ValueError(f"not a JSON value: {name}")

    try:
        value = json.loads(line, parse_int=Number, parse_float=Number, parse_constant=reject)
    except (TypeError, ValueError, RecursionError):
        return "not_json", None
    return ("object", value) if isinstance(value, dict) else ("not_object", None)


def json_type(value) -> str:
    """The JSON type of a parsed value."""
    names = {type(None): "null", bool: "boolean", Number: "number", str: "string", list: "array", dict: "object"}
    return names[type(value)]


def dumped(value) -> str:
    """Compact JSON text of a nested value, numbers as written."""
    if isinstance(value, Number):
        return str(value)
    if isinstance(value, list):
        return "[" + ",".join(map(dumped, value)) + "]"
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{dumped(v)}" for k, v in value.items()) + "}"
    return json.dumps(value, ensure_ascii=False)


def text(value) -> str | None:
    """A top-level value as text: strings decoded, numbers as written, null as None."""
    return value if value is None or isinstance(value, str) else dumped(value)

"""JSON values with their numbers as written, which Spark's own parser rewrites (1.50 becomes 1.5)."""

from __future__ import annotations

import json
from collections.abc import Iterator


class Written(str):
    """A number as it stands in the text."""


def _refuse(name: str):
    raise ValueError(f"{name} is no JSON value")


def parse(text: str):
    """The value of a JSON text; numbers are Written. Raises ValueError for anything else."""
    return json.loads(text, parse_int=Written, parse_float=Written, parse_constant=_refuse)


def shown(value) -> str | None:
    """A value as text: texts and numbers as they are, null as None, lists and objects as JSON without white space."""
    return value if value is None or isinstance(value, str) else _json(value)


def _json(value) -> str:
    if isinstance(value, Written):
        return str(value)
    if isinstance(value, list):
        return "[" + ",".join(map(_json, value)) + "]"
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{_json(v)}" for k, v in value.items()) + "}"
    return json.dumps(value, ensure_ascii=False)


def leaves(value: dict, path: str = "") -> Iterator[tuple[str, str | None]]:
    """(keys joined by '.', text) of every value in an object that isn't itself an object."""
    open_objects = [(path, value)]
    while open_objects:
        path, value = open_objects.pop()
        for key, inner in value.items():
            if isinstance(inner, dict):
                open_objects.append((f"{path}{key}.", inner))
            else:
                yield path + key, shown(inner)

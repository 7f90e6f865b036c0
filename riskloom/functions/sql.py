"""Safely render Python values and column names as SQL.

Wide projections are built as SQL strings: this takes one JVM call per column instead of one per
operator, and a rule's SQL can be hashed to detect changes.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping
from typing import Any

# The dollar sign is escaped because Spark substitutes ${name} in SQL text.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: Any) -> str:
    """Render None, a boolean, an integer, a float (always a double, never a decimal) or a string as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, int):
        return str(value).lower()
    raise TypeError(f"No SQL literal for {type(value).__name__}")


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def array(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"


def array_literal(values: Iterable[Any]) -> str:
    return array(map(literal, values))


def double_array_literal(values: Iterable[float]) -> str:
    """Render finite doubles as a single array constant, which Spark plans much faster than hundreds of literals."""
    return f"from_json('{json.dumps(list(values), allow_nan=False)}', 'array<double>')"


def is_in(expression: str, values: Iterable[Any]) -> str:
    """Build an IN predicate, or ``false`` if ``values`` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"{expression} IN ({in_list})" if in_list else "false"


def aliased(expressions: Mapping[str, str]) -> list[str]:
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]


def struct(**fields: str) -> str:
    return f"struct({', '.join(aliased(fields))})"


def map_of(expressions: Mapping[str, str]) -> str:
    return f"map({', '.join(f'{literal(key)}, {expression}' for key, expression in expressions.items())})"


def first_matching_label(
    conditions: Mapping[str, str], otherwise: str | None = None
) -> str:
    """Build a CASE expression that returns the label of the first true condition."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def all_matching_labels(conditions: Mapping[str, str]) -> str:
    """Build an array of the labels of all true conditions, in input order."""
    labels = array(
        f"IF({condition}, {literal(label)}, NULL)"
        for label, condition in conditions.items()
    )
    return f"filter({labels}, label -> label IS NOT NULL)"

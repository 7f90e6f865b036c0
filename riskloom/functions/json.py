"""Strict, typed parsing of untrusted JSON inside the JVM. Each function takes and returns SQL expressions.

Spark's parsers are too lenient for validation: they ignore content after the first value. To detect it, the input
is wrapped in an array ending in a sentinel that the input cannot forge. ``parse_variant`` preserves types but rejects
duplicate keys. Where those are allowed, ``extract_members`` reads all values as strings, after
``tag_strings_and_nulls`` has tagged the input to distinguish ``2`` from ``"2"`` and null from a missing key.
"""

from __future__ import annotations

from collections.abc import Sequence

from riskloom.functions.sql import array, literal, quoted

_TAG_MARKER = "~"
TAGGED_NULL = f"'n{_TAG_MARKER}'"
_STRING_OR_NULL_PATTERN = r"""r'"((?:[^"\\]++|\\.)*+)"|(n)ull(?=\s*+[,}])'"""
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def _if_single_value(parsed: str, is_sentinel: str, value: str) -> str:
    """Return ``value`` if ``parsed`` (evaluated once, bound to ``pair``) is one element plus the sentinel, else null."""
    return f"transform(array({parsed}), pair -> IF(array_size(pair) = 2 AND {is_sentinel}, {value}, NULL))[0]"


def parse_variant(text: str) -> str:
    """Parse the text as a variant, returning null unless it is exactly one JSON value."""
    parsed = f"try_cast(try_parse_json('[' || {text} || ',' || xxhash64({text}) || ']') AS array<variant>)"
    return _if_single_value(
        parsed, f"try_cast(pair[1] AS BIGINT) = xxhash64({text})", "pair[0]"
    )


def get_path(variant: str, path: str, data_type: str = "variant") -> str:
    """Extract the value at a dotted path, or null if it is missing or cannot be cast to ``data_type``."""
    return f"try_variant_get({variant}, '$.{path}', '{data_type}')"


def keys(variant: str) -> str:
    """Return the keys of a JSON object, or an empty array for any other value."""
    return f"coalesce(map_keys(try_variant_get({variant}, '$', 'map<string,variant>')), array())"


def string_value(variant: str) -> str:
    """Return the value of a JSON string, or null for other types."""
    return f"IF(schema_of_variant({variant}) = 'STRING', string({variant}), NULL)"


def is_number(variant: str) -> str:
    return f"schema_of_variant({variant}) RLIKE '^(BIGINT|DOUBLE|DECIMAL)'"


def tag_strings_and_nulls(text: str) -> str:
    """Prefix every JSON string with the tag marker and replace every null member with ``TAGGED_NULL``."""
    return (
        f"""regexp_replace({text}, {_STRING_OR_NULL_PATTERN}, '"$2{_TAG_MARKER}$1"')"""
    )


def extract_members(tagged_json: str, names: Sequence[str]) -> str:
    """Extract the named members as an array of tagged strings; null unless the input is exactly one JSON object.

    Missing members are null. For duplicate keys, the last value is used.
    """
    fields = [quoted(_TAG_MARKER + name) for name in names]
    schema = f"array<struct<{', '.join(f'{field}: string' for field in fields)}, closing: boolean>>"
    parsed = f"""from_json('[' || {tagged_json} || ',{{"closing":true}}]', {literal(schema)}, {_STRICT_JSON_OPTIONS})"""
    return _if_single_value(
        parsed,
        "pair[0] IS NOT NULL AND pair[1].closing",
        array(f"pair[0].{field}" for field in fields),
    )


def tagged_string(member: str) -> str:
    """Return the untagged value of a JSON string member, or null for other types."""
    return f"IF(startswith({member}, '{_TAG_MARKER}'), substr({member}, 2), NULL)"


def untag_member(member: str) -> str:
    """Strip the tag marker from a string member, leaving other members unchanged."""
    return f"IF(startswith({member}, '{_TAG_MARKER}'), substr({member}, 2), {member})"

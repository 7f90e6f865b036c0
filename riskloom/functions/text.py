"""String helpers. Each function takes and returns SQL expressions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

DECIMAL_PATTERN = r"r'\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z'"
INTEGER_PATTERN = r"r'\A[+-]?[0-9]++\z'"
_ALPHANUMERIC_PATTERN = r"r'[\p{L}\p{Nd}]'"


def is_blank(text: str) -> str:
    """Check whether the text is null, empty or whitespace-only. Never returns null."""
    return rf"(NOT coalesce({text} RLIKE r'(?U)\S', false))"


def decimal_number(text: str) -> str:
    """Parse the text as a double, or null if invalid. Unlike a cast, this rejects padding, 'NaN' and '1d'."""
    return f"IF({text} RLIKE {DECIMAL_PATTERN}, try_cast({text} AS DOUBLE), NULL)"


def _convert_case(function: str, text: str) -> str:
    """Apply ``upper`` or ``lower``. An ASCII fast path saves each executor seconds of loading Unicode case tables."""
    old, new = (
        (ascii_lowercase, ascii_uppercase)
        if function == "upper"
        else (ascii_uppercase, ascii_lowercase)
    )
    return f"IF(length({text}) = octet_length({text}), translate({text}, '{old}', '{new}'), {function}({text}))"


def lower_case(text: str) -> str:
    return _convert_case("lower", text)


def title_case(text: str) -> str:
    """Capitalize every alphanumeric run, preserving the string length.

    ``initcap`` differs on words after a hyphen, slash or digit and may change the length. A single word
    already in title case (the common input) skips the per-character transform.
    """
    upper_char = _convert_case("upper", "letter")
    recased_char = f"""CASE
        WHEN letter NOT RLIKE {_ALPHANUMERIC_PATTERN} THEN letter
        WHEN place > 0 AND substr({text}, place, 1) RLIKE {_ALPHANUMERIC_PATTERN} THEN left({lower_case("letter")}, 1)
        WHEN length({upper_char}) = 1 THEN {upper_char}
        ELSE letter END"""
    return rf"""IF({text} RLIKE r'\A[A-Z][a-z]*+\z', {text},
        array_join(transform(regexp_extract_all({text}, '(?s).', 0), (letter, place) -> {recased_char}), ''))"""


def column_name(text: str) -> str:
    """Lowercase a header field and replace hyphens, spaces and dots with underscores."""
    return f"translate({lower_case(text)}, '- .', '___')"


def sanitise_name(text: str) -> str:
    """Reduce text to ASCII letters, digits and inner underscores, so every learner accepts it as a feature name."""
    return f"trim(BOTH '_' FROM regexp_replace({text}, '[^A-Za-z0-9_]+', '_'))"


def html_escaped(text: str) -> str:
    """Escape text for use between HTML tags. Null becomes an empty string."""
    return f"replace(replace(replace(coalesce(string({text}), ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"

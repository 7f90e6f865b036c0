"""Numeric and date helpers. Each function takes and returns SQL expressions."""

from __future__ import annotations

from collections.abc import Sequence

from riskloom.functions.sql import literal

DAYS_PER_YEAR = 365.25
MICROSECONDS_PER_DAY = 86_400_000_000


def finite_or_null(value: str) -> str:
    """Cast to double, replacing NaN and infinities with null. Relies on Spark ordering NaN above infinity."""
    return f"IF(abs(double({value})) < double('inf'), double({value}), NULL)"


def is_valid_score(score: str = "risk_score") -> str:
    """Check that a score is in [0, 1]; false for null and NaN."""
    return f"({score} IS NOT NULL AND {score} >= -0.0D AND {score} <= 1D)"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def days_to_years(days: str) -> str:
    """Convert a signed day offset to an absolute number of years."""
    return f"abs(double({days})) / {literal(DAYS_PER_YEAR)}"


def mean_of_non_null(values: Sequence[str]) -> str:
    """Return the row-wise mean of the non-null values, or null if all are null."""
    total = " + ".join(f"coalesce({value}, 0D)" for value in values)
    non_null_count = " + ".join(f"int({value} IS NOT NULL)" for value in values)
    return f"try_divide({total}, {non_null_count})"


def bin_index(value: str, edges: Sequence[float]) -> str:
    """Return the right-closed bin index by counting edges strictly below the value. Intended for a few edges."""
    return (
        "("
        + " + ".join(f"int({value} > {literal(float(edge))})" for edge in edges)
        + ")"
    )


def exact_integer(value: str) -> str:
    """Cast a count to decimal so that the product of two counts cannot overflow."""
    return f"CAST({value} AS DECIMAL(18, 0))"


def add_days(timestamp: str, days: int) -> str:
    """Add 24-hour days to a timestamp, regardless of the session time zone."""
    return f"timestamp_micros(unix_micros({timestamp}) + {days * MICROSECONDS_PER_DAY})"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = f"unix_micros({timestamp})"
    return f"date_from_unix_date(int(({micros} - pmod({micros}, {MICROSECONDS_PER_DAY})) DIV {MICROSECONDS_PER_DAY}))"


def utc_date_diff(end_date: str, timestamp: str) -> str:
    """Count calendar days from the UTC date of ``timestamp`` to ``end_date``; negative if ``end_date`` is earlier."""
    return f"bigint(datediff({end_date}, {utc_date(timestamp)}))"

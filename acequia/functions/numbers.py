"""Column expressions that parse numbers from strings. Unparseable and non-finite values become null."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from acequia.functions.text import column, matches_regex

INTEGER = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
PLAIN_DECIMAL_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?"

# Matches a dot when the last separator is a comma, or a comma when the last separator is a dot.
THOUSANDS_SEPARATOR_PATTERN = r"\.(?=.*,[0-9-]*+\z)|,(?=.*\.[0-9-]*+\z)"

# Matches a number embedded in text: digits with optional dot or comma separators and an optional exponent.
NUMBER_TOKEN_PATTERN = (
    r"-?(?:[0-9]+(?:[.,][0-9]+)++|[0-9]+\.?|[.,][0-9]+)(?:[eE][+-]?[0-9]+)?"
)

# Inferred types, narrowest first.
TYPE_NAMES = ("bigint", "double", "string")


def is_finite(number: Column | str) -> Column:
    """Check whether a number is neither NaN nor infinite. Null input returns null."""
    return F.abs(column(number)) < math.inf


def nan_to_null(number: Column | str) -> Column:
    """Convert NaN to null. Spark orders NaN above every number, so it would fail any upper-bound check."""
    return F.nanvl(column(number), F.lit(None).cast("double"))


def _parse_finite_number(text: Column, pattern: str) -> Column:
    # nullif() evaluates its argument once; when() would re-evaluate the upstream regular expressions.
    number = F.regexp_substr(text, F.lit(rf"\A{pattern}\z")).cast("double")
    return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf))


def decimal_number(text: Column | str) -> Column:
    """Parse a number with a dot as the decimal separator and an optional sign and exponent."""
    return _parse_finite_number(F.trim(column(text)), DECIMAL_PATTERN)


def plain_number(text: Column | str) -> Column:
    """Parse plain decimal notation only, such as ``12`` and ``-0.5``."""
    return _parse_finite_number(F.trim(column(text)), PLAIN_DECIMAL_PATTERN)


def measurement(text: Column | str) -> Column:
    """Parse a laboratory result, keeping only digits, dots and minus signs: ``<0.5`` is 0.5, ``7,2`` is 72."""
    return _parse_finite_number(
        F.regexp_replace(column(text), r"[^0-9.-]+", ""), DECIMAL_PATTERN
    )


def loose_number(text: Column | str) -> Column:
    """Parse amounts and percentages with either decimal separator: ``$ 1.234,5``, ``1,234.5``, ``12,5%``."""
    text = column(text)
    cleaned = F.regexp_replace(
        F.regexp_replace(text, r"[^0-9,.-]+", ""), THOUSANDS_SEPARATOR_PATTERN, ""
    )
    divisor = F.when(text.rlike(r"%\p{IsWhite_Space}*+\z"), 100.0).otherwise(1.0)
    return (
        _parse_finite_number(
            F.replace(cleaned, F.lit(","), F.lit(".")), DECIMAL_PATTERN
        )
        / divisor
    )


def extract_first_number(text: Column | str) -> Column:
    """Extract the first number from free text, such as ``<1.4E+04``, ``,5``, or the 10 in ``10 UFC/100mL``.

    The last dot or comma is the decimal separator; the other character is treated as a thousands separator.
    """
    token = F.regexp_substr(column(text), F.lit(NUMBER_TOKEN_PATTERN))
    normalized = F.when(
        token.rlike(r",[^.]*\z"), F.translate(token, ",.", ".")
    ).otherwise(F.translate(token, ",", ""))
    return _parse_finite_number(normalized, DECIMAL_PATTERN)


def inferred_type(text: Column | str) -> Column:
    """Aggregate to the narrowest of ``TYPE_NAMES`` that fits every non-null value, or string if there are none."""
    trimmed = F.trim(column(text))
    is_bigint = F.when(
        matches_regex(trimmed, INTEGER), trimmed.try_cast("bigint")
    ).isNotNull()
    type_index = (
        F.when(is_bigint, 0)
        .when(decimal_number(text).isNotNull(), 1)
        .when(trimmed.isNotNull(), 2)
    )
    return F.coalesce(
        F.get(F.lit(list(TYPE_NAMES)), F.max(type_index)), F.lit("string")
    )


def share(
    numerator: Column | str, denominator: Column | str, per: float = 1.0
) -> Column:
    """Return ``numerator / denominator`` scaled by ``per``, or 0 when the denominator is 0."""
    return F.coalesce(
        F.try_divide(column(numerator) * float(per), column(denominator)), F.lit(0.0)
    )


def rounded_percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Compute a percentage from two counts with exact decimal arithmetic, rounded half-even to two places."""
    percentage = F.try_divide(
        column(numerator).cast("decimal(19,0)") * 100,
        column(denominator).cast("decimal(19,0)"),
    )
    return F.coalesce(F.bround(percentage, 2).cast("double"), F.lit(0.0))

"""Parse numbers and dates from untrusted strings. Invalid input returns null and never raises."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    length,
    octet_length,
    substring,
    when,
)

# Possessive quantifiers avoid backtracking, so very long values are rejected in linear time.
_NUMBER_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
# Zero or underflowing values that a decimal cast rejects (0e99) or takes minutes on (1e-99999999).
_ZERO_OR_UNDERFLOW_PATTERN = r"\A\s*+[+-]?[0.]++[eE]|[eE]-0*+\d{6}"
_DAY_MONTH_YEAR_PATTERN = r"\A\d\d-\d\d-(?!0000)\d{4}\z"


def is_number(text: Column) -> Column:
    """Check for a decimal number with an optional exponent, ignoring surrounding whitespace."""
    return text.rlike(_NUMBER_PATTERN)


def to_integer(text: Column) -> Column:
    """Parse ``text`` as a bigint, rounding half away from zero: '07' is 7, '2.6' is 3."""
    fast_path = when(
        _starts_and_ends_with_digit(text) & ~text.contains("."), text.try_cast("bigint")
    )
    return coalesce(fast_path, _to_decimal(text, "decimal(19,0)").try_cast("bigint"))


def to_money(text: Column) -> Column:
    """Parse ``text`` as a decimal(10,2), rounding half away from zero."""
    # An unguarded cast would accept non-ASCII digits and stall on a huge exponent.
    is_ascii = length(text) == octet_length(text)
    has_cents = substring(text.cast("binary"), -3, 1) == b"."
    fast_path = when(
        _starts_and_ends_with_digit(text) & has_cents & is_ascii,
        text.try_cast("decimal(10,2)"),
    )
    return coalesce(fast_path, _to_decimal(text, "decimal(10,2)"))


def to_day(text: Column) -> Column:
    """Parse ``text`` as a strict DD-MM-YYYY date, returning null if it is invalid."""
    iso_text = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return when(text.rlike(_DAY_MONTH_YEAR_PATTERN), iso_text.try_cast("date"))


def _starts_and_ends_with_digit(text: Column) -> Column:
    """Check whether the text starts and ends with a digit, as nearly all numbers do.

    Matching values can skip the regexes and be cast directly. The guard is needed because a cast
    accepts leading and trailing control characters and is slow on invalid input.
    """
    last_byte = substring(text.cast("binary"), -1, 1)
    return (text >= "0") & (text < ":") & last_byte.between(b"0", b"9")


def _to_decimal(text: Column, decimal_type: str) -> Column:
    normalized = when(text.rlike(_ZERO_OR_UNDERFLOW_PATTERN), "0").otherwise(text)
    return when(is_number(text), normalized.try_cast(decimal_type))

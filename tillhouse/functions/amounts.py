"""Exact monetary arithmetic without floating point: totals, safe division and rate thresholds."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, col, lit, when

AMOUNT_TYPE = "decimal(18,2)"


def to_amount(value: Column | str) -> Column:
    """Cast the value to the decimal type used for monetary totals in reports."""
    return _to_column(value).cast(AMOUNT_TYPE)


def to_amount_or_zero(value: Column | str) -> Column:
    """Cast the value with :func:`to_amount`, replacing null with 0."""
    return to_amount(coalesce_zero(value))


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def to_wide_decimal(value: Column | str) -> Column:
    """Cast a count or amount to a decimal wide enough to multiply without overflow."""
    return _to_column(value).cast("decimal(38,2)")


def ratio(
    numerator: Column | str, denominator: Column | str, places: int = 2
) -> Column:
    """Divide two counts or amounts, rounding once, half away from zero.

    Returns null if the denominator is 0. Spark's decimal division already rounds its result, so
    this truncates at one extra decimal place and rounds that digit to avoid double rounding.
    """
    scale = places + 1
    divisor = _to_column(denominator)
    truncated = call_function(
        "div",
        to_wide_decimal(numerator) * 10**scale,
        when(divisor != 0, to_wide_decimal(divisor)),
    )
    return (truncated * lit(Decimal(1).scaleb(-scale))).cast(f"decimal(18,{places})")


def unit_price(total: Column, quantity: Column) -> Column:
    """Divide like :func:`ratio`, using the faster integer arithmetic a decimal(10,2) total allows."""
    thousandths = call_function(
        "div", (total * 1000).cast("bigint"), when(quantity != 0, quantity)
    )
    return (thousandths * lit(Decimal("0.001"))).cast("decimal(10,2)")


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator`` to two decimals, or null if the denominator is 0."""
    return ratio(to_wide_decimal(numerator) * 100, denominator)


def growth_percent(current: Column | str, previous: Column | str) -> Column:
    """Return the percentage change from ``previous`` to ``current``."""
    return percent(_to_column(current) - _to_column(previous), previous)


def rate_meets_threshold(
    numerator: Column | str, denominator: Column | str, threshold_percent: int
) -> Column:
    """Check whether the unrounded rate is at least the threshold; false if the denominator is 0."""
    return (_to_column(denominator) > 0) & (
        to_wide_decimal(numerator) * 100
        >= to_wide_decimal(denominator) * threshold_percent
    )


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value

"""Calendar arithmetic: date keys, fiscal periods, ages and tenures."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    dayofmonth,
    floor,
    lit,
    month,
    quarter,
    year,
)

# The fiscal year starts in April and is named after the calendar year in which it ends.
_MONTHS_TO_FISCAL_CALENDAR = 9


def timestamp_ntz_literal(timestamp: date | str) -> Column:
    """Create a ``timestamp_ntz`` literal, which is unaffected by the session time zone."""
    return lit(str(timestamp)).cast("timestamp_ntz")


def to_date_key(day: Column) -> Column:
    """Convert a date to the YYYYMMDD integer key of the calendar dimension."""
    return year(day) * 10_000 + month(day) * 100 + dayofmonth(day)


def fiscal_year(day: Column) -> Column:
    """Return the fiscal year: the calendar year, plus 1 from April onward."""
    return year(add_months(day, _MONTHS_TO_FISCAL_CALENDAR))


def fiscal_quarter(day: Column) -> Column:
    """Return the fiscal quarter, from 1 (April to June) to 4 (January to March)."""
    return quarter(add_months(day, _MONTHS_TO_FISCAL_CALENDAR))


def month_boundaries(start: Column, end: Column) -> Column:
    """Count the month boundaries between two dates, e.g. 1 from 31 January to 1 February."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def completed_years(birth_date: Column, day: Column) -> Column:
    """Return the age in whole years as of ``day``, counting a birthday on that date."""
    return floor((to_date_key(day) - to_date_key(birth_date)) / 10_000).cast("int")

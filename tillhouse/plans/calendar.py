"""The calendar dimension: every day from the first order through today."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    datediff,
    dayname,
    dayofmonth,
    dayofweek,
    dayofyear,
    explode,
    last_day,
    lit,
    month,
    monthname,
    quarter,
    sequence,
    struct,
    when,
    year,
)

from tillhouse.entities import ORDERS
from tillhouse.errors import VerificationError
from tillhouse.functions import dates
from tillhouse.operators.cleaning import deduplicate_by_key
from tillhouse.sources.summaries import create_small_dataframe
from tillhouse.sources.warehouse import Transaction

CALENDAR_TABLE = "dim_date"


def build_calendar(orders_df: DataFrame, today: date) -> DataFrame:
    """Build one row per day from the earliest ``order_date`` through today, with no gaps."""
    start_df = orders_df.agg(F.min("order_date").alias("first_day")).filter(
        col("first_day") <= today
    )
    days_df = start_df.select(
        explode(sequence("first_day", lit(today))).alias("calendar_date")
    )
    day = col("calendar_date")
    return days_df.select(
        dates.to_date_key(day).alias("date_id"),
        day,
        year(day).alias("calendar_year"),
        quarter(day).alias("calendar_quarter"),
        month(day).alias("calendar_month"),
        monthname(day).alias("month_name"),
        dayofmonth(day).alias("day_of_month"),
        (dayofweek(day) - 1).alias("day_of_week"),
        dayname(day).alias("day_name"),
        dayofyear(day).alias("day_of_year"),
        dayname(day).isin("Sat", "Sun").alias("is_weekend"),
        (day == last_day(day)).alias("is_month_end"),
        dates.fiscal_year(day).alias("fiscal_year"),
        dates.fiscal_quarter(day).alias("fiscal_quarter"),
    )


def check_calendar(calendar_df: DataFrame) -> DataFrame:
    """Return a one-row summary of the calendar, with checks for missing and duplicate dates."""
    day_count = count("*")
    earliest = F.min("calendar_date")
    latest = F.max("calendar_date")
    continuity_check = when(day_count == datediff(latest, earliest) + 1, "PASS")
    uniqueness_check = when(day_count == count_distinct("calendar_date"), "PASS")
    return calendar_df.agg(
        day_count.alias("total_days"),
        earliest.alias("earliest_date"),
        latest.alias("latest_date"),
        continuity_check.otherwise("FAIL: MISSING DATES").alias(
            "continuous_calendar_check"
        ),
        uniqueness_check.otherwise("FAIL: DUPLICATES FOUND").alias("uniqueness_check"),
    )


def store_calendar(txn: Transaction, orders_df: DataFrame, today: date) -> None:
    """Overwrite the calendar table and validate the result.

    Raises:
        VerificationError: If the written table has missing or duplicate dates.
    """
    summary = check_calendar(
        txn.replace(CALENDAR_TABLE, build_calendar(orders_df, today)).rows
    ).first()
    check_results = {summary.continuous_calendar_check, summary.uniqueness_check}
    if summary.total_days and check_results != {"PASS"}:
        raise VerificationError(f"The calendar is damaged: {summary.asDict()}")


def refresh_calendar(txn: Transaction, today: date) -> None:
    """Rebuild the calendar if its start or end date has changed since it was built."""
    state_key = f"{CALENDAR_TABLE}/span"
    start_date = _refresh_first_order_date(txn)
    if txn.marks.get(state_key) != f"{start_date} to {today}":
        first_order_df = create_small_dataframe(
            txn.spark, [{"order_date": start_date}], "order_date date"
        )
        store_calendar(txn, first_order_df, today)
        txn.marks[state_key] = f"{start_date} to {today}"


def _refresh_first_order_date(txn: Transaction) -> date | None:
    """Incrementally update the cached earliest order and return its date.

    Once an order is cached, the full orders table is rescanned only if that order changes.
    """
    state_key = f"{CALENDAR_TABLE}/earliest_order"
    cached_order = txn.marks.get(state_key)
    changes_df = txn.take_new(ORDERS.change_table, CALENDAR_TABLE)
    if changes_df is not None:
        earliest = F.min(struct(col("order_date").cast("string"), "order_id"))
        needs_full_scan = True
        if cached_order:
            has_cached_order = bool_or(col("order_id") == cached_order[1])
            candidate, needs_full_scan = (
                deduplicate_by_key(ORDERS, changes_df)
                .agg(earliest, has_cached_order)
                .first()
            )
        if needs_full_scan:
            cached_order = None
            candidate = txn.read(ORDERS.clean_table).agg(earliest).first()[0]
        cached_order = txn.marks[state_key] = min(
            map(list, filter(None, [cached_order, candidate])), default=None
        )
    return date.fromisoformat(cached_order[0]) if cached_order else None

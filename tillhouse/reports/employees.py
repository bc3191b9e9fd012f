"""Employee reports: current directory, change audit and month-end payroll."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    last_day,
    least,
    lit,
    sequence,
    to_date,
    trunc,
    when,
)

from tillhouse.entities import EMPLOYEES
from tillhouse.entities.transactions import FIRST_TRADING_DAY
from tillhouse.functions import tiers
from tillhouse.functions.masking import (
    ROLE_COLUMN,
    phone_ending,
    mask_unless_authorized,
    tax_id_edges,
)
from tillhouse.operators.privacy import explode_by_role
from tillhouse.operators.versions import classify_changes
from tillhouse.plans.mart import Mart
from tillhouse.reports import access


def directory(mart: Mart, roles: Sequence[str]) -> DataFrame:
    """Return current employees with PII masked by role. The salary band is visible to all roles."""
    not_on_file = lit(access.NOT_ON_FILE)
    masks = {
        "employee_name": access.MASKED_NAME,
        "address": access.MASKED_ADDRESS,
        "phone_no": coalesce(phone_ending(col("phone_no")), not_on_file),
        "pan_no": coalesce(tax_id_edges(col("pan_no")), not_on_file),
        "salary": None,
    }
    return explode_by_role(mart.current(EMPLOYEES), roles).select(
        ROLE_COLUMN,
        "employee_sk",
        "employee_id",
        "store_id",
        "department",
        "role",
        *(
            mask_unless_authorized(
                access.EMPLOYEE_RECORD_READERS, col(name), mask
            ).alias(f"secure_{name}")
            for name, mask in masks.items()
        ),
        tiers.salary_band(col("salary")).alias("salary_band"),
        "is_current",
    )


def change_audit(mart: Mart) -> DataFrame:
    """Classify each accepted employee record as a hire, a versioned change or a correction."""
    return classify_changes(EMPLOYEES, mart.changes(EMPLOYEES)).select(
        "employee_id",
        col("dw_loaded_at").alias("changed_at"),
        "change_type",
        "changed_columns",
        col("previous.salary").alias("old_salary"),
        col("salary").alias("new_salary"),
    )


def month_end_payroll(mart: Mart) -> DataFrame:
    """Return headcount, payroll and arrivals (hires and transfers in) per store and month end."""
    end_date = least(to_date("effective_end_date"), lit(mart.today + timedelta(days=1)))
    version_periods = mart.versions(EMPLOYEES).select(
        "employee_id",
        "store_id",
        "salary",
        trunc(to_date("effective_start_date"), "month").alias("first_month"),
        add_months(trunc(end_date, "month"), -1).alias("last_month"),
    )
    # Versions are contiguous, so the previous period always covers the previous month end.
    previous_store = lag("store_id").over(
        Window.partitionBy("employee_id").orderBy("first_month")
    )
    period_totals = (
        version_periods.filter("first_month <= last_month")
        .withColumn("arrived", ~col("store_id").eqNullSafe(previous_store))
        .groupBy("store_id", "first_month", "last_month")
        .agg(
            count("*").alias("heads"),
            F.sum("salary").alias("payroll"),
            count_if("arrived").alias("arrived"),
        )
    )
    monthly_totals = period_totals.withColumn(
        "month",
        explode(sequence("first_month", "last_month", expr("INTERVAL 1 MONTH"))),
    )
    arrivals = when(col("month") == col("first_month"), col("arrived")).otherwise(0)
    return (
        monthly_totals.filter(last_day("month") >= FIRST_TRADING_DAY)
        .groupBy(last_day("month").alias("month_end"), "store_id")
        .agg(
            F.sum("heads").alias("head_count"),
            F.sum("payroll").alias("total_payroll"),
            F.sum(arrivals).alias("arrivals"),
        )
    )

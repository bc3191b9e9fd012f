"""Customer reports: lifetime value, age segmentation and cohort retention."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, trunc

from tillhouse.entities import CUSTOMERS
from tillhouse.functions import tiers
from tillhouse.functions.amounts import (
    to_amount,
    to_amount_or_zero,
    coalesce_zero,
    percent,
    ratio,
)
from tillhouse.functions.dates import completed_years, month_boundaries
from tillhouse.functions.masking import (
    ROLE_COLUMN,
    phone_ending,
    mask_unless_authorized,
)
from tillhouse.operators.privacy import explode_by_role
from tillhouse.operators.ranking import with_rank
from tillhouse.plans.mart import Mart
from tillhouse.plans.sales import line_aggregates, order_aggregates
from tillhouse.reports import access


def lifetime_value(mart: Mart, roles: Sequence[str]) -> DataFrame:
    """Return lifetime spend, tier and rank per customer, with name and phone masked by role.

    Unlike in the product and store reports, the return rate is returned lines per unit purchased.
    """
    customer_sales = (
        mart.resolve(mart.sold_lines(), CUSTOMERS)
        .groupBy("customer_id")
        .agg(*line_aggregates())
    )
    customer_orders = (
        mart.resolve(mart.orders(), CUSTOMERS)
        .groupBy("customer_id")
        .agg(*order_aggregates())
    )
    customers = mart.hold(
        mart.current(CUSTOMERS)
        .join(customer_sales, "customer_id", "left")
        .join(customer_orders, "customer_id", "left")
        .select(
            "customer_id",
            "customer_name",
            "phone_number",
            "city",
            "signup_date",
            "orders",
            "units",
            "returned_lines",
            to_amount_or_zero("net").alias("spend"),
        )
    )
    return explode_by_role(
        with_rank(customers, "spend", "customer_rank"), roles
    ).select(
        ROLE_COLUMN,
        "customer_id",
        *(
            mask_unless_authorized(
                access.CUSTOMER_VALUE_READERS, col(name), access.MASKED
            ).alias(name)
            for name in ("customer_name", "phone_number")
        ),
        "city",
        month_boundaries(col("signup_date"), lit(mart.today)).alias("tenure_months"),
        coalesce_zero("orders").alias("lifetime_order_count"),
        col("spend").alias("total_lifetime_spend"),
        coalesce_zero("units").alias("total_lifetime_items"),
        ratio("spend", "orders").alias("avg_order_value"),
        percent("returned_lines", "units").alias("lifetime_return_rate_pct"),
        tiers.lifetime_value_tier(col("spend")).alias("ltv_tier"),
        "customer_rank",
    )


def age_segments(mart: Mart, roles: Sequence[str]) -> DataFrame:
    """Return current customers with exact age and generation, masking name and phone by role."""
    authorized_roles = access.CUSTOMER_SEGMENT_READERS
    phone = col("phone_number")
    secure_name = mask_unless_authorized(
        authorized_roles, col("customer_name"), access.MASKED_NAME
    )
    age = completed_years(col("dob"), lit(mart.today))
    customers = mart.current(CUSTOMERS).withColumn("current_age", age)
    return explode_by_role(customers, roles).select(
        ROLE_COLUMN,
        "customer_sk",
        "customer_id",
        "city",
        "signup_date",
        secure_name.alias("secure_customer_name"),
        mask_unless_authorized(authorized_roles, phone, phone_ending(phone)).alias(
            "secure_phone_number"
        ),
        "current_age",
        tiers.age_segment(col("current_age")).alias("age_segment"),
        "is_current",
    )


def cohort_retention(mart: Mart) -> DataFrame:
    """Return active customers, payments and retention by sign-up month and month of tenure."""
    customer_cohorts = mart.clean(CUSTOMERS).select(
        "customer_id", trunc("signup_date", "month").alias("cohort_month")
    )
    cohort_sizes = customer_cohorts.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    # Pre-aggregate to one row per customer and month. This limits join skew from hot keys and
    # makes the later row count a distinct customer count.
    order_month = trunc("order_date", "month").alias("month")
    monthly_activity = (
        mart.orders().groupBy("customer_id", order_month).agg(*order_aggregates())
    )
    tenure = month_boundaries(col("cohort_month"), col("month")).alias("tenure_months")
    cohort_activity = (
        monthly_activity.join(customer_cohorts, "customer_id")
        .filter("month >= cohort_month")
        .groupBy("cohort_month", tenure)
        .agg(
            count("*").alias("active_customers"),
            F.sum("orders").alias("order_count"),
            to_amount(F.sum("payments")).alias("payment_total"),
        )
    )
    return cohort_activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "tenure_months",
        "cohort_size",
        "active_customers",
        "order_count",
        "payment_total",
        percent("active_customers", "cohort_size").alias("retention_pct"),
    )

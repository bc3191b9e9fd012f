"""Business tiers and health labels. Dashboard filters depend on these thresholds and labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import when

from tillhouse.functions.amounts import rate_meets_threshold

# Supplier countries and their ISO codes.
COUNTRY_CODES = {"INDIA": "IN", "USA": "US", "CHINA": "CN"}
HOME_COUNTRY = "INDIA"


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the first label whose condition is true, or ``default`` if none matches."""
    (label, condition), *remaining = conditions.items()
    case_expr = when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def country_code(country: Column) -> Column:
    """Map an upper-case country name to its two-letter ISO code, or XX if unknown or null."""
    return first_matching_label(
        {code: country == name for name, code in COUNTRY_CODES.items()}, "XX"
    )


def is_domestic(country: Column) -> Column:
    """Check whether the upper-case country name equals ``HOME_COUNTRY``; false for null."""
    return country.eqNullSafe(HOME_COUNTRY)


def discount_tier(discount: Column) -> Column:
    """Map a discount percentage to a tier. A zero discount counts as low."""
    return first_matching_label(
        {
            "Unknown": discount.isNull(),
            "Low (1-10%)": discount <= 10,
            "Medium (11-25%)": discount <= 25,
        },
        "High (26%+)",
    )


def price_tier(price: Column) -> Column:
    """Map a catalog price to a market segment.

    The agreed bands use whole currency units, so a price strictly between 1000 and 1001 matches
    neither middle band and falls through to luxury.
    """
    return first_matching_label(
        {
            "Unknown": price.isNull(),
            "Budget (< 250)": price < 250,
            "Mid-Range (250-1000)": price <= 1000,
            "Premium (1001-2500)": price.between(1001, 2500),
        },
        "Luxury (2500+)",
    )


def salary_band(salary: Column) -> Column:
    """Map a salary to a band coarse enough for callers without access to exact salaries."""
    return first_matching_label(
        {
            "Unknown": salary.isNull(),
            "Band A (< 25K)": salary < 25_000,
            "Band B (25-50K)": salary <= 50_000,
            "Band C (50-75K)": salary <= 75_000,
        },
        "Band D (75K+)",
    )


def age_segment(age: Column) -> Column:
    """Map an age in whole years to a generational marketing segment."""
    return first_matching_label(
        {
            "Unknown": age.isNull(),
            "Under 18 (Minor)": age < 18,
            "18-25 (Gen Z)": age <= 25,
            "26-40 (Millennials)": age <= 40,
            "41-60 (Gen X)": age <= 60,
        },
        "60+ (Seniors)",
    )


def lifetime_value_tier(spend: Column) -> Column:
    """Map a customer's net lifetime spend to a loyalty tier."""
    return first_matching_label(
        {
            "Platinum": spend >= 10_000,
            "Gold": spend >= 5_000,
            "Silver": spend >= 1_000,
            "Bronze": spend > 0,
        },
        "Prospect / Zero-Spend",
    )


def labor_efficiency_tier(revenue: Column, employees: Column) -> Column:
    """Classify revenue per employee. A staffed store with null revenue gets the top tier."""
    return first_matching_label(
        {
            "No Staff Data": _is_null_or_zero(employees),
            "Underperforming": revenue < employees * 500_000,
            "Average": revenue < employees * 1_000_000,
        },
        "High Performing",
    )


def product_return_health(returned_lines: Column, lines: Column) -> Column:
    """Classify a product's risk level by its return rate."""
    return first_matching_label(
        {
            "No Sales Data": _is_null_or_zero(lines),
            "Critical Return Risk": rate_meets_threshold(returned_lines, lines, 10),
            "Watch / Moderate Risk": rate_meets_threshold(returned_lines, lines, 5),
        },
        "Healthy",
    )


def category_return_health(returned_lines: Column, lines: Column) -> Column:
    """Classify a category's risk level by its return rate."""
    return first_matching_label(
        {
            "No Data": _is_null_or_zero(lines),
            "High Return Risk": rate_meets_threshold(returned_lines, lines, 8),
            "Moderate Return Risk": rate_meets_threshold(returned_lines, lines, 4),
        },
        "Healthy",
    )


def store_health(
    returned_lines: Column, lines: Column, late: Column, resolved: Column
) -> Column:
    """Classify a store's health by its return rate and late delivery rate."""
    needs_attention = rate_meets_threshold(
        returned_lines, lines, 8
    ) | rate_meets_threshold(late, resolved, 40)
    return first_matching_label(
        {"No Data": _is_null_or_zero(lines), "Needs Attention": needs_attention},
        "Healthy",
    )


def delivery_health(late: Column, resolved: Column) -> Column:
    """Classify delivery health by the share of resolved shipments that were late."""
    return first_matching_label(
        {
            "No Resolved Data": _is_null_or_zero(resolved),
            "Critical Bottleneck": rate_meets_threshold(late, resolved, 30),
            "Moderate Delay Risk": rate_meets_threshold(late, resolved, 15),
        },
        "Efficient Routing",
    )


def _is_null_or_zero(count: Column) -> Column:
    return count.isNull() | (count == 0)

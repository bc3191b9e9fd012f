"""Edge-case tests for column expressions. Phones, tax IDs and malformed text are synthetic."""

import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from tests.support import create_df, settings
from tillhouse.functions import amounts, dates, masking, parsing, text, tiers


def assert_function_outputs(spark, function, types: str, cases: dict) -> None:
    """Assert that ``function`` maps each ``cases`` key (a scalar or argument tuple) to its value."""
    arguments = [case if isinstance(case, tuple) else (case,) for case in cases]
    schema = ", ".join(
        f"c{position} {data_type}" for position, data_type in enumerate(types.split())
    )
    df = create_df(spark, schema, arguments)
    results = df.select(function(*map(col, df.columns))).collect()
    assert dict(zip(cases, (row[0] for row in results), strict=True)) == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_integer_parses_any_decimal_notation(spark, ansi):
    valid = {
        "7": 7,
        "07": 7,
        "+7": 7,
        "7.0": 7,
        " 7\t\n": 7,
        "7.": 7,
        "70e-1": 7,
        "1E3": 1000,
    }
    rounded = {"2.5": 3, "-2.5": -3, "2.49": 2, ".4": 0, "0e99": 0, "1e-999999999": 0}
    extremes = {str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63), "0" * 5000 + "1": 1}
    invalid = [
        None,
        "",
        " ",
        ".",
        "1,5",
        "1 1",
        "12x",
        "0x1F",
        "1_0",
        "NaN",
        "٧",
        "7\xa0",
        "7d",
    ]
    invalid += ["7\x00", "\x017", "1e", "--1", str(2**63), "9" * 60, "1e999999999"]
    cases = valid | rounded | extremes | dict.fromkeys(invalid)
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_function_outputs(spark, parsing.to_integer, "string", cases)


def test_to_money_rounds_once_and_returns_null_on_overflow(spark):
    valid = {"10.555": "10.56", "10.5549": "10.55", "-0.005": "-0.01", "4e-3": "0"}
    cases = {raw: Decimal(value) for raw, value in valid.items()}
    cases |= {
        "99999999.994": Decimal("99999999.99"),
        "99999999.995": None,
        "Rs 5": None,
        "": None,
    }
    cases |= {
        "1e3": Decimal(1000),
        "1e-999999999": Decimal(0),
        "1٧1": None,
        "1,5": None,
    }
    assert_function_outputs(spark, parsing.to_money, "string", cases)


def test_to_day_requires_exact_format_and_valid_date(spark):
    invalid = ["6-8-2021", "26-08-2021 ", "26-08-2021\n", "2021-08-26"]
    invalid += ["31-02-2021", "29-02-1500", "01-01-0000"]
    cases = {"29-02-2024": date(2024, 2, 29)} | dict.fromkeys(invalid)
    assert_function_outputs(spark, parsing.to_day, "string", cases)


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.squash,
            {
                " a \t\n b ": "a b",
                "a\vb": "a b",
                "a\xa0\xa0b": "a\xa0\xa0b",
                " a ": "a",
            },
        ),
        (
            text.title_case,
            {
                "upper-nym (east)": "Upper-Nym (East)",
                "o'VEL`a=b_c\td": "O'vel`a=b_C\tD",
                "": "",
            }
            | {"éa\xa0éa 3rd": "Éa\xa0éa 3rd"},
        ),
        (text.postal_address, {" N/A ": None, "": None, "NULL": "NULL", "\tNA": "NA"}),
        (
            text.local_phone,
            {"(055) 501-0001": "0555010001", "+91-55501-00001": None, "NA": None},
        ),
        (
            text.international_phone,
            {"+91 55501-00001": "+915550100001", "++++555010": None},
        ),
        (
            text.email_address,
            {
                " A.B@C.COM": "a.b@c.com",
                "a@b": None,
                "a@b.technology": None,
                "a@b.io\n": None,
            },
        ),
        (text.tax_id, {" abcde1234f": "ABCDE1234F", "ABCD1234F": None}),
        (
            text.without_product_tag,
            {
                " thé\t (P-12)": "thé",
                "a (P-1) (P-2)": "a (P-1)",
                "a (P-1) ": "a (P-1)",
                "(P-1)": "",
            }
            | {
                "a (p-1)": "a (p-1)",
                "a (P-1)\n": "a (P-1)\n",
                "12)": "12)",
                "a (P-)": "a (P-)",
            },
        ),
        (masking.phone_ending, {"5550100001": "***-***-0001"}),
        (masking.tax_id_edges, {"ABCDE1234F": "AB******4F"}),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_normalizes_text_and_preserves_nulls(spark, function, cases):
    assert_function_outputs(spark, function, "string", cases | {None: None})


def _round_to_cents(value: Fraction) -> Decimal:
    cents = int(abs(value) * 100 + Fraction(1, 2))
    return Decimal(cents if value >= 0 else -cents) / 100


def test_ratio_matches_exact_arithmetic(spark):
    rng = random.Random(1)
    cents = [
        (rng.randint(-9999, 9999), rng.choice([-200, 8, 40, 333])) for _ in range(300)
    ]
    cents += [(10**17 - 1, 2 * 10**19), (10**17, 2 * 10**19)]
    cases = {
        (Decimal(a) / 100, Decimal(b) / 100): _round_to_cents(Fraction(a, b))
        for a, b in cents
    }
    cases |= {(Decimal(1), Decimal(0)): None, (None, Decimal(1)): None}
    assert_function_outputs(spark, amounts.ratio, "decimal(28,2) decimal(28,2)", cases)


def test_unit_price_matches_exact_arithmetic(spark):
    cases = {
        (Decimal(cents) / 100, quantity): _round_to_cents(
            Fraction(cents, 100 * quantity)
        )
        for cents in (1, 5, 1999, 9_999_999_999)
        for quantity in (1, 2, 3, 200, 2**62)
    }
    assert_function_outputs(
        spark,
        amounts.unit_price,
        "decimal(10,2) bigint",
        cases | {(Decimal(1), 0): None},
    )


def test_age_counts_completed_years_and_tenure_counts_month_boundaries(spark):
    birth_date = date(2000, 2, 29)
    ages = {
        (birth_date, date(2023, 2, 28)): 22,
        (birth_date, date(2023, 3, 1)): 23,
        (birth_date, date(2024, 2, 29)): 24,
    }
    assert_function_outputs(spark, dates.completed_years, "date date", ages)
    months = {
        (date(2024, 1, 31), date(2024, 2, 1)): 1,
        (date(2023, 12, 1), date(2023, 12, 31)): 0,
    }
    assert_function_outputs(spark, dates.month_boundaries, "date date", months)


def test_fiscal_year_starts_in_april(spark):
    march, april = date(2024, 3, 31), date(2024, 4, 1)
    assert_function_outputs(
        spark, dates.fiscal_year, "date", {march: 2024, april: 2025}
    )
    assert_function_outputs(spark, dates.fiscal_quarter, "date", {march: 4, april: 1})


@pytest.mark.parametrize(
    ("function", "types", "values_by_label"),
    [
        (
            tiers.price_tier,
            "double",
            {
                "Unknown": [None],
                "Budget (< 250)": [0, 249.99],
                "Mid-Range (250-1000)": [250, 1000],
            }
            | {
                "Premium (1001-2500)": [1001, 2500],
                "Luxury (2500+)": [1000.5, 2500.01],
            },
        ),
        (
            tiers.discount_tier,
            "int",
            {"Unknown": [None], "Low (1-10%)": [0, 10], "Medium (11-25%)": [11, 25]}
            | {"High (26%+)": [26]},
        ),
        (
            tiers.salary_band,
            "int",
            {
                "Unknown": [None],
                "Band A (< 25K)": [24_999],
                "Band B (25-50K)": [25_000, 50_000],
            }
            | {"Band C (50-75K)": [50_001, 75_000], "Band D (75K+)": [75_001]},
        ),
        (
            tiers.age_segment,
            "int",
            {"Unknown": [None], "Under 18 (Minor)": [17], "18-25 (Gen Z)": [18, 25]}
            | {
                "26-40 (Millennials)": [26, 40],
                "41-60 (Gen X)": [41, 60],
                "60+ (Seniors)": [61],
            },
        ),
        (
            tiers.lifetime_value_tier,
            "int",
            {
                "Prospect / Zero-Spend": [None, -1, 0],
                "Bronze": [1, 999],
                "Silver": [1000, 4999],
            }
            | {"Gold": [5000, 9999], "Platinum": [10_000]},
        ),
        (
            tiers.labor_efficiency_tier,
            "bigint bigint",
            {"No Staff Data": [(5, None), (5, 0)], "Underperforming": [(999_999, 2)]}
            | {
                "Average": [(1_000_000, 2)],
                "High Performing": [(2_000_000, 2), (None, 2)],
            },
        ),
        (
            tiers.product_return_health,
            "int int",
            {"No Sales Data": [(None, None)], "Healthy": [(4999, 100_000)]}
            | {"Watch / Moderate Risk": [(1, 20)], "Critical Return Risk": [(1, 10)]},
        ),
        (
            tiers.category_return_health,
            "int int",
            {
                "No Data": [(0, 0)],
                "Healthy": [(1, 26)],
                "Moderate Return Risk": [(1, 25)],
            }
            | {"High Return Risk": [(2, 25)]},
        ),
        (
            tiers.delivery_health,
            "int int",
            {"No Resolved Data": [(0, 0)], "Efficient Routing": [(3, 21)]}
            | {"Moderate Delay Risk": [(3, 20)], "Critical Bottleneck": [(3, 10)]},
        ),
        (
            tiers.store_health,
            "int int int int",
            {"No Data": [(0, 0, 5, 5)], "Healthy": [(0, 9, 0, 0), (0, 9, None, None)]}
            | {"Needs Attention": [(2, 25, None, None), (0, 25, 2, 5)]},
        ),
        (
            tiers.country_code,
            "string",
            {"IN": ["INDIA"], "US": ["USA"], "XX": [None, "india"]},
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_tier_labels_change_at_exact_thresholds(
    spark, function, types, values_by_label
):
    cases = {
        value: label for label, values in values_by_label.items() for value in values
    }
    assert_function_outputs(spark, function, types, cases)

"""Master data entities and their slowly changing dimension (SCD) policies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, trim, upper

from tillhouse.entities.base import MasterEntity, build_integer_id_rules
from tillhouse.functions import text, tiers
from tillhouse.functions.parsing import to_day, to_integer, to_money

# PII tags, from least to most restricted.
IDENTIFIER = "PII:IDENTIFIER"
SENSITIVE = "PII:SENSITIVE"
HIGHLY_SENSITIVE = "PII:HIGHLY_SENSITIVE"


def _parse_trimmed_date(value: Column) -> Column:
    return to_day(trim(value))


STORES = MasterEntity(
    name="stores",
    parsers={
        "store_id": to_integer,
        "city": text.trimmed_title,
        "address": trim,
        "pincode": to_integer,
        "store_manager": lambda name: coalesce(
            text.trimmed_title(name), lit("Unassigned")
        ),
        "no_of_employees": to_integer,
    },
    rules=lambda today: build_integer_id_rules("store_id"),
    tracked=("city", "address", "pincode", "store_manager", "no_of_employees"),
)

SUPPLIERS = MasterEntity(
    name="suppliers",
    parsers={
        "supplier_id": to_integer,
        "country": text.trimmed_upper,
        "vendor_name": text.squash,
        "vendor_contact": text.international_phone,
        "email_address": text.email_address,
        "address": text.postal_address,
    },
    rules=lambda today: build_integer_id_rules("supplier_id"),
    tracked=("country", "vendor_name", "address"),
    labels={
        "country_code": lambda: tiers.country_code(col("country")),
        "is_domestic": lambda: tiers.is_domestic(col("country")),
    },
)

CUSTOMERS = MasterEntity(
    name="customers",
    parsers={
        "customer_id": to_integer,
        "city": text.trimmed_title,
        "signup_date": _parse_trimmed_date,
        "customer_name": text.squash,
        "dob": _parse_trimmed_date,
        "phone_number": text.local_phone,
        "address": text.postal_address,
    },
    rules=lambda today: {
        **build_integer_id_rules("customer_id"),
        "INVALID_SIGNUP_DATE": col("signup_date") <= today,
        "INVALID_BIRTH_DATE": col("dob") < col("signup_date"),
    },
    personal={
        "customer_name": IDENTIFIER,
        "dob": SENSITIVE,
        "phone_number": SENSITIVE,
        "address": SENSITIVE,
    },
    tracked=("city", "address"),
    fixed=("signup_date",),
)

EMPLOYEES = MasterEntity(
    name="employees",
    parsers={
        "employee_id": to_integer,
        "store_id": to_integer,
        "salary": to_integer,
        "employee_name": text.squash,
        "address": text.postal_address,
        "pan_no": text.tax_id,
        "phone_no": text.local_phone,
        "department": lambda name: upper(text.squash(name)),
        "role": text.squashed_title,
    },
    rules=lambda today: {
        **build_integer_id_rules("employee_id", "store_id"),
        "INVALID_SALARY": col("salary") >= 0,
    },
    personal={
        "employee_name": IDENTIFIER,
        "pan_no": HIGHLY_SENSITIVE,
        "salary": SENSITIVE,
        "phone_no": SENSITIVE,
        "address": SENSITIVE,
    },
    tracked=("store_id", "salary", "address", "department", "role"),
)

PRODUCTS = MasterEntity(
    name="products",
    parsers={
        "product_id": to_integer,
        "product_category": text.squash,
        "product_name": text.squash,
        "category_id": to_integer,
        "supplier_id": to_integer,
        "price": to_money,
    },
    rules=lambda today: {
        **build_integer_id_rules("product_id"),
        "INVALID_PRICE": col("price") >= 0,
    },
    encoding="ISO-8859-1",
    tracked=("price", "category_id", "supplier_id"),
    labels={"price_tier": lambda: tiers.price_tier(col("price"))},
)

CATEGORIES = MasterEntity(
    name="categories",
    parsers={"category_id": to_integer, "category_name": text.squashed_title},
    rules=lambda today: build_integer_id_rules("category_id"),
    tracked=("category_name",),
)

PROMOTIONS = MasterEntity(
    name="promotions",
    parsers={"promotion_id": to_integer, "discount": to_integer},
    rules=lambda today: {
        **build_integer_id_rules("promotion_id"),
        "INVALID_DISCOUNT": col("discount").between(0, 100),
    },
    tracked=("discount",),
    labels={"discount_tier": lambda: tiers.discount_tier(col("discount"))},
)

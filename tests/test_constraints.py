"""Tests that constraints enforced during cleaning also detect later table corruption."""

from tests.support import create_df, collect_sorted_tuples
from tillhouse.entities import EMPLOYEES, SUPPLIERS
from tillhouse.quality.constraints import DECLARED_CONSTRAINTS, find_violations


def collect_violations(spark, entity, schema: str, rows: list[tuple]) -> list[tuple]:
    violations_df = find_violations(
        entity, create_df(spark, schema, rows), DECLARED_CONSTRAINTS[entity]
    )
    return collect_sorted_tuples(
        violations_df, "business_key", "constraint_type", "column_names"
    )


def test_detects_key_pattern_and_phone_length_violations(spark):
    # Synthetic employee records.
    rows = [
        (1, "Lor Ulz", 0, "ABCDE1234F", "5550100001"),
        (1, "", None, None, None),
        (2, "Ana Vel", -1, "abcde1234f", "555"),
        (None, "Zevix Dre", 1, None, None),
    ]
    schema = "employee_id bigint, employee_name string, salary int, pan_no string, phone_no string"
    assert collect_violations(spark, EMPLOYEES, schema, rows) == [
        (None, "NOT_NULL", "employee_id"),
        (1, "PRIMARY_KEY", "employee_id"),
        (2, "CHECK", "pan_no"),
        (2, "CHECK", "phone_no"),
        (2, "CHECK", "salary"),
    ]


def test_unique_constraint_reports_all_duplicates_and_ignores_nulls(spark):
    emails = ["a@example.com", "a@example.com", None, None, "a@b"]
    rows = [(key, "INDIA", "Tarzu", email) for key, email in enumerate(emails)]
    schema = (
        "supplier_id bigint, country string, vendor_name string, email_address string"
    )
    assert collect_violations(spark, SUPPLIERS, schema, rows) == [
        (0, "UNIQUE", "email_address"),
        (1, "UNIQUE", "email_address"),
        (4, "CHECK", "email_address"),
    ]

"""Constraint definitions and violation checks for clean master data."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, length, lit, struct, when

from tillhouse import entities
from tillhouse.entities import Entity
from tillhouse.functions.text import EMAIL_PATTERN, PHONE_DIGITS, TAX_ID_PATTERN
from tillhouse.operators.joins import join_skewed, union_by_name
from tillhouse.plans.mart import Mart


@dataclass(frozen=True)
class Constraints:
    """Table constraints, in addition to the implicit unique, non-null business key.

    Attributes:
        not_null: Columns that must not be null.
        checks: A predicate per column. Null values pass.
        unique: Column groups that must be unique across rows. Rows with a null in them are ignored.
    """

    not_null: tuple[str, ...] = ()
    checks: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    unique: tuple[tuple[str, ...], ...] = ()


def _is_phone(value: Column) -> Column:
    return length(value) == PHONE_DIGITS


def _is_not_negative(value: Column) -> Column:
    return value >= 0


DECLARED_CONSTRAINTS = {
    entities.STORES: Constraints(
        not_null=("city",),
        checks={
            "pincode": lambda value: value.between(110_000, 999_999),
            "no_of_employees": _is_not_negative,
        },
        unique=(("address", "pincode"),),
    ),
    entities.SUPPLIERS: Constraints(
        not_null=("country", "vendor_name"),
        checks={"email_address": lambda value: value.rlike(EMAIL_PATTERN)},
        unique=(("email_address",),),
    ),
    entities.CUSTOMERS: Constraints(
        not_null=("city", "customer_name"), checks={"phone_number": _is_phone}
    ),
    entities.EMPLOYEES: Constraints(
        not_null=("employee_name",),
        checks={
            "salary": _is_not_negative,
            "pan_no": lambda value: value.rlike(TAX_ID_PATTERN),
            "phone_no": _is_phone,
        },
    ),
    entities.PRODUCTS: Constraints(
        not_null=("product_name", "category_id", "supplier_id"),
        checks={"price": _is_not_negative},
    ),
    entities.CATEGORIES: Constraints(
        not_null=("category_name",), unique=(("category_name",),)
    ),
}


def find_declared_violations(mart: Mart) -> DataFrame:
    """Return all violations of the declared constraints in the clean master data tables."""
    return union_by_name(
        find_violations(entity, mart.clean(entity), DECLARED_CONSTRAINTS[entity])
        for entity in DECLARED_CONSTRAINTS
    )


def find_violations(
    entity: Entity, df: DataFrame, constraints: Constraints
) -> DataFrame:
    """Return one row per business key and violation: NOT_NULL, CHECK, UNIQUE or PRIMARY_KEY."""
    key = entity.key
    violation_exprs = [
        when(col(name).isNull(), _constraint_struct("NOT_NULL", name))
        for name in (key, *constraints.not_null)
    ] + [
        when(~predicate(col(name)), _constraint_struct("CHECK", name))
        for name, predicate in constraints.checks.items()
    ]
    violation_dfs = [
        df.select(key, explode(array(*violation_exprs)).alias("broken")).dropna(
            subset="broken"
        ),
        _find_duplicate_values(df, key).select(
            key, _constraint_struct("PRIMARY_KEY", key).alias("broken")
        ),
    ]
    for unique_columns in constraints.unique:
        non_null_df = df.dropna(subset=list(unique_columns)).select(
            key, struct(*unique_columns).alias("value")
        )
        duplicates_df = join_skewed(
            non_null_df,
            _find_duplicate_values(non_null_df, "value"),
            "value",
            "left_semi",
        )
        violation_dfs.append(
            duplicates_df.select(
                key, _constraint_struct("UNIQUE", *unique_columns).alias("broken")
            )
        )
    return union_by_name(violation_dfs).select(
        lit(entity.raw_table).alias("table_name"),
        col(key).alias("business_key"),
        "broken.*",
    )


def _constraint_struct(constraint_type: str, *columns: str) -> Column:
    return struct(
        lit(constraint_type).alias("constraint_type"),
        lit(",".join(columns)).alias("column_names"),
    )


def _find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).count().filter("count > 1").select(column)

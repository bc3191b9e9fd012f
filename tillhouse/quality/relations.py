"""Audits of referential integrity and cardinality, which the loads deliberately do not enforce."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
)

from tillhouse import entities
from tillhouse.entities import Entity
from tillhouse.functions.amounts import to_amount
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.plans.mart import LiveMart, Mart

# Maps each child entity to the parent entities it references by business key.
PARENT_ENTITIES = {
    entities.ORDERS: (entities.CUSTOMERS, entities.STORES, entities.PROMOTIONS),
    entities.ORDER_ITEMS: (entities.ORDERS, entities.PRODUCTS),
    entities.PAYMENTS: (entities.ORDERS,),
    entities.SHIPMENTS: (entities.ORDERS,),
    entities.RETURNS: (entities.ORDER_ITEMS,),
    entities.PRODUCTS: (entities.CATEGORIES, entities.SUPPLIERS),
    entities.EMPLOYEES: (entities.STORES,),
}


def find_orphan_references(mart: LiveMart) -> DataFrame:
    """Find foreign keys in clean rows that have no clean parent, and flag rejected parents.

    Each table is read once to emit both its primary and foreign keys. A single aggregation by key
    then checks all relationships without a join, and hot keys are reduced before the shuffle.
    """
    referencing_entity = col("holder")
    keys = union_by_name(
        _select_primary_and_foreign_keys(mart, entity) for entity in entities.ENTITIES
    ).dropna(subset="missing_id")
    reference_counts = keys.groupBy("column_name", "missing_id").agg(
        bool_or("is_clean").alias("is_clean"),
        *(
            count_if(referencing_entity == child.name).alias(child.raw_table)
            for child in PARENT_ENTITIES
        ),
    )
    orphans = reference_counts.filter("is_clean IS NOT TRUE").unpivot(
        ["column_name", "missing_id", "is_clean"], None, "child_table", "child_rows"
    )
    return orphans.filter("child_rows > 0").select(
        "child_table",
        "column_name",
        "missing_id",
        "child_rows",
        col("is_clean").isNotNull().alias("parent_rejected"),
    )


def find_fan_out(mart: Mart) -> DataFrame:
    """Find orders with multiple payments or shipments, and items with multiple returns.

    Child rows that all share the same value may be duplicates.
    """
    return union_by_name(
        [
            _find_parents_with_multiple_children(
                mart, entities.PAYMENTS, "payment_amount", is_money=True
            ),
            _find_parents_with_multiple_children(
                mart, entities.SHIPMENTS, "status", is_money=False
            ),
            _find_parents_with_multiple_children(
                mart, entities.RETURNS, "refund", is_money=True
            ),
        ]
    )


def _select_primary_and_foreign_keys(mart: LiveMart, entity: Entity) -> DataFrame:
    """Return primary keys with ``is_clean`` and the foreign keys of clean rows with ``holder``."""
    is_valid = col("rejection_reason").isNull()
    null = lit(None)
    dedup_order = [is_valid.desc(), *map(desc, entity.recency)]
    deduplicated = top_n_per_group(mart.judged(entity), [entity.key], dedup_order, 1)

    def build_key_struct(
        column_name: str,
        key_value: Column,
        referencing_entity: Column,
        is_clean: Column,
    ) -> Column:
        return struct(
            lit(column_name).alias("column_name"),
            key_value.alias("missing_id"),
            referencing_entity.cast("string").alias("holder"),
            is_clean.cast("boolean").alias("is_clean"),
        )

    key_structs = [
        build_key_struct(
            parent.key, when(is_valid, col(parent.key)), lit(entity.name), null
        )
        for parent in PARENT_ENTITIES.get(entity, ())
    ]
    if any(entity in parents for parents in PARENT_ENTITIES.values()):
        key_structs.append(
            build_key_struct(entity.key, col(entity.key), null, is_valid)
        )
    return deduplicated.select(inline(array(*key_structs)))


def _find_parents_with_multiple_children(
    mart: Mart, child: Entity, value_column: str, is_money: bool
) -> DataFrame:
    (parent,) = PARENT_ENTITIES[child]
    grouped_by_parent = mart.clean(child).groupBy(col(parent.key).alias("parent_id"))
    child_stats = grouped_by_parent.agg(
        count("*").alias("child_rows"),
        F.min(child.key).alias("first_child_id"),
        F.max(child.key).alias("last_child_id"),
        count_distinct(value_column).alias("distinct_values"),
        to_amount(F.sum(value_column) if is_money else lit(None)).alias("total_amount"),
    )
    return child_stats.filter("child_rows > 1").select(
        lit(child.raw_table).alias("source_table"), "*"
    )

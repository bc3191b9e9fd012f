"""Net changes between two snapshots of a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, stack, struct


def compute_net_changes(
    before_df: DataFrame, after_df: DataFrame, key: str
) -> DataFrame:
    """Return the deletes and inserts that turn ``before_df`` into ``after_df``.

    Both snapshots must have the same columns and one row per key. The result has ``change_action``
    (INSERT or DELETE), ``is_update`` and those columns. An updated key produces a DELETE with its
    old values and an INSERT with its new ones. Only these pairs have ``is_update`` set.
    """
    row_struct = struct(*before_df.columns)
    old, new = col("_old"), col("_new")
    changed_df = (
        before_df.select(key, row_struct.alias("_old"))
        .join(after_df.select(key, row_struct.alias("_new")), key, "full")
        .filter(~old.eqNullSafe(new))
    )
    delete_and_insert = stack(lit(2), lit("DELETE"), old, lit("INSERT"), new)
    actions_df = changed_df.select(
        delete_and_insert.alias("change_action", "_row"),
        (old.isNotNull() & new.isNotNull()).alias("is_update"),
    )
    return actions_df.filter("_row IS NOT NULL").select(
        "change_action", "is_update", "_row.*"
    )


def apply_changes(target_df: DataFrame, changes_df: DataFrame, key: str) -> DataFrame:
    """Apply one set of net changes to ``target_df`` and return the updated snapshot."""
    inserts_df = changes_df.filter("change_action = 'INSERT'").select(
        *target_df.columns
    )
    return inserts_df.unionByName(
        target_df.join(changes_df.select(key), key, "left_anti")
    )

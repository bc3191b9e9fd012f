"""Change data feed of an entity's net inserts, updates and deletes, for downstream replicas.

Clean tables ignore DELETE rows to preserve referential integrity for sales. Replicas must apply
those deletes, so the feed maintains its own state table, storing deleted keys as tombstones.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.concurrency import run_concurrently
from tillhouse.entities import Entity
from tillhouse.functions.parsing import to_integer
from tillhouse.operators.changes import compute_net_changes
from tillhouse.operators.cleaning import judge, select_valid_rows
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.ranking import latest_per_key
from tillhouse.sources.arrivals import Feed, consume_new_batches
from tillhouse.sources.summaries import create_small_dataframe
from tillhouse.sources.warehouse import Transaction

_EVENT_ORDER = ("dw_loaded_at", "row_id")


def change_feed_table_name(entity: Entity) -> str:
    """Return the name of the table that the entity's net changes are appended to."""
    return f"change_feed_{entity.name}"


def publish_changes(
    txn: Transaction, entity: Entity, raw_feed: Feed, today: date, run_no: int
) -> int:
    """Append the net changes from the new rows of ``raw_feed`` to the change feed.

    Late-arriving rows that are older than the stored state of their key are ignored.

    Returns the number of rows appended.
    """
    feed_table = change_feed_table_name(entity)
    state_table = f"change_feed_state_{entity.name}"
    key = entity.key
    batch = consume_new_batches(txn, {entity: raw_feed}, feed_table).get(entity)
    if batch is None and feed_table in txn.tables:
        return 0
    batch_df = (
        batch.rows
        if batch
        else create_small_dataframe(txn.spark, [], entity.raw_schema)
    )
    state_df = _get_latest_states(entity, batch_df, today)
    if batch and not batch.in_order:
        existing_df = txn.read_matching(state_table, state_df.select(key))
        state_df = latest_per_key(
            union_by_name([state_df, existing_df]), [key], _EVENT_ORDER
        )
    after_part = txn.warehouse.write(state_table, state_df)
    keys_df = after_part.rows.select(key)
    before_df = (
        txn.read_matching(state_table, keys_df)
        if state_table in txn.tables
        else after_part.rows.limit(0)
    )

    old_df, new_df = (
        df.filter("is_present").select(*entity.columns)
        for df in (before_df, after_part.rows)
    )
    changes_df = compute_net_changes(old_df, new_df, key).select(
        lit(run_no).alias("run_no"), "*"
    )
    appended_part, _ = run_concurrently(
        txn.spark,
        lambda: txn.append(feed_table, changes_df),
        lambda: txn.upsert(state_table, after_part, key),
    )
    return appended_part.row_count


def _get_latest_states(entity: Entity, raw_df: DataFrame, today: date) -> DataFrame:
    upserts_df = select_valid_rows(entity, judge(entity, raw_df, today)).withColumn(
        "is_present", lit(True)
    )
    deletes_df = raw_df.filter("row_action = 'DELETE'").select(
        to_integer(col(entity.key)).alias(entity.key),
        col("loaded_at").alias("dw_loaded_at"),
        "row_id",
        lit(False).alias("is_present"),
    )
    events_df = union_by_name([upserts_df, deletes_df.dropna(subset=entity.key)])
    return latest_per_key(events_df, [entity.key], _EVENT_ORDER)

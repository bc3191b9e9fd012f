"""Manage dead-letter rows: list them for audits and revalidate them when the rules change."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tillhouse.concurrency import map_concurrently
from tillhouse.entities import Entity, MasterEntity
from tillhouse.operators.cleaning import judge, select_rejected_rows, select_valid_rows
from tillhouse.operators.joins import union_by_name
from tillhouse.plans.approvals import apply_approvals
from tillhouse.plans.cleaning import process_batch
from tillhouse.sources.warehouse import Snapshot, Transaction


def rebuild_dead_letters(
    txn: Transaction, feeds: Mapping[Entity, DataFrame], today: date
) -> None:
    """Rebuild the dead-letter tables from the full feeds, without modifying the clean tables."""

    def rebuild_table(entity: Entity) -> None:
        validated_df = judge(apply_approvals(txn, entity), feeds[entity], today)
        txn.replace(entity.dead_letter_table, select_rejected_rows(validated_df))

    map_concurrently(txn.spark, rebuild_table, feeds)


def list_dead_letters(snapshot: Snapshot, entities: Iterable[Entity]) -> DataFrame:
    """Union the entities' rejected rows into one schema, with raw strings in ``raw_values``."""
    return union_by_name(
        snapshot.read(entity.dead_letter_table).select(
            lit(entity.raw_table).alias("source_table"),
            "row_id",
            expr("array(raw.*)").alias("raw_values"),
            "rejection_reason",
            "quarantined_at",
        )
        for entity in entities
    )


def replay_dead_letters(txn: Transaction, entity: Entity, today: date) -> DataFrame:
    """Revalidate a transaction entity's rejected rows and release those that now pass.

    A released row keeps its original load time, so it replaces a stored row only if it is newer.
    Rows that still fail stay in quarantine. Returns the released rows.

    Raises:
        ValueError: For master data, where replaying an old row would rewrite closed versions.
    """
    if isinstance(entity, MasterEntity):
        raise ValueError(
            f"Rejected {entity.name} cannot be replayed; load corrected rows instead."
        )
    raw_df = txn.read(entity.dead_letter_table).select(
        "raw.*",
        lit("INSERT").alias("row_action"),
        col("quarantined_at").alias("loaded_at"),
        "row_id",
    )
    txn.truncate(entity.dead_letter_table)
    process_batch(txn, entity, raw_df, today, in_order=False)
    return select_valid_rows(entity, judge(apply_approvals(txn, entity), raw_df, today))

"""Dimension stage: merge the master data change logs into the SCD Type 2 dimensions."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tillhouse.concurrency import map_concurrently, run_concurrently
from tillhouse.entities import MASTERS, MasterEntity
from tillhouse.operators.versions import build_scd2_versions
from tillhouse.sources.warehouse import Transaction


@dataclass(frozen=True)
class DimensionCounts:
    """Counts for one dimension in one run. Versions opened equal new keys plus versions closed."""

    source_table: str
    new_keys: int
    versions_opened: int
    versions_closed: int
    current_rows: int
    total_rows: int


def refresh_dimensions(
    txn: Transaction, entities: Iterable[MasterEntity] = MASTERS
) -> list[DimensionCounts]:
    """Merge the changes that the cleaning stage has logged since the last successful run."""
    return map_concurrently(
        txn.spark, lambda entity: _refresh_dimension(txn, entity), entities
    )


def consume_new_versions(
    txn: Transaction, entity: MasterEntity, consumer: str
) -> DataFrame | None:
    """Advance the watermark of ``consumer`` and return the newly opened versions, or None."""
    watermark_state_key = f"{consumer}/read/{entity.dimension_table}"
    watermark = txn.marks.get(watermark_state_key, 0)
    last_surrogate_key = txn.marks.get(_surrogate_counter_state_key(entity), 0)
    if watermark == last_surrogate_key:
        return None
    txn.marks[watermark_state_key] = last_surrogate_key
    return txn.read(entity.dimension_table).filter(
        col(entity.surrogate_key) > watermark
    )


def _refresh_dimension(txn: Transaction, entity: MasterEntity) -> DimensionCounts:
    table = entity.dimension_table
    changes_df = txn.take_new(entity.change_table, table)
    opened_count, closed_count = (
        (0, 0) if changes_df is None else _merge_changes(txn, entity, changes_df)
    )
    count_state_key = f"{table}/keys"
    txn.marks[count_state_key] = (
        txn.marks.get(count_state_key, 0) + opened_count - closed_count
    )
    return DimensionCounts(
        source_table=entity.raw_table,
        new_keys=opened_count - closed_count,
        versions_opened=opened_count,
        versions_closed=closed_count,
        current_rows=txn.marks[count_state_key],
        total_rows=txn.row_count(table),
    )


def _merge_changes(
    txn: Transaction, entity: MasterEntity, changes_df: DataFrame
) -> tuple[int, int]:
    """Merge changes into the dimension and return the number of versions opened and closed."""
    table = entity.dimension_table
    surrogate_key = entity.surrogate_key
    current_df = None
    if txn.row_count(table):
        current_df = txn.read_matching(table, changes_df.select(entity.key)).filter(
            "is_current"
        )
    last_surrogate_key = txn.marks.get(_surrogate_counter_state_key(entity), 0)
    part, rewritten_count = run_concurrently(
        txn.spark,
        lambda: txn.warehouse.write(
            table,
            build_scd2_versions(
                entity, changes_df, current_df, last_surrogate_key, txn.now
            ),
            last_key=F.max(surrogate_key),
            closed=count_if(~col("is_current")),
        ),
        lambda: (
            0
            if current_df is None
            else txn.delete(table, current_df.select(surrogate_key))
        ),
    )
    txn.append(table, part)
    txn.marks[_surrogate_counter_state_key(entity)] = max(
        last_surrogate_key, part.metrics["last_key"] or 0
    )
    return part.row_count - rewritten_count, part.metrics["closed"]


def _surrogate_counter_state_key(entity: MasterEntity) -> str:
    return f"{entity.dimension_table}/last_surrogate_key"

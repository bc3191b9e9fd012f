"""Cleaning stage: quarantine invalid raw rows and upsert valid ones into the clean tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from tillhouse.concurrency import map_concurrently
from tillhouse.entities import Entity, MasterEntity
from tillhouse.errors import LateDataError
from tillhouse.functions.parsing import to_integer
from tillhouse.operators.cleaning import (
    DEAD_LETTER_COLUMNS,
    select_all_validated_rows,
    judge,
    deduplicate_by_key,
    deduplicate_per_load,
    split_duplicate_candidates,
    select_valid_rows,
    select_latest_and_rejected_rows,
)
from tillhouse.operators.joins import join_skewed
from tillhouse.operators.sieve import should_prefilter
from tillhouse.plans.approvals import apply_approvals
from tillhouse.scratch import materialize
from tillhouse.sources.arrivals import Feeds, get_backlog, consume_new_batches
from tillhouse.sources.summaries import create_small_dataframe
from tillhouse.sources.warehouse import Snapshot, Transaction, UpsertCounts

_log = logging.getLogger(__name__)

_READER = "cleaning"


@dataclass(frozen=True)
class CleaningCounts:
    """Row counts for one feed in one cleaning run.

    Every row read is counted as rejected, inserted, updated or superseded by a later row.
    Master data has no quarantine to separate rejected from superseded rows, so both are None.
    """

    source_table: str
    had_new_rows: bool
    rows_read: int
    rows_rejected: int | None
    keys_inserted: int
    keys_updated: int
    rows_superseded: int | None
    clean_rows: int
    dead_letter_rows: int


def get_cleaning_backlog(snapshot: Snapshot, feeds: Feeds) -> DataFrame:
    """Report which feeds have unprocessed rows, how many, and since when they have been pending."""
    return get_backlog(snapshot, feeds, _READER)


def clean_new_rows(txn: Transaction, feeds: Feeds, today: date) -> list[CleaningCounts]:
    """Clean the rows of each bronze feed that have arrived since the last successful run."""
    batches = consume_new_batches(txn, feeds, _READER)

    def clean_entity(entity: Entity) -> CleaningCounts:
        batch = batches.get(entity)
        rows_rejected, upsert_counts = 0, UpsertCounts()
        if batch:
            rows_rejected, upsert_counts = process_batch(
                txn, entity, batch.rows, today, batch.in_order, batch.inserts
            )
        elif entity.clean_table not in txn.tables:
            process_batch(
                txn,
                entity,
                create_small_dataframe(txn.spark, [], entity.raw_schema),
                today,
            )
        rows_read = batch.inserts if batch else 0
        is_master = isinstance(entity, MasterEntity)
        return CleaningCounts(
            source_table=entity.raw_table,
            had_new_rows=batch is not None,
            rows_read=rows_read,
            rows_rejected=None if is_master else rows_rejected,
            keys_inserted=upsert_counts.inserted,
            keys_updated=upsert_counts.replaced,
            rows_superseded=(
                None if is_master else rows_read - rows_rejected - upsert_counts.written
            ),
            clean_rows=txn.row_count(entity.clean_table),
            dead_letter_rows=txn.row_count(entity.dead_letter_table),
        )

    report = map_concurrently(txn.spark, clean_entity, feeds)
    for counts in report:
        _log.info("%s", counts)
    return report


def process_batch(
    txn: Transaction,
    entity: Entity,
    raw_df: DataFrame,
    today: date | None,
    in_order: bool = True,
    row_count: int = 0,
) -> tuple[int, UpsertCounts]:
    """Validate a raw batch and route its rows to the entity's dead-letter, change and clean tables.

    Rejected master data is not quarantined, as it cannot be replayed; it stays in bronze. Pass
    ``in_order=False`` if the batch may be older than the stored data. If ``row_count`` is given and
    large, transaction rows whose key is unique in the batch skip the deduplication shuffle. Returns
    the number of quarantined rows and the upsert counts.

    Raises:
        LateDataError: If late-arriving master data would require rewriting stored versions.
    """
    validate = partial(judge, apply_approvals(txn, entity), today=today)
    batch_keys_df = None
    if not in_order and txn.row_count(entity.clean_table):
        batch_keys_df = raw_df.select(to_integer(col(entity.key)).alias(entity.key))
        if should_prefilter(txn.row_count(entity.clean_table)):
            batch_keys_df = materialize(batch_keys_df)
    if isinstance(entity, MasterEntity):
        changes_df = deduplicate_per_load(
            entity, select_valid_rows(entity, validate(raw_df))
        )
        if batch_keys_df is not None:
            changes_df = _filter_new_changes(
                entity, changes_df, txn.read_near(entity.change_table, batch_keys_df)
            )
        return 0, _upsert_master_data(txn, entity, changes_df)

    if should_prefilter(row_count):
        candidates_df, unique_df = map(
            validate, split_duplicate_candidates(entity, raw_df)
        )
        validated_df = select_latest_and_rejected_rows(entity, candidates_df).union(
            select_all_validated_rows(entity, unique_df)
        )
    else:
        validated_df = select_latest_and_rejected_rows(entity, validate(raw_df))
    if batch_keys_df is not None:
        existing_df = txn.read_near(entity.clean_table, batch_keys_df)
        validated_df = _drop_stale_rows(entity, validated_df, existing_df)
    columns = {False: entity.clean_columns, True: DEAD_LETTER_COLUMNS}
    parts = txn.warehouse.write_forked(
        entity.change_table, validated_df, "is_rejected", columns
    )
    dead_letters = txn.append(entity.dead_letter_table, parts[True])
    # The change log and the clean table share the same data files.
    changes_df = txn.append(entity.change_table, parts[False])
    return dead_letters.row_count, txn.upsert(
        entity.clean_table, changes_df, entity.key
    )


def _upsert_master_data(
    txn: Transaction, entity: MasterEntity, changes_df: DataFrame
) -> UpsertCounts:
    """Log every load's changes, which the dimension needs, and upsert the latest row per key."""
    appended_part = txn.append(entity.change_table, changes_df)
    if not appended_part.row_count:
        return txn.upsert(entity.clean_table, appended_part, entity.key)
    latest_df = deduplicate_by_key(entity, appended_part.rows)
    return txn.upsert(
        entity.clean_table, latest_df, entity.key, retire=appended_part.rows
    )


def _drop_stale_rows(
    entity: Entity, df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Drop valid rows that are not newer than the existing row with the same key."""
    recency = struct(*entity.recency)
    existing_df = existing_df.select(entity.key, recency.alias("_stored"))
    is_stale = col("rejection_reason").isNull() & (recency <= col("_stored"))
    return join_skewed(
        df, existing_df.hint("merge"), entity.key, "left_anti", when=is_stale
    )


def _filter_new_changes(
    entity: MasterEntity, changes_df: DataFrame, change_log_df: DataFrame
) -> DataFrame:
    """Return the changes that are newer than every change log entry for their key.

    A change is dropped if it duplicates or is superseded by the logged row for the same key and
    load. Any other change loaded at or before the key's last logged load raises ``LateDataError``.
    """
    recency = struct(*entity.recency)
    change_log_df = change_log_df.select(entity.key, recency.alias("_logged"))
    is_superseded = expr("dw_loaded_at = _logged.dw_loaded_at") & (
        recency <= col("_logged")
    )
    changes_df = join_skewed(
        changes_df, change_log_df, entity.key, "left_anti", when=is_superseded
    )
    is_late = expr("dw_loaded_at <= _logged.dw_loaded_at")
    if late_row := join_skewed(
        changes_df, change_log_df, entity.key, "left_semi", when=is_late
    ).first():
        raise LateDataError(
            f"{entity.raw_table} has a row of {late_row.dw_loaded_at} for {entity.key} "
            f"{late_row[entity.key]}, whose stored history has gone past that. Rebuild the warehouse."
        )
    return changes_df

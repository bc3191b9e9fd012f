"""Slowly changing dimensions: build effective-dated versions from each key's change history.

The input has one row per key and load, so each window partition has at most one row per load,
regardless of how many duplicates the raw feed contained.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_overlap,
    coalesce,
    col,
    lag,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from tillhouse.entities import MasterEntity
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.functions.tiers import first_matching_label

END_OF_TIME = "9999-12-31 00:00:00"
VALIDITY_COLUMNS = ("effective_start_date", "effective_end_date", "is_current")


def build_scd2_versions(
    entity: MasterEntity,
    updates_df: DataFrame,
    current_df: DataFrame | None = None,
    max_surrogate_key: int = 0,
    now: datetime | None = None,
) -> DataFrame:
    """Build SCD Type 2 versions, applying any number of loads in time order in one pass.

    An update that changes a tracked column closes the current version and opens a new one. Any
    other update overwrites the current version's columns, except for the fixed ones.

    Args:
        entity: Defines which columns are tracked and which are fixed.
        updates_df: One clean row per key and load.
        current_df: The stored current versions of those keys, to which the updates apply. They are
            returned closed or updated, with their existing surrogate keys.
        max_surrogate_key: The highest surrogate key assigned so far. New versions get higher keys
            that are unique but not consecutive, which needs no coordination between tasks.
        now: If given, each version has ``dw_loaded_at``, the time of its last write. That is
            ``now`` if an update opens or overwrites it. Closing a version does not count as a
            write, and neither does an update to an entity that has no columns to overwrite.
    """
    surrogate_key = entity.surrogate_key
    history_df = updates_df.selectExpr(
        *entity.columns,
        "dw_loaded_at",
        f"bigint(NULL) AS {surrogate_key}",
        "CAST(NULL AS timestamp_ntz) AS _written",
    )
    if current_df is not None:
        stored_columns = (
            *entity.columns,
            "effective_start_date",
            surrogate_key,
            "dw_loaded_at",
        )
        history_df = history_df.union(current_df.select(*stored_columns))

    window = _history_window(entity)
    version_start = when(
        _has_tracked_change(entity),
        struct(surrogate_key, "dw_loaded_at", "_written", *entity.fixed),
    )
    # Keep the last row of each version, which holds its final values.
    last_rows_df = (
        history_df.withColumn("_opening", version_start)
        .withColumns(
            {
                "_opened": last("_opening", ignorenulls=True).over(
                    window.rowsBetween(Window.unboundedPreceding, 0)
                ),
                "_closed_at": lead("_opening.dw_loaded_at").over(window),
                "is_current": lead("dw_loaded_at").over(window).isNull(),
            }
        )
        .filter("is_current OR _closed_at IS NOT NULL")
    )
    new_key = monotonically_increasing_id() + (max_surrogate_key + 1)
    versions_df = last_rows_df.withColumns(
        {
            surrogate_key: coalesce(f"_opened.{surrogate_key}", new_key),
            **{name: col(f"_opened.{name}") for name in entity.fixed},
            **{name: label() for name, label in entity.labels.items()},
            "effective_start_date": col("_opened.dw_loaded_at"),
            "effective_end_date": coalesce(
                "_closed_at", timestamp_ntz_literal(END_OF_TIME)
            ),
        }
    )
    columns = [surrogate_key, *entity.columns, *entity.labels, *VALIDITY_COLUMNS]
    if now is not None:
        previous_write_column = "_written" if entity.overwritten else "_opened._written"
        columns.append(
            coalesce(previous_write_column, timestamp_ntz_literal(now)).alias(
                "dw_loaded_at"
            )
        )
    return versions_df.select(*columns)


def classify_changes(entity: MasterEntity, updates_df: DataFrame) -> DataFrame:
    """Compare each row with the previous row for its key and classify the change.

    Adds ``previous`` (a struct of the earlier values, null for a new key), ``changed_columns``
    (in alphabetical order) and ``change_type``: INSERT for a new key, SCD2 if a tracked column
    differs, else SCD1.
    """
    attributes = sorted(entity.columns[1:])
    is_new = col("previous").isNull()
    changed_names = [
        when(~is_new & ~col(name).eqNullSafe(col(f"previous.{name}")), name)
        for name in attributes
    ]
    is_scd2 = arrays_overlap("changed_columns", lit(list(entity.tracked)))
    return (
        updates_df.withColumn(
            "previous", lag(struct(*attributes)).over(_history_window(entity))
        )
        .withColumn("changed_columns", array_compact(array(*changed_names)))
        .withColumn(
            "change_type",
            first_matching_label({"INSERT": is_new, "SCD2": is_scd2}, "SCD1"),
        )
    )


def _history_window(entity: MasterEntity) -> WindowSpec:
    return Window.partitionBy(entity.key).orderBy("dw_loaded_at")


def _has_tracked_change(entity: MasterEntity) -> Column:
    tracked_values = struct(*entity.tracked)
    return ~tracked_values.eqNullSafe(lag(tracked_values).over(_history_window(entity)))

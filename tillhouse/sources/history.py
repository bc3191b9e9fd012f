"""Read externally loaded bronze tables: one Parquet table per entity, with full load history."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.entities import Entity
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.sources.arrivals import Deliveries, Feed, ParquetFiles


def read_raw(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read ``<data_dir>/raw_<entity>.parquet`` with the entity's declared schema."""
    return spark.read.schema(entity.raw_schema).parquet(
        _raw_table_path(data_dir, entity)
    )


def read_history(
    spark: SparkSession, data_dir: str, entities: Iterable[Entity]
) -> dict[Entity, DataFrame]:
    """Read the raw table for each entity."""
    return {entity: read_raw(spark, data_dir, entity) for entity in entities}


def build_folder_feeds(data_dir: str, entities: Iterable[Entity]) -> dict[Entity, Feed]:
    """Build a feed per raw table so that the cleaning stage reads new files incrementally."""
    return {
        entity: ParquetFiles(entity, _raw_table_path(data_dir, entity))
        for entity in entities
    }


def build_replay_feeds(
    history: Mapping[Entity, DataFrame], cutoffs: Sequence[datetime | None]
) -> dict[Entity, Feed]:
    """Build feeds that replay history as one batch per ascending cutoff; None means unbounded."""

    def build_feed(raw_df: DataFrame) -> Feed:
        start_times = [None, *cutoffs]
        return Deliveries(
            len(cutoffs),
            lambda offset: filter_by_load_time(
                raw_df, start_times[offset], cutoffs[-1]
            ),
        )

    return {entity: build_feed(raw_df) for entity, raw_df in history.items()}


def filter_by_load_time(
    df: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Return rows with ``loaded_at`` in ``[start, end)``; None leaves that side unbounded."""
    if start is not None:
        df = df.filter(col("loaded_at") >= timestamp_ntz_literal(start))
    return (
        df if end is None else df.filter(col("loaded_at") < timestamp_ntz_literal(end))
    )


def _raw_table_path(data_dir: str, entity: Entity) -> str:
    return f"{data_dir.rstrip('/')}/{entity.raw_table}.parquet"

"""PII-masked table copies for unrestricted analyst use, based solely on stored privacy tags."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct

from tillhouse.concurrency import map_concurrently
from tillhouse.entities import Entity
from tillhouse.operators.joins import cross_join_aggregates, union_by_name
from tillhouse.operators.privacy import get_privacy_tags, nullify_pii_columns
from tillhouse.sources.warehouse import Snapshot, Transaction


def analyst_table_name(entity: Entity) -> str:
    """Return the name of the PII-masked copy of an entity's clean table."""
    return f"analyst_{entity.name}"


def publish_analyst_copies(txn: Transaction, entities: Iterable[Entity]) -> None:
    """Overwrite each entity's analyst copy with its clean table, setting PII columns to null."""

    def publish_copy(entity: Entity) -> None:
        txn.replace(
            analyst_table_name(entity),
            nullify_pii_columns(txn.read(entity.clean_table)),
        )

    map_concurrently(txn.spark, publish_copy, entities)


def build_privacy_catalog(snapshot: Snapshot, entities: Iterable[Entity]) -> DataFrame:
    """Return each column's stored PII tag and non-null counts in the clean and analyst tables."""
    return union_by_name(_build_entity_catalog(snapshot, entity) for entity in entities)


def _build_entity_catalog(snapshot: Snapshot, entity: Entity) -> DataFrame:
    clean_df = snapshot.read(entity.clean_table)
    analyst_df = snapshot.read(analyst_table_name(entity))
    tags = get_privacy_tags(clean_df)
    counts_df = cross_join_aggregates(
        clean_df.agg(array(*map(count, entity.columns)).alias("stored")),
        analyst_df.agg(array(*map(count, entity.columns)).alias("exposed")),
    )
    catalog_entries = [
        struct(
            lit(name).alias("column_name"),
            lit(tags.get(name)).cast("string").alias("pii_tag"),
            col("stored")[index].alias("values_stored"),
            col("exposed")[index].alias("values_exposed"),
        )
        for index, name in enumerate(entity.columns)
    ]
    return counts_df.select(
        lit(entity.raw_table).alias("table_name"), inline(array(*catalog_entries))
    )

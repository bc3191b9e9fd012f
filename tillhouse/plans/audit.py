"""Last write times of dimension versions and fact rows, for auditing in-place updates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, row_number

from tillhouse.entities import MASTERS, Entity
from tillhouse.operators.joins import union_by_name
from tillhouse.plans.facts import FACTS
from tillhouse.sources.warehouse import Snapshot


def get_last_write_times(snapshot: Snapshot) -> DataFrame:
    """Return ``dw_loaded_at`` for every gold row, numbering each key's versions by start date."""

    def read_write_times(table: str, entity: Entity, version_no: Column) -> DataFrame:
        return snapshot.read(table).select(
            lit(entity.raw_table).alias("source_table"),
            col(entity.key).alias("business_key"),
            version_no.alias("version_no"),
            "dw_loaded_at",
        )

    def number_versions(entity: Entity) -> Column:
        return row_number().over(
            Window.partitionBy(entity.key).orderBy("effective_start_date")
        )

    dimension_dfs = [
        read_write_times(entity.dimension_table, entity, number_versions(entity))
        for entity in MASTERS
    ]
    return union_by_name(
        dimension_dfs
        + [read_write_times(fact.table, fact.grain, lit(1)) for fact in FACTS]
    )

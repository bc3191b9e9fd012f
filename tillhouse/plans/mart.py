"""Reporting data marts: clean tables, dimensions and sales facts, from a warehouse or bronze."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import date
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit

from tillhouse.entities import (
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    RETURNS,
    SHIPMENTS,
    Entity,
    MasterEntity,
)
from tillhouse.operators.cleaning import (
    judge,
    deduplicate_by_key,
    deduplicate_per_load,
    select_valid_rows,
)
from tillhouse.operators.joins import join_skewed, join_as_of
from tillhouse.operators.versions import build_scd2_versions
from tillhouse.plans import sales
from tillhouse.plans.calendar import CALENDAR_TABLE, build_calendar
from tillhouse.scratch import materialize
from tillhouse.sources.history import read_raw
from tillhouse.sources.warehouse import Snapshot

HISTORY_START_STATE_KEY = "history_starts_on"


class Mart(ABC):
    """Interface to the tables that reports query, as of the business date ``today``."""

    def __init__(self, today: date) -> None:
        self.today = today

    @abstractmethod
    def clean(self, entity: Entity) -> DataFrame:
        """Return the latest valid row per key."""

    @abstractmethod
    def changes(self, entity: MasterEntity) -> DataFrame:
        """Return the change log: valid rows deduplicated per key and load."""

    @abstractmethod
    def versions(self, entity: MasterEntity) -> DataFrame:
        """Return the SCD Type 2 dimension, with one row per version."""

    def current(self, entity: MasterEntity) -> DataFrame:
        """Return the current version of each key."""
        return self.versions(entity).filter("is_current")

    def attribution_day(self) -> Column:
        """Return the date used for a sale's point-in-time dimension lookups."""
        return col("order_date")

    def as_of_sale(
        self,
        df: DataFrame,
        entity: MasterEntity,
        *attributes: Column | str,
        how: str = "inner",
    ) -> DataFrame:
        """Join ``attributes`` from the dimension version in effect at the time of each sale."""
        versions_df = self.versions(entity)
        as_of_date = self.attribution_day()
        return join_as_of(
            df,
            versions_df,
            entity.key,
            attributes,
            how,
            day=as_of_date,
            today=self.today,
        )

    def as_of_today(
        self,
        df: DataFrame,
        entity: MasterEntity,
        *attributes: Column | str,
        how: str = "inner",
    ) -> DataFrame:
        """Join ``attributes`` from the current dimension version on the business key."""
        return join_skewed(
            df, self.current(entity).select(entity.key, *attributes), entity.key, how
        )

    @abstractmethod
    def calendar(self) -> DataFrame:
        """Return the calendar dimension."""

    @abstractmethod
    def sold_lines(self) -> DataFrame:
        """At least the columns of :func:`tillhouse.plans.sales.sold_lines`."""

    @abstractmethod
    def orders(self) -> DataFrame:
        """At least the columns of :func:`tillhouse.plans.sales.settled_orders`."""

    @abstractmethod
    def resolve(
        self,
        df: DataFrame,
        entity: MasterEntity,
        *attributes: Column | str,
        how: str = "inner",
    ) -> DataFrame:
        """Join ``attributes`` from the dimension version that each line or order is attributed to.

        ``how`` is ``inner`` to drop rows with no matching version, or ``left`` to keep them.
        """

    @abstractmethod
    def hold(self, df: DataFrame) -> DataFrame:
        """Prepare an intermediate result so that a report can reuse it without recomputation."""


class StoredMart(Mart):
    """Mart backed by a warehouse snapshot. Reports over it stay lazy, so they can be views."""

    def __init__(self, tables: Snapshot, today: date) -> None:
        super().__init__(today)
        self._tables = tables

    def clean(self, entity: Entity) -> DataFrame:
        return self._tables.read(entity.clean_table)

    def changes(self, entity: MasterEntity) -> DataFrame:
        return self._tables.read(entity.change_table)

    def versions(self, entity: MasterEntity) -> DataFrame:
        return self._tables.read(entity.dimension_table)

    def attribution_day(self) -> Column:
        # A warehouse built from one export has no prior history, so older sales use its versions.
        history_start_date = lit(self._tables.marks.get(HISTORY_START_STATE_KEY)).cast(
            "date"
        )
        return greatest("order_date", history_start_date)

    def calendar(self) -> DataFrame:
        return self._tables.read(CALENDAR_TABLE)

    def sold_lines(self) -> DataFrame:
        return self._tables.read(sales.LINE_FACT_TABLE)

    def orders(self) -> DataFrame:
        return self._tables.read(sales.ORDER_FACT_TABLE)

    def resolve(
        self,
        df: DataFrame,
        entity: MasterEntity,
        *attributes: Column | str,
        how: str = "inner",
    ) -> DataFrame:
        key = entity.surrogate_key
        if attributes:
            return join_skewed(
                df, self.versions(entity).select(key, *attributes), key, how
            )
        return df.filter(col(key).isNotNull()) if how == "inner" else df

    def hold(self, df: DataFrame) -> DataFrame:
        # Spark reuses identical shuffle exchanges. Partitioning by every column prevents column
        # pruning from producing a different exchange for each consumer.
        return df.repartition(*df.columns)


class LiveMart(Mart):
    """Mart derived on the fly from bronze rows, with point-in-time attribution.

    It needs no warehouse, and a report parses only the tables and columns that it uses.

    Args:
        raw_reader: Returns every row ever loaded for an entity.
        today: The business date.
    """

    def __init__(self, raw_reader: Callable[[Entity], DataFrame], today: date) -> None:
        super().__init__(today)
        self._raw = raw_reader
        # Memoize these plans: they are slow to analyze, and most reports use them more than once.
        self.judged = cache(self.judged)
        self.clean = cache(self.clean)
        self.versions = cache(self.versions)

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, today: date | None = None
    ) -> LiveMart:
        """Create a mart over a directory of ``raw_*.parquet`` tables, by default as of today."""
        return cls(partial(read_raw, spark, data_dir), today or date.today())

    def judged(self, entity: Entity) -> DataFrame:
        """Return every INSERT row, parsed and validated, with its rejection reason if any."""
        return judge(entity, self._raw(entity), self.today)

    def valid(self, entity: Entity) -> DataFrame:
        """Return all valid rows, including superseded ones."""
        return select_valid_rows(entity, self.judged(entity))

    def clean(self, entity: Entity) -> DataFrame:
        return deduplicate_by_key(entity, self.valid(entity))

    def changes(self, entity: MasterEntity) -> DataFrame:
        return deduplicate_per_load(entity, self.valid(entity))

    def versions(self, entity: MasterEntity) -> DataFrame:
        return build_scd2_versions(entity, self.changes(entity))

    def calendar(self) -> DataFrame:
        return build_calendar(self.clean(ORDERS), self.today)

    def sold_lines(self) -> DataFrame:
        return sales.sold_lines(*map(self.clean, (ORDER_ITEMS, ORDERS, RETURNS)))

    def orders(self) -> DataFrame:
        return sales.enrich_orders(*map(self.clean, (ORDERS, PAYMENTS, SHIPMENTS)))

    def resolve(
        self,
        df: DataFrame,
        entity: MasterEntity,
        *attributes: Column | str,
        how: str = "inner",
    ) -> DataFrame:
        return self.as_of_sale(df, entity, *attributes, how=how)

    def hold(self, df: DataFrame) -> DataFrame:
        # Materialize to avoid cleaning entire bronze tables again on each read.
        return materialize(df)

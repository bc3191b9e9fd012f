"""Run a stage over a directory of bronze history and return its output table or run report.

Each function populates a new warehouse using the same incremental stages as the daily refresh.
Clean tables and dimensions do not depend on how loads are batched, so they process the full
history in a single run. The others follow the session's backfill runs.
"""

from __future__ import annotations

from dataclasses import asdict
from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse import entities
from tillhouse.entities import Entity, MasterEntity
from tillhouse.functions.amounts import to_amount_or_zero
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.versions import VALIDITY_COLUMNS
from tillhouse.plans import audit, change_feed, quarantine
from tillhouse.plans.approvals import approve_statuses
from tillhouse.plans.backfill import Backfill, build_replay_mart
from tillhouse.plans.calendar import CALENDAR_TABLE, store_calendar
from tillhouse.plans.cleaning import clean_new_rows
from tillhouse.sources.summaries import create_small_dataframe
from tillhouse.sources.warehouse import Warehouse

# Statuses approved by the operations team in addition to the three that cleaning accepts.
NEWLY_APPROVED_STATUSES = ("CANCELLED", "PENDING")
# The time of day at which the daily refresh runs.
RUN_TIME = time(6)

_FACT_MEASURES = {}
_FACT_AMOUNT = {}


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed order headers, quarantining rows with unparseable IDs or invalid dates."""
    return _build_clean_table(spark, data_dir, entities.ORDERS)


def silver_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed order lines with a unit price and tags stripped from product names."""
    return _build_clean_table(spark, data_dir, entities.ORDER_ITEMS)


def silver_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with exact amounts, quarantining unparseable and non-positive ones."""
    return _build_clean_table(spark, data_dir, entities.PAYMENTS)


def silver_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product returns with exact refund amounts and late corrections applied."""
    return _build_clean_table(spark, data_dir, entities.RETURNS)


def silver_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shipment's latest accepted status."""
    return _build_clean_table(spark, data_dir, entities.SHIPMENTS)


def silver_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per store, with normalized casing."""
    return _build_clean_table(spark, data_dir, entities.STORES)


def silver_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per supplier, with invalid contact details set to null."""
    return _build_clean_table(spark, data_dir, entities.SUPPLIERS)


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with a valid sign-up date, with PII columns tagged."""
    return _build_clean_table(spark, data_dir, entities.CUSTOMERS)


def silver_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per promotion with an integer discount of 0 to 100 percent."""
    return _build_clean_table(spark, data_dir, entities.PROMOTIONS)


def silver_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per employee, with tax ID and phone validated and PII columns tagged."""
    return _build_clean_table(spark, data_dir, entities.EMPLOYEES)


def silver_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per category, with a normalized name."""
    return _build_clean_table(spark, data_dir, entities.CATEGORIES)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product catalog with exact prices and brand spelling preserved."""
    return _build_clean_table(spark, data_dir, entities.PRODUCTS)


def dim_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store history, with every attribute tracked as SCD2."""
    return _build_dimension(spark, data_dir, entities.STORES)


def dim_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return supplier history: SCD2 for name, country and address; SCD1 for contact details."""
    return _build_dimension(spark, data_dir, entities.SUPPLIERS).select(
        "supplier_sk",
        "supplier_id",
        "country",
        "country_code",
        "is_domestic",
        "vendor_name",
        "vendor_contact",
        "email_address",
        "address",
        *VALIDITY_COLUMNS,
    )


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer history: SCD2 for location; SCD1 for name, birth date and phone."""
    return _build_dimension(spark, data_dir, entities.CUSTOMERS)


def dim_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employee history: SCD2 for salary, transfers and location; SCD1 for personal data."""
    return _build_dimension(spark, data_dir, entities.EMPLOYEES)


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product history: SCD2 for price, category and supplier; SCD1 for spelling changes."""
    return _build_dimension(spark, data_dir, entities.PRODUCTS)


def dim_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category history, so that past sales keep the name in effect at the time of sale."""
    return _build_dimension(spark, data_dir, entities.CATEGORIES)


def dim_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return promotion history, with a version and a tier for each discount."""
    return _build_dimension(spark, data_dir, entities.PROMOTIONS)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored, validated calendar, from the first clean order through today."""
    mart = build_replay_mart(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    with warehouse.transaction() as txn:
        store_calendar(txn, mart.clean(entities.ORDERS), mart.today)
    return warehouse.read(CALENDAR_TABLE)


def quarantine_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rejected transaction row with its raw values and first rejection reason."""
    return _build_dead_letters(spark, data_dir, entities.TRANSACTIONS)


def master_data_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rejected master data row with its reason, so that its owner can resubmit it."""
    return _build_dead_letters(spark, data_dir, entities.MASTERS)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean shipments after replaying quarantined rows with newly approved statuses."""
    backfill = Backfill(spark, data_dir, [entities.SHIPMENTS])
    with backfill.warehouse.transaction() as txn:
        clean_new_rows(txn, backfill.feeds, backfill.today)
    entity = entities.SHIPMENTS
    with backfill.warehouse.transaction() as txn:
        approve_statuses(txn, NEWLY_APPROVED_STATUSES)
        released_df = quarantine.replay_dead_letters(txn, entity, backfill.today)

    join_keys = [entity.key, *entity.recency]
    replayed_df = released_df.select(*join_keys, lit(True).alias("released")).distinct()
    shipments_df = backfill.warehouse.read(entity.clean_table).join(
        replayed_df, join_keys, "left"
    )
    from_replay = col("released").isNotNull().alias("from_replay")
    return shipments_df.select(*entity.columns, "dw_loaded_at", from_replay)


def customer_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's net customer inserts, update pre- and post-images, and deletes."""
    entity = entities.CUSTOMERS
    backfill = Backfill(spark, data_dir, [entity])
    for run_no, feeds in backfill.runs():
        with backfill.warehouse.transaction() as txn:
            change_feed.publish_changes(
                txn, entity, feeds[entity], backfill.today, run_no
            )
    return backfill.warehouse.read(change_feed.change_feed_table_name(entity))


def stage_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaning stage's row counts per run for each of the five transaction feeds."""
    backfill = Backfill(spark, data_dir, entities.TRANSACTIONS)
    report = []
    for run_no, feeds in backfill.runs():
        with backfill.warehouse.transaction() as txn:
            run_counts = clean_new_rows(txn, feeds, backfill.today)
        report += [{"run_no": run_no, **asdict(counts)} for counts in run_counts]
    return create_small_dataframe(
        spark,
        report,
        "run_no int, source_table string, rows_read bigint, rows_rejected bigint, "
        "keys_inserted bigint, keys_updated bigint, rows_superseded bigint, clean_rows bigint, "
        "dead_letter_rows bigint",
    )


def stage_gold_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of versions opened and closed per run for each dimension."""
    backfill = Backfill(spark, data_dir, entities.MASTERS)
    report = [
        {"run_no": run_no, **asdict(counts)}
        for run_no, feeds in backfill.runs()
        for counts in backfill.clean_and_version(feeds)
    ]
    return create_small_dataframe(
        spark,
        report,
        "run_no int, source_table string, new_keys bigint, versions_opened bigint, "
        "versions_closed bigint, current_rows bigint, total_rows bigint",
    )


def _build_clean_table(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    backfill = Backfill(spark, data_dir, [entity])
    with backfill.warehouse.transaction() as txn:
        clean_new_rows(txn, backfill.feeds, backfill.today)
    return backfill.warehouse.read(entity.clean_table).drop("row_id")


def _build_dimension(
    spark: SparkSession, data_dir: str, entity: MasterEntity
) -> DataFrame:
    backfill = Backfill(spark, data_dir, [entity])
    backfill.clean_and_version(backfill.feeds)
    return backfill.warehouse.read(entity.dimension_table).drop("dw_loaded_at")


def _build_dead_letters(
    spark: SparkSession, data_dir: str, sources: tuple[Entity, ...]
) -> DataFrame:
    backfill = Backfill(spark, data_dir, sources)
    with backfill.warehouse.transaction() as txn:
        quarantine.rebuild_dead_letters(txn, backfill.history, backfill.today)
    return quarantine.list_dead_letters(backfill.warehouse.snapshot(), sources)

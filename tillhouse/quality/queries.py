"""Entry points that run each data quality check on a directory of bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import CUSTOMERS, EMPLOYEES, ENTITIES, TRANSACTIONS
from tillhouse.plans.backfill import Backfill, build_replay_mart
from tillhouse.plans.cleaning import clean_new_rows
from tillhouse.quality import (
    constraints,
    governance,
    profiling,
    reconciliation,
    relations,
    timelines,
)
from tillhouse.sources.history import read_history


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column of the twelve bronze tables."""
    return profiling.profile_columns(read_history(spark, data_dir, ENTITIES))


def source_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the transaction feeds against the source's key and length constraints."""
    return profiling.count_source_schema_violations(
        read_history(spark, data_dir, TRANSACTIONS)
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean master data rows that violate a declared constraint."""
    return constraints.find_declared_violations(build_replay_mart(spark, data_dir))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys with no clean parent row, across all eleven relationships."""
    return relations.find_orphan_references(build_replay_mart(spark, data_dir))


def fact_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders and items that would fan out when joined to their child tables."""
    return relations.find_fan_out(build_replay_mart(spark, data_dir))


def fact_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the order item fact's totals, dropped lines and unresolved keys per lookup mode."""
    return reconciliation.compare_lookups(build_replay_mart(spark, data_dir))


def unresolved_sales_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales lines with no matching dimension version, by dimension and cause."""
    return reconciliation.diagnose_unresolved_sales(build_replay_mart(spark, data_dir))


def dimension_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key counts, version counts and SCD Type 2 integrity violations per dimension."""
    return timelines.check_dimensions(build_replay_mart(spark, data_dir))


def calendar_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the calendar for completeness and report the sales it does not cover."""
    return reconciliation.check_calendar_coverage(build_replay_mart(spark, data_dir))


def order_payment_tie_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile revenue with payments and classify the variance for each order."""
    return reconciliation.reconcile_payments(build_replay_mart(spark, data_dir))


def shipment_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status distribution of accepted and quarantined shipments."""
    return reconciliation.summarize_shipment_statuses(
        build_replay_mart(spark, data_dir)
    )


def pii_tag_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the privacy catalog for the customer and employee tables and their analyst copies."""
    pii_entities = (CUSTOMERS, EMPLOYEES)
    backfill = Backfill(spark, data_dir, pii_entities)
    with backfill.warehouse.transaction() as txn:
        clean_new_rows(txn, backfill.feeds, backfill.today)
    with backfill.warehouse.transaction() as txn:
        governance.publish_analyst_copies(txn, pii_entities)
    return governance.build_privacy_catalog(backfill.warehouse.snapshot(), pii_entities)

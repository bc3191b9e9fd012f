"""Helpers for building small inputs and for comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime

import duckdb
from pyspark.sql import DataFrame

from tillhouse import sqlspec
from tillhouse.entities import ENTITIES
from tillhouse.sources.arrivals import Deliveries
from tillhouse.sources.summaries import create_small_dataframe

TODAY = date(2024, 9, 1)


def create_df(spark, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples."""
    columns = create_small_dataframe(spark, [], schema).columns
    return create_small_dataframe(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def create_bronze_df(spark, entity, *rows) -> DataFrame:
    """Create bronze INSERT rows from ``(loaded_at, *values)`` tuples, numbered in input order."""
    records = [
        {
            **dict(zip(entity.columns, values, strict=True)),
            "row_action": "INSERT",
            "loaded_at": datetime.fromisoformat(loaded_at),
            "row_id": row_id,
        }
        for row_id, (loaded_at, *values) in enumerate(rows)
    ]
    return create_small_dataframe(spark, records, entity.raw_schema)


def create_feed(spark, entity, *batches) -> dict:
    """Create an entity's feed from one list of :func:`create_bronze_df` tuples per batch."""
    return {
        entity: Deliveries.of(
            *(create_bronze_df(spark, entity, *rows) for rows in batches)
        )
    }


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.sort(*selected_df.columns).collect()]


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries."""
    return df.toArrow().to_pylist()


def run_sql(query: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query against the bronze tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for entity in ENTITIES:
            table = connection.read_parquet(f"{data_dir}/{entity.raw_table}.parquet")
            table.create_view(entity.raw_table)
        result = connection.sql(query)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal as multisets, with the same columns in the same order."""
    actual_counts = Counter(map(_normalize_row, actual))
    expected_counts = Counter(map(_normalize_row, expected))
    assert not (
        actual_counts - expected_counts or expected_counts - actual_counts
    ), f"unexpected: {sorted(actual_counts - expected_counts)[:2]}\nmissing: {sorted(expected_counts - actual_counts)[:2]}"


def drop_surrogate_keys(df: DataFrame) -> DataFrame:
    """Drop surrogate key columns, whose values depend on partitioning."""
    return df.drop(*(name for name in df.columns if name.endswith(("_sk", "_fact_id"))))


def assert_matches_sql(
    df: DataFrame, package: str, query_name: str, data_dir: str
) -> None:
    """Assert that ``df`` matches the result of a package's SQL query, ignoring surrogate keys."""
    expected = run_sql(sqlspec.statement(package, query_name), data_dir)
    assert_same_rows(collect_dicts(drop_surrogate_keys(df)), expected)


@contextmanager
def settings(spark, conf: dict[str, str]):
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _normalize_row(row: dict) -> str:
    return repr(
        {k: round(v, 9) + 0.0 if isinstance(v, float) else v for k, v in row.items()}
    )

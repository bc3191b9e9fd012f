"""Test that corpus queries expressible in SQL exactly match their reference SQL run in DuckDB."""

import duckdb
import pytest

from tests.support import assert_same_rows, collect_dicts
from tillhouse.llm import queries
from tillhouse.llm.sqlspec import statement


@pytest.mark.parametrize(
    "name", ["exact_duplicates", "near_duplicates", "repeated_passages"]
)
def test_query_matches_reference_sql(spark, corpus_dir, name):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        result = connection.sql(statement(name))
        expected = [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]
    assert_same_rows(collect_dicts(getattr(queries, name)(spark, corpus_dir)), expected)

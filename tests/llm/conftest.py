"""Shared sample corpus fixtures for the end-to-end query tests."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def given(corpus_dir):
    """Provide a function that reads a key and a value column of a sample table into a dict."""

    def read_as_dict(table: str, key_col: str, value_col: str) -> dict:
        columns = pq.read_table(f"{corpus_dir}/{table}.parquet").to_pydict()
        return dict(zip(columns[key_col], columns[value_col], strict=True))

    return read_as_dict


@pytest.fixture(scope="session")
def given_texts(given):
    return given("documents", "doc_id", "text")

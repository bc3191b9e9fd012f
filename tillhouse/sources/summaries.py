"""Create small DataFrames from driver-side records, such as job metrics."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from ``records``, ignoring keys that are not in ``schema``.

    The data is transferred via Arrow, so reading the result does not start a Python worker.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema)

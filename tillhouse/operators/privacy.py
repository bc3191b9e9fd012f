"""Helpers for privacy tags in column metadata and for the caller role column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, lit

from tillhouse.functions.masking import ROLE_COLUMN

_TAG_KEY = "pii"


def alias_with_privacy_tag(column: Column, name: str, tag: str | None) -> Column:
    """Alias a column and store its privacy tag, if any, in the column metadata."""
    return column.alias(name, metadata={_TAG_KEY: tag}) if tag else column.alias(name)


def get_privacy_tags(df: DataFrame) -> dict[str, str]:
    """Return the privacy tag of each tagged column, keyed by column name."""
    return {f.name: f.metadata[_TAG_KEY] for f in df.schema if _TAG_KEY in f.metadata}


def nullify_pii_columns(df: DataFrame) -> DataFrame:
    """Set every column that has a privacy tag to null, preserving its data type."""
    return df.withColumns(
        {
            name: lit(None).cast(df.schema[name].dataType)
            for name in get_privacy_tags(df)
        }
    )


def explode_by_role(df: DataFrame, roles: Sequence[str]) -> DataFrame:
    """Repeat each row once per role as ``caller_role``, so one pass covers all the roles."""
    if not roles or isinstance(roles, str):
        raise ValueError("A masked report needs a list of at least one caller role.")
    return df.withColumn(ROLE_COLUMN, explode(lit(list(roles)).cast("array<string>")))

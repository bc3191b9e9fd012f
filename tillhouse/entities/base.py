"""What the jobs need to know about an entity, so that one job serves all of them."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import col
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# What the loader adds to every raw row: INSERT or DELETE, the arrival time, the order in its load.
INGESTION_METADATA_FIELDS = (
    StructField("row_action", StringType()),
    StructField("loaded_at", TimestampNTZType()),
    StructField("row_id", LongType()),
)


@dataclass(frozen=True, eq=False, repr=False, kw_only=True)
class Entity:
    """A kind of business record that arrives as text.

    Expressions are given as functions because a ``Column`` needs a running session.

    Attributes:
        name: The plural noun from which all its table names derive.
        parsers: For each source column, in file order and business key first, how to read it.
        rules: Given today's date, each rejection reason with the condition that a row must meet,
            in the order of checking. Conditions see the parsed columns, and the source text in the
            struct ``raw``. A condition that is null rejects the row.
        derived: Further columns of the clean table, computed from the parsed ones.
        precedence: Columns whose greatest value wins within a load, ahead of the row order.
        personal: The privacy tag of each column that holds personal data.
        encoding: The character set of its CSV files.
    """

    name: str
    parsers: Mapping[str, Callable[[Column], Column]]
    rules: Callable[[Column], Mapping[str, Column]]
    derived: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    precedence: tuple[str, ...] = ()
    personal: Mapping[str, str] = field(default_factory=dict)
    encoding: str = "UTF-8"

    def __repr__(self) -> str:
        return self.name

    @property
    def columns(self) -> tuple[str, ...]:
        """The source columns in file order."""
        return tuple(self.parsers)

    @property
    def clean_columns(self) -> tuple[str, ...]:
        """The columns of its clean table, which end with where the row came from."""
        return (*self.columns, *self.derived, "dw_loaded_at", "row_id")

    @property
    def key(self) -> str:
        """The business key."""
        return self.columns[0]

    @property
    def recency(self) -> tuple[str, ...]:
        """The clean columns that decide which of a key's rows stands: the greatest wins."""
        return ("dw_loaded_at", *self.precedence, "row_id")

    @property
    def source_schema(self) -> StructType:
        """The columns of its files. All are text, so that loading cannot fail on a value."""
        return StructType([StructField(name, StringType()) for name in self.columns])

    @property
    def raw_schema(self) -> StructType:
        """The columns of its bronze table."""
        return StructType([*self.source_schema, *INGESTION_METADATA_FIELDS])

    @property
    def raw_table(self) -> str:
        """The name of the bronze table, which keeps every row ever loaded."""
        return f"raw_{self.name}"

    @property
    def clean_table(self) -> str:
        """The name of the typed table with one row per key."""
        return f"clean_{self.name}"

    @property
    def change_table(self) -> str:
        """The name of the log of accepted rows, from which later stages take their work."""
        return f"changed_{self.name}"

    @property
    def dead_letter_table(self) -> str:
        """The name of the table of rejected rows."""
        return f"rejected_{self.name}"


@dataclass(frozen=True, eq=False, repr=False, kw_only=True)
class MasterEntity(Entity):
    """An entity whose history is kept in a slowly changing dimension.

    Attributes:
        tracked: A change in one of these columns opens a new version (type 2).
        fixed: These keep the value that the version was opened with. All remaining columns are
            corrected in place in the current version (type 1).
        labels: Further columns of the dimension, computed from the clean ones.
    """

    tracked: tuple[str, ...]
    fixed: tuple[str, ...] = ()
    labels: Mapping[str, Callable[[], Column]] = field(default_factory=dict)

    @property
    def overwritten(self) -> tuple[str, ...]:
        """The columns that are corrected in place."""
        return tuple(
            name for name in self.columns[1:] if name not in self.tracked + self.fixed
        )

    @property
    def singular(self) -> str:
        """The noun that prefixes its columns in fact tables, such as ``customer``."""
        return self.key.removesuffix("_id")

    @property
    def surrogate_key(self) -> str:
        """The column that identifies one version."""
        return f"{self.singular}_sk"

    @property
    def dimension_table(self) -> str:
        """The name of the table with one row per version."""
        return f"dim_{self.name}"


def build_integer_id_rules(*columns: str) -> dict[str, Column]:
    """Rules that reject a row as INVALID_<COLUMN> when one of these ids is no integer."""
    return {f"INVALID_{column.upper()}": col(column).isNotNull() for column in columns}

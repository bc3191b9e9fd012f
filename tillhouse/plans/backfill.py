"""Replay a directory of historical bronze data, using the dates in the session's replay settings."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from tillhouse.entities import Entity, MasterEntity
from tillhouse.plans.cleaning import clean_new_rows
from tillhouse.plans.dimensions import DimensionCounts, refresh_dimensions
from tillhouse.plans.mart import LiveMart
from tillhouse.settings import ReplaySettings
from tillhouse.sources.arrivals import Feed, Feeds
from tillhouse.sources.history import read_history, build_replay_feeds
from tillhouse.sources.warehouse import Warehouse


def build_replay_mart(spark: SparkSession, data_dir: str) -> LiveMart:
    """Build the mart over a directory of bronze tables, as of the replay's business date."""
    return LiveMart.open(spark, data_dir, ReplaySettings.from_session(spark).today)


class Backfill:
    """An empty warehouse in the shared scratch directory, and the feeds to load it incrementally.

    Args:
        spark: The session, whose ``spark.tillhouse.runCutoffs`` setting defines the run boundaries.
        data_dir: The directory of ``raw_*.parquet`` tables.
        entities: The entities whose feeds are replayed.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, entities: Sequence[Entity]
    ) -> None:
        settings = ReplaySettings.from_session(spark)
        self.today = settings.today
        self.cutoffs = settings.run_cutoffs
        self.history = read_history(spark, data_dir, entities)
        self.feeds = build_replay_feeds(self.history, [*self.cutoffs, None])
        self.warehouse = Warehouse.in_scratch(spark)

    def runs(self) -> Iterator[tuple[int, dict[Entity, Feed]]]:
        """Yield each 1-based run number and the feeds as of that run. The last run has all rows."""
        cutoffs = [*self.cutoffs, None]
        for run_no in range(1, len(cutoffs) + 1):
            yield run_no, build_replay_feeds(self.history, cutoffs[:run_no])

    def first_run(self) -> dict[Entity, Feed]:
        """Return the feeds as of the first run."""
        _, feeds = next(self.runs())
        return feeds

    def clean_and_version(
        self, feeds: Feeds, now: datetime | None = None
    ) -> list[DimensionCounts]:
        """Run the cleaning stage, then the dimension stage for the master data feeds."""
        with self.warehouse.transaction(now) as txn:
            clean_new_rows(txn, feeds, self.today)
        with self.warehouse.transaction(now) as txn:
            return refresh_dimensions(
                txn, [e for e in feeds if isinstance(e, MasterEntity)]
            )

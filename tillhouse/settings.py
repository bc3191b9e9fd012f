"""As-of dates used by the ``queries`` modules to replay historical data.

They apply only to replays: marts, refreshes and streams use the system clock unless given a date.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ReplaySettings:
    """Fixed dates that make a replay reproducible.

    Attributes:
        today: The business date. It is the upper bound for valid order and sign-up dates, the end
            of the calendar, and the as-of date for age and tenure calculations.
        run_cutoffs: Load timestamps that split a backfill into consecutive runs.
        training_cutoff: Models train on sales before this date and score the rest.
    """

    today: date
    run_cutoffs: tuple[datetime, ...]
    training_cutoff: date

    @classmethod
    def from_session(cls, spark: SparkSession) -> ReplaySettings:
        """Parse the ``spark.tillhouse.*`` config values, all of which use ISO 8601 format."""
        conf = spark.conf
        cutoffs = conf.get("spark.tillhouse.runCutoffs", "2024-01-01,2024-08-01").split(
            ","
        )
        return cls(
            today=date.fromisoformat(conf.get("spark.tillhouse.today", "2024-09-01")),
            run_cutoffs=tuple(
                sorted(datetime.fromisoformat(c.strip()) for c in cutoffs if c)
            ),
            training_cutoff=date.fromisoformat(
                conf.get("spark.tillhouse.trainingCutoff", "2024-01-01")
            ),
        )

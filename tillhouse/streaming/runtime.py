"""Shared runtime for streaming jobs: the inbox file source and the exactly-once sink."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.entities import Entity
from tillhouse.operators.cleaning import judge, select_valid_rows
from tillhouse.operators.joins import union_by_name
from tillhouse.plans.approvals import apply_approvals
from tillhouse.sources.files import Folder
from tillhouse.sources.warehouse import Transaction, Warehouse


def deliver(rows: DataFrame, inbox: str, entity: Entity) -> None:
    """Write raw rows to the inbox with an atomic rename, so streams never see a partial write."""
    folder = Folder(rows.sparkSession, f"{inbox}/{entity.raw_table}")
    name = f"delivery-{uuid.uuid4().hex}"
    rows.select(*entity.raw_schema.names).write.parquet(f"{folder.location}/_{name}")
    folder.rename(f"_{name}", name)


@dataclass(frozen=True)
class StreamRuntime:
    """The source, sink and trigger configuration for streaming jobs.

    Attributes:
        warehouse: Stores the output tables and checkpoints.
        inbox: The landing directory, with a subdirectory of Parquet batches per bronze table.
        today: A fixed business date for replays. If None, each batch uses the current date.
        trigger: Arguments for ``DataStreamWriter.trigger``. By default a job processes all
            available data and stops; ``{"processingTime": "1 minute"}`` keeps it running.
    """

    warehouse: Warehouse
    inbox: str
    today: date | None = None
    trigger: Mapping[str, Any] = field(default_factory=lambda: {"availableNow": True})

    def read(self, entity: Entity) -> DataFrame:
        """Stream an entity's raw rows from the inbox using its declared schema."""
        reader = self.warehouse.spark.readStream.schema(entity.raw_schema)
        return reader.parquet(f"{self.inbox}/{entity.raw_table}/delivery-*")

    def read_judged(self, entity: Entity) -> DataFrame:
        """Stream an entity's INSERT rows with validation results, using the rules as of startup."""
        return judge(
            apply_approvals(self.warehouse.snapshot(), entity),
            self.read(entity),
            self.today,
        )

    def read_valid(self, entity: Entity) -> DataFrame:
        """Stream an entity's valid rows, cast to their target types."""
        return select_valid_rows(entity, self.read_judged(entity))

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        batch_handler: Callable[[Transaction, DataFrame], None],
    ) -> StreamingQuery:
        """Start or resume a job that passes each micro-batch to ``batch_handler``.

        Spark may replay the last batch after a restart. The batch ID is committed atomically with
        the table changes, so replays are detected and skipped. The checkpoint ID is also committed:
        a new checkpoint would reuse batch IDs for different rows, so a mismatch fails the job.
        """
        batch_id_key = f"{name}/last_batch"
        checkpoint_id_key = f"{name}/checkpoint_id"
        checkpoint = Folder(
            self.warehouse.spark, f"{self.warehouse.root}/streams/{name}"
        )

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            checkpoint_id = json.loads(checkpoint.read_text("metadata"))["id"]
            with self.warehouse.transaction() as txn:
                last_batch_id = txn.marks.get(batch_id_key, -1)
                if (
                    txn.marks.setdefault(checkpoint_id_key, checkpoint_id)
                    != checkpoint_id
                ):
                    raise RuntimeError(
                        f"The tables of {name} were made with another checkpoint."
                    )
                if batch_id < last_batch_id:
                    raise RuntimeError(
                        f"The checkpoint of {name} is older than its tables."
                    )
                if batch_id > last_batch_id:
                    batch_handler(txn, batch_df)
                    txn.marks[batch_id_key] = batch_id

        writer = stream_df.writeStream.foreachBatch(commit_batch).trigger(
            **self.trigger
        )
        return writer.start(checkpointLocation=checkpoint.location)

    def start_feeds(
        self,
        name: str,
        entities: Sequence[Entity],
        batch_handler: Callable[[Transaction, dict[Entity, DataFrame]], None],
    ) -> StreamingQuery:
        """Like :meth:`start`, but read multiple feeds and split each raw micro-batch by entity."""

        def dispatch_batch(txn: Transaction, batch_df: DataFrame) -> None:
            batch_handler(
                txn,
                {
                    entity: batch_df.filter(col("feed") == entity.name)
                    for entity in entities
                },
            )

        stream_df = union_by_name(
            self.read(e).withColumn("feed", lit(e.name)) for e in entities
        )
        return self.start(name, stream_df, dispatch_batch)

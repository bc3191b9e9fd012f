"""Update clean tables and dimensions from streams, reusing the batch pipeline stages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.concurrency import map_concurrently
from tillhouse.entities import Entity, MasterEntity
from tillhouse.plans.cleaning import process_batch
from tillhouse.plans.dimensions import refresh_dimensions
from tillhouse.sources.warehouse import Transaction
from tillhouse.streaming.runtime import StreamRuntime


def start_cleaning(streams: StreamRuntime, *entities: Entity) -> StreamingQuery:
    """Split each batch into upserts and dead-letter rows. Transactions may arrive out of order.

    The warehouse supports a single writer, so concurrent feeds must share this job. Reusing a feed
    in a job with a different set of feeds is rejected, because it would reprocess all input.
    """
    entities = sorted(entities, key=repr)
    job_name = "-".join(entity.clean_table for entity in entities)

    def handle_batch(txn: Transaction, batches: dict[Entity, DataFrame]) -> None:
        def clean_entity(entity: Entity) -> None:
            owner = txn.marks.setdefault(f"{entity.clean_table}/stream", job_name)
            if owner != job_name:
                raise RuntimeError(f"{entity.clean_table} is kept by the job {owner}.")
            process_batch(txn, entity, batches[entity], streams.today, in_order=False)

        map_concurrently(txn.spark, clean_entity, entities)

    return streams.start_feeds(job_name, entities, handle_batch)


def start_versioning(streams: StreamRuntime, entity: MasterEntity) -> StreamingQuery:
    """Merge each micro-batch into the dimension. A row that arrives too late fails the job."""

    def handle_batch(txn: Transaction, raw_df: DataFrame) -> None:
        process_batch(txn, entity, raw_df, streams.today, in_order=False)
        refresh_dimensions(txn, [entity])

    return streams.start(entity.dimension_table, streams.read(entity), handle_batch)

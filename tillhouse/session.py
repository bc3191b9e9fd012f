"""Build a SparkSession tuned for this library's jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Performance tuning only; none of these settings affect results.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sales rows compress to about 20 bytes, so the default would leave 12 million in one task.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    # Use a shuffled hash join, avoiding both sorts, if all partitions of a side are below this.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A refresh generates a few hundred distinct classes; keep them cached for the next refresh.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # AQE regenerates the full plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    # Every sort and aggregation zeroes a memory page up front, regardless of input size.
    "spark.buffer.pageSize": "4m",
    # With isolation on, each streaming job gets its own class loader and recompiles all code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName("tillhouse")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**RECOMMENDED_CONF, **(conf or {})}).getOrCreate()


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily use 32 MB input splits, unless the session already configures a split size.

    Sales rows take over ten times their on-disk size in memory, so a task sorting a default-sized
    split would spill all of it to disk.
    """
    key = "spark.sql.files.maxPartitionBytes"
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, "32m")
    try:
        yield
    finally:
        spark.conf.unset(key)

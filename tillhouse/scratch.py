"""Scratch folders on shared storage, for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import Folder

_run_folders: dict[str, str] = {}
_run_folders_lock = threading.Lock()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir``, kept until the application ends."""
    return f"{_get_or_create_run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and return a DataFrame that reads it back.

    This truncates the lineage, freezes non-deterministic values, and gives the optimizer
    accurate size statistics for choosing a join strategy.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_or_create_run_folder(spark: SparkSession) -> str:
    root = _get_shared_root(spark)
    with _run_folders_lock:
        if root not in _run_folders:
            folder = Folder(spark, f"{root.rstrip('/')}/tillhouse-{uuid.uuid4().hex}")
            folder.create_for_this_run()
            _run_folders[root] = folder.location
        return _run_folders[root]


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return tempfile.gettempdir()

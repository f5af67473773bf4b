"""Scratch storage in the cluster's shared folder, where intermediate results survive executor loss."""

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from runlens.session import SMALL_ARROW_BATCH_SETTINGS, preferring
from runlens.sources.sinks import write_table
from runlens.sources.storage import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Target uncompressed bytes per task for shuffles sized with ``estimate_task_count``.
TASK_BYTES_SETTING = "spark.runlens.taskBytes"
_DEFAULT_TASK_BYTES = 64 * 1024 * 1024


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only a local session falls back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="runlens-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared folder. Its contents are deleted when the application exits."""
    return (
        f"{_get_application_folder(spark, get_shared_folder(spark))}/{uuid.uuid4().hex}"
    )


@cache
def _get_application_folder(spark: SparkSession, parent: str) -> str:
    path = f"{parent}/runlens-{uuid.uuid4().hex}"
    Location(spark, path).make_temporary_folder()
    return path


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in scratch storage and return the written table.

    Use this for a result that is read several times. Unlike a cache it survives executor loss, and the planner
    sees its actual size when it chooses between a broadcast and a shuffle.
    """
    with preferring(rows.sparkSession, SMALL_ARROW_BATCH_SETTINGS):
        return write_table(rows, new_scratch_path(rows.sparkSession))


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows that are small but expensive to process, such as file names, across all cores.

    AQE sizes partitions by bytes and would coalesce them into too few tasks.
    """
    return rows.repartition(
        2 * rows.sparkSession.sparkContext.defaultParallelism, *keys
    )


def estimate_task_count(spark: SparkSession, uncompressed_bytes: float) -> int:
    """Return the task count that splits ``uncompressed_bytes`` by the target task size, with at least one per core.

    AQE uses compressed sizes, and never creates more tasks than the session has shuffle partitions.
    """
    bytes_per_task = int(spark.conf.get(TASK_BYTES_SETTING, str(_DEFAULT_TASK_BYTES)))
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(uncompressed_bytes / bytes_per_task),
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the block. Streams use this instead of ``stage`` so scratch storage does not grow.

    The cache is materialized eagerly, so the planner sees its size. Lost partitions are recomputed.
    """
    rows.persist()
    try:
        rows.write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()

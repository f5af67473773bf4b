"""Spark sessions for the command line and for tests."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Both the JVM and the Python worker retain the memory allocated for the largest Arrow batch they have exchanged.
SMALL_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

# No result depends on these; they only make the jobs faster or their logs easier to read.
DEFAULT_SETTINGS = {
    **SMALL_ARROW_BATCH_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each row is a whole run, so the default batch of 4096 rows uses about 70 MB per task.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Keep a sketch per path in memory. Beyond this many groups Spark falls back to sorting the task's whole input.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Parse files with duplicate keys in the JVM too, rather than in the slower fallback parser.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Recording the Python call site of every column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Spark serializes a VARIANT recursively, and the most deeply nested documents overflow the default 1 MB JVM stack.
# An -Xss in the extra Java options is applied later and overrides these.
JVM_STACK_SETTINGS = {
    "spark.driver.defaultJavaOptions": "-Xss4m",
    "spark.executorEnv.JDK_JAVA_OPTIONS": "-Xss4m",
}

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_TASKS_PER_CORE = 4


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("runlens").config(
        map=DEFAULT_SETTINGS | JVM_STACK_SETTINGS | dict(settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    # The default 200 shuffle partitions would underutilize a large cluster. AQE coalesces any excess partitions.
    num_partitions = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    if num_partitions > 200 and all(
        spark.conf.get(key, None) is None
        for key in (SHUFFLE_PARTITIONS_SETTING, _INITIAL_PARTITIONS_SETTING)
    ):
        spark.conf.set(_INITIAL_PARTITIONS_SETTING, str(num_partitions))
    return spark


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

"""Stream a table from a data folder, and run a streaming query until all available data is processed."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from runlens.session import SHUFFLE_PARTITIONS_SETTING, preferring
from runlens.sources.sinks import write_marked
from runlens.sources.storage import Location
from runlens.sources.tables import table_path
from runlens.sources.workspace import new_scratch_path

_MIN_BATCHES = 3
_MAX_FILES_PER_CORE = 8

# Duplicates can arrive arbitrarily late, so deduplication state never expires. RocksDB keeps it off the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamRunner:
    """Run a streaming query over the data folder ``source``, storing its checkpoint and tables in ``output``.

    By default it processes the data that has arrived since the checkpoint in ``output`` and then terminates. With
    ``every``, such as ``"1 minute"``, it triggers at that interval until it is stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str | None = None,
        every: str | None = None,
    ):
        self._spark = spark
        self._source = source
        self._every = every
        self._cores = spark.sparkContext.defaultParallelism
        self.output = output or new_scratch_path(spark)

    def read(
        self, name: str, schema: StructType, spread_by: str | None = None
    ) -> DataFrame:
        """Stream the table ``name``. Micro-batches with fewer files than cores are repartitioned by ``spread_by``."""
        path = self._as_folder(table_path(self._source, name), schema)
        files_per_batch = self._files_per_batch(path)
        stream = (
            self._spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(path)
        )
        return (
            stream.repartition(self._cores, spread_by)
            if spread_by and files_per_batch < self._cores
            else stream
        )

    def run(self, writer: DataStreamWriter) -> None:
        """Start the streaming query and wait for it to terminate."""
        trigger = (
            {"processingTime": self._every} if self._every else {"availableNow": True}
        )
        # The number of state partitions is fixed when the query first starts, and AQE cannot adjust it.
        with preferring(
            self._spark,
            _STATE_STORE_SETTINGS | {SHUFFLE_PARTITIONS_SETTING: str(self._cores)},
        ):
            query = (
                writer.option("checkpointLocation", f"{self.output}/checkpoint")
                .trigger(**trigger)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _as_folder(self, path: str, schema: StructType) -> str:
        """Return a folder to stream from. Spark cannot stream a single-file table, so it is split into files once."""
        if Location(self._spark, path).require().is_folder():
            return path
        feed_path = f"{self.output}/feed"
        if not Location(self._spark, f"{feed_path}/_SUCCESS").exists():
            source_df = self._spark.read.schema(schema).parquet(path)
            write_marked(
                source_df,
                feed_path,
                rows_per_file=math.ceil(source_df.count() / _MIN_BATCHES),
            )
        return feed_path

    def _files_per_batch(self, path: str) -> int:
        """Cap micro-batches at a few files per core. A backlog spans several, so an interruption loses less work."""
        max_files = _MAX_FILES_PER_CORE * self._cores
        if self._every:
            return max_files
        return min(
            max(Location(self._spark, path).file_count() // _MIN_BATCHES, 1), max_files
        )

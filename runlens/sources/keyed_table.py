"""A bucketed Parquet table with restart-safe upserts in numbered batches."""

import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runlens.sources.sinks import create_small_dataframe, write_marked
from runlens.sources.storage import Location

_MIN_BUCKETS = 8
_BATCH_ID_EXPR = "CAST(substring_index(substring_index(_metadata.file_path, '/', -3), '-', 1) AS bigint)"
_BATCH_PATH_PATTERN = re.compile(
    r"(?P<folder>(?P<batch>\d+)-(?P<kind>full|changes)-(?P<buckets>\d+))"
    r"/(?P<name>_SUCCESS|part=(?P<bucket>\d+)-(?P<state>full|changes))"
)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table in which each batch upserts by key, reading and writing only the affected buckets.

    Each batch writes its own folder ``<batch>-<full or changes>-<buckets>`` and never modifies an earlier one.
    In it, a bucket has either a delta partition ``<bucket>-changes`` or a full snapshot ``<bucket>-full``. A folder
    is visible only once Spark has committed it, so an interrupted batch is ignored and a retry just overwrites
    its folder. Partitions older than a bucket's latest snapshot are no longer read and can be left to a retention
    policy.

    Rows are hashed by ``bucket_by``, which defaults to the key and must be functionally dependent on it. The first
    batch fixes the number of ``buckets``, by default one per core. A key may have many rows, and upserted keys must
    not be null. To delete a key, replace it with a tombstone: a row that fails the ``exists`` predicate.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    key: list[str]
    schema: StructType | str
    exists: str = "true"
    max_changes: int = 16
    bucket_by: list[str] | None = None
    buckets: int | None = None

    def next_batch(self) -> int:
        """Return the id that follows the last committed batch, or 0 for a new table."""
        return (
            max(
                (int(commit["batch"]) for commit in self._entries("_SUCCESS")),
                default=-1,
            )
            + 1
        )

    def buckets_of(self, rows: DataFrame) -> set[int]:
        """Return the buckets that ``rows`` hash to."""
        return {
            bucket for (bucket,) in rows.select(self._bucket()).distinct().collect()
        }

    def read(
        self, before: int | None = None, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current rows, or the state prior to batch ``before``, optionally limited to ``buckets``."""
        paths = [
            path
            for bucket_paths in self._live_parts(before, buckets).values()
            for path in bucket_paths
        ]
        rows = self._scan(paths).filter(self.exists)
        delta_paths = [path for path in paths if path.endswith("changes")]
        if not delta_paths:
            return rows
        latest_batches = (
            self._scan(delta_paths)
            .groupBy(*self.key)
            .agg(F.expr(f"max({_BATCH_ID_EXPR}) AS newest"))
        )
        versioned_rows = rows.selectExpr("*", f"{_BATCH_ID_EXPR} AS batch")
        return (
            versioned_rows.join(latest_batches, self.key, "left")
            .filter("batch = coalesce(newest, batch)")
            .select(*rows.columns)
        )

    def read_all_versions(
        self, before: int | None = None, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Like ``read``, but skip the merge join, so uncompacted superseded rows and tombstones are included."""
        return self._scan(
            [
                path
                for bucket_paths in self._live_parts(before, buckets).values()
                for path in bucket_paths
            ]
        )

    def overwrite(self, rows: DataFrame, batch: int) -> None:
        """Overwrite the whole table with ``rows`` as of ``batch``."""
        self._write(rows, batch, "full", changed=set())

    def replace(self, rows: DataFrame, batch: int) -> None:
        """Upsert ``rows``, which should be cached, replacing all stored rows with the same keys.

        Empty input is a no-op. A bucket that already has ``max_changes`` deltas is compacted into a new snapshot
        to keep reads cheap.
        """
        affected_buckets = self.buckets_of(rows)
        if not affected_buckets:
            return
        paths_by_bucket = self._live_parts(batch, affected_buckets)
        if buckets_to_compact := {
            bucket
            for bucket, paths in paths_by_bucket.items()
            if len(paths) > self.max_changes
        }:
            rows = rows.unionByName(
                self.read(batch, buckets_to_compact).join(
                    rows.select(*self.key), self.key, "left_anti"
                )
            )
        self._write(
            rows, batch, "changes", changed=paths_by_bucket.keys() - buckets_to_compact
        )

    def _write(self, rows: DataFrame, batch: int, kind: str, changed: set[int]) -> None:
        """Write the ``changed`` buckets as deltas and all other non-empty buckets as snapshots."""
        num_buckets = self._bucket_count()
        bucket = self._bucket()
        partition_kind = F.when(bucket.isin(sorted(changed)), "changes").otherwise(
            "full"
        )
        bucketed_rows = rows.withColumn(
            "part", F.concat_ws("-", bucket, partition_kind)
        )
        folder = f"{self.path}/{batch:08d}-{kind}-{num_buckets}"
        write_marked(
            (
                bucketed_rows.hint("rebalance", "part")
                if num_buckets > 1
                else bucketed_rows
            ),
            folder,
            partition_by="part",
        )

    def _bucket_count(self) -> int:
        default = self.buckets or max(
            _MIN_BUCKETS, self.spark.sparkContext.defaultParallelism
        )
        return next(
            (int(commit["buckets"]) for commit in self._entries("_SUCCESS")), default
        )

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*(self.bucket_by or self.key)), self._bucket_count())

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{path}" for path in paths)
        )

    def _entries(self, pattern: str) -> list[re.Match]:
        paths = sorted(Location(self.spark, self.path).matching(f"*/{pattern}"))
        return list(filter(None, map(_BATCH_PATH_PATTERN.fullmatch, paths)))

    def _live_parts(
        self, before: int | None, buckets: Collection[int] | None
    ) -> dict[int, list[str]]:
        """Map each bucket to the relative paths of its latest snapshot and subsequent deltas."""
        commits = [
            commit
            for commit in self._entries("_SUCCESS")
            if before is None or int(commit["batch"]) < before
        ]
        last_overwrite = max(
            (commit["folder"] for commit in commits if commit["kind"] == "full"),
            default="",
        )
        active_folders = {
            commit["folder"] for commit in commits if commit["folder"] >= last_overwrite
        }
        paths_by_bucket = {}
        for partition in self._entries("part=*"):
            bucket = int(partition["bucket"])
            if partition["folder"] in active_folders and (
                buckets is None or bucket in buckets
            ):
                previous_paths = (
                    paths_by_bucket[bucket] if partition["state"] == "changes" else []
                )
                paths_by_bucket[bucket] = [
                    *previous_paths,
                    f"{partition['folder']}/{partition['name']}",
                ]
        return paths_by_bucket

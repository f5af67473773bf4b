"""Streaming jobs over incoming run files. ``source`` is a data folder; each job needs its own ``output``.

Writes are idempotent: each micro-batch writes only to directories named with its batch ID, so a batch
replayed after a restart overwrites its own rows without losing or duplicating data.
"""

from pyspark.sql import DataFrame, SparkSession

from runlens import schema
from runlens.functions.sql import exprs
from runlens.operators import extraction
from runlens.operators.documents import (
    is_run_file,
    parse_documents,
    unusable,
    filter_usable,
)
from runlens.operators.walk import walk
from runlens.sources.keyed_table import KeyedTable
from runlens.sources.sinks import append_batch, read_table_or_empty, run_concurrently
from runlens.sources.workspace import cached
from runlens.streaming.feed import StreamRunner

__all__ = ["stream_new_paths", "stream_run_summary"]

_REGISTRY_KEY = ["key_path", "type"]
_REGISTRY_SCHEMA = """key_path string, type string, documents bigint,
               first_landed_at timestamp, last_landed_at timestamp, first_file_path string"""


def stream_run_summary(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append new files to ``run_summary``, or to ``quarantine`` with a reason, and return the union of both."""
    runner = StreamRunner(spark, source, output, every)
    files = runner.read("run_files", schema.RUN_FILES, spread_by="file_path")
    parsed_runs = extraction.read_runs(extraction.validate_run_files(files)).drop(
        "profile_id"
    )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            run_concurrently(
                spark,
                lambda: append_batch(
                    extraction.run_summary(filter_usable(batch_df)),
                    f"{runner.output}/run_summary",
                    batch_id,
                ),
                lambda: append_batch(
                    unusable(batch_df), f"{runner.output}/quarantine", batch_id
                ),
            )

    runner.run(parsed_runs.writeStream.foreachBatch(route_batch))
    valid_runs = read_table_or_empty(
        spark, f"{runner.output}/run_summary", parsed_runs.schema
    )
    return valid_runs.union(
        read_table_or_empty(spark, f"{runner.output}/quarantine", parsed_runs.schema)
    )


def stream_new_paths(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain and return ``path_registry``, which holds every (key path, type) pair seen so far.

    Each pair is appended to ``new_paths`` in the batch where it first appears. Alert on that table to
    detect schema drift.
    """
    runner = StreamRunner(spark, source, output, every)
    registry = KeyedTable(
        spark,
        f"{runner.output}/path_registry",
        _REGISTRY_KEY,
        _REGISTRY_SCHEMA,
        buckets=1,
    )
    files = runner.read("run_files", schema.RUN_FILES, spread_by="file_path")
    nodes = walk(
        parse_documents(files.filter(is_run_file())).select(
            "file_path", "landed_at", "doc"
        )
    )

    def update_registry(batch_df: DataFrame, batch_id: int) -> None:
        known_paths = registry.read(before=batch_id)
        file_entries = batch_df.distinct().selectExpr(
            *_REGISTRY_KEY,
            "1L AS documents",
            "landed_at AS first_landed_at",
            "landed_at AS last_landed_at",
            "file_path AS first_file_path",
        )
        registry.overwrite(
            _merge_registry_entries(file_entries.unionByName(known_paths)), batch_id
        )
        append_batch(
            registry.read(before=batch_id + 1).join(
                known_paths, _REGISTRY_KEY, "left_anti"
            ),
            f"{runner.output}/new_paths",
            batch_id,
        )

    runner.run(
        nodes.select("file_path", "landed_at", *_REGISTRY_KEY).writeStream.foreachBatch(
            update_registry
        )
    )
    return registry.read()


def _merge_registry_entries(entries: DataFrame) -> DataFrame:
    """Aggregate registry rows by key path and type. The result does not depend on merge order."""
    return entries.groupBy(*_REGISTRY_KEY).agg(
        *exprs(
            "sum(documents) AS documents",
            "min(first_landed_at) AS first_landed_at",
            "max(last_landed_at) AS last_landed_at",
            "min(struct(first_landed_at, first_file_path)).first_file_path AS first_file_path",
        )
    )

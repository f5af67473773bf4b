"""Jobs that incrementally update stored tables as runs are inserted, updated and deleted.

Each stored row records its upload version, and a deleted run leaves a tombstone. Late or duplicate
uploads are therefore detected as stale, and the result does not depend on arrival order or batching.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from runlens.functions.runs import CHARACTER, FLOOR_COUNT, PLAYER_COUNT
from runlens.operators import timeline
from runlens.operators.versions import (
    VERSION_COLUMNS,
    split_uploads,
    get_superseding_uploads,
)
from runlens.schema import CHARACTER_FIELD, POINT_TYPE_FIELD, state_fields
from runlens.sources.keyed_table import KeyedTable
from runlens.sources.tables import read_archive, read_uploads
from runlens.sources.workspace import cached, new_scratch_path

__all__ = ["refresh_floor_state", "upsert_runs"]

DEFAULT_BATCHES = 3

_PASSTHROUGH_COLUMNS = ("ascension", "game_mode", "start_time", "win")
_BALANCE_FIELDS = ("current_hp", "max_hp", "current_gold")


def upsert_runs(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert all uploads into ``current_runs`` and return its rows, excluding tombstones."""
    fields = (
        "profile_id",
        *_PASSTHROUGH_COLUMNS,
        "killed_by_encounter",
        CHARACTER_FIELD,
        POINT_TYPE_FIELD,
    )
    current_runs = _refresh_table(
        spark,
        source,
        f"{output or new_scratch_path(spark)}/current_runs",
        fields,
        _build_run_rows,
        batches,
    )
    return current_runs.filter("NOT is_delete").drop("received_at", "is_delete")


def _build_run_rows(versions: DataFrame) -> DataFrame:
    return versions.selectExpr(
        *VERSION_COLUMNS,
        "is_delete",
        "profile_id",
        f"{CHARACTER} AS character",
        *_PASSTHROUGH_COLUMNS,
        "killed_by_encounter AS killed_by",
        f"{PLAYER_COUNT} AS player_count",
        f"{FLOOR_COUNT} AS floors_reached",
    )


def refresh_floor_state(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Refresh ``current_floor_state``, replacing all floors of each changed run, and return its rows."""
    fields = (POINT_TYPE_FIELD, *state_fields(*_BALANCE_FIELDS))
    path = f"{output or new_scratch_path(spark)}/current_floor_state"
    return (
        _refresh_table(spark, source, path, fields, _build_floor_rows, batches)
        .filter("floor IS NOT NULL")
        .drop("received_at")
    )


def _build_floor_rows(versions: DataFrame) -> DataFrame:
    """Build floor state rows. A deleted or empty run keeps one row with a null floor to record its version."""
    timelines = versions.selectExpr(
        *VERSION_COLUMNS, "IF(is_delete, NULL, map_point_history) AS map_point_history"
    )
    return timeline.floor_state(
        timelines, VERSION_COLUMNS, _BALANCE_FIELDS, keep_empty_runs=True
    )


def _refresh_table(
    spark: SparkSession,
    source: str,
    path: str,
    fields: Sequence[str],
    to_rows: Callable[[DataFrame], DataFrame],
    batches: int,
) -> DataFrame:
    """Initialize the table at ``path`` from the archive if it is new, apply the uploads and return its rows."""
    upload_defaults = (
        "CAST(NULL AS timestamp) AS received_at",
        "CAST(NULL AS bigint) AS upload_id",
        "false AS is_delete",
    )
    archive_rows = to_rows(
        read_archive(spark, source, *fields).selectExpr("*", *upload_defaults)
    )
    table = KeyedTable(spark, path, ["run_id"], archive_rows.schema)
    if table.next_batch() == 0:
        table.overwrite(archive_rows, batch=0)
    apply_uploads(
        table, split_uploads(read_uploads(spark, source, *fields), batches), to_rows
    )
    return table.read()


def apply_uploads(
    table: KeyedTable,
    batches: Iterable[DataFrame],
    to_rows: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert each batch, replacing the rows of every run whose upload is newer than the stored version."""
    for uploads in batches:
        stored_versions = table.read_all_versions(buckets=table.buckets_of(uploads))
        with cached(
            to_rows(get_superseding_uploads(uploads, stored_versions))
        ) as updates:
            table.replace(updates, table.next_batch())

"""Incrementally sessionize each player's uploaded runs.

Time is divided into slots the length of the session gap. Uploads in the same slot always share a session,
and a session covers a contiguous range of slots. Finding the sessions an upload affects is therefore
an equi-join on profile and slot, which distributes a hot profile across many tasks.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from runlens.functions.runs import IS_DATED
from runlens.functions.sql import exprs
from runlens.operators.salting import join_lookup_table
from runlens.sources.keyed_table import KeyedTable
from runlens.sources.tables import upload_schema
from runlens.sources.workspace import cached
from runlens.streaming.feed import StreamRunner

__all__ = ["stream_play_sessions"]

SESSION_GAP_SECONDS = 7200

_SESSION_KEY = ["profile_id", "first_start"]
_SLOT_KEY = ["profile_id", "slot"]
_SESSIONS_SCHEMA = "profile_id bigint, first_start bigint, last_start bigint, uploads bigint, runs bigint, runs_won bigint"


def stream_play_sessions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain and return ``play_sessions``. An upload can merge two sessions however late it arrives.

    Each batch recomputes only the sessions adjacent to its uploads, using the few columns stored in
    ``session_uploads``. It reads only the buckets for its own profiles and for those sessions' slots. A session
    that is merged into another is removed from the table.
    """
    runner = StreamRunner(spark, source, output, every)
    uploads = runner.read(
        "run_uploads", upload_schema("profile_id", "start_time", "win")
    )
    session_uploads = uploads.filter(
        f"NOT is_delete AND profile_id IS NOT NULL AND {IS_DATED}"
    ).selectExpr(
        "upload_id",
        "run_id",
        "profile_id",
        "start_time",
        "win",
        f"start_time DIV {SESSION_GAP_SECONDS} AS slot",
    )
    uploads_table = KeyedTable(
        spark,
        f"{runner.output}/session_uploads",
        ["upload_id"],
        session_uploads.schema,
        bucket_by=_SLOT_KEY,
    )
    sessions_table = KeyedTable(
        spark,
        f"{runner.output}/play_sessions",
        _SESSION_KEY,
        _SESSIONS_SCHEMA,
        "uploads > 0",
        bucket_by=["profile_id"],
    )

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        with ExitStack() as stack:
            new_uploads = stack.enter_context(cached(batch_df.distinct()))
            uploads_table.replace(new_uploads, batch_id)
            new_slots = new_uploads.select(*_SLOT_KEY).distinct()
            affected_sessions = stack.enter_context(
                cached(
                    _find_affected_sessions(
                        sessions_table.read(
                            batch_id, sessions_table.buckets_of(new_uploads)
                        ),
                        new_slots,
                    )
                )
            )
            slots = stack.enter_context(
                cached(
                    _explode_slots(affected_sessions, margin=0)
                    .select(*_SLOT_KEY)
                    .union(new_slots)
                    .distinct()
                )
            )
            stored_uploads = uploads_table.read_all_versions(
                batch_id + 1, uploads_table.buckets_of(slots)
            )
            affected_uploads = join_lookup_table(
                stored_uploads, slots, _SLOT_KEY, "upload_id"
            )
            session_starts = stack.enter_context(
                cached(_compute_session_starts(affected_uploads))
            )
            # If an affected session's start time changes, its old key ends up with an upload count of 0.
            session_rows = join_lookup_table(
                affected_uploads, session_starts, _SLOT_KEY, "upload_id"
            ).unionByName(affected_sessions.select(*_SESSION_KEY), True)
            sessions_table.replace(
                stack.enter_context(cached(_aggregate_sessions(session_rows))), batch_id
            )

    runner.run(session_uploads.writeStream.foreachBatch(upsert_sessions))
    return sessions_table.read()


def _explode_slots(sessions: DataFrame, margin: int) -> DataFrame:
    """Explode each session into one row per slot it covers, plus ``margin`` slots on either side."""
    first_slot, last_slot = (
        f"{bound} DIV {SESSION_GAP_SECONDS}" for bound in ("first_start", "last_start")
    )
    return sessions.selectExpr(
        *_SESSION_KEY,
        "last_start",
        f"explode(sequence({first_slot} - {margin}, {last_slot} + {margin})) AS slot",
    )


def _find_affected_sessions(sessions: DataFrame, new_slots: DataFrame) -> DataFrame:
    return (
        _explode_slots(sessions, margin=1)
        .join(new_slots, _SLOT_KEY, "left_semi")
        .drop("slot")
        .distinct()
    )


def _compute_session_starts(uploads: DataFrame) -> DataFrame:
    """Return the session start time for each slot.

    Pre-aggregating limits the window's input to two timestamps per slot, at twelve slots per day.
    """
    slot_window = "OVER (PARTITION BY profile_id ORDER BY slot)"
    continues_session = f"earliest - lag(latest) {slot_window} <= {SESSION_GAP_SECONDS}"
    return (
        uploads.groupBy(*_SLOT_KEY)
        .agg(*exprs("min(start_time) AS earliest", "max(start_time) AS latest"))
        .selectExpr(*_SLOT_KEY, f"IF({continues_session}, NULL, earliest) AS opening")
        .selectExpr(*_SLOT_KEY, f"max(opening) {slot_window} AS first_start")
    )


def _aggregate_sessions(uploads: DataFrame) -> DataFrame:
    return uploads.groupBy(*_SESSION_KEY).agg(
        *exprs(
            "max(start_time) AS last_start",
            "count(DISTINCT upload_id) AS uploads",
            "count(DISTINCT run_id) AS runs",
            "count(DISTINCT IF(win, run_id, NULL)) AS runs_won",
        )
    )

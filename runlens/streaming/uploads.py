"""Streaming jobs over uploaded runs. ``source`` is a data folder; each job needs its own ``output``.

Uploads can be duplicated, out of order and weeks late. These jobs use no watermark, since it would drop
late data. The state stored per upload or run is a few numbers, never the full run.
"""

from pyspark.sql import DataFrame, SparkSession

from runlens.functions.runs import (
    CHARACTER,
    DIED,
    IS_DATED,
    IS_DECIDED,
    IS_SOLO,
    START_DAY,
)
from runlens.functions.sql import exprs
from runlens.operators import timeline
from runlens.operators.versions import VERSION_COLUMNS, get_superseding_uploads
from runlens.schema import CHARACTER_FIELD, POINT_TYPE_FIELD, state_fields
from runlens.sources.keyed_table import KeyedTable
from runlens.sources.sinks import run_concurrently
from runlens.sources.tables import upload_schema
from runlens.sources.workspace import cached
from runlens.streaming.feed import StreamRunner

__all__ = ["stream_daily_outcomes", "stream_floor_state", "stream_win_rates"]

LATE_AFTER_SECONDS = 48 * 3600

_STREAMED_STATE_FIELDS = ("current_hp", "max_hp", "current_gold", "damage_taken")
_SETUP_COLUMNS = ["character", "ascension"]
_WIN_RATES_SCHEMA = (
    "character string, ascension bigint, runs bigint, wins bigint, win_rate double"
)


def stream_floor_state(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate uploads, append their floor states to ``upload_floor_state`` and return that table.

    Every version of a run is kept under its ``upload_id``; deletes neither add nor remove rows.
    """
    runner = StreamRunner(spark, source, output, every)
    output_path = f"{runner.output}/upload_floor_state"
    read_schema = upload_schema(
        POINT_TYPE_FIELD, *state_fields(*_STREAMED_STATE_FIELDS)
    )
    uploads = runner.read("run_uploads", read_schema)
    deduplicated_uploads = uploads.filter("NOT is_delete").dropDuplicates(["upload_id"])
    floor_states = timeline.floor_state(
        deduplicated_uploads, ["upload_id", "run_id"], _STREAMED_STATE_FIELDS
    )
    runner.run(floor_states.writeStream.format("parquet").option("path", output_path))
    return spark.read.schema(floor_states.schema).parquet(output_path)


def stream_daily_outcomes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain and return ``daily_outcomes``, which counts uploads by their run's UTC start date."""
    runner = StreamRunner(spark, source, output, every)
    uploads = runner.read(
        "run_uploads", upload_schema("start_time", "was_abandoned", "win")
    )
    daily_counts = (
        uploads.filter(f"NOT is_delete AND {IS_DATED}")
        .dropDuplicates(["upload_id"])
        .groupBy(*exprs(f"{START_DAY} AS day"))
        .agg(
            *exprs(
                "count(*) AS uploads",
                "count_if(win) AS wins",
                "count_if(NOT win AND was_abandoned) AS abandoned",
                f"count_if({DIED}) AS deaths",
                "count_if(win IS NULL) AS undecided",
                f"count_if(received_at > timestamp_seconds(start_time + {LATE_AFTER_SECONDS})) AS late_uploads",
            )
        )
    )
    outcomes_table = KeyedTable(
        spark,
        f"{runner.output}/daily_outcomes",
        ["day"],
        daily_counts.schema,
        buckets=1,
    )
    runner.run(
        daily_counts.writeStream.outputMode("complete").foreachBatch(
            outcomes_table.overwrite
        )
    )
    return outcomes_table.read()


def stream_win_rates(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain and return ``win_rates`` by character and ascension, using the latest version of each run.

    ``run_versions`` stores each run's contribution. When a later upload supersedes or deletes a run, that
    contribution is retracted, so each batch updates the totals incrementally instead of recomputing them.
    """
    runner = StreamRunner(spark, source, output, every)
    uploads = runner.read(
        "run_uploads", upload_schema("ascension", "win", CHARACTER_FIELD)
    )
    contributions = uploads.selectExpr(
        *VERSION_COLUMNS,
        f"{CHARACTER} AS character",
        "ascension",
        "win",
        f"NOT is_delete AND {IS_SOLO} AND {IS_DECIDED} AS counts",
    )
    versions_table = KeyedTable(
        spark, f"{runner.output}/run_versions", ["run_id"], contributions.schema
    )
    rates_table = KeyedTable(
        spark,
        f"{runner.output}/win_rates",
        _SETUP_COLUMNS,
        _WIN_RATES_SCHEMA,
        buckets=1,
    )

    def update_win_rates(batch_df: DataFrame, batch_id: int) -> None:
        buckets = versions_table.buckets_of(batch_df)
        with cached(
            get_superseding_uploads(
                batch_df, versions_table.read_all_versions(batch_id, buckets)
            )
        ) as additions:
            retractions = versions_table.read(batch_id, buckets).join(
                additions, "run_id", "left_semi"
            )
            updated_rates = _apply_win_rate_deltas(
                rates_table.read(before=batch_id), additions, retractions
            )
            run_concurrently(
                spark,
                lambda: rates_table.overwrite(updated_rates, batch_id),
                lambda: versions_table.replace(additions, batch_id),
            )

    runner.run(contributions.writeStream.foreachBatch(update_win_rates))
    return rates_table.read()


def _apply_win_rate_deltas(
    rates: DataFrame, additions: DataFrame, retractions: DataFrame
) -> DataFrame:
    def to_deltas(runs: DataFrame, sign: int) -> DataFrame:
        return runs.filter("counts").selectExpr(
            *_SETUP_COLUMNS, f"{sign}L AS runs", f"IF(win, {sign}L, 0) AS wins"
        )

    return (
        to_deltas(additions, 1)
        .union(to_deltas(retractions, -1))
        .union(rates.drop("win_rate"))
        .groupBy(*_SETUP_COLUMNS)
        .agg(*exprs("sum(runs) AS runs", "sum(wins) AS wins"))
        .filter("runs > 0")
        .selectExpr("*", "wins / runs AS win_rate")
    )

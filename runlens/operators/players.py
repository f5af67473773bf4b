"""Player performance across runs.

A shared profile can heavily skew the archive, so these operators never send all of a profile's runs to one task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.runs import FLOOR_COUNT, IS_DATED, IS_DECIDED, START_DAY
from runlens.functions.sql import exprs
from runlens.operators.cohorts import filter_decided_solo_runs
from runlens.operators.ordering import (
    preceding_chunks_window,
    with_row_number,
    split_into_sorted_chunks,
)

_PLAY_ORDER = ("start_time", "run_id")


def rolling_profile_form(runs: DataFrame, lookback: int = 10) -> DataFrame:
    """Compute a profile's running totals, rolling win rate and streak as of each decided, dated run.

    ``recent_win_rate`` covers up to ``lookback`` runs before the current one. ``streak`` counts consecutive
    runs with the current run's outcome, positive for wins and negative for losses.
    """
    eligible = runs.filter(f"profile_id IS NOT NULL AND {IS_DECIDED} AND {IS_DATED}")
    chunked = split_into_sorted_chunks(
        eligible.select("profile_id", "win", *_PLAY_ORDER), ["profile_id"], _PLAY_ORDER
    )
    chunk_window = Window.partitionBy("profile_id", "chunk").orderBy("ordinal")
    running_stats = chunked.join(
        _compute_chunk_carryover(chunked, lookback), ["profile_id", "chunk"]
    ).withColumns(
        {
            "run_number": F.expr("ordinal + shift"),
            "wins_so_far": F.col("wins_before") + F.count_if("win").over(chunk_window),
            "last_win": F.greatest(
                "last_win",
                F.expr("max(IF(win, ordinal + shift, 0))").over(chunk_window),
            ),
            "last_loss": F.greatest(
                "last_loss",
                F.expr("max(IF(win, 0, ordinal + shift))").over(chunk_window),
            ),
            "earlier": F.concat(
                "tail",
                F.collect_list("win").over(chunk_window.rowsBetween(-lookback, -1)),
            ),
        }
    )
    recent_outcomes = f"slice(reverse(earlier), 1, {lookback})"
    return running_stats.selectExpr(
        "run_id",
        "profile_id",
        "run_number",
        "wins_so_far",
        f"try_divide(size(array_remove({recent_outcomes}, false)), size({recent_outcomes})) AS recent_win_rate",
        "last_win - last_loss AS streak",
    )


def _compute_chunk_carryover(chunked: DataFrame, lookback: int) -> DataFrame:
    """Compute the state that each chunk of a profile carries over from the preceding chunks.

    ``shift`` is the offset from ordinal to run number, ``last_win`` and ``last_loss`` are run numbers, and
    ``tail`` ends with the outcomes of the last ``lookback`` runs.
    """
    reverse_window = Window.partitionBy("profile_id", "chunk").orderBy(
        F.desc("ordinal")
    )
    chunk_stats = (
        chunked.withColumn("is_recent", F.row_number().over(reverse_window) <= lookback)
        .groupBy("profile_id", "chunk")
        .agg(
            *exprs(
                "count(*) AS size",
                "count_if(win) AS wins",
                "min(ordinal) AS start",
                "max(ordinal) FILTER (WHERE win) AS won_at",
                "max(ordinal) FILTER (WHERE NOT win) AS lost_at",
                "sort_array(collect_list(struct(ordinal, win)) FILTER (WHERE is_recent)).win AS outcomes",
            )
        )
    )
    prev_window = preceding_chunks_window(["profile_id"])
    with_offsets = chunk_stats.withColumn(
        "shift", F.zeroifnull(F.sum("size").over(prev_window)) - F.col("start") + 1
    )
    return with_offsets.select(
        "profile_id",
        "chunk",
        "shift",
        F.zeroifnull(F.sum("wins").over(prev_window)).alias("wins_before"),
        F.expr("max(won_at + shift)").over(prev_window).alias("last_win"),
        F.expr("max(lost_at + shift)").over(prev_window).alias("last_loss"),
        F.flatten(
            F.collect_list("outcomes").over(
                preceding_chunks_window(["profile_id"], lookback)
            )
        ).alias("tail"),
    )


def ascension_progress(runs: DataFrame) -> DataFrame:
    """Summarize the number of solo attempts profiles need for their first win, by character and ascension."""
    keys = ["profile_id", "character", "ascension"]
    attempts = (
        filter_decided_solo_runs(runs.filter(IS_DATED))
        .select(*keys, "win", *_PLAY_ORDER)
        .dropna(subset=keys)
    )
    per_profile = (
        with_row_number(attempts, keys, _PLAY_ORDER)
        .groupBy(*keys)
        .agg(*exprs("count(*) AS runs", "min(position) FILTER (WHERE win) AS needed"))
    )
    return per_profile.groupBy("character", "ascension").agg(
        *exprs(
            "sum(runs) AS runs",
            "count(*) AS profiles",
            "count(needed) AS profiles_won",
            "avg(needed) AS mean_attempts",
            "max(needed) AS max_attempts",
        )
    )


def player_retention(runs: DataFrame) -> DataFrame:
    """Compute weekly cohort retention, grouping profiles by the UTC week of their first run.

    Weeks start on Monday. Runs are pre-aggregated by week, so window partitions have one row per week
    regardless of the run count.
    """
    week_sql = f"date_sub({START_DAY}, weekday({START_DAY})) AS week"
    activity = (
        runs.filter(f"profile_id IS NOT NULL AND {IS_DATED}")
        .groupBy("profile_id", F.expr(week_sql))
        .count()
    )
    return (
        activity.selectExpr(
            "*", "min(week) OVER (PARTITION BY profile_id) AS first_week"
        )
        .groupBy(
            "first_week", F.expr("datediff(week, first_week) DIV 7 AS weeks_later")
        )
        .agg(*exprs("count(*) AS profiles", "sum(count) AS runs"))
        .selectExpr(
            "*", "profiles / max(profiles) OVER (PARTITION BY first_week) AS retention"
        )
    )


def daily_leaderboard(runs: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` profiles per daily seed, ranked by win, then most floors, then shortest run time.

    Only a profile's first decided solo attempt counts, since the player knows the map on later attempts.
    Non-positive run times are treated as unknown and sort last.
    """
    attempts = filter_decided_solo_runs(
        runs.filter(f"game_mode = 'daily' AND {IS_DATED}")
    ).selectExpr(
        "seed",
        "profile_id",
        *_PLAY_ORDER,
        "win",
        f"{FLOOR_COUNT} AS floors_reached",
        "IF(run_time > 0, run_time, NULL) AS run_time",
    )
    # Spark applies both row_number filters map-side, before the shuffle.
    attempt_sql = f"row_number() OVER (PARTITION BY seed, profile_id ORDER BY {', '.join(_PLAY_ORDER)}) AS attempt"
    rank_order = "win DESC, floors_reached DESC, run_time NULLS LAST, run_id"
    return (
        attempts.dropna(subset=["seed", "profile_id"])
        .selectExpr("*", attempt_sql)
        .filter("attempt = 1")
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY seed ORDER BY {rank_order}) AS position",
        )
        .filter(f"position <= {top_n}")
        .select(
            "seed",
            "position",
            "profile_id",
            "run_id",
            "win",
            "floors_reached",
            "run_time",
        )
    )

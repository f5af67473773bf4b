"""Win rate and cause-of-death aggregations. Every breakdown treats null as a separate group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.runs import (
    FLOOR_COUNT,
    IS_DATED,
    IS_DECIDED,
    IS_RELEASE,
    LAST_ACT,
    PLAYER_COUNT,
    POINTS,
    RELEASE_ORDER,
    START_DAY,
    first_player_state,
)
from runlens.functions.sql import distinct_values, exprs, flat_map, weighted_mean
from runlens.operators.cohorts import filter_decided_solo_runs, filter_solo_runs
from runlens.operators.ordering import null_safe_join
from runlens.operators.rows import explode_with_first_flag
from runlens.schema import NO_CAUSE
from runlens.sources.workspace import stage

WIN_COUNT_AGGS = (
    "count(*) AS runs",
    "count_if(win) AS wins",
    "count_if(win) / count(*) AS win_rate",
)
# Rolls up the same three columns from rows already aggregated with ``WIN_COUNT_AGGS``.
WIN_TOTAL_AGGS = (
    "sum(runs) AS runs",
    "sum(wins) AS wins",
    "sum(wins) / sum(runs) AS win_rate",
)

_SETUP_COLUMNS = ("character", "ascension", "game_mode")


def win_rate_by(runs: DataFrame, *dimensions: str) -> DataFrame:
    """Return the run count, win count and win rate of decided runs, grouped by ``dimensions``."""
    return runs.filter(IS_DECIDED).groupBy(*dimensions).agg(*exprs(*WIN_COUNT_AGGS))


def win_rate_by_setup(runs: DataFrame) -> DataFrame:
    """Compute solo win rates over a cube of character, ascension and game mode.

    ``grouped_by`` lists each row's grouping columns, which distinguishes a null value from a subtotal.
    """
    grouping_labels = ", ".join(
        f"IF(grouping({name}) = 0, '{name}', NULL)" for name in _SETUP_COLUMNS
    )
    # The cube expands its input eightfold, so pre-aggregate the runs to the finest grain first.
    return (
        win_rate_by(filter_solo_runs(runs), *_SETUP_COLUMNS)
        .cube(*_SETUP_COLUMNS)
        .agg(*exprs(f"concat_ws('+', {grouping_labels}) AS subset", *WIN_TOTAL_AGGS))
        .selectExpr(
            "IF(subset = '', 'all', subset) AS grouped_by",
            *_SETUP_COLUMNS,
            "runs",
            "wins",
            "win_rate",
        )
    )


def compare_release_win_rates(runs: DataFrame) -> DataFrame:
    """Compare each character's solo win rate between consecutive releases, controlling for ascension.

    A run is matched if the character's previous release has runs at the same ascension. ``expected_win_rate``
    applies those earlier rates to the matched runs, so it differs from ``matched_win_rate`` only if the game
    balance changed.
    """
    win_rates = win_rate_by(
        filter_solo_runs(runs.filter(IS_RELEASE)), "character", "build_id", "ascension"
    )
    ranked = win_rates.selectExpr(
        "*",
        f"dense_rank() OVER (PARTITION BY character ORDER BY {RELEASE_ORDER}) AS number",
    )
    prev_window = "OVER (PARTITION BY character, ascension ORDER BY number RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    totals = (
        ranked.selectExpr("*", f"max(win_rate) {prev_window} AS baseline")
        .groupBy("character", "build_id", "number")
        .agg(
            *exprs(
                *WIN_TOTAL_AGGS,
                "sum(IF(baseline IS NULL, 0, runs)) AS matched_runs",
                f"{weighted_mean('IF(baseline IS NULL, NULL, win_rate)', 'runs')} AS matched_win_rate",
                f"{weighted_mean('baseline', 'runs')} AS expected_win_rate",
            )
        )
    )
    prev_build_sql = (
        "lag(build_id) OVER (PARTITION BY character ORDER BY number) AS previous_build"
    )
    matched_cols = "matched_runs", "matched_win_rate", "expected_win_rate"
    return totals.selectExpr(
        "character",
        "build_id",
        "runs",
        "wins",
        "win_rate",
        prev_build_sql,
        *matched_cols,
    )


def party_outcomes(runs: DataFrame) -> DataFrame:
    """Aggregate outcomes by party size and character line-up, ignoring player order."""
    line_up = "coalesce(array_join(sort_array(players.character), '+'), '')"
    return (
        runs.selectExpr(
            f"{PLAYER_COUNT} AS player_count",
            f"{line_up} AS line_up",
            f"{FLOOR_COUNT} AS floors",
            "win",
        )
        .groupBy("player_count", "line_up")
        .agg(
            *exprs(
                "player_count > 1 AS is_multiplayer",
                "count(*) AS runs",
                "count(win) AS decided",
                "count_if(win) AS wins",
                "try_divide(count_if(win), count(win)) AS win_rate",
                "avg(floors) AS mean_floors",
            )
        )
    )


def modifier_impact(runs: DataFrame) -> DataFrame:
    """Compare each modifier's solo win rate with a baseline of runs that have no modifiers.

    Modifier usage varies by character and ascension, so ``expected_win_rate`` reweights the baseline to the
    same distribution. It excludes character and ascension pairs that have no baseline runs.
    """
    modifiers_sql = f"coalesce({distinct_values('modifiers')}, array())"
    per_modifier = filter_solo_runs(runs).selectExpr(
        "*", f"explode_outer({modifiers_sql}) AS modifier"
    )
    win_rates = stage(win_rate_by(per_modifier, "modifier", "character", "ascension"))
    baseline = win_rates.filter("modifier IS NULL").selectExpr(
        "character", "ascension", "win_rate AS baseline"
    )
    return (
        null_safe_join(
            win_rates.filter("modifier IS NOT NULL"),
            baseline,
            ["character", "ascension"],
            "left",
        )
        .groupBy("modifier")
        .agg(
            *exprs(
                *WIN_TOTAL_AGGS,
                f"{weighted_mean('baseline', 'runs')} AS expected_win_rate",
            )
        )
    )


def daily_win_trend(runs: DataFrame) -> DataFrame:
    """Compute each character's solo win rate per UTC day and over a trailing 7-day window.

    Distinct profile counts are not additive across days, so each profile's daily row is exploded into the
    seven windows that contain it, and the result is grouped by window.
    """
    dated = filter_decided_solo_runs(runs.filter(IS_DATED)).selectExpr(
        "*", f"{START_DAY} AS played"
    )
    exploded = win_rate_by(dated, "character", "played", "profile_id").selectExpr(
        "*", "explode(sequence(0, 6)) AS age"
    )
    window_totals = exploded.groupBy(
        "character", F.expr("date_add(played, age) AS day")
    ).agg(
        *exprs(
            "sum(runs) FILTER (WHERE age = 0) AS day_runs",
            "sum(wins) FILTER (WHERE age = 0) AS day_wins",
            "sum(runs) AS runs_7d",
            "sum(wins) / sum(runs) AS win_rate_7d",
            "count(DISTINCT profile_id) AS profiles_7d",
        )
    )
    return window_totals.filter("day_runs > 0").selectExpr(
        "character",
        "day",
        "day_runs AS runs",
        "day_wins AS wins",
        "day_wins / day_runs AS win_rate",
        "runs_7d",
        "win_rate_7d",
        "profiles_7d",
    )


def top_killers_by_act(runs: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` most frequent causes of death (encounters or events) per character and act."""
    cause_sql = f"coalesce(nullif(killed_by_encounter, '{NO_CAUSE}'), nullif(killed_by_event, '{NO_CAUSE}'))"
    deaths = stage(
        filter_solo_runs(runs.filter("NOT win"))
        .selectExpr("character", f"{LAST_ACT} AS act", f"{cause_sql} AS cause")
        .filter("act IS NOT NULL AND cause IS NOT NULL")
        .groupBy("character", "act", "cause")
        .agg(F.expr("count(*) AS deaths"))
    )
    rank_sql = "row_number() OVER (PARTITION BY character, act ORDER BY deaths DESC, cause) AS position"
    top_causes = deaths.selectExpr("*", rank_sql).filter(f"position <= {top_n}")
    totals = deaths.groupBy("character", "act").agg(F.expr("sum(deaths) AS total"))
    return null_safe_join(top_causes, totals, ["character", "act"]).selectExpr(
        "character", "act", "position", "cause", "deaths", "deaths / total AS share"
    )


def encounter_difficulty(runs: DataFrame) -> DataFrame:
    """Compute turn, damage and kill rate statistics for each encounter in solo runs."""
    damage_sql = f"{first_player_state('point')}.damage_taken"
    fight_struct = f"struct(room.model_id AS model_id, room.turns_taken AS turns, {damage_sql} AS damage)"
    fights_sql = flat_map(
        POINTS, f"point -> transform(point.rooms, room -> {fight_struct})"
    )
    # Derive the exact median from a damage histogram to avoid shuffling all of an encounter's fights to one task.
    histogram = (
        explode_with_first_flag(
            filter_solo_runs(runs), ["killed_by_encounter"], fights_sql, by=["model_id"]
        )
        .filter("startswith(model_id, 'ENCOUNTER.')")
        .groupBy("model_id", "damage")
        .agg(
            *exprs(
                "count(*) AS fights",
                "count(damage) AS measured",
                "count(turns) AS timed",
                "sum(CAST(turns AS double)) AS turns",
                "count_if(is_first) AS runs",
                "count_if(is_first AND killed_by_encounter = model_id) AS kills",
            )
        )
        .selectExpr(
            "*",
            "sum(measured) OVER (PARTITION BY model_id ORDER BY damage) AS up_to",
            "sum(measured) OVER (PARTITION BY model_id) AS total",
        )
    )
    return histogram.groupBy("model_id").agg(
        *exprs(
            "sum(fights) AS fights",
            "sum(runs) AS runs",
            "try_divide(sum(turns), sum(timed)) AS mean_turns",
            "try_divide(sum(CAST(damage AS double) * measured), sum(measured)) AS mean_damage",
            "avg(damage) FILTER (WHERE total BETWEEN 2 * (up_to - measured) AND 2 * up_to) AS median_damage",
            "sum(kills) AS kills",
            "sum(kills) / sum(runs) AS kill_rate",
        )
    )

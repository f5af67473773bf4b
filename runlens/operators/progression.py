"""Floor-by-floor progression metrics for decided solo runs, using the first player's state on each floor."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.runs import (
    DIED,
    FLOOR_COUNT,
    LAST_ACT,
    first_player_state,
    hp_band,
)
from runlens.functions.sql import exprs, flat_map
from runlens.operators.cohorts import filter_decided_solo_runs
from runlens.operators.rows import explode_with_first_flag
from runlens.operators.timeline import explode_floors

FLOW_FIELDS = (
    "gold_gained",
    "gold_spent",
    "gold_lost",
    "gold_stolen",
    "damage_taken",
    "hp_healed",
)

_STATE = first_player_state("point")
_STATE_BEFORE = first_player_state("previous")


def floor_progression(runs: DataFrame) -> DataFrame:
    """Compute mean health and gold, and their mean change from the previous floor, by outcome and floor."""

    def build_delta_sql(field: str) -> str:
        return f"CAST({_STATE}.{field} AS double) - {_STATE_BEFORE}.{field}"

    return (
        explode_floors(filter_decided_solo_runs(runs), ["win"])
        .groupBy("win", "floor")
        .agg(
            *exprs(
                "count(*) AS runs",
                f"avg({_STATE}.current_hp) AS mean_hp",
                f"avg({_STATE}.current_gold) AS mean_gold",
                f"avg({build_delta_sql('current_hp')}) AS mean_hp_change",
                f"avg({build_delta_sql('current_gold')}) AS mean_gold_change",
            )
        )
    )


def approx_floor_quantiles(runs: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of health and gold by outcome and floor.

    Each percentile is an observed value with a rank error of at most ``relative_error * n``.
    """
    unpivot_sql = f"stack(2, 'current_hp', {_STATE}.current_hp, 'current_gold', {_STATE}.current_gold)"
    percentiles_sql = f"approx_percentile(value, array(0.1, 0.5, 0.9), {int(1 / relative_error)}) AS bands"
    return (
        explode_floors(filter_decided_solo_runs(runs), ["win"])
        .selectExpr("win", "floor", f"{unpivot_sql} AS (measure, value)")
        .filter("value IS NOT NULL")
        .groupBy("win", "floor", "measure")
        .agg(*exprs("count(*) AS n", percentiles_sql))
        .selectExpr(
            "win",
            "floor",
            "measure",
            "n",
            "bands[0] AS p10",
            "bands[1] AS p50",
            "bands[2] AS p90",
        )
    )


def floor_survival(runs: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival probability at each floor, by ascension.

    Won and abandoned runs are censored: they leave the risk set without counting as deaths.
    """
    end_counts = (
        filter_decided_solo_runs(runs)
        .groupBy("ascension", F.expr(f"CAST({FLOOR_COUNT} AS int) AS last_floor"))
        .agg(*exprs("count(*) AS ended", f"count_if({DIED}) AS died"))
    )
    # There is now one row per run length, covering the interval of floors since the previous run length.
    length_window = "PARTITION BY ascension ORDER BY last_floor"
    intervals = end_counts.filter("last_floor > 0").selectExpr(
        "*",
        f"sum(ended) OVER ({length_window} DESC) AS at_risk",
        f"lag(last_floor, 1, 0) OVER ({length_window}) + 1 AS first_floor",
    )
    life_table = intervals.selectExpr(
        "*", "explode(sequence(first_floor, last_floor)) AS floor"
    ).selectExpr(
        "ascension",
        "floor",
        "at_risk",
        "IF(floor = last_floor, died, 0) AS deaths",
        "IF(floor = last_floor, ended - died, 0) AS other_ends",
    )
    cumulative_window = Window.partitionBy("ascension").orderBy("floor")
    return life_table.withColumn(
        "survival", F.product(F.expr("1 - deaths / at_risk")).over(cumulative_window)
    )


def act_funnel(runs: DataFrame) -> DataFrame:
    """Count the runs that planned, entered, died in and cleared each act, by act number and map (``act_id``).

    A run enters an act on its first floor there, and clears it by reaching a later act or winning.
    Runs that entered an act but neither cleared it nor died in it were abandoned.
    """
    return (
        filter_decided_solo_runs(runs)
        .selectExpr(
            "*",
            f"{LAST_ACT} AS last_act",
            "transform(map_point_history, act -> array_size(act)) AS sizes",
        )
        .selectExpr("*", "posexplode(acts) AS (i, act_id)")
        .selectExpr("*", "get(sizes, i) > 0 AS entered")
        .groupBy(F.expr("i + 1 AS act"), "act_id")
        .agg(
            *exprs(
                "count(*) AS planned",
                "count_if(entered) AS entered",
                f"count_if(entered AND i + 1 = last_act AND {DIED}) AS deaths",
                "count_if(entered AND (i + 1 < last_act OR win)) AS cleared",
            )
        )
        .selectExpr("*", "try_divide(cleared, entered) AS clear_rate")
    )


def resource_flows(runs: DataFrame) -> DataFrame:
    """Sum gold and health gains and losses by outcome, act and floor type, treating nulls as 0.

    Sums are exact. A sum is null only if it overflows bigint, and the net metrics still use its exact value.
    """
    amounts_sql = ", ".join(
        f"coalesce({_STATE}.{name}, 0) AS {name}" for name in FLOW_FIELDS
    )
    floor_struct = (
        f"struct(a + 1 AS act, point.map_point_type AS map_point_type, {amounts_sql})"
    )
    floors_sql = flat_map(
        "map_point_history",
        f"(points, a) -> transform(points, point -> {floor_struct})",
    )
    sum_aggs = [f"sum(CAST({name} AS decimal(28))) AS {name}" for name in FLOW_FIELDS]
    return (
        explode_with_first_flag(
            filter_decided_solo_runs(runs),
            ["win"],
            floors_sql,
            by=["act", "map_point_type"],
        )
        .groupBy("win", "act", "map_point_type")
        .agg(*exprs("count(*) AS floors", "count_if(is_first) AS runs", *sum_aggs))
        .selectExpr(
            f"* EXCEPT ({', '.join(FLOW_FIELDS)})",
            *(f"try_cast({name} AS bigint) AS {name}" for name in FLOW_FIELDS),
            "double(gold_gained - gold_spent - gold_lost - gold_stolen) / floors AS net_gold_per_floor",
            "double(hp_healed - damage_taken) / floors AS net_hp_per_floor",
        )
    )


def route_impact(runs: DataFrame) -> DataFrame:
    """Compute the frequency, win rate and mean damage of each sequence of three floor types within an act."""
    route_cols = ("first_type", "second_type", "third_type")
    steps = [f"get(points, i + {offset})" for offset in range(len(route_cols))]
    types_sql = ", ".join(
        f"{step}.map_point_type AS {name}"
        for step, name in zip(steps, route_cols, strict=True)
    )
    damage_sql = " + ".join(
        f"coalesce({first_player_state(step)}.damage_taken, 0D)" for step in steps
    )
    routes_sql = flat_map(
        "map_point_history",
        f"(points, a) -> transform(points, (point, i) -> struct(a + 1 AS act, {types_sql}, {damage_sql} AS damage))",
    )
    return (
        explode_with_first_flag(
            filter_decided_solo_runs(runs), ["win"], routes_sql, by=["act", *route_cols]
        )
        .dropna(subset=list(route_cols))
        .groupBy("act", *route_cols)
        .agg(
            *exprs(
                "count(*) AS stretches",
                "count_if(is_first) AS runs",
                "count_if(is_first AND win) / count_if(is_first) AS win_rate",
                "avg(damage) AS mean_damage",
            )
        )
    )


def boss_entry_health(runs: DataFrame) -> DataFrame:
    """Compute death and win rates at boss floors, by act and health on entry in 10% buckets of max HP."""
    return (
        explode_floors(filter_decided_solo_runs(runs), ["win", "was_abandoned"])
        .filter("point.map_point_type = 'boss'")
        .selectExpr(
            "act",
            f"{hp_band(_STATE_BEFORE)} AS hp_band",
            f"is_last AND {DIED} AS fatal",
            "win",
        )
        .filter("hp_band IS NOT NULL")
        .groupBy("act", "hp_band")
        .agg(
            *exprs(
                "count(*) AS fights",
                "count_if(fatal) AS deaths",
                "count_if(fatal) / count(*) AS death_rate",
                "count_if(win) / count(*) AS win_rate",
            )
        )
    )

"""Detect anomalous runs by the robust distance of their timeline signals from the median across all runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.runs import PLAYER_COUNT
from runlens.functions.sql import length
from runlens.operators.timeline import expected_balance_sql, explode_floors
from runlens.sources.workspace import stage


def _count_floors_sql(condition: str) -> str:
    return (
        f"count_if(floor IS NOT NULL AND coalesce(player_idx, 0) = 0 AND {condition})"
    )


def _max_discrepancy_sql(measure: str) -> str:
    return f"coalesce(max(abs(state.{measure} - {expected_balance_sql(measure, 'state', 'before', 'double')})), 0)"


# Signal name -> (aggregate SQL, minimum scale). The SQL aggregates each `state` in a run, paired with the previous
# state (`before`). The minimum scale applies when a signal barely varies across runs.
SIGNALS = {
    "floors": ("coalesce(max(floor), 0)", 10),
    "seconds_per_floor": ("max(run_time) / coalesce(max(floor), 1)", 10),
    "peak_gold": ("max(state.current_gold)", 100),
    "peak_max_hp": ("max(state.max_hp)", 10),
    "unexplained_gold": (_max_discrepancy_sql("current_gold"), 1),
    "unexplained_hp": (_max_discrepancy_sql("current_hp"), 1),
    "unexplained_max_hp": (_max_discrepancy_sql("max_hp"), 1),
    "impossible_states": (
        "count_if(state.current_hp NOT BETWEEN 0 AND state.max_hp OR state.current_gold < 0)",
        0.1,
    ),
    "repeated_fights": (
        _count_floors_sql(
            "point = previous AND array_max(point.rooms.turns_taken) > 0"
        ),
        0.25,
    ),
    "floors_with_wrong_party": (
        _count_floors_sql(f"{length('point.player_stats')} != party"),
        0.5,
    ),
}


def unusual_runs(runs: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Compute each run's anomaly ``score``: the largest scaled deviation from the median across ``SIGNALS``.

    The scale is the distance from the median to the 90th percentile, or to the 10th for low values. An edit shared
    by up to 10% of runs is therefore still detected, and a larger deviation never scores lower. ``signal`` and
    ``value`` describe the top-scoring signal, and ``signals`` lists all those above ``threshold``. ``is_unusual``
    flags runs with any such signal; exclude these from analyses.
    """
    with_party_size = runs.selectExpr("*", f"{PLAYER_COUNT} AS party")
    aggregates_sql = ", ".join(
        f"CAST({signal_sql} AS double)" for signal_sql, _ in SIGNALS.values()
    )
    signals = stage(
        explode_floors(
            with_party_size, ["run_id", "run_time", "party"], keep_empty_runs=True
        )
        .selectExpr("*", "posexplode_outer(point.player_stats) AS (player_idx, state)")
        .selectExpr("*", "get(previous.player_stats, player_idx) AS before")
        .groupBy("run_id")
        .agg(F.expr(f"array({aggregates_sql}) AS amounts"))
    )
    quantile_exprs = (
        f"percentile({_round_to_two_digits_sql(f'amounts[{i}]')}, array(0.1, 0.5, 0.9))"
        for i in range(len(SIGNALS))
    )
    deviation_exprs = []
    for i, (name, quantiles) in enumerate(
        zip(SIGNALS, signals.selectExpr(*quantile_exprs).first(), strict=True)
    ):
        (p10, median, p90), min_scale = quantiles or (0, 0, 0), SIGNALS[name][1]
        upper_sql, lower_sql = (
            f"(amounts[{i}] - ({median}D)) / {max(scale, min_scale)}D"
            for scale in (p90 - median, median - p10)
        )
        deviation_exprs.append(
            f"struct(greatest({upper_sql}, -{lower_sql}, 0) AS score, '{name}' AS signal, amounts[{i}] AS value)"
        )
    return signals.selectExpr(
        "run_id",
        f"sort_array(array({', '.join(deviation_exprs)}), false) AS deviations",
    ).selectExpr(
        "run_id",
        "deviations[0].score AS score",
        f"deviations[0].score > {threshold} AS is_unusual",
        "deviations[0].signal AS signal",
        "deviations[0].value AS value",
        f"filter(deviations, deviation -> deviation.score > {threshold}).signal AS signals",
    )


def _round_to_two_digits_sql(value_sql: str) -> str:
    """Return SQL that rounds to two significant digits, or to one decimal place for magnitudes below 1.

    This reduces 64-bit values to a few thousand distinct ones, which bounds the memory used by an exact percentile.
    """
    unit_sql = f"pow(10, floor(log10(greatest(abs({value_sql}), 1))) - 1)"
    return f"rint({value_sql} / {unit_sql}) * {unit_sql}"

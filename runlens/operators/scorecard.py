"""Summary metrics for each character."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.runs import FLOOR_COUNT, POINTS, card_offers
from runlens.functions.sql import exprs, flat_map
from runlens.operators.cohorts import filter_decided_solo_runs
from runlens.operators.outcomes import WIN_TOTAL_AGGS
from runlens.schema import NO_CAUSE


def character_scorecard(runs: DataFrame) -> DataFrame:
    """Compute each character's win rate, run length, final gold, pick rate and top killer over decided solo runs.

    Expects runs read from raw files, which include ``killed_by`` and ``last_gold``.
    """
    picks_sql = flat_map(
        POINTS,
        f"point -> transform({card_offers('point')}, offer -> offer.was_picked IS TRUE)",
    )
    per_run = filter_decided_solo_runs(runs).selectExpr(
        "*", f"{FLOOR_COUNT} AS floors", f"{picks_sql} AS picks"
    )
    # Pre-aggregate by killer to get both the totals and the most frequent killer in a single scan.
    per_killer = per_run.groupBy(
        "character", F.expr(f"IF(win, NULL, nullif(killed_by, '{NO_CAUSE}')) AS killer")
    ).agg(
        *exprs(
            "count(*) AS runs",
            "count_if(win) AS wins",
            "sum(floors) AS floors",
            "sum(CAST(last_gold AS double)) AS gold",
            "count(last_gold) AS runs_with_gold",
            "sum(size(picks)) AS offered",
            "sum(size(array_remove(picks, false))) AS picked",
        )
    )
    return per_killer.groupBy("character").agg(
        *exprs(
            *WIN_TOTAL_AGGS,
            "sum(floors) / sum(runs) AS mean_floors",
            "try_divide(sum(gold), sum(runs_with_gold)) AS mean_last_gold",
            "try_divide(sum(picked), sum(offered)) AS pick_rate",
            "min_by(killer, struct(-runs, killer)) FILTER (WHERE killer IS NOT NULL) AS top_killer",
        )
    )

"""Card and relic choices in solo runs, and their association with win rate.

Only offers with a card ID in a floor's first player state are counted; a null ``was_picked`` means not picked.
Per-run logic is evaluated within each run's row, so only per-card aggregates are shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.runs import (
    DRAFTED_CARDS,
    FLOOR_COUNT,
    FLOORS_WITH_ACTS,
    IS_RELEASE,
    RELEASE_ORDER,
    first_player_state,
)
from runlens.functions.sql import distinct_values, exprs, flat_map, weighted_mean
from runlens.operators.cohorts import filter_decided_solo_runs, filter_solo_runs
from runlens.operators.outcomes import WIN_COUNT_AGGS, WIN_TOTAL_AGGS
from runlens.operators.rows import with_columns_evaluated_once, explode_with_first_flag
from runlens.operators.timeline import explode_floors
from runlens.sources.workspace import stage

_PASSED_EXPR = "offer.was_picked IS NOT TRUE AS passed"


def _offers_sql(*fields: str) -> str:
    """Build SQL for a run's offers: structs of a nullable ``card_id`` and expressions over ``f`` and ``offer``."""
    offer_struct = f"struct(offer.card.id AS card_id, {', '.join(fields)})"
    return flat_map(
        FLOORS_WITH_ACTS,
        f"f -> transform({first_player_state('f.point')}.card_choices, offer -> {offer_struct})",
    )


def decision_impact(runs: DataFrame) -> DataFrame:
    """Compute each card's pick rate, and the win rates of runs that picked it versus runs that always passed it."""
    # Picks sort first, so a card's first offer in a run indicates whether the run ever picked it.
    offers = explode_with_first_flag(
        filter_solo_runs(runs), ["win"], _offers_sql(_PASSED_EXPR), by=["card_id"]
    )
    taken_filter = "FILTER (WHERE is_first AND NOT passed)"
    skipped_filter = "FILTER (WHERE is_first AND passed)"
    return (
        offers.filter("card_id IS NOT NULL")
        .groupBy("card_id")
        .agg(
            *exprs(
                "count(*) AS offers",
                "count_if(NOT passed) AS picks",
                "count_if(NOT passed) / count(*) AS pick_rate",
                f"count(win) {taken_filter} AS runs_taken",
                f"avg(CAST(win AS int)) {taken_filter} AS win_rate_taken",
                f"count(win) {skipped_filter} AS runs_skipped",
                f"avg(CAST(win AS int)) {skipped_filter} AS win_rate_skipped",
            )
        )
    )


def adjusted_card_impact(runs: DataFrame) -> DataFrame:
    """Compute stratified win rates for picking versus passing a card at its first offer.

    Longer runs see more offers and win more often, which biases every card's win rate upward. Runs are therefore
    stratified by character, ascension and act, and the strata are combined with Mantel-Haenszel weights.
    """
    offers_expr = _offers_sql("f.floor AS floor", _PASSED_EXPR, "f.act AS act")
    strata = (
        explode_with_first_flag(
            filter_decided_solo_runs(runs),
            ["character", "ascension", "win"],
            offers_expr,
            by=["card_id"],
        )
        .filter("is_first AND card_id IS NOT NULL")
        .groupBy("card_id", "character", "ascension", "act")
        .agg(
            *exprs(
                "count_if(NOT passed) AS takers",
                "count_if(passed) AS passers",
                "count_if(win AND NOT passed) AS taker_wins",
                "count_if(win AND passed) AS passer_wins",
            )
        )
        .filter("takers > 0 AND passers > 0")
        .selectExpr("*", "takers / (takers + passers) * passers AS weight")
    )
    return strata.groupBy("card_id").agg(
        *exprs(
            "count(*) AS strata",
            "sum(takers) AS runs_taken",
            "sum(passers) AS runs_passed",
            "sum(weight * (taker_wins / takers)) / sum(weight) AS win_rate_taken",
            "sum(weight * (passer_wins / passers)) / sum(weight) AS win_rate_passed",
        )
    )


def card_skip_impact(runs: DataFrame) -> DataFrame:
    """Compute win rate by the number of card rewards skipped in the first act, for runs that got past it.

    Shop floors do not count as rewards, since buying nothing may just mean the player lacked gold.
    """
    offers_expr = f"{first_player_state('point')}.card_choices"
    is_skipped = f"""point.map_point_type IS DISTINCT FROM 'shop' AND array_size({offers_expr}) > 0
                     AND array_contains({offers_expr}.was_picked, true) IS NOT TRUE"""
    first_act = "coalesce(get(map_point_history, 0), array())"
    return (
        filter_decided_solo_runs(runs)
        .filter(f"{FLOOR_COUNT} > array_size({first_act})")
        .selectExpr(
            "character",
            f"CAST(array_size(filter({first_act}, point -> {is_skipped})) AS bigint) AS skips",
            "array_size(get(players, 0).deck) AS deck_size",
            "win",
        )
        .groupBy("character", "skips")
        .agg(*exprs(*WIN_COUNT_AGGS, "avg(deck_size) AS mean_deck_size"))
    )


def card_shift_by_build(runs: DataFrame) -> DataFrame:
    """Compute each card's pick rate per release, with a two-proportion z-test against its previous release."""
    pick_counts = (
        explode_floors(filter_solo_runs(runs.filter(IS_RELEASE)), ["build_id"])
        .selectExpr("build_id", f"inline({first_player_state('point')}.card_choices)")
        .filter("card.id IS NOT NULL")
        .groupBy(F.col("card.id").alias("card_id"), "build_id")
        .agg(*exprs("count(*) AS offers", "count_if(was_picked) AS picks"))
    )
    previous_release = f"lag(struct(build_id, offers, picks)) OVER (PARTITION BY card_id ORDER BY {RELEASE_ORDER}) AS before"
    pooled_rate = "((picks + before.picks) / (offers + before.offers))"
    standard_error = (
        f"sqrt({pooled_rate} * (1 - {pooled_rate}) * (1 / offers + 1 / before.offers))"
    )
    return pick_counts.selectExpr("*", previous_release).selectExpr(
        "card_id",
        "build_id",
        "offers",
        "picks / offers AS pick_rate",
        "before.build_id AS previous_build",
        "before.picks / before.offers AS previous_pick_rate",
        f"try_divide(picks / offers - before.picks / before.offers, {standard_error}) AS z_score",
    )


def _explode_card_pairs(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each row's sorted ``cards`` array into pairs with ``card_a`` < ``card_b``."""
    exploded = df.selectExpr(*keep_cols, "cards", "posexplode(cards) AS (i, card_a)")
    return exploded.selectExpr(
        *keep_cols, "card_a", "explode(slice(cards, i + 2, size(cards))) AS card_b"
    )


def get_offer_screens(runs: DataFrame) -> DataFrame:
    """Return one row per floor with offers: the sorted distinct ``cards`` offered and the ``picked`` subset."""
    screens = explode_floors(filter_solo_runs(runs), keep=[]).selectExpr(
        f"{first_player_state('point')}.card_choices AS offers"
    )
    return with_columns_evaluated_once(
        screens.filter("array_size(offers) > 0"),
        cards=f"sort_array({distinct_values('offers.card.id')})",
        picked=distinct_values(
            "transform(offers, offer -> IF(offer.was_picked, offer.card.id, NULL))"
        ),
    ).drop("offers")


def card_head_to_head(runs: DataFrame) -> DataFrame:
    """For each pair of cards offered on the same floor, count how often players picked one, the other or both."""
    picked_a = "array_contains(picked, card_a)"
    picked_b = "array_contains(picked, card_b)"
    return (
        _explode_card_pairs(get_offer_screens(runs), "picked")
        .groupBy("card_a", "card_b")
        .agg(
            *exprs(
                "count(*) AS together",
                f"count_if({picked_a} AND NOT {picked_b}) AS a_only",
                f"count_if({picked_b} AND NOT {picked_a}) AS b_only",
                f"count_if({picked_a} AND {picked_b}) AS both_picked",
            )
        )
        .selectExpr("*", "try_divide(a_only, a_only + b_only) AS a_share")
    )


def card_pair_synergy(runs: DataFrame) -> DataFrame:
    """For each pair of drafted cards, compute their lift and the win rate with both versus only one.

    A ``lift`` above 1 means the cards co-occur more often than expected by chance. Identical decks
    are pre-aggregated before being exploded into pairs.
    """
    drafted = filter_decided_solo_runs(runs).selectExpr(
        f"{DRAFTED_CARDS} AS cards", "win"
    )
    deck_counts = stage(
        drafted.groupBy("cards").agg(
            *exprs("count(*) AS runs", "count_if(win) AS wins")
        )
    )
    total_aggs = exprs("sum(runs) AS runs", "sum(wins) AS wins")
    card_counts = (
        deck_counts.selectExpr("explode(cards) AS card", "runs", "wins")
        .groupBy("card")
        .agg(*total_aggs)
    )
    pair_counts = (
        _explode_card_pairs(deck_counts, "runs", "wins")
        .groupBy("card_a", "card_b")
        .agg(*total_aggs)
    )
    return (
        pair_counts.join(card_counts.toDF("card_a", "runs_a", "wins_a"), "card_a")
        .join(card_counts.toDF("card_b", "runs_b", "wins_b"), "card_b")
        .withColumn("all_runs", deck_counts.selectExpr("sum(runs)").scalar())
        .selectExpr(
            "card_a",
            "card_b",
            "runs AS runs_both",
            "wins / runs AS win_rate_both",
            "try_divide(wins_a - wins, runs_a - runs) AS win_rate_a_only",
            "try_divide(wins_b - wins, runs_b - runs) AS win_rate_b_only",
            "CAST(runs AS double) * all_runs / (CAST(runs_a AS double) * runs_b) AS lift",
        )
    )


def relic_impact(runs: DataFrame) -> DataFrame:
    """Compare each relic's win rate with the baseline of all runs that reached its pickup floor.

    Only runs that are already doing well acquire late-floor relics; ``expected_win_rate`` is the
    win rate explained by this survivorship bias alone.
    """
    decided_runs = filter_decided_solo_runs(runs)
    relics_expr = """transform(get(players, 0).relics, relic -> struct(
        relic.id AS relic_id, relic.floor_added_to_deck IS NULL AS undated, relic.floor_added_to_deck AS pickup))"""
    pickup_counts = (
        explode_with_first_flag(decided_runs, ["win"], relics_expr, by=["relic_id"])
        .filter("is_first AND relic_id IS NOT NULL")
        .groupBy("relic_id", "pickup")
        .agg(*exprs("count(*) AS runs", "count_if(win) AS wins"))
        .selectExpr("*", "IF(pickup < 0, 0, pickup) AS floor")
    )
    return (
        pickup_counts.join(
            _compute_win_rate_by_min_floor(decided_runs), "floor", "left"
        )
        .groupBy("relic_id")
        .agg(
            *exprs(
                *WIN_TOTAL_AGGS,
                f"{weighted_mean('pickup', 'runs')} AS mean_floor_added",
                f"{weighted_mean('baseline', 'runs')} AS expected_win_rate",
            )
        )
    )


def _compute_win_rate_by_min_floor(decided_runs: DataFrame) -> DataFrame:
    """For each ``floor`` starting at 0, compute the win rate of runs with at least that many floors."""
    counts_by_length = decided_runs.groupBy(F.expr(f"{FLOOR_COUNT} AS floors")).agg(
        *exprs(*WIN_COUNT_AGGS)
    )
    floors_reached = counts_by_length.selectExpr(
        "explode(sequence(0L, floors)) AS floor", "runs", "wins"
    )
    return floors_reached.groupBy("floor").agg(
        F.expr("sum(wins) / sum(runs) AS baseline")
    )

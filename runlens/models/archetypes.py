"""Cluster each character's final decks into archetypes with k-means, processing all characters together.

A deck of n drafted cards is a vector with weight 1/sqrt(n) per card. As in k-means||, decks are first assigned
to an oversampled set of centroids, and those clusters are merged to form the initial assignment. A character
is excluded from later iterations once its clusters have converged.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.sql import exprs
from runlens.models.deck_blocks import MERGE_SCHEMA, merge_clusters
from runlens.operators.cohorts import get_drafted_decks
from runlens.operators.salting import (
    join_salted_groups,
    join_lookup_table,
    collect_salts_sql,
)
from runlens.sources.workspace import stage

_CENTRES_PER_STYLE = 8
_MAX_PASSES = 200
# A character has converged once reassigning its decks would reduce their total distance by less than this fraction.
_CONVERGENCE_TOLERANCE = 0.003
_DECK_COLUMNS = ["character", "deck_id", "cards", "runs"]
_NEAREST_CENTROID = "CAST(array_position(distances, array_min(distances)) - 1 AS int)"


def deck_archetypes(
    runs: DataFrame, n_clusters: int = 3, min_cards: int = 8
) -> DataFrame:
    """Assign an ``archetype`` to each decided solo run with a character and at least ``min_cards`` drafted cards.

    ``distance`` is the squared distance to the archetype's centroid, and ``archetype_win_rate`` is its win rate.
    Identical decks get the same archetype, and no archetype is empty if there are enough distinct decks.
    """
    run_decks = stage(get_drafted_decks(runs, min_cards))
    aggregates = exprs(
        "min(run_id) AS deck_id",
        "count(*) AS runs",
        "count_if(win) AS wins",
        collect_salts_sql(),
    )
    decks = stage(run_decks.groupBy("character", "cards").agg(*aggregates))
    assignments = run_kmeans(
        _initialize_clusters(decks.select(*_DECK_COLUMNS), n_clusters), n_clusters
    )
    clustered = decks.join(
        assignments.select("deck_id", "archetype", "distances"), "deck_id"
    )

    group_keys = ["character", "archetype"]
    win_rates = stage(
        clustered.groupBy(*group_keys).agg(
            F.expr("sum(wins) / sum(runs) AS archetype_win_rate")
        )
    )
    return join_salted_groups(
        run_decks,
        join_lookup_table(clustered, win_rates, group_keys, "deck_id"),
        ["character", "cards"],
    ).selectExpr(
        "run_id",
        *group_keys,
        "greatest(distances[archetype], 0) AS distance",
        "archetype_win_rate",
    )


def run_kmeans(assignments: DataFrame, n_clusters: int) -> DataFrame:
    """Reassign decks to the nearest centroid until convergence, and add their ``distances`` to the final centroids."""
    converged_dfs = []
    for _ in range(_MAX_PASSES):
        deck_distances = stage(_with_distances(assignments, n_clusters))
        convergence = stage(_check_convergence(deck_distances, n_clusters))
        decks_with_status = join_lookup_table(
            deck_distances, convergence, ["character"], "deck_id"
        )
        converged_dfs.append(decks_with_status.filter("NOT is_moving"))
        if convergence.filter("is_moving").isEmpty():
            return reduce(DataFrame.union, converged_dfs).select(
                *deck_distances.columns
            )
        reassign_sql = f"IF(array_contains(held_back, deck_id), archetype, {_NEAREST_CENTROID}) AS archetype"
        assignments = decks_with_status.filter("is_moving").selectExpr(
            *_DECK_COLUMNS, reassign_sql
        )
    raise ArithmeticError(f"the archetypes did not settle in {_MAX_PASSES} passes")


def _per_style_array(template: str, n_clusters: int) -> str:
    return f"array({', '.join(template.format(k=cluster) for cluster in range(n_clusters))})"


def _initialize_clusters(decks: DataFrame, n_clusters: int) -> DataFrame:
    """Assign each deck to the most similar sampled deck, then merge those clusters into ``n_clusters`` archetypes."""
    # Spark applies a filter on the row number in each task before the shuffle.
    sample_rank_sql = "row_number() OVER (PARTITION BY character ORDER BY xxhash64(cards), deck_id) AS draw"
    sampled_decks = decks.selectExpr("*", sample_rank_sql).filter(
        f"draw <= {_CENTRES_PER_STYLE * n_clusters}"
    )
    centroids = stage(
        sampled_decks.groupBy("character").agg(
            F.expr("sort_array(collect_list(cards)) AS centres")
        )
    )
    distances_sql = "transform(centres, centre -> -size(array_intersect(cards, centre)) / sqrt(size(centre))) AS distances"
    deck_distances = join_lookup_table(
        decks, centroids, ["character"], "deck_id"
    ).selectExpr("*", distances_sql)
    assignments = stage(
        deck_distances.selectExpr(*_DECK_COLUMNS, f"{_NEAREST_CENTROID} AS centre")
    )

    sums = (
        assignments.selectExpr("*", "size(cards) AS n", "explode(cards) AS card")
        .groupBy("character", "centre", "card")
        .agg(*exprs("sum(runs / sqrt(n)) AS total", "sum(runs / n) AS run_share"))
    )
    cluster_mapping = stage(
        sums.groupBy("character").applyInArrow(
            lambda table: merge_clusters(table, n_clusters), MERGE_SCHEMA
        )
    )
    return join_lookup_table(
        assignments, cluster_mapping, ["character", "centre"], "deck_id"
    ).select(*_DECK_COLUMNS, "archetype")


def _with_distances(assignments: DataFrame, n_clusters: int) -> DataFrame:
    """Add each deck's squared ``distances`` to its character's centroids, with null for an empty cluster.

    For a unit vector x and a centroid S / N, the squared distance is 1 - 2 (x . S) / N + (S . S) / N^2.
    """
    deck_cards = assignments.selectExpr(
        "*", "size(cards) AS n", "explode(cards) AS card"
    ).drop("cards")
    sums = deck_cards.groupBy("character", "card").agg(
        *exprs(
            _per_style_array("sum(IF(archetype = {k}, runs / sqrt(n), 0))", n_clusters)
            + " AS sums",
            _per_style_array("sum(IF(archetype = {k}, runs / n, 0))", n_clusters)
            + " AS run_shares",
        )
    )
    mean_sql = (
        "try_divide(sums[{k}], sum(run_shares[{k}]) OVER (PARTITION BY character))"
    )
    squared_norm_sql = "sum(means[{k}] * means[{k}]) OVER (PARTITION BY character)"
    centroids = sums.selectExpr(
        "character", "card", _per_style_array(mean_sql, n_clusters) + " AS means"
    )
    centroids = stage(
        centroids.selectExpr(
            "*", _per_style_array(squared_norm_sql, n_clusters) + " AS squares"
        )
    )
    distances_sql = (
        _per_style_array(
            "1 - 2 * sum(means[{k}] / sqrt(n)) + max(squares[{k}])", n_clusters
        )
        + " AS distances"
    )
    deck_distances = (
        join_lookup_table(deck_cards, centroids, ["character", "card"], "deck_id")
        .groupBy("deck_id")
        .agg(F.expr(distances_sql))
    )
    return assignments.join(deck_distances, "deck_id")


def _check_convergence(deck_distances: DataFrame, n_clusters: int) -> DataFrame:
    """Flag characters that have not converged, and pin one deck to each cluster that would otherwise become empty."""
    is_unchanged_sql = f"archetype = {{k}} AND {_NEAREST_CENTROID} = {{k}}"
    gain_sql = "runs * (distances[archetype] - array_min(distances))"
    min_gain_deck_sql = (
        f"min(IF(archetype = {{k}}, struct({gain_sql} AS saving, deck_id), NULL))"
    )
    pinned_sql = _per_style_array(
        f"IF(count_if({is_unchanged_sql}) = 0, {min_gain_deck_sql}, NULL)", n_clusters
    )
    totals = deck_distances.groupBy("character").agg(
        *exprs(
            f"sum({gain_sql}) AS saving",
            "sum(runs * distances[archetype]) AS total",
            f"{pinned_sql} AS held_back",
        )
    )
    net_gain_sql = "aggregate(array_compact(held_back), saving, (rest, deck) -> rest - deck.saving)"
    not_converged_sql = (
        f"{net_gain_sql} > {_CONVERGENCE_TOLERANCE} * total + 1e-9 AS is_moving"
    )
    return totals.selectExpr(
        "character", "held_back.deck_id AS held_back", not_converged_sql
    )

"""Frequent itemset mining over the cards in winning decks."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.runs import DRAFTED_CARDS
from runlens.operators.cohorts import filter_solo_runs
from runlens.operators.salting import join_lookup_table
from runlens.sources.workspace import repartition_across_cores, stage

_RUN_COUNT_EXPR = "sum(count) AS runs"
_SET_ID_EXPR = "monotonically_increasing_id() AS set_id"


def frequent_card_sets(
    runs: DataFrame, max_size: int = 5, min_runs: int = 3, min_support: float = 0.01
) -> DataFrame:
    """Return the sets of drafted cards that meet both ``min_runs`` and ``min_support`` among winning solo runs.

    Uses Apriori: each pass extends only the frequent itemsets by one card. MLlib's FP-growth has no limit
    on itemset size, so a single heavily duplicated 40-card deck would make it enumerate 2^40 itemsets.
    """
    decks = (
        filter_solo_runs(runs.filter("win"))
        .groupBy(F.expr(f"{DRAFTED_CARDS} AS deck"))
        .count()
    )
    decks = stage(decks.selectExpr("*", _SET_ID_EXPR))
    total_runs = decks.selectExpr("coalesce(sum(count), 0)").first()[0]
    is_frequent = (
        f"runs >= {max(min_runs, math.ceil(Fraction(str(min_support)) * total_runs))}"
    )

    deck_cards = decks.selectExpr("set_id AS deck_id", "count", "explode(deck) AS name")
    frequent_cards = stage(
        deck_cards.groupBy("name")
        .agg(F.expr(_RUN_COUNT_EXPR))
        .filter(is_frequent)
        .selectExpr("*", _SET_ID_EXPR)
    )
    card_lookup = frequent_cards.selectExpr("set_id AS card", "name")
    itemsets_by_size = [
        frequent_cards.selectExpr("set_id", "array(name) AS cards", "runs")
    ]

    # Each row is an occurrence of a frequent itemset in a deck, with the later cards that can extend it. Itemsets
    # and cards are encoded as integer IDs, and decks that differ only in infrequent cards are merged.
    cards_by_deck = join_lookup_table(
        deck_cards, card_lookup, ["name"], "deck_id"
    ).groupBy("deck_id", "count")
    merged_decks = (
        cards_by_deck.agg(F.expr("sort_array(collect_list(card)) AS rest"))
        .groupBy("rest")
        .agg(F.expr(_RUN_COUNT_EXPR))
    )
    occurrences = _extend_itemsets(
        repartition_across_cores(merged_decks, "rest").selectExpr(
            "0L AS set_id", "rest", "runs AS count"
        )
    )
    occurrences = occurrences.withColumnRenamed("card", "set_id")
    while len(itemsets_by_size) < max_size and not itemsets_by_size[-1].isEmpty():
        candidates = _extend_itemsets(
            stage(
                occurrences.filter("size(rest) > 0").select("set_id", "rest", "count")
            )
        )
        support_counts = (
            candidates.groupBy("prefix", "card")
            .agg(F.expr(_RUN_COUNT_EXPR))
            .filter(is_frequent)
        )
        decoded = join_lookup_table(
            support_counts, card_lookup, ["card"], "prefix"
        ).join(itemsets_by_size[-1].toDF("prefix", "cards", "before"), "prefix")
        frequent_itemsets = stage(
            decoded.selectExpr(
                "prefix",
                "card",
                _SET_ID_EXPR,
                "array_append(cards, name) AS cards",
                "runs",
            )
        )
        itemsets_by_size.append(frequent_itemsets.select("set_id", "cards", "runs"))
        occurrences = join_lookup_table(
            candidates,
            frequent_itemsets.select("prefix", "card", "set_id"),
            ["prefix", "card"],
            "rest",
        )
    return reduce(DataFrame.union, itemsets_by_size).selectExpr(
        "sort_array(cards) AS cards",
        "size(cards) AS size",
        "runs",
        f"try_divide(runs, {total_runs}) AS support",
    )


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Pair each itemset (``prefix``) with each ``card`` that can extend it, keeping the later cards in ``rest``."""
    return occurrences.selectExpr("*", "posexplode(rest) AS (i, card)").selectExpr(
        "set_id AS prefix", "card", "slice(rest, i + 2, size(rest)) AS rest", "count"
    )

"""Match each losing run to the same character's winning run with the most similar deck (Jaccard).

The approximate nearest neighbor search uses an LSH forest. Sorting by MinHash signature places similar decks close
together, and the winning decks are split into blocks of bounded size. In each of several orderings, a losing deck is
assigned to the block at its sort position, where a matrix product scores the pairs and yields its best match.
"""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from runlens.functions.sql import exprs
from runlens.models.deck_blocks import MATCH_SCHEMA, best_matches
from runlens.operators.cohorts import get_drafted_decks
from runlens.operators.ordering import preceding_chunks_window, split_into_sorted_chunks
from runlens.operators.salting import join_salted_groups, collect_salts_sql
from runlens.sources.workspace import repartition_across_cores, stage

_DECK_COLUMNS = ["deck_id", "cards"]
_DECK_KEY_COLUMNS = ["character", "cards", "win"]


def nearest_winning_deck(
    runs: DataFrame, orderings: int = 6, block_size: int = 2048
) -> DataFrame:
    """Match each losing solo run that has drafted cards to a winning run of the same character, if one exists.

    ``similarity`` is exact for the returned pair. Cost is linear in the number of runs and in ``orderings``, and
    more orderings increase the probability of finding the true nearest neighbor.
    """
    run_decks = stage(get_drafted_decks(runs, min_cards=1))
    distinct_decks = stage(
        run_decks.groupBy(*_DECK_KEY_COLUMNS).agg(
            *exprs("min(run_id) AS deck_id", collect_salts_sql())
        )
    )
    matches = _select_best_matches(
        _forest_search(distinct_decks, orderings, block_size)
    )
    matched_runs = join_salted_groups(
        run_decks, distinct_decks.join(matches, "deck_id"), _DECK_KEY_COLUMNS
    )
    return matched_runs.select("run_id", "character", "match_run_id", "similarity")


def _forest_search(decks: DataFrame, orderings: int, block_size: int) -> DataFrame:
    """For each ordering, match each losing deck against the block of winning decks at its sort position."""
    group_cols = ["ordering", "character"]
    replicated = decks.selectExpr("*", f"explode(sequence(1, {orderings})) AS ordering")
    signature = F.expr("sort_array(transform(cards, card -> xxhash64(ordering, card)))")
    sorted_decks = split_into_sorted_chunks(
        replicated.withColumn("signature", signature), group_cols, ["signature"]
    )

    count_exprs = {
        "won_so_far": F.expr("count_if(win)"),
        "lost_so_far": F.expr("count_if(NOT win)"),
    }
    chunk_counts = sorted_decks.groupBy(*group_cols, "chunk").agg(
        *(count.alias(name) for name, count in count_exprs.items())
    )
    chunk_offsets = chunk_counts.withColumns(
        {
            name: F.zeroifnull(F.sum(name).over(preceding_chunks_window(group_cols)))
            for name in count_exprs
        }
    )
    chunk_window = Window.partitionBy(*group_cols, "chunk").orderBy("ordinal")
    block_assignments = stage(
        sorted_decks.join(chunk_offsets, [*group_cols, "chunk"])
        .withColumns(
            {
                name: F.col(name) + count.over(chunk_window)
                for name, count in count_exprs.items()
            }
        )
        .selectExpr(
            *group_cols,
            *_DECK_COLUMNS,
            "win",
            f"greatest(won_so_far - 1, 0) DIV {block_size} AS won_block",
            f"lost_so_far DIV {block_size} AS lost_block",
        )
    )
    lost = block_assignments.filter("NOT win")
    block_pairs = lost.select(*group_cols, "won_block", "lost_block").distinct()
    return _match_blocks(
        lost,
        block_assignments.filter("win")
        .drop("lost_block")
        .join(block_pairs, [*group_cols, "won_block"]),
        group_cols,
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    best = matches.groupBy("deck_id").agg(
        F.expr("max(struct(similarity, match_run_id)) AS best")
    )
    return best.select("deck_id", "best.match_run_id", "best.similarity")


def _match_blocks(lost: DataFrame, won: DataFrame, group_cols: list[str]) -> DataFrame:
    """Find the most similar winning deck for each losing deck within each (``lost_block``, ``won_block``) pair."""
    block_keys = [*group_cols, "lost_block", "won_block"]

    def group_by_block(decks: DataFrame) -> GroupedData:
        # Both sides come from the same table, so re-alias the columns to avoid ambiguous references in the analyzer.
        aliased = decks.select(
            *(F.col(name).alias(name) for name in (*block_keys, *_DECK_COLUMNS))
        )
        return repartition_across_cores(aliased, *block_keys).groupBy(*block_keys)

    return (
        group_by_block(lost)
        .cogroup(group_by_block(won))
        .applyInArrow(best_matches, MATCH_SCHEMA)
    )

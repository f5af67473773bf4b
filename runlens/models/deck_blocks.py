"""NumPy routines that run within a single task on a bounded block of decks or a few cluster centroids."""

import sys
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MATCH_SCHEMA = "deck_id bigint, match_run_id bigint, similarity double"
MERGE_SCHEMA = "character string, centre int, archetype int"

_CARDS_PER_PRODUCT = 1024


def best_matches(lost: pa.Table, won: pa.Table) -> pa.Table:
    """Return the winning deck with the highest Jaccard similarity to each losing deck, as ``MATCH_SCHEMA``."""
    if not lost.num_rows or not won.num_rows:
        return pa.schema(
            {
                "deck_id": pa.int64(),
                "match_run_id": pa.int64(),
                "similarity": pa.float64(),
            }
        ).empty_table()
    vocabulary = pc.unique(pc.list_flatten(won["cards"]))
    intersection_sizes = np.zeros((lost.num_rows, won.num_rows), np.float32)
    for start in range(0, len(vocabulary), _CARDS_PER_PRODUCT):
        cards = vocabulary.slice(start, _CARDS_PER_PRODUCT)
        intersection_sizes += (
            _incidence_matrix(lost["cards"], cards)
            @ _incidence_matrix(won["cards"], cards).T
        )

    lost_sizes, won_sizes = (
        pc.list_value_length(table["cards"]).to_numpy().astype(np.float32)
        for table in (lost, won)
    )
    # Intersection size over the sum of deck sizes increases with Jaccard similarity and is cheaper to compute.
    best_idx = (intersection_sizes / (lost_sizes[:, None] + won_sizes)).argmax(axis=1)
    best_intersection = intersection_sizes[np.arange(len(best_idx)), best_idx].astype(
        np.float64
    )
    similarity = best_intersection / (
        lost_sizes + won_sizes[best_idx] - best_intersection
    )
    return pa.table(
        {
            "deck_id": lost["deck_id"],
            "match_run_id": won["deck_id"].take(best_idx),
            "similarity": similarity,
        }
    )


def _incidence_matrix(decks: pa.ChunkedArray, cards: pa.Array) -> np.ndarray:
    """Build a binary deck-by-card matrix indicating which of ``cards`` each deck contains."""
    col_idx = pc.index_in(pc.list_flatten(decks), value_set=cards)
    row_idx = pc.list_parent_indices(decks).filter(col_idx.is_valid())
    matrix = np.zeros((len(decks), len(cards)), np.float32)
    matrix[row_idx.to_numpy(), col_idx.drop_null().to_numpy()] = 1
    return matrix


def merge_clusters(cluster_sums: pa.Table, num_archetypes: int) -> pa.Table:
    """Merge one character's deck clusters down to ``num_archetypes`` using Ward linkage.

    For each cluster (``centre``) and ``card``, ``cluster_sums`` holds the ``total`` of the deck vectors and a
    ``run_share``, which sums to the cluster's run count. The result follows ``MERGE_SCHEMA``.
    """
    cluster_ids = cluster_sums["centre"].to_numpy()
    cards = cluster_sums["card"].combine_chunks().dictionary_encode()
    totals = np.zeros((cluster_ids.max() + 1, len(cards.dictionary)))
    totals[cluster_ids, cards.indices.to_numpy()] = cluster_sums["total"].to_numpy()
    gram_matrix = totals @ totals.T
    run_counts = np.bincount(cluster_ids, cluster_sums["run_share"].to_numpy())

    def compute_cohesion(group: list[int]) -> float:
        return gram_matrix[np.ix_(group, group)].sum() / run_counts[group].sum()

    groups = [[cluster_id] for cluster_id in np.unique(cluster_ids).tolist()]
    while len(groups) > num_archetypes:
        pairs = combinations(groups, 2)
        target, source = min(
            pairs,
            key=lambda pair: sum(map(compute_cohesion, pair))
            - compute_cohesion(pair[0] + pair[1]),
        )
        groups.remove(source)
        target += source
    members, archetypes = np.int32(
        [
            (cluster_id, archetype)
            for archetype, group in enumerate(groups)
            for cluster_id in group
        ]
    ).T
    return pa.table(
        {
            "character": cluster_sums["character"][: len(members)],
            "centre": members,
            "archetype": archetypes,
        }
    )

import math

import numpy as np
import pytest

from runlens.llm import queries
from runlens.llm.neighbours import _ShardSearch, build_index, nearest_neighbours
from tests.llm.corpus import documents
from tests.support.compare import (
    assert_same_rows,
    collect_records,
    read_parquet_records,
)

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_neighbours(vectors: dict, query_ids, k: int) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    rows = []
    for query_id in query_ids:
        scores = np.cumsum(matrix * matrix[ids == query_id], axis=1)[:, -1]
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        rows += [
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k, 1)
        ]
    return rows


def recall(actual, expected) -> float:
    """Return the fraction of true neighbours that were retrieved with their exact score."""
    rows = sorted(tuple(row.values()) for row in collect_records(actual))
    assert [row[:2] for row in rows] == sorted(row[:2] for row in expected)
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3], row[2]))
    neighbour_sets = [
        {(query, neighbour, score) for query, _, neighbour, score in results}
        for results in (rows, expected)
    ]
    return len(neighbour_sets[0] & neighbour_sets[1]) / len(expected)


def test_job_achieves_high_recall(spark, sample_folder):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_parquet_records(sample_folder, "embeddings")
    }
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert recall(queries.embedding_neighbours(spark, sample_folder), expected) >= 0.99


def test_sharded_search_with_varying_norms_prunes_most_candidates_by_bounds(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    vectors = dict(
        enumerate(
            (
                rng.standard_normal((9000, 24)) * rng.lognormal(0, 0.5, (9000, 1)) + 1
            ).tolist()
        )
    )
    df = documents(spark, list(vectors.items()), EMBEDDINGS_SCHEMA)
    index = build_index(df)
    query_df = df.filter("vec_id < 100")
    actual = nearest_neighbours(index, query_df, k=10, shard_rows=2000)
    assert recall(actual, brute_force_neighbours(vectors, range(100), 10)) >= 0.99

    scored_counts = []
    original_exact = _ShardSearch._exact
    monkeypatch.setattr(
        _ShardSearch,
        "_exact",
        lambda *args: scored_counts.append(len(args[1])) or original_exact(*args),
    )
    _ShardSearch(
        index.codes.toArrow().sort_by("vec_id"),
        query_df.toArrow(),
        index.centre,
        index.rotation,
        10,
    ).run(2.5)
    assert sum(scored_counts) < 0.05 * 100 * len(vectors)


@pytest.mark.parametrize("k", [3, 500])
def test_breaks_ties_by_smallest_id_and_ignores_invalid_rows(spark, k):
    valid_vectors = {n: [1.0, 2.0] for n in range(10, 90)} | {
        1: [-1.0, 0.0],
        2: [0.0, 3.0],
        3: [1e6, -1e-30],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 100),
        (None, [9.0, 9.0]),
        (2, [0.0, 3.0]),
        (2, [5.0, 5.0]),
    ]
    df = documents(spark, rows, EMBEDDINGS_SCHEMA)
    actual = nearest_neighbours(build_index(df), df, k, shard_rows=40)
    assert_same_rows(actual, brute_force_neighbours(valid_vectors, valid_vectors, k))


def test_handles_vectors_that_all_equal_the_centroid(spark):
    df = documents(spark, [(n, [0.5, 0.25]) for n in range(20)], EMBEDDINGS_SCHEMA)
    actual = nearest_neighbours(build_index(df), df.filter("vec_id = 1"), k=2)
    assert_same_rows(actual, [(1, 1, 0, 0.3125), (1, 2, 2, 0.3125)])

"""Maximum inner product search using randomly rotated one-bit codes (RaBitQ, Gao and Long).

For each vector, the index stores the signs of its rotated residual from the mean, plus three scalars. These
give an unbiased estimate of any inner product and an error bound. A vector is scored exactly only if the
estimate plus the bound reaches the query's k-th best exact score so far.

The index and queries are hash-partitioned by id into shards of bounded size, so duplicate vectors do not cause
skew. Each task searches one index shard for one query shard and emits only its top k per query.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from runlens.llm.arrays import from_binary, to_binary
from runlens.sources.workspace import stage

_SHARD_BYTES = 16 * 1024 * 1024
# Number of queries and codes for which a task estimates scores at a time.
_QUERY_BLOCK, _CODE_BLOCK = 128, 4096
_PRODUCTS_PER_BATCH = 1 << 18
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class BitIndex:
    """A staged table of ``size`` quantized vectors, and the ``centre`` and ``rotation`` used to encode them."""

    codes: DataFrame
    size: int
    centre: np.ndarray
    rotation: np.ndarray


def build_index(vectors: DataFrame, min_bits: int = 256, seed: int = 0) -> BitIndex:
    """Encode every valid row of ``vectors``, which has ``vec_id`` and ``embedding``; other columns are ignored.

    A code has one bit per dimension, and at least ``min_bits``: shorter vectors are zero-padded before the
    rotation, which tightens the bounds. A row is skipped if its id or vector is null, or if the vector is zero,
    has a null or non-finite component, or differs from the most common length. Rows are deduplicated by id,
    keeping the lexicographically smallest vector.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    dimensions = valid_vectors.selectExpr(
        "coalesce(mode(size(embedding), true), 1)"
    ).first()[0]
    valid_vectors = _deduplicate_vectors(valid_vectors, dimensions)
    means = (
        valid_vectors.select(F.posexplode("embedding"))
        .groupBy("pos")
        .agg(F.avg("col"), F.count("*"))
        .collect()
    )
    # Round to single precision to drop the last digits of the mean, which depend on summation order.
    centre = np.array([mean for _, mean, _ in sorted(means)] or [0.0])
    centre = np.nan_to_num(centre.astype(np.float32), posinf=0.0, neginf=0.0).astype(
        np.float64
    )
    bits = -(-max(dimensions, min_bits) // 8) * 8
    rotation = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((bits, dimensions))
    )[0].T

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch.take(indices)
            for batch in batches
            for indices in _iter_index_blocks(len(batch), _PRODUCTS_PER_BATCH // bits)
        ):
            residuals = _to_matrix(rows["embedding"], dimensions) - centre
            directions, norms = _normalize_rows(residuals)
            rotated = directions @ rotation
            # Cosine similarity between each direction and its code, typically close to 0.8.
            cosines = np.where(
                norms > 0, np.abs(rotated).sum(axis=1) / np.sqrt(bits), 1.0
            )
            yield pa.record_batch(
                {
                    "vec_id": rows["vec_id"],
                    "embedding": rows["embedding"],
                    "code": to_binary(
                        np.packbits(rotated > 0), np.arange(len(rows) + 1) * (bits // 8)
                    ),
                    "scale": norms / cosines / np.sqrt(bits),
                    "error": norms
                    / cosines
                    * np.sqrt(np.maximum(1 - cosines**2, 0) / (bits - 1)),
                    "offset": residuals @ centre,
                }
            )

    embedding_type = valid_vectors.schema["embedding"].dataType.simpleString()
    schema = f"vec_id bigint, embedding {embedding_type}, code binary, scale double, error double, offset double"
    return BitIndex(
        stage(valid_vectors.mapInArrow(encode, schema)),
        means[0][2] if means else 0,
        centre,
        rotation,
    )


def nearest_neighbours(
    index: BitIndex,
    queries: DataFrame,
    k: int,
    confidence: float = 2.5,
    shard_rows: int | None = None,
) -> DataFrame:
    """Return the approximate top ``k`` for each valid query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` is validated and deduplicated like the indexed vectors, and a query never matches the vector with
    its own id. Scores are double-precision inner products of the original vectors; ranks start at 1 and ties go
    to the smaller id. The error bound is ``confidence`` standard deviations, so by default even a borderline
    neighbour is missed less than 1% of the time. ``shard_rows`` defaults to the number of rows that fit in 16 MB.
    """
    if k < 1:
        raise ValueError("k must be positive")
    dimensions, bits = index.rotation.shape
    queries = stage(_deduplicate_vectors(_filter_valid_vectors(queries), dimensions))
    shard_rows = shard_rows or max(1, _SHARD_BYTES // (8 * dimensions + bits // 8))
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    n_queries = queries.count()
    n_index_shards = max(1, -(-index.size // shard_rows))
    n_query_shards = max(
        1,
        -(-n_queries // shard_rows),
        min(-(-n_cores // n_index_shards), n_queries // _QUERY_BLOCK),
    )

    def group_by_shard_pair(
        df: DataFrame, shard_col: str, n_shards: int, replica_col: str, n_replicas: int
    ) -> GroupedData:
        sharded = df.selectExpr(
            "*",
            f"pmod(xxhash64(vec_id), {n_shards}L) AS {shard_col}",
            f"explode(sequence(0L, {n_replicas - 1}L)) AS {replica_col}",
        )
        n_partitions = 2 * n_index_shards * n_query_shards
        return sharded.repartition(n_partitions, "index_shard", "query_shard").groupBy(
            "index_shard", "query_shard"
        )

    centre, rotation = index.centre, index.rotation

    def search_shard(codes: pa.Table, shard_queries: pa.Table) -> pa.Table:
        if not len(codes) or not len(shard_queries):
            return _MATCH_SCHEMA.empty_table()
        return _ShardSearch(
            codes.sort_by("vec_id"), shard_queries, centre, rotation, k
        ).run(confidence)

    code_groups = group_by_shard_pair(
        index.codes, "index_shard", n_index_shards, "query_shard", n_query_shards
    )
    query_groups = group_by_shard_pair(
        queries, "query_shard", n_query_shards, "index_shard", n_index_shards
    )
    matches = code_groups.cogroup(query_groups).applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class _ShardSearch:
    """Top-k search of one index shard, sorted by id, for one query shard."""

    def __init__(
        self,
        codes: pa.Table,
        queries: pa.Table,
        centre: np.ndarray,
        rotation: np.ndarray,
        k: int,
    ):
        self._codes = codes
        self._centre = centre
        self._rotation = rotation
        self._ids = codes["vec_id"].to_numpy()
        self._query_ids = queries["vec_id"].to_numpy()
        self._vectors = _to_matrix(codes["embedding"], len(centre))
        self._queries = _to_matrix(queries["embedding"], len(centre))
        # Running top k per query. Empty slots hold a sentinel index one past the last vector.
        self._k = min(k, len(codes))
        self._scores = np.full((len(queries), self._k), -np.inf)
        self._found = np.full((len(queries), self._k), len(codes))

    def run(self, confidence: float) -> pa.Table:
        packed = from_binary(self._codes["code"], np.uint8)[0].reshape(
            len(self._ids), -1
        )
        scales, errors, offsets = (
            self._codes[name].to_numpy() for name in ("scale", "error", "offset")
        )
        directions, norms = _normalize_rows(self._queries - self._centre)
        query_offsets = self._queries @ self._centre
        rotated = (directions @ self._rotation).astype(np.float32)
        for vector_idx in _iter_index_blocks(len(self._ids), _CODE_BLOCK):
            signs = np.unpackbits(packed[vector_idx], axis=1).astype(np.float32) * 2 - 1
            for query_idx in _iter_index_blocks(len(self._query_ids), _QUERY_BLOCK):
                upper_bounds = (rotated[query_idx] @ signs.T) * scales[vector_idx]
                upper_bounds += confidence * errors[vector_idx]
                upper_bounds *= norms[query_idx, None]
                upper_bounds += offsets[vector_idx]
                upper_bounds += query_offsets[query_idx, None]
                self._examine(query_idx, vector_idx, upper_bounds)
        query, slot = np.nonzero(self._found < len(self._ids))
        columns = [
            self._query_ids[query],
            self._ids[self._found[query, slot]],
            self._scores[query, slot],
        ]
        return pa.table(columns, schema=_MATCH_SCHEMA)

    def _examine(
        self, query_idx: np.ndarray, vector_idx: np.ndarray, upper_bounds: np.ndarray
    ) -> None:
        """Rescore the vectors whose ``upper_bounds`` reach the k-th best score, and update the top k."""
        thresholds = self._scores[query_idx, -1]
        if vector_idx[0] == 0 and len(vector_idx) > 3 * self._k:
            # Nothing is scored yet, so seed the thresholds from the top candidates. One may be a self-match.
            top_candidates = np.argpartition(upper_bounds, -3 * self._k)[
                :, -3 * self._k :
            ]
            scores = self._exact(
                np.repeat(query_idx, top_candidates.shape[1]), top_candidates.ravel()
            )
            thresholds = np.sort(scores.reshape(top_candidates.shape))[:, -self._k - 1]
        # The tolerance allows for rounding when the estimate is exact and the error bound is therefore zero.
        rows, columns = np.nonzero(
            ~(upper_bounds < (thresholds - 1e-9 * np.abs(thresholds))[:, None])
        )
        is_not_self = self._query_ids[query_idx[rows]] != self._ids[vector_idx[columns]]
        pair_queries = query_idx[rows[is_not_self]]
        pair_vectors = vector_idx[columns[is_not_self]]

        scores = np.append(
            self._scores[query_idx], self._exact(pair_queries, pair_vectors)
        )
        pair_vectors = np.append(self._found[query_idx], pair_vectors)
        pair_queries = np.append(np.repeat(query_idx, self._k), pair_queries)
        order = np.lexsort((pair_vectors, -scores, pair_queries))
        top_k = order[
            np.searchsorted(pair_queries[order], query_idx)[:, None]
            + np.arange(self._k)
        ]
        self._scores[query_idx], self._found[query_idx] = (
            scores[top_k],
            pair_vectors[top_k],
        )

    def _exact(self, query_idx: np.ndarray, vector_idx: np.ndarray) -> np.ndarray:
        """Compute exact inner products, summing in component order so that identical vectors tie exactly."""
        scores = np.empty(len(query_idx))
        for pairs in _iter_index_blocks(
            len(query_idx), _PRODUCTS_PER_BATCH // len(self._centre)
        ):
            scores[pairs] = np.cumsum(
                self._queries[query_idx[pairs]] * self._vectors[vector_idx[pairs]],
                axis=1,
            )[:, -1]
        return scores


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    rows = vectors.selectExpr("CAST(vec_id AS bigint)", "embedding")
    return rows.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )


def _deduplicate_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    valid_vectors = vectors.filter(F.size("embedding") == dimensions)
    return valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return (
        pc.list_flatten(vectors).cast(pa.float64()).to_numpy().reshape(-1, dimensions)
    )


def _normalize_rows(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit vector and L2 norm of each row; zero rows stay zero."""
    norms = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(norms > 0, norms, 1.0)[:, None], norms


def _iter_index_blocks(count: int, block_size: int) -> Iterator[np.ndarray]:
    block_size = max(block_size, 1)
    return (
        np.arange(start, min(start + block_size, count))
        for start in range(0, count, block_size)
    )

"""Find the keys that occur exactly once in a corpus, where there is about one key per word.

One row per key would shuffle several times the corpus size, so keys are shuffled as packed arrays, one row per
batch and bucket. Only unique keys are reported, so a key that repeats within a batch is emitted just once, as a
duplicate marker with no owner. This prevents bucket skew, however frequent a key is.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from runlens.llm.arrays import (
    from_binary,
    releasing_memory,
    run_offsets,
    slice_batches,
    to_binary,
)

KEYS_PER_BUCKET = 1_500_000
_DUPLICATE_SENTINEL = -1


class KeyOccurrences(NamedTuple):
    """Key occurrences, each with an owner and a non-negative position (``places``) within that owner.

    ``keys``, ``routes`` and ``owners`` are 64-bit hashes. ``routes`` holds the partition hashes that determine
    the bucket, and must be equal for equal keys.
    """

    keys: np.ndarray
    routes: np.ndarray
    owners: np.ndarray
    places: np.ndarray


def find_unique_key_positions(
    texts: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], KeyOccurrences],
    expected_keys: int,
    key_type: type = np.uint64,
    once_per_owner: bool = False,
) -> DataFrame:
    """Return each ``owner`` that has unique keys, with their positions packed as int64 in ``places``.

    ``extract_keys`` is called on batches of ``texts``, which must have a ``text`` column. ``expected_keys`` only
    sets the bucket count. Using ``np.uint32`` as ``key_type`` reduces shuffle size but misses about one unique key
    in 3,000; a duplicate key is never reported. With ``once_per_owner``, rows with the same owner are treated as
    one row; ``extract_keys`` must then deduplicate those rows within each batch.
    """
    n_buckets = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        -(-expected_keys // KEYS_PER_BUCKET),
    )

    @releasing_memory
    def partition_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for occurrences in map(extract_keys, slice_batches(batches, "text")):
            order = np.argsort(occurrences.keys)
            runs = run_offsets(occurrences.keys[order])
            key_counts = np.zeros(len(order), np.int64)
            key_counts[order[runs[:-1]]] = np.diff(runs)
            distinct_indices = np.flatnonzero(key_counts)
            is_unique = key_counts[distinct_indices] == 1
            yield _pack_buckets(
                occurrences.routes[distinct_indices],
                n_buckets,
                keys=occurrences.keys[distinct_indices].astype(key_type),
                owners=np.where(is_unique, occurrences.owners[distinct_indices], 0),
                places=np.where(
                    is_unique, occurrences.places[distinct_indices], _DUPLICATE_SENTINEL
                ),
            )

    def filter_unique_keys(bucket: pa.Table) -> pa.Table:
        keys, owners, positions = _unpack_bucket(
            bucket, keys=key_type, owners=np.int64, places=np.int64
        )
        order = np.argsort(keys)
        runs = run_offsets(keys[order])
        is_unique = np.diff(runs) == 1
        if once_per_owner:
            is_unique = np.minimum.reduceat(
                owners[order], runs[:-1]
            ) == np.maximum.reduceat(owners[order], runs[:-1])
        indices = np.sort(order[runs[:-1][is_unique]])
        indices = indices[positions[indices] != _DUPLICATE_SENTINEL]
        return pa.table(
            _pack_buckets(
                owners[indices],
                n_buckets,
                owners=owners[indices],
                places=positions[indices],
            )
        )

    def group_by_owner(bucket: pa.Table) -> pa.Table:
        owners, positions = _unpack_bucket(bucket, owners=np.int64, places=np.int64)
        order = np.argsort(owners, kind="stable")
        runs = run_offsets(owners[order])
        return pa.table(
            {
                "owner": owners[order[runs[:-1]]],
                "places": to_binary(positions[order], runs),
            }
        )

    bucketed = texts.mapInArrow(
        partition_keys, "bucket bigint, keys binary, owners binary, places binary"
    )
    uniques = bucketed.groupBy("bucket").applyInArrow(
        filter_unique_keys, "bucket bigint, owners binary, places binary"
    )
    return uniques.groupBy("bucket").applyInArrow(
        group_by_owner, "owner bigint, places binary"
    )


def _pack_buckets(
    hashes: np.ndarray, n_buckets: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Pack ``columns`` into one row per bucket.

    The upper 32 bits of each hash select the bucket, so that the lower 32 bits still distinguish keys within it.
    """
    bucket = ((hashes.view(np.uint64) >> np.uint64(32)) % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(bucket, kind="stable")
    runs = run_offsets(bucket[order])
    packed_columns = {
        name: to_binary(values[order], runs) for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket[order[runs[:-1]]].astype(np.int64), **packed_columns}
    )


def _unpack_bucket(bucket: pa.Table, **dtypes: type) -> list[np.ndarray]:
    return [from_binary(bucket[name], dtype)[0] for name, dtype in dtypes.items()]

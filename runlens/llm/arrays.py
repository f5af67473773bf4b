"""Shared NumPy and Arrow helpers that the operators use on executors."""

from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd constant with well-distributed bits: 2^64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
SLICE_BYTES = 2 * 1024 * 1024


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the total size."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges that start at ``starts[i]`` and have ``sizes[i]`` elements."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans between consecutive ``offsets``; empty groups sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of rows that are equal in all ``columns``, followed by the row count."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def range_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true within any half-open range ``[starts[i], ends[i])``."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one element per pair of consecutive ``offsets``, without copying the values."""
    byte_offsets = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def from_binary(
    array: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string array, which must have no nulls. Inverse of ``to_binary``."""
    array = array.cast(pa.large_binary())
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    if not len(array):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[array.offset :][: len(array) + 1]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def slice_batches(
    batches: Iterable[pa.Array | pa.RecordBatch],
    column: str | None = None,
    size: int = SLICE_BYTES,
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``size`` bytes in ``column``, to bound task memory."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch[column] if column else batch).fill_null(0).to_numpy()
        )
        slice_offsets = run_offsets(sizes_to_offsets(row_sizes)[:-1] // size)
        for start, end in zip(slice_offsets[:-1], slice_offsets[1:], strict=True):
            yield batch.slice(start, end - start)


def releasing_memory(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Decorate a batch iterator function to release unused worker memory before and after it runs.

    Python workers are reused across tasks, so their allocators would otherwise retain earlier tasks' peak memory.
    """

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        _release_memory()
        yield from task(batches)
        _release_memory()

    return wrapper


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    # Releasing the system pool trims the C heap, which NumPy and the tokenizer allocate from.
    pa.system_memory_pool().release_unused()


class ArrayMemoizer:
    """Caches recent results of a single array function so that it is evaluated once per distinct value.

    Words repeat often enough that this avoids most per-word computation.
    """

    def __init__(self, max_bytes: int = 48 * 1024 * 1024):
        self._max_bytes = max_bytes
        self._values: list[pa.Array] = []
        self._results: list[pa.Array] = []

    def apply(
        self, compute: Callable[[pa.Array], pa.Array], values: pa.Array
    ) -> pa.Array:
        """Return ``compute(values)``, reusing cached results where possible."""
        if (
            sum(chunk.nbytes for chunk in self._values + self._results)
            > self._max_bytes
        ):
            self._values, self._results = [], []
        encoded = values.dictionary_encode()
        cached_values = pa.chunked_array(self._values, values.type)
        matches = (
            pc.index_in(cached_values, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(cached_values) + np.arange(len(misses))
        self._values.append(encoded.dictionary.take(misses))
        self._results.append(compute(self._values[-1]))
        return pa.concat_arrays(self._results).take(cache_indices).take(encoded.indices)

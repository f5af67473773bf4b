"""Word splitting and hashing shared by all operators. Words are delimited by ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from runlens.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    from_binary,
    group_sums,
    concat_ranges,
    mix64,
)

WHITESPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def word_count(text: str | Column) -> Column:
    """Return the word count as a bigint, or 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def sanitize_utf8(text: str | Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 with the replacement character so Python can decode it."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as byte ranges in a single buffer of newline-terminated texts."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split ``texts`` into words, treating null as empty. Text ``i`` has the words ``bounds[i]:bounds[i + 1]``."""
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        data, text_bounds = from_binary(terminated, np.uint8)
        is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        starts, ends = (
            np.flatnonzero(np.diff(is_space, prepend=True)).reshape(-1, 2).T.copy()
        )
        return cls(
            data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def texts(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_bytes(self.data, self.starts, self.ends)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))


def hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range, computed in 8-byte chunks."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    chunks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (chunks[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * GOLDEN_GAMMA
        )

    sizes = ends - starts
    hashes = hash_chunks(starts, sizes)
    long_ranges = np.flatnonzero(sizes > 8)
    n_extra = (sizes[long_ranges] - 1) // 8
    offsets = np.repeat(starts[long_ranges], n_extra) + 8 * concat_ranges(1, n_extra)
    hashes[long_ranges] += group_sums(
        hash_chunks(offsets, np.repeat(ends[long_ranges], n_extra) - offsets),
        sizes_to_offsets(n_extra),
    )
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` words. No window starts at the last ``width - 1`` positions."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        current_width += step
    return hashes

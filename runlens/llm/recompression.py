"""Recompression: repeatedly compress runs and pairs so that identical passages get the same interior symbols.

Each round first replaces every run of a repeated symbol with a new symbol. It then partitions the alphabet into
left and right sets and merges every adjacent left-right pair. Symbol ids and set membership come from content
hashes, so they are consistent across tasks without a shared dictionary.

A symbol's *context* is the span of words that determines it. Wherever that span recurs, the same symbol is
produced at the same offset, regardless of the surrounding text.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from runlens.llm.arrays import GOLDEN_GAMMA, run_offsets, mix64
from runlens.llm.words import hash_windows

# A single symbol is often a common phrase; this many consecutive symbols rarely repeat by chance.
_ANCHOR_SYMBOLS = 3
# An anchor's rank packs its hash into this many low bits, and its length in words into the high bits.
_NAME_BITS = np.uint64(48)


class Symbols(NamedTuple):
    """Parallel arrays of symbol ids (``names``), lengths in words, and first and last context word positions."""

    names: np.ndarray
    lengths: np.ndarray
    first: np.ndarray
    last: np.ndarray

    @classmethod
    def of_words(cls, hashes: np.ndarray) -> "Symbols":
        positions = np.arange(len(hashes), dtype=np.int32)
        return cls(hashes, np.ones_like(positions), positions, positions)


def compress_runs(symbols: Symbols) -> Symbols:
    """Collapse each maximal run into one symbol. Its context includes both neighbours, since they delimit the run."""
    offsets = run_offsets(symbols.names)
    starts = offsets[:-1]
    run_lengths = np.diff(offsets).astype(np.int32)
    ids = symbols.names[starts]
    run_idx = np.flatnonzero(run_lengths > 1)
    ids[run_idx] = mix64(
        ids[run_idx] + run_lengths[run_idx].astype(np.uint64) * GOLDEN_GAMMA
    )
    first = symbols.first.take(starts - 1, mode="clip")
    last = symbols.last.take(offsets[1:], mode="clip")
    # The first and last runs have no outer delimiter, so their contexts are unbounded.
    first[0], last[-1] = -1, np.iinfo(np.int32).max - 1
    return Symbols(ids, symbols.lengths[starts] * run_lengths, first, last)


def compress_pairs(symbols: Symbols, round_number: int) -> Symbols:
    """Merge adjacent left-right pairs. An unpaired symbol's context includes the neighbour it failed to pair with."""
    is_left = (symbols.names >> np.uint64(round_number % 64)) & np.uint64(1) == 1
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    starts = np.flatnonzero(np.append(True, ~is_pair_start[:-1]))
    ids = symbols.names[starts]
    lengths = symbols.lengths[starts]
    pair_idx = np.flatnonzero(is_pair_start[starts])
    right_idx = starts[pair_idx] + 1
    ids[pair_idx] = mix64(ids[pair_idx] * GOLDEN_GAMMA + symbols.names[right_idx])
    lengths[pair_idx] += symbols.lengths[right_idx]
    context_starts = starts - ~is_left[starts]
    first = symbols.first.take(context_starts, mode="clip")
    last = symbols.last.take(context_starts + 1, mode="clip")
    return Symbols(ids, lengths, first, last)


def window_anchors(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor's context start position and hash for each window of ``width`` words.

    An anchor is three consecutive symbols from one round. Each window selects the longest anchor whose context
    starts in its first third and spans at most two thirds of a window, falling back to a single word. The choice
    depends only on the window's words, so identical windows get the same anchor. Adjacent windows usually share one.
    """
    if len(hashes) < width:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    n_candidates = max(width // 3, 1)
    ranks = _best_ranks(hashes, width - n_candidates + 1)
    windows = sliding_window_view(ranks, n_candidates)[: len(hashes) - width + 1]
    positions = np.arange(len(windows)) + windows.argmax(axis=1)
    return positions, mix64(ranks[positions])


def _best_ranks(hashes: np.ndarray, max_context: int) -> np.ndarray:
    """Return the top anchor rank over all rounds for each context start, limiting contexts to ``max_context`` words."""
    ranks = hashes >> (np.uint64(64) - _NAME_BITS)
    symbols = Symbols.of_words(hashes)
    # Each round makes symbols about a third longer, and an anchor's context spans about eight symbols.
    for round_number in range(max(1, round(np.log(max_context / 8) / np.log(4 / 3)))):
        symbols = compress_pairs(compress_runs(symbols), round_number)
        first = symbols.first[: 1 - _ANCHOR_SYMBOLS]
        last = symbols.last[_ANCHOR_SYMBOLS - 1 :]
        valid_idx = np.flatnonzero((first >= 0) & (last - first < max_context))
        # Salt the hash with the round number, or symbols unchanged by a round would look like duplicates.
        anchor_hashes = hash_windows(symbols.names, _ANCHOR_SYMBOLS)[
            valid_idx
        ] + np.uint64(round_number)
        anchor_hashes = mix64(anchor_hashes) >> (np.uint64(64) - _NAME_BITS)
        lengths = sum(
            symbols.lengths[valid_idx + offset] for offset in range(_ANCHOR_SYMBOLS)
        )
        np.maximum.at(
            ranks,
            first[valid_idx],
            lengths.astype(np.uint64) << _NAME_BITS | anchor_hashes,
        )
    return ranks

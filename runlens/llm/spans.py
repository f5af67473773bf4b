"""Split texts into short, normalized spans for toxicity detection.

A span is a lowercased word with punctuation removed and leetspeak digits and symbols mapped to letters.
Spaced-out letters such as ``i d i o t`` are merged into one span, runs of a repeated letter are capped at two,
and long words are split into overlapping spans.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from runlens.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    concat_ranges,
    run_offsets,
    to_binary,
)
from runlens.llm.words import Words

MAX_SPAN = 20
_MIN_SPACED_LETTERS = 3
_LEETSPEAK_TABLE = np.frombuffer(bytes.maketrans(b"01345@", b"oieasa"), np.uint8)


def split_raw_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the raw words of ``texts``, including trailing whitespace, and the word offsets of each text."""
    words = Words.of(texts)
    first_char_ends = words.starts + 1 + (words.data[words.starts] >= 0xC0)
    is_single_char = (
        first_char_ends + np.isin(words.data[words.ends - 1], list(b".,!?"))
        == words.ends
    )
    runs = run_offsets(is_single_char, words.texts())
    is_continuation = is_single_char & np.repeat(
        np.diff(runs) >= _MIN_SPACED_LETTERS, np.diff(runs)
    )
    is_continuation[runs[:-1]] = False
    starts = words.starts[~is_continuation]
    raw_words = to_binary(words.data, np.append(starts, len(words.data))).view(
        pa.string()
    )
    return raw_words, np.searchsorted(starts, words.text_bounds)


def ends_sentence(raw_words: pa.Array) -> np.ndarray:
    """Flag the words from ``split_raw_words`` that end a sentence or line. The last word of a text always does."""
    return pc.match_substring_regex(raw_words, r"[.!?]\s*$|\n").to_numpy(
        zero_copy_only=False
    )


def normalize_words(raw_words: pa.Array) -> pa.Array:
    """Lowercase words, decode leetspeak and strip non-letters. Runs of three or more digits are dropped as numbers."""
    trimmed = pc.ascii_rtrim(pc.utf8_lower(raw_words), " \n.,")
    # Few words still contain non-letters, so limit the cost of the regexes to those.
    needs_cleanup = pc.invert(pc.utf8_is_alpha(trimmed))
    data, offsets = from_binary(
        pc.replace_substring_regex(trimmed.filter(needs_cleanup), "[0-9]{3,}", ""),
        np.uint8,
    )
    decoded = to_binary(_LEETSPEAK_TABLE[data], offsets).view(pa.string())
    return pc.replace_with_mask(
        trimmed,
        needs_cleanup,
        pc.replace_substring_regex(decoded, r"[^\p{L}\p{M}]+", ""),
    )


def extract_spans(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the spans of words from ``normalize_words`` (at least one per word) and the span offsets of each word."""
    data, byte_offsets = from_binary(words, np.uint8)
    runs = run_offsets(data, np.repeat(np.arange(len(words)), np.diff(byte_offsets)))
    keep_indices = np.flatnonzero((concat_ranges(0, np.diff(runs)) < 2) | (data > 0x7F))
    data = data[keep_indices]
    byte_offsets = np.searchsorted(keep_indices, byte_offsets)
    char_starts = np.append(np.flatnonzero(data >> 6 != 0b10), len(data))
    char_offsets = np.searchsorted(char_starts, byte_offsets)
    stride = MAX_SPAN // 2
    span_counts = np.maximum(-(-np.diff(char_offsets) // stride) - 1, 1)
    first_chars = np.repeat(char_offsets[:-1], span_counts) + stride * concat_ranges(
        0, span_counts
    )
    starts = char_starts[first_chars]
    sizes = (
        char_starts[
            np.minimum(first_chars + MAX_SPAN, np.repeat(char_offsets[1:], span_counts))
        ]
        - starts
    )
    return to_binary(data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)).view(
        pa.string()
    ), sizes_to_offsets(span_counts)

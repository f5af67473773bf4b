"""Reject low-quality documents using interpretable rules over text statistics, learned from labelled examples.

The rules are applied in one pass without a shuffle: per-row statistics, then a single conditional expression.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.llm.arrays import (
    GOLDEN_GAMMA,
    range_mask,
    group_sums,
    releasing_memory,
    run_offsets,
    slice_batches,
)
from runlens.llm.decision_list import DecisionList, learn_decision_list
from runlens.llm.labelled import sample_labelled_documents
from runlens.llm.words import Words, hash_bytes, hash_windows

STATISTICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words within three consecutive words that occur more than once in the text",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_echoes": "words that equal the one before",
    "n_capitals": "letters from A to Z",
    "n_digits": "digits from 0 to 9",
}
# Fixed rejection rule: fewer than 50 words, or more than half of them in repeated windows.
BASE_RULE = (
    "statistics.n_words < 50 OR 2 * statistics.n_repeat_words > statistics.n_words"
)
# Features available to learned rules, as SQL expressions over the ``statistics`` struct.
FEATURES = {
    "n_words": "double(statistics.n_words)",
    **{
        name: f"statistics.{count} / greatest(statistics.{total}, 1)"
        for name, count, total in (
            ("mean_word_length", "word_chars", "n_words"),
            ("words_per_line", "n_words", "n_lines"),
            ("symbols_per_word", "n_symbols", "n_words"),
            ("duplicate_line_share", "n_dup_lines", "n_lines"),
            ("repeated_word_share", "n_repeat_words", "n_words"),
            ("distinct_word_share", "n_distinct_words", "n_words"),
            ("echo_share", "n_echoes", "n_words"),
            ("capital_share", "n_capitals", "word_chars"),
            ("digit_share", "n_digits", "word_chars"),
        )
    },
}

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_REPEAT_WINDOW = 3


def text_statistics(text: str | Column) -> Column:
    """Return a struct of the bigint counts in ``STATISTICS``. All are 0 for a null text; lines end at line feeds."""

    @F.arrow_udf(", ".join(f"{name} bigint" for name in STATISTICS))
    @releasing_memory
    def compute_statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches):
            counts = _count(Words.of(texts))
            yield pa.StructArray.from_arrays(
                [counts[name] for name in STATISTICS], list(STATISTICS)
            )

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    return compute_statistics.asNondeterministic()(text)


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    rows_per_class: int = 10_000,
    base_rule: str = BASE_RULE,
) -> DecisionList:
    """Learn rejection rules from ``labels``, where ``label`` is 1 for a good ``doc_id`` and 0 for a bad one.

    Samples at most ``rows_per_class`` documents per class and collects only their statistics. ``base_rule`` takes
    precedence over learned rules, so documents that match it are excluded from training. The list is empty unless
    examples of both classes remain.
    """
    sample = sample_labelled_documents(docs, labels, label, rows_per_class)
    stats_df = sample.select(
        "doc_id", "label", text_statistics("text").alias("statistics")
    ).filter(f"NOT ({base_rule})")
    table = stats_df.selectExpr(
        "doc_id", "label", *(f"{sql} AS {name}" for name, sql in FEATURES.items())
    ).toArrow()
    table = table.sort_by("doc_id")
    is_bad = ~table["label"].to_numpy().astype(bool)
    return learn_decision_list(
        {name: table[name].to_numpy() for name in FEATURES}, is_bad
    )


def apply_quality_rules(
    docs: DataFrame, rules: DecisionList, base_rule: str = BASE_RULE
) -> DataFrame:
    """Add or replace the ``statistics``, ``base_failed``, ``rule`` and ``kept`` columns.

    ``base_failed`` is true if ``base_rule`` rejects the text, and ``rule`` is the first match in ``rules``, or null.
    ``kept`` is true if neither applies. A null text has no words. Rows are evaluated independently, so duplicate
    rows get the same result.
    """
    return (
        docs.withColumn("statistics", text_statistics("text"))
        .withColumn("base_failed", F.expr(base_rule))
        .withColumn("rule", rules.first_match(FEATURES))
        .withColumn("kept", F.expr("NOT base_failed AND rule IS NULL"))
    )


def _count(words: Words) -> dict[str, np.ndarray]:
    data = words.data
    text_idx = words.texts()
    n_texts = len(words.counts)

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.text_bounds))

    # Salt each hash with its text index so that hashes only match within the same text.
    hashes = words.hashes() + text_idx.view(np.uint64) * GOLDEN_GAMMA
    window_starts = words.window_starts(_REPEAT_WINDOW)
    dup_starts = window_starts[
        _is_repeated(hash_windows(hashes, _REPEAT_WINDOW)[window_starts])
    ]
    n_lines, n_distinct_lines = _count_lines(words)
    return {
        "n_words": words.counts,
        "word_chars": group_sums(words.ends - words.starts, words.bounds)
        - count_bytes(data >> 6 == 0b10),
        "n_symbols": count_bytes(_IS_SYMBOL[data]),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": group_sums(
            range_mask(dup_starts, dup_starts + _REPEAT_WINDOW, len(text_idx)),
            words.bounds,
        ),
        "n_lines": n_lines,
        "n_distinct_words": _count_distinct(hashes, text_idx, n_texts),
        "n_echoes": np.bincount(
            text_idx[1:][hashes[1:] == hashes[:-1]], minlength=n_texts
        ),
        "n_capitals": count_bytes((data >= ord("A")) & (data <= ord("Z"))),
        "n_digits": count_bytes((data >= ord("0")) & (data <= ord("9"))),
    }


def _count_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    has_word = np.searchsorted(words.starts, ends) > np.searchsorted(
        words.starts, starts
    )
    starts, ends = starts[has_word], ends[has_word]
    text_idx = np.searchsorted(words.text_bounds, starts, side="right") - 1
    n_texts = len(words.counts)
    hashes = (
        hash_bytes(words.data, starts, ends) + text_idx.view(np.uint64) * GOLDEN_GAMMA
    )
    return np.bincount(text_idx, minlength=n_texts), _count_distinct(
        hashes, text_idx, n_texts
    )


def _count_distinct(
    hashes: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> np.ndarray:
    order = np.argsort(hashes)
    return np.bincount(
        text_idx[order[run_offsets(hashes[order])[:-1]]], minlength=n_texts
    )


def _is_repeated(hashes: np.ndarray) -> np.ndarray:
    order = np.argsort(hashes)
    run_lengths = np.diff(run_offsets(hashes[order]))
    mask = np.empty(len(hashes), bool)
    mask[order] = np.repeat(run_lengths > 1, run_lengths)
    return mask

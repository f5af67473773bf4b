"""Score documents with a hidden Markov language model that is trained on the corpus.

Tokens are the ASCII-lowercased words, plus one end token per text. States emit frequent words directly. All other
words share one symbol, whose probability is divided among them by their counts with add-one smoothing, with one
extra count for all unseen words. The part of the model that tasks hold in memory therefore has a fixed size, while
the vocabulary, a table of all words keyed by 64-bit fingerprint, grows with the corpus and is only used in joins.

Each Baum-Welch iteration is one pass over the encoded texts, in which tasks accumulate partial expected counts
and Spark sums them by symbol.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.sql import exprs
from runlens.llm.arrays import (
    SLICE_BYTES,
    sizes_to_offsets,
    from_binary,
    group_sums,
    slice_batches,
    to_binary,
)
from runlens.llm.hidden_markov import HiddenMarkovModel
from runlens.llm.words import Words
from runlens.operators.salting import broadcast_if_small, join_lookup_table
from runlens.sources.workspace import stage

# Reserved symbols. The symbols of frequent words are numbered after these.
END, RARE = 0, 1
MAX_FREQUENT_WORDS = (1 << 16) - 2
_MAX_BUFFERED_WORDS = 1_500_000
# A training task outputs a fixed-size table, so its input should be much larger than that.
_TOKENS_PER_TRAINING_TASK = 200_000_000
# A word that was rare in training is a hot key in a scoring batch if it exceeds both thresholds there.
_HOT_OCCURRENCES, _HOT_SHARE = 8, 1e-5


@dataclass(frozen=True)
class Vocabulary:
    """The training vocabulary: ``words``, a staged table of ``word`` and ``count``, and the summary that tasks need.

    ``frequent`` lists the words that have their own symbol, and ``symbol_counts`` holds the token count per symbol.
    """

    words: DataFrame
    n_words: int
    frequent: np.ndarray
    symbol_counts: np.ndarray

    @property
    def n_tokens(self) -> int:
        return int(self.symbol_counts.sum())

    @property
    def n_distinct_tokens(self) -> int:
        return self.n_words + bool(self.symbol_counts[END])


@dataclass(frozen=True)
class LanguageModel:
    """The training vocabulary and the hidden Markov model (``chain``) over its symbols."""

    vocabulary: Vocabulary
    chain: HiddenMarkovModel


def train_language_model(
    docs: DataFrame,
    states: int = 8,
    iterations: int = 6,
    frequent_words: int = MAX_FREQUENT_WORDS,
    seed: int = 0,
) -> LanguageModel:
    """Train on the full ``text`` of every row of ``docs``, for a fixed number of Baum-Welch ``iterations``.

    Up to ``frequent_words`` words that occur at least twice get their own symbol. Null text is treated as
    empty, and rows are not deduplicated. Empty input produces a model with an empty vocabulary.
    """
    if states < 1 or iterations < 1 or not 0 <= frequent_words <= MAX_FREQUENT_WORDS:
        raise ValueError(
            f"states and iterations must be positive, and frequent_words at most {MAX_FREQUENT_WORDS}"
        )
    texts = docs.select("text")
    vocabulary = _build_vocabulary(texts, frequent_words)
    frequent_hashes = vocabulary.frequent

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            symbols, offsets, _ = _encode(batch["text"], frequent_hashes)
            yield pa.record_batch({"symbols": to_binary(symbols, offsets)})

    n_tasks = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        vocabulary.n_tokens // _TOKENS_PER_TRAINING_TASK,
    )
    sequences = stage(texts.mapInArrow(encode_batches, "symbols binary")).coalesce(
        n_tasks
    )
    hmm = HiddenMarkovModel.initial(vocabulary.symbol_counts, states, seed)
    for _ in range(iterations):
        hmm = HiddenMarkovModel.from_counts(_expected_counts(sequences, hmm))
    return LanguageModel(vocabulary, hmm)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every row of ``docs``.

    ``score`` is the model's log10 probability of the full text, and ``base_score`` is that of a unigram model with
    add-one smoothing. ``n_known`` counts the tokens that were seen in training. A null or empty text has only the
    end token. Rows are scored independently, ids may be null, and other columns are ignored.
    """
    vocabulary, hmm = model.vocabulary, model.chain
    frequent_hashes = vocabulary.frequent
    token_counts = vocabulary.symbol_counts.copy()
    token_counts[RARE] = 0

    def score_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_counts = np.log10(token_counts + 1)
        for batch in slice_batches(batches, "text", 2 * SLICE_BYTES):
            symbols, offsets, rare_words = _encode(batch["text"], frequent_hashes)
            rare_offsets = sizes_to_offsets(group_sums(symbols == RARE, offsets))
            is_hot = _frequencies(rare_words) > max(
                _HOT_OCCURRENCES, _HOT_SHARE * len(symbols)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "n_rare": np.diff(rare_offsets),
                    "n_known": group_sums((token_counts > 0)[symbols], offsets),
                    "log_counts": np.add.reduceat(log_counts[symbols], offsets[:-1]),
                    "log_symbols": hmm.log10_likelihoods(symbols, offsets),
                    "rare": _filter_word_lists(rare_words, rare_offsets, ~is_hot),
                    "hot": _filter_word_lists(rare_words, rare_offsets, is_hot),
                }
            )

    scored = docs.selectExpr("CAST(doc_id AS bigint)", "text").mapInArrow(
        score_symbols,
        "doc_id bigint, n_tokens bigint, n_rare bigint, n_known bigint, log_counts double, log_symbols double, "
        "rare array<bigint>, hot array<bigint>",
    )
    # Stage the rows so that their generated ids are stable. Words that were frequent in training skip the join.
    scored = stage(scored.withColumn("number", F.monotonically_increasing_id()))
    matched = _training_counts(scored, vocabulary.words)
    sums = matched.groupBy("number").agg(
        *exprs("count(*) AS known_rare", "sum(log10(count + 1)) AS log_rare_counts")
    )

    log_total = math.log10(vocabulary.n_tokens + vocabulary.n_distinct_tokens + 1)
    log_rare_total = math.log10(
        vocabulary.symbol_counts[RARE] + vocabulary.n_words - len(frequent_hashes) + 1
    )
    return scored.join(sums, "number", "left").selectExpr(
        "doc_id",
        "n_tokens",
        "n_known + coalesce(known_rare, 0) AS n_known",
        f"log_counts + coalesce(log_rare_counts, 0) - n_tokens * {log_total!r}D AS base_score",
        f"log_symbols + coalesce(log_rare_counts, 0) - n_rare * {log_rare_total!r}D AS score",
    )


def _frequencies(words: np.ndarray) -> np.ndarray:
    """Return, for each element of ``words``, how many times it occurs in the array."""
    codes = pa.array(words).dictionary_encode().indices.to_numpy()
    return np.bincount(codes)[codes]


def _filter_word_lists(
    words: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> pa.Array:
    return pa.ListArray.from_arrays(
        sizes_to_offsets(group_sums(mask, offsets)).astype(np.int32), words[mask]
    )


def _training_counts(scored: DataFrame, words: DataFrame) -> DataFrame:
    """Return the row ``number`` and training ``count`` for each ``rare`` and ``hot`` word found in ``words``.

    A word that was rare in training can be very common in out-of-domain text. Such hot keys are joined separately
    to avoid skew.
    """
    rare_words, hot_words = (
        scored.selectExpr("number", f"explode({name}) AS word")
        for name in ("rare", "hot")
    )
    hot_keys = stage(hot_words.select("word").distinct())
    hot_counts = stage(words.join(broadcast_if_small(hot_keys), "word", "semi"))
    return rare_words.join(words, "word").unionByName(
        join_lookup_table(hot_words, hot_counts, ["word"], "number")
    )


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    return words.hashes().view(np.int64), words.bounds


def _build_vocabulary(texts: DataFrame, frequent_words: int) -> Vocabulary:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in slice_batches(batches, "text"):
            buffer.append(
                pa.table(
                    np.unique(_word_hashes(batch["text"])[0], return_counts=True),
                    ["word", "count"],
                )
            )
            if sum(map(len, buffer)) > _MAX_BUFFERED_WORDS:
                yield from _merge_word_counts(buffer)
                buffer = []
        if buffer:
            yield from _merge_word_counts(buffer)

    partials = texts.mapInArrow(count_words, "word bigint, count bigint")
    words = stage(partials.groupBy("word").agg(F.sum("count").alias("count")))
    n_words, n_occurrences = words.selectExpr(
        "count(*)", "coalesce(sum(count), 0)"
    ).first()
    top_words = (
        words.filter("count > 1")
        .orderBy(F.desc("count"), "word")
        .limit(frequent_words)
        .toArrow()
    )
    counts = top_words["count"].to_numpy()
    symbol_counts = np.concatenate(
        ([texts.count(), n_occurrences - counts.sum()], counts)
    )
    return Vocabulary(words, n_words, top_words["word"].to_numpy(), symbol_counts)


def _merge_word_counts(partials: list[pa.Table]) -> list[pa.RecordBatch]:
    sums = (
        pa.concat_tables(partials)
        .group_by("word", use_threads=False)
        .aggregate([("count", "sum")])
    )
    return pa.table({"word": sums["word"], "count": sums["count_sum"]}).to_batches()


def _encode(
    texts: pa.Array, frequent_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a flat symbol array for ``texts``, the text offsets, and the hashes of the words encoded as ``RARE``."""
    hashes, offsets = _word_hashes(texts)
    symbols = (
        pc.index_in(hashes, pa.array(frequent_hashes)).fill_null(-1).to_numpy()
        + RARE
        + 1
    ).astype(np.uint16)
    return (
        np.insert(symbols, offsets[1:], END),
        offsets + np.arange(len(offsets)),
        hashes[symbols == RARE],
    )


def _expected_counts(sequences: DataFrame, hmm: HiddenMarkovModel) -> np.ndarray:
    """Sum the expected counts of all sequences. The result is the size of the model, regardless of corpus size."""
    columns = [f"state_{state}" for state in range(len(hmm.start))]
    shape = 1 + len(columns) + len(hmm.emission), len(columns)

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in slice_batches(batches, "symbols"):
            counts += hmm.expected_counts(*from_binary(batch["symbols"], np.uint16))
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *np.ascontiguousarray(counts[nonzero_rows].T)],
            ["entry", *columns],
        )

    partials = sequences.mapInArrow(
        sum_counts, ", ".join(["entry bigint", *(f"{name} double" for name in columns)])
    )
    sums = partials.groupBy("entry").sum(*columns).toArrow()
    counts = np.zeros(shape)
    counts[sums["entry"].to_numpy()] = np.column_stack(
        [column.to_numpy() for column in sums.columns[1:]]
    )
    return counts

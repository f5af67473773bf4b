import math
import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from runlens.llm import language_model, queries
from runlens.llm.arrays import sizes_to_offsets
from runlens.llm.hidden_markov import HiddenMarkovModel
from runlens.llm.language_model import END, RARE, score_documents, train_language_model
from runlens.llm.words import Words
from tests.llm.corpus import (
    documents,
    ascii_lower,
    make_edge_case_rows,
    random_text,
    words,
)
from tests.support.compare import assert_same_rows


def random_model(states: int, symbols: int) -> HiddenMarkovModel:
    return HiddenMarkovModel.from_counts(
        np.random.default_rng(0).exponential(9, (1 + states + symbols, states))
    )


def reference_forward(model: HiddenMarkovModel, sequence) -> float:
    state_probs, log_likelihood = model.start, 0.0
    for symbol in sequence:
        state_probs = state_probs * model.emission[symbol]
        log_likelihood += math.log10(state_probs.sum())
        state_probs = state_probs / state_probs.sum() @ model.transition
    return log_likelihood


def tokenize(text) -> list:
    return [*words(ascii_lower(text)), None]


def reference_unigram_score(counts: Counter, text) -> tuple:
    smoothed_total = counts.total() + len(counts) + 1
    token_counts = [counts[token] for token in tokenize(text)]
    return (
        len(token_counts),
        sum(map(bool, token_counts)),
        math.fsum(math.log10((count + 1) / smoothed_total) for count in token_counts),
    )


def test_counts_and_likelihoods_equal_sums_over_all_state_paths():
    model = random_model(states=3, symbols=4)
    sequences = [[0], [1, 2, 3, 3, 0], [2, 0]]
    counts, likelihoods = np.zeros((1 + 3 + 4, 3)), []
    for sequence in sequences:
        path_probs = {
            path: model.start[path[0]]
            * math.prod(model.transition[step] for step in pairwise(path))
            * model.emission[sequence, path].prod()
            for path in product(range(3), repeat=len(sequence))
        }
        likelihoods.append(sum(path_probs.values()))
        for path, prob in path_probs.items():
            row_indices = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in sequence),
            ]
            np.add.at(counts, (row_indices, path + path), prob / likelihoods[-1])
    packed = np.concatenate(sequences), sizes_to_offsets(np.array([1, 5, 2]))
    assert model.log10_likelihoods(*packed) == pytest.approx(
        np.log10(likelihoods), rel=1e-12
    )
    assert model.expected_counts(*packed) == pytest.approx(counts, rel=1e-5)


def test_long_sequences_are_scored_exactly():
    model = HiddenMarkovModel.initial(np.arange(6), states=4, seed=0)
    lengths = np.array([4096, 3, 13_000, 4097])
    symbols = np.random.default_rng(1).integers(0, 6, lengths.sum())
    expected = [
        reference_forward(model, sequence)
        for sequence in np.split(symbols, np.cumsum(lengths)[:-1])
    ]
    assert model.log10_likelihoods(symbols, sizes_to_offsets(lengths)) == pytest.approx(
        expected, rel=1e-12
    )


def test_training_and_scoring_match_reference_on_edge_cases(spark):
    rng = random.Random(0)
    train_rows = [
        *enumerate(
            random_text(rng, size, vocabulary=300) for size in (*range(60), 30_000)
        ),
        *make_edge_case_rows(),
    ]
    model = train_language_model(
        documents(spark, train_rows), states=3, iterations=2, frequent_words=50
    )
    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    known_words = [word for word in counts if word]
    hash_to_symbol = {
        word_hash: 2 + index
        for index, word_hash in enumerate(model.vocabulary.frequent.tolist())
    }
    hashes = Words.of(pa.array(known_words)).hashes().view(np.int64).tolist()
    token_to_symbol = {
        word: hash_to_symbol[word_hash]
        for word, word_hash in zip(known_words, hashes, strict=True)
        if word_hash in hash_to_symbol
    } | {None: END}
    rare_total = (
        sum(count + 1 for word, count in counts.items() if word not in token_to_symbol)
        + 1
    )

    def encode(text):
        return [token_to_symbol.get(token, RARE) for token in tokenize(text)]

    def score(text):
        rare_log_probs = (
            math.log10((counts[token] + 1) / rare_total)
            for token in tokenize(text)
            if token not in token_to_symbol
        )
        return reference_forward(model.chain, encode(text)) + sum(rare_log_probs)

    rows = [*train_rows, (77, "never seen before")]
    expected = [
        (doc_id, *reference_unigram_score(counts, text), score(text))
        for doc_id, text in rows
    ]
    assert_same_rows(score_documents(documents(spark, rows), model), expected)

    sequences = [encode(text) for _, text in train_rows]
    reference_hmm = HiddenMarkovModel.initial(
        model.vocabulary.symbol_counts, states=3, seed=0
    )
    for _ in range(2):
        packed = np.concatenate(sequences), sizes_to_offsets(
            np.array([len(sequence) for sequence in sequences])
        )
        reference_hmm = HiddenMarkovModel.from_counts(
            reference_hmm.expected_counts(*packed)
        )
    assert model.chain.emission == pytest.approx(reference_hmm.emission, rel=1e-4)


def test_skewed_rare_word_lookup_is_spread_across_partitions(
    spark, no_broadcasts, many_chunks, monkeypatch
):
    rng = random.Random(0)
    train_rows = [(0, f"outlandish {random_text(rng, 2000)}")]
    rows = [
        (doc_id, f"{'outlandish unseen ' * 20} {random_text(rng, 20)}")
        for doc_id in range(400)
    ]
    lookups = []
    original_training_counts = language_model._training_counts

    def spy_training_counts(*tables):
        lookups.append(original_training_counts(*tables))
        return lookups[-1]

    monkeypatch.setattr(language_model, "_training_counts", spy_training_counts)
    model = train_language_model(documents(spark, train_rows), states=2, iterations=1)
    scores = score_documents(documents(spark, rows), model)
    counts = Counter(tokenize(train_rows[0][1]))
    assert_same_rows(
        scores.drop("score"),
        [(doc_id, *reference_unigram_score(counts, text)) for doc_id, text in rows],
    )
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in lookups[0].selectExpr("spark_partition_id()").collect()
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 4


def test_job_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_folder, sample_rows
):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in sample_rows
    }
    counts = Counter(
        token
        for doc_id, text in sample_rows
        if not held_out[doc_id]
        for token in tokenize(text)
    )
    scores = queries.language_model_scores(spark, sample_folder)
    expected = [
        (
            doc_id,
            held_out[doc_id],
            counts.total(),
            *reference_unigram_score(counts, text),
        )
        for doc_id, text in sample_rows
    ]
    columns = "doc_id", "held_out", "train_tokens", "n_tokens", "n_known", "base_score"
    assert_same_rows(scores.select(*columns), expected)
    assert (
        scores.filter("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)")
        .first()[0]
        > 0.2
    )

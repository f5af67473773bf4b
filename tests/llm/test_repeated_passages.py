import hashlib
import random
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from runlens.llm import queries
from runlens.llm.arrays import mix64
from runlens.llm.recompression import window_anchors
from runlens.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpus import (
    documents,
    mutate_text,
    make_edge_case_rows,
    random_text,
    words,
)
from tests.support.compare import assert_same_rows, get_physical_plan, collect_records


def find_repeated_words(rows, window):
    """Yield each row's ID, its words, and a mask flagging the words covered by a repeated window."""
    tokenized_docs = [tuple(words(text)) for _, text in rows]
    window_counts = Counter(
        tokens[i : i + window]
        for tokens in tokenized_docs
        for i in range(len(tokens) - window + 1)
    )
    for (doc_id, _), tokens in zip(rows, tokenized_docs, strict=True):
        repeat_mask = [False] * len(tokens)
        for i in range(len(tokens) - window + 1):
            if window_counts[tokens[i : i + window]] > 1:
                repeat_mask[i : i + window] = [True] * window
        yield doc_id, tokens, repeat_mask


def drop_flagged_words(tokens, mask) -> str:
    return " ".join(
        word for word, is_flagged in zip(tokens, mask, strict=True) if not is_flagged
    )


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.integers(1, 60), st.integers(1, 6), st.integers(0, 10**6))
def test_identical_windows_get_same_anchor_at_same_offset(width, vocab_size, seed):
    rng = random.Random(seed)
    passage = rng.choices(range(vocab_size), k=width + 5)
    tokens = [
        word
        for _ in range(6)
        for word in passage + rng.choices(range(vocab_size), k=rng.randrange(9))
    ] + passage
    positions, anchor_hashes = window_anchors(mix64(np.array(tokens) + 1), width)
    anchors_by_window = defaultdict(set)
    for start, (position, anchor_hash) in enumerate(
        zip(positions.tolist(), anchor_hashes.tolist(), strict=True)
    ):
        anchors_by_window[tuple(tokens[start : start + width])].add(
            (position - start, anchor_hash)
        )
    assert len(positions) == len(tokens) - width + 1
    assert all(len(anchors) == 1 for anchors in anchors_by_window.values())


def test_anchors_are_sparse_and_rarely_collide():
    positions, anchor_hashes = window_anchors(
        mix64(np.random.default_rng(0).integers(1, 50, 50_000)), 35
    )
    assert len(set(positions.tolist())) < 0.2 * len(positions)
    assert len(set(anchor_hashes.tolist())) > 0.98 * len(set(positions.tolist()))


@pytest.mark.parametrize("window", [1, 4, 35])
def test_removal_matches_brute_force(spark, window):
    rng = random.Random(window)
    original = random_text(rng, 200)
    passage = random_text(rng, 35)
    texts = [mutate_text(rng, original, 6) for _ in range(8)]
    texts += [
        f"{random_text(rng, 20)}\n{passage}  {random_text(rng, size)}"
        for size in range(4)
    ]
    texts += [
        " ".join(passage.split()[1:]),
        random_text(rng, 400, vocabulary=2),
        random_text(rng, 500_000) + " " + passage,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]

    expected = []
    for doc_id, tokens, repeat_mask in find_repeated_words(rows, window):
        runs = [
            list(run)
            for is_repeated, run in groupby(range(len(tokens)), repeat_mask.__getitem__)
            if is_repeated
        ]
        removed_spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        expected.append(
            (
                doc_id,
                len(tokens),
                sum(repeat_mask),
                drop_flagged_words(tokens, repeat_mask),
                removed_spans,
            )
        )
    actual = collect_records(remove_repeated_passages(documents(spark, rows), window))
    actual = [
        tuple((row | {"text": " ".join(words(row["text"]))}).values()) for row in actual
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_preserves_whitespace_outside_removed_spans(spark):
    rows = [(1, " keep\tthis\na b c\nand  this\n"), (2, "a  b\nc")]
    cleaned_df = remove_repeated_passages(documents(spark, rows), window=3).select(
        "doc_id", "text"
    )
    assert_same_rows(cleaned_df, [(1, " keep\tthis\nand  this\n"), (2, "")])


def test_passage_removals_hashes_remaining_words_and_shuffles_text_once(
    spark, sample_folder, sample_rows
):
    actual_df = queries.passage_removals(spark, sample_folder)
    expected = [
        (
            doc_id,
            len(tokens),
            sum(repeat_mask),
            hashlib.sha256(
                drop_flagged_words(tokens, repeat_mask).encode()
            ).hexdigest(),
        )
        for doc_id, tokens, repeat_mask in find_repeated_words(sample_rows, 35)
    ]
    assert_same_rows(actual_df, expected)
    assert any(
        "ReusedExchange" in line and "text#" in line
        for line in get_physical_plan(actual_df).splitlines()
    )


def test_heavily_duplicated_row_does_not_cause_partition_skew(
    spark, many_chunks, no_broadcasts
):
    rows = [(None, "page not found")] * 600 + [
        (1, "sorry page not found"),
        (2, "page was found"),
    ]
    cleaned_df = remove_repeated_passages(documents(spark, rows), window=3)
    actual = collect_records(
        cleaned_df.selectExpr("text", "spark_partition_id() AS task")
    )
    assert Counter(row["text"] for row in actual) == {
        "": 600,
        "sorry ": 1,
        "page was found": 1,
    }
    assert max(Counter(row["task"] for row in actual).values()) < 300


def test_rejects_zero_window_size(spark):
    with pytest.raises(ValueError, match="window"):
        remove_repeated_passages(documents(spark, []), window=0)

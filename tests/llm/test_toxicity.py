"""The insults in this file and their obfuscated variants are synthetic test data."""

import math
import random
import zlib
from collections import Counter
from itertools import combinations
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from runlens.llm import queries
from runlens.llm.string_kernel import Landmarks, SubsequenceKernel
from runlens.llm.toxicity import score_toxicity, train_toxicity_model
from runlens.sources.sinks import create_small_dataframe
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    random_text,
    write_data_folder,
)
from tests.support.compare import (
    assert_same_rows,
    collect_records,
    read_parquet_records,
)

INSULTS = ["blockhead", "nitwit", "halfwit", "numbskull"]
OBFUSCATED_INSULTS = [
    "BLOCKHEAD!",
    "blockxhead",
    "n.i.t.w.i.t",
    "h a l f w i t",
    "n1tw1t",
    "numbskuuuull",
    "nit-wit",
    "nittwit",
]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def reference_kernel(kernel: SubsequenceKernel, left: str, right: str) -> float:
    def get_subsequence_weights(word: str) -> Counter:
        padded, weights = f"\n{word}\n", Counter()
        for length in kernel.lengths:
            for indices in combinations(range(len(padded)), length):
                if (skips := indices[-1] - indices[0] + 1 - length) <= kernel.max_skips:
                    weights["".join(padded[i] for i in indices)] += kernel.decay**skips
        return weights

    left_weights = get_subsequence_weights(left)
    right_weights = get_subsequence_weights(right)
    norm_product = math.hypot(*left_weights.values()) * math.hypot(
        *right_weights.values()
    )
    return (
        sum(weight * right_weights[subseq] for subseq, weight in left_weights.items())
        / norm_product
        if norm_product
        else 0.0
    )


def test_kernel_and_approximation_match_reference():
    kernel = SubsequenceKernel()
    landmark_words = ["nitwit", "nitxwit", "banana", "a", "雪é🎲"]
    strings = [*landmark_words, "", "bandana", "aaaaaa", "nit"]
    basis = Landmarks(kernel, pa.array(landmark_words))
    expected = np.array(
        [
            [reference_kernel(kernel, string, landmark) for landmark in landmark_words]
            for string in strings
        ]
    )
    assert basis.kernel_values(pa.array(strings)) == pytest.approx(expected)
    embeddings = basis.embed(pa.array(strings))
    assert embeddings @ embeddings[: len(landmark_words)].T == pytest.approx(expected)
    coefficients = np.arange(1.0, 6.0)
    assert basis.linear_function(coefficients)(pa.array(strings)) == pytest.approx(
        embeddings @ coefficients
    )


def test_detects_obfuscated_insults_anywhere_in_text(spark):
    rng = random.Random(0)
    sentences = [
        f"{random_text(rng, 6)} {rng.choice(INSULTS) * (n % 4 == 0)} {random_text(rng, 6)}."
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (doc_id, 0) for doc_id, _ in make_edge_case_rows()
    ]
    train_df = documents(spark, [*enumerate(sentences), *make_edge_case_rows()])
    model = train_toxicity_model(
        train_df, create_small_dataframe(spark, labels, LABELS_SCHEMA), landmarks=64
    )

    long_text = random_text(rng, 1_000_000)
    toxic_texts = [
        f"{random_text(rng, 5)} {insult} {random_text(rng, 5)}"
        for insult in OBFUSCATED_INSULTS
    ] + [f"{long_text} nitwit"]
    clean_rows = [(1, random_text(rng, 30)) for _ in range(50)] + [
        (2, long_text),
        (3, "a block with a head"),
        *make_edge_case_rows(),
    ]
    scored_df = score_toxicity(
        documents(spark, [*((0, text) for text in toxic_texts), *clean_rows]), model
    )
    actual_df = scored_df.filter("toxicity BETWEEN 0 AND 1").selectExpr(
        "left(text, 80)", "toxicity >= 0.5"
    )
    expected = [(text[:80], True) for text in toxic_texts] + [
        (text and text[:80], False) for _, text in clean_rows
    ]
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize(
    ("marks", "share"),
    [([], 1 / 3), ([(1, 0)], 1 / 4), ([(1, 0), (2, 1), (3, 1)], 1 / 2)],
)
def test_falls_back_to_class_prior_when_either_class_has_no_words(spark, marks, share):
    docs_df = documents(spark, [(1, "fine words"), (2, None), (3, "?!")])
    model = train_toxicity_model(
        docs_df, create_small_dataframe(spark, marks, LABELS_SCHEMA)
    )
    assert_same_rows(score_toxicity(docs_df, model).select("toxicity"), [(share,)] * 3)


def test_toxicity_scores_are_accurate_on_held_out_labels(spark, large_sample_folder):
    true_labels = {
        row["doc_id"]: row["toxic"]
        for row in read_parquet_records(large_sample_folder, "labels")
    }
    rows = collect_records(
        queries.toxicity_scores(spark, large_sample_folder).filter("held_out")
    )
    assert (
        fmean(row["predicted"] for row in rows if true_labels.get(row["doc_id"]) == 1)
        >= 0.9
    )
    assert (
        fmean(row["predicted"] for row in rows if true_labels.get(row["doc_id"]) == 0)
        <= 0.01
    )


def test_held_out_labels_do_not_leak_into_training(
    spark, sample_folder, sample_rows, tmp_path
):
    rows = collect_records(queries.toxicity_scores(spark, sample_folder))
    held_out_ids = {row["doc_id"] for row in rows if row["held_out"]}
    assert held_out_ids == {
        doc_id for doc_id, _ in sample_rows if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    labels = [
        (row["doc_id"], row["toxic"])
        for row in read_parquet_records(sample_folder, "labels")
    ]
    flipped_labels = [
        (doc_id, None, toxic ^ (doc_id in held_out_ids)) for doc_id, toxic in labels
    ]
    flipped_source = write_data_folder(
        tmp_path, documents=sample_rows, labels=flipped_labels
    )
    assert_same_rows(queries.toxicity_scores(spark, flipped_source), rows)

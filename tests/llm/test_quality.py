import random
from collections import Counter
from statistics import fmean

import numpy as np
import pyarrow as pa

from runlens.llm import queries
from runlens.llm.decision_list import DecisionList, learn_decision_list
from runlens.llm.labelled import sample_labelled_documents
from runlens.llm.quality import apply_quality_rules, learn_quality_rules
from runlens.sources.sinks import create_small_dataframe
from runlens.sources.tables import read_table
from tests.llm.corpus import documents, make_edge_case_rows, random_text, words
from tests.support.compare import assert_same_rows, get_physical_plan, collect_records


def reference_base_verdict(doc_id, text) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 50 or 100 * n_repeat_words > 50 * len(tokens)
    return (
        doc_id,
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_edge_case_statistics_are_computed_in_one_pass(spark):
    unique_words = [f"w{n}" for n in range(50)]
    texts = [" ".join(unique_words[:size]) for size in (49, 50)] + [
        " ".join(unique_words + unique_words[:size]) for size in (16, 17)
    ]
    texts += [
        "a\na\n\n \n \na \na\r\n#*$%&|<>!",
        random_text(random.Random(0), 500_000, vocabulary=100),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    verdicts_df = apply_quality_rules(documents(spark, rows), DecisionList())
    count_fields = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    actual_df = verdicts_df.selectExpr(
        "doc_id", *(f"statistics.{name}" for name in count_fields), "NOT kept"
    )
    assert_same_rows(actual_df, [reference_base_verdict(*row) for row in rows])
    assert get_physical_plan(verdicts_df.filter("kept")).count("ArrowEvalPython") == 1


def test_quality_verdicts_match_brute_force(spark, sample_folder, sample_rows):
    verdicts_df = queries.quality_verdicts(spark, sample_folder).filter(
        "kept = (NOT base_failed AND rule IS NULL)"
    )
    assert_same_rows(
        verdicts_df.drop("kept", "rule"),
        [reference_base_verdict(*row) for row in sample_rows],
    )


def test_learned_rules_generalize_to_held_out_documents(spark, sample_folder):
    docs_df = queries.read_documents(spark, sample_folder)
    labels_df = read_table(spark, sample_folder, "labels")
    rules = learn_quality_rules(docs_df, labels_df.filter("doc_id % 3 > 0"))
    rows = collect_records(
        apply_quality_rules(
            docs_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id"), rules
        ).drop("text")
    )
    assert fmean(row["rule"] is None for row in rows if row["quality"]) >= 0.98
    assert fmean(not row["kept"] for row in rows if not row["quality"]) >= 0.95


def test_ground_truth_rules_are_recovered_from_noisy_labels_and_run_in_spark(spark):
    rng = np.random.default_rng(0)
    features = {name: rng.random(6000) for name in ("x", "y", "z", "noise")}
    true_labels = ((features["x"] > 0.6) & (features["y"] <= 0.5)) | (
        features["z"] > 0.9
    )
    model = learn_decision_list(features, true_labels ^ (rng.random(6000) < 0.03))
    assert sorted(
        {condition.feature for condition in rule} == {"z"} for rule in model.rules[:2]
    ) == [False, True]
    assert sum(map(len, model.rules)) <= 8

    matches_df = spark.createDataFrame(pa.table(features)).select(
        model.first_match({name: name for name in features})
    )
    matched_rules = matches_df.toArrow().column(0).to_pylist()
    assert set(matched_rules) == {None, *model.describe()}
    assert (
        np.mean(np.array([match is not None for match in matched_rules]) == true_labels)
        > 0.99
    )


def test_learns_no_rules_from_single_class_or_noise():
    rng = np.random.default_rng(1)
    for is_target in (
        np.zeros(0, bool),
        np.zeros(50, bool),
        np.ones(50, bool),
        rng.random(2000) < 0.2,
    ):
        features = {"x": rng.random(len(is_target)), "same": np.ones(len(is_target))}
        assert learn_decision_list(features, is_target) == DecisionList()


def test_sample_is_capped_per_class_and_skips_invalid_labels(spark):
    docs_df = documents(
        spark,
        [*((n, "text") for n in range(30)), (0, "text"), (0, "word"), (None, "text")],
    )
    labels = [
        (0, 1),
        (0, 1),
        (1, 1),
        (1, 0),
        (2, None),
        (None, 1),
        (99, 1),
        *((n, 0) for n in range(3, 30)),
    ]
    rows = collect_records(
        sample_labelled_documents(
            docs_df,
            create_small_dataframe(spark, labels, "doc_id bigint, mark int"),
            "mark",
            per_class=5,
        )
    )
    assert [(row["doc_id"], row["text"]) for row in rows if row["label"]] == [
        (0, "word")
    ]
    assert len(rows) == 6

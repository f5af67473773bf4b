"""Test that the corpus jobs return the same results when Spark recomputes lost shuffle output."""

import random

import pytest

import corpus_pipeline
from runlens.llm import queries
from tests.llm.corpus import (
    mutate_text,
    make_edge_case_rows,
    random_text,
    write_data_folder,
)
from tests.support.compare import assert_same_rows, collect_records
from tests.support.losses import losing_shuffle_output


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    rng = random.Random(0)
    texts = [random_text(rng, rng.randrange(100, 900)) for _ in range(40)]
    texts += [mutate_text(rng, text, 1) for text in rng.choices(texts[:10], k=20)]
    rows = [
        (doc_id, text, f"source {doc_id % 4}", len(text))
        for doc_id, text in enumerate(texts)
    ]
    vectors = [(vec_id, [rng.gauss() for _ in range(16)]) for vec_id in range(400)]
    return write_data_folder(
        tmp_path_factory.mktemp("corpus"),
        documents=[*rows, *make_edge_case_rows()],
        embeddings=vectors,
    )


@pytest.mark.parametrize(
    "job", [queries.passage_removals, queries.embedding_neighbours, queries.source_mix]
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, source, many_chunks, job
):
    expected = collect_records(job(spark, source))
    with losing_shuffle_output(spark):
        assert_same_rows(job(spark, source), expected)


def test_pipeline_packs_each_sequence_once_after_shuffle_output_loss(spark, source):
    def get_sorted_sequences(rows):
        return sorted((row["doc_id"], row["start"], row["ids"]) for row in rows)

    expected = collect_records(corpus_pipeline.run(spark, source))
    with losing_shuffle_output(spark):
        actual = collect_records(corpus_pipeline.run(spark, source))
    assert get_sorted_sequences(actual) == get_sorted_sequences(expected) != []
    assert sorted(row["sequence_id"] for row in actual) == list(range(len(expected)))

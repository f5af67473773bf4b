import random
import re
from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest

from runlens.llm import mixing, queries
from runlens.llm.mixing import (
    measure,
    mix_sources,
    build_mixed_blocks,
    build_mixed_documents,
    permute_index,
    count_sampled_words,
)
from runlens.sources.sinks import create_small_dataframe
from tests.llm.corpus import documents, make_edge_case_rows, random_text, words
from tests.support.compare import assert_same_rows, get_physical_plan, collect_records

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def make_skewed_rows() -> list[tuple]:
    rng = random.Random(0)
    sources = ["hot"] * 120 + ["b", "c", "Z", "é", ""] * 12 + ["tiny", "A"]
    rows = [
        (n, random_text(rng, rng.randrange(1, 90)), source)
        for n, source in enumerate(sources)
    ]
    return [
        *rows,
        *((*row, None) for row in make_edge_case_rows()),
        (500, "", "wordless"),
        (501, random_text(rng, 9000), "hot"),
    ]


def compute_word_targets(rows) -> tuple[Counter, dict]:
    """Allocate the word budget by weight, redistributing the excess until no source exceeds its cap."""
    word_counts = Counter()
    for _, text, source in rows:
        word_counts[source] += len(words(text))
    weights = dict(
        zip(
            sorted(word_counts, key=lambda source: (source is None, source)),
            cycle((5, 2, 1)),
        )
    )
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_words = word_counts.total() - sum(capped_targets.values())
        targets = {
            source: remaining_words * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 3.0 * word_counts[source]
            for source in uncapped_weights
            if targets[source] > 3 * word_counts[source]
        }
        if not newly_capped:
            return word_counts, capped_targets | targets
        capped_targets |= newly_capped


def mix_with_small_blocks(spark, df, seed=0):
    weights = create_small_dataframe(
        spark,
        [("hot", 1.0), ("b", 3.0), (None, 1.0), ("c", 0.0)],
        "source string, weight double",
    )
    return mix_sources(
        measure(df),
        weights,
        share=0.5,
        max_epochs=9,
        block_words=8,
        shard_blocks=50,
        seed=seed,
    )


@pytest.mark.parametrize("size", [1, 2, 97, 1000])
def test_indexes_are_permuted(spark, size):
    permuted_rows = collect_records(
        spark.range(size).selectExpr(
            *(f"{permute_index('id', str(size), key)} AS k{key}" for key in "12")
        )
    )
    first, second = ([row[name] for row in permuted_rows] for name in ("k1", "k2"))
    assert sorted(first) == sorted(second) == list(range(size))
    if size == 1000:
        assert np.abs(np.corrcoef([range(size), first, second]) - np.eye(3)).max() < 0.1


def test_every_source_meets_its_capped_target_without_python_udfs(spark, monkeypatch):
    plans, original_stage = [], mixing.stage
    monkeypatch.setattr(
        mixing,
        "stage",
        lambda df: plans.append(get_physical_plan(df)) or original_stage(df),
    )
    rows = make_skewed_rows()
    result = count_sampled_words(
        queries.build_weighted_mix(documents(spark, rows, DOCUMENTS_SCHEMA))
    )
    word_counts, targets = compute_word_targets(rows)
    expected = [
        (doc_id, len(words(text)), word_counts[source], targets[source], source)
        for doc_id, text, source in rows
    ]
    assert_same_rows(result.drop("taken"), expected)

    sampled_counts = Counter()
    for row in collect_records(result):
        sampled_counts[row["source"]] += row["taken"]
        full_epochs = int(round(row["target"]) // max(row["source_size"], 1))
        assert (
            full_epochs * row["size"]
            <= row["taken"]
            <= min(full_epochs + 1, 3) * row["size"]
        )
    assert all(
        abs(sampled_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian", "".join([*plans, get_physical_plan(result)])
    )


def test_shards_are_balanced_and_independent_of_partitioning(spark):
    rows = make_skewed_rows()
    spans = collect_records(
        mix_with_small_blocks(spark, documents(spark, rows, DOCUMENTS_SCHEMA)).pieces
    )
    assert_same_rows(
        mix_with_small_blocks(
            spark,
            create_small_dataframe(spark, rows[::-1], DOCUMENTS_SCHEMA).coalesce(1),
        ).pieces,
        spans,
    )

    blocks = defaultdict(list)
    for span in sorted(spans, key=lambda span: span["offset"]):
        assert span["offset"] == sum(
            previous["length"] for previous in blocks[span["shard"], span["slot"]]
        )
        blocks[span["shard"], span["slot"]].append(span)
    length_counts = Counter(
        sum(span["length"] for span in block) for block in blocks.values()
    )
    assert max(length_counts) == 8 and length_counts[8] > 0.97 * len(blocks)

    shard_sizes = Counter(shard for shard, _ in blocks)
    assert blocks.keys() == {
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    }
    source_b_counts = Counter(
        shard for (shard, _), block in blocks.items() if block[0]["source"] == "b"
    )
    assert len(shard_sizes) > 10 and all(
        0.35 < source_b_counts[shard] / size < 0.85
        for shard, size in shard_sizes.items()
    )
    assert {span["source"] for span in spans} == {"hot", "b", None}


def test_mixed_documents_contain_exactly_the_sampled_words(spark):
    rows = [
        row for row in make_skewed_rows() if row[1] != "the same id with another text"
    ]
    df = documents(spark, rows, DOCUMENTS_SCHEMA)
    mix = mix_with_small_blocks(spark, df)
    words_by_doc = {doc_id: words(text) for doc_id, text, _ in rows if text}
    expected = Counter()
    for span in collect_records(mix.pieces):
        expected.update(
            (span["doc_id"], word)
            for word in words_by_doc[span["doc_id"]][span["start"] :][: span["length"]]
        )
    mixed_df = build_mixed_documents(df, mix)
    assert mixed_df.columns == df.columns
    assert (
        Counter(
            (row["doc_id"], word)
            for row in collect_records(mixed_df)
            for word in words(row["text"])
        )
        == expected
    )


def test_blocks_concatenate_spans_in_offset_order(spark):
    rows = [
        row for row in make_skewed_rows() if row[1] != "the same id with another text"
    ]
    df = documents(spark, rows, DOCUMENTS_SCHEMA)
    mix = mix_with_small_blocks(spark, df)
    words_by_doc = {doc_id: words(text) for doc_id, text, _ in rows if text}
    blocks = defaultdict(list)
    for span in sorted(collect_records(mix.pieces), key=lambda span: span["offset"]):
        line = " ".join(words_by_doc[span["doc_id"]][span["start"] :][: span["length"]])
        blocks[span["shard"], span["slot"], span["source"], span["epoch"]].append(
            (span["doc_id"], line)
        )
    expected = []
    for block_key, lines in blocks.items():
        text = "\n".join(line for _, line in lines)
        expected.append(
            (*block_key, len(words(text)), [doc_id for doc_id, _ in lines], text)
        )
    assert_same_rows(build_mixed_blocks(df, mix), expected)


def test_preserves_rows_that_differ_only_in_extra_columns(spark):
    rows = [(1, "the same text", "web", lang) for lang in ("de", "en", "en", None)]
    df = create_small_dataframe(
        spark, rows, f"{DOCUMENTS_SCHEMA}, lang string"
    ).selectExpr("* EXCEPT (lang)", "map(0, lang) AS tags")
    mixed_df = build_mixed_documents(df, queries.build_weighted_mix(df))
    assert_same_rows(mixed_df.selectExpr("* EXCEPT (tags)", "tags[0]"), rows)


def test_heavily_duplicated_row_is_spread_across_partitions(
    spark, many_chunks, no_broadcasts
):
    df = spark.range(25_000).selectExpr(
        "bigint(NULL) AS doc_id", "'page not found' AS text", "'web' AS source"
    )
    mix = queries.build_weighted_mix(df)
    assert_same_rows(
        mix.documents.select("copy", "position"), [(n, 3 * n) for n in range(25_000)]
    )
    mixed_rows = collect_records(
        build_mixed_documents(df, mix).selectExpr(
            "text", "spark_partition_id() AS task"
        )
    )
    assert Counter(row["text"] for row in mixed_rows) == {"page not found": 25_000}
    assert max(Counter(row["task"] for row in mixed_rows).values()) < 5000

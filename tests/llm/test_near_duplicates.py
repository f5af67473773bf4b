import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from runlens.llm import near_duplicates, queries
from runlens.llm.components import connected_components
from runlens.llm.divide_skip import InvertedIndex
from runlens.llm.near_duplicates import (
    count_links,
    drop_near_duplicates,
    near_duplicate_groups,
)
from runlens.sources.sinks import create_small_dataframe
from tests.llm.corpus import (
    documents,
    mutate_text,
    ascii_lower,
    make_edge_case_rows,
    random_text,
    words,
)
from tests.support.compare import assert_same_rows, collect_records

SETS = st.frozensets(st.integers(0, 12), min_size=1)


def find_similar_pairs(
    rows, shingle_words: int, threshold_percent: int
) -> tuple[list[set], list[tuple]]:
    """Return each row's shingle set and the row index pairs that meet the Jaccard similarity threshold."""
    shingle_sets, pairs = [], []
    for _, text in rows:
        text = tuple(words(ascii_lower(text)))
        starts = range(max(len(text) - shingle_words + 1, bool(text)))
        shingle_sets.append({hash(text[i : i + shingle_words]) for i in starts})
    for left, right in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingle_sets[left]), len(shingle_sets[right])))
        if min_size and 100 * min_size >= threshold_percent * max_size:
            overlap = len(shingle_sets[left] & shingle_sets[right])
            if 100 * overlap >= threshold_percent * (min_size + max_size - overlap):
                pairs.append((left, right))
    return shingle_sets, pairs


def make_near_duplicate_rows() -> list[tuple]:
    """Build a test corpus for near-duplicate detection.

    It includes a cluster of variants of one text, a chain of cumulative edits to that text, texts with a
    two-word vocabulary, duplicates and edge cases.
    """
    rng = random.Random(1)
    original = mutated = random_text(rng, 120)
    texts = [mutate_text(rng, original, rng.randrange(7)) for _ in range(90)]
    texts += [mutated := mutate_text(rng, mutated, 2) for _ in range(30)]
    texts += [random_text(rng, rng.randrange(4, 30), vocabulary=2) for _ in range(60)]
    texts += [original.upper(), original.replace(" ", "\n"), *[texts[0]] * 20]
    long_text = random_text(rng, 60_000)
    return [
        *enumerate([*texts, long_text, mutate_text(rng, long_text, 50)]),
        *make_edge_case_rows(),
    ]


def groups(rows, shingle_words: int, threshold_percent: int) -> list[tuple]:
    shingle_sets, pairs = find_similar_pairs(rows, shingle_words, threshold_percent)
    components = [{i} for i in range(len(rows))]
    for left, right in pairs:
        merged = components[left] | components[right]
        for i in merged:
            components[i] = merged
    component_doc_ids = (
        [rows[i][0] for i in component if rows[i][0] is not None]
        for component in components
    )
    return [
        (row[0], len(shingles), min(doc_ids, default=None))
        for row, shingles, doc_ids in zip(
            rows, shingle_sets, component_doc_ids, strict=True
        )
    ]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(st.tuples(SETS, st.integers(1, 6), st.booleans()), min_size=1),
    SETS,
    st.sampled_from([0, 0.3, 9]),
)
def test_divide_skip_finds_exactly_the_sets_meeting_min_overlap(
    entries, query, probe_cost
):
    sets, min_overlaps, is_candidate = zip(*entries, strict=True)
    index = InvertedIndex([np.array(sorted(members)) for members in sets])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("runlens.llm.divide_skip._PROBE_COST", probe_cost)
        actual = list(
            index.search(
                np.array(sorted(query)), np.array(min_overlaps), np.array(is_candidate)
            )
        )
    assert actual == [
        i
        for i, members in enumerate(sets)
        if is_candidate[i] and len(members & query) >= min_overlaps[i]
    ]


def test_connected_components_of_chain_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(-20, 20)]
        + [(100, n) for n in range(101, 130)]
        + [(200, 200)]
    )
    components = defaultdict(set)
    for row in collect_records(
        connected_components(create_small_dataframe(spark, edges, "a bigint, b bigint"))
    ):
        components[row["component"]].add(row["node"])
    assert sorted(map(sorted, components.values())) == [
        list(range(-20, 21)),
        list(range(100, 130)),
        [200],
    ]


def test_groups_match_brute_force_across_many_cells_without_broadcasts(
    spark, no_broadcasts
):
    rows = make_near_duplicate_rows()
    actual = near_duplicate_groups(
        documents(spark, rows), shingle_words=4, similarity=0.85, cell_size=4
    )
    assert_same_rows(actual, groups(rows, 4, 85))


def test_every_link_is_counted_once(spark):
    rows = make_near_duplicate_rows()
    degrees = Counter(i for pair in find_similar_pairs(rows, 5, 80)[1] for i in pair)
    expected = [(doc_id, degrees[i]) for i, (doc_id, _) in enumerate(rows)]
    assert_same_rows(count_links(documents(spark, rows), cell_size=4), expected)


def test_deduplication_uses_inclusive_threshold_and_keeps_one_row_per_group(spark):
    tokens = [f"w{n}" for n in range(25)]
    # Sets of 16, 20 and 21 shingles: Jaccard similarity is exactly 80% for 16 vs. 20, and lower for 16 vs. 21.
    rows = [(5, " ".join(tokens[:20])), (3, " ".join(tokens[:24]))]
    rows += [
        (8, " ".join(tokens[:20]).replace("w", "v")),
        (7, " ".join(tokens).replace("w", "v")),
    ]
    rows += [(None, "one"), *make_edge_case_rows()]
    df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        set(rows) - {rows[0], (None, "one"), (9004, "ONE")},
    )


def test_large_near_duplicate_group_needs_only_one_search(spark, monkeypatch):
    original = random_text(random.Random(2), 200)
    rows = [(n, f"{original} copy{n}") for n in range(400)]
    search_input_sizes = []
    original_search = near_duplicates._search

    def spy_search(index_df, probe_df, *args):
        search_input_sizes.append(index_df.count() + probe_df.count())
        return original_search(index_df, probe_df, *args)

    monkeypatch.setattr(near_duplicates, "_search", spy_search)
    assert_same_rows(
        near_duplicate_groups(documents(spark, rows), cell_size=32),
        [(n, 197, 0) for n in range(400)],
    )
    assert len(search_input_sizes) == 1 and search_input_sizes[0] <= 2 * len(rows)


def test_job_matches_brute_force(spark, sample_folder, sample_rows):
    assert_same_rows(
        queries.near_duplicate_components(spark, sample_folder),
        groups(sample_rows, 4, 85),
    )


def test_rejects_zero_similarity_threshold(spark):
    with pytest.raises(ValueError, match="similarity"):
        near_duplicate_groups(documents(spark, []), similarity=0)

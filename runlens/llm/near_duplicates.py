"""Group near-duplicate documents with an exact Jaccard self-join on word shingles.

Documents with identical shingle sets form one *node*. Meeting the similarity threshold is a T-occurrence
problem: a match must appear in at least T of a node's posting lists. The join narrows the candidates in steps,
none of which can lose a link.

1. Prune nodes with too many corpus-unique shingles to reach T. This eliminates most of a corpus.
2. Compute posting list lengths for the remaining nodes. With the T - 1 longest excluded, two linked nodes must
   share one of their *short lists* (prefix filtering).
3. Partition nodes into *cells* of bounded size by their short lists. Each task builds one cell's inverted index
   and searches it with DivideSkip, starting with the cell's own nodes.
4. If a short list still spans several cells and components, its nodes probe those cells as queries.

Grouping only searches for links that merge two components, so a group of a million near-duplicates costs about
a million searches rather than a quadratic number. Only ``count_links`` has to find every link.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from runlens.functions.sql import exprs
from runlens.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    group_sums,
    concat_ranges,
    releasing_memory,
    run_offsets,
    mix64,
    slice_batches,
)
from runlens.llm.components import connected_components, relabel_components
from runlens.llm.divide_skip import InvertedIndex
from runlens.llm.lone_keys import KeyOccurrences, find_unique_key_positions
from runlens.llm.words import Words, hash_windows
from runlens.operators.salting import broadcast_if_small, join_lookup_table
from runlens.sources.workspace import stage

_ROW_KEY = "xxhash64(doc_id, text)"
# A node with more shingles than this counts as proportionally more than one node towards a cell's capacity.
_SHINGLES_PER_LOAD_UNIT = 4096
_NODE_LOAD = f"greatest(size / {_SHINGLES_PER_LOAD_UNIT}, 1)"
# Broadcast the lengths of at most this many of the longest posting lists, to keep hot shingles out of the shuffle.
_MAX_BROADCAST_LISTS = 100_000


class _SimilarityJoin(NamedTuple):
    """The input ``rows`` with their nodes, and the shingle ``sets`` and cells of the candidate ``nodes``."""

    rows: DataFrame
    sets: DataFrame
    nodes: DataFrame
    threshold: Fraction


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    cell_size: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    A text's shingle set contains its distinct n-grams of ``shingle_words`` words, with A-Z lowercased; a shorter
    text is a single shingle. Two rows are linked if the Jaccard index of their sets is at least ``similarity``,
    and ``component_id`` is the smallest id in the connected component. Shingles and sets are compared by 64-bit
    fingerprints. ``cell_size``, the number of nodes that a task indexes at once, does not affect the result.

    A text that is null or has no words has an empty set and no links. Rows are linked by text only, so ids may be
    duplicated or null; a group with only null ids has a null ``component_id``. Other columns are ignored.
    """
    rows = _assign_components(
        _prepare_similarity_join(docs, shingle_words, similarity, cell_size), cell_size
    )
    groups = (
        rows.filter("size > 0")
        .groupBy("component")
        .agg(*exprs("min(doc_id) AS first_id", "count(*) AS members"))
    )
    labelled = join_lookup_table(
        rows, stage(groups.filter("members > 1")), ["component"], "row_key", "left"
    )
    return labelled.selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(first_id, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    cell_size: int = 256,
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest ``doc_id`` in each of the ``near_duplicate_groups``.

    All columns are preserved. Null ids sort last, and a hash of the text breaks ties. Rows with the same id and
    text are reduced to one.
    """
    rows = _assign_components(
        _prepare_similarity_join(docs, shingle_words, similarity, cell_size), cell_size
    )
    rows = rows.withColumn("component", F.expr("if(size > 0, component, row_key)"))
    copy_counts = rows.groupBy("component", "doc_id", "row_key").count()
    canonical_expr = "min(struct(doc_id IS NULL, doc_id, row_key)).row_key AS keeper"
    groups = stage(
        copy_counts.groupBy("component")
        .agg(*exprs(canonical_expr, "sum(count) AS members"))
        .filter("members > 1")
    )
    duplicates = join_lookup_table(
        copy_counts, groups, ["component"], "row_key"
    ).filter("row_key != keeper OR count > 1")
    duplicates = stage(
        duplicates.selectExpr("row_key", "row_key = keeper AS stays_once")
    )

    keyed_docs = docs.selectExpr(f"{_ROW_KEY} AS row_key", "struct(*) AS doc")
    deduplicated = keyed_docs.join(
        broadcast_if_small(duplicates), "row_key", "left_anti"
    )
    canonical_duplicates = duplicates.filter("stays_once")
    if not canonical_duplicates.isEmpty():
        deduplicated = deduplicated.union(
            keyed_docs.join(
                broadcast_if_small(canonical_duplicates), "row_key", "left_semi"
            ).dropDuplicates(["row_key"])
        )
    return deduplicated.select("doc.*")


def count_links(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    cell_size: int = 256,
) -> DataFrame:
    """Return ``doc_id`` and ``n_links``, the number of other rows that each row is directly linked to.

    Links and edge cases are handled as in ``near_duplicate_groups``. Pairs are counted within the task that finds
    them and never shuffled, but the runtime grows with the number of links between distinct sets.
    """
    rows, sets, nodes, threshold = _prepare_similarity_join(
        docs, shingle_words, similarity, cell_size
    )
    copy_counts = stage(
        rows.filter("size > 0").groupBy("node").agg(F.count("*").alias("copies"))
    )
    nodes = stage(nodes.withColumn("component", F.col("cell")))
    indexed_nodes, probes = _salt_probes(
        nodes, stage(_find_pending_probes(nodes, threshold)), cell_size
    )
    self_join_nodes = nodes.withColumn("lane", F.lit(-1))
    cells = _group_by_cell(
        indexed_nodes.unionByName(self_join_nodes),
        probes,
        sets.join(copy_counts, "node"),
    )
    link_counts = cells.applyInArrow(
        lambda cell: _count_cell_links(cell, threshold), "node bigint, partners bigint"
    )
    totals = (
        link_counts.union(copy_counts.selectExpr("node", "copies - 1"))
        .groupBy("node")
        .sum("partners")
    )
    rows_with_counts = join_lookup_table(
        rows,
        stage(totals.toDF("node", "n_links").filter("n_links > 0")),
        ["node"],
        "row_key",
        "left",
    )
    return rows_with_counts.selectExpr("doc_id", "coalesce(n_links, 0) AS n_links")


def shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted shingle sets of ``texts`` as one flat array, the set offsets, and each set's node id."""
    words = Words.of(pc.ascii_lower(texts))
    hashes, counts = words.hashes(), words.counts
    is_short = (counts > 0) & (counts < shingle_words)
    sizes = np.maximum(counts - shingle_words + 1, 0)
    shingles = hash_windows(hashes, shingle_words)[words.window_starts(shingle_words)]

    short_text_hashes = hashes[
        concat_ranges(words.bounds[:-1][is_short], counts[is_short])
    ]
    positional_hashes = mix64(
        short_text_hashes
        + concat_ranges(1, counts[is_short]).view(np.uint64) * GOLDEN_GAMMA
    )
    short_text_shingles = group_sums(
        positional_hashes, sizes_to_offsets(counts[is_short])
    )
    shingles = np.insert(
        shingles, sizes_to_offsets(sizes)[:-1][is_short], short_text_shingles
    ).view(np.int64)

    offsets = sizes_to_offsets(sizes + is_short)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        shingles[start:end].sort()
    distinct_indices = run_offsets(
        shingles, np.repeat(np.arange(len(counts)), np.diff(offsets))
    )[:-1]
    shingles = shingles[distinct_indices]
    offsets = np.searchsorted(distinct_indices, offsets)
    return shingles, offsets, group_sums(shingles, offsets)


def _prepare_similarity_join(
    docs: DataFrame, shingle_words: int, similarity: float, cell_size: int
) -> _SimilarityJoin:
    if shingle_words < 1 or cell_size < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "shingle_words and cell_size must be positive, and similarity above 0 and at most 1"
        )
    threshold = Fraction(similarity).limit_denominator(1_000_000)
    texts = docs.selectExpr("CAST(doc_id AS bigint)", f"{_ROW_KEY} AS row_key", "text")
    rows = stage(
        _shingle_texts(texts, shingle_words, "doc_id", "row_key", "node", "size")
    )

    candidate_keys = stage(_find_candidate_rows(texts, rows, shingle_words, threshold))
    candidate_texts = texts.join(
        broadcast_if_small(candidate_keys), "row_key", "left_semi"
    )
    sets = stage(
        _shingle_texts(
            candidate_texts.dropDuplicates(["row_key"]),
            shingle_words,
            "node",
            "size",
            "shingles",
        )
    )
    return _SimilarityJoin(
        rows,
        sets,
        _assign_cells(stage(_select_short_posting_lists(sets, threshold)), cell_size),
        threshold,
    )


def _assign_components(join: _SimilarityJoin, cell_size: int) -> DataFrame:
    """Return ``doc_id``, ``row_key``, the shingle set's ``size`` and a ``component`` label for each input row."""
    rows, sets, nodes, threshold = join
    # The cells of one anchor form a tree. Probing the parent cell connects a large group in linear time.
    parent_probes = nodes.filter("part > 0").withColumn(
        "cell", F.expr("xxhash64(anchor, part div 2)")
    )
    nodes = stage(
        relabel_components(
            nodes, connected_components(_search(nodes, parent_probes, sets, threshold))
        )
    )
    probes = stage(_find_pending_probes(nodes, threshold))
    if not probes.isEmpty():
        indexed_nodes, probes = _salt_probes(nodes, probes, cell_size)
        nodes = relabel_components(
            nodes, connected_components(_search(indexed_nodes, probes, sets, threshold))
        )
    labelled = rows.withColumnRenamed("node", "component")
    return relabel_components(
        labelled,
        stage(nodes.select("node", "component").filter("node != component")),
        "row_key",
    )


def _shingle_texts(texts: DataFrame, shingle_words: int, *columns: str) -> DataFrame:
    """Shingle ``texts``, returning ``columns`` from ``doc_id``, ``row_key``, ``node``, ``size`` and ``shingles``."""

    @releasing_memory
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            shingles, offsets, nodes = shingle_sets(batch["text"], shingle_words)
            sets = pa.ListArray.from_arrays(offsets.astype(np.int32), shingles)
            computed = {"node": nodes, "size": np.diff(offsets), "shingles": sets}
            yield pa.record_batch(
                {
                    name: computed[name] if name in computed else batch[name]
                    for name in columns
                }
            )

    schema_fields = (
        f"{name} {'array<bigint>' if name == 'shingles' else 'bigint'}"
        for name in columns
    )
    return texts.mapInArrow(shingle_batches, ", ".join(schema_fields))


def _min_overlap_expr(threshold: Fraction) -> str:
    """Return SQL for T, the minimum number of shingles that a node must share with any match."""
    return f"((size * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator})"


def _find_candidate_rows(
    texts: DataFrame, rows: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return one ``row_key`` for each node that may share enough shingles to have a match.

    Pruning only needs a lower bound on a node's corpus-unique shingles. Counting only even fingerprints halves
    the shuffle; nodes that pass this filter are checked in full by the next step.
    """

    def extract_even_shingles(batch: pa.RecordBatch) -> KeyOccurrences:
        shingles, offsets, nodes = shingle_sets(batch["text"], shingle_words)
        is_first = np.zeros(len(nodes), bool)
        is_first[np.unique(nodes, return_index=True)[1]] = True
        mask = np.repeat(is_first, np.diff(offsets)) & (shingles & 1 == 0)
        keys = shingles[mask].view(np.uint64)
        return KeyOccurrences(
            keys,
            keys,
            np.repeat(nodes, np.diff(offsets))[mask],
            np.zeros(len(keys), np.int64),
        )

    total_shingles = rows.selectExpr("coalesce(sum(size), 0)").first()[0]
    unique_shingles = find_unique_key_positions(
        texts.select("text"),
        extract_even_shingles,
        total_shingles // 2,
        np.uint32,
        once_per_owner=True,
    )
    nodes = (
        rows.filter("size > 0")
        .groupBy("node")
        .agg(*exprs("min(size) AS size", "min(row_key) AS row_key"))
    )
    nodes_with_counts = nodes.join(
        unique_shingles.selectExpr(
            "owner AS node", "octet_length(places) div 8 AS lone"
        ),
        "node",
        "left",
    )
    return nodes_with_counts.filter(
        f"size - coalesce(lone, 0) >= {_min_overlap_expr(threshold)}"
    ).select("row_key")


def _select_short_posting_lists(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``size``, ``shared``, ``short_lists`` and ``anchor`` for nodes with at least T shared shingles.

    Posting lists are globally ordered by length and then by shingle. The anchor is the smallest node id in any of
    the short lists, so most members of a group have the same anchor.
    """
    postings = sets.selectExpr("node", "size", "explode(shingles) AS shingle")
    list_stats = postings.groupBy("shingle").agg(
        *exprs("count(*) AS length", "min(node) AS head")
    )
    list_stats = stage(list_stats.filter("length > 1"))
    total_shingles = sets.selectExpr("coalesce(sum(size), 0)").first()[0]
    hot_lists = F.broadcast(
        list_stats.filter(F.col("length") > total_shingles // _MAX_BROADCAST_LISTS)
    )
    postings_with_stats = postings.join(hot_lists, "shingle").union(
        postings.join(hot_lists, "shingle", "left_anti").join(list_stats, "shingle")
    )

    sorted_lists_expr = (
        "sort_array(collect_list(struct(length, shingle, head))) AS lists"
    )
    shared_lists = (
        postings_with_stats.repartition("node")
        .groupBy("node", "size")
        .agg(*exprs("count(*) AS shared", sorted_lists_expr))
    )
    short_lists = shared_lists.filter(
        f"shared >= {_min_overlap_expr(threshold)}"
    ).withColumn(
        "lists",
        F.expr(f"slice(lists, 1, int(shared - {_min_overlap_expr(threshold)} + 1))"),
    )
    return short_lists.selectExpr(
        "node",
        "size",
        "shared",
        "lists.shingle AS short_lists",
        "array_min(lists.head) AS anchor",
    )


def _assign_cells(nodes: DataFrame, cell_size: int) -> DataFrame:
    """Assign each node a ``cell`` (one ``part`` of its anchor's nodes) and an initial singleton ``component``."""
    partitioned = _partition_by_load(nodes, "anchor", cell_size)
    return partitioned.selectExpr(
        "*", "xxhash64(anchor, part) AS cell", "0L AS lane", "node AS component"
    )


def _partition_by_load(nodes: DataFrame, key: str, seats: int) -> DataFrame:
    """Add ``part``, which splits nodes with the same ``key`` into hash partitions of about ``seats`` load units."""
    oversized_keys = (
        nodes.groupBy(key)
        .agg(F.expr(f"ceil(sum({_NODE_LOAD}) / {seats}) AS parts"))
        .filter("parts > 1")
    )
    nodes_with_counts = join_lookup_table(
        nodes, stage(oversized_keys), [key], "node", "left"
    )
    return nodes_with_counts.selectExpr(
        "* EXCEPT (parts)", f"pmod(xxhash64(node, {key}), coalesce(parts, 1)) AS part"
    )


def _find_pending_probes(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the other cells that each node must probe because they may contain a match in another component.

    For each pair of components, the smaller one probes the larger, so most of a large group is not replicated.
    """
    component_sizes = stage(nodes.groupBy("component").count())
    postings = join_lookup_table(
        nodes, component_sizes, ["component"], "node"
    ).selectExpr(
        "node",
        "size",
        "shared",
        "cell",
        "component",
        "count",
        "explode(short_lists) AS shingle",
    )
    is_unresolved = F.expr(
        "min(component) != max(component) AND min(cell) != max(cell) AS is_open"
    )
    unresolved_lists = stage(
        postings.groupBy("shingle")
        .agg(is_unresolved)
        .filter("is_open")
        .select("shingle")
    )
    postings = join_lookup_table(
        postings, unresolved_lists, ["shingle"], "node"
    ).withColumn("rank", F.struct("count", "component"))

    target_cells = postings.groupBy("shingle", F.col("cell").alias("host"))
    target_cells = stage(
        target_cells.agg(*exprs("max(rank) AS host_rank", "min(size) AS host_size"))
    )
    max_ranks = stage(
        target_cells.groupBy("shingle").agg(F.max("host_rank").alias("highest"))
    )
    probe_postings = join_lookup_table(postings, max_ranks, ["shingle"], "node").filter(
        "rank < highest"
    )
    overlap_num = threshold.numerator
    overlap_denom = threshold.numerator + threshold.denominator
    candidate_filter = f"rank < host_rank AND cell != host AND (size + host_size) * {overlap_num} <= shared * {overlap_denom}"
    probes = join_lookup_table(
        probe_postings, target_cells, ["shingle"], "node"
    ).filter(candidate_filter)
    return probes.selectExpr(
        "node", "size", "shared", "component", "host AS cell"
    ).distinct()


def _salt_probes(
    nodes: DataFrame, visits: DataFrame, cell_size: int
) -> tuple[DataFrame, DataFrame]:
    """Salt each cell's probes (``visits``) into bounded groups, and replicate its nodes per salt value (``lane``)."""
    visits = _partition_by_load(visits, "cell", 2 * cell_size).withColumnRenamed(
        "part", "lane"
    )
    return (
        nodes.drop("lane").join(visits.select("cell", "lane").distinct(), "cell"),
        visits,
    )


def _group_by_cell(hosts: DataFrame, visits: DataFrame, sets: DataFrame) -> GroupedData:
    """Group the shingle sets of the indexed nodes (``hosts``) and probes (``visits``) by cell and salt."""
    columns = "node", "shared", "component", "cell", "lane"
    assignments = hosts.selectExpr(*columns, "false AS is_visitor").union(
        visits.selectExpr(*columns, "true")
    )
    return sets.join(broadcast_if_small(stage(assignments)), "node").groupBy(
        "cell", "lane"
    )


def _search(
    hosts: DataFrame, visits: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Search each salted cell within a task, and return links (``a``, ``b``) between components."""
    cells = _group_by_cell(hosts, visits, sets)
    return cells.applyInArrow(
        lambda cell: _merge_components(cell, threshold), "a bigint, b bigint"
    )


class _Cell:
    """A salted cell and its inverted index. The first ``hosts`` rows are indexed nodes; the rest are probes."""

    def __init__(self, table: pa.Table, threshold: Fraction):
        self.table = table.sort_by([("is_visitor", "ascending"), ("node", "ascending")])
        self.hosts = len(table) - np.count_nonzero(table["is_visitor"].to_numpy())
        self._threshold = threshold
        self._sizes, self._shared = (
            self.table["size"].to_numpy(),
            self.table["shared"].to_numpy(),
        )
        self._sets = np.split(
            pc.list_flatten(self.table["shingles"]).to_numpy(),
            np.cumsum(self._sizes)[:-1],
        )
        self._index = InvertedIndex(self._sets[: self.hosts])

    def partners(self, query: int, candidate_mask: np.ndarray) -> Iterator[int]:
        """Yield the nodes in ``candidate_mask`` that precede and match row ``query``; see ``InvertedIndex.search``."""
        overlap_num = self._threshold.numerator
        overlap_denom = self._threshold.numerator + self._threshold.denominator
        min_overlap = -(
            -(self._sizes[: self.hosts] + self._sizes[query])
            * overlap_num
            // overlap_denom
        )
        candidate_mask &= (
            np.minimum(self._shared[: self.hosts], self._shared[query]) >= min_overlap
        )
        candidate_mask[query:] = False
        return self._index.search(self._sets[query], min_overlap, candidate_mask)


def _merge_components(table: pa.Table, threshold: Fraction) -> pa.Table:
    """Merge the components of matching nodes in a cell, linking each to the smallest label it is merged with."""
    cell = _Cell(table, threshold)
    components = cell.table["component"].to_numpy()
    merged = components.copy()
    for query in range(len(table)):
        candidate_mask = merged[: cell.hosts] != merged[query]
        for match in cell.partners(query, candidate_mask):
            low, high = sorted((merged[query], merged[match]))
            merged[merged == high] = low
            candidate_mask &= merged[: cell.hosts] != low
    changed = components != merged
    return pa.table({"a": components[changed], "b": merged[changed]})


def _count_cell_links(table: pa.Table, threshold: Fraction) -> pa.Table:
    """Count linked rows per node: between probes and indexed nodes, or among indexed nodes if there are no probes."""
    cell = _Cell(table, threshold)
    copy_counts = cell.table["copies"].to_numpy()
    link_counts = np.zeros(len(table), np.int64)
    for query in range(cell.hosts, len(table)) or range(cell.hosts):
        matches = list(cell.partners(query, np.ones(cell.hosts, bool)))
        link_counts[query] += copy_counts[matches].sum()
        link_counts[matches] += copy_counts[query]
    return pa.table({"node": cell.table["node"], "partners": link_counts})

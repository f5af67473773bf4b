"""Profile the types, sizes and values of top-level document keys."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from runlens.functions.json_values import list_size, type_label, value_text
from runlens.functions.sql import exprs
from runlens.operators.documents import (
    flag_non_object_roots,
    filter_usable,
    explode_children,
)
from runlens.operators.ordering import with_row_number, estimate_range_partitions
from runlens.operators.rows import explode_with_first_flag
from runlens.operators.salting import join_lookup_table
from runlens.session import preferring
from runlens.sources.workspace import stage

PAGE_SIZE = 100
# Maximum number of frequent values whose digests are broadcast.
_MAX_COMMON_VALUES = 100_000
# Range partition bounds come from a collected sample of full strings; the default sample is ten times this size.
_RANGE_SAMPLING_SETTINGS = {
    "spark.sql.execution.rangeExchange.sampleSizePerPartition": "10"
}
_PAGE_VALUES_AGG = "array_join(sort_array(collect_list(text)), '; ') AS `values`"


def members(documents: DataFrame) -> DataFrame:
    """Explode documents into one row per top-level key; this is the input to every profile in this module.

    ``type`` is the value's type label. For lists, ``size`` is the length and ``texts`` holds each element as a
    string; other values have size 1 and a single string. Unused columns are pruned and never computed.
    A file without keys keeps one row with a null ``key``, and has a ``reason`` unless it is ``{}``.
    """
    elements = "coalesce(try_cast(child AS array<variant>), IF(child IS NULL, NULL, array(child)))"
    return explode_children(flag_non_object_roots(documents), "doc").selectExpr(
        "file_path",
        "reason",
        "child_key AS key",
        f"{type_label('child')} AS type",
        f"CAST(coalesce({list_size('child')}, 1) AS bigint) AS size",
        f"transform({elements}, element -> {value_text('element')}) AS texts",
    )


def _drop_null_keys(members: DataFrame) -> DataFrame:
    return members.filter("key IS NOT NULL")


def key_types(members: DataFrame) -> DataFrame:
    """Return the type of every key in every file. An explicit null is ``NoneType``; a missing key has no row."""
    return _drop_null_keys(members).select("file_path", "key", "type")


def key_values(members: DataFrame) -> DataFrame:
    """Return one row per value as a string, exploding lists one level deep."""
    # An inner explode would make Catalyst serialize the values twice more for its inferred non-empty filter.
    values = members.selectExpr(
        "file_path", "key", "posexplode_outer(texts) AS (position, value)"
    )
    return values.filter("position IS NOT NULL")


def key_sizes(members: DataFrame) -> DataFrame:
    """Count files by key and size ``n``, with their share of all files containing that key."""
    counts = stage(
        _drop_null_keys(members)
        .groupBy("key", F.col("size").alias("n"))
        .agg(F.expr("count(*) AS files"))
    )
    totals = counts.groupBy("key").agg(F.expr("sum(files) AS total"))
    return counts.join(totals, "key").selectExpr(
        "key", "n", "files", "files / total AS share"
    )


def key_domains(members: DataFrame) -> DataFrame:
    """Return each key's distinct values and their frequencies, numbered in code point order.

    A key that only ever holds empty lists keeps one row, with null value and position.
    """
    value_structs = (
        "transform(IF(size = 0, array(NULL), texts), text -> struct(text AS value))"
    )
    counts = (
        explode_with_first_flag(
            _drop_null_keys(members), ["key"], value_structs, by=["value"]
        )
        .groupBy("key", "value")
        .agg(
            *exprs(
                "count(value) AS occurrences",
                "count_if(is_first AND value IS NOT NULL) AS files",
            )
        )
    )
    numbered = with_row_number(counts, ["key"], [F.asc_nulls_last("value")])
    return numbered.filter("value IS NOT NULL OR position = 1").selectExpr(
        "key",
        "value",
        "IF(value IS NULL, NULL, position) AS position",
        "occurrences",
        "files",
    )


def key_count_profile(members: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return each key's distinct values and its per-file sizes in path order, as paginated delimited strings.

    Both lists grow with the corpus, so they are split across as many rows as needed. ``members`` is scanned
    several times and should be materialized.
    """
    sizes = _drop_null_keys(members).selectExpr("key", "file_path AS text", "size")
    num_size_partitions = estimate_range_partitions(
        sizes.selectExpr(_entry_bytes_sql("text"))
    )
    ordered_sizes = "sort_array(collect_list(struct(position, size))).size"
    sizes_agg = F.expr(
        f"array_join(CAST({ordered_sizes} AS array<string>), ', ') AS counts"
    )
    # Aggregate sizes into pages before the union, or they would fill most range partitions and leave few for the values.
    size_pages = stage(
        _group_by_page(
            _paginate_entries(sizes, page_size, num_size_partitions),
            num_size_partitions,
        ).agg(sizes_agg)
    )

    values, byte_lengths = _values(members)
    entries = _paginate_entries(
        values, page_size, estimate_range_partitions(byte_lengths)
    ).unionByName(size_pages, allowMissingColumns=True)
    pages = _group_by_page(
        entries,
        estimate_range_partitions(
            byte_lengths.union(size_pages.selectExpr(_entry_bytes_sql("counts")))
        ),
    )
    return pages.agg(
        *exprs(
            _PAGE_VALUES_AGG, "array_join(collect_list(counts), '') AS counts_per_run"
        )
    )


def key_avg_profile(members: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return each key's paginated distinct values and its mean size across the files that contain it.

    ``members`` is scanned several times and should be materialized.
    """
    # format_number rounds the exact binary value, whereas round and bround use its decimal representation.
    mean_expr = "CAST(format_number(sum(size) / count(*), '0.00') AS double) AS avg_count_per_run"
    mean_sizes = stage(_drop_null_keys(members).groupBy("key").agg(F.expr(mean_expr)))
    values, byte_lengths = _values(members)
    num_partitions = estimate_range_partitions(byte_lengths)
    pages = _group_by_page(
        _paginate_entries(values, page_size, num_partitions), num_partitions
    ).agg(F.expr(_PAGE_VALUES_AGG))
    return join_lookup_table(pages, mean_sizes, ["key"], "page")


def _entry_bytes_sql(text_col: str) -> str:
    return f"octet_length(key) + coalesce(octet_length({text_col}), 0) AS bytes"


def _values(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each key's string values, with a null for empty lists, and the size of those rows in ``bytes``.

    Frequent values are identified by shuffling their digests and deduplicated by keeping only the row from the
    first file. Rare values may still have duplicates.
    """
    values = _drop_null_keys(members).selectExpr(
        "file_path", "key", "explode_outer(array_distinct(texts)) AS text"
    )
    values = values.selectExpr(
        "*", "coalesce(unhex(sha2(text, 256)), X'') AS digest", _entry_bytes_sql("text")
    )
    digest_aggs = exprs(
        "count(*) AS files", "min(file_path) AS first_file", "max(bytes) AS bytes"
    )
    digest_counts = stage(values.groupBy("key", "digest").agg(*digest_aggs))
    total_rows = digest_counts.selectExpr("coalesce(sum(files), 0)").first()[0]
    is_common = F.col("files") > max(1, total_rows // _MAX_COMMON_VALUES)
    joined = values.join(
        F.broadcast(digest_counts.filter(is_common)), ["key", "digest"], "left"
    )
    num_copies = F.when(is_common, 1).otherwise(F.col("files")).cast("int")
    byte_lengths = digest_counts.select(
        F.explode(F.array_repeat("bytes", num_copies)).alias("bytes")
    )
    return (
        joined.filter("first_file IS NULL OR first_file = file_path").select(
            "key", "text"
        ),
        byte_lengths,
    )


def _paginate_entries(
    entries: DataFrame, page_size: int, num_partitions: int
) -> DataFrame:
    """Deduplicate each key's entries and assign their ``position`` and ``page``, ordered by ``text``.

    A null ``text`` is kept only if it is the key's sole value, so that the key still gets an empty page.
    """
    # A single range shuffle handles both deduplication and sorting.
    order = F.asc_nulls_last("text")
    with preferring(entries.sparkSession, _RANGE_SAMPLING_SETTINGS):
        numbered = with_row_number(
            entries.repartitionByRange(num_partitions, "key", order).distinct(),
            ["key"],
            [order],
        )
    return numbered.filter("text IS NOT NULL OR position = 1").selectExpr(
        "*", f"(position - 1) DIV {page_size} + 1 AS page"
    )


def _group_by_page(entries: DataFrame, num_partitions: int) -> GroupedData:
    """Group entries by key and page. Range partitioning avoids a second shuffle when writing pages in order."""
    return entries.repartitionByRange(num_partitions, "key", "page").groupBy(
        "key", "page"
    )


def document_shapes(members: DataFrame) -> DataFrame:
    """Group files by their sorted ``key:type`` list, to show whether they all share one top-level schema."""
    shapes = (
        filter_usable(members)
        .groupBy("file_path")
        .agg(F.expr("sort_array(collect_list(key || ':' || type)) AS shape"))
    )
    counts = stage(
        shapes.groupBy("shape").agg(
            *exprs("min(file_path) AS first_file_path", "count(*) AS documents")
        )
    )
    total_documents = counts.selectExpr("sum(documents)").scalar()
    return counts.select(
        "first_file_path",
        "shape",
        "documents",
        (F.col("documents") / total_documents).alias("share"),
    )

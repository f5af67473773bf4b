"""Profiles and indexes of the nested paths in documents. ``nodes`` is the output of ``walk``."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.json_values import list_size
from runlens.functions.sql import exprs, quoted
from runlens.operators.documents import parse_documents
from runlens.operators.walk import DEFAULT_DEPTH, walk
from runlens.sources.workspace import estimate_task_count

PROFILE_COLUMNS = ("key_path", "type", "level")
# Approximate size of a document's distinct example rows, including their paths, relative to its JSON text.
_EXAMPLE_BYTES_PER_JSON_BYTE = 3


def with_examples(nodes: DataFrame) -> DataFrame:
    """Add ``example_value``: ``{...}`` for an object, ``[N items]`` for a list, otherwise the full text."""
    list_summary_sql = f"concat('[', {list_size('value')}, ' items]')"
    example_sql = f"CASE type WHEN 'dict' THEN '{{...}}' WHEN 'list' THEN {list_summary_sql} ELSE text END"
    return nodes.selectExpr("* EXCEPT (value, text)", f"{example_sql} AS example_value")


def path_profile(nodes: DataFrame, *by: str) -> DataFrame:
    """Return the distinct paths with their type and level, grouped by the SQL expressions in ``by``."""
    return nodes.selectExpr(*PROFILE_COLUMNS, *by).distinct()


def path_examples(examples: DataFrame, *by: str) -> DataFrame:
    """Return the example values for each path and type from the first file, by ``file_path``, that contains it.

    ``examples`` is the output of ``with_examples``. If ``by`` columns are given, examples are selected per group.
    """
    file_window = Window.partitionBy("key_path", "type", *by).orderBy("file_path")
    # Spark applies the rank filter map-side, before the shuffle.
    first_file_examples = examples.withColumn(
        "rank", F.rank().over(file_window)
    ).filter("rank = 1")
    return first_file_examples.select(
        "key_path", "type", "example_value", *by
    ).distinct()


def build_path_index(
    documents: DataFrame, max_level: int = DEFAULT_DEPTH, json_bytes: int | None = None
) -> DataFrame:
    """Build a per-file index of paths with their occurrence count and minimum example value.

    ``json_bytes`` is the total size of the documents as JSON text and determines the partition count.
    If omitted, it is computed in an extra pass over the data.
    """
    if json_bytes is None:
        json_bytes = documents.selectExpr(
            "coalesce(sum(octet_length(to_json(doc))), 0)"
        ).first()[0]
    num_partitions = estimate_task_count(
        documents.sparkSession, _EXAMPLE_BYTES_PER_JSON_BYTE * json_bytes
    )
    # Parsed documents are much smaller than their exploded rows, so do the only shuffle before the walk.
    nodes = walk(
        documents.select("file_path", "doc").repartition(num_partitions, "file_path"),
        max_level,
    )
    group_cols = ("file_path", *PROFILE_COLUMNS)
    # min() on strings requires a sort; pre-aggregating duplicate examples cuts its input to a third of the rows.
    counts = with_examples(nodes).groupBy(*group_cols, "example_value").count()
    return counts.groupBy(*group_cols).agg(
        *exprs("sum(count) AS occurrences", "min(example_value) AS example_value")
    )


def merge_profiles(*profiles: DataFrame) -> DataFrame:
    """Union profiles that have the same columns, then deduplicate and sort by all columns."""
    return (
        reduce(DataFrame.unionByName, profiles).distinct().orderBy(*profiles[0].columns)
    )


def build_monthly_profiles(nodes: DataFrame) -> DataFrame:
    """Build one path profile for each UTC ``month`` of ``landed_at``."""
    utc_date_sql = (
        "date_from_unix_date(CAST(floor(unix_seconds(landed_at) / 86400) AS int))"
    )
    profiles = path_profile(nodes, f"trunc({utc_date_sql}, 'month') AS start")
    return profiles.selectExpr(
        *PROFILE_COLUMNS, "date_format(start, 'yyyy-MM') AS month"
    )


def path_catalog(monthly_profiles: DataFrame) -> DataFrame:
    """Merge monthly profiles into a catalog with each path's month count and first and last month seen."""
    return monthly_profiles.groupBy(*PROFILE_COLUMNS).agg(
        *exprs(
            "count(DISTINCT month) AS months",
            "min(month) AS first_month",
            "max(month) AS last_month",
        )
    )


def json_column_profile(
    df: DataFrame, column: str, max_level: int = DEFAULT_DEPTH
) -> DataFrame:
    """Profile a JSON string column in any DataFrame, skipping rows that are not strictly valid JSON.

    Returns the row count, occurrence count and distinct value count (null for containers) for each path,
    type and level. Duplicate JSON strings are grouped and counted first, so each is parsed only once.
    """
    json_counts = df.groupBy(F.col(quoted(column)).alias("json")).agg(
        F.expr("count(*) AS copies")
    )
    documents = parse_documents(json_counts, "json").selectExpr(
        "unhex(sha2(json, 256)) AS digest", "copies", "doc"
    )
    return (
        walk(documents, max_level)
        .groupingSets(
            [[*PROFILE_COLUMNS, "digest"], [*PROFILE_COLUMNS, "text"]],
            *PROFILE_COLUMNS,
            "digest",
            "text",
        )
        .agg(*exprs("max(copies) AS copies", "sum(copies) AS occurrences"))
        .groupBy(*PROFILE_COLUMNS)
        .agg(
            *exprs(
                "sum(copies) FILTER (WHERE digest IS NOT NULL) AS n_rows",
                "sum(occurrences) FILTER (WHERE digest IS NOT NULL) AS occurrences",
                "nullif(count(text), 0) AS distinct_values",
            )
        )
    )

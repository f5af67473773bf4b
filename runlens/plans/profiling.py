"""Jobs that profile the structure of raw files. ``source`` is any input accepted by ``read_files``.

Jobs with a ``strict`` option write a CSV report and list unusable files in ``unusable_files/<job>``.
In strict mode, an unusable file raises ``UnusableFileError`` instead and no output is written.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from runlens import schema
from runlens.operators import (
    documents,
    inference,
    keys,
    path_quality,
    path_values,
    paths,
    summaries,
    unnesting,
)
from runlens.operators.walk import DEFAULT_DEPTH, walk
from runlens.session import SMALL_ARROW_BATCH_SETTINGS, preferring
from runlens.sources.sinks import read_csv, run_concurrently, write_csv, write_table
from runlens.sources.tables import FileSource, read_files, read_table, table_path
from runlens.sources.workspace import new_scratch_path, stage

__all__ = [
    "approx_frequent_values",
    "approx_path_cardinality",
    "document_shapes",
    "first_file_structure",
    "identifier_catalog",
    "json_column_profile",
    "key_avg_profile",
    "key_count_profile",
    "key_domains",
    "key_sizes",
    "key_types",
    "key_values",
    "merge_path_profiles",
    "path_coverage",
    "path_examples",
    "path_outline",
    "path_profile",
    "path_relationships",
    "path_type_conflicts",
    "path_value_ranges",
    "sample_documents",
    "schema_drift",
    "schema_violations",
    "strict_parse_gate",
    "suggest_schema",
    "unnest_to_tables",
    "walk_paths",
]

OUTLINE_DEPTH = 3
_MAX_TABLES_PER_BATCH = 32
_UNNEST_SETTINGS = {
    **SMALL_ARROW_BATCH_SETTINGS,
    # Use small partitions: runs compress more than 10x, and straggler tasks would leave most cores idle.
    "spark.sql.files.maxPartitionBytes": "16m",
    # One open writer per table avoids a sort in each task. Each writer buffers one row group.
    "spark.sql.maxConcurrentOutputFileWriters": "64",
    "parquet.block.size": str(16 * 1024 * 1024),
}
# The JVM does not JIT-compile methods above this size, such as one that populates every column of a wide table.
_CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def read_documents(spark: SparkSession, source: FileSource) -> DataFrame:
    """Return each run file in ``source`` with its parsed ``doc`` or the ``reason`` parsing failed."""
    files = read_files(spark, source).filter(documents.is_run_file())
    return documents.parse_documents(files).drop("raw_bytes")


def _write_report(
    name: str,
    unnested_df: DataFrame,
    summarize: Callable[[DataFrame], DataFrame],
    order_by: Sequence[str],
    output: str | None,
    strict: bool,
) -> DataFrame:
    """Parse the files once, then write the report and the list of unusable files from the same staged rows.

    Returns the report read back from CSV to avoid recomputation. The report contains no nulls.
    """
    spark = unnested_df.sparkSession
    output = output or new_scratch_path(spark)
    staged_df = stage(unnested_df)
    if strict:
        documents.fail_on_unusable(staged_df)
    report = summarize(documents.filter_usable(staged_df))
    run_concurrently(
        spark,
        lambda: write_csv(report, f"{output}/{name}", order_by),
        lambda: write_csv(
            documents.unusable(staged_df),
            f"{output}/unusable_files/{name}",
            ["file_path"],
        ),
    )
    return read_csv(spark, f"{output}/{name}", report.schema).fillna("")


def _members(spark: SparkSession, source: FileSource, *columns: str) -> DataFrame:
    return keys.members(read_documents(spark, source)).select(
        "file_path", "reason", "key", *columns
    )


def key_types(
    spark: SparkSession,
    source: FileSource,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """List the type of every top-level key in every file."""
    return _write_report(
        "key_types", _members(spark, source, "type"), keys.key_types, [], output, strict
    )


def key_count_profile(
    spark: SparkSession,
    source: FileSource,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write a paginated report of each top-level key's distinct values and its size in every file."""
    members = _members(spark, source, "size", "texts")
    return _write_report(
        "key_count_profile",
        members,
        keys.key_count_profile,
        ["key", "page"],
        output,
        strict,
    )


def key_avg_profile(
    spark: SparkSession,
    source: FileSource,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Report each top-level key's distinct values (paginated) and its mean size."""
    members = _members(spark, source, "size", "texts")
    return _write_report(
        "key_avg_profile",
        members,
        keys.key_avg_profile,
        ["key", "page"],
        output,
        strict,
    )


def key_values(spark: SparkSession, source: FileSource) -> DataFrame:
    """Unnest every top-level value of every file into rows of text."""
    return keys.key_values(_members(spark, source, "texts"))


def key_sizes(spark: SparkSession, source: FileSource) -> DataFrame:
    """Compute the size distribution of each top-level key across files."""
    return keys.key_sizes(_members(spark, source, "size"))


def key_domains(spark: SparkSession, source: FileSource) -> DataFrame:
    """List the distinct values of each top-level key with their frequencies."""
    return keys.key_domains(_members(spark, source, "size", "texts"))


def document_shapes(spark: SparkSession, source: FileSource) -> DataFrame:
    """Group the files by their top-level keys and types."""
    return keys.document_shapes(_members(spark, source, "type"))


def strict_parse_gate(
    spark: SparkSession, source: FileSource, strict: bool = False
) -> DataFrame:
    """Report which directories would fail strict profiling, and on which file. With ``strict``, raise instead."""
    parse_results = documents.flag_non_object_roots(
        read_documents(spark, source)
    ).select("file_path", "reason")
    if strict:
        parse_results = stage(parse_results)
        documents.fail_on_unusable(parse_results)
    return documents.summarize_unusable_by_folder(parse_results)


def path_outline(
    spark: SparkSession,
    source: FileSource,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Profile the first three nesting levels of all files, using the first element of each array."""
    return _write_path_report(
        "path_outline", read_documents(spark, source), OUTLINE_DEPTH, output, strict
    )


def path_profile(
    spark: SparkSession,
    source: FileSource,
    output: str | None = None,
    depth: int = DEFAULT_DEPTH,
    strict: bool = False,
) -> DataFrame:
    """Profile the nested paths of all files down to ``depth``, using the first element of each array."""
    return _write_path_report(
        "path_profile", read_documents(spark, source), depth, output, strict
    )


def _write_path_report(
    name: str, parsed_files: DataFrame, depth: int, output: str | None, strict: bool
) -> DataFrame:
    nodes = walk(parsed_files, depth, "first", with_root=True)
    # Keep file_path only for unusable files, so all other rows are deduplicated across files before staging.
    profile = paths.path_profile(
        nodes, "IF(reason IS NULL, NULL, file_path) AS file_path", "reason"
    )

    def summarize(df: DataFrame) -> DataFrame:
        return df.filter("level > 0").select(*paths.PROFILE_COLUMNS)

    return _write_report(
        name, profile, summarize, paths.PROFILE_COLUMNS, output, strict
    )


def path_examples(
    spark: SparkSession,
    source: FileSource,
    output: str | None = None,
    depth: int = DEFAULT_DEPTH,
    strict: bool = False,
) -> DataFrame:
    """Report an example value for every path and type, using the first element of each array."""
    nodes = paths.with_examples(
        walk(read_documents(spark, source), depth, "first", with_root=True)
    )
    # Keep file_path only for unusable files, so all other rows are aggregated into examples before staging.
    flagged_nodes = nodes.selectExpr(
        "*",
        "level = 0 AS is_root",
        "IF(reason IS NULL, NULL, file_path) AS unusable_path",
    )
    examples = paths.path_examples(flagged_nodes, "is_root", "unusable_path", "reason")
    columns = ["key_path", "type", "example_value"]

    def summarize(df: DataFrame) -> DataFrame:
        return df.filter("NOT is_root").select(*columns)

    report_input = examples.withColumnRenamed("unusable_path", "file_path")
    return _write_report(
        "path_examples", report_input, summarize, columns, output, strict
    )


def first_file_structure(
    spark: SparkSession, source: FileSource, depth: int = DEFAULT_DEPTH
) -> DataFrame:
    """Return the JSON paths and example values of the first parseable file in file path order."""

    def read_usable_documents(files: DataFrame) -> DataFrame:
        return documents.filter_usable(read_documents(spark, files)).select(
            "file_path", "doc"
        )

    first_document = summaries.preview_files(
        read_files(spark, source), read_usable_documents, n=1
    )
    examples = paths.with_examples(walk(first_document, depth, "first"))
    return examples.select(
        "file_path", *paths.PROFILE_COLUMNS, "example_value"
    ).distinct()


def sample_documents(
    spark: SparkSession, source: FileSource, per_version: int = 5
) -> DataFrame:
    """Draw a deterministic sample of files, stratified by schema version."""
    version_field = {"schema_version": ("$.schema_version", LongType())}
    versioned_df = documents.project_fields(
        documents.filter_usable(read_documents(spark, source)), version_field
    )
    return summaries.stratified_sample(versioned_df, "schema_version", per_version)


def merge_path_profiles(
    spark: SparkSession, source: FileSource, output: str | None = None
) -> DataFrame:
    """Write path profiles partitioned by ingestion month, and merge all stored months into ``path_catalog``.

    Only partitions for the months in ``source`` are overwritten, so a new month can be loaded incrementally.
    """
    output = output or new_scratch_path(spark)
    monthly_profiles = paths.build_monthly_profiles(
        walk(read_documents(spark, source), arrays="first")
    )
    all_profiles = write_table(
        monthly_profiles,
        f"{output}/monthly_profiles",
        partition_by="month",
        keep_other_partitions=True,
    )
    catalog = paths.path_catalog(all_profiles)
    write_csv(catalog, f"{output}/path_catalog", paths.PROFILE_COLUMNS)
    return catalog


def json_column_profile(
    spark: SparkSession, source: str, table: str = "events", column: str = "props"
) -> DataFrame:
    """Profile a JSON string column in any table of a data directory."""
    return paths.json_column_profile(read_table(spark, source, table), column)


def walk_paths(
    spark: SparkSession, source: FileSource, depth: int = DEFAULT_DEPTH
) -> DataFrame:
    """Index each file's paths across all array elements, including fields that only appear on later floors."""
    files = read_files(spark, source)
    json_bytes = (
        files.filter(documents.is_run_file())
        .selectExpr("coalesce(sum(octet_length(raw_bytes)), 0)")
        .first()[0]
    )
    return paths.build_path_index(read_documents(spark, files), depth, json_bytes)


def path_coverage(spark: SparkSession, source: FileSource) -> DataFrame:
    """Measure how many files have each path, and what the first-element profile misses."""
    return path_quality.path_coverage(read_documents(spark, source))


def path_type_conflicts(spark: SparkSession, source: FileSource) -> DataFrame:
    """Find the paths whose values have conflicting types."""
    return path_quality.path_type_conflicts(walk(read_documents(spark, source)))


def schema_drift(spark: SparkSession, source: FileSource) -> DataFrame:
    """Report additions and removals between consecutive schema versions."""
    return path_quality.schema_drift(read_documents(spark, source))


def schema_violations(spark: SparkSession, source: FileSource) -> DataFrame:
    """Validate every file against the declared run schema."""
    return path_quality.schema_violations(read_documents(spark, source), schema.RUN)


def suggest_schema(
    spark: SparkSession, source: FileSource, min_share: float = 0.02
) -> DataFrame:
    """Infer a DDL column definition for each common top-level key, for use with ``extract_fields``."""
    return inference.suggest_schema(read_documents(spark, source), min_share)


def unnest_to_tables(
    spark: SparkSession, source: FileSource, output: str | None = None
) -> DataFrame:
    """Normalize the files into flat ``tables``, one for the roots and one per array path, and return all rows.

    The join keys are ``file_path``, ``pointer`` and ``parent_pointer``, and each scalar has a typed column.
    ``catalog`` maps each table and column to its source path and keys, and ``unusable_files`` lists the files
    that could not be parsed as documents.
    """
    output = output or new_scratch_path(spark)
    unnested_df = unnesting.unnest_documents(
        read_files(spark, source).filter(documents.is_run_file())
    )
    with preferring(spark, _UNNEST_SETTINGS):
        staged_df = write_table(
            unnested_df, new_scratch_path(spark), partition_by="table_key"
        )
    valid_df = staged_df.filter("table_key IS NOT NULL")
    write_table(
        staged_df.filter("table_key IS NULL").select("file_path"),
        table_path(output, "unusable_files"),
    )
    catalog = write_table(
        unnesting.build_column_catalog(valid_df), table_path(output, "catalog")
    )

    def write_flat_table(table: str, path: str, columns: list[Row]) -> None:
        typed_columns = (
            F.try_element_at("cells", F.lit(cell)).cast(data_type).alias(name)
            for name, cell, data_type in columns
        )
        flat_df = valid_df.filter(F.col("table_key") == unnesting.digest(path)).select(
            *unnesting.ROW_COLUMNS, *typed_columns
        )
        write_table(flat_df.drop("table_path"), table_path(f"{output}/tables", table))

    table_schemas = catalog.groupBy("table", "table_path").agg(
        F.expr(
            "sort_array(collect_list(struct(column, cell, data_type)) FILTER (WHERE cell IS NOT NULL))"
        )
    )
    with preferring(spark, _CODEGEN_SETTINGS):
        for batch in batched(table_schemas.toLocalIterator(), _MAX_TABLES_PER_BATCH):
            run_concurrently(
                spark,
                *(partial(write_flat_table, *table_schema) for table_schema in batch),
            )
    return valid_df.select(*unnesting.ROW_COLUMNS)


def path_value_ranges(spark: SparkSession, source: FileSource) -> DataFrame:
    """Compute the range and mean of the numeric values and sizes at every path."""
    return path_values.path_value_ranges(walk(read_documents(spark, source)))


def identifier_catalog(spark: SparkSession, source: FileSource) -> DataFrame:
    """Catalog the game's entities by collecting every ``NAMESPACE.NAME`` identifier in the files."""
    return path_values.identifier_catalog(walk(read_documents(spark, source)))


def path_relationships(spark: SparkSession, source: FileSource) -> DataFrame:
    """Infer relationships between entities from paths with overlapping string values."""
    return path_values.path_relationships(walk(read_documents(spark, source)))


def approx_path_cardinality(spark: SparkSession, source: FileSource) -> DataFrame:
    """Estimate the number of distinct values at every path."""
    return path_values.approx_path_cardinality(walk(read_documents(spark, source)))


def approx_frequent_values(spark: SparkSession, source: FileSource) -> DataFrame:
    """Find each path's heavy hitters (values with at least 5% frequency), regardless of its cardinality."""
    return path_values.approx_frequent_values(walk(read_documents(spark, source)))

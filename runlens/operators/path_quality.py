"""Data quality checks for documents: path coverage, type conflicts, schema drift and schema violations."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructType,
)

from runlens.functions.json_values import as_bigint, is_dict, is_list
from runlens.functions.sql import exprs
from runlens.operators.documents import project_fields, filter_usable
from runlens.operators.ordering import with_row_number
from runlens.operators.walk import walk, walk_unbounded
from runlens.sources.workspace import stage

_TYPE_LABELS = {
    StructType: "dict",
    ArrayType: "list",
    StringType: "str",
    LongType: "int",
    BooleanType: "bool",
}


def path_coverage(documents: DataFrame) -> DataFrame:
    """Count the documents that contain each path, at any depth and in any list element.

    ``documents_first`` counts the documents in which the quick profile would find the path. That profile
    reads only the first element of each list and stops at the default depth.
    """
    nodes = walk_unbounded(
        filter_usable(documents).select("file_path", "doc"), with_root=True
    )
    # Count root nodes under a null path to get the total document count in the same pass.
    per_file = nodes.groupBy(
        "file_path", F.expr("IF(level = 0, NULL, key_path) AS key_path")
    ).agg(
        *exprs(
            "count(*) AS occurrences",
            "count_if(type = 'NoneType') AS nulls",
            "max(level) AS max_level",
            "bool_or(via_first) AS via_first",
        )
    )
    per_path = stage(
        per_file.groupBy("key_path").agg(
            *exprs(
                "count(*) AS documents",
                "sum(occurrences) AS occurrences",
                "sum(nulls) AS null_occurrences",
                "max(max_level) AS max_level",
                "count_if(via_first) AS documents_first",
            )
        )
    )
    total_documents = per_path.filter("key_path IS NULL").select("documents").scalar()
    return per_path.filter("key_path IS NOT NULL").select(
        "key_path",
        "documents",
        (F.col("documents") / total_documents).alias("coverage"),
        "occurrences",
        "null_occurrences",
        "max_level",
        "documents_first",
    )


def path_type_conflicts(nodes: DataFrame) -> DataFrame:
    """Find paths whose non-null values have more than one type, with an example file for each type."""
    per_file = (
        nodes.filter("type != 'NoneType'")
        .groupBy("file_path", "key_path", "type")
        .count()
    )
    per_type = per_file.groupBy("key_path", "type").agg(
        *exprs(
            "sum(count) AS occurrences",
            "count(*) AS documents",
            "min(file_path) AS first_file_path",
        )
    )
    ranked = per_type.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY key_path ORDER BY occurrences DESC, type) = 1 AS is_dominant",
        "count(*) OVER (PARTITION BY key_path) AS types",
    )
    return ranked.filter("types > 1").drop("types")


def schema_drift(documents: DataFrame) -> DataFrame:
    """Find the (path, type) pairs ``added`` or ``removed`` between consecutive ``schema_version`` values.

    The ``documents`` and ``share`` columns refer to the version that contains the pair. Explicit nulls do not
    count as a type.
    """
    versioned = project_fields(
        documents.select("file_path", "doc"),
        {"version": ("$.schema_version", LongType())},
    )
    nodes = walk(versioned.filter("version IS NOT NULL"), with_root=True).filter(
        "type != 'NoneType'"
    )
    # Count root nodes under a null path to get each version's document count in the same pass.
    path_counts = stage(
        nodes.groupBy(
            "version", F.expr("IF(level = 0, NULL, key_path) AS key_path"), "type"
        ).agg(F.expr("count(DISTINCT file_path) AS documents"))
    )
    version_totals = path_counts.filter("key_path IS NULL").selectExpr(
        "version", "documents AS total"
    )
    versions = with_row_number(version_totals, group=[], order=["version"])
    prev_versions = versions.selectExpr(
        "position + 1 AS position", "version AS previous", "total AS previous_total"
    )
    comparisons = versions.join(prev_versions, "position").selectExpr(
        "version AS schema_version",
        "previous AS previous_version",
        "stack(2, version, total, 'added', previous, previous_total, 'removed') AS (version, total, change)",
    )
    return (
        path_counts.filter("key_path IS NOT NULL")
        .join(comparisons, "version")
        .groupBy("schema_version", "previous_version", "key_path", "type")
        .agg(
            *exprs(
                "count(*) AS sides",
                "max(struct(change, documents, documents / total AS share)) AS only",
            )
        )
        .filter("sides = 1")
        .select("schema_version", "previous_version", "key_path", "type", "only.*")
    )


def schema_violations(documents: DataFrame, schema: StructType) -> DataFrame:
    """Report, by file and path, the values that reading JSON objects with ``schema`` would drop or alter.

    ``problem`` is either ``unknown_key`` or, for non-null values, ``wrong_type``. Children of an invalid
    value are not checked, and missing keys are allowed.
    """
    schema_paths = list(_iter_schema_paths(schema, path="", level=0))

    def is_declared_container(level: int) -> str:
        type_checks = {"dict": is_dict("value"), "list": is_list("value")}
        containers = {
            path: label
            for path, depth, label in schema_paths
            if depth == level and label in type_checks
        }
        conditions = [
            f"key_path = '{path}' AND {type_checks[label]}"
            for path, label in containers.items()
        ]
        return f"({' OR '.join(conditions) or 'false'})"

    # Only declared containers are traversed, so (path, level) is unambiguous even if keys contain dots.
    max_level = max(level for _, level, _ in schema_paths)
    nodes = walk(
        documents.select("file_path", "doc"), max_level, enter=is_declared_container
    )
    is_declared = _matches_paths_sql([(path, level) for path, level, _ in schema_paths])
    when_clauses = " ".join(
        f"WHEN '{label}' THEN {_matches_paths_sql([(path, level) for path, level, dtype in schema_paths if dtype == label])}"
        for label in _TYPE_LABELS.values()
    )
    is_valid = f"""
        CASE type {when_clauses} WHEN 'NoneType' THEN {is_declared} ELSE false END
        AND (type != 'int' OR {as_bigint("value")} IS NOT NULL)"""
    return (
        nodes.filter(f"NOT ({is_valid})")
        .groupBy(
            "file_path",
            "key_path",
            *exprs(
                f"IF({is_declared}, 'wrong_type', 'unknown_key') AS problem",
                "type AS found_type",
            ),
        )
        .agg(F.expr("count(*) AS occurrences"))
    )


def _iter_schema_paths(
    data_type: DataType, path: str, level: int
) -> Iterator[tuple[str, int, str]]:
    """Recursively yield the path, level and type label of every node in a schema."""
    yield path, level, _TYPE_LABELS[type(data_type)]
    if isinstance(data_type, ArrayType):
        yield from _iter_schema_paths(data_type.elementType, f"{path}[]", level + 1)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_schema_paths(
                field.dataType, f"{path}.{field.name}".removeprefix("."), level + 1
            )


def _matches_paths_sql(path_levels: list[tuple[str, int]]) -> str:
    literals = ", ".join(f"'{level}:{path}'" for path, level in path_levels)
    return f"concat(level, ':', key_path) IN ({literals})" if path_levels else "false"

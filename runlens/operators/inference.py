"""Infer a document schema from the most frequent type at each path.

Spark's built-in inference lets a single outlier document widen a number or an entire struct to a string, and
creates a column for every key in any document. This module picks the most frequent type and omits rare keys.
"""

import json
import sys
from collections import defaultdict

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.operators.documents import flag_non_object_roots, filter_usable
from runlens.operators.walk import PathStyle, walk_unbounded
from runlens.sources.workspace import stage

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SCALAR_TYPES = {"int": "bigint", "float": "double", "bool": "boolean"}
# Each path segment is a JSON array, [key] or [] for list elements, so a key cannot be mistaken for two segments.
_JSON_PATH_STYLE = PathStyle(
    member=lambda parent, key: f"concat({parent}, ',', to_json(array({key})))",
    element=lambda parent: f"concat({parent}, ',[]')",
)


def suggest_schema(documents: DataFrame, min_share: float) -> DataFrame:
    """Return one row per common top-level key, with its ``column`` DDL and the ``share`` of its most frequent type.

    A (path, type) pair at any depth is included if it occurs in at least ``min_share`` of the object documents;
    nulls are ignored. Paths with both ints and floats widen to double, and unknown types default to string. Each
    task holds the common paths of only one key at a time, which is all it needs to build that key's DDL.
    """
    objects = filter_usable(flag_non_object_roots(documents)).select("file_path", "doc")
    counts = stage(
        walk_unbounded(objects, with_root=True, style=_JSON_PATH_STYLE)
        .filter("type != 'NoneType'")
        .groupBy("key_path", "type")
        .agg(F.expr("count(DISTINCT file_path) AS documents"))
    )
    total_documents = counts.filter("key_path = ''").select("documents").scalar()
    common_paths = counts.filter(
        (F.col("key_path") != "") & (F.col("documents") >= min_share * total_documents)
    )
    path_segments = F.expr("concat('[', substr(key_path, 2), ']') AS steps")
    type_shares = common_paths.select(
        path_segments, "type", (F.col("documents") / total_documents).alias("share")
    )
    keyed_shares = type_shares.selectExpr(
        "*", "from_json(steps, 'array<array<string>>')[0][0] AS key"
    )
    return keyed_shares.groupBy("key").applyInArrow(
        _build_column_ddl, "key string, column string, share double"
    )


def _build_column_ddl(paths: pa.Table) -> pa.Table:
    """Build the column DDL for one top-level key, expanding nested types depth-first."""
    type_shares = defaultdict(dict)
    child_keys = defaultdict(set)
    for row in paths.sort_by("type").to_pylist():
        path = tuple(map(tuple, json.loads(row["steps"])))
        type_shares[path][row["type"]] = row["share"]
        child_keys[path[:-1]].update(path[-1])

    def quote_identifier(key: str) -> str:
        return "`" + key.replace("`", "``") + "`"

    def expand_type(path: tuple) -> list:
        """Return the DDL fragments for a path's type, with child paths as placeholders for nested types."""
        type_name = max(type_shares[path], key=type_shares[path].get, default="str")
        if type_name == "list":
            return ["array<", (*path, ()), ">"]
        if type_name == "dict" and child_keys[path]:
            fields = [
                part
                for key in sorted(child_keys[path])
                for part in (", ", f"{quote_identifier(key)}: ", (*path, (key,)))
            ]
            return ["struct<", *fields[1:], ">"]
        return [
            _SCALAR_TYPES.get(
                (
                    "float"
                    if type_name == "int" and "float" in type_shares[path]
                    else type_name
                ),
                "string",
            )
        ]

    key = paths["key"][0].as_py()
    ddl_parts = [quote_identifier(key), " "]
    stack = [((key,),)]
    while stack:
        if isinstance(part := stack.pop(), str):
            ddl_parts.append(part)
        else:
            stack += reversed(expand_type(part))
    return pa.table(
        {
            "key": [key],
            "column": ["".join(ddl_parts)],
            "share": [max(type_shares[(key,),].values())],
        }
    )

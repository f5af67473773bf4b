"""Unnest arbitrary JSON documents into one row per nested value.

The traversal chains one generator per level within a single stage, so it needs one scan and no shuffle. Each
step replaces a container's row with rows for its children. Ancestor containers are carried on the first
child's row and emitted once that row reaches a leaf, so every value is emitted exactly once.
"""

from collections.abc import Callable
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame

from runlens.functions.json_values import (
    element_path,
    shallow_variant_type,
    variant_type_label,
    member_path,
    scalar_text,
    type_label,
)
from runlens.functions.sql import flat_map
from runlens.operators.documents import explode_children

DEFAULT_DEPTH = 10

_NODE_ARRAY_TYPE = (
    "array<struct<key_path: string, level: int, type: string, value: variant>>"
)
_IS_MEMBER_OR_FIRST = "(child_key IS NOT NULL OR coalesce(child_index, 0) = 0)"


class PathStyle(NamedTuple):
    """A path format, defined by SQL builders for object member paths and list element paths."""

    member: Callable[[str, str], str]
    element: Callable[[str], str]


DOTTED_PATH_STYLE = PathStyle(member_path, element_path)


def walk(
    documents: DataFrame,
    max_level: int = DEFAULT_DEPTH,
    arrays: Literal["first", "all"] = "all",
    *,
    with_root: bool = False,
    enter: Callable[[int], str] | None = None,
    style: PathStyle = DOTTED_PATH_STYLE,
) -> DataFrame:
    """Explode ``doc`` into one row per nested value, down to ``max_level`` inclusive.

    Adds ``key_path``, ``level``, ``type``, the VARIANT ``value``, its ``text`` (scalars only)
    and ``via_first``, which is true if every list index on the value's path is 0.
    ``arrays="first"`` visits only those values.

    The root has level 0 and is excluded unless ``with_root`` is set, in which case every input row produces at
    least one row, even if ``doc`` is null. ``enter(level)`` returns a SQL predicate on ``key_path`` and ``value``;
    the children of containers that fail it are skipped.
    """
    if arrays not in ("first", "all"):
        raise ValueError(f"arrays must be 'first' or 'all', not {arrays!r}")
    passthrough = [name for name in documents.columns if name != "doc"]
    df = documents.selectExpr(
        *passthrough,
        "'' AS key_path",
        "0 AS level",
        "doc AS value",
        "true AS via_first",
        f"CAST(array() AS {_NODE_ARRAY_TYPE}) AS containers",
    )
    child_path = f"""
        CASE WHEN child IS NULL THEN key_path
             WHEN child_key IS NULL THEN {style.element("key_path")}
             ELSE {style.member("key_path", "child_key")} END AS key_path"""
    for level in range(max_level):
        df = explode_children(
            df,
            f"IF(level = {level} AND {enter(level) if enter else 'true'}, value, NULL)",
        )
        if arrays == "first":
            df = df.filter(_IS_MEMBER_OR_FIRST)
        df = df.selectExpr(*passthrough, child_path, *_DESCEND_EXPRS)

    # Unless the traversal was truncated, a leaf has no children, so schema_of_variant is the fastest type check.
    may_be_truncated = "true" if enter else f"level = {max_level}"
    kind_sql = f"IF({may_be_truncated}, {shallow_variant_type('value')}, schema_of_variant(value)) AS kind"
    leaves = df.selectExpr("*", kind_sql).selectExpr(
        "*", "IF(kind = 'STRING', CAST(value AS string), NULL) AS string"
    )
    leaf = f"struct(key_path, level, {variant_type_label('kind', 'string')} AS type, value)"
    nodes = leaves.selectExpr(
        *passthrough,
        "via_first",
        "string",
        f"inline(concat(containers, array({leaf})))",
    ).selectExpr(
        "* EXCEPT (string)", f"{scalar_text('value', 'type', 'string')} AS text"
    )
    return nodes if with_root else nodes.filter("level > 0")


_DESCEND_EXPRS = (
    "IF(child IS NULL, level, level + 1) AS level",
    "coalesce(child, value) AS value",
    f"via_first AND {_IS_MEMBER_OR_FIRST} AS via_first",
    """CASE WHEN child IS NULL THEN containers
            WHEN child_index > 0 THEN array()
            ELSE concat(containers, array(struct(
                key_path, level, IF(child_key IS NULL, 'list', 'dict') AS type, value))) END AS containers""",
)


def walk_unbounded(
    documents: DataFrame,
    *,
    with_root: bool = False,
    style: PathStyle = DOTTED_PATH_STYLE,
) -> DataFrame:
    """Traverse all elements like ``walk``, but with no depth limit and no ``value`` or ``text`` column.

    A query plan cannot contain a generator for every possible level, so values deeper than ``DEFAULT_DEPTH``
    are expanded within their row. This is slower per value, but few documents are nested that deeply.
    ``via_first`` is false for those values.
    """
    passthrough = [name for name in documents.columns if name != "doc"]
    is_truncated = f"level = {DEFAULT_DEPTH} AND type IN ('dict', 'list')"
    nodes = walk(documents, with_root=with_root, style=style).selectExpr(
        *passthrough,
        "key_path",
        "level",
        "type",
        "via_first",
        f"IF({is_truncated}, value, NULL) AS rest",
    )
    node = "array(struct(key_path, level, type, via_first))"
    return nodes.selectExpr(
        *passthrough,
        f"inline(IF(rest IS NULL, {node}, concat({node}, {_descendants_sql(style)})))",
    )


def _descendants_sql(style: PathStyle) -> str:
    """Build SQL that collects all descendants of ``rest`` breadth-first."""
    members = f"""transform(map_entries(try_cast(node.value AS map<string, variant>)), member ->
        struct({style.member("node.path", "member.key")} AS path, member.value AS value))"""
    elements = f"""transform(try_cast(node.value AS array<variant>), element ->
        struct({style.element("node.path")} AS path, element AS value))"""
    children = flat_map(
        "element_at(generations, -1)", f"node -> coalesce({members}, {elements})"
    )
    # Each level starts with an opening bracket or brace, so their count is an upper bound on the depth.
    levels = rf"""
        aggregate(
            sequence(1, regexp_count(to_json(rest), r'[\[{{]')),
            CAST(array(array(struct(key_path, rest))) AS array<array<struct<path: string, value: variant>>>),
            (generations, step) ->
                IF(size(element_at(generations, -1)) = 0, generations, concat(generations, array({children}))))"""
    row_sql = f"""struct(node.path AS key_path, level + depth AS level,
                           {type_label("node.value")} AS type, false AS via_first)"""
    return flat_map(
        levels,
        f"(nodes, depth) -> IF(depth = 0, NULL, transform(nodes, node -> {row_sql}))",
    )

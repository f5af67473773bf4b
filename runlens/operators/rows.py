"""Row-level transformations that require no shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from runlens.functions.sql import let, quoted


def with_columns_evaluated_once(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add columns whose SQL ``expressions`` are evaluated once per row, regardless of downstream operations.

    Catalyst inlines a projected column's definition into every filter on it, which re-evaluates expensive
    expressions. It cannot push a filter below the generator that produces the column.
    """
    fields = ", ".join(
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    )
    return df.selectExpr("*", f"inline(array(struct({fields})))")


def explode_with_first_flag(
    df: DataFrame, keep_cols: Sequence[str], array_sql: str, by: Sequence[str]
) -> DataFrame:
    """Explode an array of structs, setting ``is_first`` on the smallest element per key within each source row.

    ``by`` lists the key fields, which must be the leading fields of the struct. Counting ``is_first`` gives
    the number of source rows per key using partial aggregation, whereas a distinct count would shuffle every
    (row, key) pair.
    """
    with_sorted = df.selectExpr(*keep_cols, f"sort_array({array_sql}) AS item")
    with_previous = with_sorted.selectExpr(
        "*", "slice(concat(array(NULL), item), 1, array_size(item)) AS before"
    )
    is_same_key = " AND ".join(f"item.{field} <=> before.{field}" for field in by)
    return with_previous.selectExpr(
        *keep_cols, "inline(arrays_zip(item, before))"
    ).selectExpr(
        *keep_cols, "item.*", f"before IS NULL OR NOT ({is_same_key}) AS is_first"
    )


def explode_grouped(
    df: DataFrame, keep_cols: Sequence[str], array_sql: str, by: Sequence[str]
) -> DataFrame:
    """Explode an array of structs into one row per key, with that key's elements in ``items``.

    ``by`` lists the key fields, which must be the leading fields of the struct. They become output columns.
    """
    is_same_key = " AND ".join(
        f"item.{field} <=> get(sorted, i - 1).{field}" for field in by
    )
    starts_sql = f"array_compact(transform(sorted, (item, i) -> IF(i > 0 AND {is_same_key}, NULL, i)))"
    size_sql = "coalesce(get(starts, n + 1), size(sorted)) - start"
    groups_sql = let(
        "starts",
        starts_sql,
        f"transform(starts, (start, n) -> slice(sorted, start + 1, {size_sql}))",
    )
    exploded = df.selectExpr(
        *keep_cols,
        f"explode({let('sorted', f'sort_array({array_sql})', groups_sql)}) AS items",
    )
    return exploded.selectExpr(
        *keep_cols, *(f"items[0].{field} AS {field}" for field in by), "items"
    )

"""Sort and number rows within groups that may be too large for one task.

A window function sends each group to a single task. This module range-partitions the rows instead, so a large
group spans many chunks and the window only processes one summary row per group and chunk.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from runlens.functions.sql import exprs
from runlens.operators.salting import broadcast_if_small
from runlens.sources.workspace import stage, estimate_task_count

# Per-row memory overhead, excluding string data.
_ROW_BYTES = 64
# Maximum factor by which a few very large rows can increase the partition count.
_MAX_SKEW_FACTOR = 16


def estimate_range_partitions(byte_lengths: DataFrame) -> int:
    """Estimate how many task-sized range partitions a sort needs, given each row's string size in ``bytes``.

    Range partitions have equal row counts, and large rows tend to sort together. To allow for this skew,
    the estimate uses the size-weighted mean row size.
    """
    row_sizes = byte_lengths.selectExpr(f"double(bytes) + {_ROW_BYTES} AS size")
    estimated_bytes = f"least(count(*) * sum(size * size) / sum(size), {_MAX_SKEW_FACTOR} * sum(size))"
    return estimate_task_count(
        byte_lengths.sparkSession,
        row_sizes.selectExpr(f"coalesce({estimated_bytes}, 0)").first()[0],
    )


def split_into_sorted_chunks(
    df: DataFrame, group: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Sort ``df`` into task-sized chunks and materialize the result.

    Adds ``chunk``, the partition ID, which is non-decreasing in each group's sort order, and ``ordinal``, which
    increments by one within a chunk. Chunk boundaries are sampled, so materializing the rows keeps them stable.
    """
    ordered = df.orderBy(*group, *order)
    return stage(
        ordered.selectExpr(
            "*",
            "spark_partition_id() AS chunk",
            "monotonically_increasing_id() AS ordinal",
        )
    )


def preceding_chunks_window(
    group: Sequence[str], count: int | None = None
) -> WindowSpec:
    """Return a window over the preceding ``count`` chunks, or all if None. Expects one row per group and chunk."""
    start = Window.unboundedPreceding if count is None else -count
    return Window.partitionBy(*group).orderBy("chunk").rowsBetween(start, -1)


def with_row_number(
    df: DataFrame, group: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Add ``position``, a 1-based bigint row number within each group in the given order."""
    ordered = split_into_sorted_chunks(df, group, order)
    chunk_stats = ordered.groupBy(*group, "chunk").agg(
        *exprs("count(*) AS size", "min(ordinal) AS start")
    )
    preceding_count = F.coalesce(
        F.sum("size").over(preceding_chunks_window(group)), F.lit(0)
    )
    offsets = stage(
        chunk_stats.select(
            *group, "chunk", (preceding_count - F.col("start") + 1).alias("shift")
        )
    )
    with_offsets = null_safe_join(
        ordered, broadcast_if_small(offsets), [*group, "chunk"]
    )
    return with_offsets.select(*df.columns, F.expr("ordinal + shift AS position"))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping only the left side's join key columns."""
    key_aliases = {key: f"right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )

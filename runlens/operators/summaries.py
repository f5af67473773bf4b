"""Exploratory helpers for any DataFrame: value counts, means, previews and deterministic samples."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.operators.ordering import null_safe_join, with_row_number
from runlens.sources.workspace import stage

_EXTRA_PREVIEW_FILES = 100


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count each non-null value of a column, ordered by descending count and then by value."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .count()
        .orderBy(F.desc("count"), column)
    )


def ranked_value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return ``value_counts`` with a 1-based ``position`` column."""
    ranked = with_row_number(
        value_counts(df, column), group=[], order=[F.desc("count"), column]
    )
    return ranked.withColumn("position", F.col("position").cast("int"))


def column_mean(df: DataFrame, column: str, count_as: str = "rows") -> DataFrame:
    """Return one row with the row count and the column's unrounded mean, which is null if there are no values."""
    return df.agg(F.count("*").alias(count_as), F.avg(column).alias(f"mean_{column}"))


def preview(df: DataFrame, n: int = 5, order_by: str = "file_path") -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, so the result is independent of storage order."""
    return df.orderBy(order_by).limit(n)


def preview_files(
    files: DataFrame, reader: Callable[[DataFrame], DataFrame], n: int
) -> DataFrame:
    """Compute ``preview(reader(files), n)`` for an expensive ``reader`` that returns at most one row per file.

    Reads the first files in path order, which is almost always enough, and otherwise falls back to a full scan.
    """
    file_limit = n + _EXTRA_PREVIEW_FILES
    max_path = (
        preview(files.select("file_path"), file_limit)
        .agg(F.max("file_path"))
        .first()[0]
    )
    candidates = reader(files.filter(F.col("file_path") <= F.lit(max_path)))
    return preview(candidates if candidates.count() >= n else reader(files), n)


def stratified_sample(
    df: DataFrame, stratum: str, n: int, id_column: str = "file_path"
) -> DataFrame:
    """Sample the ``n`` rows of each stratum with the lowest SHA-256 of ``id_column``.

    The sample is deterministic and stays mostly stable as the table grows. ``weight`` is the number
    of rows in the ``population`` that each sampled row represents.
    """
    candidates = stage(df.select(id_column, stratum))
    hash_window = Window.partitionBy(stratum).orderBy(F.sha2(id_column, 256))
    # Spark applies the row number filter within each task before the shuffle.
    sampled = candidates.withColumn(
        "position", F.row_number().over(hash_window)
    ).filter(f"position <= {n}")
    stratum_sizes = candidates.groupBy(stratum).agg(F.expr("count(*) AS population"))
    weight_sql = f"population / least(population, {n}) AS weight"
    return null_safe_join(sampled, stratum_sizes, [stratum]).selectExpr("*", weight_sql)

"""Salted joins that attach group-level results to rows when the join keys are skewed.

Each row gets a deterministic salt from its identifying columns, and a group's result is replicated once per
salt used by its rows. This spreads a hot key across many tasks without replicating single-row groups.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_SALT_BUCKETS = 1024
# Broadcast threshold for materialized tables, measured in Parquet bytes.
BROADCAST_BYTES_SETTING = "spark.runlens.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 8 * 1024 * 1024


def collect_salts_sql(salt_by: str = "run_id") -> str:
    """Return the SQL aggregate for the ``salts`` column that ``join_salted_groups`` requires."""
    return f"collect_set({_salt_sql(salt_by)}) AS salts"


def join_salted_groups(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], salt_by: str = "run_id"
) -> DataFrame:
    """Join ``df`` to ``groups``, which has one row per key and a ``salts`` column from ``collect_salts_sql``."""
    replicated = groups.selectExpr("* EXCEPT (salts)", "explode(salts) AS salt")
    return (
        df.selectExpr("*", f"{_salt_sql(salt_by)} AS salt")
        .join(replicated, [*keys, "salt"])
        .drop("salt")
    )


def join_lookup_table(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a materialized ``lookup`` table on ``keys``, which may be skewed.

    A small table is broadcast. A larger one uses a salted join, which scans the keys of ``df`` a second
    time. ``salt_by`` is SQL for columns that vary among rows with the same join key.
    """
    if _is_broadcastable(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    salted = df.selectExpr("*", f"{_salt_sql(salt_by)} AS lookup_salt")
    replicated = salted.select(*keys, "lookup_salt").distinct().join(lookup, list(keys))
    return salted.join(replicated, [*keys, "lookup_salt"], how).drop("lookup_salt")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if its files are small; larger tables use a shuffle join."""
    return F.broadcast(df) if _is_broadcastable(df) else df


def _is_broadcastable(df: DataFrame) -> bool:
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )


def _salt_sql(salt_by: str) -> str:
    return f"CAST(pmod(xxhash64({salt_by}), {NUM_SALT_BUCKETS}) AS int)"

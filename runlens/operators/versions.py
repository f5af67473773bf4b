"""Deduplicate runs and resolve the latest version of each."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.sql import exprs
from runlens.schema import RUN

VERSION_COLUMNS = ("run_id", "received_at", "upload_id")


def compute_fingerprints(runs: DataFrame) -> DataFrame:
    """Return each run's IDs and the SHA-256 of all its run fields, so deduplication avoids shuffling timelines."""
    content_sql = f"to_json(struct({', '.join(RUN.names)}))"
    return runs.selectExpr(
        "run_id", "profile_id", f"unhex(sha2({content_sql}, 256)) AS fingerprint"
    )


def distinct_runs(fingerprints: DataFrame) -> DataFrame:
    """Deduplicate by fingerprint, keeping the lowest ``run_id`` and its profile, with copy and profile counts."""
    per_profile = fingerprints.groupBy("fingerprint", "profile_id").agg(
        *exprs("min(run_id) AS lowest", "count(*) AS copies")
    )
    deduplicated = per_profile.groupBy("fingerprint").agg(
        *exprs(
            "min(lowest) AS run_id",
            "min_by(profile_id, lowest) AS profile_id",
            "sum(copies) AS copies",
            "count(profile_id) AS profiles",
        )
    )
    return deduplicated.drop("fingerprint")


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return each run's latest upload by ``received_at``, breaking ties by highest ``upload_id``."""
    recency_sql = "row_number() OVER (PARTITION BY run_id ORDER BY received_at DESC, upload_id DESC) AS recency"
    # Spark applies the row number filter within each task before the shuffle.
    return uploads.selectExpr("*", recency_sql).filter("recency = 1").drop("recency")


def get_superseding_uploads(uploads: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each run's latest upload, unless ``existing`` already has that version or a newer one.

    Both inputs must have the ``VERSION_COLUMNS``. Existing rows with a null ``upload_id`` come from the archive,
    and any upload supersedes them. Only existing rows that match an uploaded run are shuffled.
    """
    version_sql = "struct(received_at, upload_id)"
    matched = existing.filter("upload_id IS NOT NULL").join(
        uploads.select("run_id").distinct(), "run_id", "left_semi"
    )
    existing_versions = matched.selectExpr(
        "run_id AS held_run", f"{version_sql} AS held"
    )
    is_stale = F.expr(f"run_id = held_run AND {version_sql} <= held")
    return get_latest_uploads(uploads).join(
        existing_versions.distinct(), is_stale, "left_anti"
    )


def split_uploads(uploads: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split uploads into at most ``num_batches`` ranges of ``upload_id`` that together cover every row."""
    min_id, max_id = uploads.selectExpr(
        "coalesce(min(upload_id), 0)", "coalesce(max(upload_id), 0)"
    ).first()
    boundaries = [
        min_id + (max_id - min_id + 1) * i // num_batches
        for i in range(num_batches + 1)
    ]
    ranges = [(start, end - 1) for start, end in pairwise(boundaries) if start < end]
    return [uploads.filter(F.col("upload_id").between(*bounds)) for bounds in ranges]

"""Jobs that extract run tables from raw run files. ``source`` is any input accepted by ``read_files``."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from runlens import schema
from runlens.operators import documents, extraction, local_time, summaries, timeline
from runlens.operators.documents import (
    FILE_NAME_EXPR,
    is_run_file,
    flag_non_object_roots,
    unusable,
    filter_usable,
)
from runlens.plans.profiling import read_documents
from runlens.schema import RUN_SUFFIX
from runlens.sources.sinks import (
    read_table_or_empty,
    run_concurrently,
    write_csv,
    write_table,
)
from runlens.sources.storage import Location
from runlens.sources.tables import (
    FileSource,
    has_table,
    read_files,
    read_profiles,
    read_tree,
    table_path,
)
from runlens.sources.workspace import new_scratch_path, stage

__all__ = [
    "archive_run_files",
    "cause_of_death_counts",
    "diagnose_broken_files",
    "extract_fields",
    "extract_floor_state",
    "extract_runs",
    "ingest_counts",
    "local_play_diary",
    "mean_acts_completed",
    "quarantine_bad_files",
    "run_local_time",
    "run_preview",
    "run_summary",
    "scan_documents",
]

log = logging.getLogger(__name__)

_DEFAULT_SCHEMA = "schema_version bigint, ascension bigint, game_mode string, modifiers array<string>, win boolean"


def read_run_files(
    spark: SparkSession, source: FileSource, fields: Iterable[str] = ()
) -> DataFrame:
    """Return each run file in ``source`` with its summary and the requested fields, or its rejection ``reason``."""
    return extraction.read_runs(
        extraction.validate_run_files(read_files(spark, source)), fields
    )


def scan_documents(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    suffix: str = RUN_SUFFIX,
    only_new: bool = False,
) -> DataFrame:
    """Ingest the raw bytes of the files in player directories into one table and return its manifest.

    Opening many small files costs more than parsing them, so this job compacts them once: ``output`` becomes
    a data directory that every other job can use as its source. With ``only_new``, the load is incremental:
    only paths missing from the table are opened and appended. Use this mode to feed the streaming jobs.
    """
    path = table_path(output or new_scratch_path(spark), "run_files")
    if (
        Location(spark, path).uri()
        == Location(spark, table_path(source, "run_files")).uri()
    ):
        raise ValueError("source and output must be different folders")
    ingested_files = (
        read_table_or_empty(spark, path, schema.RUN_FILES) if only_new else None
    )
    files = read_tree(spark, source, suffix, ingested_files).filter(is_run_file(suffix))
    files.write.parquet(path, mode="append" if only_new else "overwrite")
    return read_table_or_empty(spark, path, schema.RUN_FILES).selectExpr(
        "file_path",
        f"{FILE_NAME_EXPR} AS file",
        "CAST(octet_length(raw_bytes) AS bigint) AS n_bytes",
        "sha2(raw_bytes, 256) AS sha256",
    )


def run_summary(
    spark: SparkSession,
    source: FileSource,
    output: str | None = None,
    time_zone: str = "UTC",
) -> DataFrame:
    """Write the run summary table as CSV, list failed files and report totals.

    Writes ``run_summary`` and ``failed_files``, and the reports ``totals``, ``preview`` and
    ``causes_of_death``. The raw files are read and parsed once for all outputs. Dates in the CSV files
    are local to ``time_zone``.
    """
    output = output or new_scratch_path(spark)
    parsed_files = stage(read_run_files(spark, source))
    runs = extraction.run_summary(filter_usable(parsed_files))
    localized_runs = extraction.run_summary(
        _localize_date(local_time.with_local_date(runs, None, time_zone))
    )
    totals = parsed_files.selectExpr(
        "count_if(reason IS NULL) AS processed",
        "count(reason) AS failed",
        "avg(acts_completed) AS mean_acts_completed",
    )
    run_concurrently(
        spark,
        lambda: write_csv(localized_runs, f"{output}/run_summary"),
        lambda: write_csv(
            unusable(parsed_files), f"{output}/failed_files", order_by=["file_path"]
        ),
        lambda: write_csv(totals, f"{output}/totals"),
        lambda: write_csv(summaries.preview(localized_runs), f"{output}/preview"),
        lambda: write_csv(
            summaries.value_counts(runs, "killed_by"), f"{output}/causes_of_death"
        ),
        lambda: log.info(
            "%d runs processed, %d files failed, mean acts %s", *totals.first()
        ),
    )
    return runs


def extract_runs(
    spark: SparkSession, source: FileSource, output: str | None = None
) -> DataFrame:
    """Write ``runs``: one row per accepted file with its outcome, metadata and a multiplayer flag."""
    output = output or new_scratch_path(spark)
    runs = load_accepted_runs(spark, source, output, extraction.RUN_TABLE_FIELDS)
    return write_table(extraction.run_table(runs), table_path(output, "runs"))


def extract_floor_state(
    spark: SparkSession, source: FileSource, output: str | None = None
) -> DataFrame:
    """Write ``run_floor_state``: each player's health and gold on every floor of every accepted file."""
    output = output or new_scratch_path(spark)
    runs = load_accepted_runs(
        spark,
        source,
        output,
        [schema.POINT_TYPE_FIELD, *schema.state_fields(*schema.STATE_FIELDS)],
    )
    return write_table(
        timeline.floor_state(runs, ["file_path"]), table_path(output, "run_floor_state")
    )


def archive_run_files(
    spark: SparkSession, source: FileSource, output: str | None = None
) -> DataFrame:
    """Write the accepted files as ``run_logs``, which makes ``output`` a source for all analyses and models.

    Run IDs are derived from file paths, so they remain stable as new files arrive. Returns each file's run ID.
    """
    output = output or new_scratch_path(spark)
    runs_with_ids = extraction.with_run_ids(
        load_accepted_runs(spark, source, output, schema.RUN.names)
    )
    archive = write_table(
        runs_with_ids.select(*schema.RUN_LOGS.names, "file_path"),
        table_path(output, "run_logs"),
    )
    return archive.select("file_path", "run_id", "profile_id")


def extract_fields(
    spark: SparkSession, source: FileSource, columns: str = _DEFAULT_SCHEMA
) -> DataFrame:
    """Extract arbitrary top-level keys, such as those added by a mod, from JSON objects as typed columns.

    ``columns`` is a Spark DDL schema that may use strings, bigints, doubles, booleans, arrays and structs.
    Use ``suggest_schema`` to infer the column definitions.
    """
    return documents.select_typed_columns(
        filter_usable(flag_non_object_roots(read_documents(spark, source))),
        StructType.fromDDL(columns),
    )


def load_accepted_runs(
    spark: SparkSession, source: FileSource, output: str, fields: Iterable[str]
) -> DataFrame:
    """Parse ``source`` once, write ``rejected_files`` to ``output`` and return the accepted runs."""
    parsed_files = stage(read_run_files(spark, source, fields))
    write_table(unusable(parsed_files), table_path(output, "rejected_files"))
    return filter_usable(parsed_files)


def quarantine_bad_files(
    spark: SparkSession, source: FileSource, output: str | None = None
) -> DataFrame:
    """Quarantine the run files that fail validation and return them with their rejection reasons.

    A single write stores each run file, with its raw bytes, in exactly one of the partitions
    ``files/status=accepted`` and ``files/status=quarantined``. Malformed JSON files include parse diagnostics.
    """
    return unusable(_quarantine_files(spark, source, output))


def diagnose_broken_files(
    spark: SparkSession, source: FileSource, output: str | None = None
) -> DataFrame:
    """Report the parse error, byte offset and line number for each run file that is not valid JSON.

    Writes the same tables as ``quarantine_bad_files``.
    """
    malformed_files = _quarantine_files(spark, source, output).filter(
        "detail IS NOT NULL"
    )
    return malformed_files.selectExpr(
        "file_path",
        "detail",
        "byte_offset",
        "line",
        "bigint(octet_length(raw_bytes)) AS n_bytes",
    )


def _quarantine_files(
    spark: SparkSession, source: FileSource, output: str | None
) -> DataFrame:
    files = read_files(spark, source)
    validated_files = documents.with_parse_diagnostics(
        extraction.validate_run_files(files).select(*files.columns, "reason")
    )
    files_with_status = validated_files.selectExpr(
        "*", "IF(reason IS NULL, 'accepted', 'quarantined') AS status"
    )
    path = f"{output or new_scratch_path(spark)}/files"
    return write_table(files_with_status, path, partition_by="status").filter(
        "status = 'quarantined'"
    )


def ingest_counts(spark: SparkSession, source: FileSource) -> DataFrame:
    """Count the files that extraction ignores, processes and fails on."""
    return extraction.ingest_counts(read_files(spark, source, suffix=""))


def cause_of_death_counts(spark: SparkSession, source: FileSource) -> DataFrame:
    """Rank run-ending encounters by frequency. Wins are included, so ``NONE.NONE`` appears in the results."""
    return summaries.ranked_value_counts(
        filter_usable(read_run_files(spark, source)), "killed_by"
    )


def mean_acts_completed(spark: SparkSession, source: FileSource) -> DataFrame:
    """Compute the mean number of acts listed per run, treating a missing key as 0."""
    return summaries.column_mean(
        filter_usable(read_run_files(spark, source)), "acts_completed", count_as="runs"
    )


def run_preview(spark: SparkSession, source: FileSource, rows: int = 5) -> DataFrame:
    """Return the first rows of the run summary table, ordered by file path."""
    preview_df = summaries.preview_files(
        read_files(spark, source),
        lambda files: filter_usable(read_run_files(spark, files)),
        rows,
    )
    return extraction.run_summary(preview_df)


def run_local_time(spark: SparkSession, source: str) -> DataFrame:
    """Convert the date of each run file in a data directory to its player's local time."""
    return local_time.run_local_time(
        read_files(spark, source), read_profiles(spark, source)
    )


def local_play_diary(
    spark: SparkSession,
    source: FileSource,
    output: str | None = None,
    default_zone: str = "America/New_York",
) -> DataFrame:
    """Write ``play_diary``: runs, wins and hours played, aggregated by directory and the player's local date.

    Time zones come from the data directory's ``profiles`` table, falling back to ``default_zone`` when
    unavailable, as in a plain history directory. Also writes ``rejected_files`` and ``local_runs``, a CSV
    export of the run table in local time.
    """
    output = output or new_scratch_path(spark)
    has_profiles = isinstance(source, str) and has_table(spark, source, "profiles")
    runs = extraction.run_table(
        load_accepted_runs(spark, source, output, extraction.RUN_TABLE_FIELDS)
    )
    localized_runs = local_time.with_local_date(
        runs, read_profiles(spark, source) if has_profiles else None, default_zone
    )
    _, daily_summary = run_concurrently(
        spark,
        lambda: write_csv(
            _localize_date(localized_runs).select(*runs.columns, "time_zone"),
            f"{output}/local_runs",
        ),
        lambda: write_table(
            local_time.summarize_daily_play(localized_runs),
            table_path(output, "play_diary"),
        ),
    )
    return daily_summary


def _localize_date(df: DataFrame) -> DataFrame:
    return df.withColumn("date", df["local_date"])

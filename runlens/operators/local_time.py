"""Convert run timestamps to each player's local time zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.sql import exprs
from runlens.operators.documents import is_run_file
from runlens.operators.extraction import with_run_timestamp
from runlens.operators.salting import join_lookup_table

# IANA names missing from Java's zone list, mapped to supported zones with the same rules.
_ZONE_ALIASES = {
    "EST": "America/Panama",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}


def run_local_time(files: DataFrame, profiles: DataFrame) -> DataFrame:
    """Convert the epoch seconds in each run file's name to its profile's time zone, skipping invalid names.

    Defaults to UTC if the profile has no time zone. File contents are never read.
    """
    timestamped_files = with_run_timestamp(files.filter(is_run_file())).filter(
        "date IS NOT NULL"
    )
    return with_local_date(timestamped_files, profiles).select(
        "file_path", "profile_id", "date", "time_zone", "local_date"
    )


def with_local_date(
    df: DataFrame, profiles: DataFrame | None, default_zone: str = "UTC"
) -> DataFrame:
    """Add the ``time_zone`` of each row's profile, and ``local_date``, its ``date`` converted to that zone.

    Falls back to ``default_zone`` if ``profiles`` is None, the profile is missing, or its zone does not exactly
    match an IANA name.
    """
    supported_zones = _get_supported_time_zones(df.sparkSession)
    if default_zone not in supported_zones:
        raise ValueError(f"{default_zone!r} is not the IANA name of a time zone")
    with_zone = df.withColumn("time_zone", F.lit(default_zone))
    if profiles is not None:
        is_supported = F.array_contains(
            F.split(F.lit(" ".join(supported_zones)), " "), F.col("time_zone")
        )
        profile_zones = profiles.filter(is_supported).select("profile_id", "time_zone")
        with_zone = join_lookup_table(
            df, profile_zones, ["profile_id"], "file_path", "left"
        ).fillna({"time_zone": default_zone})
    alias_cases = " ".join(
        f"WHEN '{alias}' THEN '{zone_id}'" for alias, zone_id in _ZONE_ALIASES.items()
    )
    utc_timestamp = (
        "timestampadd(SECOND, unix_seconds(date), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    )
    local_timestamp = f"convert_timezone('UTC', CASE time_zone {alias_cases} ELSE time_zone END, {utc_timestamp})"
    return with_zone.selectExpr("*", f"{local_timestamp} AS local_date")


def summarize_daily_play(runs: DataFrame) -> DataFrame:
    """Aggregate a run table by folder, time zone and local calendar day. Apply ``with_local_date`` first."""
    total_seconds = "sum(CAST(greatest(run_time, 0) AS decimal(28)))"
    group_cols = exprs(
        "substring_index(file_path, '/', 1) AS folder",
        "time_zone",
        "CAST(local_date AS date) AS day",
    )
    return runs.groupBy(*group_cols).agg(
        *exprs(
            "count(*) AS runs",
            "count(win) AS decided",
            "count_if(win) AS wins",
            "min(local_date) AS first_start",
            "max(local_date) AS last_start",
            f"double({total_seconds}) / 3600 AS hours_played",
            "max(floors_reached) AS best_floor",
        )
    )


def _get_supported_time_zones(spark: SparkSession) -> list[str]:
    """Return the IANA names this JVM can convert. Spark itself would also accept offsets and abbreviations."""
    java = spark._jvm.java
    zone_ids = java.lang.String.join(
        " ", java.time.ZoneId.getAvailableZoneIds()
    ).split()
    return [
        *(zone_id for zone_id in zone_ids if not zone_id.startswith("SystemV/")),
        *_ZONE_ALIASES,
    ]

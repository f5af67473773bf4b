"""Jobs that derive flat tables from the archive of typed runs. ``source`` is a data directory."""

from pyspark.sql import DataFrame, SparkSession

from runlens.functions.runs import CHARACTER
from runlens.operators import cohorts, parties, timeline, versions
from runlens.schema import (
    CHARACTER_FIELD,
    OFFER_FIELDS,
    POINT_TYPE_FIELD,
    STATE_FIELDS,
    state_fields,
)
from runlens.sources.sinks import read_csv, write_csv, write_table
from runlens.sources.tables import read_archive, table_path
from runlens.sources.workspace import new_scratch_path, stage

__all__ = [
    "card_choices",
    "csv_round_trip",
    "deduplicate_runs",
    "final_decks",
    "model_party_members",
    "relics_held",
    "room_visits",
    "run_events",
    "single_player_runs",
    "state_ledger_audit",
]


def _write_output_table(df: DataFrame, output: str | None, name: str) -> DataFrame:
    return write_table(
        df, table_path(output or new_scratch_path(df.sparkSession), name)
    )


def single_player_runs(spark: SparkSession, source: str) -> DataFrame:
    """Return single-player runs with their outcome and final state, as the base dataset for analysis."""
    run_fields = (
        "profile_id",
        "ascension",
        "game_mode",
        "win",
        "was_abandoned",
        CHARACTER_FIELD,
    )
    return cohorts.single_player_runs(
        read_archive(
            spark, source, *run_fields, *state_fields("current_hp", "current_gold")
        )
    )


def card_choices(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write ``card_choices``: every card offered to a player and whether it was picked."""
    return _write_output_table(
        timeline.card_choices(read_archive(spark, source, *OFFER_FIELDS)),
        output,
        "card_choices",
    )


def relics_held(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write ``relics_held``: each player's relics at the end of a run and where they were gained."""
    runs = read_archive(spark, source, "players.relics", POINT_TYPE_FIELD)
    return _write_output_table(timeline.relics_held(runs), output, "relics_held")


def run_events(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write ``run_events``: a unified timeline of rooms entered, cards offered and cards gained."""
    card_fields = state_fields("card_choices.card.id", "cards_gained")
    runs = read_archive(spark, source, "map_point_history.rooms.model_id", *card_fields)
    return _write_output_table(timeline.run_events(runs), output, "run_events")


def model_party_members(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write ``party_members``: each player's share of damage and gold, picks and final state in multiplayer runs."""
    player_fields = (
        "player_id",
        "current_hp",
        "current_gold",
        "damage_taken",
        "gold_gained",
        "card_choices.was_picked",
    )
    runs = read_archive(
        spark,
        source,
        "win",
        "players.id",
        CHARACTER_FIELD,
        *state_fields(*player_fields),
    )
    return _write_output_table(parties.get_party_members(runs), output, "party_members")


def room_visits(spark: SparkSession, source: str) -> DataFrame:
    """List every room entered, with its monsters and turns."""
    return timeline.room_visits(
        read_archive(spark, source, POINT_TYPE_FIELD, "map_point_history.rooms")
    )


def final_decks(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile each card in the final decks with the number of times it was gained in the timeline."""
    return timeline.final_decks(
        read_archive(spark, source, "players.deck", *state_fields("cards_gained"))
    )


def state_ledger_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find the floors where gold or health does not reconcile with the recorded gains and losses."""
    return timeline.state_ledger_audit(
        read_archive(spark, source, *state_fields(*STATE_FIELDS))
    )


def deduplicate_runs(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the deduplicated archive to ``distinct_run_logs`` and return each run's occurrence count.

    Only fingerprints are shuffled to detect duplicates. The runs are then anti-joined against the duplicate IDs,
    which are usually far fewer than the IDs to keep.
    """
    runs = read_archive(spark, source)
    fingerprints = stage(versions.compute_fingerprints(runs))
    distinct_runs = versions.distinct_runs(fingerprints)
    duplicate_ids = stage(
        fingerprints.select("run_id").join(distinct_runs, "run_id", "left_anti")
    )
    _write_output_table(
        runs.join(duplicate_ids, "run_id", "left_anti"), output, "distinct_run_logs"
    )
    return distinct_runs


def csv_round_trip(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the archive's run table to ``runs_export`` as CSV, then read it back and return the result.

    All values are preserved, except that empty strings are read back as null.
    """
    path = f"{output or new_scratch_path(spark)}/runs_export"
    fields = (
        "ascension",
        "game_mode",
        "seed",
        "killed_by_encounter",
        "start_time",
        "win",
    )
    runs = read_archive(spark, source, CHARACTER_FIELD, *fields)
    flat_df = runs.selectExpr("run_id", f"{CHARACTER} AS character", *fields)
    export_df = flat_df.withColumnRenamed("killed_by_encounter", "killed_by")
    write_csv(export_df, path)
    return read_csv(spark, path, export_df.schema)

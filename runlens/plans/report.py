"""Build dashboard tables from raw run files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from runlens.operators import decisions, outcomes, progression, scorecard
from runlens.plans.extraction import load_accepted_runs
from runlens.schema import CHARACTER_FIELD, OFFER_FIELDS, state_fields
from runlens.sources.sinks import run_concurrently, write_table
from runlens.sources.tables import FileSource, table_path
from runlens.sources.workspace import new_scratch_path

__all__ = ["performance_report"]

REPORT_TABLES = {
    "scorecard": scorecard.character_scorecard,
    "win_rate_by_setup": outcomes.win_rate_by_setup,
    "floor_progression": progression.floor_progression,
    "decision_impact": decisions.decision_impact,
}

_REPORT_FIELDS = (
    "win",
    CHARACTER_FIELD,
    *OFFER_FIELDS,
    *state_fields("current_hp", "current_gold"),
)


def performance_report(
    spark: SparkSession, source: FileSource, output: str | None = None
) -> DataFrame:
    """Write the ``REPORT_TABLES`` from all accepted files and return the per-character scorecard."""
    output = output or new_scratch_path(spark)
    runs = load_accepted_runs(spark, source, output, _REPORT_FIELDS)
    write_tasks = [
        partial(write_table, transform(runs), table_path(output, name))
        for name, transform in REPORT_TABLES.items()
    ]
    tables_by_name = dict(
        zip(REPORT_TABLES, run_concurrently(spark, *write_tasks), strict=True)
    )
    return tables_by_name["scorecard"]

"""Build the full analytical model from raw files in a single resumable job."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens import schema
from runlens.functions.sql import exprs
from runlens.operators import extraction, timeline
from runlens.operators.documents import unusable, filter_usable
from runlens.operators.salting import broadcast_if_small
from runlens.sources.sinks import run_concurrently, write_table
from runlens.sources.storage import Location
from runlens.sources.tables import FileSource, read_files, table_path
from runlens.sources.workspace import new_scratch_path, stage

__all__ = ["build_run_model"]


class ModelIntegrityError(RuntimeError):
    """Raised when the output tables contain duplicate keys or do not reconcile with the input files."""


@dataclass(frozen=True)
class ModelTable:
    """A model table definition: its transformation from typed runs and its unique key within each file."""

    name: str
    derive: Callable[[DataFrame], DataFrame]
    key_within_file: tuple[str, ...]
    count_column: str


def _key_by_file_path(
    flatten: Callable[..., DataFrame],
) -> Callable[[DataFrame], DataFrame]:
    return partial(flatten, keys=["file_path"])


_STATE_KEY = ("floor", "player_idx")
MODEL_TABLES = (
    ModelTable("runs", extraction.run_table, (), "run_rows"),
    ModelTable(
        "run_floor_state",
        _key_by_file_path(timeline.floor_state),
        _STATE_KEY,
        "floor_state_rows",
    ),
    ModelTable(
        "card_choices",
        _key_by_file_path(timeline.card_choices),
        (*_STATE_KEY, "choice_idx"),
        "card_choice_rows",
    ),
    ModelTable(
        "relics_held",
        _key_by_file_path(timeline.relics_held),
        ("player_idx", "relic_idx"),
        "relic_rows",
    ),
    ModelTable(
        "run_events",
        _key_by_file_path(timeline.run_events),
        (*_STATE_KEY, "kind", "seq"),
        "event_rows",
    ),
)

# Rewriting a file updates landed_at, so this metadata identifies its version without reading its contents.
_FILE_VERSION_EXPR = "xxhash64(file_path, profile_id, landed_at)"

_MODEL_FIELDS = (
    *extraction.RUN_TABLE_FIELDS,
    *schema.OFFER_FIELDS,
    *schema.state_fields("cards_gained", *schema.STATE_FIELDS),
    "map_point_history.rooms.model_id",
    "players.relics",
)


def build_run_model(
    spark: SparkSession,
    source: FileSource,
    output: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Write the run, floor, offer, relic and event tables, and reconcile them with the input run files.

    Each file is read and parsed once, into ``parsed_files``; later builds parse only new or changed files.
    Each table has a marker file with its input fingerprint, so a rerun skips up-to-date tables and rebuilds
    the rest. Set ``rebuild`` to force a full refresh. Returns ``manifest``: each file's rejection reason, or
    its row counts in the output tables.
    """
    output = output or new_scratch_path(spark)
    files = read_files(spark, source)
    fingerprint = _compute_input_fingerprint(files)

    def get_or_build_table(
        name: str, transform: Callable[[DataFrame], DataFrame], input_df: DataFrame
    ) -> DataFrame:
        path = table_path(output, name)
        marker = Location(spark, f"{path}/_BUILT_FROM_{fingerprint}")
        if marker.exists() and not rebuild:
            return spark.read.parquet(path)
        output_df = write_table(transform(input_df), path)
        marker.touch()
        return output_df

    parsed_files_path = table_path(output, "parsed_files")
    is_reusable = not rebuild and Location(spark, parsed_files_path).matching(
        "_BUILT_FROM_*"
    )
    parsed_files = get_or_build_table(
        "parsed_files",
        (
            partial(_parse_incrementally, parsed_files_path)
            if is_reusable
            else _parse_files
        ),
        files,
    )
    _, *tables = run_concurrently(
        spark,
        partial(get_or_build_table, "rejected_files", unusable, parsed_files),
        *(
            partial(
                get_or_build_table,
                table.name,
                table.derive,
                filter_usable(parsed_files),
            )
            for table in MODEL_TABLES
        ),
    )
    manifest = write_table(
        _audit_tables(parsed_files, tables), table_path(output, "manifest")
    )
    violation = manifest.filter("flaw IS NOT NULL").first()
    if violation:
        raise ModelIntegrityError(f"{violation.file_path}: {violation.flaw}")
    return manifest.drop("flaw")


def _compute_input_fingerprint(files: DataFrame) -> str:
    """Compute a fingerprint of the input file versions that is independent of row order and partitioning."""
    return files.selectExpr(
        f"concat(count(*), '_', coalesce(hex(bit_xor({_FILE_VERSION_EXPR})), '0'))"
    ).first()[0]


def _parse_files(files: DataFrame) -> DataFrame:
    return extraction.read_runs(
        extraction.validate_run_files(files), _MODEL_FIELDS, keep=["landed_at"]
    )


def _parse_incrementally(earlier: str, files: DataFrame) -> DataFrame:
    """Parse only new or changed files, reusing the rows stored at the ``earlier`` path for unchanged files."""
    version = F.expr(_FILE_VERSION_EXPR)
    join_keys = ["file_path", "version"]
    current_df = files.withColumn("version", version)
    previous_df = files.sparkSession.read.parquet(earlier).withColumn(
        "version", version
    )
    unchanged_df = stage(previous_df.join(current_df, join_keys, "left_semi"))
    paths_to_parse = stage(
        current_df.join(unchanged_df, join_keys, "left_anti").select("file_path")
    )
    return _parse_files(
        files.join(broadcast_if_small(paths_to_parse), "file_path", "left_semi")
    ).unionByName(unchanged_df.drop("version"))


def _audit_tables(parsed_files: DataFrame, tables: list[DataFrame]) -> DataFrame:
    """Count each file's rows in the output tables and record any integrity violation in the ``flaw`` column."""
    row_counts = [
        df.groupBy("file_path").agg(
            *exprs(
                f"count(*) AS {table.count_column}",
                f"count(*) > size(collect_set(struct({', '.join(table.key_within_file) or 0}))) AS repeats_key",
            )
        )
        for table, df in zip(MODEL_TABLES, tables, strict=True)
    ]
    combined_counts = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), row_counts
    )
    count_columns = [table.count_column for table in MODEL_TABLES]
    totals = combined_counts.groupBy("file_path").agg(
        *exprs(
            *(f"sum({name}) AS {name}" for name in count_columns),
            "bool_or(repeats_key) AS repeats_key",
        )
    )
    violation_expr = """
        CASE WHEN repeats_key THEN 'a key is repeated'
             WHEN repeats_key IS NOT NULL AND run_rows = 0 THEN 'rows without their run'
             WHEN run_rows != IF(accepted, 1, 0) THEN 'not exactly the accepted files have a run' END"""
    return (
        parsed_files.selectExpr("file_path", "reason", "reason IS NULL AS accepted")
        .join(totals, "file_path", "full")
        .fillna(0, count_columns)
        .select(
            "file_path", "reason", *count_columns, F.expr(f"{violation_expr} AS flaw")
        )
    )

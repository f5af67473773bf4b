"""Validate raw run files and extract their fields into the run table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType

from runlens import schema
from runlens.functions import runs
from runlens.functions.json_values import (
    OPAQUE_LIST,
    as_bigint,
    is_dict,
    is_truthy,
    type_label,
)
from runlens.operators.documents import (
    FILE_NAME_EXPR,
    with_value_length,
    is_run_file,
    parse_documents,
    project_fields,
    with_typed_columns,
)
from runlens.operators.rows import with_columns_evaluated_once
from runlens.sources.workspace import stage

SUMMARY_COLUMNS = (
    "file",
    "date",
    "ascension",
    "game_mode",
    "killed_by",
    "acts_completed",
    "last_gold",
)

_METADATA_FIELDS = (
    "killed_by_event",
    "build_id",
    "platform_type",
    "run_time",
    "schema_version",
    "seed",
    "start_time",
    "was_abandoned",
    "win",
)
RUN_TABLE_FIELDS = (*_METADATA_FIELDS, schema.CHARACTER_FIELD, schema.POINT_TYPE_FIELD)

_HISTORY_JSON_PATH = "$.map_point_history"


def with_run_timestamp(files: DataFrame) -> DataFrame:
    """Add the file name as ``file``, and ``date``, parsed from the name as epoch seconds (null if invalid)."""
    stem = f"replace({FILE_NAME_EXPR}, '{schema.RUN_SUFFIX}', '')"
    epoch_seconds = f"try_cast({stem} AS bigint)"
    in_range = f"{epoch_seconds} BETWEEN {runs.FIRST_EPOCH_SECOND} AND {runs.LAST_EPOCH_SECOND}"
    timestamp = rf"timestamp_seconds(IF({stem} RLIKE r'^[-+]?[0-9]+\z' AND {in_range}, {epoch_seconds}, NULL))"
    return files.selectExpr("*", f"{FILE_NAME_EXPR} AS file", f"{timestamp} AS date")


def validate_run_files(files: DataFrame) -> DataFrame:
    """Parse and validate the run files in ``files``.

    Adds ``file``, ``date``, ``doc``, ``last_point`` and ``reason``. The reason is null for a valid
    file, and otherwise the first of these that applies:

    - ``bad_encoding``, ``bad_json``: the content is not valid UTF-8 JSON.
    - ``too_large``: the document exceeds the VARIANT depth or size limit.
    - ``bad_name``: the file name is not a timestamp in epoch seconds within the years 1 to 9999.
    - ``bad_root``: the document root is not an object.
    - ``bad_history``: a value on the JSON path to the final state has the wrong type. Missing and
      empty values on that path are allowed, and earlier acts and floors are not validated.
    - ``bad_acts``: ``acts`` is present but is not a list, string or object.
    """
    documents = _with_last_point(
        parse_documents(with_run_timestamp(files.filter(is_run_file())))
    )
    history = f"variant_get(doc, '{_HISTORY_JSON_PATH}')"
    player_states = "variant_get(last_point, '$.player_stats')"
    has_first_state = is_dict("variant_get(last_point, '$.player_stats[0]')")
    reason_expr = f"""
        CASE WHEN reason IS NOT NULL THEN reason
             WHEN date IS NULL THEN 'bad_name'
             WHEN NOT {is_dict("doc")} THEN 'bad_root'
             WHEN IF(last_point IS NULL,
                     {type_label(history)} NOT IN ('list', 'str') AND {is_truthy(history)},
                     NOT {is_dict("last_point")} OR NOT {has_first_state} AND {is_truthy(player_states)})
                 THEN 'bad_history'
             WHEN {type_label("variant_get(doc, '$.acts')")} NOT IN ('list', 'str', 'dict') THEN 'bad_acts'
        END"""
    return with_columns_evaluated_once(documents, found=reason_expr).selectExpr(
        "* EXCEPT (reason, found)", "found AS reason"
    )


def _with_last_point(documents: DataFrame) -> DataFrame:
    """Add the last map point of the last act. JSON paths lack negative indexing, so the path is built per row."""

    def last_element_path(path: str) -> str:
        size = f"array_size(try_variant_get(doc, {path}, '{OPAQUE_LIST}'))"
        return f"concat({path}, '[', nullif({size}, 0) - 1, ']')"

    return with_columns_evaluated_once(
        documents,
        last_point=f"variant_get(doc, {last_element_path(last_element_path(repr(_HISTORY_JSON_PATH)))})",
    )


def with_final_state_field(
    validated_files: DataFrame, field: str, output_col: str
) -> DataFrame:
    """Add an integer ``field`` from the first player's final state, with no fallback to earlier floors."""
    value = f"variant_get(last_point, '$.player_stats[0].{field}')"
    return validated_files.selectExpr("*", f"{as_bigint(value)} AS `{output_col}`")


def read_runs(
    validated_files: DataFrame, fields: Iterable[str] = (), keep: Iterable[str] = ()
) -> DataFrame:
    """Extract the summary columns and ``fields`` (dotted paths) from each validated file, and drop its content.

    Rejected files are retained with their ``reason`` and nulls in all extracted columns, so a single scan of the
    raw files yields both the runs and the failures. ``acts_completed`` counts the acts that a run lists,
    whether or not it reached them. Columns in ``keep`` are passed through unchanged.
    """
    passthrough_cols = ("file_path", "profile_id", *keep, "reason")
    masked_cols = ("file", "date", "doc", "last_point")
    masked = validated_files.selectExpr(
        *passthrough_cols,
        *(f"IF(reason IS NULL, {name}, NULL) AS {name}" for name in masked_cols),
    )
    summary_fields = {
        "ascension": ("$.ascension", LongType()),
        "game_mode": ("$.game_mode", StringType()),
        "killed_by": ("$.killed_by_encounter", StringType()),
    }
    df = project_fields(masked, summary_fields)
    df = with_final_state_field(
        with_value_length(df, "$.acts", "acts_completed"), "current_gold", "last_gold"
    )
    extra_schema = schema.prune_schema(
        schema.RUN, [field for field in fields if field not in summary_fields]
    )
    if extra_schema.names:
        df = with_typed_columns(df, extra_schema)
    return df.select(*passthrough_cols, *SUMMARY_COLUMNS, *extra_schema.names)


def run_summary(typed_runs: DataFrame) -> DataFrame:
    """Select the summary columns: each run's date, setup and outcome."""
    return typed_runs.select("file_path", *SUMMARY_COLUMNS)


def run_table(typed_runs: DataFrame) -> DataFrame:
    """Build the full run table from runs that were read with at least ``RUN_TABLE_FIELDS``."""
    return typed_runs.selectExpr(
        "file_path",
        "profile_id",
        *(name for name in SUMMARY_COLUMNS if name != "file"),
        *_METADATA_FIELDS,
        f"{runs.CHARACTER} AS character",
        f"{runs.PLAYER_COUNT} AS player_count",
        f"{runs.PLAYER_COUNT} > 1 AS is_multiplayer",
        f"{runs.ACT_COUNT} AS acts_entered",
        f"{runs.FLOOR_COUNT} AS floors_reached",
    )


def with_run_ids(runs: DataFrame, hash_digits: int = 14) -> DataFrame:
    """Add a unique numeric ``run_id`` from the first ``hash_digits`` hex digits of the SHA-256 of ``file_path``.

    Billions of paths produce a few hundred hash collisions. Only those rows are joined back, with a rank that
    becomes the ID's leading digit, which avoids shuffling the runs. ``runs`` should be materialized.
    """
    hashed = runs.selectExpr(
        "*",
        f"CAST(conv(left(sha2(file_path, 256), {hash_digits}), 16, 10) AS bigint) AS hash",
    )
    rank_expr = "row_number() OVER (PARTITION BY hash ORDER BY file_path) - 1 AS rank"
    collisions = stage(hashed.selectExpr("file_path", rank_expr).filter("rank > 0"))
    run_id_expr = f"hash + coalesce(rank, 0) * {16**hash_digits}L AS run_id"
    return hashed.join(collisions, "file_path", "left").selectExpr(
        "* EXCEPT (hash, rank)", run_id_expr
    )


def ingest_counts(files: DataFrame) -> DataFrame:
    """Count the listed files by status: ignored due to location or suffix, processed, or failed."""
    validated_files = validate_run_files(files).selectExpr("reason IS NULL AS accepted")
    ignored_files = files.filter(~is_run_file()).selectExpr(
        "CAST(NULL AS boolean) AS accepted"
    )
    return validated_files.union(ignored_files).selectExpr(
        "count(*) AS listed",
        "count_if(accepted IS NULL) AS ignored",
        "count_if(accepted) AS processed",
        "count_if(NOT accepted) AS failed",
    )

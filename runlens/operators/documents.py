"""Parse JSON text into VARIANT documents and extract typed fields from them."""

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType, VariantType

from runlens.functions import json_scan, json_text, json_values
from runlens.functions.sql import exprs, literal, quoted
from runlens.functions.typed import typed_field, typed_member
from runlens.operators.rows import with_columns_evaluated_once
from runlens.schema import RUN_SUFFIX

FILE_NAME_EXPR = "substring_index(file_path, '/', -1)"


class UnusableFileError(ValueError):
    """Raised in strict mode when a file does not contain a usable document."""


def is_run_file(suffix: str = RUN_SUFFIX) -> Column:
    """Check that ``file_path`` is directly inside a top-level folder and ends with ``suffix`` (case-sensitive)."""
    return F.expr(r"file_path RLIKE r'^[^/]*/[^/]*\z'") & F.col("file_path").endswith(
        suffix
    )


def parse_documents(rows: DataFrame, column: str = "raw_bytes") -> DataFrame:
    """Parse a string or binary column into the VARIANT column ``doc``, preserving every row.

    If the content is not exactly one strict JSON value in UTF-8, ``doc`` is null and ``reason`` is
    ``bad_encoding`` or ``bad_json``. Duplicate keys keep their last value. The few inputs that Spark's parser
    rejects fall back to Python, so valid JSON is only rejected, as ``too_large``, if it exceeds VARIANT limits.
    """
    text = f"CAST({quoted(column)} AS string)"
    checked = rows.selectExpr(
        "*", f"{json_text.can_skip_preprocessing(text)} AS is_ordinary"
    ).selectExpr("*", f"is_ordinary OR is_valid_utf8({text}) AS is_utf8")
    preprocessed_text = json_text.mark_numbers(json_text.replace_lone_surrogates(text))
    parser_input = (
        f"CASE WHEN is_ordinary THEN {text} WHEN is_utf8 THEN {preprocessed_text} END"
    )
    spark_parsed = checked.selectExpr(
        "*", f"try_parse_json({json_text.wrap_in_array(parser_input)}) AS wrapped"
    )
    fallback_input = spark_parsed.selectExpr(
        "*",
        f"IF(wrapped IS NULL, binary({json_text.wrap_in_array(parser_input)}), NULL) AS refused",
    )
    # Referencing ``refused`` twice prevents inlining. Spark cannot plan a Python UDF whose argument contains lambdas.
    fallback_result = _apply_udf_to_non_null(
        json_scan.to_variant, F.col("refused"), VariantType()
    )
    wrapped = fallback_input.withColumn(
        "wrapped",
        F.when(F.isnull("refused"), F.col("wrapped")).otherwise(fallback_result),
    )
    unwrapped = explode_children(
        wrapped, f"IF({json_text.is_single_value('wrapped')}, wrapped, NULL)"
    )
    return unwrapped.where("coalesce(child_index, 0) = 0").selectExpr(
        *map(quoted, rows.columns),
        "child AS doc",
        """CASE WHEN NOT is_utf8 THEN 'bad_encoding'
                WHEN child IS NULL THEN IF(is_variant_null(wrapped), 'too_large', 'bad_json') END AS reason""",
    )


def with_parse_diagnostics(parsed: DataFrame) -> DataFrame:
    """Add the cause and location of JSON or encoding errors in ``raw_bytes``; other files get nulls.

    ``detail`` is the first match among ``empty``, ``byte_order_mark``, ``cut``, ``trailing_content``,
    ``bad_encoding`` and ``malformed``. ``byte_offset`` is the length of the longest prefix that could start a
    valid document, and ``line`` is the line on which that prefix ends.
    """
    invalid_bytes = F.expr(
        "IF(reason IN ('bad_encoding', 'bad_json'), raw_bytes, NULL)"
    )
    diagnostics_schema = StructType.fromDDL(
        "detail string, byte_offset bigint, line bigint"
    )
    diagnosed = parsed.withColumn(
        "diagnosis",
        _apply_udf_to_non_null(json_scan.diagnose, invalid_bytes, diagnostics_schema),
    )
    return diagnosed.select(*map(quoted, parsed.columns), "diagnosis.*")


def _apply_udf_to_non_null(
    func: Callable[[bytes], object], column: Column, return_type: DataType
) -> Column:
    """Apply ``func`` as an Arrow UDF to the non-null values of a sparse column. Nulls only send a validity bit."""
    arrow_type = to_arrow_type(return_type)

    @F.arrow_udf(return_type)
    def apply_to_batch(batch: pa.Array) -> pa.Array:
        is_not_null = batch.is_valid().to_numpy(zero_copy_only=False)
        results = pa.array(
            [func(value.as_py()) for value in batch.drop_null()], arrow_type
        )
        return results.take(pa.array(is_not_null.cumsum() - 1, mask=~is_not_null))

    return apply_to_batch(column)


def explode_children(rows: DataFrame, variant_expr: str) -> DataFrame:
    """Explode a VARIANT expression into one row per object member or array element.

    Adds ``child``, ``child_index`` and, for object members, ``child_key``. Rows whose value has no children
    are preserved, with nulls in all three columns.
    """
    children = rows.sparkSession.tvf.variant_explode_outer(F.expr(variant_expr).outer())
    return rows.lateralJoin(
        children.selectExpr("pos AS child_index", "key AS child_key", "value AS child")
    )


def flag_non_object_roots(documents: DataFrame) -> DataFrame:
    """Flag documents whose root is not an object with the reason ``bad_root``, and set their ``doc`` to null."""
    is_object = json_values.is_dict("doc")
    return documents.withColumns(
        {
            "doc": F.expr(f"IF({is_object}, doc, NULL)"),
            "reason": F.expr(f"coalesce(reason, IF({is_object}, NULL, 'bad_root'))"),
        }
    )


def filter_usable(rows: DataFrame) -> DataFrame:
    """Return the rows with no rejection ``reason``."""
    return rows.where("reason IS NULL")


def unusable(rows: DataFrame) -> DataFrame:
    """Return the file path and reason of every rejected row."""
    return rows.where("reason IS NOT NULL").select("file_path", "reason")


def fail_on_unusable(rows: DataFrame) -> None:
    """Raise ``UnusableFileError`` if any row has a ``reason``, reporting the first in path order."""
    first_failure = unusable(rows).orderBy("file_path").first()
    if first_failure:
        raise UnusableFileError(f"{first_failure.file_path}: {first_failure.reason}")


def summarize_unusable_by_folder(documents: DataFrame) -> DataFrame:
    """Count the unusable files per folder after ``flag_non_object_roots``, and report the first such path."""
    return documents.groupBy(
        F.expr("substring_index(file_path, '/', 1) AS folder")
    ).agg(
        *exprs(
            "count(*) AS files",
            "count_if(reason != 'bad_root') AS unparsable",
            "count_if(reason = 'bad_root') AS non_object",
            "min(IF(reason IS NULL, NULL, file_path)) AS first_bad_path",
            "count(reason) = 0 AS passed",
        )
    )


def project_fields(
    documents: DataFrame, fields: Mapping[str, tuple[str, DataType]]
) -> DataFrame:
    """Add one column per ``name: (JSON path, type)`` entry, extracted with ``typed_field``."""
    return with_columns_evaluated_once(
        documents,
        **{name: typed_field("doc", *field) for name, field in fields.items()},
    )


def with_typed_columns(documents: DataFrame, schema: StructType) -> DataFrame:
    """Add a typed column for each top-level key declared in ``schema``."""
    return with_columns_evaluated_once(
        documents, **{field.name: typed_member("doc", field) for field in schema}
    )


def select_typed_columns(documents: DataFrame, schema: StructType) -> DataFrame:
    """Select ``file_path`` and the top-level keys declared in ``schema``, which may have arbitrary names.

    If a key collides with ``file_path``, the source path column is prefixed with underscores.
    """
    path_col = "file_path"
    while path_col in map(str.lower, schema.names):
        path_col = f"_{path_col}"
    member_exprs = (
        f"{typed_member('doc', field)} AS member_{i}" for i, field in enumerate(schema)
    )
    return documents.selectExpr("file_path", *member_exprs).toDF(
        path_col, *schema.names
    )


def with_value_length(documents: DataFrame, path: str, output_col: str) -> DataFrame:
    """Add the length of the value at a JSON path: its element, key or code point count, otherwise 0."""
    value = f"variant_get(doc, {literal(path)})"
    string_length = f"IF({json_values.type_label(value)} = 'str', length(CAST({value} AS string)), 0)"
    size = f"coalesce({json_values.list_size(value)}, {json_values.dict_size(value)}, {string_length})"
    return documents.selectExpr(
        "*", f"CAST(IF(doc IS NULL, NULL, {size}) AS bigint) AS {quoted(output_col)}"
    )

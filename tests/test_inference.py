"""Tests for schema inference. All file contents are synthetic."""

import json
from collections import Counter

from pyspark.sql.types import ArrayType, StructType

from runlens import schema
from runlens.plans import extraction, profiling
from tests.support import made_up
from tests.support.brute_force import Corpus
from tests.support.compare import assert_same_rows


def get_leaf_types(data_type, path: str = "") -> set[tuple]:
    if isinstance(data_type, StructType):
        return {
            leaf
            for field in data_type
            for leaf in get_leaf_types(field.dataType, f"{path}.{field.name}")
        }
    return (
        get_leaf_types(data_type.elementType, f"{path}[]")
        if isinstance(data_type, ArrayType)
        else {(path, data_type)}
    )


def to_ddl(schema_df) -> str:
    return ", ".join(row.column for row in schema_df.orderBy("key").collect())


def test_infers_run_schema_from_dirty_files(spark, sample_folder):
    inferred_schema = StructType.fromDDL(
        to_ddl(profiling.suggest_schema(spark, sample_folder, min_share=0.1))
    )
    assert get_leaf_types(inferred_schema) >= get_leaf_types(schema.RUN)
    objects = Corpus(sample_folder).objects.values()
    key_counts = Counter(
        key
        for document in objects
        for key, value in document.items()
        if value is not None
    )
    assert set(inferred_schema.names) == {
        key for key, count in key_counts.items() if 10 * count >= len(objects)
    }


def test_inferred_schema_uses_majority_types_and_supports_extraction(spark, tmp_path):
    documents = [
        {"n": 1, "hud.zoom": {"x": 1}, "tags": [], "gone": None, "rare": 1},
        {"n": 2, "hud.zoom": {"x": 2}, "tags": [], "gone": None},
        {"n": "3", "hud.zoom": {"x": 0.5}, "empty": {}},
        {"n": 4, "hud.zoom": {"x": 1.5}, "empty": {}},
        ["no object"],
    ]
    files = made_up.make_file_rows(
        {
            f"p/{index}.run": json.dumps(document)
            for index, document in enumerate(documents)
        }
    )
    source = made_up.write_data_folder(tmp_path, run_files=files)
    schema_df = profiling.suggest_schema(spark, source, min_share=0.5)
    expected = [
        ("empty", "`empty` string", 0.5),
        ("hud.zoom", "`hud.zoom` struct<`x`: double>", 1.0),
        ("n", "`n` bigint", 0.75),
        ("tags", "`tags` array<string>", 0.5),
    ]
    assert_same_rows(schema_df, expected)
    extracted_df = extraction.extract_fields(spark, source, to_ddl(schema_df)).filter(
        "file_path = 'p/2.run'"
    )
    assert_same_rows(extracted_df, [("p/2.run", "{}", {"x": 0.5}, None, None)])


def test_empty_input_produces_empty_schema(spark, empty_folder):
    assert profiling.suggest_schema(spark, empty_folder).isEmpty()


def test_inference_preserves_dotted_keys_and_has_no_depth_limit(spark, tmp_path):
    content = (
        '{"a": {"x": 1}, "a.b": {"y": 2}, "": {"`": [[true]]}, "deep": '
        + '{"k": ' * 12
        + "1"
        + "}" * 13
    )
    source = made_up.write_data_folder(
        tmp_path, run_files=made_up.make_file_rows({"p/1.run": content})
    )
    expected = [
        "`` struct<````: array<array<boolean>>>",
        "`a` struct<`x`: bigint>",
        "`a.b` struct<`y`: bigint>",
    ]
    expected.append("`deep` " + "struct<`k`: " * 12 + "bigint" + ">" * 12)
    assert to_ddl(profiling.suggest_schema(spark, source)) == ", ".join(expected)

"""Tests for files that Spark's parser rejects as malformed or over its limits. All contents are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from runlens.functions import json_scan
from runlens.functions.json_scan import diagnose
from runlens.plans import extraction, profiling
from tests.support import json_model, made_up
from tests.support.brute_force import Corpus
from tests.support.compare import assert_same_rows
from tests.test_json_values import (
    FRAGMENTS,
    VALUES,
    assert_parsing_matches_python,
    property_test_settings,
)

EXPECTED_DIAGNOSTICS = {
    b"": ("empty", 0, 1),
    b" \n\t": ("empty", 3, 2),
    b"\xef\xbb\xbf{}": ("byte_order_mark", 0, 1),
    b"\xff\xfe{\x00": ("byte_order_mark", 0, 1),
    b'{\n"a": [1.': ("cut", 10, 2),
    b'"\xf0\x9f\x8e': ("cut", 4, 1),
    b"{}\n junk": ("trailing_content", 4, 2),
    b"{}\xe2\x82": ("trailing_content", 2, 1),
    b"01": ("trailing_content", 1, 1),
    b'["\xed\xa0\x80"]': ("bad_encoding", 3, 1),
    b'[x, "\xff"]': ("bad_encoding", 1, 1),
    b"1.e5": ("malformed", 2, 1),
    b"[1e+]": ("malformed", 4, 1),
    b"[trux]": ("malformed", 4, 1),
    b"[1,]": ("malformed", 3, 1),
    b'{"a":1,}': ("malformed", 7, 1),
    b'{"a"}': ("malformed", 4, 1),
    b"[}": ("malformed", 1, 1),
    b'"\\u12x4"': ("malformed", 5, 1),
    b'"a\nb"': ("malformed", 2, 1),
    b"-Infinity": ("malformed", 1, 1),
}


def make_nested_json(depth: int, leaf: str = "1") -> str:
    return '{"a":' * depth + leaf + "}" * depth


@pytest.mark.parametrize(("content", "expected"), EXPECTED_DIAGNOSTICS.items())
def test_diagnoses_invalid_file(content, expected):
    assert diagnose(content) == expected


@settings(max_examples=200, deadline=None, derandomize=True)
@given(VALUES, st.booleans())
def test_every_document_prefix_is_diagnosed_as_truncated(value, ensure_ascii):
    content = json.dumps([value], ensure_ascii=ensure_ascii).encode()
    assert diagnose(content) is None
    assert all(
        diagnose(content[:size]) == ("cut", size, 1) for size in range(1, len(content))
    )


@settings(max_examples=1000, deadline=None, derandomize=True)
@given(FRAGMENTS)
def test_diagnose_agrees_with_python_parser(text):
    if diagnose(text.encode()):
        with pytest.raises(json_model.UnusableDocumentError):
            json_model.load(text.encode())
    else:
        assert json_scan.fold_json(
            text.encode(), json.loads, lambda items: items
        ) == json.loads(text)


def test_quarantine_stores_diagnostics_for_every_unparseable_file(
    spark, folder, tmp_path
):
    reference = Corpus(folder)
    invalid_files = {
        path: file["raw_bytes"]
        for path, file in reference.files.items()
        if path not in reference.documents
    }
    expected = [
        (path, *diagnose(content), len(content))
        for path, content in invalid_files.items()
    ]
    diagnostics_df = extraction.diagnose_broken_files(spark, folder, str(tmp_path))
    assert_same_rows(diagnostics_df, expected)
    assert all(
        f"{tmp_path}/files/status=" in file for file in diagnostics_df.inputFiles()
    )


@property_test_settings
@given(st.lists(VALUES, min_size=40, max_size=60))
def test_fallback_parser_matches_primary_parser(spark, values):
    config_key = "spark.sql.variant.allowDuplicateKeys"
    spark.conf.set(config_key, "false")
    try:
        assert_parsing_matches_python(
            spark, [f'{{"a": 0, "a": {json.dumps(value)}}}' for value in values]
        )
        assert spark.conf.get(config_key) == "false"
    finally:
        spark.conf.set(config_key, "true")


def test_reads_valid_files_exceeding_parser_limits(spark, tmp_path):
    long_key = "é" * 50_001
    max_depth = json_scan.MAX_VARIANT_DEPTH - 1
    contents = {
        "p/1.run": make_nested_json(1000),
        "p/2.run": make_nested_json(max_depth, '"é"'),
        "p/3.run": json.dumps({long_key: {long_key: 2.50}}),
        "p/4.run": make_nested_json(100_000),
        "p/5.run": make_nested_json(100_000)[:-1],
    }
    source = made_up.write_data_folder(
        tmp_path, run_files=made_up.make_file_rows(contents)
    )
    rejected = [("p/4.run", "too_large"), ("p/5.run", "bad_json")]
    assert_same_rows(extraction.quarantine_bad_files(spark, source), rejected)
    expected = [
        ("a", make_nested_json(999)),
        ("a", make_nested_json(max_depth - 1, '"é"')),
        (long_key, f'{{"{long_key}":2.5}}'),
    ]
    assert_same_rows(
        profiling.key_values(spark, source).select("key", "value"), expected
    )
    assert profiling.path_coverage(spark, source).count() == max_depth + 2


def test_serializes_max_depth_document_after_jit_compilation(spark, tmp_path):
    # Warm up the JVM serializer: JIT-compiled code has larger stack frames than interpreted code.
    spark.range(200_000).selectExpr(
        "max(to_json(to_variant_object(map('a', map('b', id)))))"
    ).collect()
    depth = json_scan.MAX_VARIANT_DEPTH - 1
    source = made_up.write_data_folder(
        tmp_path, run_files=made_up.make_file_rows({"p/1.run": make_nested_json(depth)})
    )
    assert_same_rows(
        profiling.key_values(spark, source).select("value"),
        [(make_nested_json(depth - 1),)],
    )


def test_reads_string_over_twenty_million_characters(spark, tmp_path):
    files = made_up.make_file_rows({"p/1.run": json.dumps({"acts": "x" * 20_000_001})})
    source = made_up.write_data_folder(tmp_path, run_files=files)
    assert_same_rows(extraction.mean_acts_completed(spark, source), [(1, 20_000_001.0)])


def test_unpaired_surrogate_keys_collapse_to_one_key(spark, tmp_path):
    content = r'{"\ud800": 1, "\udc01": [], "?": true, "\\ud800": null, "🎲": 2.0}'
    source = made_up.write_data_folder(
        tmp_path, run_files=made_up.make_file_rows({"p/1.run": content})
    )
    expected = [("?", "bool"), (r"\ud800", "NoneType"), ("🎲", "float")]
    assert_same_rows(profiling.key_types(spark, source).select("key", "type"), expected)

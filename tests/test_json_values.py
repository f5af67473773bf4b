"""Test strict parsing, type labels and value formatting against Python's JSON parser."""

import json
import math

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import ArrayType, DateType, DoubleType, StructType

from runlens import schema
from runlens.functions.json_values import type_label, value_text
from runlens.functions.typed import typed_field
from runlens.operators.documents import parse_documents
from runlens.sources.sinks import create_small_dataframe
from tests.support import json_model
from tests.support.compare import assert_same_rows

NUMBERS = st.integers(-(10**45), 10**45) | st.floats(
    allow_nan=False, allow_infinity=False
)
VALUES = st.recursive(
    st.none() | st.booleans() | NUMBERS | st.text(),
    lambda children: st.lists(children, max_size=4)
    | st.dictionaries(st.text(max_size=3), children, max_size=4),
    max_leaves=8,
)
TOKENS = [*'[]{}",:.-+eE \\01', '"a"', "1.5", "25", "true", "null"]
FRAGMENTS = st.lists(st.sampled_from(TOKENS), max_size=7).map("".join)
property_test_settings = settings(
    max_examples=6, deadline=None, derandomize=True, phases=[Phase.generate]
)


def assert_parsing_matches_python(spark, texts):
    def build_expected_row(text):
        try:
            value = json_model.load(text.encode())
        except json_model.UnusableDocumentError:
            return text, "bad_json", None, "None"
        formatted = (
            str(value) if value in (math.inf, -math.inf) else json_model.text(value)
        )
        return text, None, json_model.label(value), formatted

    parsed_df = parse_documents(
        create_small_dataframe(spark, [(text,) for text in texts], "text string"),
        "text",
    )
    assert_same_rows(
        parsed_df.selectExpr("text", "reason", type_label("doc"), value_text("doc")),
        map(build_expected_row, texts),
    )


@property_test_settings
@given(st.lists(st.tuples(VALUES, st.booleans()), min_size=40, max_size=60))
def test_value_formatting_matches_python(spark, values):
    assert_parsing_matches_python(
        spark,
        [
            json.dumps(value, ensure_ascii=ensure_ascii)
            for value, ensure_ascii in values
        ],
    )


@property_test_settings
@given(st.lists(FRAGMENTS, min_size=200, max_size=250))
def test_accepts_strict_json_and_rejects_malformed_input(spark, texts):
    assert_parsing_matches_python(spark, texts)


def test_numbers_preserve_type_and_precision(spark):
    numbers = "1.0 1.50 -0 -0.0 1e2 1E-7 2e23 0.1000000000000000055511 123456789012345.6 1.7976931348623157e308".split()
    numbers += [
        str(10**exponent) + suffix
        for exponent in (18, 19, 37, 38, 60)
        for suffix in ("", ".0")
    ]
    nested = [
        f'{{"n": [{number}], "s": "{number},\\\\", "t": {number} }}'
        for number in numbers
    ]
    assert_parsing_matches_python(
        spark, [*numbers, *nested, "1e400", "-1e400", "9" * 2000]
    )


def test_large_documents_are_not_truncated(spark):
    assert_parsing_matches_python(
        spark, [json.dumps({"note": 'é"1.5,' * 200_000, "numbers": [7, 0.25] * 50_000})]
    )


def test_unsupported_leaf_types_raise_type_error():
    with pytest.raises(TypeError, match="date"):
        typed_field("doc", "$.a", ArrayType(DateType()))


def test_only_numbers_are_read_as_doubles(spark):
    parsed_df = parse_documents(
        create_small_dataframe(
            spark, [('[1, 2.5, 1e400, "3", true, null, [4]]',)], "text string"
        ),
        "text",
    )
    doubles_df = parsed_df.selectExpr(typed_field("doc", "$", ArrayType(DoubleType())))
    assert_same_rows(doubles_df, [([1.0, 2.5, math.inf, None, None, None, None],)])


def test_prune_schema_keeps_only_selected_fields(spark):
    pruned_schema = schema.prune_schema(
        schema.RUN, ["win", "players.deck.id", "players.character"]
    )
    players_ddl = "array<struct<character string, deck array<struct<id string>>>>"
    assert pruned_schema == StructType.fromDDL(f"players {players_ddl}, win boolean")
    with pytest.raises(ValueError, match="hand"):
        schema.prune_schema(schema.RUN, ["players.hand"])

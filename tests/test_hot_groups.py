"""Tests that skewed groups split across tasks produce the same results as a single sorted pass."""

import json
import random
import re

import pytest

from runlens.functions.sql import exprs
from runlens.operators.ordering import with_row_number, split_into_sorted_chunks
from runlens.operators.salting import join_salted_groups, collect_salts_sql
from runlens.plans import analysis, extraction, profiling
from tests.support import made_up
from tests.support.brute_force import Corpus
from tests.support.compare import assert_same_rows, run_reference_sql, get_physical_plan

pytestmark = pytest.mark.usefixtures("many_chunks")


def test_skewed_group_has_consecutive_row_numbers_across_chunks(spark):
    df = spark.range(900).selectExpr(
        "CASE WHEN id < 600 THEN 'hot' WHEN id < 700 THEN string(id) END AS name", "id"
    )
    assert (
        split_into_sorted_chunks(df, ["name"], ["id"])
        .filter("name = 'hot'")
        .select("chunk")
        .distinct()
        .count()
        > 3
    )
    expected = [("hot", n, n + 1) for n in range(600)] + [
        (str(n), n, 1) for n in range(600, 700)
    ]
    assert_same_rows(
        with_row_number(df, ["name"], ["id"]),
        expected + [(None, n, n - 699) for n in range(700, 900)],
    )


def test_salted_join_spreads_skewed_group_across_partitions(spark):
    df = spark.range(900).selectExpr("IF(id < 600, -1, id) AS deck", "id AS run_id")
    groups_df = df.groupBy("deck").agg(
        *exprs("count(*) AS copies", collect_salts_sql())
    )
    joined_df = join_salted_groups(df.hint("merge"), groups_df, ["deck"])
    assert_same_rows(
        joined_df,
        [(-1, n, 600) for n in range(600)] + [(n, n, 1) for n in range(600, 900)],
    )
    assert (
        joined_df.filter("copies > 1")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        == 8
    )


@pytest.mark.parametrize(("size", "win_share"), [(30, 0.5), (400, 0.01), (400, 0.9)])
def test_rolling_form_and_streaks_match_reference_across_chunks(
    spark, tmp_path, size, win_share
):
    rng = random.Random(size)
    runs = [
        made_up.make_solo_run(n, rng.random() < win_share, ascension=0)
        | {"profile_id": int(n % 9 == 0), "start_time": rng.randrange(50)}
        for n in range(size)
    ]
    source = made_up.write_data_folder(tmp_path, run_logs=runs, run_uploads=[])
    for job in (analysis.rolling_profile_form, analysis.ascension_progress):
        assert_same_rows(job(spark, source), run_reference_sql(job, source))


@pytest.mark.parametrize("job", [profiling.key_count_profile, profiling.key_domains])
def test_pages_and_positions_match_reference_across_chunks(spark, odd_folder, job):
    assert_same_rows(
        job(spark, odd_folder), getattr(Corpus(odd_folder), job.__name__)()
    )


def test_time_zone_join_spreads_guest_profile_across_partitions(
    spark, tmp_path, no_broadcasts
):
    files = [
        file | {"profile_id": made_up.GUEST_PROFILE_ID}
        for file in made_up.make_file_rows({f"p/{n}.run": "" for n in range(300)})
    ]
    source = made_up.write_data_folder(
        tmp_path, run_files=files, profiles=made_up.EDGE_CASE_PROFILES
    )
    local_time_df = extraction.run_local_time(spark, source)
    assert_same_rows(local_time_df, Corpus(source).run_local_time())
    assert (
        len(
            set(local_time_df.selectExpr("time_zone", "spark_partition_id()").collect())
        )
        == 8
    )


def test_value_shared_by_two_thousand_paths_is_joined_in_blocks(spark, tmp_path):
    files = made_up.make_file_rows(
        {"p/1.run": json.dumps({f"key{n}": "same" for n in range(2000)})}
    )
    pairs_df = profiling.path_relationships(
        spark, made_up.write_data_folder(tmp_path, run_files=files)
    )
    assert re.search(
        r"Exchange hashpartitioning\(value#\d+, block#", get_physical_plan(pairs_df)
    )
    assert (
        pairs_df.filter("from_path != to_path AND containment = 1").count()
        == 2000 * 1999
    )


def test_path_relationships_match_reference_without_broadcast_joins(
    spark, odd_folder, no_broadcasts
):
    assert_same_rows(
        profiling.path_relationships(spark, odd_folder),
        Corpus(odd_folder).path_relationships(),
    )

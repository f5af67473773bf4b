"""Test that jobs that assign row numbers per task return the same result when Spark recomputes shuffles."""

import pytest

from runlens.plans import analysis, modelling, profiling
from tests.support.compare import assert_same_rows, collect_records
from tests.support.losses import losing_shuffle_output


@pytest.mark.parametrize(
    "job",
    [
        profiling.key_count_profile,
        analysis.rolling_profile_form,
        modelling.frequent_card_sets,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, odd_folder, many_chunks, job
):
    expected = collect_records(job(spark, odd_folder))
    assert expected
    with losing_shuffle_output(spark):
        assert_same_rows(job(spark, odd_folder), expected)


def test_shuffle_output_loss_reruns_completed_tasks(spark):
    task_attempts = spark.sparkContext.accumulator(0)

    def count_task_attempt(batches):
        task_attempts.add(1)
        yield from batches

    shuffled_df = (
        spark.range(100, numPartitions=2)
        .mapInArrow(count_task_attempt, "id bigint")
        .repartition(8, "id")
    )
    delayed_df = shuffled_df.selectExpr(
        "id", "reflect('java.lang.Thread', 'sleep', 20L) AS pause"
    )
    with losing_shuffle_output(spark):
        # The second action would reuse the first action's shuffle output if it were not lost.
        assert len(delayed_df.collect()) == len(delayed_df.collect()) == 100
    assert task_attempts.value > 2

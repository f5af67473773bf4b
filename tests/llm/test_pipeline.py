import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from runlens import cli
from runlens.llm.__main__ import JOBS
from runlens.sources.workspace import stage
from tests.llm.corpus import (
    documents,
    mutate_text,
    make_edge_case_rows,
    random_text,
    words,
    write_data_folder,
)
from tests.llm.test_packing import both
from tests.support.compare import collect_records, read_parquet_records


@pytest.mark.parametrize("job", [*JOBS.values(), corpus_pipeline.run])
def test_empty_tables_produce_no_rows(spark, tmp_path, job):
    assert collect_records(job(spark, write_data_folder(tmp_path))) == []


def test_job_runs_from_cli(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    assert (
        cli.main(
            [
                "quality_verdicts",
                write_data_folder(tmp_path, documents=[(1, "short")]),
                str(tmp_path),
            ],
            JOBS,
        )
        == 0
    )
    assert [
        row["kept"] for row in read_parquet_records(tmp_path, "quality_verdicts")
    ] == [False]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    good_rows = [(n, random_text(rng, 80)) for n in range(30)] + [
        (30, random_text(rng, 50_000))
    ]
    # The password and the low-quality documents are synthetic test data.
    good_rows.append((31, f"{random_text(rng, 70)} password=hunter2hunter2"))
    bad_rows = [(n, random_text(rng, 80).replace(" ", "### ")) for n in range(100, 120)]
    duplicates = [(200, good_rows[0][1]), (201, mutate_text(rng, good_rows[1][1], 1))]
    labels = [(n, 1) for n, _ in good_rows[:20]] + [(n, 0) for n, _ in bad_rows[:10]]
    source = write_data_folder(tmp_path, labels=labels)
    rows = [
        (n, text, "long" if n == 30 else None, len(text or ""))
        for n, text in good_rows + bad_rows + duplicates + make_edge_case_rows()
    ]
    docs_df = documents(
        spark, rows, "doc_id bigint, text string, source string, n_chars bigint"
    )

    columns, results = docs_df.columns, {}
    for name, transform in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = stage(transform(spark, docs_df, source))
        results[name] = collect_records(docs_df)

    def get_doc_ids(stage_name):
        return sorted(row["doc_id"] for row in results[stage_name])

    assert get_doc_ids("quality_rules") == [-7, -7, *range(32), 200, 201]
    assert (
        get_doc_ids("near_duplicates") == get_doc_ids("secret_scan") == [-7, *range(32)]
    )
    redacted = {
        row["doc_id"]: row["text"]
        for row in results["secret_scan"]
        if row["doc_id"] >= 0
    }
    assert redacted == {
        n: text.replace("hunter2hunter2", "[REDACTED]") for n, text in good_rows
    }

    assert get_doc_ids("source_mix") == sorted([30, *[-7, *range(30), 31] * 3])
    words_before, words_after = (
        sum(len(words(row["text"])) for row in results[name])
        for name in ("secret_scan", "source_mix")
    )
    assert words_before == words_after
    assert all(row["n_chars"] == len(row["text"]) for row in results["source_mix"])

    packed_counts = Counter()
    expected_counts = Counter()
    for row in results["packing"]:
        packed_counts.update(
            (row["doc_id"], token)
            for token in np.frombuffer(row["ids"], "<u4").tolist()
        )
    for row in results["source_mix"]:
        expected_counts.update(
            (row["doc_id"], token) for token in [*both()[0].encode(row["text"]).ids, 0]
        )
    assert packed_counts == expected_counts

"""Batch boundaries, arrival order, crashes and restarts must not change a stream's result."""

import random
from functools import partial
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from screenforge.session import run_concurrently
from screenforge.storage.files import FileSystem
from screenforge.storage.scratch import get_checkpoint_folder
from screenforge.streaming import experiments, file_intake, omics
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    append_rows,
    assert_same_rows,
    collect_sorted,
    run_plain_sql,
    write_tables,
)

STREAMS = {
    experiments.stream_response_table: ["experiments"],
    experiments.stream_weekly_screening: ["experiments"],
    experiments.stream_trainable_pairs: ["experiments", "transcriptomics"],
    omics.stream_expression_merge: ["transcriptomics"],
    omics.stream_mutation_counts: ["mutations"],
    file_intake.stream_file_intake: ["download_files"],
}


def test_three_deliveries_and_a_crash_give_the_batch_results(
    spark, tmp_path, monkeypatch, subtests
):
    tables = generate_edge_case_tables(seed=1)
    for rows in tables.values():
        random.Random(0).shuffle(rows)
    folders = {job: tmp_path / job.__name__ for job in STREAMS}

    def run(job):
        return job(spark, str(folders[job]), work_dir=folders[job], files_per_batch=1)

    def crash(job):
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            run(job)

    def crash_after_publishing(files, source, target, rename=FileSystem.rename):
        rename(files, source, target)
        raise OSError("simulated crash")

    for job, streamed in STREAMS.items():
        write_tables(
            folders[job], **tables | {table: tables[table][:100] for table in streamed}
        )
    run_concurrently(spark, [partial(run, job) for job in STREAMS])

    for job, streamed in STREAMS.items():
        for table, start in product(streamed, (100, 101)):
            append_rows(folders[job], table, tables[table][start::2])
    with monkeypatch.context() as patch:
        patch.setattr(FileSystem, "rename", crash_after_publishing)
        run_concurrently(spark, [partial(crash, job) for job in STREAMS])

    for job, result in zip(
        STREAMS, run_concurrently(spark, [partial(run, job) for job in STREAMS])
    ):
        with subtests.test(job.__name__):
            assert len(list(folders[job].glob("*/checkpoint/commits/[0-9]"))) == 3
            assert_same_rows(
                result.toArrow(), run_plain_sql(job.__name__, folders[job])
            )


def test_a_preferred_dataset_takes_a_sample_over_whole(spark, tmp_path):
    datasets = [("best", 0), ("good", 1), ("poor", 2)]
    tested = [(1, name, "d", 1, "s", "auc", 1.0) for name, _ in datasets]
    data_dir = write_tables(tmp_path / "in", datasets=datasets, experiments=tested)
    steps = [
        (
            [(1, "poor", 1, 1.0), (1, "poor", 2, 2.0)],
            [(1, "poor", 1.0), (2, "poor", 2.0)],
        ),
        ([(1, "good", 2, 4.0), (1, "poor", 3, 3.0)], [(2, "good", 4.0)]),
        ([(1, "good", 2, 6.0), (1, "poor", 1, 1.0)], [(2, "good", 5.0)]),
        ([(1, "best", 9, None)], []),
    ]
    scratch = Path(get_checkpoint_folder(spark).removeprefix("file:"))
    scratch_files = set(scratch.rglob("part-*"))
    for arrivals, cells in steps:
        append_rows(data_dir, "transcriptomics", arrivals)
        merged = omics.stream_expression_merge(spark, data_dir, work_dir=tmp_path)
        assert collect_sorted(merged, "entrez_id", "dataset", "reading") == cells
    assert set(scratch.rglob("part-*")) == scratch_files

"""Check that response and matrix rows are ordered by the same shuffle that groups their inputs."""

import pytest

from screenforge.jobs.features import expression_matrix
from screenforge.operators import grouping
from screenforge.plans.matrices import EXPRESSION
from tests.support import (
    read_tsv_rows,
    collect_sorted,
    capture_materialized,
    write_tables,
)


def test_large_matrix_is_grouped_and_sorted_in_one_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 20)
    materialized = capture_materialized("screenforge.operators.numbering", monkeypatch)
    samples_by_dataset = {
        "b": range(0, 200, 3),
        "a": [sample for sample in range(200) if sample % 3],
    }
    data_dir = write_tables(
        tmp_path,
        datasets=[("b", 0), ("a", 1)],
        experiments=[
            (1, dataset, "d", 24, "s", "auc", 0.5) for dataset in samples_by_dataset
        ],
        transcriptomics=[
            *((s, "a", 7, 1.5) for s in range(200)),
            *((s, "b", 8, 2.5) for s in samples_by_dataset["b"]),
        ],
    )
    cells_df = expression_matrix(spark, data_dir, work_dir=tmp_path)
    materialized["numbered"].explain()
    assert capsys.readouterr().out.count("+- Exchange") == 1

    values = {"b": ["0.0", "2.5"], "a": ["1.5", "0.0"]}
    expected = [
        [f"SAMPLE_ID_{s}", *values[dataset]]
        for dataset, samples in samples_by_dataset.items()
        for s in samples
    ]
    assert read_tsv_rows(tmp_path / "data_out" / EXPRESSION.file)[3:] == expected
    positions = collect_sorted(
        cells_df.filter("gene_pos = 0"), "sample_pos", "sample_label"
    )
    assert positions == list(enumerate(row[0] for row in expected))

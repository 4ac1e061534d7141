"""Test high-cardinality aggregations, with ROWS_PER_TASK lowered to exercise the large-table code paths."""

import re
from dataclasses import replace

import pytest

from screenforge.audits.inventory import replicate_variability
from screenforge.audits.overlap import cross_study_overlap
from screenforge.jobs.features import merged_omics_cells
from screenforge.operators import grouping
from screenforge.plans.matrices import EXPRESSION, MUTATION_COUNT, build_feature_matrix
from screenforge.plans.omics import merged_cells, owner_cells
from screenforge.sources.screens import Screens
from tests.support import (
    assert_same_rows,
    collect_sorted,
    run_plain_sql,
    capture_materialized,
    write_tables,
)


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 10_000)


@pytest.fixture
def shuffles_of(capsys):
    def get_shuffles(df) -> list[str]:
        df.explain()
        return re.findall(r"Exchange hashpartitioning.*", capsys.readouterr().out)

    return get_shuffles


def test_repartition_scales_with_row_count_and_skips_skewed_input(spark):
    df = spark.range(300_000).selectExpr(
        "id DIV 3 AS spread", "least(id, 100000) AS hot"
    )
    assert grouping.repartition_by_keys(df, ["spread"]).rdd.getNumPartitions() == 30
    assert grouping.repartition_by_keys(df, ["hot"]) is df


def test_large_omics_merge_uses_one_shuffle(spark, screens_dir, shuffles_of):
    assert (
        len(
            shuffles_of(
                merged_cells(Screens.open(spark, screens_dir), "transcriptomics")
            )
        )
        == 1
    )
    assert_same_rows(
        merged_omics_cells(spark, screens_dir).toArrow(),
        run_plain_sql("merged_omics_cells", screens_dir),
    )


def test_skewed_omics_merge_uses_explicit_partition_counts(spark, shuffles_of):
    readings_df = spark.range(120_000).selectExpr(
        "least(id DIV 100, 1000) AS sample_id",
        "id % 50 AS entrez_id",
        "int(id DIV 50 % 2) AS dataset_rank",
    )
    cells_df = owner_cells(
        readings_df.selectExpr("*", "double(entrez_id + dataset_rank) AS reading")
    )
    assert [
        ", 12), REPARTITION_BY_NUM" in shuffle for shuffle in shuffles_of(cells_df)
    ] == [True, True]
    assert collect_sorted(
        cells_df.filter("reading = entrez_id").groupBy("n_readings").count()
    ) == [(1, 50_000), (200, 50)]


def test_replicate_variability_uses_two_shuffles(spark, screens_dir, shuffles_of):
    result = replicate_variability(spark, screens_dir)
    assert len(shuffles_of(result)) == 2
    assert_same_rows(
        result.toArrow(), run_plain_sql("replicate_variability", screens_dir)
    )


def test_cross_study_overlap_uses_explicit_partition_counts(
    spark, screens_dir, shuffles_of
):
    result = cross_study_overlap(spark, screens_dir)
    assert sum("REPARTITION_BY_NUM" in shuffle for shuffle in shuffles_of(result)) == 2
    assert_same_rows(
        result.toArrow(), run_plain_sql("cross_study_overlap", screens_dir)
    )


@pytest.mark.parametrize(
    ("layout", "n_resent"), [(EXPRESSION, 0), (EXPRESSION, 200), (MUTATION_COUNT, 0)]
)
def test_matrix_partitions_are_sized_with_4x_headroom(
    spark, tmp_path, monkeypatch, capsys, layout, n_resent
):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 100)
    materialized = capture_materialized("screenforge.operators.numbering", monkeypatch)
    low, high = (1.0, 4.0) if layout is EXPRESSION else ("x", "y")
    cells = [(7, low), (7, low), (7, high), (8, None), (None, high)]
    rows = [(sample, "a", *cell) for sample in range(100) for cell in cells] + [
        (0, "a", 8, None)
    ] * n_resent
    data_dir = write_tables(
        tmp_path,
        datasets=[("a", 0)],
        experiments=[(1, "a", "d", 24, "s", "auc", 0.5)],
        **{layout.table: rows},
    )
    matrix = build_feature_matrix(
        Screens.open(spark, data_dir), replace(layout, gene_filter="true")
    )

    materialized["numbered"].explain()
    partition_counts = re.findall(
        r"(\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out
    )
    assert set(map(int, partition_counts)) == {4 * (400 + n_resent) // 100}
    assert collect_sorted(matrix.vectors(), "sample_pos", "values") == [
        (sample, [2, 0]) for sample in range(100)
    ]

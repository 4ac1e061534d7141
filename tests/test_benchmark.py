"""Tests for the files written to the benchmark output directory."""

from pathlib import Path

import pytest

from screenforge import cli
from screenforge.jobs.features import expression_sample_vectors
from tests.support import read_output_text, collect_sorted, write_tables
from tests.worked_example import WORKED_EXAMPLE

# Tabs are shown as "|".
EXAMPLE_FILES = {
    "y_data/response.tsv": [
        "sample_label|chem_id|time_h|study|fit_auc|fit_ic50|fit_r2|fit_ec50se|fit_einf|fit_hs|aac|auc|dss",
        "SAMPLE_ID_2|A|24|s1||||||||0.5|3.0",
        "SAMPLE_ID_10|B||s1||||||||1.0|",
        "SAMPLE_ID_2|A|24|s1||||||||0.125|",
        "SAMPLE_ID_3|B|48|s2||||||||0.5|",
    ],
    "splits/b_all.txt": ["0", "1", "2"],
    "splits/a_all.txt": ["0", "2", "3"],
    "x_data/cancer_gene_expression.tsv": [
        "ensembl_gene_id|E9|E2|E3|0",
        "entrez_id|101|102|102|103",
        "gene_symbol|GA|GB|GB2|0",
        "SAMPLE_ID_2|0.5|0.0|0.0|0.0",
        "SAMPLE_ID_3|0.0|2.5|2.5|0.0",
    ],
    "x_data/cancer_copy_number.tsv": [
        "entrez_id|0|101|102|102|103",
        "gene_symbol||GA|GB|GB2|",
        "ensembl_gene_id||E9|E2|E3|",
        "SAMPLE_ID_2|1.3|0.5|1.0|1.0|1.0",
        "SAMPLE_ID_3|1.0|1.0|2.5|2.5|1.0",
    ],
    "x_data/cancer_discretized_copy_number.tsv": [
        "entrez_id|0|101|102|102|103",
        "gene_symbol||GA|GB|GB2|",
        "ensembl_gene_id||E9|E2|E3|",
        "SAMPLE_ID_2|1|-2|0|0|0",
        "SAMPLE_ID_3|0|0|||0",
    ],
    "x_data/cancer_mutation_count.tsv": [
        "entrez_id|101|102|102",
        "gene_symbol|GA|GB|GB2",
        "ensembl_gene_id|E9|E2|E3",
        "SAMPLE_ID_10|0|0|0",
        "SAMPLE_ID_2|2|0|0",
        "SAMPLE_ID_3|0|0|0",
    ],
}


def read_output_files(work_dir: Path) -> dict[str, str]:
    output_dir = work_dir / "data_out"
    return {
        str(path.relative_to(output_dir)): read_output_text(path)
        for path in output_dir.glob("[!_]*/*")
    }


def test_sample_vectors_match_expression_matrix_rows(spark, example_dir):
    assert collect_sorted(expression_sample_vectors(spark, example_dir)) == [
        ("SAMPLE_ID_2", 0, [0.5, 0.0, 0.0, 0.0]),
        ("SAMPLE_ID_3", 1, [0.0, 2.5, 2.5, 0.0]),
    ]


def test_cli_builds_benchmark_and_requires_overwrite_to_rebuild(
    spark, tmp_path, capsys, caplog
):
    label_tables = {
        table: WORKED_EXAMPLE[table] for table in ("datasets", "experiments")
    }
    data_dir = write_tables(tmp_path, **label_tables)
    command = ["build", data_dir, str(tmp_path), "--split-type", "drug-blind"]
    assert cli.main([*command, "--num-splits", "2", "--seeds", "5", "6"]) == 0
    assert "y_data/response.tsv\t4\t13\t4" in capsys.readouterr().out
    assert "cancer_mutation_count.tsv would have no data lines" in caplog.text
    assert not any(name.startswith("x_data") for name in read_output_files(tmp_path))

    assert cli.main(command) == 1
    assert cli.main([*command, "--num-splits", "1", "--overwrite"]) == 0
    assert len(read_output_files(tmp_path)) == 1 + 2 * 4
    with pytest.raises(SystemExit):
        cli.main([*command, "--seeds", "5"])


def test_cli_writes_report_as_parquet(spark, example_dir, tmp_path):
    assert (
        cli.main(["report", "jobs.features.gene_reference", example_dir, str(tmp_path)])
        == 0
    )
    report_df = spark.read.parquet(f"{tmp_path}/gene_reference")
    assert collect_sorted(report_df) == [
        (101, "GA", "E9"),
        (102, "GB", "E2"),
        (102, "GB2", "E3"),
    ]
    with pytest.raises(SystemExit):
        cli.main(["report", "jobs.features.nothing", example_dir, str(tmp_path)])

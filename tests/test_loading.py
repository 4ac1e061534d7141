"""Test text file ingestion. All input files are synthetic, and some are deliberately malformed."""

import gzip

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from screenforge.errors import OutputExistsError
from screenforge.jobs.intake import (
    Intake,
    load_datasets,
    load_experiment_files,
    quarantine_bad_lines,
)
from screenforge.plans.genes import gene_annotations
from screenforge.schemas import DOWNLOAD_KINDS
from screenforge.sources.bundles import load_bundles
from screenforge.sources.downloads import CHUNK_LINES, read_download_folder
from tests.support import collect_sorted, write_tables

HEADER = "sample_id,drug_id,time_h,study,metric,reading"


def write_single_download(folder, lines: list[str]) -> str:
    download = (
        1,
        "a",
        "experiments",
        "a.csv",
        "\r\n".join(["\N{BYTE ORDER MARK}" + HEADER, *lines]),
    )
    return write_tables(folder, datasets=[("a", 0)], download_files=[download])


def place(folder, files: dict[str, str | bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def test_bad_lines_are_quarantined_with_first_matching_reason(spark, tmp_path):
    reason_by_line = {
        "1,d,24,s,auc,0.5": None,
        "": None,
        HEADER: "repeated_header",
        "x,d,24,s,auc": "field_count",
        "1,d,24,s,auc,0,53": "field_count",
        '1,"d"x,24,s,auc,0.5': "field_count",
        "NA,d,24,s,auc,<0.001": "bad_number",
        '"",d,24,s,auc,0.5': "no_sample",
        '2.0, d ,"NA",,NaN,': None,
    }
    data_dir = write_single_download(tmp_path, list(reason_by_line))
    expected = [
        (1, line_no, reason, line)
        for line_no, (line, reason) in enumerate(reason_by_line.items(), 2)
        if reason
    ]
    assert collect_sorted(quarantine_bad_lines(spark, data_dir)) == expected
    assert collect_sorted(load_experiment_files(spark, data_dir)) == [
        (1, 2, "a", 1, "d", 24, "s", "auc", 0.5),
        (1, 10, "a", 2, " d ", None, None, None, None),
    ]


def test_line_numbers_are_preserved_across_chunks(spark, tmp_path):
    line_numbers = range(2, 3 * CHUNK_LINES + 2)
    df = load_experiment_files(
        spark,
        write_single_download(tmp_path, [f"{i},d,1,s,auc,1" for i in line_numbers]),
    )
    assert collect_sorted(df, "line_no", "sample_id") == [(i, i) for i in line_numbers]


def test_load_datasets_matches_reference_schemas_and_requires_overwrite_to_reload(
    spark, screens_dir, tmp_path
):
    load_datasets(spark, screens_dir, work_dir=tmp_path)
    with pytest.raises(OutputExistsError):
        load_datasets(spark, screens_dir, work_dir=tmp_path)
    summary = load_datasets(
        spark, screens_dir, work_dir=tmp_path, overwrite=True
    ).collect()
    for kind in DOWNLOAD_KINDS:
        loaded_df = spark.read.parquet(f"{tmp_path}/data_loaded/{kind}")
        assert (
            loaded_df.dtypes
            == spark.read.parquet(f"{screens_dir}/{kind}.parquet").dtypes
        )
        assert loaded_df.count() == sum(
            row.n_rows for row in summary if row.kind == kind
        )


def test_intake_loads_and_validates_files_from_folder(spark, tmp_path):
    files = {
        "a b/drugs/1.tsv": "smiles\tdrug_id\nC\\C\tβ\n",
        "a b/drugs/2.csv": "drug_id\nd\n",
    }
    intake = Intake.of(read_download_folder(spark, place(tmp_path, files)))
    assert collect_sorted(intake.tables()["drugs"]) == [("β", "a b", None, "C\\C")]
    assert collect_sorted(intake.files, "missing_columns", "verdict") == [
        ("", "ok"),
        ("smiles", "rejected"),
    ]


@pytest.fixture(scope="module")
def bundles(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("bundles")
    genes_csv = "entrez_id,gene_symbol,other_id,other_id_source\n1.0,G,E9,ensembl_gene\n1.0,G,E1,ensembl_gene\n"
    files = {
        "z/genes.csv.gz": gzip.compress(genes_csv.encode()),
        "z/experiments.csv": "model,drug_id,time_h,study,metric,reading\n1.0,d,NA,s,auc,0.5\n",
        "z/drugs.parquet": "not Parquet",
        "m/experiments.tsv": "reading\tmetric\tdrug_id\tmodel\n0.25\tauc\td\t2\n",
        "b/experiments.csv": "drug_id\nd\n",
    }
    place(root, files)
    columns = {
        "reading": [1.5, 2.5],
        "entrez_id": [1.0, float("nan")],
        "model": [3.0, 3.0],
    }
    pq.write_table(pa.table(columns), root / "b/transcriptomics.parquet")
    return load_bundles(spark, str(root), ["z", "m", "b"], {"model": "sample_id"})


def test_bundles_are_aligned_by_column_name_across_formats(bundles):
    experiments_df = bundles.screens.table("experiments").drop(
        "measured_at", "received_at"
    )
    assert collect_sorted(experiments_df) == [
        (1, "z", "d", None, "s", "auc", 0.5),
        (2, "m", "d", None, None, "auc", 0.25),
    ]
    assert collect_sorted(
        bundles.screens.table("transcriptomics"), "sample_id", "entrez_id"
    ) == [(3, 1), (3, None)]


def test_gene_deduplication_keeps_first_record_in_file(bundles):
    assert collect_sorted(gene_annotations(bundles.screens)) == [(1, "G", "E9")]


def test_file_split_across_partitions_preserves_header_and_line_numbers(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    lines = [
        "mutation,entrez_id,sample_id",
        *(f"m,7,{i if i % 100 else 'junk'}" for i in range(2, 1001)),
    ]
    bundles = load_bundles(
        session, place(tmp_path, {"a/mutations.csv": "\n".join(lines)})
    )
    assert collect_sorted(bundles.bad_lines, "line_no") == [
        (i,) for i in range(100, 1001, 100)
    ]
    assert collect_sorted(bundles.screens.table("mutations"), "sample_id") == [
        (i,) for i in range(2, 1001) if i % 100
    ]


def test_small_text_files_load_without_spark_text_scan(spark, tmp_path, monkeypatch):
    files = {
        f"a/mutations/{i}.csv": f"sample_id,entrez_id,mutation\n{i},7,m\n"
        for i in range(50)
    }
    root = place(tmp_path, files | {"a/mutations/short.csv": "sample_id\n1\n"})
    monkeypatch.setattr(
        type(spark.read),
        "text",
        lambda *_, **__: pytest.fail("a scan lists the pieces"),
    )
    bundles = load_bundles(spark, root)
    assert collect_sorted(bundles.screens.table("mutations"), "sample_id") == [
        (i,) for i in range(50)
    ]
    assert collect_sorted(bundles.flawed_pieces, "file_name", "verdict") == [
        ("mutations/short.csv", "rejected")
    ]


@pytest.mark.parametrize(
    ("small_bytes", "is_reached"), [(1_000, True), (40, True), (1_000, False)]
)
def test_load_result_is_independent_of_file_size_and_filesystem(
    spark, tmp_path, monkeypatch, small_bytes, is_reached
):
    monkeypatch.setattr("screenforge.sources.bundles.SMALL_PIECE_BYTES", small_bytes)
    monkeypatch.setattr("screenforge.sources.bundles.can_reach", lambda _: is_reached)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "32")
    header = "sample_id,entrez_id,mutation\n"
    folder = "a+b 5%/mutations"
    files = {
        "1.csv": "1,7,m\n",
        "more/2 +.csv": "2,7,m\njunk,7,m\n3,7,m\n",
        "_draft/3.csv": "9,7,m\n",
    }
    root = place(
        tmp_path, {f"{folder}/{name}": header + lines for name, lines in files.items()}
    )
    with pa.output_stream(f"{root}/{folder}/4.csv.gz") as gzip_stream:
        gzip_stream.write(f"{header}4,7,m\n".encode())
    bundles = load_bundles(session, root)
    assert bundles.flaws == []
    assert collect_sorted(bundles.screens.table("mutations"), "sample_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert collect_sorted(bundles.bad_lines) == [
        ("a+b 5%", "mutations/more/2 +.csv", 3, "bad_number", "junk,7,m")
    ]

"""Ingestion jobs that parse downloaded text files into typed tables and report rejected data."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenforge.schemas import DOWNLOAD_KINDS, TABLE_COLUMNS
from screenforge.session import run_concurrently
from screenforge.sources.downloads import (
    FILE_REPORT_COLUMNS,
    bad_lines,
    parse_lines,
    validate_file_headers,
    table_rows,
    rows_with_lineage,
)
from screenforge.sources.screens import Screens, TableSource
from screenforge.storage.publish import publishing_all
from screenforge.storage.scratch import materialize
from screenforge.storage.work_folder import DOWNLOADS_FOLDER, LOADED_FOLDER, WorkFolder

INVALID_FILES = "flawed_files"
BAD_LINES = "bad_lines"


@dataclass(frozen=True)
class Intake:
    """Per-file and per-line results of one validation and parsing pass over the downloads."""

    files: DataFrame
    lines: DataFrame

    @classmethod
    def of(cls, downloads: DataFrame) -> "Intake":
        validated_files = validate_file_headers(downloads)
        tasks = [
            lambda: materialize(
                validated_files.select(*FILE_REPORT_COLUMNS), "screened-files"
            ),
            lambda: materialize(parse_lines(validated_files), "parsed-lines"),
        ]
        return cls(*run_concurrently(downloads.sparkSession, tasks))

    def tables(self) -> dict[str, DataFrame]:
        """Return the valid rows as one typed table per kind."""
        return {kind: table_rows(self.lines, kind) for kind in DOWNLOAD_KINDS}

    def quarantine(self) -> dict[str, DataFrame]:
        """Return the invalid files and lines, each with its failure reason."""
        return {
            INVALID_FILES: self.files.filter("verdict != 'ok'"),
            BAD_LINES: bad_lines(self.lines),
        }

    def summary(self) -> DataFrame:
        """Summarize loaded and rejected data per dataset and kind."""
        file_stats = self.files.groupBy("dataset", "kind").agg(
            F.expr("count(*) AS n_files"),
            F.expr("count_if(verdict = 'rejected') AS n_rejected_files"),
        )
        line_stats = self.lines.groupBy("dataset", "kind").agg(
            F.expr("count(reason) AS n_bad_lines"),
            F.expr("count_if(reason IS NULL) AS n_rows"),
            F.expr(
                "count(DISTINCT sample_id) FILTER (WHERE reason IS NULL) AS n_samples"
            ),
            F.expr(
                "count(DISTINCT entrez_id) FILTER (WHERE reason IS NULL) AS n_genes"
            ),
            F.expr("sum(reading) FILTER (WHERE reason IS NULL) AS reading_sum"),
        )
        count_columns = ["n_bad_lines", "n_rows", "n_samples", "n_genes"]
        return file_stats.join(line_stats, ["dataset", "kind"], "left").fillna(
            0, count_columns
        )


def stage_and_load(screens: Screens, work_folder: WorkFolder) -> Intake:
    """Stage the listed datasets' downloads under ``data_in_tmp`` and load them from there.

    Staged data is partitioned by dataset and kind. File contents are packed unchanged into Parquet to
    avoid the small files problem: billions of files of a few kilobytes would overwhelm the file system.
    The typed tables and quarantine tables are written under ``data_loaded``.
    """
    downloads = screens.listed("download_files").select(
        *TABLE_COLUMNS["download_files"]
    )
    intake = Intake.of(
        work_folder.save(downloads, DOWNLOADS_FOLDER, ("dataset", "kind"))
    )
    outputs = intake.tables() | intake.quarantine()
    run_concurrently(
        work_folder.spark,
        [
            partial(work_folder.save, df, f"{LOADED_FOLDER}/{name}")
            for name, df in outputs.items()
        ],
    )
    return intake


def load_datasets(
    spark: SparkSession,
    tables: TableSource,
    *,
    work_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Load all listed datasets' downloads and return a summary covering every file and line.

    Output folders are published together after the load completes, so a retry never loads a file twice.
    """
    work_folder = WorkFolder.at(spark, work_dir, overwrite)
    with publishing_all(
        spark, work_folder.root, [DOWNLOADS_FOLDER, LOADED_FOLDER], overwrite
    ) as staging_dir:
        intake = stage_and_load(
            Screens.open(spark, tables), WorkFolder(spark, staging_dir)
        )
    return intake.summary()


def screen_dataset_files(
    spark: SparkSession,
    tables: TableSource,
    *,
    work_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Check every download's header for required columns and save a report of the invalid files."""
    work_folder = WorkFolder.at(spark, work_dir, overwrite)
    work_folder.claim(INVALID_FILES)
    validated_files = validate_file_headers(
        Screens.open(spark, tables).table("download_files")
    )
    report = materialize(validated_files.select(*FILE_REPORT_COLUMNS), "screened-files")
    work_folder.save(report.filter("verdict != 'ok'"), INVALID_FILES)
    return report


def quarantine_bad_lines(
    spark: SparkSession,
    tables: TableSource,
    *,
    work_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Save the downloaded lines that fail to parse, each with its source location and failure reason."""
    parsed_lines = parse_lines(
        validate_file_headers(Screens.open(spark, tables).table("download_files"))
    )
    return WorkFolder.at(spark, work_dir, overwrite).save(
        bad_lines(parsed_lines), BAD_LINES
    )


def load_experiment_files(
    spark: SparkSession,
    tables: TableSource,
    *,
    work_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Save the rows of all experiment files, regardless of file layout, partitioned by dataset."""
    experiments = _read_downloads_with_lineage(
        Screens.open(spark, tables), "experiments"
    )
    return WorkFolder.at(spark, work_dir, overwrite).save(
        experiments, "experiment_rows", ("dataset",)
    )


def load_drug_files(
    spark: SparkSession,
    tables: TableSource,
    *,
    work_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Save the rows of all drug files, with names and structures exactly as published."""
    drugs = _read_downloads_with_lineage(Screens.open(spark, tables), "drugs")
    return WorkFolder.at(spark, work_dir, overwrite).save(drugs, "drug_rows")


def _read_downloads_with_lineage(screens: Screens, kind: str) -> DataFrame:
    return rows_with_lineage(
        parse_lines(validate_file_headers(screens.listed("download_files")), [kind]),
        kind,
    )

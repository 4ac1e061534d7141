"""Incremental ingestion of downloads. Rerunning with the same work folder processes only new files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenforge.jobs.intake import Intake
from screenforge.operators.joins import union_all
from screenforge.session import run_concurrently
from screenforge.sources.screens import Screens
from screenforge.storage.buckets import in_bucket_order, in_buckets_of
from screenforge.storage.files import FileSystem
from screenforge.storage.scratch import materialize
from screenforge.storage.stored_table import append_once
from screenforge.storage.work_folder import WorkFolder
from screenforge.streaming.runner import read_stream, run_available_now

# One row per distinct delivery per batch. Also used to deduplicate deliveries across batches.
LEDGER_TABLE = "ledger"

_SOURCE_KEY = ["dataset", "kind"]
_DELIVERY_KEY = [*_SOURCE_KEY, "file_name", "digest"]
_COUNT_COLUMNS = ("n_files", "n_deliveries", "n_rejected", "n_bad_lines", "n_rows")
_LEDGER_SCHEMA = ", ".join(
    [
        *(f"{column} string" for column in _DELIVERY_KEY),
        *(f"{column} bigint" for column in _COUNT_COLUMNS),
        "batch bigint",
    ]
)


def stream_file_intake(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Validate and load each download exactly once, regardless of how often or how late it is resent.

    Files with the same dataset, kind, name and text count as one *delivery*. Valid rows are appended to
    one table per kind; invalid files and malformed lines are quarantined. Returns the cumulative totals.
    """
    catalog = Screens.open(spark, data_dir).catalog
    files = catalog.keep(
        read_stream(spark, data_dir, "download_files", files_per_batch)
    )
    stream_dir = WorkFolder.at(spark, work_dir).path("intake_stream")
    FileSystem(spark, stream_dir).make_folder(f"{stream_dir}/{LEDGER_TABLE}")
    run_available_now(files, stream_dir, partial(_load_batch, stream_dir))
    agg_exprs = [
        F.expr(f"coalesce(sum({column}), 0) AS {column}") for column in _COUNT_COLUMNS
    ]
    return _read_ledger(spark, stream_dir).groupBy(_SOURCE_KEY).agg(*agg_exprs)


def _load_batch(stream_dir: str, files: DataFrame, batch_id: int) -> None:
    spark = files.sparkSession
    deliveries = materialize(
        files.withColumn("digest", F.expr("coalesce(sha2(file_text, 256), 'no text')"))
        .groupBy(_DELIVERY_KEY)
        .agg(F.min("file_id").alias("file_id"), F.count("*").alias("n_files")),
        "deliveries",
    )
    bucket_filter = in_buckets_of(
        deliveries, _DELIVERY_KEY, f"{stream_dir}/{LEDGER_TABLE}/batch=0"
    )
    processed_deliveries = (
        _read_ledger(spark, stream_dir)
        .filter(f"batch < {batch_id}")
        .filter(bucket_filter)
    )
    new_deliveries = deliveries.join(processed_deliveries, _DELIVERY_KEY, "left_anti")
    intake = Intake.of(files.join(new_deliveries, "file_id", "left_semi"))

    file_stats = (
        union_all([intake.files, intake.lines])
        .groupBy("file_id")
        .agg(
            F.expr("count(verdict) AS n_deliveries"),
            F.expr("count_if(verdict = 'rejected') AS n_rejected"),
            F.expr("count(reason) AS n_bad_lines"),
            F.expr("count(line_no) - count(reason) AS n_rows"),
        )
    )
    ledger_entries = in_bucket_order(
        deliveries.join(file_stats, "file_id", "left"), _DELIVERY_KEY, ["file_id"]
    )
    outputs = intake.tables() | intake.quarantine() | {LEDGER_TABLE: ledger_entries}
    run_concurrently(
        spark,
        [
            partial(append_once, df, f"{stream_dir}/{name}", batch_id)
            for name, df in outputs.items()
        ],
    )


def _read_ledger(spark: SparkSession, stream_dir: str) -> DataFrame:
    return spark.read.schema(f"{_LEDGER_SCHEMA}, _bucket int").parquet(
        f"{stream_dir}/{LEDGER_TABLE}"
    )

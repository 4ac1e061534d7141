"""Manifest statistics computed by reading back a benchmark's output files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenforge.functions.values import is_finite
from screenforge.operators.bounded import create_small_df
from screenforge.session import run_concurrently
from screenforge.sources.benchmark_files import (
    MatrixFile,
    Renames,
    read_header,
    read_response,
    read_row_lists,
    resolve_lists,
    scan_response,
)
from screenforge.storage.work_folder import (
    RESPONSE_FILE,
    SPLITS_FOLDER,
    STRUCTURES_FILE,
)


def with_header_and_checksum(
    manifest: DataFrame, benchmark_dir: str, renames: Renames = None
) -> DataFrame:
    """Add each table's ``header`` and a checksum, ``value_sum``; both are null for split lists.

    The header holds the column names, or the labels of a matrix's header rows. The checksum is the sum
    of the absolute values of the response table's finite AUC values, or of a matrix's finite cells.
    """
    spark = manifest.sparkSession
    paths = [
        row.path
        for row in manifest.filter(
            ~F.col("path").startswith(f"{SPLITS_FOLDER}/")
        ).collect()
    ]
    stats = run_concurrently(
        spark,
        [
            partial(_read_header_and_checksum, spark, benchmark_dir, path, renames)
            for path in paths
        ],
    )
    return manifest.join(
        create_small_df(spark, stats, "path string, header string, value_sum double"),
        "path",
        "left",
    )


def with_drug_counts(
    manifest: DataFrame, benchmark_dir: str, renames: Renames = None
) -> DataFrame:
    """Add ``n_drugs``, the distinct drug count of each split list; null counts as a distinct value."""
    spark = manifest.sparkSession
    response = read_response(
        spark, f"{benchmark_dir}/{RESPONSE_FILE}", renames, ["chem_id"]
    )
    counts = (
        resolve_lists(
            read_row_lists(spark, f"{benchmark_dir}/{SPLITS_FOLDER}"), response
        )
        .groupBy(F.concat(F.lit(f"{SPLITS_FOLDER}/"), "list_name").alias("path"))
        .agg(F.count_distinct(F.struct("chem_id")).alias("n_drugs"))
    )
    n_drugs = F.when(
        F.col("path").startswith(f"{SPLITS_FOLDER}/"), F.coalesce("n_drugs", F.lit(0))
    )
    return manifest.join(counts, "path", "left").withColumn("n_drugs", n_drugs)


def _read_header_and_checksum(
    spark: SparkSession, benchmark_dir: str, path: str, renames: Renames
) -> tuple:
    full_path = f"{benchmark_dir}/{path}"
    if path == STRUCTURES_FILE:
        return path, ",".join(read_header(spark, full_path)), None
    if path == RESPONSE_FILE:
        header = read_header(spark, full_path)
        records = scan_response(spark, full_path, renames)
        fields = records.select("auc" if "auc" in records.columns else F.lit(""))
    else:
        header, _, lines = MatrixFile.open(spark, full_path, renames)
        # Skip parsing zeros: most counts and calls are 0, which does not affect the sum.
        fields = lines.select(F.explode_outer(F.array_remove("cells", "0")))
    values = fields.toDF("field").selectExpr(
        "abs(try_cast(nullif(field, '') AS DOUBLE)) AS value"
    )
    return (
        path,
        ",".join(header),
        values.agg(F.sum(F.when(is_finite("value"), F.col("value")))).first()[0] or 0.0,
    )

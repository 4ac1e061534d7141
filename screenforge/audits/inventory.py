"""Dataset profiling: row counts, cardinalities, metrics, value distributions and replicate variability."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenforge.functions.statistics import sample_variance, squared_deviations
from screenforge.functions.values import is_finite, nan_to_null
from screenforge.operators.grouping import repartition_by_keys
from screenforge.operators.joins import union_all
from screenforge.plans.response import is_response_metric
from screenforge.schemas import DOWNLOAD_KINDS, EXPERIMENT_KEY, OMICS_KINDS
from screenforge.sources.screens import Screens, TableSource

COUNTED_TABLES = ("experiments", "genes", *DOWNLOAD_KINDS[1:])

# 2**14 registers give a standard error of 0.8%.
SKETCH_PRECISION = 14

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def dataset_catalog(spark: SparkSession, tables: TableSource) -> DataFrame:
    """List every dataset referenced by any table, with its row counts per table and its role in the benchmark."""
    screens = Screens.open(spark, tables)
    row_counts = [
        screens.table(table).groupBy("dataset").agg(F.count("*").alias(f"n_{table}"))
        for table in COUNTED_TABLES
    ]
    totals = [
        F.expr(f"coalesce(sum(n_{table}), 0) AS n_{table}") for table in COUNTED_TABLES
    ]
    return (
        union_all([screens.table("datasets"), *row_counts])
        .groupBy("dataset")
        .agg(F.min("dataset_ord").alias("dataset_ord"), *totals)
        .withColumn(
            "in_benchmark", F.expr("dataset_ord IS NOT NULL AND n_experiments > 0")
        )
        .withColumn(
            "gene_source", F.col("dataset").isin(list(screens.catalog.names[:1]))
        )
    )


def metric_profile(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Profile every reported metric, including unused ones, per dataset and overall.

    Misspelled metrics appear with ``in_response`` set to false. The overall rows have a null ``dataset``.
    """
    experiments = Screens.open(spark, tables).listed("experiments")
    return (
        experiments.withColumn("finite", F.when(is_finite("reading"), F.col("reading")))
        .groupingSets([["dataset", "metric"], ["metric"]], "dataset", "metric")
        .agg(
            F.coalesce(is_response_metric(), F.lit(False)).alias("in_response"),
            F.count("*").alias("n_rows"),
            F.count_if(nan_to_null("reading").isNull()).alias("n_missing"),
            F.min("finite").alias("min_reading"),
            F.max("finite").alias("max_reading"),
            F.avg("finite").alias("mean_reading"),
            F.sqrt(sample_variance("finite")).alias("sd_reading"),
        )
    )


def replicate_variability(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Measure the variability between replicates, which are averaged in the response table.

    Rows that match in every column are treated as duplicates and do not count as replicates.
    """
    measurement_keys = ["dataset", *EXPERIMENT_KEY, "metric"]
    readings = (
        Screens.open(spark, tables)
        .listed("experiments")
        .filter(is_response_metric() & is_finite("reading"))
    )
    replicates = (
        repartition_by_keys(readings.drop("dataset_rank"), ["dataset", *EXPERIMENT_KEY])
        .distinct()
        .groupBy(measurement_keys)
        .agg(
            F.count("*").alias("n"),
            squared_deviations("reading").alias("deviations"),
            F.expr("max(reading) - min(reading) AS range"),
        )
        .filter("n >= 2")
    )
    return replicates.groupBy("dataset", "study", "metric").agg(
        F.expr("count(*) AS n_groups"),
        F.expr("sum(n) AS n_readings"),
        F.expr("sqrt(sum(deviations) / sum(n - 1)) AS pooled_sd"),
        F.expr("max(range) AS max_range"),
    )


def approx_dataset_cardinalities(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Estimate distinct counts of samples, drugs and tested pairs, per dataset and overall.

    A single scan builds HyperLogLog sketches per dataset. The overall row (null ``dataset``) merges them.
    """
    sketch_inputs = {
        "samples": "sample_id",
        "drugs": "IF(drug_id IS NULL, NULL, xxhash64(drug_id))",
        "pairs": "IF(drug_id IS NULL, NULL, xxhash64(sample_id, drug_id))",
    }
    sketches = [
        F.expr(f"hll_sketch_agg({expr}, {SKETCH_PRECISION}) AS {name}")
        for name, expr in sketch_inputs.items()
    ]
    estimates = [
        F.expr(f"hll_sketch_estimate(hll_union_agg({name})) AS approx_{name}")
        for name in sketch_inputs
    ]
    return (
        Screens.open(spark, tables)
        .listed("experiments")
        .groupBy("dataset")
        .agg(F.count("*").alias("n"), *sketches)
        .rollup("dataset")
        .agg(F.sum("n").alias("n_rows"), *estimates)
    )


def approx_reading_quantiles(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Compute approximate percentiles per dataset and measure, to check that scales are consistent."""
    screens = Screens.open(spark, tables)
    metrics = screens.listed("experiments").filter(is_response_metric())
    readings = union_all(
        [
            metrics.withColumnRenamed("metric", "measure"),
            *[
                screens.listed(kind).withColumn("measure", F.lit(kind))
                for kind in OMICS_KINDS
            ],
        ]
    )
    probabilities = [percent / 100 for percent in PERCENTILES]
    estimates = F.percentile_approx("reading", probabilities, QUANTILE_ACCURACY)
    percentile_map = F.map_from_arrays(F.lit(list(PERCENTILES)), "estimates")
    return (
        readings.filter(is_finite("reading"))
        .groupBy("dataset", "measure")
        .agg(F.count("*").alias("n_readings"), estimates.alias("estimates"))
        .select("*", F.explode(percentile_map).alias("percent", "estimate"))
        .select("dataset", "measure", "percent", "n_readings", "estimate")
    )

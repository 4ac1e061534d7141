"""The response table: one row per dataset and experiment, one column per metric."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenforge.errors import NoExperimentsError
from screenforge.functions.values import is_finite, sample_label
from screenforge.operators.numbering import (
    NumberedTable,
    range_partition,
    number_range_partitions,
    number_rows,
)
from screenforge.schemas import EXPERIMENT_KEY, METRICS

ROW_ORDER = ("dataset_rank", *EXPERIMENT_KEY)

# The experiment key columns as they are named in the benchmark's files.
LABELLED_KEY = ("sample_label", "chem_id", "time_h", "study")

LIST_SCOPES = ("key", "dataset")


def is_response_metric(metrics: Sequence[str] = METRICS) -> Column:
    """Return a predicate for experiment rows that report one of ``metrics``, by default the standard nine."""
    return F.col("metric").isin(list(metrics))


def metric_aggregates(
    agg_func: str, metrics: Sequence[str] = METRICS, suffix: str = ""
) -> list[Column]:
    """Build one aggregate expression per metric over its readings, ignoring nulls and NaN."""
    return [
        F.expr(
            f"{agg_func}(IF(metric = '{metric}', nanvl(reading, NULL), NULL)) AS {metric}{suffix}"
        )
        for metric in metrics
    ]


def with_labels(df: DataFrame) -> DataFrame:
    """Add ``sample_label`` and ``chem_id``, the published forms of the sample and drug ids."""
    return df.select("*", sample_label(), F.expr("drug_id AS chem_id"))


def has_auc_label() -> Column:
    """Return a predicate for response rows usable in training: those with a drug id and a finite auc."""
    return is_finite("auc") & F.expr("drug_id IS NOT NULL")


def pivot_metrics(
    experiments: DataFrame,
    metrics: Sequence[str] = METRICS,
    filter_metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Pivot ranked experiments into unnumbered response rows with the mean of each of ``metrics``.

    An experiment gets a row if it reports any of ``filter_metrics``, regardless of the ``metrics`` requested.
    """
    return _aggregate_experiments(
        experiments.filter(is_response_metric(filter_metrics)), metrics, filter_metrics
    ).drop("in_response")


def number_response(
    experiments: DataFrame,
    metrics: Sequence[str] = METRICS,
    filter_metrics: Sequence[str] = METRICS,
) -> NumberedTable:
    """Return the response rows with the ``row_index`` that split files use to reference them."""
    return number_rows(
        pivot_metrics(experiments, metrics, filter_metrics), ROW_ORDER, "row_index"
    )


def number_response_with_lists(
    experiments: DataFrame,
    metrics: Sequence[str] = METRICS,
    scope: str = "key",
    filter_metrics: Sequence[str] = METRICS,
) -> NumberedTable:
    """Number rows like ``number_response``, preparing them for ``explode_dataset_lists`` in the same pass.

    With ``scope="key"`` a row is listed by every dataset that ran the same experiment, even one
    that reports none of the metrics for it. With ``"dataset"`` only its own dataset lists it.
    """
    if scope not in LIST_SCOPES:
        raise ValueError(f"scope must be one of {LIST_SCOPES}, not {scope!r}")
    # Range partitioning by key co-locates an experiment's rows and also orders each dataset's rows.
    df = range_partition(
        _aggregate_experiments(experiments, metrics, filter_metrics), EXPERIMENT_KEY
    )
    if scope == "key":
        # After aggregation a key has at most one row per dataset, so these windows are tiny.
        key_window = Window.partitionBy(*EXPERIMENT_KEY)
        listed_by = F.collect_list("dataset").over(key_window)
        is_first = F.expr("min(IF(in_response, dataset_rank, NULL))").over(
            key_window
        ) == F.col("dataset_rank")
    else:
        listed_by = F.array("dataset")
        is_first = F.lit(True)
    df = df.withColumns({"listed_by": listed_by, "first_of_key": is_first})
    return number_range_partitions(
        df.filter("in_response").drop("in_response"),
        EXPERIMENT_KEY,
        "row_index",
        "dataset_rank",
    )


def explode_dataset_lists(response: DataFrame) -> DataFrame:
    """Explode each response row into one row per ``dataset`` that lists it.

    The row's original dataset becomes ``source_dataset``. Within a list, ``first_of_key`` is true for
    exactly one row of each experiment key.
    """
    return (
        response.withColumnRenamed("dataset", "source_dataset")
        .withColumn("dataset", F.explode("listed_by"))
        .drop("listed_by", "dataset_rank")
    )


def require_experiments(response: NumberedTable) -> NumberedTable:
    """Return ``response``, or raise ``NoExperimentsError`` if it is empty."""
    if response.size == 0:
        raise NoExperimentsError(
            "no listed dataset has an experiment with a response metric"
        )
    return response


def _aggregate_experiments(
    experiments: DataFrame, metrics: Sequence[str], filter_metrics: Sequence[str]
) -> DataFrame:
    return experiments.groupBy("dataset", *ROW_ORDER).agg(
        F.bool_or(is_response_metric(filter_metrics)).alias("in_response"),
        *metric_aggregates("avg", metrics),
    )

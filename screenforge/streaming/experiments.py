"""Streaming jobs over experiments. Rerunning a job with the same work folder processes only new files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenforge.functions.values import is_finite
from screenforge.operators.joins import lookup_join
from screenforge.plans.response import (
    LABELLED_KEY,
    is_response_metric,
    metric_aggregates,
    with_labels,
)
from screenforge.plans.scores import auc_readings
from screenforge.schemas import EXPERIMENT_KEY, METRICS, UNMAPPED_GENE
from screenforge.sources.screens import Screens
from screenforge.storage.stored_table import StoredTable
from screenforge.storage.work_folder import WorkFolder
from screenforge.streaming.runner import (
    batch_commit_label,
    commit_batch,
    maintain_rollup,
    upsert_stream,
    read_stream,
    run_available_now,
)

LATE_AFTER_HOURS = 168

_MICROSECONDS_PER_HOUR = 3_600_000_000


def stream_response_table(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the response table. Late-arriving readings are always included in the means."""
    group_keys = ["dataset", *EXPERIMENT_KEY]
    catalog = Screens.open(spark, data_dir).catalog
    response = (
        catalog.keep(read_stream(spark, data_dir, "experiments", files_per_batch))
        .filter(is_response_metric())
        .groupBy(group_keys)
        .agg(
            *metric_aggregates("avg"),
            F.count("*").alias("n_rows"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    stored_response = upsert_stream(
        response, group_keys, WorkFolder.at(spark, work_dir).path("response_stream")
    )
    return with_labels(stored_response).select(
        "dataset", *LABELLED_KEY, *METRICS, "n_rows", "last_received_at"
    )


def stream_weekly_screening(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monitor each dataset's weekly volume, missing readings and late-arriving rows.

    Weeks start on Monday in UTC. Lateness is computed from each row's timestamps rather than a watermark,
    so the results do not depend on when the job runs.
    """
    measured_micros = "unix_micros(measured_at)"
    micros_per_day = 24 * _MICROSECONDS_PER_HOUR
    utc_date = f"date_from_unix_date(int(({measured_micros} - pmod({measured_micros}, {micros_per_day})) DIV {micros_per_day}))"
    delay_micros = f"unix_micros(received_at) - {measured_micros}"
    week_keys = ["dataset", "week_start"]
    catalog = Screens.open(spark, data_dir).catalog
    readings = (
        catalog.keep(read_stream(spark, data_dir, "experiments", files_per_batch))
        .filter("measured_at IS NOT NULL")
        .select(
            "dataset",
            "sample_id",
            F.expr(f"trunc({utc_date}, 'week') AS week_start"),
            F.expr(
                f"{delay_micros} > {LATE_AFTER_HOURS * _MICROSECONDS_PER_HOUR} AS late"
            ),
            F.expr("isnull(nanvl(reading, NULL)) AS missing"),
            F.when(
                F.expr("metric = 'auc'") & is_finite("reading"), F.col("reading")
            ).alias("auc"),
        )
    )
    sample_stats = readings.groupBy(*week_keys, "sample_id").agg(
        F.expr("count_if(NOT late) AS n_rows"),
        F.expr("count_if(late) AS n_late"),
        F.expr("count_if(NOT late AND missing) AS n_missing"),
        F.expr("sum(IF(late, NULL, auc)) AS auc_sum"),
        F.expr("count(IF(late, NULL, auc)) AS n_auc"),
    )
    agg_exprs = [
        *[F.sum(column).alias(column) for column in ("n_rows", "n_late", "n_missing")],
        F.expr("count_if(n_rows > 0) AS n_samples"),
        F.expr("try_divide(sum(auc_sum), sum(n_auc)) AS mean_auc"),
    ]
    stream_dir = WorkFolder.at(spark, work_dir).path("weekly_stream")
    return maintain_rollup(sample_stats, week_keys, "sample_id", agg_exprs, stream_dir)


def stream_trainable_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit each sample-drug pair once both its AUC and its expression profile have arrived.

    A stream-stream join would keep every raw row in state and pair each label with each gene. Instead, both
    streams are aggregated to their earliest arrival times, and only the changed rows are joined.
    """
    datasets = Screens.open(spark, data_dir).contributors
    labels = auc_readings(
        datasets.keep(read_stream(spark, data_dir, "experiments", files_per_batch))
    )
    profiles = datasets.keep(
        read_stream(spark, data_dir, "transcriptomics", files_per_batch)
    )
    profiles = profiles.filter(
        is_finite("reading") & (F.col("entrez_id") != UNMAPPED_GENE)
    )
    # A row with a null drug_id represents the sample's expression profile.
    pair_keys = ["sample_id", "drug_id"]
    earliest_arrivals = (
        labels.unionByName(profiles, allowMissingColumns=True)
        .groupBy(pair_keys)
        .agg(F.min("received_at").alias("at"))
    )

    stream_dir = WorkFolder.at(spark, work_dir).path("pair_stream")
    arrivals_table = StoredTable(
        spark,
        f"{stream_dir}/arrivals",
        earliest_arrivals.schema.toDDL(),
        pair_keys,
        bucket_by=pair_keys[:1],
    )
    timestamps_ddl = "label_at timestamp, profile_at timestamp, ready_at timestamp"
    pairs_table = StoredTable(
        spark,
        f"{stream_dir}/table",
        f"sample_id bigint, drug_id string, {timestamps_ddl}",
        pair_keys,
    )

    def process_batch(changed: DataFrame, batch_id: int) -> None:
        commit_batch(arrivals_table, changed, batch_id)
        commit_label = batch_commit_label(batch_id)
        changed = arrivals_table.changes(commit_label)
        pairs_table.upsert(
            _changed_pairs(changed, arrivals_table.read(near=changed)), commit_label
        )

    run_available_now(earliest_arrivals, stream_dir, process_batch)
    return pairs_table.read()


def _changed_pairs(changed: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return the complete pairs whose label or profile is among the ``changed`` arrivals."""
    join_keys = ["sample_id"]
    changed_profile_keys = changed.filter("drug_id IS NULL").select(join_keys)
    labels = (
        lookup_join(
            arrivals.filter("drug_id IS NOT NULL"),
            changed_profile_keys,
            join_keys,
            "left_semi",
        )
        .unionByName(changed.filter("drug_id IS NOT NULL"))
        .distinct()
        .withColumnRenamed("at", "label_at")
    )
    profiles = arrivals.filter("drug_id IS NULL").selectExpr(
        "sample_id", "at AS profile_at"
    )
    profiles = profiles.join(
        changed.select(join_keys).distinct(), join_keys, "left_semi"
    )
    return lookup_join(labels, profiles, join_keys).withColumn(
        "ready_at", F.greatest("label_at", "profile_at")
    )

"""Streaming jobs over omics data. Rerunning a job with the same work folder processes only new files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenforge.plans.mutations import VARIANT_KEY
from screenforge.plans.omics import dataset_cells, sample_owners
from screenforge.sources.catalog import Catalog
from screenforge.sources.screens import Screens
from screenforge.storage.scratch import materialize
from screenforge.storage.stored_table import StoredTable
from screenforge.storage.work_folder import WorkFolder
from screenforge.streaming.runner import (
    batch_commit_label,
    maintain_rollup,
    read_stream,
    run_available_now,
)

_SAMPLE_KEY = ["sample_id"]
_CELL_KEY = ["sample_id", "entrez_id"]
_CELL_SCHEMA = "sample_id bigint, entrez_id bigint, dataset string, reading double, n_readings bigint"
_OWNER_KEY = ["sample_id", "dataset"]
_OWNER_SCHEMA = "sample_id bigint, dataset string"


class MergedCellStore:
    """Stores the cells from each sample's owning dataset, plus a much smaller sample-to-owner table.

    These two tables are the stream's only state; using a state store would duplicate every cell.
    """

    def __init__(self, spark: SparkSession, stream_dir: str, catalog: Catalog):
        self.catalog = catalog
        self.cells = StoredTable(
            spark, f"{stream_dir}/table", _CELL_SCHEMA, _CELL_KEY, bucket_by=_SAMPLE_KEY
        )
        self.owners = StoredTable(
            spark,
            f"{stream_dir}/owners",
            _OWNER_SCHEMA,
            _SAMPLE_KEY,
            bucket_by=_SAMPLE_KEY,
        )

    def apply(self, readings: DataFrame, batch_id: int) -> None:
        """Merge a batch of readings, scanning only the buckets of the existing samples it affects."""
        commit_label = batch_commit_label(batch_id)
        batch_owners = self._claims(readings, commit_label)
        incoming_cells = dataset_cells(readings, ["dataset"]).filter("n_readings > 0")
        changed_cells = incoming_cells.join(batch_owners, _OWNER_KEY, "left_semi")
        stale_cells = None

        existing_samples = batch_owners.filter("previous_rank IS NOT NULL")
        if not existing_samples.isEmpty():
            stored_cells = self.cells.read(
                before=commit_label, near=existing_samples
            ).join(existing_samples, "sample_id", "left_semi")
            stored_cells = materialize(stored_cells, "stored-cells")
            changed_cells = materialize(
                _merge_stored_means(changed_cells, stored_cells), "changed-cells"
            )
            stale_cells = stored_cells.join(batch_owners, _OWNER_KEY, "left_anti").join(
                changed_cells, _CELL_KEY, "left_anti"
            )
        self.cells.upsert(changed_cells, commit_label, delete=stale_cells)
        self.owners.upsert(
            batch_owners.filter("dataset_rank IS DISTINCT FROM previous_rank"),
            commit_label,
        )

    def _claims(self, readings: DataFrame, commit_label: str) -> DataFrame:
        """Return the samples with rows in this batch from their current owner or a higher-priority dataset."""
        previous_owners = self.catalog.ranked(
            self.owners.read(before=commit_label, near=readings)
        )
        batch_owners = (
            sample_owners(self.catalog.ranked(readings))
            .join(
                previous_owners.selectExpr(
                    "sample_id", "dataset_rank AS previous_rank"
                ),
                "sample_id",
                "left",
            )
            .filter("previous_rank IS NULL OR dataset_rank <= previous_rank")
            .withColumn("dataset", self.catalog.name_of("dataset_rank"))
        )
        return materialize(batch_owners, "claims")


def stream_expression_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally merge expression cells, handling late data from higher-priority datasets."""
    datasets = Screens.open(spark, data_dir).contributors
    readings = datasets.keep(
        read_stream(spark, data_dir, "transcriptomics", files_per_batch)
    )
    stream_dir = WorkFolder.at(spark, work_dir).path("expression_stream")
    store = MergedCellStore(spark, stream_dir, datasets)
    run_available_now(
        readings.filter("entrez_id IS NOT NULL").drop("received_at"),
        stream_dir,
        store.apply,
    )
    return store.cells.read()


def stream_mutation_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally count distinct mutations per sample and gene. Duplicate reports count once."""
    datasets = Screens.open(spark, data_dir).contributors
    reports = datasets.keep(read_stream(spark, data_dir, "mutations", files_per_batch))
    variants = reports.filter("entrez_id IS NOT NULL").groupBy(*VARIANT_KEY)
    variants = variants.agg(F.min("received_at").alias("received_at"))
    agg_exprs = [
        F.count("mutation").alias("n_mutations"),
        F.min("received_at").alias("first_received_at"),
    ]
    stream_dir = WorkFolder.at(spark, work_dir).path("mutation_stream")
    return maintain_rollup(variants, _CELL_KEY, "mutation", agg_exprs, stream_dir)


def _merge_stored_means(cells: DataFrame, stored_cells: DataFrame) -> DataFrame:
    """Combine each cell with its stored mean from the same dataset, weighted by reading count."""
    merge_keys = [*_CELL_KEY, "dataset"]
    return (
        cells.unionByName(stored_cells.join(cells, merge_keys, "left_semi"))
        .groupBy(merge_keys)
        .agg(
            F.expr("sum(reading * n_readings) / sum(n_readings) AS reading"),
            F.expr("sum(n_readings) AS n_readings"),
        )
    )

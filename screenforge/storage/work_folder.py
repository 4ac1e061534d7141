"""The layout of a job's working directory."""

from dataclasses import dataclass
from os import PathLike, fspath

from pyspark.sql import DataFrame, SparkSession

from screenforge.storage.publish import publishing, check_overwrite
from screenforge.storage.scratch import scratch_path

DOWNLOADS_FOLDER = "data_in_tmp"
LOADED_FOLDER = "data_loaded"
BENCHMARK_FOLDER = "data_out"

# Paths relative to BENCHMARK_FOLDER.
RESPONSE_FILE = "y_data/response.tsv"
STRUCTURES_FILE = "x_data/drug_SMILES.tsv"
SPLITS_FOLDER = "splits"


@dataclass(frozen=True)
class WorkFolder:
    """A job's output directory and overwrite setting."""

    spark: SparkSession
    root: str
    overwrite: bool = False

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        work_dir: str | PathLike | None,
        overwrite: bool = False,
    ) -> "WorkFolder":
        """Use ``work_dir``, falling back to a scratch directory that is deleted when the application exits."""
        root = scratch_path(spark, "work") if work_dir is None else fspath(work_dir)
        return cls(spark, root, overwrite)

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def claim(self, *parts: str) -> str:
        """Return an output path, failing fast if it already exists and ``overwrite`` is not set."""
        check_overwrite(self.spark, self.root, ["/".join(parts)], self.overwrite)
        return self.path(*parts)

    def save(
        self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()
    ) -> DataFrame:
        """Publish ``df`` as the Parquet table ``name`` and read it back."""
        with publishing(self.spark, self.path(name), self.overwrite) as staging_path:
            df.write.partitionBy(*partition_by).parquet(staging_path)
        saved_df = self.spark.read.schema(df.schema).parquet(self.path(name))
        # Empty partition values are read back as null. Restoring them is safe: these columns are never null.
        return (
            saved_df.select(df.columns).fillna("", list(partition_by))
            if partition_by
            else saved_df
        )

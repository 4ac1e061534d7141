"""Read corpus tables from a folder."""

from os import PathLike, fspath

from pyspark.sql import DataFrame, SparkSession

from screenforge.schemas import require_columns
from screenforge.storage.files import FileSystem

Folder = str | PathLike

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "pages": ("page_id", "url", "html"),
    "benchmark": ("item_id", "text"),
    "labels": ("doc_id", "toxic"),
}

# A single file in this size range most likely has one row group, which would leave all but one core idle.
_REPARTITION_BYTE_RANGE = range(1 << 20, 128 << 20)


def read_table(spark: SparkSession, folder: Folder, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``. Raises ``MissingColumnsError`` if a required column is missing."""
    path = f"{fspath(folder)}/{name}.parquet"
    df = require_columns(spark.read.parquet(path), REQUIRED_COLUMNS[name], name)
    fs = FileSystem(spark, path)
    if not fs.is_folder(path) and fs.bytes_in(path) in _REPARTITION_BYTE_RANGE:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df

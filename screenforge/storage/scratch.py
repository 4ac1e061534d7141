"""Intermediate tables in the shared directory configured by ``spark.checkpoint.dir``.

A materialized table survives executor loss, truncates the lineage of iterative jobs, enables
column pruning in later steps, and gives the planner accurate size statistics.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from screenforge.errors import ScreenforgeError
from screenforge.session import is_local
from screenforge.storage.files import FileSystem, unique_name

_scratch_folders: dict[tuple[str, str], str] = {}
_step_folder: ContextVar[str] = ContextVar("step_folder")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_folder = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_folder:
        return checkpoint_folder
    if not is_local(spark):
        raise ScreenforgeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    parent = tempfile.gettempdir()
    sc.setCheckpointDir(
        FileSystem(spark, parent).application_folder(parent, "screenforge")
    )
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up with its step or the application."""
    return f"{_current_folder(spark)}/{unique_name(prefix)}"


@contextmanager
def scratch_step(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables written within this context when it exits."""
    parent = _current_folder(spark)
    with FileSystem(spark, parent).temporary_folder(
        parent, "step"
    ) as folder, _use_step_folder(folder):
        yield


class IterationScope:
    """Scratch storage where each completed step deletes the previous step's tables. The last step's are kept."""

    def __init__(self, spark: SparkSession):
        self._parent = _current_folder(spark)
        self._files = FileSystem(spark, self._parent)
        self._remove_previous = lambda: None

    @contextmanager
    def step(self) -> Iterator[None]:
        folder, cleanup = self._files.removable_folder(self._parent, "step")
        with _use_step_folder(folder):
            yield
        self._remove_previous()
        self._remove_previous = cleanup


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once."""
    path = scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _current_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    checkpoint_folder = get_checkpoint_folder(spark)
    if (app_id, checkpoint_folder) not in _scratch_folders:
        _scratch_folders[app_id, checkpoint_folder] = FileSystem(
            spark, checkpoint_folder
        ).application_folder(checkpoint_folder, "screenforge")
    return _step_folder.get(_scratch_folders[app_id, checkpoint_folder])


@contextmanager
def _use_step_folder(folder: str) -> Iterator[None]:
    token = _step_folder.set(folder)
    try:
        yield
    finally:
        _step_folder.reset(token)

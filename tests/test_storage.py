from pathlib import Path
from types import SimpleNamespace

import pytest

from screenforge.errors import OutputExistsError, ScreenforgeError
from screenforge.session import run_concurrently
from screenforge.storage.files import FileSystem
from screenforge.storage.publish import publishing, publishing_all
from screenforge.storage.scratch import (
    IterationScope,
    materialize,
    scratch_step,
    get_checkpoint_folder,
)

SCHEMA = "key string, value int"


def publish(spark, path: Path, text: str, overwrite: bool = False) -> None:
    with publishing(spark, str(path), overwrite) as staging_path:
        Path(staging_path).write_text(text)


def test_publish_raises_when_output_exists(spark, tmp_path):
    publish(spark, tmp_path / "out", "first")
    with pytest.raises(OutputExistsError):
        publish(spark, tmp_path / "out", "second")
    assert (tmp_path / "out").read_text() == "first"


def test_overwrite_backs_up_previous_output(spark, tmp_path):
    publish(spark, tmp_path / "out", "first")
    publish(spark, tmp_path / "out", "second", overwrite=True)
    assert (tmp_path / "out").read_text() == "second"
    assert [backup.read_text() for backup in tmp_path.glob("_replaced/*/out")] == [
        "first"
    ]


def test_failed_write_leaves_only_previous_output(spark, tmp_path):
    publish(spark, tmp_path / "out", "first")
    with pytest.raises(KeyboardInterrupt), publishing(
        spark, str(tmp_path / "out"), True
    ) as staging_path:
        Path(staging_path).write_text("half of the second")
        raise KeyboardInterrupt
    assert [(path.name, path.read_text()) for path in tmp_path.iterdir()] == [
        ("out", "first")
    ]


def test_publish_can_be_retried_after_interruption_between_renames(
    spark, tmp_path, monkeypatch
):
    def publish_both(text: str) -> None:
        with publishing_all(spark, str(tmp_path), ["a", "b"]) as staging_dir:
            Path(staging_dir, "a").write_text(text)
            Path(staging_dir, "b").write_text(text)

    def rename_then_interrupt(fs, source, target, original_rename=FileSystem.rename):
        original_rename(fs, source, target)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(FileSystem, "rename", rename_then_interrupt)
        publish_both("stopped")
    publish_both("restarted")
    assert [(tmp_path / name).read_text() for name in "ab"] == ["restarted"] * 2
    with pytest.raises(OutputExistsError):
        publish_both("once more")


def test_materialize_writes_to_checkpoint_folder(spark):
    assert all(
        get_checkpoint_folder(spark) in file
        for file in materialize(spark.range(3), "t").inputFiles()
    )


def test_scratch_tables_are_cleaned_up_by_scope(spark):
    def table_exists(df) -> bool:
        return FileSystem(spark, get_checkpoint_folder(spark)).exists(
            df.inputFiles()[0]
        )

    with scratch_step(spark):
        iteration_scope, tables = IterationScope(spark), []
        for _ in range(3):
            with iteration_scope.step():
                tables += run_concurrently(
                    spark, [lambda: materialize(spark.range(1), "t")]
                )
        assert list(map(table_exists, tables)) == [False, False, True]
    assert not table_exists(tables[-1])


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ScreenforgeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=spark_context))

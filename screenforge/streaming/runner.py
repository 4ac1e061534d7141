"""Helpers for reading tables as streams and running queries with the available-now trigger."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession

from screenforge.operators.joins import lookup_join
from screenforge.schemas import get_table_schema
from screenforge.session import SHUFFLE_PARTITIONS_KEY, get_shuffle_partitions
from screenforge.storage.scratch import scratch_step
from screenforge.storage.stored_table import StoredTable

# These streams have no watermark, so state is never evicted and must be kept off the JVM heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_stream_start_lock = Lock()


def read_stream(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet file or directory ``<data_dir>/<table>.parquet`` using its declared schema."""
    # By default, Spark would skip a newly delivered file whose timestamp is more than a week old.
    reader = spark.readStream.schema(get_table_schema(table)).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a literal path to be a directory, but a glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")


def run_available_now(
    stream: DataFrame, stream_dir: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Pass the updates from all available input to ``process_batch``, then stop.

    Progress and state are checkpointed under ``stream_dir``, so the next run resumes from there. After a
    failure, Spark replays the last batch with the same ID, so ``process_batch`` must be idempotent.
    It must also fully evaluate a replayed batch, because that is what updates the state store. Its
    scratch tables are deleted when it returns.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_step(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(run_batch)
    writer = writer.option("checkpointLocation", f"{stream_dir}/checkpoint").trigger(
        availableNow=True
    )
    with _stream_start_lock, _use_state_store_settings(stream.sparkSession):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def batch_commit_label(batch_id: int) -> str:
    """Return the label that identifies a batch's commit to a stored table."""
    return f"batch-{batch_id}"


def upsert_stream(aggregate: DataFrame, keys: list[str], stream_dir: str) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into a stored table and return its contents."""
    table = StoredTable(
        aggregate.sparkSession, f"{stream_dir}/table", aggregate.schema.toDDL(), keys
    )
    run_available_now(aggregate, stream_dir, partial(commit_batch, table))
    return table.read()


def maintain_rollup(
    details: DataFrame,
    keys: list[str],
    detail_key: str,
    agg_exprs: list[Column],
    stream_dir: str,
) -> DataFrame:
    """Maintain ``agg_exprs`` per key over a streaming aggregate grouped by ``keys`` and ``detail_key``.

    This gives exact distinct counts, which Structured Streaming does not support. Unlike ``dropDuplicates``,
    ``details`` is partially aggregated before the shuffle, so heavily duplicated keys do not cause skew.
    """
    spark = details.sparkSession
    detail_table = StoredTable(
        spark,
        f"{stream_dir}/details",
        details.schema.toDDL(),
        [*keys, detail_key],
        bucket_by=keys,
    )
    rollup_table = StoredTable(
        spark,
        f"{stream_dir}/table",
        details.groupBy(keys).agg(*agg_exprs).schema.toDDL(),
        keys,
    )

    def process_batch(changed: DataFrame, batch_id: int) -> None:
        commit_batch(detail_table, changed, batch_id)
        changed_keys = (
            detail_table.changes(batch_commit_label(batch_id)).select(keys).distinct()
        )
        rollup = (
            lookup_join(
                detail_table.read(near=changed_keys), changed_keys, keys, "left_semi"
            )
            .groupBy(keys)
            .agg(*agg_exprs)
        )
        rollup_table.upsert(rollup, batch_commit_label(batch_id))

    run_available_now(details, stream_dir, process_batch)
    return rollup_table.read()


def commit_batch(table: StoredTable, changed: DataFrame, batch_id: int) -> None:
    """Upsert a batch. If it is already committed, write it to the noop sink so the state still updates."""
    if batch_commit_label(batch_id) in table.labels():
        changed.write.save(format="noop", mode="append")
    else:
        table.upsert(changed, batch_commit_label(batch_id))


@contextmanager
def _use_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A query copies them when it starts."""
    settings = STATE_STORE_SETTINGS | {
        SHUFFLE_PARTITIONS_KEY: str(get_shuffle_partitions(spark))
    }
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

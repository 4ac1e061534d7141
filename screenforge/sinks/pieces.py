"""Writing pre-sorted lines without buffering them in memory."""

from uuid import uuid4

from pyspark.sql import DataFrame

# On reaching this limit, Spark would sort the remaining lines by partition column alone and lose their order.
_CONCURRENT_WRITER_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(2**31 - 1)
}


def write_partitioned_text(lines: DataFrame, partition_col: str, path: str) -> None:
    """Write text partitioned by ``partition_col``, preserving the row order within each task.

    By default Spark first sorts a task's output. Here each task keeps one file open per partition value
    instead, so it must see only a few distinct values. The setting is applied to a separate session,
    leaving the caller's unchanged.
    """
    spark = lines.sparkSession
    view = f"lines_{uuid4().hex}"
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | _CONCURRENT_WRITER_SETTINGS
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    lines.createGlobalTempView(view)
    try:
        session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        ).write.partitionBy(partition_col).text(path)
    finally:
        spark.catalog.dropGlobalTempView(view)

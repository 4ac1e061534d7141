"""Text files are written in row order without buffering their lines in task memory."""

import pytest
from screenforge.operators.numbering import range_partition, number_range_partitions
from screenforge.sinks.pieces import write_partitioned_text
from tests.support import executed_plans, read_output_text


@pytest.fixture(scope="module")
def numbered(spark):
    """Return numbered rows in three sections, stored in unevenly sized files scanned by a single task."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    df = session.range(600).selectExpr(
        "id", "int(id % 3) AS section", "IF(id % 7 = 0, NULL, md5(string(id))) text"
    )
    return number_range_partitions(
        range_partition(df, ["id"], 5), ["id"], "number", "section"
    )


def test_writer_does_not_sort_or_modify_caller_session(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    original_conf = session.conf.getAll
    df = session.range(4, 0, -1, 1).selectExpr(
        "id % 2 AS side", "string(hour(timestamp_seconds(3600 * id))) line"
    )
    write_partitioned_text(df, "side", str(tmp_path / "out"))
    assert [read_output_text(tmp_path / f"out/side={side}") for side in (0, 1)] == [
        "13\n11\n",
        "12\n10\n",
    ]
    assert session.conf.getAll == original_conf

    _, plan = max(executed_plans(spark).items())
    assert "WriteFiles" in plan and "Sort" not in plan
    assert session.catalog.listTables("global_temp") == []

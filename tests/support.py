"""Test helpers for building input tables and comparing results."""

import csv
import io
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from itertools import product
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from screenforge.plain_sql import build_plain_sql
from screenforge.schemas import COLUMN_TYPES, TABLE_COLUMNS
from screenforge.storage.scratch import materialize

DEFAULT_TIMESTAMP = datetime(2025, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def parametrize_queries(
    *queries: Callable, on: Sequence[str] = ("screens_dir", "awkward_dir")
):
    """Parametrize a test over each query and input directory, for use with the ``result`` and ``data_dir`` fixtures."""
    return pytest.mark.parametrize(("query", "tables"), list(product(queries, on)))


def append_rows(data_dir: Path, table: str, rows: list[tuple]) -> None:
    """Append rows to a table as a new Parquet file. Values are in column order; trailing timestamps are optional."""
    columns = TABLE_COLUMNS[table]
    schema = pa.schema(
        [(column, _ARROW_TYPES[COLUMN_TYPES[column]]) for column in columns]
    )
    records = [
        dict(zip(columns, (*row, DEFAULT_TIMESTAMP, DEFAULT_TIMESTAMP))) for row in rows
    ]
    path = Path(data_dir, f"{table}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    part_index = len(list(path.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(records, schema), path / f"part-{part_index}.parquet"
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables and return their directory. Omitted tables are written empty."""
    for table in TABLE_COLUMNS:
        append_rows(data_dir, table, tables.get(table, []))
    return str(data_dir)


def run_plain_sql(query_name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in TABLE_COLUMNS:
            path = Path(data_dir, f"{table}.parquet")
            conn.read_parquet(str(path / "*" if path.is_dir() else path)).create_view(
                table
            )
        return conn.sql(build_plain_sql(query_name)).to_arrow_table()


def expected_pandas_df(query_name: str, data_dir: str) -> pd.DataFrame:
    return run_plain_sql(query_name, data_dir).to_pandas()


def to_pandas_df(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls last."""
    rows = map(tuple, df.select(*columns or ["*"]).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def capture_materialized(
    module: str, monkeypatch: pytest.MonkeyPatch
) -> dict[str, DataFrame]:
    """Patch a module's ``materialize`` and return a dict that later calls fill with the latest DataFrame per label."""
    captured = {}

    def materialize_spy(df: DataFrame, label: str) -> DataFrame:
        captured[label] = df
        return materialize(df, label)

    monkeypatch.setattr(f"{module}.materialize", materialize_spy)
    return captured


def executed_plans(spark: SparkSession) -> dict[int, str]:
    """Return the physical plans of the application's last 100 SQL executions, keyed by increasing execution ID."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().takeRight(100)
    )
    return {
        e.executionId(): e.physicalPlanDescription()
        for e in map(executions.apply, range(executions.size()))
    }


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-11
) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    schema = pa.schema([(field.name, field.type) for field in actual.schema])
    float_columns = [field.name for field in schema if pa.types.is_floating(field.type)]
    sort_keys = [
        (name, "ascending") for name in schema.names if name not in float_columns
    ]
    actual, expected = (
        table.cast(schema).sort_by(sort_keys) for table in (actual, expected)
    )
    for name in schema.names:
        np.testing.assert_array_equal(
            actual[name].is_null(), expected[name].is_null(), name
        )
        left, right = (
            table[name].drop_null().to_numpy() for table in (actual, expected)
        )
        if name in float_columns:
            np.testing.assert_allclose(
                left, right, rtol=1e-8, atol=tolerance, err_msg=name
            )
        else:
            np.testing.assert_array_equal(left, right, name)


def read_output_text(path: Path) -> str:
    """Read an output's part files and concatenate them in filename order."""
    return b"".join(
        part_file.read_bytes() for part_file in sorted(Path(path).glob("part-*"))
    ).decode()


def read_tsv_rows(path: Path) -> list[list[str]]:
    return list(
        csv.reader(io.StringIO(read_output_text(path), newline=""), delimiter="\t")
    )


def read_int_lines(path: Path) -> list[int]:
    return [int(line) for line in read_output_text(path).splitlines()]


def load_centred_expression(data_dir: str) -> pd.DataFrame:
    """Load the sample-by-gene matrix of genes with at least 90% coverage, mean-centred per gene, with NaNs set to 0."""
    long_df = expected_pandas_df("finite_expression", data_dir)
    wide_df = long_df.pivot(index="sample_id", columns="entrez_id", values="reading")
    covered_df = wide_df.loc[:, 10 * wide_df.count() >= 9 * len(wide_df)]
    return (covered_df - covered_df.mean()).fillna(0)

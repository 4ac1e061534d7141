"""Helpers for tables of bounded size, such as the dataset list or a matrix's gene columns."""

import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from screenforge.errors import TooLargeError


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect ``df`` as an Arrow table, raising ``TooLargeError`` above ``max_rows`` to avoid a driver OOM."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise TooLargeError(f"there are more than {max_rows:,} {description}")
    return table


def create_small_df(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from Python tuples, using Arrow so the planner gets an accurate size estimate."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [
        dict(zip(struct_type.names, record, strict=True)) for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def array_literal(values: list, data_type: str) -> Column:
    """Build a single array literal of ``data_type``. ``lit`` would create one expression per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)

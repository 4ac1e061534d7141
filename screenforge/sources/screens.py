"""Access to the loaded tables of all datasets."""

from collections.abc import Callable, Mapping
from os import PathLike, fspath
from threading import RLock
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from screenforge.errors import MissingColumnsError
from screenforge.operators.bounded import create_small_df
from screenforge.schemas import REQUIRED_COLUMNS, require_columns, get_table_schema
from screenforge.sources.catalog import Catalog


class Screens:
    """One DataFrame per kind of table, each holding the rows of all datasets.

    Tables are opened lazily, and their required columns are validated on access.
    """

    def __init__(
        self,
        spark: SparkSession,
        read_table: Callable[[str], DataFrame],
        contributors: Catalog | None = None,
    ):
        self.spark = spark
        self._read_table = read_table
        self._contributors = contributors
        self._known: dict[str, Any] = {}
        self._lock = RLock()

    @classmethod
    def open(cls, spark: SparkSession, tables: "Tables") -> "Screens":
        """Open the ``<tables>/<table>.parquet`` files or directories. Return a ``Screens`` instance as is."""
        if isinstance(tables, Screens):
            return tables
        return cls(
            spark, lambda table: spark.read.parquet(f"{fspath(tables)}/{table}.parquet")
        )

    @classmethod
    def of(
        cls, tables: Mapping[str, DataFrame], contributors: Catalog | None = None
    ) -> "Screens":
        """Wrap existing DataFrames. Only ``datasets`` is required; omitted tables default to empty."""
        spark = tables["datasets"].sparkSession

        def read_table(table: str) -> DataFrame:
            return (
                tables[table]
                if table in tables
                else create_small_df(spark, [], get_table_schema(table))
            )

        return cls(spark, read_table, contributors)

    def table(self, name: str, *extra_required_columns: str) -> DataFrame:
        """Return the unfiltered table. Raise ``MissingColumnsError`` if it lacks required columns."""
        required_columns = ("dataset", *REQUIRED_COLUMNS[name], *extra_required_columns)
        return require_columns(
            self._once(name, lambda: self._read_table(name)), required_columns, name
        )

    def check(self, *names: str) -> None:
        """Validate the required columns of several tables up front, so a long job fails fast."""
        missing_by_table = {}
        for name in names:
            try:
                self.table(name)
            except MissingColumnsError as error:
                missing_by_table |= error.missing
        if missing_by_table:
            raise MissingColumnsError(missing_by_table)

    @property
    def catalog(self) -> Catalog:
        """The datasets in the ``datasets`` table. Rows of any other, such as a withdrawn one, are ignored."""
        return self._once("catalog", lambda: Catalog.from_table(self.table("datasets")))

    @property
    def tested(self) -> Catalog:
        """The catalog datasets that have rows in ``experiments``."""
        return self._once(
            "tested", lambda: self.catalog.found_in(self.table("experiments"))
        )

    @property
    def contributors(self) -> Catalog:
        """The datasets that contribute features to the benchmark. Defaults to ``tested``."""
        return self._contributors or self.tested

    def listed(self, name: str, *extra_required_columns: str) -> DataFrame:
        """Return a table filtered to catalog datasets, with their ``dataset_rank`` in the catalog."""
        return self.catalog.ranked(self.table(name, *extra_required_columns))

    def contributed(self, name: str, *extra_required_columns: str) -> DataFrame:
        """Return a table filtered to contributing datasets, with their ``dataset_rank`` in the catalog."""
        df = self.listed(name, *extra_required_columns)
        return self.contributors.keep(df)

    def _once(self, key: str, compute: Callable[[], Any]) -> Any:
        """Return the cached value for ``key``, computing it only once even under concurrent access."""
        with self._lock:
            if key not in self._known:
                self._known[key] = compute()
            return self._known[key]


# Input to every batch job: a directory of Parquet tables, or a Screens instance from any other source.
TableSource = str | PathLike | Screens

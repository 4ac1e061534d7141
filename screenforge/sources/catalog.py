"""The ordered list of datasets."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenforge.operators.bounded import collect_bounded

MAX_DATASETS = 1_000

_INITIAL_SCAN_LIMIT = 5_000


@dataclass(frozen=True)
class Catalog:
    """Dataset names in order of precedence. A dataset's *rank* is its zero-based position.

    There is one dataset per publisher, regardless of table size. Holding the names as literals
    replaces joins on the highly skewed ``dataset`` column with filters pushed down to the file scan.
    """

    names: tuple[str, ...]

    @classmethod
    def from_table(cls, datasets_df: DataFrame) -> "Catalog":
        entries = collect_bounded(datasets_df, MAX_DATASETS, "datasets").to_pylist()
        entries.sort(key=lambda entry: (entry["dataset_ord"], entry["dataset"]))
        return cls(tuple(entry["dataset"] for entry in entries))

    def only(self, names: Iterable[str]) -> "Catalog":
        selected_names = set(names)
        return Catalog(tuple(name for name in self.names if name in selected_names))

    def without(self, names: Iterable[str]) -> "Catalog":
        return self.only(set(self.names) - set(names))

    def found_in(self, df: DataFrame) -> "Catalog":
        """Return the catalog restricted to datasets with at least one row in ``df``.

        The first rows usually cover the large datasets. The full scan then filters for the remaining
        ones, so Parquet dictionary filtering skips every row group that contains none of them.
        """
        names_df = df.select("dataset")
        found_names = {name for (name,) in names_df.take(_INITIAL_SCAN_LIMIT)}
        found_names.update(
            name
            for (name,) in self.without(found_names).keep(names_df).distinct().collect()
        )
        return self.only(found_names)

    def keep(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the datasets in this catalog."""
        return df.filter(F.col("dataset").isin(list(self.names)))

    def ranked(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the datasets in this catalog and add ``dataset_rank``."""
        return self.keep(df).withColumn("dataset_rank", self.rank_of("dataset"))

    def rank_of(self, dataset_col: str) -> Column:
        """Map a column of dataset names to ranks."""
        return F.array_position(self._names_array, F.col(dataset_col)).cast("int") - 1

    def name_of(self, rank_col: Column | str) -> Column:
        """Map a column of ranks to dataset names."""
        return F.get(self._names_array, rank_col)

    def per_dataset(self, aggregate_sql: str) -> Column:
        """Compute a SQL aggregate per dataset within each group, as an array indexed by rank."""
        ranks = range(len(self.names))
        agg_exprs = [
            f"{aggregate_sql} FILTER (WHERE dataset_rank = {rank})"
            for rank in ranks or [0]
        ]
        return F.expr(f"array({', '.join(agg_exprs)})")

    @cached_property
    def _names_array(self) -> Column:
        return F.lit(list(self.names)).cast("array<string>")

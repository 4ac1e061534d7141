"""Skew-tolerant and null-safe joins."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from screenforge.session import get_broadcast_threshold, get_shuffle_partitions
from screenforge.storage.files import unique_name
from screenforge.storage.scratch import materialize

MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 100_000

_ID_TYPES = ("string", "int", "bigint", "timestamp")


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Like ``left.join(right, keys, how)``, except that null keys match each other."""

    def pack_keys(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_key", F.struct(*keys)).drop(*keys)

    return (
        pack_keys(left)
        .join(pack_keys(right), "_key", how)
        .select("_key.*", "*")
        .drop("_key")
    )


class HotKeys:
    """Detects keys with more than ``rows_per_salt`` rows, caching the result per set of key columns.

    Share one instance across joins of tables with the same rows, to avoid evaluating each just to count keys.
    Only the ``MAX_HOT_KEYS`` most frequent keys are listed; any other holds less than 0.01% of the rows.
    """

    def __init__(self, rows: DataFrame, rows_per_salt: int = ROWS_PER_SALT):
        self.rows = rows
        self._rows_per_salt = rows_per_salt
        self._found: dict[tuple[str, ...], DataFrame | None] = {}

    def of(self, keys: Sequence[str]) -> DataFrame | None:
        """Return each ``_hot_key`` with its number of ``_salts``, or None if no key is hot."""
        if tuple(keys) not in self._found:
            max_salts = get_shuffle_partitions(self.rows.sparkSession)
            hot_keys_df = materialize(
                self.rows.groupBy(*keys)
                .agg(F.count("*").alias("_size"))
                .filter(f"_size > {self._rows_per_salt}")
                .orderBy(F.desc("_size"))
                .limit(MAX_HOT_KEYS)
                .select(
                    F.struct(*keys).alias("_hot_key"),
                    F.expr(
                        f"least(ceil(_size / {self._rows_per_salt}), {max_salts}) AS _salts"
                    ),
                ),
                "hot-keys",
            )
            self._found[tuple(keys)] = None if hot_keys_df.isEmpty() else hot_keys_df
        return self._found[tuple(keys)]


@dataclass(frozen=True)
class LookupTable:
    """A materialized lookup table with few rows per key, for joining to fact tables that may be skewed."""

    entries: DataFrame
    keys: Sequence[str]
    n_bytes: int

    @classmethod
    def of(cls, lookup_df: DataFrame, keys: Sequence[str]) -> "LookupTable":
        """Materialize ``lookup_df`` and estimate its in-memory size, which may far exceed its size on disk."""
        materialized_df = materialize(lookup_df, "lookup")
        row_bytes = _estimate_bytes(F.struct("*"), materialized_df.schema)
        return cls(
            materialized_df, keys, materialized_df.agg(F.sum(row_bytes)).first()[0] or 0
        )

    @property
    def is_small(self) -> bool:
        """Whether the table fits within the broadcast threshold, so joins need no shuffle."""
        return self.n_bytes <= get_broadcast_threshold(self.entries.sparkSession)

    def join_to(
        self,
        fact_df: DataFrame,
        how: str = "inner",
        salt_by: Sequence[str] | None = None,
        hot_keys: HotKeys | None = None,
    ) -> DataFrame:
        """Run an inner, left, semi or anti join: broadcast within the session's threshold, salted above it."""
        salt_by = _salt_columns(fact_df, self.keys, salt_by)
        if self.is_small:
            return fact_df.join(F.broadcast(self.entries), list(self.keys), how)
        return salted_join(fact_df, self.entries, self.keys, how, salt_by, hot_keys)


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salt_by: Sequence[str] | None = None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join ``fact_df`` to a single-use ``LookupTable`` built from ``lookup_df``."""
    return LookupTable.of(lookup_df, keys).join_to(fact_df, how, salt_by, hot_keys)


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salt_by: Sequence[str] | None = None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Run a shuffle join that salts each hot key's fact rows across tasks and replicates its lookup rows.

    The salt is a hash of the ``salt_by`` columns, by default all non-key columns of an id type. It must be
    deterministic across task retries. That rules out a random salt, and also doubles whose low-order
    bits depend on summation order.
    """
    salt_by = _salt_columns(fact_df, keys, salt_by)
    hot_keys_df = (hot_keys or HotKeys(fact_df)).of(keys)
    if hot_keys_df is None:
        return fact_df.join(lookup_df.hint("merge"), list(keys), how)

    salt_col = unique_name("salt")
    n_salts = F.coalesce(hot_keys_df["_salts"], F.lit(1))

    def add_salt(rows: DataFrame, salt_expr: Column) -> DataFrame:
        joined = rows.join(
            F.broadcast(hot_keys_df), F.struct(*keys) == hot_keys_df["_hot_key"], "left"
        )
        return joined.select(rows["*"], salt_expr.alias(salt_col))

    salted_facts = add_salt(
        fact_df, F.pmod(F.xxhash64(*map(_quoted_col, salt_by)), n_salts)
    )
    replicated_lookup = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    # The hint keeps the planner from broadcasting a lookup table that is only small on disk.
    return salted_facts.join(
        replicated_lookup.hint("merge"), [*keys, salt_col], how
    ).drop(salt_col)


def _salt_columns(
    fact_df: DataFrame, keys: Sequence[str], salt_by: Sequence[str] | None
) -> list[str]:
    if salt_by is None:
        salt_by = [column for column, dtype in fact_df.dtypes if dtype in _ID_TYPES]
    non_key_cols = [column for column in salt_by if column not in keys]
    if not non_key_cols:
        raise ValueError(
            f"a join on {', '.join(keys)} needs another column to deal out a hot key by"
        )
    return non_key_cols


def _quoted_col(column: str) -> Column:
    return F.col("`" + column.replace("`", "``") + "`")


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the number of bytes a value occupies in a row."""
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            F.lit(0),
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes = 8 * F.array_size(value)
    elif isinstance(data_type, ArrayType):
        payload_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
        )
    else:
        payload_bytes = (
            F.octet_length(value)
            if isinstance(data_type, StringType | BinaryType)
            else F.lit(0)
        )
    return 8 + F.coalesce(payload_bytes, F.lit(0))

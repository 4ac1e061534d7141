"""Repeated train, test and validation splits of each dataset's list of response rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenforge.operators.bounded import create_small_df
from screenforge.operators.draws import (
    OrderStatistic,
    random_draw_sql,
    find_order_statistics,
)
from screenforge.plans.response import LIST_SCOPES
from screenforge.schemas import EXPERIMENT_KEY, SPLIT_PARTS
from screenforge.session import run_concurrently

TRAIN, TEST, VAL = range(len(SPLIT_PARTS))

# The grouping key of each split type. Rows that share a key form a unit and are assigned to the same part.
SPLIT_UNITS = {
    "mixed-set": EXPERIMENT_KEY,
    "drug-blind": ("drug_id",),
    "cancer-blind": ("sample_id",),
}


@dataclass(frozen=True)
class SplitOptions:
    """Split configuration, validated on construction so that invalid options fail fast.

    ``ratio`` gives the train, test and val weights. A ``scope`` of ``dataset`` excludes other datasets'
    rows for the same experiment from a dataset's lists.
    """

    split_type: str = "mixed-set"
    num_splits: int = 10
    seeds: Sequence[int] | None = None
    ratio: Sequence[float] = (8, 1, 1)
    scope: str = "key"

    def __post_init__(self) -> None:
        if self.split_type not in SPLIT_UNITS:
            raise ValueError(
                f"split type {self.split_type!r} is not one of {list(SPLIT_UNITS)}"
            )
        if self.num_splits < 1:
            raise ValueError("there must be at least one split")
        if len(self.split_seeds) != self.num_splits:
            raise ValueError(
                f"{len(self.split_seeds)} seeds given for {self.num_splits} splits"
            )
        if any(abs(seed) >= 2**63 for seed in self.split_seeds):
            raise ValueError("seeds must fit in 64 bits")
        if (
            len(self.ratio) != len(SPLIT_PARTS)
            or min(self.ratio) < 0
            or sum(self.ratio) == 0
        ):
            raise ValueError("the ratio needs a weight each for train, test and val")
        if self.scope not in LIST_SCOPES:
            raise ValueError(f"scope must be one of {LIST_SCOPES}, not {self.scope!r}")

    @property
    def split_seeds(self) -> tuple[int, ...]:
        """The seed of each split, defaulting to the split's index."""
        return tuple(range(self.num_splits) if self.seeds is None else self.seeds)

    def part_ends(self, n_units: int) -> tuple[int, int]:
        """Return the cumulative unit counts for train and train + test, rounded to the nearest unit."""
        train, test, val = (Fraction(str(weight)) for weight in self.ratio)
        total = train + test + val
        return tuple(
            (2 * n_units * cum_weight + total) // (2 * total)
            for cum_weight in (train, train + test)
        )


@dataclass(frozen=True)
class Splitter:
    """Assigns list rows to parts by comparing their unit's random draw with two thresholds per split.

    The assignment is a projection, so it needs no shuffle regardless of the number of splits or the
    number of rows per drug or sample. ``cuts`` holds the thresholds, with one row per dataset.
    """

    options: SplitOptions
    cuts: DataFrame

    @classmethod
    def fit(cls, lists_df: DataFrame, options: SplitOptions) -> "Splitter":
        """Find the thresholds that split each dataset's units by the ratio, given ``explode_dataset_lists`` output."""
        unit_columns = SPLIT_UNITS[options.split_type]
        if unit_columns == EXPERIMENT_KEY:
            distinct_units = lists_df.filter("first_of_key")
        else:
            distinct_units = lists_df.select("dataset", *unit_columns).distinct()
        units = distinct_units.selectExpr(
            "dataset AS group", f"{_unit_hash_sql(unit_columns)} AS unit"
        )

        stats_by_dataset = {
            dataset: [
                (
                    seed,
                    [
                        OrderStatistic(dataset, seed, end, n_units)
                        for end in options.part_ends(n_units)
                    ],
                )
                for seed in options.split_seeds
            ]
            for dataset, n_units in units.groupBy("group").count().collect()
        }
        order_stats = (
            stat
            for splits in stats_by_dataset.values()
            for _, stats in splits
            for stat in stats
        )
        thresholds = find_order_statistics(
            units, (stat for stat in order_stats if stat.k > 0)
        )
        records = [
            (dataset, [(seed, *map(thresholds.get, stats)) for seed, stats in splits])
            for dataset, splits in stats_by_dataset.items()
        ]
        schema = "dataset string, cuts array<struct<seed bigint, train_end bigint, test_end bigint>>"
        return cls(options, create_small_df(lists_df.sparkSession, records, schema))

    def with_parts(self, lists_df: DataFrame, output_col: str = "parts") -> DataFrame:
        """Add an array with the row's part (``TRAIN``, ``TEST`` or ``VAL``) in each split."""
        draw_sql = random_draw_sql("cut.seed", "unit")
        parts_sql = f"""transform(cuts, cut -> CASE WHEN {draw_sql} <= cut.train_end THEN {TRAIN}Y
                                                WHEN {draw_sql} <= cut.test_end THEN {TEST}Y
                                                ELSE {VAL}Y END)"""
        return (
            lists_df.withColumn(
                "unit", F.expr(_unit_hash_sql(SPLIT_UNITS[self.options.split_type]))
            )
            .join(F.broadcast(self.cuts), "dataset")
            .selectExpr(*lists_df.columns, f"{parts_sql} AS {output_col}")
        )


@dataclass(frozen=True)
class AllSplits:
    """The combined splits of every split type; ``split_no`` is a split's index in ``parts``."""

    rows: DataFrame
    per_type: int

    @classmethod
    def draw(cls, lists_df: DataFrame, per_type: int = 10) -> "AllSplits":
        """Apply all three split types to the output of ``explode_dataset_lists``, with the default seeds."""
        fit_fns = [
            partial(Splitter.fit, lists_df, SplitOptions(split_type, per_type))
            for split_type in SPLIT_UNITS
        ]
        part_columns = [f"parts_{i}" for i in range(len(fit_fns))]
        for column, splitter in zip(
            part_columns, run_concurrently(lists_df.sparkSession, fit_fns)
        ):
            lists_df = splitter.with_parts(lists_df, column)
        return cls(
            lists_df.withColumn("parts", F.concat(*part_columns)).drop(*part_columns),
            per_type,
        )

    @property
    def size(self) -> int:
        return len(SPLIT_UNITS) * self.per_type

    def named(self, report: DataFrame) -> DataFrame:
        """Replace a report's ``split_no`` with ``split_type`` and ``split_id``."""
        split_type = _name_at_index(
            list(SPLIT_UNITS), f"split_no DIV {self.per_type}"
        ).alias("split_type")
        split_id = F.expr(f"split_no % {self.per_type} AS split_id")
        value_columns = report.drop("dataset", "split_no").columns
        return report.select(split_type, "dataset", split_id, *value_columns)


def assign_splits(lists_df: DataFrame, options: SplitOptions) -> DataFrame:
    """Add ``parts``, each row's part in every split, to the output of ``explode_dataset_lists``."""
    return Splitter.fit(lists_df, options).with_parts(lists_df)


def explode_splits(df: DataFrame) -> DataFrame:
    """Explode ``parts`` into one row per split, with its ``split_id`` and ``split_part`` name."""
    exploded_df = df.select("*", F.posexplode_outer("parts").alias("split_id", "part"))
    return exploded_df.withColumn(
        "split_part", _name_at_index(SPLIT_PARTS, "part")
    ).drop("parts", "part")


def _name_at_index(names: Sequence[str], index_sql: str) -> Column:
    return F.get(F.lit(list(names)), F.expr(f"int({index_sql})"))


def _unit_hash_sql(unit_columns: Sequence[str]) -> str:
    # xxhash64 skips nulls, so without the isnull flags ("a", null) and (null, "a") would collide.
    return f"xxhash64(dataset, {', '.join(f'isnull({column}), {column}' for column in unit_columns)})"

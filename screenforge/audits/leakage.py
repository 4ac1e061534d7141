"""Audit of data leakage between the training and held-out rows of each split."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenforge.operators.joins import lookup_join, union_all
from screenforge.plans.drugs import drug_structures
from screenforge.plans.response import explode_dataset_lists, number_response_with_lists
from screenforge.plans.splits import TRAIN, AllSplits
from screenforge.schemas import EXPERIMENT_KEY
from screenforge.sources.screens import Screens, TableSource
from screenforge.storage.scratch import materialize

# Keys a held-out row can share with a training row. Shared drug structures are handled separately.
LEAKAGE_KEYS = {
    "key": EXPERIMENT_KEY,
    "pair": ("sample_id", "drug_id"),
    "sample": ("sample_id",),
    "drug": ("drug_id",),
}

MAX_SPLITS = 64


def split_leakage_audit(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Count held-out rows that share a key or structure with the training set, for all splits of every type.

    ``n_seen_structure`` detects leakage that even a drug-blind split allows: one compound under two IDs.
    """
    screens = Screens.open(spark, tables)
    dataset_lists = explode_dataset_lists(
        number_response_with_lists(screens.listed("experiments"), ()).rows
    )
    splits = AllSplits.draw(dataset_lists)
    return splits.named(count_leaks(splits.rows, splits.size, drug_structures(screens)))


def count_leaks(df: DataFrame, n_splits: int, structures: DataFrame) -> DataFrame:
    """Count leaked rows per ``dataset`` and ``split_no``, given each row's split assignments in ``parts``.

    Training set membership is encoded as a bitmask with one bit per split, so rows are shuffled once
    rather than once per split. The leak count is the total size of all groups containing a training row
    minus the number of training rows, which avoids joining held-out rows to training rows.
    """
    if n_splits > MAX_SPLITS:
        raise ValueError(f"at most {MAX_SPLITS} splits can be audited at once")
    train_mask = f"aggregate(reverse(parts), 0L, (bits, part) -> shiftleft(bits, 1) | int(part = {TRAIN}))"
    df = df.selectExpr(
        "dataset", *EXPERIMENT_KEY, f"{train_mask} AS trained", "1L AS size"
    )
    df = materialize(df, "trained-rows")

    groups_by_level = {
        level: _aggregate_by_key(df, *key_cols)
        for level, key_cols in LEAKAGE_KEYS.items()
    }
    structure_masks = _get_train_splits_by_structure(
        groups_by_level["drug"], structures
    )
    groups_by_level["structure"] = lookup_join(
        df, structure_masks, ["dataset", "drug_id"], "left"
    ).withColumn("trained", F.expr("trained | coalesce(known, 0)"))
    groups = union_all(
        [
            level_groups.select(
                "dataset", F.lit(level).alias("level"), "size", "trained"
            )
            for level, level_groups in (groups_by_level | {"row": df}).items()
        ]
    )
    seen_counts = ", ".join(
        f"sum(size * getbit(trained, {split}))" for split in range(n_splits)
    )
    return (
        groups.groupBy("dataset", "level")
        .agg(F.sum("size").alias("total"), F.expr(f"array({seen_counts}) AS reached"))
        .selectExpr(
            "dataset", "level", "total", "posexplode(reached) AS (split_no, reached)"
        )
        .groupBy("dataset", "split_no", "total")
        .pivot("level", ["row", *groups_by_level])
        .sum("reached")
        .selectExpr(
            "dataset",
            "split_no",
            "total AS n_rows",
            "total - row AS n_held_out",
            *[f"{level} - row AS n_seen_{level}" for level in groups_by_level],
        )
    )


def _aggregate_by_key(df: DataFrame, *key_cols: str) -> DataFrame:
    return df.groupBy("dataset", *key_cols).agg(
        F.count("*").alias("size"), F.bit_or("trained").alias("trained")
    )


def _get_train_splits_by_structure(
    drug_masks: DataFrame, structures: DataFrame
) -> DataFrame:
    """Return, per dataset and drug, a bitmask of the splits that train on any drug sharing one of its structures."""
    structure_masks = lookup_join(structures, drug_masks, ["drug_id"])
    merged_masks = lookup_join(
        structure_masks.select("dataset", "drug_id", "smiles"),
        _aggregate_by_key(structure_masks, "smiles"),
        ["dataset", "smiles"],
    )
    return _aggregate_by_key(merged_masks, "drug_id").selectExpr(
        "dataset", "drug_id", "trained AS known"
    )

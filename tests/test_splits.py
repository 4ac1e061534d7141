"""Test split invariants and check split reports against brute-force results."""

import numpy as np
import pandas as pd
import pytest

from screenforge.audits.leakage import split_leakage_audit
from screenforge.plans.response import explode_dataset_lists, number_response_with_lists
from screenforge.plans.splits import SplitOptions, assign_splits
from screenforge.sources.screens import Screens
from tests.support import to_pandas_df, collect_sorted

KEY_COLUMNS = ["sample_label", "chem_id", "time_h", "study"]
SPLIT_COLUMNS = ["split_type", "dataset", "split_id"]


@pytest.fixture(scope="module")
def lists(spark, screens_dir):
    return explode_dataset_lists(
        number_response_with_lists(
            Screens.open(spark, screens_dir).listed("experiments")
        ).rows
    )


def test_split_assignment_depends_only_on_seed(lists):
    def collect_assignments(df, seeds, split_index):
        splits_df = assign_splits(df, SplitOptions("mixed-set", len(seeds), seeds))
        return collect_sorted(
            splits_df.selectExpr("dataset", "row_index", f"parts[{split_index}]")
        )

    assert collect_assignments(lists, [3, -9], 1) == collect_assignments(
        lists.repartition(3), [-9], 0
    )


def test_splits_are_uncorrelated_with_each_other_and_row_order(lists):
    df = to_pandas_df(assign_splits(lists, SplitOptions())).sort_values(
        ["dataset", "row_index"]
    )
    in_train = np.stack(df.parts) == 0
    series = np.column_stack([in_train, np.roll(in_train[:, 0], 1), df.row_index])
    assert abs(np.corrcoef(series.T) - np.eye(12)).max() < 4 / np.sqrt(len(df))


def test_split_sizes_match_custom_ratio(lists):
    df = to_pandas_df(
        assign_splits(lists, SplitOptions("cancer-blind", 1, ratio=(0, 3, 1)))
    )
    for _, samples in df.drop_duplicates(["dataset", "sample_id"]).groupby("dataset"):
        sizes = np.bincount(samples.parts.str[0], minlength=3)
        assert sizes == pytest.approx(np.array([0, 0.75, 0.25]) * len(samples), abs=0.5)


@pytest.mark.parametrize(
    "options",
    [
        {"split_type": "random"},
        {"num_splits": 0},
        {"seeds": [1]},
        {"ratio": (1, 1)},
        {"ratio": (0, 0, 0)},
    ],
)
def test_invalid_split_options_are_rejected(options):
    with pytest.raises(ValueError):
        SplitOptions(**options)

"""Test the file scans and shuffles in the shared query plans."""

import re

import pytest

from screenforge.plans.omics import merged_cells
from screenforge.plans.response import (
    explode_dataset_lists,
    number_response_with_lists,
    pivot_metrics,
)
from screenforge.plans.scores import pooled_scores
from screenforge.plans.splits import SplitOptions, explode_splits, assign_splits
from screenforge.session import TUNING_SETTINGS, get_broadcast_threshold, tune_session
from screenforge.sources.downloads import bad_lines, parse_lines, validate_file_headers
from screenforge.sources.screens import Screens


@pytest.fixture(scope="module")
def screens(spark, screens_dir):
    return Screens.open(spark, screens_dir)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_pooled_scores_pushes_down_filters_and_prunes_columns(screens, plan_of):
    plan = plan_of(pooled_scores(screens))
    assert "In(dataset" in plan and "EqualTo(metric,auc)" in plan
    assert (
        "struct<sample_id:bigint,dataset:string,drug_id:string,metric:string,reading:double>"
        in plan
    )


def test_pivot_uses_one_scan_and_one_shuffle(screens, plan_of):
    plan = plan_of(pivot_metrics(screens.listed("experiments")))
    assert (count_plan_nodes(plan, "Scan"), count_plan_nodes(plan, "Exchange")) == (
        1,
        1,
    )


def test_omics_merge_uses_partial_aggregation_and_no_join(screens, plan_of):
    plan = plan_of(merged_cells(screens, "transcriptomics"))
    assert plan.index("partial_avg") < plan.index("hashpartitioning")
    assert (count_plan_nodes(plan, "Scan"), count_plan_nodes(plan, "Exchange")) == (
        1,
        2,
    )


def test_split_assignment_does_not_shuffle(screens, plan_of):
    dataset_lists_df = explode_dataset_lists(
        number_response_with_lists(screens.listed("experiments"), ()).rows
    )
    plan = plan_of(
        explode_splits(assign_splits(dataset_lists_df, SplitOptions("drug-blind")))
    )
    assert count_plan_nodes(plan, "Exchange") == 0


def test_line_parsing_splits_once_without_python_udfs(screens, plan_of):
    plan = plan_of(
        bad_lines(parse_lines(validate_file_headers(screens.table("download_files"))))
    )
    assert len(re.findall(r"split\(line_text#\d+, ,", plan)) == 1
    assert "Python" not in plan


def test_tune_session_preserves_user_settings(spark):
    session = spark.newSession()
    config_key = next(iter(TUNING_SETTINGS))
    session.conf.set(config_key, "7m")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2MB")
    assert tune_session(session).conf.get(config_key) == "7m"
    assert get_broadcast_threshold(session) == 2 * 2**20

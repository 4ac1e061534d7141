"""Deduplication tests with enough skew to trigger salting. Auto-broadcast is disabled to mimic large joins."""

import re

import pytest

from screenforge.llm.dedup.exact import drop_exact_duplicates, find_exact_duplicates
from screenforge.llm.dedup.near import find_near_duplicates
from screenforge.operators.joins import ROWS_PER_SALT
from screenforge.session import run_concurrently
from tests.llm.support import sort_rows
from tests.support import collect_sorted

N_COPIES = ROWS_PER_SALT + 1000


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_skewed_duplicates_form_one_group_without_broadcast_joins(session):
    docs = session.range(-3, N_COPIES).selectExpr(
        "id AS doc_id", "IF(id < 0, 'text ' || id, 'a copy') AS text"
    )
    exact_groups, near_groups, deduplicated_ids = run_concurrently(
        session,
        [
            lambda: collect_sorted(
                find_exact_duplicates(docs).groupBy("keep_id", "group_size").count()
            ),
            lambda: collect_sorted(
                find_near_duplicates(docs).groupBy("component_id").count()
            ),
            lambda: collect_sorted(drop_exact_duplicates(docs), "doc_id"),
        ],
    )
    expected_sizes = {-3: 1, -2: 1, -1: 1, 0: N_COPIES}
    assert exact_groups == [
        (doc_id, size, size) for doc_id, size in expected_sizes.items()
    ]
    assert near_groups == list(expected_sizes.items())
    assert deduplicated_ids == [(doc_id,) for doc_id in expected_sizes]


def test_identical_rows_are_deduplicated_before_text_shuffle(session):
    docs = session.range(-3, N_COPIES).selectExpr(
        "IF(id < 0, id, NULL) AS doc_id", "'text ' || least(id, 0) AS text"
    )
    deduplicated = drop_exact_duplicates(docs)
    assert sort_rows(deduplicated.collect()) == sort_rows(docs.distinct().collect())
    plan = session._jvm.PythonSQLUtils.explainString(
        deduplicated._jdf.queryExecution(), "formatted"
    )
    assert max(map(float, re.findall(r"rowCount=([0-9.E+]+)", plan))) < 1000

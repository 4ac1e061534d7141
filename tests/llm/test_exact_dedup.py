import re
from collections import defaultdict

from pyspark.sql import functions as F

from screenforge.llm.dedup.exact import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_duplicate_candidates,
)
from screenforge.llm.queries import exact_dedup
from screenforge.llm.sieve import Sieve
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    make_documents_df,
    sort_rows,
    run_corpus_sql,
    min_non_null,
)
from tests.support import assert_same_rows

SHARED_PREFIX = "the same opening words " * 5
DOCS = [
    (3, "a b c"),
    (1, "a \t\r\n b\x0bc"),
    (2, "a\nb\x0c\x0cc"),
    (None, "a b  c"),
    (4, "a b c "),
    (5, "A b c"),
    (6, "a b c"),
    (7, SHARED_PREFIX + "x"),
    (8, SHARED_PREFIX + "y"),
    (9, SHARED_PREFIX + "x"),
    (10, LONG_TEXT.replace(" ", "\n ")),
    (11, LONG_TEXT[:-1] + "!"),
    (12, "one id on two texts: the first"),
    *((doc_id, "a crowd") for doc_id in range(1000, 1300)),
    *EDGE_CASE_DOCS,
]


def group_duplicates(docs):
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return groups


def test_groups_documents_by_normalised_text(spark):
    expected = [
        (doc_id, min_non_null(ids), len(ids), doc_id == min_non_null(ids))
        for ids in group_duplicates(DOCS).values()
        for doc_id in ids
    ]
    assert sort_rows(
        find_exact_duplicates(make_documents_df(spark, DOCS)).collect()
    ) == sort_rows(expected)


def test_keeps_one_unmodified_row_per_group(spark):
    docs = make_documents_df(spark, DOCS)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    rows = deduplicated.collect()
    assert set(rows) <= set(docs.collect())
    assert group_duplicates(row[:2] for row in rows) == {
        text: [min_non_null(ids)] for text, ids in group_duplicates(DOCS).items()
    }


def test_duplicate_candidates_require_same_length_and_prefix(spark):
    docs = make_documents_df(
        spark, [(1, "short"), (2, "b" + SHARED_PREFIX), *DOCS[7:10]]
    )
    assert sort_rows(find_duplicate_candidates(docs).collect()) == [(7,), (8,), (9,)]


def test_sieve_has_no_false_negatives_even_when_saturated(spark):
    docs = spark.range(3000).select(F.nullif("id", F.lit(0)).alias("doc_id"))
    members = docs.where("doc_id IS NULL OR doc_id % 10 = 0")
    for n_words, max_candidates in ((1, 3000), (1024, 340)):
        candidates, non_members = Sieve.of(members, n_words=n_words).split(docs)
        assert members.exceptAll(candidates).isEmpty()
        assert 3000 - non_members.count() == candidates.count() <= max_candidates


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_plain_sql_and_uses_no_python_udfs(spark, corpus_dir):
    result = exact_dedup(spark, corpus_dir)
    assert_same_rows(result.toArrow(), run_corpus_sql("exact_dedup", corpus_dir))
    assert not re.search(
        "Python|Arrow|Pandas", result._jdf.queryExecution().executedPlan().toString()
    )

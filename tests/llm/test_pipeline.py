from pathlib import Path
from urllib.parse import urlparse

import pytest

from corpus_pipeline import STAGES, run, run_resumable
from screenforge.operators.bounded import create_small_df
from tests.llm.support import EDGE_CASE_DOCS, make_documents_df, sort_rows, random_text

QUESTION = random_text(5000, 30)
CLEAN_DOCS = [(n, random_text(n, 400)) for n in range(1, 61)]
# The insults are synthetic test data.
TOXIC_DOCS = [
    (n, f"{random_text(n, 60)} you stupid idiot, pathetic trash")
    for n in range(100, 112)
]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[0][1].replace(" ", "\n")),
    (201, CLEAN_DOCS[1][1].upper()),
]
CONTAMINATED_DOCS = [(300, f"{random_text(300, 50)} {QUESTION}")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [(n, int(n >= 100)) for n, _ in CLEAN_DOCS + TOXIC_DOCS]
    make_documents_df(
        spark,
        CLEAN_DOCS + TOXIC_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS + EDGE_CASE_DOCS,
    ).write.parquet(f"{data_dir}/documents.parquet")
    create_small_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_small_df(
        spark, [(0, QUESTION)], "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_pipeline_applies_all_filters_and_tokenizes_remaining_documents(
    spark, folder, library_encode
):
    retained_edge_cases = {
        doc for doc in EDGE_CASE_DOCS if doc[0] == 900 or (doc[1] or "").strip()
    }
    expected = [
        (doc_id, library_encode(text or ""))
        for doc_id, text in [*CLEAN_DOCS, *retained_edge_cases]
    ]
    assert sort_rows(
        run(spark, folder).select("doc_id", "token_ids").collect()
    ) == sort_rows(expected)


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_handles_empty_input_and_preserves_schema(spark, folder, name, stage):
    docs_df = make_documents_df(spark, [])
    result_df = stage(spark, docs_df, folder)
    assert result_df.collect() == []
    assert name == STAGES[-1][0] or result_df.dtypes == docs_df.dtypes


def test_intermediate_tables_are_deleted_after_the_next_stage_completes(
    spark, folder, monkeypatch
):
    input_paths = []

    def record_input_path(spark, docs_df, data_dir):
        input_paths.append(Path(urlparse(docs_df.inputFiles()[0]).path))
        return docs_df

    monkeypatch.setattr(
        "corpus_pipeline.STAGES", [(name, record_input_path) for name in "abc"]
    )
    assert run(spark, folder).count() == len(
        CLEAN_DOCS + TOXIC_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS + EDGE_CASE_DOCS
    )
    assert [path.exists() for path in input_paths] == [True, False, False]


def test_failed_run_resumes_after_the_last_completed_stage(
    spark, folder, monkeypatch, tmp_path
):
    def run_filters(**conditions):
        stages = [
            (name, lambda spark, df, data_dir, expr=expr: df.filter(expr))
            for name, expr in conditions.items()
        ]
        monkeypatch.setattr("corpus_pipeline.STAGES", stages)
        return run_resumable(spark, folder, str(tmp_path))

    failing_expr = "assert_true(doc_id > 10000, 'stopped') IS NULL"
    with pytest.raises(Exception, match="stopped"):
        run_filters(first="doc_id BETWEEN 1 AND 3", second=failing_expr)
    assert not (tmp_path / "second").exists()
    assert sort_rows(
        run_filters(first=failing_expr, second="doc_id != 2").select("doc_id").collect()
    ) == [(1,), (3,)]

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from screenforge.llm.decontamination.search import (
    drop_contaminated,
    find_contamination,
    longest_matches,
)
from screenforge.llm.decontamination.suffix_array import (
    QUERY_END,
    SEPARATOR,
    SuffixArray,
)
from screenforge.llm.queries import decontamination
from screenforge.operators.bounded import create_small_df
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    make_documents_df,
    sort_rows,
    random_text,
    run_corpus_sql,
    split_words,
)
from tests.support import assert_same_rows

QUESTION = random_text(1, 30)
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, "Well, " + QUESTION.upper()),
    (2, "given twice"),
    (3, LONG_TEXT[600_000:603_000]),
    (4, "la " * 40),
    (None, "without any id"),
    (5, None),
    (6, "?!"),
]
FIRST_13_WORDS = " ".join(QUESTION.split()[:13])
DOCS = [
    (
        1,
        f"{random_text(2, 40)} {QUESTION.replace(' ', ', ')}. {random_text(3, 40)} {FIRST_13_WORDS}",
    ),
    (2, FIRST_13_WORDS.rpartition(" ")[0]),
    (3, FIRST_13_WORDS.rpartition(" ")[2] + " follows in another document"),
    (4, f"{FIRST_13_WORDS} {random_text(4, 247)}"),
    (5, f"{FIRST_13_WORDS} {random_text(4, 248)}"),
    (6, "la " * 5000),
    *EDGE_CASE_DOCS,
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_small_df(spark, items, "item_id bigint, text string")


def reference_contamination(docs, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index[tuple(words[start : start + 13])].add(item_id)
    for doc_id, text in docs:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), len(hit_positions), sorted(hit_positions), sorted(
            map(str, matched_ids)
        ), 20 * len(hit_positions) >= len(words) > 0


@pytest.mark.parametrize("symbol_spacing", [1, 2**17, 2**29, 2**40])
@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), max_size=40),
    st.lists(st.integers(1, 3), min_size=1, max_size=12),
)
def test_binary_search_finds_longest_match_and_all_occurrences(
    symbol_spacing, text, query
):
    text, query = (
        [symbol * symbol_spacing for symbol in symbols] for symbols in (text, query)
    )
    index = SuffixArray(np.array([*text, SEPARATOR]))
    symbols = np.array([*query, QUERY_END])
    starts = np.arange(len(query))
    match_lengths = index.longest_matches(symbols, starts)

    def find_occurrences(start, size):
        return [
            offset
            for offset in range(len(text))
            if text[offset : offset + size] == [*query, None][start : start + size]
        ]

    for start, size, low, high in zip(
        starts, match_lengths, *index.ranges(symbols, starts, match_lengths)
    ):
        assert not find_occurrences(start, size + 1)
        assert (
            size == 0
            or sorted(index.order[low:high]) == find_occurrences(start, size) != []
        )


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_hits_match_sliding_window_reference(spark, block_bytes):
    rows = find_contamination(
        make_documents_df(spark, DOCS),
        make_benchmark_df(spark),
        block_bytes=block_bytes,
    ).collect()
    actual = [
        (
            *row[:3],
            sorted({position for span in row.spans for position in range(*span)}),
            *row[4:],
        )
        for row in rows
    ]
    assert sort_rows(actual) == sort_rows(
        reference_contamination(DOCS, BENCHMARK_ITEMS)
    )
    results_by_doc = {
        row.doc_id: (row.n_hit, row.item_ids, row.contaminated) for row in rows
    }
    assert [results_by_doc[i] for i in (2, 4, 5)] == [
        (0, [], False),
        (13, ["10", "9"], True),
        (13, ["10", "9"], False),
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 3000])
def test_drops_only_contaminated_rows(spark, block_bytes):
    docs = make_documents_df(spark, DOCS)
    clean_docs = drop_contaminated(
        docs, make_benchmark_df(spark), block_bytes=block_bytes
    )
    assert clean_docs.columns == docs.columns
    expected = [
        doc
        for doc, reference_row in zip(
            DOCS, reference_contamination(DOCS, BENCHMARK_ITEMS)
        )
        if not reference_row[-1]
    ]
    assert sort_rows(clean_docs.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def test_finds_longest_match_per_suffix_across_shards(spark):
    docs = make_documents_df(
        spark, [(None, "b c"), (7, "x a b"), (5, "y y b c b c"), (6, "b c"), (8, None)]
    )
    matches = longest_matches(
        docs, make_benchmark_df(spark, [(1, "A b c d"), (2, "nowhere")])
    )
    assert sort_rows(matches.collect()) == [
        ("1", 0, 2, 7, 1),
        ("1", 1, 2, 5, 2),
        ("1", 2, 1, 5, 3),
    ]


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark)
        ).collect()
        == []
    )
    docs = make_documents_df(spark, [(1, "two words")])
    empty_benchmark = make_benchmark_df(spark, [])
    assert sort_rows(find_contamination(docs, empty_benchmark).collect()) == [
        (1, 2, 0, [], [], False)
    ]
    assert longest_matches(docs, empty_benchmark).collect() == []


def test_query_matches_sliding_window_reference(spark, corpus_dir):
    docs, items = (
        spark.read.parquet(f"{corpus_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    reference_rows = reference_contamination(
        docs.select("doc_id", "text").collect(), items.collect()
    )
    expected = [
        (*row[:3], len(row[4]), sha256(",".join(row[4]).encode()).hexdigest(), row[5])
        for row in reference_rows
    ]
    assert sort_rows(decontamination(spark, corpus_dir).collect()) == sort_rows(
        expected
    )
    assert any(row[-1] for row in expected)


def test_query_matches_plain_sql(spark, corpus_dir):
    assert_same_rows(
        decontamination(spark, corpus_dir).toArrow(),
        run_corpus_sql("decontamination", corpus_dir),
    )

import random
import struct
from hashlib import sha256
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from screenforge.llm.queries import bpe_round_trip, tokenize_with_digests
from screenforge.llm.tokens.bpe import decode, encode
from screenforge.llm.tokens.count_tree import CountTree, measure
from screenforge.llm.tokens.counts import apply_edits, count_tokens
from screenforge.llm.tokens.pre_tokens import (
    SPLIT_PATTERN,
    character_classes,
    split_texts,
)
from screenforge.llm.tokens.vocabulary import Encoder, Vocabulary
from screenforge.operators.bounded import create_small_df
from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_documents_df,
    sort_rows,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t'.!0aelrstv",
    "  ",
    "'ll",
    "'re",
    "the",
    " ing",
    "é",
    "日本",
    "😀",
    "\x1c",
    "\x85",
    " ",
    "²",
]
tricky_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=120).map("".join)
CLASSES = character_classes()
EDITS_SCHEMA = "array<struct<start: bigint, end: bigint, replacement: string>>"


def expected_digests(doc_id, text, encode_fn):
    ids = encode_fn(text or "")
    packed = struct.pack(f"<{len(ids)}I", *ids)
    return (
        doc_id,
        len(ids),
        sha256(packed).hexdigest(),
        sha256((text or "").encode()).hexdigest(),
    )


@pytest.fixture(scope="session")
def encoder(vocabulary):
    return Encoder(vocabulary.tables)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=8
        ).map("".join)
    )
)
def test_split_texts_matches_regex_pre_tokenization(texts):
    pre_tokens = split_texts(texts, CLASSES)
    flat = [pre_tokens.distinct[index] for index in pre_tokens.numbers]
    assert [flat[start:end] for start, end in pairwise(pre_tokens.offsets)] == list(
        map(SPLIT_PATTERN.findall, texts)
    )
    assert list(pre_tokens.n_chars) == list(map(len, flat))


@pytest.mark.parametrize(
    "ranks_file",
    ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"],
    indirect=True,
)
@settings(max_examples=400, deadline=None, database=None)
@given(
    text=tricky_texts
    | st.text(st.characters(max_codepoint=0x7FF, exclude_categories=["Cn"]))
)
def test_backtracking_encoder_matches_merge_based_bpe(
    encoder, library_encode, ranks_file, text
):
    assert [
        i
        for pre_token in SPLIT_PATTERN.findall(text)
        for i in encoder.encode(pre_token)
    ] == library_encode(text)


def test_encoder_backtracks_when_the_longest_match_conflicts_with_merge_order(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 256,
        b"ab": 257,
        b"cd": 258,
    }
    assert Encoder(Vocabulary.of(spark, ranks).tables).encode("abcd") == [
        ord("a"),
        256,
        ord("d"),
    ]


def test_edge_case_documents_match_reference_tokenizer_and_round_trip(
    spark, vocabulary, library_encode
):
    long_word = "".join(random.Random(0).choices("aeinrst", k=20_000))
    docs = [
        (1, "<|endoftext|> isn't special"),
        (2, "a" * 20_001),
        (3, "=" * 3001),
        (4, long_word),
        *EDGE_CASE_DOCS,
    ]
    rows = (
        tokenize_with_digests(make_documents_df(spark, docs), vocabulary)
        .drop("token_ids")
        .collect()
    )
    assert sort_rows(rows) == sort_rows(
        expected_digests(*doc, library_encode) for doc in docs
    )


def test_decode_returns_null_for_invalid_token_ids(spark, vocabulary):
    rows = [
        (0, [31373, 995]),
        (1, None),
        (2, [1, None]),
        (3, [50256]),
        (4, [-1]),
        (5, []),
    ]
    ids_df = create_small_df(spark, rows, "n int, ids array<int>").coalesce(1)
    actual = ids_df.select("n", decode(F.col("ids"), vocabulary)).orderBy("n").collect()
    assert [row[1] for row in actual] == [b"hello world", None, None, None, None, b""]


def test_encode_and_decode_column_functions_round_trip(
    spark, vocabulary, library_encode
):
    encoded_df = make_documents_df(spark, EDGE_CASE_DOCS).select(
        "text", encode(F.col("text"), vocabulary).alias("ids")
    )
    for text, ids, decoded in encoded_df.withColumn(
        "decoded", decode(F.col("ids"), vocabulary)
    ).collect():
        assert (ids, decoded) == (library_encode(text or ""), (text or "").encode())


def test_bpe_round_trip_matches_reference_tokenizer_and_encodes_once(
    spark, corpus_dir, library_encode
):
    docs = (
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    result_df = bpe_round_trip(spark, corpus_dir)
    assert (
        result_df._jdf.queryExecution().optimizedPlan().toString().count("apply(") == 1
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        expected_digests(*doc, library_encode) for doc in docs
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    tricky_texts,
    st.lists(
        st.tuples(st.integers(0, 300), st.integers(0, 60), tricky_texts), max_size=12
    ),
)
def test_count_tree_matches_full_recount_after_arbitrary_edits(text, edits):
    def checksum(pre_token):
        """Hash a pre-token to detect boundary differences that a token count would miss."""
        return sha256(pre_token.encode()).digest()[0] + 1

    tree = CountTree.of(measure(SPLIT_PATTERN.findall(text), checksum))
    for offset, size, replacement in edits:
        start = offset % (len(text) + 1)
        end = min(start + size**2 // 40, len(text))
        text = text[:start] + replacement[: size % 7 * offset // 9] + text[end:]
        tree.update(text, start, end, checksum)
        assert (tree.n_chars, tree.n_tokens) == (
            len(text),
            sum(map(checksum, SPLIT_PATTERN.findall(text))),
        )


def test_persisted_token_counts_stay_exact_across_successive_edits(
    spark, vocabulary, library_encode, tmp_path
):
    count_tokens(make_documents_df(spark, EDGE_CASE_DOCS), vocabulary).write.parquet(
        str(tmp_path / "counted")
    )
    counts_df, docs = spark.read.parquet(str(tmp_path / "counted")), [
        (i, text or "") for i, text in EDGE_CASE_DOCS
    ]
    for start, end, replacement in [(2, 9, "'ll  do "), (600_000, 600_020, " 😀")]:
        edits = F.array(F.struct(F.lit(start), F.lit(end), F.lit(replacement))).cast(
            EDITS_SCHEMA
        )
        counts_df = apply_edits(
            with_conflicting_columns(counts_df).withColumn("edits", edits), vocabulary
        )
        edited = [(i, text[:start] + replacement + text[end:]) for i, text in docs]
        expected = [
            (i, new, len(library_encode(new)), len(library_encode(old)))
            for (_, old), (i, new) in zip(docs, edited)
        ]
        rows, docs = counts_df.drop("tree").collect(), edited
        assert sort_rows(row[:4] for row in rows) == sort_rows(expected)
        assert max(row.n_reread for row in rows) < 100


def test_apply_edits_handles_nulls_and_invalid_ranges(
    spark, vocabulary, library_encode
):
    cases = {
        "one two": None,
        "one two!": [None, (None, 3, "x"), (99, None, "!")],
        "two": [(-4, 4, None)],
        "one new two": [(4, 1, "new ")],
        "anew": [(0, 99, ""), (0, 0, "anew")],
    }
    rows = [(n, "one two", None, edits) for n, edits in enumerate(cases.values())]
    input_df = create_small_df(
        spark, rows, f"doc_id bigint, text string, tree binary, edits {EDITS_SCHEMA}"
    )
    actual = (
        apply_edits(input_df, vocabulary)
        .orderBy("doc_id")
        .select("text", "n_tokens")
        .collect()
    )
    assert list(map(tuple, actual)) == [
        (text, len(library_encode(text))) for text in cases
    ]


def test_tokenization_handles_empty_input(spark, vocabulary):
    counts_df = count_tokens(make_documents_df(spark, []), vocabulary).withColumn(
        "edits", F.lit(None).cast(EDITS_SCHEMA)
    )
    assert apply_edits(counts_df, vocabulary).collect() == []
    assert (
        tokenize_with_digests(make_documents_df(spark, []), vocabulary).collect() == []
    )

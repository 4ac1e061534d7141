import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from screenforge.llm.queries import secret_scan
from screenforge.llm.secrets.scan import FORMAT_RULES, RULES, find_secrets
from screenforge.llm.secrets.trigram_index import candidates, build_trigram_postings
from screenforge.llm.secrets.trigram_query import (
    MATCH_ALL,
    all_of,
    any_of,
    build_trigram_query,
)
from tests.llm.support import LONG_TEXT, EDGE_CASE_DOCS, make_documents_df, sort_rows

# All credentials here are fake test data.
DOCS = [
    (1, '😀é "API_KEY" :  "abcdefgh" and PassWd=1234567 and apikey=' + "0f" * 16),
    (2, "token=token: abcdefghij, but ſecret=abcdefghij and toKen=abcdefghij"),
    (3, f"AKIA{'X' * 11} AKIA{'X' * 12} xAKIAAKIA{'7' * 40}y akia{'X' * 16}"),
    (4, f"{'a' * 31} {'a' * 32}G{'A' * 32}"),
    (
        5,
        "-----BEGIN RSA PRIVATE KEY-----\nİİ ghp_"
        + "Z" * 36
        + " https://me:not-real@example.com",
    ),
    (
        6,
        "xoxb-"
        + "Z" * 12
        + " AIza"
        + "Z" * 35
        + " sk_live_"
        + "Z" * 16
        + " Authorization: Bearer "
        + "Z" * 16,
    ),
    (7, ".".join(["eyJ" + "Z" * 9] * 3)),
    (8, "é secret: made-up-value\n" * 1000),
    (9, LONG_TEXT + " password='at-the-very-end'"),
    *((100 + shift, "x" * (505 + shift) + " AKIA" + "X" * 12) for shift in range(8)),
    (906, "secret=of-one-row-only"),
    (None, "secret=of-no-id-at-all"),
    *EDGE_CASE_DOCS,
]
REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def reference_spans(text, rules):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_chars in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_chars
    ]
    return sorted(spans, key=lambda span: span[1])


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(term, text) for term in query.terms
    )


def test_trigram_query_extracts_required_trigrams():
    assert build_trigram_query("Hello") == all_of(["hel", "ell", "llo"])
    assert build_trigram_query("ab[cd]e") == any_of(
        [all_of(["abc", "bce"]), all_of(["abd", "bde"])]
    )
    assert build_trigram_query(r"abc\d+(def|ghi)") == all_of(
        ["abc", any_of(["def", "ghi"])]
    )
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


@pytest.mark.parametrize(
    "pattern",
    ["ab", "abc|d", "(abc)?", "a[^b]c", "ab.cd", r"\p{L}abc", "[a-c&&[b]]xy", "ééé"],
)
def test_patterns_without_required_trigrams_fall_back_to_match_all(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


patterns = st.recursive(
    st.sampled_from(["a", "b", "ab", "cab", "[ab]", "[^a]", "[a-c]", ".", "B"]),
    lambda children: st.lists(children, min_size=2, max_size=4).map("".join)
    | st.builds("({}|{})".format, children, children)
    | st.builds(
        "({}){}".format,
        children,
        st.sampled_from(["?", "*", "+", "{2}", "{4}", "{1,2}", "{0}"]),
    ),
    max_leaves=8,
)


@settings(max_examples=300, deadline=None, database=None)
@given(patterns, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert matches_query(
        build_trigram_query(pattern),
        data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcB")),
    )


def test_candidates_returns_documents_matching_each_query(spark):
    docs_df = make_documents_df(
        spark, [(1, "xABCDx"), (2, "abc bcd"), (3, "abc"), (4, "wxy"), (None, "abcd")]
    )
    candidates_df = candidates(
        build_trigram_postings(docs_df),
        {0: build_trigram_query("abcd"), 5: build_trigram_query("wxy|xyz")},
    )
    assert sort_rows(candidates_df.collect()) == [(1, 0), (2, 0), (4, 5), (None, 0)]


def test_secret_scan_matches_brute_force(spark, tmp_path):
    make_documents_df(spark, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    expected, matched_kinds = [], set()
    for doc_id, text in DOCS:
        base_spans, all_spans = reference_spans(text, REFERENCE_RULES), reference_spans(
            text, [*REFERENCE_RULES, *FORMAT_RULES]
        )
        counts = [
            sum(span[0] == rule[0] for span in base_spans) for rule in REFERENCE_RULES
        ]
        base_text, all_text = (
            ",".join("{}:{}:{}".format(*span) for span in spans)
            for spans in (base_spans, all_spans)
        )
        expected.append(
            (doc_id, *counts, sha256(base_text.encode()).hexdigest(), all_text)
        )
        matched_kinds.update(span[0] for span in all_spans)

    result_df = secret_scan(spark, tmp_path)
    assert sort_rows(result_df.collect()) == sort_rows(expected)
    assert matched_kinds == {rule.kind for rule in RULES}
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_private_key_span_includes_the_key_body(spark):
    # The keys are fake test data.
    header, footer = (
        f"-----{marker} RSA PRIVATE KEY-----" for marker in ("BEGIN", "END")
    )
    encrypted_body = (
        "\r\nProc-Type: 4,ENCRYPTED\r\nDEK-Info: DES-CBC,00\r\n\r\nZZZZ\r\n"
    )
    bodies = ["\nZZZZ" * 50_000 + "==\n", r"\nZZZZ\n", encrypted_body]
    keys = [*(header + body + footer for body in bodies), header]
    result_df = find_secrets(
        make_documents_df(
            spark, [(doc_id, f"a {key} and more.") for doc_id, key in enumerate(keys)]
        )
    )
    assert sort_rows(result_df.select("doc_id", F.inline("spans")).collect()) == [
        (doc_id, "private_key", 2, 2 + len(key)) for doc_id, key in enumerate(keys)
    ]


def test_prebuilt_index_determines_which_documents_are_verified(spark):
    docs_df = make_documents_df(
        spark, [(doc_id, "token=" + "0" * 32) for doc_id in (1, 2)]
    )
    result_df = find_secrets(
        docs_df, postings=build_trigram_postings(docs_df.where("doc_id = 1"))
    )
    assert sort_rows(result_df.select("doc_id", "spans.kind").collect()) == [
        (1, ["assign", "hex"]),
        (2, ["hex"]),
    ]


def test_find_secrets_handles_empty_input(spark):
    assert find_secrets(make_documents_df(spark, [])).collect() == []

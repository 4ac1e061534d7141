import html
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from screenforge.llm.html.boosting import BoostedTrees
from screenforge.llm.html.dom import KINDS, Forest
from screenforge.llm.html.extraction import (
    decode_node_selection,
    extract_main_text,
    train_default_extractor,
    main_texts,
)
from screenforge.llm.html.layouts import generate_layout_pages
from tests.llm.support import LONG_TEXT, sort_rows, make_pages_df, random_text

FIRST = random_text(1, 45)
SECOND = random_text(2, 60)
OTHER = random_text(3, 30)
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/about>About us</a></ul>"
ARTICLE_HTML = f"<h1>A title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
ARTICLE_TEXT = f"A title\n{FIRST}\nShort.\n{SECOND}"
# These pages, including their notices and reader comments, are synthetic test data.
LAYOUTS = {
    "semantic": f"""<header><a href=/>Site</a><nav>{NAV_LINKS_HTML}</nav></header>
        <div class="cookie-banner">We use cookies.</div>
        <main><article>{ARTICLE_HTML}</article><section id="comments"><h3>Comments</h3>
        {f"<article><p>{OTHER}</p></article>" * 20}</section></main>
        <aside><p>{OTHER}</p></aside><footer>© Site</footer>""",
    "named": f"""<div id="page" class="layout has-sidebar"><div class="topMenu">{NAV_LINKS_HTML}</div>
        <div class="post-body">{ARTICLE_HTML}</div><div class="sidebar"><h3>About</h3><p>{OTHER}</p></div>
        <div class="comment-list"><div class="comment"><p>{OTHER}</p></div></div></div><div id="footer">© Site</div>""",
    "anonymous": f"<div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div></div><div>© 2020 Site, Inc.</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td><div>{ARTICLE_HTML}</div></table><div>© Site <a href=/>Terms</a></div>",
    "interrupted": f"""<nav>{NAV_LINKS_HTML}</nav><article><header><h1>A title</h1></header><p>{FIRST}</p>
        <div class="advert">Buy two and get a third one free.</div><p>Short.</p><aside>{NAV_LINKS_HTML}</aside><p>{SECOND}</p>
        <form><p>Get our newsletter</p><input><button>Go</button></form></article>""",
    "bare": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def model(spark):
    return train_default_extractor(spark)


def extract_block_texts(page):
    return list(Forest.of([page]).texts.values())


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p> a &amp;lt;\n\tb&nbsp;&#x1F600;<b>c</b><i> d</i>", ["a &lt; b 😀c d"]),
        ("<p><b>a<br><p>b</p>c<ul><li>d<li>e</ul>", ["a", "b", "c", "d", "e"]),
        (
            '<title>t</title><script>x="</p>"</SCRIPT><style>p{}</style>a<!-- <p>b -->c',
            ["ac"],
        ),
        ("<p title='a>b'>1 < 2 </i></div>and 3 > 2", ["1 < 2 and 3 > 2"]),
        (
            "a<div hidden><p>b</div><span style='display: none'>c</span><svg/><select><option>d</select>e",
            ["ae"],
        ),
        ("a<script>never closed<p>b", ["a"]),
    ],
)
def test_parses_html_into_text_blocks(page, blocks):
    assert extract_block_texts(page) == blocks


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(model, layout):
    assert main_texts(model, pa.array([LAYOUTS[layout].encode()])).to_pylist() == [
        ARTICLE_TEXT
    ]


def test_unseen_layouts_are_extracted_accurately(spark, model):
    holdout_pages = [
        row.html
        for row in generate_layout_pages(spark, 300, first_seed=1_000_000).collect()
    ]
    n_correct = 0
    for page, text in zip(
        holdout_pages,
        main_texts(model, pa.array(holdout_pages).cast(pa.binary())).to_pylist(),
    ):
        forest = Forest.of([page])
        n_correct += text == "\n".join(
            block for node, block in forest.texts.items() if forest.is_main[node]
        )
    assert n_correct >= 0.85 * len(holdout_pages)


def test_extracts_exact_article_text_from_corpus_pages(spark, model, corpus_dir):
    pages = spark.read.parquet(f"{corpus_dir}/pages.parquet")
    expected = []
    for page_id, url, page in pages.collect():
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        expected.append(
            (
                page_id,
                url,
                "\n".join(
                    " ".join(html.unescape(text).split())
                    for text in fragments
                    if text.strip()
                ),
            )
        )
    assert sort_rows(extract_main_text(pages, model).collect()) == sort_rows(expected)


def test_handles_edge_case_pages(spark, model):
    cases = [
        (1, None, None, ""),
        (2, "u", "", ""),
        (3, "u", "<html><script>x</script><p", ""),
        (None, "u", ARTICLE_HTML, ARTICLE_TEXT),
        (4, "u", ARTICLE_HTML, ARTICLE_TEXT),
        (4, "u", ARTICLE_HTML, ARTICLE_TEXT),
        (
            5,
            "u",
            f"<nav>{NAV_LINKS_HTML}</nav><article><p>{LONG_TEXT}</article>",
            LONG_TEXT,
        ),
        (6, "u", "<div>" * 3000 + f"<article>{ARTICLE_HTML}", ARTICLE_TEXT),
        (7, "u", f"<nav>{NAV_LINKS_HTML}</nav><footer>© Site</footer>", ""),
    ]
    actual = extract_main_text(
        make_pages_df(spark, [case[:3] for case in cases]), model
    ).collect()
    assert sort_rows(actual) == sort_rows(
        (page_id, url, text) for page_id, url, _, text in cases
    )
    assert extract_main_text(make_pages_df(spark, []), model).collect() == []


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(st.integers(-9, 9), min_size=9, max_size=9),
    st.randoms(use_true_random=True),
)
def test_decoding_finds_highest_scoring_consistent_selection(scores, rng):
    forest = Forest.of(["<div><p>a</p><p>b<br>c</p></div><div></div>d"])
    log_odds = np.array([score + rng.random() for score in scores])

    def is_consistent(selection):
        has_selected_child = (
            np.bincount(forest.parents[1:], selection[1:], len(selection)) > 0
        )
        return np.all(
            (forest.kinds == KINDS["text"]) | (selection == has_selected_child)
        )

    candidates = filter(is_consistent, np.array(list(product([False, True], repeat=9))))
    assert (
        decode_node_selection(forest, log_odds).tolist()
        == max(candidates, key=lambda selection: log_odds @ selection).tolist()
    )


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).random((4, 6000), np.float32)
    labels = (features[0] > 0.3) ^ (features[2] > 0.6)
    trees = BoostedTrees.fit(
        features[:, :5000], labels[:5000], n_trees=20, depth=3, learning_rate=0.5
    )
    assert ((trees.log_odds(features[:, 5000:]) > 0) == labels[5000:]).mean() > 0.96

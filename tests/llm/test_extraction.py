"""Test message passing against brute-force enumeration, and text extraction on unseen pages."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import random_text, sample_rows, table
from tests.support import collect_rows
from tillstar.llm.dom import parse_page
from tillstar.llm.extraction import MainTextExtractor
from tillstar.llm.tree_model import WRAPPER, Forest
from tillstar.schemas import LONG, TEXT

STORY = random_text(60, 1)
NOISE = random_text(25, 2)
MENU = '<a href="/">home</a> | <a href="/news">news</a>'

PAGES = {
    None: "",
    "": "",
    "plain text": "plain text",
    "<p>fish&nbsp;&amp;\n ch<b>ip</b>s&#33;<br>next<!-- <p>no --><script>'</p>no'</script>": (
        "fish & chips! next"
    ),
    "<div>" * 5_000 + "deep": "deep",
    f"<![odd[ x ]]><p>a &#{'1' * 5_000};</div></p></td>": "a \ufffd",
    f"<nav>{MENU}</nav><div class=ad>{NOISE}</div><article></article><footer>{NOISE}</footer>": "",
    f"<article><h1>T</h1>{'<p>line' * 20_000}</article>": "T" + " line" * 20_000,
    f"<header><h1>site</h1></header><main><article><h1>T</h1><p>short</article>"
    f"<section id=userComments>{f'<article><p>{NOISE}</article>' * 500}</section>"
    "</main>": "T short",
    f"<article><h1>T</h1><p>{STORY}<aside>{NOISE}</aside><ul><li>one<li>two</ul><p hidden>no"
    f"<div class=comments><p>{NOISE * 9}</div><footer>tags</footer>"
    "</article>": f"T {STORY} one two",
    f"<div class=content><h2>T</h2><div>{STORY}</div><div class='ad-slot'>{NOISE}</div>"
    f"<div>end</div></div><div class=sidebar>{NOISE * 9}</div>": f"T {STORY} end",
    f"<div><div class=x1>{MENU}</div><div class=x2><h1>T</h1><p>{STORY}</div>"
    f"<div class=x3><p>{NOISE}</div><div class=x4>&copy; us</div></div>": f"T {STORY}",
    f"<div>{NOISE}</div><article><h1>T</h1><p>hi</article><div><p>{NOISE}<p>{NOISE}</div>": "T hi",
    f"<div>{MENU}</div><div><h1>T</h1><div>{STORY}</div><div>end</div></div>": f"T {STORY} end",
    f"<div>{MENU}</div><h1>T</h1><p>{STORY}<h2>more</h2><ul><li>one</ul>": f"T {STORY} more one",
    f"<table><tr><td>{MENU}<td><h1>T</h1>{STORY}<td>{NOISE}</table>": f"T {STORY}",
    f"<form><div class=menu>{MENU}</div><div><h1>T</h1><p>{STORY}</div></form>": f"T {STORY}",
    f"<header>site</header><h1>T</h1><p>{STORY}<form><p>{NOISE}<input></form>": f"T {STORY}",
}


@pytest.fixture(scope="module")
def extractor():
    return MainTextExtractor.train()


def extract_texts(spark, extractor, html_pages):
    rows = [(page_id, None, page) for page_id, page in enumerate(html_pages)]
    pages_df = table(spark, rows, page_id=LONG, url=TEXT, html=TEXT)
    return [text for _, _, text in sorted(extractor.extract(pages_df).collect())]


def test_marginals_match_brute_force():
    forest = Forest([parse_page("<div><p>a</p>b</div>c"), parse_page("")])
    potentials = np.random.default_rng(0).normal(size=(7, 3, 3))
    nodes = np.arange(7)
    expected = np.zeros((7, 3, 3))
    for states in map(np.array, product(range(3), repeat=7)):
        parent_states = np.where(
            np.isin(nodes, forest.levels[0]), WRAPPER, states[forest.parents]
        )
        expected[nodes, parent_states, states] += np.exp(
            potentials[nodes, parent_states, states].sum()
        )
    joint, log_partition = forest.marginals(potentials)
    assert joint == pytest.approx(expected / expected[0].sum())
    assert log_partition == pytest.approx(np.log(expected[0].sum()))


def test_handles_unseen_layouts_and_malformed_html(spark, extractor):
    assert extract_texts(spark, extractor, PAGES) == list(PAGES.values())


def test_extracts_article_from_every_sample_page(spark, extractor, sample_dirs):
    html_pages = [page for _, _, page in sample_rows(sample_dirs, "pages")]
    articles = [
        re.search("(?s)<article>(.*)</article>", page)[1] for page in html_pages
    ]
    expected = [
        " ".join(html.unescape(re.sub("<.*?>", " ", article)).split())
        for article in articles
    ]
    assert extract_texts(spark, extractor, html_pages) == expected


def test_handles_duplicate_null_rows_and_empty_input(spark, extractor):
    pages_df = table(spark, [(None, None, None)] * 2, page_id=LONG, url=TEXT, html=TEXT)
    assert collect_rows(extractor.extract(pages_df)) == [(None, None, "")] * 2
    assert extract_texts(spark, extractor, []) == []


def test_training_on_labelled_pages_changes_extraction(spark, extractor):
    page = "<article {}><h1>T</h1><p>text</p><details {}>byline</details></article>"
    labelled_df = table(
        spark, [(page.format("data-main", "data-skip"),)] * 300 + [(None,)], html=TEXT
    )
    assert extract_texts(spark, extractor, [page]) == ["T text byline"]
    assert extract_texts(spark, MainTextExtractor.train(labelled_df), [page]) == [
        "T text"
    ]


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.sampled_from("< > </ <! <![ -- & &# ; ' = p div svg a li x".split() + [" "])
    )
)
def test_parser_handles_arbitrary_markup(fragments):
    nodes = parse_page("".join(fragments))
    assert all(node.parent < index for index, node in enumerate(nodes))

"""Tests for HTML extraction: CRF marginals, DOM parsing, and held-out accuracy on synthetic pages."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salecast.llm.dom import FlatDom
from salecast.llm.dom_features import DomLayout
from salecast.llm.html_extraction import extract_main_text, fit_extractor
from salecast.llm.tree_crf import Forest, sum_product
from tests.llm.corpus import random_text, with_conflicting_columns

PAGES = "page_id long, url string, html string, text string"
MARKUP = "<p> </p> <div> </div> <li> <h1> </h1> <a href> </a> <br> <script> <svg> <!-- --> <![x[ <? &# < x"


def extract_outline(*pages):
    dom = FlatDom()
    for html in pages:
        dom.add_page(html)
    return dom


def page(seed):
    """Generate a labelled page whose comments use the article's paragraph markup and may exceed it in length."""
    rng = random.Random(seed)
    lines = [
        random_text(rng.choice((1, 5, 60)), rng.random())
        for _ in range(rng.randint(2, 7))
    ]
    advert = f'<div class="ad">{random_text(12, seed)}</div>'
    body = "".join(
        f"<p>{line}</p>{advert * (rng.random() < 0.2)}" for line in lines[1:]
    )
    menu = "".join(
        f'<li><a href="/">{random_text(1, i)}</a>' for i in range(rng.randint(2, 6))
    )
    comments = "".join(
        f"<div><p>{random_text(70, rng.random())}</p></div>"
        for _ in range(rng.randint(0, 4))
    )
    html = f'<ul>{menu}</ul><div><h1>{lines[0]}</h1>{body}</div><div id="comments">{comments}</div><p>{random_text(9, 0)}'
    return seed, f"page:{seed}", html, "\n".join(lines)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *map(page, range(150)),
        (0, None, None, "x"),
        (0, None, "<p>x", None),
        (0, None, "", "not there"),
    ]
    return fit_extractor(
        with_conflicting_columns(spark.createDataFrame(rows, PAGES)), max_pages=120
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    parents = np.array([-1, 0, 1, 1, 0, -1, 5])
    forest = Forest(
        parents,
        np.array([0, 1, 2, 2, 1, 0, 1]),
        np.array([0, 1, 0, 1, 1, 0, 0]),
        np.empty((7, 0)),
    )
    scores = rng.normal(0, 2, (7, 3))
    edges = rng.normal(0, 2, (2, 3, 3))
    children = np.flatnonzero(parents >= 0)
    unary = np.zeros((7, 3))
    pairwise = np.zeros((7, 3, 3))
    for states in map(np.array, product(range(3), repeat=7)):
        pairs = states[parents[children]], states[children]
        weight = np.exp(
            scores[range(7), states].sum()
            + edges[forest.edge_kinds[children], *pairs].sum()
        )
        unary[range(7), states] += weight
        pairwise[children, *pairs] += weight
    for actual, expected in zip(sum_product(forest, scores, edges), (unary, pairwise)):
        assert actual == pytest.approx(expected / unary[0].sum())


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t d<p><i>e<br>f</p>", ["a bc d", "e", "f"]),
        ("<p>&lt;b&gt; &amp;amp; &#233;&#x1F600;&nbsp;&copy", ["<b> &amp; é😀 ©"]),
        (
            '<head><title>t</title><style>p{}</style><script>x="</p><p>y"</script><body>z',
            ["z"],
        ),
        ("a<!-- <p>b --><svg><text>c</text></svg>d<button>e</button>", ["ad"]),
        ('<div hidden><div>a</div>b</div><p style="display: none">c<p>d', ["d"]),
        (
            "</div><ul><li>a<li>b</ul>c<table><tr><td>d<td>e<tr><td>f",
            ["a", "b", "c", "d", "e", "f"],
        ),
        (f"a<![odd[ b ]]> &#{'9' * 5000};", ["a �"]),
    ],
    ids=["inline", "references", "head", "unseen", "hidden", "unclosed", "refused"],
)
def test_parses_text_blocks(html, blocks):
    assert list(extract_outline(html).texts.values()) == blocks


@given(
    st.lists(
        st.lists(st.sampled_from(MARKUP.split()), max_size=25).map("".join),
        min_size=1,
        max_size=3,
    )
)
@settings(deadline=None)
def test_features_are_independent_of_other_pages_in_batch(pages):
    per_page_features = [
        DomLayout(extract_outline(html)).forest().features for html in pages
    ]
    assert np.array_equal(
        DomLayout(extract_outline(*pages)).forest().features,
        np.concatenate(per_page_features),
    )


def test_extracts_exact_text_from_held_out_pages(spark, model):
    rows = [page(seed) for seed in range(1000, 1200)]
    result = extract_main_text(spark.createDataFrame(rows, PAGES), model).collect()
    assert [row[:4] for row in result] == [
        (seed, url, text, len(text)) for seed, url, _, text in rows
    ]
    assert all(len(row.marginals) == row.text.count("\n") + 1 for row in result)


def test_handles_edge_case_rows_and_very_large_pages(spark, model):
    _, _, html, text = page(1)
    title, *lines = text.split("\n")
    long_html = html.replace("</h1>", "</h1>" + f"<p>{random_text(20, 1)}</p>" * 20_000)
    rows = [(1, None, None), (2, "u", ""), (None, "u", html), (None, "u", html)]
    rows += [(3, "u", long_html), (4, "u", "<div>" * 5000)]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([(*row, "x") for row in rows], PAGES)
    )
    result = extract_main_text(pages_df, model).collect()
    assert [row[:2] for row in result] == [row[:2] for row in rows]
    assert [row.text for row in result] == [
        "",
        "",
        text,
        text,
        "\n".join([title, *[random_text(20, 1)] * 20_000, *lines]),
        "",
    ]


def test_empty_input(spark, model):
    assert extract_main_text(spark.createDataFrame([], PAGES), model).isEmpty()
    with pytest.raises(ValueError, match="no labelled page"):
        fit_extractor(spark.createDataFrame([], PAGES))

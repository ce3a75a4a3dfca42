"""Tests for exact tree CRF inference and HTML article extraction. All pages are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest

from matchframe.llm import html_extraction, queries
from matchframe.llm.dom import parse_pages
from matchframe.llm.page_layouts import generate_synthetic_pages
from matchframe.llm.tree_crf import TreeCrfModel
from matchframe.sources.tables import small_table
from tests.llm.corpora import random_text, read_rows, with_conflicting_columns

FIRST, SECOND, OTHER = (random_text(seed, 45, 99) for seed in range(3))
LINKS = '<a href="/a">Home</a> <a href="/b">News</a> <a href="/c">About us</a>'
ARTICLE = f"<h1>Title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
COMMENTS = f"<h3>Comments</h3>{f'<div><b>Kim</b><p>{OTHER}</p></div>' * 6}"
PAGES = [
    f"<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{ARTICLE}</article>"
    f'<section id="comments">{COMMENTS}</section></main><aside><p>{OTHER}</p></aside>',
    f'<div class="cookie-bar"><p>{OTHER}</p></div><div id="wrap"><div class="post">{ARTICLE}'
    f'<div class="ad-slot">{OTHER}</div></div><div class="commentList">{COMMENTS}</div></div>',
    f'<div class="x1">{LINKS}</div><div class="x2">{ARTICLE}</div><div class="x3">© Site</div>',
    f"<table><tr><td>{LINKS}<td>{ARTICLE}<tr><td>All rights reserved. {LINKS}</table>",
    f'<form><div class="has-sidebar"><div class="menu">{LINKS}</div>'
    f"<div>{ARTICLE}</div></div></form>",
    f"<article>{ARTICLE}<form><p>Get our letter</p><input><button>Join</button></form></article>",
    f'<article>{ARTICLE}<span class="ad">Buy now</span><p class="promo">{OTHER}</p></article>'
    f'<div class="x1"><p>{OTHER}</p><p>{OTHER}</p></div>',
    f"<div>{LINKS}</div>{ARTICLE}<hr><p>&copy; Site</p>",
    ARTICLE,
]


@pytest.fixture(scope="module")
def model(spark, small_data) -> TreeCrfModel:
    train_df = html_extraction.label_by_markup(
        queries.read_corpus_table(spark, small_data, "pages")
    )
    return html_extraction.fit_content_model(train_df)


def extract(spark, model: TreeCrfModel, pages: list[str | None]) -> list[list[str]]:
    rows = [(page_id, None, page) for page_id, page in enumerate(pages)]
    pages_df = with_conflicting_columns(
        small_table(spark, "page_id long, url string, html string", rows)
    )
    return [
        row.blocks
        for row in sorted(html_extraction.extract_main_text(pages_df, model).collect())
    ]


def test_marginals_match_brute_force_enumeration():
    forest = parse_pages(["<div><p>a</p>b</div>", "c", ""])
    rng = np.random.default_rng(0)
    n_nodes = len(forest.parents)
    features = rng.normal(size=(n_nodes, 2))
    model = TreeCrfModel(rng.normal(size=(2, 3)), rng.normal(size=(3, 3)))
    states = np.array(list(product(range(3), repeat=n_nodes)))
    children = np.flatnonzero(forest.depths)
    logits = (features @ model.node_weights)[np.arange(n_nodes), states].sum(axis=1)
    logits += model.edge_weights[
        states[:, forest.parents[children]], states[:, children]
    ].sum(axis=1)
    expected = np.tensordot(np.exp(logits) / np.exp(logits).sum(), np.eye(3)[states], 1)
    assert model.marginals(forest, features)[0] == pytest.approx(expected)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a<b>b</b>\n c<br>d &amp;lt; &#233;<p>e", ["ab c d &lt; é", "e"]),
        (
            '<title>t</title><p>a<script>x="</p>"</script>b<!-- c --><style>p{}</style>',
            ["ab"],
        ),
        (
            '<p>a<span hidden>b</span>c<div style="display: none"><p>d</div>e',
            ["ac", "e"],
        ),
        ("<p>a<div>b</div>c</p>d", ["a", "b", "c d"]),
        ("<ul><li>a<li>b</ul></div>c < d<![x]>", ["a", "b", "c < d"]),
    ],
)
def test_parses_visible_text_into_blocks(page, blocks):
    assert [text for text in parse_pages([page]).texts if text] == blocks


def test_extracts_article_from_layouts_not_in_crawl(spark, model):
    assert extract(spark, model, PAGES) == [["Title", FIRST, "Yes.", SECOND]] * len(
        PAGES
    )


def test_precision_and_recall_on_held_out_layouts(spark, model):
    pages, expected = zip(*generate_synthetic_pages(300, seed=1), strict=True)
    actual = extract(spark, model, pages)
    true_positives = sum(
        len(set(a) & set(b)) for a, b in zip(actual, expected, strict=True)
    )
    assert true_positives > 0.93 * sum(len(set(blocks)) for blocks in actual)
    assert true_positives > 0.93 * sum(len(set(blocks)) for blocks in expected)


def test_handles_empty_deeply_nested_and_very_long_pages(spark, model):
    long_page = f"<article>{f'<p>{FIRST}</p>' * 5000}"
    nested_page = f"{'<div>' * 3000}<article>{ARTICLE}"
    actual = extract(
        spark, model, [None, "", f"<nav>{LINKS}</nav>", long_page, nested_page]
    )
    assert actual == [[], [], [], [FIRST] * 5000, ["Title", FIRST, "Yes.", SECOND]]


def test_extracts_article_text_from_sample_pages(spark, medium_data):
    actual = {
        row.page_id: row.text
        for row in queries.main_texts(spark, medium_data).collect()
    }
    for page in read_rows(medium_data, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        words = html.unescape(re.sub("<.*?>", " ", article)).split()
        assert actual[page["page_id"]] == " ".join(words)

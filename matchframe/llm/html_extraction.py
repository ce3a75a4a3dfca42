"""Main-text extraction from web pages using a conditional random field (CRF) over the DOM tree.

Each node has one of three states: *wrapper* (contains the article and other material), *content*
or *clutter* (boilerplate). Parent-child potentials let a short line inherit the label of its
enclosing article, and a long reader comment that of its comment section. A text block is kept when
its marginal probability of being content reaches a threshold.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from matchframe.llm.batches import map_column
from matchframe.llm.dom import HINTS, KINDS, DomForest, parse_pages
from matchframe.llm.frames import bounded_sample, stored, text_or_empty
from matchframe.llm.page_layouts import generate_synthetic_pages
from matchframe.llm.tree_crf import TreeCrfModel, fit_tree_crf

CLUTTER, CONTENT, WRAPPER = STATES = range(3)

MAX_TRAINING_PAGES = 200
MAX_TRAINING_PAGE_BYTES = 2**18
SYNTHETIC_PAGE_COUNT = 1200

_BOILERPLATE_HINTS = tuple(hint for hint in HINTS if hint not in ("content", "header"))


def label_by_markup(pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES) -> DataFrame:
    """Build (``html``, ``content``) training data from a sample of pages with an ``<article>``.

    The content is the text of the longest article, excluding elements marked up as boilerplate.
    """

    def label_batch(batch: pa.Array) -> list:
        forest = parse_pages(batch.to_pylist())
        is_clutter = forest.within(
            forest.is_a("aside", "form") | forest.suggests(*_BOILERPLATE_HINTS)
        )
        size = forest.sum_below(forest.chars * ~is_clutter) * forest.is_a("article")
        in_article = forest.within((size > 0) & (size == forest.page_maximum(size)))
        return [batch, _collect_text_blocks(forest, in_article & ~is_clutter)]

    html = text_or_empty("html").alias("html")
    sample = _sample_training_pages(
        pages.filter(html.contains("<article")).select(html), max_pages
    )
    labelled = map_column(
        sample, "html", label_batch, "html string, content array<string>"
    )
    return stored(labelled.filter(F.size("content") > 0), "labelled-pages")


def fit_content_model(
    labelled: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    n_synthetic: int = SYNTHETIC_PAGE_COUNT,
) -> TreeCrfModel:
    """Fit the model on (``html``, ``content``) rows, where ``content`` lists the article's blocks.

    Drops rows with nulls, then hash-samples up to ``max_pages`` pages no larger than
    :data:`MAX_TRAINING_PAGE_BYTES`. The sample is augmented with ``n_synthetic`` generated pages,
    which are enough to train on by themselves.
    """
    sample = _sample_training_pages(
        labelled.select("html", "content").dropna(), max_pages
    ).collect()
    examples = sorted(map(tuple, sample)) + generate_synthetic_pages(n_synthetic)
    if not examples:
        raise ValueError("There are no labelled pages to learn from")
    forest = parse_pages(html for html, _ in examples)
    targets = [
        {" ".join(block.split()) for block in blocks if block} for _, blocks in examples
    ]
    is_content = [
        text in targets[forest.pages[node]] for node, text in enumerate(forest.texts)
    ]
    states = _label_node_states(forest, np.array(is_content) & forest.is_a("text"))
    return fit_tree_crf(forest, compute_node_features(forest), states, len(STATES))


def extract_main_text(
    pages: DataFrame, model: TreeCrfModel, threshold: float = 0.5
) -> DataFrame:
    """Extract the article ``blocks``, in page order, from each (``page_id``, ``url``, ``html``) row.

    Character references are decoded and whitespace within a block is collapsed. Pages that are
    null, empty or have no content yield no blocks. Malformed HTML is parsed on a best-effort basis.
    """

    def extract_batch(batch: pa.Array) -> list:
        forest = parse_pages(batch.to_pylist())
        marginals, _ = model.marginals(forest, compute_node_features(forest))
        return [_collect_text_blocks(forest, marginals[:, CONTENT] >= threshold)]

    inputs = pages.select("page_id", "url", text_or_empty("html").alias("html"))
    return map_column(inputs, "html", extract_batch, "blocks array<string>")


def compute_node_features(forest: DomForest) -> np.ndarray:
    """Build the feature matrix, one row per node, from markup, text volume and link density."""
    is_text = forest.is_a("text")
    parents = forest.parents
    is_boilerplate = forest.is_a("aside") | forest.suggests(*_BOILERPLATE_HINTS)
    n_chars = forest.sum_below(forest.chars)
    n_blocks = forest.sum_below(is_text)
    link_density = forest.sum_below(forest.link_chars) / np.maximum(n_chars, 1)
    # Down-weight prose inside boilerplate markup so that comments do not outweigh the article.
    own_prose = (forest.chars - forest.link_chars) * np.where(
        forest.within(is_boilerplate), 0.05, 1
    )
    subtree_prose = forest.sum_below(own_prose)
    prose_ratio = subtree_prose / np.maximum(forest.page_maximum(subtree_prose), 1)
    is_paragraph = (n_blocks == 1) & (forest.depths > 0)
    paragraph_prose = np.bincount(parents, subtree_prose * is_paragraph, len(parents))
    density = paragraph_prose / np.maximum(forest.page_maximum(paragraph_prose), 1)
    in_main = forest.within(
        forest.is_a("article", "main") | forest.suggests("content")
    )[parents]
    in_site_header = forest.within(
        (forest.is_a("header") | forest.suggests("header")) & ~in_main
    )
    is_headline = forest.is_a("headline") & (link_density < 0.5) & ~in_site_header
    cum_headlines = np.cumsum(is_headline)
    cum_headlines -= cum_headlines[forest.roots][forest.pages]
    is_article = forest.is_a("article") & ~forest.within(is_boilerplate)
    is_titled_article = is_article & (forest.sum_below(is_headline) > 0)
    is_plain_text = is_text & ~forest.within(is_boilerplate)
    features = [
        *[forest.is_a(kind) for kind in KINDS],
        *[forest.suggests(hint) for hint in HINTS],
        is_boilerplate,
        is_boilerplate * prose_ratio,
        in_site_header & is_text,
        n_chars == 0,
        np.log1p(n_chars) / 5 * is_text,
        np.log1p(n_chars) / 5 * ~is_text,
        np.log1p(n_blocks) / 3,
        link_density,
        link_density > 0.5,
        prose_ratio,
        prose_ratio > 0.5,
        prose_ratio == 1,
        density,
        density == 1,
        forest.within(density == 1) & is_text,
        forest.sum_below(density == 1) > (density == 1),
        forest.sum_below(is_headline) > 0,
        np.bincount(parents, is_headline, len(parents)) > 0,
        (cum_headlines == 0) & (forest.page_maximum(cum_headlines) > 0) & is_text,
        forest.sum_below(is_article) > is_article,
        forest.within(is_article) & is_plain_text,
        in_main & is_plain_text & ~forest.page_maximum(is_article),
        forest.page_maximum(is_article) & ~forest.within(is_article) & is_text,
        forest.page_maximum(is_titled_article)
        & ~forest.within(is_titled_article)
        & is_text,
        is_text
        & ~in_main
        & ~forest.within((density == 1) | forest.is_a("headline", "heading")),
        is_text & forest.within(is_headline),
        forest.sum_below(forest.is_a("form")) > 0,
        is_text & (n_blocks[parents] == 1),
        ["©" in text for text in forest.texts],
    ]
    return np.array(features, np.float64).T


def _label_node_states(forest: DomForest, is_content: np.ndarray) -> np.ndarray:
    """Derive each node's training state from the content block mask.

    Content starts at the lowest element containing all content blocks. Its ancestors are wrappers.
    """
    n_content = forest.sum_below(is_content)
    contains_all = (
        (n_content > 0)
        & (n_content == forest.page_maximum(n_content))
        & ~forest.is_a("text")
    )
    is_wrapper = forest.sum_below(contains_all) > contains_all
    return np.select([is_wrapper, n_content > 0], [WRAPPER, CONTENT], CLUTTER)


def _collect_text_blocks(forest: DomForest, mask: np.ndarray) -> list[list[str]]:
    text_nodes = np.flatnonzero(mask & forest.is_a("text"))
    texts = [forest.texts[node] for node in text_nodes]
    page_offsets = [*np.searchsorted(text_nodes, forest.roots), len(text_nodes)]
    return [texts[start:end] for start, end in pairwise(page_offsets)]


def _sample_training_pages(pages: DataFrame, max_pages: int) -> DataFrame:
    small_pages = pages.filter(octet_length("html") <= MAX_TRAINING_PAGE_BYTES)
    return bounded_sample(small_pages, "html", max_pages)

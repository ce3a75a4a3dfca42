"""Parse a batch of HTML pages into an array-backed forest of block-level DOM nodes."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property, lru_cache
from html.parser import HTMLParser

import numpy as np

# Node kinds and their HTML tags. Unlisted tags default to "division".
KIND_TAGS = {
    "page": "",
    "text": "",
    "division": "",
    "article": "article",
    "main": "main",
    "paragraph": "p blockquote pre",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl table thead tbody tfoot tr figure",
    "item": "li dt dd td th caption figcaption",
    "header": "header",
    "aside": "nav menu aside footer dialog",
    "form": "form fieldset label button",
}
KINDS = tuple(KIND_TAGS)

# Keywords in a class, id or role attribute that hint at an element's purpose.
HINT_WORDS = {
    "content": "article body content entry main post story text",
    "header": "banner branding head header logo masthead topbar",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination skip toolbar",
    "side": "aside complementary popular recommended related share side sidebar social tags widget",
    "footer": "colophon contentinfo copyright foot footer legal",
    "advert": "ad ads advert advertisement adverts promo sponsor sponsored",
    "notice": "alert consent cookie cookies dialog gdpr modal newsletter notice popup subscribe",
    "comment": "comment comments discussion disqus replies reply respond responses",
}
HINTS = tuple(HINT_WORDS)

_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd link mark meta nobr q "
    "rp rt ruby s samp small source span strike strong sub sup time tt u var wbr "
    "area base body col embed head html param picture track".split()
)
_NON_RENDERED_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_TAG_TO_KIND = {
    tag: KINDS.index(kind) for kind, tags in KIND_TAGS.items() for tag in tags.split()
}
_WORD_TO_HINT = {
    word: HINTS.index(hint)
    for hint, words in HINT_WORDS.items()
    for word in words.split()
}
_PAGE, _TEXT, _DIVISION = range(3)
# These inline elements are treated as blocks when they have the advert hint.
_ADVERT = 1 << HINTS.index("advert")
_ADVERT_CARRIERS = ("a", "ins", "span")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(frozen=True)
class DomForest:
    """Nodes of multiple pages in document order: page roots, block elements and text leaves."""

    parents: np.ndarray
    """Index of each node's parent. A root is its own parent."""
    depths: np.ndarray
    kinds: np.ndarray
    hints: np.ndarray
    """Bitmask with one bit per entry in :data:`HINTS`."""
    link_chars: np.ndarray
    texts: list[str]

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Indices of non-root nodes grouped by depth, shallowest first."""
        depth_order = np.argsort(self.depths, kind="stable")
        return np.split(depth_order, np.cumsum(np.bincount(self.depths)))[1:-1]

    @cached_property
    def roots(self) -> np.ndarray:
        """Index of each page's root node."""
        return np.flatnonzero(self.depths == 0)

    @cached_property
    def pages(self) -> np.ndarray:
        """Page index of each node."""
        return np.cumsum(self.depths == 0) - 1

    @cached_property
    def chars(self) -> np.ndarray:
        """Text length of each node, excluding descendants."""
        return np.fromiter(map(len, self.texts), np.float64, len(self.texts))

    def is_a(self, *kinds: str) -> np.ndarray:
        """Return a boolean mask of nodes that match any of the given kinds."""
        return np.isin(self.kinds, [KINDS.index(kind) for kind in kinds])

    def suggests(self, *hints: str) -> np.ndarray:
        """Return a boolean mask of nodes that have any of the given hints."""
        return self.hints & sum(1 << HINTS.index(hint) for hint in hints) != 0

    def sum_below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree, including the node itself."""
        sums = values.astype(np.float64)
        for level in reversed(self.levels):
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def within(self, mask: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the nodes in ``mask`` and all their descendants."""
        subtree_mask = mask.copy()
        for level in self.levels:
            subtree_mask[level] |= subtree_mask[self.parents[level]]
        return subtree_mask

    def page_maximum(self, values: np.ndarray) -> np.ndarray:
        """Return, for each node, the maximum of ``values`` over its page."""
        return np.maximum.reduceat(values, self.roots)[self.pages]


def parse_pages(pages: Iterable[str]) -> DomForest:
    """Parse HTML pages, tolerating malformed markup and skipping content not rendered as text."""
    nodes: list[tuple[int, ...]] = []
    texts: list[str] = []
    for html in pages:
        builder = _TreeBuilder(nodes, texts)
        builder.feed(html)
        builder.close()
        builder.end_text()
    return DomForest(*np.array(nodes, np.int64).reshape(-1, 5).T, texts)


class _TreeBuilder(HTMLParser):
    def __init__(self, nodes: list[tuple[int, ...]], texts: list[str]) -> None:
        super().__init__()
        self._nodes, self._texts = nodes, texts
        self._open: list[tuple[str, int | None]] = [("", len(nodes))]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars, self._in_link = 0, False
        nodes.append((len(nodes), 0, _PAGE, 0, 0))
        texts.append("")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag not in _INLINE_TAGS:
                self.handle_data(" ")
            return
        attr_map = {name: value or "" for name, value in attrs}
        hidden = "hidden" in attr_map or (
            "style" in attr_map and _HIDDEN_STYLE_PATTERN.search(attr_map["style"])
        )
        if tag not in _INLINE_TAGS and tag not in _NON_RENDERED_TAGS:
            while (
                open_tag := self._open[-1][0]
            ) == "p" or open_tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        if (
            tag in _NON_RENDERED_TAGS
            or (hidden and tag not in ("html", "body"))
            or self._open[-1][1] is None
        ):
            self._enter(tag, None)
            return
        if tag == "a":
            self._in_link = "href" in attr_map
        hints = _build_hint_mask(
            " ".join(attr_map.get(name, "") for name in ("class", "id", "role"))
        )
        if tag not in _INLINE_TAGS or (hints & _ADVERT and tag in _ADVERT_CARRIERS):
            self.end_text()
            self._enter(tag, self._add(_TAG_TO_KIND.get(tag, _DIVISION), hints))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag in ("p", "br"):
            self.handle_data(" ")
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            self.end_text()
            closed_tag, _ = self._open.pop()
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if self._open[-1][1] is not None:
            self._pieces.append(data)
            self._link_chars += len(data) * self._in_link

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class may raise on it."""
        return self.parse_bogus_comment(start, report)

    def end_text(self) -> None:
        """Flush text buffered since the last block boundary to a leaf node.

        Does nothing inside a hidden or non-rendered element.
        """
        if self._pieces and self._open[-1][1] is not None:
            if text := " ".join("".join(self._pieces).split()):
                self._add(_TEXT, 0, text)
            self._pieces, self._link_chars = [], 0

    def _enter(self, tag: str, node_index: int | None) -> None:
        self._open.append((tag, node_index))
        self._open_tags[tag] += 1

    def _add(self, kind: int, hints: int, text: str = "") -> int:
        link_chars = min(self._link_chars, len(text))
        self._nodes.append(
            (self._open[-1][1], len(self._open), kind, hints, link_chars)
        )
        self._texts.append(text)
        return len(self._nodes) - 1


@lru_cache(2**14)
def _build_hint_mask(names: str) -> int:
    words = {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", names)}
    return sum({1 << _WORD_TO_HINT[word] for word in words if word in _WORD_TO_HINT})

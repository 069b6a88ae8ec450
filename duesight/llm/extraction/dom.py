"""Parse HTML pages into trees of block elements and text blocks. Accepts malformed and arbitrarily nested input."""

import html
import re
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Block-level tags by node kind. All other tags are inline and are merged into the enclosing text block.
BLOCK_TAGS = {
    "container": "html body div section article main nav aside header footer form fieldset details dialog center"
    " address hgroup menu search",
    "paragraph": "p",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6 summary legend",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th",
    "quotation": "blockquote pre",
    "figure": "figure figcaption caption",
}
# Keywords in tag names, classes, ids and roles, grouped by hint. All but the first two hints indicate boilerplate.
HINT_WORDS = {
    "article": "article articlebody",
    "content": "main content post entry story text prose",
    "menu": "nav navigation navbar menu menubar breadcrumb breadcrumbs crumbs pagination pager toc toolbar skip",
    "header": "header masthead topbar logo branding banner hdr",
    "footer": "footer foot contentinfo colophon copyright legal ftr",
    "sidebar": "aside sidebar side rail complementary widget related recommended popular trending teaser tags",
    "notice": "cookie cookies consent gdpr notice alert alertdialog dialog modal popup overlay disclaimer paywall",
    "advert": "ad ads adv advert adverts advertisement advertising adsbygoogle adslot sponsor sponsored promo",
    "form": "form search newsletter subscribe subscription signup login",
    "comments": "comment comments reply replies respond responses discussion feedback",
    "sharing": "share sharing social follow",
}
NODE_KINDS = ("text", *BLOCK_TAGS)
HINT_FLAGS = {name: 1 << bit for bit, name in enumerate(HINT_WORDS)}
CONTENT_HINTS = HINT_FLAGS["article"] | HINT_FLAGS["content"]
BOILERPLATE_HINTS = sum(HINT_FLAGS.values()) - CONTENT_HINTS

_TAG_TO_KIND = {
    tag: NODE_KINDS.index(kind)
    for kind, tags in BLOCK_TAGS.items()
    for tag in tags.split()
}
_WORD_TO_HINT = {
    word: HINT_FLAGS[name]
    for name, words in HINT_WORDS.items()
    for word in words.split()
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

_MARKUP_PATTERN = re.compile(
    r"""<!(?=--).*?(?:-->|\Z) | <[!?][^>]*>?
    | <(?P<raw>script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)\b[^>]*>?|\Z)
    | <(?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Modifier classes such as "has-sidebar" or "tag-cookies" do not identify an element's role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"\b(?:has|with|without|no|is|tag|category)[-_]\S*"
)
_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#\d{99,};?")


class DomForest(NamedTuple):
    """DOM nodes of multiple pages in document order. Node ``i`` has the descendants ``range(i + 1, end[i])``.

    A page's root is its own parent. The count fields apply to text blocks and are 0 for elements.
    """

    parent: np.ndarray
    end: np.ndarray
    kind: np.ndarray
    hints: np.ndarray
    style: np.ndarray
    chars: np.ndarray
    link_chars: np.ndarray
    hinted_chars: np.ndarray
    inline_tags: np.ndarray
    sentence_ends: np.ndarray
    texts: list[str | None]

    def roots(self) -> np.ndarray:
        """Return the index of each page's root node."""
        return np.flatnonzero(self.parent == np.arange(len(self.parent)))

    def page(self) -> np.ndarray:
        """Return the page index of each node."""
        return np.cumsum(self.parent == np.arange(len(self.parent))) - 1

    def is_a(self, kind: str) -> np.ndarray:
        """Return a boolean mask of the nodes of the given kind."""
        return self.kind == NODE_KINDS.index(kind)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, flags: np.ndarray) -> np.ndarray:
        """Count the flagged nodes among each node and its ancestors."""
        return np.cumsum(
            flags - np.bincount(self.end[flags], minlength=len(flags) + 1)[:-1]
        )


class _Element(NamedTuple):
    """An open element and the effects ("link", "hinted", "hidden") it applies to the text inside it."""

    tag: str
    effects: tuple[str, ...]


def _parse_attributes(tag: str, raw_attrs: str) -> tuple[int, str, bool]:
    """Return an element's hint bitmask, its class attribute, and whether its text is hidden or non-prose."""
    hints = _WORD_TO_HINT.get(tag, 0)
    hidden = tag in _NON_PROSE_TAGS
    if not raw_attrs or tag in ("html", "body"):
        return hints, "", hidden
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
    }
    identifiers = " ".join(
        attrs[name] for name in ("class", "id", "role", "itemprop") if name in attrs
    )
    for word in _IDENTIFIER_WORD_PATTERN.findall(
        _MODIFIER_CLASS_PATTERN.sub("", identifiers)
    ):
        hints |= _WORD_TO_HINT.get(word.lower(), 0)
    hidden = (
        hidden
        or "hidden" in attrs
        or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
    )
    return hints, attrs.get("class", ""), hidden


class _DomForestBuilder:
    """Parses pages into a shared node list, closing elements implicitly as a browser would."""

    def __init__(self) -> None:
        self.nodes: list[list[int]] = []
        self.texts: list[str | None] = []
        self._styles: dict[tuple[str, str], int] = {}
        self._open: list[_Element] = []
        self._blocks: list[tuple[str, int]] = []
        self._open_tags: Counter[str] = Counter()
        self._effects = dict.fromkeys(["link", "hinted", "hidden"], 0)
        self._pieces: list[str] = []
        self._link_chars = self._hinted_chars = self._inline_tags = 0

    def add_page(self, page: str) -> None:
        """Parse one page and append its nodes."""
        root, position = len(self.nodes), 0
        self._blocks = [("", root)]
        self._add_node(NODE_KINDS.index("container"))
        for markup in _MARKUP_PATTERN.finditer(page):
            self._add_text(page[position : markup.start()])
            position = markup.end()
            if markup["closes"]:
                self._end(markup["tag"].lower())
            elif markup["tag"]:
                self._start(markup["tag"].lower(), markup["attributes"])
        self._add_text(page[position:])
        while self._open:
            self._close(-1)
        self._end_text_block()
        self.nodes[root][1] = len(self.nodes)

    def _add_node(
        self,
        kind: int,
        hints: int = 0,
        style: int = -1,
        counts=(0,) * 5,
        text: str | None = None,
    ) -> None:
        self.nodes.append(
            [self._blocks[-1][1], len(self.nodes) + 1, kind, hints, style, *counts]
        )
        self.texts.append(text)

    def _add_text(self, text: str) -> None:
        if text and not self._effects["hidden"]:
            text = (
                html.unescape(_OVERSIZED_CHAR_REF_PATTERN.sub("�", text))
                if "&" in text
                else text
            )
            self._pieces.append(text)
            self._link_chars += len(text) if self._effects["link"] else 0
            self._hinted_chars += len(text) if self._effects["hinted"] else 0

    def _end_text_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            n_chars = len(text)
            capped_counts = min(self._link_chars, n_chars), min(
                self._hinted_chars, n_chars
            )
            counts = n_chars, *capped_counts, self._inline_tags, text[-1] in ".!?。"
            self._add_node(NODE_KINDS.index("text"), counts=counts, text=text)
        self._pieces.clear()
        self._link_chars = self._hinted_chars = self._inline_tags = 0

    def _start(self, tag: str, raw_attrs: str) -> None:
        is_block = tag in _TAG_TO_KIND
        if (is_block or tag in ("br", "hr")) and not self._effects["hidden"]:
            self._end_text_block()
        if tag in _VOID_TAGS or (tag in _NON_PROSE_TAGS and raw_attrs.endswith("/")):
            return
        hints, classes, hidden = _parse_attributes(tag, raw_attrs)
        effects = ("hidden",) if hidden else ()
        if is_block:
            while (
                innermost := self._blocks[-1][0]
            ) == "p" or innermost in _IMPLIED_END_TAGS.get(tag, "").split():
                self._end(innermost)
            self._add_node(
                _TAG_TO_KIND[tag],
                hints,
                self._styles.setdefault((tag, classes), len(self._styles)),
            )
            self._blocks.append((tag, len(self.nodes) - 1))
        else:
            if tag == "a":
                self._end("a")
                effects += ("link",)
            effects += ("hinted",) if hints & BOILERPLATE_HINTS else ()
            self._inline_tags += 1
        self._open.append(_Element(tag, effects))
        self._open_tags[tag] += 1
        for effect in effects:
            self._effects[effect] += 1

    def _end(self, tag: str) -> None:
        """Handle an end tag. Block and non-prose tags also close any open descendants; inline tags do not."""
        if not self._open_tags[tag]:
            return
        if tag in _TAG_TO_KIND or tag in _NON_PROSE_TAGS:
            while self._close(-1) != tag:
                pass
        else:
            self._close(
                next(
                    i
                    for i in reversed(range(len(self._open)))
                    if self._open[i].tag == tag
                )
            )

    def _close(self, stack_index: int) -> str:
        tag, effects = self._open.pop(stack_index)
        if tag in _TAG_TO_KIND:
            if not self._effects["hidden"]:
                self._end_text_block()
            self.nodes[self._blocks.pop()[1]][1] = len(self.nodes)
        self._open_tags[tag] -= 1
        for effect in effects:
            self._effects[effect] -= 1
        return tag


def parse_pages(pages: Iterable[str]) -> DomForest:
    """Parse pages into a forest, dropping the text of scripts, styles, comments, form controls and hidden elements."""
    builder = _DomForestBuilder()
    for page in pages:
        builder.add_page(page)
    columns = (
        np.array(builder.nodes, np.int64).reshape(-1, len(DomForest._fields) - 1).T
    )
    return DomForest(*np.ascontiguousarray(columns), builder.texts)

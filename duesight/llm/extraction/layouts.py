"""Synthetic pages with known main text, used as training data for layouts that cannot be labelled from a crawl.

Real pages can only be labelled automatically if they have an article element. These layouts cover the remaining
sites, which identify their sections by class name or not at all. All text is filler. Only main text contains
``MAIN_TEXT_MARKER``, which no feature reads, so it does not leak the label.
"""

import random

from duesight.llm.extraction.dom import HINT_WORDS

MAIN_TEXT_MARKER = "m"

# Semantic HTML tag for each section role.
_SEMANTIC_TAGS = {
    "article": "article",
    "content": "main",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}


class _SyntheticLayout:
    """Page generator that simulates one site with randomly chosen markup conventions."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.semantic_share = self.random.choice([0, 0, 0.5, 1])
        self.named_share = self.random.choice([0, 0, 0.7, 1])
        self.paragraph = self.random.choice(
            ["<p>{}</p>"] * 6 + ['<div class="p">{}</div>', "{}<br><br>"]
        )

    def maybe(self, probability: float, markup: str) -> str:
        """Return ``markup`` with the given probability, otherwise an empty string."""
        return markup if self.random.random() < probability else ""

    def several(self, min_count: int, max_count: int, factory) -> str:
        """Call ``factory`` a random number of times and concatenate the results."""
        return "".join(
            factory() for _ in range(self.random.randint(min_count, max_count))
        )

    def words(self, max_words: int, letter: str = "x") -> str:
        """Generate up to ``max_words`` filler words."""
        return " ".join(
            [letter * self.random.randint(3, 7)] * self.random.randint(1, max_words)
        )

    def prose(self, letter: str = "x") -> str:
        """Generate filler text of widely varying length, sometimes with a link or bold text."""
        text = self.words(self.random.choice([6, 30, 60, 120]), letter)
        text += self.maybe(
            0.2, f' <a href="#">{self.words(5, letter)}</a> {self.words(15, letter)}'
        )
        return (
            text
            + self.maybe(0.2, f" <b>{self.words(4, letter)}</b>")
            + self.maybe(0.85, ".")
        )

    def part(self, role: str, inner_html: str, always_named: bool = False) -> str:
        """Wrap ``inner_html`` in a semantic tag for ``role``, a div with a matching class, or a generic div."""
        if role in _SEMANTIC_TAGS and self.random.random() < self.semantic_share:
            return f"<{_SEMANTIC_TAGS[role]}>{inner_html}</{_SEMANTIC_TAGS[role]}>"
        if always_named or self.random.random() < self.named_share:
            return f'<div class="{self.random.choice(HINT_WORDS[role].split())}">{inner_html}</div>'
        return self.wrapped(inner_html, 1)

    def wrapped(self, inner_html: str, probability: float = 0.35) -> str:
        """With the given probability, wrap ``inner_html`` in a div with a random class name."""
        return (
            self.maybe(
                probability,
                f'<div class="c{self.random.randrange(10**6)}">{inner_html}</div>',
            )
            or inner_html
        )

    def links(self, max_words: int = 2) -> str:
        """Generate a list or row of links."""
        item, outer = self.random.choice(
            [("<li>{}</li>", "<ul>{}</ul>")] * 2
            + [("{} | ", "{}"), ("<p>{}</p>", "{}")]
        )
        return outer.format(
            self.several(
                2, 7, lambda: item.format(f'<a href="#">{self.words(max_words)}</a>')
            )
        )

    def blurb(self) -> str:
        """Generate a few lines of boilerplate."""
        template = self.random.choice(["{} ", "<p>{}</p>"])
        lines = self.several(1, 2, lambda: template.format(self.prose()))
        return (
            self.maybe(0.25, f"<h3>{self.words(4)}</h3>")
            + lines
            + self.maybe(0.3, f"<a>{self.words(3)}</a>")
        )

    def comments(self, always_named: bool = False) -> str:
        """Generate a comments section."""
        tag = self.random.choice(["div", "div", "li", "article"])
        css_class = "comment" if self.random.random() < self.named_share else "k"
        author_template = self.random.choice(
            ["", "<div>{}</div>", '<a href="#">{}</a>', "<h4>{}</h4>", "<b>{}</b>"]
        )

        def make_comment() -> str:
            body = self.several(1, 2, lambda: f"<p>{self.prose()}</p>")
            return f'<{tag} class="{css_class}">{author_template.format(self.words(3))}{body}</{tag}>'

        heading = self.maybe(0.6, f"<h2>{self.words(2)}</h2>")
        return self.part(
            "comments",
            heading + self.wrapped(self.several(1, 5, make_comment)),
            always_named,
        )

    def interruption(self) -> str:
        """Generate in-article boilerplate, identifiable only by its tag, class name or link density."""
        role = self.random.choice(
            [
                "advert",
                "advert",
                "sidebar",
                "form",
                "sharing",
                "notice",
                "menu",
                "footer",
            ]
        )
        hinted_block = self.part(
            role,
            self.random.choice([self.blurb, self.blurb, self.links])(),
            always_named=True,
        )
        tag = self.random.choice(["p", "span"])
        css_class = self.random.choice(HINT_WORDS[role].split())
        line = f'<hr><{tag} class="{css_class}">{self.words(25)}</{tag}><hr>'
        return self.random.choice(
            [
                hinted_block,
                hinted_block,
                hinted_block,
                line,
                self.wrapped(self.links(8), 1),
            ]
        )

    def passage(self) -> str:
        """Generate an article paragraph, sometimes followed by another content block or by boilerplate."""

        def make_text(tag: str) -> str:
            return f"<{tag}>{self.words(self.random.choice([2, 8, 20]), MAIN_TEXT_MARKER)}{self.maybe(0.3, '.')}</{tag}>"

        def make_link(tag: str) -> str:
            return f'<{tag}>{self.maybe(0.5, self.words(2, MAIN_TEXT_MARKER))} <a href="#">{make_text("i")}</a></{tag}>'

        block_factories = [
            lambda: self.random.choice(
                [
                    make_link("p"),
                    f"<ul>{make_text('li')}{make_link('li')}{make_link('li')}</ul>",
                ]
            ),
            lambda: make_text("h2"),
            lambda: make_text("h3"),
            lambda: f"<ul>{self.several(2, 5, lambda: make_text('li'))}</ul>",
            lambda: self.wrapped(
                f"<table>{self.several(1, 3, lambda: '<tr>' + make_text('td') + make_text('td'))}</table>"
            ),
            lambda: f"<blockquote>{self.maybe(0.5, '<p>')}{self.prose(MAIN_TEXT_MARKER)}</blockquote>",
            lambda: self.wrapped(f"<pre>{self.prose(MAIN_TEXT_MARKER)}</pre>"),
            lambda: f"<figure><img>{make_text('figcaption')}</figure>",
            lambda: self.wrapped(
                self.maybe(0.5, "<p>") + self.prose(MAIN_TEXT_MARKER), 1
            ),
            self.interruption,
            self.interruption,
        ]
        paragraph = self.paragraph.format(self.prose(MAIN_TEXT_MARKER))
        return paragraph + (
            self.random.choice(block_factories)() if self.random.random() < 0.4 else ""
        )

    def article(self) -> str:
        """Generate an article with an optional headline and a flat or sectioned body."""
        headline = self.maybe(
            0.85, f"<h1>{self.words(12, MAIN_TEXT_MARKER)}{self.maybe(0.2, '.')}</h1>"
        )
        headline = self.maybe(0.2, self.part("header", headline)) or headline
        body = self.several(1, self.random.choice([2, 6, 12]), self.passage)
        if self.random.random() < 0.25:
            title = self.maybe(0.6, f"<h2>{self.words(6, MAIN_TEXT_MARKER)}</h2>")
            sections = self.several(
                2,
                4,
                lambda: f"<section>{title}{self.several(1, 3, self.passage)}</section>",
            )
            body = self.maybe(0.4, self.passage()) + sections
        if self.random.random() < 0.4:
            hinted_body = self.maybe(
                self.named_share, f'<div class="entry-content">{body}</div>'
            )
            body = self.maybe(0.3, f"<p>{self.prose(MAIN_TEXT_MARKER)}</p>") + (
                hinted_body or self.wrapped(body, 1)
            )
        role = self.random.choice(["article", "article", "content"])
        if self.random.random() < 0.1:
            return headline + self.part(role, body)
        return self.part(
            role, headline + body + self.maybe(0.15, self.comments(always_named=True))
        )

    def page(self) -> str:
        """Generate a complete page."""

        def make_boilerplate(role: str, probability: float) -> str:
            return self.maybe(probability, self.part(role, self.blurb()))

        def make_sidebar() -> str:
            widgets = self.several(
                1,
                3,
                lambda: self.wrapped(
                    self.random.choice([self.blurb(), self.links(8)]), 0.6
                ),
            )
            return self.part("sidebar", widgets)

        menu = self.maybe(0.9, self.part("menu", self.links()))
        logo = self.random.choice(
            [
                "<h1><a>{}</a></h1>",
                "<h1>{}</h1>",
                "<a>{}</a>",
                "<div>{}</div>",
                "<p>{}</p>",
            ]
        )
        brand = logo.format(self.words(3)) + self.maybe(0.3, f"<p>{self.words(15)}</p>")
        header = self.random.choice(
            [menu, self.part("header", brand + menu), self.part("header", brand) + menu]
        )
        trailer = (
            self.maybe(0.25, make_sidebar())
            + make_boilerplate("form", 0.15)
            + self.maybe(0.5, self.comments())
        )
        # Omit the article only if every section has a role hint; otherwise its absence would be ambiguous.
        article = self.maybe(0.8 if self.named_share == 1 else 1, self.article())
        column = (
            self.maybe(0.2, self.part("menu", self.links()))
            + make_boilerplate("advert", 0.25)
            + article
            + trailer
        )
        column = self.maybe(0.4, self.part("content", column)) or self.wrapped(column)
        columns = [
            self.maybe(0.25, make_sidebar()),
            column,
            self.maybe(0.4, make_sidebar()),
        ]
        misleading_class = self.random.choice(
            [
                "content-sidebar-wrap",
                "layout-nav-left",
                "page-ads-enabled",
                "side-by-side",
            ]
        )
        content = self.wrapped("".join(columns))
        content = (
            self.maybe(0.1, f'<div class="{misleading_class}">{content}</div>')
            or content
        )
        footer = self.maybe(
            0.9, self.part("footer", self.maybe(0.5, self.links()) + self.blurb())
        )
        if self.random.random() < 0.1:
            content = f"<table><tr><td>{'<td>'.join(columns)}"
            footer = f"<tr><td>{self.blurb()}</table>"
        body = (
            make_boilerplate("notice", 0.3)
            + header
            + make_boilerplate("advert", 0.3)
            + content
            + footer
            + make_boilerplate("notice", 0.2)
        )
        body = (
            self.maybe(0.05, self.several(1, 3, self.passage))
            or self.maybe(0.04, f"<form>{body}</form>")
            or body
        )
        return self.maybe(0.9, "<html><body>") + self.wrapped(body)


def generated_page(seed: int) -> str:
    """Generate a synthetic page deterministically from ``seed``."""
    return _SyntheticLayout(seed).page()

"""Tests for main-text extraction on handwritten pages and held-out layouts. All pages are synthetic."""

import html
import re

import pyarrow as pa
import pytest

from duesight.llm.extraction.dom import parse_pages
from duesight.llm.extraction.extractor import decode, extract_main_text, train_extractor
from duesight.llm.extraction.features import build_feature_matrix
from duesight.llm.extraction.layouts import MAIN_TEXT_MARKER, generated_page
from duesight.llm.queries import read_table
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    prose,
    table,
    with_clashing_columns,
)
from tests.support import sample_dir, values

PAGE_SCHEMA = pa.schema({"page_id": pa.int64(), "html": pa.string()})
TITLE, FIRST, SECOND, THIRD, OTHER = prose(0, 5), *(
    f"{prose(seed, 45)}." for seed in range(1, 5)
)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{prose(n, 2)}</a></li>' for n in range(6))
    + "</ul>"
)
BODY = f"<p>{FIRST}</p><h2>Part two</h2><p>{SECOND}</p><ul><li>One point<li>Another</ul><p>Yes.</p><p>{THIRD}</p>"
BODY += (
    '<p><a href="/report">The full report</a></p><blockquote>Quoted words.</blockquote>'
)
MAIN_TEXT = "\n".join(
    [TITLE, FIRST, "Part two", SECOND, "One point", "Another", "Yes.", THIRD]
)
MAIN_TEXT += "\nThe full report\nQuoted words."
HANDWRITTEN_PAGES = [
    f"""<header><h1><a href="/">Site</a></h1><nav>{LINKS}</nav></header><div class="cookie-bar">{OTHER}</div>
    <main><article><header><h1>{TITLE}</h1></header>{BODY}<aside>{OTHER}</aside><footer>Filed here</footer></article>
    <section id="comments"><h2>Replies</h2><article><p>{OTHER} {OTHER}</p><p>{OTHER}</p></article></section></main>
    <form><label>Your mail</label><input><button>Send</button></form><footer><p>{OTHER}</p></footer>""",
    f"""<body class="has-sidebar"><div id="topMenu">{LINKS}</div><div class="content-sidebar-wrap">
    <div class="post has-comments"><h1>{TITLE}</h1><div class="ad-slot"><p>{OTHER}</p></div>{BODY}</div>
    <div class="sidebar"><h3>About</h3><p>{OTHER}</p></div></div><div id="footer">{OTHER}</div></body>""",
    f"""<body><div class="a1">{LINKS}</div><div class="a2"><div class="a3"><h1>{TITLE}</h1>{BODY}</div>
    <div class="a4"><h3>More</h3>{LINKS}</div></div><div class="a5"><div><b>ann</b><p>{OTHER}</p></div>
    <div><b>bob</b><p>{OTHER}</p></div></div><div class="a6">&copy; Site <a href="/t">Terms</a></div></body>""",
    f"<table><tr><td>{LINKS}</td><td><h1>{TITLE}</h1>{BODY}</td></tr><tr><td>&copy; Site</td></tr></table>",
    f"<h1>{TITLE}</h1>{BODY}",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(read_table(spark, sample_dir("sf0.001"), "pages"))


def extract_texts(spark, model, pages):
    result_df = extract_main_text(table(spark, enumerate(pages), PAGE_SCHEMA), model)
    return [text for _, text in values(result_df, "page_id", "text")]


def blocks(page):
    return list(filter(None, parse_pages([page]).texts))


@pytest.mark.parametrize(
    "page, wanted",
    [
        (
            "<p> a\n <b>b</b>c &amp;lt; &#233;&copy;<p>d<br>e",
            ["a bc &lt; é©", "d", "e"],
        ),
        (
            '<title>t</title><script>s="</p>"</SCRIPT ><!-- <p>c --><style>p{}</style>1 < 2',
            ["1 < 2"],
        ),
        (
            '<div title="a>b">x<span hidden>y<p>y</p></span>z</div><i style="display: none">w</i>',
            ["xz"],
        ),
        (
            "<b><p>one</b> two</p></div>three<svg/><select><option>no</select><a href='",
            ["one two", "three"],
        ),
        ("<div>" * 20_000 + "deep", ["deep"]),
        ("<p>&#" + "9" * 5_000 + ";<!-- never closed", ["�"]),
    ],
    ids=["inline", "raw_text", "hidden", "misnested", "deep", "endless"],
)
def test_parses_text_blocks(page, wanted):
    assert blocks(page) == wanted


def test_features_are_independent_of_batching():
    pages = [*HANDWRITTEN_PAGES, "", "plain", *map(generated_page, range(20))]
    unbatched_features = [
        row
        for page in pages
        for row in build_feature_matrix(parse_pages([page])).tolist()
    ]
    assert build_feature_matrix(parse_pages(pages)).tolist() == unbatched_features


def test_decoding_never_keeps_a_node_without_its_parent():
    # Covers a slightly negative parent with two positive children, a strongly negative one with one, and a tie.
    parents = [0, 0, 1, 1, 0, 4, 0]
    log_odds = [1, -1, 2, 2, -5, 3, 0]
    assert decode(parents, log_odds) == [True, True, True, True, False, False, False]


def test_extracts_main_text_from_handwritten_layouts(spark, model):
    assert extract_texts(spark, model, HANDWRITTEN_PAGES) == [MAIN_TEXT] * len(
        HANDWRITTEN_PAGES
    )


def test_precision_and_recall_on_held_out_generated_layouts(spark, configure, model):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    pages = [generated_page(seed) for seed in range(10**6, 10**6 + 200)]
    extracted_blocks = "\n".join(extract_texts(spark, model, pages)).split("\n")
    correct_chars = sum(
        len(block) for block in extracted_blocks if MAIN_TEXT_MARKER in block
    )
    expected_chars = sum(
        len(block)
        for page in pages
        for block in blocks(page)
        if MAIN_TEXT_MARKER in block
    )
    assert (
        correct_chars / expected_chars > 0.97
        and correct_chars / sum(map(len, extracted_blocks)) > 0.97
    )


def test_extracts_article_text_from_held_out_sample_pages(spark, model):
    def get_article_text(page):
        parts = re.search("<article>(.*)</article>", page, re.DOTALL)[1].split("<p>")
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
                    for part in parts
                ),
            )
        )

    pages = [
        page
        for (page,) in values(read_table(spark, sample_dir("sf0.01"), "pages"), "html")
    ]
    assert extract_texts(spark, model, pages) == list(map(get_article_text, pages))


def test_handles_edge_case_rows(spark, model):
    long_page = (
        f"<nav>{LINKS}</nav><article><h1>{TITLE}</h1>{f'<p>{FIRST}' * 12_000}</article>"
    )
    rows = [
        (None, HANDWRITTEN_PAGES[0]),
        (None, HANDWRITTEN_PAGES[0]),
        (1, None),
        (2, ""),
        (3, "<script>x</script>"),
        (4, long_page),
    ]
    result_df = extract_main_text(
        with_clashing_columns(table(spark, rows, PAGE_SCHEMA)).selectExpr(
            "*", "1 AS text"
        ),
        model,
    )
    texts = [MAIN_TEXT, MAIN_TEXT, "", "", "", "\n".join([TITLE, *[FIRST] * 12_000])]
    assert [row[1:] for row in values(result_df, "page_id", "text", "n_chars")] == [
        (text, len(text)) for text in texts
    ]
    assert_extra_columns_preserved(result_df, "n_chars")


def test_boilerplate_only_pages_yield_empty_text(spark, model):
    pages = [
        f"<body><nav>{LINKS}</nav><div class='ad'>{OTHER}</div><footer>{OTHER}</footer></body>",
        LINKS,
    ]
    assert extract_texts(spark, model, pages) == ["", ""]


def test_handles_empty_input(spark):
    pages = table(spark, [], PAGE_SCHEMA)
    assert (
        extract_main_text(pages, train_extractor(pages, generated_pages=1)).count() == 0
    )

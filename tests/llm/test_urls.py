"""Tests for URL filtering. All URLs are synthetic."""

import random
import string
from itertools import combinations

import pyarrow as pa
import pytest

from duesight.llm.queries import SITE_RULES, url_verdicts
from duesight.llm.urls import (
    ALLOW,
    BLOCK,
    SiteRule,
    classify_urls,
    mine_block_rules,
    url_tokens,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_matches_reference_sql,
    assert_no_python_or_cross_join,
    table,
    with_clashing_columns,
)
from tests.support import sample_dir, values

LABELLED_URL_SCHEMA = pa.schema({"url": pa.string(), "blocked": pa.bool_()})
PAGE_SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string()})
# "casino" is blocked anywhere, while "free" and "pills" are blocked only together.
EXAMPLES = [
    (
        f"http://{host}.test/{folder}/{number}",
        host == "casino" or (host, folder) == ("free", "pills"),
    )
    for host in ("casino", "free", "news", "wiki")
    for folder in ("pills", "sport", "art")
    for number in range(12)
]


@pytest.fixture(scope="module")
def mined(spark):
    noise = [
        (None, True),
        ("http://casino.test/", None),
        *[("http://once.test/", True)] * 50,
    ]
    return mine_block_rules(table(spark, EXAMPLES + noise, LABELLED_URL_SCHEMA))


def test_sample_results_match_reference_sql(spark):
    assert_matches_reference_sql(
        url_verdicts(spark, sample_dir("sf0.01")),
        "site_rule_matches",
        sample_dir("sf0.01"),
    )


def test_mined_rules_are_minimal_high_confidence_itemsets(spark, mined):
    examples = values(
        table(spark, EXAMPLES, LABELLED_URL_SCHEMA).select(url_tokens("url"), "blocked")
    )
    candidates = {
        frozenset(items)
        for tokens, _ in examples
        for n in (1, 2, 3)
        for items in combinations(tokens, n)
    }
    labels_by_rule = {
        rule: [blocked for tokens, blocked in examples if rule <= set(tokens)]
        for rule in candidates
    }
    confident = {
        rule
        for rule, labels in labels_by_rule.items()
        if sum(labels) >= max(10, 0.8 * len(labels))
    }
    minimal_rules = sorted(
        sorted(rule)
        for rule in confident
        if not any(other < rule for other in confident)
    )
    assert minimal_rules == [["host:casino"], ["host:free", "path:pills"]]
    assert values(mined, "items", "support", "confidence") == [
        (minimal_rules[0], 36, 1.0),
        (minimal_rules[1], 12, 1.0),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_classifies_urls_with_site_and_mined_rules(spark, mined):
    cases = [
        (
            "HTTP://WWW.Example.com/en/a?x=/y",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            ALLOW,
        ),
        (
            "https://m.example.com/en/#top",
            "m.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
        ("https://casino.com/EN/", "casino.com", "/EN/", "com/", ALLOW),
        ("https://casino.com?to=http://a.net/es/", "casino.com", "", None, BLOCK),
        ("ftp://net/fr/x\ny", "net", "/fr/x\ny", "net/fr/", BLOCK),
        (
            "http://get-free.org/cheap_pills",
            "get-free.org",
            "/cheap_pills",
            None,
            BLOCK,
        ),
        ("http://pills.org/free", "pills.org", "/free", None, ALLOW),
        ("http://tie.org/", "tie.org", "/", "tie.org/", BLOCK),
        (
            f"http://{'a.' * 20_000}net/es/",
            f"{'a.' * 20_000}net",
            "/es/",
            "net/es/",
            BLOCK,
        ),
        ("casino.net/es/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        *[(None, "", "", None, ALLOW)] * 9,
    ]
    pages = with_clashing_columns(
        table(spark, enumerate(url for url, *_ in cases), PAGE_SCHEMA)
    )
    classified_df = classify_urls(
        pages,
        [*SITE_RULES, SiteRule(ALLOW, "tie.org"), SiteRule(BLOCK, "tie.org")],
        mined,
    )
    assert [
        row[1:]
        for row in values(
            classified_df, "page_id", "url", "host", "path", "rule", "verdict"
        )
    ] == cases
    assert_extra_columns_preserved(classified_df, "host", "rule")
    assert_no_python_or_cross_join(classified_df)


def test_co_occurring_tokens_do_not_produce_redundant_rules(spark):
    path = "/".join(
        first + second for first in "ab" for second in string.ascii_lowercase
    )
    rows = [(f"http://spam.test/{path}/{number}", True) for number in range(20)]
    assert mine_block_rules(table(spark, rows, LABELLED_URL_SCHEMA)).count() == 1


def test_keyword_stuffed_urls_yield_one_rule_per_keyword(spark):
    rng = random.Random(0)
    keywords = [first + second for first in "ab" for second in string.ascii_lowercase]
    rows = [
        (f"http://site.test/{'-'.join(rng.sample(keywords, 45))}", True)
        for _ in range(200)
    ]
    rows += [(f"http://site.test/news/{number}", False) for number in range(200)]
    assert values(
        mine_block_rules(table(spark, rows, LABELLED_URL_SCHEMA)), "items"
    ) == [([f"path:{k}"],) for k in keywords]


def test_handles_empty_inputs(spark):
    empty_rules = mine_block_rules(table(spark, [], LABELLED_URL_SCHEMA))
    duplicate_pages = table(spark, [(None, "http://a.test/")] * 2, PAGE_SCHEMA)
    assert (
        values(classify_urls(duplicate_pages, [], empty_rules), "verdict")
        == [(ALLOW,)] * 2
    )
    assert (
        classify_urls(table(spark, [], PAGE_SCHEMA), SITE_RULES, empty_rules).count()
        == 0
    )

"""URL filtering using configured site rules and association rules mined from labelled URLs.

FP-growth finds the token itemsets that are frequent among blocked URLs. Those that predict a block with enough
confidence become rules. Both kinds of rule are matched by an equi-join on an index, which avoids a cross join of
rules and URLs, and everything runs in the JVM.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    forall,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from duesight.llm.columns import (
    bind_once,
    typed_literal,
    extract_matches,
    coalesce_empty,
    meets_min_ratio,
    with_lookup_fields,
)
from duesight.operators.skew import salted_lookup_join
from duesight.sources.storage import materialize

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query.
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


class SiteRule(NamedTuple):
    """A verdict for the URLs of a lower-case host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: str) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``) with A-Z lower-cased; empty if absent."""
    return translate(
        regexp_extract(coalesce_empty(url), _URL_PARTS_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def url_path(url: str) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``)."""
    return regexp_extract(coalesce_empty(url), _URL_PARTS_PATTERN, 2)


def url_tokens(url: str) -> Column:
    """Split a URL into distinct alphabetic tokens prefixed with their part, such as ``host:casino`` or ``path:en``."""

    def tokenize_part(part: str, group: int) -> Column:
        tokens = extract_matches(
            lower(regexp_extract(url, _URL_PARTS_PATTERN, group)), r"\p{L}+"
        )
        return transform(tokens, lambda token: concat(lit(f"{part}:"), token))

    return array_distinct(
        concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose ``items`` are a subset of its ``tokens``.

    The inverted index lists each rule under a single token, its ``anchor``, so a row matches a rule at most once.
    """
    candidates = df.withColumn("anchor", explode("tokens")).join(rules, "anchor")
    return candidates.filter(
        forall("items", lambda item: array_contains("tokens", item))
    )


def _build_baskets(
    examples: DataFrame, min_support_count: float, min_confidence: float
) -> DataFrame:
    """Build FP-growth baskets from the frequent tokens of blocked URLs, pruning redundant combinations.

    Tokens that always co-occur are reduced to one representative, and a token that is a confident rule by itself gets
    its own basket. Otherwise URLs stuffed with thirty keywords would produce 2**30 equivalent itemsets.
    """
    example_id = xxhash64("url", "blocked").alias("example")
    occurrences = examples.select(
        example_id, "blocked", explode("tokens").alias("token")
    )
    support = count_if("blocked")
    is_rule = meets_min_ratio(support, count("*"), min_confidence)
    representative_tokens = (
        occurrences.groupBy("token")
        .agg(
            support.alias("support"),
            is_rule.alias("is_rule"),
            bit_xor("example").alias("company"),
        )
        .filter(col("support") >= min_support_count)
        .groupBy("company", "is_rule")
        .agg(F.min("token").alias("token"))
    )
    frequent_tokens = salted_lookup_join(
        occurrences.filter("blocked"),
        representative_tokens,
        ["token"],
        ["example"],
        "inner",
    )
    singleton_key = when(col("is_rule"), col("token"))
    return (
        frequent_tokens.groupBy("example", singleton_key)
        .agg(collect_set("token").alias("items"))
        .select("items")
    )


def mine_block_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.005,
    min_urls: int = 10,
    min_confidence: float = 0.8,
    url: str = "url",
    label: str = "blocked",
) -> DataFrame:
    """Mine block rules from labelled URLs, returning ``items``, ``anchor``, ``support`` and ``confidence``.

    A rule matches a URL that contains all of its tokens. It must match at least a ``min_support`` fraction of the
    blocked URLs and at least ``min_urls`` of them, and at least ``min_confidence`` of the labelled URLs it matches
    must be blocked. Supersets of another rule are dropped. URLs are deduplicated per label, and rows with a null
    URL or label are ignored. The result is empty if there are too few blocked URLs.
    """
    distinct_urls = labelled_urls.select(
        col(url).alias("url"), col(label).cast("boolean").alias("blocked")
    ).distinct()
    examples = materialize(
        distinct_urls.dropna().withColumn("tokens", url_tokens("url"))
    )
    min_support_count = max(
        min_urls, min_support * examples.filter("blocked").count(), 1
    )
    baskets = materialize(_build_baskets(examples, min_support_count, min_confidence))
    # Subtract 0.5 so that rounding cannot drop an itemset with exactly the minimum support.
    min_support_ratio = min((min_support_count - 0.5) / max(baskets.count(), 1), 1.0)
    frequent_itemsets = (
        FPGrowth(minSupport=min_support_ratio)
        .fit(baskets)
        .freqItemsets.filter(col("freq") >= min_support_count)
    )
    # FP-growth lists an itemset's rarest token first, so anchoring on it gives the shortest posting lists.
    candidates = materialize(
        frequent_itemsets.select(
            sort_array("items").alias("items"), col("items")[0].alias("anchor")
        )
    )
    confident_rules = materialize(
        _join_matching_rules(examples, candidates)
        .groupBy("items", "anchor")
        .agg(count_if("blocked").alias("support"), count("*").alias("fitted"))
        .filter(meets_min_ratio(col("support"), col("fitted"), min_confidence))
        .select(
            "items",
            "anchor",
            "support",
            (col("support") / col("fitted")).alias("confidence"),
        )
    )
    subset_matches = _join_matching_rules(
        confident_rules.select(col("items").alias("tokens")), confident_rules
    )
    redundant_rules = subset_matches.filter(size("items") < size("tokens")).select(
        col("tokens").alias("items")
    )
    return materialize(confident_rules.join(redundant_rules, "items", "left_anti"))


def _match_site_rules(urls: DataFrame, site_rules: Sequence[SiteRule]) -> DataFrame:
    """Join each URL to every matching site rule, as a ``listed`` struct whose maximum is the highest-priority rule."""
    if unknown_verdicts := {rule.verdict for rule in site_rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"A site rule's verdict is {ALLOW} or {BLOCK}, not {', '.join(sorted(unknown_verdicts))}"
        )
    rule_dicts = [rule._asdict() for rule in site_rules]
    rules_literal = typed_literal(
        rule_dicts, "array<struct<verdict string, host string, path string>>"
    )
    rules = urls.sparkSession.range(1).select(inline(rules_literal))
    max_depth = max((rule.host.count(".") + 1 for rule in site_rules), default=1)

    def build_domain_suffixes(labels: Column) -> Column:
        lengths = sequence(lit(1), least(size(labels), lit(max_depth)))
        return transform(lengths, lambda n: array_join(F.slice(labels, -n, n), "."))

    hosts = urls.withColumn(
        "host", explode(bind_once(split(url_host("url"), r"\."), build_domain_suffixes))
    )
    matches = hosts.join(rules, "host").filter(url_path("url").startswith(col("path")))
    rule_name = concat("host", "path")
    ranked_rule = struct(
        length(rule_name).alias("length"), "verdict", rule_name.alias("name")
    )
    return matches.select("url", ranked_rule.alias("listed"))


def classify_urls(
    pages: DataFrame,
    site_rules: Sequence[SiteRule],
    mined_rules: DataFrame,
    key: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, site ``rule``, ``verdict``, ``mined_rule`` and ``confidence`` to every row.

    The longest matching site rule takes precedence, with ties going to block. If none matches, ``rule`` is null and
    the URL is blocked if a mined rule matches. ``mined_rule`` is the match with the highest confidence, then the
    highest support. A URL that is null or has no ``://`` has an empty host and path and is allowed. Duplicate rows
    get the same result; ``key`` is only used to salt the join for very common URLs.
    """
    urls = pages.select(col(url).alias("url"))
    mined_rule = struct(
        "confidence", "support", array_join("items", " ").alias("name")
    ).alias("mined")
    mined_matches = _join_matching_rules(
        urls.withColumn("tokens", url_tokens("url")), mined_rules
    ).select("url", mined_rule)
    matches = _match_site_rules(urls, site_rules).unionByName(
        mined_matches, allowMissingColumns=True
    )
    best_matches = matches.groupBy("url").agg(
        F.max("listed").alias("listed"), F.max("mined").alias("mined")
    )

    def build_classification(best_match: Column) -> Column:
        mined_verdict = when(best_match["mined"].isNull(), ALLOW).otherwise(BLOCK)
        return struct(
            url_host(url).alias("host"),
            url_path(url).alias("path"),
            best_match["listed"]["name"].alias("rule"),
            coalesce(best_match["listed"]["verdict"], mined_verdict).alias("verdict"),
            best_match["mined"]["name"].alias("mined_rule"),
            best_match["mined"]["confidence"].alias("confidence"),
        )

    return with_lookup_fields(pages, url, best_matches, key, build_classification)

"""Text quality filters, evaluated as a short-circuit cascade entirely in the JVM.

Each rule runs only on texts that passed the preceding rules. For independent rules, total cost is minimized by
ordering on rejection rate per unit of cost (Hellerstein and Stonebraker, "Predicate Migration", 1993). Both are
measured on a sample. The order affects runtime and the reported rejection reason, but never whether a text is kept.
"""

import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    get,
    greatest,
    least,
    length,
    lit,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from duesight.functions.measures import coalesce_false
from duesight.llm.columns import (
    bind_once,
    extract_matches,
    coalesce_empty,
    expand_struct,
    split_words,
)
from duesight.sources.storage import materialize, scratch_scope

MIN_WORDS = 50
REPEAT_WINDOW = 3
SAMPLE_DOCUMENTS = 2_000
# Lower bound on a rule's cost, since smaller timing differences are noise.
_MIN_SECONDS = 0.005
_START_BITS = 31


class TokenizedText(NamedTuple):
    """A text column and its words, shared by all rules, with the metrics used to define them."""

    value: Column
    words: Column

    def n_words(self) -> Column:
        """Count words delimited by ASCII whitespace."""
        return size(self.words).cast("long")

    def word_chars(self) -> Column:
        """Count the code points in all words."""
        return _count_chars(self.words)

    def n_matches(self, pattern: str) -> Column:
        """Count matches of a regular expression."""
        return size(extract_matches(self.value, pattern)).cast("long")

    def n_symbols(self) -> Column:
        """Count characters that are typical of markup and spam."""
        return self.n_matches("[#*$%&|<>]")

    def lines(self) -> Column:
        """Return the non-blank lines."""
        return F.filter(split(self.value, "\n"), lambda line: line.rlike(r"\S"))

    def n_dup_lines(self) -> Column:
        """Count non-blank lines that duplicate an earlier line."""
        return bind_once(
            self.lines(), lambda lines: size(lines) - size(array_distinct(lines))
        ).cast("long")

    def dup_line_chars(self) -> Column:
        """Count the code points in non-blank lines that duplicate an earlier line."""
        return bind_once(
            self.lines(),
            lambda lines: _count_chars(lines) - _count_chars(array_distinct(lines)),
        )

    def n_repeat_words(self) -> Column:
        """Count words covered by any repeated trigram, including its first occurrence.

        Sorting makes duplicates adjacent, avoiding quadratic work on long texts. Integers sort fastest, so trigrams
        are first sorted as hashes with the start offset in the low bits. Only hash matches are compared as words.
        """

        def hash_ngram(word: Column, start: Column) -> Column:
            next_words = (
                self.words[start + offset] for offset in range(1, REPEAT_WINDOW)
            )
            return shiftleft(xxhash64(word, *next_words), _START_BITS) + start

        def lookup_ngram(packed_hash: Column) -> Column:
            start = packed_hash.bitwiseAND(2**_START_BITS - 1).cast("int")
            return struct(
                F.slice(self.words, start + 1, REPEAT_WINDOW).alias("words"),
                start.alias("start"),
            )

        def count_covered_words(starts: Column) -> Column:
            counts = transform(
                starts,
                lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
            )
            return aggregate(counts, lit(0).cast("long"), lambda acc, x: acc + x)

        first_words = F.slice(
            self.words, 1, greatest(size(self.words) - REPEAT_WINDOW + 1, lit(0))
        )
        candidates = _filter_duplicated_values(
            transform(first_words, hash_ngram), lambda x: shiftright(x, _START_BITS)
        )
        duplicates = _filter_duplicated_values(
            transform(candidates, lookup_ngram), lambda ngram: ngram["words"]
        )
        return bind_once(sort_array(duplicates["start"]), count_covered_words)


class QualityRule(NamedTuple):
    """A named rejection predicate. A null result does not reject the text."""

    name: str
    rejects: Callable[[TokenizedText], Column]


class RuleProfile(NamedTuple):
    """A rule's rejection rate and runtime in seconds, measured on a sample."""

    rule: QualityRule
    selectivity: float
    cost: float


def _count_chars(texts: Column) -> Column:
    return length(array_join(texts, "")).cast("long")


def _filter_duplicated_values(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep the values whose ``key`` occurs more than once. Values must sort by that key first."""

    def filter_sorted(sorted_values: Column) -> Column:
        def matches_neighbor(x: Column, i: Column) -> Column:
            return (key(x) == key(get(sorted_values, i - 1))) | (
                key(x) == key(get(sorted_values, i + 1))
            )

        return F.filter(sorted_values, matches_neighbor)

    return bind_once(sort_array(values), filter_sorted)


def _bind_tokenized_text(
    column: str, func: Callable[[TokenizedText], Column]
) -> Column:
    return bind_once(
        split_words(column),
        lambda words: func(TokenizedText(coalesce_empty(column), words)),
    )


def _is_short(n_words: Column) -> Column:
    return n_words < MIN_WORDS


def _is_repetitive(n_repeat_words: Column, n_words: Column) -> Column:
    return 2 * n_repeat_words > n_words


BASE_RULES = (
    QualityRule("too_short", lambda text: _is_short(text.n_words())),
    QualityRule(
        "repeated_phrases",
        lambda text: _is_repetitive(text.n_repeat_words(), text.n_words()),
    ),
)
# Based on the filters in Rae et al., "Scaling Language Models" (2021), excluding the English-specific ones.
STYLE_RULES = (
    QualityRule("symbols", lambda text: text.n_symbols() > 0.25 * text.n_words()),
    QualityRule(
        "word_length",
        lambda text: ~try_divide(text.word_chars(), text.n_words()).between(2, 15),
    ),
    QualityRule(
        "few_letters",
        lambda text: text.n_matches(r"(?<!\S)[^\s\p{L}]++(?!\S)")
        > 0.3 * text.n_words(),
    ),
    QualityRule(
        "shouting", lambda text: text.n_matches(r"\p{Lu}") > 0.4 * text.word_chars()
    ),
    QualityRule(
        "repeated_lines", lambda text: text.dup_line_chars() > 0.3 * length(text.value)
    ),
    QualityRule(
        "ellipses",
        lambda text: text.n_matches(r"\.\.\.") + text.n_matches("…")
        > 0.1 * text.n_words(),
    ),
)
ALL_RULES = BASE_RULES + STYLE_RULES


def profile_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    sample_size: int = SAMPLE_DOCUMENTS,
    text: str = "text",
) -> list[RuleProfile]:
    """Profile each rule independently on about ``sample_size`` texts. Empty input gives a rejection rate of 0.

    A rule's cost is the faster of two runs, minus the baseline time to read and tokenize the texts.
    """
    fraction = min(sample_size / max(docs.count(), 1), 1.0)
    with scratch_scope(docs.sparkSession):
        sample = materialize(
            docs.select(col(text).alias("text")).sample(fraction, seed=0).repartition(4)
        )

        def benchmark(
            predicate: Callable[[TokenizedText], Column],
        ) -> tuple[float, float]:
            rejection_rate = sample.agg(
                avg(coalesce_false(_bind_tokenized_text("text", predicate)).cast("int"))
            )
            start_time = time.perf_counter()
            selectivity = rejection_rate.first()[0] or 0.0
            return time.perf_counter() - start_time, selectivity

        predicates = [
            lambda tokenized: tokenized.n_words() < 0,
            *(rule.rejects for rule in rules),
        ]
        (overhead, _), *measurements = [
            min(benchmark(predicate), benchmark(predicate)) for predicate in predicates
        ]
    return [
        RuleProfile(rule, selectivity, max(seconds - overhead, _MIN_SECONDS))
        for rule, (seconds, selectivity) in zip(rules, measurements)
    ]


def order_rules_by_efficiency(profiles: Sequence[RuleProfile]) -> list[QualityRule]:
    """Sort rules by descending rejection rate per unit of cost, breaking ties by lower cost, then input order."""
    return [
        profile.rule
        for profile in sorted(profiles, key=lambda p: (-p.selectivity / p.cost, p.cost))
    ]


def _first_rejection(text: TokenizedText, cascade: Sequence[QualityRule]) -> Column:
    """Return the name of the first rule that rejects the text. Spark skips the remaining rules."""
    return coalesce(
        *(when(rule.rejects(text), rule.name) for rule in cascade),
        lit(None).cast("string"),
    )


def apply_cascade(
    docs: DataFrame, cascade: Sequence[QualityRule], text: str = "text"
) -> DataFrame:
    """Add a ``rejected_by`` column naming the first rule in ``cascade`` that rejects the row, or null if none does."""
    return docs.withColumn(
        "rejected_by",
        _bind_tokenized_text(
            text, lambda tokenized: _first_rejection(tokenized, cascade)
        ),
    )


def filter_by_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = ALL_RULES, text: str = "text"
) -> DataFrame:
    """Return rows that pass all rules, unchanged. Rows are checked independently; null or empty text is too short."""
    cascade = order_rules_by_efficiency(profile_rules(docs, rules, text=text))
    return docs.filter(
        _bind_tokenized_text(
            text, lambda tokenized: _first_rejection(tokenized, cascade)
        ).isNull()
    )


def measure_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = STYLE_RULES, text: str = "text"
) -> DataFrame:
    """Add text quality metrics and the ``base_failed`` and ``kept`` flags to every row.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``, all 0 for null
    text. ``base_failed`` means fewer than 50 words, or more than half of them in repeated phrases; a text exactly at
    a threshold passes. ``rules`` run only on texts that pass these base rules. Duplicate rows get the same result.
    """
    cascade = order_rules_by_efficiency(profile_rules(docs, rules, text=text))

    def compute_metrics(tokenized: TokenizedText) -> Column:
        def build_struct(n_repeat_words: Column) -> Column:
            base_failed = _is_short(tokenized.n_words()) | _is_repetitive(
                n_repeat_words, tokenized.n_words()
            )
            return struct(
                tokenized.n_words().alias("n_words"),
                tokenized.word_chars().alias("word_chars"),
                tokenized.n_symbols().alias("n_symbols"),
                tokenized.n_dup_lines().alias("n_dup_lines"),
                n_repeat_words.alias("n_repeat_words"),
                base_failed.alias("base_failed"),
                (~base_failed & _first_rejection(tokenized, cascade).isNull()).alias(
                    "kept"
                ),
            )

        return bind_once(tokenized.n_repeat_words(), build_struct)

    return expand_struct(docs, _bind_tokenized_text(text, compute_metrics))

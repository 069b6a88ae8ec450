"""Tests for the quality cascade: metrics against a pure-Python reference, results against labels, and rule ordering."""

import random
import re
from collections import Counter

from pyspark.sql.functions import col, raise_error

from duesight.llm.quality import (
    ALL_RULES,
    QualityRule,
    RuleProfile,
    apply_cascade,
    order_rules_by_efficiency,
    filter_by_quality,
    measure_quality,
    profile_rules,
)
from duesight.llm.queries import quality_verdicts, read_table
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_matches_reference_sql,
    assert_no_python_or_cross_join,
    documents,
    prose,
    table,
    with_clashing_columns,
)
from tests.support import sample_dir, values

# Synthetic low-quality texts, keyed by the rule each one violates.
LOW_QUALITY_TEXTS = {
    "too_short": prose(1, 49),
    "repeated_phrases": " ".join([prose(2, 30)] * 3),
    "symbols": prose(3).replace(" ", "$ "),
    "word_length": " ".join(word * 5 for word in prose(4).split()),
    "few_letters": " ".join(
        f"{word} {number}" for number, word in enumerate(prose(5).split())
    ),
    "shouting": prose(6).upper(),
    "repeated_lines": "\n".join(
        f"{'long' * 10}\n{prose(seed, 6)}" for seed in range(20)
    ),
    "ellipses": prose(7).replace(" ", "... ", 20),
}


def reference_quality_metrics(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 50 or 2 * len(repeated) > len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_metrics_match_reference_on_edge_case_texts(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aA😀#  \n\r\x0b\xa0", k=rng.randrange(300)))
        for _ in range(100)
    ]
    half_repeated = " ".join([prose(1, 25), prose(2, 25), prose(1, 25), prose(3, 25)])
    texts += [
        None,
        "",
        "a b",
        "a a a",
        "a a a a",
        prose(4, 50),
        half_repeated,
        "a " * 50_000,
        prose(5, 50_000),
    ]
    metrics_df = measure_quality(
        with_clashing_columns(documents(spark, texts)), rules=[]
    )
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    assert values(metrics_df, *columns) == [
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert_extra_columns_preserved(metrics_df, "kept", "n_words")


def test_sample_results_match_reference_sql_and_labels(spark):
    data_dir = sample_dir("sf0.001")
    result_df = quality_verdicts(spark, data_dir)
    assert_matches_reference_sql(result_df, "text_measures", data_dir)
    assert_no_python_or_cross_join(result_df)
    labelled_df = result_df.filter(~col("base_failed")).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    assert set(values(labelled_df, "quality", "kept")) == {(0, False), (1, True)}


def test_each_rule_rejects_expected_text_regardless_of_order(spark):
    docs = documents(
        spark, [*LOW_QUALITY_TEXTS.values(), prose(8), prose(9, language="cc")]
    )
    for cascade in (ALL_RULES, ALL_RULES[::-1]):
        rejection_reasons = values(
            apply_cascade(docs, cascade), "doc_id", "rejected_by"
        )
        assert [name for _, name in rejection_reasons] == [
            *LOW_QUALITY_TEXTS,
            None,
            None,
        ]


def test_cascade_short_circuits_after_first_rejection(spark):
    raising_rule = QualityRule(
        "failing", lambda text: raise_error(text.value).cast("boolean")
    )
    result_df = apply_cascade(documents(spark, ["short"]), [ALL_RULES[0], raising_rule])
    assert values(result_df, "rejected_by") == [("too_short",)]


def test_rules_are_ordered_by_selectivity_per_cost(spark):
    rule_stats = {
        "strict_but_slow": (0.5, 10.0),
        "idle": (0.0, 0.1),
        "cheap": (0.1, 0.5),
        "idle_too": (0.0, 0.1),
    }
    profiles = [
        RuleProfile(QualityRule(name, None), *stats)
        for name, stats in rule_stats.items()
    ]
    assert [rule.name for rule in order_rules_by_efficiency(profiles)] == [
        "cheap",
        "strict_but_slow",
        "idle",
        "idle_too",
    ]
    measured_profiles = profile_rules(
        documents(
            spark, ["short", None, prose(1), LOW_QUALITY_TEXTS["repeated_phrases"]]
        ),
        ALL_RULES[:2],
    )
    assert [p.selectivity for p in measured_profiles] == [0.5, 0.25] and all(
        p.cost > 0 for p in measured_profiles
    )


def test_filter_preserves_columns_and_passing_rows(spark):
    docs = with_clashing_columns(
        table(spark, [(None, prose(1)), (None, prose(1)), (1, None)])
    )
    filtered_df = filter_by_quality(docs, ALL_RULES[:1])
    assert filtered_df.columns == docs.columns and values(filtered_df, "doc_id") == [
        (None,),
        (None,),
    ]
    assert filter_by_quality(documents(spark, []), ALL_RULES[:1]).count() == 0

"""Tests for license detection, checked against brute-force Dice coefficients for all passage-template pairs."""

import random
import re
import textwrap

from pyspark.sql.functions import col

from duesight.llm.license_templates import (
    LICENSE_TEXTS,
    LicenseTemplate,
    standard_templates,
)
from duesight.llm.licenses import scan_licenses
from duesight.llm.queries import document_licenses, read_table
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_no_python_or_cross_join,
    documents,
    prose,
    table,
    with_clashing_columns,
)
from tests.support import sample_dir, values


def bigrams(text):
    tokens = re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens"))
    return set(zip(tokens, tokens[1:]))


def test_candidate_filters_have_no_false_negatives(spark):
    rng = random.Random(0)
    templates = [
        (bigrams(template.text), template) for template in standard_templates()
    ]
    texts = [
        " ".join(word for word in template.text.split() if rng.random() > 0.1)
        for _, template in templates * 2
    ]
    texts = [
        re.sub(r"[.!?]", " ", text) + rng.choice(["", " and more"]) for text in texts
    ]

    def find_best_match(query):
        dice, _, name = max(
            (2 * len(query & b) / (len(query) + len(b)), len(query & b), t.license)
            for b, t in templates
        )
        return (name, dice) if dice >= 0.8 else (None, None)

    expected = [
        (doc_id, *find_best_match(bigrams(text))) for doc_id, text in enumerate(texts)
    ]
    assert (
        values(scan_licenses(documents(spark, texts)), "doc_id", "license", "dice")
        == expected
    )
    assert 50 < sum(name is not None for _, name, _ in expected) < len(texts) - 50


def test_detects_embedded_license_notices(spark):
    mit = "\n\n".join(dict(LICENSE_TEXTS)["MIT"])
    gpl = dict(LICENSE_TEXTS)["GPL-2.0"][0]
    cases = [
        (f"{prose(1, 100_000)}\nLICENCED UNDER cc-by-nc 4.0", "CC-BY-NC-4.0"),
        (f"{prose(2)}. Released under the MIT License. {prose(3)}.", "MIT"),
        (
            f"Copyright 2020 A. Writer. All rights reserved.\n\n{mit}\n\n{prose(4, 400)}",
            "MIT",
        ),
        (
            textwrap.indent(
                f"{prose(5)}\n\n{gpl}\n\n{prose(6)}", " * ", lambda line: True
            ),
            "GPL-2.0",
        ),
        ("(c) 2020 A. Writer. All rights reserved.", "All-Rights-Reserved"),
        (
            "They lost the licence under the bridge, and all rights to it were reserved for others.",
            None,
        ),
        ("license", None),
        ("", None),
        (None, None),
    ]
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(cases)] * 2
    result_df = scan_licenses(with_clashing_columns(table(spark, rows)))
    assert [name for _, name in values(result_df, "doc_id", "license")] == [
        name for _, name in cases for _ in range(2)
    ]
    assert_extra_columns_preserved(result_df, "license")


def test_detects_licenses_in_sample_documents(spark):
    data_dir = sample_dir("sf0.01")
    result_df = document_licenses(spark, data_dir)
    expected_df = read_table(spark, data_dir, "documents").filter(
        col("text").rlike("(?i)licens|rights reserved")
    )
    assert (
        values(result_df.filter("license IS NOT NULL"), "doc_id")
        == values(expected_df, "doc_id")
        != []
    )
    assert_no_python_or_cross_join(result_df)


def test_handles_ties_and_empty_inputs(spark):
    templates = [
        LicenseTemplate(name, "permissive", "use it freely") for name in ("A", "B")
    ] + [LicenseTemplate("C", "permissive", "x")]
    docs = documents(spark, ["Use it freely!"])
    assert values(scan_licenses(docs, templates), "license", "dice") == [("B", 1.0)]
    assert values(scan_licenses(docs, []), "license", "findings") == [(None, [])]
    assert scan_licenses(documents(spark, []), templates).count() == 0

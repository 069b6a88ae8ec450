"""License detection using the Dice coefficient over word bigrams, in a single JVM pass with no shuffle.

A notice is a small part of a long text, so each sentence, line and paragraph is compared with the templates, as
well as the full text. Two lossless prefilters skip nearly all comparisons. The size filter rules out templates that
are too short or too long, since sets of sizes a and b have a coefficient of at most 2 min(a, b) / (a + b). The cue
word filter requires a passage to contain one of a few words that any match needs and most documents lack.
"""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    arrays_overlap,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from duesight.llm.columns import (
    bind_once,
    typed_literal,
    extract_matches,
    coalesce_empty,
    meets_min_ratio,
    expand_struct,
)
from duesight.llm.license_templates import LicenseTemplate, standard_templates

MIN_DICE = 0.8
# Templates are embedded in the query plan as a literal, so their total length is capped.
MAX_TEMPLATE_CHARS = 16 * 2**20
# Number of documents sampled to find rare words for use as cues. The choice of cues never affects results.
CUE_SAMPLE_DOCUMENTS = 500

_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+\n"
_SENTENCE_BREAK = r"(?<=[.!?])\s++(?!\d)"
_PASSAGE_DELIMITERS = (
    _PARAGRAPH_BREAK,
    r"\n",
    _SENTENCE_BREAK,
    rf"\n|{_SENTENCE_BREAK}",
)
_TEMPLATES_SCHEMA = (
    "array<struct<license string, category string, bigrams array<string>>>"
)


def normalised_words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens, normalising "licence" to "license"."""
    return extract_matches(
        replace(lower(text), lit("licenc"), lit("licens")), r"[\p{L}\p{N}]+"
    )


def _bigrams(words: Column) -> Column:
    leading_words = F.slice(words, 1, greatest(size(words) - 1, lit(0)))
    return array_distinct(
        transform(leading_words, lambda word, i: concat_ws(" ", word, words[i + 1]))
    )


def _prepare_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> list[dict]:
    """Compute each template's bigrams with the same Spark expressions used for the documents."""
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates exceed {MAX_TEMPLATE_CHARS} characters; scan with part of them at a time"
        )
    records = [template._asdict() for template in templates]
    template_array = typed_literal(
        records, "array<struct<license string, category string, text string>>"
    )
    bigrams = bind_once(normalised_words(col("text")), _bigrams).alias("bigrams")
    templates_df = (
        spark.range(0, 1, 1, 1)
        .select(inline(template_array))
        .select("license", "category", bigrams)
    )
    return [row.asDict() for row in templates_df.collect() if row.bigrams]


def _document_frequencies(
    docs: DataFrame, text: str, templates: Sequence[Sequence[str]]
) -> dict[str, int]:
    """Return the document frequency of each template word in a sample of ``docs``."""
    vocabulary = sorted(
        {word for bigrams in templates for bigram in bigrams for word in bigram.split()}
    )
    matched_words = array_intersect(
        normalised_words(col(text)), typed_literal(vocabulary, "array<string>")
    )
    sample = docs.select(text).limit(CUE_SAMPLE_DOCUMENTS)
    return Counter(
        word for (words,) in sample.select(matched_words).collect() for word in words
    )


def select_cue_words(
    templates: Sequence[Sequence[str]], min_dice: float, frequencies: Mapping[str, int]
) -> list[str]:
    """Select cue words such that any passage reaching ``min_dice`` with a template contains at least one.

    Cues are added greedily, rarest first with ties going to the longest, until each template has too few uncovered
    bigrams to produce a match.
    """
    cues: set[str] = set()
    for bigrams in sorted(templates, key=len):
        while True:
            uncovered = [
                pair for pair in map(str.split, bigrams) if cues.isdisjoint(pair)
            ]
            if not meets_min_ratio(
                2 * len(uncovered), len(uncovered) + len(bigrams), min_dice
            ):
                break
            candidates = (word for pair in uncovered for word in pair)
            cues.add(
                min(
                    candidates,
                    key=lambda word: (frequencies.get(word, 0), -len(word), word),
                )
            )
    return sorted(cues)


def _split_passages(text: Column) -> Column:
    return array_distinct(
        concat(array(text), *(split(text, pattern) for pattern in _PASSAGE_DELIMITERS))
    )


def _closest_template(bigrams: Column, templates: Column, min_dice: float) -> Column:
    """Return the template match with the highest Dice coefficient, or null if none reaches ``min_dice``."""

    def meets_threshold(overlap: Column, template: Column) -> Column:
        return meets_min_ratio(
            2 * overlap.cast("long"), combined_size(template), min_dice
        )

    def combined_size(template: Column) -> Column:
        return size(bigrams).cast("long") + size(template["bigrams"])

    def score_template(template: Column) -> Column:
        def build_match(overlap: Column) -> Column:
            fields = (template[name].alias(name) for name in ("license", "category"))
            match = struct(
                (2 * overlap / combined_size(template)).alias("dice"),
                overlap.alias("shared_bigrams"),
                *fields,
            )
            return when(meets_threshold(overlap, template), match)

        return bind_once(
            size(array_intersect(bigrams, template["bigrams"])), build_match
        )

    def passes_size_filter(template: Column) -> Column:
        return meets_threshold(
            least(size(bigrams), size(template["bigrams"])), template
        )

    return array_max(transform(F.filter(templates, passes_size_filter), score_template))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_dice: float = MIN_DICE,
    text: str = "text",
) -> DataFrame:
    """Add the detected ``license``, its ``category`` and ``dice`` score, and all ``findings`` to each row.

    A finding is a distinct ``passage`` and its closest template, where the coefficient is at least ``min_dice``.
    Findings are sorted by ``shared_bigrams`` descending, so a license's terms outrank "all rights reserved" in its
    copyright line, and the first finding determines the row's license. Ties go to the higher coefficient, then to
    the name that sorts last. If nothing matches (e.g. null or empty text), ``findings`` is empty and the other added
    columns are null. Duplicate rows get the same result. ``templates`` defaults to :func:`standard_templates`.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must lie in (0, 1]")
    prepared_templates = _prepare_templates(
        docs.sparkSession, standard_templates() if templates is None else templates
    )
    template_array = typed_literal(prepared_templates, _TEMPLATES_SCHEMA)
    bigram_sets = [template["bigrams"] for template in prepared_templates]
    cues = typed_literal(
        select_cue_words(
            bigram_sets, min_dice, _document_frequencies(docs, text, bigram_sets)
        ),
        "array<string>",
    )

    def find_best_match(words: Column) -> Column:
        best_match = bind_once(
            _bigrams(words),
            lambda bigrams: _closest_template(bigrams, template_array, min_dice),
        )
        return when(arrays_overlap(words, cues), best_match)

    def scan_passage(passage: Column) -> Column:
        def build_finding(best_match: Column) -> Column:
            fields = (
                best_match[name].alias(name)
                for name in ("shared_bigrams", "dice", "license", "category")
            )
            return when(
                best_match.isNotNull(), struct(*fields, passage.alias("passage"))
            )

        return bind_once(
            bind_once(normalised_words(passage), find_best_match), build_finding
        )

    def build_result(findings: Column) -> Column:
        top_fields = (
            get(findings, 0)[name].alias(name)
            for name in ("license", "category", "dice")
        )
        return struct(*top_fields, findings.alias("findings"))

    full_text = coalesce_empty(text)
    passages = when(
        arrays_overlap(normalised_words(full_text), cues), _split_passages(full_text)
    ).otherwise(array())
    findings = sort_array(array_compact(transform(passages, scan_passage)), asc=False)
    return expand_struct(docs, bind_once(findings, build_result))

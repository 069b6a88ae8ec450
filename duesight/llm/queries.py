"""Queries that run the corpus operators with production settings on the Parquet tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, regexp_extract, sha2, size

from duesight.llm.decontamination import find_contamination
from duesight.llm.extraction.extractor import extract_main_text, train_extractor
from duesight.llm.language import identify_language, train_language_id
from duesight.llm.language_model import score_documents
from duesight.llm.licenses import scan_licenses
from duesight.llm.minhash import MinHash
from duesight.llm.mixing import assign_round_robin_weights, mix_sources
from duesight.llm.near_duplicates import find_near_duplicates
from duesight.llm.quality import measure_quality
from duesight.llm.urls import (
    ALLOW,
    BLOCK,
    SiteRule,
    classify_urls,
    mine_block_rules,
    url_path,
)
from duesight.operators.skew import salted_lookup_join

SITE_RULES = (
    SiteRule(ALLOW, "com", "/"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5
MAX_EPOCHS = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the test fold, the one of ``n_folds`` folds excluded from training."""
    return crc32(col("doc_id").cast("string")) % n_folds == 2


def build_standard_mix(docs: DataFrame) -> DataFrame:
    """Build a mix 1.5 times the size of ``docs``, with round-robin source weights 3, 1, 2 and at most two epochs."""
    return mix_sources(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), MIX_SCALE, MAX_EPOCHS
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter out of training so that accuracy can be measured."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_held_out(4)
    )
    model = train_language_id(docs.filter(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, linking texts that share 80% of their four-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=4)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using the site rules, falling back to rules mined from the labels.

    The last number in a page's URL path is its document ID. For training, a page counts as blocked if that
    document is labelled toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    is_blocked = (col("toxic") == 1) | (col("quality") == 0)
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", is_blocked.alias("blocked")
    )
    doc_id = regexp_extract(url_path("url"), r"(?<!\d)(\d++)\D*+$", 1).try_cast("long")
    labelled_pages = salted_lookup_join(
        pages.withColumn("doc_id", doc_id), labels, ["doc_id"], ["page_id"], "inner"
    )
    return classify_urls(pages, SITE_RULES, mine_block_rules(labelled_pages)).drop(
        "url"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, notices, ads, comments and markup."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, train_extractor(pages))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's declared license, if any, and return it with the matching passages."""
    return scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's verbatim benchmark overlap: its size, the matched items and the longest match."""
    contamination = find_contamination(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        col("longest_match.length").alias("longest_match_words"),
        col("longest_match.start").alias("longest_match_start"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    mixture = build_standard_mix(read_table(spark, data_dir, "documents"))
    return mixture.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a trigram model trained on the corpus with one seventh held out."""
    return score_documents(
        read_table(spark, data_dir, "documents"), trains=~_is_held_out(7)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length, symbol and repetition metrics, and whether it passes the quality rules."""
    return measure_quality(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")

"""Build a training mix from raw documents: language and quality filters, deduplication, decontamination, mixing.

Each stage takes the session, the previous stage's output, and the data directory. All but the last preserve the
input schema. Each stage's output is written to Parquet and read back by the next stage.

    spark-submit --conf spark.checkpoint.dir=SCRATCH corpus_pipeline.py DATA OUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from duesight.llm.decontamination import drop_contaminated
from duesight.llm.language import filter_by_language, train_language_id
from duesight.llm.mixing import expand_epochs
from duesight.llm.near_duplicates import drop_near_duplicates
from duesight.llm.quality import filter_by_quality
from duesight.llm.queries import read_table, build_standard_mix
from duesight.session import build_session
from duesight.sources.storage import new_scratch_path, publish, scratch_scope


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with over 50% probability of being in a language learned from the labelled documents."""
    return filter_by_language(docs, train_language_id(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass all quality rules."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, linked by 80% overlap of five-word shingles."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% verbatim overlap with the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix: one row per document and ``epoch`` it appears in, with its ``size`` in words."""
    return expand_epochs(build_standard_mix(docs)).drop(
        "source_size", "target", "taken", "copies"
    )


STAGES = [
    ("language_id", filter_language),
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the training mix. Empty input yields an empty mix.

    Each stage's output is written under its name in ``output_dir``, by default a new directory in shared storage.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = publish(stage(spark, docs, sf_dir), output_dir, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="the folder that gets one table per stage")
    arguments = parser.parse_args()
    print(
        f"{run(build_session(), arguments.data_dir, arguments.output_dir).count()} rows in the mix"
    )

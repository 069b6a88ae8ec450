"""Full build that reads five raw CSV sources and writes five golden tables and three audit tables as CSV."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from duesight.plans.golden.audit import (
    audit_cleaning,
    build_golden_tables,
    compare_raw_with_golden,
    list_rejections,
)
from duesight.sources.csv_files import load_sources, save_csv, write_csv
from duesight.sources.schemas import CORE_TABLES
from duesight.sources.storage import run_concurrently, materialize_all


def build_golden_files(spark: SparkSession, raw_dir: str, output_dir: str) -> DataFrame:
    """Build the golden dataset from a directory of raw CSV sources, and return the stored audit table.

    All sources are read and cast to their schemas before anything is written, so a missing or malformed source
    leaves the previous outputs intact. A rerun overwrites the outputs. The raw files are never modified.
    """
    raw = load_sources(spark, raw_dir, CORE_TABLES)
    canonical = build_golden_tables(raw)
    exclusions, *materialized = materialize_all(
        list_rejections(raw), *canonical.values()
    )
    golden = dict(zip(canonical, materialized))
    rejected_counts = exclusions.groupBy("dataset").agg(count("*").alias("rejected"))
    outputs = {
        **{f"golden_{table}": df for table, df in golden.items()},
        "data_quality_exclusions": exclusions,
        "cleaning_impact": compare_raw_with_golden(raw, golden),
    }
    write_tasks = {
        name: partial(save_csv, df, f"{output_dir}/{name}.csv")
        for name, df in outputs.items()
    }
    write_audit = partial(
        write_csv,
        audit_cleaning(raw, golden, rejected_counts),
        f"{output_dir}/data_quality_audit.csv",
    )
    return run_concurrently(spark, {**write_tasks, "audit": write_audit})["audit"]

"""Warehouse pipeline: build a clean layer from the staging tables, then publish it as the golden layer.

This is simpler than the file-based build. Events keep their source borrower id, null ids are treated as regular
key values, and the tables have few data quality flags.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from duesight.functions import ColumnOrName
from duesight.functions.measures import total
from duesight.functions.rules import has_unresolved_borrower
from duesight.operators.dedup import top_row_per_key, count_occurrences
from duesight.operators.reshape import explode_rows, union_with_label, union_by_name
from duesight.plans.golden.audit import successful_recovery
from duesight.plans.golden.entities import PROFILE_ORDER_COLUMNS, canonical_accounts
from duesight.plans.golden.events import payment_completeness, payment_version_order
from duesight.sources.schemas import (
    CORE_TABLES,
    MONEY_TOTAL,
    business_columns,
    id_column,
)
from duesight.sources.storage import (
    new_scratch_path,
    publish,
    publish_all,
    read_tables,
    require_distinct_folders,
)
from duesight.sources.tables import RawTables, Tables


def _deduplicate_by_id(
    df: DataFrame, table: str, order_by: Sequence[ColumnOrName], **flags: Column
) -> DataFrame:
    return top_row_per_key(
        df, [id_column(table)], order_by, business_columns(table)[1:], flags
    )


def clean_staging(spark: SparkSession, staging_dir: str, clean_dir: str) -> DataFrame:
    """Create or replace the five clean tables and their data quality summary, and return the summary."""
    require_distinct_folders(spark, staging_dir, clean_dir)
    staging = RawTables(spark, staging_dir)
    scored_payments = staging["payments"].withColumn(
        "completeness", payment_completeness()
    )
    has_duplicates = count("*") > 1
    independent_tables = {
        "borrowers": _deduplicate_by_id(
            staging["borrowers"],
            "borrowers",
            PROFILE_ORDER_COLUMNS,
            identity_conflict_flag=has_duplicates,
        ),
        "agents": _deduplicate_by_id(
            staging["agents"], "agents", PROFILE_ORDER_COLUMNS
        ),
        "calls": staging["calls"].select(*business_columns("calls")).distinct(),
        "payments": _deduplicate_by_id(
            scored_payments, "payments", payment_version_order()
        ),
    }
    clean = publish_all(spark, independent_tables, clean_dir)
    clean["accounts"] = publish(
        canonical_accounts(staging["accounts"], clean["borrowers"]),
        clean_dir,
        "accounts",
    )
    return publish(summarise_data_quality(clean), clean_dir, "data_quality_summary")


def summarise_data_quality(clean: Tables) -> DataFrame:
    """Count the total and flagged rows in each clean table."""
    flags = {
        "borrowers": col("identity_conflict_flag"),
        "accounts": has_unresolved_borrower(),
        "calls": col("agent_id").isNull(),
    }
    summaries = {
        table: clean[table].agg(
            count("*").alias("rows_after_cleaning"),
            count_if(flags.get(table, lit(False))).alias("flagged_rows"),
        )
        for table in CORE_TABLES
    }
    return union_with_label("table_name", summaries)


def validate_golden_layer(
    golden: Tables, staged_payments: DataFrame
) -> dict[str, DataFrame]:
    """Build the golden layer's three validation summaries. The first column of each identifies what was checked."""
    key_counts = {
        table: count_occurrences(golden[table], [id_column(table)]).agg(
            total("occurrences").alias("golden_rows"),
            count_if(col("occurrences") > 1).alias("duplicate_keys"),
        )
        for table in CORE_TABLES
    }
    recovery_totals = {
        name: payments.agg(
            count("*").alias("payment_rows"),
            successful_recovery().alias("successful_recovery"),
        )
        for name, payments in {
            "Raw staging": staged_payments,
            "Golden": golden["payments"],
        }.items()
    }
    borrower_link_counts = golden["accounts"].agg(
        count("*").alias("total_accounts"),
        count_if("borrower_link_missing_flag").alias("missing_borrower_id"),
        count_if("borrower_link_unresolved_flag").alias("unresolved_borrower_id"),
    )
    return {
        "row_count_summary": union_with_label("entity", key_counts),
        "payment_reconciliation": union_with_label("dataset", recovery_totals),
        "account_quality_summary": union_with_label(
            "subject", {"account_quality": borrower_link_counts}
        ),
    }


def publish_clean(
    spark: SparkSession, staging_dir: str, clean_dir: str, golden_dir: str
) -> DataFrame:
    """Publish the clean tables as is, then write and return validation metrics (``subject, measure, value``)."""
    require_distinct_folders(spark, staging_dir, clean_dir, golden_dir)
    golden = publish_all(spark, read_tables(spark, clean_dir, CORE_TABLES), golden_dir)
    summaries = publish_all(
        spark,
        validate_golden_layer(golden, RawTables(spark, staging_dir)["payments"]),
        golden_dir,
    )

    def unpivot_summary(summary: DataFrame) -> DataFrame:
        subject, *measures = summary.columns
        rows = (
            {"measure": name, "value": col(name).cast(MONEY_TOTAL)} for name in measures
        )
        return explode_rows(
            summary.withColumnRenamed(subject, "subject"), ["subject"], rows
        )

    return union_by_name(map(unpivot_summary, summaries.values()))


def build_clean_layer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the staging tables in ``data_dir`` and write them to ``<output_dir>/clean``."""
    return clean_staging(
        spark, data_dir, f"{output_dir or new_scratch_path(spark, 'warehouse')}/clean"
    )


def publish_golden_layer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the staging tables in ``data_dir`` and publish them to ``<output_dir>/golden``."""
    warehouse_dir = output_dir or new_scratch_path(spark, "warehouse")
    build_clean_layer(spark, data_dir, warehouse_dir)
    return publish_clean(
        spark, data_dir, f"{warehouse_dir}/clean", f"{warehouse_dir}/golden"
    )

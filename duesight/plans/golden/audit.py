"""Audit the rows removed by cleaning and their impact on the recovery amount."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    lit,
    struct,
    when,
)

from duesight.functions.measures import (
    money_difference,
    money_total,
    coalesce_zero,
    percent,
    total,
)
from duesight.functions.rules import is_valid_recovery
from duesight.functions.times import month_of
from duesight.operators.dedup import (
    count_occurrences,
    find_duplicate_keys,
    with_first_occurrence,
)
from duesight.operators.ordered import with_row_number
from duesight.operators.reshape import (
    explode_rows,
    union_with_label,
    repeat_rows,
    side_by_side,
)
from duesight.operators.selection import prefilter_by_keys
from duesight.operators.skew import find_hot_keys, salted_lookup_join
from duesight.plans.golden.entities import (
    canonical_accounts,
    canonical_agents,
    canonical_borrowers,
)
from duesight.plans.golden.events import (
    call_events,
    canonical_calls,
    canonical_payments,
    get_distinct_payment_versions,
    winning_payments,
)
from duesight.sources.schemas import (
    CORE_TABLES,
    LOADED_TABLES,
    MONEY,
    MONEY_TOTAL,
    business_columns,
    id_column,
)
from duesight.sources.storage import run_concurrently
from duesight.sources.tables import RawTables, Tables

# The tables whose exact duplicates are rejected, and the text logged for each rejection.
REJECTION_DETAILS = {
    "borrowers": "Exact duplicate borrower snapshot removed.",
    "calls": "Exact duplicate call event removed.",
    "payments": "Exact duplicate payment event removed.",
}

CONFLICT_FLAGS = {
    "borrowers": "borrower_profile_conflict_flag",
    "agents": "agent_profile_conflict_flag",
    "calls": "call_id_conflict_flag",
    "payments": "payment_id_conflict_flag",
}

CLEANING_NOTES = {
    "borrowers": "The latest profile per id is kept after copies are dropped; versions that disagree raise a flag.",
    "accounts": "Every account is kept; an absent or unknown borrower raises a flag.",
    "agents": "The latest profile per id is kept; a repeated employee code raises a flag.",
    "calls": "Only copies are dropped; different events under one id all stay and raise a flag.",
    "payments": "The most complete version per id is kept; a reference on several accounts raises a flag.",
}


def build_golden_tables(raw: Tables) -> dict[str, DataFrame]:
    """Build the five golden tables, keyed by source table name."""
    builders = {
        "borrowers": partial(canonical_borrowers, raw["borrowers"]),
        "accounts": partial(canonical_accounts, raw["accounts"], raw["borrowers"]),
        "agents": partial(canonical_agents, raw["agents"]),
        "calls": partial(canonical_calls, raw["calls"], raw["accounts"]),
        "payments": partial(canonical_payments, raw["payments"], raw["accounts"]),
    }
    return run_concurrently(raw["accounts"].sparkSession, builders)


def _count_exact_duplicates(raw: Tables) -> DataFrame:
    """Return ``dataset``, ``record_id`` and ``surplus`` (rows after the first) per group of exact duplicates."""

    def count_table_duplicates(table: str) -> DataFrame:
        key = id_column(table)
        counts = count_occurrences(
            prefilter_by_keys(raw[table], find_duplicate_keys(raw[table], key), [key]),
            business_columns(table),
        )
        return counts.select(
            col(key).alias("record_id"), (col("occurrences") - 1).alias("surplus")
        )

    return union_with_label(
        "dataset", {table: count_table_duplicates(table) for table in REJECTION_DETAILS}
    ).filter(col("surplus") > 0)


def count_rejections(raw: Tables) -> DataFrame:
    """Count ``rejected`` exact duplicates per ``dataset``, omitting datasets with none."""
    return (
        _count_exact_duplicates(raw)
        .groupBy("dataset")
        .agg(total("surplus").alias("rejected"))
    )


def list_rejections(raw: Tables) -> DataFrame:
    """Return one row per rejected exact duplicate. Superseded versions do not count as rejections."""
    detail_map = create_map(
        *(lit(text) for pair in REJECTION_DETAILS.items() for text in pair)
    )
    return repeat_rows(_count_exact_duplicates(raw), "surplus").withColumns(
        {
            "reason_code": lit("EXACT_DUPLICATE"),
            "action": lit("REJECT"),
            "detail": detail_map[col("dataset")],
        }
    )


def successful_recovery() -> Column:
    """Return an aggregate expression that sums ``amount`` over valid recoveries."""
    return money_total("amount", is_valid_recovery())


def compare_raw_with_golden(raw: Tables, golden: Tables) -> DataFrame:
    """Compare the five core tables' row counts and the recovered amount before and after cleaning."""

    def compute_metrics(tables: Tables, value_column: str) -> DataFrame:
        row_count = count("*").cast(MONEY_TOTAL).alias(value_column)
        metrics = {
            f"raw_{table.removesuffix('s')}_rows": tables[table].agg(row_count)
            for table in CORE_TABLES
        }
        metrics["successful_payment_amount"] = tables["payments"].agg(
            successful_recovery().alias(value_column)
        )
        return union_with_label("metric", metrics)

    comparison = side_by_side(
        ["metric"],
        compute_metrics(raw, "raw_value"),
        compute_metrics(golden, "golden_value"),
    )
    return comparison.withColumn("delta", money_difference("golden_value", "raw_value"))


def audit_cleaning(
    raw: Tables, golden: Tables, rejection_counts: DataFrame
) -> DataFrame:
    """Report input and output row counts, conflicting ids, null ids and ``rejection_counts`` per table."""
    raw_stats = {
        table: raw[table].agg(
            count("*").alias("raw_rows"),
            count_if(col(id_column(table)).isNull()).alias("null_key_rows"),
            lit(CLEANING_NOTES[table]).alias("notes"),
        )
        for table in CORE_TABLES
    }
    golden_stats = {
        table: golden[table].agg(
            count("*").alias("golden_rows"),
            _count_conflicting_ids(table).alias("conflicts"),
        )
        for table in CORE_TABLES
    }
    rows_removed = col("raw_rows") - col("golden_rows")
    return side_by_side(
        ["dataset"],
        union_with_label("dataset", raw_stats),
        union_with_label("dataset", golden_stats),
        rejection_counts,
    ).select(
        "dataset",
        "raw_rows",
        "golden_rows",
        rows_removed.alias("rows_removed"),
        coalesce_zero("rejected").alias("exact_duplicate_rows_removed"),
        col("conflicts").alias("conflicting_identifier_rows_flagged"),
        "null_key_rows",
        "notes",
        percent(rows_removed, "raw_rows").alias("reduction_pct"),
    )


def _count_conflicting_ids(table: str) -> Column:
    if table not in CONFLICT_FLAGS:
        return lit(0).cast("bigint")
    flagged_id = when(col(CONFLICT_FLAGS[table]), col(id_column(table)))
    return count_distinct(flagged_id) if table == "calls" else count(flagged_id)


def reconcile_payments(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compare recovery at the raw, deduplicated and golden stages against the golden total."""
    stages = {
        "RAW": payments,
        "EXACT_DEDUP": get_distinct_payment_versions(payments),
        "GOLDEN": winning_payments(payments, accounts),
    }
    metrics = struct(
        count("*").alias("rows"),
        count_if(is_valid_recovery()).alias("valid"),
        successful_recovery().alias("recovery"),
    )
    stage_metrics = side_by_side(
        [], *(df.agg(metrics.alias(stage)) for stage, df in stages.items())
    )

    def build_stage_row(stage: str) -> dict[str, object]:
        overstatement = money_difference(f"{stage}.recovery", "GOLDEN.recovery")
        return {
            "stage": stage,
            "payment_rows": col(f"{stage}.rows"),
            "valid_payments": col(f"{stage}.valid"),
            "successful_recovery": col(f"{stage}.recovery"),
            "overstatement": overstatement,
            "overstatement_pct": percent(overstatement, "GOLDEN.recovery"),
        }

    return explode_rows(stage_metrics, [], map(build_stage_row, stages))


def build_payment_lineage(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Label each raw payment row with its processing outcome (``fate``) and contribution to monthly recovery."""
    hot_keys = find_hot_keys(payments, ["payment_id"])
    golden_versions = winning_payments(
        payments, accounts, ["load_seq"]
    ).withColumnRenamed("load_seq", "golden_load_seq")
    lineage = with_first_occurrence(
        payments, business_columns("payments"), "load_seq", "first_load_seq"
    )
    lineage = salted_lookup_join(
        lineage,
        golden_versions,
        ["payment_id"],
        ["load_seq"],
        null_safe=True,
        hot=hot_keys,
    )
    outcome = (
        when(col("load_seq") != col("first_load_seq"), "EXACT_DUPLICATE")
        .when(col("load_seq") != col("golden_load_seq"), "SUPERSEDED")
        .when(~is_valid_recovery(), "NOT_RECOVERY")
        .when(col("event_at").isNull(), "UNDATED")
        .otherwise("COUNTED")
    )
    is_counted = col("fate") == "COUNTED"
    return lineage.withColumn("fate", outcome).select(
        "load_seq",
        "payment_id",
        "golden_load_seq",
        "fate",
        when(is_counted, month_of("event_at")).alias("month"),
        when(is_counted, col("amount"))
        .otherwise(0)
        .cast(MONEY)
        .alias("counted_amount"),
    )


def number_source_rows(rows: DataFrame, table: str) -> DataFrame:
    """Number rows in ``load_seq`` order and add the row number of each row's first occurrence."""
    columns = business_columns(table)
    numbered = with_row_number(
        rows.select("load_seq", *columns), ["load_seq"], "source_row_number"
    )
    return with_first_occurrence(
        numbered, columns, "source_row_number", "first_row_number"
    ).select(
        "load_seq",
        "source_row_number",
        "first_row_number",
        (col("first_row_number") < col("source_row_number")).alias(
            "exact_duplicate_flag"
        ),
    )


def exclusion_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every source row rejected as an exact duplicate."""
    return list_rejections(RawTables(spark, data_dir))


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how cleaning changed each table's row count and the recovered amount."""
    raw = RawTables(spark, data_dir)
    cleaned_tables = {
        "borrowers": raw["borrowers"].select("borrower_id").dropna().distinct(),
        "accounts": raw["accounts"],
        "agents": raw["agents"].select("agent_id").dropna().distinct(),
        "calls": call_events(raw["calls"]),
        "payments": winning_payments(raw["payments"], raw["accounts"]),
    }
    return compare_raw_with_golden(raw, cleaned_tables)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicate and conflicting payments overstate recovery."""
    raw = RawTables(spark, data_dir)
    return reconcile_payments(raw["payments"], raw["accounts"])


def recovery_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row-level lineage from raw payments to monthly recovery totals."""
    raw = RawTables(spark, data_dir)
    return build_payment_lineage(raw["payments"], raw["accounts"])


def source_row_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the rows of each source table, linking exact duplicates to their first occurrence."""
    raw = RawTables(spark, data_dir)
    builders = {
        table: partial(number_source_rows, raw[table], table) for table in LOADED_TABLES
    }
    return union_with_label("dataset", run_concurrently(spark, builders))

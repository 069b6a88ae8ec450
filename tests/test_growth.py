"""Scalability tests that bound shuffle and broadcast sizes. All ids and names are synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from duesight.jobs import dashboard
from duesight.jobs.investigation import main_findings
from duesight.operators.dedup import count_occurrences, count_occurrences_by_hash
from duesight.operators.selection import prefilter_by_keys
from duesight.plans.attribution.models import ATTRIBUTION_SCHEMA
from duesight.plans.experiments.guardrails import evaluate_pilot
from duesight.plans.golden.audit import count_rejections
from duesight.plans.golden.events import (
    canonical_calls,
    canonical_payments,
    with_utc_time,
)
from duesight.plans.metrics.activity import compare_vendors_and_campaigns
from duesight.policy import UNIT_COSTS
from duesight.sources.batches import KeyedTable
from duesight.sources.csv_files import read_source, save_csv
from duesight.sources.schemas import SCHEMAS
from duesight.sources.storage import empty_table, materialize
from duesight.sources.tables import RawTables
from duesight.streaming.calls import CallQualityMonitor
from duesight.streaming.payments import LatestTouchTracker
from tests.support import assert_same_rows, values, write_feeds
from tests.workload import measure_workload


def generate_feed(spark, table, num_rows, **expressions):
    """Generate a materialized feed from SQL expressions over the row number ``id``. Omitted business columns are null."""
    expressions = {"load_seq": "id", "ingestion_at": "'2026-01-01'", **expressions}
    columns = (
        f"CAST({expressions.get(name, 'NULL')} AS {dtype}) AS {name}"
        for name, dtype in SCHEMAS[table].items()
    )
    return materialize(spark.range(num_rows).selectExpr(*columns))


@pytest.mark.usefixtures("as_if_large")
def test_prefilter_stays_small_and_selective_with_millions_of_keys(spark):
    df = spark.range(1_999_000, 2_101_000)
    keys_df = spark.range(2_000_000)
    filtered_df = prefilter_by_keys(df, keys_df, ["id"])
    assert measure_workload(spark, lambda: filtered_df).largest_result_bytes < 6_000_000
    assert filtered_df.filter(col("id") < 2_000_000).count() == 1000
    assert filtered_df.count() < 12_000


@pytest.mark.usefixtures("as_if_large")
def test_batch_changes_use_single_broadcast(spark, configure, tmp_path, capsys):
    configure({"spark.sql.adaptive.enabled": "false"})
    table = KeyedTable(spark, str(tmp_path), {"id": "bigint", "version": "int"}, ["id"])
    table.upsert(spark.range(100).withColumn("version", lit(1)), 1)
    table.upsert(spark.range(2).withColumn("version", lit(2)), 2, spark.range(2, 3))
    table.upsert(spark.range(1, 4).withColumn("version", lit(3)), 3, spark.range(9, 10))
    changes = table.movements(3)
    changes.explain()
    assert capsys.readouterr().out.count("- BroadcastExchange") == 1
    assert values(changes) == [
        (1, 2, -1),
        (1, 3, 1),
        (2, 3, 1),
        (3, 1, -1),
        (3, 3, 1),
        (9, 1, -1),
    ]


@pytest.fixture(scope="module")
def mostly_plain(spark):
    """Build feeds with 5 MB of text per event table and a few duplicates, versions, nulls and borrower mismatches."""
    row_id = "if(id % 100 = 1, id - 1, id)"
    payload = f"concat(sha2(string({row_id}), 512), sha2(string(-{row_id}), 512))"
    key = "CASE WHEN id = 7 THEN NULL WHEN id % 100 IN (1, 2) THEN id - id % 100 ELSE id END"
    foreign_keys = {
        "account_id": f"{row_id} % 500",
        "borrower_id": f"nullif({row_id} % 500 + int(id % 100 = 3), 9)",
    }
    reference = f"nullif(if(id % 100 = 5, id - 1, {row_id}), 8)"
    return {
        "borrowers": generate_feed(spark, "borrowers", 500, borrower_id="id"),
        "accounts": generate_feed(
            spark, "accounts", 499, account_id="id", borrower_id="nullif(id, 11)"
        ),
        "calls": generate_feed(
            spark, "calls", 20_000, call_id=key, direction=payload, **foreign_keys
        ),
        "payments": generate_feed(
            spark,
            "payments",
            20_000,
            payment_id=key,
            payment_reference=reference,
            provider_id=payload,
            **foreign_keys,
        ),
    }


@pytest.mark.parametrize(
    "clean",
    [
        lambda raw: canonical_calls(raw["calls"], raw["accounts"]),
        lambda raw: canonical_payments(raw["payments"], raw["accounts"]),
        count_rejections,
        main_findings,
    ],
    ids=["calls", "payments", "rejections", "investigation"],
)
def test_cleaning_shuffles_full_rows_only_for_duplicate_keys(
    spark, configure, mostly_plain, clean
):
    expected = clean(mostly_plain).toArrow()
    results = []
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        measure_workload(
            spark, lambda: results.append(clean(mostly_plain).toArrow())
        ).shuffled_bytes
        < 3_000_000
    )
    assert_same_rows(results[0], expected)


@pytest.mark.parametrize("table", ["calls", "field_visits"])
def test_compressed_csv_is_smaller_and_preserves_values(
    spark, odd_dir, tmp_path, table
):
    df = RawTables(spark, odd_dir)[table]
    save_csv(df, str(tmp_path / "plain"))
    save_csv(df, str(tmp_path / "packed"), compressed=True)
    plain_size, compressed_size = (
        sum(p.stat().st_size for p in tmp_path.glob(f"{name}/part-*"))
        for name in ("plain", "packed")
    )
    assert compressed_size < plain_size / 2
    assert_same_rows(read_source(spark, str(tmp_path / "packed"), table), df)


def test_pilot_evaluation_does_not_shuffle_all_calls_per_criterion(
    spark, configure, tmp_path
):
    time_columns = {"event_at": "'2026-06-01'", "timezone": "'UTC'"}
    calls = generate_feed(
        spark, "calls", 100_000, call_id="id", account_id="id div 25", **time_columns
    )
    raw = {**RawTables(spark, write_feeds(tmp_path)), "calls": calls}
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    assert (
        measure_workload(spark, lambda: evaluate_pilot(raw)).shuffled_rows < 3 * 100_000
    )


def test_new_payments_join_only_touches_near_attribution_window(
    spark, configure, tmp_path
):
    def append_to_landing(table, num_rows, **expressions):
        generate_feed(spark, table, num_rows, **expressions).write.mode(
            "append"
        ).parquet(f"{tmp_path}/landing/{table}")

    masters = {"accounts": generate_feed(spark, "accounts", 100, account_id="id")}
    job = LatestTouchTracker(spark, f"{tmp_path}/landing", f"{tmp_path}/state", masters)
    date_expr = "date_add('2024-01-01', int(id div 100))"
    append_to_landing(
        "message_events",
        90_000,
        interaction_id="md5(string(id))",
        account_id="id % 100",
        event_at=date_expr,
    )
    for table in ("payments", "calls", "field_visits"):
        append_to_landing(table, 0)
    job.catch_up()
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    valid_payment = {"amount": "1", "payment_status": "'SUCCESS'"}
    append_to_landing(
        "payments",
        100,
        payment_id="id",
        account_id="id",
        event_at="date_add('2024-01-01', int(id * 9))",
        **valid_payment,
    )
    assert measure_workload(spark, job.catch_up).shuffled_rows < 30_000
    assert job.result().filter("touched_at = paid_at").count() == 100


@pytest.mark.usefixtures("as_if_large")
def test_hash_collisions_are_not_counted_as_duplicates(spark):
    df = spark.sql(
        "VALUES ('a', NULL), (NULL, 'a'), ('b', 'c'), ('b', 'c'), (NULL, NULL), ('d', 'e')"
    )
    assert_same_rows(
        count_occurrences_by_hash(df, df.columns), count_occurrences(df, df.columns)
    )


@pytest.mark.usefixtures("as_if_large")
def test_vendor_subtotals_do_not_expand_accounts_per_grouping_set(spark):
    keys = {
        "account_id": "nullif(id div 3, 0)",
        "vendor_id": "nullif(id % 2, 0)",
        "campaign_id": "id % 3",
    }
    calls = generate_feed(spark, "calls", 30_000, **keys)
    attributed = spark.sql(
        "SELECT 'CALL' AS channel, '1' AS vendor_id, '2' AS campaign_id, 5.00 AS amount"
    )
    actual = compare_vendors_and_campaigns(calls, attributed)
    assert measure_workload(spark, lambda: actual).widest_shuffle_rows <= 30_000
    expected = calls.cube("vendor_id", "campaign_id").agg(
        count("*"), count_distinct("account_id")
    )
    assert values(
        actual, "vendor_id", "campaign_id", "call_count", "accounts_called"
    ) == values(expected)


def test_dashboard_aggregates_call_counts_and_costs_in_one_pass(spark, tmp_path):
    calls = generate_feed(
        spark,
        "calls",
        1000,
        account_id="nullif(id, 0)",
        event_at="'2026-06-01'",
        timezone="'UTC'",
    )
    tables = {**RawTables(spark, write_feeds(tmp_path)), "calls": with_utc_time(calls)}
    activity = dashboard._aggregate_monthly_activity(
        tables, empty_table(spark, ATTRIBUTION_SCHEMA)
    )
    assert measure_workload(spark, lambda: activity).shuffled_rows == 1000
    assert values(activity.agg(F.sum("total_calls"), F.sum("cost"))) == [
        (1000, 999 * UNIT_COSTS["CALL"])
    ]


def test_quality_monitor_does_not_collect_large_master_table(spark, tmp_path):
    masters = {
        "accounts": generate_feed(
            spark, "accounts", 300_000, account_id="concat('AC', id)"
        ),
        "agents": generate_feed(spark, "agents", 5, agent_id="id"),
    }
    calls = generate_feed(
        spark, "calls", 10, account_id="concat('AC', id * 100000)", agent_id="id"
    )
    calls.write.parquet(f"{tmp_path}/landing/calls")
    job = CallQualityMonitor(spark, f"{tmp_path}/landing", f"{tmp_path}/state", masters)
    assert measure_workload(spark, job.catch_up).largest_result_bytes < 500_000
    assert values(job.result(), "row_count", "unknown_accounts", "unknown_agents") == [
        (10, 7, 5)
    ]

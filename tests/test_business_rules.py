"""Tests for error-prone business rules, using synthetic datasets small enough to verify by hand."""

import pytest

from duesight.plans.attribution.models import latest_touch_attribution, touch_paths
from duesight.plans.golden.audit import recovery_lineage
from duesight.plans.golden.entities import golden_agents, golden_borrowers
from duesight.plans.golden.events import golden_calls, golden_payments
from duesight.plans.portfolio.eligibility import eligible_portfolio
from duesight.plans.portfolio.makeup import portfolio_mix
from tests.support import at, make_call_row, paid, values, write_feeds


def test_latest_version_ignores_exact_duplicates_for_borrowers_but_not_agents(
    spark, tmp_path
):
    data_dir = write_feeds(
        tmp_path,
        borrowers=[
            {"borrower_id": "B", "name": name, "updated_at": "2026-01-01"}
            for name in "ABA"
        ],
        agents=[
            {"agent_id": "G", "agent_name": name, "updated_at": "2026-01-01"}
            for name in "ABA"
        ],
    )
    assert values(golden_borrowers(spark, data_dir), "name") == [("B",)]
    assert values(golden_agents(spark, data_dir), "agent_name") == [("A",)]


def test_undated_profile_ranks_last_and_does_not_fill_nulls(spark, tmp_path):
    rows = [
        {"borrower_id": "B", "updated_at": "2026-01-01"},
        {"borrower_id": "B", "phone": "1"},
        {"name": "no id"},
    ]
    golden = golden_borrowers(spark, write_feeds(tmp_path, borrowers=rows))
    assert values(
        golden, "phone", "borrower_profile_conflict_flag", "identity_conflict_flag"
    ) == [(None, False, True)]


def test_calls_drop_only_exact_duplicates_and_resolve_borrower_from_accounts(
    spark, tmp_path
):
    call = make_call_row(
        "C", "2026-03-01 02:00", timezone="Asia/Kolkata", borrower_id="dialled"
    )
    data_dir = write_feeds(
        tmp_path,
        accounts=[
            {"account_id": "A", "borrower_id": "owner"},
            {"account_id": "ownerless"},
        ],
        calls=[call, call, {**call, "account_id": "ownerless"}],
    )
    columns = (
        "load_seq",
        "call_id_rows",
        "borrower_id",
        "borrower_id_mismatch_flag",
        "event_at_utc",
    )
    assert values(golden_calls(spark, data_dir), *columns) == [
        (1, 2, "owner", True, at("2026-02-28 20:30")),
        (3, 2, "dialled", False, at("2026-02-28 20:30")),
    ]


def test_payment_dedup_prefers_completeness_to_recency_after_resolving_borrower(
    spark, tmp_path
):
    payments = [
        paid("complete", "2026-01-01", payment_reference="R"),
        paid("complete", "2026-02-01"),
        paid("resolved", "2026-01-01", borrower_id="B"),
        paid("resolved", "2026-02-01"),
    ]
    data_dir = write_feeds(
        tmp_path, accounts=[{"account_id": "A", "borrower_id": "B"}], payments=payments
    )
    assert values(golden_payments(spark, data_dir), "payment_id", "load_seq") == [
        ("complete", 1),
        ("resolved", 4),
    ]


def test_payment_reference_collision_is_flagged_only_across_accounts(spark, tmp_path):
    pairs = [
        ("shared", "A"),
        ("shared", "B"),
        ("own", "A"),
        ("own", "A"),
        (None, "A"),
        (None, "B"),
    ]
    payments = [
        paid(f"P{n}", None, payment_reference=ref, account_id=account)
        for n, (ref, account) in enumerate(pairs)
    ]
    golden = golden_payments(spark, write_feeds(tmp_path, payments=payments))
    assert values(golden.filter("payment_reference_collision_flag"), "payment_id") == [
        ("P0",),
        ("P1",),
    ]


def test_lineage_assigns_one_outcome_per_payment_row(spark, tmp_path):
    payments = [
        paid("P", "2026-02-01"),
        paid("P", "2026-02-01"),
        paid("P", "2026-01-01"),
        paid("zero", "2026-01-01", 0),
        paid("lower case", "2026-01-01", payment_status="success"),
        paid("undated", None),
    ]
    lineage = values(
        recovery_lineage(spark, write_feeds(tmp_path, payments=payments)),
        "load_seq",
        "fate",
    )
    assert [outcome for _, outcome in lineage] == [
        "COUNTED",
        "EXACT_DUPLICATE",
        "SUPERSEDED",
        *["NOT_RECOVERY"] * 2,
        "UNDATED",
    ]


def test_attribution_window_bounds_are_inclusive(spark, tmp_path):
    times = [
        "2026-02-28 23:59:59",
        "2026-03-01",
        "2026-03-31",
        "2026-03-31 00:00:00.000001",
    ]
    data_dir = write_feeds(
        tmp_path,
        calls=[make_call_row("C", "2026-03-01")],
        payments=[paid(time, time) for time in times],
    )
    channels = [
        channel
        for _, channel in values(
            latest_touch_attribution(spark, data_dir), "paid_at", "channel"
        )
    ]
    assert channels == ["NO_PRIOR_INTERACTION", "CALL", "CALL", "NO_PRIOR_INTERACTION"]


def test_latest_touch_does_not_forward_fill_agent_id(spark, tmp_path):
    data_dir = write_feeds(
        tmp_path,
        calls=[
            make_call_row("first", "2026-03-01", agent_id="G"),
            make_call_row("last", "2026-03-03"),
        ],
        message_events=[{"account_id": "A", "event_at": "2026-03-02", "channel": "SMS"}]
        * 2,
        payments=[paid("P", "2026-03-04")],
    )
    assert values(
        latest_touch_attribution(spark, data_dir), "interaction_id", "agent_id"
    ) == [("last", None)]
    assert values(touch_paths(spark, data_dir), "path", "touch_count") == [
        ("SMS>CALL", 3)
    ]


def test_account_is_ineligible_after_closing_month_until_reactivated(spark, tmp_path):
    changes = [("CLOSED", "2026-02-01 00:00"), ("ACTIVE", "2026-03-31 23:59")]
    data_dir = write_feeds(
        tmp_path,
        accounts=[
            {"account_id": "A", "opened_at": "2026-01-31"},
            {"account_id": "never opened"},
        ],
        account_status_history=[
            {"account_id": "A", "status": status, "event_at": time}
            for status, time in changes
        ],
        payments=[paid("first", "2025-12-01"), paid("last", "2026-04-01")],
    )
    assert [
        month.month for (month,) in values(eligible_portfolio(spark, data_dir), "month")
    ] == [1, 2, 4]


def test_shares_round_half_to_even(spark, tmp_path):
    segments = ["a"] + ["b"] * 3 + ["c"] * 796
    accounts = [
        {"account_id": str(i), "risk_segment": segment}
        for i, segment in enumerate(segments)
    ]
    shares = values(
        portfolio_mix(spark, write_feeds(tmp_path, accounts=accounts)),
        "segment",
        "share_pct",
    )
    assert shares == [("a", 0.12), ("b", 0.38), ("c", 99.5)]

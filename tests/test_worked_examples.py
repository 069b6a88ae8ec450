"""Test reports against hand-calculated results for a synthetic portfolio of four accounts.

T1 and T2 (treatment) get the new strategy on 1 May; C1 and C2 (control) do not. Each owes 1,000. T2 closes in May,
but the closure is not recorded until June. June has one failed payment. Both promises to pay are for 600.

| Account | April                        | May                                                        |
| T1      | pays 100                     | answered call, promise kept, pays 500, call complaint      |
| T2      |                              | busy call, letter complaint                                |
| C1      | answered call, then pays 200 | text message, then pays 300                                |
| C2      |                              | busy call, promise broken                                  |
"""

import pytest

from duesight.catalog import discover_commands
from tests.support import index_by_key, make_call_row, day, paid, values, write_feeds

APRIL = day("2026-04-01")
MAY = day("2026-05-01")
JUNE = day("2026-06-01")
ARMS = {"T1": "NEW", "T2": "NEW", "C1": "PREVIOUS", "C2": "PREVIOUS"}
PILOT = {
    "accounts": [
        {
            "account_id": account,
            "borrower_id": account[0],
            "opened_at": "2026-03-10",
            "outstanding_amount": 1000,
        }
        for account in ARMS
    ],
    "daily_targeting": [
        {"account_id": a, "target_date": "2026-05-02", "strategy": s}
        for a, s in ARMS.items()
    ],
}


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    def make_call(account, time, status):
        return make_call_row(
            f"{account} {time}",
            time,
            account_id=account,
            call_status=status,
            agent_id="G",
            vendor_id="V",
        )

    promise = {
        "created_at": "2026-05-03 10:05",
        "promised_date": "2026-05-10",
        "promised_amount": 600,
    }
    closure = {
        "account_id": "T2",
        "status": "CLOSED",
        "event_at": "2026-05-20",
        "recorded_at": "2026-06-05",
    }
    data_dir = write_feeds(
        tmp_path_factory.mktemp("worked"),
        **PILOT,
        borrowers=[
            {"borrower_id": "T", "state": "North"},
            {"borrower_id": "C", "state": "South"},
        ],
        agents=[{"agent_id": "G", "joined_at": "2026-01-31"}],
        agent_sessions=[
            {
                "agent_id": "G",
                "login_at": "2026-05-03 09:00:00",
                "logout_at": "2026-05-03 12:00:00",
            }
        ],
        account_status_history=[closure],
        calls=[
            make_call("C1", "2026-04-03", "ANSWERED"),
            make_call("T1", "2026-05-03 10:00", "ANSWERED"),
            make_call("T2", "2026-05-03 11:00", "BUSY"),
            make_call("C2", "2026-05-03 13:00", "BUSY"),
        ],
        call_attempts=[
            {"account_id": account, "event_at": "2026-05-03"}
            for account in ("T1", "T2", "C2")
        ],
        message_events=[
            {"account_id": "C1", "event_at": "2026-05-04", "channel": "SMS"}
        ],
        promises_to_pay=[
            {**promise, "account_id": "T1", "status": "KEPT"},
            {**promise, "account_id": "C2", "status": "BROKEN"},
        ],
        payments=[
            paid("1", "2026-04-05", 100, account_id="T1"),
            paid("2", "2026-04-05", 200, account_id="C1"),
            *[paid("3", "2026-05-05 10:00", 500, account_id="T1")] * 2,
            paid("4", "2026-05-05", 300, account_id="C1"),
            paid("5", "2026-06-05", payment_status="FAILED"),
        ],
        complaints=[
            *[{"account_id": "T1", "event_at": "2026-06-02 10:00", "channel": "CALL"}]
            * 2,
            {"account_id": "T2", "event_at": "2026-05-04", "channel": "LETTER"},
        ],
    )
    return lambda name: discover_commands()[name](spark, data_dir)


def test_dashboard_metrics_by_month_and_state(report):
    columns = (
        "month",
        "state",
        "eligible_accounts",
        "recovery",
        "attributed_recovery",
        "total_calls",
        "kept_ptps",
    )
    assert values(report("dashboard_from_golden"), *columns) == [
        (APRIL, "North", 2, 100, 0, 0, 0),
        (APRIL, "South", 2, 200, 200, 1, 0),
        (MAY, "North", 2, 500, 500, 2, 1),
        (MAY, "South", 2, 300, 300, 1, 0),
        (JUNE, "North", 1, 0, 0, 0, 0),
        (JUNE, "South", 2, 0, 0, 0, 0),
    ]


def test_covariate_balance(report):
    # Prior recovery is 100 and 0 (treatment) versus 200 and 0 (control), with sample variances of 5,000 and 20,000.
    balance = index_by_key(report("covariate_balance"), "covariate", "level")
    assert balance["prior_recovery", None]["smd_before"] == pytest.approx(
        -50 / 12_500**0.5
    )


def test_pilot_sample_size(report):
    # The controls recover 300 and 0: a mean of 150 and a variance of 45,000. With z = 1.959964 + 0.841621, an
    # uplift of 4.6% needs 2 * z**2 * 45,000 / 6.9**2 = 14,837.2 accounts per arm. With two accounts per arm, the
    # minimum detectable effect is z * 212.13 / 150.
    sample_sizes_df = report("pilot_sample_size").filter("scenario = 'Break-even'")
    actual = values(
        sample_sizes_df, "accounts_per_arm", "smallest_detectable_pct", "detectable"
    )
    assert actual == [(14_838, pytest.approx(396.2, abs=0.01), False)]


def test_complaints(report):
    rates_df = report("complaint_rate").filter(
        "period = 'POST' AND level IN ('ALL', 'VENDOR')"
    )
    assert values(
        rates_df,
        "level",
        "vendor_id",
        "touch_count",
        "complaint_count",
        "unlinked_complaints",
    ) == [
        ("ALL", None, 4, 2, 1),
        ("VENDOR", None, 1, 1, 1),
        ("VENDOR", "V", 3, 1, 0),
    ]


def test_flags_late_payment_rate_change_in_treatment_arm(spark, tmp_path):
    payments = [
        paid(
            f"{account} {date} {i}",
            date,
            account_id=account,
            ingestion_at="2026-09-01" if is_late else date,
        )
        for account in ARMS
        for date in ("2026-04-01", "2026-06-01")
        for i in range(20)
        for is_late in [i < (16 if ARMS[account] == "NEW" and date > "2026-05" else 2)]
    ]
    checks_df = discover_commands()["pilot_assumption_checks"](
        spark, write_feeds(tmp_path, **PILOT, payments=payments)
    )
    flagged = values(
        checks_df.filter("is_flagged"),
        "indicator",
        "treated_pre",
        "treated_post",
        "differential_change",
    )
    assert flagged == [("late_payments", 0.1, 0.8, pytest.approx(0.7))]

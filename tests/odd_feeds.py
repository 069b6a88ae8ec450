"""Small synthetic feeds for edge-case testing. Much of the text is intentionally malformed.

Values come from low-cardinality domains, so ties, duplicates, reused ids and nulls are common. Timestamps
fall on business-rule boundaries, one skewed account has a third of all events, and load order is
independent of ingestion time.
"""

import random
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

from duesight.sources.schemas import (
    LOADED_TABLES,
    MONEY,
    SCHEMAS,
    TIME,
    business_columns,
    id_column,
)
from tests.support import write_feeds

ROW_COUNTS = {
    "borrowers": 120,
    "accounts": 90,
    "agents": 50,
    "calls": 700,
    "payments": 600,
    "account_status_history": 200,
    "call_attempts": 500,
    "message_events": 300,
    "field_visits": 80,
    "promises_to_pay": 300,
    "agent_sessions": 150,
    "daily_targeting": 400,
    "complaints": 200,
}
EDGE_CASE_STRINGS = (
    *(
        "a",
        "A",
        " a",
        "a ",
        "",
        " ",
        "N/A",
        "null",
        "007",
        "7",
        "#x",
        "é",
        "é",
        "\U0001f600",
        "～",
    ),
    *(
        'say "hi", twice',
        '"',
        '""',
        "back\\slash\\",
        '\\"',
        "two\nlines",
        "two\r\nlines",
        "two\rlines",
        "\t",
    ),
)
MALFORMED_TIMESTAMPS = (
    *(
        "2026-02-30 09:00:00",
        "2026-03-01",
        "2026-03-01 24:00:00",
        "2026-3-1 09:00:00",
        "2026-03-01 09:00:00.5",
    ),
    *(
        "2026-03-01 09:00:00Z",
        "2026-03-01 09:00:00\n",
        "\t2026-03-01 09:00:00",
        "2026-03-01 09:00:60",
        "NULL",
        "",
    ),
)
ZONES = (
    "UTC",
    "UTC",
    "Asia/Kolkata",
    "Asia/Dubai",
    "America/New_York",
    "Australia/Sydney",
    "IST",
    "",
    "utc",
    "+05:30",
)
# Local times that are nonexistent or ambiguous in New York or Sydney because of DST.
DST_TRANSITION_TIMES = (
    "2026-03-08 02:30",
    "2026-11-01 01:30",
    "2026-04-05 02:30",
    "2026-10-04 02:00",
)
CHANNELS = {
    "message_events": ("SMS", "SMS", "WHATSAPP", "WHATSAPP", "EMAIL"),
    "complaints": ("CALL", "CALL", "SMS", "FIELD_VISIT", "LETTER", "call", None),
}
STATUSES = {
    "accounts": ("ACTIVE", "PAID", "CLOSED"),
    "agents": ("ACTIVE", "EXITED"),
    "account_status_history": (
        "ACTIVE",
        "ACTIVE",
        "DELINQUENT",
        "NPA",
        "PAID",
        "CLOSED",
        "WRITEOFF",
        "paid",
    ),
    "promises_to_pay": ("KEPT", "BROKEN", "OPEN", "CANCELLED", "kept"),
}


def write_edge_case_feeds(folder: Path, seed: int = 1) -> str:
    """Write all edge-case feeds to ``folder`` and return its path."""
    rng = random.Random(seed)
    return write_feeds(
        folder,
        **{table: _rows(rng, table, count) for table, count in ROW_COUNTS.items()},
    )


def _random_boundary_time(rng: random.Random) -> datetime:
    """Return a random timestamp biased towards month starts and attribution window boundaries."""
    offset = timedelta(
        days=rng.choice([0, 0, 0, 1, 7, 14, 30, rng.randrange(28)]),
        hours=rng.choice([0, 0, 0, 9, 18]),
    )
    return (
        datetime(2026, rng.randint(1, 9), 1)
        + offset
        + timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))
    )


def _build_column_generators(
    rng: random.Random, table: str
) -> dict[str, Callable[[], object]]:
    def one_of(choices: Sequence) -> Callable[[], object]:
        return lambda: rng.choice(choices)

    def id_generator(prefix: str, count: int) -> Callable[[], object]:
        return one_of([f"{prefix}{i}" for i in range(count)] + [""])

    def random_timestamp_string() -> str:
        valid = _random_boundary_time(rng).isoformat(
            sep=rng.choice("  T"), timespec="seconds"
        )
        return rng.choice(
            [valid, valid, valid, f"  {valid} ", rng.choice(MALFORMED_TIMESTAMPS)]
        )

    def random_event_time() -> object:
        return (
            rng.choice(DST_TRANSITION_TIMES)
            if table == "calls" and rng.random() < 0.1
            else _random_boundary_time(rng)
        )

    generators_by_type = {
        TIME: random_event_time,
        "date": lambda: _random_boundary_time(rng).date(),
        MONEY: one_of(
            [
                "0",
                "-5.50",
                "0.01",
                "100",
                "250.75",
                "99999.99",
                "100000",
                "123456789.12",
            ]
        ),
        "int": one_of([-1, 0, 30, 31, 90, 91, 999]),
    }
    generators_by_name = {
        "account_id": lambda: (
            "AC0"
            if rng.random() < 1 / 3
            else f"AC{rng.randrange(ROW_COUNTS['accounts'] + 5)}"
        ),
        "borrower_id": id_generator("BR", 45),
        "agent_id": id_generator("AG", 18),
        "call_id": id_generator("CL", 400),
        "payment_id": id_generator("PM", 350),
        "payment_reference": lambda: rng.choice(
            ["COUNTER", f"RF{rng.randrange(300)}", f"RF{rng.randrange(300)}"]
        ),
        "employee_code": id_generator("EC", 60),
        "phone": id_generator("contact-", 200),
        "email": id_generator("contact-", 200),
        "timezone": one_of(ZONES),
        "channel": one_of(CHANNELS.get(table, ())),
        "call_status": one_of(
            ["ANSWERED", "ANSWERED", "BUSY", "answered", "ANSWERED "]
        ),
        "payment_status": one_of(
            ["SUCCESS"] * 6 + ["FAILED", "REVERSED", "success", "SUCCESS "]
        ),
        "status": one_of(STATUSES.get(table, ())),
        "strategy": one_of(["NEW", "PREVIOUS", "PREVIOUS", "new"]),
        "risk_segment": one_of(["LOW"] * 6 + ["HIGH", "high"]),
        "loan_type": one_of(["AUTO"] * 5 + ["HOME"]),
        "state": one_of(["North"] * 5 + ["South"]),
        "team": id_generator("T", 2),
        "vendor_id": id_generator("V", 2),
        "campaign_id": id_generator("C", 2),
        "login_at": random_timestamp_string,
        "logout_at": random_timestamp_string,
    }
    return {
        column: generators_by_name.get(column)
        or generators_by_type.get(SCHEMAS[table][column])
        or one_of(EDGE_CASE_STRINGS)
        for column in business_columns(table)
    }


def _rows(rng: random.Random, table: str, count: int) -> list[dict[str, object]]:
    generators = _build_column_generators(rng, table)

    def generate_value(column: str) -> object:
        return (
            None
            if column != "channel" and rng.random() < 0.07
            else generators[column]()
        )

    rows: list[dict[str, object]] = []
    for _ in range(count):
        row_type = rng.choice(["new"] * 6 + ["copy", "variant"]) if rows else "new"
        row = (
            {column: generate_value(column) for column in generators}
            if row_type == "new"
            else dict(rng.choice(rows))
        )
        if row_type == "variant":
            changed_column = rng.choice(list(generators)[1:])
            row[changed_column] = generate_value(changed_column)
        rows.append(row)
    for i, (row, load_seq) in enumerate(
        zip(rows, rng.sample(range(-count, 10**12), count))
    ):
        if table == "accounts":
            row[id_column(table)] = f"AC{i}"
        if table in LOADED_TABLES:
            event_at = (
                row["event_at"]
                if isinstance(row.get("event_at"), datetime)
                else _random_boundary_time(rng)
            )
            row.update(
                load_seq=load_seq,
                ingestion_at=event_at
                + timedelta(days=rng.choice([-1, 0, 0, 1, 30, 31, 70])),
            )
    return rows

"""Schemas of the thirteen raw feeds and the five golden tables, as ordered ``column -> SQL type`` mappings.

Four feeds have two *load columns*, added at ingestion: ``load_seq``, the row's unique sequence number in its
source, and ``ingestion_at``. All others are *business columns*. A *duplicate* is a row that matches another in
every business column, and a table's *ID column* is its first business column.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]

TEXT = "string"
TIME = "timestamp_ntz"
MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"

LOAD_COLUMNS = ("load_seq", "ingestion_at")

SCHEMAS: dict[str, Schema] = {
    "borrowers": {
        "load_seq": "bigint",
        "borrower_id": TEXT,
        "name": TEXT,
        "phone": TEXT,
        "email": TEXT,
        "city": TEXT,
        "created_at": TIME,
        "updated_at": TIME,
        "state": TEXT,
        "ingestion_at": TIME,
    },
    "accounts": {
        "account_id": TEXT,
        "borrower_id": TEXT,
        "loan_type": TEXT,
        "principal_amount": MONEY,
        "outstanding_amount": MONEY,
        "dpd": "int",
        "risk_segment": TEXT,
        "status": TEXT,
        "opened_at": TIME,
        "timezone": TEXT,
        "schema_version": TEXT,
    },
    "agents": {
        "load_seq": "bigint",
        "agent_id": TEXT,
        "employee_code": TEXT,
        "agent_name": TEXT,
        "vendor_id": TEXT,
        "team": TEXT,
        "status": TEXT,
        "joined_at": TIME,
        "updated_at": TIME,
        "ingestion_at": TIME,
    },
    "calls": {
        "load_seq": "bigint",
        "call_id": TEXT,
        "account_id": TEXT,
        "borrower_id": TEXT,
        "event_at": TIME,
        "agent_id": TEXT,
        "campaign_id": TEXT,
        "direction": TEXT,
        "vendor_id": TEXT,
        "call_status": TEXT,
        "duration_sec": "int",
        "timezone": TEXT,
        "ingestion_at": TIME,
    },
    "payments": {
        "load_seq": "bigint",
        "payment_id": TEXT,
        "account_id": TEXT,
        "borrower_id": TEXT,
        "event_at": TIME,
        "payment_reference": TEXT,
        "amount": MONEY,
        "payment_status": TEXT,
        "payment_method": TEXT,
        "provider_id": TEXT,
        "ingestion_at": TIME,
    },
    "account_status_history": {
        "history_id": TEXT,
        "account_id": TEXT,
        "status": TEXT,
        "event_at": TIME,
        "recorded_at": TIME,
    },
    "call_attempts": {
        "attempt_id": TEXT,
        "account_id": TEXT,
        "event_at": TIME,
        "vendor_id": TEXT,
        "attempt_status": TEXT,
    },
    "message_events": {
        "interaction_id": TEXT,
        "account_id": TEXT,
        "event_at": TIME,
        "channel": TEXT,
        "campaign_id": TEXT,
        "vendor_id": TEXT,
    },
    "field_visits": {
        "interaction_id": TEXT,
        "account_id": TEXT,
        "agent_id": TEXT,
        "scheduled_at": TIME,
        "event_at": TIME,
        "outcome": TEXT,
        "notes": TEXT,
    },
    "promises_to_pay": {
        "ptp_id": TEXT,
        "account_id": TEXT,
        "agent_id": TEXT,
        "created_at": TIME,
        "promised_date": "date",
        "promised_amount": MONEY,
        "status": TEXT,
    },
    "agent_sessions": {
        "session_id": TEXT,
        "agent_id": TEXT,
        "login_at": TEXT,
        "logout_at": TEXT,
    },
    "daily_targeting": {
        "target_id": TEXT,
        "account_id": TEXT,
        "campaign_id": TEXT,
        "target_date": "date",
        "strategy": TEXT,
    },
    "complaints": {
        "complaint_id": TEXT,
        "account_id": TEXT,
        "event_at": TIME,
        "channel": TEXT,
        "agent_id": TEXT,
        "category": TEXT,
    },
}

# Feeds that have a golden table, and the subset of them that have load columns.
CORE_TABLES = ("borrowers", "accounts", "agents", "calls", "payments")
LOADED_TABLES = ("borrowers", "agents", "calls", "payments")


def business_columns(table: str) -> list[str]:
    """Return the column names of ``table``, excluding its load columns."""
    return [column for column in SCHEMAS[table] if column not in LOAD_COLUMNS]


def business_schema(table: str) -> Schema:
    """Return the schema of ``table``, excluding its load columns."""
    return {column: SCHEMAS[table][column] for column in business_columns(table)}


def id_column(table: str) -> str:
    """Return the name of the ID column of ``table``. Its values are not guaranteed to be unique."""
    return business_columns(table)[0]


def to_ddl(schema: Schema) -> str:
    """Convert ``schema`` to a DDL string for Spark readers."""
    return ", ".join(f"`{column}` {data_type}" for column, data_type in schema.items())


_BORROWER_RESOLUTION = {
    "raw_borrower_id": TEXT,
    "borrower_resolution_rule": TEXT,
    "borrower_id_mismatch_flag": "boolean",
    "account_missing_flag": "boolean",
}

GOLDEN_SCHEMAS: dict[str, Schema] = {
    "borrowers": {
        **business_schema("borrowers"),
        "borrower_profile_conflict_flag": "boolean",
        "identity_conflict_flag": "boolean",
        "profile_snapshot_rule": TEXT,
    },
    "accounts": {
        **business_schema("accounts"),
        "borrower_link_missing_flag": "boolean",
        "borrower_link_unresolved_flag": "boolean",
    },
    "agents": {
        **business_schema("agents"),
        "agent_profile_conflict_flag": "boolean",
        "employee_code_not_unique_global_flag": "boolean",
        "profile_snapshot_rule": TEXT,
    },
    "calls": {
        "load_seq": "bigint",
        **business_schema("calls"),
        "call_id_rows": "bigint",
        "call_accounts": "bigint",
        "call_times": "bigint",
        "call_agents": "bigint",
        "call_statuses": "bigint",
        "call_id_conflict_flag": "boolean",
        **_BORROWER_RESOLUTION,
        "event_timezone_present_flag": "boolean",
        "event_at_utc": TIME,
    },
    "payments": {
        **business_schema("payments"),
        "load_seq": "bigint",
        "payment_id_rows": "bigint",
        "payment_accounts": "bigint",
        "payment_times": "bigint",
        "payment_statuses": "bigint",
        "payment_id_conflict_flag": "boolean",
        **_BORROWER_RESOLUTION,
        "reference_row_count": "bigint",
        "reference_account_count": "bigint",
        "payment_reference_collision_flag": "boolean",
        "is_valid_recovery": "boolean",
        "event_at_utc": TIME,
    },
}

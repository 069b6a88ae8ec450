"""Shared definitions of the row-level business rules."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count, count_if

from duesight import policy
from duesight.functions import ColumnOrName, as_column
from duesight.functions.measures import coalesce_false


def is_valid_recovery() -> Column:
    """Check whether a payment counts as recovery: it succeeded and its amount is positive."""
    return coalesce_false((col("payment_status") == "SUCCESS") & (col("amount") > 0))


def is_answered() -> Column:
    """Check whether a call was answered and therefore counts as a contact."""
    return col("call_status") == "ANSWERED"


def call_counts() -> list[Column]:
    """Return the ``call_count`` and ``answered_calls`` aggregates used to compute the contact rate."""
    return [
        count("*").alias("call_count"),
        count_if(is_answered()).alias("answered_calls"),
    ]


def promise_counts() -> list[Column]:
    """Return the ``kept_ptps`` and ``broken_ptps`` aggregates, which count resolved promises to pay."""
    status = col("status")
    return [
        count_if(status == "KEPT").alias("kept_ptps"),
        count_if(status == "BROKEN").alias("broken_ptps"),
    ]


def resolved_promise_count() -> Column:
    """Return the denominator of the kept rate. Open and cancelled promises do not count as failures."""
    return col("kept_ptps") + col("broken_ptps")


def is_collectable(status: ColumnOrName) -> Column:
    """Check whether an account is open for collection: not paid, closed or written off."""
    return ~coalesce_false(as_column(status).isin(*policy.CLOSED_STATUSES))


def has_unresolved_borrower() -> Column:
    """Check whether a golden account's borrower is missing or unknown."""
    return col("borrower_link_missing_flag") | col("borrower_link_unresolved_flag")


def dpd_band() -> Column:
    """Return the zero-based days-past-due band, i.e. the number of band limits exceeded. Nulls propagate."""
    return sum((col("dpd") > limit).cast("int") for limit in policy.DPD_BAND_LIMITS)


def is_large_balance() -> Column:
    """Check whether the outstanding amount is at least ``policy.LARGE_BALANCE``. Nulls propagate."""
    return col("outstanding_amount") >= policy.LARGE_BALANCE

"""Cleaned event data shared by the pilot reports."""

from functools import cached_property

from pyspark.sql import DataFrame

from duesight.plans.attribution.models import build_attribution
from duesight.plans.attribution.timeline import get_deduplicated_touches
from duesight.plans.golden.events import call_events, valid_recoveries, winning_payments
from duesight.sources.storage import run_concurrently, materialize
from duesight.sources.tables import Tables


class PilotEvents:
    """Call, touch and payment DataFrames, built lazily from the raw feeds."""

    def __init__(self, raw: Tables):
        self.raw = raw

    @cached_property
    def calls(self) -> DataFrame:
        """Deduplicated call events."""
        return call_events(self.raw["calls"])

    @cached_property
    def touches(self) -> DataFrame:
        """Deduplicated touches with their account, timestamp, channel and vendor."""
        return get_deduplicated_touches(self.raw, self.calls).select(
            "account_id", "touched_at", "channel", "vendor_id"
        )

    @cached_property
    def winners(self) -> DataFrame:
        """The record retained for each payment after deduplication."""
        return winning_payments(self.raw["payments"], self.raw["accounts"])

    @cached_property
    def attributed(self) -> DataFrame:
        """Valid recoveries with the timestamp and agent of their latest touch."""
        attributed = build_attribution(
            self.raw, recoveries=valid_recoveries(self.winners)
        )
        return attributed.select(
            "payment_id", "account_id", "paid_at", "amount", "touched_at", "agent_id"
        )

    def store(self) -> None:
        """Materialize touches, deduplicated payments and attribution so that reports do not recompute them."""

        def materialize_touches() -> None:
            self.touches = materialize(self.touches)

        def materialize_payments() -> None:
            self.winners = materialize(self.winners)
            self.attributed = materialize(self.attributed)

        run_concurrently(
            self.raw["accounts"].sparkSession,
            {"touches": materialize_touches, "payments": materialize_payments},
        )

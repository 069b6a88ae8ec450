"""Streaming job that tracks each account's current status from events that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession

from duesight.plans.portfolio.status import current_status
from duesight.sources.batches import KeyedTable
from duesight.sources.schemas import TEXT, TIME
from duesight.streaming.job import StreamJob

STATUS_SCHEMA = {
    "account_id": TEXT,
    "status": TEXT,
    "status_since": TIME,
    "recorded_at": TIME,
    "is_collectable": "boolean",
}


class AccountStatusTracker(StreamJob):
    """Runs a streaming aggregation with one state row per account. Older events never overwrite newer ones."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, landing_dir: str, state_dir: str, **options: int
    ):
        super().__init__(spark, landing_dir, state_dir, **options)
        self.statuses = KeyedTable(
            spark, f"{state_dir}/current_status", STATUS_SCHEMA, ["account_id"]
        )

    def stream(self) -> DataFrame:
        return current_status(self.feed("account_status_history"))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.statuses.changes.has(batch_id):
            # Force evaluation on a replay too: the aggregation only commits its state once the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        self.statuses.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.statuses.read()

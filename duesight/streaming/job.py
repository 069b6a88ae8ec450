"""Shared file source, checkpointing and running-total logic for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, lit
from pyspark.sql.streaming import StreamingQuery

from duesight.functions.measures import total
from duesight.operators.reshape import union_by_name
from duesight.operators.skew import small_broadcasts
from duesight.sources.batches import KeyedTable
from duesight.sources.schemas import SCHEMAS, to_ddl
from duesight.sources.storage import scratch_scope


class StreamJob(ABC):
    """Base class for jobs that stream Parquet files from ``landing_dir/FEED`` and store state in ``state_dir``."""

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        state_dir: str,
        files_per_batch: int = 1000,
    ):
        self.spark = spark
        self.landing_dir = landing_dir
        self.state_dir = state_dir
        self.files_per_batch = files_per_batch

    def feed(self, table: str) -> DataFrame:
        """Read a feed as a streaming DataFrame with its declared schema."""
        reader = self.spark.readStream.schema(to_ddl(SCHEMAS[table])).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.parquet(f"{self.landing_dir}/{table}")

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to :meth:`process`."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint. Trigger every ``interval`` (e.g. "1 minute") or, if unset, stop once caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._process_and_release)
        )
        return (
            writer.option("checkpointLocation", f"{self.state_dir}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def _process_and_release(self, batch_df: DataFrame, batch_id: int) -> None:
        # Joins that start from a micro-batch are planned by the stream's cloned session, so configure both sessions.
        with scratch_scope(self.spark), small_broadcasts(self.spark), small_broadcasts(
            batch_df.sparkSession
        ):
            self.process(batch_df, batch_id)

    def catch_up(self) -> DataFrame:
        """Process all available input and return the :meth:`result`."""
        self.start().awaitTermination()
        return self.result()


def add_to_totals(table: KeyedTable, deltas: DataFrame, batch_id: int) -> None:
    """Add ``deltas`` to a table of running totals, upserting only the affected keys. Missing values count as zero."""
    sums = [
        total(name).cast(data_type).alias(name)
        for name, data_type in table.schema.items()
        if name not in table.keys
    ]
    combined_df = union_by_name(
        [table.read(before=batch_id), deltas.withColumn("changed", lit(True))]
    )
    table.upsert(
        combined_df.groupBy(*table.keys)
        .agg(*sums, bool_or("changed").alias("changed"))
        .filter("changed"),
        batch_id,
    )

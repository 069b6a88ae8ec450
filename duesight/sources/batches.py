"""Parquet tables written in numbered batches, for idempotent, restartable jobs.

Each batch is an immutable directory that becomes visible once Spark commits it with a ``_SUCCESS`` marker.
A job reads its state as it was *before* its own batch ID and writes under that ID, so a retry sees the same
input, completes missing writes and skips committed ones. Each table supports a single writer at a time.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from duesight.operators.dedup import top_row_per_key
from duesight.operators.selection import (
    anti_join,
    filter_by_key_range,
    prefilter_by_keys,
)
from duesight.operators.skew import join_on_keys
from duesight.sources.schemas import Schema, to_ddl
from duesight.sources.storage import empty_table, exists, glob


class BatchLog:
    """An append-only table stored as ``path/batch=N``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = glob(self.spark, f"{self.path}/batch=*/_SUCCESS")
        batch_ids = sorted(
            int(re.search(r"batch=(\d+)/_SUCCESS$", marker).group(1))
            for marker in markers
        )
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def next_batch(self) -> int:
        """Return the ID following the last committed batch, or 1 if there is none."""
        return max(self.batches(), default=0) + 1

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return exists(self.spark, f"{self.path}/batch={batch_id}/_SUCCESS")

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch unless it is already committed, and return its stored rows."""
        if not self.has(batch_id):
            writer = (
                df.select(*self.schema)
                .write.mode("overwrite")
                .partitionBy(*self.partition_by)
            )
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            ).parquet(f"{self.path}/batch={batch_id}")
        return self.read_batches([batch_id]).drop("batch")

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with an ID below ``before``."""
        return self.read_batches(self.batches(before)).drop("batch")

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, with each row's batch ID in the ``batch`` column."""
        schema = {**self.schema, "batch": "bigint"}
        if not batch_ids:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(to_ddl(schema)).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/batch={batch_id}" for batch_id in batch_ids)
        ).select(*schema)


class TieredLog:
    """An append-only streaming table with tiered compaction. Batch IDs are consecutive and start at 0.

    Every ``fan_in`` directories in a tier are compacted into one in the next tier, range-partitioned by ``order``.
    A read therefore needs only a few directories per tier, and a filter on those columns skips most of their files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        order: Sequence[str],
        fan_in: int = 8,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.order = order
        self.fan_in = fan_in

    def _tier(self, tier: int) -> BatchLog:
        return BatchLog(
            self.spark,
            f"{self.path}_tier{tier}" if tier else self.path,
            self.schema,
            self.order[:1],
        )

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and any compactions it triggers, skipping committed writes, and return the stored batch."""
        stored = self._tier(0).append(df.sortWithinPartitions(*self.order), batch_id)
        tier, batch_count = 0, batch_id + 1
        while batch_count % self.fan_in == 0:
            merged = self._tier(tier).read_batches(
                range(batch_count - self.fan_in, batch_count)
            )
            tier = tier + 1
            batch_count = batch_count // self.fan_in
            self._tier(tier).append(
                merged.repartitionByRange(*self.order).sortWithinPartitions(
                    *self.order
                ),
                batch_count - 1,
            )
        return stored

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID below ``before``, which are located without a directory listing."""
        if before is None:
            # Read the last batch from tier 0, since an interrupted job may not have finished its compactions.
            last_batch_ids = self._tier(0).batches()[-1:]
            return self.read(max(last_batch_ids, default=0)).union(
                self._tier(0).read_batches(last_batch_ids).drop("batch")
            )
        df, tier = empty_table(self.spark, self.schema), 0
        while before:
            df = df.union(
                self._tier(tier)
                .read_batches(range(before - before % self.fan_in, before))
                .drop("batch")
            )
            tier, before = tier + 1, before // self.fan_in
        return df


class KeyedTable:
    """A merge-on-read table with one row per key, where each batch stores only its inserts, updates and deletes.

    Reads apply later batches (the deltas) to the latest full snapshot, and only the deltas are deduplicated.
    A new snapshot is taken every ``snapshot_every`` batches, which keeps the deltas small.
    Files are sorted by key, so key range filters skip most of the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        snapshot_every: int = 20,
    ):
        self.schema = schema
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self.changes = BatchLog(
            spark, f"{path}/changes", {**schema, "deleted": "boolean"}
        )
        self.snapshots = BatchLog(spark, f"{path}/snapshots", schema)

    def upsert(
        self, df: DataFrame, batch_id: int, deleted_keys: DataFrame | None = None
    ) -> DataFrame:
        """Atomically upsert ``df`` and delete ``deleted_keys``, and return the upserted rows as stored.

        The deleted keys must not overlap with the keys in ``df``.
        """
        committed_ids = self.changes.batches()
        if (
            committed_ids
            and batch_id < committed_ids[-1]
            and batch_id not in committed_ids
        ):
            raise ValueError(
                f"Batch {batch_id} cannot be applied after batch {committed_ids[-1]} of {self.changes.path}"
            )
        changes = df.select(*self.schema).withColumn("deleted", lit(False))
        if deleted_keys is not None:
            tombstones = deleted_keys.select(*self.keys).withColumn(
                "deleted", lit(True)
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        stored = self.changes.append(changes.sortWithinPartitions(*self.keys), batch_id)
        if (
            sum(committed_id <= batch_id for committed_id in {*committed_ids, batch_id})
            % self.snapshot_every
            == 0
        ):
            self.snapshots.append(
                self.read(before=batch_id + 1).sortWithinPartitions(*self.keys),
                batch_id,
            )
        return self._live(stored)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or its state prior to batch ``before``."""
        base, deltas, latest_upserts = self._layers(before)
        return (
            base
            if deltas is None
            else anti_join(base, deltas, self.keys).unionByName(latest_upserts)
        )

    def _layers(
        self, before: int | None
    ) -> tuple[DataFrame, DataFrame | None, DataFrame | None]:
        """Return the base snapshot, all later deltas, and the latest delta row per key, excluding deleted keys.

        The last two are ``None`` if there are no batches after the base.
        """
        batch_ids = self.changes.batches(before)
        snapshot_ids = self.snapshots.batches(before)[-1:]
        if snapshot_ids:
            base = self.snapshots.read_batches(snapshot_ids).drop("batch")
            delta_ids = [
                batch_id for batch_id in batch_ids if batch_id > snapshot_ids[0]
            ]
        else:
            base = self._live(self.changes.read_batches(batch_ids[:1]))
            delta_ids = batch_ids[1:]
        if not delta_ids:
            return base, None, None
        deltas = latest_changes = self.changes.read_batches(delta_ids)
        if len(delta_ids) > 1:
            value_columns = [
                column for column in self.changes.schema if column not in self.keys
            ]
            latest_changes = top_row_per_key(
                deltas, self.keys, ["batch"], value_columns
            )
        return base, deltas, self._live(latest_changes)

    def movements(self, batch_id: int) -> DataFrame:
        """Return a batch's changelog: ``sign`` is 1 for rows it wrote and -1 for rows it replaced or deleted."""
        changes = self.changes.read_batches([batch_id])
        base, deltas, latest_upserts = self._layers(batch_id)
        # Keys are unique here, so there is no skew, and one prefilter on the batch's keys covers both joins.
        previous_rows = prefilter_by_keys(
            filter_by_key_range(base, changes, self.keys[0]), changes, self.keys
        )
        if deltas is not None:
            unchanged_rows = join_on_keys(
                previous_rows,
                deltas.select(*self.keys),
                self.keys,
                "left_anti",
                null_safe=True,
            )
            previous_rows = unchanged_rows.unionByName(
                prefilter_by_keys(latest_upserts, changes, self.keys)
            )
        retractions = join_on_keys(
            previous_rows,
            changes.select(*self.keys),
            self.keys,
            "left_semi",
            null_safe=True,
        )
        return (
            self._live(changes)
            .withColumn("sign", lit(1))
            .unionByName(retractions.withColumn("sign", lit(-1)))
        )

    def _live(self, changes: DataFrame) -> DataFrame:
        return changes.filter(~col("deleted")).select(*self.schema)

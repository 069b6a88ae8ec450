"""Collect shuffle write and result size metrics from an action's Spark jobs for scalability tests."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class WorkloadMetrics(NamedTuple):
    """Shuffle totals across all stages, plus the maximum shuffle row count and result size of any single stage."""

    shuffled_bytes: int
    shuffled_rows: int
    widest_shuffle_rows: int
    largest_result_bytes: int


def measure_workload(
    spark: SparkSession, action: Callable[[], object]
) -> WorkloadMetrics:
    """Run ``action``, force evaluation of any DataFrame it returns, and return metrics for the resulting stages."""
    sc = spark.sparkContext._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    if isinstance(result := action(), DataFrame):
        result.write.format("noop").mode("overwrite").save()
    sc.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, sc.dagScheduler().nextStageId())
    stages = [sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]
    row_counts = [stage.shuffleWriteRecords() for stage in stages]
    total_bytes = sum(stage.shuffleWriteBytes() for stage in stages)
    return WorkloadMetrics(
        total_bytes,
        sum(row_counts),
        max(row_counts),
        max(stage.resultSize() for stage in stages),
    )

"""Helpers for collecting Spark stage metrics in tests."""

from contextlib import contextmanager
from typing import NamedTuple


class StageMetrics(NamedTuple):
    read_rows: int
    shuffled_rows: int


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with metrics for the stages run in the block."""
    jvm_sc = spark.sparkContext._jsc.sc()
    stage_metrics = []
    start_marker_id = _run_marker_stage(spark)
    yield stage_metrics
    for stage_id in range(start_marker_id + 1, _run_marker_stage(spark)):
        stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
        if stage.numCompleteTasks():
            stage_metrics.append(
                StageMetrics(stage.inputRecords(), stage.shuffleWriteRecords())
            )


def _run_marker_stage(spark) -> int:
    """Run a single-stage job and return its stage ID once all pending listener events are processed."""
    sc = spark.sparkContext
    spark.range(1).collect()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    return max(tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds)

"""Simulate executor loss in a local Spark session."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait


def run_with_executor_loss(spark, action: Callable[[], list]) -> tuple[list, int]:
    """Run an action, simulating executor loss during each of its Spark jobs.

    Each loss discards all existing shuffle output and kills a running task. Returns the action's
    result and the number of tasks killed.
    """
    jvm_context = spark.sparkContext._jsc.sc()
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = jvm_context.env().mapOutputTracker()
    scheduler = jvm_context.taskScheduler()
    seen_job_ids, killed_task_count = set(), 0
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        while wait([future], timeout=0.02).not_done:
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - seen_job_ids:
                seen_job_ids |= new_job_ids
                map_output_tracker.removeOutputsOnExecutor(
                    jvm_context.env().executorId()
                )
                killed_task_count += jvm_context.killTaskAttempt(
                    scheduler.nextTaskId() - 1, False, "lost"
                )
        return future.result(), killed_task_count

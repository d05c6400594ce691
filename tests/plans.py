"""Helpers for inspecting Spark execution plans."""

import re
from uuid import uuid4


def get_executed_plan(df):
    """Execute the DataFrame and return its physical plan lines, excluding initial plans replaced by AQE."""
    df.collect()
    lines, initial_plan_depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if initial_plan_depth is None or depth < initial_plan_depth:
            initial_plan_depth = depth if "== Initial Plan ==" in line else None
            lines.append(re.sub(r"^\*\(\d+\) ", "", line[depth:]))
    return lines


def count_stages(spark, action):
    """Run an action and return the total number of stages across its jobs."""
    sc = spark.sparkContext
    job_group_id = str(uuid4())
    sc.setJobGroup(job_group_id, "counting stages")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    return sum(
        len(tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup(job_group_id)
    )

"""Properties: results do not depend on partitioning; counts agree across jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from careloom import jobs

JOBS = ["reliability_by_caregiver", "overtime_by_week", "duration_outliers",
        "overlapping_visits", "documentation_consistency", "agency_overtime"]


@pytest.mark.parametrize("name", JOBS)
def test_results_ignore_partition_count(spark, sf0001, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = sorted(getattr(jobs, name)(spark, sf0001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "29")
        many = sorted(getattr(jobs, name)(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many and len(few) > 0


def test_counts_agree_across_jobs(spark, sf0001):
    clocked = jobs.visit_base(spark, sf0001).filter(
        F.col("actual_mins").isNotNull()).count()
    segments = jobs.shift_overtime_segments(spark, sf0001).agg(F.sum("visits")).first()[0]
    assert segments == clocked
    completed = jobs.completed_visits(spark, sf0001).count()
    by_caregiver = jobs.reliability_by_caregiver(spark, sf0001).agg(F.sum("completed")).first()[0]
    assert by_caregiver == completed
    visits = jobs.agency_reliability(spark, sf0001).agg(F.sum("visits")).first()[0]
    assert visits == jobs.model_carevisit(spark, sf0001).count()
    counts = jobs.row_counts(spark, sf0001).first()
    assert counts.model_caregiver == counts.stage_caregivers
    assert counts.model_carevisit <= counts.stage_carelogs

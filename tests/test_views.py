"""Model tables and marts registered as views answer SQL like the DataFrame jobs."""

from __future__ import annotations

from careloom import jobs
from careloom.plans.caredata import CareData
from careloom.plans.views import MART_VIEWS, register_views


def test_views_answer_sql(spark, sf0001):
    data = CareData.from_folder(spark, sf0001)
    names = register_views(data.model)
    assert set(MART_VIEWS) <= set(names) and "model_carevisit" in names
    by_sql = spark.sql("""
        SELECT caregiver_id, count(*) AS weeks FROM mart_overtime_by_week
        GROUP BY caregiver_id""").collect()
    direct = jobs.overtime_by_week(spark, sf0001).groupBy("caregiver_id").count().collect()
    assert sorted((r.caregiver_id, r.weeks) for r in by_sql) == sorted(
        (r.caregiver_id, r["count"]) for r in direct)
    assert spark.sql("SELECT count(*) FROM mart_completed_visits").first()[0] == \
        jobs.completed_visits(spark, sf0001).count()

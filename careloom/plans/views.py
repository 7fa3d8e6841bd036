"""Name the model tables and marts as temporary views for ad-hoc SQL.

After :func:`register_views`, ``spark.sql("SELECT ... FROM mart_overtime_by_week")`` and
the like work in the session. The views are lazy: each query plans from the model it
was registered over, so Catalyst pushes filters and prunes columns through them. Publishing a
new model in the session moves the views on to it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.plans import marts as M
from careloom.plans.model import Model
from careloom.rules import DEFAULT_RULES, Rules

# Mart view names, as the reporting layer knows them.
MART_VIEWS = (
    "mart_visit_base", "mart_completed_visits", "mart_reliability_by_caregiver",
    "mart_duration_stats", "mart_duration_outliers", "mart_documentation_consistency",
    "mart_overtime_by_week",
)


def mart_frames(visits: DataFrame, rules: Rules = DEFAULT_RULES) -> dict[str, DataFrame]:
    return {
        "mart_visit_base": M.visit_base(visits),
        "mart_completed_visits": M.completed_visits(visits, rules),
        "mart_reliability_by_caregiver": M.reliability_by_caregiver(visits, rules),
        "mart_duration_stats": M.duration_stats(visits, rules),
        "mart_duration_outliers": M.duration_outliers(visits, rules),
        "mart_documentation_consistency": M.documentation_consistency(visits, rules),
        "mart_overtime_by_week": M.overtime_by_week(visits, rules),
        "mart_weekly_hours": M.weekly_hours_all_weeks(visits, rules),
        "mart_overlapping_visits": M.overlapping_visits(visits),
        "mart_visit_shift_labels": M.visit_shift_labels(visits, rules),
    }


def register_views(model: Model, rules: Rules = DEFAULT_RULES) -> list[str]:
    """Register every model table under its own name and every mart; returns the names."""
    names = []
    for name, frame in model.tables.items():
        frame.createOrReplaceTempView(name)
        names.append(name)
    for name, frame in mart_frames(model["model_carevisit"], rules).items():
        frame.createOrReplaceTempView(name)
        names.append(name)
    return names


def views_registered(spark: SparkSession) -> bool:
    """Whether :func:`register_views` has named the marts in this session."""
    return any(t.isTemporary and t.name == MART_VIEWS[0] for t in spark.catalog.listTables())


def view_counts(spark: SparkSession) -> DataFrame:
    """How many rows a query by name finds in each of the seven reporting views."""
    counts = [spark.table(name).agg(F.count("*").alias("row_count")).select(F.lit(name).alias("view_name"), "row_count")
              for name in MART_VIEWS]
    return reduce(DataFrame.unionByName, counts)

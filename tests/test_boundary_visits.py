"""Fourteen hand-made visits at the edges of every rule, with answers worked out by hand.

Times are January 2024, UTC; the 1st is a Monday. Caregiver A has ten visits, B four.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from careloom.plans import marts as M
from careloom.plans import reports as R
from careloom.schemas import MODEL_CAREVISIT_SCHEMA


def _t(text):
    if text is None:
        return None
    day, clock = text.split(" ")
    parts = [int(p) for p in clock.split(":")] + [0]
    return dt.datetime(2024, 1, int(day), parts[0], parts[1], parts[2])


# visit, caregiver, start, end, in, out, note characters
BOUNDARY = [
    ("v01", "A", "01 08:00", "01 12:00", "01 08:10", "01 12:10", 200),
    ("v02", "A", "02 08:00", "02 12:00", "02 08:10:01", "02 09:10:01", 199),
    ("v03", "A", "03 08:00", "03 12:00", "03 07:50", "03 07:55", None),
    ("v04", "A", "04 08:00", "04 12:00", "04 08:00", "04 08:04:59", 0),
    ("v05", "A", "05 08:00", "05 12:00", None, None, 300),
    ("v06", "A", "06 08:00", "06 12:00", "06 08:30", None, None),
    ("v07", "A", "07 08:00", "07 12:00", "07 09:00", "07 08:00", 250),
    ("v08", "A", "08 08:00", "08 08:00", "08 08:00", "08 08:00", 10),
    ("v09", "A", None, None, None, None, None),
    ("v10", "A", "09 18:00", "09 22:00", "09 18:00", "09 18:06", 400),
    ("v11", "B", "07 22:00", "09 14:00", "07 22:00", "09 14:00", None),
    ("v12", "B", "15 06:00", "15 22:00", "15 06:00", "15 22:00", None),
    ("v13", "B", "16 05:59", "18 01:59", "16 05:59", "18 01:59", None),
    ("v14", "B", "22 17:59", "25 06:00", "22 17:59", "25 06:00", None),
]


def visits_frame(spark, rows):
    data = [(v, cg, "ag1", "fr1", None, _t(s), _t(e), _t(i), _t(o), "mobile", "mobile",
             "Completed", False, chars) for v, cg, s, e, i, o, chars in rows]
    return spark.createDataFrame(data, MODEL_CAREVISIT_SCHEMA)


@pytest.fixture(scope="module")
def visits(spark):
    return visits_frame(spark, BOUNDARY)


def test_reliability(visits):
    got = {r["caregiver_id"]: r for r in M.reliability_by_caregiver(visits).collect()}
    a, b = got["A"], got["B"]
    assert (a.total_visits, a.completed, a.missed, a.late_arrivals, a.short_worked) == (10, 4, 1, 3, 4)
    assert a.reliability_issue_rate == pytest.approx(0.9)
    assert (b.total_visits, b.completed, b.missed, b.late_arrivals, b.short_worked) == (4, 4, 0, 0, 0)
    assert b.reliability_issue_rate == 0


def test_duration_stats_and_outliers(visits):
    stats = M.duration_stats(visits).first()
    assert stats.avg_mins == pytest.approx(316.5)
    assert stats.p50_mins == pytest.approx(150)
    assert stats.p90_mins == pytest.approx(744)
    assert M.duration_outliers(visits).count() == 0


def test_lower_fence_outlier(spark):
    rows = [(f"w{i:02d}", "C", "10 08:00", "10 10:00", "10 08:00", "10 09:40", None)
            for i in range(20)]
    rows.append(("w99", "C", "10 08:00", "10 10:00", "10 08:00", "10 08:01", None))
    out = M.duration_outliers(visits_frame(spark, rows)).collect()
    assert [r.carelog_id for r in out] == ["w99"]
    assert (out[0].q1, out[0].q3, out[0].iqr) == (100.0, 100.0, 0.0)


def test_documentation(visits):
    got = {r["caregiver_id"]: r for r in M.documentation_consistency(visits).collect()}
    a, b = got["A"], got["B"]
    assert (a.completed, a.detailed, a.median_chars) == (7, 3, 199.5)
    assert a.detailed_rate == pytest.approx(3 / 7)
    assert (b.completed, b.detailed, b.median_chars, b.detailed_rate) == (4, 0, None, 0)
    assert R.detailed_documenters(visits).count() == 0


def test_overtime_weeks(visits):
    weeks = sorted((r.caregiver_id, r.week_start, r.mins)
                   for r in M.overtime_by_week(visits).collect())
    assert weeks == [("B", dt.datetime(2024, 1, 15), 3600.0), ("B", dt.datetime(2024, 1, 22), 3601.0)]
    heavy = [(r.caregiver_id, r.week_start, r.hours) for r in R.heavy_overtime_weeks(visits).collect()]
    assert heavy == [("B", dt.datetime(2024, 1, 22), 60.0)]
    assert R.chronic_overtime(visits).count() == 0


def test_rankings_and_anomalies(visits):
    assert [(r.caregiver_id, r.completed) for r in R.top_performers(visits).collect()] == [
        ("A", 4), ("B", 4)]
    issues = R.reliability_issues(visits).collect()
    assert [(r.caregiver_id, r.issue_rate_pct) for r in issues] == [("A", 90.0)]
    assert sorted(r.carelog_id for r in R.clock_anomalies(visits).collect()) == ["v07", "v08"]


def test_shift_segments_cover_every_clocked_visit(visits):
    segments = R.shift_overtime_segments(visits)
    clocked = visits.filter(F.col("in_at").isNotNull() & F.col("out_at").isNotNull()).count()
    assert segments.agg(F.sum("visits")).first()[0] == clocked
    labels = {r.carelog_id: r for r in M.visit_shift_labels(visits).collect()}
    assert labels["v10"].shift_bucket == "evening"
    assert labels["v11"].shift_bucket == "night" and labels["v11"].is_weekend
    assert labels["v11"].is_overnight and not labels["v11"].in_ot_week
    assert labels["v12"].shift_bucket == "day" and labels["v12"].in_ot_week
    assert labels["v13"].shift_bucket == "night"
    assert labels["v14"].shift_bucket == "day"


def test_completed_counts_agree(visits):
    completed = M.completed_visits(visits).count()
    assert M.reliability_by_caregiver(visits).agg(F.sum("completed")).first()[0] == completed

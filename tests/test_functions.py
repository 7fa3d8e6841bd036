"""Cell cleaning, casts, exact rounding and zone-explicit time arithmetic."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction

from pyspark.sql import functions as F

from careloom.functions import cleaning as C
from careloom.functions import timecalc as TC


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_text_cleaning(spark):
    values = ["", "None", "none", "NULL", "  200001 ", "active ", None, "a  b", "\tx\n"]
    assert _one_col(spark, values, C.clean_text) == [
        None, None, "none", "NULL", "200001", "active", None, "a  b", "x"]


def test_booleans(spark):
    values = ["True", "FALSE", "1", "yes", "", " true ", "f", "no", None]
    assert _one_col(spark, values, C.clean_bool) == [
        True, False, None, None, None, True, None, None, None]


def test_counts_and_count_rejects(spark):
    values = ["12", "12.0", "1e2", "-3", "abc", "Infinity", "None", "N/A", "NaN", "NULL",
              "12.5", "3000000000", "0x10", " 7 ", "+5", "5.", "-1", "1e400"]
    assert _one_col(spark, values, C.count_value) == [
        12, 12, 100, -3, None, None, None, None, None, None,
        None, None, None, 7, 5, 5, -1, None]
    assert _one_col(spark, values, C.count_reject) == [
        False, False, False, False, False, False, False, False, False, False,
        True, True, False, False, False, False, False, False]


def test_dates(spark):
    values = ["2024-01-05", " 1996-05-26 ", "01/02/2024", "2024", "2024-02-30", "not-a-date",
              "", None, "2024-1-5"]
    assert _one_col(spark, values, C.date_value) == [
        dt.date(2024, 1, 5), dt.date(1996, 5, 26), None, None, None, None, None, None, None]
    assert _one_col(spark, values, C.date_reject) == [
        False, False, True, True, True, True, False, False, True]


def test_instants(spark):
    values = ["2024-01-03T08:00:00Z", "2024-01-03T08:10:01.250Z", "2024-01-03T08:00:00-05:00",
              "2024-01-03 08:00:00+00:00", "2024-01-03T09:00:00+01:00",
              "2024-02-30T09:00:00Z", "not-a-date", "12.5", "2024-01-03", "None"]
    got = _one_col(spark, values, C.instant_value)
    assert got[:5] == [dt.datetime(2024, 1, 3, 8), dt.datetime(2024, 1, 3, 8, 10, 1, 250000),
                       dt.datetime(2024, 1, 3, 13), dt.datetime(2024, 1, 3, 8),
                       dt.datetime(2024, 1, 3, 8)]
    assert got[5:] == [None] * 5
    assert _one_col(spark, values, C.instant_reject) == [False] * 5 + [True] * 4 + [False]


def _python_round(n: int, d: int, s: int) -> float:
    q = Fraction(abs(n), d) * 10 ** s
    whole = int(q)
    if q - whole >= Fraction(1, 2):
        whole += 1
    return (1 if n >= 0 else -1) * whole / 10 ** s


def test_week_start_weekday_and_hour(spark):
    ts = [dt.datetime(2024, 1, 1, 0, 0), dt.datetime(2024, 1, 7, 23, 59),
          dt.datetime(2024, 1, 8, 0, 0), dt.datetime(1969, 12, 31, 23, 0)]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp")
    rows = df.select(TC.utc_week_start("t"), TC.utc_iso_weekday("t"), TC.utc_hour("t")).collect()
    assert [r[0] for r in rows] == [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1),
                                    dt.datetime(2024, 1, 8), dt.datetime(1969, 12, 29)]
    assert [r[1] for r in rows] == [1, 7, 1, 3]
    assert [r[2] for r in rows] == [0, 23, 0, 23]


def test_elapsed_time_ignores_daylight_saving(spark):
    # 2024-03-10 00:00 to 04:00 in New York spans the spring-forward hour: 180 minutes.
    df = spark.createDataFrame(
        [("2024-03-10T00:00:00-05:00", "2024-03-10T04:00:00-04:00")], "a string, b string")
    mins = df.select(TC.elapsed_minutes(C.instant_value("a"), C.instant_value("b"))).first()[0]
    assert mins == 180.0


def test_week_start_in_zone(spark):
    # Monday 2024-01-08 01:00 UTC is still Sunday evening in New York.
    df = spark.createDataFrame([(dt.datetime(2024, 1, 8, 1, 0),),
                                (dt.datetime(2024, 1, 8, 6, 0),)], "t timestamp")
    rows = df.select(TC.week_start_in_zone("t", "America/New_York")).collect()
    assert [r[0] for r in rows] == [dt.datetime(2024, 1, 1, 5, 0), dt.datetime(2024, 1, 8, 5, 0)]
    utc = df.select(TC.week_start_in_zone("t", "UTC")).collect()
    assert [r[0] for r in utc] == [dt.datetime(2024, 1, 8), dt.datetime(2024, 1, 8)]

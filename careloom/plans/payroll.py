"""Payroll: daily timesheets, who pays for overtime, and edited clock times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careloom.functions import timecalc as TC
from careloom.operators.overlap import with_prior_end
from careloom.operators.running import with_prior_total
from careloom.plans import marts as M
from careloom.plans.stage import clean_lines, first_failing_seq
from careloom.rules import DEFAULT_RULES, Rules
from careloom.schemas import CARELOGS
from careloom.sources.exports import Export, scan_lines


def caregiver_timesheets(visits: DataFrame) -> DataFrame:
    """Per caregiver and UTC day: visits, clocked minutes, and minutes worked at least once.

    Takes visits whose clock-out is after their clock-in. A visit past midnight counts on each
    of its days. Time in which several visits overlap is worked once but clocked for each:
    only the part of a visit after the end of all earlier ones adds to ``worked_mins``.
    """
    day = F.lit(TC.MICROS_PER_DAY)
    clocked = visits.where("out_at > in_at").select("carelog_id", "caregiver_id", "in_at", "out_at")
    placed = with_prior_end(clocked, "caregiver_id", "in_at", "out_at", "carelog_id").select(
        "caregiver_id", TC.micros("in_at").alias("start"), TC.micros("out_at").alias("end"),
        TC.micros(F.greatest("in_at", "prior_end")).alias("new_from"))
    days = placed.withColumn("day", F.explode(F.sequence(F.floor(F.col("start") / day), F.floor((F.col("end") - 1) / day))))
    midnight = F.col("day") * day
    until = F.least(F.col("end"), midnight + day)
    return days.groupBy("caregiver_id", "day").agg(
        F.count("*").alias("visits"), F.sum(until - F.greatest(F.col("start"), midnight)).alias("clocked"),
        F.sum(F.greatest(until - F.greatest(F.col("new_from"), midnight), F.lit(0))).alias("worked")).select(
        "caregiver_id", F.date_from_unix_date(F.col("day").cast("int")).alias("work_date"), "visits",
        (F.col("clocked") / F.lit(M.MINUTE)).alias("clocked_mins"), (F.col("worked") / F.lit(M.MINUTE)).alias("worked_mins"))


def charged_visits(visits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Visits that change their caregiver week's overtime, with their share of it in microseconds.

    A week's visits are added up in order of clock-in. The visit that crosses the limit is charged
    for the part beyond it, and one with a negative duration takes overtime back.
    """
    limit = F.lit(rules.overtime_week_minutes * TC.MICROS_PER_MINUTE)
    timed = M.with_measures(visits).where("_actual_us IS NOT NULL").select(
        "carelog_id", "caregiver_id", "agency_id", "in_at", TC.utc_week_start("in_at").alias("week_start"), "_actual_us")
    summed = with_prior_total(timed, ["caregiver_id", "week_start"], "_actual_us", "in_at", "carelog_id")
    before, after = F.col("prior_total") - limit, F.col("prior_total") + F.col("_actual_us") - limit
    return summed.select("carelog_id", "caregiver_id", "agency_id", "week_start", (
        F.greatest(after, F.lit(0)) - F.greatest(before, F.lit(0))).alias("overtime_us")).where("overtime_us <> 0")


def overtime_charges(charged: DataFrame) -> DataFrame:
    """Overtime of :func:`charged_visits` by the agency that ran the visit (NULL is one group) and week."""
    return charged.groupBy("agency_id", "week_start").agg(
        F.count("*").alias("overtime_visits"), F.count_distinct("caregiver_id").alias("caregivers"),
        (F.sum("overtime_us") / F.lit(M.MINUTE)).alias("overtime_mins"))


def clock_edit_audit(exports: Sequence[Export]) -> DataFrame:
    """Lines that give a visit another clock-in or clock-out than its line before, in load order.

    Instants are compared, not their texts. Files whose load is refused are left out, so a
    visit's last edit holds its times in the stage.
    """
    lines = scan_lines(exports, CARELOGS, with_seq=True)
    typed = clean_lines(lines.where(F.col("_seq") < first_failing_seq(exports, CARELOGS)), CARELOGS).where("carelog_id IS NOT NULL")
    times = typed.select("source", "line_no", "_seq", "carelog_id", "caregiver_id", F.struct(
        F.col("clock_in_actual_datetime").alias("in"), F.col("clock_out_actual_datetime").alias("out")).alias("after"))
    before = F.lag("after").over(Window.partitionBy("carelog_id").orderBy("_seq", "line_no"))
    return times.withColumn("before", before).where("before IS NOT NULL AND NOT before <=> after").select(
        "source", "line_no", "carelog_id", "caregiver_id", F.col("before.in").alias("in_before"), F.col("before.out").alias("out_before"),
        F.col("after.in").alias("in_after"), F.col("after.out").alias("out_after"))

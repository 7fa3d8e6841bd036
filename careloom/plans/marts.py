"""Analytical views over the visit fact (``model_carevisit``).

Durations are computed and summed as integer microseconds (exact, order-independent)
and only turned into fractional minutes for output; thresholds compare microseconds.
Every per-caregiver measure is one ``groupBy(...).agg`` with partial aggregation, so a
caregiver holding a large share of all visits is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careloom.functions import timecalc as TC
from careloom.operators.overlap import with_prior_end
from careloom.operators.percentile import exact_percentiles
from careloom.rules import DEFAULT_RULES, Rules

MINUTE = float(TC.MICROS_PER_MINUTE)

VISIT_COLUMNS = (
    "carelog_id", "caregiver_id", "agency_id", "franchisor_id", "parent_id", "start_at",
    "end_at", "in_at", "out_at", "clock_in_method", "clock_out_method", "status_code",
    "is_split", "comment_chars",
)
VISIT_BASE_COLUMNS = VISIT_COLUMNS + ("actual_mins", "scheduled_mins", "late_by_mins")


# -- per-visit measures and predicates ----------------------------------------------------

def with_measures(visits: DataFrame) -> DataFrame:
    """Visits plus exact microsecond measures and the three minute columns."""
    actual = TC.elapsed_micros("in_at", "out_at")
    scheduled = TC.elapsed_micros("start_at", "end_at")
    late = F.coalesce(F.greatest(F.lit(0), TC.elapsed_micros("start_at", "in_at")), F.lit(0))
    return (visits.withColumns({"_actual_us": actual, "_scheduled_us": scheduled,
                                "_late_us": late})
            .withColumns({"actual_mins": F.col("_actual_us") / F.lit(MINUTE),
                          "scheduled_mins": F.col("_scheduled_us") / F.lit(MINUTE),
                          "late_by_mins": F.col("_late_us") / F.lit(MINUTE)}))


def visit_base(visits: DataFrame) -> DataFrame:
    """Every visit with its actual, scheduled and late minutes."""
    return with_measures(visits).select(*VISIT_BASE_COLUMNS)


def is_clocked() -> Column:
    return F.col("in_at").isNotNull() & F.col("out_at").isNotNull()


def is_completed(rules: Rules = DEFAULT_RULES) -> Column:
    return (is_clocked() & (F.col("out_at") > F.col("in_at"))
            & (F.col("_actual_us") >= F.lit(rules.completed_min_minutes * TC.MICROS_PER_MINUTE)))


def is_missed() -> Column:
    return F.col("in_at").isNull() & F.col("out_at").isNull() & F.col("start_at").isNotNull()


def is_late(rules: Rules = DEFAULT_RULES) -> Column:
    return F.col("_late_us") > F.lit(rules.late_after_minutes * TC.MICROS_PER_MINUTE)


def is_short(rules: Rules = DEFAULT_RULES) -> Column:
    sched = F.col("_scheduled_us")
    return (is_clocked() & sched.isNotNull() & (sched != 0)
            & (F.col("_actual_us") * F.lit(rules.short_share_denominator)
               < sched * F.lit(rules.short_share_numerator)))


def completed_visits(visits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Clocked visits with clock-out after clock-in and at least five minutes worked."""
    return with_measures(visits).filter(is_completed(rules)).select(*VISIT_BASE_COLUMNS)


# -- reliability --------------------------------------------------------------------------

def _reliability_aggs(rules: Rules) -> list[Column]:
    return [F.count("*").alias("total_visits"),
            F.count_if(is_completed(rules)).alias("completed"),
            F.count_if(is_missed()).alias("missed"),
            F.count_if(is_late(rules)).alias("late_arrivals"),
            F.count_if(is_short(rules)).alias("short_worked")]


def issue_rate(total: str, rules: Rules = DEFAULT_RULES) -> Column:
    issues = (F.col("missed") * F.lit(rules.missed_weight) + F.col("late_arrivals")
              + F.col("short_worked"))
    return F.when(F.col(total) > 0, issues / F.col(total))


def reliability_by_caregiver(visits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per caregiver: total, completed, missed, late and short visits, issue rate."""
    agg = with_measures(visits).groupBy("caregiver_id").agg(*_reliability_aggs(rules))
    return agg.select("caregiver_id", "total_visits", "completed", "missed", "late_arrivals",
                      "short_worked", issue_rate("total_visits", rules).alias(
                          "reliability_issue_rate"))


def agency_reliability(visits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Reliability counts per agency that ran the visit (NULL agency is one group)."""
    agg = (with_measures(visits).groupBy("agency_id")
           .agg(*_reliability_aggs(rules), F.count_distinct("caregiver_id").alias("caregivers")))
    return agg.select("agency_id", F.col("total_visits").alias("visits"), "caregivers",
                      "completed", "missed", "late_arrivals", "short_worked",
                      issue_rate("total_visits", rules).alias("issue_rate"))


# -- durations ----------------------------------------------------------------------------

def _band(rules: Rules) -> Column:
    us = F.col("_actual_us")
    return us.between(rules.duration_band_low_minutes * TC.MICROS_PER_MINUTE,
                      rules.duration_band_high_minutes * TC.MICROS_PER_MINUTE)


def duration_stats(visits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Mean, exact median and 90th percentile of durations in the 6-960 minute band.

    Always one row; all NULL when no duration qualifies.
    """
    band = with_measures(visits).filter(_band(rules)).select("_actual_us")
    result = exact_percentiles(band, "_actual_us", [0.5, 0.9])
    p50, p90 = result.values
    return result.frame.agg(
        (F.sum(F.col("v").cast("decimal(38,0)")).cast("double")
         / F.count("*") / F.lit(MINUTE)).alias("avg_mins")
    ).select("avg_mins",
             F.lit(None if p50 is None else p50 / MINUTE).cast("double").alias("p50_mins"),
             F.lit(None if p90 is None else p90 / MINUTE).cast("double").alias("p90_mins"))


def duration_stats_approx(visits: DataFrame, rules: Rules = DEFAULT_RULES,
                          accuracy: int = 10000) -> DataFrame:
    """As :func:`duration_stats`, percentiles from a mergeable sketch (rank error 1/accuracy)."""
    band = with_measures(visits).filter(_band(rules))
    q = F.percentile_approx("_actual_us", [0.5, 0.9], accuracy)
    return band.agg(
        (F.sum(F.col("_actual_us").cast("decimal(38,0)")).cast("double")
         / F.count("*") / F.lit(MINUTE)).alias("avg_mins"),
        q.alias("q"),
    ).select("avg_mins", (F.col("q")[0] / F.lit(MINUTE)).alias("p50_mins"),
             (F.col("q")[1] / F.lit(MINUTE)).alias("p90_mins"))


def _outliers_from_bounds(measured: DataFrame, q1: float | Column, q3: float | Column,
                          rules: Rules) -> DataFrame:
    q1c = q1 if isinstance(q1, Column) else F.lit(q1)
    q3c = q3 if isinstance(q3, Column) else F.lit(q3)
    iqr = q3c - q1c
    spread = F.lit(rules.outlier_spread)
    mins = F.col("actual_mins")
    return (measured.filter((mins < q1c - spread * iqr) | (mins > q3c + spread * iqr))
            .select("carelog_id", "caregiver_id", "actual_mins",
                    q1c.cast("double").alias("q1"), q3c.cast("double").alias("q3"),
                    iqr.cast("double").alias("iqr"))
            .orderBy("actual_mins", "carelog_id"))


def duration_outliers(visits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Positive durations beyond 1.5 spreads outside the exact 10th and 90th percentiles."""
    measured = with_measures(visits).filter(F.col("_actual_us") > 0)
    result = exact_percentiles(
        measured.select("_actual_us"), "_actual_us",
        [rules.outlier_low_percentile, rules.outlier_high_percentile])
    p_lo, p_hi = result.values
    if result.n == 0:
        return _outliers_from_bounds(measured.limit(0), F.lit(None).cast("double"),
                                     F.lit(None).cast("double"), rules)
    return _outliers_from_bounds(measured, p_lo / MINUTE, p_hi / MINUTE, rules)


def duration_outliers_approx(visits: DataFrame, rules: Rules = DEFAULT_RULES,
                             accuracy: int = 10000) -> DataFrame:
    """As :func:`duration_outliers`, with fences from a sketch (rank error 1/accuracy)."""
    measured = with_measures(visits).filter(F.col("_actual_us") > 0)
    q = measured.select(F.percentile_approx(
        "_actual_us", [rules.outlier_low_percentile, rules.outlier_high_percentile],
        accuracy).alias("q"))
    q1 = (q.select(F.col("q")[0]).scalar()) / F.lit(MINUTE)
    q3 = (q.select(F.col("q")[1]).scalar()) / F.lit(MINUTE)
    return _outliers_from_bounds(measured, q1, q3, rules)


# -- documentation ------------------------------------------------------------------------

def documentation_consistency(visits: DataFrame, rules: Rules = DEFAULT_RULES,
                              approx_accuracy: int | None = None,
                              key: str = "caregiver_id") -> DataFrame:
    """Per caregiver, or other `key`: clocked visits, detailed notes, median note length, detailed rate.

    The exact median is Spark's ``percentile`` aggregate, whose buffer per caregiver is
    a map from note length to count: bounded by the distinct lengths, not the visits,
    and combined map-side. With `approx_accuracy` a mergeable sketch is used instead.
    """
    clocked = is_clocked()
    chars = F.when(clocked, F.col("comment_chars"))
    median = (F.percentile(chars, 0.5) if approx_accuracy is None
              else F.percentile_approx(chars, 0.5, approx_accuracy).cast("double"))
    agg = visits.groupBy(key).agg(
        F.count_if(clocked).alias("completed"),
        F.count_if(clocked & (F.col("comment_chars") >= rules.detailed_min_chars)).alias("detailed"),
        median.alias("median_chars"))
    return agg.select(key, "completed", "detailed",
                      F.col("median_chars").cast("double").alias("median_chars"),
                      F.when(F.col("completed") > 0,
                             F.col("detailed") / F.col("completed")).alias("detailed_rate"))


def agency_documentation(visits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Documentation measures per agency that ran the visit (NULL agency is one group)."""
    return documentation_consistency(visits, rules, key="agency_id")


# -- weekly hours and overtime ------------------------------------------------------------

def weekly_totals(visits: DataFrame, rules: Rules = DEFAULT_RULES, zone: str = "UTC") -> DataFrame:
    """Per caregiver and week of clock-in: summed clocked microseconds (internal)."""
    measured = with_measures(visits).filter(F.col("_actual_us").isNotNull())
    return (measured.groupBy("caregiver_id",
                             TC.week_start_in_zone("in_at", zone).alias("week_start"))
            .agg(F.sum("_actual_us").alias("_week_us")))


def weekly_hours_all_weeks(visits: DataFrame, rules: Rules = DEFAULT_RULES,
                           zone: str = "UTC") -> DataFrame:
    """Every worked caregiver week: minutes, overtime flag and minutes beyond 40 hours."""
    limit = F.lit(rules.overtime_week_minutes * TC.MICROS_PER_MINUTE)
    weeks = weekly_totals(visits, rules, zone)
    return weeks.select(
        "caregiver_id", "week_start",
        (F.col("_week_us") / F.lit(MINUTE)).alias("mins"),
        (F.col("_week_us") > limit).alias("is_overtime"),
        (F.greatest(F.col("_week_us") - limit, F.lit(0)) / F.lit(MINUTE)).alias("excess_mins"))


def overtime_by_week(visits: DataFrame, rules: Rules = DEFAULT_RULES,
                     zone: str = "UTC") -> DataFrame:
    """Caregiver weeks with more than 40 clocked hours (``is_overtime`` always true)."""
    limit = F.lit(rules.overtime_week_minutes * TC.MICROS_PER_MINUTE)
    weeks = weekly_totals(visits, rules, zone).filter(F.col("_week_us") > limit)
    return weeks.select("caregiver_id", "week_start",
                        (F.col("_week_us") / F.lit(MINUTE)).alias("mins"),
                        F.lit(True).alias("is_overtime"))


def overtime_weeks_exact(visits: DataFrame, rules: Rules = DEFAULT_RULES,
                         zone: str = "UTC") -> DataFrame:
    """Overtime weeks keeping the exact microsecond sum ``_week_us`` for rounding."""
    limit = F.lit(rules.overtime_week_minutes * TC.MICROS_PER_MINUTE)
    return weekly_totals(visits, rules, zone).filter(F.col("_week_us") > limit)


def caregiver_week_gaps(visits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per caregiver and week of scheduled start: scheduled against clocked minutes.

    ``scheduled_mins`` sums the schedules (end minus start) of the week's visits,
    ``clocked_mins`` the actual minutes of its clocked visits, and ``gap_mins`` is their
    difference, telling under-scheduling from missed work. Sums are exact microseconds.
    """
    measured = with_measures(visits).filter(F.col("start_at").isNotNull())
    agg = measured.groupBy("caregiver_id", TC.utc_week_start("start_at").alias("week_start")).agg(
        F.count("*").alias("visits"),
        F.count_if(is_missed()).alias("missed"),
        F.sum(F.col("_scheduled_us")).alias("_sched_us"),
        F.sum(F.col("_actual_us")).alias("_clocked_us"))
    minute = F.lit(MINUTE)
    return agg.select(
        "caregiver_id", "week_start", "visits", "missed",
        (F.coalesce(F.col("_sched_us"), F.lit(0)) / minute).alias("scheduled_mins"),
        (F.coalesce(F.col("_clocked_us"), F.lit(0)) / minute).alias("clocked_mins"),
        ((F.coalesce(F.col("_sched_us"), F.lit(0)) - F.coalesce(F.col("_clocked_us"), F.lit(0)))
         / minute).alias("gap_mins"))


# -- overlaps and shift labels ------------------------------------------------------------

def overlapping_visits(visits: DataFrame) -> DataFrame:
    """Visits starting before an earlier visit of the same caregiver has ended."""
    positive = visits.filter(is_clocked() & (F.col("out_at") > F.col("in_at"))).select(
        "carelog_id", "caregiver_id", "in_at", "out_at")
    scanned = with_prior_end(positive, "caregiver_id", "in_at", "out_at", "carelog_id")
    return (scanned.filter(F.col("in_at") < F.col("prior_end"))
            .select("carelog_id", "caregiver_id", "in_at", "out_at",
                    F.col("prior_end").alias("prior_out_at")))


def shift_bucket(rules: Rules = DEFAULT_RULES) -> Column:
    hour = TC.utc_hour("in_at")
    return (F.when(hour.between(rules.day_start_hour, rules.evening_start_hour - 1), "day")
            .when(hour.between(rules.evening_start_hour, rules.night_start_hour - 1), "evening")
            .otherwise("night"))


def shift_labels_exact(visits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Shift labels of clocked visits, keeping the exact duration ``_actual_us``.

    Overtime weeks are an aggregate of the same visits; they are joined back on
    (caregiver, week). The join input is one row per overtime week, and adaptive
    execution broadcasts it when its measured size is small or splits skewed keys.
    """
    measured = with_measures(visits).filter(F.col("_actual_us").isNotNull())
    labelled = measured.select(
        "carelog_id", "caregiver_id",
        TC.utc_week_start("in_at").alias("week_start"),
        shift_bucket(rules).alias("shift_bucket"),
        TC.utc_iso_weekday("in_at").isin(6, 7).alias("is_weekend"),
        (TC.utc_day_number("out_at") > TC.utc_day_number("in_at")).alias("is_overnight"),
        F.coalesce(F.col("is_split"), F.lit(False)).alias("is_split"),
        "actual_mins", "_actual_us")
    ot_weeks = overtime_weeks_exact(visits, rules).select(
        "caregiver_id", "week_start", F.lit(True).alias("_ot"))
    joined = labelled.join(ot_weeks, ["caregiver_id", "week_start"], "left")
    return joined.withColumn("in_ot_week", F.coalesce(F.col("_ot"), F.lit(False))).drop("_ot")


def visit_shift_labels(visits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each clocked visit labelled by shift, weekend, overnight and overtime week."""
    return shift_labels_exact(visits, rules).select(
        "carelog_id", "caregiver_id", "week_start", "shift_bucket", "is_weekend",
        "is_overnight", "in_ot_week", "is_split", "actual_mins")

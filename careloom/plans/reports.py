"""The ten business reports, their all-weeks variants and the caregiver scorecard.

Each report is a small DataFrame over the marts. Ratios that are printed rounded are
rounded exactly (see :mod:`careloom.functions.rounding`); rankings break ties by
``caregiver_id`` so top-k cuts are deterministic.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careloom.functions import timecalc as TC
from careloom.functions.rounding import round_ratio
from careloom.plans import marts as M
from careloom.rules import DEFAULT_RULES, Rules

HOUR = TC.MICROS_PER_HOUR
MINUTE = TC.MICROS_PER_MINUTE


def top_performers(visits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The caregivers with the most completed visits (top 20)."""
    completed = M.with_measures(visits).filter(M.is_completed(rules))
    return (completed.groupBy("caregiver_id").agg(F.count("*").alias("completed"))
            .orderBy(F.col("completed").desc(), F.col("caregiver_id").asc())
            .limit(rules.top_k))


def reliability_issues(visits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Caregivers with at least ten visits and the highest issue rate (top 20)."""
    rel = M.reliability_by_caregiver(visits, rules).filter(
        F.col("total_visits") >= rules.reliability_min_visits)
    issues = (F.col("missed") * F.lit(rules.missed_weight) + F.col("late_arrivals")
              + F.col("short_worked"))
    return (rel.orderBy(F.col("reliability_issue_rate").desc(), F.col("caregiver_id").asc())
            .limit(rules.top_k)
            .select("caregiver_id", "total_visits", "missed", "late_arrivals", "short_worked",
                    round_ratio(issues * F.lit(100), F.col("total_visits"), 1).alias(
                        "issue_rate_pct"),
                    "reliability_issue_rate")
            .orderBy(F.col("reliability_issue_rate").desc(), F.col("caregiver_id").asc())
            .drop("reliability_issue_rate"))


def detailed_documenters(visits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Caregivers with at least ten clocked visits and detailed notes on 70% or more."""
    doc = M.documentation_consistency(visits, rules)
    # detailed / completed >= rate, compared exactly in integers (rate as a fraction).
    num, den = _fraction(rules.detailed_min_rate)
    keep = ((F.col("completed") >= rules.detailed_min_completed)
            & (F.col("detailed") * F.lit(den) >= F.col("completed") * F.lit(num)))
    return (doc.filter(keep)
            .select("caregiver_id", "completed", "detailed",
                    round_ratio(F.col("detailed") * F.lit(100), F.col("completed"), 1).alias(
                        "detailed_pct"),
                    "median_chars")
            .orderBy(F.col("detailed_pct").desc(), F.col("median_chars").desc_nulls_last(),
                     F.col("caregiver_id").asc()))


def _fraction(x: float) -> tuple[int, int]:
    from fractions import Fraction
    f = Fraction(str(x))
    return f.numerator, f.denominator


def clock_anomalies(visits: DataFrame) -> DataFrame:
    """Clocked visits whose clock-out is not after their clock-in."""
    return (visits.filter(M.is_clocked() & (F.col("out_at") <= F.col("in_at")))
            .select("carelog_id", "caregiver_id", "in_at", "out_at"))


def heavy_overtime_weeks(visits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Caregiver weeks above 60 clocked hours, hours to one decimal."""
    weeks = M.overtime_weeks_exact(visits, rules).filter(
        F.col("_week_us") > F.lit(rules.heavy_week_minutes * MINUTE))
    return (weeks.select("caregiver_id", "week_start",
                         round_ratio(F.col("_week_us"), F.lit(HOUR), 1).alias("hours"))
            .orderBy(F.col("week_start").desc(), F.col("hours").desc(),
                     F.col("caregiver_id").asc()))


def chronic_overtime(visits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The caregivers with the most overtime weeks, among those with at least four."""
    weeks = M.overtime_by_week(visits, rules)
    per = (weeks.groupBy("caregiver_id")
           .agg(F.count("*").alias("weeks_observed"),
                F.count_if(F.col("is_overtime")).alias("weeks_overtime"))
           .filter(F.col("weeks_observed") >= rules.chronic_min_weeks))
    return _rank_overtime(per, rules).select("caregiver_id", "weeks_observed", "weeks_overtime",
                                      "ot_rate")


def chronic_overtime_all_weeks(visits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """As :func:`chronic_overtime`, against every worked week, with excess hours."""
    limit = F.lit(rules.overtime_week_minutes * MINUTE)
    weeks = M.weekly_totals(visits, rules)
    per = (weeks.groupBy("caregiver_id")
           .agg(F.count("*").alias("weeks_observed"),
                F.count_if(F.col("_week_us") > limit).alias("weeks_overtime"),
                F.sum(F.greatest(F.col("_week_us") - limit, F.lit(0)).cast("decimal(38,0)"))
                .alias("_excess_us"))
           .filter(F.col("weeks_overtime") >= rules.chronic_min_weeks))
    return _rank_overtime(per, rules).select(
        "caregiver_id", "weeks_observed", "weeks_overtime", "ot_rate",
        round_ratio(F.col("_excess_us"), F.lit(HOUR), 1).alias("excess_hours"))


def _rank_overtime(per: DataFrame, rules: Rules) -> DataFrame:
    ranked = per.withColumn("ot_rate", round_ratio(F.col("weeks_overtime"),
                                                   F.col("weeks_observed"), 2))
    return (ranked.orderBy(F.col("weeks_overtime").desc(), F.col("ot_rate").desc(),
                           F.col("weeks_observed").desc(), F.col("caregiver_id").asc())
            .limit(rules.top_k))


def agency_overtime(visits: DataFrame, caregivers: DataFrame,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Overtime weeks and whole-week hours grouped by the caregiver's own agency."""
    weeks = M.overtime_weeks_exact(visits, rules).withColumn("is_overtime", F.lit(True))
    joined = weeks.join(caregivers.select("caregiver_id", "agency_id"), "caregiver_id")
    ot_us = F.when(F.col("is_overtime"), F.col("_week_us").cast("decimal(38,0)"))
    agg = joined.groupBy("agency_id").agg(
        F.count_distinct("caregiver_id").alias("caregivers_in_agency"),
        F.count("*").alias("agency_weeks_observed"),
        F.count_if(F.col("is_overtime")).alias("agency_ot_weeks"),
        F.sum(ot_us).alias("_ot_us"))
    return (agg.select(
        "agency_id", "caregivers_in_agency", "agency_weeks_observed", "agency_ot_weeks",
        round_ratio(F.col("agency_ot_weeks"), F.col("agency_weeks_observed"), 3).alias(
            "agency_ot_week_rate"),
        round_ratio(F.col("_ot_us"), F.lit(HOUR), 1).alias("ot_hours_sum"),
        round_ratio(F.col("_ot_us"), F.col("agency_ot_weeks") * F.lit(HOUR), 1).alias(
            "ot_hours_avg_per_ot_week"))
        .orderBy(F.col("agency_ot_weeks").desc(), F.col("agency_ot_week_rate").desc(),
                 F.col("agency_id").asc_nulls_last()))


def agency_overtime_all_weeks(visits: DataFrame, caregivers: DataFrame,
                              rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per caregiver agency: worked weeks, overtime weeks, share and excess hours."""
    limit = F.lit(rules.overtime_week_minutes * MINUTE)
    weeks = M.weekly_totals(visits, rules)
    joined = weeks.join(caregivers.select("caregiver_id", "agency_id"), "caregiver_id")
    agg = joined.groupBy("agency_id").agg(
        F.count_distinct("caregiver_id").alias("caregivers_in_agency"),
        F.count("*").alias("agency_weeks_observed"),
        F.count_if(F.col("_week_us") > limit).alias("agency_ot_weeks"),
        F.sum(F.greatest(F.col("_week_us") - limit, F.lit(0)).cast("decimal(38,0)"))
        .alias("_excess_us"))
    return (agg.select(
        "agency_id", "caregivers_in_agency", "agency_weeks_observed", "agency_ot_weeks",
        round_ratio(F.col("agency_ot_weeks"), F.col("agency_weeks_observed"), 3).alias(
            "agency_ot_week_rate"),
        round_ratio(F.col("_excess_us"), F.lit(HOUR), 1).alias("excess_hours_sum"))
        .orderBy(F.col("agency_ot_weeks").desc(), F.col("agency_ot_week_rate").desc(),
                 F.col("agency_id").asc_nulls_last()))


def shift_overtime_segments(visits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Clocked visits by shift, weekend, overnight and overtime week (at most 24 rows)."""
    labels = M.shift_labels_exact(visits, rules)
    keys = ["shift_bucket", "is_weekend", "is_overnight", "in_ot_week"]
    agg = labels.groupBy(*keys).agg(
        F.count("*").alias("visits"),
        F.sum(F.col("_actual_us").cast("decimal(38,0)")).alias("_sum_us"),
        F.count_if(F.col("is_split")).alias("_splits"))
    return (agg.select(*keys, "visits",
                       round_ratio(F.col("_sum_us"), F.col("visits") * F.lit(MINUTE), 1).alias(
                           "avg_duration_mins"),
                       round_ratio(F.col("_splits") * F.lit(100), F.col("visits"), 1).alias(
                           "split_rate_pct"))
            .orderBy(F.col("in_ot_week").desc(), "shift_bucket", "is_weekend", "is_overnight"))


def caregiver_scorecard(visits: DataFrame, caregivers: DataFrame,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per caregiver: volume, reliability, documentation and overtime."""
    measured = M.with_measures(visits)
    clocked = M.is_clocked()
    per_visit = measured.groupBy("caregiver_id").agg(
        F.count("*").alias("total_visits"),
        F.count_if(M.is_completed(rules)).alias("completed"),
        F.count_if(M.is_missed()).alias("missed"),
        F.count_if(M.is_late(rules)).alias("late_arrivals"),
        F.count_if(M.is_short(rules)).alias("short_worked"),
        F.count_if(clocked).alias("_clocked"),
        F.count_if(clocked & (F.col("comment_chars") >= rules.detailed_min_chars)).alias(
            "_detailed"))
    limit = F.lit(rules.overtime_week_minutes * MINUTE)
    per_week = M.weekly_totals(visits, rules).groupBy("caregiver_id").agg(
        F.count_if(F.col("_week_us") > limit).alias("overtime_weeks"),
        F.max("_week_us").alias("_max_week_us"))
    card = (caregivers.select("caregiver_id", "agency_id", "is_active")
            .join(per_visit, "caregiver_id", "left")
            .join(per_week, "caregiver_id", "left"))
    zero = F.lit(0).cast("bigint")
    return card.select(
        "caregiver_id", "agency_id", "is_active",
        F.coalesce("total_visits", zero).alias("total_visits"),
        F.coalesce("completed", zero).alias("completed"),
        F.coalesce("missed", zero).alias("missed"),
        M.issue_rate("total_visits", rules).alias("reliability_issue_rate"),
        F.when(F.col("_clocked") > 0, F.col("_detailed") / F.col("_clocked")).alias(
            "detailed_rate"),
        F.coalesce("overtime_weeks", zero).alias("overtime_weeks"),
        round_ratio(F.col("_max_week_us"), F.lit(HOUR), 1).alias("max_week_hours"))


REPORTS = (
    "top_performers", "reliability_issues", "duration_stats", "duration_outliers",
    "detailed_documenters", "clock_anomalies", "heavy_overtime_weeks", "chronic_overtime",
    "agency_overtime", "shift_overtime_segments",
)


def report_builders(visits: DataFrame, caregivers: DataFrame,
                    rules: Rules = DEFAULT_RULES) -> dict[str, Callable[[], DataFrame]]:
    """The ten reports over a model, in run order; some run jobs when they are built."""
    return {
        "top_performers": lambda: top_performers(visits, rules),
        "reliability_issues": lambda: reliability_issues(visits, rules),
        "duration_stats": lambda: M.duration_stats(visits, rules),
        "duration_outliers": lambda: M.duration_outliers(visits, rules),
        "detailed_documenters": lambda: detailed_documenters(visits, rules),
        "clock_anomalies": lambda: clock_anomalies(visits),
        "heavy_overtime_weeks": lambda: heavy_overtime_weeks(visits, rules),
        "chronic_overtime": lambda: chronic_overtime(visits, rules),
        "agency_overtime": lambda: agency_overtime(visits, caregivers, rules),
        "shift_overtime_segments": lambda: shift_overtime_segments(visits, rules),
    }

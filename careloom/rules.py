"""Business thresholds used by the marts and reports, gathered in one place."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Every threshold of the marts and reports; the defaults are the business rules."""

    # A completed visit lasted at least this many minutes.
    completed_min_minutes: int = 5
    # Arriving more than this many minutes after the scheduled start is late.
    late_after_minutes: int = 10
    # Worked less than this share of a non-zero schedule is a short visit.
    short_share_numerator: int = 1
    short_share_denominator: int = 4
    # Weight of a missed visit in the reliability issue rate.
    missed_weight: int = 2
    # Duration statistics keep durations in this inclusive band of minutes.
    duration_band_low_minutes: int = 6
    duration_band_high_minutes: int = 960
    # Outlier fences: percentiles and the spread multiplier around them.
    outlier_low_percentile: float = 0.1
    outlier_high_percentile: float = 0.9
    outlier_spread: float = 1.5
    # Documentation: a note of at least this many characters is detailed.
    detailed_min_chars: int = 200
    detailed_min_completed: int = 10
    detailed_min_rate: float = 0.70
    # Overtime: a week above this many minutes is overtime; heavy weeks above the second.
    overtime_week_minutes: int = 2400
    heavy_week_minutes: int = 3600
    # Reports: minimum visits for a reliability ranking, minimum overtime weeks, top-k size.
    reliability_min_visits: int = 10
    chronic_min_weeks: int = 4
    top_k: int = 20
    # Shift buckets by clock-in hour: day is [day_start, evening_start), evening up to night_start.
    day_start_hour: int = 6
    evening_start_hour: int = 18
    night_start_hour: int = 22


DEFAULT_RULES = Rules()

"""Column expressions: cell cleaning, typed casts, time arithmetic and exact rounding."""

from careloom.functions.cleaning import (
    clean_bool, clean_text, count_reject, count_value, date_reject, date_value,
    instant_reject, instant_value, trim_cell,
)
from careloom.functions.timecalc import (
    elapsed_micros, elapsed_minutes, micros, utc_day_number, utc_hour, utc_iso_weekday,
    utc_week_start, week_start_in_zone,
)

__all__ = [
    "clean_bool", "clean_text", "count_reject", "count_value", "date_reject", "date_value",
    "instant_reject", "instant_value", "trim_cell", "elapsed_micros",
    "elapsed_minutes", "micros", "utc_day_number", "utc_hour", "utc_iso_weekday",
    "utc_week_start", "week_start_in_zone",
]

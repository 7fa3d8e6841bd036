"""Cell cleaning and typed casts for export text, as native column expressions.

Every export cell arrives as text. The rules:

* a cell is trimmed of leading and trailing white space;
* an empty cell or exactly ``None`` (case matters) means "no value";
* booleans are ``true``/``false`` in any case, anything else is no value;
* counts are any finite decimal number that is whole and fits 32 bits; other numbers
  are cast rejects, and text that is not a number at all is no value;
* dates are ``YYYY-MM-DD`` real calendar dates; instants are ISO 8601 with an offset.

A cast reject is a non-NULL cell that does not convert; it fails the file's load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends of a cell: space, tab, line feed, carriage return,
# vertical tab and form feed.
WHITESPACE = " \t\n\r\x0b\x0c"

# Texts that mean "no value" once trimmed.
NULL_TEXTS = ("", "None")

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# ISO 8601 instant with seconds, an optional fraction and a zone offset or Z.
ISO_INSTANT = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
               r"(\.[0-9]{1,9})?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$")

# The other ways ISO 8601 writes an instant: without seconds, or without separators.
ISO_SHORT_INSTANT = (r"^([0-9]{4})-?([0-9]{2})-?([0-9]{2})[T ]([0-9]{2}):?([0-9]{2})(?::?([0-9]{2}(?:\.[0-9]{1,9})?))?"
                     r"(Z|[+-][0-9]{2}(?::?[0-9]{2})?)$")

# Calendar date written year-month-day.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

INT32_MIN = -2147483648.0
INT32_MAX = 2147483647.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_cell(c: Column | str) -> Column:
    """Remove leading and trailing white space; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def clean_text(c: Column | str) -> Column:
    """Trimmed text, or NULL for a missing, empty or exactly ``None`` cell."""
    t = trim_cell(c)
    return F.when(~t.isin(*NULL_TEXTS), t)


def clean_bool(c: Column | str) -> Column:
    """``true``/``false`` in any case; every other text, ``1`` and ``yes`` included, is NULL."""
    t = F.lower(clean_text(c))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def count_value(c: Column | str) -> Column:
    """A whole 32-bit count, or NULL for no value, non-numbers and cast rejects."""
    text = clean_text(c)
    d = F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))
    in_range = (d >= F.lit(INT32_MIN)) & (d <= F.lit(INT32_MAX))
    return F.when(in_range & (F.floor(d) == d), d.cast("int"))


def count_reject(c: Column | str) -> Column:
    """True for a finite decimal number that is fractional or outside 32 bits."""
    text = clean_text(c)
    d = F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))
    finite = d.isNotNull() & (F.abs(d) < F.lit(float("inf")))
    in_range = (d >= F.lit(INT32_MIN)) & (d <= F.lit(INT32_MAX))
    whole = F.when(in_range, F.floor(d) == d).otherwise(F.lit(False))
    return F.coalesce(finite & ~whole, F.lit(False))


def instant_value(c: Column | str) -> Column:
    """The instant of an ISO 8601 text with offset, NULL for no value or a reject."""
    return instant_of_clean(clean_text(c))


def instant_reject(c: Column | str) -> Column:
    """True for a non-NULL cell that is not an ISO 8601 instant."""
    text = clean_text(c)
    return F.coalesce(text.isNotNull() & instant_value(c).isNull(), F.lit(False))


def date_value(c: Column | str) -> Column:
    """The date of a ``YYYY-MM-DD`` text naming a real day, else NULL."""
    return date_of_clean(clean_text(c))


def date_reject(c: Column | str) -> Column:
    """True for a non-NULL cell that is not a real ``YYYY-MM-DD`` date."""
    text = clean_text(c)
    return F.coalesce(text.isNotNull() & date_value(c).isNull(), F.lit(False))


# -- typed values from text that is already trimmed and NULL-cleaned ----------------------
# The line pipeline cleans each cell once and derives typed values and reject flags from
# the cleaned column, so every expression stays small and is evaluated once per cell.

def bool_of_clean(text: Column) -> Column:
    low = F.lower(text)
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def number_of_clean(text: Column) -> Column:
    """The double of a decimal-number text (may be infinite), else NULL."""
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def count_of_number(d: Column) -> Column:
    in_range = (d >= F.lit(INT32_MIN)) & (d <= F.lit(INT32_MAX))
    return F.when(in_range & (F.floor(d) == d), d.cast("int"))


def count_reject_of(number: Column, value: Column) -> Column:
    finite = number.isNotNull() & (F.abs(number) < F.lit(float("inf")))
    return F.coalesce(finite & value.isNull(), F.lit(False))


def instant_of_clean(text: Column) -> Column:
    def part(k: int) -> Column:
        return F.regexp_extract(text, ISO_SHORT_INSTANT, k)

    seconds = F.coalesce(F.nullif(part(6), F.lit("")), F.lit("00"))
    full = F.concat(F.concat_ws("-", part(1), part(2), part(3)), F.lit("T"),
                    F.concat_ws(":", part(4), part(5), seconds), part(7))
    return (F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))
            .when(text.rlike(ISO_SHORT_INSTANT), full.try_cast("timestamp")))


def date_of_clean(text: Column) -> Column:
    return F.when(text.rlike(ISO_DATE), text.try_cast("date"))


def cast_reject_of(text: Column, value: Column) -> Column:
    return F.coalesce(text.isNotNull() & value.isNull(), F.lit(False))

"""Column expressions that parse the raw comma-separated lines.

Every expression is a built-in Spark function, so parsing stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A decimal number as written in the files: optional sign, digits, optional
# fraction, optional exponent, nothing else (no white space). ``\z`` anchors at
# the very end, so a trailing carriage return does not slip through.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# A month or day field: optional sign, then ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# The year of a reading file is the number in its name: "<year>.csv".
YEAR_FILE_PATTERN = r"^([0-9]+)\.csv\z"
# The placeholder the data providers use for a missing temperature, in °F.
PLACEHOLDER_FAHRENHEIT = 9999.9

_INFINITY = float("inf")


def split_fields(line: Column) -> Column:
    """All comma-separated fields of a line, empty ones included."""
    return F.split(line, ",", -1)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, null when the line is shorter."""
    return F.get(fields, index)


def is_decimal(text: Column) -> Column:
    """True when the text is a decimal number as written in the files."""
    return F.coalesce(text.rlike(DECIMAL_PATTERN), F.lit(False))


def is_integer(text: Column) -> Column:
    """True when the text is an optional sign followed by ASCII digits."""
    return F.coalesce(text.rlike(INTEGER_PATTERN), F.lit(False))


def round_coordinate(text: Column) -> Column:
    """Round a coordinate given as text to 2 places, half away from zero.

    The rounding works on the exact decimal written in the file, not on a
    binary double, so ``36.505`` becomes ``36.51``. A decimal result has no
    negative zero, so ``-0.004`` becomes ``0.0``. Values too large for 30
    fractional digits fall back to 8, then to a double.
    """
    fine = F.round(text.try_cast("decimal(38,30)"), 2).cast("double")
    wide = F.round(text.try_cast("decimal(38,8)"), 2).cast("double")
    huge = F.round(text.try_cast("double"), 2) + F.lit(0.0)
    return F.coalesce(fine, wide, huge)


def year_of_file(file_name: Column) -> Column:
    """The year named by a reading file, ``1975.csv`` -> 1975; null otherwise."""
    return F.regexp_extract(file_name, YEAR_FILE_PATTERN, 1).try_cast("int")


def calendar_date(year: Column, month_text: Column, day_text: Column) -> Column:
    """The date of (year, month, day) from sign-and-digit text; null when no such date."""
    month = F.when(is_integer(month_text), month_text.try_cast("int"))
    day = F.when(is_integer(day_text), day_text.try_cast("int"))
    return F.to_date(F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0)))


def temperature_value(text: Column) -> Column:
    """A finite temperature from a field with surrounding spaces removed; null otherwise."""
    trimmed = F.trim(text)
    value = F.when(is_decimal(trimmed), trimmed.try_cast("double"))
    return F.when(F.abs(value) < F.lit(_INFINITY), value)


def fahrenheit_to_celsius(fahrenheit: Column) -> Column:
    """(°F - 32) * 5 / 9 in double precision, in that order and unrounded."""
    return (fahrenheit - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0)


def report_round(value: Column) -> Column:
    """Round a mean for reporting: first to 9 places, then to 2, half away from zero.

    The first step removes the last-bit noise of a floating-point sum, so a mean
    that is exactly on a tie rounds the same way whatever the summation order.
    """
    return F.round(F.round(value, 9), 2)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def end_of_day_micros(date: Column) -> Column:
    """Microseconds since the epoch of the midnight (UTC) that ends ``date``."""
    return (F.unix_date(date).cast("long") + F.lit(1)) * F.lit(86_400_000_000)


def end_of_day(date: Column) -> Column:
    """The instant (UTC) at which ``date`` ends: the next midnight."""
    return F.timestamp_micros(end_of_day_micros(date))

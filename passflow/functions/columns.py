"""Column expressions for the workflow's value rules.

Times are instants; every calendar value (day, week, month, hour) is taken in
UTC from the epoch microseconds, so results do not depend on the session time
zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC."""
    micros = F.unix_micros(col(ts))
    days = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def month_text(d: str | Column) -> Column:
    """'yyyy-MM' of a date."""
    return F.date_format(col(d), "yyyy-MM")


def utc_month(ts: str | Column) -> Column:
    """'yyyy-MM' of an instant in UTC."""
    return month_text(utc_date(ts))


def week_monday(d: str | Column) -> Column:
    """The Monday on or before a date (weeks start on Monday)."""
    c = col(d)
    return F.date_sub(c, (F.dayofweek(c) + F.lit(5)) % F.lit(7))


def micros_between(start: str | Column, end: str | Column) -> Column:
    return F.unix_micros(col(end)) - F.unix_micros(col(start))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Hours from start to end, fractions kept, negative when end is earlier."""
    return micros_between(start, end).cast("double") / F.lit(float(MICROS_PER_HOUR))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    return micros_between(start, end).cast("double") / F.lit(float(MICROS_PER_SECOND))


def text_length_over(c: str | Column, limit: int) -> Column:
    """A value longer than ``limit`` characters once trailing spaces are cut.

    Character limits count code points; excess made only of trailing spaces is
    cut on store rather than refused, so it does not count.
    """
    return F.length(F.rtrim(col(c))) > F.lit(limit)


def cut_to_limit(c: str | Column, limit: int) -> Column:
    """The stored form of a value under a character limit: trailing spaces past it are cut."""
    v = col(c)
    return F.when(F.length(v) > F.lit(limit), F.substring(v, 1, limit)).otherwise(v)


def blank_reason(c: str | Column) -> Column:
    """Null, or empty once leading and trailing spaces (U+0020 only) are removed.

    A tab, newline or no-break space is content.
    """
    v = col(c)
    return v.isNull() | (F.btrim(v, F.lit(" ")) == F.lit(""))


def visitor_key(name: str | Column) -> Column:
    """Normalised visitor name: trimmed, inner white space runs made one space,
    lower-cased. Empty keys become null so callers can drop them."""
    squeezed = F.regexp_replace(col(name), r"(?U)\s+", " ")
    key = F.lower(F.btrim(squeezed, F.lit(" ")))
    return F.when(key == F.lit(""), F.lit(None).cast("string")).otherwise(key)


def email_key(email: str | Column) -> Column:
    """Email with surrounding white space removed and lower-cased."""
    return F.lower(F.regexp_replace(col(email), r"(?U)^\s+|\s+$", ""))


def as_text(c: str | Column, kind: str) -> Column:
    """A value as report text: dates 'yyyy-MM-dd', instants in UTC with micros."""
    v = col(c)
    if kind == "date":
        return F.date_format(v, "yyyy-MM-dd")
    if kind == "timestamp":
        in_day = F.pmod(F.unix_micros(v), F.lit(MICROS_PER_DAY))
        return F.concat(F.date_format(utc_date(v), "yyyy-MM-dd"), F.lit(" "), clock_text(in_day))
    return v.cast("string")


def clock_text(micros_in_day: Column) -> Column:
    """'HH:mm:ss.SSSSSS' from microseconds since midnight."""
    h = (micros_in_day / F.lit(MICROS_PER_HOUR)).cast("long")
    m = ((micros_in_day % F.lit(MICROS_PER_HOUR)) / F.lit(60 * MICROS_PER_SECOND)).cast("long")
    s = ((micros_in_day % F.lit(60 * MICROS_PER_SECOND)) / F.lit(MICROS_PER_SECOND)).cast("long")
    us = micros_in_day % F.lit(MICROS_PER_SECOND)
    return F.format_string("%02d:%02d:%02d.%06d", h, m, s, us)

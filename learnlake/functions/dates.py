"""Dates and times.

Stored text dates come in a legacy ``yyyy-MM-dd HH:mm:ss:SSSZ`` form (a colon before
the milliseconds), as plain ``yyyy-MM-dd`` or as epoch milliseconds, beside typed twin
columns.  Parsing is strict (full patterns, ANSI on) and never raises: text that fits
no pattern becomes null.  Calendar days are UTC unless a zone is given.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text forms of stored times: the legacy timestamp with a colon before milliseconds,
# and a plain date.
LEGACY_TIME = "yyyy-MM-dd HH:mm:ss:SSSZ"
PLAIN_DATE = "yyyy-MM-dd"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Empty (or all-blank) text becomes null."""
    c = _col(c)
    return F.when(F.trim(c) == "", F.lit(None).cast("string")).otherwise(c)


def parse_legacy_time(c) -> Column:
    """Legacy ``yyyy-MM-dd HH:mm:ss:SSSZ`` text to a timestamp; blank or other text gives null."""
    return F.try_to_timestamp(blank_to_null(c), F.lit(LEGACY_TIME))


def parse_time(c, epoch_millis: bool = False) -> Column:
    """Text to a timestamp: legacy form, else plain date (00:00 UTC), else optionally epoch millis."""
    c = blank_to_null(c)
    forms = [
        F.try_to_timestamp(c, F.lit(LEGACY_TIME)),
        F.try_to_timestamp(c, F.lit(PLAIN_DATE)),
    ]
    if epoch_millis:
        forms.append(F.when(c.rlike(r"^-?[0-9]{1,18}$"), F.timestamp_millis(c.cast("long"))))
    return F.coalesce(*forms)


def parse_day(c) -> Column:
    """``yyyy-MM-dd`` text to a date; blank or malformed text gives null."""
    return F.to_date(F.try_to_timestamp(blank_to_null(c), F.lit(PLAIN_DATE)))


def prefer_new(new, old) -> Column:
    """The new column unless it is null or empty text; else the legacy one."""
    new = _col(new)
    return F.coalesce(F.nullif(new, F.lit("")) if isinstance(new, Column) else new, _col(old))


def typed_or_text_time(typed, text, plain_dates: bool = True) -> Column:
    """A typed timestamp, else its text twin parsed (blank text is null).

    ``plain_dates=False`` accepts only the legacy timestamp form in the text.
    """
    parsed = parse_time(text) if plain_dates else parse_legacy_time(text)
    return F.coalesce(_col(typed), parsed)


def typed_or_text_day_start(typed, text) -> Column:
    """A typed timestamp, else ``yyyy-MM-dd`` text at 00:00 UTC."""
    return F.coalesce(_col(typed), parse_day(text).cast("timestamp"))


def utc_day(ts) -> Column:
    """Calendar date of an instant in UTC (the job session pins its zone to UTC)."""
    return F.to_date(_col(ts))


def local_date(ts, zone: str) -> Column:
    """Calendar date of a UTC instant in another zone, e.g. ``+05:30``."""
    return F.to_date(F.from_utc_timestamp(_col(ts), zone))


def batch_status(start_day, end_day, status, today) -> Column:
    """2 once today is past the end day; else 1 once today reaches the start day; else unchanged."""
    start_day, end_day, status, today = map(_col, (start_day, end_day, status, today))
    return (
        F.when(end_day.isNotNull() & (today > end_day), F.lit(2))
        .when(start_day.isNotNull() & (today >= start_day), F.lit(1))
        .otherwise(status)
    )


def enrolment_deadline(given, end) -> Column:
    """The given enrolment end, else the day before the end, else null."""
    return F.coalesce(_col(given), F.date_sub(_col(end), 1))


def epoch_seconds(ts) -> Column:
    """Whole epoch seconds of an instant (floor)."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(1_000_000)).cast("long")

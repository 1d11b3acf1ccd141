"""Time column expressions.

All timestamps in the warehouse are ``timestamp_ntz`` clock readings.  These
helpers parse and format them without passing through the session time zone,
so results do not change with ``spark.sql.session.timeZone``.  Malformed text
gives NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed time formats.
HOUR_TEXT = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2})\z"  # generation period, e.g. 2026-01-20T05
SECOND_TEXT = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})\z"  # report time
# Reply time with an optional UTC offset, e.g. 2026-01-20T12:48:18+00:00.
OFFSET_TEXT = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|([+-])(\d{2}):?(\d{2}))?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _digits(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length).try_cast("int")


def _ntz_from_parts(text: Column, pattern: str, n_parts: int) -> Column:
    """Clock reading from ``YYYY-MM-DDTHH[:MM:SS]`` text once ``pattern`` has checked its layout.

    A single regular-expression test guards the text; the fields are then
    read at fixed positions, and impossible values (month 13) give NULL.
    """
    starts = ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))
    parts = [_digits(text, pos, n) for pos, n in starts[:n_parts]]
    parts += [F.lit(0)] * (6 - n_parts)
    return F.when(text.rlike(pattern), F.try_make_timestamp_ntz(*parts))


def parse_hour(text: Column | str) -> Column:
    """``YYYY-MM-DDTHH`` to the ``timestamp_ntz`` of that hour; NULL if malformed."""
    return _ntz_from_parts(_col(text), HOUR_TEXT, 4)


def parse_seconds(text: Column | str) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` to ``timestamp_ntz``; NULL if malformed."""
    return _ntz_from_parts(_col(text), SECOND_TEXT, 6)


def parse_utc(text: Column | str) -> Column:
    """``YYYY-MM-DDTHH:MM:SS[+HH:MM]`` to the UTC clock reading as ``timestamp_ntz``.

    The offset is applied (subtracted) and then dropped; text without an
    offset, or with ``Z``, is taken as UTC already.
    """
    t = _col(text)
    local = _ntz_from_parts(t, OFFSET_TEXT, 6)
    offset = F.substring(t, 20, 6)  # "+HH:MM", "+HHMM", "Z" or ""
    sign = F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hh = F.coalesce(_digits(offset, 2, 2), F.lit(0))
    mm = F.coalesce(_digits(F.regexp_replace(F.substring(offset, 4, 3), ":", ""), 1, 2), F.lit(0))
    offset_minutes = sign * (hh * 60 + mm)
    return F.timestamp_add("MINUTE", -offset_minutes, local)


def parse_date(text: Column | str) -> Column:
    """``YYYY-MM-DD`` to a date; NULL if malformed."""
    return F.try_to_date(_col(text), "yyyy-MM-dd")


def hour_of(ts: Column | str) -> Column:
    """The clock reading floored to its hour, still ``timestamp_ntz``."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def date_of(ts: Column | str) -> Column:
    """Calendar date of a ``timestamp_ntz`` clock reading."""
    return _col(ts).cast("date")


def clock_seconds(ts: Column | str) -> Column:
    """Seconds from 1970 to a clock reading, whatever the session zone."""
    t = _col(ts)
    return F.unix_date(t.cast("date")).cast("long") * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def month_of(d: Column | str) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(d), "month")


def hhmm(ts: Column | str) -> Column:
    """``HH:MM`` of a clock reading, date and seconds dropped; NULL stays NULL."""
    t = _col(ts)
    return F.when(t.isNotNull(), F.format_string("%02d:%02d", F.hour(t), F.minute(t)))


def hhmm_hours(ts: Column | str) -> Column:
    """Decimal hours of the ``HH:MM`` reading: ``HH + MM / 60``, seconds ignored."""
    t = _col(ts)
    return F.hour(t) + F.minute(t) / F.lit(60.0)


def iso_date(d: Column | str) -> Column:
    """Date rendered as ``YYYY-MM-DD``, independent of the session zone."""
    return _col(d).cast("string")


def year_month(d: Column | str) -> Column:
    """Date rendered as ``YYYY-MM``."""
    return F.substring(_col(d).cast("string"), 1, 7)

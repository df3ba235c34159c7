"""Calendar expressions and strict date parsing.

All of them work on DATE or TIMESTAMP_NTZ values, so results never depend on
the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c, column_name: str) -> Column:
    """Parse 'YYYY-MM-DD' text to DATE; anything else fails the job.

    NULL stays NULL.  Malformed text raises an error naming the column rather
    than turning into NULL, whatever the session's ANSI setting.
    """
    text = _as_col(c).cast("string")
    day = text.try_cast("date")
    iso = (day.cast("string") == text) & (F.length(text) == 10) & (F.year(day) > 0)
    message = F.concat(F.lit(f"malformed date in column {column_name}: '"), text, F.lit("'"))
    return F.coalesce(F.when(iso, day), F.when(text.isNotNull(), F.raise_error(message).cast("date")))


def calendar_year(c) -> Column:
    return F.year(_as_col(c)).cast("int")


def quarter_of_year(c) -> Column:
    return F.quarter(_as_col(c)).cast("int")


def month_of_year(c) -> Column:
    return F.month(_as_col(c)).cast("int")


def day_of_month(c) -> Column:
    return F.dayofmonth(_as_col(c)).cast("int")


def iso_week(c) -> Column:
    """ISO 8601 week number (weeks start Monday; week 1 holds the first Thursday)."""
    return F.weekofyear(_as_col(c)).cast("int")


def weekday_name(c) -> Column:
    """Full English day name, right-padded with blanks to nine characters."""
    return F.rpad(F.date_format(_as_col(c), "EEEE"), 9, " ")


def audit_timestamp(run_ts: dt.datetime, zone: str = "Asia/Jakarta") -> Column:
    """A UTC instant shown as wall-clock time in ``zone``, without zone.

    ``run_ts`` is a naive datetime taken as UTC (or an aware one).  The
    conversion runs on timestamps without zone, independent of the session.
    """
    if run_ts.tzinfo is not None:
        run_ts = run_ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    utc_text = run_ts.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), F.lit(utc_text).cast("timestamp_ntz"))

"""Type-1 dimensions and the calendar dimension."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import (
    audit_timestamp,
    calendar_year,
    day_of_month,
    iso_week,
    month_of_year,
    quarter_of_year,
    surrogate_key,
    weekday_name,
)

CALENDAR_START = dt.date(2010, 1, 1)
AUDIT_ZONE = "Asia/Jakarta"


def scd1_dimension(source: DataFrame, key: str, attributes: Sequence[str], run_ts: dt.datetime,
                   sk_name: str | None = None, nk_name: str | None = None,
                   zone: str = AUDIT_ZONE) -> DataFrame:
    """A type-1 dimension: one row per source row, rebuilt in full each run.

    Columns: ``sk_<key>`` (hashed surrogate key), ``nk_<key>`` (the natural
    key unchanged), the attributes unchanged, and ``created_at`` /
    ``updated_at``, both the build instant ``run_ts`` (UTC) as wall-clock
    time in ``zone``.  Nothing is filtered, cleaned or deduplicated, so the
    dimension mirrors the source exactly; stale rows disappear because the
    table is replaced, not merged.  This is a narrow projection: no shuffle.
    """
    sk_name = sk_name or f"sk_{key}"
    nk_name = nk_name or f"nk_{key}"
    stamp = audit_timestamp(run_ts, zone)
    return source.select(
        surrogate_key(key).alias(sk_name),
        F.col(key).alias(nk_name),
        *[F.col(a) for a in attributes],
        stamp.alias("created_at"),
        stamp.alias("updated_at"),
    )


def date_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "date_id") -> DataFrame:
    """Every day from ``start`` to ``end`` inclusive; no rows if end < start.

    Built from ``spark.range``, so it needs no input data and its size is the
    number of days, known before it runs.
    """
    days = max((end - start).days + 1, 0)
    return spark.range(0, days, numPartitions=1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(name))


def calendar_days(start: dt.date, end: dt.date) -> int:
    """Number of rows of the calendar from ``start`` to ``end``."""
    return max((end - start).days + 1, 0)


def calendar_dimension(spark: SparkSession, end: dt.date, run_ts: dt.datetime,
                       start: dt.date = CALENDAR_START, zone: str = AUDIT_ZONE) -> DataFrame:
    """Calendar with one row per day from ``start`` to ``end``.

    ``week`` is the ISO week while ``year`` is the calendar year, so
    2010-01-01 is week 53 of year 2010; ``day_of_week`` is the English day
    name padded to nine characters.  The calendar has no surrogate key: its
    key ``date_id`` is the date itself.
    """
    stamp = audit_timestamp(run_ts, zone)
    d = F.col("date_id")
    return date_spine(spark, start, end).select(
        d,
        calendar_year(d).alias("year"),
        quarter_of_year(d).alias("quarter"),
        month_of_year(d).alias("month"),
        day_of_month(d).alias("day"),
        iso_week(d).alias("week"),
        weekday_name(d).alias("day_of_week"),
        stamp.alias("created_at"),
        stamp.alias("updated_at"),
    )

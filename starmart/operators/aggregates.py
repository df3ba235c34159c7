"""Aggregations of the daily fact and row counting."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import exact_rounded_avg
from starmart.operators.lookups import calendar_lookup


def daily_metrics(fact: DataFrame, calendar: DataFrame, date_col: str, count_name: str,
                  avg_name: str, measure: str = "price", calendar_rows: int | None = None) -> DataFrame:
    """Rows and exact rounded mean of ``measure`` per calendar day.

    Each fact row goes to ``date_id`` = its day when the day is in the
    calendar, else to one NULL group.  Every row counts (repeats included);
    the mean skips NULL measures and is NULL when a group has none.  Only the
    day key and the measure are read, the calendar is broadcast and the
    aggregation is partial before its shuffle, so a hot day costs no more
    than any other.
    """
    keyed = calendar_lookup(fact.select(date_col, measure), calendar, date_col,
                            calendar_rows=calendar_rows)
    return keyed.groupBy("date_id").agg(
        F.count(F.lit(1)).alias(count_name),
        exact_rounded_avg(measure).alias(avg_name),
    )


def row_counts(tables: Mapping[str, DataFrame], name_col: str = "name",
               rows_col: str = "rows") -> DataFrame:
    """One row per named table with its row count, as one DataFrame."""
    parts = [df.agg(F.count(F.lit(1)).alias(rows_col)).select(F.lit(name).alias(name_col), rows_col)
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

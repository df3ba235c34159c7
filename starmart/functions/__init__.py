"""Column expressions: surrogate keys, calendar parts, exact averages."""

from starmart.functions.dates import (
    audit_timestamp,
    calendar_year,
    day_of_month,
    iso_week,
    month_of_year,
    quarter_of_year,
    strict_date,
    weekday_name,
)
from starmart.functions.keys import NULL_KEY_MARKER, scd_id, surrogate_key
from starmart.functions.numeric import coalesce_default, exact_rounded_avg, rounded_mean

__all__ = [
    "NULL_KEY_MARKER",
    "audit_timestamp",
    "calendar_year",
    "coalesce_default",
    "day_of_month",
    "exact_rounded_avg",
    "iso_week",
    "month_of_year",
    "quarter_of_year",
    "rounded_mean",
    "scd_id",
    "strict_date",
    "surrogate_key",
    "weekday_name",
]

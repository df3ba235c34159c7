"""Dimensions and facts of the travel booking mart.

Builders are pure functions of DataFrames with the clock passed in:
``run_date`` ends the calendar and ``run_ts`` (a UTC instant) stamps the
audit columns, so a rebuild with the same arguments gives the same rows.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import coalesce_default, exact_rounded_avg
from starmart.operators.aggregates import daily_metrics
from starmart.operators.dimensions import (
    CALENDAR_START,
    calendar_days,
    calendar_dimension,
    scd1_dimension,
)
from starmart.operators.lookups import (
    bounded_counts,
    calendar_lookup,
    dimension_lookup,
    drill_across,
    role_playing_lookup,
)

DEFAULT_RUN_DATE = dt.date(2025, 1, 11)

# dimension name -> (source table, natural key, attributes in output order)
DIMENSIONS = {
    "dim_aircrafts": ("aircrafts", "aircraft_id", ("aircraft_name", "aircraft_iata", "aircraft_icao")),
    "dim_airlines": ("airlines", "airline_id",
                     ("airline_name", "country", "airline_iata", "airline_icao", "alias")),
    "dim_airports": ("airports", "airport_id", ("airport_name", "city", "latitude", "longitude")),
    "dim_customers": ("customers", "customer_id",
                      ("customer_first_name", "customer_family_name", "customer_gender",
                       "customer_birth_date", "customer_country", "customer_phone_number")),
    "dim_hotels": ("hotel", "hotel_id", ("hotel_name", "hotel_address", "city", "country", "hotel_score")),
}

FLIGHT_COLUMNS = ("trip_id", "customer_id", "flight_number", "airline_id", "aircraft_id", "airport_src",
                  "airport_dst", "departure_time", "departure_date", "flight_duration", "travel_class",
                  "seat_number", "price")
HOTEL_COLUMNS = ("trip_id", "customer_id", "hotel_id", "check_in_date", "check_out_date", "price",
                 "breakfast_included")

DAILY_COLUMNS = ("fact_date", "total_flight_bookings", "total_hotel_bookings", "avg_flight_price",
                 "avg_hotel_price")


def default_run_ts(run_date: dt.date) -> dt.datetime:
    """The daily build instant: 04:00 Asia/Jakarta on ``run_date``, as UTC."""
    return dt.datetime.combine(run_date, dt.time(4, 0)) - dt.timedelta(hours=7)


def build_dimension(name: str, source: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """One of the five type-1 dimensions from its source table."""
    _, key, attributes = DIMENSIONS[name]
    return scd1_dimension(source, key, attributes, run_ts)


def build_calendar(spark: SparkSession, run_date: dt.date, run_ts: dt.datetime) -> DataFrame:
    """``dim_date``: every day from 2010-01-01 to ``run_date``."""
    return calendar_dimension(spark, run_date, run_ts)


def calendar_size(run_date: dt.date) -> int:
    return calendar_days(CALENDAR_START, run_date)


def build_fact_flight_bookings(flights: DataFrame, dim_customers: DataFrame, dim_airlines: DataFrame,
                               dim_aircrafts: DataFrame, dim_airports: DataFrame,
                               dim_rows: Mapping[str, int] | None = None) -> DataFrame:
    """The 13 booking columns plus five surrogate keys, one row per booking row.

    Aircraft, airline and airport dimensions are small and broadcast after a
    size check; the customer dimension grows with the business and is
    broadcast only while it stays under the bound, else shuffle-joined.
    ``dim_rows`` gives known dimension row counts (by dimension name);
    without it the four dimensions are counted together in one job.
    """
    known = dict(dim_rows or bounded_counts({"dim_airlines": dim_airlines, "dim_aircrafts": dim_aircrafts,
                                             "dim_airports": dim_airports, "dim_customers": dim_customers}))
    fact = flights.select(*FLIGHT_COLUMNS)
    fact = dimension_lookup(fact, dim_airlines, "airline_id", "nk_airline_id", "sk_airline_id",
                            dim_rows=known.get("dim_airlines"))
    fact = dimension_lookup(fact, dim_aircrafts, "aircraft_id", "nk_aircraft_id", "sk_aircraft_id",
                            dim_rows=known.get("dim_aircrafts"))
    fact = role_playing_lookup(fact, dim_airports, {"airport_src": "sk_airport_src",
                                                    "airport_dst": "sk_airport_dst"},
                               "nk_airport_id", "sk_airport_id", dim_rows=known.get("dim_airports"))
    fact = dimension_lookup(fact, dim_customers, "customer_id", "nk_customer_id", "sk_customer_id",
                            dim_rows=known.get("dim_customers"))
    return fact.select(*FLIGHT_COLUMNS, "sk_customer_id", "sk_airline_id", "sk_aircraft_id",
                       "sk_airport_src", "sk_airport_dst")


def build_fact_hotel_bookings(hotels: DataFrame, dim_customers: DataFrame, dim_hotels: DataFrame,
                              dim_rows: Mapping[str, int] | None = None) -> DataFrame:
    """The 7 booking columns plus customer and hotel surrogate keys."""
    known = dict(dim_rows or bounded_counts({"dim_hotels": dim_hotels, "dim_customers": dim_customers}))
    fact = hotels.select(*HOTEL_COLUMNS)
    fact = dimension_lookup(fact, dim_hotels, "hotel_id", "nk_hotel_id", "sk_hotel_id",
                            dim_rows=known.get("dim_hotels"))
    fact = dimension_lookup(fact, dim_customers, "customer_id", "nk_customer_id", "sk_customer_id",
                            dim_rows=known.get("dim_customers"))
    return fact.select(*HOTEL_COLUMNS, "sk_customer_id", "sk_hotel_id")


def build_daily_flight_metrics(flights: DataFrame, calendar: DataFrame,
                               calendar_rows: int | None = None) -> DataFrame:
    return daily_metrics(flights, calendar, "departure_date", "total_flight_bookings",
                         "avg_flight_price", calendar_rows=calendar_rows)


def build_daily_hotel_metrics(hotels: DataFrame, calendar: DataFrame,
                              calendar_rows: int | None = None) -> DataFrame:
    return daily_metrics(hotels, calendar, "check_in_date", "total_hotel_bookings",
                         "avg_hotel_price", calendar_rows=calendar_rows)


def build_drill_across(flight_daily: DataFrame, hotel_daily: DataFrame) -> DataFrame:
    """Daily flight and hotel aggregates side by side, gaps left NULL."""
    out = drill_across(flight_daily, hotel_daily, "date_id", "fact_date")
    return out.select("fact_date", "total_flight_bookings", "avg_flight_price",
                      "total_hotel_bookings", "avg_hotel_price")


def fill_daily(drilled: DataFrame) -> DataFrame:
    """Zeros for a missing side: count 0 and average 0.00."""
    return drilled.select(
        "fact_date",
        coalesce_default("total_flight_bookings", 0).cast("bigint").alias("total_flight_bookings"),
        coalesce_default("total_hotel_bookings", 0).cast("bigint").alias("total_hotel_bookings"),
        coalesce_default("avg_flight_price", Decimal("0.00")).cast("decimal(18,2)").alias("avg_flight_price"),
        coalesce_default("avg_hotel_price", Decimal("0.00")).cast("decimal(18,2)").alias("avg_hotel_price"),
    )


def build_fact_daily_bookings(fact_flights: DataFrame, fact_hotels: DataFrame, calendar: DataFrame,
                              calendar_rows: int | None = None) -> DataFrame:
    """Per calendar day: flight departures and hotel check-ins with averages.

    Each side is aggregated before the two meet (the join is between two
    tables of at most one row per day plus a NULL row), so its cost does not
    grow with the bookings.  Out-of-calendar and NULL days form one NULL row
    per side; those never pair, so up to two rows have a NULL ``fact_date``.
    """
    flights = build_daily_flight_metrics(fact_flights, calendar, calendar_rows)
    hotels = build_daily_hotel_metrics(fact_hotels, calendar, calendar_rows)
    return fill_daily(build_drill_across(flights, hotels))


def _monthly_side(fact: DataFrame, calendar: DataFrame, date_col: str, side: str,
                  calendar_rows: int | None) -> DataFrame:
    keyed = calendar_lookup(fact.select(date_col, "price"), calendar, date_col, calendar_rows=calendar_rows)
    return keyed.groupBy(F.year("date_id").cast("int").alias("year"),
                         F.month("date_id").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias(f"total_{side}_bookings"), exact_rounded_avg("price").alias(f"avg_{side}_price"))


def build_monthly_bookings(fact_flights: DataFrame, fact_hotels: DataFrame, calendar: DataFrame,
                           calendar_rows: int | None = None) -> DataFrame:
    """Per calendar month: flight departures and hotel check-ins with exact averages.

    The monthly roll-up of the daily fact, computed from the booking facts
    (an average of daily averages would weight days wrongly).  Days outside
    the calendar form one NULL month per side, which never pair; a missing
    side counts 0 with average 0.00.
    """
    f = _monthly_side(fact_flights, calendar, "departure_date", "flight", calendar_rows)
    h = _monthly_side(fact_hotels, calendar, "check_in_date", "hotel", calendar_rows)
    h = h.withColumnRenamed("year", "h_year").withColumnRenamed("month", "h_month")
    joined = f.join(h, (f["year"] == h["h_year"]) & (f["month"] == h["h_month"]), "full")
    zero = F.lit(Decimal("0.00")).cast("decimal(18,2)")
    return joined.select(
        F.coalesce("year", "h_year").alias("year"), F.coalesce("month", "h_month").alias("month"),
        F.coalesce("total_flight_bookings", F.lit(0)).cast("bigint").alias("total_flight_bookings"),
        F.coalesce("total_hotel_bookings", F.lit(0)).cast("bigint").alias("total_hotel_bookings"),
        F.coalesce("avg_flight_price", zero).alias("avg_flight_price"),
        F.coalesce("avg_hotel_price", zero).alias("avg_hotel_price"))

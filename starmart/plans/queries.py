"""Named queries over a folder of source Parquet tables.

Every function takes ``(spark, root)``, where ``root`` holds the source
tables as ``<root>/<table>.parquet``, plus keyword parameters with the
defaults of a daily run for 2025-01-11, and returns a DataFrame.  Queries
whose work includes storing a table write it to a fresh folder under the
session's shared folder (``spark.checkpoint.dir``) and return what they read
back.
"""

from __future__ import annotations

import datetime as dt
import uuid
from contextlib import contextmanager
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import (
    calendar_year,
    day_of_month,
    exact_rounded_avg,
    iso_week,
    month_of_year,
    quarter_of_year,
    surrogate_key,
    weekday_name,
)
from starmart.jobs.elt import (
    build_mart,
    land_tables,
    landing_folder,
    run_concurrently,
    stored_counts,
    write_quality_report,
)
from starmart.jobs.elt import elt_job as run_elt_job
from starmart.operators import aggregates
from starmart.operators.dimensions import scd1_dimension
from starmart.operators.lookups import calendar_lookup, dimension_lookup
from starmart.operators.lookups import inner_join as join_on_key
from starmart.operators.lookups import role_playing_lookup as lookup_roles
from starmart.plans import analyses, landing, mart, reports, schemas
from starmart.session import fresh_dir, read_source
from starmart.sources.catalog import register_parquet_tables
from starmart.sources.statements import parameterized_query
from starmart.sources.tables import TableStore

RUN_DATE = mart.DEFAULT_RUN_DATE


def _ts(run_date: dt.date, run_ts: dt.datetime | None) -> dt.datetime:
    return run_ts if run_ts is not None else mart.default_run_ts(run_date)


def _stored(spark: SparkSession, name: str, df: DataFrame, purpose: str = "mart") -> DataFrame:
    """Replace table ``name`` in a fresh store and read it back."""
    store = TableStore(spark, fresh_dir(spark, purpose))
    store.replace(name, df)
    return store.read(name)


def _dim(spark: SparkSession, root: str, name: str, run_ts: dt.datetime) -> DataFrame:
    source = mart.DIMENSIONS[name][0]
    return mart.build_dimension(name, read_source(spark, root, source), run_ts)


def _calendar(spark: SparkSession, run_date: dt.date, run_ts: dt.datetime) -> DataFrame:
    return mart.build_calendar(spark, run_date, run_ts)


# -- dimensions ---------------------------------------------------------------
def scd1_dimension_hotel(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE,
                         run_ts: dt.datetime | None = None) -> DataFrame:
    """Generic type-1 dimension over ``hotel`` keyed by hotel_id with name and city."""
    dim = scd1_dimension(read_source(spark, root, "hotel"), "hotel_id", ["hotel_name", "city"],
                         _ts(run_date, run_ts))
    return _stored(spark, "dim_hotel_names", dim)


def dim_aircrafts(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE,
                  run_ts: dt.datetime | None = None) -> DataFrame:
    """The aircraft dimension, stored and read back; text keys are hashed as written."""
    return _stored(spark, "dim_aircrafts", _dim(spark, root, "dim_aircrafts", _ts(run_date, run_ts)))


def dim_airlines(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE,
                 run_ts: dt.datetime | None = None) -> DataFrame:
    """The airline dimension, stored and read back; nothing is cleaned."""
    return _stored(spark, "dim_airlines", _dim(spark, root, "dim_airlines", _ts(run_date, run_ts)))


def dim_airports(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE,
                 run_ts: dt.datetime | None = None) -> DataFrame:
    """The airport dimension, stored and read back; source defects are kept."""
    return _stored(spark, "dim_airports", _dim(spark, root, "dim_airports", _ts(run_date, run_ts)))


def dim_customers(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE,
                  run_ts: dt.datetime | None = None) -> DataFrame:
    """The customer dimension, stored and read back; names, dates and codes unchanged."""
    return _stored(spark, "dim_customers", _dim(spark, root, "dim_customers", _ts(run_date, run_ts)))


def dim_hotels(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE,
               run_ts: dt.datetime | None = None) -> DataFrame:
    """The hotel dimension (from the table named hotel), stored and read back."""
    return _stored(spark, "dim_hotels", _dim(spark, root, "dim_hotels", _ts(run_date, run_ts)))


def dim_date(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE,
             run_ts: dt.datetime | None = None) -> DataFrame:
    """The calendar, 2010-01-01 to ``run_date``; ``root`` is not read."""
    return _stored(spark, "dim_date", _calendar(spark, run_date, _ts(run_date, run_ts)))


# -- keys and lookups -----------------------------------------------------------
def customer_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Surrogate key of each distinct customer_id of the flight bookings."""
    ids = read_source(spark, root, "flight_bookings").select("customer_id").distinct()
    return ids.select("customer_id", surrogate_key("customer_id").alias("sk"))


def hotel_bookings_with_customer_key(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE,
                                     run_ts: dt.datetime | None = None) -> DataFrame:
    """Hotel bookings with the customer dimension's surrogate key attached."""
    dim = _dim(spark, root, "dim_customers", _ts(run_date, run_ts))
    return dimension_lookup(read_source(spark, root, "hotel_bookings"), dim, "customer_id",
                            "nk_customer_id", "sk_customer_id")


def flight_airport_keys(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE,
                        run_ts: dt.datetime | None = None) -> DataFrame:
    """Origin and destination airport keys of each flight booking."""
    dim = _dim(spark, root, "dim_airports", _ts(run_date, run_ts))
    flights = read_source(spark, root, "flight_bookings").select(
        "trip_id", "flight_number", "seat_number", "airport_src", "airport_dst")
    return lookup_roles(flights, dim, {"airport_src": "sk_airport_src", "airport_dst": "sk_airport_dst"},
                        "nk_airport_id", "sk_airport_id")


def flight_calendar_keys(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE,
                         run_ts: dt.datetime | None = None) -> DataFrame:
    """Each flight booking's departure day mapped to the calendar key."""
    flights = read_source(spark, root, "flight_bookings").select(
        "trip_id", "flight_number", "seat_number", "departure_date")
    return calendar_lookup(flights, _calendar(spark, run_date, _ts(run_date, run_ts)), "departure_date",
                           calendar_rows=mart.calendar_size(run_date))


def daily_side_by_side(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE,
                       run_ts: dt.datetime | None = None) -> DataFrame:
    """Daily flight and hotel aggregates joined on the day, gaps left NULL."""
    cal = _calendar(spark, run_date, _ts(run_date, run_ts))
    n = mart.calendar_size(run_date)
    flights = mart.build_daily_flight_metrics(read_source(spark, root, "flight_bookings"), cal, n)
    hotels = mart.build_daily_hotel_metrics(read_source(spark, root, "hotel_bookings"), cal, n)
    return mart.build_drill_across(flights, hotels)


def flights_with_hotel_stays(spark: SparkSession, root: str) -> DataFrame:
    """Flight bookings paired with hotel bookings of the same trip (NULL-safe)."""
    return join_on_key(read_source(spark, root, "flight_bookings"),
                       read_source(spark, root, "hotel_bookings"), "trip_id")


def daily_flight_metrics(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE,
                         run_ts: dt.datetime | None = None) -> DataFrame:
    """Rows and exact rounded mean price per calendar day of departure."""
    cal = _calendar(spark, run_date, _ts(run_date, run_ts))
    return mart.build_daily_flight_metrics(read_source(spark, root, "flight_bookings"), cal,
                                           mart.calendar_size(run_date))


def daily_hotel_metrics(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE,
                        run_ts: dt.datetime | None = None) -> DataFrame:
    """Rows and exact rounded mean price per calendar day of check-in."""
    cal = _calendar(spark, run_date, _ts(run_date, run_ts))
    return mart.build_daily_hotel_metrics(read_source(spark, root, "hotel_bookings"), cal,
                                          mart.calendar_size(run_date))


def monthly_bookings(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE,
                     run_ts: dt.datetime | None = None) -> DataFrame:
    """Monthly roll-up of flight departures and hotel check-ins over the calendar."""
    ts = _ts(run_date, run_ts)
    return mart.build_monthly_bookings(read_source(spark, root, "flight_bookings"),
                                       read_source(spark, root, "hotel_bookings"), _calendar(spark, run_date, ts),
                                       mart.calendar_size(run_date))


def daily_bookings(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE,
                   run_ts: dt.datetime | None = None) -> DataFrame:
    """The daily fact as a lazy plan over the sources, nothing stored; it needs no surrogate keys."""
    return mart.fill_daily(daily_side_by_side(spark, root, run_date, run_ts))


# -- calendar and numeric functions -----------------------------------------------------
def departure_date_parts(spark: SparkSession, root: str) -> DataFrame:
    """Year, quarter, month and day of each distinct departure date."""
    d = F.col("departure_date")
    days = read_source(spark, root, "flight_bookings").select(d).filter(d.isNotNull()).distinct()
    return days.select(d, calendar_year(d).alias("year"), quarter_of_year(d).alias("quarter"),
                       month_of_year(d).alias("month"), day_of_month(d).alias("day"))


def check_in_iso_weeks(spark: SparkSession, root: str) -> DataFrame:
    """ISO week and calendar year of each distinct check-in date."""
    d = F.col("check_in_date")
    days = read_source(spark, root, "hotel_bookings").select(d).filter(d.isNotNull()).distinct()
    return days.select(d, iso_week(d).alias("week"), calendar_year(d).alias("year"))


def departure_weekday_names(spark: SparkSession, root: str) -> DataFrame:
    """Padded English weekday name of each distinct departure date."""
    d = F.col("departure_date")
    days = read_source(spark, root, "flight_bookings").select(d).filter(d.isNotNull()).distinct()
    return days.select(d, weekday_name(d).alias("day_of_week"))


def airline_average_price(spark: SparkSession, root: str) -> DataFrame:
    """Exact mean price per airline, rounded half away from zero."""
    return (read_source(spark, root, "flight_bookings").groupBy("airline_id")
            .agg(exact_rounded_avg("price").alias("avg_price")))


def dense_daily_hotel_series(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE,
                             run_ts: dt.datetime | None = None) -> DataFrame:
    """Every calendar day with its hotel check-ins, zeros where there are none."""
    ts = _ts(run_date, run_ts)
    cal = _calendar(spark, run_date, ts).select("date_id")
    daily = mart.build_daily_hotel_metrics(read_source(spark, root, "hotel_bookings"), cal,
                                           mart.calendar_size(run_date)).filter(F.col("date_id").isNotNull())
    return cal.join(daily, "date_id", "left").select(
        "date_id",
        F.coalesce("total_hotel_bookings", F.lit(0)).cast("bigint").alias("total_hotel_bookings"),
        F.coalesce("avg_hotel_price", F.lit(Decimal("0.00"))).cast("decimal(18,2)").alias("avg_hotel_price"))


# -- top-10 reports ----------------------------------------------------------------------
def latest_daily_bookings(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE,
                          run_ts: dt.datetime | None = None, n: int = 10) -> DataFrame:
    """The ``n`` latest days of the daily fact, NULL days first."""
    return reports.latest_daily(daily_bookings(spark, root, run_date, run_ts), n)


def latest_flight_bookings(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` latest flight bookings by departure date, NULL dates first."""
    return reports.latest_flights(read_source(spark, root, "flight_bookings"), n)


def latest_hotel_bookings(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` latest hotel bookings by check-in date, NULL dates first."""
    return reports.latest_hotels(read_source(spark, root, "hotel_bookings"), n)


def _sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: read_source(spark, root, t) for t in schemas.SOURCE_TABLES}


def mart_quality_report(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE,
                        run_ts: dt.datetime | None = None) -> DataFrame:
    """Build and store the mart, then run and store its 47 declared checks."""
    store = TableStore(spark, fresh_dir(spark, "mart"))
    build_mart(spark, store, _sources(spark, root), run_date, _ts(run_date, run_ts))
    write_quality_report(store, fail_on_check=False)
    return store.read("quality_report")


def unmatched_lookup_counts(spark: SparkSession, root: str) -> DataFrame:
    """NULL and orphan references per fact and dimension role."""
    src = _sources(spark, root)
    flights = reports.unmatched_lookups(src["flight_bookings"], "fact_flight_bookings", {
        "customer_id": (src["customers"], "customer_id"), "airline_id": (src["airlines"], "airline_id"),
        "aircraft_id": (src["aircrafts"], "aircraft_id"), "airport_src": (src["airports"], "airport_id"),
        "airport_dst": (src["airports"], "airport_id")})
    hotels = reports.unmatched_lookups(src["hotel_bookings"], "fact_hotel_bookings", {
        "customer_id": (src["customers"], "customer_id"), "hotel_id": (src["hotel"], "hotel_id")})
    return flights.unionByName(hotels)


def out_of_calendar_bookings(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Bookings outside the calendar by side and reason, with counts and sums."""
    return reports.out_of_calendar(read_source(spark, root, "flight_bookings"), "flight", "departure_date",
                                   run_date).unionByName(
        reports.out_of_calendar(read_source(spark, root, "hotel_bookings"), "hotel", "check_in_date", run_date))


def approx_distinct_keys(spark: SparkSession, root: str, rsd: float = 0.015) -> DataFrame:
    """Exact rows and approximate distinct non-NULL values of key columns.

    One pass per table with a HyperLogLog++ sketch per column; the default
    relative standard deviation keeps a 5% error more than four standard
    deviations away, while the sketches stay small.
    """
    parts = []
    for table, cols in (("flight_bookings", ("trip_id", "customer_id", "flight_number", "seat_number")),
                        ("hotel_bookings", ("trip_id", "customer_id", "hotel_id"))):
        df = read_source(spark, root, table)
        one = df.agg(F.count(F.lit(1)).alias("rows"),
                     *[F.approx_count_distinct(c, rsd).alias(f"d_{c}") for c in cols])
        stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                               F.col(f"d_{c}").cast("double").alias("approx_distinct"))
                                      for c in cols]))
        parts.append(one.select(F.lit(table).alias("table_name"), "rows", stacked.alias("s"))
                     .select("table_name", "s.column_name", "rows", "s.approx_distinct"))
    return parts[0].unionByName(parts[1])


def source_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each source table and data lines of each landed file."""
    tables = aggregates.row_counts({t: read_source(spark, root, t) for t in schemas.SOURCE_TABLES})
    files = (read_source(spark, root, "extract_lines").groupBy(F.col("file_name").alias("name"))
             .agg(F.count_if(F.col("line_no") > 0).alias("rows")))
    return tables.unionByName(files)


# -- analyses --------------------------------------------------------------------------------------
def customer_behavior(spark: SparkSession, root: str) -> DataFrame:
    """How often, how much and over what period each customer books flights and hotels."""
    return analyses.customer_behavior(*(read_source(spark, root, t)
                                        for t in ("customers", "flight_bookings", "hotel_bookings")))


def hotel_occupancy(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Booked stays per hotel and night of the calendar."""
    return analyses.hotel_occupancy(read_source(spark, root, "hotel_bookings"), read_source(spark, root, "hotel"), run_date)


def trip_overview(spark: SparkSession, root: str) -> DataFrame:
    """Each trip's flights, hotel stay and total price in one row."""
    return analyses.trip_overview(read_source(spark, root, "flight_bookings"), read_source(spark, root, "hotel_bookings"))


def airline_price_trend(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Monthly mean ticket price of each airline and its change."""
    return analyses.airline_price_trend(read_source(spark, root, "flight_bookings"), read_source(spark, root, "airlines"),
                                        run_date)


def daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Bookings and price sums per side and day, from the full booking tables."""
    return analyses.daily_totals(read_source(spark, root, "flight_bookings"), read_source(spark, root, "hotel_bookings"))


def constrained_load(spark: SparkSession, root: str) -> DataFrame:
    """Load both booking tables under the declared constraints and list what the other rows break."""
    return analyses.constrained_load(TableStore(spark, fresh_dir(spark, "constrained")), _sources(spark, root))


# -- landed files ------------------------------------------------------------------------------
def landed_null_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file and column: fields holding a NULL token, and data lines."""
    return landing.null_token_counts(read_source(spark, root, "extract_lines"))


def landed_column_types(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file and column: the inferred type."""
    return landing.inferred_column_types(read_source(spark, root, "extract_lines"))


def staged_hotel_bookings(spark: SparkSession, root: str) -> DataFrame:
    """The landed hotel bookings file typed by the declared schema."""
    return landing.typed_table_from_lines(read_source(spark, root, "extract_lines"), "hotel_bookings.csv",
                                          "hotel_bookings")


def landed_check_in_dates(spark: SparkSession, root: str) -> DataFrame:
    """Line number and strictly parsed check-in date of each landed booking line."""
    return landing.check_in_dates_from_lines(read_source(spark, root, "extract_lines"))


def customer_trips_in_period(spark: SparkSession, root: str, cid: int = 1000001,
                             date_from: dt.date = dt.date(2024, 1, 1),
                             date_to: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """A customer's flight bookings between two dates, parameters bound by name."""
    sql = ("SELECT trip_id, flight_number, departure_date, travel_class, seat_number, price FROM {bookings} "
           "WHERE customer_id = :cid AND departure_date BETWEEN :date_from AND :date_to")
    return parameterized_query(spark, sql, {"cid": cid, "date_from": date_from, "date_to": date_to},
                               bookings=read_source(spark, root, "flight_bookings"))


@contextmanager
def source_database(spark: SparkSession, root: str):
    """The seven source tables exposed as a catalog database for the time of a job (no copy)."""
    tables = {t: f"{root.rstrip('/')}/{t}.parquet" for t in schemas.SOURCE_TABLES}
    source = register_parquet_tables(spark, f"travel_source_{uuid.uuid4().hex[:8]}", fresh_dir(spark, "catalog"), tables)
    try:
        yield source
    finally:
        source.forget()


def extract_schema(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Land every table of the source database as CSV under the run date; data lines of each."""
    with source_database(spark, root) as source:
        landed = land_tables(spark, source, landing_folder(fresh_dir(spark, "landing"), run_date))
    return spark.createDataFrame(sorted(landed.items()), "table_name string, rows bigint")


def mart_build(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE,
               run_ts: dt.datetime | None = None) -> DataFrame:
    """Write the nine mart tables from the source tables; their row counts."""
    store = TableStore(spark, fresh_dir(spark, "mart"))
    names = build_mart(spark, store, _sources(spark, root), run_date, _ts(run_date, run_ts))
    return stored_counts([(store, names)])


def elt_job(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE, run_ts: dt.datetime | None = None,
            fail_on_check: bool = False) -> DataFrame:
    """The daily job over the source database; stored tables and row counts.

    The test tables carry deliberate defects, so checks are reported without
    failing the run unless ``fail_on_check``.
    """
    with source_database(spark, root) as source:
        return run_elt_job(spark, source, run_date, _ts(run_date, run_ts), fresh_dir(spark, "elt"),
                           fail_on_check=fail_on_check)

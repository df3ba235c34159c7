"""Reports and the constrained load on small made-up bookings whose results are known."""

import datetime as dt
from decimal import Decimal

from starmart.operators.dimensions import calendar_dimension
from starmart.plans import analyses, mart, reports, schemas
from starmart.session import fresh_dir
from starmart.sources.tables import TableStore

RUN_DATE = dt.date(2020, 3, 1)
FLOWN = "departure_date date, price bigint"
STAYED = "check_in_date date, price bigint"


def calendar(spark):
    return calendar_dimension(spark, RUN_DATE, dt.datetime(2020, 3, 1, 21, 0))


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_monthly_roll_up_averages_bookings_and_keeps_null_months_apart(spark):
    flights = spark.createDataFrame([(dt.date(2020, 1, 5), 100), (dt.date(2020, 1, 5), 101), (dt.date(2020, 1, 6), 10),
                                     (None, 4), (dt.date(2009, 12, 31), 8)], FLOWN)
    hotels = spark.createDataFrame([(dt.date(2020, 2, 1), None), (dt.date(2020, 3, 2), 5)], STAYED)
    zero = Decimal("0.00")
    found = mart.build_monthly_bookings(flights, hotels, calendar(spark), mart.calendar_size(RUN_DATE))
    assert rows(found) == {(2020, 1, 3, 0, Decimal("70.33"), zero), (2020, 2, 0, 1, zero, zero),
                           (None, None, 2, 0, Decimal("6.00"), zero), (None, None, 0, 1, zero, Decimal("5.00"))}
    assert found.count() == 4


def test_reconciliation_counts_null_days_and_shows_a_lost_row(spark):
    flights = spark.createDataFrame([(dt.date(2020, 1, 5), 1), (None, 2), (dt.date(2021, 1, 1), 3)], FLOWN)
    hotels = spark.createDataFrame([(dt.date(2020, 1, 5), 1)], STAYED)
    daily = mart.build_fact_daily_bookings(flights, hotels, calendar(spark), mart.calendar_size(RUN_DATE))
    assert rows(reports.daily_reconciliation(flights, hotels, daily)) == {("flight", 3, 3, True), ("hotel", 1, 1, True)}
    lossy = daily.where("fact_date is not null")
    assert rows(reports.daily_reconciliation(flights, hotels, lossy)) == {("flight", 3, 1, False), ("hotel", 1, 1, True)}


def test_unmatched_lookups_part_null_from_orphan_references(spark):
    fact = spark.createDataFrame([(1, 7), (1, None), (9, 7), (9, 7), (None, 7)], "customer_id bigint, hotel_id bigint")
    customers, hotels = spark.createDataFrame([(1,)], "customer_id bigint"), spark.createDataFrame([(7,)], "hotel_id bigint")
    found = reports.unmatched_lookups(fact, "stays", {"customer_id": (customers, "customer_id"), "hotel_id": (hotels, "hotel_id")})
    assert rows(found) == {("stays", "customer_id", 1, 2, 5), ("stays", "hotel_id", 1, 0, 5)}


def test_out_of_calendar_takes_both_ends_of_the_calendar_as_inside(spark):
    early, late = dt.date(2009, 12, 31), dt.date(2020, 3, 2)
    bookings = spark.createDataFrame([(None, 1), (early, 2), (early, 3), (dt.date(2010, 1, 1), 4), (RUN_DATE, 5), (late, None)],
                                     FLOWN)
    assert rows(reports.out_of_calendar(bookings, "flight", "departure_date", RUN_DATE)) == {
        ("flight", "null_date", 1, 1, None, None), ("flight", "before_calendar", 2, 5, early, early),
        ("flight", "after_run_date", 1, None, late, late)}


def test_constrained_load_sets_aside_what_breaks_a_rule_and_a_rerun_replaces_it(spark):
    def table(name, *records):
        schema = schemas.source_schema(name)
        return spark.createDataFrame([tuple(r.get(f) for f in schema.names) for r in records], schema)

    def flight(trip, **other):
        return {"trip_id": trip, "flight_number": "F1", "seat_number": "1A"} | other
    parents = {name: table(name, {key[0]: "A" if name == "aircrafts" else 1}) for name, key in schemas.PRIMARY_KEYS.items()
               if not name.endswith("bookings")}
    flights = [flight(1), flight(1), flight(1), flight(2, price=5), flight(2, price=6), flight(3, customer_id=1, aircraft_id="A"),
               flight(4, customer_id=8, travel_class="x" * 33)]
    stays = [{"trip_id": 1, "hotel_id": 1}, {"trip_id": 2, "hotel_id": 2}]
    store = TableStore(spark, fresh_dir(spark, "constrained"))
    sources = parents | {"flight_bookings": table("flight_bookings", *flights), "hotel_bookings": table("hotel_bookings", *stays)}
    found = sorted((r.side, r.trip_id, r.rule, r.column_name or "") for r in analyses.constrained_load(store, sources).collect())
    assert found == [("flight", 1, "primary_key", "")] * 2 + [("flight", 2, "primary_key", "")] * 2 + [
        ("flight", 4, "foreign_key", "customer_id"), ("flight", 4, "length", "travel_class"), ("hotel", 2, "foreign_key", "hotel_id")]
    assert sorted(r.trip_id for r in store.read("flight_bookings").collect()) == [1, 3]
    assert store.read("flight_bookings_rejected").count() == 5
    again = sources | {"flight_bookings": table("flight_bookings", flight(5))}
    analyses.constrained_load(store, again)
    assert [r.trip_id for r in store.read("flight_bookings").collect()] == [5]
    assert store.read("flight_bookings_rejected").count() == 0


def test_bookings_take_the_hotel_version_of_their_check_in(spark):
    history = spark.createDataFrame(
        [(1, dt.datetime(2020, 1, 1, 5), "Rome", "IT", 7.0), (1, dt.datetime(2020, 1, 3, 5), "Milan", "IT", None)],
        "nk_hotel_id bigint, valid_from timestamp_ntz, city string, country string, hotel_score double")
    days = [(1, 1, dt.date(2019, 1, 1)), (2, 1, dt.date(2020, 1, 2)), (3, 1, dt.date(2020, 1, 3)), (4, 1, None),
            (5, None, dt.date(2020, 1, 3)), (6, 2, dt.date(2020, 1, 3))]
    bookings = spark.createDataFrame([(*d, 10) for d in days], "trip_id bigint, hotel_id bigint, check_in_date date, price bigint")
    found = {r.trip_id: r.city for r in analyses.hotel_bookings_as_of(bookings, history).collect()}
    assert found == {1: "Rome", 2: "Rome", 3: "Milan", 4: None, 5: None, 6: None}

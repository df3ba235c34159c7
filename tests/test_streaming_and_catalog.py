"""Streaming jobs with a stop and restart, and catalog sources, on rows built here."""

import datetime as dt
from decimal import Decimal

import pytest

from starmart.plans.schemas import SOURCE_SCHEMAS, source_schema
from starmart.session import fresh_dir
from starmart.sources.catalog import register_parquet_tables
from starmart.sources.tables import TableStore
from starmart.streaming.bookings import (
    current_daily_fact,
    daily_fact_from_totals,
    daily_totals,
    start_daily_fact,
    start_ingest,
)


def _flights(spark, rows):
    return spark.createDataFrame(rows, SOURCE_SCHEMAS["flight_bookings"])


def _flight(trip, day, price, seat="1A"):
    # A made-up booking row; only the key, day and price matter here.
    return (trip, 7, "AI1", 1, "0737", 1, 2, "10:00:00", day, "2h", "economy", seat, price)


def test_ingest_survives_a_restart_without_loss_or_repeats(spark):
    incoming, target, checkpoint = (fresh_dir(spark, p) for p in ("in", "out", "cp"))
    wave1 = [_flight(1, dt.date(2020, 1, 1), 10), _flight(1, dt.date(2020, 1, 1), 10)]  # a row landed twice
    wave2 = [_flight(2, None, None, " 12d"), _flight(3, dt.date(2030, 1, 1), -5)]
    _flights(spark, wave1).write.parquet(f"{incoming}/a")
    start_ingest(spark, f"{incoming}/*", source_schema("flight_bookings"), target, checkpoint).awaitTermination()
    _flights(spark, wave2).write.parquet(f"{incoming}/b")
    start_ingest(spark, f"{incoming}/*", source_schema("flight_bookings"), target, checkpoint).awaitTermination()
    start_ingest(spark, f"{incoming}/*", source_schema("flight_bookings"), target, checkpoint).awaitTermination()
    got = sorted(map(tuple, spark.read.parquet(target).collect()), key=repr)
    assert got == sorted(wave1 + wave2, key=repr)


def test_streamed_daily_fact_equals_the_batch_fact(spark):
    from starmart.plans import mart
    flights_dir, hotels_dir = fresh_dir(spark, "f"), fresh_dir(spark, "h")
    store, checkpoint = TableStore(spark, fresh_dir(spark, "live")), fresh_dir(spark, "cp")
    run_date = dt.date(2010, 1, 5)
    f1 = [_flight(1, dt.date(2010, 1, 1), 100), _flight(1, dt.date(2010, 1, 1), 101)]
    f2 = [_flight(2, dt.date(2009, 1, 1), 5), _flight(3, None, 7), _flight(4, dt.date(2010, 1, 2), None)]
    hotels = spark.createDataFrame([(9, 7, 1, dt.date(2010, 1, 2), dt.date(2010, 1, 3), 50, True),
                                    (10, 7, 1, dt.date(2030, 1, 1), None, 60, None)],
                                   SOURCE_SCHEMAS["hotel_bookings"])
    args = (spark, f"{flights_dir}/*", f"{hotels_dir}/*", source_schema("flight_bookings"),
            source_schema("hotel_bookings"), store, checkpoint)
    _flights(spark, f1).write.parquet(f"{flights_dir}/a")
    hotels.write.parquet(f"{hotels_dir}/a")
    start_daily_fact(*args).awaitTermination()
    _flights(spark, f2).write.parquet(f"{flights_dir}/b")
    start_daily_fact(*args).awaitTermination()
    streamed = sorted(map(tuple, current_daily_fact(store, run_date).collect()), key=repr)
    all_flights = _flights(spark, f1 + f2)
    batch = mart.build_fact_daily_bookings(all_flights, hotels, mart.build_calendar(spark, run_date,
                                                                                   dt.datetime(2010, 1, 5)))
    assert streamed == sorted(map(tuple, batch.collect()), key=repr)
    assert (dt.date(2010, 1, 1), 2, 0, Decimal("100.50"), Decimal("0.00")) in streamed
    one_pass = daily_fact_from_totals(daily_totals(all_flights, hotels), run_date)
    assert sorted(map(tuple, one_pass.collect()), key=repr) == streamed


def test_streamed_fact_outlives_a_failed_batch_and_its_run_date(spark, monkeypatch):
    flights_dir, hotels_dir = fresh_dir(spark, "f"), fresh_dir(spark, "h")
    store = TableStore(spark, fresh_dir(spark, "live"))
    args = (spark, f"{flights_dir}/*", f"{hotels_dir}/*", source_schema("flight_bookings"),
            source_schema("hotel_bookings"), store, fresh_dir(spark, "cp"))
    spark.createDataFrame([], SOURCE_SCHEMAS["hotel_bookings"]).write.parquet(f"{hotels_dir}/a")
    _flights(spark, [_flight(1, dt.date(2010, 1, 1), 100), _flight(2, dt.date(2010, 1, 3), 7)]).write.parquet(f"{flights_dir}/a")
    start_daily_fact(*args).awaitTermination()
    _flights(spark, [_flight(3, dt.date(2010, 1, 1), 50)]).write.parquet(f"{flights_dir}/b")

    def stop(*_args, **_kwargs):
        raise RuntimeError("stopped within the batch")
    with monkeypatch.context() as broken:
        broken.setattr(store, "replace", stop)
        with pytest.raises(Exception, match="stopped within the batch"):
            start_daily_fact(*args).awaitTermination()
    start_daily_fact(*args).awaitTermination()

    def flight_counts(run_date):
        return {r["fact_date"]: r["total_flight_bookings"] for r in current_daily_fact(store, run_date).collect()}
    assert flight_counts(dt.date(2010, 1, 2)) == {dt.date(2010, 1, 1): 2, None: 1}
    assert flight_counts(dt.date(2010, 1, 3)) == {dt.date(2010, 1, 1): 2, dt.date(2010, 1, 3): 1}


def test_catalog_source_lists_and_reads_registered_tables(spark):
    folder = fresh_dir(spark, "src")
    _flights(spark, [_flight(1, dt.date(2020, 1, 1), 10)]).write.parquet(f"{folder}/flight_bookings.parquet")
    spark.createDataFrame([(1, "Hub", "City", 1.0, 1.0)], SOURCE_SCHEMAS["airports"]) \
        .write.parquet(f"{folder}/airports.parquet")
    import uuid
    source = register_parquet_tables(spark, f"src_{uuid.uuid4().hex[:8]}", fresh_dir(spark, "db"),
                                     {"flight_bookings": f"{folder}/flight_bookings.parquet",
                                      "airports": f"{folder}/airports.parquet"})
    assert source.list_tables() == ["airports", "flight_bookings"]
    assert source.read("airports").count() == 1

"""Dimensions, lookups, the daily fact and top-k reports on hand-built rows."""

import datetime as dt
from decimal import Decimal


from starmart.operators.dimensions import calendar_dimension, date_spine, scd1_dimension
from starmart.operators.lookups import dimension_lookup, drill_across, inner_join, role_playing_lookup
from starmart.plans import mart, reports

TS = dt.datetime(2025, 1, 10, 21, 0)


def test_calendar_edges_and_empty_range(spark):
    cal = calendar_dimension(spark, dt.date(2010, 1, 3), TS).orderBy("date_id").collect()
    first = cal[0].asDict()
    assert first["date_id"] == dt.date(2010, 1, 1) and first["year"] == 2010 and first["week"] == 53
    assert first["day_of_week"] == "Friday   " and first["quarter"] == 1 and first["day"] == 1
    assert first["created_at"] == dt.datetime(2025, 1, 11, 4, 0) == first["updated_at"]
    assert len(cal) == 3
    assert date_spine(spark, dt.date(2010, 1, 2), dt.date(2010, 1, 1)).count() == 0


def test_scd1_dimension_keeps_every_row_and_value(spark):
    # Made-up rows: a repeated key, blanks and a literal 'null' text must survive.
    src = spark.createDataFrame([(1, " a ", "null"), (1, " a ", "null"), (2, None, "")], "id bigint, n string, c string")
    dim = scd1_dimension(src, "id", ["n", "c"], TS)
    assert dim.columns == ["sk_id", "nk_id", "n", "c", "created_at", "updated_at"]
    rows = sorted(dim.collect(), key=lambda r: (r["nk_id"], r["n"] is None))
    assert [r["nk_id"] for r in rows] == [1, 1, 2]
    assert rows[0]["n"] == " a " and rows[0]["c"] == "null" and rows[2]["c"] == ""


def test_lookup_gives_null_for_orphans_and_nulls_and_repeats_on_duplicate_keys(spark):
    fact = spark.createDataFrame([(1, 10), (2, 99), (3, None), (4, 20)], "id int, fk bigint")
    dim = spark.createDataFrame([(10, "a"), (20, "b"), (20, "b2")], "nk bigint, sk string")
    out = dimension_lookup(fact, dim, "fk", "nk", "sk").orderBy("id", "sk").collect()
    assert [(r["id"], r["sk"]) for r in out] == [(1, "a"), (2, None), (3, None), (4, "b"), (4, "b2")]
    assert out[0].asDict().keys() == {"id", "fk", "sk"}


def test_lookup_without_broadcast_gives_the_same_rows(spark):
    fact = spark.createDataFrame([(1, 10), (2, 99), (3, None)], "id int, fk bigint")
    dim = spark.createDataFrame([(10, "a")], "nk bigint, sk string")
    a = dimension_lookup(fact, dim, "fk", "nk", "sk").orderBy("id").collect()
    b = dimension_lookup(fact, dim, "fk", "nk", "sk", broadcast_rows=0).orderBy("id").collect()
    assert a == b


def test_role_playing_lookup_is_independent_per_role(spark):
    fact = spark.createDataFrame([(1, 5, 5), (2, 5, 99), (3, None, 6)], "id int, src bigint, dst bigint")
    dim = spark.createDataFrame([(5, "k5"), (6, "k6")], "nk bigint, sk string")
    out = role_playing_lookup(fact, dim, {"src": "sk_src", "dst": "sk_dst"}, "nk", "sk").orderBy("id").collect()
    assert [(r["sk_src"], r["sk_dst"]) for r in out] == [("k5", "k5"), ("k5", None), (None, "k6")]


def test_drill_across_never_matches_null_keys(spark):
    a = spark.createDataFrame([(dt.date(2020, 1, 1), 1), (None, 2)], "d date, x int")
    b = spark.createDataFrame([(dt.date(2020, 1, 1), 3), (None, 4), (dt.date(2020, 1, 2), 5)], "d date, y int")
    rows = drill_across(a, b, "d", "day").collect()
    assert len(rows) == 4
    assert sorted(((r["x"], r["y"]) for r in rows if r["day"] is None), key=repr) == [(2, None), (None, 4)]


def test_inner_join_matches_null_keys_and_suffixes_shared_columns(spark):
    left = spark.createDataFrame([(None, 1, "a"), (7, 2, "b"), (8, 3, "c")], "k bigint, v int, l string")
    right = spark.createDataFrame([(None, 10, "x"), (7, 20, "y"), (7, 21, "z")], "k bigint, v int, r string")
    out = inner_join(left, right, "k")
    assert out.columns == ["k", "v_x", "l", "v_y", "r"]
    assert sorted((tuple(r) for r in out.collect()), key=repr) == sorted([(None, 1, "a", 10, "x"), (7, 2, "b", 20, "y"),
                                                              (7, 2, "b", 21, "z")], key=repr)
    assert inner_join(left, right, "k", null_safe=False).count() == 2


def _bookings(spark):
    # Made-up bookings: two seats of one trip on one day, out-of-calendar days on both sides,
    # and a day whose only prices are NULL.
    flights = spark.createDataFrame([
        (1, dt.date(2010, 1, 1), 100), (1, dt.date(2010, 1, 1), 101), (2, dt.date(2009, 12, 31), 5),
        (3, None, 7), (4, dt.date(2010, 1, 2), None)], "trip_id bigint, departure_date date, price bigint")
    hotels = spark.createDataFrame([
        (9, dt.date(2010, 1, 2), 50), (10, dt.date(2030, 1, 1), 60), (11, dt.date(2010, 1, 3), 70)],
        "trip_id bigint, check_in_date date, price bigint")
    return flights, hotels


def test_daily_fact_edge_cases(spark):
    flights, hotels = _bookings(spark)
    cal = mart.build_calendar(spark, dt.date(2010, 1, 5), TS)
    daily = mart.build_fact_daily_bookings(flights, hotels, cal).collect()
    by_day = {}
    for r in daily:
        by_day.setdefault(r["fact_date"], []).append(r)
    assert len(by_day[None]) == 2  # one NULL row per side
    nulls = sorted((r["total_flight_bookings"], r["total_hotel_bookings"]) for r in by_day[None])
    assert nulls == [(0, 1), (2, 0)]
    d1 = by_day[dt.date(2010, 1, 1)][0]
    assert (d1["total_flight_bookings"], d1["avg_flight_price"], d1["avg_hotel_price"]) == \
        (2, Decimal("100.50"), Decimal("0.00"))
    d2 = by_day[dt.date(2010, 1, 2)][0]
    assert (d2["total_flight_bookings"], d2["avg_flight_price"], d2["total_hotel_bookings"]) == \
        (1, Decimal("0.00"), 1)
    assert sum(r["total_flight_bookings"] for r in daily) == flights.count()
    assert dt.date(2010, 1, 4) not in by_day


def test_latest_reports_put_null_dates_first_and_break_ties(spark):
    flights = spark.createDataFrame(
        [("B", dt.date(2020, 1, 1), "eco", "1A", 5), ("A", dt.date(2020, 1, 1), "eco", "1A", 5),
         ("C", None, "eco", "1A", 5)] + [("D", dt.date(2019, 1, d), None, None, None) for d in range(1, 20)],
        "flight_number string, departure_date date, travel_class string, seat_number string, price bigint")
    out = reports.latest_flights(flights, 10).orderBy("rank").collect()
    assert [r["flight_number"] for r in out[:3]] == ["C", "A", "B"]
    assert [r["rank"] for r in out] == list(range(1, 11))
    assert out[3]["departure_date"] == dt.date(2019, 1, 19)


def test_broadcast_check_skips_counting_frames_estimated_too_big(spark, monkeypatch):
    from starmart.operators import lookups
    dim = spark.range(1).selectExpr("CAST(10 AS BIGINT) AS nk", "'a' AS sk")
    monkeypatch.setattr(lookups, "COUNT_ONLY_BELOW_BYTES", -1)
    assert lookups.bounded_counts({"d": dim}, 5) == {"d": 6}
    plan = lookups.checked_broadcast(dim, 5)._jdf.queryExecution().analyzed().toString()
    assert "broadcast" not in plan.lower()
    monkeypatch.setattr(lookups, "COUNT_ONLY_BELOW_BYTES", 1 << 30)
    assert lookups.bounded_counts({"d": dim}, 5) == {"d": 1}

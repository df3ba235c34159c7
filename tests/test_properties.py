"""Properties over generated bookings: row counts kept, daily totals add up,
histories stay sound."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from starmart.operators.lookups import dimension_lookup
from starmart.plans import mart

DAYS = st.one_of(st.none(), st.dates(dt.date(2009, 12, 25), dt.date(2010, 1, 10)))
PRICES = st.one_of(st.none(), st.integers(-50, 5000))
BOOKINGS = st.lists(st.tuples(st.integers(1, 6), DAYS, PRICES), max_size=25)


@settings(max_examples=8, deadline=None)
@given(flights=BOOKINGS, hotels=BOOKINGS, keys=st.sets(st.integers(1, 6)))
def test_lookups_keep_rows_and_daily_totals_add_up(spark, flights, hotels, keys):
    f = spark.createDataFrame(flights, "customer_id bigint, departure_date date, price bigint")
    h = spark.createDataFrame(hotels, "customer_id bigint, check_in_date date, price bigint")
    dim = spark.createDataFrame([(k, f"k{k}") for k in keys], "nk bigint, sk string")
    looked_up = dimension_lookup(f, dim, "customer_id", "nk", "sk")
    assert looked_up.count() == len(flights)
    assert looked_up.filter("sk IS NOT NULL").count() == sum(1 for c, _, _ in flights if c in keys)
    cal = mart.build_calendar(spark, dt.date(2010, 1, 5), dt.datetime(2010, 1, 5))
    daily = mart.build_fact_daily_bookings(f, h, cal).collect()
    assert sum(r["total_flight_bookings"] for r in daily) == len(flights)
    assert sum(r["total_hotel_bookings"] for r in daily) == len(hotels)
    assert sum(1 for r in daily if r["fact_date"] is None) <= 2
    dates = [r["fact_date"] for r in daily if r["fact_date"] is not None]
    assert len(dates) == len(set(dates))


SNAPSHOT = st.dictionaries(st.integers(1, 5), st.one_of(st.none(), st.sampled_from(["A", "B", "C"])), max_size=5)

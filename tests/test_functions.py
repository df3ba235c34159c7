"""Column functions: keys, calendar parts, exact averages, clock, strict dates."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.functions import (
    audit_timestamp,
    exact_rounded_avg,
    iso_week,
    rounded_mean,
    scd_id,
    strict_date,
    surrogate_key,
    weekday_name,
)


def test_surrogate_key_of_text_integers_and_null(spark):
    df = spark.createDataFrame([(1, "0737"), (None, "1E10"), (25, None)], "k bigint, t string")
    rows = df.select(surrogate_key("k").alias("a"), surrogate_key("t").alias("b"),
                     surrogate_key("k", "t").alias("c")).collect()
    assert rows[0]["a"] == "c4ca4238a0b923820dcc509a6f75849b"
    assert rows[1]["a"] == "f14cc5cdce0420f4a5a6b6d9d7b85f39"
    import hashlib
    assert rows[0]["b"] == hashlib.md5(b"0737").hexdigest()
    assert rows[1]["b"] == hashlib.md5(b"1E10").hexdigest()
    assert rows[2]["c"] == hashlib.md5(b"25-_dbt_utils_surrogate_key_null_").hexdigest()


def test_scd_id_hashes_key_bar_and_timestamp_text(spark):
    import hashlib
    row = spark.range(1).select(scd_id(F.lit("abc"), F.lit("2025-01-11 05:00:00").cast("timestamp_ntz"))
                                .alias("s")).collect()[0]
    assert row["s"] == hashlib.md5(b"abc|2025-01-11 05:00:00").hexdigest()


def test_weekday_names_are_full_and_padded_to_nine(spark):
    days = [dt.date(2025, 1, 6) + dt.timedelta(days=i) for i in range(7)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    names = [r[0] for r in df.select(weekday_name("d")).collect()]
    assert names == ["Monday   ", "Tuesday  ", "Wednesday", "Thursday ", "Friday   ", "Saturday ", "Sunday   "]


def test_iso_week_differs_from_calendar_year_at_the_edges(spark):
    df = spark.createDataFrame([(dt.date(2010, 1, 1),), (dt.date(2024, 12, 30),)], "d date")
    assert [r[0] for r in df.select(iso_week("d")).collect()] == [53, 1]


@pytest.mark.parametrize("values,expected", [
    ([1] * 199 + [2], Decimal("1.01")),          # 200 prices summing to 201
    ([1] * 200 + [2], Decimal("1.00")),          # 201 prices summing to 202
    ([-1, 0, 0, 0, 0, 0, 0, 0], Decimal("-0.13")),  # -0.125 rounds away from zero
    ([None, None], None),
    ([None, 5, 6], Decimal("5.50")),
])
def test_exact_rounded_average(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "price bigint")
    assert df.agg(exact_rounded_avg("price")).collect()[0][0] == expected


@settings(max_examples=40, deadline=None)
@given(st.integers(-10**15, 10**15), st.integers(1, 10**7))
def test_rounded_mean_equals_decimal_arithmetic(spark, total, count):
    got = spark.range(1).select(rounded_mean(F.lit(total), F.lit(count))).collect()[0][0]
    q = (abs(Decimal(total)) / Decimal(count)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    assert got == (q if total >= 0 else -q)


def test_audit_timestamp_is_jakarta_wall_time_of_a_utc_instant(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.range(1).select(audit_timestamp(dt.datetime(2025, 1, 10, 21, 0))).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row == dt.datetime(2025, 1, 11, 4, 0)


def test_strict_date_parses_iso_and_keeps_null(spark):
    df = spark.createDataFrame([("2015-05-03",), (None,)], "t string")
    assert [r[0] for r in df.select(strict_date("t", "t")).collect()] == [dt.date(2015, 5, 3), None]


@pytest.mark.parametrize("bad", ["2015-5-3", "03/05/2015", "2015-02-30", "soon"])
def test_strict_date_fails_on_malformed_text_naming_the_column(spark, bad):
    df = spark.createDataFrame([(bad,)], "t string")
    with pytest.raises(Exception, match="check_in_date"):
        df.select(strict_date("t", "check_in_date")).collect()

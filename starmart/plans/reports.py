"""Top-10 reports and diagnostic reports over the mart."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.dimensions import CALENDAR_START
from starmart.operators.topk import top_k


def latest_daily(daily: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` latest days of the daily fact, NULL days first."""
    order = [F.col("fact_date").desc_nulls_first(), F.col("total_flight_bookings").asc_nulls_last(),
             F.col("total_hotel_bookings").asc_nulls_last(), F.col("avg_flight_price").asc_nulls_last(),
             F.col("avg_hotel_price").asc_nulls_last()]
    return top_k(daily, order, n, ["fact_date", "total_flight_bookings", "total_hotel_bookings",
                                   "avg_flight_price", "avg_hotel_price"])


def latest_flights(flights: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` latest departures, NULL dates first, ties on the other columns."""
    order = [F.col("departure_date").desc_nulls_first(), F.col("flight_number").asc_nulls_last(),
             F.col("travel_class").asc_nulls_last(), F.col("seat_number").asc_nulls_last(),
             F.col("price").asc_nulls_last()]
    return top_k(flights, order, n, ["flight_number", "departure_date", "travel_class",
                                     "seat_number", "price"])


def latest_hotels(hotels: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` latest check-ins, NULL dates first, ties on the other columns."""
    order = [F.col("check_in_date").desc_nulls_first(), F.col("hotel_id").asc_nulls_last(),
             F.col("check_out_date").asc_nulls_last(), F.col("price").asc_nulls_last(),
             F.col("breakfast_included").asc_nulls_last()]
    return top_k(hotels, order, n, ["hotel_id", "check_in_date", "check_out_date", "price",
                                    "breakfast_included"])


def daily_reconciliation(fact_flights: DataFrame, fact_hotels: DataFrame, daily: DataFrame) -> DataFrame:
    """Per side: booking fact rows against the sum of the daily fact's totals.

    Three one-row aggregates are stacked and summed per side; no join.
    """
    zero = F.lit(0).cast("bigint")
    parts = [
        fact_flights.agg(F.count(F.lit(1)).alias("fact_rows")).select(
            F.lit("flight").alias("side"), "fact_rows", zero.alias("daily_total")),
        fact_hotels.agg(F.count(F.lit(1)).alias("fact_rows")).select(
            F.lit("hotel").alias("side"), "fact_rows", zero.alias("daily_total")),
        daily.select(F.explode(F.array(
            F.struct(F.lit("flight").alias("side"), F.col("total_flight_bookings").alias("n")),
            F.struct(F.lit("hotel").alias("side"), F.col("total_hotel_bookings").alias("n")))).alias("s"))
        .groupBy(F.col("s.side").alias("side"))
        .agg(F.sum("s.n").cast("bigint").alias("daily_total"))
        .select("side", zero.alias("fact_rows"), "daily_total"),
    ]
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    out = stacked.groupBy("side").agg(F.sum("fact_rows").cast("bigint").alias("fact_rows"),
                                      F.sum("daily_total").cast("bigint").alias("daily_total"))
    out = out.select("side", "fact_rows", "daily_total",
                     (F.col("fact_rows") == F.col("daily_total")).alias("matches"))
    # Both sides are always reported, even when the daily fact is empty.
    return out


def unmatched_lookups(fact: DataFrame, fact_name: str, roles: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per role: fact rows with a NULL reference and with an orphan reference.

    One pass over the fact: each row becomes (role, value) pairs, reduced to
    one row per distinct pair with its count (partial aggregation, so a hot
    value is one row per partition); only those distinct values meet the
    dimensions' keys.
    """
    names = list(roles)
    pairs = F.explode(F.array(*[F.struct(F.lit(r).alias("role"), F.col(r).cast("string").alias("v"))
                                for r in names]))
    counted = (fact.select(pairs.alias("p")).select("p.*")
               .groupBy("role", "v").agg(F.count(F.lit(1)).alias("n")))
    keys = None
    for role, (dim, key) in roles.items():
        one = dim.select(F.lit(role).alias("role"), F.col(key).cast("string").alias("v"))
        keys = one if keys is None else keys.unionByName(one)
    keys = keys.filter(F.col("v").isNotNull()).distinct().withColumn("known", F.lit(True))
    marked = counted.join(keys, ["role", "v"], "left")
    totals = marked.groupBy("role").agg(
        F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).alias("null_reference"),
        F.sum(F.when(F.col("v").isNotNull() & F.col("known").isNull(), F.col("n")).otherwise(0))
        .alias("orphan_reference"),
        F.sum("n").alias("rows"))
    # Every role is reported, also for an empty fact.
    spark = fact.sparkSession
    role_list = spark.createDataFrame([(r,) for r in names], "role string")
    out = role_list.join(totals, "role", "left")
    return out.select(F.lit(fact_name).alias("fact_name"), "role",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("null_reference", "orphan_reference", "rows")])


def out_of_calendar(bookings: DataFrame, side: str, date_col: str, run_date: dt.date,
                    start: dt.date = CALENDAR_START) -> DataFrame:
    """Bookings whose day is NULL, before the calendar or after ``run_date``."""
    d = F.col(date_col)
    reason = (F.when(d.isNull(), F.lit("null_date"))
              .when(d < F.lit(start), F.lit("before_calendar"))
              .when(d > F.lit(run_date), F.lit("after_run_date")))
    return (bookings.select(d.alias("day"), F.col("price"), reason.alias("reason"))
            .filter(F.col("reason").isNotNull())
            .groupBy("reason")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("price").alias("price_sum"),
                 F.min("day").alias("first_day"), F.max("day").alias("last_day"))
            .select(F.lit(side).alias("side"), "reason", "rows", "price_sum", "first_day", "last_day"))

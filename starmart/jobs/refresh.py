"""Bringing stored facts up to date by writing only the days whose bookings changed.

Each refresh adds one load to the booking facts and the daily fact: the whole
content of the days that changed, and nothing of the others.  The small table
``days`` says which load holds each day now, and sums up what the day holds, so
that the next night's bookings can be compared without reading the facts.  It is
replaced last and at once: until then readers see the night before, and a run
that stops half way changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import rounded_mean
from starmart.operators.dimensions import CALENDAR_START
from starmart.plans.mart import build_fact_flight_bookings, build_fact_hotel_bookings
from starmart.sources.tables import TableStore
from starmart.streaming.bookings import daily_fact_from_totals

UNDATED = "undated"  # stands for the day of bookings without a calendar day
DAILY = "fact_daily_bookings"
SIDES = {"flight": ("fact_flight_bookings", "departure_date"), "hotel": ("fact_hotel_bookings", "check_in_date")}


def stored_day(date_column: str, run_date: dt.date) -> Column:
    """The day a booking is stored under: its own, if the calendar up to ``run_date`` has it."""
    day = F.col(date_column)
    return F.when(day.between(F.lit(CALENDAR_START), F.lit(run_date)), day.cast("string")).otherwise(UNDATED)


def summarised(fact: DataFrame, table: str, day: Column) -> DataFrame:
    """Per day: bookings, prices, and two order-free sums over all columns that tell other contents apart."""
    prints = [F.sum(F.xxhash64(F.lit(seed), *fact.columns).cast("decimal(20,0)")).alias(f"print{seed}") for seed in (0, 1)]
    return fact.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("price").cast("decimal(28,0)")).alias("s"), F.count("price").alias("k"),
        *prints).select(F.lit(table).alias("fact"), "*")


def read_refreshed(store: TableStore, table: str) -> DataFrame:
    """A fact kept by :func:`refresh_facts`, as of its last complete run."""
    now = store.read("days").where(F.col("fact") == table).select("day", "load")
    return store.read(table).join(F.broadcast(now), ["day", "load"], "left_semi").drop("day", "load")


def refresh_facts(store: TableStore, sources: Mapping[str, DataFrame], dimensions: Mapping[str, DataFrame],
                  run_date: dt.date) -> DataFrame:
    """Take the two booking facts and the daily fact to ``run_date``, writing only days that changed.

    Returns one row per side and changed day (NULL for bookings outside the
    calendar): bookings and average price before and after.  Changed means that
    any column of a booking did, its surrogate keys included.  Read the facts with
    :func:`read_refreshed`; :func:`fold_loads` frees what later loads replaced.
    """
    d = dimensions
    facts = {"flight": build_fact_flight_bookings(sources["flight_bookings"], d["dim_customers"], d["dim_airlines"],
                                                  d["dim_aircrafts"], d["dim_airports"]),
             "hotel": build_fact_hotel_bookings(sources["hotel_bookings"], d["dim_customers"], d["dim_hotels"])}
    flights, hotels = (summarised(facts[side], table, stored_day(day, run_date)) for side, (table, day) in SIDES.items())
    store.replace("days_tonight", flights.unionByName(hotels))
    tonight = store.read("days_tonight")
    values = tonight.columns[2:]
    before = store.read("days") if store.exists("days") else tonight.withColumn("load", F.lit("")).limit(0)
    old = before.where(F.col("fact") != DAILY).select("fact", "day", "load", *(F.col(c).alias(f"old_{c}") for c in values))
    same = F.lit(True)
    for c in values:
        same = same & F.col(c).eqNullSafe(F.col(f"old_{c}"))
    store.replace("days_compared", tonight.join(old, ["fact", "day"], "full").withColumn("changed", ~same))
    compared = store.read("days_compared")

    load = f"{run_date.isoformat()}-{uuid.uuid4().hex[:8]}"
    # These lists have at most one row a calendar day and side.
    changed = compared.where("changed")
    for side, (table, day) in SIDES.items():
        days = changed.where(F.col("fact") == table).select("day")
        rows = facts[side].withColumn("day", stored_day(day, run_date)).join(F.broadcast(days), "day", "left_semi")
        store.append(table, rows.withColumn("load", F.lit(load)), load)
    days = changed.select("day").distinct()
    totals = tonight.join(F.broadcast(days), "day", "left_semi").select(
        F.when(F.col("fact") == SIDES["flight"][0], "flight").otherwise("hotel").alias("side"),
        F.when(F.col("day") != UNDATED, F.col("day")).cast("date").alias("date_id"), "n", "s", "k")
    daily = daily_fact_from_totals(totals, run_date).withColumn("day", F.coalesce(F.col("fact_date").cast("string"), F.lit(UNDATED)))
    store.append(DAILY, daily.withColumn("load", F.lit(load)), load)

    held = compared.where("n is not null").withColumn("load", F.when(F.col("changed"), F.lit(load)).otherwise(F.col("load")))
    kept = before.where(F.col("fact") == DAILY).join(F.broadcast(days), "day", "left_anti").select("day", "load")
    now = kept.unionByName(days.withColumn("load", F.lit(load))).withColumn("fact", F.lit(DAILY))
    store.replace("days", held.select("fact", "day", *values, "load").unionByName(now, allowMissingColumns=True))

    def price(prefix: str) -> Column:
        return F.coalesce(rounded_mean(f"{prefix}s", f"{prefix}k"), F.lit(0)).cast("decimal(18,2)")
    return changed.select(
        F.when(F.col("fact") == SIDES["flight"][0], "flight").otherwise("hotel").alias("side"),
        F.when(F.col("day") != UNDATED, F.col("day")).cast("date").alias("fact_date"),
        F.coalesce("old_n", F.lit(0)).alias("old_bookings"), F.coalesce("n", F.lit(0)).alias("new_bookings"),
        price("old_").alias("old_avg_price"), price("").alias("new_avg_price"))


def fold_loads(store: TableStore) -> None:
    """Write each fact's present content as one load and free all others, as after many refreshes."""
    load = f"folded-{uuid.uuid4().hex[:8]}"
    tables = [DAILY, *(table for table, _ in SIDES.values())]
    for table in tables:
        now = store.read("days").where(F.col("fact") == table).select("day", "load")
        rows = store.read(table).join(F.broadcast(now), ["day", "load"], "left_semi")
        store.append(table, rows.withColumn("load", F.lit(load)), load)
    store.replace("days", store.read("days").withColumn("load", F.lit(load)))
    for table in tables:
        nothing = store.read(table).limit(0)
        store.replace_parts(table, nothing, F.lit(load), [p for p in store.parts(table) if p != load])

"""Customer, price and as-of analyses of the bookings, and their load under declared constraints."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import rounded_mean
from starmart.operators.dimensions import CALENDAR_START
from starmart.plans.schemas import FOREIGN_KEYS, MAX_LENGTHS, PRIMARY_KEYS
from starmart.sources.tables import TableStore


def customer_behavior(customers: DataFrame, flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Per customer: trips, seats, stays, spending, and first and last day of travel.

    Customers without bookings have zeros.  Bookings without a known customer
    form one row with a NULL ``customer_id``.  Flights are first reduced to one
    row per customer and trip, stays to one per customer, so the join with the
    customers meets few rows of a busy account.
    """
    flown = flights.groupBy("customer_id", "trip_id").agg(
        F.count(F.lit(1)).alias("seats"), F.sum("price").alias("flight_spend"),
        F.min("departure_date").alias("first_day"), F.max("departure_date").alias("last_day"))
    stayed = hotels.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("stays"), F.sum("price").alias("hotel_spend"),
        F.min("check_in_date").alias("first_day"), F.max("check_in_date").alias("last_day"))
    known = customers.select(F.col("customer_id").alias("known_id"))
    booked = flown.unionByName(stayed, allowMissingColumns=True)
    owned = booked.join(known, booked["customer_id"] == known["known_id"], "left").drop("customer_id")
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("bigint")
    return (owned.unionByName(known, allowMissingColumns=True).groupBy(F.col("known_id").alias("customer_id"))
            .agg(F.count_distinct("trip_id").alias("flight_trips"), total("seats").alias("flight_seats"),
                 total("stays").alias("hotel_stays"), total("flight_spend").alias("flight_spend"),
                 total("hotel_spend").alias("hotel_spend"), F.min("first_day").alias("first_day"),
                 F.max("last_day").alias("last_day")))


def airline_price_trend(flights: DataFrame, airlines: DataFrame, run_date: dt.date,
                        start: dt.date = CALENDAR_START) -> DataFrame:
    """Per airline and month: seats, exact mean price, and its change since the last month with prices.

    Flights of unknown airlines are treated as one airline without id and name.
    The join and the window see one row per airline and month.
    """
    day = F.col("departure_date")
    monthly = (flights.where(day.between(F.lit(start), F.lit(run_date)))
               .groupBy(F.col("airline_id").alias("given_id"), F.year(day).alias("year"), F.month(day).alias("month"))
               .agg(F.count(F.lit(1)).alias("seats"), F.count("price").alias("priced"), F.sum("price").alias("total")))
    names = airlines.select("airline_id", "airline_name")
    averaged = (monthly.join(names, monthly["given_id"] == names["airline_id"], "left")
                .groupBy("airline_id", "airline_name", "year", "month")
                .agg(F.sum("seats").alias("seats"), rounded_mean(F.sum("total"), F.sum("priced")).alias("avg_price")))
    earlier = Window.partitionBy("airline_id").orderBy("year", "month").rowsBetween(Window.unboundedPreceding, -1)
    change = F.col("avg_price") - F.last("avg_price", ignorenulls=True).over(earlier)
    return averaged.withColumn("price_change", change.cast("decimal(18,2)"))


def hotel_bookings_as_of(bookings: DataFrame, history: DataFrame) -> DataFrame:
    """Each hotel booking with the hotel's city, country and score as they were on the day of check-in.

    A check-in before the hotel's first version takes that version.  Versions
    are gathered per hotel (there are at most as many as snapshots), so each
    booking meets one row whatever the length of the history.
    """
    versions = history.groupBy("nk_hotel_id").agg(
        F.sort_array(F.collect_list(F.struct("valid_from", "city", "country", "hotel_score"))).alias("versions"))
    begun = F.filter("versions", lambda v: v["valid_from"].cast("date") <= F.col("check_in_date"))
    valid = F.when(F.col("check_in_date").isNotNull(),
                   F.coalesce(F.try_element_at(begun, F.lit(-1)), F.try_element_at("versions", F.lit(1))))
    return (bookings.join(versions, bookings["hotel_id"] == versions["nk_hotel_id"], "left")
            .withColumn("valid", valid)
            .select("trip_id", "hotel_id", "check_in_date", "price", "valid.city", "valid.country", "valid.hotel_score",
                    "valid.valid_from"))


def daily_totals(flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Per side and day as booked: bookings, those with a price, and the sum of the prices.

    The calendar plays no part, so the totals serve the daily fact of any run date.
    """
    def side(name: str, bookings: DataFrame, day: str) -> DataFrame:
        return bookings.groupBy(F.col(day).alias("day")).agg(
            F.count(F.lit(1)).alias("total_bookings"), F.count("price").alias("priced_bookings"),
            F.sum("price").alias("price_sum")).select(F.lit(name).alias("side"), "*")
    return side("flight", flights, "departure_date").unionByName(side("hotel", hotels, "check_in_date"))


def hotel_occupancy(bookings: DataFrame, hotels: DataFrame, run_date: dt.date) -> DataFrame:
    """Booked stays of each hotel on every night of the calendar that has any.

    A stay occupies the nights from check-in up to the day before check-out.
    Rows of one trip are copies of one booking.  Unknown and missing hotels form
    one group.  Arrivals and departures are summed per hotel and day first, so
    the running total meets at most one row a day, however busy the hotel.
    """
    stays = bookings.where("check_out_date > check_in_date").groupBy("trip_id").agg(
        F.min(F.struct("hotel_id", "check_in_date", "check_out_date")).alias("b")).select(
        "b.hotel_id", F.greatest("b.check_in_date", F.lit(CALENDAR_START)).alias("arrival"),
        F.least("b.check_out_date", F.lit(run_date + dt.timedelta(days=1))).alias("departure")).where("departure > arrival")
    moves = stays.select("hotel_id", F.explode(F.array(
        F.struct(F.col("arrival").alias("day"), F.lit(1).alias("change")),
        F.struct(F.col("departure").alias("day"), F.lit(-1).alias("change")))).alias("m"))
    moves = moves.groupBy("hotel_id", "m.day").agg(F.sum("m.change").alias("change"))
    known = hotels.select(F.col("hotel_id").alias("known_id")).distinct()
    moves = moves.join(known, F.col("hotel_id") == F.col("known_id"), "left").groupBy(
        F.col("known_id").alias("hotel_id"), "day").agg(F.sum("change").alias("change"))
    days = Window.partitionBy("hotel_id").orderBy("day")
    spans = moves.select("hotel_id", "day", F.sum("change").over(days).alias("stays"), F.lead("day").over(days).alias("until"))
    return spans.where("stays > 0").select(
        "hotel_id", F.explode(F.sequence("day", F.date_sub("until", 1))).alias("night"), "stays")


def trip_overview(flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Each trip's flights and hotel stay side by side, with the price of the whole.

    Exact repeats count once.  Each table is shuffled once, by trip, which serves
    the removal of repeats, the grouping and the join.
    """
    flown = flights.repartition("trip_id").distinct().groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("flight_seats"), F.min("departure_date").alias("first_departure"),
        F.max("departure_date").alias("last_departure"), F.sum("price").alias("fares"),
        F.collect_set("customer_id").alias("flyers"))
    stayed = hotels.groupBy(F.col("trip_id").alias("stay_id")).agg(
        F.min(F.struct("hotel_id", "check_in_date", "check_out_date", "price", "customer_id")).alias("stay"))
    nobody = F.array().cast("array<long>")
    guest = F.when(F.col("stay.customer_id").isNotNull(), F.array("stay.customer_id")).otherwise(nobody)
    total = F.coalesce("fares", F.lit(0)) + F.coalesce("stay.price", F.lit(0))
    return flown.join(stayed, F.col("trip_id") == F.col("stay_id"), "full").select(
        F.coalesce("trip_id", "stay_id").alias("trip_id"), F.coalesce("flight_seats", F.lit(0)).alias("flight_seats"),
        "first_departure", "last_departure", "stay.hotel_id", "stay.check_in_date", "stay.check_out_date",
        F.when(F.coalesce("fares", "stay.price").isNotNull(), total).alias("total_price"),
        F.size(F.array_union(F.coalesce("flyers", nobody), guest)).cast("long").alias("customers"))


def broken_rules(table: str, rows: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """All ``rows`` of a source table with ``reasons``, the declared rules that each one breaks.

    Of exact copies all but one break the primary key; rows that share a key but
    differ all do.  Copies are counted first and spelled out last, so keys and
    references are judged once for each distinct row.  One shuffle by the key
    serves both the counting of copies and the comparison of rows with that key.
    ``parents`` hold the keys of the parent tables, each once.
    """
    reason = lambda broken, rule, column=None: F.when(
        broken, F.struct(F.lit(rule).alias("rule"), F.lit(column).cast("string").alias("column_name")))
    judged = rows.repartition(*PRIMARY_KEYS[table]).groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    judged = judged.withColumn("variants", F.count(F.lit(1)).over(Window.partitionBy(*PRIMARY_KEYS[table])))
    found = []
    for child, column, parent, key in FOREIGN_KEYS:
        if child == table:
            keys = parents[parent].select(F.col(key).alias(f"known_{column}"))
            judged = judged.join(keys, F.col(column) == F.col(f"known_{column}"), "left")
            found.append(reason(F.col(column).isNotNull() & F.col(f"known_{column}").isNull(), "foreign_key", column))
    found += [reason(F.char_length(column) > most, "length", column) for t, column, most in MAX_LENGTHS if t == table]
    judged = judged.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    found.append(reason((F.col("variants") > 1) | (F.col("copy") > 1), "primary_key"))
    return judged.select(*rows.columns, F.array_compact(F.array(*found)).alias("reasons"))


def constrained_load(store: TableStore, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Load the booking tables under their declared constraints; returns the broken rules.

    Rows that break no rule replace table ``<name>`` of the store, the others
    replace ``<name>_rejected``, whole and with their reasons.  The parents' keys are
    stored first: a join with a stored table can split the rows of a busy
    customer, one with the result of a grouping can't.
    """
    parents = {}
    for _, _, parent, key in FOREIGN_KEYS:
        if parent not in parents:
            store.replace(f"{parent}_keys", sources[parent].select(key).distinct())
            parents[parent] = store.read(f"{parent}_keys")
    broken = []
    for side, table in (("flight", "flight_bookings"), ("hotel", "hotel_bookings")):
        judged = broken_rules(table, sources[table], parents).persist()
        try:
            store.replace(table, judged.where(F.size("reasons") == 0).drop("reasons"))
            store.replace(f"{table}_rejected", judged.where(F.size("reasons") > 0))
        finally:
            judged.unpersist()
        own = [F.col(c) if c in judged.columns else F.lit(None).cast("string").alias(c)
               for c in ("flight_number", "seat_number")]
        broken.append(store.read(f"{table}_rejected").select(
            F.lit(side).alias("side"), "trip_id", *own, F.explode("reasons").alias("reason"))
            .select("side", "trip_id", "flight_number", "seat_number", "reason.rule", "reason.column_name"))
    return broken[0].unionByName(broken[1])

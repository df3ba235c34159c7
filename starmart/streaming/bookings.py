"""Streaming ingest of bookings and a continuously maintained daily fact.

Both jobs read files appended to a folder as an unbounded stream and keep
their progress in a checkpoint folder, so they can be stopped at any moment
and started again without losing or double-counting rows:

* the ingest appends rows to a Parquet folder through Spark's file sink,
  whose commit log makes each micro-batch visible exactly once;
* the daily fact keeps per-(side, day) running totals in streaming state, by
  the bookings' real days, so the state has one row per day met and no
  watermark is needed.  The calendar is applied on reading: days after one
  run date join the fact once a later run date covers them.  Each micro-batch
  replaces the totals table with the complete state, which makes a replayed
  batch harmless.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starmart.functions import rounded_mean
from starmart.operators.dimensions import CALENDAR_START
from starmart.plans.mart import fill_daily
from starmart.sources.tables import TableStore

TOTALS_TABLE = "daily_totals"


def read_stream(spark: SparkSession, folder: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def start_ingest(spark: SparkSession, source_folder: str, schema: StructType, target_folder: str,
                 checkpoint: str, max_files_per_trigger: int | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Append arriving rows, unchanged, to the Parquet folder ``target_folder``.

    Read the result with ``spark.read.parquet(target_folder)``, which lists
    only committed micro-batches.
    """
    stream = read_stream(spark, source_folder, schema, max_files_per_trigger)
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(target_folder)


def daily_totals(flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Rows, price sum and priced rows per side and day (batch or stream)."""
    def keyed(df: DataFrame, side: str, date_col: str) -> DataFrame:
        return df.select(F.lit(side).alias("side"), F.col(date_col).alias("date_id"),
                         F.col("price").cast("decimal(38,0)").alias("price"))
    both = keyed(flights, "flight", "departure_date").unionByName(keyed(hotels, "hotel", "check_in_date"))
    return both.groupBy("side", "date_id").agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("s"),
                                               F.count("price").alias("k"))


def daily_fact_from_totals(totals: DataFrame, run_date: dt.date, start: dt.date = CALENDAR_START) -> DataFrame:
    """The daily bookings fact from per-side totals (at most two NULL days).

    A day outside ``start``..``run_date`` (or NULL) maps to the side's NULL
    group, exactly as a lookup in the calendar of those days would.
    """
    day = F.when(F.col("date_id").between(F.lit(start), F.lit(run_date)), F.col("date_id"))

    def side(name: str) -> DataFrame:
        t = totals.filter(F.col("side") == name).groupBy(day.alias("date_id")).agg(
            *(F.sum(c).alias(c) for c in ("n", "s", "k")))
        return t.select(F.col("date_id").alias(f"{name}_day"), F.col("n").alias(f"total_{name}_bookings"),
                        rounded_mean("s", "k").alias(f"avg_{name}_price"))
    f, h = side("flight"), side("hotel")
    joined = f.join(h, f["flight_day"] == h["hotel_day"], "full")
    drilled = joined.select(F.coalesce("flight_day", "hotel_day").alias("fact_date"), "total_flight_bookings",
                            "total_hotel_bookings", "avg_flight_price", "avg_hotel_price")
    return fill_daily(drilled)


def start_daily_fact(spark: SparkSession, flights_folder: str, hotels_folder: str, flight_schema: StructType,
                     hotel_schema: StructType, store: TableStore, checkpoint: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Maintain ``daily_totals`` in ``store`` from two booking streams."""
    flights = read_stream(spark, flights_folder, flight_schema, max_files_per_trigger)
    hotels = read_stream(spark, hotels_folder, hotel_schema, max_files_per_trigger)
    totals = daily_totals(flights, hotels)

    def publish(batch: DataFrame, epoch: int) -> None:
        store.replace(TOTALS_TABLE, batch)

    writer = (totals.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_daily_fact(store: TableStore, run_date: dt.date) -> DataFrame:
    """The daily fact as of the last completed micro-batch, over the calendar up to ``run_date``."""
    return daily_fact_from_totals(store.read(TOTALS_TABLE), run_date)

"""Erasing the personal data of customers from everything the daily jobs have stored."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.history import HISTORY_TABLES, store_history
from starmart.sources.csv import read_csv, write_csv
from starmart.sources.folders import names_in
from starmart.sources.tables import TableStore

PERSONAL = ("customer_first_name", "customer_family_name", "customer_gender", "customer_birth_date", "customer_phone_number")


def erase_customers(customers: DataFrame, landing_root: str, staging: TableStore, mart: TableStore,
                    histories: TableStore) -> DataFrame:
    """Set the personal columns of ``customers`` (their ``customer_id``) to NULL wherever they are stored.

    Rewrites the landed files of every run date, the staging table, the dimension
    and the history; keys, countries and versions stay.  Rewriting frees the old
    files, so no copy of the values is left.  Returns one row per landed file and
    table: ``data_set, run_date, row_count, erased_rows``.  A landed file is first
    kept in the staging store without the values, then replaced, so it can be
    restored from there if the job stops in between.
    """
    spark = staging.spark
    staging.replace("erased_ids", customers.select(F.col("customer_id").alias("erased_id")).distinct())
    ids, done = staging.read("erased_ids"), []

    def erased(rows: DataFrame, key: str) -> DataFrame:
        marked = rows.join(ids, F.col(key).cast("long") == F.col("erased_id"), "left")
        return marked.select(*(F.when(F.col("erased_id").isNull(), F.col(c)).alias(c) if c in PERSONAL else c
                               for c in rows.columns))

    def report(data_set: str, day: str | None, rows: DataFrame, key: str) -> None:
        hit = rows.join(ids, F.col(key).cast("long") == F.col("erased_id"), "left_semi").count()
        done.append((data_set, day and dt.date.fromisoformat(day), rows.count(), hit))
    for day in names_in(spark, landing_root):
        path = f"{landing_root}/{day}/customers"
        if names_in(spark, path):
            staging.replace("landed_customers", erased(read_csv(spark, path), "customer_id"))
            write_csv(staging.read("landed_customers"), path)
            report("landing", day, read_csv(spark, path), "customer_id")
            staging.replace("landed_customers", staging.read("landed_customers").limit(0))
    for store, table, key in ((staging, "customers", "customer_id"), (mart, "dim_customers", "nk_customer_id")):
        store.replace(table, erased(store.read(table), key))
        report(table, None, store.read(table), key)
    table = HISTORY_TABLES["customer"]
    store_history(histories, table, erased(histories.read(table), "nk_customer_id"))
    report("customer_history", None, histories.read(table), "nk_customer_id")
    return spark.createDataFrame(done, "data_set string, run_date date, row_count long, erased_rows long")

"""Plan properties: no Python UDFs, no cartesian products, top-k without a full sort,
filters and columns pushed to the scan."""

import pytest

from starmart.plans import queries


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_limits_each_partition_before_the_single_partition_exchange(spark, sf001):
    plan = _plan(queries.latest_flight_bookings(spark, sf001))
    assert "TakeOrderedAndProject(limit=10" in plan or "WindowGroupLimit" in plan


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, sf001):
    plan = _plan(queries.customer_trips_in_period(spark, sf001))
    assert "PushedFilters: [IsNotNull(customer_id), IsNotNull(departure_date), EqualTo(customer_id" in plan
    scan = _plan(queries.airline_average_price(spark, sf001))
    assert "ReadSchema: struct<airline_id:bigint,price:bigint>" in scan


def test_lookup_on_a_hot_key_is_split_when_not_broadcast(spark):
    from pyspark.sql import functions as F

    from starmart.operators.lookups import dimension_lookup
    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                "spark.sql.autoBroadcastJoinThreshold": "-1"}
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        # One customer holds a third of the made-up bookings.
        fact = spark.range(0, 120000, numPartitions=4).select(
            F.col("id").alias("trip_id"),
            F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("customer_id"))
        dim = spark.range(0, 120000, numPartitions=4).select(F.col("id").alias("nk"),
                                                             F.md5(F.col("id").cast("string")).alias("sk"))
        out = dimension_lookup(fact, dim, "customer_id", "nk", "sk", broadcast_rows=0)
        rows = out.collect()
        plan = out._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert len(rows) == 120000 and all(r["sk"] is not None for r in rows)
    assert "SortMergeJoin(skew=true)" in plan

"""Landing, staging and storing: nothing is lost, half-written or silently changed."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from starmart.operators.topk import top_k
from starmart.plans.landing import inferred_column_types, null_token_counts
from starmart.session import fresh_dir
from starmart.sources.tables import TableStore


def test_append_that_would_change_a_value_fails(spark):
    store = TableStore(spark, fresh_dir(spark, "tables"))
    store.replace("t", spark.createDataFrame([(1,)], "x long"))
    store.append("t", spark.createDataFrame([(2.0,), (None,)], "x double"))
    with pytest.raises(Exception, match="can't hold 1.7"):
        store.append("t", spark.createDataFrame([(1.7,)], "x double"))
    assert store.rows("t") == 3


def test_file_with_only_a_header_is_reported(spark):
    lines = spark.createDataFrame([("a.csv", 0, "p,q"), ("b.csv", 0, "r"), ("b.csv", 1, "NA")], "file_name string, line_no long, line string")
    assert {tuple(r) for r in null_token_counts(lines).collect()} == {("a.csv", "p", 0, 0), ("a.csv", "q", 0, 0), ("b.csv", "r", 1, 1)}
    assert {(r.file_name, r.column_name, r.inferred_type) for r in inferred_column_types(lines).collect()} == {
        ("a.csv", "p", "string"), ("a.csv", "q", "string"), ("b.csv", "r", "string")}


def test_long_reports_keep_few_rows_per_partition(spark):
    df = spark.range(100_000, numPartitions=8).withColumn("x", F.col("id") % 977)
    got = top_k(df, [F.desc("x"), F.asc("id")], 5000, ["x", "id"])
    assert "TakeOrderedAndProject(limit=5000" in got._jdf.queryExecution().executedPlan().toString()
    rows = got.orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 5001)) and (rows[0].x, rows[0].id) == (976, 976)

"""The table store and parameterized statements."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.session import fresh_dir
from starmart.sources.folders import names_in
from starmart.sources.statements import delete_where, insert_values, parameterized_query, update_where, version
from starmart.sources.tables import TableStore


def _store(spark):
    return TableStore(spark, fresh_dir(spark, "store-test"))


def test_replace_then_append(spark):
    store = _store(spark)
    store.replace("t", spark.createDataFrame([(1, "a")], "id bigint, v string"))
    store.replace("t", spark.createDataFrame([(2, "b"), (2, "b")], "id bigint, v string"))
    assert sorted(map(tuple, store.read("t").collect())) == [(2, "b"), (2, "b")]
    store.append("t", spark.createDataFrame([("c", 3)], "v string, id bigint"))
    assert sorted(map(tuple, store.read("t").collect())) == [(2, "b"), (2, "b"), (3, "c")]
    assert store.tables() == ["t"] and store.rows("t") == 3


def test_a_named_load_is_stored_once(spark):
    store = _store(spark)
    for load, values in (("monday", [1, 2]), ("tuesday", [3]), ("monday", [1, 2]), (None, [4]), (None, [4])):
        store.append("t", spark.createDataFrame([(v,) for v in values], "id bigint"), load=load)
    assert sorted(r[0] for r in store.read("t").collect()) == [1, 2, 3, 4, 4]
    store.append("t", spark.createDataFrame([], "id bigint"), load="monday")
    assert sorted(r[0] for r in store.read("t").collect()) == [3, 4, 4]


def test_replacing_with_no_rows_and_other_columns(spark):
    store = _store(spark)
    odd = spark.createDataFrame([(1, "a")], ["hotel.score (new)", "table name"])
    store.replace("odd: name", odd)
    assert store.tables() == ["odd: name"] and store.read("odd: name").columns == odd.columns
    store.replace("odd: name", odd.limit(0))
    assert store.read("odd: name").columns == odd.columns and store.rows("odd: name") == 0
    store.replace_parts("p", spark.range(4), F.col("id") % 2)
    store.replace_parts("p", spark.range(4).where("id = 1"), F.col("id") % 2)
    assert [r[0] for r in store.read("p").collect()] == [1]


def test_a_later_store_frees_what_an_earlier_one_wrote(spark):
    root = fresh_dir(spark, "tables")
    for n in (1, 2, 3):
        TableStore(spark, root).replace("t", spark.range(n, numPartitions=1))
    files = [n for n in names_in(spark, TableStore(spark, root).path("t")) if n.endswith(".parquet")]
    assert len(files) == 1 and names_in(spark, root) == ["stored_table=t"]
    assert TableStore(spark, root).rows("t") == 3
    store = TableStore(spark, root)
    for n in (4, 5):
        TableStore(spark, root).replace("t", spark.range(n))
        assert store.rows("t") == n  # also when another store writes in between
        store.replace("t", spark.range(7))
        assert store.rows("t") == 7


def test_append_creates_and_rejects_other_columns(spark):
    store = _store(spark)
    store.append("t", spark.createDataFrame([(1,)], "id bigint"))
    with pytest.raises(ValueError):
        store.append("t", spark.createDataFrame([(1, 2)], "id bigint, other bigint"))
    assert store.read("t").count() == 1


def test_failed_replace_leaves_the_previous_version(spark):
    store = _store(spark)
    store.replace("t", spark.createDataFrame([(1,), (2,)], "id bigint"))
    failing = spark.range(10).select(F.when(F.col("id") == 7, F.raise_error(F.lit("stop"))).otherwise(F.col("id"))
                                     .cast("bigint").alias("id"))
    with pytest.raises(Exception):
        store.replace("t", failing)
    assert sorted(r[0] for r in store.read("t").collect()) == [1, 2]
    store.replace("t", spark.createDataFrame([(3,)], "id bigint"))
    assert [r[0] for r in store.read("t").collect()] == [3]


def test_statements_report_affected_rows_and_bind_values(spark):
    store = _store(spark)
    rows = [(1, dt.date(2020, 1, 5), dt.date(2020, 1, 1), None), (2, dt.date(2020, 1, 1), dt.date(2020, 1, 2), None),
            (3, None, dt.date(2020, 1, 2), True), (2, dt.date(2020, 1, 1), dt.date(2020, 1, 2), None)]
    store.replace("b", spark.createDataFrame(rows, "id bigint, ci date, co date, bf boolean"))
    assert delete_where(store, "b", "co < ci") == 1
    assert update_where(store, "b", {"bf": ":v"}, "bf IS NULL", {"v": False}) == 2
    assert insert_values(store, "b", {"id": ":id", "ci": ":d", "co": ":d", "bf": "true"},
                         {"id": 9000000000000000001, "d": dt.date(2025, 1, 11)}) == 1
    assert delete_where(store, "b", "id = -1") == 0 and version(store, "b") == 4
    got = sorted(map(tuple, store.read("b").collect()), key=repr)
    assert len(got) == 4 and (9000000000000000001, dt.date(2025, 1, 11), dt.date(2025, 1, 11), True) in got
    assert sum(1 for r in got if r[3] is False) == 2


def test_statements_rewrite_only_parts_with_a_match(spark):
    store = _store(spark)
    store.replace_parts("t", spark.range(100).withColumn("v", F.lit("x")), (F.col("id") / 10).cast("int"))

    def files():
        return {p: names_in(spark, store.path("t", p)) for p in store.parts("t")}
    before = files()
    assert update_where(store, "t", {"v": "'y'"}, "id = 42") == 1
    assert delete_where(store, "t", "id >= 90") == 10  # nothing is left of that part
    assert {p for p, names in files().items() if names != before[p]} == {"4", "9"}
    assert store.read("t").columns == ["id", "v"] and store.read("t").count() == 90
    assert [r[0] for r in store.read("t").where("v = 'y'").collect()] == [42]
    assert version(store, "t") == 2


def test_failed_statement_leaves_table_unchanged(spark):
    store = _store(spark)
    store.replace("b", spark.createDataFrame([(1, "x")], "id bigint, v string"))
    with pytest.raises(Exception):
        update_where(store, "b", {"id": "raise_error('stop')"}, "id = :id", {"id": 1})
    assert [tuple(r) for r in store.read("b").collect()] == [(1, "x")]


def test_parameters_are_values_not_sql(spark):
    df = spark.createDataFrame([(1, "a"), (2, "x' OR '1'='1")], "id bigint, v string")
    # A made-up hostile parameter: it must match only the row holding exactly that text.
    got = parameterized_query(spark, "SELECT id FROM {t} WHERE v = :v", {"v": "x' OR '1'='1"}, t=df).collect()
    assert [r[0] for r in got] == [2]


def test_scale_settings_bound_partition_sizes():
    from starmart.session import scale_settings
    big = scale_settings(100 << 40)
    assert big["spark.sql.shuffle.partitions"] == "100000"
    assert scale_settings(10 << 30)["spark.sql.shuffle.partitions"] == "200"
    assert scale_settings(1 << 40)["spark.sql.shuffle.partitions"] == "4096"

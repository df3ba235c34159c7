"""Queries without expected-result SQL, checked against brute-force Python versions."""

import csv
import io
import re

import pytest

from starmart.plans import queries
from starmart.session import read_source


def _files(spark, root):
    rows = read_source(spark, root, "extract_lines").select("file_name", "line_no", "line").collect()
    by_file = {}
    for f, n, line in rows:
        by_file.setdefault(f, []).append((n, line))
    return {f: list(csv.reader(io.StringIO("\n".join(l for _, l in sorted(v))))) for f, v in by_file.items()}


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_approximate_distinct_counts_within_five_percent(spark, data_root, root_name):
    root = f"{data_root}/{root_name}"
    got = queries.approx_distinct_keys(spark, root).collect()
    assert len(got) == 7
    for r in got:
        df = read_source(spark, root, r["table_name"])
        exact = df.filter(df[r["column_name"]].isNotNull()).select(r["column_name"]).distinct().count()
        assert r["rows"] == df.count()
        assert abs(r["approx_distinct"] - exact) <= 0.05 * exact, (r, exact)


def test_typed_staging_fails_loudly_on_bad_text(spark):
    from starmart.plans.landing import typed_table_from_lines
    # A made-up landed file with a malformed price.
    lines = spark.createDataFrame(
        [("hotel_bookings.csv", 0, "trip_id,customer_id,hotel_id,check_in_date,check_out_date,price,breakfast_included"),
         ("hotel_bookings.csv", 1, "1,2,3,2020-01-01,2020-01-02,12.5,True")],
        "file_name string, line_no bigint, line string")
    with pytest.raises(Exception, match="price"):
        typed_table_from_lines(lines, "hotel_bookings.csv", "hotel_bookings").collect()

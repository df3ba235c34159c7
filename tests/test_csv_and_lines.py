"""The CSV dialect, NULL tokens, strict typing, inference and text-line parsing."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from starmart.plans.schemas import source_schema
from starmart.sources.lines import file_rows, header_names

# Made-up customer rows exercising the dialect: quotes, commas, a line break,
# blanks, Unicode, NULLs and a text that is a NULL token only when unquoted.
ROWS = [(1, 'Ann "Nan" Lee', "Smith, Jr.", " F", dt.date(1968, 6, 5), "Indonésia ", 62974807220),
        (2, "multi\nline", "0012", None, None, "NA", None),
        (3, "", "plain", "M", dt.date(1900, 1, 1), "null", 1)]
SCHEMA = ("customer_id bigint, customer_first_name string, customer_family_name string, customer_gender string, "
          "customer_birth_date date, customer_country string, customer_phone_number bigint")


def _lines(spark):
    # Made-up landed files as text lines, a quoted header name included.
    rows = [("a.csv", 0, 'id,"na,me",flag'), ("a.csv", 1, '1,"x, ""y""",True'), ("a.csv", 2, "2,,NA"),
            ("a.csv", 3, '3,"NA",n/a'), ("b.csv", 0, "k"), ("b.csv", 1, "null"), ("b.csv", 2, " null")]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_header_names_and_file_rows(spark):
    lines = _lines(spark)
    assert header_names(lines) == {"a.csv": ["id", "na,me", "flag"], "b.csv": ["k"]}
    rows = file_rows(lines, "a.csv").orderBy("id").collect()
    assert [tuple(r) for r in rows] == [("1", 'x, "y"', "True"), ("2", None, "NA"), ("3", "NA", "n/a")]

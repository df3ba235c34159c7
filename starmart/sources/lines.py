"""CSV files held as a table of text lines.

A landed file can arrive as rows of (file_name, line_no, line): line 0 is
the header and ordering by line_no gives file order.  Lines are parsed with
Spark's ``from_csv`` on the executors, so a file of any size is split across
tasks; only the header line of each file (one short row per file) is read on
the driver to learn the column names.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.csv import NULL_TOKENS, null_tokens_to_null

PARSE_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
                 "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"}


def header_names(lines: DataFrame, file_col: str = "file_name", no_col: str = "line_no",
                 text_col: str = "line") -> dict[str, list[str]]:
    """Column names of each file, from its header line."""
    heads = lines.filter(F.col(no_col) == 0).select(file_col, text_col).collect()
    return {r[0]: next(csv.reader(io.StringIO(r[1]), delimiter=",", quotechar='"', doublequote=True))
            for r in heads}


def header_columns(lines: DataFrame, file_col: str = "file_name", no_col: str = "line_no",
                   text_col: str = "line") -> DataFrame:
    """One row per file and header column: (file, position, column_name), also for files without data lines."""
    rows = [(f, i + 1, n) for f, names in header_names(lines, file_col, no_col, text_col).items()
            for i, n in enumerate(names)]
    return lines.sparkSession.createDataFrame(rows, f"{file_col} string, position int, column_name string")


def parse_fields(lines: DataFrame, width: int, text_col: str = "line") -> DataFrame:
    """Split each line into ``width`` text fields ``f1..fN`` (missing ones NULL)."""
    schema = ", ".join(f"f{i} string" for i in range(1, width + 1))
    parsed = F.from_csv(F.col(text_col), schema, PARSE_OPTIONS)
    keep = [c for c in lines.columns if c != text_col]
    return lines.select(*keep, parsed.alias("__p")).select(*keep, *[F.col(f"__p.f{i}").alias(f"f{i}")
                                                                  for i in range(1, width + 1)])


def file_rows(lines: DataFrame, file_name: str, names: Sequence[str] | None = None,
              file_col: str = "file_name", no_col: str = "line_no", text_col: str = "line",
              keep_line_no: bool = False) -> DataFrame:
    """The data lines of one file as text columns named by its header."""
    one = lines.filter(F.col(file_col) == file_name)
    if names is None:
        names = header_names(one, file_col, no_col, text_col)[file_name]
    data = one.filter(F.col(no_col) > 0).select(no_col, text_col)
    parsed = parse_fields(data, len(names), text_col)
    cols = [F.col(f"f{i + 1}").alias(n) for i, n in enumerate(names)]
    return parsed.select(*([F.col(no_col)] if keep_line_no else []), *cols)


def field_values(lines: DataFrame, tokens: Sequence[str] = NULL_TOKENS, file_col: str = "file_name",
                 no_col: str = "line_no", text_col: str = "line") -> DataFrame:
    """Every data field of every file as (file, position, column_name, value).

    ``value`` is NULL where the field holds a NULL token (a missing field
    counts as empty).  One pass over all files; the header names join in as
    a small table with one row per file column.
    """
    names = header_names(lines, file_col, no_col, text_col)
    width = max((len(v) for v in names.values()), default=0)
    spark = lines.sparkSession
    header_rows = [(f, i + 1, n) for f, cols in names.items() for i, n in enumerate(cols)]
    headers = F.broadcast(spark.createDataFrame(header_rows, f"{file_col} string, position int, column_name string"))
    data = parse_fields(lines.filter(F.col(no_col) > 0).select(file_col, no_col, text_col), width, text_col)
    long = data.select(file_col, no_col, F.posexplode(F.array(*[F.col(f"f{i}") for i in range(1, width + 1)]))
                       .alias("__pos", "__raw"))
    long = long.select(file_col, no_col, (F.col("__pos") + 1).cast("int").alias("position"),
                       F.col("__raw").alias("raw"),
                       null_tokens_to_null(F.coalesce(F.col("__raw"), F.lit("")), tokens).alias("value"))
    return long.join(headers, [file_col, "position"], "inner")

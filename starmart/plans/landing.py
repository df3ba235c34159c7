"""Landed files of the travel source, read from a table of text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import strict_date
from starmart.plans.schemas import source_schema
from starmart.sources.csv import (
    NULL_TOKENS,
    apply_declared_types,
    inference_aggregates,
    inferred_type_expr,
    null_tokens_to_null,
)
from starmart.sources.lines import field_values, file_rows, header_columns


def null_token_counts(lines: DataFrame) -> DataFrame:
    """Per file and header column: fields holding a NULL token, and data lines."""
    values = field_values(lines)
    counts = values.groupBy("file_name", "column_name").agg(
        F.count_if(F.col("value").isNull()).alias("null_fields"), F.count(F.lit(1)).alias("fields"))
    columns = header_columns(lines).select("file_name", "column_name").distinct()
    return columns.join(counts, ["file_name", "column_name"], "left").select(
        "file_name", "column_name", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("null_fields", "fields")))


def inferred_column_types(lines: DataFrame) -> DataFrame:
    """Per file and header column: bigint, double, boolean or string."""
    values = field_values(lines)
    counts = values.groupBy("file_name", "column_name", "position").agg(*inference_aggregates(F.col("value")))
    counts = header_columns(lines).join(counts, ["file_name", "position", "column_name"], "left").na.fill(0)
    return counts.select("file_name", "column_name", F.col("position").cast("int"),
                         inferred_type_expr(F.col("present"), F.col("not_integer"), F.col("not_number"),
                                            F.col("not_boolean")).alias("inferred_type"))


def typed_table_from_lines(lines: DataFrame, file_name: str, table: str) -> DataFrame:
    """The rows of one landed file with the declared types of ``table``.

    The header must name the declared columns in order; text that cannot be
    converted fails the job.
    """
    schema = source_schema(table)
    rows = file_rows(lines, file_name)
    if rows.columns != schema.fieldNames():
        raise ValueError(f"{file_name}: header {rows.columns} does not match {table} {schema.fieldNames()}")
    return apply_declared_types(rows, schema)


def check_in_dates_from_lines(lines: DataFrame, file_name: str = "hotel_bookings.csv") -> DataFrame:
    """line_no and the strictly parsed check_in_date of each data line."""
    rows = file_rows(lines, file_name, keep_line_no=True)
    return rows.select(F.col("line_no").cast("bigint"),
                       strict_date(null_tokens_to_null("check_in_date", NULL_TOKENS), "check_in_date")
                       .alias("check_in_date"))

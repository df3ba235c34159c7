"""Parameterized reads and writes against stored tables.

Statements take SQL text with named parameter markers (``:name``); values
are bound by Spark as literals, never pasted into the text, so a value
holding quotes or SQL is only a value.  A write rewrites the parts of the
stored table that hold a matching row and leaves the files of the others
alone; if it fails, the table stays as it was.  Each statement, also one
without a match, gives the table a new version number.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.folders import names_in
from starmart.sources.tables import PART, TableStore, quoted

VERSION = "version-"


def parameterized_query(spark: SparkSession, sql: str, args: Mapping[str, object] | None = None,
                        **tables: DataFrame) -> DataFrame:
    """Run a SELECT with bound parameters over DataFrames named in ``{...}``.

    Example: ``parameterized_query(spark, "SELECT * FROM {t} WHERE id = :id",
    {"id": 5}, t=df)``.
    """
    return spark.sql(sql, args=dict(args or {}), **tables)


def version(store: TableStore, table: str) -> int:
    """How many statements the table's present content has been through."""
    found = [n[len(VERSION) + 1:] for n in names_in(store.spark, store.path(table)) if n.startswith(f"_{VERSION}")]
    return max(map(int, found), default=0)


def _rewrite(store: TableStore, table: str, condition: str, args, change) -> int:
    """Rewrite the parts with rows where ``condition`` is true; returns how many rows those are.

    ``change`` turns rows, with a flag column for the matching ones, into new rows.
    """
    flag, part = (f"{name}_{uuid.uuid4().hex[:8]}" for name in ("matches", "part"))
    before = version(store, table)
    own_part: Column = F.regexp_extract(F.col("_metadata.file_path"), f"{PART}=([^/]*)/", 1)
    marked = store.spark.sql(f"SELECT *, coalesce(({condition}), false) AS {flag} FROM {{t}}", args=dict(args or {}),
                             t=store.read(table).select("*", own_part.alias(part)))
    hit = {r[0]: r[1] for r in marked.where(flag).groupBy(part).count().collect()}
    if hit and "" in hit:  # the table has content outside of parts, which is only replaced as a whole
        store.replace(table, change(marked, flag).drop(flag, part))
    elif hit:
        parts = marked.where(F.col(part).isin(*hit))
        store.replace_parts(table, change(parts, flag).drop(flag), part, list(hit))
    store.mark(table, f"{VERSION}{before + 1}")
    return sum(hit.values())


def delete_where(store: TableStore, table: str, condition: str, args: Mapping[str, object] | None = None) -> int:
    """Remove the rows where ``condition`` is true (NULL is not true); returns how many."""
    return _rewrite(store, table, condition, args, lambda rows, flag: rows.where(~F.col(flag)))


def update_where(store: TableStore, table: str, assignments: Mapping[str, str], condition: str,
                 args: Mapping[str, object] | None = None) -> int:
    """Set columns to SQL expressions where ``condition`` is true; returns rows updated."""
    def change(rows: DataFrame, flag: str) -> DataFrame:
        columns = [f"CASE WHEN {flag} THEN CAST(({assignments[f.name]}) AS {f.dataType.simpleString()}) "
                   f"ELSE {quoted(f.name)} END AS {quoted(f.name)}" if f.name in assignments else quoted(f.name)
                   for f in rows.schema.fields]
        return store.spark.sql(f"SELECT {', '.join(columns)} FROM {{t}}", args=dict(args or {}), t=rows)
    return _rewrite(store, table, condition, args, change)


def insert_values(store: TableStore, table: str, values: Mapping[str, str],
                  args: Mapping[str, object] | None = None) -> int:
    """Append one row given as column -> SQL expression (use markers for values)."""
    before = version(store, table)
    exprs = ", ".join(f"CAST(({values[f.name]}) AS {f.dataType.simpleString()}) AS {quoted(f.name)}"
                      for f in store.read(table).schema.fields)
    store.append(table, store.spark.sql(f"SELECT {exprs}", args=dict(args or {})))
    store.mark(table, f"{VERSION}{before + 1}")
    return 1

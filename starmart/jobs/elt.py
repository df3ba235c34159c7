"""The daily ELT job: land, stage, build the mart, check it.

Every step writes whole tables and marks each with the run's date and instant.
A table that already carries the run's mark is complete and is skipped, so a
run that stopped anywhere (between steps or in the middle of a write, which
never becomes visible) can simply be started again with the same arguments and
ends with the same tables as one uninterrupted run.  A run with a new instant
rebuilds and replaces.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starmart.operators.partitioning import spread
from starmart.plans import checks, mart
from starmart.plans.schemas import SOURCE_SCHEMAS, source_schema
from starmart.sources.csv import NULL_TOKENS, apply_declared_types, read_csv, read_csv_inferred, write_csv
from starmart.sources.folders import has_mark, names_in, put_mark
from starmart.sources.tables import TableStore, quoted

MART_TABLES = ("dim_aircrafts", "dim_airlines", "dim_airports", "dim_customers", "dim_hotels", "dim_date",
               "fact_flight_bookings", "fact_hotel_bookings", "fact_daily_bookings")
REPORT_TABLE = "quality_report"


class QualityCheckFailed(RuntimeError):
    """Raised after the report is written when a data check failed."""


def run_label(run_date: dt.date, run_ts: dt.datetime) -> str:
    """What marks the tables written by one run."""
    return f"run-{run_date:%Y%m%d}-{run_ts:%Y%m%dT%H%M%S%f}"


def _replace(store: TableStore, name: str, build, run: str | None) -> None:
    """Replace a table, unless it is marked as this run's; runs without a label always write."""
    if run is None:
        store.replace(name, build())
    elif not store.marked(name, run):
        store.replace(name, build())
        store.mark(name, run)


# Independent table writes submitted at once; Spark runs their jobs side by
# side, which keeps the cluster busy while small tables are written.
MAX_CONCURRENT_WRITES = 8


def run_concurrently(tasks: Mapping[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent Spark actions from threads; re-raise the first failure."""
    if len(tasks) <= 1:
        return {name: fn() for name, fn in tasks.items()}
    results, errors = {}, []
    with ThreadPoolExecutor(max_workers=min(MAX_CONCURRENT_WRITES, len(tasks))) as pool:
        futures = {pool.submit(fn): name for name, fn in tasks.items()}
        for future in as_completed(futures):
            try:
                results[futures[future]] = future.result()
            except Exception as exc:
                errors.append(exc)
    if errors:
        raise errors[0]
    return results


# -- landing ---------------------------------------------------------------------------------
# Rows per landed CSV file.  A file whose texts hold line breaks is parsed by
# one task, so this bounds the work of a task when staging a large table.
LANDED_ROWS_PER_FILE = 1_000_000


def landing_folder(landing_root: str, run_date: dt.date) -> str:
    return f"{landing_root.rstrip('/')}/{run_date.isoformat()}"


def land_tables(spark: SparkSession, source, folder: str, run: str | None = None) -> dict[str, int]:
    """Land every table the source lists as headed CSV, ``folder/<table>``; returns the data lines of each."""
    def land(name: str) -> int:
        path = f"{folder}/{name}"
        if run is not None and has_mark(spark, path, run):
            return read_csv(spark, path).count()
        rows = write_csv(source.read(name), path, LANDED_ROWS_PER_FILE)
        if run is not None:
            put_mark(spark, path, run)
        return rows
    return run_concurrently({name: (lambda n=name: land(n)) for name in source.list_tables()})


# -- staging -------------------------------------------------------------------------------------
def landed_entries(spark: SparkSession, folder: str) -> dict[str, str]:
    """Landed tables of one run-date folder: table name -> path, from ``<table>`` folders and ``<table>.csv`` files."""
    names = [n for n in names_in(spark, folder) if not n.startswith((".", "_"))]
    return {n[:-4] if n.lower().endswith(".csv") else n: f"{folder}/{n}" for n in names}


def read_landed_typed(spark: SparkSession, path: str, table: str, tokens=NULL_TOKENS) -> DataFrame:
    """A landed table read as text, NULL tokens removed, declared types applied.

    The text is read with the declared column names, and the reader checks
    each file's header against them.
    """
    schema = source_schema(table)
    as_text = StructType([StructField(f.name, StringType()) for f in schema.fields])
    return apply_declared_types(read_csv(spark, path, as_text), schema, tokens)


def stage_landed(spark: SparkSession, folder: str, staging: TableStore, tokens, run: str | None = None) -> list[str]:
    """Load each landed table into a staging table: with its declared schema, else with inferred types.

    Fields equal to one of ``tokens`` become NULL.
    """
    entries = landed_entries(spark, folder)

    def read(name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS:
            return read_landed_typed(spark, entries[name], name, tokens)
        return read_csv_inferred(spark, entries[name], tokens)
    run_concurrently({name: (lambda n=name: _replace(staging, n, lambda: read(n), run)) for name in entries})
    return list(entries)


def stage_as_landed(spark: SparkSession, path: str, staging: TableStore, table: str) -> DataFrame:
    """Load a landed table with whatever columns its file has, in whatever order; returns the stored rows.

    Columns that the table's schema declares get their declared types, others
    stay text.  Empty text is NULL.
    """
    texts = read_csv(spark, path)
    known = {f.name: f for f in source_schema(table).fields}
    schema = StructType([known.get(c, StructField(c, StringType())) for c in texts.columns])
    staging.replace(table, apply_declared_types(texts, schema, tokens=("",)))
    return staging.read(table)


def staged_counts(staging: TableStore, names) -> DataFrame:
    """Rows and NULL cells of each staged table."""
    parts = []
    for n in names:
        df = staging.read(n)
        nulls = sum((F.count_if(F.col(quoted(c)).isNull()) for c in df.columns), F.lit(0))
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"), nulls.cast("bigint").alias("null_cells"))
                     .select(F.lit(n).alias("table_name"), "row_count", "null_cells"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def staged_columns(staging: TableStore, names) -> DataFrame:
    """Position, type and NULLs of each column of the staged tables, and their rows."""
    out = None
    for name in names:
        df = staging.read(name)
        nulls = [F.count_if(F.col(quoted(c)).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
        columns = F.explode(F.array(*(F.struct(
            F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("column_type"), F.col(f"n{i}").alias("null_cells"))
            for i, f in enumerate(df.schema))))
        one = df.agg(F.count(F.lit(1)).alias("row_count"), *nulls).select("row_count", columns.alias("c")).select(
            F.lit(name).alias("table_name"), "c.column_name", "c.position", "c.column_type", "row_count", "c.null_cells")
        out = one if out is None else out.union(one)
    return out


# -- mart ------------------------------------------------------------------------------------------
def build_mart(spark: SparkSession, store: TableStore, staged: Mapping[str, DataFrame], run_date: dt.date,
               run_ts: dt.datetime, run: str | None = None) -> list[str]:
    """Write the nine mart tables: dimensions, then facts, then the daily fact.

    Facts read the stored dimensions, and the daily fact reads the stored
    facts and calendar, so each table is computed once and the lookups see
    exact dimension sizes.  Tables of one stage are written concurrently.
    ``staged`` holds plain scans of stored tables.
    """
    def dimension(name: str, source: str):
        return lambda: _replace(store, name, lambda: mart.build_dimension(name, staged[source], run_ts), run)

    stage_one = {name: dimension(name, source) for name, (source, _, _) in mart.DIMENSIONS.items()}
    stage_one["dim_date"] = lambda: _replace(store, "dim_date",
                                             lambda: mart.build_calendar(spark, run_date, run_ts), run)
    run_concurrently(stage_one)

    def dim_rows():
        return {n: store.rows(n) for n in mart.DIMENSIONS}

    def flights():
        return mart.build_fact_flight_bookings(
            spread(staged["flight_bookings"]), store.read("dim_customers"), store.read("dim_airlines"),
            store.read("dim_aircrafts"), store.read("dim_airports"), dim_rows())

    def hotels():
        return mart.build_fact_hotel_bookings(spread(staged["hotel_bookings"]), store.read("dim_customers"),
                                              store.read("dim_hotels"), dim_rows())

    run_concurrently({"fact_flight_bookings": lambda: _replace(store, "fact_flight_bookings", flights, run),
                      "fact_hotel_bookings": lambda: _replace(store, "fact_hotel_bookings", hotels, run)})
    _replace(store, "fact_daily_bookings", lambda: mart.build_fact_daily_bookings(
        store.read("fact_flight_bookings"), store.read("fact_hotel_bookings"), store.read("dim_date"),
        mart.calendar_size(run_date)), run)
    return list(MART_TABLES)


def write_quality_report(store: TableStore, run: str | None = None, fail_on_check: bool = True) -> DataFrame:
    """Run the 47 mart checks, store the report, then raise if any failed."""
    _replace(store, REPORT_TABLE,
             lambda: checks.mart_quality_report({n: store.read(n) for n in MART_TABLES}), run)
    report = store.read(REPORT_TABLE)
    if fail_on_check:
        failed = report.filter(~F.col("passed")).select("table_name", "column_name", "check_name").collect()
        if failed:
            names = ", ".join(f"{r[0]}.{r[1]} {r[2]}" for r in failed)
            raise QualityCheckFailed(f"{len(failed)} mart checks failed: {names}")
    return report


def stored_counts(stores_and_names) -> DataFrame:
    """(table_name, row_count) of every stored table.

    The counts are those observed by the writing jobs, or taken from the
    files' footers (one small row per table).
    """
    spark = None
    rows = []
    for store, names in stores_and_names:
        spark = store.spark
        rows += [(n, store.rows(n)) for n in names]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def elt_job(spark: SparkSession, source, run_date: dt.date, run_ts: dt.datetime, root: str,
            fail_on_check: bool = True, tokens=("",), stores: type[TableStore] = TableStore) -> DataFrame:
    """Land, stage, build and check the mart for one run date.

    ``source`` lists and reads the source tables (see
    :mod:`starmart.sources.catalog`).  Outputs go under ``root``: headed CSV in
    ``landing/<run_date>/<table>``, and the tables of the stores ``staging`` and
    ``mart``, the latter with ``quality_report``.  ``tokens`` are the texts read
    as NULL: the job lands NULL as an empty field, so other text is kept as it
    is.  ``stores`` makes the two stores.  Returns (table_name, row_count) of the
    staging and mart tables.
    """
    root = root.rstrip("/")
    run = run_label(run_date, run_ts)
    landing = landing_folder(f"{root}/landing", run_date)
    staging, mart_store = stores(spark, f"{root}/staging"), stores(spark, f"{root}/mart")
    land_tables(spark, source, landing, run)
    staged = stage_landed(spark, landing, staging, tokens, run)
    build_mart(spark, mart_store, {n: staging.read(n) for n in staged}, run_date, run_ts, run)
    write_quality_report(mart_store, run, fail_on_check)
    return stored_counts([(staging, staged), (mart_store, MART_TABLES)])

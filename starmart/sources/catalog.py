"""Source systems: a catalog database or a JDBC schema, listed and read whole.

Both expose ``list_tables()`` and ``read(name)``, so landing code discovers
tables by listing the schema instead of keeping a fixed list.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.partitioning import spread


class CatalogSource:
    """The tables of one database of the Spark catalog."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database

    def list_tables(self) -> list[str]:
        tables = self.spark.catalog.listTables(self.database)
        return sorted(t.name for t in tables if not t.isTemporary)

    def read(self, name: str) -> DataFrame:
        return spread(self.spark.table(f"`{self.database}`.`{name}`"))

    def forget(self) -> None:
        """Take the database out of the catalog; the data of its external tables stays."""
        for name in self.list_tables():
            self.spark.sql(f"DROP TABLE `{self.database}`.`{name}`")
        self.spark.sql(f"DROP DATABASE `{self.database}`")


def register_parquet_tables(spark: SparkSession, database: str, location: str,
                            tables: Mapping[str, str]) -> CatalogSource:
    """Expose existing Parquet data as external tables of ``database``.

    ``tables`` maps table names to Parquet paths; ``location`` is where the
    database itself lives.  No data is copied.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    for name, path in tables.items():
        spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet")
    return CatalogSource(spark, database)


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None,
              column: str | None = None, lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read every row and column of a database table, in parallel ranges.

    With ``column`` (numeric), the bounds only decide the stride of the
    ``num_partitions`` ranges: the first range is open below and the last
    open above, and NULLs go to the first, so no row is lost or read twice.
    Without it the table is read by a single task.  Ranges run on separate
    connections, so a table under concurrent writes is not read as one
    snapshot.
    """
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    reader = spark.read.options(**props)
    if column is None:
        return reader.jdbc(url, table)
    if None in (lower_bound, upper_bound, num_partitions):
        raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
    return reader.jdbc(url, table, column=column, lowerBound=lower_bound, upperBound=upper_bound,
                       numPartitions=num_partitions)


class JdbcSource:
    """The tables of one schema of a database reached over JDBC.

    ``partitioning`` maps a table to (column, lower, upper, partitions) for a
    parallel range read; other tables are read by one task.
    """

    def __init__(self, spark: SparkSession, url: str, schema: str,
                 properties: Mapping[str, str] | None = None,
                 partitioning: Mapping[str, tuple[str, int, int, int]] | None = None):
        self.spark = spark
        self.url = url
        self.schema = schema
        self.properties = dict(properties or {})
        self.partitioning = dict(partitioning or {})

    def list_tables(self) -> list[str]:
        quoted = self.schema.replace("'", "''")
        listing = (f"(SELECT table_name FROM information_schema.tables "
                   f"WHERE table_schema = '{quoted}') AS listing")
        rows = self.spark.read.options(**self.properties).jdbc(self.url, listing).collect()
        return sorted(r[0] for r in rows)

    def read(self, name: str) -> DataFrame:
        qualified = f"{self.schema}.{name}"
        if name in self.partitioning:
            column, lower, upper, parts = self.partitioning[name]
            return jdbc_scan(self.spark, self.url, qualified, self.properties, column, lower, upper, parts)
        return jdbc_scan(self.spark, self.url, qualified, self.properties)

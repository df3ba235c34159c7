"""Stored tables: Parquet folders replaced by Spark's own partition overwrite.

    <root>/stored_table=<name>/part-*.parquet                       replaced as a whole
    <root>/stored_table=<name>/stored_part=<value>/part-*.parquet   written part by part

A write goes to a staging folder.  Only when all its tasks have succeeded does
Spark drop the old content of the parts written and move the new one there, so
a failed write leaves the old rows, nothing replaced stays behind, and a table
can be computed from itself.  That holds for whichever process wrote the old
content.  Each part changes at once; a table whose parts are being replaced may
be seen with some of them new.  The file system must be able to rename folders.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from starmart.sources.folders import files_in_subfolders, has_mark, names_in, put_mark

TABLE, PART = "stored_table", "stored_part"


def quoted(name: str) -> str:
    """A column name for ``F.col`` that may hold dots, blanks or backticks."""
    return "`" + name.replace("`", "``") + "`"


def _lossless(df: DataFrame, name: str, data_type: DataType) -> Column:
    """The column cast to ``data_type``; a value that the cast would change fails the job."""
    own = F.col(quoted(name))
    if df.schema[name].dataType == data_type:
        return own
    value = own.cast(data_type)
    same = value.cast(df.schema[name].dataType).eqNullSafe(own)
    error = F.raise_error(F.concat(F.lit(f"column {name} can't hold "), own.cast("string")))
    return F.when(same, value).otherwise(error.cast(data_type)).alias(name)


class TableStore:
    """Tables under one root folder.  One writer per table is assumed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._counted: dict[str, tuple[list[str], int]] = {}  # files and rows of tables replaced by this object

    def _escaped(self, value: str) -> str:
        utils = self.spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
        return utils.escapePathName(value)

    def path(self, name: str, part: str | None = None) -> str:
        table = f"{self.root}/{TABLE}={self._escaped(name)}"
        return table if part is None else f"{table}/{PART}={self._escaped(part)}"

    def exists(self, name: str, part: str | None = None) -> bool:
        return bool(names_in(self.spark, self.path(name, part)))

    def _values(self, folder: str, column: str) -> list[str]:
        utils = self.spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
        found = [n for n in names_in(self.spark, folder) if n.startswith(f"{column}=")]
        return sorted(utils.unescapePathName(n[len(column) + 1:]) for n in found)

    def _files(self, name: str) -> list[str]:
        return [n for n in names_in(self.spark, self.path(name)) if not n.startswith("_")]

    def tables(self) -> list[str]:
        return self._values(self.root, TABLE)

    def parts(self, name: str) -> list[str]:
        return self._values(self.path(name), PART)

    # -- writing --------------------------------------------------------------
    def _write(self, df: DataFrame, columns: dict[str, Column], *unstored: str) -> int:
        """Write ``df`` under the root, replacing the partitions that the ``columns`` name for its rows."""
        if clash := set(columns) & set(df.columns):
            raise ValueError(f"a stored table can't have a column {clash.pop()}")
        observed = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        (df.observe(observed, F.count(F.lit(1)).alias("rows")).withColumns(columns).drop(*unstored)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(self.root))
        return int(observed.get["rows"])

    def _empty(self, folder: str, df: DataFrame) -> None:
        """Leave no rows in ``folder``: a write of no rows doesn't reach the partition it was meant for."""
        self.spark.createDataFrame([], df.schema).write.mode("overwrite").parquet(folder)

    def replace(self, name: str, df: DataFrame) -> int:
        """Make ``df`` the whole content of ``name`` (created if absent); returns its rows."""
        rows = self._write(df, {TABLE: F.lit(name)})
        if not rows:
            self._empty(self.path(name), df)
        self._counted[name] = self._files(name), rows
        return rows

    def replace_parts(self, name: str, df: DataFrame, part: Column | str, parts: Sequence[str] | None = None) -> int:
        """Make ``df`` the content of some ``parts`` of ``name``, by default of all; returns its rows.

        ``part`` gives the part of each row; a column given by name isn't stored
        itself.  Parts without rows end up empty, and parts not named stay as they
        are, files and all.
        """
        self._counted.pop(name, None)
        unstored = [part] if isinstance(part, str) else []
        column = F.col(part) if unstored else part
        before = files_in_subfolders(self.spark, self.path(name))
        rows = self._write(df, {TABLE: F.lit(name), PART: column.cast("string")}, *unstored)
        after = files_in_subfolders(self.spark, self.path(name))
        for p in self.parts(name) if parts is None else parts:
            folder = self.path(name, p)
            own = folder.rsplit("/", 1)[1]
            if before.get(own) == after.get(own):
                self._empty(folder, df.drop(*unstored))
        return rows

    def append(self, name: str, df: DataFrame, load: str | None = None) -> int:
        """Add the rows of ``df`` to ``name`` by column name; returns how many.

        The first append creates the table, and nothing is deduplicated.  A
        ``load`` that has a name is stored once: appending it again replaces the
        rows it brought before.
        """
        if self.exists(name):
            schema = self.read(name).schema
            if differing := set(schema.fieldNames()) ^ set(df.columns):
                raise ValueError(f"append to {name}: columns differ from the table: {sorted(differing)}")
            df = df.select(*[_lossless(df, f.name, f.dataType) for f in schema.fields])
        load = load or f"load-{uuid.uuid4().hex}"
        return self.replace_parts(name, df, F.lit(load), [load])

    # -- reading --------------------------------------------------------------
    def read(self, name: str, parts: Sequence[str] | None = None) -> DataFrame:
        """The rows of ``name``, or of some of its parts; a column that came later is NULL in older parts."""
        if not self.exists(name):
            raise FileNotFoundError(f"no table {name} under {self.root}")
        stored = self.parts(name)
        paths = [self.path(name)] if parts is None else [self.path(name, p) for p in parts if p in stored]
        reader = self.spark.read.option("recursiveFileLookup", "true").option("mergeSchema", str(bool(stored)).lower())
        return reader.parquet(*paths) if paths else self.read(name).limit(0)

    def rows(self, name: str) -> int:
        """Rows of ``name``: as counted when this object wrote its files, else from the files' footers."""
        files, rows = self._counted.get(name, (None, 0))
        return rows if files == self._files(name) else self.read(name).count()

    def mark(self, name: str, label: str) -> None:
        """Label the present content of ``name``; the label goes when the table is replaced."""
        put_mark(self.spark, self.path(name), label)

    def marked(self, name: str, label: str) -> bool:
        return has_mark(self.spark, self.path(name), label)

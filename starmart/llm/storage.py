"""Intermediate tables kept in the session's shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ..session import fresh_dir

_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under ``spark.checkpoint.dir`` and read it back.

    The plan behind the rows is cut, so an executor lost later costs a read of
    the written files, not a recomputation.  Zstandard halves the room that texts take.
    """
    path = fresh_dir(df.sparkSession, purpose)
    tables = _temporary.get()
    if tables is not None:
        tables.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[], None]]:
    """Delete the tables that :func:`stored` writes inside the block once they have served.

    Gives a function that deletes all of them but the last one written, to be
    called when nothing else is read any more.  If the block fails, all go.
    """
    tables: list[str] = []

    def free(kept: int = 1) -> None:
        while len(tables) > kept:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(tables.pop(0))
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    before = _temporary.set(tables)
    try:
        yield free
    except BaseException:
        free(0)
        raise
    finally:
        _temporary.reset(before)

"""Listing folders of any Hadoop-compatible file system, and marks that say what a folder holds.

A mark is an empty file whose name starts with an underscore, so readers pass
over it.  It lies among the data that it speaks of and goes when Spark
overwrites that data, so it can't outlive it.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``, sorted; none if it doesn't exist."""
    fs, where = _at(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(where)) if fs.exists(where) else []


def files_in_subfolders(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Names of the files in each folder directly under ``folder``."""
    literal = re.sub(r"([\[\]{}*?\\])", r"\\\1", folder)
    fs, where = _at(spark, f"{literal}/*/*")
    found: dict[str, list[str]] = {}
    for status in fs.globStatus(where):
        _, sub, name = status.getPath().toString().rsplit("/", 2)
        found.setdefault(sub, []).append(name)
    return found


def _mark(label: str) -> str:
    return "_" + re.sub(r"[^\w.-]", "-", label)


def put_mark(spark: SparkSession, folder: str, label: str) -> None:
    fs, where = _at(spark, f"{folder}/{_mark(label)}")
    fs.create(where, True).close()


def has_mark(spark: SparkSession, folder: str, label: str) -> bool:
    fs, where = _at(spark, f"{folder}/{_mark(label)}")
    return fs.exists(where)

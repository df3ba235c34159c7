"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of ``(spark, docs, sf_dir)``.  All but the last return
the columns of ``docs``.  Rows without a ``doc_id`` can't be told apart, so no
stage drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.decontamination import benchmark_matches
from starmart.llm.language import UNKNOWN, identify_languages
from starmart.llm.line_templates import drop_recurring_lines
from starmart.llm.packing import pack_documents
from starmart.llm.simhash import simhash_components
from starmart.llm.storage import stored, temporary_tables
from starmart.llm.tokens import vocabulary
from starmart.session import read_source


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: no letters, or words that fit none; texts may mix languages."""
    found = identify_languages(docs)
    rejected = found.where((F.col("lang_pred") == UNKNOWN) | (F.col("confidence") < 0.5)).select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many documents share, and documents that have no other lines with a letter or digit."""
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("others")
    shortened = (drop_recurring_lines(docs.select("doc_id", "text", others))
                 .where((F.col("n_dropped") == 0) | F.col("text").rlike(r"[\p{L}\p{N}]")))
    columns = {c: F.col("others").getField(c) for c in docs.columns} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return shortened.select(*(c.alias(name) for name, c in columns.items()))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, once."""
    groups = stored(simhash_components(docs, width=3, max_bits=3).where("doc_id is not null")
                    .groupBy("doc_id").agg(F.min("component_id").alias("first"), F.count(F.lit(1)).alias("rows")),
                    "near-duplicates")
    others = groups.where("doc_id <> first or rows > 1").select("doc_id").hint("merge")
    kept = docs.join(others, "doc_id", "left_anti").select(docs.columns)
    repeated = groups.where("doc_id = first and rows > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    return kept.union(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = benchmark_matches(docs, read_source(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens."""
    return pack_documents(docs, vocabulary(spark), length=1024, end_id=0)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_shared_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; each one's result is written and read again.

    Only the last result stays in the shared folder.
    """
    docs = read_source(spark, sf_dir, "documents")
    with temporary_tables(spark) as free:
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
            free()
    return docs

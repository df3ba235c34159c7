"""The corpus jobs over the tables of one folder, one function of ``(spark, root)`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir, read_source
from . import (decontamination, hard_negatives, language, line_templates, nearest, packing, quality, secret_scan,
               sharding, simhash, substrings, token_files, whitening)
from .tokens import vocabulary
from .vectors import finite_vectors


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.simhash_components(read_source(spark, root, "documents"), width=3, max_bits=3)


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes, alike in metadata within a shard."""
    placed = sharding.kd_shards(read_source(spark, root, "documents"), ["source", "lang", "doc_id", "size"], shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"),
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    packed = packing.pack_documents(read_source(spark, root, "documents"), vocabulary(spark), length=1024, end_id=0)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def token_file_contents(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token files, then list what reading them back gives for each document."""
    path = fresh_dir(spark, "tokens")
    token_files.write_token_files(read_source(spark, root, "documents"), path, vocabulary(spark), end_id=2)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens",
                                                            F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of those whose language is known."""
    docs = read_source(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = language.identify_languages(docs, learn_from=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "shares")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts, probability of good quality and verdict for every document."""
    judged = quality.judge_quality(read_source(spark, root, "documents"), read_source(spark, root, "labels"))
    return judged.select("doc_id", *quality.BASE, "base_failed", "kept", "probability", "toxicity")


def repeated_spans_removed(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document lies in 400-byte strings that occur elsewhere too, and what is left of it."""
    found = substrings.drop_repeated_spans(read_source(spark, root, "documents"), length=400)
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"),
                        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the credentials in every document."""
    found = secret_scan.scan_secrets(read_source(spark, root, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))
    base = secret_scan.KINDS[:3]
    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in base]
    return found.select("doc_id", *counts, F.sha2(listed(of(*base)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The documents that contain benchmark items, with the items."""
    return decontamination.benchmark_matches(read_source(spark, root, "documents"), read_source(spark, root, "benchmark"))


def recurring_lines_dropped(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines whose template ten or more documents share."""
    return line_templates.drop_recurring_lines(read_source(spark, root, "documents"), min_documents=10).select(
        "doc_id", "n_lines", "n_dropped", "text")


def whole_entries(column: str):
    """Each entry in steps of 1/256, rounded down to a whole number."""
    return F.transform(column, lambda c: F.floor(c.cast("double") * 256))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_source(spark, root, "embeddings")
    return nearest.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding along the four main axes of all of them, at variance one."""
    vectors = finite_vectors(read_source(spark, root, "embeddings"), "embedding")
    return whitening.whiten(vectors.select("vec_id", whole_entries("embedding").alias("x"))).withColumn(
        "deviation", F.col("deviation").try_cast("long"))


def mined_hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; each seventh one gets the next label, as labelling errors would."""
    vectors = finite_vectors(read_source(spark, root, "embeddings"), "embedding")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = vectors.select("vec_id", label.alias("label"), whole_entries("embedding").alias("x"))
    return hard_negatives.mine_hard_negatives(rows, rows.where(F.col("vec_id") % 100 == 0))

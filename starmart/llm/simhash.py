"""Near-duplicate documents by the bit distance of 64-bit text fingerprints."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .components import connected_components
from .storage import stored

HASH_SEED = 42
BLOCKS = 6       # a fingerprint is cut into this many runs of bits
PIVOTS = np.random.default_rng(0).integers(0, 2**64, size=12, dtype=np.uint64)
TILE = 1024      # members of one bucket compared with each other in one step


def fingerprint(text: bytes, width: int) -> int:
    """SimHash of the text's word runs of ``width`` words, as an unsigned integer.

    A bit is set if it is set in over half the runs' hashes.  A text with fewer
    words is one run; a text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = [b" ".join(words)] if len(words) <= width else map(b" ".join, zip(*(words[i:] for i in range(width))))
    n = max(1, len(words) - width + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(r, HASH_SEED) for r in runs), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for part in np.split(hashes, range(1 << 15, n, 1 << 15)):
        ones += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """``(doc_id, bits)`` of every row; ``bits`` holds the fingerprint as a signed long."""
    def over(batches):
        for batch in batches:
            bits = np.array([fingerprint(t or b"", width) for t in batch["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits.view(np.int64))], ["doc_id", "bits"])
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("bits", T.LongType())])
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(over, schema)


def links_within(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Tie the members that lie within ``max_bits`` of each other, directly or by way of others.

    A table holds every member's distance to each pivot.  The bit distance of
    two members is at least the difference of their distances to any pivot, so
    pairs with a larger difference are discarded before any is verified.
    Returns at most one tie per member, to the smallest member it reaches.
    """
    bits = np.sort(members).view(np.uint64)
    table = np.bitwise_count(bits[:, None] ^ PIVOTS).astype(np.int8)
    near = np.triu(np.ones((len(bits), len(bits)), bool), 1)
    for column in table.T:
        near &= np.abs(column[:, None] - column) <= max_bits
    i, j = np.nonzero(near)
    verified = np.bitwise_count(bits[i] ^ bits[j]) <= max_bits
    i, j = i[verified], j[verified]
    label = np.arange(len(bits))
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    tied = np.nonzero(label != np.arange(len(bits)))[0]
    signed = bits.view(np.int64)
    return [(int(signed[a]), int(signed[label[a]])) for a in tied]


def near_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints ``bits`` within ``max_bits`` of each other.

    ``max_bits`` flipped bits touch at most that many blocks, so two near
    fingerprints agree on the others: they share a bucket for some choice of
    blocks.  Buckets with one member go at once; large ones are compared tile
    by tile, each pair of tiles in a group of its own, so no group is unbounded.
    """
    edges = np.linspace(0, 64, BLOCKS + 1).astype(int)
    masks = [sum(((1 << int(edges[b + 1])) - (1 << int(edges[b]))) for b in kept)
             for kept in combinations(range(BLOCKS), BLOCKS - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*(F.xxhash64(F.lit(k), F.col("bits").bitwiseAND(F.lit(m))) for k, m in enumerate(signed)))
    spread = distinct.select("bits", F.explode(keys).alias("bucket"))
    shared = spread.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / TILE).cast("int")
    own = F.pmod(F.xxhash64("bits"), F.col("tiles")).cast("int")
    members = (spread.join(shared, "bucket").withColumn("tiles", tiles).withColumn("own", own)
               .select("bucket", "bits", "own", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")))
    groups = (members.groupBy("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
              .agg(F.collect_list("bits").alias("members")).select("members"))

    def over(batches):
        for batch in batches:
            found = set()
            for part in batch["members"]:
                found.update(links_within(part.values.to_numpy(), max_bits))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])
    return groups.mapInArrow(over, "a long, b long").distinct()


def simhash_components(docs: DataFrame, width: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``max_bits`` bits, by way of others too.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest ``doc_id`` reachable.  NULL and
    wordless texts have fingerprint zero and are linked like any other.  Rows
    without a ``doc_id`` take part, but never name a component; it is NULL if no
    member has an id.  Other columns of ``docs`` are ignored.
    """
    if not 0 <= max_bits < BLOCKS:
        raise ValueError(f"max_bits must lie between 0 and {BLOCKS - 1}")
    marked = stored(fingerprints(docs, width), "fingerprints")
    distinct = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    found = connected_components(near_links(distinct, max_bits))
    rooted = distinct.join(found, distinct["bits"] == found["node"], "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    names = rooted.join(named, "root").select("bits", "component_id")
    return marked.join(names, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")

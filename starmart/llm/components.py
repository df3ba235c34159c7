"""Connected components of a graph whose links live in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node of its component.

    ``links`` has two columns of one type, the ends of each link; NULL ends
    and loops are ignored.  Returns ``(node, component)`` with one row per node
    that isn't itself the smallest of its component.

    Alternates two steps until nothing changes: each node's larger neighbours
    are tied to its smallest neighbour, then each node's smaller neighbours
    are.  The number of links never grows and long chains shrink
    geometrically, so a few rounds do; nothing but one checksum a round reaches
    the driver.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    pairs = stored(links.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct(),
                   "links")
    before = None
    while True:
        both = pairs.union(pairs.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        lowest = both.groupBy("hi").agg(F.min("lo").alias("least")).withColumn("least", F.least("hi", "least"))
        large = (both.join(lowest, "hi").where(F.col("lo") > F.col("hi"))
                 .select(F.col("lo").alias("hi"), F.col("least").alias("lo")).distinct())
        lowest = large.groupBy("hi").agg(F.min("lo").alias("least"))
        small = (large.join(lowest, "hi").where("lo <> least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
                 .union(lowest).distinct())
        pairs = stored(small, "links")
        now = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if now == before:
            return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
        before = now

"""Shards of near equal size whose documents lie close together in their metadata."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

COORDINATE_BITS = 20
TIE_BITS = 25
STEP_BITS = 15         # bits of a split point settled by one pass over the rows; divides their sum
SLOT_ROWS = 100_000    # rows numbered by one task, on average


@dataclass
class Split:
    """A node of the tree: rows past ``split`` on its dimension move on by ``half`` of its shards."""
    node: int                     # the first of its shards
    shards: int
    dimension: int = 0
    split: int = 0
    bits: int = 0                 # of the split point, as far as settled
    wanted: float | None = None   # bytes still wanted from that range; at first unknown

    @property
    def half(self) -> int:
        return self.shards // 2

    def children(self) -> list[Split]:
        return [Split(self.node, self.half), Split(self.node + self.half, self.shards - self.half)]


def joined(rows: DataFrame, level: list[Split], how: str = "inner") -> DataFrame:
    """Rows with the split of their node, and their position along its dimension.

    Rows that are equal there are told apart by a hash.  A level has fewer
    splits than there are shards, so it is broadcast.
    """
    table = json.dumps([asdict(s) | {"half": s.half} for s in level])
    kind = "array<struct<node int, shards int, half int, dimension int, split long, bits long, wanted double>>"
    splits = rows.sparkSession.range(0, 1, 1, 1).select(F.inline(F.from_json(F.lit(table), kind)))
    position = F.shiftleft(F.get("at", "dimension"), TIE_BITS) + F.col("tie")
    return rows.join(F.broadcast(splits), "node", how).withColumn("position", position)


def ranks(docs: DataFrame, name: str) -> DataFrame:
    """The place of each distinct ``value`` of a column in their order, from 0."""
    bits = 33  # of an increasing id, those below the partition's number
    values = stored(docs.select(F.col(name).alias("value")).where("value is not null").distinct().orderBy("value")
                    .withColumn("id", F.monotonically_increasing_id()), "values")
    part = F.shiftright("id", bits).alias("part")
    sizes = values.groupBy(part).agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return (values.select("value", "id", part).join(F.broadcast(before), "part")
            .select("value", (F.col("before") + F.col("id").bitwiseAND((1 << bits) - 1)).cast("double").alias("rank")))


def _find_dimensions(rows: DataFrame, level: list[Split], dimensions: int) -> None:
    """Set each node's dimension to the one in which its rows spread farthest."""
    spread = [F.max(F.col("at")[d]) - F.min(F.col("at")[d]) for d in range(dimensions)]
    found = {r.node: r.spread for r in joined(rows, level).groupBy("node").agg(F.array(*spread).alias("spread")).collect()}
    for s in level:
        s.dimension = max(range(dimensions), key=found.get(s.node, [0] * dimensions).__getitem__)


def _find_medians(rows: DataFrame, level: list[Split]) -> None:
    """Set each node's split point so that the first child gets its share of the bytes.

    Every pass sums bytes by the next bits of the position, within the range
    known so far, and keeps the range in which the share is reached.  Sums are
    made in the tasks first; one row per node reaches the driver.
    """
    nodes = {s.node: s for s in level}
    for low in range(COORDINATE_BITS + TIE_BITS - STEP_BITS, -1, -STEP_BITS):
        part = (joined(rows, level).where(F.shiftright("position", low + STEP_BITS) == F.col("bits"))
                .groupBy("node", "wanted", (F.col("half") / F.col("shards")).alias("share"), F.shiftright("position", low).alias("own"))
                .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")))
        w = Window.partitionBy("node")
        sums = part.withColumns({"upto": F.sum("size").over(w.orderBy("own")), "total": F.sum("size").over(w)})
        goal = F.coalesce("wanted", F.col("total") * F.col("share"))
        chosen = (sums.withColumn("goal", goal).where("upto >= goal or upto = total")
                  .groupBy("node").agg(F.min(F.struct("upto", "own", "size", "n", "goal")).alias("x")))
        found = chosen.collect()
        for r in found:
            s, before = nodes[r.node], r.x.upto - r.x["size"]
            s.bits, s.wanted = r.x.own, r.x.goal - before
            nearer = r.x.goal - before > r.x.upto - r.x.goal  # take the last range whole, or leave it out
            s.split = ((r.x.own + 1) << low) - 1 if nearer else (r.x.own << low) - 1
        if all(r.x.n == 1 for r in found):
            break


def kd_shards(docs: DataFrame, dimensions: list[str], target_bytes: int | None = None,
              shards: int | None = None) -> DataFrame:
    """Split all documents into shards of near equal bytes by a k-d tree over their metadata.

    A set of rows is split along the dimension in which it spreads farthest, at
    the weighted median of the text bytes, until its parts reach
    ``target_bytes`` (or there are ``shards`` of them).  Dimensions are names of
    numeric or text columns, or ``size``; texts count by their place in the order
    of all distinct values, and NULL comes first.  Only sums and the
    tree reach the driver, and no row is shuffled to find the tree.

    Returns per row of ``docs``: ``doc_id``, ``size`` (UTF-8 bytes plus 8),
    ``text_crc32``, ``shard`` from 0 and ``slot``, gapless from 0 in each shard.
    A NULL text has no bytes; an empty table gives no rows; repeated rows are
    kept and may share a shard.  Other columns of ``docs`` are ignored.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    sized = docs.withColumn("size", size)
    rows = sized.select(
        "doc_id", "size", F.crc32(F.coalesce(F.col("text").cast("binary"), F.lit(b""))).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - TIE_BITS).alias("tie"),
        *(F.col(name).alias(f"by_{d}") for d, name in enumerate(dimensions)))
    for d, name in enumerate(dimensions):
        if sized.schema[name].dataType.typeName() == "string":
            rows = (rows.join(ranks(sized, name).withColumnRenamed("value", f"by_{d}"), f"by_{d}", "left")
                    .drop(f"by_{d}").withColumnRenamed("rank", f"by_{d}"))
    metadata = F.array(*(F.col(f"by_{d}").cast("double") for d in range(len(dimensions))))
    rows = stored(rows.select("doc_id", "size", "text_crc32", "tie", metadata.alias("metadata")), "metadata")
    ends = rows.agg(F.count(F.lit(1)), F.sum("size"), *(
        f(F.col("metadata")[d]) for d in range(len(dimensions)) for f in (F.min, F.max))).first()
    count, total, ends = ends[0], ends[1] or 0, ends[2:]
    shards = shards or max(1, round(total / target_bytes))
    top = (1 << COORDINATE_BITS) - 2

    def coordinate(d: int, least: float | None, most: float | None) -> Column:
        value, least = F.col("metadata")[d], least or 0.0
        return F.coalesce(F.floor((value - least) / ((most or 0.0) - least or 1.0) * top) + 1, F.lit(0))
    rows = rows.select("doc_id", "size", "text_crc32", "tie", F.lit(0).alias("node"), F.array(*(
        coordinate(d, *ends[2 * d : 2 * d + 2]) for d in range(len(dimensions)))).alias("at"))
    columns = rows.columns
    level = [Split(0, shards)]
    while level := [s for s in level if s.shards > 1]:
        _find_dimensions(rows, level, len(dimensions))
        _find_medians(rows, level)
        moved = F.when(F.col("position") > F.col("split"), F.col("node") + F.col("half")).otherwise(F.col("node"))
        rows = joined(rows, level, "left").withColumn("node", moved).select(columns)
        level = [child for s in level for child in s.children()]
    return numbered(rows.select("doc_id", "size", "text_crc32", F.col("node").alias("shard"), "tie"), count)


def numbered(rows: DataFrame, count: int) -> DataFrame:
    """Number the rows of each shard from 0; blocks of a shard are counted first, then numbered apart."""
    blocks = max(1, count // SLOT_ROWS)
    rows = rows.withColumn("block", F.pmod("tie", F.lit(blocks)))
    sums = rows.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("n"))
    offsets = sums.select("shard", "block", (F.sum("n").over(Window.partitionBy("shard").orderBy("block"))
                                             - F.col("n")).alias("offset"))
    own = F.row_number().over(Window.partitionBy("shard", "block").orderBy("tie", "doc_id")) - 1
    return (rows.withColumn("own", own).join(offsets, ["shard", "block"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("own")).cast("long").alias("slot")))

"""Approximate nearest neighbours by vantage-point trees, one tree per shard of the vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored
from .vectors import LOWEST, Shortlists, contenders, finite_vectors, held_then_streamed, matrix, usual_length

SAMPLE = 8192             # vectors that shape the tree of shards; every vector is indexed
ROWS_PER_SHARD = 65_536   # vectors that one task holds
LEAST_SHARDS = 16         # so that small tables keep several tasks busy
LEAF = 512                # vectors scored together
ROUNDING = 1e-6           # angles are known to this many radians


def angles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Angles between the unit rows of ``a`` and of ``b``."""
    return np.arccos(np.clip(a @ b.T, -1.0, 1.0))


class VantageTree:
    """Unit vectors split again and again by the median angle to a vantage point.

    ``order`` lists the points leaf by leaf; ``leaves`` are slices of it.
    """

    def __init__(self, points: np.ndarray, leaf: int):
        self.order = np.arange(len(points))
        self.leaves: list[slice] = []
        self.splits: list[tuple[int, float, int, int]] = []  # node, angle, nearer node, farther node
        vantage, nodes, todo = [], 1, [(0, 0, len(points))]
        self.leaf_nodes: list[int] = []
        for node, start, stop in todo:
            if stop - start <= leaf:
                self.leaf_nodes.append(node)
                self.leaves.append(slice(start, stop))
                continue
            members = self.order[start:stop]
            # The member farthest from an arbitrary one lies at the rim, where angles differ most.
            far = members[np.argmin(points[members] @ points[members[0]])]
            away = angles(points[members], points[far:far + 1])[:, 0]
            by = np.argsort(away, kind="stable")
            self.order[start:stop] = members[by]
            half = len(members) // 2
            vantage.append(points[far])
            self.splits.append((node, float(away[by[half - 1]]), nodes, nodes + 1))
            todo += [(nodes, start, start + half), (nodes + 1, start + half, stop)]
            nodes += 2
        self.nodes = nodes
        self.vantage = np.array(vantage).reshape(-1, points.shape[1])

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each unit query and leaf, an angle that no vector of the leaf is nearer than.

        By the triangle inequality a query at angle ``a`` to the vantage point
        is at least ``a - t`` from what lies within ``t`` of that point, and
        ``t - a`` from what lies beyond.
        """
        away = angles(queries, self.vantage)
        least = np.zeros((self.nodes, len(queries)))
        for at, (node, split, near, far) in enumerate(self.splits):
            least[near] = np.maximum(least[node], away[:, at] - split)
            least[far] = np.maximum(least[node], split - away[:, at])
        return least[self.leaf_nodes].T


def on_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Vectors of norm up to ``radius`` with one more entry, scaled to norm 1.

    The angle to a query, whose further entry is 0, then falls as the inner
    product grows, whatever the vectors' own norms.
    """
    rest = np.sqrt(np.maximum(radius * radius - (vectors * vectors).sum(axis=1), 0.0))
    return np.column_stack([vectors, rest]) / radius


def directions(queries: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(queries, axis=1, keepdims=True)
    return np.column_stack([queries / norms, np.zeros(len(queries))])


def search(tree: VantageTree, ids: np.ndarray, vectors: np.ndarray, radius: float, queries: np.ndarray, k: int,
           relaxation: float, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best ``k`` inner products of each query that reach its ``floor``: query, id, score.

    A leaf is skipped if its least angle times ``relaxation`` exceeds the angle
    of the k-th best found so far.
    """
    least = tree.bounds(directions(queries)) * relaxation - ROUNDING
    reach = radius * np.linalg.norm(queries, axis=1)
    lists = Shortlists(floor, k)
    home = least.argmin(axis=1)
    for own in (True, False):
        for at, leaf in enumerate(tree.leaves):
            widest = np.arccos(np.clip(lists.floor / reach, -1.0, 1.0))
            asked = np.flatnonzero(((home == at) == own) & (least[:, at] <= widest))
            if not len(asked):
                continue
            members = tree.order[leaf]
            scores = queries[asked] @ vectors[members].T
            i, j = contenders(scores, lists.floor[asked], k)
            lists.offer(asked[i], ids[members[j]], scores[i, j])
        lists.settle()
    return lists.settle()


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, relaxation: float = 2.0) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product with each row of ``queries``.

    Both have ``vec_id`` and ``embedding``; other columns are ignored.  Returns
    ``query_id, rank, vec_id, score``, best first, ties by smaller ``vec_id``.
    A query's own ``vec_id`` isn't among its neighbours.  Rows without an id,
    or whose vector is NULL, empty, zero, of an unusual length, or holds a NULL
    or non-finite entry take no part; exact repeats of a row count once.  An
    empty table gives no rows.

    Shards are the leaves of a vantage-point tree over a sample, so near vectors
    share one.  Each query first searches its own shard, then only those that
    may hold something better.  ``relaxation`` of 1 skips only what can't
    matter, which makes the result exact; larger values skip more.
    """
    found = "query_id long, vec_id long, score double"

    def clean(rows: DataFrame) -> DataFrame:
        named = rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vec"))
        return finite_vectors(named.where("vec_id is not null and exists(vec, c -> c <> 0)"), "vec")
    spark = vectors.sparkSession
    length, total = usual_length(clean(vectors), "vec")
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    # Of equal vectors only the k + 1 smallest ids can be among anyone's best k others.
    copies = Window.partitionBy("vec").orderBy("vec_id")
    usable = clean(vectors).where(F.size("vec") == length).distinct()
    points = usable.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    points = stored(points, "vectors")
    norm = F.sqrt(F.aggregate("vec", F.lit(0.0), lambda s, c: s + c * c))
    radius = points.agg(F.max(norm)).first()[0] * (1 + 1e-12)
    drawn = points.orderBy(F.xxhash64("vec_id", "vec")).limit(SAMPLE).select("vec").toArrow()
    sample = matrix(drawn["vec"].combine_chunks(), length)
    shards = max(LEAST_SHARDS, -(-total // ROWS_PER_SHARD))
    top = VantageTree(on_sphere(sample, radius), leaf=max(8, -(-len(sample) // shards)))

    def placed(batches):
        for batch in batches:
            leaf = top.bounds(on_sphere(matrix(batch["vec"], length), radius)).argmin(axis=1)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vec"], pa.array(leaf, pa.int32())],
                                             ["vec_id", "vec", "leaf"])
    points = stored(points.mapInArrow(placed, "vec_id long, vec array<double>, leaf int"), "shards")
    # A leaf with too many vectors is dealt out over several shards; the leaf's bounds hold for all of them.
    sizes = {r["leaf"]: r["count"] for r in points.groupBy("leaf").count().collect()}
    parts = [-(-sizes.get(leaf, 0) // ROWS_PER_SHARD) for leaf in range(len(top.leaves))]
    first = np.concatenate([[0], np.cumsum(parts)]).astype(int)
    per_leaf = spark.createDataFrame([(leaf, int(first[leaf]), n) for leaf, n in enumerate(parts) if n],
                                     "leaf int, first int, parts int")
    own = F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")
    held = points.join(F.broadcast(per_leaf), "leaf").select(
        own.alias("shard"), F.lit(False).alias("asks"), "vec_id", "vec", F.lit(LOWEST).alias("floor"))

    asking = clean(queries).where(F.size("vec") == length).distinct()
    # Equal query vectors are searched for once, under the smallest id.
    asked = stored(asking.groupBy("vec").agg(F.min("vec_id").alias("asked_id")), "queries")

    def shards_to_visit(batches, home: bool):
        for batch in batches:
            q = matrix(batch["vec"], length)
            least = top.bounds(directions(q)) * relaxation - ROUNDING
            nearest = least.argmin(axis=1)
            floor = batch["floor"].to_numpy()
            widest = np.arccos(np.clip(floor / (radius * np.linalg.norm(q, axis=1)), -1.0, 1.0))
            visits = np.arange(least.shape[1]) == nearest[:, None]
            if not home:
                visits = ~visits & (least <= widest[:, None])
            i, leaf = np.nonzero(visits)
            times = np.array(parts)[leaf]
            i, shard = np.repeat(i, times), np.concatenate([np.arange(first[x], first[x + 1]) for x in leaf] or [[]])
            rows = batch.take(pa.array(i))
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard, pa.int32()), pa.array(np.ones(len(i), bool)), rows["vec_id"], rows["vec"], rows["floor"]],
                ["shard", "asks", "vec_id", "vec", "floor"])

    def search_shard(batches):
        index, coming = held_then_streamed(batches, "asks")
        if index is None:
            return
        ids, rows = index["vec_id"].to_numpy(), matrix(index["vec"].combine_chunks(), length)
        tree = VantageTree(on_sphere(rows, radius), LEAF)
        for batch in coming:
            owner, ident, score = search(tree, ids, rows, radius, matrix(batch["vec"], length), k + 1, relaxation,
                                         batch["floor"].to_numpy())
            yield pa.RecordBatch.from_arrays([batch["vec_id"].take(pa.array(owner)), pa.array(ident), pa.array(score)],
                                             ["query_id", "vec_id", "score"])

    def visit(questions: DataFrame, home: bool) -> DataFrame:
        sent = questions.mapInArrow(lambda b: shards_to_visit(b, home),
                                    "shard int, asks boolean, vec_id long, vec array<double>, floor double")
        met = held.union(sent).repartitionById(int(first[-1]), "shard").sortWithinPartitions("asks")
        return met.mapInArrow(search_shard, found)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def shortlist(rows: DataFrame) -> DataFrame:
        return rows.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    at_home = stored(visit(asked.select(F.col("asked_id").alias("vec_id"), "vec", F.lit(LOWEST).alias("floor")), True),
                     "neighbours")
    reached = shortlist(at_home).where(F.col("place") == k + 1).select(F.col("query_id").alias("asked_id"),
                                                                       F.col("score").alias("floor"))
    further = asked.join(reached, "asked_id", "left").select(
        F.col("asked_id").alias("vec_id"), "vec", F.coalesce("floor", F.lit(LOWEST)).alias("floor"))
    lists = shortlist(at_home.union(visit(further, False))).groupBy(F.col("query_id").alias("asked_id")).agg(
        F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("best"))
    named = asking.join(asked, "vec").select(F.col("vec_id").alias("query_id"), "asked_id")
    others = F.slice(F.filter("best", lambda b: b["vec_id"] != F.col("query_id")), 1, k)
    return named.join(lists, "asked_id").select("query_id", F.posexplode(others).alias("at", "b")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), "b.vec_id", "b.score")

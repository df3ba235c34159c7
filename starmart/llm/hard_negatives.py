"""Hard negatives: rows of another label that score close below an anchor's positives."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored
from .vectors import Shortlists, contenders, finite_vectors, held_then_streamed, matrix, usual_length

REFERENCES = 16           # directions to which every row's angle is stored
SAMPLE = 2048             # rows from which they are chosen
ANCHORS_PER_TASK = 16_384
SLICES = 32               # parts of the rows that are scored side by side for one group of anchors
BLOCK = 512               # rows of like direction that are judged together
CHUNK = 2048              # anchors scored in one step
ROUNDING = 1e-6           # angles are known to this many radians
EXACT = 2.0 ** 53         # doubles hold whole numbers up to here
OUTSIDE = np.iinfo(np.int64).min
ANY_SCORE = (OUTSIDE + 1, np.iinfo(np.int64).max)


def reference_directions(sample: np.ndarray, wanted: int) -> np.ndarray:
    """Unit vectors from the sample, each one the farthest from those before it."""
    units = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    chosen = [0]
    nearest = units @ units[0]
    while len(chosen) < min(wanted, len(units)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, units @ units[chosen[-1]])
    return units[chosen]


def angles_to(references: np.ndarray, x: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(x, axis=1, keepdims=True)
    return np.arccos(np.clip((x @ references.T) / np.where(norms, norms, 1), -1.0, 1.0))


def score_bounds(anchor_angles, anchor_norms, row_angles, row_norms) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that each anchor can have with any row of a block.

    By the triangle inequality the angle between two vectors lies between the
    difference and the sum of their angles to any reference direction.  The
    cosines of that interval, times the norms, bound the inner product; the
    bounds are widened by what rounding may have moved.
    """
    low, high = row_angles.min(axis=0), row_angles.max(axis=0)
    least = np.maximum(anchor_angles - high, low - anchor_angles).max(axis=1).clip(0) - ROUNDING
    most = np.minimum(anchor_angles + high, 2 * np.pi - anchor_angles - low).min(axis=1) + ROUNDING
    top, bottom = np.cos(least.clip(0)), np.cos(most.clip(0, np.pi))
    largest, smallest = row_norms.max(), row_norms.min()
    slack = 1e-9 * anchor_norms * largest + 1
    return (anchor_norms * np.where(bottom < 0, largest, smallest) * bottom - slack,
            anchor_norms * np.where(top > 0, largest, smallest) * top + slack)


def whole_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors, exact: by way of doubles where these hold every sum."""
    if np.linalg.norm(a, axis=1).max() * np.linalg.norm(b, axis=1).max() < EXACT:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


class AnchorGroup:
    """Anchors of one task with their windows of scores, and the best rows seen so far in each window."""

    def __init__(self, rows: pa.Table, references: np.ndarray, same_label: bool, k: int):
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.x = matrix(rows["x"].combine_chunks(), references.shape[1])
        self.angles, self.norms = angles_to(references, self.x), np.linalg.norm(self.x, axis=1)
        self.same_label, self.k = same_label, k
        lows, highs = rows["lows"].to_pylist(), rows["highs"].to_pylist()
        self.windows = max(map(len, lows))
        empty = [ANY_SCORE[1]] * self.windows, [OUTSIDE] * self.windows
        self.high = np.array([(h + empty[1])[:self.windows] for h in highs], np.int64)
        self.best = Shortlists(np.array([(w + empty[0])[:self.windows] for w in lows], np.int64).ravel(), k)

    def judge(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray, angles: np.ndarray) -> None:
        """Score a block of rows, but only for anchors with a window that the block's score bounds overlap."""
        least, most = score_bounds(self.angles, self.norms, angles, np.linalg.norm(x, axis=1))
        floor = self.best.floor.reshape(-1, self.windows)
        asked = np.flatnonzero(((most[:, None] >= floor) & (least[:, None] <= self.high)).any(axis=1))
        for some in np.split(asked, range(CHUNK, len(asked), CHUNK)):
            if not len(some):
                continue
            scores = whole_scores(self.x[some], x)
            fits = (self.labels[some][:, None] == labels) == self.same_label
            fits &= self.ids[some][:, None] != ids
            for w in range(self.windows):
                owner = some * self.windows + w
                inside = np.where(fits & (scores <= self.high[some, w][:, None]), scores, OUTSIDE)
                i, j = contenders(inside, self.best.floor[owner], self.k)
                self.best.offer(owner[i], ids[j], scores[i, j])


def best_in_windows(rows: DataFrame, anchors: DataFrame, references: np.ndarray, same_label: bool, k: int) -> DataFrame:
    """For every window of every anchor, the ``k`` best rows of the same or of another label whose score lies in it.

    ``anchors`` has arrays ``lows`` and ``highs``, one entry a window.  A task
    holds one group of anchors and lets a slice of the rows stream past, so its
    memory doesn't depend on the rows, however alike they are.  Returns
    ``anchor_id, window, rank, vec_id, score``.
    """
    groups = -(-anchors.count() // ANCHORS_PER_TASK) or 1
    length = references.shape[1]

    def dealt(group, piece):
        return (group * SLICES + piece).cast("int").alias("task")
    numbers = "vec_id", "label", "x", "angles", "cell", "turn"
    no_window = F.array().cast("array<long>")
    held = anchors.select("*", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))).alias("piece")).select(
        dealt(F.pmod(F.xxhash64("vec_id"), F.lit(groups)), F.col("piece")), F.lit(False).alias("streams"), *numbers,
        "lows", "highs")
    streamed = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group")).select(
        dealt(F.col("group"), F.pmod(F.xxhash64("vec_id"), F.lit(SLICES))), F.lit(True).alias("streams"), *numbers,
        no_window.alias("lows"), no_window.alias("highs"))

    def over(batches):
        first, coming = held_then_streamed(batches, "streams")
        if first is None:
            return
        group = AnchorGroup(first, references, same_label, k)
        for batch in coming:
            ids, labels = batch["vec_id"].to_numpy(), batch["label"].to_numpy()
            x, angles = matrix(batch["x"], length), matrix(batch["angles"], len(references))
            for at in range(0, len(ids), BLOCK):
                part = slice(at, at + BLOCK)
                group.judge(ids[part], labels[part], x[part], angles[part])
        owner, ident, score = group.best.settle()
        yield pa.RecordBatch.from_arrays(
            [pa.array(group.ids[owner // group.windows]), pa.array((owner % group.windows).astype(np.int32)),
             pa.array(ident), pa.array(score)], ["anchor_id", "window", "vec_id", "score"])
    met = held.union(streamed).repartitionById(groups * SLICES, "task").sortWithinPartitions("streams", "cell", "turn")
    found = met.mapInArrow(over, "anchor_id long, window int, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                        window: tuple[int, int] = (30, 90)) -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as its positives do.

    ``vectors`` has ``vec_id``, ``label`` (a whole number) and ``x`` (an array of
    whole numbers), ``anchors`` a column ``vec_id``; others are ignored.  Scores
    are inner products; higher ones come first, ties by smaller ``vec_id``.  An
    anchor's positives are its best rows of the same label; for each of them the
    best rows of other labels are returned whose score lies between the two
    percentages in ``window`` of the positive's score: ``anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score``.  A negative positive's
    score leaves an empty window.

    Rows without an id or label, with a NULL or empty vector, a NULL entry or an
    unusual length take no part.  Of rows that repeat an id, one with the
    smallest label and vector counts.  Rows that share a direction are judged
    together: only where their possible scores overlap one of an anchor's
    windows are exact scores computed, so the result is exact.  The work grows
    with anchors times rows.
    """
    spark = vectors.sparkSession
    whole = finite_vectors(vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"),
                                          F.col("x").cast("array<long>").alias("x")), "x").where(
        "vec_id is not null and label is not null")
    length, _ = usual_length(whole, "x")
    if not length:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    usable = stored(whole.where(F.size("x") == length).groupBy("vec_id").agg(F.min(F.struct("label", "x")).alias("r"))
                    .select("vec_id", "r.label", "r.x"), "vectors")
    drawn = usable.where("exists(x, c -> c <> 0)").orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("x").toArrow()
    sample = matrix(drawn["x"].combine_chunks(), length) if drawn.num_rows else np.eye(1, length)
    references = reference_directions(sample, REFERENCES)

    def with_angles(batches):
        for batch in batches:
            angles = angles_to(references, matrix(batch["x"], length))
            cell = angles.argmin(axis=1)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(angles) + 1) * len(references), pa.int32()),
                                             pa.array(angles.ravel()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, lists, pa.array(cell, pa.int32()), pa.array(angles[np.arange(len(cell)), cell])],
                [*batch.schema.names, "angles", "cell", "turn"])
    rows = stored(usable.mapInArrow(with_angles, "vec_id long, label long, x array<long>, angles array<double>, cell int, "
                                                 "turn double"), "vectors")
    asked = rows.join(anchors.select(F.col("vec_id").cast("long")).distinct(), "vec_id", "left_semi")
    anyone = [F.array(F.lit(int(v))).alias(name) for v, name in zip(ANY_SCORE, ("lows", "highs"))]
    alike = stored(best_in_windows(rows, asked.select("*", *anyone), references, True, positives), "positives")
    # Whole scores at the edges of the window: the lower one rounded up, the upper one down.
    edge = F.col("score").cast("decimal(20,0)")
    low, high = (F.ceil(edge * window[0] / 100).cast("long"), F.floor(edge * window[1] / 100).cast("long"))
    windows = alike.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct(
        "rank", low.alias("low"), high.alias("high")))).alias("w"))
    wanting = asked.join(windows, asked["vec_id"] == windows["anchor_id"]).select(
        *asked.columns, F.col("w.low").alias("lows"), F.col("w.high").alias("highs"))
    unlike = best_in_windows(rows, wanting, references, False, negatives)
    return unlike.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(
        alike.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"),
                     F.col("score").alias("positive_score")), ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

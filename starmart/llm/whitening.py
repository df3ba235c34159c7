"""Whitening of embeddings along the main axes of their covariance."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored
from .vectors import finite_vectors, matrix, usual_length

STEPS = 20  # refinement steps at most; each squares the error


def refined_eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of a symmetric matrix, to double precision.

    Starts from single-precision eigenvectors and corrects them by the
    Ogita-Aishima iteration, which needs only matrix products, here in extended
    precision.  Its correction divides by differences of eigenvalues, so a
    cluster of eigenvalues too close to tell apart is kept together by the
    iteration and then split by solving the small matrix that the cluster's
    vectors span, shifted by its mean so that its own differences count.  Each
    vector's largest entry is positive.
    """
    a = a.astype(np.longdouble)
    d = len(a)
    size = float(np.abs(a).max()) if d else 0.0
    if not size:
        return np.zeros(d), np.eye(d)
    a = a / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    eye = np.eye(d, dtype=np.longdouble)
    for _ in range(STEPS):
        off = eye - x.T @ x
        s = x.T @ a @ x
        s = (s + s.T) / 2  # else rounding, divided by a small gap, would tilt the vectors
        value = np.diag(s) / (1 - np.diag(off))
        spread = 2 * (np.linalg.norm((s - np.diag(value)).astype(float)) + np.linalg.norm(off.astype(float)))
        gap = value[None, :] - value[:, None]
        apart = np.abs(gap) > spread
        fix = np.where(apart, (s + value[None, :] * off) / np.where(apart, gap, 1), off / 2)
        x = x + x @ fix
        order = np.argsort(value)
        x, ordered = x[:, order], value[order]
        for cluster in np.split(np.arange(d), np.flatnonzero(np.diff(ordered) > spread) + 1):
            if len(cluster) > 1:
                basis = np.linalg.qr(x[:, cluster].astype(float))[0].astype(np.longdouble)
                basis = basis + basis @ (np.eye(len(cluster)) - basis.T @ basis) / 2
                inner = basis.T @ (a @ basis - ordered[cluster].mean() * basis)
                x[:, cluster] = basis @ np.linalg.eigh(((inner + inner.T) / 2).astype(float))[1]
        if np.abs(fix).max() < 1e-17:
            break
    value = (x * (a @ x)).sum(axis=0) / (x * x).sum(axis=0)
    order = np.argsort(-value, kind="stable")
    x = (x / np.sqrt((x * x).sum(axis=0)))[:, order]
    x = x * np.sign(x[np.abs(x).argmax(axis=0), np.arange(d)])
    return (value[order] * size).astype(float), x.astype(float)


def distributed_covariance(vectors: DataFrame, length: int) -> tuple[int, list[int], np.ndarray]:
    """Row count, exact sums per dimension and covariance of a column ``x`` of integer vectors.

    Vectors are centred at the integers next to the mean before they are
    multiplied, so products and their sums are whole numbers, exact up to 2^53
    in any order of addition; the rest of the mean, a half at most, is then
    taken off.  Each task sums its own products, so only one small matrix a task
    is shuffled.
    """
    sums = vectors.select(F.posexplode("x").alias("at", "c")).groupBy("at").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("c").cast("decimal(20,0)")).alias("s")).orderBy("at").collect()
    n, total = sums[0]["n"], [int(r["s"]) for r in sums]
    centre = np.array([(2 * s + n) // (2 * n) for s in total])

    def products(batches):
        gram = np.zeros((length, length))
        for batch in batches:
            y = batch["x"].flatten().to_numpy().reshape(-1, length) - centre
            gram += y.T.astype(float) @ y
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(length * length)), pa.array(gram.ravel())], ["at", "v"])
    summed = vectors.select("x").mapInArrow(products, "at long, v double").groupBy("at").agg(F.sum("v").alias("v"))
    gram = np.zeros(length * length)
    for r in summed.collect():
        gram[r["at"]] = r["v"]
    rest = np.array([np.longdouble(s - n * int(c)) / n for s, c in zip(total, centre)])
    return n, total, gram.reshape(length, length).astype(np.longdouble) / n - np.outer(rest, rest)


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Coordinates of every vector along the main axes of all distinct vectors, scaled to variance one.

    ``vectors`` has ``vec_id`` and ``x``, an array of integers; other columns are
    ignored.  Returns one row per row and axis, the axis with the largest
    variance first: ``vec_id, component, n`` (distinct vectors), ``deviation``
    (exact sum of squares of ``n * x - sum``), ``whitened``, ``explained`` (the
    axis' share of the variance) and ``identity_error`` (how far the covariance
    of the result is from the identity).

    Repeated vectors count once in the covariance but keep their rows.  NULL and
    empty vectors, those with a NULL entry and those of an unusual length are
    left out; so are axes without variance, thus everything if all vectors are
    equal.  An empty table gives no rows.
    """
    spark = vectors.sparkSession
    usable = finite_vectors(vectors.select("vec_id", F.col("x").cast("array<long>").alias("x")), "x")
    columns = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    none = spark.createDataFrame([], f"vec_id long, {columns}")
    length, _ = usual_length(usable, "x")
    if not length:
        return none
    usable = usable.where(F.size("x") == length)
    distinct = stored(usable.select("x").distinct(), "vectors")
    n, total, covariance = distributed_covariance(distinct, length)
    value, vector = refined_eigenvectors(covariance)
    kept = int((value[:components] > max(value[0], 0) * length * 1e-15).sum())
    if not kept:
        return none
    axes = vector[:, :kept] / np.sqrt(value[:kept])
    mean = np.array([s / n for s in total])
    squares = sum(s * s for s in total)
    sums = np.array(total, dtype=object)

    def projected(batches):
        for batch in batches:
            x = batch["x"].flatten().to_numpy().reshape(-1, length)
            whole = x.astype(object)
            # Sum of (n x - s)^2 in whole numbers of any size.
            deviation = n * n * (whole * whole).sum(axis=1) - 2 * n * (whole @ sums) + squares
            flat = ((x - mean) @ axes).ravel()
            places = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * kept, pa.int32()), pa.array(flat))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array([Decimal(int(v)) for v in deviation], pa.decimal128(38, 0)), places],
                ["vec_id", "deviation", "w"])

    def project(rows: DataFrame) -> DataFrame:
        return rows.mapInArrow(projected, "vec_id long, deviation decimal(38,0), w array<double>")
    pairs = [(i, j) for i in range(kept) for j in range(i, kept)]
    measured = project(distinct.select(F.lit(0).cast("long").alias("vec_id"), "x")).agg(
        *(F.covar_pop(F.col("w")[i], F.col("w")[j]) for i, j in pairs)).first()
    error = max(abs(v - (i == j)) for (i, j), v in zip(pairs, measured))
    shares = F.array(*(F.lit(float(v)) for v in value[:kept] / float(np.trace(covariance))))
    return project(usable.select(F.col("vec_id").cast("long").alias("vec_id"), "x")).select(
        "vec_id", "deviation", F.posexplode("w").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        "whitened", shares[F.col("at")].alias("explained"), F.lit(float(error)).alias("identity_error"))

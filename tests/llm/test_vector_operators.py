"""Jobs over embeddings, each against a plain version on small random tables with odd rows."""

import numpy as np
import pytest

from starmart.llm import hard_negatives, nearest, whitening

EMBEDDED = "vec_id long, embedding array<float>, label int, rank int, score string"
NAN, INF = float("nan"), float("inf")


def embedded(spark, rng, rows=300, length=6, odd=True):
    """Random vectors in steps of 1/8, so that ties are common, with copies and unusable rows made up for the test."""
    data = [(i, [float(c) for c in rng.integers(-8, 9, length) / 8], int(rng.integers(0, 3)), 1, "x") for i in range(rows)]
    data += [(1000 + i, data[5][1], data[5][2], 1, "copy") for i in range(60)]
    if odd:
        ones = [1.0] * length
        data += [(2000, None, 1, None, None), (2020, [], 1, 1, ""), (2040, [None] + ones[1:], 1, 1, "x"),
                 (2060, [NAN] + ones[1:], 0, 1, "x"), (2080, [INF] + ones[1:], 0, 1, "x"), (2100, ones + [1.0], 1, 1, "x"),
                 (None, ones, 1, 1, "x"), (2120, [0.0] * length, 1, 1, "zero"), (2140, ones, None, 1, "x"), data[7]]
    return spark.createDataFrame(data, EMBEDDED).repartition(5), data


def plain(data, length, zero=False):
    """Usable vectors by id."""
    return {r[0]: np.array(r[1]) for r in data if r[0] is not None and r[1] is not None and len(r[1]) == length
            and None not in r[1] and np.isfinite(r[1]).all() and (zero or np.any(r[1]))}


@pytest.mark.parametrize("seed", [0, 1])
def test_unrelaxed_neighbours_equal_a_full_scan(spark, seed, monkeypatch):
    monkeypatch.setattr(nearest, "LEAF", 16)
    monkeypatch.setattr(nearest, "ROWS_PER_SHARD", 20)
    df, data = embedded(spark, np.random.default_rng(seed))
    got = {}
    for r in nearest.nearest_neighbours(df, df.where("vec_id % 20 = 0"), k=7, relaxation=1.0).orderBy("rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    known = plain(data, 6)
    expected = {q: sorted(((i, float(v @ known[q])) for i, v in known.items() if i != q), key=lambda p: (-p[1], p[0]))[:7]
                for q in known if q % 20 == 0}
    assert got == expected


def test_relaxed_neighbours_are_mostly_the_nearest(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 32))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = nearest.nearest_neighbours(df, df.where("vec_id % 20 = 0"), k=20).toPandas()
    scores = x[::20] @ x.T
    scores[np.arange(150), np.arange(150) * 20] = -INF
    best = np.argsort(-scores, axis=1)[:, :20]
    hits = sum(len(set(best[q // 20]) & set(g["vec_id"])) for q, g in got.groupby("query_id"))
    assert hits >= 0.9 * best.size


def test_neighbours_of_few_or_no_rows(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (20, [0.5, 0.5]), (3, [2.0, 0.0])], "vec_id long, embedding array<double>")
    rows = nearest.nearest_neighbours(few, few.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in rows] == [(0, 1, 3, 2.0), (0, 2, 20, 0.5), (20, 1, 3, 1.0), (20, 2, 0, 0.5)]
    assert nearest.nearest_neighbours(few.limit(0), few).count() == 0


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [7, 7, 7, 1, 1], [3, 3 * (1 + 1e-9), 3 * (1 - 1e-9), 1, 1e-6], [2, 0, 0, 0, 0]])
def test_refined_eigenvectors_solve_clustered_problems(values):
    q = np.linalg.qr(np.random.default_rng(1).normal(size=(5, 5)))[0].astype(np.longdouble)
    a = (q * np.array(values, np.longdouble)) @ q.T
    a = (a + a.T) / 2
    value, vector = whitening.refined_eigenvectors(a)
    assert np.allclose(value, sorted(values, reverse=True), rtol=1e-14, atol=1e-14)
    assert np.abs(vector.T @ vector - np.eye(5)).max() < 1e-14
    assert np.abs(a @ vector - vector * value).max() < 1e-14 * max(values)


def test_whitening_equals_a_plain_one(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [int(c) for c in rng.normal(size=5) * [90, 60, 40, 20, 5] + 30]) for i in range(400)]
    rows += [(500 + i, rows[0][1]) for i in range(50)] + [(600, None), (601, []), (602, [1, None, 2, 3, 4]), (603, [1])]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, x array<long>")).toPandas()
    fit = np.unique([r[1] for r in rows[:400]], axis=0)
    n, total = len(fit), fit.sum(axis=0)
    value, vector = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 450 * 4 and set(got["n"]) == {n}
    assert (got["identity_error"] < 1e-12).all()
    by_id = dict(rows)
    for c, g in got.groupby("component"):
        e, v = value[-c], vector[:, -c]
        expected = np.array([(np.array(by_id[i]) - total / n) @ v / np.sqrt(e) for i in g["vec_id"]])
        sign = np.sign(expected @ g["whitened"])
        assert np.allclose(g["whitened"], sign * expected, atol=1e-10)
        assert np.allclose(g["explained"], e / value.sum())
    for r in got.itertuples():
        assert int(r.deviation) == sum((n * x - int(s)) ** 2 for x, s in zip(by_id[r.vec_id], total))


def test_whitening_without_variance(spark):
    df = spark.createDataFrame([(1, [1, 2]), (2, [1, 2])], "vec_id long, x array<long>")
    assert whitening.whiten(df).count() == 0
    assert whitening.whiten(df.limit(0)).count() == 0
    line = spark.createDataFrame([(1, [1, 2]), (2, [2, 4]), (3, [3, 6])], "vec_id long, x array<long>")
    assert {r["component"] for r in whitening.whiten(line).collect()} == {1}


@pytest.mark.parametrize("seed", [0, 1])
def test_hard_negatives_equal_a_full_scan(spark, seed, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 16)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_TASK", 10)
    df, data = embedded(spark, np.random.default_rng(seed))
    rows = df.selectExpr("vec_id", "label", "transform(embedding, c -> bigint(floor(c * 16))) as x", "rank", "score").where(
        "vec_id is null or vec_id not in (2060, 2080)")
    got = {}
    for r in hard_negatives.mine_hard_negatives(rows, rows.where("vec_id % 10 = 0")).orderBy("rank").collect():
        assert r["rank"] == len(got.setdefault((r["anchor_id"], r["positive_id"], r["positive_score"]), [])) + 1
        got[r["anchor_id"], r["positive_id"], r["positive_score"]].append((r["negative_id"], r["negative_score"]))
    labels = {r[0]: r[2] for r in data}
    known = {i: np.floor(v * 16).astype(int) for i, v in plain(data, 6, zero=True).items() if labels[i] is not None}
    expected = {}
    for a in (i for i in known if i % 10 == 0):
        score = sorted(((i, int(known[a] @ v)) for i, v in known.items() if i != a), key=lambda p: (-p[1], p[0]))
        for p, ps in [s for s in score if labels[s[0]] == labels[a]][:5]:
            found = [s for s in score if labels[s[0]] != labels[a] and 30 * ps <= 100 * s[1] <= 90 * ps][:10]
            if found:
                expected[a, p, ps] = found
    assert got == expected


def test_score_bounds_hold_for_every_pair():
    rng = np.random.default_rng(5)
    x = rng.integers(-50, 51, (400, 4)).astype(float)
    refs = hard_negatives.reference_directions(x[:50] + 0.5, 8)
    order = np.argsort(hard_negatives.angles_to(refs, x)[:, 0])
    discarded = 0
    for block in np.split(x[order], 40):
        low, high = hard_negatives.score_bounds(hard_negatives.angles_to(refs, x), np.linalg.norm(x, axis=1),
                                                hard_negatives.angles_to(refs, block), np.linalg.norm(block, axis=1))
        scores = x @ block.T
        assert (scores >= low[:, None]).all() and (scores <= high[:, None]).all()
        discarded += (high < 2000).sum()
    assert discarded


def test_hard_negatives_of_no_rows(spark):
    df = spark.createDataFrame([], "vec_id long, label int, x array<long>")
    assert hard_negatives.mine_hard_negatives(df, df).count() == 0

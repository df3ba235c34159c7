"""Text quality: countable rules and a classifier trained on labelled documents."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BITS = 17                 # each family of features is hashed to 2 ** BITS places
MIX = np.uint32(2654435769)
TRAIN_ROWS = 4000         # labelled rows that the classifier learns from, at most
TRAIN_BYTES = 20_000      # labelled texts longer than this are left out of training
TELLING_TEXTS = 5         # toxic texts that a telling word stands in, at least
TELLING_SPREADS = 5       # standard deviations by which these exceed chance
SYMBOLS = b"#*$%&|<>"
BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def rule_counts(text: bytes) -> tuple[int, ...]:
    """The counts named in ``BASE``: words, code points in them, symbols, lines with a word that repeat an
    earlier line, and words within three-word runs that occur twice or more."""
    words = text.split()
    chars = text.decode(errors="replace")
    lines = [line for line in text.split(b"\n") if line.strip()]
    runs = list(zip(words, words[1:], words[2:]))
    times = Counter(runs)
    repeated = 0
    if len(times) < len(runs):
        upto = 0
        for i, run in enumerate(runs):
            if times[run] > 1:
                repeated += i + 3 - max(i, upto)
                upto = i + 3
    return (len(words), len(chars) - sum(map(chars.count, " \t\n\x0b\x0c\r")), sum(text.count(s) for s in SYMBOLS),
            len(lines) - len(set(lines)), repeated)


def hashed_features(text: bytes) -> list[np.ndarray]:
    """Places of the text's words, word pairs and four-byte runs, each family in a range of its own."""
    text = text.lower()
    words = np.fromiter(map(crc32, text.split()), np.uint32)
    raw = np.frombuffer(text, np.uint8).astype(np.uint32)
    runs = raw[:-3] | raw[1:-2] << 8 | raw[2:-1] << 16 | raw[3:] << 24
    shift = np.uint32(32 - BITS)
    families = (words * MIX, (words[:-1] * MIX ^ words[1:]) * MIX, runs * MIX)
    return [(f >> shift) + np.uint32(k << BITS) for k, f in enumerate(families) if len(f)]


@dataclass
class Classifier:
    """Logistic regression over hashed features, with its calibration."""
    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, text: bytes) -> float:
        return float(sum(self.weights[f].mean() for f in hashed_features(text)))

    def probability(self, text: bytes) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(text) + self.shift, -30, 30))))


def train(texts: list[bytes], good: list[int]) -> Classifier | None:
    """Fit a classifier on three quarters of the rows and calibrate its probabilities on the rest.

    Gives None if either part lacks one of the two labels.
    """
    y = np.array(good, float)
    fit = np.arange(len(y)) % 4 != 3
    if len(y) == 0 or any(len(set(y[part])) < 2 for part in (fit, ~fit)):
        return None
    rows, places, values = [], [], []
    for row in np.nonzero(fit)[0]:
        for family in hashed_features(texts[row]):
            place, times = np.unique(family, return_counts=True)
            rows.append(np.full(len(place), row, np.int32))
            places.append(place)
            values.append((times / len(family)).astype(np.float32))
    if not rows:
        return None
    rows, places, values = map(np.concatenate, (rows, places, values))
    balance = np.where(y == 1, 0.5 / y[fit].mean(), 0.5 / (1 - y[fit].mean())) * fit / fit.sum()
    weights, squares = np.zeros(3 << BITS), np.full(3 << BITS, 1e-12)
    for _ in range(60):
        margin = np.bincount(rows, weights[places] * values, len(y))
        slope = np.bincount(places, ((1 / (1 + np.exp(-margin)) - y) * balance)[rows] * values, 3 << BITS)
        squares += slope**2
        weights -= 0.5 * slope / np.sqrt(squares)
    model = Classifier(weights.astype(np.float32))
    held = np.array([model.margin(t) for t, f in zip(texts, fit) if not f])
    x, target = np.stack([held, np.ones(len(held))]), y[~fit]
    target = np.where(target == 1, (target.sum() + 1) / (target.sum() + 2), 1 / ((1 - target).sum() + 2))
    line = np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(line @ x, -30, 30)))
        curve = (x * (p * (1 - p))) @ x.T + 1e-6 * np.eye(2)
        line = line - np.clip(np.linalg.solve(curve, x @ (p - target)), -5, 5)
    return Classifier(model.weights, *map(float, line))


def word_places(text: bytes) -> np.ndarray:
    """Hashed places of the text's distinct words."""
    words = np.fromiter(map(crc32, text.lower().split()), np.uint32)
    return np.unique(words * MIX >> np.uint32(32 - BITS))


@dataclass
class TellingWords:
    """Logistic regression over the presence of single words, so that one insult tells in a long text too."""
    weights: np.ndarray
    shift: float

    def probability(self, text: bytes) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.weights[word_places(text)].sum() + self.shift, -30, 30))))


def train_words(texts: list[bytes], toxic: list[int]) -> TellingWords | None:
    """Fit the words that stand in toxic texts far more often than chance allows; None if a label is missing."""
    y = np.array(toxic, float)
    if len(set(toxic)) < 2:
        return None
    found = [word_places(t) for t in texts]
    rows, places = np.repeat(np.arange(len(found)), [len(f) for f in found]), np.concatenate(found)
    times, bad = np.bincount(places, minlength=1 << BITS), np.bincount(places, y[rows], 1 << BITS)
    spread = np.sqrt(times * y.mean() * (1 - y.mean()) * (1 - times / len(y)) + 1e-9)
    telling = np.nonzero((bad >= TELLING_TEXTS) & (bad - times * y.mean() > TELLING_SPREADS * spread))[0]
    column = np.full(1 << BITS, -1)
    column[telling] = np.arange(len(telling))
    x = np.zeros((len(y), len(telling) + 1))
    x[rows, column[places]] = 1  # other words fall on the last column, which is the constant
    x[:, -1] = 1
    line = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(line))
        line -= np.linalg.solve(curve, x.T @ (p - y) + 0.1 * line)
    weights = np.zeros(1 << BITS)
    weights[telling] = line[:-1]
    return TellingWords(weights, float(line[-1]))


def train_on(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> tuple[Classifier | None, TellingWords | None]:
    """Train for quality and toxicity on at most ``rows`` labelled documents, chosen by a hash of their ids."""
    if "toxic" not in labels.columns:
        labels = labels.withColumn("toxic", F.lit(None).cast("int"))
    chosen = (labels.where("doc_id is not null and (quality is not null or toxic is not null)")
              .groupBy("doc_id").agg(F.min("quality").alias("good"), F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    sample = (docs.select("doc_id", F.col("text").cast("binary").alias("text")).where(F.octet_length("text") <= TRAIN_BYTES)
              .join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).collect())
    good, toxic = ([r for r in sample if r[label] is not None] for label in ("good", "toxic"))
    return (train([bytes(r.text) for r in good], [int(r.good) for r in good]),
            train_words([bytes(r.text) for r in toxic], [int(r.toxic) for r in toxic]))


def judge_quality(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """Judge every whole text by fixed rules and by classifiers trained on ``labels``:
    ``quality`` (1 is good) and, if there, ``toxic`` (1 is toxic).

    Returns per row of ``docs``: ``doc_id``, the counts of :func:`rule_counts`,
    ``base_failed`` (under 50 words, or over half of them in repeated runs),
    ``probability`` of good quality, ``toxicity`` (probability of a toxic text),
    and ``kept``: the rules passed, ``probability`` is at least ``least`` and
    ``toxicity`` under 0.5.  Without both values of a label its probability is
    NULL and has no say.  A NULL or empty text has no
    words and fails; repeated rows are judged each; other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(train_on(docs, labels))
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(c, T.LongType()) for c in BASE),
                           T.StructField("base_failed", T.BooleanType()), T.StructField("probability", T.DoubleType()),
                           T.StructField("toxicity", T.DoubleType()),
                           T.StructField("kept", T.BooleanType())])

    def judge(batches):
        classifier, insults = model.value
        for batch in batches:
            texts = [t or b"" for t in batch["text"].to_pylist()]
            counts = np.array([rule_counts(t) for t in texts], np.int64).reshape(-1, len(BASE))
            failed = (counts[:, 0] < 50) | (100 * counts[:, 4] > 50 * counts[:, 0])
            good = [classifier.probability(t) if classifier else None for t in texts]
            toxic = [insults.probability(t) if insults else None for t in texts]
            kept = [not f and (g is None or g >= least) and (x is None or x < 0.5)
                    for f, g, x in zip(failed.tolist(), good, toxic)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, counts.T), pa.array(failed), pa.array(good, pa.float64()),
                 pa.array(toxic, pa.float64()),
                 pa.array(kept, pa.bool_())], schema.fieldNames())
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(judge, schema)

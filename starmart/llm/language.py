"""Language of texts that may switch between languages, word by word."""

from __future__ import annotations

from array import array
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BITS = 17              # features are hashed to 2 ** BITS places
RUN_WORDS = 40         # consecutive words taken from each document of the training sample
RUNS = 300             # documents in the training sample, for each language
STEPS = 30             # gradient steps
LEXICON_TIMES = 3      # a word seen so often in the sample belongs to a language's lexicon
ROW = 256              # words handled one after another; rows of them run side by side
KEPT_WORDS = 300_000   # words whose scores a worker remembers
KEPT_PLACES = 1 << 18   # features whose places a worker remembers
WORDS_AT_ONCE = 400_000
SCORED_AT_ONCE = 50_000
TEXTS_AT_ONCE = 1000
UNKNOWN = "und"


def core(word: str) -> str:
    """The word without signs around it, in lower case; empty if it has no letter."""
    if word.isalpha():
        return word.lower()
    first = next((i for i, char in enumerate(word) if char.isalpha()), len(word))
    word = word[first:]
    while word and not word[-1].isalpha():
        word = word[:-1]
    return word.lower()


@lru_cache(KEPT_PLACES)
def place(feature: str) -> int:
    return crc32(feature.encode()) >> 32 - BITS


def features(word: str, lexicon: dict[str, int]) -> list[int]:
    """Hashed affixes, runs of two and three letters, and the lexicon's language of a core word."""
    edged = f"^{word}$"
    found = [edged[i : i + n] for n in (2, 3) for i in range(len(edged) - n + 1)]
    found += [f"<{word[:n]}" for n in (3, 4)] + [f">{word[-n:]}" for n in (3, 4)] + [f"={lexicon.get(word, -1)}"]
    return list(map(place, found))


def forward_backward(scores: np.ndarray, starts: np.ndarray, moves: np.ndarray,
                     count_moves: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each word's labels given all words of its text, and expected moves between labels.

    ``scores`` has a row per word, texts one after another; ``starts`` marks
    their first words; ``moves`` scores a label after another.  The words are
    cut into rows.  Each row is first reduced to one matrix, so that what enters
    it from either side is known, then all rows run side by side.  The moves are
    only needed for learning; without ``count_moves`` they stay zero.
    """
    n, k = scores.shape
    height = -(-n // ROW)
    e = np.ones((height * ROW, k))
    e[:n] = np.exp(scores - scores.max(1, keepdims=True))
    e = e.reshape(height, ROW, k)
    first = np.ones(height * ROW, bool)
    first[:n] = starts
    first = first.reshape(height, ROW)
    move = np.exp(moves)

    def step(x: np.ndarray, at: int) -> np.ndarray:
        """Carry row vectors over the word at ``at``; a text's first word doesn't depend on the one before."""
        own = first[:, at].reshape(-1, *[1] * (x.ndim - 1))
        x = np.where(own, x.sum(-1, keepdims=True), x @ move) * (e[:, at] if x.ndim == 2 else e[:, at, None])
        return x / x.max((-1, -2)[: x.ndim - 1], keepdims=True)

    whole = np.broadcast_to(np.eye(k), (height, k, k))
    for at in range(ROW):
        whole = step(whole, at)
    ahead, behind = np.ones((height, k)), np.ones((height, k))
    for r in range(1, height):
        ahead[r] = ahead[r - 1] @ whole[r - 1]
        ahead[r] /= ahead[r].max()
    for r in range(height - 2, -1, -1):
        behind[r] = whole[r + 1] @ behind[r + 1]
        behind[r] /= behind[r].max()
    forward = np.empty_like(e)
    x = ahead
    for at in range(ROW):
        forward[:, at] = x = step(x, at)
    chance, pairs = np.empty_like(e), np.zeros((k, k))
    x = behind
    for at in range(ROW - 1, -1, -1):
        both = forward[:, at] * x
        chance[:, at] = both / both.sum(-1, keepdims=True)
        onward = e[:, at] * x
        if count_moves:
            before = forward[:, at - 1] if at else ahead
            joint = before[:, :, None] * move * onward[:, None, :]
            inner = ~first[:, at]
            pairs += (joint[inner] / joint[inner].sum((1, 2), keepdims=True)).sum(0)
        x = np.where(first[:, at, None], onward.sum(-1, keepdims=True), onward @ move.T)
        x /= x.max(-1, keepdims=True)
    return chance.reshape(-1, k)[:n], pairs


@dataclass
class Labeller:
    """A linear-chain conditional random field over words."""
    languages: list[str]
    lexicon: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray


def train(runs: list[tuple[str, str]]) -> Labeller | None:
    """Learn from ``(language, text)`` runs, read as one text that switches language between runs."""
    languages = sorted({lang for lang, _ in runs})
    words, labels = [], []
    for lang, text in runs:
        own = [c for c in map(core, text.split()) if c]
        words += own
        labels += [languages.index(lang)] * len(own)
    if not words:
        return None
    k, labels = len(languages), np.array(labels)
    times = defaultdict(Counter)
    for word, label in zip(words, labels.tolist()):
        times[word][label] += 1
    lexicon = {w: c.most_common(1)[0][0] for w, c in times.items() if c.total() >= LEXICON_TIMES}
    number = {w: i for i, w in enumerate(times)}
    at = np.array([number[w] for w in words])
    own = [features(w, lexicon) for w in times]
    flat, owner = np.concatenate(own), np.repeat(np.arange(len(own)), [len(f) for f in own])
    starts = np.zeros(len(words), bool)
    starts[0] = True
    truth = np.eye(k)[labels]
    moved = np.zeros((k, k))
    np.add.at(moved, (labels[:-1], labels[1:]), 1)
    weights, moves = np.zeros((1 << BITS, k)), np.zeros((k, k))
    seen, seen_moves = np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)
    sums = lambda index, values, size: np.stack([np.bincount(index, v, size) for v in values.T], 1)
    for _ in range(STEPS):
        chance, pairs = forward_backward(sums(owner, weights[flat], len(own))[at], starts, moves)
        slope = sums(flat, sums(at, chance - truth, len(own))[owner], 1 << BITS) / len(words)
        slope_moves = (pairs - moved) / len(words)
        seen += slope**2
        seen_moves += slope_moves**2
        weights -= 0.2 * slope / np.sqrt(seen)
        moves -= 0.2 * slope_moves / np.sqrt(seen_moves)
    return Labeller(languages, lexicon, weights.astype(np.float32), moves)


class Scores(dict):
    """Numbers of words, given when a word is first met, and the label scores by number."""

    def __init__(self, model: Labeller):
        super().__init__()
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.rows = array("f", [0.0] * len(self.model.languages))  # first those of words without a letter
        self.cores = {"": 0}
        self.unscored: list[str] = []

    def __missing__(self, word: str) -> int:
        own = core(word)
        if own not in self.cores:
            self.cores[own] = len(self.cores)
            self.unscored.append(own)
        self[word] = self.cores[own]
        return self[word]

    def table(self) -> np.ndarray:
        """A row of label scores for each number given so far; new words are scored together."""
        for i in range(0, len(self.unscored), SCORED_AT_ONCE):
            found = [features(word, self.model.lexicon) for word in self.unscored[i : i + SCORED_AT_ONCE]]
            sizes = np.array([len(f) for f in found])
            flat, first = np.fromiter(chain.from_iterable(found), np.int64, sizes.sum()), np.cumsum(sizes) - sizes
            rows = np.empty((len(found), len(self.model.languages)), np.float32)
            for size in np.unique(sizes):
                own = np.nonzero(sizes == size)[0]
                rows[own] = self.model.weights[flat[first[own, None] + np.arange(size)]].sum(1)
            self.rows.frombytes(rows.tobytes())
        self.unscored = []
        return np.array(self.rows).reshape(-1, len(self.model.languages))


def label_texts(texts: list[str], scores: Scores) -> np.ndarray:
    """For each text, the expected share of its words in each language, then the mean probability of each
    word's likeliest language; zeros if it has no letter."""
    model, out = scores.model, np.zeros((len(texts), len(scores.model.languages) + 1))
    if len(scores) > KEPT_WORDS:
        scores.forget()
    index = [np.fromiter(map(scores.__getitem__, words), np.int64, len(words)) for words in map(str.split, texts)]
    index = [i[i > 0] for i in index]
    table = scores.table()
    sizes = np.array([len(i) for i in index])
    full = np.nonzero(sizes)[0]
    for part in np.split(full, np.nonzero(np.diff(np.cumsum(sizes[full]) // WORDS_AT_ONCE))[0] + 1):
        if len(part):
            first = np.cumsum(sizes[part]) - sizes[part]
            starts = np.zeros(sizes[part].sum(), bool)
            starts[first] = True
            chance, _ = forward_backward(table[np.concatenate([index[i] for i in part])], starts, model.moves,
                                         count_moves=False)
            chance = np.column_stack([chance, chance.max(1)])
            out[part] = np.add.reduceat(chance, first) / sizes[part][:, None]
    return out


def training_runs(docs: DataFrame, runs: int = RUNS) -> list[tuple[str, str]]:
    """A run of words from each of about ``runs`` documents a language, chosen by a hash of their ids."""
    known = docs.where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return []
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, runs / n))))[F.col("lang")]
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    words = F.split(F.trim("text"), r"\s+")
    start = F.pmod(F.xxhash64("text"), F.greatest(F.size("words") - RUN_WORDS, F.lit(1))).cast("int") + 1
    chosen = (known.select("doc_id", "lang", "text").where(draw < share).withColumn("words", words)
              .select("lang", F.xxhash64("doc_id").alias("draw"), F.array_join(F.slice("words", start, RUN_WORDS), " ").alias("run")))
    return [(r.lang, r.run) for r in chosen.orderBy("draw", "run").limit(2 * runs * len(counts)).collect()]


def identify_languages(docs: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """Tell the language of every whole text.

    A conditional random field labels each word from its own letters and the
    words around it; it is trained on short runs from a bounded sample of the
    rows with a ``lang`` for which ``learn_from`` holds.  A prediction sees the
    text alone.

    Returns per row of ``docs``: ``doc_id``, ``lang_pred`` (the language of most
    words), ``score`` (their expected share), ``confidence`` (how sure each word's
    language is, on average, whichever it is) and ``shares`` by language.  A text
    that is NULL or has no letter is ``und`` with score 0, as is every text if
    there is nothing to learn from.  Repeated rows are judged each; other
    columns are ignored.
    """
    model = train(training_runs(docs if learn_from is None else docs.where(learn_from)))
    sent = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([docs.schema["doc_id"], T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType()), T.StructField("confidence", T.DoubleType()),
                           T.StructField("shares", T.MapType(T.StringType(), T.DoubleType()))])

    def identify(batches):
        scores = None if sent.value is None else Scores(sent.value)
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            shares = np.zeros((len(texts), 2))
            if scores is not None and texts:
                shares = np.concatenate([label_texts(texts[i : i + TEXTS_AT_ONCE], scores)
                                         for i in range(0, len(texts), TEXTS_AT_ONCE)])
            shares, sure = shares[:, :-1], np.minimum(shares[:, -1], 1.0)
            names = [UNKNOWN] if scores is None else scores.model.languages
            best, top = shares.argmax(1).tolist(), np.minimum(shares.max(1), 1.0)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([names[b] if s else UNKNOWN for b, s in zip(best, top)], pa.string()),
                 pa.array(top), pa.array(sure), pa.array([list(zip(names, row)) if any(row) else [] for row in shares.tolist()],
                                         pa.map_(pa.string(), pa.float64()))], schema.fieldNames())
    return docs.select("doc_id", "text").mapInArrow(identify, schema)

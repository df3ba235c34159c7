"""Removing long byte strings that occur more than once in a corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .storage import stored

GRAM = 8                  # bytes that decide where anchors lie
AT_ONCE = 1 << 19         # starts handled together
CONTEXTS_A_TASK = 2000    # contexts whose suffixes are sorted together, on average
WIDTHS = 16, 4            # starts that are compared as one by hashes, before what is left is sorted
MIX, LOW = np.uint64(0x9E3779B97F4A7C15), np.uint64((1 << 20) - 1)


def window_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    n = len(x) - width + 1
    rows = np.concatenate([x, np.full(-len(x) % width, ~np.uint64(0))]).reshape(-1, width)
    upto = np.minimum.accumulate(rows, 1).reshape(-1)
    onward = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].reshape(-1)
    return np.minimum(onward[:n], upto[width - 1 :][:n])


def anchored_runs(text: bytes, length: int) -> list[tuple[int, int, int, int, int]]:
    """Cut the starts of all ``length``-byte strings of a text into runs that share an anchor.

    A string's anchor is the place, in its first part, where a hash of the next
    bytes is least; equal strings have it at the same place.  Gives each run's
    first start, its number of starts, the anchor's distance from the first
    start, a hash of the bytes that every string of the run has after the anchor,
    and a hash of the run's whole bytes.
    """
    width, runs = length * 5 // 8, []
    for first in range(0, len(text) - length + 1, AT_ONCE):
        part = text[first : first + AT_ONCE + length - 1]
        grams = np.ndarray(len(part) - GRAM + 1, "<u8", part, strides=(1,)) * MIX
        grams = (grams ^ grams >> np.uint64(32)) * MIX
        keys = grams & ~LOW | np.arange(len(grams), dtype=np.uint64)
        anchor = (window_minimum(keys, width)[: len(part) - length + 1] & LOW).astype(np.int64)
        cuts = [0, *(np.nonzero(np.diff(anchor))[0] + 1).tolist(), len(anchor)]
        for a, b in zip(cuts, cuts[1:]):
            at = int(anchor[a])
            kept = xxhash.xxh64_intdigest(part[at : at + length - width + 1])
            whole = xxhash.xxh64_intdigest(part[a : b - 1 + length], seed=at - a + 1)
            runs.append((first + a, b - a, at - a, kept - (1 << 63), whole - (1 << 63)))
    return runs


def two_stage_order(text: np.ndarray, ends: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Sort suffixes of a text made of parts, each ending in a zero at ``ends``; a suffix ends with its part.

    Only ``wanted`` places are ordered, with the few after them that they depend
    on.  Suffixes smaller than their successor are sorted directly.  The others
    follow from their successor's place: going through the buckets of first
    bytes upwards, each suffix puts its predecessor next into its own bucket.
    """
    size = len(text)
    step = np.sign(np.diff(text.astype(np.int16), append=0))
    step[ends] = 1  # a part's end is sorted directly
    decided = np.where(step != 0, np.arange(size), size - 1)
    decided = np.minimum.accumulate(decided[::-1])[::-1]
    smaller = step[decided] > 0
    needed = np.zeros(size + 1, bool)
    needed[wanted] = True
    seed = np.minimum.accumulate(np.where(smaller, np.arange(size), size - 1)[::-1])[::-1]
    last = wanted[np.diff(wanted, append=size + 1) > 1]
    grow = np.bincount(np.minimum(last, size), minlength=size + 1) - np.bincount(seed[last] + 1, minlength=size + 2)[: size + 1]
    needed |= np.cumsum(grow) > 0
    raw, part_end = text.tobytes(), ends[np.searchsorted(ends, np.arange(size))]
    seeds = np.nonzero(needed[:size] & smaller)[0]
    keys = [raw[a:b] for a, b in zip(seeds.tolist(), part_end[seeds].tolist())]
    seeds = seeds[sorted(range(len(keys)), key=keys.__getitem__)]
    bounds = np.searchsorted(text[seeds], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    larger = needed[:size] & ~smaller
    order = []

    def before(places: np.ndarray) -> np.ndarray:
        places = places[places > 0] - 1
        return places[larger[places]]
    for byte in range(256):
        wave = np.concatenate(induced[byte]) if induced[byte] else seeds[:0]
        own = [wave]
        while len(wave):
            wave = before(wave)
            wave = wave[text[wave] == byte]
            own.append(wave)
        bucket = np.concatenate([*own, seeds[bounds[byte] : bounds[byte + 1]]])
        order.append(bucket)
        onward = before(bucket)
        onward = onward[text[onward] > byte]
        onward = onward[np.argsort(text[onward], kind="stable")]
        for part in np.split(onward, np.nonzero(np.diff(text[onward]))[0] + 1):
            if len(part):
                induced[text[part[0]]].append(part)
    return np.concatenate(order)


def repeated_starts(contexts: list[bytes], length: int) -> list[np.ndarray]:
    """For each context, which of its starts begin a ``length``-byte string that another start begins too.

    The contexts' suffixes are sorted; strings that occur twice are neighbours
    whose common prefix reaches ``length``.
    """
    sizes = np.array([len(c) + 1 for c in contexts])
    ends = np.cumsum(sizes) - 1
    # A zero byte within a text sorts as an end does, which changes no common prefix.
    text = np.frombuffer(b"\0".join([*contexts, b""]), np.uint8)
    starts = np.arange(len(text)) + length <= np.repeat(ends, sizes)
    order = two_stage_order(text, ends, np.nonzero(starts)[0])
    order = order[starts[order]]
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    words = np.ndarray(len(text), "<u8", padded, strides=(1,))
    same = np.arange(len(order) - 1)  # neighbours that agree so far
    for at in [*range(0, length - 7, 8), max(0, length - 8)]:
        same = same[words[order[same] + at] == words[order[same + 1] + at]]
    twice = np.zeros(len(text), bool)
    twice[order[same]] = twice[order[same + 1]] = True
    return [twice[e - s + 1 : max(e - s + 1, e - length + 1)] for e, s in zip(ends.tolist(), sizes.tolist())]


def drop_repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts anywhere else in the corpus.

    Texts are judged as UTF-8 bytes as given, each string within one document.
    Runs of starts around an anchor are compared by hashes first: most are
    unique, or repeated as a whole.  What is left, mostly the edges of shared
    passages, is compared in the same way by ever shorter runs, and at last sorted
    suffix by suffix in groups that have nearly all bytes in common.  Contexts of
    one group differ in a few bytes at their ends only, so a group stays small
    however many texts quote a passage.  Where hashes decide, two of 64 bits must
    agree, one of the bytes that all strings of a run share and one of the run.

    Returns per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``spans``
    (removed ranges as ``(start, end)`` in bytes) and ``kept`` (the other bytes).
    A NULL text is empty; repeated rows repeat each other's strings; other
    columns are ignored.  ``length`` must be at least 24.
    """
    if length < 24:
        raise ValueError("length must be at least 24 bytes")
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")).withColumn(
        "version", F.xxhash64("text"))
    key = ["doc_id", "version"]
    id_field = docs.schema["doc_id"]
    long = lambda *names: [T.StructField(n, T.LongType()) for n in names]

    def anchors(batches):
        for batch in batches:
            found = [anchored_runs(t, length) for t in batch["text"].to_pylist()]
            owner = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
            columns = np.array([r for f in found for r in f], np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(owner), batch["version"].take(owner),
                                              *map(pa.array, columns)], [*key, "start", "n", "back", "kept", "whole"])
    runs = stored(texts.select("doc_id", "version", "text").mapInArrow(
        anchors, T.StructType([id_field, *long("version", "start", "n", "back", "kept", "whole")])), "runs")
    contexts = stored(runs.groupBy("kept", "whole").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct(*key, "start", "n", "back")).alias("one")), "contexts")
    # Contexts that occur once may still share some of their strings with others of their group.
    open_groups = (contexts.groupBy("kept").agg(F.count(F.lit(1)).alias("contexts"), F.min("times").alias("fewest"))
                   .where("contexts > 1 and fewest = 1").select("kept"))
    compared = contexts.join(open_groups, "kept").select("one.*", "times")
    same_text = lambda other: texts["doc_id"].eqNullSafe(other["doc_id"]) & (texts["version"] == other["version"])
    wanted = compared.groupBy(*key).agg(F.collect_list(F.struct("start", "n", "back", "times")).alias("wanted"))

    def cut_out(batches):
        for batch in batches:
            out = [[t[w["start"] : w["start"] + w["n"] - 1 + length] for w in wanted]
                   for t, wanted in zip(batch["text"].to_pylist(), batch["wanted"].to_pylist())]
            owner = pa.array(np.repeat(np.arange(len(out)), [len(o) for o in out]))
            places = batch["wanted"].flatten()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(owner), batch["version"].take(owner), *map(places.field, range(4)),
                 pa.array([c for o in out for c in o], pa.binary())], [*key, "start", "n", "back", "times", "context"])
    pieces = stored(texts.join(wanted, same_text(wanted)).select(texts["doc_id"], texts["version"], "text", "wanted").mapInArrow(
        cut_out, T.StructType([id_field, *long("version", "start", "n", "back", "times"), T.StructField("context", T.BinaryType())]))
        .withColumn("piece", F.monotonically_increasing_id()), "pieces")

    def shorter_runs(batches, width: int):
        """Cut runs where the distance from the anchor passes a multiple of ``width``, the same for equal strings."""
        for batch in batches:
            rows = []
            for piece, back, text, runs in zip(*(batch[c].to_pylist() for c in ("piece", "back", "context", "runs"))):
                for run in runs:
                    a, end = run["first"], run["first"] + run["n"]
                    while a < end:
                        latest = back - (back - a) // width * width
                        b = min(end, latest + 1)
                        core = xxhash.xxh64_intdigest(text[latest : latest - width + 1 + length], seed=back - latest)
                        whole = xxhash.xxh64_intdigest(text[a : b - 1 + length], seed=back - a)
                        rows.append((piece, a, b - a, run["times"], core - (1 << 63), whole - (1 << 63)))
                        a = b
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.array(rows, np.int64).reshape(-1, 6).T],
                                             ["piece", "first", "n", "times", "core", "whole"])
    place = ["piece", "first", "n"]
    asked = pieces.withColumn("runs", F.array(F.struct(F.lit(0).cast("long").alias("first"), "n", "times")))
    found = None
    for width in WIDTHS:
        parts = stored(asked.select("piece", "back", "context", "runs").mapInArrow(
            lambda batches, width=width: shorter_runs(batches, width), T.StructType(long(*place, "times", "core", "whole"))), "parts")
        distinct = stored(parts.groupBy("core", "whole").agg(F.sum("times").alias("times"), F.min(F.struct(*place)).alias("one")),
                          "parts")
        twice = parts.where("times = 1").join(distinct.where("times > 1").select("core", "whole"), ["core", "whole"]).select(*place)
        found = twice if found is None else found.union(twice)
        undecided = (distinct.groupBy("core").agg(F.count(F.lit(1)).alias("runs"), F.min("times").alias("fewest"))
                     .where("runs > 1 and fewest = 1").select("core"))
        left = stored(distinct.join(undecided, "core").select("one.*", "times", "core"), "parts")
        asked = pieces.join(left.groupBy("piece").agg(F.collect_list(F.struct("first", "n", "times", "core")).alias("runs")), "piece")
    groups = max(1, left.count() // CONTEXTS_A_TASK)
    run = F.col("run")
    suffixes = asked.select("piece", "context", F.explode("runs").alias("run")).select(
        "piece", run["first"].alias("first"), F.pmod(run["core"], F.lit(groups)).alias("task"),
        F.substring("context", (run["first"] + 1).cast("int"), (run["n"] - 1 + length).cast("int")).alias("context"))

    def sort_group(table: pa.Table) -> pa.Table:
        twice = repeated_starts(table["context"].to_pylist(), length)
        rows = []
        for row, flags in enumerate(twice):
            edges = np.nonzero(np.diff(flags.astype(np.int8), prepend=0, append=0))[0].reshape(-1, 2)
            rows += [(row, a, b - a) for a, b in edges.tolist()]
        row, skip, n = np.array(rows, np.int64).reshape(-1, 3).T
        own = table.select(["piece", "first"]).take(pa.array(row))
        return pa.table([own["piece"], pa.array(own["first"].to_numpy() + skip), pa.array(n)], place)
    found = found.union(suffixes.groupBy("task").applyInArrow(sort_group, T.StructType(long(*place))))
    wholly = runs.join(contexts.where("times > 1").select("kept", "whole"), ["kept", "whole"]).select(*key, "start", "n")
    found = wholly.union(found.join(pieces.select("piece", *key, "start"), "piece").select(
        *key, (F.col("start") + F.col("first")).alias("start"), found["n"]))
    repeated = found.groupBy(*key).agg(F.collect_list(F.struct("start", "n")).alias("repeated"))

    def remove(batches):
        for batch in batches:
            rows = []
            for text, found in zip(batch["text"].to_pylist(), batch["repeated"].to_pylist()):
                spans: list[list[int]] = []
                for start, end in sorted((r["start"], r["start"] + r["n"] - 1 + length) for r in found or ()):
                    if spans and start <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], end)
                    else:
                        spans.append([start, end])
                edges = [0, *(x for s in spans for x in s), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((len(text), len(text) - len(kept), [{"start": a, "end": b} for a, b in spans], kept))
            n, removed, spans, kept = zip(*rows) if rows else ((), (), (), ())
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, span),
                 pa.array(kept, pa.binary())], schema.fieldNames())
    schema = T.StructType([id_field, *long("n_bytes", "n_removed"), T.StructField("spans", T.ArrayType(
        T.StructType(long("start", "end")))), T.StructField("kept", T.BinaryType())])
    return (texts.join(repeated, same_text(repeated), "left").select(texts["doc_id"], "text", "repeated")
            .mapInArrow(remove, schema))

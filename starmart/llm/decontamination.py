"""Documents that contain passages of benchmark items."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

GRAM = 8                   # bytes in a q-gram, at most eight
BLOCK_BYTES = 16_000_000   # benchmark text compared in one pass over the documents
HITS = 1 << 20             # shared q-grams spelled out at once
MIX, TABLE_BITS = np.uint64(0x9E3779B97F4A7C15), 22


def plain(text: bytes) -> bytes:
    """Lower-case ASCII letters and single spaces between words."""
    return b" ".join(text.lower().split())


def grams(text: bytes) -> np.ndarray:
    """The text's q-grams as numbers."""
    eights = np.ndarray(max(0, len(text) - GRAM + 1), "<u8", text + bytes(8), strides=(1,))
    return eights & np.uint64((1 << 8 * GRAM) - 1)


def edits_within(item: bytes, text: bytes, low: int, high: int) -> int:
    """Fewest edits that turn ``item`` into some part of ``text`` along the diagonals ``low`` to ``high``."""
    width = high - low + 1
    padded = np.full(len(item) + width + 1, 256, np.int16)  # no byte
    start, end = max(low, 0), min(len(text), len(item) + high + 1)
    padded[start - low : end - low] = np.frombuffer(text[start:end], np.uint8)
    steps = np.arange(width)
    cost = np.zeros(width, np.int64)
    for i, char in enumerate(item):
        new = cost + (padded[i : i + width] != char)
        new[:-1] = np.minimum(new[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(new - steps) + steps
    return int(cost.min())


class Matcher:
    """Benchmark items indexed by their q-grams."""

    def __init__(self, items: list[tuple[int, bytes]], edit_share: float):
        self.items = [(i, t) for i, t in items if len(t) >= GRAM]
        self.sizes = sizes = np.array([len(t) for _, t in self.items], np.int64)
        # An edit changes at most GRAM q-grams, so this many are left in any match.
        self.budget = np.minimum(sizes * edit_share, (sizes - GRAM) // GRAM).astype(np.int64)
        self.least = sizes - GRAM + 1 - self.budget * GRAM
        found = [grams(t) for _, t in self.items] or [np.empty(0, "<u8")]
        owner, place = np.repeat(np.arange(len(sizes)), sizes - GRAM + 1), np.concatenate([np.arange(len(g)) for g in found])
        values = np.concatenate(found)
        order = np.argsort(values, kind="stable")
        self.owner, self.place = owner[order], place[order]
        self.values, self.first, self.times = np.unique(values[order], return_index=True, return_counts=True)
        self.table = np.zeros(1 << TABLE_BITS, bool)
        self.table[(self.values * MIX) >> np.uint64(64 - TABLE_BITS)] = True

    def full_bands(self, at: np.ndarray, slot: np.ndarray) -> np.ndarray:
        """Bands of diagonals in which an item shares enough q-grams with a text, as ``item << 40 | band + (1 << 32)``.

        ``at`` and ``slot`` are the places of the text's q-grams that items have,
        and which ones.  A common phrase may stand in many items, so pairs are
        spelled out :data:`HITS` at a time, and bands that the text has passed
        are settled.  Memory thus depends on the items, not on the text.
        """
        times = self.times[slot]
        ends = np.cumsum(times)
        starts = ends - times
        cells, counts, full = np.empty(0, np.int64), np.empty(0, np.int64), []
        for low in range(0, int(ends[-1]), HITS):
            part = slice(np.searchsorted(ends, low, "right"), np.searchsorted(starts, low + HITS))
            skipped = np.maximum(low - starts[part], 0)
            n = np.minimum(times[part], low + HITS - starts[part]) - skipped
            hit = np.repeat(self.first[slot[part]] + skipped - np.cumsum(n) + n, n) + np.arange(n.sum())
            item = self.owner[hit]
            band = (np.repeat(at[part], n) - self.place[hit]) // (self.budget[item] + 1) + (1 << 32)
            new, more = np.unique(np.concatenate([item << 40 | band, item << 40 | band - 1]), return_counts=True)
            cells, own = np.unique(np.concatenate([cells, new]), return_inverse=True)
            counts = np.bincount(own, np.concatenate([counts, more])).astype(np.int64)
            item, band = cells >> 40, (cells & (1 << 40) - 1) - (1 << 32)
            passed = (band + 2) * (self.budget[item] + 1) + self.sizes[item] <= at[part][-1]
            passed |= low + HITS >= ends[-1]
            full.append(cells[passed & (counts >= self.least[item])])
            cells, counts = cells[~passed], counts[~passed]
        return np.sort(np.concatenate(full))

    def matches(self, text: bytes) -> list[tuple[int, int, int]]:
        """``(item_id, edits, start)`` of the items that occur in a plain text within their edit budget.

        Shared q-grams are counted in bands of diagonals that overlap by half;
        a match strays over no more diagonals than it has edits, so it lies in
        one band.  Bands with enough different q-grams are verified by alignment.
        """
        own = grams(text)
        at = np.nonzero(self.table[(own * MIX) >> np.uint64(64 - TABLE_BITS)])[0]
        if not len(at) or not len(self.values):
            return []
        slot = np.minimum(np.searchsorted(self.values, own[at]), len(self.values) - 1)
        same = self.values[slot] == own[at]
        if not same.any():
            return []
        found: dict[int, tuple[int, int]] = {}
        for cell in self.full_bands(at[same], slot[same]).tolist():
            n = cell >> 40
            budget, (item_id, pattern) = int(self.budget[n]), self.items[n]
            low = ((cell & (1 << 40) - 1) - (1 << 32)) * (budget + 1)
            if n in found and found[n][0] == 0:
                continue
            near = own[max(low, 0) : low + 2 * (budget + 1) + len(pattern)]
            if np.isin(grams(pattern), near).sum() >= self.least[n]:
                edits = edits_within(pattern, text, low - budget, low + 3 * budget + 1)
                if edits <= budget and (n not in found or edits < found[n][0]):
                    found[n] = edits, max(low, 0)
        return [(self.items[n][0], edits, start) for n, (edits, start) in found.items()]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.1) -> DataFrame:
    """Find the benchmark items that documents contain, up to ``edit_share`` edits per byte of the item.

    Case and white space don't count.  Returns one row per document and item:
    ``doc_id``, ``item_id``, ``edits``, and ``near``, about where the match
    begins in the text without its extra white space.  The benchmark is sent to
    the tasks in blocks of bounded size, each compared with every whole text.

    Items under 40 bytes may have fewer edits than that: as many as leave eight
    bytes in a row unchanged wherever they fall.
    Items with fewer than eight bytes, or NULL, match nothing, as do NULL and
    empty texts; repeated rows of ``docs`` match each; a repeated item is listed
    each time; other columns are ignored.
    """
    items = benchmark.where("text is not null").select("item_id", F.col("text").cast("binary").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES) or 1
    id_type = pa.string() if isinstance(benchmark.schema["item_id"].dataType, T.StringType) else pa.int64()
    schema = T.StructType([docs.schema["doc_id"], benchmark.schema["item_id"], T.StructField("edits", T.LongType()),
                           T.StructField("near", T.LongType())])

    def compared(block: int) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        sent = docs.sparkSession.sparkContext.broadcast([(r.item_id, plain(bytes(r.text))) for r in own])

        def compare(batches):
            matcher = Matcher(sent.value, edit_share)
            for batch in batches:
                rows = [(i, *m) for i, text in enumerate(batch["text"].to_pylist()) if text
                        for m in matcher.matches(plain(text))]
                row, item, edits, near = zip(*rows) if rows else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(row, pa.int64())), pa.array(item, id_type), pa.array(edits, pa.int64()),
                     pa.array(near, pa.int64())], schema.fieldNames())
        return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(compare, schema)
    return reduce(DataFrame.union, map(compared, range(blocks)))

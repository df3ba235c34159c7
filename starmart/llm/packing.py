"""Packing documents into training sequences of a fixed length."""

from __future__ import annotations

import zlib
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tokens import encoder

GROUP_DOCUMENTS = 4096  # documents packed together, on average
GROUP_BYTES = 32 << 20  # and at most about so much text
ROWS_OUT = 2000


def first_fit(sizes: list[int], room: int) -> list[tuple[int, int]]:
    """Put each size, in the order given, into the first bin with room for it; give its bin and place there.

    A tournament tree holds the free room of every bin; each inner node has the
    larger of its two, so the first bin that fits is found from the top down.
    """
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    free = [room] * (2 * leaves)
    places = []
    for size in sizes:
        at = 1
        while at < leaves:
            at = 2 * at if free[2 * at] >= size else 2 * at + 1
        places.append((at - leaves, room - free[at]))
        free[at] -= size
        while at > 1:
            at //= 2
            free[at] = max(free[2 * at], free[2 * at + 1])
    return places


def pack_documents(docs: DataFrame, vocabulary: Broadcast, length: int = 1024, end_id: int = 0,
                   group_documents: int = GROUP_DOCUMENTS) -> DataFrame:
    """Pack the token ids of all texts into sequences of at most ``length`` ids with little padding.

    Each document ends with ``end_id`` and is cut every ``length`` ids; the
    pieces of a random group of documents are packed longest first, each into
    the first sequence with room.  Groups are independent and hold a bounded
    amount of text on average; a task packs its groups one after the other and
    holds one at a time.  There are at most ``spark.sql.shuffle.partitions`` tasks.

    Returns one row per piece: ``doc_id``, ``start`` (its document's ids before
    it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (where it begins
    in the sequence) and ``ids`` (little-endian unsigned 32-bit).  A NULL or
    empty text is its end id alone; an empty table gives no rows; repeated rows
    are packed each; other columns of ``docs`` are ignored.
    """
    count, size = docs.agg(F.count(F.lit(1)), F.sum(F.octet_length("text").cast("long"))).first()
    groups = max(1, -(-count // group_documents), (size or 0) // GROUP_BYTES)
    tasks = min(groups, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = (docs.select("doc_id", "text")
             .withColumn("group", F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)))
             .repartition(tasks, "group").sortWithinPartitions("group"))
    end = end_id.to_bytes(4, "little")
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(c, T.LongType()) for c in (
        "start", "length", "doc_tokens", "sequence_id", "offset")), T.StructField("ids", T.BinaryType())])

    def pack(batches):
        encode_all = encoder(vocabulary).encode_all
        rows = (row for batch in batches for row in zip(
            batch["group"].to_pylist(), batch["doc_id"].to_pylist(), encode_all(batch["text"].to_pylist())))
        for group, members in groupby(rows, itemgetter(0)):
            own = []
            for _, doc_id, ids in members:
                ids += end
                n, order = len(ids) // 4, zlib.crc32(ids)
                for start in range(0, n, length):
                    part = ids[4 * start : 4 * (start + length)]
                    own.append((-len(part) // 4, str(doc_id), order, start, doc_id, n, part))
            own.sort(key=lambda p: p[:4])
            places = first_fit([-p[0] for p in own], length)
            for first in range(0, len(own), ROWS_OUT):
                packed = [(p[4], p[3], -p[0], p[5], (group << 32) + bin_, offset, p[6])
                          for p, (bin_, offset) in zip(own[first : first + ROWS_OUT], places[first : first + ROWS_OUT])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(
                        zip(*packed), (id_type, *[pa.int64()] * 5, pa.binary()))], names)
    names = schema.fieldNames()
    id_type = pa.string() if isinstance(schema[0].dataType, T.StringType) else pa.int64()
    return dealt.mapInArrow(pack, schema)

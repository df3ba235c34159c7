"""Token files: a corpus's ids in a compact block format, written and read by Spark.

A file is a Parquet folder with one row per block of whole documents.  Within a
block, ids are numbered by falling frequency, so that common ones are small, and
each number takes one to four bytes.  ``control`` holds two bits per number, its
bytes less one, four to a byte from the lowest bits on; ``data`` holds the bytes
themselves, lowest first; ``by_rank`` lists the ids by number as little-endian
unsigned 32-bit integers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tokens import encoder

BLOCK_IDS = 2_000_000  # a block is closed once it holds so many
#: The four byte counts that each control byte stands for.
SIZES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
BYTE = np.arange(4)


def encode_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """``by_rank``, ``control`` and ``data`` of a block's ids."""
    counts = np.bincount(ids)
    order = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank = np.zeros(len(counts), "<u4")
    rank[order] = np.arange(len(order))
    numbers = rank[ids]
    extra = (numbers >= 1 << 8).astype(np.uint8) + (numbers >= 1 << 16) + (numbers >= 1 << 24)
    fours = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    fours[: len(ids)] = extra
    control = (fours.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    data = numbers.view(np.uint8).reshape(-1, 4)[extra[:, None] >= BYTE]
    return order.astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def decode_ids(by_rank: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ids behind :func:`encode_ids`; a table gives the byte counts of each control byte."""
    sizes = SIZES[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    numbers = np.zeros((n, 4), np.uint8)
    numbers[sizes[:, None] > BYTE] = np.frombuffer(data, np.uint8)
    return np.frombuffer(by_rank, "<u4")[numbers.view("<u4").reshape(-1)]


def write_token_files(docs: DataFrame, path: str, vocabulary: Broadcast, end_id: int = 2) -> None:
    """Write the ids of every whole text, each followed by ``end_id``, in ascending ``doc_id`` order.

    Rows are spread over tasks by ranges of ``doc_id``, NULL first; a task
    writes blocks in order.  A NULL or empty text is its end id alone; repeated
    rows are written each; an empty table gives files without blocks.  Other
    columns of ``docs`` are ignored.  ``path`` must not exist yet.
    """
    end = np.array([end_id], "<u4").tobytes()
    schema = T.StructType([
        T.StructField("part", T.LongType()), T.StructField("before", T.LongType()), T.StructField("n", T.LongType()),
        T.StructField("doc_ids", T.ArrayType(docs.schema["doc_id"].dataType)),
        T.StructField("n_tokens", T.ArrayType(T.LongType())),
        *(T.StructField(c, T.BinaryType()) for c in ("by_rank", "control", "data"))])
    id_type = pa.string() if isinstance(docs.schema["doc_id"].dataType, T.StringType) else pa.int64()

    def blocks(batches):
        encode_all, part, before = encoder(vocabulary).encode_all, TaskContext.get().partitionId(), 0
        doc_ids, texts, held = [], [], 0

        def block():
            ids = np.frombuffer(b"".join(texts), "<u4")
            row = [part, before, len(ids), doc_ids, [len(t) // 4 for t in texts], *encode_ids(ids)]
            kinds = (*[pa.int64()] * 3, pa.list_(id_type), pa.list_(pa.int64()), *[pa.binary()] * 3)
            return pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds)], schema.fieldNames())
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode_all(batch["text"].to_pylist())):
                doc_ids.append(doc_id)
                texts.append(ids + end)
                held += len(texts[-1]) // 4
                if held >= BLOCK_IDS:
                    yield block()
                    doc_ids, texts, before, held = [], [], before + held, 0
        if texts:
            yield block()
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(blocks, schema).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: one row per document, with ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    blocks = spark.read.parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n").alias("total"))
    offsets = parts.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("offset"))
    id_field = T.StructField("doc_id", blocks.schema["doc_ids"].dataType.elementType)
    schema = T.StructType([id_field, T.StructField("start", T.LongType()), T.StructField("n_tokens", T.LongType()),
                           T.StructField("ids", T.BinaryType())])

    def documents(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                block = {c: batch[c][row].as_py() for c in ("offset", "before", "n", "by_rank", "control", "data")}
                ids = decode_ids(block["by_rank"], block["control"], block["data"], block["n"]).tobytes()
                sizes = batch["n_tokens"][row].values.to_numpy()
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_ids"][row].values, pa.array(block["offset"] + block["before"] + ends - sizes),
                     pa.array(sizes), pa.array([ids[4 * (e - s) : 4 * e] for s, e in zip(sizes.tolist(), ends.tolist())],
                                               pa.binary())], schema.fieldNames())
    return blocks.join(F.broadcast(offsets), "part").mapInArrow(documents, schema)

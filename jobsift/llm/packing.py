"""Packing by power-of-two lengths: no padding, and no sequence holds two documents.

A document of n ids is cut into pieces whose lengths are the powers of two that add up to
n, none above the longest allowed sequence. Every piece is a sequence of its own, and
sequences of equal length form a bucket, so a training batch drawn from one bucket has a
fixed shape without padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.tokens import END_ID, piece_encoder

MAX_LENGTH = 4096
PIECES = ("doc_id long, start long, length long, doc_tokens long, bucket int, ids binary, row long")
_BATCH_IDS = 4 << 20


def binary_lengths(n: int, longest: int = MAX_LENGTH) -> list[int]:
    """Descending powers of two, none above ``longest``, that add up to ``n``."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def document_pieces(docs: DataFrame, vocabulary: str, longest: int = MAX_LENGTH, end_id: int = END_ID) -> DataFrame:
    """Cut each document's ids, with ``end_id`` appended, into sequences of binary length.

    Returns one row per piece: doc_id, start (ids of the document before it), length,
    doc_tokens (ids of the whole document), bucket (log2 of the length), ids (little-endian
    unsigned 32-bit), sequence_id (unique in the result). A null or empty text has the end
    id alone; a null doc_id stays null; repeated rows are each packed. ``longest`` must be a
    power of two. Other columns of ``docs`` are ignored. Nothing is shuffled: a task encodes
    and cuts the documents it reads.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, row = piece_encoder(vocabulary), 0
        for batch in batches:
            rows, held = [], 0
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = encoder.encode(part.column("text").to_pylist())
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), texts, strict=True):
                    ids += end
                    total, start = len(ids) // 4, 0
                    for length in binary_lengths(total, longest):
                        rows.append((doc_id, start, length, total, length.bit_length() - 1,
                                     ids[4 * start:4 * (start + length)], row))
                        start, row = start + length, row + 1
                    held += total
                if held > _BATCH_IDS:
                    yield _pieces(rows)
                    rows, held = [], 0
            if rows:
                yield _pieces(rows)

    pieces = docs.select("doc_id", "text").mapInArrow(cut, PIECES)
    # The task's number and the piece's place in it: unique without counting across tasks.
    number = F.shiftleft(F.spark_partition_id().cast("long"), 40) + F.col("row")
    return pieces.withColumn("sequence_id", number).drop("row")


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 4 + [pa.int32(), pa.binary(), pa.int64()]
    names = ["doc_id", "start", "length", "doc_tokens", "bucket", "ids", "row"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)], names=names)


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Store sequences as Parquet, one folder per length, for readers that want equal shapes."""
    pieces.write.partitionBy("bucket").parquet(path)


def piece_report(pieces: DataFrame) -> DataFrame:
    """Where each id of each document lies, with a checksum of every piece."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", F.lit(0).cast("long").alias("offset"), "bucket")

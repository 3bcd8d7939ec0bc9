"""Removal of passages that repeat across documents, with a count-min prefilter.

A passage is a run of 50 words. First, every partition counts anchors in a count-min
sketch: the anchor of a window is the least hash among the eight-word runs inside it, so
equal windows have equal anchors, about one for every 22 windows, and an anchor's count is
never below that of any of its windows. The merged sketch overestimates, and so no repeated
window is missed. Then only windows whose anchor may occur in two documents are grouped
exactly, by two independent hashes of their 50 words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm.arrays import Texts, Words, mix, text_slices, window_hashes, words_of

WINDOW_WORDS = 50
ANCHOR_WORDS = 8
#: Cells of each sketch row: four for every expected anchor, and at most 2**27. The merged
#: rows keep one bit a cell, so at most 32 MB are broadcast. A larger corpus fills the cells
#: further, which lets more windows through to the exact grouping and changes no result.
MOST_CELLS = 1 << 27
BLOCK_CELLS = 1 << 20
SKETCH_ROWS = 2


class Windows:
    """The windows of a slice of texts: text number, first word, and anchor of each run."""

    def __init__(self, texts: Texts, size: int):
        self.words: Words = words_of(texts)
        n = len(self.words.hashes) - size + 1
        self.runs = self.doc = self.at = self.anchor = np.zeros(0, dtype=np.int64)
        if n <= 0:
            return
        low = window_hashes(self.words.hashes, min(ANCHOR_WORDS, size))
        span, width = size - min(ANCHOR_WORDS, size) + 1, 1
        while 2 * width <= span:
            low, width = np.minimum(low[:-width], low[width:]), 2 * width
        if width < span:
            low = np.minimum(low[:width - span], low[span - width:])
        counts = np.diff(self.words.first)
        first = np.repeat(np.arange(len(counts)), np.maximum(counts - size + 1, 0))
        begins = np.cumsum(np.maximum(counts - size + 1, 0)) - np.maximum(counts - size + 1, 0)
        at = np.arange(len(first)) - begins[first] + self.words.first[first]
        self.doc, self.at, low = first, at, low[at]
        new = np.ones(len(low), dtype=bool)
        new[1:] = (low[1:] != low[:-1]) | (first[1:] != first[:-1])
        self.runs = np.flatnonzero(new)
        self.anchor = low[self.runs]


def _cells(anchors: np.ndarray, row: int, cells: int) -> np.ndarray:
    return (mix(anchors + np.uint64(row + 1)) & np.uint64(cells - 1)).astype(np.int64)


def anchor_sketch(docs: DataFrame, size: int = WINDOW_WORDS) -> tuple[int, list[bytes]]:
    """Cells a row, and per row a bit for every cell that counts two anchors or more."""
    length = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cells = min(MOST_CELLS, 1 << max(16, int(length * 4 // (6 * 22)).bit_length()))
    block = min(BLOCK_CELLS, cells)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.zeros(0, dtype=np.uint64)]
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                found.append(Windows(texts, size).anchor.astype(np.uint64))
        anchors = np.concatenate(found)
        for row in range(SKETCH_ROWS):
            cell, times = np.unique(_cells(anchors, row, cells), return_counts=True)
            cuts = np.searchsorted(cell, np.arange(0, cells + 1, block))
            parts = [(i, cell[a:b] - i * block, times[a:b] > 1)
                     for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
            if parts:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row] * len(parts), pa.int32()), pa.array([p[0] for p in parts], pa.int32()),
                     pa.array([p[1][~p[2]].astype("<u4").tobytes() for p in parts], pa.binary()),
                     pa.array([p[1][p[2]].astype("<u4").tobytes() for p in parts], pa.binary())],
                    names=["sketch_row", "block", "once", "more"])

    def merge(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, more = np.zeros(block, dtype=bool), np.zeros(block, dtype=bool)
        for part in parts:
            for a, b in zip(part.column("once").to_pylist(), part.column("more").to_pylist()):
                a = np.frombuffer(a, dtype="<u4")
                more[a[once[a]]] = True
                once[a] = True
                b = np.frombuffer(b, dtype="<u4")
                once[b] = more[b] = True
        yield pa.RecordBatch.from_arrays(
            [pa.array([key[0].as_py()], pa.int32()), pa.array([key[1].as_py()], pa.int32()),
             pa.array([np.packbits(more, bitorder="little").tobytes()], pa.binary())],
            names=["sketch_row", "block", "bits"])

    sketches = docs.select("text").mapInArrow(count, "sketch_row int, block int, once binary, more binary")
    merged = sketches.groupBy("sketch_row", "block").applyInArrow(merge, "sketch_row int, block int, bits binary")
    rows = [bytearray(cells // 8) for _ in range(SKETCH_ROWS)]
    for r in merged.collect():
        rows[r.sketch_row][r.block * block // 8:(r.block + 1) * block // 8] = r.bits
    return cells, [bytes(r) for r in rows]


def repeated_windows(spark: SparkSession, docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Every window whose words also start in a document with a smaller id: doc_id, at."""
    cells, rows = anchor_sketch(docs, size)
    sketch = spark.sparkContext.broadcast(rows)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = [np.frombuffer(r, dtype=np.uint8) for r in sketch.value]
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                w = Windows(texts, size)
                if not len(w.runs):
                    continue
                seen = np.ones(len(w.runs), dtype=bool)
                for row, b in enumerate(bits):
                    cell = _cells(w.anchor.astype(np.uint64), row, cells)
                    seen &= (b[cell >> 3] >> (cell & 7).astype(np.uint8) & 1).astype(bool)
                pick = np.flatnonzero(np.repeat(seen, np.diff(np.append(w.runs, len(w.at)))))
                if not len(pick):
                    continue
                at, doc = w.at[pick], w.doc[pick]
                value = window_hashes(w.words.hashes, size)[at]
                check = window_hashes(mix(w.words.hashes), size)[at]
                ids = batch.column("doc_id").slice(texts.row).take(pa.array(doc))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(value.view(np.int64)), pa.array(check.astype(np.uint32).view(np.int32)), ids,
                     pa.array((at - w.words.first[doc]).astype(np.int32))], names=["value", "check", "doc_id", "at"])

    found = docs.filter("doc_id is not null").select("doc_id", "text").mapInArrow(
        candidates, "value long, check int, doc_id long, at int")
    first = found.groupBy("value", "check").agg(F.min("doc_id").alias("first_id"))
    return found.join(first, ["value", "check"]).filter("doc_id > first_id").select("doc_id", "at")


def _without(text: str | None, starts: np.ndarray | None, size: int) -> tuple[str | None, int, int]:
    """The text without the words that the windows cover, its words, and the words removed."""
    data = (text or "").encode()
    texts = Texts(0, np.frombuffer(data, dtype=np.uint8), np.array([0, len(data)], dtype=np.int64))
    words = words_of(texts)
    n = len(words.starts)
    if starts is None or not n:
        return text, n, 0
    change = np.zeros(n + 1, dtype=np.int64)
    starts = np.unique(starts)
    change[starts] += 1
    change[starts + size] -= 1
    gone = np.cumsum(change[:n]) > 0
    edge = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    kept, at = [], 0
    for a, b in edge.reshape(-1, 2).tolist():
        kept.append(data[at:words.starts[a]])
        at = words.starts[b] if b < n else len(data)
    kept.append(data[at:])
    return b"".join(kept).decode(), n, int(gone.sum())


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Remove each word that lies in a ``size``-word window which also starts in a document
    with a smaller doc_id. Windows are judged on the input, not on what is left.

    Returns ``docs`` with ``text`` replaced and n_words and n_removed added (an input column
    of either name is replaced). Texts without such a window keep every character; null
    stays null. Rows of equal doc_id and null doc_id are never repeats of each other: nothing
    is removed from a row without an id.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_words", "n_removed")
    hits = repeated_windows(spark, docs, size).groupBy("doc_id").agg(F.collect_list("at").alias("_windows"))
    kinds = docs.schema.fieldNames()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows = batch.column("_windows")
            done = [_without(t, windows[i].values.to_numpy() if windows[i].is_valid else None, size)
                    for i, t in enumerate(batch.column("text").to_pylist())]
            texts, n, gone = zip(*done) if done else ((), (), ())
            columns = [pa.array(texts, pa.string()) if k == "text" else batch.column(k) for k in kinds]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n, pa.int64()), pa.array(gone, pa.int64())],
                                             names=[*kinds, "n_words", "n_removed"])

    schema = docs.limit(0).selectExpr("*", "0L as n_words", "0L as n_removed").schema
    return docs.join(hits, "doc_id", "left").select(*kinds, "_windows").mapInArrow(cut, schema)


def removal_report(cleaned: DataFrame) -> DataFrame:
    """Per document the words found and removed, and a digest of the rest joined by spaces."""
    kept = F.regexp_replace(F.btrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\f\r")), "[ \\t-\\r]+", " ")
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))

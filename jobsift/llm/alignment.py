"""Which tokens of two vocabularies stand for the same text, counted over a whole corpus.

Both vocabularies cut the same bytes. Where a token of either ends at the same byte, the two
are linked, and the tokens since the last such place form a group. Links are counted by
external spill counting: each task sorts its (pair, document) records by the second
vocabulary's id, deals them to radix partitions and spills them as zstd runs. A k-way heap
merge of the runs counts every pair. Since all pairs of one id come together, their highest
count is known at once. The counts then stream back over the same runs to the documents.

Linked tokens end together, so one of them is the end of the other. A token has no more ends
than bytes, which bounds the table of pair counts by the two vocabularies (under a million
pairs for 50,000 and 32,000 tokens), whatever the size of the corpus.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.rank_merging import RankMerger
from jobsift.llm.storage import stored

MEMORY_PIECES = 300_000
RUN_LINKS = 2 << 20
RADIX_BITS = 4
#: Runs that one heap merges; more are merged in several passes.
MERGED_RUNS = 512

_PARTS = ("row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
          "part int, first long, n_rows int, pairs binary, counts binary, records binary")
_RUN = "part int, pairs binary, counts binary"
#: A space beside white space or at an edge: there tokens depend on more than one word.
_WIDE_GAPS = re.compile(r"(?:^|\s) | (?:\s|$)")


class Piece(NamedTuple):
    """The aligned tokens of a stretch: written groups, linked pairs, and number of tokens."""

    groups: str
    links: bytes
    n_a: int
    n_b: int


class Aligner:
    """Aligns a byte-level vocabulary of the ``tokenizers`` library (A) with a ``sentencepiece``
    model (B) that has byte fallback and puts a space before each text.

    A stretch between two single spaces has the same tokens in every text, so it is aligned
    once and remembered, up to ``memory`` stretches.
    """

    def __init__(self, first: str, second: str, memory: int = MEMORY_PIECES):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._merger = RankMerger(first)
        self._split = Tokenizer.from_file(first).pre_tokenizer.pre_tokenize_str
        self._second = SentencePieceProcessor(model_file=second)
        names = self._merger.names
        self._a_size = np.zeros(max(names.values()) + 1, dtype=np.int64)
        for name, i in names.items():
            self._a_size[i] = len(name)
        sp = self._second
        self._b_bytes = [bytes([int(sp.id_to_piece(i)[1:-1], 16)]) if sp.is_byte(i)
                         else sp.id_to_piece(i).replace("▁", " ").encode() for i in range(sp.get_piece_size())]
        self._b_size = np.array([len(b) for b in self._b_bytes], dtype=np.int64)
        self._numbers = np.array([str(i) for i in range(max(len(self._a_size), len(self._b_size)))], dtype=object)
        self._memory = memory
        self._known: dict[str, Piece | None] = {}

    def _first_tokens(self, pieces: list[str]) -> np.ndarray:
        """A's ids of all pieces, each after a space."""
        if any(not p or p[0].isspace() or p[-1].isspace() for p in pieces):
            pretokens = [f[0] for p in pieces for f in self._split(" " + p)]
        else:
            pretokens = [f[0] for f in self._split(" " + " ".join(pieces))]
        return self._merger.merge(pretokens)[0]

    def align(self, pieces: list[str]) -> list[Piece | None]:
        """Align each piece, with a space before it; None where B doesn't keep its bytes."""
        ids = self._second.encode(pieces, num_threads=1)
        spelled = [(" " + p).encode() for p in pieces]
        whole = [b"".join([self._b_bytes[i] for i in x]) == s for x, s in zip(ids, spelled, strict=True)]
        if not all(whole):
            good = iter(self.align([p for p, ok in zip(pieces, whole, strict=True) if ok]) if any(whole) else [])
            return [next(good) if ok else None for ok in whole]
        a = self._first_tokens(pieces)
        b = np.fromiter(chain.from_iterable(ids), dtype=np.int64, count=sum(map(len, ids)))
        a_end, b_end = np.cumsum(self._a_size[a]), np.cumsum(self._b_size[b])
        common, a_at, b_at = np.intersect1d(a_end, b_end, assume_unique=True, return_indices=True)
        # Written tokens in order: group by group, A's before B's, each with what follows it.
        group = np.concatenate([2 * np.searchsorted(common, a_end), 2 * np.searchsorted(common, b_end) + 1])
        order = np.argsort(group, kind="stable")
        after = np.full(len(group), ",", dtype=object)
        after[a_at], after[len(a) + b_at] = "|", ";"
        written = np.empty(2 * len(group), dtype=object)
        written[0::2] = self._numbers[np.concatenate([a, b])[order]]
        written[1::2] = after[order]
        ends = np.cumsum([len(s) for s in spelled])
        a_to, b_to, g_to = (np.searchsorted(x, ends, side="right").tolist() for x in (a_end, b_end, common))
        links = (b[b_at] << 32 | a[a_at]).astype("<i8").tobytes()
        out, i, j, g = [], 0, 0, 0
        for i2, j2, g2 in zip(a_to, b_to, g_to, strict=True):
            out.append(Piece("".join(written[2 * (i + j):2 * (i2 + j2) - 1]), links[8 * g:8 * g2], i2 - i, j2 - j))
            i, j, g = i2, j2, g2
        return out

    def align_texts(self, texts: list[str | None]) -> list[Piece]:
        """Align whole texts. A null or empty text, or one whose bytes B changes, has no tokens."""
        split = [None if not t or _WIDE_GAPS.search(t) else t.split(" ") for t in texts]
        new = list(set().union(*(s for s in split if s)).difference(self._known))
        if len(self._known) + len(new) > self._memory:
            self._known.clear()
            new = list(set().union(*(s for s in split if s)))
        if new:
            self._known.update(zip(new, self.align(new), strict=True))
        known, out = self._known, []
        for text, pieces in zip(texts, split, strict=True):
            if not text:
                parts = [None]
            else:
                parts = self.align([text]) if pieces is None else [known[p] for p in pieces]
            if None in parts:
                out.append(Piece("", b"", 0, 0))
            else:
                groups, links, n_a, n_b = zip(*parts)
                out.append(Piece(";".join(groups), b"".join(links), sum(n_a), sum(n_b)))
        return out


@lru_cache(maxsize=1)
def aligner(first: str, second: str) -> Aligner:
    """The aligner of two vocabulary files, made once in each Python worker."""
    return Aligner(first, second)


def _packed(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values).tobytes(), 1)


def _unpacked(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), dtype=kind)


def _batch(schema: list[str], **columns: list) -> pa.RecordBatch:
    """A batch with the named columns filled and the others null."""
    kinds = {"string": pa.string(), "binary": pa.binary(), "int": pa.int32(), "long": pa.int64()}
    n = len(next(iter(columns.values())))
    fields = [f.split() for f in schema]
    return pa.RecordBatch.from_arrays([pa.array(columns.get(k, [None] * n), kinds[t]) for k, t in fields],
                                      names=[k for k, _ in fields])


def spilled_runs(first: int, links: list[bytes]) -> Iterator[dict]:
    """The runs of consecutive documents, one for each radix partition that has links.

    ``pairs`` are the distinct pairs in order of B's id, ``counts`` how often each is linked,
    and ``records`` the documents of each pair: how many, which, and how often.
    """
    pair = np.frombuffer(b"".join(links), dtype="<i8")
    row = np.repeat(np.arange(len(links), dtype=np.int32), [len(x) // 8 for x in links])
    radix = pair >> 32 & (1 << RADIX_BITS) - 1
    order = np.lexsort((pair, radix))
    pair, row, radix = pair[order], row[order], radix[order]
    start = np.flatnonzero(np.concatenate([[True], (pair[1:] != pair[:-1]) | (row[1:] != row[:-1])]))
    times = np.diff(np.append(start, len(pair)))
    pair, row, radix = pair[start], row[start], radix[start]
    for part, (a, b) in enumerate(zip(np.searchsorted(radix, np.arange(1 << RADIX_BITS)),
                                      np.searchsorted(radix, np.arange(1 << RADIX_BITS), side="right"))):
        if b > a:
            new = np.flatnonzero(np.concatenate([[True], pair[a + 1:b] != pair[a:b - 1]]))
            sizes = np.diff(np.append(new, b - a))
            yield {"part": part, "first": first, "n_rows": len(links), "pairs": _packed(pair[a:b][new]),
                   "counts": _packed(np.add.reduceat(times[a:b], new)),
                   "records": _packed(np.concatenate([sizes, row[a:b], times[a:b]]).astype("<i4"))}


def _merged(runs: DataFrame) -> DataFrame:
    """Count pairs over all runs of each partition, at most MERGED_RUNS of them in one heap."""
    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heads = []
        for batch in batches:
            for pairs, counts in zip(batch.column("pairs").to_pylist(), batch.column("counts").to_pylist()):
                heads.append(zip(_unpacked(pairs, "<i8").tolist(), _unpacked(counts, "<i8").tolist()))
        found = [(pair, sum(n for _, n in same)) for pair, same in groupby(heapq.merge(*heads), lambda x: x[0])]
        pair, n = np.array(found, dtype="<i8").T
        yield _batch(_RUN.split(", "), part=[key[0].as_py()], pairs=[_packed(pair)], counts=[_packed(n)])

    return runs.groupBy("part", "heap").applyInArrow(merge, _RUN)


def pair_counts(runs: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All linked pairs in order, their counts, and whether each count is its B id's highest."""
    runs = runs.select("part", "pairs", "counts")
    most = runs.groupBy("part").count().agg(F.max("count")).first()[0] or 0
    while most > MERGED_RUNS:
        most = -(-most // MERGED_RUNS)
        heap = F.pmod(F.xxhash64("pairs", "counts"), F.lit(most))
        runs = stored(_merged(runs.withColumn("heap", heap)), "alignment_runs")
    rows = _merged(runs.withColumn("heap", F.lit(0))).collect()
    pair = np.concatenate([np.zeros(0, dtype="<i8"), *[_unpacked(r.pairs, "<i8") for r in rows]])
    count = np.concatenate([np.zeros(0, dtype="<i8"), *[_unpacked(r.counts, "<i8") for r in rows]])
    order = np.argsort(pair)
    pair, count = pair[order], count[order]
    if not len(pair):
        return pair, count, np.zeros(0, dtype=bool)
    side = np.flatnonzero(np.concatenate([[True], pair[1:] >> 32 != pair[:-1] >> 32]))
    best = np.repeat(np.maximum.reduceat(count, side), np.diff(np.append(side, len(pair))))
    return pair, count, count == best


def align_documents(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Align both vocabularies' tokens of every text and count the links over all texts.

    Returns per row of ``docs``: doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links
    whose pair is the most frequent of its B token, ties included), count_sum (the corpus-wide
    counts of its links, added up) and groups_sha256, a digest of its groups written as
    ``a1,a2|b1;a3|b2``. A null or empty text, and one whose bytes ``second`` can't give back,
    has no tokens: zeros and an empty string. Repeated rows and rows without an id are rows of
    their own. Texts of any length are aligned whole. Other columns of ``docs`` are ignored.
    """
    fields = _PARTS.split(", ")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = aligner(first, second)
        row = begin = TaskContext.get().partitionId() << 40
        links, held = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 250):
                part = batch.slice(at, 250)
                found = tokens.align_texts(part.column("text").to_pylist())
                yield _batch(fields, row=list(range(row, row + len(found))), doc_id=part.column("doc_id").to_pylist(),
                             n_a=[f.n_a for f in found], n_b=[f.n_b for f in found],
                             n_groups=[len(f.links) // 8 for f in found],
                             groups_sha256=[f.groups and hashlib.sha256(f.groups.encode()).hexdigest() for f in found])
                row += len(found)
                links += [f.links for f in found]
                held += sum(len(f.links) for f in found) // 8
                if held >= RUN_LINKS:
                    for run in spilled_runs(begin, links):
                        yield _batch(fields, **{k: [v] for k, v in run.items()})
                    links, held, begin = [], 0, row
        if held:
            for run in spilled_runs(begin, links):
                yield _batch(fields, **{k: [v] for k, v in run.items()})

    parts = stored(docs.select("doc_id", "text").mapInArrow(describe, _PARTS), "alignment")
    runs = parts.filter("part is not null")
    table = docs.sparkSession.sparkContext.broadcast(pair_counts(runs))

    def give_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, count, best = table.value
        now, n_best, total = None, None, None

        def sums() -> pa.RecordBatch:
            rows = np.flatnonzero(total)
            return pa.RecordBatch.from_arrays([pa.array(now + rows), pa.array(n_best[rows]), pa.array(total[rows])],
                                              names=["at", "n_best", "count_sum"])

        for batch in batches:
            for run in batch.to_pylist():
                if run["first"] != now:
                    if now is not None:
                        yield sums()
                    now = run["first"]
                    n_best, total = np.zeros(run["n_rows"], dtype=np.int64), np.zeros(run["n_rows"], dtype=np.int64)
                own = np.searchsorted(pair, _unpacked(run["pairs"], "<i8"))
                records = _unpacked(run["records"], "<i4")
                n = (len(records) - len(own)) // 2
                own = np.repeat(own, records[:len(own)])
                row, times = records[-2 * n:-n], records[-n:].astype(np.int64)
                np.add.at(total, row, times * count[own])
                np.add.at(n_best, row, times * best[own])
        if now is not None:
            yield sums()

    back = (runs.select("first", "n_rows", "pairs", "records")
            .mapInArrow(give_back, "at long, n_best long, count_sum long")
            .groupBy("at").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    rows = parts.filter("row is not null")
    none = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return rows.join(back, rows["row"] == back["at"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), none("n_best"), none("count_sum"),
        "groups_sha256")

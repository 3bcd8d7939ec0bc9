"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
LONGEST_GRAM = 3
UNKNOWN = "und"
#: Languages a model may hold; each takes half a megabyte in the broadcast matrix.
MOST_LANGUAGES = 500
_SLICE_CHARS = 1 << 20
_PRIMES = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)


class LanguageModel(NamedTuple):
    """Log probability of each hashed n-gram, one row per language."""

    languages: tuple[str, ...]
    log_share: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space if it is no letter."""
    table = np.full(0x110000, 32, dtype=np.uint32)
    for c in range(0x110000):
        if (s := chr(c)).isalpha():
            low = s.lower()
            table[c] = ord(low) if len(low) == 1 else c
    return table


def _gram_slices(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Runs of texts: number of the first, start of each, letters of each, and the hashed
    n-grams that begin at every character, for n from one up."""
    at = 0
    while at < len(texts):
        part, size = [], 0
        while at + len(part) < len(texts) and (not part or size < _SLICE_CHARS):
            part.append(texts[at + len(part)] or "")
            size += len(part[-1]) + 2
        # Two spaces after each text keep n-grams from crossing into the next one.
        joined = np.frombuffer(("  ".join(part) + "    ").encode("utf-32-le", "replace"), dtype=np.uint32)
        letters = _letters()[joined]
        starts = np.cumsum([0] + [len(t) + 2 for t in part[:-1]])
        n = len(letters) - 4 + 2
        mixed, grams = np.zeros(n, dtype=np.uint32), []
        for k in range(LONGEST_GRAM):
            mixed = (mixed ^ (mixed >> np.uint32(15))) + letters[k:k + n] * _PRIMES[k]
            grams.append((mixed * np.uint32(0x27D4EB2F) >> np.uint32(16)).astype(np.int64))
        yield at, starts, np.add.reduceat((letters[:n] != 32).astype(np.int64), starts), grams
        at += len(part)


def train(docs: DataFrame) -> LanguageModel:
    """Count the n-grams of every text of ``docs`` per value of ``lang``.

    Rows without text or lang are skipped. Tasks count what they read, so the shuffle carries
    one count table per task and language, and the driver gets one per language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, codes = np.unique(np.array(batch.column("lang").to_pylist(), dtype=object), return_inverse=True)
            for at, starts, _, grams in _gram_slices(batch.column("text").to_pylist()):
                code = np.repeat(codes[at:at + len(starts)], np.diff(np.append(starts, len(grams[0])))) * BUCKETS
                table = sum(np.bincount(code + g, minlength=len(langs) * BUCKETS) for g in grams).reshape(-1, BUCKETS)
                for lang, row in zip(langs.tolist(), table):
                    tables[lang] = tables[lang] + row if lang in tables else row
        for lang, table in tables.items():
            cells = np.flatnonzero(table)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang]), pa.array([cells.astype("<u2").tobytes()]), pa.array([table[cells].tobytes()])],
                names=["lang", "cells", "counts"])

    def add(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(BUCKETS, dtype=np.int64)
        for part in parts:
            for c, n in zip(part.column("cells").to_pylist(), part.column("counts").to_pylist()):
                table[np.frombuffer(c, dtype="<u2")] += np.frombuffer(n, dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([table.tobytes()])],
                                         names=["lang", "counts"])

    known = docs.filter("text is not null and lang is not null").select("text", "lang")
    rows = (known.mapInArrow(count, "lang string, cells binary, counts binary").groupBy("lang")
            .applyInArrow(add, "lang string, counts binary").limit(MOST_LANGUAGES + 1).collect())
    if len(rows) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages")
    rows.sort(key=lambda r: r.lang)
    counts = np.array([np.frombuffer(r.counts, dtype=np.int64) for r in rows], dtype=float).reshape(-1, BUCKETS) + 0.5
    return LanguageModel(tuple(r.lang for r in rows), np.log(counts / counts.sum(axis=1, keepdims=True)))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the posterior probability of that language.

    The text alone decides, over its whole length; every language is as likely beforehand.
    Texts that are null or have no letter get ``und`` and 0, as does every text when nothing
    was learned. Ties go to the first language in text order. Columns named lang_pred or
    score are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def guess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, log_share = shared.value
        for batch in batches:
            found, sure = [], []
            for _, starts, letters, grams in _gram_slices(batch.column("text").to_pylist()):
                if not languages:
                    found += [UNKNOWN] * len(starts)
                    sure += [0.0] * len(starts)
                    continue
                total = np.stack([sum(np.add.reduceat(row[g], starts) for g in grams) for row in log_share], axis=1)
                best = total.argmax(axis=1)
                share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
                found += [languages[b] if n else UNKNOWN for b, n in zip(best, letters)]
                sure += np.where(letters > 0, share, 0.0).tolist()
            kept = [batch.column(n) for n in batch.schema.names]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(found, pa.string()), pa.array(sure, pa.float64())],
                                             names=[*batch.schema.names, "lang_pred", "score"])

    docs = docs.drop("lang_pred", "score")
    return docs.mapInArrow(guess, docs.limit(0).selectExpr("*", "'' as lang_pred", "0D as score").schema)

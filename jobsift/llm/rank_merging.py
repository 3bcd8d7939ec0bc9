"""Byte-pair merging of many short texts at once, and token counts of whole texts by it.

Pre-tokens of a batch lie one after another in a single array of symbols. In each round,
every pre-token applies its lowest-ranked pair wherever that pair occurs, all pre-tokens at
the same time. Rounds go on with those that still have a pair to merge; the symbols that
survive are the tokens.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.tokens import byte_symbols

TOKEN_LIMIT = 2048
MEMORY_PIECES = 1_000_000
_NEVER = np.iinfo(np.int32).max
#: Control characters that only Python takes for white space.
_PYTHON_GAPS = re.compile("[\x1c-\x1f]")


class RankMerger:
    """The merges of a vocabulary file of the ``tokenizers`` library, as sorted arrays."""

    def __init__(self, vocabulary: str):
        with open(vocabulary, encoding="utf-8") as f:
            model = json.load(f)["model"]
        ids = model["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.names = ids
        self._size = max(ids.values()) + 1
        pair = np.array([ids[a] * self._size + ids[b] for a, b in merges], dtype=np.int64)
        merged = np.array([ids[a + b] for a, b in merges], dtype=np.int32)
        order = np.argsort(pair, kind="stable")
        self._pairs, self._ranks, self._merged = pair[order], order.astype(np.int32), merged[order]
        # The symbol of each byte by its character, inside a word and at its end.
        end = model.get("end_of_word_suffix") or ""
        self._inner, self._last = np.zeros(512, dtype=np.int32), np.zeros(512, dtype=np.int32)
        for c in byte_symbols().values():
            self._inner[ord(c)], self._last[ord(c)] = ids[c], ids[c + end]

    def merge(self, pretokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all pre-tokens, one after another, and how many each has.

        Pre-tokens are spelled in the characters that stand for bytes; none may be empty.
        """
        lengths = np.fromiter(map(len, pretokens), dtype=np.int64, count=len(pretokens))
        spelled = np.frombuffer("".join(pretokens).encode("utf-32-le"), dtype="<u4")
        symbols = self._inner[spelled]
        last = np.cumsum(lengths) - 1
        symbols[last] = self._last[spelled[last]]
        counts, done = lengths.copy(), np.zeros(len(symbols), dtype=bool)
        at, owner = np.arange(len(symbols)), np.repeat(np.arange(len(lengths)), lengths)
        live = symbols.copy()
        while len(live) > 1:
            pair = live[:-1].astype(np.int64) * self._size + live[1:]
            found = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
            rank = np.full(len(live), _NEVER, dtype=np.int32)
            known = (self._pairs[found] == pair) & (owner[:-1] == owner[1:])
            rank[:-1][known] = self._ranks[found[known]]
            starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            low = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(live))))
            hit = (rank == low) & (low != _NEVER)
            where = np.flatnonzero(hit)
            if not len(where):
                break
            # In a run of equal symbols, pairs overlap: every second one counts, from the left.
            runs = np.flatnonzero(np.concatenate([[True], np.diff(where) != 1]))
            into = np.arange(len(where)) - np.repeat(runs, np.diff(np.append(runs, len(where))))
            where = where[into % 2 == 0]
            live[where] = self._merged[found[where]]
            symbols[at[where]] = live[where]
            done[at[where + 1]] = True
            np.subtract.at(counts, owner[where], 1)
            keep = low != _NEVER
            keep[where + 1] = False
            live, at, owner = live[keep], at[keep], owner[keep]
        return symbols[~done], counts


class TokenCounter:
    """Counts a text's tokens as the ``tokenizers`` library would, special tokens included.

    For vocabularies that drop white space, so that a stretch between two spaces has the same
    tokens wherever it stands. The counts of up to ``memory`` stretches are remembered.
    """

    def __init__(self, vocabulary: str, memory: int = MEMORY_PIECES):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(vocabulary)
        self._normalise, self._split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        if self._split("a b")[1][0] != self._split("b")[0][0]:
            raise ValueError("the vocabulary keeps white space")
        self._merger = RankMerger(vocabulary)
        specials = [t.content for t in library.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(map(re.escape, specials)) or "(?!)")
        self._memory = memory
        self._known: dict[str, int] = {}

    def _learn(self, pieces: list[str]) -> None:
        """Remember the counts of ``pieces``, none of which holds a space."""
        spaced = self._normalise(" ".join(pieces))
        spaces = np.flatnonzero(np.frombuffer(spaced.encode("utf-32-le"), dtype="<u4") == 32)
        if len(spaces) != len(pieces) - 1:
            # White space inside a piece, which only the library takes for such.
            if len(pieces) > 1:
                for piece in pieces:
                    self._learn([piece])
                return
            spaces = spaces[:0]
        found = self._split(spaced)
        counts = np.zeros(len(pieces), dtype=np.int64)
        if found:
            _, tokens = self._merger.merge([f[0] for f in found])
            starts = np.fromiter((f[1][0] for f in found), dtype=np.int64, count=len(found))
            np.add.at(counts, np.searchsorted(spaces, starts), tokens)
        self._known.update(zip(pieces, counts.tolist()))

    def count(self, texts: list[str | None]) -> list[int]:
        """The number of tokens of each text; a null text has none."""
        split, special = [], []
        for text in texts:
            text, n = text or "", 0
            if "<" in text:
                text, n = self._special.subn(" ", text)
            special.append(n)
            split.append([text] if _PYTHON_GAPS.search(text) else text.split())
        new = list(set().union(*split).difference(self._known))
        if len(self._known) + len(new) > self._memory:
            self._known.clear()
            new = list(set().union(*split))
        if new:
            self._learn(new)
        known = self._known
        return [n + sum([known[p] for p in pieces]) for n, pieces in zip(special, split, strict=True)]


@lru_cache(maxsize=1)
def token_counter(vocabulary: str) -> TokenCounter:
    """The counter of a vocabulary file, made once in each Python worker."""
    return TokenCounter(vocabulary)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes (UTF-8), n_tokens, over_limit (more than ``limit``).

    Tokens are those of the ``tokenizers`` library without added special tokens, truncation or
    padding. A null text counts as empty: 0 bytes and 0 tokens. Repeated rows and rows without
    an id each give a row, and an empty table gives none. Texts of any length are counted
    whole. Other columns of ``docs``, whatever their names, are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                n = pa.array(counter.count(part.column("text").to_pylist()), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("n_bytes"), n],
                                                 names=["doc_id", "n_bytes", "n_tokens"])

    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    counted = sized.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)

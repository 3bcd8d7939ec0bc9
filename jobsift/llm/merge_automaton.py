"""Byte-pair encoding by a deterministic automaton over tokens.

The automaton starts with one state that loops on every symbol and accepts every spelling
of a word. Each merge of a and b, in order, adds a gadget: the arc labelled b leaves the
state behind a, and every state with an arc a gets an arc ab, which ends where b ended. What
remains after the last merge accepts exactly one spelling of each word: the encoding.

States are shared and copied only when a gadget changes them, so the table keeps, for each
token, the states it passed through and when it left them, and one entry for each cut arc.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from jobsift.llm.tokens import byte_symbols, ids_bytes

MEMORY_PIECES = 800_000
_NEVER = 1 << 60
_PYTHON_GAPS = re.compile("[\x1c-\x1f]")


class MergeAutomaton:
    """Arcs between tokens of a vocabulary; see the module's text."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], end: str = ""):
        self.ids, self.end = vocabulary, end
        self._beginnings = {t[:i] for t in vocabulary for i in range(1, len(t) + 1)}
        self._arcs: dict[tuple[str, str], bool] = {}
        self._cuts: dict[tuple[str, str], int] = {}
        #: Per token, the tokens at its end (or start) from the outside in, each with the
        #: merge at which it became part of a longer one.
        self._ends: dict[str, tuple[tuple[str, int], ...]] = {}
        self._starts: dict[str, tuple[tuple[str, int], ...]] = {}
        for order, (a, b) in enumerate(merges):
            self._add_gadget(order, a, b)

    def _add_gadget(self, order: int, a: str, b: str) -> None:
        self._cuts.setdefault((a, b), order)
        if a + b not in self._ends:
            self._ends[a + b] = ((a + b, _NEVER), (b, order), *self._ends.get(b, ())[1:])
            self._starts[a + b] = ((a + b, _NEVER), (a, order), *self._starts.get(a, ())[1:])

    def has_arc(self, after: str, token: str) -> bool:
        """Whether ``token`` may follow ``after``: no gadget cut that arc while both of its
        sides were still whole. Equal merges that overlap happen from the left."""
        cuts = self._cuts
        for x, left in self._ends.get(after, ((after, _NEVER),)):
            for y, right in self._starts.get(token, ((token, _NEVER),)):
                cut = cuts.get((x, y))
                if cut is not None and cut < left and cut <= right:
                    return False
        return True

    def encode(self, word: str) -> list[str]:
        """The arc labels of the only accepted path that spells ``word``."""
        n, ids, beginnings, arcs = len(word), self.ids, self._beginnings, self._arcs
        if len(arcs) > MEMORY_PIECES:
            arcs.clear()
        last: list[str | None] = [None] * (n + 1)
        for at in range(n):
            before = last[at]
            for to in range(at + 1, n + 1):
                token = word[at:to] + self.end if to == n else word[at:to]
                if token not in beginnings:
                    if to < n:
                        break
                elif last[to] is None and token in ids:
                    arc = True if not at else arcs.get((before, token))
                    if arc is None:
                        arc = arcs[before, token] = self.has_arc(before, token)
                    if arc:
                        last[to] = token
        path, at = [], n
        while at:
            token = last[at]
            path.append(token)
            at -= len(token) - (len(self.end) if at == n else 0)
        return path[::-1]


class WordTokenizer:
    """Encodes and decodes whole texts with a vocabulary file that has word ends.

    Texts are composed (NFC), lowered character by character and split by the file's own
    pattern; the automaton encodes each word. Equal to the ``tokenizers`` library's encode
    without added special tokens, and its decode, which for these files joins token names by
    spaces. What a stretch between white space encodes to is remembered up to a bound.
    """

    def __init__(self, path: str, memory: int = MEMORY_PIECES):
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        model, split = file["model"], file["pre_tokenizer"]["pretokenizers"][0]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = MergeAutomaton(model["vocab"], merges, model["end_of_word_suffix"])
        self._words = regex.compile(split["pattern"]["Regex"])
        self._specials = {t["content"]: t["id"] for t in file["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, self._specials)) + ")")
        self._bytes = byte_symbols()
        self._memory = memory
        self._known: dict[str, bytes] = {}
        self._labels = {i: t for t, i in (model["vocab"] | self._specials).items()}

    def _spell(self, text: str) -> bytes:
        """Ids of a text without special tokens."""
        text = "".join(c.lower() for c in unicodedata.normalize("NFC", text))
        tokens = [t for word in self._words.findall(text)
                  for t in self.automaton.encode(word.encode().decode("latin-1").translate(self._bytes))]
        return ids_bytes([self.automaton.ids[t] for t in tokens])

    def decode(self, ids: bytes) -> str:
        """The labels of the arcs that ids (as :meth:`encode` gives them) stand for, joined by spaces."""
        return " ".join(map(self._labels.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit bytes."""
        text = text or ""
        if "<" in text and self._special.search(text):
            parts = [ids_bytes([self._specials[p]]) if p in self._specials else self._spell(p)
                     for p in self._special.split(text) if p]
        elif _PYTHON_GAPS.search(text):
            parts = [self._spell(text)]
        else:
            try:
                text.encode("latin-1")
                pieces = text.lower().split()
            except UnicodeEncodeError:
                pieces = text.split()
            known = self._known
            try:
                parts = [known[p] for p in pieces]
            except KeyError:
                if len(known) > self._memory:
                    known.clear()
                for p in pieces:
                    if p not in known:
                        known[p] = self._spell(p)
                parts = [known[p] for p in pieces]
        return b"".join(parts)


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a vocabulary file, compiled once in each Python worker."""
    return WordTokenizer(path)


def round_trip(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every text: doc_id, n_tokens, ids_sha256, decoded_sha256.

    Digests are lower-case hexadecimal, of the ids as little-endian unsigned 32-bit integers
    and of the decoded text in UTF-8. A null text counts as empty; every row, repeated or
    without an id, gives one row. Other columns of ``docs`` are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(vocabulary)
        for batch in batches:
            n, ids, decoded = [], [], []
            for text in batch.column("text"):
                found = tokenizer.encode(text.as_py())
                n.append(len(found) // 4)
                ids.append(hashlib.sha256(found).hexdigest())
                decoded.append(hashlib.sha256(tokenizer.decode(found).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")

"""Token ids of whole texts with a vocabulary file of the ``tokenizers`` library.

Both supported kinds of vocabulary (words with end marks, and byte level) split a text into
pieces before merging, so a piece between two spaces has the same ids wherever it stands.
A worker asks the library once for each distinct piece and joins a text's ids from that
memory. Texts with special-token strings or unusual white space go to the library whole.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np

END_ID = 2
MEMORY_PIECES = 1_000_000
_ASK_TEXTS = 256

#: Control characters that only Python takes for white space.
_PYTHON_GAPS = re.compile("[\x1c-\x1f]")
#: Anything but single spaces and single line ends between words; also a leading zero byte.
_UNUSUAL_GAPS = re.compile("[\x00\t\v\f\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
                           "|[ \n][ \n]|^[ \n]|[ \n]$")


def ids_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return np.array(ids, dtype="<u4").tobytes()


@lru_cache(maxsize=1)
def byte_symbols() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves; the others take the characters from U+0100 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b if b in printable else next(others)) for b in range(256)}


class PieceEncoder:
    """Ids of texts, as little-endian unsigned 32-bit bytes.

    Equal to the library's ``encode(text, add_special_tokens=False)`` with truncation and
    padding off. A null text counts as empty and has no ids. The memory of pieces is emptied
    whenever it would exceed ``memory`` of them, which bounds a worker's size.
    """

    def __init__(self, vocabulary: str, memory: int = MEMORY_PIECES):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_file(vocabulary)
        self._library.no_truncation()
        self._library.no_padding()
        with open(vocabulary, encoding="utf-8") as f:
            described = json.load(f)
        self._specials = [t["content"] for t in described["added_tokens"]]
        self._by_word = bool(described["model"].get("end_of_word_suffix"))
        self.size = self._library.get_vocab_size()
        self._merge = self._library.model.tokenize
        symbols = byte_symbols()
        self._alphabet = {c: "".join(symbols[b] for b in chr(c).encode()) for c in range(256)}
        self._memory = memory
        self._known: dict[str, bytes] = {}

    def _encode_whole(self, text: str) -> bytes:
        return ids_bytes(self._library.encode(text, add_special_tokens=False).ids)

    def _learn(self, piece: str) -> bytes:
        """Ids of one piece. At byte level a word owns the space before it.

        Plain words, with or without one mark after them, go straight to the library's merge
        model in its byte alphabet; other pieces take its full path.
        """
        space = ""
        if not self._by_word:
            if piece[0] == "\0":
                piece = piece[1:]
            elif piece[0] != "\n":
                space = " "
        plain = piece.isascii() or max(piece) <= "\xff"
        if not plain or self._by_word and piece != piece.lower():
            return self._encode_whole(space + piece)
        if piece.isalpha():
            parts = [space + piece]
        elif piece[:-1].isalpha() and piece[-1] in ".,;:!?|":
            parts = [space + piece[:-1], piece[-1]]
        else:
            return self._encode_whole(space + piece)
        return ids_bytes([t.id for p in parts for t in self._merge(p.translate(self._alphabet))])

    def _pieces(self, text: str) -> list[str] | None:
        """Parts of a text that the vocabulary never joins; None if that can't be told cheaply."""
        if "<" in text:
            # Lowering a text may bring out the name of a special token that it doesn't hold.
            low = text.lower()
            if any(s in low for s in self._specials):
                return None
        if self._by_word:
            if _PYTHON_GAPS.search(text):
                return None
            try:
                text.encode("latin-1")
            except UnicodeEncodeError:
                return text.split()
            return text.lower().split()
        if not text:
            return []
        if _UNUSUAL_GAPS.search(text):
            return None
        return ("\0" + text.replace("\n", " \n")).split(" ")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text, in the order given."""
        out = []
        for i in range(0, len(texts), _ASK_TEXTS):
            out += self._encode_some([t or "" for t in texts[i:i + _ASK_TEXTS]])
        return out

    def _encode_some(self, texts: list[str]) -> list[bytes]:
        split = [self._pieces(t) for t in texts]
        known = self._known
        new = set().union(*(p for p in split if p)).difference(known)
        if len(known) + len(new) > self._memory:
            known.clear()
            new = set().union(*(p for p in split if p))
        for piece in new:
            known[piece] = self._learn(piece)
        return [self._encode_whole(t) if p is None else b"".join([known[x] for x in p])
                for t, p in zip(texts, split, strict=True)]


@lru_cache(maxsize=2)
def piece_encoder(vocabulary: str) -> PieceEncoder:
    """The encoder of a vocabulary file, made once in each Python worker."""
    return PieceEncoder(vocabulary)


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of vocabulary ``name`` in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)

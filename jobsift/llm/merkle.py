"""Document fingerprints: a Merkle tree over sections, paragraphs and sentences.

A fingerprint writes the tree down from its root. Equal texts have equal roots; where two
roots differ, only the branches that differ are followed, which finds the edited sentences
and how much of the text they leave alone.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame

#: Sections are parted by blank lines, paragraphs by line ends, sentences after their end marks.
_SECTION = re.compile(r"\n[ \t]*\n")
_SENTENCE = re.compile(r"(?<=[.!?]) ")
#: Longer sentences are cut after this many characters.
LEAF_CHARS = 64


def _digest(data: bytes, size: int) -> str:
    return blake2b(data, digest_size=size).hexdigest()


def fingerprint(text: str | None) -> str:
    """The tree as ``root[section;section]``: a section is ``hash(paragraph,paragraph)``, a
    paragraph ``hash`` and, per piece of a sentence, its length and hash, joined by colons. A null text
    counts as empty."""
    text, sections = text or "", []
    for section in _SECTION.split(text):
        paragraphs = []
        for line in section.split("\n"):
            parts = [s[i:i + LEAF_CHARS] for s in _SENTENCE.split(line) for i in range(0, len(s) or 1, LEAF_CHARS)]
            leaves = [f"{len(s):x}.{_digest(s.encode(), 4)}" for s in parts]
            paragraphs.append(":".join([_digest(":".join(leaves).encode(), 4), *leaves]))
        sections.append(f"{_digest(','.join(p[:8] for p in paragraphs).encode(), 4)}({','.join(paragraphs)})")
    # The root also covers the text itself, so that equal roots mean equal texts.
    root = _digest(";".join(s[:8] for s in sections).encode() + text.encode(), 16)
    return f"{root}[{';'.join(sections)}]"


def _branches(print_: str) -> list[tuple[str, list[str]]]:
    return [(s[:8], s[9:-1].split(",")) for s in print_[33:-1].split(";")]


def _weigh(leaves: Counter[str]) -> int:
    return sum((int(x.partition(".")[0], 16) + 1) * n for x, n in leaves.items())


def likeness(a: str, b: str) -> float:
    """Share of the two texts, 0 to 1, that lies in sentences which both have."""
    if a[:32] == b[:32]:
        return 1.0
    left, right = ([p for _, section in _branches(x) for p in section] for x in (a, b))
    whole = Counter(left) & Counter(right)
    same = _weigh(Counter(leaf for p, n in whole.items() for leaf in p.split(":")[1:] * n))
    rest = [Counter(leaf for p, n in (Counter(x) - whole).items() for leaf in p.split(":")[1:] * n) for x in (left, right)]
    common = same + _weigh(rest[0] & rest[1])
    return min(0.999999, 2 * common / (2 * same + _weigh(rest[0]) + _weigh(rest[1]) or 1))


def edited_paragraphs(old: str, new: str) -> list[int]:
    """Numbers of the paragraphs of ``new`` that ``old`` doesn't have, from 0."""
    known = Counter(p for _, section in _branches(old) for p in section)
    out = []
    for i, p in enumerate(p for _, section in _branches(new) for p in section):
        if known[p]:
            known[p] -= 1
        else:
            out.append(i)
    return out


def with_fingerprints(docs: DataFrame, columns: dict[str, str], near: dict[str, tuple[str, str]]) -> DataFrame:
    """Replace text columns by their fingerprints and compare some of them.

    ``columns`` names, per text column, the fingerprint column to return in its place;
    ``near`` names, per likeness column to add, the two text columns it compares. Null and
    empty texts are equal. Other columns stay as they are.
    """
    others = [c for c in docs.columns if c not in columns]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = {c: [fingerprint(t) for t in batch.column(c).to_pylist()] for c in columns}
            close = [pa.array([likeness(x, y) for x, y in zip(prints[a], prints[b])], pa.float64()) for a, b in near.values()]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in others], *[pa.array(prints[c], pa.string()) for c in columns], *close],
                names=[*others, *columns.values(), *near])

    shape = [f"'' as {name}" for name in columns.values()] + [f"0D as {name}" for name in near]
    return docs.select(*others, *columns).mapInArrow(build, docs.limit(0).selectExpr(*others, *shape).schema)

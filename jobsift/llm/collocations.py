"""Phrases whose words stand together more often than chance, by weighted acyclic automata.

A phrase is a path of word labels, and its count is the weight of the path. Every task sorts
the phrases of a shard of text and builds an automaton from them in that order: a phrase
shares the arcs of the words it begins with in common with the phrase before it. Automata are
cut by the first word of their paths; those of one range are united and their weights added.
The parts of a phrase are then looked up by composing them with the united automata.

Word labels are 64-bit hashes of language and word, so one automaton serves all languages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift.llm.arrays import Texts, mix, text_slices, words_of
from jobsift.llm.storage import stored

LEAST_COUNT = 10
COVERED_PERCENT = 50
TOP_PHRASES = 2000
NO_LANGUAGE = "und"

#: Bytes of text whose words are counted at once.
WORD_SLICE_BYTES = 4 << 20
#: Words of text in a shard, and phrases' first words in a range, on average.
SHARD_WORDS = 1 << 19
RANGE_WORDS = 1 << 20

_BREAK = np.zeros(256, dtype=bool)
_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
#: A-Z as a-z, and marks that end a piece of text as spaces.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[_BREAK] = 32
_END = np.uint64(0)


class CountAutomaton(NamedTuple):
    """A weighted acyclic automaton over phrases of up to three words.

    ``labels`` are the distinct word labels in order, 0 standing for the end of a phrase. The
    arcs of each depth come in the order of the states they leave: a label's number, and how
    many arcs follow it or, at the last depth, the weight of the path.
    """

    labels: np.ndarray
    arcs: tuple[np.ndarray, np.ndarray, np.ndarray]
    following: tuple[np.ndarray, np.ndarray]
    weights: np.ndarray

    @staticmethod
    def build(a: np.ndarray, b: np.ndarray, c: np.ndarray, weights: np.ndarray) -> CountAutomaton:
        """From distinct phrases in order, as three columns of labels."""
        labels = np.unique(np.concatenate([a, b, c]))
        a, b, c = (np.searchsorted(labels, x).astype("<u4") for x in (a, b, c))
        first = np.concatenate([[True], a[1:] != a[:-1]])[:len(a)]
        second = first | np.concatenate([[True], b[1:] != b[:-1]])[:len(b)]
        at, to = np.flatnonzero(second), np.flatnonzero(first[second])
        return CountAutomaton(labels, (a[first], b[second], c),
                              (np.diff(np.append(to, len(at))).astype("<u4"), np.diff(np.append(at, len(c))).astype("<u4")),
                              weights.astype("<i8"))

    def phrases(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The columns that the automaton was built from."""
        pairs, triples = self.following
        a = np.repeat(np.repeat(self.arcs[0], pairs), triples)
        return self.labels[a], self.labels[np.repeat(self.arcs[1], triples)], self.labels[self.arcs[2]]

    def to_bytes(self) -> bytes:
        sizes = np.array([len(self.labels), *map(len, self.arcs)], dtype="<i8")
        parts = [sizes, self.labels.astype("<u8"), *self.arcs, *self.following, self.weights]
        return zstandard.compress(b"".join(p.tobytes() for p in parts), 1)

    @staticmethod
    def from_bytes(data: bytes) -> CountAutomaton:
        data = zstandard.decompress(data)
        n, x, y, z = np.frombuffer(data, dtype="<i8", count=4).tolist()
        out, at = [], 32
        for size, kind in [(n, "<u8"), (x, "<u4"), (y, "<u4"), (z, "<u4"), (x, "<u4"), (y, "<u4"), (z, "<i8")]:
            out.append(np.frombuffer(data, dtype=kind, count=size, offset=at))
            at += out[-1].nbytes
        return CountAutomaton(out[0], tuple(out[1:4]), tuple(out[4:6]), out[6])

    def compose(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Where the path of each two-word phrase ends, among ``weights``; -1 if there is none."""
        if not len(self.weights):
            return np.full(len(a), -1)
        n, states = len(self.labels) + 1, len(self.arcs[0])
        number = lambda x: np.where(np.isin(x, self.labels), np.searchsorted(self.labels, x), n - 1).astype(np.int64)
        first = np.minimum(np.searchsorted(self.arcs[0], number(a)), states - 1)
        known = self.arcs[0][first] == number(a)
        arcs = np.repeat(np.arange(states), self.following[0]) * n + self.arcs[1]
        second = np.minimum(np.searchsorted(arcs, first * n + number(b)), len(arcs) - 1)
        known &= arcs[second] == first * n + number(b)
        # The end of a phrase has the least label, so its arc is the first to leave a state.
        at = (np.cumsum(self.following[1]) - self.following[1])[second]
        return np.where(known & (self.labels[self.arcs[2][at]] == _END), at, -1)


def united(automata: list[CountAutomaton], least: int) -> CountAutomaton:
    """One automaton whose weights are the sums over ``automata``, without those below ``least``."""
    a, b, c = (np.concatenate(x) for x in zip(*[m.phrases() for m in automata]))
    weights = np.concatenate([m.weights for m in automata])
    order = np.lexsort((c, b, a))
    a, b, c = a[order], b[order], c[order]
    new = np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1]) | (c[1:] != c[:-1])])
    total = np.add.reduceat(weights[order], np.flatnonzero(new))
    a, b, c = (x[new][total >= least] for x in (a, b, c))
    return CountAutomaton.build(a, b, c, total[total >= least])


class Shard(NamedTuple):
    """Words of several texts: labels, number of the piece each is in, and their bytes."""

    labels: np.ndarray
    pieces: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    langs: np.ndarray
    data: np.ndarray


def _shard(texts: Texts, langs: np.ndarray) -> Shard:
    plain = _PLAIN[texts.data]
    words = words_of(Texts(texts.row, plain, texts.offsets))
    counts = np.diff(words.first)
    lang = np.repeat(langs, counts)
    labels = np.maximum(mix(words.hashes + lang), np.uint64(1))
    text = np.repeat(np.arange(len(counts)), counts)
    pieces = np.cumsum(_BREAK[texts.data])[words.starts] + text if len(words.starts) else text
    return Shard(labels, pieces, words.starts, words.ends, lang, plain)


def _lang_hashes(column: pa.Array, known: dict[str, int]) -> np.ndarray:
    for name in column.unique().to_pylist():
        known.setdefault(name, int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little"))
    return np.array([known[x] for x in column.to_pylist()], dtype=np.uint64)


def word_counts(docs: DataFrame) -> DataFrame:
    """Each word's occurrences in each language: label, lang, word, n.

    The row without a word (label 0 and an empty string) has the language's total.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for batch in batches:
            for texts in text_slices(batch.column("text"), WORD_SLICE_BYTES):
                langs = _lang_hashes(batch.column("lang").slice(texts.row, len(texts.offsets) - 1), known)
                s = _shard(texts, langs)
                if not len(s.labels):
                    continue
                labels, at, times = np.unique(s.labels, return_index=True, return_counts=True)
                # Words and what is between them, as one string column over the text's bytes.
                cuts = np.empty(2 * len(s.starts), dtype=np.int64)
                cuts[0::2], cuts[1::2] = s.starts, s.ends
                spelled = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(s.data)])
                names = {h: n for n, h in known.items()}
                found, place, total = np.unique(s.langs, return_inverse=True, return_counts=True)
                lang_names = pa.array([names[h] for h in found.tolist()], pa.string())
                for a in range(0, len(labels), 100_000):
                    part = slice(a, a + 100_000)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(labels[part].view(np.int64)), lang_names.take(pa.array(place[at[part]])),
                         spelled.take(pa.array(2 * at[part])).cast(pa.string()), pa.array(times[part].astype(np.int64))],
                        names=["label", "lang", "word", "n"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.zeros(len(found), dtype=np.int64)), lang_names, pa.array([""] * len(found), pa.string()),
                     pa.array(total.astype(np.int64))], names=["label", "lang", "word", "n"])

    return (docs.mapInArrow(count, "label long, lang string, word string, n long")
            .groupBy("label", "lang", "word").agg(F.sum("n").alias("n")))


class Ranges(NamedTuple):
    """Cuts phrases by their first word: ``n`` ranges of labels. A word that holds more than its
    share (at most one for each range) has its phrases spread over several parts of its range."""

    n: int
    common: np.ndarray
    parts: np.ndarray

    def of(self, a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
        out = (a >> np.uint64(32)).astype(np.int64) * self.n >> 32
        if len(self.common):
            at = np.minimum(np.searchsorted(self.common, a), len(self.common) - 1)
            parts = np.where(self.common[at] == a, self.parts[at], 1).astype(np.uint64)
            out += (mix(a + mix(b + mix(c))) % parts).astype(np.int64) * self.n
        return out


def _ranges(words: DataFrame) -> Ranges:
    total = words.filter("label = 0").agg(F.sum("n")).first()[0] or 0
    n = total // RANGE_WORDS + 1
    table = words.filter((F.col("label") != 0) & (F.col("n") > RANGE_WORDS)).select("label", "n").toArrow()
    label = table["label"].to_numpy().view(np.uint64)
    order = np.argsort(label)
    return Ranges(n, label[order], -(-table["n"].to_numpy()[order] // RANGE_WORDS) + 1)


def _shard_automata(docs: DataFrame, ranges: Ranges) -> DataFrame:
    """Count the phrases of two and three words in every shard: range, automaton."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        held, size = [], 0
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                langs = _lang_hashes(batch.column("lang").slice(texts.row, len(texts.offsets) - 1), known)
                s = _shard(texts, langs)
                # Two ends after each piece, so that no phrase runs on into the next.
                to = np.arange(len(s.labels)) + 2 * np.cumsum(np.concatenate([[0], np.diff(s.pieces) > 0]).astype(np.int64)[:len(s.labels)])
                path = np.zeros((to[-1] if len(to) else 0) + 3, dtype=np.uint64)
                path[to] = s.labels
                held.append(path)
                size += len(s.labels)
                if size >= SHARD_WORDS:
                    yield from cut(np.concatenate(held))
                    held, size = [], 0
        if size:
            yield from cut(np.concatenate(held))

    def cut(path: np.ndarray) -> Iterator[pa.RecordBatch]:
        labels = np.unique(path)
        number = np.searchsorted(labels, path).astype(np.int64)
        a, b, c = number[:-2], number[1:-1], number[2:]
        inside = (a > 0) & (b > 0)
        pair, c = (a * len(labels) + b)[inside], c[inside]
        order = np.lexsort((c, pair))
        pair, c = pair[order], c[order]
        new_pair = np.concatenate([[True], pair[1:] != pair[:-1]])[:len(pair)]
        at = np.flatnonzero(new_pair | np.concatenate([[True], c[1:] != c[:-1]])[:len(pair)])
        times = np.diff(np.append(at, len(pair)))
        three = c[at] > 0
        pairs = np.flatnonzero(new_pair)
        # A pair's count takes in all that follows it.
        key = np.concatenate([pair[pairs], pair[at][three]])
        third = np.concatenate([np.zeros(len(pairs), dtype=np.int64), c[at][three]])
        weights = np.concatenate([np.diff(np.append(pairs, len(pair))), times[three]])
        if not len(key):
            return
        x, y, z = labels[key // len(labels)], labels[key % len(labels)], labels[third]
        place = ranges.of(x, y, z)
        order = np.lexsort((third, key, place))
        x, y, z, weights, place = x[order], y[order], z[order], weights[order], place[order]
        cuts = np.append(np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]])), len(place))
        for i, j in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            one = CountAutomaton.build(x[i:j], y[i:j], z[i:j], weights[i:j]).to_bytes()
            yield pa.RecordBatch.from_arrays([pa.array(place[i:i + 1]), pa.array([one], pa.binary())], names=["range", "automaton"])

    return docs.mapInArrow(build, "range long, automaton binary")


def frequent_phrases(docs: DataFrame, ranges: Ranges, least: int) -> DataFrame:
    """The united automaton of each range, with the phrases that occur ``least`` times or more."""
    def unite(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for data in batch.column("automaton").to_pylist():
                parts.append(CountAutomaton.from_bytes(data))
                size += len(parts[-1].weights)
                if size > 3 * RANGE_WORDS:
                    parts = [united(parts, 1)]
                    size = len(parts[0].weights) // 2
        one = united(parts, least)
        if len(one.weights):
            yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([one.to_bytes()], pa.binary())],
                                             names=["range", "automaton"])

    return _shard_automata(docs, ranges).groupBy("range").applyInArrow(unite, "range long, automaton binary")


def _looked_up(automata: DataFrame, ranges: Ranges) -> DataFrame:
    """Every frequent phrase with the counts of its two-word parts.

    Returns a, b, c (labels; c is 0 for two words), n, part and found. For three words, part 1
    is the first two words and part 2 the last two, and found is the part's count. For two
    words, part is 0 and found the highest count of a frequent phrase that holds them.
    """
    kind = "range long, a long, b long, x long, y long, z long, n long, part int"

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("automaton").to_pylist():
                m = CountAutomaton.from_bytes(data)
                x, y, z = m.phrases()
                three = z != _END
                x, y, z, n = x[three], y[three], z[three], m.weights[three]
                for part, (a, b) in enumerate([(x, y), (y, z)], 1):
                    columns = [ranges.of(a, b, np.zeros(len(a), dtype=np.uint64)), *[v.view(np.int64) for v in (a, b, x, y, z)],
                               n, np.full(len(a), part, dtype=np.int32)]
                    yield pa.RecordBatch.from_arrays([pa.array(v) for v in columns], names=[f.split()[0] for f in kind.split(", ")])

    def answer(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        a, b, x, y, z, n = (right[k].to_numpy().view(np.uint64) for k in ("a", "b", "x", "y", "z", "n"))
        out = [(x, y, z, n.view(np.int64), right["part"].to_numpy(), np.zeros(len(n), dtype=np.int64))]
        for data in left["automaton"].to_pylist():
            m = CountAutomaton.from_bytes(data)
            at = m.compose(a, b)
            out[0][5][at >= 0] = m.weights[at[at >= 0]]
            longest = np.zeros(len(m.weights), dtype=np.int64)
            np.maximum.at(longest, at[at >= 0], n.view(np.int64)[at >= 0])
            u, v, w = m.phrases()
            two = w == _END
            out.append((u[two], v[two], w[two], m.weights[two], np.zeros(two.sum(), dtype=np.int32), longest[two]))
        columns = [np.concatenate(c) for c in zip(*out)]
        return pa.table([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns],
                        names=["a", "b", "c", "n", "part", "found"])

    asked = automata.mapInArrow(ask, kind).groupBy("range")
    return automata.groupBy("range").cogroup(asked).applyInArrow(
        answer, "a long, b long, c long, n long, part int, found long")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, covered_percent: int = COVERED_PERCENT,
                 top: int = TOP_PHRASES) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    Words are separated by spaces and tabs, A-Z counts as a-z, and no phrase runs across a mark
    of ``.,;:!?`` or a line's end. Candidates have two or three words and occur ``least``
    times. Cut in two, a phrase of count a with parts of counts l and r scores
    ``1000000 a² / (l r)``, rounded down; the cut with the lowest score counts, the first one in
    a tie. A two-word candidate is left out if a longer one holds it and has at least
    ``covered_percent`` of its count.

    Returns lang, rank (from 1, by score, then count, both descending, then phrase), phrase, a,
    l, r, n (words in the language) and score. A null lang counts as ``und``; null and empty
    texts have no words; repeated rows count each time; texts of any length are read whole. An
    empty table gives no rows. Other columns of ``docs``, doc_id included, are ignored.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"))
    words = stored(word_counts(docs).filter((F.col("n") >= least) | (F.col("label") == 0)), "phrase_words")
    ranges = _ranges(words)
    automata = stored(frequent_phrases(docs, ranges, least), "phrase_automata")
    found = _looked_up(automata, ranges)
    part = lambda i: F.max(F.when(F.col("part") == i, F.col("found")))
    phrases = (found.groupBy("a", "b", "c", F.col("n").alias("times"))
               .agg(part(0).alias("longer"), part(1).alias("ab"), part(2).alias("bc"))
               .filter(f"longer is null or 100 * longer < {covered_percent} * times"))

    single = words.filter("label <> 0")
    for k in "abc":
        side = single.select(F.col("label").alias(k), F.col("word").alias("word_" + k), F.col("n").alias("n_" + k),
                             *([F.col("lang")] if k == "a" else []))
        phrases = phrases.join(side, k, "left" if k == "c" else "inner")
    exact = lambda c: f"cast({c} as decimal(38, 0))"
    score = lambda l, r: F.expr(f"{exact(f'1000000 * {exact('times')} * times')} div {exact(f'{exact(l)} * {r}')}")
    cuts = F.when(F.col("c") == 0, F.struct(score("n_a", "n_b").alias("score"), F.lit(1).alias("k"), F.col("n_a").alias("l"), F.col("n_b").alias("r")))
    cuts = cuts.otherwise(F.least(
        F.struct(score("n_a", "bc").alias("score"), F.lit(1).alias("k"), F.col("n_a").alias("l"), F.col("bc").alias("r")),
        F.struct(score("ab", "n_c").alias("score"), F.lit(2).alias("k"), F.col("ab").alias("l"), F.col("n_c").alias("r"))))
    scored = phrases.select("lang", F.concat_ws(" ", "word_a", "word_b", "word_c").alias("phrase"),
                            F.col("times").alias("a"), cuts.alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    totals = words.filter("label = 0").select("lang", "n")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r",
                                            "n", "cut.score")

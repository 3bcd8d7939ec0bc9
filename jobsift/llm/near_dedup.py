"""Near-duplicate groups: tensored MinHash tables propose pairs, full shingle sets decide.

Two documents are linked when their sets of five-word shingles overlap by at least three
quarters. To find such pairs, every distinct set gets two small collections of half keys,
and each table's key joins one half key of either collection: 10 + 10 half keys of two
minima each give 100 tables from 40 minima instead of 400. Documents that share a key are
compared first with one document of that key. Where a key still holds separate groups, its
documents are compared across groups only if they share one of their rarest shingles: sets
that overlap enough always do, while texts that merely share a common passage seldom do.
Work on a large group of copies so stays proportional to the group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.llm.arrays import Texts, mix, text_slices, window_hashes, words_of
from jobsift.operators.components import connected_components
from jobsift.llm.storage import stored

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
HALF_KEYS = 10
MINIMA = 2
#: Sketches hold a byte of each minimum. Sets at the threshold differ in 40 of the 320 bits,
#: give or take 12; pairs that differ in more than these aren't compared in full.
MOST_DIFFERENT_BITS = 100
BROADCAST_IDS = 4_000_000
#: Shingles are counted in this many cells (2 MB) to tell rare from common ones.
CELL_BITS = 18

_HASHES = 2 * HALF_KEYS * MINIMA
_SEEDS = mix(np.arange(1, 2 * _HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_FEATURES = "doc_id long, n_shingles long, content binary, left array<long>, right array<long>, sketch array<long>"


def shingle_sets(texts: Texts) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text. A text of one to four words is one
    shingle; a text without words has none."""
    words = words_of(texts, fold_case=True)
    shingles = window_hashes(words.hashes, SHINGLE_WORDS)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            yield np.unique(shingles[a:b - SHINGLE_WORDS + 1])
        elif b > a:
            yield window_hashes(words.hashes[a:b], b - a)
        else:
            yield np.zeros(0, dtype=np.uint64)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each of the hash functions."""
    low = np.full(_HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 4096):
        part = shingles[at:at + 4096]
        for k in range(_HASHES):
            low[k] = min(low[k], ((part ^ _SEEDS[k]) * _SEEDS[_HASHES + k]).min())
    return low


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch.column("text")):
            sets = list(shingle_sets(texts))
            low = mix(np.array([minima(s) for s in sets]).reshape(len(sets), _HASHES))
            halves = low[:, 0::2] + mix(low[:, 1::2] + np.arange(2 * HALF_KEYS, dtype=np.uint64))
            sketch = np.ascontiguousarray(low.astype(np.uint8)).view("<u8")
            content = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(texts.row, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(content, pa.binary()), _lists(halves[:, :HALF_KEYS]), _lists(halves[:, HALF_KEYS:]),
                 _lists(sketch)],
                names=["doc_id", "n_shingles", "content", "left", "right", "sketch"])


def _lists(rows: np.ndarray) -> pa.Array:
    ends = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.ascontiguousarray(rows).view(np.int64).ravel())


def _different_bits(a: str, b: str) -> Column:
    return F.expr(" + ".join(f"bit_count({a}[{i}] ^ {b}[{i}])" for i in range(_HASHES // 8)))


def _sizes_fit(a: str, b: str) -> Column:
    return F.expr(f"100 * least({a}, {b}) >= {SIMILARITY_PERCENT} * greatest({a}, {b})")


def _full_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The whole shingle sets of the documents in ``ids``: doc_id, shingles."""
    ids = stored(ids, "near_ids")
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                found = list(shingle_sets(texts))
                ends = np.cumsum([0] + [len(s) for s in found], dtype=np.int32)
                values = np.concatenate(found).view(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(texts.row, len(found)),
                                                  pa.ListArray.from_arrays(ends, values)], names=["doc_id", "shingles"])

    return stored(docs.join(ids, "doc_id", "left_semi").select("doc_id", "text")
                  .mapInArrow(sets, "doc_id long, shingles array<long>"), "near_sets")


def _rarest_shingles(full: DataFrame) -> DataFrame:
    """The shingles of each set of which two sets that overlap enough share at least one.

    All sets are put in one order, rare shingles first. Returns id, key (the shingle), n (the
    size of the set) and rest (how much of the set this shingle and those after it make up).
    Any common order gives whole results, so it does no harm that shingles share cells.
    """
    cell = F.shiftrightunsigned("shingle", 64 - CELL_BITS).alias("cell")
    table = full.select(F.explode("shingles").alias("shingle")).groupBy(cell).count().toArrow()
    times = np.zeros(1 << CELL_BITS, dtype=np.int64)
    times[table["cell"].to_numpy()] = table["count"].to_numpy()

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, shingles in zip(batch.column("doc_id").to_pylist(), batch.column("shingles")):
                values = shingles.values.to_numpy()
                n = len(values)
                take = n - -(-SIMILARITY_PERCENT * n // 100) + 1
                order = np.lexsort((values, times[values.view(np.uint64) >> np.uint64(64 - CELL_BITS)]))[:take]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(take, doc_id)), pa.array(values[order]), pa.array(np.full(take, n)),
                     pa.array(n - np.arange(take))], names=["id", "key", "n", "rest"])

    return full.mapInArrow(rarest, "id long, key long, n long, rest long")


def _confirmed(pairs: DataFrame, full: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full shingle sets overlap enough."""
    a = full.select(F.col("doc_id").alias("a"), F.col("shingles").alias("sa"))
    b = full.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sa, sb = batch.column("sa"), batch.column("sb")
            keep = []
            for i in range(batch.num_rows):
                x, y = sa[i].values.to_numpy(), sb[i].values.to_numpy()
                both = np.concatenate([x, y])
                both.sort()
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= SIMILARITY_PERCENT * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return stored(pairs.join(a, "a").join(b, "b").mapInArrow(compare, "a long, b long"), "near_links")


def _links_across(docs: DataFrame, shared: DataFrame, groups: DataFrame) -> DataFrame:
    """Links between documents that share a table key but are in different groups so far."""
    group = F.coalesce("component", "id").alias("group")
    placed = shared.join(groups, shared.id == groups.node, "left").select("key", "id", group)
    mixed = placed.groupBy("key").agg(F.min("group").alias("g"), F.max("group").alias("h")).filter("g < h")
    full = _full_sets(docs, placed.join(mixed, "key", "left_semi").select(F.col("id").alias("doc_id")).distinct())

    rare = _rarest_shingles(full)
    rare = rare.join(groups, rare.id == groups.node, "left").select("key", "id", "n", "rest", group)
    rare = stored(rare, "near_rare_shingles")
    counts = rare.groupBy("key", "group").count()
    main = (counts.groupBy("key").agg(F.max_by("group", F.struct("count", "group")).alias("main"),
                                      F.count(F.lit(1)).alias("groups")).filter("groups > 1").drop("groups"))
    # A key's largest group isn't compared with itself, only the other documents with all.
    rare = rare.join(main, "key")
    x = rare.filter("group <> main").select("key", F.col("id").alias("a"), F.col("group").alias("ga"),
                                            F.col("n").alias("na"), F.col("rest").alias("ra"))
    y = rare.select(F.col("key").alias("k"), F.col("id").alias("b"), F.col("group").alias("gb"),
                    F.col("n").alias("nb"), F.col("rest").alias("rb"), "main")
    # The first shingle that two sets share leaves at most the smaller rest to have in common.
    enough = F.expr(f"(100 + {SIMILARITY_PERCENT}) * least(ra, rb) >= {SIMILARITY_PERCENT} * (na + nb)")
    pairs = x.join(y, (x.key == y.k) & F.expr("ga <> gb and (gb = main or a < b)") & enough)
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return _confirmed(pairs, full)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents that near-duplicate links connect.

    Returns one row per row of ``docs``: doc_id, n_shingles, component_id (the least doc_id
    of the group) and kept (whether the row is that document). A text without words, null or
    empty, is in a group of its own. Rows of equal doc_id count as one document as long as
    their texts are equal. Other columns of ``docs`` are ignored.

    A pair at the threshold shares a table with probability 0.9995, a closer pair almost
    surely; no pair is linked unless its full sets say so.
    """
    docs = docs.select("doc_id", "text")
    facts = stored(docs.mapInArrow(_describe, _FEATURES), "near_features")
    classes = facts.filter("content is not null").groupBy("content").agg(F.min("doc_id").alias("class_id"))
    member = facts.select("doc_id", "n_shingles", "content").join(classes, "content", "left")
    member = stored(member.withColumn("class_id", F.coalesce("class_id", "doc_id")).drop("content"), "near_classes")
    # Each row becomes a hundred keys below, so the rows are dealt to all tasks before.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    single = (facts.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
              .repartition(tasks, "doc_id"))

    tables = F.expr("flatten(transform(left, (x, i) -> transform(right, (y, j) -> xxhash64(x, y, i, j))))")
    keys = single.select(F.col("doc_id").alias("id"), F.explode(tables).alias("key"))
    heads = keys.groupBy("key").agg(F.min("id").alias("head"), F.max("id").alias("last")).filter("head < last")
    shared = stored(keys.join(heads.drop("last"), "key"), "near_shared_keys")

    sketches = single.select("doc_id", F.col("n_shingles").alias("n"), "sketch")
    of = lambda x: sketches.select(F.col("doc_id").alias(x), F.col("n").alias(f"n{x}"), F.col("sketch").alias(f"s{x}"))
    likely = _sizes_fit("na", "nb") & (_different_bits("sa", "sb") <= MOST_DIFFERENT_BITS)
    first = (shared.filter("id > head").select(F.col("head").alias("a"), F.col("id").alias("b")).distinct()
             .join(of("a"), "a").join(of("b"), "b").filter(likely).select("a", "b"))
    first = stored(first, "near_pairs")
    links = _confirmed(first, _full_sets(docs, first.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()))
    links = links.unionByName(_links_across(docs, shared, connected_components(links)))
    groups = connected_components(links)

    out = member.join(groups, member.class_id == groups.node, "left")
    component = F.coalesce("component", "class_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))

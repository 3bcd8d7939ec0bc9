"""A keyed store of token ids: raw id files with a minimal perfect hash index beside each.

``<name>.ids`` holds the ids of consecutive documents, as little-endian unsigned integers of
two or four bytes, and nothing else. ``<name>.idx`` maps a document's key to its place in
constant time: the levels of a minimal perfect hash, then per slot a 32-bit fingerprint of
the key, which tells keys apart that the file doesn't hold, and the document's first id and
count. The folder ``files`` lists the finished pairs in key order. Files of tasks that were
lost or repeated aren't listed there and so never read.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm.arrays import mix
from jobsift.llm.tokens import END_ID, piece_encoder

#: A file pair ends at the first document that takes it to this many ids.
FILE_IDS = 16 << 20
_ROOM = 2
_LISTED = "name string, first_key long, last_key long, documents long, ids long, width int"


class KeyIndex(NamedTuple):
    """A minimal perfect hash: keys alone in their cell of a level get that cell's rank."""

    levels: list[np.ndarray]
    fingerprints: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


def _cell(keys: np.ndarray, level: int, cells: int) -> np.ndarray:
    return (mix(keys.view(np.uint64) + np.uint64((level * 2 + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(cells)).astype(np.int64)


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix(~keys.view(np.uint64)) >> np.uint64(32)).astype(np.uint32)


def build_index(keys: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> KeyIndex:
    """Index distinct 64-bit ``keys``. Those that share a cell go on to the next level."""
    levels, left = [], keys
    while len(left):
        cells = _ROOM * len(left)
        at = _cell(left, len(levels), cells)
        alone = np.bincount(at, minlength=cells) == 1
        levels.append(alone)
        left = left[~alone[at]]
    empty = KeyIndex(levels, *(np.zeros(len(keys), dtype=t) for t in (np.uint32, np.int64, np.int64)))
    slot = slots(empty, keys)
    empty.fingerprints[slot], empty.starts[slot], empty.counts[slot] = _fingerprint(keys), starts, counts
    return empty


def slots(index: KeyIndex, keys: np.ndarray) -> np.ndarray:
    """Each key's slot; -1 for some keys that aren't in the index, and a wrong slot for others."""
    out, base = np.full(len(keys), -1, dtype=np.int64), 0
    open_ = np.arange(len(keys))
    for level, alone in enumerate(index.levels):
        at = _cell(keys[open_], level, len(alone))
        hit = alone[at]
        ranks = np.cumsum(alone) - 1 + base
        out[open_[hit]] = ranks[at[hit]]
        open_, base = open_[~hit], base + int(alone.sum())
    return out


def find(index: KeyIndex, keys: np.ndarray) -> np.ndarray:
    """Each key's slot, or -1 where the stored fingerprint says that the key isn't here."""
    slot = slots(index, keys)
    if len(index.fingerprints):
        slot[(slot >= 0) & (index.fingerprints[slot] != _fingerprint(keys))] = -1
    return slot


def _save(index: KeyIndex) -> bytes:
    out = io.BytesIO()
    np.savez(out, sizes=np.array([len(x) for x in index.levels], dtype=np.int64),
             levels=np.packbits(np.concatenate([*index.levels, np.zeros(0, dtype=bool)])),
             fingerprints=index.fingerprints, starts=index.starts, counts=index.counts)
    return out.getvalue()


def _load(data: bytes) -> KeyIndex:
    f = np.load(io.BytesIO(data))
    bits = np.unpackbits(f["levels"], count=int(f["sizes"].sum())).astype(bool)
    return KeyIndex(np.split(bits, np.cumsum(f["sizes"])[:-1]) if len(f["sizes"]) else [],
                    f["fingerprints"], f["starts"], f["counts"])


def _shared(spark: SparkSession, path: str) -> str:
    """``path`` with its file system's name, as Spark itself would read it."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    whole = p.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(p).toString()
    return re.sub("^file:/+", "file:///", whole)


def write_store(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID) -> None:
    """Encode every text, append ``end_id``, and write the ids in ascending order of doc_id.

    A null text counts as empty. The key is doc_id: of rows that repeat one, the least text
    is stored, and rows without one can't be. Other columns of ``docs`` are ignored. ``path``
    must be a folder that all executors reach and that holds no store yet.
    """
    root = _shared(docs.sparkSession, path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(vocabulary)
        width = 2 if encoder.size <= 1 << 16 else 4
        system, folder = pafs.FileSystem.from_uri(root)
        system.create_dir(folder, recursive=True)
        keys, counts, out, name, held, last = [], [], None, "", 0, None

        def listed() -> pa.RecordBatch:
            n = np.array(counts, dtype=np.int64)
            out.close()
            with system.open_output_stream(f"{folder}/{name}.idx") as f:
                f.write(_save(build_index(np.array(keys, dtype=np.int64), np.cumsum(n) - n, n)))
            return pa.RecordBatch.from_pylist(
                [{"name": name, "first_key": keys[0], "last_key": keys[-1], "documents": len(keys), "ids": held,
                  "width": width}], pa.schema([("name", pa.string()), ("first_key", pa.int64()), ("last_key", pa.int64()),
                                               ("documents", pa.int64()), ("ids", pa.int64()), ("width", pa.int32())]))

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                for key, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(part.column("text").to_pylist()),
                                    strict=True):
                    if key == last:
                        continue
                    if out is None:
                        name = uuid.uuid4().hex
                        keys, counts, held, out = [], [], 0, system.open_output_stream(f"{folder}/{name}.ids")
                    ids = np.append(np.frombuffer(ids, dtype="<u4"), np.uint32(end_id))
                    out.write(ids.astype(f"<u{width}").tobytes())
                    keys.append(key)
                    counts.append(len(ids))
                    held, last = held + len(ids), key
                    if held >= FILE_IDS:
                        yield listed()
                        out = None
        if out is not None:
            yield listed()

    keyed = docs.filter("doc_id is not null").select("doc_id", "text")
    files = keyed.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(write, _LISTED)
    files.write.parquet(f"{path}/files")


def read_ids(keys: DataFrame, path: str) -> DataFrame:
    """Look up the ids of each ``doc_id`` in ``keys`` in a store.

    Returns doc_id, start (ids of all documents before it in the store), n_tokens and ids
    (little-endian unsigned 32-bit). Keys that the store doesn't hold, null among them, have
    no row; a repeated key has one each time. Keys are dealt to the files that may hold them,
    so each task opens few files; only the list of files is read by the driver.
    """
    spark = keys.sparkSession
    root = _shared(spark, path)
    listed = sorted(spark.read.schema(_LISTED).parquet(f"{path}/files").collect(), key=lambda r: r.first_key)
    firsts = np.array([r.first_key for r in listed], dtype=np.int64)
    before = np.cumsum([0] + [r.ids for r in listed])
    files = spark.sparkContext.broadcast([(r.name, r.width, int(b)) for r, b in zip(listed, before)])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file = np.searchsorted(firsts, batch.column("doc_id").to_numpy(), side="right") - 1
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(file.astype(np.int32))],
                                             names=["doc_id", "file"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = pafs.FileSystem.from_uri(root)
        opened, index, ids = -1, None, None
        for batch in batches:
            wanted, of = batch.column("doc_id").to_numpy(), batch.column("file").to_numpy()
            for file in np.unique(of).tolist():
                name, width, start = files.value[file]
                if file != opened:
                    with system.open_input_stream(f"{folder}/{name}.idx") as f:
                        index = _load(f.read())
                    ids, opened = system.open_input_file(f"{folder}/{name}.ids"), file
                some = wanted[of == file]
                slot = find(index, some)
                some, slot = some[slot >= 0], slot[slot >= 0]
                for at in range(0, len(some), 1024):
                    s = slot[at:at + 1024]
                    found = [np.frombuffer(ids.read_at(n * width, a * width), dtype=f"<u{width}").astype("<u4").tobytes()
                             for a, n in zip(index.starts[s].tolist(), index.counts[s].tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(some[at:at + 1024]), pa.array(index.starts[s] + start), pa.array(index.counts[s]),
                         pa.array(found, pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])

    placed = (keys.filter("doc_id is not null").select("doc_id").mapInArrow(place, "doc_id long, file int")
              .filter("file >= 0").repartition("file").sortWithinPartitions("file", "doc_id"))
    return placed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def store_report(found: DataFrame) -> DataFrame:
    """Per document its place in the store and a checksum of the ids read back."""
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

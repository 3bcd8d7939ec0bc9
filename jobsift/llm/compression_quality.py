"""A text quality score from compression with two dictionaries.

One zstandard dictionary is built from texts labelled good, one from texts labelled bad. A
text like the good ones compresses better with the first. The difference of the two sizes
over their sum, and how far the text compresses at all (endless repetition gives itself
away there), are calibrated to a probability by logistic regression on other labelled texts.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents of each class that training reads, and the longest such text in
#: characters; together they bound what reaches the driver.
TRAINING_DOCUMENTS = 3000
TRAINING_CHARS = 20_000
DICTIONARY_BYTES = 64 << 10
BLOCK_BYTES = 256
#: Bytes that count as neither good nor bad, so that a few words decide little.
SMOOTHING = 100
THRESHOLD = 0.7
_LEVEL = 3
_DICTIONARY_BLOCKS = 6000


class QualityModel(NamedTuple):
    good: bytes
    bad: bytes
    weights: tuple[float, ...]


@lru_cache(maxsize=2)
def _compressors(good: bytes, bad: bytes) -> tuple[zstandard.ZstdCompressor, ...]:
    plain = {"level": _LEVEL, "write_content_size": False, "write_checksum": False, "write_dict_id": False}
    known = [zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d), **plain) for d in (good, bad)]
    return (*known, zstandard.ZstdCompressor(**plain))


def _blocks(text: str) -> list[bytes]:
    data = text.encode()
    return [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]


def measures(text: str | None, good: bytes, bad: bytes) -> tuple[float, ...]:
    """Numbers that the calibration weighs: one, the normalised difference over the whole
    text, the mean of its worst tenth of blocks, and the compressed share of the text."""
    blocks = _blocks(text or "")
    if not blocks:
        return 1.0, 0.0, 0.0, 0.0
    by_good, by_bad, alone = _compressors(good, bad)
    a = np.array([len(by_good.compress(b)) for b in blocks], dtype=float)
    b = np.array([len(by_bad.compress(b)) for b in blocks], dtype=float)
    worst = np.sort((a - b) / (a + b))[-max(1, len(blocks) // 10):].mean()
    size = sum(map(len, blocks))
    return 1.0, float((a - b).sum() / ((a + b).sum() + SMOOTHING)), float(worst * size / (size + SMOOTHING)), float(np.log(len(alone.compress(text.encode())) / (size + 30)))


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 30, ridge: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - ridge * w
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        w = w + np.linalg.solve(curve, slope)
    return w


def fit(texts: list[str], good: list[bool], seed: int = 7) -> QualityModel:
    """Build the dictionaries from half of the texts and calibrate on the other half.

    Without both classes in either half there is nothing to tell apart, and the model gives
    every text the share of good labels.
    """
    order = list(range(len(texts)))
    random.Random(seed).shuffle(order)
    half = [order[0::2], order[1::2]]
    share = (sum(good) + 1) / (len(good) + 2)
    flat = QualityModel(b"", b"", (float(np.log(share / (1 - share))), 0.0, 0.0, 0.0))
    if any(len({good[i] for i in h}) < 2 for h in half):
        return flat
    dictionaries = []
    for label in (True, False):
        blocks = [b for i in half[0] if good[i] == label for b in _blocks(texts[i])]
        random.Random(seed).shuffle(blocks)
        try:
            dictionaries.append(zstandard.train_dictionary(DICTIONARY_BYTES, blocks[:4 * _DICTIONARY_BLOCKS]).as_bytes())
        except zstandard.ZstdError:  # too few blocks to choose from: they serve as they are
            dictionaries.append(b"".join(blocks)[-DICTIONARY_BYTES:])
    x = np.array([measures(texts[i], *dictionaries) for i in half[1]])
    y = np.array([good[i] for i in half[1]], dtype=float)
    return QualityModel(*dictionaries, tuple(_logistic(x, y).tolist()))


def train(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Fit on up to ``documents`` labelled rows of each class, picked by a hash of their ids.

    ``labels`` has doc_id and quality (1 good, 0 bad; null is skipped). Texts longer than
    TRAINING_CHARS, null and empty ones aren't used for training.
    """
    chosen = [labels.filter(F.col("quality") == q).select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents) for q in (0, 1)]
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
            .filter(F.length("text").between(1, TRAINING_CHARS)).orderBy("doc_id", "text").collect())
    return fit([r.text for r in rows], [r.quality == 1 for r in rows])


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that a text is good, and ``predicted``.

    Every row is scored by its text alone. An empty or null text has nothing to compress and
    gets the calibration's constant. Columns named score or predicted are replaced.
    """
    def probability(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.array(model.weights)
        for batch in batches:
            x = np.array([measures(t, model.good, model.bad) for t in batch.column("text").to_pylist()])
            p = 1 / (1 + np.exp(-np.clip(x.reshape(-1, len(weights)) @ weights, -30, 30)))
            kept = [batch.column(n) for n in batch.schema.names]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(p)], names=[*batch.schema.names, "score"])

    docs = docs.drop("score", "predicted")
    scored = docs.mapInArrow(probability, docs.limit(0).selectExpr("*", "0D as score").schema)
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))

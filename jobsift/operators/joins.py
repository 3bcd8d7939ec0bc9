"""Join helpers: broadcasts behind a size check, with a chunked path beyond it."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 200_000


class TooLargeToBroadcast(ValueError):
    pass


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` after counting it; raises when it has more than ``max_rows`` rows."""
    n = df.count()
    if n > max_rows:
        raise TooLargeToBroadcast(f"{n} rows exceed the broadcast limit of {max_rows}")
    return F.broadcast(df)


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when a count shows at most ``max_rows`` rows; otherwise
    ``df`` unchanged, so the join shuffles both sides (and AQE may still re-plan it)."""
    return F.broadcast(df) if df.count() <= max_rows else df


def pair_all(big: DataFrame, small: DataFrame, key: str,
             max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
             score: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Every (big row, small row) pair, streaming ``big`` past a broadcast ``small``.

    ``small`` is counted first. Up to ``max_rows`` rows it is broadcast whole; beyond that
    it is cut into hash chunks of at most about ``max_rows`` rows and each chunk is
    broadcast in turn, so no executor holds more than one chunk. ``score`` (applied per
    chunk) lets the caller project the pair columns down before anything is shuffled.
    """
    n = small.count()
    score = score or (lambda d: d)
    if n <= max_rows:
        return score(big.crossJoin(F.broadcast(small)))
    chunks = math.ceil(2 * n / max_rows)
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(chunks))
    parts = [score(big.crossJoin(F.broadcast(small.filter(bucket == i)))) for i in range(chunks)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

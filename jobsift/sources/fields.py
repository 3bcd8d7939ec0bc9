"""The fields that providers' files really have, for writing and checking adapters."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def feed_fields(files: DataFrame) -> DataFrame:
    """Per provider, path and JSON type: how many values and files have it, and when.

    A path starts with ``$``; a member adds ``.`` and its key, a list element ``[]``. Bodies
    that aren't wholly one valid JSON value give nothing, nor do those nested so deeply
    (thousands of levels) that Python's parser gives up. Each file is counted by itself in its
    task, so only one row per file and path is shuffled. Of a key repeated within one object,
    the last value counts.
    """
    def not_json(name: str) -> None:
        raise ValueError(f"{name} is not JSON")

    def fields_of(body: str | None) -> Counter:
        found = Counter()
        try:
            todo = [("$", json.loads(body or "", parse_constant=not_json, parse_int=float))]
        except (ValueError, RecursionError):
            return found
        while todo:
            path, value = todo.pop()
            if isinstance(value, dict):
                kind = "object"
                todo.extend((f"{path}.{k}", v) for k, v in value.items())
            elif isinstance(value, list):
                kind = "array"
                todo.extend((f"{path}[]", v) for v in value)
            else:
                kind = {str: "string", bool: "boolean", float: "number"}.get(type(value), "null")
            found[path.encode("utf-8", "replace").decode(), kind] += 1
        return found

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, body in enumerate(batch.column("body")):
                found = fields_of(body.as_py())
                if found:
                    at = pa.array([row] * len(found), pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("provider").take(at), batch.column("collected_at").take(at),
                         pa.array([p for p, _ in found], pa.string()), pa.array([k for _, k in found], pa.string()),
                         pa.array(list(found.values()), pa.int64())],
                        names=["provider", "collected_at", "path", "type", "n"])

    kinds = files.select("provider", "collected_at").limit(0).selectExpr("*", "'' as path", "'' as type", "0L as n").schema
    return (files.select("provider", "collected_at", "body").mapInArrow(count, kinds)
            .groupBy("provider", "path", "type")
            .agg(F.sum("n").alias("n_values"), F.count(F.lit(1)).alias("n_files"),
                 F.min("collected_at").alias("first_seen"), F.max("collected_at").alias("last_seen")))

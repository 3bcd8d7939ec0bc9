"""Stored layers with atomic visibility and no deletes.

A layer is a folder of runs: each write goes to a new ``run=<run id>`` subfolder, and a
run becomes visible once its commit marker (under ``<layer>.commits``) exists. "Overwrite" layers are
read as their latest committed run; "append" layers as the union of committed runs.
Nothing is ever removed, so a reader never sees a half-replaced layer and an old run
can be restored by reading it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.session import new_run_id, run_folder, shared_root


def layer_root(spark: SparkSession, name: str) -> str:
    """The folder of the layer called ``name`` in the session's shared folder."""
    return f"{shared_root(spark)}/jobsift/layers/{name}"


def write_apart(df: DataFrame, name: str) -> None:
    """Write what a job leaves out of its result as a new run of the layer called ``name``."""
    write_run(df, layer_root(df.sparkSession, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared root and read it back, so that losing an
    executor costs no earlier work and plans stay short."""
    path = run_folder(df.sparkSession, "steps", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mark_committed(spark: SparkSession, root: str, **parts: str) -> None:
    """Record that the folder identified by ``parts`` under ``root`` is complete. The
    marker is a one-row dataset under ``{root}.commits``, written after the data."""
    path = "/".join([f"{root.rstrip('/')}.commits", *[f"{k}={v}" for k, v in parts.items()]])
    spark.createDataFrame([(1,)], "committed int").write.mode("errorifexists").parquet(path)


def committed(spark: SparkSession, root: str) -> list[dict]:
    """Partition values of every commit marker of ``root`` (small: one row per write)."""
    try:
        rows = spark.read.parquet(f"{root.rstrip('/')}.commits").drop("committed").distinct().collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return []
        raise
    return [{k: str(v) for k, v in r.asDict().items()} for r in rows]


def write_run(df: DataFrame, root: str, fmt: str = "parquet", partition_by: list[str] | None = None,
              options: dict[str, str] | None = None, run_id: str | None = None) -> str:
    """Write ``df`` as a new run of the layer at ``root``, then mark it committed;
    returns the run folder."""
    run = run_id or new_run_id()
    path = f"{root.rstrip('/')}/run={run}"
    w = df.write.mode("errorifexists").format(fmt)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    mark_committed(df.sparkSession, root, run=run)
    return path


def committed_runs(spark: SparkSession, root: str) -> list[str]:
    """Committed run ids of the layer at ``root``, oldest first."""
    return sorted(r["run"] for r in committed(spark, root))


def read_latest(spark: SparkSession, root: str, fmt: str = "parquet", schema=None,
                options: dict[str, str] | None = None) -> DataFrame:
    """The layer's latest committed run."""
    runs = committed_runs(spark, root)
    if not runs:
        raise FileNotFoundError(f"no committed run under {root}")
    r = spark.read.format(fmt)
    if schema is not None:
        r = r.schema(schema)
    for k, v in (options or {}).items():
        r = r.option(k, v)
    return r.load(f"{root.rstrip('/')}/run={runs[-1]}")


def read_all(spark: SparkSession, root: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Every committed run of an append layer, with the run id as column ``run``."""
    runs = committed_runs(spark, root)
    if not runs:
        raise FileNotFoundError(f"no committed run under {root}")
    r = spark.read.format(fmt).option("basePath", root)
    if schema is not None:
        r = r.schema(schema)
    df = r.load([f"{root.rstrip('/')}/run={x}" for x in runs])
    if "run" not in df.columns:
        df = df.withColumn("run", F.lit(None).cast("string"))
    return df

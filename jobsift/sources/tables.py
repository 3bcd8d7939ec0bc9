"""Stored tables: one Parquet dataset per table name inside a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = True) -> DataFrame:
    """Read table ``name`` from ``data_dir`` (``{data_dir}/{name}.parquet``).

    A table stored as fewer scan splits than the cluster has cores (a single small file or
    row group) is spread round-robin over that many partitions, so the per-row work after
    the scan uses every core. Large tables already have enough splits and are left as read.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
    return df

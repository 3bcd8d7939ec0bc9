"""Order-dependent numbering without funnelling a group through one task.

``with_position`` gives each row its 0-based position within its group under a total
order. Rows are range-partitioned on (group, order), so even a group holding most of
the table is spread over many tasks; a small table of per-partition counts then turns
partition-local indices into global positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.operators.joins import broadcast_if_small

_LOCAL_BITS = 33


def with_position(df: DataFrame, order_by: Sequence[Column | str], partition_by: Sequence[str] = (),
                  name: str = "position", num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the row's 0-based position within ``partition_by`` under ``order_by``.

    ``order_by`` must be a total order (end it with a unique column) so that recomputing a
    lost partition gives the same numbers.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in partition_by] + [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = (ranged.withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS))
              .withColumn("_li", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    # Both the counts and the numbered rows must come from one range exchange: two
    # exchanges (for instance after different column pruning) may sample different
    # bounds. Persisting pins one; a lost block is recomputed through the same exchange.
    ranged = ranged.persist(StorageLevel.MEMORY_AND_DISK)
    group = list(partition_by)
    counts = ranged.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_cnt"), F.min("_li").alias("_first"))
    w = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    offsets = offsets.select("_pid", *group, "_before", "_first")
    # Without groups there is one offset row per partition; with groups, about one per
    # group plus one per partition, which grows with the data and is counted first.
    offsets = F.broadcast(offsets) if not group else broadcast_if_small(offsets)
    out = ranged.join(offsets, ["_pid", *group])
    return (out.withColumn(name, (F.col("_before") + F.col("_li") - F.col("_first")).cast("bigint"))
            .drop("_mid", "_pid", "_li", "_before", "_first"))


def with_running_total(df: DataFrame, order_by: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows before this one in ``order_by``.

    ``order_by`` must be a total order. Each range of rows is summed in its own task; only one
    sum per range is ordered in a single task.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_by).withColumn("_range", F.spark_partition_id()).persist(StorageLevel.MEMORY_AND_DISK)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("_range").agg(F.sum(value).alias("_sum"))
    sums = sums.select("_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_earlier"))
    inside = Window.partitionBy("_range").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.withColumn(name, F.coalesce(F.sum(value).over(inside), F.lit(0))).join(F.broadcast(sums), "_range")
            .withColumn(name, F.col(name) + F.col("_earlier")).drop("_range", "_earlier"))


def with_file_position(df: DataFrame, file_order: Sequence[str] = ("collected_at", "file_id"),
                       file_key: str = "file_id", within: str = "pos", name: str = "position") -> DataFrame:
    """Add ``name``: the row's 0-based position over all rows ordered by file, then by
    ``within`` inside the file.

    A file's records come from one payload, so numbering inside a file is a window over a
    group no larger than that payload; files are then offset by the running count of the
    files before them. The windowed rows are persisted so that the per-file counts and the
    numbered rows come from one computation of ``df``; they are already partitioned by
    ``file_key``, so the join back moves only the per-file offsets (one row per file).
    """
    w = Window.partitionBy(file_key).orderBy(within)
    local = df.withColumn("_li", F.row_number().over(w) - 1).persist(StorageLevel.MEMORY_AND_DISK)
    counts = local.groupBy(file_key, *[c for c in file_order if c != file_key]).agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = with_running_total(counts, file_order, "_cnt", "_before").select(file_key, "_before")
    out = local.join(offsets, file_key)
    return out.withColumn(name, (F.col("_before") + F.col("_li")).cast("bigint")).drop("_li", "_before")

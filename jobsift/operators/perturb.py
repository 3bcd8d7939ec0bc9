"""Reproducible corruption of a labelled table: flipped labels, copies, blanked cells.

Every random choice is ``hash01(seed, salt, key)``, so a rerun, a retried task or a
different partitioning makes the same choices.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.functions.random import hash01
from jobsift.operators.ordering import with_position

DEFAULT_MISSING_RATES = {"salary": 0.35, "deadline": 0.25, "location": 0.10}


def inject_label_noise(df: DataFrame, rate: float = 0.18, seed: int = 42, label: str = "is_opportunity",
                       key: str = "id") -> DataFrame:
    """Flip 0/1 labels where a seeded uniform number from (seed, id) is below ``rate``."""
    flipped = hash01(seed, "label", F.col(key)) < rate
    return (df.withColumn("flipped", flipped)
            .withColumn("noisy_label", F.when(flipped, 1 - F.col(label)).otherwise(F.col(label)).cast("int")))


def inject_missing(df: DataFrame, rates: dict[str, float] | None = None, seed: int = 42,
                   key: str = "id") -> DataFrame:
    """Blank each cell of the given columns independently at its column's rate."""
    rates = rates or DEFAULT_MISSING_RATES
    for col, rate in rates.items():
        df = df.withColumn(col, F.when(hash01(seed, col, F.col(key)) < rate, F.lit("")).otherwise(F.col(col)))
    return df


def inject_duplicates(df: DataFrame, rate: float = 0.50, seed: int = 42, key: str = "id",
                      edit_share: float = 0.6) -> DataFrame:
    """Append ``floor(n * rate)`` copies of seeded rows (drawn with replacement).

    Copy ``j`` takes the row at position ``floor(hash01(seed, 'pick', j) * n)`` in id
    order. With probability ``edit_share`` it is lightly edited: 'Junior' becomes 'Jr.'
    in the title, the description is padded with spaces and, half the time, the location
    is upper-cased. Copies get the id ``'{source id}~copy{j}'`` and ``copy_of`` = source id.
    """
    spark = df.sparkSession
    n = df.count()
    m = math.floor(n * rate)
    indexed = with_position(df, [key], name="_idx")
    picks = spark.range(m).select(F.col("id").alias("_j"))
    picks = picks.withColumn("_idx", F.floor(hash01(seed, "pick", F.col("_j")) * F.lit(n)).cast("bigint"))
    copies = picks.join(indexed, "_idx")
    edited = hash01(seed, "edit", F.col("_j")) < edit_share
    upper = edited & (hash01(seed, "upper", F.col("_j")) < 0.5)
    copies = (copies
              .withColumn("copy_of", F.col(key))
              .withColumn(key, F.concat(F.col(key), F.lit("~copy"), F.col("_j").cast("string")))
              .withColumn("title", F.when(edited, F.replace(F.col("title"), F.lit("Junior"), F.lit("Jr."))).otherwise(F.col("title")))
              .withColumn("description", F.when(edited, F.concat(F.lit("  "), F.col("description"), F.lit("  ")))
                          .otherwise(F.col("description")))
              .withColumn("location", F.when(upper, F.upper(F.col("location"))).otherwise(F.col("location")))
              .drop("_j", "_idx"))
    originals = df.withColumn("copy_of", F.lit(None).cast("string"))
    return originals.unionByName(copies.select(*originals.columns))

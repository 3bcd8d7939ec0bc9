from pyspark.sql import Window
from pyspark.sql import functions as F

from jobsift.operators.ordering import with_position


def test_positions_equal_row_number(spark):
    df = spark.range(5000).select((F.col("id") % 3).alias("g"), (F.rand(7) * 1000).cast("int").alias("v"), "id")
    got = with_position(df.repartition(9), [F.desc("v"), "id"], ["g"], name="p", num_partitions=6)
    w = Window.partitionBy("g").orderBy(F.desc("v"), "id")
    want = df.withColumn("p", F.row_number().over(w) - 1)
    a = sorted((r.id, r.p) for r in got.collect())
    b = sorted((r.id, r.p) for r in want.collect())
    assert a == b


def test_positions_without_groups(spark):
    df = spark.range(1000).select(((F.col("id") * 7919) % 1000).alias("k"))
    got = sorted(r.position for r in with_position(df.repartition(5), ["k"]).collect())
    assert got == list(range(1000))


def test_collected_feeds_are_numbered_in_file_order(spark, data_dir):
    from jobsift.plans.collect import union_feeds

    files = spark.read.parquet(f"{data_dir}/feed_files.parquet").select("file_id", "collected_at")
    rows = union_feeds(spark, data_dir).join(files, "file_id").select("seq", "collected_at", "file_id", "pos").collect()
    in_order = sorted(rows, key=lambda r: (r.collected_at, r.file_id, r.pos))
    assert rows and [r.seq for r in in_order] == list(range(len(rows)))

"""Collection jobs over landed provider files (``feed_files``): read, flatten, normalise,
filter and number posts into the structured layer, and describe the run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions.text import is_blank
from jobsift.operators import geo
from jobsift.operators.normalise import STRUCTURED_COLUMNS, map_fields, normalise_posts, unify_salary
from jobsift.operators.ordering import with_file_position
from jobsift.sources import feeds
from jobsift.sources.layers import write_apart
from jobsift.sources.tables import read_table


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_files")


def collect_posts_from(files: DataFrame, keyword: str = "", include_remote: bool = True,
                       adapters: feeds.Adapters | None = None) -> DataFrame:
    """Structured posts from landed files: flatten per provider, map fields, drop untitled
    posts, keep reachable and keyword-matching ones, then backfill blank ids with
    ``{source}_{i:04d}``, ``i`` counting kept rows in (collected_at, file_id, pos) order."""
    posts = map_fields(feeds.provider_fields(files, adapters))
    posts = geo.filter_titled(posts)
    posts = posts.filter(geo.reachable("location", "description", include_remote))
    posts = geo.filter_keyword(posts, keyword)
    numbered = with_file_position(posts, name="_i")
    generated = F.concat(F.col("source"), F.lit("_"), F.format_string("%04d", F.col("_i")))
    numbered = numbered.withColumn("id", F.when(is_blank("id"), generated).otherwise(F.col("id")))
    return numbered.select("file_id", "pos", *STRUCTURED_COLUMNS)


def collection_summary_from(files: DataFrame, kept: DataFrame | None = None) -> DataFrame:
    """Per provider: native records, kept posts, and kept posts that are remote, state a
    salary, or carry a currency; providers without records give zeros."""
    kept = kept if kept is not None else collect_posts_from(files)
    native = feeds.provider_fields(files).groupBy("provider").agg(F.count(F.lit(1)).alias("n_native"))
    prov = files.select("file_id", "provider")
    kept_counts = (kept.join(prov, "file_id").groupBy("provider").agg(
        F.count(F.lit(1)).alias("n_kept"), F.count_if(F.col("is_remote") == 1).alias("n_remote"),
        F.count_if(~is_blank("salary")).alias("n_salary"), F.count_if(F.col("currency") != "").alias("n_currency")))
    providers = files.select("provider").distinct()
    out = providers.join(native, "provider", "left").join(kept_counts, "provider", "left")
    return out.select("provider", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                    for c in ("n_native", "n_kept", "n_remote", "n_salary", "n_currency")])


def feed_dir_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per native record of the landed files; unreadable files are listed apart."""
    files = _files(spark, data_dir)
    write_apart(feeds.unreadable_files(files), "unreadable_files")
    return feeds.records_as_json(feeds.read_feed_records(files, ["file_id"]))


def json_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record of users' exports; unreadable exports are listed apart."""
    files = _files(spark, data_dir)
    write_apart(feeds.unreadable_files(files), "unreadable_exports")
    return feeds.records_as_json(feeds.read_export_records(files, ["file_id"]))


def remotive_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.flatten_remotive(_files(spark, data_dir))


def remoteok_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.flatten_remoteok(_files(spark, data_dir))


def greenhouse_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.flatten_greenhouse(_files(spark, data_dir))


def lever_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.flatten_lever(_files(spark, data_dir))


def nested_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.flatten_nested(_files(spark, data_dir))


def fallback_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.source_fallback(_files(spark, data_dir))


UNION_COLUMNS = ["seq", "provider", "file_id", "pos", "id", "title", "company", "location", "description", "url"]


def union_feeds_from(files: DataFrame) -> DataFrame:
    """All providers' flattened posts by column name, numbered in (collected_at, file_id, pos) order."""
    parts = [(p, f(files)) for p, f in (("remotive", feeds.flatten_remotive), ("remoteok", feeds.flatten_remoteok),
                                        ("greenhouse", feeds.flatten_greenhouse), ("lever", feeds.flatten_lever),
                                        ("nested", feeds.flatten_nested))]
    out = None
    for p, df in parts:
        df = df.withColumn("provider", F.lit(p))
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    out = out.join(files.select("file_id", "collected_at"), "file_id")
    numbered = with_file_position(out, name="seq")
    return numbered.select(*[F.col(c) if c in numbered.columns else F.lit(None).cast("string").alias(c)
                             for c in UNION_COLUMNS])


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_feeds_from(_files(spark, data_dir))


def normalised_records(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = feeds.read_feed_records(_files(spark, data_dir), ["file_id", "provider"])
    return normalise_posts(recs).drop("provider")


def unified_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = feeds.read_feed_records(_files(spark, data_dir), ["file_id"])
    return unify_salary(recs).select("file_id", "pos", "salary")


def collection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return collection_summary_from(_files(spark, data_dir))

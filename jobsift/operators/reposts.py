"""One complete record per job, gathered from all posts that advertise it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions.text import is_blank, strip
from jobsift.operators.clean import content_key_of, key_digest
from jobsift.operators.components import connected_components

MERGED_COLUMNS = ["id", "title", "company", "location", "salary", "deadline", "description", "source_post_date", "url"]


def _identities() -> Column:
    """What a post can share with another of the same job; a blank part identifies nothing."""
    def key(kind: str, applies: Column, *parts: Column) -> Column:
        return F.when(applies, key_digest(F.to_json(F.struct(F.lit(kind).alias("kind"), *[p.alias(f"p{i}") for i, p in enumerate(parts)]))))

    described = ~(is_blank("title") | is_blank("company") | is_blank("description"))
    return F.array_compact(F.array(key("id", ~is_blank("id"), F.col("source"), strip("id")),
                                   key("url", ~is_blank("url"), strip("url")),
                                   key("content", described, content_key_of())))


def job_of_post(posts: DataFrame) -> DataFrame:
    """``seq, job_seq``: the lowest ``seq`` among all posts of the same job.

    Two posts are the same job if they share source and id, url, or content key, and so are
    posts that a chain of such pairs joins. Each post is linked only with the first post of
    each identity, so a job of n posts has at most 3n links.
    """
    shared = posts.select("seq", F.explode(_identities()).alias("key"))
    first = shared.groupBy("key").agg(F.min("seq").alias("b"))
    links = shared.join(first, "key").filter("seq > b").select(F.col("seq").alias("a"), "b")
    jobs = connected_components(links)
    return (posts.select("seq").join(jobs, F.col("seq") == F.col("node"), "left")
            .select("seq", F.coalesce("component", "seq").alias("job_seq")))


def merge_reposts(posts: DataFrame) -> DataFrame:
    """One row per job: each column's first non-blank value in ``seq`` order (null if there is
    none), the number of copies, and when the first and last were collected."""
    def first_filled(c: str) -> Column:
        return F.min(F.when(~is_blank(c), F.struct("seq", F.col(c).alias("value"))))["value"].alias(c)

    return posts.join(job_of_post(posts), "seq").groupBy("job_seq").agg(
        *[first_filled(c) for c in MERGED_COLUMNS], F.count(F.lit(1)).alias("copies"),
        F.min("collected_at").alias("first_collected"), F.max("collected_at").alias("last_collected"))

"""Cleaning: content keys, first-of-key dedup, location cleaning, missing-value flags,
deadline typing, and the trusted-layer pipeline with its run summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions import vocab
from jobsift.functions.dates import parse_deadline
from jobsift.functions.numbers import plain_number
from jobsift.functions.text import is_blank, norm, strip, title_runs

POST_COLUMNS = ["seq", "id", "title", "company", "location", "salary", "deadline", "description",
                "source_post_date", "source", "url"]
CLEAN_ADDED = ["content_key", "location_clean", "has_salary", "salary_num", "has_deadline",
               "deadline_parsed", "deadline_unparseable"]


def content_key_of(title: Column | str = "title", company: Column | str = "company",
                   description: Column | str = "description") -> Column:
    """``norm(title)`` with 'jr.' as 'junior', ``norm(company)``, ``norm(description)``, joined by '|'."""
    return F.concat_ws("|", F.replace(norm(title), F.lit("jr."), F.lit("junior")), norm(company),
                       norm(description))


def key_digest(key: Column) -> Column:
    """A 32-byte SHA-256 digest of a key: a compact, collision-safe grouping column."""
    return F.unhex(F.sha2(key, 256))


def clean_location_of(location: Column | str) -> Column:
    """'Unknown' when blank, an alias from the short list, else the title-cased normalised text."""
    n = norm(location)
    aliases = F.create_map(*[F.lit(x) for pair in vocab.LOCATION_ALIASES for x in pair])
    return (F.when(n == "", F.lit("Unknown"))
            .otherwise(F.coalesce(F.try_element_at(aliases, n), title_runs(n))))


def add_content_key(df: DataFrame, out: str = "content_key") -> DataFrame:
    return df.withColumn(out, content_key_of())


def dedup_first(df: DataFrame, key: str = "content_key", order_by: str = "seq") -> DataFrame:
    """Keep, for each ``key``, the whole row with the lowest ``order_by``; fields are not merged.

    This is an aggregate, not a window: each map task already keeps only its first row per
    key before the shuffle, so a key repeated across a third of the table still moves one
    row per task.
    """
    others = [c for c in df.columns if c not in (order_by,)]
    best = F.min(F.struct(F.col(order_by), *[F.col(c) for c in others])).alias("_best")
    return (df.groupBy(key_digest(F.col(key)).alias("_digest")).agg(best)
            .select(*[F.col("_best")[c].alias(c) for c in df.columns]))


def flag_missing(df: DataFrame) -> DataFrame:
    """Add ``has_salary``, ``has_deadline`` (0/1) and ``salary_num`` (plain numbers only)."""
    return (df.withColumn("has_salary", (~is_blank("salary")).cast("int"))
            .withColumn("salary_num", plain_number("salary"))
            .withColumn("has_deadline", (~is_blank("deadline")).cast("int")))


def parse_deadlines(df: DataFrame) -> DataFrame:
    """Add ``deadline_parsed`` and ``deadline_unparseable`` (non-blank text that did not parse)."""
    parsed = parse_deadline("deadline")
    return (df.withColumn("deadline_parsed", parsed)
            .withColumn("deadline_unparseable",
                        ((~is_blank("deadline")) & F.col("deadline_parsed").isNull()).cast("int")))


def clean_location(df: DataFrame, col: str = "location", out: str = "location_clean") -> DataFrame:
    return df.withColumn(out, clean_location_of(col))


def clean_posts(posts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The trusted layer: keep the first post of each content key, then add the cleaned
    location, salary and deadline columns. One shuffle (the dedup aggregate)."""
    cols = columns or [c for c in POST_COLUMNS if c in posts.columns]
    keyed = add_content_key(posts.select(*cols))
    kept = dedup_first(keyed)
    return parse_deadlines(flag_missing(clean_location(kept))).select(*cols, *CLEAN_ADDED)


def duplicate_clusters(posts: DataFrame) -> DataFrame:
    """Per content key held by two or more posts: the number of copies, of distinct sources,
    the first post (lowest ``seq``), the first and last collection times and the days
    between them.

    Every buffer is fixed-width, so the aggregate combines copies in each task before the
    shuffle; a key holding a third of the table still moves one row per task.
    """
    keyed = add_content_key(posts.select("seq", "title", "company", "description", "source", "collected_at"))
    clusters = keyed.groupBy("content_key").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.count_distinct("source").alias("n_sources"),
        F.min("seq").alias("first_seq"),
        F.min("collected_at").alias("first_collected"),
        F.max("collected_at").alias("last_collected"))
    spread = F.datediff(F.to_date("last_collected"), F.to_date("first_collected"))
    return (clusters.filter(F.col("n_copies") > 1)
            .withColumn("spread_days", spread)
            .select("content_key", "n_copies", "n_sources", "first_seq", "first_collected",
                    "last_collected", "spread_days"))


def cleaning_summary(posts: DataFrame, cleaned: DataFrame | None = None) -> DataFrame:
    """One row of counts describing a cleaning run over ``posts``."""
    cleaned = cleaned if cleaned is not None else clean_posts(posts)
    raw_tuple = F.to_json(F.struct("title", "company", "location", "description"))
    loc = strip("location")
    before = posts.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_distinct(key_digest(raw_tuple)).alias("_distinct_raw"),
        F.count_distinct(F.when(loc != "", loc)).alias("locations_before"))
    after = cleaned.agg(
        F.count(F.lit(1)).alias("rows_out"),
        F.count_distinct("location_clean").alias("locations_after"),
        F.coalesce(F.sum("has_salary"), F.lit(0)).cast("bigint").alias("n_has_salary"),
        F.coalesce(F.sum("has_deadline"), F.lit(0)).cast("bigint").alias("n_has_deadline"),
        F.coalesce(F.sum("deadline_unparseable"), F.lit(0)).cast("bigint").alias("n_deadline_unparseable"))
    both = before.crossJoin(after)
    return both.select(
        "rows_in", "rows_out",
        (F.col("rows_in") - F.col("_distinct_raw")).alias("n_exact"),
        (F.col("rows_in") - F.col("rows_out")).alias("n_removed"),
        "locations_before", "locations_after", "n_has_salary", "n_has_deadline",
        "n_deadline_unparseable")

"""Quality jobs over the imported ``postings`` table (and the labelled set's profile)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.operators import quality
from jobsift.plans import posts
from jobsift.sources.tables import read_table


def _postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "postings")


def completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.completeness_rates(_postings(spark, data_dir))


def validity(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validity_rates(_postings(spark, data_dir))


def uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.uniqueness(_postings(spark, data_dir))


def approx_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_uniqueness(_postings(spark, data_dir))


def consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.consistency(_postings(spark, data_dir))


def freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.freshness(_postings(spark, data_dir))


def scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.scorecard(_postings(spark, data_dir)).select(*quality.SCORE_COLUMNS)


def issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.issues(quality.scorecard(_postings(spark, data_dir)))


def by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    card = quality.scorecard(_postings(spark, data_dir), by=["source"])
    return card.select("source", "rows", *quality.SCORE_COLUMNS)


def regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.region_representation(_postings(spark, data_dir))


def labelled_problem_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.problem_profile(read_table(spark, data_dir, "labelled_posts"))


# Reference SQL (DuckDB dialect, tables as views by name) stating what some scores return.
UNIQUENESS_SQL = f"""
SELECT count(*) AS rows, count(DISTINCT content_key) AS distinct_keys,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE round(count(DISTINCT content_key) / count(*), 3) END AS uniqueness
FROM ({posts.CONTENT_KEY_SQL})
"""

COMPLETENESS_SQL = f"""
WITH f AS (
    SELECT * FROM (SELECT
        sum(CASE WHEN {posts.strip_sql('title')} <> '' THEN 1 ELSE 0 END) AS title,
        sum(CASE WHEN {posts.strip_sql('company')} <> '' THEN 1 ELSE 0 END) AS company,
        sum(CASE WHEN {posts.strip_sql('location')} <> '' THEN 1 ELSE 0 END) AS location,
        sum(CASE WHEN {posts.strip_sql('salary')} <> '' THEN 1 ELSE 0 END) AS salary,
        sum(CASE WHEN {posts.strip_sql('deadline')} <> '' THEN 1 ELSE 0 END) AS deadline,
        sum(CASE WHEN {posts.strip_sql('description')} <> '' THEN 1 ELSE 0 END) AS description,
        count(*) AS n FROM postings)
    UNPIVOT (filled FOR column_name IN (title, company, location, salary, deadline, description))
)
SELECT column_name, coalesce(filled, 0)::BIGINT AS filled,
       CASE WHEN n = 0 THEN 0.0 ELSE round(filled / n, 3) END AS rate FROM f
UNION ALL
SELECT 'overall', coalesce(sum(filled), 0)::BIGINT,
       CASE WHEN max(n) = 0 THEN 0.0 ELSE round(sum(filled) / (6 * max(n)), 3) END FROM f
"""

CONSISTENCY_SQL = f"""
SELECT count(DISTINCT s) AS spellings, count(DISTINCT location_canonical) AS canon,
       CASE WHEN count(DISTINCT s) = 0 THEN 1.0
            ELSE round(count(DISTINCT location_canonical) / count(DISTINCT s), 3) END AS consistency
FROM (SELECT seq, {posts.strip_sql('location')} AS s FROM postings) JOIN ({posts.CANONICAL_LOCATION_SQL}) USING (seq)
WHERE s <> ''
"""

REGIONS_SQL = f"""
SELECT region, count(*) AS n_posts, round(count(*) / sum(count(*)) OVER (), 4) AS share
FROM ({posts.REGION_TAGS_SQL}) GROUP BY region
"""

"""Ranking jobs: which current trusted posts fit each candidate best, and why."""

from __future__ import annotations

from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions.text import join_text
from jobsift.operators import classify, clean, profiles, rank
from jobsift.operators.geo import remote_flag
from jobsift.sources.tables import read_table

AS_OF = date(2026, 8, 8)
TOP_COLUMNS = ["profile_id", "rank", "seq", "id", "fit_score", "why", "title", "company",
               "location_clean", "is_remote", "salary", "url", "opportunity_status",
               "status_uncertainty", "status_why"]

EXPLANATION_COLUMNS = ["profile_id", "rank", "seq", "fit_score", "skills_score", "role_score", "location_score",
                       "level_score", "salary_score", "recency_score", "why"]


def valid_profiles(raw: DataFrame) -> DataFrame:
    """Normalised candidates that pass validation."""
    return profiles.with_validation(raw).filter("valid").drop("valid", "errors")


def classified_trusted(postings: DataFrame, as_of: date = AS_OF) -> DataFrame:
    return classify.classify_posts(clean.clean_posts(postings), as_of)


def top_matches_from(postings: DataFrame, candidates: DataFrame, k: int = 10,
                     as_of: date = AS_OF, columns: list[str] = TOP_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """(matches, excluded): ``columns`` of the best ``k`` eligible posts per valid candidate,
    and the trusted posts left out as ``not_current``."""
    trusted = classified_trusted(postings, as_of)
    eligible, excluded = classify.split_eligible(trusted)
    # The eligible posts feed the scoring, the reasons and the output columns; the best pairs
    # (profiles x k rows) feed the last two. Each is computed once.
    eligible = eligible.persist(StorageLevel.MEMORY_AND_DISK)
    cands = valid_profiles(candidates)
    top = rank.top_k_pairs(eligible, cands, k, as_of).persist(StorageLevel.MEMORY_AND_DISK)
    why = rank.explain_pairs(top, eligible, cands, as_of).drop("fit_score")
    details = eligible.join(top, "seq")
    out = (details.join(why, ["profile_id", "seq"])
           .withColumn("is_remote", remote_flag(join_text("location", "description", "title")))
           .withColumn("rank", F.col("rank").cast("int"))
           .select(*columns))
    return out, excluded


def top_matches(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each valid candidate, the ``k`` current trusted posts that fit best, with reasons."""
    out, _ = top_matches_from(read_table(spark, data_dir, "postings"),
                              read_table(spark, data_dir, "candidates"), k)
    return out


def rank_explanations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The rows of ``top_matches`` with the score of every ranking signal, to audit a ranking."""
    out, _ = top_matches_from(read_table(spark, data_dir, "postings"), read_table(spark, data_dir, "candidates"), k,
                              columns=EXPLANATION_COLUMNS)
    return out

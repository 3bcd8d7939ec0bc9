"""Advice to candidates: which skill to learn next."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.operators import rank
from jobsift.operators.joins import pair_all


def stands_alone(text: Column, term: Column) -> Column:
    """True if ``text`` has ``term`` with no letter or digit directly before or after it."""
    quoted = F.concat(F.lit(r"\Q"), F.replace(term, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    # The term comes first: what stands before it is looked at only where the term is.
    return F.rlike(text, F.concat(quoted, F.lit(r"(?<![\p{L}\p{Nd}]"), quoted, F.lit(r")(?![\p{L}\p{Nd}])")))


def next_skills(posts: DataFrame, profiles: DataFrame, skills: DataFrame, as_of: date = rank.DEFAULT_AS_OF) -> DataFrame:
    """Per profile, the skills that alone keep it from posts within its reach, most posts first.

    A post is within reach if its place and level suit the profile. It counts for a skill if
    the profile has every other skill that the post asks for. ``skills`` (column ``term``) are
    the known skills, normalised. Posts that ask for the same skills at the same place and
    level are counted first and meet the profiles as one row. Most pairs end at a comparison of
    two numbers that stand for the skills asked for and those the profile has.

    Returns profile_id, rank (from 1), skill, posts.
    """
    features = rank.post_features(posts, as_of, skills)
    asked = F.filter("p_skills", lambda s: stands_alone(F.col("p_text"), s))
    groups = (features.withColumn("asked", asked).filter(F.size("asked") > 0)
              .groupBy("p_canon", "p_canon_norm", "p_remote", "p_level", "asked").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("_asked", rank.marks_of(F.col("asked"))))
    people = rank.profile_features(profiles).select("profile_id", "c_skills_norm", "c_prefs", "c_remote_ok", "c_levels",
                                                    rank.marks_of(F.col("c_skills_norm")).alias("_has"))
    # Two marks that the profile doesn't have stand for two skills at least.
    few = F.bit_count(F.col("_asked").bitwiseAND(F.bitwise_not("_has"))) <= 1

    def missing_one(pairs: DataFrame) -> DataFrame:
        lacking = pairs.filter(few & rank.within_reach()).select("profile_id", "n", F.array_except("asked", "c_skills_norm").alias("lacks"))
        return (lacking.filter(F.size("lacks") == 1).groupBy("profile_id", F.get("lacks", F.lit(0)).alias("skill"))
                .agg(F.sum("n").alias("posts")))

    counts = pair_all(groups, people, "profile_id", score=missing_one)
    order = Window.partitionBy("profile_id").orderBy(F.desc("posts"), "skill")
    return counts.select("profile_id", F.row_number().over(order).alias("rank"), "skill", "posts")

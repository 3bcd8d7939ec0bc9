"""Candidate profiles: raw comma lists into clean arrays, validation and level defaults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions import vocab
from jobsift.functions.text import strip

LIST_FIELDS = ["skills", "target_roles", "location_preference", "preferred_levels", "interests"]
PROFILE_COLUMNS = ["profile_id", "name", "location", "skills", "target_roles", "location_preference",
                   "preferred_levels", "career_stage", "interests"]


def list_items(c: Column | str) -> Column:
    """Split on commas, strip, drop blanks, keep the first spelling of case-insensitive repeats."""
    raw = F.split(F.coalesce(_col(c), F.lit("")), ",")
    items = F.filter(F.transform(raw, lambda x: strip(x)), lambda x: x != "")
    lowered = F.transform(items, lambda x: F.lower(x))
    return F.filter(items, lambda x, i: F.array_position(lowered, F.lower(x)) == i + 1)


def level_token(c: Column) -> Column:
    return F.replace(F.lower(c), F.lit(" "), F.lit("_"))


def normalise_profiles(raw: DataFrame) -> DataFrame:
    """Clean arrays for every list field, level tokens, career stage and a default name."""
    df = raw
    for f in LIST_FIELDS:
        df = df.withColumn(f, list_items(f))
    df = df.withColumn("preferred_levels", F.array_distinct(F.transform("preferred_levels", level_token)))
    stage = strip("career_stage")
    df = df.withColumn("career_stage", F.when(stage != "", level_token(stage))
                       .otherwise(F.coalesce(F.try_element_at("preferred_levels", F.lit(1)), F.lit("entry_level"))))
    name = strip("name")
    return (df.withColumn("name", F.when(name == "", F.lit("Candidate")).otherwise(name))
            .withColumn("location", strip("location"))
            .select(*PROFILE_COLUMNS))


def profile_errors(raw_name: Column, location: Column, skills: Column, location_preference: Column,
                   preferred_levels: Column) -> Column:
    """Missing required fields, in order, then each unknown preferred level."""
    missing = F.array_compact(F.array(
        F.when(strip(raw_name) == "", F.lit("missing name")),
        F.when(strip(location) == "", F.lit("missing location")),
        F.when(F.size(skills) == 0, F.lit("missing skills")),
        F.when(F.size(location_preference) == 0, F.lit("missing location_preference"))))
    known = F.array(*[F.lit(x) for x in vocab.LEVELS])
    unknown = F.transform(F.filter(preferred_levels, lambda x: ~F.array_contains(known, x)),
                          lambda x: F.concat(F.lit("unknown level: "), x))
    return F.concat(missing, unknown)


def validate_profiles(raw: DataFrame) -> DataFrame:
    """Per candidate: ``valid`` and its ``errors`` (normalised lists, but the raw name)."""
    return with_validation(raw).select("profile_id", "valid", "errors")


def with_validation(raw: DataFrame) -> DataFrame:
    """Normalised profiles with ``valid`` and ``errors`` columns, in one pass (no join)."""
    cleaned = raw
    for f in LIST_FIELDS:
        cleaned = cleaned.withColumn(f, list_items(f))
    cleaned = cleaned.withColumn("preferred_levels",
                                 F.array_distinct(F.transform("preferred_levels", level_token)))
    errors = profile_errors(F.col("name"), F.col("location"), F.col("skills"),
                            F.col("location_preference"), F.col("preferred_levels"))
    stage = strip("career_stage")
    name = strip("name")
    return cleaned.select(
        "profile_id",
        F.when(name == "", F.lit("Candidate")).otherwise(name).alias("name"),
        strip("location").alias("location"),
        "skills", "target_roles", "location_preference", "preferred_levels",
        F.when(stage != "", level_token(stage))
         .otherwise(F.coalesce(F.try_element_at("preferred_levels", F.lit(1)), F.lit("entry_level")))
         .alias("career_stage"),
        "interests",
        (F.size(errors) == 0).alias("valid"), errors.alias("errors"))


def levels_or_default(preferred_levels: Column, career_stage: Column) -> Column:
    """The preferred levels, or the career stage's defaults when there are none."""
    stage_map = F.create_map(*[x for stage, levels in vocab.STAGE_LEVELS.items()
                               for x in (F.lit(stage), F.array(*[F.lit(v) for v in levels]))])
    default = F.coalesce(F.try_element_at(stage_map, career_stage), F.array().cast("array<string>"))
    return F.when(F.size(preferred_levels) > 0, preferred_levels).otherwise(default)


def default_levels(profiles: DataFrame, out: str = "levels") -> DataFrame:
    return profiles.withColumn(out, levels_or_default(F.col("preferred_levels"), F.col("career_stage")))


def _col(c):
    return F.col(c) if isinstance(c, str) else c

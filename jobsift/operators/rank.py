"""Fit of posts to candidate profiles: six weighted signals, written reasons, ranking.

Post-side signals (text, canonical place, level, title tokens, salary, recency) and
profile-side lists are prepared once on each side; the pair step only combines them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.functions import vocab
from jobsift.functions.dates import age_days, parse_post_date
from jobsift.functions.numbers import round_half_up
from jobsift.functions.text import is_blank, join_text, norm
from jobsift.operators.classify import DEFAULT_AS_OF, level_of
from jobsift.operators.clean import key_digest
from jobsift.operators.contained import with_contained_terms
from jobsift.operators.geo import canonical_location_of
from jobsift.operators.joins import broadcast_if_small, pair_all
from jobsift.operators.ordering import with_position
from jobsift.operators.profiles import levels_or_default

WEIGHTS = dict(vocab.FIT_WEIGHTS)


def role_tokens(c: Column) -> Column:
    """Distinct tokens of ``norm(c)`` with '-' as a space, minus level words."""
    toks = F.array_remove(F.split(F.replace(norm(c), F.lit("-"), F.lit(" ")), " "), "")
    return F.array_except(toks, F.array(*[F.lit(w) for w in vocab.ROLE_STOP_TOKENS]))


def recency_of(age: Column) -> Column:
    return (F.when(age.isNull(), F.lit(0.5)).when(age <= 30, F.lit(1.0))
            .when(age <= 60, F.lit(0.5)).otherwise(F.lit(0.2)))


def post_signals(posts: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per post: ``salary_score`` (1 when a salary is stated), ``age_days`` and ``recency``."""
    age = age_days(parse_post_date("source_post_date"), as_of)
    return (posts.withColumn("salary_score", F.when(is_blank("salary"), F.lit(0.0)).otherwise(F.lit(1.0)))
            .withColumn("age_days", age)
            .withColumn("recency", recency_of(F.col("age_days"))))


def skill_vocabulary(profiles: DataFrame, column: str = "skills") -> DataFrame:
    """The distinct normalised items of a list column over all profiles, as ``term``."""
    return profiles.select(F.explode(F.transform(column, lambda s: norm(s))).alias("term")).filter("term <> ''").distinct()


def post_features(posts: DataFrame, as_of: date = DEFAULT_AS_OF, skills: DataFrame | None = None,
                  places: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """The post-side inputs of every signal, keyed by ``seq``.

    ``skills`` are the terms to look for (see :func:`skill_vocabulary`); each post is matched
    with them once. ``places`` are more place aliases (see ``canonical_location_of``).
    """
    df = post_signals(posts.select("seq", "title", "description", "location", "salary",
                                   "source_post_date"), as_of)
    df = df.withColumn("p_text", norm(join_text("title", "description"))).select(
        "seq", "p_text",
        canonical_location_of("location", places).alias("p_canon"),
        level_of("title", "description", F.col("p_text")).alias("p_level"),
        F.array_sort(role_tokens(F.col("title"))).alias("p_title_tokens"),
        "salary_score", "age_days", "recency",
    ).withColumn("p_canon_norm", norm("p_canon")).withColumn(
        "p_remote", (F.col("p_canon") == "Remote") | F.col("p_text").contains("remote"))
    if skills is None:
        return df.withColumn("p_skills", F.array().cast("array<string>"))
    return with_contained_terms(df, skills, "p_text", "p_skills")


UNROLL = 4
SKILL_UNROLL = 8
TOKEN_UNROLL = 6


def profile_features(profiles: DataFrame, *more: Column) -> DataFrame:
    """The profile-side inputs of every signal, from normalised profiles, and ``more`` columns.

    Besides the lists, it prepares the skill norms and the reason text for each target
    role, so the pair step neither normalises text nor builds these strings per pair.
    """
    prefs = F.transform("location_preference", lambda p: norm(p))
    skills_norm = F.transform("skills", lambda s: norm(s))
    return profiles.select(
        "profile_id",
        F.col("skills").alias("c_skills"),
        skills_norm.alias("c_skills_norm"),
        F.filter(prefs, lambda p: p != "").alias("c_prefs"),
        F.array_contains(prefs, "remote").alias("c_remote_ok"),
        F.col("target_roles").alias("c_targets"),
        F.transform("target_roles", lambda t: role_tokens(t)).alias("c_target_tokens"),
        F.transform("target_roles", lambda t: F.concat(F.lit("similar to target role: "), t)).alias("c_role_reasons"),
        levels_or_default(F.col("preferred_levels"), F.col("career_stage")).alias("c_levels"),
        *more,
    )


def _hit_count() -> Column:
    """How many profile skills the post has, each profile skill counted once.

    Each of the first ``SKILL_UNROLL`` skill norms is looked up in the post's skills (no
    lambda); longer lists use a per-skill filter."""
    few = None
    for i in range(1, SKILL_UNROLL + 1):
        hit = F.coalesce(F.array_contains("p_skills", F.try_element_at("c_skills_norm", F.lit(i))), F.lit(False))
        few = hit.cast("int") if few is None else few + hit.cast("int")
    many = F.size(F.filter("c_skills_norm", lambda s: F.array_contains(F.col("p_skills"), s)))
    return F.when(F.size("c_skills_norm") > SKILL_UNROLL, many).otherwise(few)


def _role_score_of(tokens: Column) -> Column:
    """Share of the target's tokens found among the post's title tokens (both are sets).

    Up to ``TOKEN_UNROLL`` target tokens are looked up one by one, which allocates
    nothing per pair; longer targets intersect the two sets."""
    few = None
    for j in range(1, TOKEN_UNROLL + 1):
        hit = F.coalesce(F.array_contains("p_title_tokens", F.try_element_at(tokens, F.lit(j))), F.lit(False))
        few = hit.cast("int") if few is None else few + hit.cast("int")
    n = F.coalesce(F.size(tokens), F.lit(0))
    shared = F.when(n > TOKEN_UNROLL, F.size(F.array_intersect(F.col("p_title_tokens"), tokens))).otherwise(few)
    return F.when(n <= 0, F.lit(0.0)).otherwise(shared / n)


def _role_scores() -> Column:
    """Each target role's score, in target order (first few targets unrolled, no lambda)."""
    few = F.array(*[F.when(F.size("c_targets") >= i, _role_score_of(F.try_element_at("c_target_tokens", F.lit(i))))
                    for i in range(1, UNROLL + 1)])
    many = F.transform("c_target_tokens", lambda tt: _role_score_of(tt))
    return F.when(F.size("c_targets") > UNROLL, many).otherwise(few)


def _role_best() -> tuple[Column, Column]:
    """Best role score (0.5 without targets) and the 1-based index of the first target
    reaching it, both read from the ``role_scores`` column."""
    best = F.array_max("role_scores")
    score = F.when(F.size("c_targets") == 0, F.lit(0.5)).otherwise(best)
    return score, F.array_position("role_scores", best).cast("int")


def _fits_place() -> Column:
    few = None
    for i in range(1, UNROLL + 1):
        t = F.coalesce(F.instr(F.col("p_canon_norm"), F.try_element_at("c_prefs", F.lit(i))) > 0, F.lit(False))
        few = t if few is None else few | t
    many = F.exists("c_prefs", lambda p: F.instr(F.col("p_canon_norm"), p) > 0)
    return (F.col("p_canon") != "Unknown") & F.when(F.size("c_prefs") > UNROLL, many).otherwise(few)


def within_reach() -> Column:
    """True for pairs whose place suits the profile and whose level does or isn't stated."""
    place = _fits_place() | (F.col("p_remote") & F.col("c_remote_ok"))
    return place & ((F.col("p_level") == "unknown") | F.array_contains("c_levels", F.col("p_level")))


def pair_signals(pairs: DataFrame) -> DataFrame:
    """Per pair: each signal's score, and what its reason needs (best target, place case)."""
    n_skills = F.size("c_skills")
    role, role_index = _role_best()
    return (pairs
            .withColumn("role_scores", _role_scores())
            .withColumn("skills_score", F.when(n_skills == 0, F.lit(0.0)).otherwise(
                _hit_count() / n_skills))
            .withColumn("loc_case", F.when(_fits_place(), F.lit(1))
                        .when(F.col("p_remote") & F.col("c_remote_ok"), F.lit(2)).otherwise(F.lit(0)))
            .withColumn("location_score", F.when(F.col("loc_case") > 0, F.lit(1.0)).otherwise(F.lit(0.0)))
            .withColumn("role_score", role)
            .withColumn("role_index", role_index)
            .withColumn("level_score", F.when(F.col("p_level") == "unknown", F.lit(0.5))
                        .when(F.array_contains("c_levels", F.col("p_level")), F.lit(1.0))
                        .otherwise(F.lit(0.0)))
            .drop("role_scores"))


def fit_of() -> Column:
    """The weighted sum, added in rule order in double precision, rounded to 3 places."""
    total = (F.lit(WEIGHTS["skills"]) * F.col("skills_score")
             + F.lit(WEIGHTS["role"]) * F.col("role_score")
             + F.lit(WEIGHTS["location"]) * F.col("location_score")
             + F.lit(WEIGHTS["level"]) * F.col("level_score")
             + F.lit(WEIGHTS["salary"]) * F.col("salary_score")
             + F.lit(WEIGHTS["recency"]) * F.col("recency"))
    return round_half_up(total, 3)


def skills_reason() -> Column:
    """'matches your skills: ' + the profile's spellings in profile order, or the no-match text."""
    few = F.concat_ws(", ", *[
        F.when(F.array_contains("p_skills", F.try_element_at("c_skills_norm", F.lit(i))),
               F.try_element_at("c_skills", F.lit(i)))
        for i in range(1, SKILL_UNROLL + 1)])
    pairs = F.arrays_zip(F.col("c_skills").alias("s"), F.col("c_skills_norm").alias("n"))
    many = F.array_join(F.transform(F.filter(pairs, lambda e: F.array_contains(F.col("p_skills"), e["n"])),
                                    lambda e: e["s"]), ", ")
    matched = F.when(F.size("c_skills") > SKILL_UNROLL, many).otherwise(few)
    return (F.when(F.col("skills_score") > 0, F.concat(F.lit("matches your skills: "), matched))
            .otherwise(F.lit("no listed skills found in the post")))


def with_post_reasons(features: DataFrame) -> DataFrame:
    """Add the reason texts that name a post's place and level, so that they are built once a post and not for each pair."""
    named = lambda start, what: F.concat(F.lit(f"{start} ("), what, F.lit(")"))
    level = F.replace(F.col("p_level"), F.lit("_"), F.lit(" "))
    return features.withColumns({
        "p_place_fits": named("location fits", F.col("p_canon")), "p_place_unfit": named("location may not fit", F.col("p_canon")),
        "p_level_fits": named("experience level fits", level), "p_level_unfit": named("experience level may not fit", level)})


def location_reason() -> Column:
    """Reads the texts of :func:`with_post_reasons`."""
    return (F.when(F.col("loc_case") == 1, F.col("p_place_fits"))
            .when(F.col("loc_case") == 2, F.lit("remote — reachable from your location"))
            .otherwise(F.col("p_place_unfit")))


def role_reason() -> Column:
    return (F.when(F.size("c_targets") == 0, F.lit(None).cast("string"))
            .when(F.col("role_score") > 0, F.try_element_at("c_role_reasons", F.col("role_index").cast("int")))
            .otherwise(F.lit("title is outside your stated target roles")))


def level_reason() -> Column:
    """Reads the texts of :func:`with_post_reasons`."""
    return (F.when(F.col("p_level") == "unknown", F.lit("experience level not clearly stated"))
            .when(F.col("level_score") == 1.0, F.col("p_level_fits"))
            .otherwise(F.col("p_level_unfit")))


def why_of() -> Column:
    return F.concat_ws(
        "; ", skills_reason(), location_reason(), role_reason(), level_reason(),
        F.when(F.col("salary_score") == 0, F.lit("no salary stated")),
        F.when(F.col("age_days") <= 30, F.lit("posted recently")))


def scored_pairs(posts: DataFrame, profiles: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """All (profile, post) pairs with every signal and ``fit_score``; profiles are normalised."""
    feats = with_post_reasons(post_features(posts, as_of, skill_vocabulary(profiles)).drop("p_text"))
    return pair_all(feats, profile_features(profiles), "profile_id",
                    score=lambda d: pair_signals(d).withColumn("fit_score", fit_of()))


def fit_score(posts: DataFrame, profiles: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """``profile_id, seq, fit_score, why`` for every pair."""
    return scored_pairs(posts, profiles, as_of).select("profile_id", "seq", "fit_score", why_of().alias("why"))


def rank_posts(posts: DataFrame, profiles: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Every pair ranked per profile by ``fit_score`` descending, then ``seq``; dense from 1.

    Numbering goes through ``with_position``, so one profile's rows (as many as there are
    posts) are spread over many tasks instead of one window partition.
    """
    scored = scored_pairs(posts, profiles, as_of).select("profile_id", "seq", "fit_score")
    ranked = with_position(scored, [F.desc("fit_score"), F.asc("seq")], ["profile_id"], name="_pos")
    return ranked.select("profile_id", (F.col("_pos") + 1).alias("rank"), "seq", "fit_score")


#: One group of posts in so many, and about FLOOR_GROUPS at most, is ranked first, to know which pairs can't be among the best.
FLOOR_SHARE = 32
FLOOR_GROUPS = 8192
#: So many groups of one setting meet its profiles in one task.
PART_GROUPS = 512

#: What a post's fit depends on, whoever the profile is.
GROUP_FEATURES = ["p_canon", "p_canon_norm", "p_level", "p_title_tokens", "p_skills", "p_remote", "salary_score", "recency"]


def ideal_lists() -> dict[str, Column]:
    """The lists of a post that has every skill and every target's words of the profile it is paired with."""
    return {"p_skills": F.col("c_skills_norm"), "p_title_tokens": F.flatten("c_target_tokens")}


def marks_of(items: Column) -> Column:
    """A number with one of 64 bits set for each of ``items``; equal items set the same bit."""
    one = lambda t: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(t), F.lit(64)).cast("int"))
    return F.aggregate(items, F.lit(0).cast("long"), lambda marks, t: marks.bitwiseOR(one(t)))


def _least_loss() -> Column:
    """How far at least a group's fit stays below that of its setting with ideal lists.

    A bit that only the profile's skills set stands for one skill or more that the post lacks."""
    lacks = F.bit_count(F.col("_c_skills").bitwiseAND(F.bitwise_not("_p_skills")))
    no_word = (F.col("_c_words") != 0) & (F.col("_c_words").bitwiseAND(F.col("_p_words")) == 0)
    return (F.lit(WEIGHTS["skills"]) * lacks / F.greatest(F.col("_c_n"), F.lit(1))
            + F.when(no_word, F.lit(WEIGHTS["role"])).otherwise(F.lit(0.0)))


def best_posts(features: DataFrame, profiles: DataFrame, depth: int, score: Callable[[DataFrame], DataFrame],
               fits: Sequence[str] = ("fit_score",), also: Sequence[str] = (), share: int = FLOOR_SHARE,
               ideal: Mapping[str, Column] | None = None) -> DataFrame:
    """The best ``depth`` posts of each profile by each of ``fits``, without scoring every pair.

    Posts of equal features (GROUP_FEATURES and ``also``) fit a profile equally well, so they
    form a group, of which the ``depth`` lowest ``seq`` can matter. ``score`` adds ``fits`` to
    pairs of group and profile. A post among the best ``depth`` is in one of the best ``depth``
    groups, ordered by fit and first ``seq``. Both limits apply in each task before its rows
    are shuffled. Returns profile_id, ranking (the name of the fit), rank, seq, fit.

    With many groups, some are ranked first. The last of their best ``depth`` fits is a floor:
    no pair below it can be among the best of all. ``ideal`` has, for each list among the
    features, the one that fits a profile best (see :func:`ideal_lists`). With these lists, a
    setting (the other features, such as place and level) fits at least as well as any of its
    groups. So a profile meets only the groups of settings that can reach its floor, and
    only those are scored that don't lack too many of its skills. ``score`` must weigh skills and
    role as :func:`fit_of` does.
    """
    keys, ideal = [*GROUP_FEATURES, *also], ideal or ideal_lists()
    first = F.row_number().over(Window.partitionBy(*keys).orderBy("seq"))
    groups = (features.select("seq", *keys).withColumn("_n", first).filter(F.col("_n") <= depth)
              .groupBy(*keys).agg(F.array_sort(F.collect_list("seq")).alias("seqs"))).persist(StorageLevel.MEMORY_AND_DISK)
    n = groups.count()
    if n <= 2 * share * depth:
        return _best_of(pair_all(groups, profiles, "profile_id", score=lambda d: _fits_above(score(d), fits)), depth)
    share = max(share, n // max(FLOOR_GROUPS, 2 * depth))
    some = groups.filter(F.pmod(F.xxhash64(F.get("seqs", F.lit(0))), F.lit(share)) == 0)
    last = _best_of(pair_all(some, profiles, "profile_id", score=lambda d: _fits_above(score(d), fits)), depth).filter(F.col("rank") == depth)
    floors = last.groupBy("profile_id").agg(*[F.max(F.when(F.col("ranking") == f, F.col("fit"))).alias(f"_floor_{f}") for f in fits])
    wants = profiles.groupBy("profile_id").agg(
        F.bit_and(marks_of(F.col("c_skills_norm"))).alias("_c_skills"), F.max(F.size("c_skills_norm")).alias("_c_n"),
        F.bit_or(marks_of(F.flatten("c_target_tokens"))).alias("_c_words"))
    floored = profiles.join(wants.join(floors, "profile_id", "left"), "profile_id").persist(StorageLevel.MEMORY_AND_DISK)

    tasks = 4 * features.sparkSession.sparkContext.defaultParallelism
    setting = [k for k in keys if k not in ideal]
    placed = groups.withColumn("_setting", key_digest(F.to_json(F.struct(*setting))))
    settings = placed.groupBy("_setting", *setting).agg(F.ceil(F.count(F.lit(1)) / PART_GROUPS).cast("int").alias("_parts"))
    settings = settings.repartition(tasks).persist(StorageLevel.MEMORY_AND_DISK)
    hints = ["_c_skills", "_c_n", "_c_words"]
    spare = F.greatest(*[F.col(f) - F.coalesce(f"_floor_{f}", F.lit(-1.0)) for f in fits], F.lit(-1.0))
    within = pair_all(settings, floored, "profile_id", score=lambda d: score(d.withColumns(dict(ideal))).select(
        "profile_id", "_setting", "_parts", *hints, spare.alias("_spare")).filter("_spare >= 0"))
    within = (within.withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).repartition(tasks, "_setting", "_part")
              .groupBy("_setting", "_part", "profile_id", *hints).agg(F.max("_spare").alias("_spare")))
    part = F.pmod(F.xxhash64(F.get("seqs", F.lit(0))), F.col("_parts")).cast("int")
    dealt = (placed.join(broadcast_if_small(settings.select("_setting", "_parts")), "_setting").withColumn("_part", part)
             .repartition(tasks, "_setting", "_part"))
    dealt = dealt.withColumn("_p_skills", marks_of(F.col("p_skills"))).withColumn("_p_words", marks_of(F.col("p_title_tokens")))
    # Fits are rounded to three places.
    likely = dealt.join(within, ["_setting", "_part"]).filter(F.col("_spare") + 0.002 >= _least_loss()).drop(*hints)
    pairs = likely.join(broadcast_if_small(floored), "profile_id")
    return _best_of(_fits_above(score(pairs), fits, True), depth)


def _fits_above(scored: DataFrame, fits: Sequence[str], floors: bool = False, keep: Sequence[str] = ("seqs",)) -> DataFrame:
    """One row per pair and fit, as ranking and fit; with ``floors``, without those below the profile's ``_floor_`` columns."""
    named = F.explode(F.array(*[F.struct(F.lit(f).alias("ranking"), F.col(f).alias("fit"),
                                         (F.col(f"_floor_{f}") if floors else F.lit(None).cast("double")).alias("floor")) for f in fits])).alias("_f")
    high = F.col("_f.floor").isNull() | (F.col("_f.fit") >= F.col("_f.floor"))
    return scored.select("profile_id", *keep, named).filter(high).select("profile_id", "_f.ranking", "_f.fit", *keep)


def _best_of(pairs: DataFrame, depth: int) -> DataFrame:
    """The best ``depth`` posts of each profile and ranking among the groups that it is paired with."""
    pairs = pairs.withColumn("_seq", F.get("seqs", F.lit(0)))
    for posts in (False, True):
        if posts:
            pairs = pairs.select("profile_id", "ranking", "fit", F.explode("seqs").alias("_seq"))
        order = Window.partitionBy("profile_id", "ranking").orderBy(F.desc("fit"), "_seq")
        pairs = pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= depth)
    return pairs.select("profile_id", "ranking", "rank", F.col("_seq").alias("seq"), "fit")


def top_k_pairs(posts: DataFrame, profiles: DataFrame, k: int = 10, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """The best ``k`` posts per profile: ``profile_id, rank, seq, fit_score``."""
    features = post_features(posts, as_of, skill_vocabulary(profiles))
    best = best_posts(features, profile_features(profiles), k, lambda d: pair_signals(d).withColumn("fit_score", fit_of()))
    return best.select("profile_id", "rank", "seq", F.col("fit").alias("fit_score"))


def explain_pairs(top: DataFrame, posts: DataFrame, profiles: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """The fit, the six signals' scores and ``why`` of given (profile_id, seq) pairs.

    Features are prepared only for the posts that ``top`` names, so the work grows with the
    pairs asked for, not with all of them. Pairs whose post or profile is unknown give no row.
    """
    wanted = top.select("profile_id", "seq")
    chosen = posts.join(wanted.select("seq"), "seq", "left_semi")
    pairs = (with_post_reasons(post_features(chosen, as_of, skill_vocabulary(profiles)).drop("p_text")).join(wanted, "seq")
             .join(profile_features(profiles), "profile_id"))
    return pair_signals(pairs).select("profile_id", "seq", "skills_score", "role_score", "location_score",
                                      "level_score", "salary_score", F.col("recency").alias("recency_score"),
                                      fit_of().alias("fit_score"), why_of().alias("why"))

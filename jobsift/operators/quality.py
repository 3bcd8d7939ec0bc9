"""Data-quality scoring: five dimensions, a weighted overall score and a grade.

The scorecard is one aggregate over the table (optionally per group): row counts,
filled cells, format passes, distinct content-key digests, distinct location spellings
and their canonical forms, and post ages. Distinct counts run over compact columns (a
digest of the content key, short location strings) to keep the ``Expand`` cheap.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.functions import vocab
from jobsift.functions.dates import age_days, parse_deadline, parse_post_date
from jobsift.functions.numbers import ratio, round_half_up
from jobsift.functions.text import is_blank, strip
from jobsift.operators.clean import content_key_of, key_digest
from jobsift.operators.geo import canonical_location_of, region_of

DEFAULT_AS_OF = date(2026, 8, 8)
DIMENSIONS = [d for d, _ in vocab.QUALITY_WEIGHTS]
SCORE_COLUMNS = ["completeness", "validity", "uniqueness", "consistency", "freshness", "overall", "grade"]


def _filled(c: str) -> Column:
    return (~is_blank(c)).cast("int")


def completeness_rates(df: DataFrame, columns=vocab.QUALITY_COLUMNS) -> DataFrame:
    """Filled count and rate per key column, plus an 'overall' row over all their cells."""
    present = [c for c in columns if c in df.columns]
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.coalesce(F.sum(_filled(c)), F.lit(0)).alias(c) for c in present])
    stacked = agg.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("filled")) for c in present])).alias("s"))
    per_col = stacked.select("s.column_name", "s.filled",
                             round_half_up(ratio(F.col("s.filled"), F.col("_rows")), 3).alias("rate"))
    total = sum(F.col(c) for c in present) if present else F.lit(0)
    overall = agg.select(F.lit("overall").alias("column_name"), total.cast("bigint").alias("filled"),
                         round_half_up(ratio(total, F.col("_rows") * len(present)), 3).alias("rate"))
    return per_col.unionByName(overall)


def _salary_pass(df: DataFrame) -> Column:
    if "currency" in df.columns:
        return ~is_blank("currency")
    return F.coalesce(F.col("salary"), F.lit("")).rlike(vocab.SALARY_CURRENCY_PATTERN)


def _validity_measures(df: DataFrame) -> list[Column]:
    out = []
    if "deadline" in df.columns:
        nb = ~is_blank("deadline")
        out += [F.count_if(nb).alias("_dl_n"), F.count_if(nb & parse_deadline("deadline").isNotNull()).alias("_dl_ok")]
    if "salary" in df.columns:
        nb = ~is_blank("salary")
        out += [F.count_if(nb).alias("_sal_n"), F.count_if(nb & _salary_pass(df)).alias("_sal_ok")]
    if "source_post_date" in df.columns:
        nb = ~is_blank("source_post_date")
        out += [F.count_if(nb).alias("_pd_n"),
                F.count_if(nb & parse_post_date("source_post_date").isNotNull()).alias("_pd_ok")]
    return out


def _measures(df: DataFrame, as_of: date | Column) -> list[Column]:
    """Aggregate expressions behind every dimension."""
    present = [c for c in vocab.QUALITY_COLUMNS if c in df.columns]
    out = [F.count(F.lit(1)).alias("rows"),
           (sum(F.coalesce(F.sum(_filled(c)), F.lit(0)) for c in present) if present else F.lit(0)).alias("_filled"),
           F.lit(len(present)).alias("_ncols")]
    out += _validity_measures(df)
    if "source_post_date" in df.columns:
        age = age_days(parse_post_date("source_post_date"), as_of)
        out += [F.count(age).alias("parsed"), F.count_if(age <= vocab.FRESHNESS_DAYS).alias("fresh")]
    if any(c in df.columns for c in ("title", "company", "description")):
        key = content_key_of(*[F.col(c) if c in df.columns else F.lit("") for c in ("title", "company", "description")])
        out.append(F.count_distinct(key_digest(key)).alias("distinct_keys"))
    if "location" in df.columns:
        spelling = strip("location")
        out += [F.count_distinct(F.when(spelling != "", spelling)).alias("spellings"),
                F.count_distinct(F.when(spelling != "", canonical_location_of(spelling))).alias("canon")]
    return out


def _rate_or_null(ok: str, n: str, cols: list[str]) -> Column:
    if ok not in cols:
        return F.lit(None).cast("double")
    return F.when(F.col(n) > 0, F.col(ok) / F.col(n))


def _dimensions(cols: list[str]) -> list[Column]:
    rows = F.col("rows")
    completeness = F.when((rows == 0) | (F.col("_ncols") == 0), F.lit(0.0)).otherwise(
        F.col("_filled") / (rows * F.col("_ncols")))
    rates = [_rate_or_null("_dl_ok", "_dl_n", cols), _rate_or_null("_sal_ok", "_sal_n", cols),
             _rate_or_null("_pd_ok", "_pd_n", cols)]
    n_checks = sum(F.when(r.isNotNull(), F.lit(1)).otherwise(F.lit(0)) for r in rates)
    total = sum(F.coalesce(r, F.lit(0.0)) for r in rates)
    validity = F.when(n_checks == 0, F.lit(1.0)).otherwise(total / n_checks)
    uniqueness = (F.when(rows == 0, F.lit(0.0)).otherwise(F.col("distinct_keys") / rows)
                  if "distinct_keys" in cols else F.lit(0.0))
    consistency = (F.when((rows == 0) | (F.col("spellings") == 0), F.lit(1.0)).otherwise(F.col("canon") / F.col("spellings"))
                   if "spellings" in cols else F.lit(1.0))
    freshness = (F.when(rows == 0, F.lit(1.0)).when(F.col("parsed") == 0, F.lit(0.0)).otherwise(F.col("fresh") / F.col("parsed"))
                 if "parsed" in cols else F.lit(1.0))
    return [round_half_up(x, 3).alias(n) for x, n in
            zip([completeness, validity, uniqueness, consistency, freshness], DIMENSIONS)]


def grade_of(overall: Column) -> Column:
    out = None
    for cut, g in vocab.GRADES:
        out = F.when(overall >= cut, F.lit(g)) if out is None else out.when(overall >= cut, F.lit(g))
    return out.otherwise(F.lit("F"))


def scorecard(df: DataFrame, by: list[str] | None = None, as_of: date | Column = DEFAULT_AS_OF) -> DataFrame:
    """The five dimensions, ``overall`` and ``grade`` per group of ``by`` (one row without).

    ``as_of`` may be a column, for post ages up to another time in each row."""
    by = by or []
    measures = df.groupBy(*by).agg(*_measures(df, as_of)) if by else df.agg(*_measures(df, as_of))
    dims = measures.select(*by, "rows", *_dimensions(measures.columns))
    total = None
    for name, w in vocab.QUALITY_WEIGHTS:
        term = F.lit(w) * F.col(name)
        total = term if total is None else total + term
    return (dims.withColumn("overall", round_half_up(total, 3))
            .withColumn("grade", grade_of(F.col("overall"))))


def weekly_scorecard(df: DataFrame, source: str = "source", at: str = "collected_at") -> DataFrame:
    """The scorecard of each source's rows of each week, and how ``overall`` changed.

    A week begins on Monday; rows belong to the week of ``at``, however late they came. Post
    ages count up to the week's end. ``change`` compares with the source's latest earlier week
    that has rows, and is null for its first.
    """
    week = F.to_date(F.date_trunc("week", at))
    card = scorecard(df.withColumn("week", week), [source, "week"], F.date_add("week", 7).cast("timestamp_ntz"))
    before = F.lag("overall").over(Window.partitionBy(source).orderBy("week"))
    return card.select(source, "week", "rows", *SCORE_COLUMNS, round_half_up(F.col("overall") - before, 3).alias("change"))


def validity_rates(df: DataFrame) -> DataFrame:
    """Pass rate of each format check among non-blank values, and their mean."""
    m = df.agg(F.count(F.lit(1)).alias("rows"), *_validity_measures(df))
    cols = m.columns
    rates = [_rate_or_null("_dl_ok", "_dl_n", cols), _rate_or_null("_sal_ok", "_sal_n", cols),
             _rate_or_null("_pd_ok", "_pd_n", cols)]
    n_checks = sum(F.when(r.isNotNull(), F.lit(1)).otherwise(F.lit(0)) for r in rates)
    total = sum(F.coalesce(r, F.lit(0.0)) for r in rates)
    return m.select(rates[0].alias("deadline_rate"), rates[1].alias("salary_rate"), rates[2].alias("post_date_rate"),
                    round_half_up(F.when(n_checks == 0, F.lit(1.0)).otherwise(total / n_checks), 3).alias("validity"))


def uniqueness(df: DataFrame) -> DataFrame:
    key = key_digest(content_key_of())
    m = df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("distinct_keys"))
    return m.select("rows", "distinct_keys",
                    round_half_up(F.when(F.col("rows") == 0, F.lit(0.0)).otherwise(F.col("distinct_keys") / F.col("rows")), 3)
                    .alias("uniqueness"))


def approx_uniqueness(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows, a HyperLogLog++ estimate of distinct content keys, and their ratio."""
    m = df.agg(F.count(F.lit(1)).alias("rows"),
               F.approx_count_distinct(key_digest(content_key_of()), rsd).alias("approx_distinct"))
    return m.select("rows", F.col("approx_distinct").cast("bigint"),
                    F.when(F.col("rows") == 0, F.lit(0.0)).otherwise(F.col("approx_distinct") / F.col("rows")).alias("uniqueness"))


def consistency(df: DataFrame) -> DataFrame:
    """Distinct canonical locations over distinct raw spellings. Spellings are made
    distinct first, so the gazetteer runs once per spelling."""
    spelling = strip("location")
    distinct = df.select(spelling.alias("s")).filter(F.col("s") != "").distinct()
    m = distinct.agg(F.count(F.lit(1)).alias("spellings"),
                     F.count_distinct(canonical_location_of(F.col("s"))).alias("canon"))
    return m.select("spellings", "canon",
                    round_half_up(F.when(F.col("spellings") == 0, F.lit(1.0))
                                  .otherwise(F.col("canon") / F.col("spellings")), 3).alias("consistency"))


def freshness(df: DataFrame, as_of: date = DEFAULT_AS_OF, max_age: int = vocab.FRESHNESS_DAYS) -> DataFrame:
    """Parsed post dates, those at most ``max_age`` days old, their share and median age."""
    age = age_days(parse_post_date("source_post_date"), as_of)
    m = df.agg(F.count(F.lit(1)).alias("rows"), F.count(age).alias("parsed"),
               F.count_if(age <= max_age).alias("fresh"), F.median(age).alias("_median"))
    share = (F.when(F.col("rows") == 0, F.lit(1.0)).when(F.col("parsed") == 0, F.lit(0.0))
             .otherwise(F.col("fresh") / F.col("parsed")))
    return m.select("parsed", "fresh", round_half_up(share, 3).alias("freshness"),
                    F.when(F.col("parsed") > 0, F.col("_median").cast("bigint")).alias("median_age"))


def issues(card: DataFrame, threshold: float = vocab.QUALITY_PASS) -> DataFrame:
    """Dimensions scoring below ``threshold``, worst first; ties keep the dimension order."""
    stacked = card.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("_order"), F.lit(d).alias("dimension"), F.col(d).alias("score"))
        for i, d in enumerate(DIMENSIONS)])).alias("s")).select("s.*")
    low = stacked.filter(F.col("score") < threshold)
    w = Window.orderBy("score", "_order")
    return low.select(F.row_number().over(w).cast("int").alias("rank"), "dimension", "score")


def region_representation(df: DataFrame) -> DataFrame:
    """Posts per region, largest first, with their share of all rows."""
    regions = df.select(region_of(canonical_location_of("location")).alias("region"))
    counts = regions.groupBy("region").agg(F.count(F.lit(1)).alias("n_posts"))
    total = counts.agg(F.sum("n_posts").alias("_rows"))
    return (counts.crossJoin(total)
            .select("region", "n_posts", round_half_up(F.col("n_posts") / F.col("_rows"), 4).alias("share"))
            .orderBy(F.desc("n_posts"), "region"))


PROFILE_COLUMNS = ["id", "title", "company", "location", "salary", "deadline", "description",
                   "source_post_date", "url"]


def problem_profile(df: DataFrame, columns=PROFILE_COLUMNS) -> DataFrame:
    """Per text column: blank count and rate, distinct non-blank spellings, and the table's
    content-key duplicate count."""
    cols = [c for c in columns if c in df.columns]
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in cols])).alias("s")).select("s.*")
    v = strip("v")
    per_col = cells.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(v == "").alias("n_blank"),
        F.count_distinct(F.when(v != "", key_digest(v))).alias("n_distinct"))
    dups = df.agg((F.count(F.lit(1)) - F.count_distinct(key_digest(content_key_of()))).alias("n_key_duplicates"))
    return per_col.crossJoin(dups).select(
        "column_name", F.col("n_blank").cast("bigint"),
        round_half_up(ratio(F.col("n_blank"), F.col("_rows")), 4).alias("blank_rate"),
        F.col("n_distinct").cast("bigint"), F.col("n_key_duplicates").cast("bigint"))

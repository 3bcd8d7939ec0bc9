"""Quality rules whose limits follow the data: quantile sketches per language and source.

Texts with too few words or too much repetition fail at once. The others are judged by three
measures against fences of their own language and source, taken from KLL sketches. Sketches
merge, so a source with few texts uses its language's merged sketch, and a language with few
texts uses everyone's. All of it is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.llm.storage import stored

LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
#: Texts that a group needs for limits of its own.
LEAST_GROUP = 200
#: How many interquartile ranges beyond the quartiles a share may lie.
RANGES = 3.0
#: Added to each fence, so that groups of nearly equal texts reject nothing ordinary.
SLACK = {"symbol_share": 0.05, "dup_line_share": 0.5, "word_length": 2.0}

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_GAPS = " \t\n\x0b\f\r"


def measure(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules use and ``base_failed``.

    Words are separated by ASCII white space. n_dup_lines counts lines with a word that equal
    an earlier line; n_repeat_words counts words inside five-word windows that occur twice or
    more in the text, the first time included (windows are told apart by a 64-bit hash).
    A null or empty text has no words and fails. Columns of these names are replaced.
    """
    docs = docs.drop(*COUNTS, "base_failed")
    text = F.coalesce("text", F.lit(""))
    words = F.split(F.btrim(text, F.lit(_GAPS)), "[ \\t-\\r]+")
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(_GAPS)) != "")
    size = REPEAT_WINDOW
    out = docs.withColumns({"_words": F.filter(words, lambda w: w != ""), "_lines": lines})

    def window(word: Column, i: Column) -> Column:
        following = [F.get("_words", i + k) for k in range(1, size)]
        return F.struct(F.xxhash64(word, *following).alias("h"), i.alias("i"))

    out = out.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_lines": F.size("_lines"),
        "_windows": F.sort_array(F.slice(F.transform("_words", window), 1, F.greatest(F.size("_words") - size + 1, F.lit(0)))),
    }).drop("_words")
    twice = F.filter("_windows", lambda x, k: (x.h == F.get("_windows", k - 1).h) | (x.h == F.get("_windows", k + 1).h))
    covered = F.aggregate(
        F.sort_array(F.transform(twice, lambda x: x.i)), F.struct(F.lit(0).alias("n"), F.lit(-size).alias("last")),
        lambda a, i: F.struct((a.n + F.least(F.lit(size), i - a["last"])).alias("n"), i.alias("last")), lambda a: a.n)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return (out.withColumn("n_repeat_words", covered.cast("long")).drop("_windows")
            .withColumn("base_failed", failed))


def stored_measures(docs: DataFrame, without: list[str] | None = None) -> DataFrame:
    """What :func:`measure` returns, written once for the two readings that judging takes.
    Columns in ``without`` aren't kept."""
    return stored(measure(docs).drop(*without or []), "quality_measures")


def _shares() -> dict[str, Column]:
    """The measures that fences apply to; a count over nothing is 0."""
    per = lambda a, b: F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b).cast("double")), F.lit(0.0))
    return {"symbol_share": per("n_symbols", "word_chars"), "dup_line_share": per("n_dup_lines", "_lines"),
            "word_length": per("word_chars", "n_words")}


def fences(measured: DataFrame) -> DataFrame:
    """The least and greatest allowed value of each share per lang and source (null is a group)."""
    names = list(SLACK)
    per_source = (measured.filter(~F.col("base_failed")).groupBy("lang", "source")
                  .agg(F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(s).alias(k) for k, s in _shares().items()]))
    per_source = stored(per_source, "quality_sketches")
    merge = lambda p: [F.sum("n").alias(p + "n"), *[F.kll_merge_agg_double(k).alias(p + k) for k in names]]
    per_lang = per_source.groupBy(F.col("lang").alias("l")).agg(*merge("lang_"))
    out = (per_source.join(per_lang, F.col("lang").eqNullSafe(F.col("l"))).crossJoin(per_source.agg(*merge("all_"))))

    def quantile(name: str, rank: float) -> Column:
        of = lambda p: F.kll_sketch_get_quantile_double(p + name, F.lit(rank))
        return (F.when(F.col("n") >= LEAST_GROUP, of("")).when(F.col("lang_n") >= LEAST_GROUP, of("lang_"))
                .otherwise(of("all_")))

    limits = []
    for k in names:
        low, high = quantile(k, 0.25), quantile(k, 0.75)
        reach = RANGES * (high - low) + SLACK[k]
        limits += [(low - reach).alias("low_" + k), (high + reach).alias("high_" + k)]
    return stored(out.select("lang", "source", *limits), "quality_fences")


def judge(measured: DataFrame) -> DataFrame:
    """Add ``kept``: false where base_failed, else whether every share lies within the fences
    of the row's language and source. Takes what :func:`measure` returns; a column named kept
    is replaced. Every row comes back, repeated ones included."""
    limits = fences(measured)
    limits = limits.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    within = F.lit(True)
    for k, share in _shares().items():
        within = within & share.between(F.col("low_" + k), F.col("high_" + k))
    joined = measured.drop("kept").join(
        limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    verdict = ~F.col("base_failed") & F.coalesce(within, F.lit(True))
    return joined.withColumn("kept", verdict).select(*[c for c in measured.columns if c not in ("kept", "_lines")], "kept")

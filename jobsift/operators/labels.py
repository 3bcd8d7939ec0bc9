"""Labels that disagree with what other posts teach about the same evidence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions.text import is_blank
from jobsift.operators.clean import content_key_of, key_digest
from jobsift.operators.evaluate import tokens_of

STATED = ["company", "location", "salary", "deadline", "url"]
#: Evidence is added up in whole millionths, so that the order of rows can't change a sum.
UNIT = 1_000_000


def _evidence() -> Column:
    """A post's title words, and for each of STATED whether it is filled."""
    stated = [F.concat(F.lit(f"{c}="), F.when(is_blank(c), F.lit("no")).otherwise(F.lit("yes"))) for c in STATED]
    return F.array_sort(F.concat(F.array_distinct(tokens_of(F.col("title"))), F.array(*stated)))


def _odds(one: Column, zero: Column) -> Column:
    return F.round(F.ln((one + 0.5) / (zero + 0.5)) * UNIT).cast("long")


def suspect_labels(posts: DataFrame, label: str = "is_opportunity") -> DataFrame:
    """Per post the probability that its label is 1, learned from other posts, and whether the
    label disagrees with it: id, label, probability, suspect.

    The model is naive Bayes over title words and over which fields are filled. Before posts
    of a content key are scored, the labels of all posts of that key are taken off the counts:
    copies with the same wrong label can't vouch for each other. One table of counts thus
    serves every post, and no model is fitted per part of the data. Evidence that no other
    post has doesn't count; null text is blank.
    """
    keyed = posts.select("id", F.col(label).cast("int").alias("label"), key_digest(content_key_of()).alias("key"),
                         _evidence().alias("evidence"))
    ones, zeros = F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    kinds = keyed.groupBy("key", "evidence").agg(ones.alias("k1"), zeros.alias("k0"))
    items = kinds.select("*", F.explode("evidence").alias("item"))
    own = items.groupBy("key", "item").agg(F.sum("k1").alias("own1"), F.sum("k0").alias("own0"))
    counts = own.groupBy("item").agg(F.sum("own1").alias("n1"), F.sum("own0").alias("n0"))
    others = own.join(counts, "item").select("key", "item", (F.col("n1") - F.col("own1")).alias("n1"), (F.col("n0") - F.col("own0")).alias("n0"))
    weighed = others.filter("n1 + n0 > 0").select("key", "item", _odds(F.col("n1"), F.col("n0")).alias("odds"))
    sums = items.join(weighed, ["key", "item"]).groupBy("key", "evidence").agg(F.sum("odds").alias("odds"), F.count(F.lit(1)).alias("n"))

    totals = keyed.agg(ones.alias("all1"), zeros.alias("all0"))
    priors = (keyed.groupBy("key").agg(ones.alias("own1"), zeros.alias("own0")).crossJoin(F.broadcast(totals))
              .select("key", _odds(F.col("all1") - F.col("own1"), F.col("all0") - F.col("own0")).alias("prior")))
    # The odds of an item hold the prior odds too, which may count only once.
    total = F.col("prior") + F.coalesce(F.col("odds") - F.col("n") * F.col("prior"), F.lit(0))
    scored = (keyed.join(priors, "key").join(sums, ["key", "evidence"], "left")
              .withColumn("probability", F.round(1 / (1 + F.exp(-total / UNIT)), 6)))
    wrong = F.when(F.col("label") == 1, F.col("probability") < 0.5).otherwise(F.col("probability") > 0.5)
    return scored.select("id", "label", "probability", wrong.alias("suspect"))

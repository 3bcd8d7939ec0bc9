"""Which of many terms each text contains, without scanning a text once for each term."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN = 3
#: Up to so many terms, looking for each in turn costs less than cutting the texts into runs.
FEW_TERMS = 1000


def with_contained_terms(texts: DataFrame, terms: DataFrame, text: str, out: str, key: str = "seq",
                         few: int = FEW_TERMS) -> DataFrame:
    """Add ``out``: the terms that ``text`` contains as substrings, sorted; empty if none.

    ``terms`` has one column, ``term``, without nulls or empty strings. Up to ``few`` terms go
    to every task as one list, and no text is shuffled. With more, every text is cut into its
    distinct runs of up to three characters, and a term is tried only on texts that have
    the run it begins with. The runs meet the terms in a join, so neither the number of terms
    nor that of texts is limited. ``key`` must tell the rows of ``texts`` apart.
    """
    if terms.count() <= few:
        listed = terms.agg(F.array_sort(F.collect_set("term")).alias("_terms"))
        return (texts.crossJoin(F.broadcast(listed))
                .withColumn(out, F.filter("_terms", lambda t: F.contains(F.col(text), t))).drop("_terms"))

    # Two characters more, so that runs shorter than three also start near the end.
    threes = F.array_distinct(F.regexp_extract_all(F.concat(F.col(text), F.lit("\0\0")), F.lit(f"(?s)(?=(.{{{RUN}}}))"), 1))

    def shorter(n: int) -> Column:
        return F.array_distinct(F.transform("_runs", lambda r: F.substring(r, 1, n)))

    runs = F.concat("_runs", *[shorter(n) for n in range(1, RUN)])
    found = texts.select(key, threes.alias("_runs")).select(key, F.explode(runs).alias("_run"))
    starts = terms.select("term", F.substring("term", 1, RUN).alias("_run"))
    likely = found.join(starts, "_run").groupBy(key).agg(F.collect_set("term").alias("_terms"))
    none = F.array().cast("array<string>")
    return (texts.join(likely, key, "left")
            .withColumn(out, F.array_sort(F.filter(F.coalesce("_terms", none), lambda t: F.contains(F.col(text), t))))
            .drop("_terms"))

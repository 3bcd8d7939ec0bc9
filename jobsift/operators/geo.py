"""Geography and tagging: remote flag, currency, canonical location, region, reachability."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions import vocab
from jobsift.operators.contained import with_contained_terms
from jobsift.functions.text import (contains_any, first_contained, has_word, join_text, norm,
                                    strip, title_runs)

CITY_NAMES = [c for c, _, _ in vocab.CITIES]


def remote_flag(text: Column) -> Column:
    """1 when the text has a remote phrase and no negation (substring tests, case ignored)."""
    t = F.lower(F.coalesce(text, F.lit("")))
    return (contains_any(t, vocab.REMOTE_WORDS) & ~contains_any(t, vocab.REMOTE_NEGATIONS)).cast("int")


def currency_code(text: Column) -> Column:
    """ISO code of the first listed currency token the lower-cased text contains, else ''."""
    t = F.lower(F.coalesce(text, F.lit("")))
    return first_contained(t, vocab.CURRENCY_TOKENS, "")


def canonical_location_of(location: Column | str, places: Sequence[tuple[str, str]] = ()) -> Column:
    """Canonical place: 'Unknown', 'Remote', 'City, Country', a country, or the title-cased text.

    Cities are tried in gazetteer order (any alias contained), then the caller's ``places``
    (normalised alias, canonical name), then countries in list order.
    """
    n = norm(location)
    city_pairs = [(a, canon) for canon, aliases, _ in vocab.CITIES for a in aliases]
    country_pairs = [(c, c.title()) for c in vocab.COUNTRIES]
    named = first_contained(n, [*city_pairs, *places, *country_pairs])
    return (F.when(n == "", F.lit("Unknown"))
            .when(contains_any(n, vocab.REMOTE_WORDS), F.lit("Remote"))
            .otherwise(F.coalesce(named, title_runs(strip(location)))))


def with_canonical_place(df: DataFrame, places: DataFrame, location: str = "location", out: str = "canonical") -> DataFrame:
    """Add ``out``: the canonical place of ``location`` by a table of places of any size.

    ``places`` has position (unique), name (part of a location in lower case) and canonical.
    The first name by position that a location contains decides; 'Unknown', 'Remote' and the
    title-cased text are as in :func:`canonical_location_of`. Each spelling is looked up once.
    """
    names = places.filter("name <> ''")
    spellings = df.select(norm(location).alias("_spelling")).distinct()
    found = with_contained_terms(spellings, names.select(F.col("name").alias("term")).distinct(), "_spelling", "_names", "_spelling")
    first = (found.select("_spelling", F.explode("_names").alias("name")).join(names, "name")
             .groupBy("_spelling").agg(F.min_by("canonical", "position").alias("_place")))
    n = F.col("_spelling")
    place = (F.when(n == "", F.lit("Unknown")).when(contains_any(n, vocab.REMOTE_WORDS), F.lit("Remote"))
             .otherwise(F.coalesce("_place", title_runs(strip(location)))))
    return df.withColumn("_spelling", norm(location)).join(first, "_spelling", "left").withColumn(out, place).drop("_spelling", "_place")


REGION_BY_CITY = {canon: region for canon, _, region in vocab.CITIES}


def region_of(canonical: Column) -> Column:
    """Region of a canonical location; anything outside the gazetteer is 'Other / non-Africa'."""
    regions = F.create_map(*[F.lit(x) for pair in ([("Remote", vocab.REGION_REMOTE)] + list(REGION_BY_CITY.items()))
                             for x in pair])
    return F.coalesce(F.try_element_at(regions, canonical), F.lit(vocab.REGION_OTHER))


def reachable(location: Column | str, description: Column | str, include_remote: bool = True,
              canonical: Column | None = None) -> Column:
    """True for posts in a known city, naming a country as a word, or remote (if accepted)."""
    c = canonical if canonical is not None else canonical_location_of(location)
    remote_ok = F.lit(bool(include_remote))
    blob = norm(join_text(location, description))
    desc_remote = remote_flag(F.coalesce(_c(description), F.lit(""))) == 1
    place = F.coalesce(F.try_element_at(F.create_map(
        F.lit("Remote"), F.lit(0), *[x for name in CITY_NAMES for x in (F.lit(name), F.lit(1))]), c), F.lit(2))
    return (F.when(place == 0, remote_ok)
            .when(place == 1, F.lit(True))
            .when(has_word(blob, vocab.COUNTRIES), F.lit(True))
            .otherwise(remote_ok & desc_remote))


def tag_remote(df: DataFrame, cols=("location", "description", "title"), out: str = "is_remote") -> DataFrame:
    return df.withColumn(out, remote_flag(join_text(*cols)))


def tag_currency(df: DataFrame, cols=("salary", "description"), out: str = "currency") -> DataFrame:
    return df.withColumn(out, currency_code(join_text(*cols)))


def canonical_location(df: DataFrame, col: str = "location", out: str = "location_canonical") -> DataFrame:
    return df.withColumn(out, canonical_location_of(col))


def tag_region(df: DataFrame, col: str = "location_canonical", out: str = "region") -> DataFrame:
    if col not in df.columns:
        df = canonical_location(df, out=col)
    return df.withColumn(out, region_of(F.col(col)))


def filter_reachable(df: DataFrame, include_remote: bool = True) -> DataFrame:
    """Keep posts a candidate in the target area can take: local, country-named or remote."""
    return df.filter(reachable("location", "description", include_remote))


def filter_titled(df: DataFrame, col: str = "title") -> DataFrame:
    """Drop posts whose title is null or blank."""
    return df.filter(strip(col) != "")


def filter_keyword(df: DataFrame, keyword: str | None) -> DataFrame:
    """Keep posts whose title or description contains ``keyword`` literally, case ignored."""
    q = (keyword or "").strip().lower()
    if not q:
        return df
    t = F.lower(F.coalesce(F.col("title"), F.lit("")))
    d = F.lower(F.coalesce(F.col("description"), F.lit("")))
    return df.filter(t.contains(F.lit(q)) | d.contains(F.lit(q)))


def _c(c):
    return F.col(c) if isinstance(c, str) else c

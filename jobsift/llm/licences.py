"""Licence scan: digests of whole normalised texts, joined to those of known licences.

Case, punctuation, white space, copyright lines and variant spellings don't count. Both a
document and each of its lines are looked up as entire texts, so a file that is a licence and
a one-line notice in other text are both found, and nothing is found by a mere mention. An
SPDX line may name several licences; each is looked up.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm.licence_texts import KNOWN, SPELLINGS

#: A year, or what a template has in its place.
_YEAR = r"[\[<{(]?(?:\d{4}|yyyy\b|year\b)"
#: Words that continue a sentence about copyright; any other capitalised word names a holder.
_NO_HOLDER = ("notices?|holders?|owners?|licen[cs]es?|laws?|acts?|treaty|interests?|permissions?|protection|statements?|"
              "disclaimers?|status|infringement|and|or|in|on|of|to|is|are|as|for|with|which|that")
#: Lines that say who has the copyright, but not wrapped sentences that begin with the word.
_COPYRIGHT = (r"(?m)^[^\p{L}\n]*(?:"
              rf"(?i:copyright[ \t:,]*(?:\(c\)|©|{_YEAR})|©|\(c\)[ \t]*{_YEAR}|all rights reserved)"
              rf"|(?i:copyright)[ \t:]+(?i:by[ \t]+)?(?i:the[ \t]+)?(?!(?i:{_NO_HOLDER})\b)\p{{Lu}})[^\n]*$")

_SPDX = r"(?i)^[^\p{L}\p{N}]*spdx-license-identifier:"
#: In SPDX lines, a plus after a GNU licence is the older form of "or later".
_GNU_PLUS = r"(?i)((?:GPL|GFDL)-[\d.]+)\+"
_SLOTS = 16 ** 3


def canonical(text: Column) -> Column:
    """The words of a text that tell licences apart, joined by single spaces."""
    out = F.lower(F.regexp_replace(text, _COPYRIGHT, " "))
    out = F.concat(F.lit(" "), F.regexp_replace(out, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for variant, spelling in SPELLINGS.items():
        out = F.replace(out, F.lit(f" {variant} "), F.lit(f" {spelling} "))
    return F.btrim(out)


def known_digests(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """digest and licence of each known text; by default the library's own list."""
    rows = F.from_json(F.lit(json.dumps(texts or KNOWN)), "array<array<string>>")
    known = spark.range(1).select(F.explode(rows).alias("row")).select(F.col("row")[0].alias("licence"), F.col("row")[1].alias("text"))
    return known.select(F.sha2(canonical(F.col("text")), 256).alias("digest"), "licence").dropDuplicates(["digest"])


def _single_names(line: Column) -> Column:
    """An SPDX line as one line per licence that it names; any other line as it is."""
    names = F.split(F.regexp_replace(line, _SPDX, ""), r"(?i)[()]|\s(?:or|and|with)\s")
    later = F.transform(names, lambda n: F.concat(F.lit("SPDX-License-Identifier: "), F.regexp_replace(n, _GNU_PLUS, "$1-or-later")))
    return F.when(line.rlike(_SPDX), later).otherwise(F.array(line))


def _finder(known: DataFrame) -> Callable[[Column], Column]:
    """The licence of a digest, or null. Digests lie in slots by their first digits, as a
    map is searched from end to end."""
    slots: list[dict[str, str]] = [{} for _ in range(_SLOTS)]
    for row in known.select("digest", "licence").collect():
        slots[int(row.digest[:3], 16)][row.digest] = row.licence
    table = F.from_json(F.lit(json.dumps(slots)), "array<map<string,string>>")
    return lambda digest: F.try_element_at(F.get(table, F.conv(F.substring(digest, 1, 3), 16, 10).cast("int")), digest)


def scan(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Licences of every document.

    Returns per row of ``docs``: doc_id, digest (of the whole canonical text), licence (of
    the whole text, or null) and notices (sorted licences of which a line is the whole text;
    empty if none). Null and empty texts match nothing. Repeated rows each get the same
    answer. ``known`` has digest and licence, each digest once. Whole texts meet it in a hash
    join, for which the library's own list, small and fixed, is sent to every task. Lines are
    looked up in a copy of ``known`` that is part of the plan, as a text has many.
    """
    listed = F.broadcast(known_digests(docs.sparkSession)) if known is None else known
    licence_of = _finder(listed)
    text = F.coalesce("text", F.lit(""))
    lines = F.flatten(F.transform(F.filter(F.split(text, "\n"), lambda x: F.length(x) > 0), _single_names))
    digests = F.transform(lines, lambda x: F.sha2(canonical(x), 256))
    notices = F.array_sort(F.array_distinct(F.filter(F.transform(digests, licence_of), lambda x: x.isNotNull())))
    own = docs.select("doc_id", F.sha2(canonical(text), 256).alias("digest"), notices.alias("notices"))
    return own.join(listed.select("digest", "licence"), "digest", "left").select("doc_id", "digest", "licence", "notices")

"""Checks of the evidence that model replies quote: is it in the post that they are about?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions import vocab
from jobsift.functions.json import get, is_array, is_object, is_string, parse_strict
from jobsift.functions.text import WS, is_blank, text
from jobsift.operators.extract import reply_json

#: Post columns in which a quoted fragment may stand.
SOURCE_FIELDS = ["title", "company", "location", "salary", "deadline", "source_post_date", "source", "url", "description"]


def _spaced(c: Column | str) -> Column:
    """White space runs as one space, none at the ends; case kept."""
    return F.trim(F.regexp_replace(text(c), WS, " "))


def _stated(v: Column) -> Column:
    """Whether a value is a non-blank string or a list that holds one."""
    said = lambda x: is_string(x) & ~is_blank(F.try_variant_get(x, "$", "string"))
    items = F.coalesce(F.try_variant_get(v, "$", "array<variant>"), F.array().cast("array<variant>"))
    return said(v) | (is_array(v) & F.exists(items, said))


def claimed_facts(replies: DataFrame) -> DataFrame:
    """One row per fact that a reply states: reply_id, post_id, fact, fragment.

    ``fragment`` is the evidence quoted for it, null when there is none. Replies that aren't
    one JSON object (plain or fenced) with an ``evidence`` object give no rows.
    """
    parsed = replies.select("reply_id", "post_id", parse_strict(reply_json(F.col("reply"))).alias("v"))
    parsed = parsed.filter(is_object(F.col("v")) & is_object(get(F.col("v"), "$.evidence")))

    def fact(name: str) -> Column:
        quoted = get(F.col("v"), f"$.evidence.{name}")
        quoted_text = F.try_variant_get(quoted, "$", "string")
        return F.when(_stated(get(F.col("v"), f"$.{name}")), F.struct(
            F.lit(name).alias("fact"), F.when(is_string(quoted) & ~is_blank(quoted_text), quoted_text).alias("fragment")))

    facts = F.explode(F.array_compact(F.array(*[fact(k) for k in vocab.EVIDENCE_KEYS])))
    return parsed.select("reply_id", "post_id", facts.alias("f")).select("reply_id", "post_id", "f.fact", "f.fragment")


def check_grounding(replies: DataFrame, posts: DataFrame) -> DataFrame:
    """Whether each claimed fact's evidence is in its post: reply_id, fact, fragment, status.

    ``status`` is the first that applies of no_evidence, no_post (a blank or unknown post_id),
    found (within one field of any post with that id) and not_found. Case counts; the amount
    of white space doesn't. Texts are read only for posts that a quotation refers to.
    """
    claims = claimed_facts(replies)
    quoted = claims.filter(F.col("fragment").isNotNull() & ~is_blank("post_id"))
    fields = F.array(*[_spaced(c) for c in SOURCE_FIELDS])
    sources = posts.join(quoted.select(F.col("post_id").alias("id")), "id", "left_semi").select(
        F.col("id").alias("post_id"), fields.alias("fields")).distinct()
    fragment = _spaced("fragment")
    hits = (quoted.join(sources, "post_id").groupBy("reply_id", "fact")
            .agg(F.bool_or(F.exists("fields", lambda f: F.instr(f, fragment) > 0)).alias("hit")))
    status = (F.when(F.col("fragment").isNull(), "no_evidence").when(F.col("hit").isNull(), "no_post")
              .when(F.col("hit"), "found").otherwise("not_found"))
    return claims.join(hits, ["reply_id", "fact"], "left").select("reply_id", "fact", "fragment", status.alias("status"))

"""Opportunity classification from visible evidence only, and seniority inference."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions import vocab
from jobsift.functions.dates import as_of_date, parse_deadline
from jobsift.functions.text import has_part, is_blank, join_text, norm, once, word_pattern

DEFAULT_AS_OF = date(2026, 8, 8)


def job_words_found(text: Column, words=vocab.JOB_WORDS) -> Column:
    """Distinct whole-word matches of ``words`` in ``text``, sorted alphabetically.

    One regular-expression pass finds every occurrence; alternatives are tried in list
    order at each position, and the trailing word boundary makes 'internship' win over
    'intern' where both start.
    """
    found = F.regexp_extract_all(text, F.lit("(" + word_pattern(words) + ")"), 1)
    return F.array_sort(F.array_distinct(found))


def classify_struct(title: Column, company: Column, url: Column, description: Column,
                    deadline_parsed: Column, as_of: date = DEFAULT_AS_OF) -> Column:
    """A ``struct<label, uncertainty, reasons array<string>>`` following the rules in order:
    expired deadline, past event, enough evidence, otherwise uncertain."""
    expired = F.to_date(deadline_parsed) < as_of_date(as_of)

    def decision(label: str, uncertainty: str, reasons: Column) -> Column:
        return F.struct(F.lit(label).alias("label"), F.lit(uncertainty).alias("uncertainty"),
                        reasons.alias("reasons"))

    def by_text(text: Column) -> Column:
        past_event = has_part(text, vocab.PAST_MARKERS) & has_part(text, vocab.EVENT_WORDS)
        return (F.when(past_event, decision("not_current", "low", F.array(F.lit("job-related content describes a past event"))))
                .otherwise(once(job_words_found(text), lambda signals: _by_evidence(title, company, url, signals, decision))))

    return (F.when(F.coalesce(expired, F.lit(False)), decision("not_current", "low", F.array(
                F.concat(F.lit("closing date passed ("), F.date_format(deadline_parsed, "yyyy-MM-dd"), F.lit(")")))))
            .otherwise(once(norm(join_text(title, description)), by_text)))


def _by_evidence(title: Column, company: Column, url: Column, signals: Column, decision: Callable[..., Column]) -> Column:
    """The decision on a post that is neither expired nor about a past event; ``signals`` are its job words."""
    has_title, has_company, has_url = ~is_blank(title), ~is_blank(company), ~is_blank(url)
    has_job = F.size(signals) > 0
    evidence = F.array_compact(F.array(
        F.when(has_title, F.lit("title provided")),
        F.when(has_company, F.lit("company provided")),
        F.when(has_url, F.lit("source/application link provided")),
        F.when(has_job, F.concat(F.lit("job language: "), F.array_join(F.slice(signals, 1, 3), ", ")))))
    missing = F.array_compact(F.array(
        F.when(~has_company, F.lit("company")),
        F.when(~has_url, F.lit("source/application link")),
        F.when(~has_job, F.lit("clear role or application language"))))
    missing_text = F.when(F.size(missing) == 0, F.lit("verification")).otherwise(F.array_join(missing, ", "))
    return (F.when(has_job & has_title & has_company & has_url, decision("likely_opportunity", "low", evidence))
            .otherwise(decision("uncertain", "medium", F.concat(evidence, F.array(
                F.concat(F.lit("not enough evidence; missing "), missing_text))))))


def classify_posts(df: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Add ``opportunity_status``, ``status_uncertainty`` and ``status_why`` (reasons joined by '; ')."""
    deadline = F.col("deadline_parsed") if "deadline_parsed" in df.columns else parse_deadline("deadline")
    d = classify_struct(F.col("title"), F.col("company"), F.col("url"), F.col("description"), deadline, as_of)
    return (df.withColumn("_decision", d)
            .withColumn("opportunity_status", F.col("_decision.label"))
            .withColumn("status_uncertainty", F.col("_decision.uncertainty"))
            .withColumn("status_why", F.array_join(F.col("_decision.reasons"), "; "))
            .drop("_decision"))


def split_eligible(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(eligible, excluded): excluded posts are those classified ``not_current``."""
    excluded = F.col("opportunity_status") == "not_current"
    return classified.filter(~excluded), classified.filter(excluded)


def level_of(title: Column | str, description: Column | str, text: Column | None = None) -> Column:
    """Seniority: title markers first (internship, graduate, junior, senior), then the
    title-plus-description text (mid level, senior), else 'unknown'. ``text`` is that text,
    normalised, where a caller has it already."""
    def by_title(t: Column) -> Column:
        out = None
        for level, markers in vocab.TITLE_LEVEL_MARKERS:
            cond = has_part(t, markers)
            out = F.when(cond, F.lit(level)) if out is None else out.when(cond, F.lit(level))
        return (out.when(has_part(t, vocab.SENIOR_MARKERS), F.lit("senior"))
                .otherwise(once(norm(join_text(title, description)) if text is None else text, by_text)))

    def by_text(x: Column) -> Column:
        return (F.when(has_part(x, vocab.MID_LEVEL_MARKERS), F.lit("mid_level"))
                .when(has_part(x, vocab.SENIOR_MARKERS), F.lit("senior"))
                .otherwise(F.lit("unknown")))

    return once(norm(title), by_title)


def infer_level(df: DataFrame, out: str = "level") -> DataFrame:
    return df.withColumn(out, level_of("title", "description"))

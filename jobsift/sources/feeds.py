"""Provider payloads landed as files: parse each body once, explode its records.

Input is a table of landed files (``file_id, file_name, provider, board,
source_requested, collected_at, body``), as produced by loading ``*.json`` files with
``spark.read.text(path, wholetext=True)`` plus ``_metadata`` columns, or stored as such.
Every reader keeps ``file_id`` and the record's 0-based ``pos`` in its array.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions.dates import epoch_millis_to_iso_utc
from jobsift.functions.json import get, get_text, has_key, is_array, is_number, is_object, parse_strict
from jobsift.functions.text import strip_html_text
from jobsift.operators.normalise import field_columns, native_fields
from jobsift.operators.ordering import with_position

PROVIDERS = ["remotive", "remoteok", "greenhouse", "lever", "nested"]
FALLBACK_SOURCE = "sample"
#: Adapters for further providers: each turns a record (a variant) into named text columns,
#: under the structured names or any of their aliases.
Adapters = Mapping[str, Callable[[Column], dict[str, Column]]]
PROVENANCE = ["file_id", "provider", "board", "source_requested", "collected_at"]


def load_feed_dir(spark: SparkSession, path: str, provider: str, board: str | None = None,
                  source_requested: str | None = None) -> DataFrame:
    """Landed ``*.json`` files in a folder as a feed-file table (one row per file).

    ``file_id`` is the file's position in name order, so reruns number files the same way.
    """
    files = (spark.read.option("wholetext", "true").option("pathGlobFilter", "*.json").text(path)
             .select(F.col("value").alias("body"), F.col("_metadata.file_name").alias("file_name"),
                     F.col("_metadata.file_modification_time").alias("_mtime")))
    numbered = with_position(files, ["file_name"], name="file_id")
    return numbered.select(
        "file_id", "file_name", F.lit(provider).alias("provider"), F.lit(board).cast("string").alias("board"),
        F.lit(source_requested or provider).alias("source_requested"),
        F.col("_mtime").cast("timestamp_ntz").alias("collected_at"), "body")


def _parsed(files: DataFrame) -> DataFrame:
    return files.withColumn("_v", parse_strict(F.col("body")))


def _jobs(v: Column) -> Column:
    return F.try_variant_get(v, "$.jobs", "array<variant>")


def _elements(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def _explode(df: DataFrame, records: Column, keep: list[str]) -> DataFrame:
    return df.select(*keep, F.posexplode(records).alias("pos", "rec")).withColumn("pos", F.col("pos").cast("int"))


def _records_with_shape(files: DataFrame, keep: list[str], filter_listed: bool) -> DataFrame:
    df = _parsed(files).withColumn("_bare", is_array(F.col("_v")))
    v = F.col("_v")
    records = (F.when(is_object(v) & has_key(v, "jobs"), _jobs(v))
               .when(is_array(v), _elements(v))
               .when(is_object(v), F.array(v)))
    out = _explode(df, records, keep + ["_bare"])
    rec = F.col("rec")
    ok = is_object(rec)
    if filter_listed:
        ok = ok & (~F.col("_bare") | has_key(rec, "position") | has_key(rec, "title"))
    return out.filter(ok).drop("_bare")


def read_feed_records(files: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Records as a feed directory yields them (bare arrays keep only post-like objects)."""
    keep = keep if keep is not None else [c for c in PROVENANCE if c in files.columns]
    return _records_with_shape(files, keep, filter_listed=True)


def read_export_records(files: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Records of a user export: every array element is kept, notices included.

    An object whose ``jobs`` is missing or not an array is taken as the single record.
    """
    keep = keep if keep is not None else [c for c in PROVENANCE if c in files.columns]
    df = _parsed(files)
    v = F.col("_v")
    jobs = _jobs(v)
    records = (F.when(is_object(v) & jobs.isNotNull(), jobs)
               .when(is_array(v), _elements(v))
               .when(is_object(v), F.array(v)))
    return _explode(df, records, keep)


def unreadable_files(files: DataFrame) -> DataFrame:
    """Files whose body is empty or not valid JSON, with a reason."""
    df = _parsed(files)
    reason = F.when(F.trim(F.coalesce("body", F.lit(""))) == "", F.lit("empty body")).otherwise(F.lit("invalid JSON"))
    return df.filter(F.col("_v").isNull()).select("file_id", "file_name", reason.alias("reason"))


def records_as_json(records: DataFrame) -> DataFrame:
    return records.withColumn("record", F.to_json("rec")).drop("rec")


def _of(files: DataFrame, provider: str) -> DataFrame:
    return files.filter(F.col("provider") == provider)


def _s(path: str) -> Column:
    return get_text(F.col("rec"), path)


def flatten_remotive(files: DataFrame) -> DataFrame:
    """Envelope feeds: one row per element of the ``jobs`` array, raw keys as text."""
    df = _parsed(_of(files, "remotive"))
    out = _explode(df, F.when(is_object(F.col("_v")), _jobs(F.col("_v"))), ["file_id"])
    return out.select("file_id", "pos", *[_s(f"$.{k}").alias(k) for k in (
        "id", "title", "company_name", "candidate_required_location", "salary", "deadline",
        "publication_date", "url", "description")])


def flatten_remoteok(files: DataFrame) -> DataFrame:
    """Bare-array feeds: object elements with a ``position`` key; ``pos`` counts the notice."""
    df = _parsed(_of(files, "remoteok"))
    out = _explode(df, F.when(is_array(F.col("_v")), _elements(F.col("_v"))), ["file_id"])
    out = out.filter(is_object(F.col("rec")) & has_key(F.col("rec"), "position"))
    tags = F.try_variant_get(F.col("rec"), "$.tags", "array<string>")
    return out.select("file_id", "pos", _s("$.id").alias("id"), _s("$.position").alias("position"),
                      _s("$.company").alias("company"), _s("$.location").alias("location"),
                      _s("$.date").alias("date"), _s("$.salary_min").alias("salary_min"),
                      _s("$.salary_max").alias("salary_max"), F.array_join(tags, ", ").alias("tags"),
                      _s("$.description").alias("description"), _s("$.url").alias("url"))


def _e(path: str) -> Column:
    return F.coalesce(_s(path), F.lit(""))


def _greenhouse_fields(board: Column) -> dict[str, Column]:
    return {"id": F.concat(F.lit("greenhouse-"), F.coalesce(board, F.lit("")), F.lit("-"), _e("$.id")),
            "title": _e("$.title"), "company": F.coalesce(board, F.lit("")),
            "location": _e("$.location.name"), "description": strip_html_text(_s("$.content")),
            "source_post_date": _e("$.updated_at"), "url": _e("$.absolute_url")}


def flatten_greenhouse(files: DataFrame) -> DataFrame:
    """Hosted-board feeds: board-scoped ids, company = board, HTML content as text."""
    df = _parsed(_of(files, "greenhouse"))
    out = _explode(df, F.when(is_object(F.col("_v")), _jobs(F.col("_v"))), ["file_id", "board"])
    return out.filter(is_object(F.col("rec"))).select("file_id", "pos", *_named(_greenhouse_fields(F.col("board"))))


def _lever_fields(site: Column) -> dict[str, Column]:
    created = get(F.col("rec"), "$.createdAt")
    iso = F.when(is_number(created), epoch_millis_to_iso_utc(F.try_variant_get(created, "$", "bigint")))
    return {"id": F.concat(F.lit("lever-"), F.coalesce(site, F.lit("")), F.lit("-"), _e("$.id")),
            "title": _e("$.text"), "company": F.coalesce(site, F.lit("")),
            "location": _e("$.categories.location"), "description": _e("$.descriptionPlain"),
            "source_post_date": F.coalesce(iso, F.lit("")), "url": _e("$.hostedUrl")}


def flatten_lever(files: DataFrame) -> DataFrame:
    """Postings-API feeds: site-scoped ids, title from ``text``, epoch-ms creation as ISO UTC."""
    df = _parsed(_of(files, "lever"))
    out = _explode(df, F.when(is_array(F.col("_v")), _elements(F.col("_v"))), ["file_id", "board"])
    return out.filter(is_object(F.col("rec"))).select("file_id", "pos", *_named(_lever_fields(F.col("board"))))


def _nested_fields() -> dict[str, Column]:
    skills = F.try_variant_get(F.col("rec"), "$.skills", "array<string>")
    return {"id": _s("$.job.id"), "title": _s("$.job.title"), "company": _s("$.organisation.name"),
            "location": F.concat_ws(", ", _s("$.place.city"), _s("$.place.country")),
            "deadline": _s("$.application.deadline"), "url": _s("$.application.url"),
            "skills": F.array_join(skills, ", "), "description": _s("$.description")}


def _named(fields: dict[str, Column]) -> list[Column]:
    return [c.alias(k) for k, c in fields.items()]


def flatten_nested(files: DataFrame) -> DataFrame:
    """Nested records (job, organisation, place, application, skills) as flat columns."""
    recs = read_export_records(_of(files, "nested"), ["file_id"])
    return recs.filter(is_object(F.col("rec"))).select("file_id", "pos", *_named(_nested_fields()))


def provider_fields(files: DataFrame, adapters: Adapters | None = None) -> DataFrame:
    """Native fields (``f_*``/``t_*``) of every provider's records, ready for field mapping.

    ``adapters`` read the files of providers that aren't known here.

    Envelope and bare-array records are read key by key; greenhouse, lever and nested
    records are reshaped straight into the structured names (scoped ids, mapped fields).
    """
    keep = [c for c in PROVENANCE if c in files.columns]
    plain = native_fields(read_feed_records(files.filter(F.col("provider").isin("remotive", "remoteok")), keep))
    gh_df = _parsed(_of(files, "greenhouse"))
    gh = _explode(gh_df, F.when(is_object(F.col("_v")), _jobs(F.col("_v"))), keep).filter(is_object(F.col("rec")))
    gh = gh.select(*keep, "pos", *field_columns(_greenhouse_fields(F.col("board"))))
    lv_df = _parsed(_of(files, "lever"))
    lv = _explode(lv_df, F.when(is_array(F.col("_v")), _elements(F.col("_v"))), keep).filter(is_object(F.col("rec")))
    lv = lv.select(*keep, "pos", *field_columns(_lever_fields(F.col("board"))))
    ns = read_export_records(_of(files, "nested"), keep).filter(is_object(F.col("rec")))
    ns = ns.select(*keep, "pos", *field_columns(_nested_fields()))
    out = plain.unionByName(gh).unionByName(lv).unionByName(ns)
    for provider, named in (adapters or {}).items():
        recs = read_export_records(_of(files, provider), keep).filter(is_object(F.col("rec")))
        out = out.unionByName(recs.select(*keep, "pos", *field_columns(named(F.col("rec")))))
    return out


def source_fallback(files: DataFrame, requested: list[str] | None = None,
                    fallback: str = FALLBACK_SOURCE) -> DataFrame:
    """Per requested provider, its own records, or the fallback source's records labelled
    ``'{fallback} (fallback from {p})'`` when its own files yielded none."""
    requested = requested or PROVIDERS
    unknown = [p for p in requested if p not in PROVIDERS]
    if unknown:
        raise ValueError(f"unknown provider(s): {', '.join(unknown)}")
    spark = files.sparkSession
    recs = records_as_json(read_feed_records(files, ["file_id", "provider", "source_requested"]))
    own = recs.filter(F.col("source_requested") != fallback)
    sample = recs.filter(F.col("source_requested") == fallback).select("file_id", "pos", "record")
    wanted = spark.createDataFrame([(p,) for p in requested], "requested string")
    counts = own.groupBy(F.col("provider").alias("requested")).agg(F.count(F.lit(1)).alias("_n"))
    status = wanted.join(counts, "requested", "left").select("requested", F.coalesce("_n", F.lit(0)).alias("_n"))
    served = own.join(F.broadcast(status.filter("_n > 0")), own.provider == status.requested).select(
        "requested", F.col("requested").alias("source_used"), "file_id", "pos", "record")
    empty = F.broadcast(status.filter("_n = 0").select("requested"))
    fell_back = sample.crossJoin(empty).select(
        "requested", F.concat(F.lit(fallback + " (fallback from "), F.col("requested"), F.lit(")")).alias("source_used"),
        "file_id", "pos", "record")
    return served.unionByName(fell_back)

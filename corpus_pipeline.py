"""The corpus pipeline: from raw documents to training sequences, in five stages.

Each stage takes the documents that its predecessor kept. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm import jobs, language, near_dedup, packing, quality_rules, substring_dedup
from jobsift.llm.storage import stored
from jobsift.llm.tokens import vocabulary_file
from jobsift.sources.tables import table_path

#: A document whose language is less likely than this is rejected.
LEAST_LANGUAGE_SCORE = 0.5


def _aside(docs: DataFrame) -> dict[str, str]:
    """Names for all columns but doc_id and text that no operator uses for its own results."""
    return {c: f"_own_{c}" for c in docs.columns if c not in ("doc_id", "text")}


def _restored(docs: DataFrame, own: dict[str, str], columns: list[str]) -> DataFrame:
    return docs.select("doc_id", "text", *[F.col(name).alias(c) for c, name in own.items()]).select(*columns)


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that break the quality rules of their language and source.

    Only the rules' counts are stored on the way, not the texts. Rows without a doc_id stay.
    """
    facts = quality_rules.stored_measures(docs.select("doc_id", "text", "lang", "source"), without=["text"])
    failed = quality_rules.judge(facts).filter("not kept").select("doc_id")
    return docs.join(failed, "doc_id", "left_anti").select(*docs.columns)


def languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or a recognisable language; set ``lang`` to what the text says."""
    own = _aside(docs)
    named = language.identify(docs.withColumnsRenamed(own), language.train(docs))
    sure = (F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return _restored(named.filter(sure).withColumn(own["lang"], F.col("lang_pred")), own, docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    dropped = near_dedup.near_duplicates(docs).filter("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; drop documents of which nothing is left."""
    own = _aside(docs)
    cleaned = substring_dedup.remove_repeated_passages(docs.withColumnsRenamed(own)).filter("n_removed = 0 or n_removed < n_words")
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return _restored(cleaned.withColumn(own["n_chars"], length), own, docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences with their token ids."""
    return packing.document_pieces(docs, vocabulary_file(jobs.WORD_VOCABULARY))


STAGES = [("quality rules", quality), ("language", languages), ("near-duplicates", near_duplicates),
          ("repeated passages", passages), ("packing", sequences)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``, each stored before the next reads it."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs

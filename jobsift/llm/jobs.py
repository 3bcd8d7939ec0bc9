"""Corpus jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

Every job reads the whole ``documents`` table (doc_id, text, lang, source, n_chars) and
applies one operator with its production settings. Those that learn keep a quarter of the
documents, chosen by a checksum of their ids, out of training, so the result shows how the
model does on texts that it hasn't seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm import (alignment, collocations, compression_quality, language, licences, merge_automaton, near_dedup,
                         packing, quality_rules, rank_merging, substring_dedup, token_store)
from jobsift.llm.tokens import vocabulary_file
from jobsift.session import run_folder
from jobsift.sources.tables import table_path

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def held_out() -> Column:
    """Whether a document is kept out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence that each document is, and the licence notices among its lines."""
    return licences.scan(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each token id lies once documents are packed into training sequences."""
    docs = _table(spark, data_dir, "documents")
    return packing.piece_report(packing.document_pieces(docs, vocabulary_file(WORD_VOCABULARY)))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of what they decode to."""
    return merge_automaton.round_trip(_table(spark, data_dir, "documents"), vocabulary_file(WORD_VOCABULARY))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of being good text, learned from ``labels``."""
    docs = _table(spark, data_dir, "documents")
    model = compression_quality.train(docs, _table(spark, data_dir, "labels").filter(~held_out()))
    scored = compression_quality.score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts that the quality rules use and whether each document passes them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    return quality_rules.judge(quality_rules.stored_measures(docs, without=["text"])).drop("lang", "source")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a keyed store of all documents' token ids and look every document up in it."""
    docs = _table(spark, data_dir, "documents")
    path = run_folder(spark, "llm", "token_store")
    token_store.write_store(docs, path, vocabulary_file(BYTE_VOCABULARY))
    return token_store.store_report(token_store.read_ids(docs.select("doc_id"), path))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats an earlier one, and a digest of what is left."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return substring_dedup.removal_report(substring_dedup.remove_repeated_passages(docs))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from the ``lang`` of the others."""
    docs = _table(spark, data_dir, "documents")
    model = language.train(docs.filter(~held_out()))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document's tokens in two vocabularies line up, and how usual its links are."""
    return alignment.align_documents(_table(spark, data_dir, "documents"), vocabulary_file(BYTE_VOCABULARY),
                                     vocabulary_file(PIECE_VOCABULARY))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bytes and tokens of each document, and whether it is longer than a model's context."""
    return rank_merging.count_tokens(_table(spark, data_dir, "documents"), vocabulary_file(WORD_VOCABULARY))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, data_dir, "documents"))

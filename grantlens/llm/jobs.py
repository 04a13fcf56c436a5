"""Runnable corpus jobs: each reads the tables under ``location`` and returns its result.

Every function has the signature ``(spark, location) -> DataFrame`` and applies the default
parameters; the operators in the other modules take these as arguments.  Classifiers learn
from labelled documents only, and never from those marked ``held_out``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from grantlens.llm.collocations import mine_collocations
from grantlens.llm.common import id_remainder, read_table
from grantlens.llm.decontamination import find_leaks
from grantlens.llm.language import fit_language_filters, identify_language
from grantlens.llm.naming import find_copies
from grantlens.llm.ngram_join import similar_documents
from grantlens.llm.packing import pack_documents
from grantlens.llm.pieces import decode_ids, encode_texts
from grantlens.llm.sharding import assign_shards
from grantlens.llm.toxicity import fit_toxicity, score_toxicity

SHARD_BYTES = 8 << 20


def _documents(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "documents")


def group_similar_documents(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents linked by shared word 5-grams."""
    return similar_documents(_documents(spark, location))


def score_document_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity score of every document."""
    documents = _documents(spark, location).select("doc_id", "text")
    held_out = F.coalesce(id_remainder("doc_id", 5) == 0, F.lit(False))
    model = fit_toxicity(documents, read_table(spark, location, "labels").where(~held_out))
    return (score_toxicity(documents, model)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                    "toxic_terms"))


def pack_document_sequences(spark: SparkSession, location: str) -> DataFrame:
    """Places of all documents' tokens in training sequences."""
    return pack_documents(_documents(spark, location), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def shard_documents(spark: SparkSession, location: str) -> DataFrame:
    """Shard of every document, each within the byte limit."""
    return assign_shards(_documents(spark, location), limit_bytes=SHARD_BYTES)


def find_document_copies(spark: SparkSession, location: str) -> DataFrame:
    """Exact copies among all documents, and which of them stays."""
    return find_copies(_documents(spark, location))


def identify_document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Predicted language of every document."""
    documents = _documents(spark, location)
    held_out = F.coalesce(id_remainder("doc_id", 4) == 2, F.lit(False))
    filters = fit_language_filters(documents.where(~held_out))
    return (identify_language(documents.select("doc_id", "text"), filters)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def encode_document_pieces(spark: SparkSession, location: str) -> DataFrame:
    """Piece ids of every document, and the SHA-256 of the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = decode_ids(encode_texts(_documents(spark, location), model), model)
    return decoded.select("doc_id", "ids", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def find_benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """How much of every document stands in the benchmark's items, and in how many of them."""
    leaks = find_leaks(_documents(spark, location), read_table(spark, location, "benchmark"))
    return leaks.select("doc_id", F.col("n_words").cast("long").alias("n_words"), F.col("n_hit").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")


def mine_document_collocations(spark: SparkSession, location: str) -> DataFrame:
    """The strongest collocations of every language."""
    return mine_collocations(_documents(spark, location))

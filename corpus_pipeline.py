"""A text corpus made ready for training, stage by stage.

Every stage works on all documents that the one before it kept, and its result is written
as Parquet before the next one reads it.  The first four return documents; the last one
returns where each document's tokens stand in the training sequences.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from grantlens.llm.common import read_table, written
from grantlens.llm.language import UNDETERMINED, fit_language_filters, identify_language
from grantlens.llm.naming import find_copies
from grantlens.llm.ngram_join import similar_documents
from grantlens.llm.packing import pack_documents
from grantlens.llm.toxicity import fit_toxicity, score_toxicity

FILE_BITS = 40    # of a row's number are its place in its file


def keep_known_languages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents whose language cannot be told: without letters, or like no known language."""
    return (identify_language(docs, fit_language_filters(docs), prediction="_language", score="_score")
            .where((F.col("_language") != UNDETERMINED) & (F.col("_score") > 0)).select(*docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = fit_toxicity(docs, read_table(spark, location, "labels"))
    return score_toxicity(docs, model, score="_score", found="_terms").where("_score < 0.5").select(*docs.columns)


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number ``_row`` for every row; ids may be null or repeated.

    Rows read straight from Parquet files are numbered by file and place, which stay the same
    each time they are read.  Others are stored first, which takes as much disk as all the texts.
    The result of a join has to be stored before, since it may repeat a row of a file.
    """
    try:
        placed = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    except AnalysisException:
        return written(docs.withColumn("_row", F.monotonically_increasing_id()))
    files = [r[0] for r in placed.select("_file").distinct().orderBy("_file").collect()]
    numbers = docs.sparkSession.createDataFrame([(f, i << FILE_BITS) for i, f in enumerate(files)], "_file string, _first long")
    return (placed.join(F.broadcast(numbers), "_file")
            .select(*docs.columns, (F.col("_first") + F.col("_place")).alias("_row")))


def drop_copies(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep one row, one with the largest id, of each group of equal texts."""
    rows = _numbered(docs)
    copies = find_copies(rows.withColumn("_place", F.struct("doc_id", "_row")), key="_place")
    return rows.join(copies.where("kept").select("_place._row"), "_row", "left_semi").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep one row, one with the smallest id, of each group of similar texts."""
    rows = _numbered(docs)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    kept = (similar_documents(rows, key="_row").join(rows.select("_row", "doc_id"), "_row")
            .groupBy("component_id").agg(F.min(place).alias("first")).select("first._row"))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` under ``sf_dir``; returns the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs

"""The stages of the corpus pipeline on rows with repeated and missing ids."""

from __future__ import annotations

import os

from corpus_pipeline import _numbered, drop_copies, drop_near_copies, keep_known_languages

LONG = " ".join(f"word{i}" for i in range(60))


def test_one_row_of_each_text_stays_whatever_its_id(spark):
    rows = [(1, "a"), (1, "a"), (2, "a"), (2, "a"), (None, "b"), (None, "c"), (3, "c"), (3, "d"), (None, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in drop_copies(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(2, "a"), (None, "b"), (3, "c"), (3, "d"), (None, None)], key=str)


def test_one_row_of_similar_texts_stays_whatever_its_id(spark):
    rows = [(5, LONG), (5, LONG + " end"), (4, LONG + " more"), (None, LONG + " last"), (None, "another text"), (5, "a third one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in drop_near_copies(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(4, LONG + " more"), (None, "another text"), (5, "a third one")], key=str)


def test_texts_like_no_known_language_are_dropped(spark):
    rows = [(i, "the stone and the river", "en") for i in range(20)] + [(20, "камень и река", None), (21, "the river", None), (22, "12", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in keep_known_languages(spark, docs, "").collect()) == [*range(20), 21]


def test_documents_in_files_are_numbered_without_a_copy(spark, tmp_path):
    spark.range(100).selectExpr("id % 7 as doc_id", "'the same text' as text").repartition(3).write.parquet(str(tmp_path / "docs"))
    stored = lambda: set(os.listdir(folder)) if os.path.exists(folder := spark.conf.get("spark.checkpoint.dir")) else set()
    before = stored()
    rows = _numbered(spark.read.parquet(str(tmp_path / "docs")))
    numbers = {r[0] for r in rows.select("_row").collect()}
    assert len(numbers) == 100 and numbers == {r["_row"] for r in rows.collect()}
    assert stored() == before

"""Long texts without spaces, and ratings that a quality model can learn little from."""

from __future__ import annotations

import os
import random
import time

import pytest

from grantlens.llm.pieces import END, encode_texts, pieces_of
from grantlens.llm.quality import fit_quality, grade_texts


@pytest.fixture
def model_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder with tokenizer files")
    return os.path.join(folder, "piece_bpe_32k.model")


def unbroken(n: int) -> str:
    return "".join(random.Random(n).choices("的一是不了人我在有他这中大来上国", k=n))


def test_unbroken_text_is_encoded_as_the_library_does(spark, model_file):
    text = unbroken(40_000)
    rows = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert list(encode_texts(rows, model_file, chunk_chars=9_000).first()["ids"]) == pieces_of(model_file).library.encode(text)


def test_time_grows_with_the_length_of_an_unbroken_text(model_file):
    pieces, seconds = pieces_of(model_file), []
    for n in (20_000, 20_000, 160_000):    # the first run fills the memory of splits
        text, start = " " + unbroken(n), time.perf_counter()
        assert pieces.through(text, 0, len(text), END, with_ids=True)
        seconds.append(time.perf_counter() - start)
    assert seconds[2] < 24 * seconds[1]    # 8 times the length; quadratic time would take 64 times as long


@pytest.mark.parametrize("grades, expected, tail", [([3, 3], 3.0, 1.0), ([None, None], None, None)])
def test_one_grade_or_none(spark, grades, expected, tail):
    """A column ``grade`` among the texts is left alone."""
    texts = spark.createDataFrame([(1, "some words", "x"), (2, None, "y")], "doc_id long, text string, grade string")
    ratings = spark.createDataFrame(list(zip([1, 2], grades)), "doc_id long, grade int")
    rows = grade_texts(texts, fit_quality(texts, ratings)).collect()
    assert {(r["doc_id"], r["grade"], r["expected_grade"], r["tail_probability"]) for r in rows} == {
        (1, "x", expected, tail), (2, "y", expected, tail)}

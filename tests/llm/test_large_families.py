"""Large families of near copies, and sets that the first partition does not spread enough."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from grantlens.llm import ngram_join
from grantlens.llm.ngram_join import Deals, similar_documents

BLOCK = 10


def test_a_family_is_compared_with_one_block_only(spark):
    """200 variants of one set and 15 strangers: only the strangers meet the other blocks."""
    draw = random.Random(5)
    base = np.arange(1, 201, dtype=np.uint64)
    sets = [np.sort(np.concatenate([np.delete(base, draw.sample(range(200), 8)), [np.uint64(1000 + i)]])) for i in range(200)]
    sets += [np.arange(5000 + 300 * i, 5200 + 300 * i, dtype=np.uint64) for i in range(15)]
    rows = spark.createDataFrame([(i, s.astype(np.uint64).tobytes()) for i, s in enumerate(sets)], "name long, shingles binary")
    gatherings = rows.select(F.lit(0).cast("long").alias("leader"), "name")
    sizes = gatherings.groupBy("leader").agg(F.count(F.lit(1)).alias("n"))
    compared = ngram_join._compare(ngram_join._first_round(gatherings, sizes, BLOCK), rows, 75)
    open_sets = {r["a"] for r in compared.where("not settled").collect()}
    assert open_sets and open_sets <= set(range(200, 215))
    second = ngram_join._second_round(compared, BLOCK)
    blocks = len(sets) // BLOCK + 1
    assert second.select("low", "high").distinct().count() < 3 * blocks < blocks * blocks / 2
    links = ngram_join._links(gatherings, rows, 75, BLOCK).collect()
    reached = {0}
    for _ in range(4):
        reached |= {i for link in links if reached & set(link) for i in link}
    assert reached == set(range(200))


def test_sets_are_dealt_until_they_fill_enough_segments():
    """With few segments many sets are unlucky once or more, and all find a deal."""
    deals = Deals(75, unlucky=0.9)
    draw = np.random.default_rng(1)
    places = [deals.place(np.unique(draw.integers(0, 1 << 63, n, dtype=np.uint64))) for n in range(1, 400)]
    assert any(deal > 0 for deal, _, _ in places) and all(spare >= 0 for _, _, spare in places)


def test_unlucky_sets_still_find_their_partners(spark):
    """Pairs of short made-up texts that differ in their last words."""
    draw = random.Random(2)
    texts = []
    for i in range(150):
        words = [f"w{draw.randrange(10_000)}" for _ in range(draw.randint(11, 60))]
        texts += [" ".join(words), " ".join([*words, "more"])]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in similar_documents(rows, unlucky=0.9).collect()}
    assert found == {i: i - i % 2 for i in range(len(texts))}


def test_common_signatures_change_only_how_work_is_dealt(spark):
    """Holders of a common signature, dealt to many tasks, still share one leader."""
    rows = [(7, 2 * n + 1) for n in range(1, 400)] + [(8, 2 * 500 + 1), (8, 2 * 501), (9, 2 * 600 + 1)]
    index = spark.createDataFrame(rows, "signature long, entry long").repartition(5)
    spare = spark.createDataFrame([(n, 0) for n in range(1, 700)], "name long, spare int")
    nothing = spark.createDataFrame([], "signature long, common boolean")
    one = spark.createDataFrame([(7, True)], "signature long, common boolean")
    expected = {(1, n) for n in range(1, 400)} | {(500, 500), (500, 501)}
    for common in (nothing, one):
        assert {tuple(r) for r in ngram_join._gatherings(index, common, spare).collect()} == expected

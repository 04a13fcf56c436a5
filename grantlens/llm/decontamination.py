"""Passages of benchmark items inside training documents, found and removed.

Items are cut into windows of ten consecutive words, after capitals, punctuation and spacing
are normalised away; an item with fewer words is one window.  The hashes of the windows are
broadcast.  Documents are scanned once, window by window, and every match of a hash is
verified by its words.  A benchmark with more windows than one broadcast may hold is compared
in several blocks.

Only Spark's own functions take part, and texts are shuffled only where they are rewritten.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from grantlens.llm.common import written

WINDOW = 10
BROADCAST_WINDOWS = 500_000     # occurrences in items; about 150 bytes each

_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"    # signs that separate words
_WITHIN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"    # ASCII letters and digits, and all beyond ASCII


def normalised_words(text: Column) -> Column:
    """The words of a text with A-Z lowered; none for a null text."""
    lowered = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lowered, _BETWEEN + "+"), "")


def benchmark_windows(benchmark: DataFrame, text: str = "text", key: str = "item_id", window: int = WINDOW) -> DataFrame:
    """The different windows of all items: ``hash``, ``n`` words, the ``words`` and the ``items`` with them.

    Items without words have none.  Items without a key share an empty name.
    """
    n = F.least(F.size("w"), F.lit(window))
    return (benchmark.select(F.coalesce(F.col(key).cast("string"), F.lit("")).alias("item"),
                             normalised_words(F.col(text)).alias("w"))
            .where(F.size("w") > 0)
            .select("item", "w", n.alias("n"), F.explode(F.sequence(F.lit(1), F.size("w") - n + 1)).alias("at"))
            .select("item", "n", F.slice("w", F.col("at"), F.col("n")).alias("w"))
            .groupBy(F.xxhash64("w").alias("hash"), "n", F.array_join("w", " ").alias("words"))
            .agg(F.sort_array(F.collect_set("item")).alias("items")))


def _matches(rows: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """Each row of ``rows`` once with ``_at`` 0, and once for every place where a window stands."""
    n = F.lit(lengths[0]) if len(lengths) == 1 else F.explode(F.array(*map(F.lit, lengths)))
    words = F.slice("_words", F.greatest("_at", F.lit(1)), F.col("_n"))
    last = F.greatest(F.size("_words") - min(lengths) + 1, F.lit(0))
    places = (rows.withColumn("_at", F.explode(F.sequence(F.lit(0), last, F.lit(1)))).withColumn("_n", n)
              .where(F.when(F.col("_at") == 0, F.col("_n") == lengths[0])
                     .otherwise(F.col("_at") + F.col("_n") <= F.size("_words") + 1)))
    return (places.withColumn("_hash", F.when(F.col("_at") > 0, F.xxhash64(words)))
            .join(F.broadcast(windows.select("hash", "words", "items")), F.col("_hash") == F.col("hash"), "left")
            .where((F.col("_at") == 0) | (F.col("words").isNotNull() & (F.array_join(words, " ") == F.col("words")))))


def _judged(documents: DataFrame, carried: list[str], benchmark: DataFrame, text: str, item_text: str, item_key: str,
            window: int) -> DataFrame:
    """``_row`` (the ``carried`` columns), ``n_words``, ``n_hit``, ``spans`` and ``items`` of every document."""
    windows = written(benchmark_windows(benchmark, item_text, item_key, window))
    lengths = sorted(r[0] for r in windows.select("n").distinct().collect()) or [window]    # at most ``window``
    blocks = math.ceil((windows.agg(F.sum(F.size("items"))).first()[0] or 1) / BROADCAST_WINDOWS)
    rows = documents.select(F.struct(*carried).alias("_row"), F.col(text).alias("_text"),
                            F.monotonically_increasing_id().alias("_id"))
    if blocks > 1:
        rows = written(rows)    # the same numbers for every block
    rows = rows.select("_row", "_id", normalised_words(F.col("_text")).alias("_words"))
    found = reduce(DataFrame.unionByName, [
        _matches(rows, windows.where(F.pmod("hash", F.lit(blocks)) == block), lengths) for block in range(blocks)])
    once = F.col("_at") == 0
    # Only these columns are gathered: with its words, a task's documents would take several times their size.
    found = found.select("_id", "_at", "_n", "items", F.when(once, F.col("_row")).alias("_row"),
                         F.when(once, F.size("_words")).alias("n_words"))
    hit = F.array_sort(F.array_distinct(F.flatten(F.transform(
        "places", lambda p: F.sequence(p["_at"] - 1, p["_at"] + p["_n"] - 2)))))
    begins = F.filter("hit", lambda x, i: (i == 0) | (F.get("hit", i - 1) < x - 1))
    ends = F.filter("hit", lambda x, i: (i == F.size("hit") - 1) | (F.get("hit", i + 1) > x + 1))
    return (found.groupBy("_id").agg(
                F.first("_row", ignorenulls=True).alias("_row"), F.max("n_words").alias("n_words"),
                F.collect_set(F.when(~once, F.struct("_at", "_n"))).alias("places"),
                F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
            .withColumn("hit", hit)
            .select("_row", "n_words", F.sort_array("items").alias("items"), F.size("hit").alias("n_hit"),
                    F.transform(F.arrays_zip(begins.alias("start"), ends.alias("last")),
                                lambda s: F.struct(s["start"].alias("start"), (s["last"] + 1).alias("end"))).alias("spans")))


def find_leaks(documents: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id",
               item_text: str = "text", item_key: str = "item_id", window: int = WINDOW) -> DataFrame:
    """One row per document: ``key``, ``n_words``, ``n_hit``, ``spans`` and ``items``.

    ``n_hit`` counts the words inside any occurrence of a window of any item, ``spans`` gives
    their places (from word ``start``, counted from 0, up to but without ``end``), and
    ``items`` names the items found, sorted.  A null or empty text has no words.  Repeated
    rows and keys each keep their row.
    """
    judged = _judged(documents, [key], benchmark, text, item_text, item_key, window)
    return judged.select(F.col(f"_row.`{key}`").alias(key), "n_words", "n_hit", "spans", "items")


def remove_leaks(documents: DataFrame, benchmark: DataFrame, text: str = "text", item_text: str = "text",
                 item_key: str = "item_id", window: int = WINDOW, drop_share: float = 0.5) -> DataFrame:
    """``documents`` without the benchmark's passages.

    Found words are cut out together with the signs before them.  Documents of which more
    than ``drop_share`` of the words are found go as a whole; 0 drops every document with a
    passage, 1 none.  All other texts, null ones included, stay as they are.
    """
    judged = _judged(documents, documents.columns, benchmark, text, item_text, item_key, window)
    body = F.col(f"_row.`{text}`")
    kept = judged.where(F.col("n_hit") <= drop_share * F.col("n_words")).withColumn("_parts", F.when(
        F.col("n_hit") > 0, F.regexp_extract_all(body, F.lit(f"{_BETWEEN}*{_WITHIN}+|{_BETWEEN}+$"), F.lit(0))))
    before = lambda k: F.coalesce(F.get("spans", k - 1)["end"], F.lit(0))
    upto = lambda k: F.coalesce(F.get("spans", k)["start"], F.size("_parts"))
    rest = F.flatten(F.transform(F.sequence(F.lit(0), F.size("spans")),
                                 lambda k: F.slice("_parts", before(k) + 1, upto(k) - before(k))))
    return kept.select(*[F.when(F.col("n_hit") > 0, F.array_join(rest, "")).otherwise(body).alias(c) if c == text
                         else F.col(f"_row.`{c}`").alias(c) for c in documents.columns])

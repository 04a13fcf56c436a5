"""Exact duplicates by deterministic block naming.

Every text is cut into blocks of a fixed number of bytes.  The distinct blocks are sorted
and numbered, which names each block with an integer; then adjacent names are paired, and
the distinct pairs are sorted and numbered in turn, until one name per text is left.  Equal
texts get equal names and different texts different ones, because every step compares the
values themselves.

Block contents travel only once, after copies within a task are merged: a hash stands for
a block in joins, and the rare hashes that two different blocks share are joined by content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from grantlens.llm.common import written

BLOCK_BYTES = 16_384
NO_BLOCK = -(1 << 62)   # stands beside the last block of an odd number


def _numbered(distinct: DataFrame, *keys: str) -> DataFrame:
    """Distinct rows with an integer name that follows their sort order."""
    return written(distinct.orderBy(*keys).withColumn("name", F.monotonically_increasing_id()))


def _block_names(blocks: DataFrame, texts: DataFrame) -> DataFrame:
    """``texts`` (one row per block, with its ``hash``) with the ``name`` of each block."""
    contents = blocks.select("hash", "block").groupBy("hash", "block").agg(F.count(F.lit(1)).alias("_n"))
    names = _numbered(contents.groupBy("hash").agg(F.count(F.lit(1)).alias("contents")), "hash")    # stored, see find_copies
    plain = texts.join(names.where("contents = 1").select("hash", "name"), "hash")
    shared = names.where("contents > 1").select("hash")
    if shared.isEmpty():
        return plain.drop("hash")
    # different blocks with one hash: named by content, with negative numbers
    apart = _numbered(blocks.join(shared, "hash", "left_semi").select("hash", "block").distinct(), "hash", "block")
    by_content = (blocks.join(apart, ["hash", "block"])
                  .select(*[c for c in texts.columns if c != "hash"], (-1 - F.col("name")).alias("name")))
    return plain.drop("hash").unionByName(by_content)


def name_texts(rows: DataFrame, text: str = "text", key: str = "doc_id",
               block_bytes: int = BLOCK_BYTES, hash_bits: int = 64) -> DataFrame:
    """One row per input row: its ``key``, the text's ``sha256`` and its identity.

    The identity is the pair of ``level`` and ``name``; it is the same for two rows exactly
    when their texts are.  A null text counts as empty.  Rows that repeat both key and text
    each keep their row.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    n_blocks = F.greatest(F.lit(1), F.ceil(F.octet_length("body") / block_bytes)).cast("int")
    blocks = (rows.select(F.col(key).alias("key"), body.alias("body"))
              .select("key", F.unhex(F.sha2("body", 256)).alias("sha"), "body", n_blocks.alias("n_blocks"))
              .select("key", "sha", "n_blocks", "body", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("place"))
              .select("key", "sha", "n_blocks", "place",
                      F.substring("body", F.col("place") * block_bytes + 1, F.lit(block_bytes)).alias("block"))
              .withColumn("hash", F.shiftright(F.xxhash64("block"), 64 - hash_bits)))
    named = written(_block_names(blocks, blocks.drop("block")))
    rows_named = named.where("n_blocks = 1").select("key", "sha", F.lit(0).alias("level"), "name")
    longer, level = named.where("n_blocks > 1"), 0
    # one row per long input row; rows that repeat key and text have the same blocks and merge below
    long_rows = longer.where("place = 0").select("key", "sha")
    most = longer.agg(F.max("n_blocks")).first()[0] or 0
    while most > 1 << level:
        level += 1
        side = lambda odd: F.max(F.when(F.col("place") % 2 == odd, F.col("name")))
        pairs = written(longer.groupBy("key", "sha", "n_blocks", F.floor(F.col("place") / 2).cast("int").alias("place"))
                        .agg(side(0).alias("first"), F.coalesce(side(1), F.lit(NO_BLOCK)).alias("second")))
        names = _numbered(pairs.select("first", "second").distinct(), "first", "second")
        longer = pairs.join(names, ["first", "second"]).select("key", "sha", "n_blocks", "place", "name")
        ended = longer.where(F.col("n_blocks") <= 1 << level).select(
            F.col("key").alias("_key"), F.col("sha").alias("_sha"), F.lit(level).alias("level"), "name")
        rows_named = rows_named.unionByName(
            long_rows.join(ended, (F.col("sha") == F.col("_sha")) & F.col("key").eqNullSafe(F.col("_key")))
            .select("key", "sha", "level", "name"))
        longer = longer.where(F.col("n_blocks") > 1 << level)
    return rows_named.select(F.col("key").alias(key), F.lower(F.hex("sha")).alias("sha256"), "level", "name")


def find_copies(rows: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """For every row, which row of its group of equal texts stays: the one with the largest key.

    Returns ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.  A null key
    is the smallest.  Rows that repeat the key that stays all count as kept.
    """
    named = written(name_texts(rows, text, key))
    # stored first: only then can Spark split the join at a large group
    groups = written(named.groupBy("level", "name").agg(F.max(key).alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    return (named.join(groups, ["level", "name"])
            .select(key, "keep_id", "group_size", F.col(key).eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.col("sha256").alias("text_sha256")))

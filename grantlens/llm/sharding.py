"""Sharding by extendible hashing: only buckets above the byte limit split further.

A row's bucket is the first bits of its hash.  A bucket that holds too many bytes is split
on the next bit, as often as needed, so shards have prefixes of different lengths and all
stay within the limit.  The directory of prefixes is computed from sums per long prefix;
texts are not moved for it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

from grantlens.llm.common import written

LIMIT_BYTES = 256 << 20
MOST_BITS = 62
EXTRA_BITS = 4   # bits beyond those that even filling would need


def _prefix(bits: int):
    return F.shiftrightunsigned("hash", 64 - bits)


def shard_directory(sized: DataFrame, limit_bytes: int) -> DataFrame:
    """The shards: ``bits`` and ``prefix``, with their ``bytes`` and ``rows``.

    ``sized`` has ``hash`` and ``bytes`` per row.
    """
    total = sized.agg(F.sum("bytes")).first()[0] or 0
    low, high = 0, min(MOST_BITS, max(1, math.ceil(math.log2(max(total / limit_bytes, 1)))) + EXTRA_BITS)
    open_rows, found = sized, []
    while True:
        leaves = open_rows.groupBy(_prefix(high).alias("leaf")).agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("rows"))
        nodes = (leaves.select("leaf", "bytes", "rows", F.explode(F.sequence(F.lit(low), F.lit(high))).alias("bits"))
                 .groupBy("bits", F.expr(f"shiftright(leaf, {high} - bits)").alias("prefix"))
                 .agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")))
        fits = (F.col("bytes") <= limit_bytes) | (F.col("rows") == 1) | (F.col("bits") == MOST_BITS)
        nodes = written(nodes.withColumn("fits", fits))
        above = nodes.select((F.col("bits") + 1).alias("bits"), F.col("prefix").alias("_above"), F.col("fits").alias("_fits"))
        shards = (nodes.where("fits").withColumn("_above", F.shiftright("prefix", 1))
                  .join(above, ["bits", "_above"], "left")
                  .where("_fits is null or not _fits").select("bits", "prefix", "bytes", "rows"))
        found.append(shards)
        full = nodes.where((F.col("bits") == high) & ~F.col("fits")).select(F.col("prefix").alias("_full"))
        if full.isEmpty():
            break
        open_rows = open_rows.join(full, _prefix(high) == F.col("_full"), "left_semi")
        low, high = high + 1, min(MOST_BITS, high + EXTRA_BITS)
    directory = found[0]
    for more in found[1:]:
        directory = directory.unionByName(more)
    return written(directory)


def _placed(rows: DataFrame, carried: list[str], text: str, limit_bytes: int) -> DataFrame:
    """``_row`` (the ``carried`` columns) with its ``bytes``, ``shard`` and ``bits``."""
    # A stored number for each row, so that equal rows get different hashes and can be parted.
    numbered = written(rows.select(F.struct(*carried).alias("_row"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("bytes"),
                                   F.monotonically_increasing_id().alias("number")))
    sized = numbered.select("_row", "bytes", F.xxhash64("number").alias("hash"))
    directory = shard_directory(sized.select("hash", "bytes"), limit_bytes).select("bits", "prefix")
    lengths = sorted(r[0] for r in directory.select("bits").distinct().collect()) or [0]   # at most 63
    # a row meets exactly one of its prefixes in the directory
    prefixes = F.array(*[F.struct(F.lit(b).alias("bits"), (_prefix(b) if b else F.lit(0).cast("long")).alias("prefix"))
                         for b in lengths])
    return (sized.select("_row", "bytes", F.inline(prefixes)).join(directory, ["bits", "prefix"])
            .select("_row", "bytes", F.expr("shiftleft(1L, bits) + prefix").alias("shard"), "bits"))


def assign_shards(rows: DataFrame, text: str = "text", key: str = "doc_id", limit_bytes: int = LIMIT_BYTES) -> DataFrame:
    """One row per input row: ``key``, its ``bytes``, its ``shard`` and that shard's ``bits``.

    The shard number is the prefix with a leading 1, so it is unique over all lengths.  A
    null text has no bytes.  Only a single text above the limit has a shard beyond it; rows
    that repeat, or have no key, are placed one by one like all others.
    """
    return (_placed(rows, [key], text, limit_bytes)
            .select(F.col(f"_row.`{key}`").alias(key), "bytes", "shard", "bits"))


def write_shards(rows: DataFrame, folder: str, text: str = "text", limit_bytes: int = LIMIT_BYTES) -> DataFrame:
    """Write the rows to ``folder``, one subfolder per shard, and return the written table.

    Every row is written once.  The shard is the column ``shard`` of the result; a column of
    that name in ``rows`` is replaced.  The folder must be new.
    """
    kept = rows.drop("shard")
    placed = _placed(kept, kept.columns, text, limit_bytes).select(*[F.col(f"_row.`{c}`").alias(c) for c in kept.columns], "shard")
    placed.repartition("shard").write.partitionBy("shard").parquet(folder)
    return rows.sparkSession.read.parquet(folder)

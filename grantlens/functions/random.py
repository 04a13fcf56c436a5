"""Seeded random draws that do not depend on partitioning, and dense indexes.

``uniform(seed, salt, *cols)`` hashes the seed, a salt naming the draw, and the row's
identifying columns with xxHash64, so the same row gets the same number whatever the
partition count or order.  Different salts give independent draws for one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

_SCALE = float(1 << 53)


def uniform(seed: int, salt: str, *cols) -> Column:
    """A double uniform in [0, 1) determined by ``seed``, ``salt`` and ``cols``."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_SCALE)


def uniform_int(seed: int, salt: str, low: int, high: int, *cols) -> Column:
    """An integer uniform over ``low`` .. ``high`` inclusive."""
    return (F.floor(uniform(seed, salt, *cols) * F.lit(high - low + 1)) + F.lit(low)).cast("int")


# Buckets used to number values without one task seeing all of them; a constant, so
# the numbering never depends on how the data happens to be partitioned.
INDEX_BUCKETS = 64


def dense_index(values: DataFrame, order_col: str, index_col: str = "idx",
                partition_by: tuple = ()) -> DataFrame:
    """Number the distinct rows of ``values`` 0, 1, 2, ... deterministically.

    With ``partition_by`` the numbering restarts per group, in ``order_col`` order.
    Without it each value is hashed to one of ``INDEX_BUCKETS`` buckets, numbered in
    ``order_col`` order within its bucket and shifted by the sizes of the buckets
    before it (a table of at most ``INDEX_BUCKETS`` rows), so no task sees every value.
    """
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(order_col)
        return values.withColumn(index_col, (F.row_number().over(w) - 1).cast("bigint"))
    bucketed = values.withColumn("_b", F.pmod(F.xxhash64(F.col(order_col)), F.lit(INDEX_BUCKETS)))
    local = bucketed.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_b").orderBy(order_col)) - 1)
    sizes = bucketed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(
            Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(F.broadcast(offsets.select("_b", "_offset")), "_b", "inner")
            .withColumn(index_col, (F.col("_local") + F.col("_offset")).cast("bigint"))
            .drop("_b", "_local", "_offset"))

"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row is a leaf.  Within a group, runs of eight neighbours have a parent until one node
is left; the groups' last nodes are joined in the same way up to the root.  A parent keeps a
copy of its SHA-256 state before each child's slot.  To check a row, the state of its slot is
resumed with the digest presented and the siblings to its right; those to its left are not
hashed again.

A task builds the nodes above at most 4,096 neighbouring nodes, so no task holds a whole
level, and a level of blocks is stored before the next one is built.  On the way back, each
block learns its path to the root once, for all of its rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from grantlens.llm.common import written

FANOUT = 8
LEVELS = 4                       # levels that one task builds
BLOCK = FANOUT ** LEVELS
_PATH = "array<struct<left:string,right:string>>"    # the siblings' digests on either side, from the node up
_ARROW_PATH = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def row_digest(*columns: str) -> Column:
    """SHA-256 of the values in order: each as its length in bytes, a colon and the text, or ``-`` if null."""
    parts = []
    for c in columns:
        value = F.col(c).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


class Parent:
    """A node with the hash state before each child's slot."""

    def __init__(self, children: list[str]):
        self.children, self.states, state = children, [], hashlib.sha256()
        for child in children:
            self.states.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()

    def fold(self, slot: int, digest: str) -> str:
        """The node's digest if ``digest`` stood in that slot."""
        state = self.states[slot].copy()
        state.update((digest + "".join(self.children[slot + 1:])).encode())
        return state.hexdigest()


def build(digests: list[str], levels: int | None = None) -> list[list[Parent]]:
    """Levels of parents above ``digests``: as many as given, or until one node is left."""
    built: list[list[Parent]] = []
    while len(built) < levels if levels is not None else len(digests) > 1:
        built.append([Parent(digests[i:i + FANOUT]) for i in range(0, len(digests), FANOUT)])
        digests = [p.digest for p in built[-1]]
    return built


def _placed(nodes: DataFrame, *order: Column) -> DataFrame:
    """``nodes`` with their ``place`` in the order of their ``tree``, from 0, and the tree's ``size``."""
    rows = written(nodes.orderBy("tree", *order).withColumn("_id", F.monotonically_increasing_id()))
    part = F.shiftright("_id", 33)
    runs = written(rows.groupBy("tree", part.alias("part")).agg(F.min("_id").alias("first"), F.count(F.lit(1)).alias("n")))
    whole = Window.partitionBy("tree")     # a row for each partition at most
    runs = runs.select("tree", "part", "first", F.sum("n").over(whole).alias("size"),
                       (F.sum("n").over(whole.orderBy("part")) - F.col("n")).alias("before"))
    return (rows.withColumn("part", part).join(runs, ["tree", "part"])
            .withColumn("place", F.col("_id") - F.col("first") + F.col("before")).drop("_id", "part", "first", "before"))


def _blocks(nodes: DataFrame):
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK)).groupBy("tree", "block")


def _built(block: pa.Table) -> tuple[pa.Table, list[list[Parent]]]:
    block = block.sort_by("place")
    return block, build(block["digest"].to_pylist(), LEVELS if block["size"][0].as_py() > BLOCK else None)


def _block_root(block: pa.Table) -> pa.Table:
    block, levels = _built(block)
    return pa.table({"tree": block["tree"][:1], "place": block["block"][:1],
                     "size": [-(-block["size"][0].as_py() // BLOCK)],
                     "digest": [levels[-1][0].digest if levels else block["digest"][0].as_py()]})


def _raised(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the levels of blocks above them; in the last one every tree has one node."""
    levels = [nodes]
    while True:
        levels.append(written(_blocks(levels[-1].select("tree", "place", "size", "digest"))
                              .applyInArrow(_block_root, "tree string, place long, size long, digest string")))
        if (levels[-1].agg(F.max("size")).first()[0] or 1) == 1:
            return levels


def _siblings(levels: list[list[Parent]], place: int) -> Iterator[tuple[Parent, int]]:
    """The parents above a node of a block, each with the slot below it."""
    for parents in levels:
        place, slot = divmod(place, FANOUT)
        yield parents[place], slot


def _block_paths(block: pa.Table, above: pa.Table) -> pa.Table:
    """The path to the root of every node in a block, given that of the block's own root."""
    block, levels = _built(block)
    rest = above["path"][0].as_py()
    paths = [[{"left": "".join(p.children[:slot]), "right": "".join(p.children[slot + 1:])}
              for p, slot in _siblings(levels, i)] + rest for i in range(len(block))]
    same = lambda name: pa.array([above[name][0].as_py()] * len(block), pa.string())
    return pa.table({"tree": block["tree"], "place": block["place"], "path": pa.array(paths, _ARROW_PATH),
                     "subroot": same("subroot"), "root": same("root")})


def _lowered(levels: list[DataFrame], paths: DataFrame) -> DataFrame:
    """Paths of the nodes of the lowest of ``levels``, from those of the highest."""
    for nodes in reversed(levels[:-1]):
        above = paths.withColumnRenamed("place", "block").groupBy("tree", "block")
        paths = written(_blocks(nodes.select("tree", "place", "size", "digest")).cogroup(above)
                        .applyInArrow(_block_paths, f"tree string, place long, path {_PATH}, subroot string, root string"))
    return paths


def _block_proofs(block: pa.Table, above: pa.Table) -> pa.Table:
    """Proof and folded root of every row in a block."""
    block, levels = _built(block)
    path, folded, proofs = above["path"][0].as_py(), [], []
    upper = [(hashlib.sha256(step["left"].encode()), step["right"]) for step in path]
    upper_siblings = "".join(step["left"] + step["right"] for step in path)
    for i, digest in enumerate(block["presented"].to_pylist()):
        siblings = []
        for parent, slot in _siblings(levels, i):
            siblings += parent.children[:slot] + parent.children[slot + 1:]
            digest = parent.fold(slot, digest)
        for before, right in upper:
            state = before.copy()
            state.update((digest + right).encode())
            digest = state.hexdigest()
        folded.append(digest)
        proofs.append(hashlib.sha256(("".join(siblings) + upper_siblings).encode()).hexdigest())
    same = lambda name: pa.array([above[name][0].as_py()] * len(block), pa.string())
    return pa.table({"key": block["key"], "leaf": block["digest"], "subroot": same("subroot"), "root": same("root"),
                     "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string())})


def prove_rows(rows: DataFrame, leaf: Column, group: str, key: str, presented: Column | None = None) -> DataFrame:
    """The manifest's digests for every row, and whether the digest ``presented`` for it fits.

    ``leaf`` is the digest of a row as it was when the manifest was made (see ``row_digest``),
    ``presented`` the one to check in its place, by default the same.  Rows stand in the order
    of ``key`` within their ``group``, and groups in the byte order of their names, null first.
    Rows with the same key stand in the order of their digests.

    Returns ``key``, ``leaf``, ``subroot`` (of the group), ``root``, ``proof_sha256`` (of the
    siblings on the way to the root), ``folded_root`` (the root that ``presented`` leads to)
    and ``verified``.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = _placed(rows.select(tree.alias("tree"), F.col(key).alias("key"), leaf.alias("digest"),
                                 (leaf if presented is None else presented).alias("presented")), "key", "digest")
    groups = _raised(leaves)
    tops = written(_placed(groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "name"))
    over = _raised(tops)
    last = over[-1].select("tree", "place", F.expr(f"cast(array() as {_PATH})").alias("path"),
                           F.lit("").alias("subroot"), F.col("digest").alias("root"))
    subroots = (_lowered(over, last).drop("tree", "subroot").join(tops.select("place", "name", "digest"), "place")
                .select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "path",
                        F.col("digest").alias("subroot"), "root"))
    blocks = _lowered(groups[1:], subroots)
    key_type = rows.select(key).schema[0].dataType.simpleString()
    return (_blocks(leaves).cogroup(blocks.withColumnRenamed("place", "block").groupBy("tree", "block"))
            .applyInArrow(_block_proofs, f"key {key_type}, leaf string, subroot string, root string, "
                                         "proof_sha256 string, folded_root string")
            .withColumnRenamed("key", key).withColumn("verified", F.col("folded_root") == F.col("root")))

"""Documents that share most of their word n-grams: an exact Jaccard self-join.

Two sets with a Jaccard similarity of at least ``t`` differ in few shingles, at most a share
``(1 - t) / (1 + t)`` of both sizes together.  The universe of shingles is therefore cut into
more segments than that, by hash and separately for each band of set sizes: by the
pigeonhole principle two similar sets agree completely on at least one non-empty segment.
Every set is indexed under the hash of each of its segments.  Very small sets, which may
differ in one shingle only, are indexed as a whole and with each single shingle deleted.

A set usually has more segments than the principle needs.  That surplus is spent by cost:
the segments that most other sets share are not searched.  So a passage that thousands of
documents quote does not make candidates of them.

Sets found under a common segment are gathered around one leader, the smallest of them, and
each gathering is verified exactly, in blocks of bounded size, by counting common shingles.
A large gathering is first compared with one of its blocks.  Whatever that block connects is one
component, and only the rest still has to be compared, so a large family of near copies takes
time in proportion to its size.  Only enough links to connect each gathering leave a task, never
all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.functions import pandas_udf

from grantlens.llm.common import written
from grantlens.llm.components import connected_components

WORDS = 5
SIMILARITY = 75                  # per cent
BLOCK_SETS = 2048                # sets of a gathering that one task compares with as many others
BROADCAST_ROWS = 1_000_000       # 16 bytes each
MEMO_WORDS = 250_000
SAMPLE_ROWS = 4000               # rows that show which signatures are common
COMMON_PARTS = 256               # tasks that share the holders of a common signature
UNLUCKY = 1e-12                  # chance that a set fills too few segments and is dealt anew

_MIX = np.uint64(0x9E3779B97F4A7C15)
_COLUMNS = 4096                  # shingles counted at once


class WordHashes(dict):
    """64-bit hash of a word's bytes, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, hashes: WordHashes, words: int = WORDS) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; a text with fewer words has one.

    Words are what stands between ASCII white space, with A-Z in lower case.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    values = np.fromiter(map(hashes.__getitem__, tokens), dtype=np.uint64, count=len(tokens))
    if not len(values):
        return values
    mixed = np.full(max(len(values) - words + 1, 1), min(len(values), words), dtype=np.uint64)
    for i in range(min(words, len(values))):
        mixed = (mixed ^ values[i:i + len(mixed)]) * _MIX
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def set_name(shingles: np.ndarray) -> int:
    """A 63-bit name that equal sets share."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) >> 1


class Partition:
    """How sets of each size band are cut into segments for a similarity in per cent."""

    def __init__(self, similarity: int, seed: int = 0, unlucky: float = UNLUCKY):
        self.similarity, self.seed, self.unlucky = similarity, np.uint64(seed), math.log(unlucky)
        edges = [1, max(2, self._largest_without_difference() + 1)]
        while edges[-1] < 1 << 40:
            edges.append(max(edges[-1] + 1, edges[-1] * 100 * 100 // similarity ** 2))
        self.edges = np.array(edges)
        self._known: dict[int, int] = {}

    def _largest_without_difference(self) -> int:
        return next(n for n in range(1, 10_000) if self.difference(n + 1))

    def difference(self, size: int) -> int:
        """Most shingles in which two similar sets of at most this size differ."""
        return 2 * size * (100 - self.similarity) // (100 + self.similarity)

    def segments(self, band: int) -> int:
        """Fewest segments of which sets of the band almost surely fill more than may differ."""
        if band in self._known:
            return self._known[band]
        largest = int(self.edges[band + 1]) - 1
        k = max(self.difference(largest), 1)
        m = k + 1
        while (math.lgamma(m + 1) - math.lgamma(k + 1) - math.lgamma(m - k + 1) + largest * math.log(k / m)) > self.unlucky:
            m += 1 + m // 50
        self._known[band] = m
        return m

    def signatures(self, shingles: np.ndarray) -> Iterator[tuple[int, np.ndarray, int | None]]:
        """Index keys for each band where a similar set of the same or a larger size may be.

        The first, the set's own band, comes with the number of keys it can spare; below zero,
        the set fills too few segments to be sure of finding every similar one.
        """
        n = len(shingles)
        own = int(np.searchsorted(self.edges, n, "right")) - 1
        last = int(np.searchsorted(self.edges, 100 * n // self.similarity, "right")) - 1
        for band in range(own, last + 1):
            if not self.difference(int(self.edges[band + 1]) - 1):
                continue  # equal sets only, which have one name
            salt = np.uint64((band + 1) * int(_MIX) % (1 << 64)) ^ self.seed
            values = (shingles ^ salt) * _MIX
            values ^= values >> np.uint64(29)
            if self.difference(n) <= 1 and self.difference(int(self.edges[band + 1]) - 1) <= 1:
                whole = values.sum()
                yield band, np.concatenate([[whole], whole - values]) * _MIX, 0 if band == own else None
                continue
            values = np.sort(values)
            segment = ((values >> np.uint64(32)) * np.uint64(self.segments(band))) >> np.uint64(32)
            starts = np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1]]))
            keys = (np.add.reduceat(values * _MIX ^ values >> np.uint64(31), starts) + segment[starts]) * _MIX
            yield band, keys, len(starts) - self.difference(n) - 1 if band == own else None


class Deals:
    """Partitions with different hashes: each set counts on the first that spreads it enough.

    Nearly all do with the first one.  For the others, the sets of their size bands are indexed
    once more, under the next one.
    """

    def __init__(self, similarity: int, unlucky: float = UNLUCKY):
        self.similarity, self.unlucky = similarity, unlucky
        self._partitions: list[Partition] = []

    def __getitem__(self, deal: int) -> Partition:
        while len(self._partitions) <= deal:
            self._partitions.append(Partition(self.similarity, len(self._partitions), self.unlucky))
        return self._partitions[deal]

    def place(self, shingles: np.ndarray) -> tuple[int, int, int]:
        """The set's deal, its own band, and the number of keys that it can spare there."""
        for deal in count():
            band, _, spare = next(self[deal].signatures(shingles), (0, None, 0))
            if spare is None or spare >= 0:
                return deal, band, spare or 0


def _describe(rows: DataFrame, deals: Deals) -> DataFrame:
    """Per row its number of shingles, its set's name and the set's place in the index."""
    columns = ["n_shingles", "name", "deal", "band", "spare"]

    @pandas_udf("n_shingles long, name long, deal int, band int, spare int")
    def describe(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for part in parts:
            sets = (shingle_set(text, hashes) for text in part)
            yield pd.DataFrame([(len(s), set_name(s), *(deals.place(s) if len(s) else (0, 0, 0))) for s in sets], columns=columns)

    return written(rows.select("key", describe("text").alias("d")).select("key", "d.*"))


def _index(rows: DataFrame, deals: Deals, again: dict[int, set[int]]) -> DataFrame:
    """``signature`` and ``entry``: twice the set's name, plus 1 where the set counts on the key.

    ``again`` names the size bands to be indexed under each further deal.
    """
    def keys_of(shingles: np.ndarray) -> Iterator[tuple[np.ndarray, bool]]:
        lucky = True
        for band, keys, spare in deals[0].signatures(shingles):
            lucky = lucky and (spare is None or spare >= 0)
            yield keys, spare is not None and lucky
        own = 0 if lucky or not again else deals.place(shingles)[0]
        for deal, bands in again.items():
            for band, keys, spare in deals[deal].signatures(shingles):
                if band in bands:
                    yield keys, spare is not None and deal == own

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, seen = WordHashes(), set()
        for batch in batches:
            keys, entries = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for text in batch["text"]:
                shingles = shingle_set(text, hashes)
                name = set_name(shingles)
                if not len(shingles) or name in seen:
                    continue
                if len(seen) >= MEMO_WORDS:
                    seen.clear()
                seen.add(name)
                for found, own in keys_of(shingles):
                    keys.append(found)
                    entries.append(np.full(len(found), _entry(name, own)))
            yield pd.DataFrame({"signature": np.concatenate(keys).view(np.int64), "entry": np.concatenate(entries)})

    return rows.select("text").mapInPandas(index, "signature long, entry long")


def _entry(name: int, own: bool) -> np.int64:
    return np.array([(name << 1 | own) & 0xFFFFFFFFFFFFFFFF], dtype=np.uint64).view(np.int64)[0]


def _common_signatures(rows: DataFrame, deals: Deals, number: int) -> DataFrame:
    """Signatures that about one set in a hundred has, judged by some thousand rows.

    They only decide how the index is dealt out to tasks, never what is found.  There are at
    most a hundred times as many as a set has keys.
    """
    share = F.pmod(F.xxhash64(F.lit("common"), "key"), F.lit(1 << 40)) < F.lit(int((1 << 40) * min(1, SAMPLE_ROWS / max(number, 1))))
    return (_index(rows.where(share), deals, {}).groupBy("signature").agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") >= SAMPLE_ROWS // 100).select("signature", F.lit(True).alias("common")))


def _gatherings(index: DataFrame, common: DataFrame, spare: DataFrame) -> DataFrame:
    """``leader`` and ``name`` for every set that may be similar to another one around a leader.

    The holders of a common signature are spread over many tasks; their leader is the least of
    those that the tasks find.
    """
    common = written(common)
    same = Window.partitionBy("signature", "part")
    held = (index.join(F.broadcast(common), "signature", "left").withColumn("name", F.shiftrightunsigned("entry", 1))
            .withColumn("part", F.when(F.col("common"), F.pmod(F.xxhash64("name"), F.lit(COMMON_PARTS))).otherwise(0)))
    shared = written(held.withColumn("leader", F.min("name").over(same)).withColumn("_last", F.max("name").over(same))
                     .withColumn("holders", F.count(F.lit(1)).over(same))
                     .where("leader < _last or common")
                     .select("signature", "leader", "name", "holders", (F.col("entry") % 2 != 0).alias("own"), "common").distinct())
    whole = written(shared.where("common").groupBy("signature")
                    .agg(F.min("leader").alias("_leader"), F.count(F.lit(1)).alias("_holders")))
    shared = (shared.join(F.broadcast(whole), "signature", "left")
              .select("signature", F.coalesce("_leader", "leader").alias("leader"), "name",
                      F.coalesce("_holders", "holders").alias("holders"), "own"))
    dearest = Window.partitionBy("name").orderBy(F.desc("holders"), "signature")
    # stored before the join, so that Spark can split it at a common signature
    searched = written(shared.where("own").withColumn("_place", F.row_number().over(dearest))
                       .join(spare, "name").where("_place > spare").select("signature").distinct())
    return written(shared.join(searched, "signature", "left_semi").select("leader", "name").distinct())


def _similar(sets: list[np.ndarray], similarity: int) -> np.ndarray:
    """Which sets are similar to which, as a square table."""
    sizes = np.array([len(s) for s in sets])
    shingles, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(sets)), sizes)
    common = counts > 1
    columns, rows = (np.cumsum(common) - 1)[columns[common[columns]]], rows[common[columns]]
    order = np.argsort(columns, kind="stable")
    columns, rows = columns[order], rows[order]
    both = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(common.sum()), _COLUMNS):
        a, b = np.searchsorted(columns, (start, start + _COLUMNS))
        part = np.zeros((len(sets), _COLUMNS), dtype=np.float32)
        part[rows[a:b], columns[a:b] - start] = 1
        both += part @ part.T
    return 100 * both >= similarity * (sizes[:, None] + sizes[None, :] - both)


def _connected(similar: np.ndarray) -> np.ndarray:
    """For each set the first one of those it is connected with by similar pairs."""
    first = np.full(len(similar), -1)
    for i in range(len(similar)):
        if first[i] < 0:
            reached = similar[i] & (first < 0)
            reached[i] = True
            while True:
                new = reached & (first < 0)
                if not new.any():
                    break
                first[new] = i
                reached = similar[new].any(axis=0)
    return first


def _compare(placed: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Compare the sets placed under the same ``leader``, ``low`` and ``high``.

    ``a`` and ``b`` are linked.  Where some sets of a group are pivots, every other set ``a`` has
    a row that says whether it is ``settled``: connected with most of the pivots.
    """
    keys = ["leader", "low", "high"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _groups(batches, keys):
            group = group.sort_values("name")
            names, pivots = group["name"].to_numpy(), np.flatnonzero(group["pivot"])
            similar = _similar([np.frombuffer(s, dtype=np.uint64) for s in group["shingles"]], similarity)
            first = _connected(similar)
            out = pd.DataFrame({"leader": group["leader"].to_numpy(), "a": names, "b": names[first], "settled": None})
            if len(pivots):
                # the same choice in every group of the leader, since all hold the same pivots
                main = np.bincount(_connected(similar[np.ix_(pivots, pivots)])).argmax()
                out["settled"] = np.where(group["pivot"], None, first == first[pivots[main]])
            yield out[(out["a"] != out["b"]) | out["settled"].notna()]

    return written(placed.join(sets, "name").repartition(*keys).sortWithinPartitions(*keys)
                   .mapInPandas(compare, "leader long, a long, b long, settled boolean"))


def _block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("name"), F.col(blocks)).cast("int")


def _first_round(gatherings: DataFrame, sizes: DataFrame, block_sets: int) -> DataFrame:
    """Every gathering as one group, or each of its blocks together with block 0, the pivots."""
    placed = (gatherings.join(sizes, "leader")
              .withColumn("blocks", F.ceil(F.col("n") / block_sets).cast("int")).withColumn("block", _block("blocks")))
    meets = F.when(F.col("block") == 0, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
    return placed.select("leader", "name", F.lit(0).alias("low"), F.explode(meets).alias("high"),
                         F.expr("blocks > 1 and block = 0").alias("pivot"))


def _second_round(compared: DataFrame, block_sets: int) -> DataFrame:
    """Blocks of sets that the pivots did not settle, each with every other block.

    Two settled sets are in one component already and are not compared.
    """
    members = compared.where("settled is not null").select("leader", F.col("a").alias("name"), "settled")
    blocks = lambda settled: F.ceil(F.count_if(F.col("settled") == settled) / block_sets).cast("int")
    counts = written(members.groupBy("leader").agg(blocks(False).alias("open"), blocks(True).alias("done")).where("open > 0"))
    placed = members.join(counts, "leader").withColumn(
        "block", F.when(F.col("settled"), F.col("open") + _block("done")).otherwise(_block("open")))
    last = F.when(F.col("settled"), F.col("open")).otherwise(F.col("open") + F.col("done")) - 1
    return (placed.select("leader", "name", "block", F.explode(F.sequence(F.lit(0), last)).alias("other"))
            .select("leader", "name", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                    F.lit(False).alias("pivot")))


def _links(gatherings: DataFrame, sets: DataFrame, similarity: int, block_sets: int) -> DataFrame:
    """Links ``a`` and ``b`` that connect the similar sets of each gathering."""
    # stored before the join, so that Spark can split it at a large gathering
    sizes = written(gatherings.groupBy("leader").agg(F.count(F.lit(1)).alias("n")))
    compared = _compare(_first_round(gatherings, sizes, block_sets), sets, similarity)
    if not sizes.where(F.col("n") > block_sets).isEmpty():
        compared = compared.unionByName(_compare(_second_round(compared, block_sets), sets, similarity))
    return compared.where("a <> b").select("a", "b").distinct()


def _groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of rows sorted by ``keys``, also where they span batches."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        changes = np.flatnonzero((batch[keys].to_numpy()[1:] != batch[keys].to_numpy()[:-1]).any(axis=1)) + 1
        if rest and (rest[-1][keys].iloc[-1] != batch[keys].iloc[0]).any():
            yield pd.concat(rest)
            rest = []
        start = 0
        for end in changes:
            yield pd.concat([*rest, batch.iloc[start:end]]) if rest else batch.iloc[start:end]
            rest, start = [], end
        rest.append(batch.iloc[start:])
    if rest:
        yield pd.concat(rest)


def _sets(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``name`` and ``shingles`` of the wanted sets, read again from one document of each."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_set(t, hashes) for t in batch["text"]]
            found = pd.DataFrame({"name": [set_name(s) for s in sets], "shingles": [s.tobytes() for s in sets],
                                  "wanted": batch["name"]})
            yield found.loc[found["name"] == found["wanted"], ["name", "shingles"]]   # else another row with that key

    few = wanted.count() <= BROADCAST_ROWS
    return (rows.join(F.broadcast(wanted) if few else wanted, "key").select("text", "name")
            .mapInPandas(read, "name long, shingles binary").dropDuplicates(["name"]))


def similar_documents(rows: DataFrame, text: str = "text", key: str = "doc_id", similarity: int = SIMILARITY,
                      block_sets: int = BLOCK_SETS, unlucky: float = UNLUCKY) -> DataFrame:
    """One row per input row: ``key``, ``n_shingles`` and ``component_id``.

    The component is the smallest key reachable over pairs whose shingle sets have a Jaccard
    similarity of at least ``similarity`` per cent; copies of a set are linked.  A null,
    empty or blank text has no shingles and is linked with nothing.  A row with a null key
    has a null component.  Keys are whole numbers; rows that share one count as one document.

    ``block_sets`` bounds the sets that one task compares with as many others.  ``unlucky`` is the
    chance that a set has to be indexed again; a larger one gives fewer index keys.  Neither
    changes the result.
    """
    rows = rows.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    deals = Deals(similarity, unlucky)
    described = _describe(rows, deals)
    again: dict[int, set[int]] = {}
    for deal, band in described.where("deal > 0").select("deal", "band").distinct().collect():   # a few numbers
        again.setdefault(deal, set()).add(band)
    named = described.where("n_shingles > 0 and key is not null")
    first = written(named.groupBy("name").agg(F.min("key").alias("key"), F.first("spare").alias("spare")))
    known = rows.where("key is not null")
    gatherings = _gatherings(_index(known, deals, again), _common_signatures(known, deals, described.count()),
                             first.select("name", "spare"))
    wanted = written(gatherings.select("name").distinct().join(first.select("name", "key"), "name"))
    links = written(_links(gatherings, _sets(rows, wanted), similarity, block_sets))
    to_key = lambda side: wanted.select(F.col("name").alias(side), F.col("key").alias(f"{side}_key"))
    edges = links.join(to_key("a"), "a").join(to_key("b"), "b").select(F.col("a_key").alias("a"), F.col("b_key").alias("b"))
    found = connected_components(edges)
    groups = first.join(found, first["key"] == found["id"], "left").select(
        "name", F.coalesce("component", "key").alias("component_id"))
    return (described.join(groups, "name", "left")
            .select(F.col("key").alias(key), "n_shingles",
                    F.when(F.col("key").isNotNull(), F.coalesce("component_id", "key")).alias("component_id")))

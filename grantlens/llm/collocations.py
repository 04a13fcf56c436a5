"""Phrases whose words stand together far more often than their parts would suggest.

The counts of all phrases of up to three words are kept as weighted acyclic automata: a path
of word labels spells a phrase, and the weight of its last arc is the phrase's count.  Each
task builds automata from its sorted phrases and cuts them into ranges of the sort order.
Those of one range are united by adding the weights of equal paths.

A phrase's first part lies on its own path, so its count is read off there.  The last part
lies on the path of the reversed phrase: frequent phrases are therefore dealt out again by
their reversed order, and the second automaton composed from them gives the other count.
Neither step gathers the phrases of a frequent word in one task, since ranges are cut at
pairs of words.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from grantlens.llm.common import written

LEAST_COUNT = 10
TOP = 2000
TASK_WORDS = 1_500_000           # words whose phrases a task sorts at once
CHUNK_BYTES = 4 << 20            # of a very long text, split into words at once
LABEL_BITS = 21                  # three labels fit in one number
RANGE_BYTES = 4 << 20            # text per range; the cuts take about a millionth of that
SAMPLED_DOCUMENTS = 50           # per range; they only decide where ranges are cut
CUTS_TRIED = 8                   # per range

# A-Z lowered; ends of pieces become a byte that no text in UTF-8 has; tabs become blanks
_BYTES = bytes(0xFF if b in b".,;:!?\n\x0b\x0c\r" else 0x20 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
_AUTOMATON = "lang string, part int, words binary, labels binary, branches binary, weights binary, n_first int, n_second int"
_FREQUENT = "lang string, part int, w1 binary, w2 binary, w3 binary, a long, l1 long, l2 long, within boolean"
_SCORED = "lang string, phrase binary, a long, l long, r long, score long"

Paths = tuple[np.ndarray, np.ndarray, np.ndarray]   # sorted labels by depth, from 1; 0 where the phrase has ended
Cuts = dict[str, list[tuple[bytes, bytes]]]         # by language: first and second word at which a range begins


class _Labels(dict):
    """Word to label, given out as words appear; 0 is the end of a piece."""

    def __init__(self):
        super().__init__({b"\xff": 0})

    def __missing__(self, word: bytes) -> int:
        label = self[word] = len(self)
        return label


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in order, with an end sign between pieces; very long texts in several lists."""
    text, at = text.translate(_BYTES), 0
    while at < len(text):
        end = text.find(b" ", at + CHUNK_BYTES)
        end = len(text) if end < 0 else end
        yield text[at:end].replace(b"\xff", b" \xff ").split()
        at = end


def _added_up(paths: Paths, weights: np.ndarray | None, n_labels: int) -> tuple[Paths, np.ndarray]:
    """The different paths, sorted, with the sum of their weights (of ones, if none are given)."""
    if n_labels < 1 << LABEL_BITS:
        step, low = np.uint64(LABEL_BITS), np.uint64((1 << LABEL_BITS) - 1)
        keys = (((paths[0] << step) | paths[1]) << step) | paths[2]
        if weights is None:
            keys, weights = np.unique(keys, return_counts=True)
        else:
            order = np.argsort(keys, kind="stable")
            keys, weights = keys[order], weights[order]
            begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            keys, weights = keys[begins], np.add.reduceat(weights, begins)
        return (keys >> (step + step), (keys >> step) & low, keys & low), weights
    order = np.lexsort(paths[::-1])
    paths = tuple(p[order] for p in paths)
    begins = np.flatnonzero(np.concatenate([[True], np.any([p[1:] != p[:-1] for p in paths], axis=0)]))
    weights = np.ones(len(order), np.int64) if weights is None else weights[order]
    return tuple(p[begins] for p in paths), np.add.reduceat(weights, begins)


def _stems(paths: Paths) -> tuple[np.ndarray, np.ndarray]:
    """Where the path of each phrase's first word stands, and that of its first two."""
    places = np.arange(len(paths[0]))
    return (np.maximum.accumulate(np.where(paths[1] == 0, places, 0)),
            np.maximum.accumulate(np.where(paths[2] == 0, places, 0)))


def _phrases(labels: np.ndarray) -> Paths:
    """Every phrase in a run of labels."""
    one = labels > 0
    two = one[:-1] & one[1:]
    three = two[:-1] & two[1:]
    none = np.zeros(one.sum() + two.sum(), np.uint64)
    return (np.concatenate([labels[one], labels[:-1][two], labels[:-2][three]]),
            np.concatenate([none[:one.sum()], labels[1:][two], labels[1:-1][three]]),
            np.concatenate([none, labels[2:][three]]))


def _places(words: list[bytes], paths: Paths, cuts: list[tuple[bytes, bytes]]) -> Iterator[tuple[int, np.ndarray]]:
    """Which paths belong to each range.  One that begins within a word's phrases also gets the word itself."""
    def place(one: bytes, two: bytes) -> int:
        i = bisect_left(words, one)
        known = i < len(words) and words[i] == one
        low, high = (np.searchsorted(paths[0], np.uint64(i + 1), side) for side in ("left", "right"))
        return int(low + np.searchsorted(paths[1][low:high], np.uint64(bisect_left(words, two) + 1 if two else 0)) if known else low)

    begins = [0, *(place(*cut) for cut in cuts), len(paths[0])]
    for part, (low, high) in enumerate(zip(begins, begins[1:])):
        word, inside = cuts[part - 1] if part else (b"", b"")
        i = bisect_left(words, word)
        stem = [place(word, b"")] if inside and i < len(words) and words[i] == word else []
        if stem or high > low:
            yield part, np.concatenate([np.array(stem, np.int64), np.arange(low, high)])


def _packed(lang: str, part: int, words: list[bytes], paths: Paths, weights: np.ndarray) -> dict:
    """An automaton as a row: the arcs of each depth with their labels, weights and numbers of branches."""
    used = np.unique(np.concatenate(paths))
    used = used[used > 0]
    one, three = paths[1] == 0, paths[2] > 0
    two = ~one & ~three
    branches = [np.bincount((np.cumsum(above) - 1)[below], minlength=above.sum()) for above, below in ((one, two), (two, three))]
    labels = np.concatenate([paths[0][one], paths[1][two], paths[2][three]])
    return {"lang": lang, "part": part, "words": b"\n".join(words[i - 1] for i in used.tolist()),
            "labels": np.searchsorted(used, labels).astype(np.uint32).tobytes(),
            "branches": np.concatenate(branches).astype(np.uint32).tobytes(),
            "weights": np.concatenate([weights[one], weights[two], weights[three]]).astype(np.int64).tobytes(),
            "n_first": int(one.sum()), "n_second": int(two.sum())}


def _unpacked(row: dict, label_of: dict[bytes, int]) -> tuple[Paths, np.ndarray]:
    names = np.fromiter((label_of[w] for w in row["words"].split(b"\n")), dtype=np.uint64)
    labels, branches = names[np.frombuffer(row["labels"], np.uint32)], np.frombuffer(row["branches"], np.uint32)
    n1, n2 = row["n_first"], row["n_second"]
    one, two, three = np.split(labels, [n1, n1 + n2])
    above_two, above_three = np.repeat(np.arange(n1), branches[:n1]), np.repeat(np.arange(n2), branches[n1:])
    none = np.zeros(n1 + n2, np.uint64)
    return ((np.concatenate([one, one[above_two], one[above_two][above_three]]),
             np.concatenate([none[:n1], two, two[above_three]]),
             np.concatenate([none, three])), np.frombuffer(row["weights"], np.int64))


def _count_phrases(cuts: Cuts) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def automata(lang: str, labels: _Labels, runs: list[np.ndarray]) -> Iterator[dict]:
        words = sorted(labels.keys() - {b"\xff"})
        rank = np.zeros(len(labels), np.uint64)
        rank[[labels[w] for w in words]] = np.arange(1, len(words) + 1)
        paths, counts = _added_up(_phrases(rank[np.concatenate(runs)]), None, len(labels))
        for part, chosen in _places(words, paths, cuts.get(lang, [])):
            yield _packed(lang, part, words, tuple(p[chosen] for p in paths), counts[chosen])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, tuple[_Labels, list[np.ndarray]]] = {}
        n_words = 0

        def finished() -> Iterator[pa.RecordBatch]:
            for lang, (labels, runs) in found.items():
                if len(labels) > 1:
                    for row in automata(lang, labels, runs):
                        yield pa.RecordBatch.from_pylist([row], _arrow(_AUTOMATON))

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                labels, runs = found.setdefault(lang, (_Labels(), []))
                for words in _words(text):
                    runs.append(np.fromiter(map(labels.__getitem__, words), np.int64, len(words)))
                    n_words += len(words)
                runs.append(np.zeros(1, np.int64))
                if n_words > TASK_WORDS:
                    yield from finished()
                    found, n_words = {}, 0
        yield from finished()

    return count


def _arrow(schema: str) -> pa.Schema:
    kinds = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in schema.split(", "))])


def _unite(cuts: Cuts, least: int) -> Callable[[pa.Table], pa.Table]:
    """Frequent phrases of a range, dealt out by their last words, with the counts of their first parts.

    One more row, without words, has the number of words in the range.
    """
    def unite(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        lang, part = rows[0]["lang"], rows[0]["part"]
        words = sorted(set().union(*(r["words"].split(b"\n") for r in rows)))
        label_of = {w: i for i, w in enumerate(words, 1)}
        paths, weights = zip(*(_unpacked(r, label_of) for r in rows))
        paths, counts = _added_up(tuple(map(np.concatenate, zip(*paths))), np.concatenate(weights), len(words) + 1)
        own = cuts.get(lang, [])
        inherited = words[int(paths[0][0]) - 1] if part and own[part - 1][1] and own[part - 1][0] == words[int(paths[0][0]) - 1] else None
        n_words = int(counts[paths[1] == 0].sum()) - (int(counts[0]) if inherited else 0)
        often = counts >= least
        paths, counts = tuple(p[often] for p in paths), counts[often]
        one, two = _stems(paths) if len(counts) else (counts, counts)
        longer = np.zeros(len(counts), np.int64)
        np.maximum.at(longer, two[paths[2] > 0], counts[paths[2] > 0])
        found = [(lang, -1, None, None, None, n_words, 0, 0, False)]
        for a, b, c, n, l1, l2, most in zip(*(p.tolist() for p in paths), counts.tolist(), counts[one].tolist(),
                                            counts[two].tolist(), longer.tolist()):
            phrase = [words[i - 1] for i in (a, b, c) if i]
            if len(phrase) > 1:
                parts = [bisect_right(own, (phrase[-1], phrase[-2]))]
            elif phrase[0] == inherited:
                continue
            else:   # needed wherever phrases end with it
                parts = range(bisect_right(own, (phrase[0], b"")), bisect_right(own, (phrase[0], b"\xff")) + 1)
            found += [(lang, p, *phrase, *[None] * (3 - len(phrase)), n, l1, l2, 2 * most >= n) for p in parts]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), _arrow(_FREQUENT).types)], schema=_arrow(_FREQUENT))

    return unite


def _compose(table: pa.Table) -> pa.Table:
    """Scores of the phrases in a range of the reversed order, without those that a longer one explains."""
    lang, rows = table["lang"][0].as_py(), list(zip(*(table[c].to_pylist() for c in ("w1", "w2", "w3", "a", "l1", "l2", "within"))))
    phrases = [tuple(w for w in row[:3] if w is not None) for row in rows]
    label_of = {w: i for i, w in enumerate(sorted(set().union(*phrases)), 1)}
    paths = np.zeros((3, len(rows)), np.uint64)
    for i, phrase in enumerate(phrases):
        paths[:len(phrase), i] = [label_of[w] for w in reversed(phrase)]
    order = np.lexsort(paths[::-1])
    paths, counts = tuple(paths[:, order]), np.array([row[3] for row in rows], np.int64)[order]
    one, two = _stems(paths)
    longer = np.zeros(len(rows), np.int64)
    np.maximum.at(longer, two[paths[2] > 0], counts[paths[2] > 0])
    found = []
    for i, r1, r2, most in zip(order.tolist(), counts[one].tolist(), counts[two].tolist(), longer.tolist()):
        a, l1, l2, within = rows[i][3:]
        if len(phrases[i]) == 2 and not within and 2 * most < a:
            found.append((lang, b" ".join(phrases[i]), a, l1, r1, 1_000_000 * a * a // (l1 * r1)))
        elif len(phrases[i]) == 3:
            score, _, left, right = min((1_000_000 * a * a // (left * right), k, left, right)
                                        for k, (left, right) in enumerate(((l1, r2), (l2, r1))))
            found.append((lang, b" ".join(phrases[i]), a, left, right, score))
    return pa.Table.from_pylist([dict(zip(_arrow(_SCORED).names, row)) for row in found], _arrow(_SCORED))


def _range_cuts(texts: DataFrame) -> Cuts:
    """Pairs of words at which the sort order is cut, so that ranges hold about equally many phrases."""
    n_bytes, n_texts = texts.agg(F.sum(F.octet_length("text")), F.count(F.lit(1))).first()
    ranges = ceil((n_bytes or 0) / RANGE_BYTES)
    if ranges < 2:
        return {}
    share = min(1.0, SAMPLED_DOCUMENTS * ranges / n_texts)
    stride = max(1, int(n_bytes * share / 7 / (CUTS_TRIED * ranges)))    # a word takes about seven bytes

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                for words in _words(text):
                    found += [(lang, words[i], words[i + 1]) for i in range(crc32(text) % stride, len(words) - 1, stride)
                              if b"\xff" not in words[i:i + 2]]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["lang", "one", "two"])

    cuts: Cuts = {}
    for lang, one, two in texts.sample(share, seed=1).mapInArrow(pairs, "lang string, one binary, two binary").collect():
        cuts.setdefault(lang, []).append((bytes(one), bytes(two)))
    return {lang: sorted(set(sorted(found)[CUTS_TRIED::CUTS_TRIED])) for lang, found in cuts.items()}


def mine_collocations(documents: DataFrame, text: str = "text", lang: str = "lang", least_count: int = LEAST_COUNT,
                      top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two or three words of each language whose words belong together.

    A-Z are lowered; phrases don't reach beyond any of ``.,;:!?`` or a line's end.  A phrase
    needs ``least_count`` occurrences and is cut where its parts explain it best: ``l`` and
    ``r`` count these parts, ``a`` the phrase, and ``score`` is a million times ``a * a / (l * r)``,
    rounded down.  A phrase goes if a longer one around it has at least half its occurrences.
    ``n`` counts the language's words; a null language is ``und``.  Null and empty texts have
    no words, and repeated rows count each time.
    """
    texts = documents.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
                             F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    cuts = _range_cuts(texts)
    frequent = written(texts.mapInArrow(_count_phrases(cuts), _AUTOMATON).groupBy("lang", "part")
                       .applyInArrow(_unite(cuts, least_count), _FREQUENT))
    n_words = frequent.where("part < 0").groupBy("lang").agg(F.sum("a").alias("n"))
    scored = written(frequent.where("part >= 0").groupBy("lang", "part").applyInArrow(_compose, _SCORED)
                     .select("lang", F.col("phrase").cast("string").alias("phrase"), "a", "l", "r", "score",
                             F.floor(F.log2(F.col("score") + 1) * 50).alias("class")))
    # Classes of nearly equal scores, a thousand at most, show which phrases cannot be among the
    # first, so that only few are ranked in one task.
    above = Window.partitionBy("lang").orderBy(F.desc("class"))
    leading = written(scored.groupBy("lang", "class").agg(F.count(F.lit(1)).alias("size"))
                      .withColumn("before", F.sum("size").over(above) - F.col("size")).where(F.col("before") < top)
                      .groupBy("lang").agg(F.min("class").alias("least")))
    scored = scored.join(leading, "lang").where("class >= least")
    best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(best_first).cast("long")).where(F.col("rank") <= top)
            .join(n_words, "lang").select(F.col("lang").alias(lang), "rank", "phrase", "a", "l", "r", "n", "score"))

"""SentencePiece encoding and decoding of documents of any length.

A BPE segmentation is right exactly when every two neighbouring pieces are what their joint
text would be split into.  So it is the one path through the lattice of pieces whose steps
all have weight 0, where a wrong neighbour has weight minus infinity, and it can be searched
in parallel: a giant document is cut into chunks at fixed places, also within words, and
every chunk yields its transfer matrix, from the pieces that may reach into it to those that
may reach out of it.  The matrices are combined by max-plus products, which are associative;
that fixes the piece at every boundary, and each chunk is then traced back on its own.

Pieces never continue from a word into the next one, so words that lie within a chunk are
encoded by the library and remembered.  Models must keep text as it is (no normalisation but
the leading space), as byte-fallback models do.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from grantlens.llm.common import written

CHUNK_CHARS = 1 << 16
MEMO_WORDS = 150_000
END = (0, 0)     # the state at either end of a document; others are (start, length) of a piece,
                 # with the start counted from the boundary that the piece touches or crosses

_WORD = re.compile(r" +[^ ]*")

Transfer = dict[tuple[int, int], set[tuple[int, int]]]   # the entries with weight 0


class Pieces(dict):
    """Ids of a word with the spaces before it, as bytes, encoded by the library when first met."""

    def __init__(self, model_file: str):
        super().__init__()
        from sentencepiece import SentencePieceProcessor
        self.library = m = SentencePieceProcessor(model_file=model_file)
        plain = (i for i in range(m.get_piece_size()) if not (m.is_byte(i) or m.is_control(i) or m.is_unknown(i)))
        self.ids = {m.id_to_piece(i).replace("▁", " "): i for i in plain}
        self.longest = max(map(len, self.ids))
        self.splits: dict[str, list[str]] = {}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[word] = ids = array("i", self.library.encode(word[1:]) if word != " " else [self.ids[" "]]).tobytes()
        return ids

    def split(self, text: str) -> list[str]:
        """The pieces of a short text: join the best-scored neighbours as long as any join."""
        if text not in self.splits:
            if len(self.splits) >= MEMO_WORDS:
                self.splits.clear()
            parts = list(text)
            while joins := [(-self.library.get_score(self.ids[a + b]), i)
                            for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ids]:
                i = min(joins)[1]
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self.splits[text] = parts
        return self.splits[text]

    def starting(self, text: str, at: int) -> Iterator[str]:
        """The pieces that may start at a place; a character without a piece stands for itself."""
        for end in range(at + 1, min(at + self.longest, len(text)) + 1):
            piece = text[at:end]
            if end == at + 1 or piece in self.ids and self.split(piece) == [piece]:
                yield piece

    def id_list(self, piece: str) -> list[int]:
        found = self.ids.get(piece)
        return [found] if found is not None else [self.library.piece_to_id(f"<0x{b:02X}>") for b in piece.encode()]

    def paths(self, text: str, before: str, start: int, end: int, with_ids: bool) -> dict[tuple[int, int], list[int]]:
        """Ids of the pieces that start in ``[start, end)`` after the piece ``before``, by last piece.

        A path is its last piece and the path before it, so that a step never copies a path.
        """
        last: dict[int, tuple[str, tuple | None]] = {start: (before, None)}
        out = {}
        for at in range(start, end):
            if at in last:
                previous, path = last.pop(at)
                for piece in self.starting(text, at):
                    if not previous or self.split(previous + piece) == [previous, piece]:
                        stop, longer = at + len(piece), (piece, path)
                        if stop >= end:
                            out[at - end, len(piece)] = longer
                        else:
                            last[stop] = (piece, longer)
        return {state: self._along(path) if with_ids else [] for state, path in out.items()}

    def _along(self, path: tuple | None) -> list[int]:
        pieces = []
        while path:
            piece, path = path
            pieces.append(piece)
        return [i for piece in reversed(pieces) for i in self.id_list(piece)]

    def through(self, chunk: str, first: int, end: int, entry: tuple[int, int], with_ids: bool) -> dict[tuple[int, int], list[int]]:
        """Possible last pieces of a chunk, entered by a given piece, with the ids that start in it.

        The chunk is ``chunk[first:end]``; around it stands as much text as a piece may reach.
        """
        before = chunk[first + entry[0]:first + sum(entry)]
        start = first + sum(entry)
        words = [m.start() for m in _WORD.finditer(chunk, max(start - 1, 0), end) if m.start() >= max(start, 1)
                 and chunk[m.start() - 1] != " "] if start < end else []
        if start >= end:
            return {(entry[0] + first - end, entry[1]): []}     # one piece spans the whole chunk
        if not words:
            return self.paths(chunk, before, start, end, with_ids)
        head = [ids for (at, length), ids in self.paths(chunk, before, start, words[0], with_ids).items() if at + length == 0] \
            if start < words[0] else [[]]
        if not head:
            return {}
        middle = self._ids(chunk[words[0]:words[-1]]).tolist() if with_ids else []
        return {last: head[0] + middle + ids for last, ids in self.paths(chunk, "", words[-1], end, with_ids).items()}

    def entries(self, chunk: str, first: int) -> list[tuple[int, int]]:
        """The pieces that may touch or cross the beginning of a chunk from the left."""
        return [(at - first, len(p)) for at in range(max(first - self.longest, 0), first)
                for p in self.starting(chunk, at) if at + len(p) >= first] or [END]

    def _ids(self, words: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, _WORD.findall(words))), dtype=np.int32)

    def encode(self, text: str) -> np.ndarray:
        return self._ids(" " + text if text else "")


@lru_cache(1)
def pieces_of(model_file: str) -> Pieces:
    """One memory of words for all tasks that a worker process runs."""
    return Pieces(model_file)


def product(a: Transfer, b: Transfer) -> Transfer:
    """The max-plus product of two transfer matrices with weights 0 and minus infinity."""
    return {start: set().union(*(b.get(middle, ()) for middle in middles)) for start, middles in a.items()}


def boundary_states(transfers: list[Transfer]) -> list[tuple[int, int]]:
    """The state at every boundary, both ends of the document included."""
    reached = list(accumulate(transfers, product))
    final = next(s for s in reached[-1][END] if sum(s) == 0)
    states = [final]
    for k in range(len(transfers) - 1, 0, -1):
        states.append(next(s for s in reached[k - 1][END] if states[-1] in transfers[k].get(s, ())))
    return [END, *reversed(states)]


def _slices(parts: Iterator[pd.Series], rows: int = 250) -> Iterator[pd.Series]:
    """Fewer rows at a time, so that the results of a large batch never stand in memory together."""
    for part in parts:
        for start in range(0, len(part), rows):
            yield part.iloc[start:start + rows]


_STATE = "struct<start: int, length: int>"


def encode_texts(rows: DataFrame, model_file: str, text: str = "text", key: str = "doc_id",
                 chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """One row per input row: ``key`` and its piece ``ids``, as the library would give them.

    A null or empty text has no ids.  Texts of more than ``chunk_chars`` characters are
    encoded chunk by chunk.  The model file must exist on every worker.
    """
    @pandas_udf("array<int>")
    def encode(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = pieces_of(model_file)
        for part in _slices(parts):
            yield part.map(pieces.encode)

    @pandas_udf("array<struct<number: int, chunk: string, first: int, stop: int>>")
    def cut(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reach = pieces_of(model_file).longest
        for part in parts:
            yield part.map(lambda t: [
                {"number": n, "chunk": t[max(at - reach, 0):at + chunk_chars + reach], "first": min(at, reach),
                 "stop": min(at, reach) + min(chunk_chars, len(t) - at)}
                for n, at in enumerate(range(0, len(t), chunk_chars))])

    @pandas_udf(f"array<struct<entry: {_STATE}, last: {_STATE}>>")
    def transfer(parts: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        pieces = pieces_of(model_file)
        for part in parts:
            yield pd.Series([[{"entry": _state(e), "last": _state(x)} for e in (pieces.entries(c, f) if n else [END])
                              for x in pieces.through(c, f, s, e, with_ids=False)] for n, c, f, s in zip(*part)])

    @pandas_udf(f"array<{_STATE}>")
    def resolve(part: pd.Series) -> pd.Series:
        def matrix(cells) -> Transfer:
            found: Transfer = {}
            for cell in cells:
                found.setdefault(tuple(cell["entry"].values()), set()).add(tuple(cell["last"].values()))
            return found
        return part.map(lambda chunks: [_state(s) for s in boundary_states([matrix(c["cells"]) for c in chunks])])

    @pandas_udf("array<int>")
    def trace(parts: Iterator[tuple[pd.Series, pd.Series, pd.Series, pd.DataFrame, pd.DataFrame]]) -> Iterator[pd.Series]:
        pieces = pieces_of(model_file)
        for chunk, first, stop, entry, last in parts:
            yield pd.Series([pieces.through(c, f, s, tuple(e), with_ids=True)[tuple(x)] for c, f, s, e, x in zip(
                chunk, first, stop, entry.itertuples(index=False), last.itertuples(index=False))])

    rows = rows.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    is_long = F.char_length("text") >= chunk_chars
    short = rows.where(~is_long).select("key", encode("text").alias("ids"))
    numbered = rows.where(is_long).withColumn("row", F.monotonically_increasing_id())
    chunks = written(numbered.select("key", "row", F.inline(cut(F.concat(F.lit(" "), "text")))))
    states = (chunks.select("row", "number", transfer("number", "chunk", "first", "stop").alias("cells"))
              .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("number", "cells"))).alias("chunks"))
              .select("row", resolve("chunks").alias("states"))
              .select("row", F.posexplode(F.transform(
                  F.sequence(F.lit(0), F.size("states") - 2),
                  lambda i: F.struct(F.get("states", i).alias("entry"), F.get("states", i + 1).alias("last"))))
                  .alias("number", "pair")))
    traced = (chunks.join(states, ["row", "number"])
              .select("key", "row", "number", trace("chunk", "first", "stop", "pair.entry", "pair.last").alias("ids")))
    long = (traced.groupBy("row").agg(F.first("key").alias("key"), F.flatten(F.transform(
        F.sort_array(F.collect_list(F.struct("number", "ids"))), lambda c: c["ids"])).alias("ids")))
    return short.unionByName(long.select("key", "ids")).withColumnRenamed("key", key)


def _state(state: tuple[int, int]) -> dict[str, int]:
    return {"start": state[0], "length": state[1]}


def decode_ids(rows: DataFrame, model_file: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add the text behind the piece ids; null ids give an empty text."""
    @pandas_udf("string")
    def decode(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        library = pieces_of(model_file).library
        for part in _slices(parts):
            yield part.map(lambda found: library.decode(found.tolist()))

    return rows.withColumn(text, decode(F.coalesce(F.col(ids), F.array().cast("array<int>"))))

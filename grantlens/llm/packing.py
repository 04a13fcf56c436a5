"""Packing tokenised documents into training sequences of a fixed length.

A document is its token ids and an end mark.  Documents longer than a sequence are cut so
that only their first piece can be shorter than a full sequence.  A bin holds at most two
pieces of more than a third of its capacity, so these are matched first: from the longest
down, each takes the tightest place beside another one or opens a bin.  The shorter pieces
then fill the remaining gaps, longest first, each in the tightest gap that takes it.

Tasks pack separate shares of the pieces; each leaves at most a few bins part-filled.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import pandas_udf
from tokenizers import Tokenizer

CAPACITY = 2048
END_MARK = 0
MEMO_WORDS = 400_000       # words whose ids a task remembers
LONGEST_WORD = 64          # letters of a remembered word
SEGMENT_CHARS = 1 << 20

# Byte-level vocabularies write printable bytes as themselves and number the others from 256.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_SIGNS = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}

# How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_CUT = re.compile(r"(?<=\S) (?=\S)")
_UNSAFE = re.compile(r"\s \s|\s $|<\|")


class WordIds(dict):
    """Ids of a word after a space, as little-endian 32-bit integers, encoded when first met.

    Byte-level BPE never merges across a single space between words, so a text's ids are
    those of its words.  Runs of white space and special tokens go through ``encode`` whole.
    The merges of a single word are run by tiktoken, several times faster with the same
    vocabulary; ids must follow the order of the merges, as they do in such vocabularies.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        signs = {chr(BYTE_SIGNS.get(b, b)): b for b in range(256)}
        ranks = {bytes(signs[c] for c in token): i for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items()
                 if all(c in signs for c in token) and i not in self.tokenizer.get_added_tokens_decoder()}
        self.words = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self.words.encode_ordinary(" " + word)).tobytes()
        if len(word) <= LONGEST_WORD:
            if len(self) >= MEMO_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        if _UNSAFE.search(text):
            return self.encode(text)
        parts, start = [], 0
        while start < len(text):  # long texts by segments that end between two words
            cut = _CUT.search(text, start + SEGMENT_CHARS)
            end = cut.start() if cut else len(text)
            first, *words = text[start:end].split(" ")
            parts.append(self.encode(first) if first else b"")
            parts += map(self.__getitem__, words)
            start = end
        return b"".join(parts)


@lru_cache(1)
def word_ids(tokenizer_file: str) -> WordIds:
    """One memory of words for all tasks that a worker process runs."""
    return WordIds(tokenizer_file)


def _pieces(ids: bytes, capacity: int) -> Iterator[tuple[int, bytes]]:
    """Start and ids of each piece; only the first may be shorter than ``capacity``."""
    total = len(ids) // 4
    start, end = 0, total % capacity or min(total, capacity)
    while start < total:
        yield start, ids[4 * start:4 * end]
        start, end = end, end + capacity


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each piece, its bin and its place there."""
    bins, places = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_gaps, n_bins = 0, 0   # open_gaps: bit g is set when a bin has a gap of g
    # longest first: while pieces exceed a third of the capacity, this is the greedy matching
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        fitting = open_gaps >> length
        if fitting:
            gap = length + (fitting & -fitting).bit_length() - 1
            b = by_gap[gap].pop()
            if not by_gap[gap]:
                open_gaps &= ~(1 << gap)
        else:
            gap, b, n_bins = capacity, n_bins, n_bins + 1
        bins[i], places[i] = b, capacity - gap
        if gap > length:
            by_gap[gap - length].append(b)
            open_gaps |= 1 << (gap - length)
    return bins, places


def pack_documents(rows: DataFrame, tokenizer_file: str, text: str = "text", key: str = "doc_id",
                   capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """One row per piece: where its document's ids stand in which sequence.

    Returns ``key``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``, and the token ids where ``with_ids`` is set.  A null or empty text is one
    end mark.  The tokenizer file must exist on every worker.
    """
    kind = dict(rows.dtypes)[key]
    more = ", ids: array<int>" if with_ids else ""

    @pandas_udf(f"array<struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint{more}>>")
    def tokenise(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = word_ids(tokenizer_file)
        end = np.array([END_MARK], dtype="<u4").tobytes()
        for part in parts:
            yield part.map(lambda text: [
                {"piece": n, "start": start, "length": len(ids) // 4, "ids_crc32": zlib.crc32(ids)}
                | ({"ids": np.frombuffer(ids, dtype="<i4")} if with_ids else {})
                for n, (start, ids) in enumerate(_pieces(words.of_text(text) + end, capacity))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share = pa.Table.from_batches(rows) if (rows := list(batches)) else None
        if share:
            bins, places = pack_lengths(share["length"].to_numpy(), capacity)
            share = share.append_column("sequence_id", pa.array(bins + (TaskContext.get().partitionId() << 40)))
            yield from share.append_column("offset", pa.array(places)).to_batches()

    pieces = rows.select(F.col(key), F.inline(tokenise(F.coalesce(F.col(text), F.lit("")))))
    return (pieces.repartition(F.col(key), F.col("piece")).sortWithinPartitions(key, "piece")
            .mapInArrow(pack, f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long"
                        f"{', ids array<int>' if with_ids else ''}, sequence_id long, offset long"))

"""Document fingerprints that survive edits: content-defined chunks and their digests.

A gear hash rolls over the text's bytes, and a chunk ends where its low bits are zero, so
boundaries depend on the content around them and not on positions.  Boundaries are
normalised: up to the usual chunk length more bits must be zero, beyond it fewer, which
keeps lengths close to the usual one.  The fingerprint is the set of chunk digests, each
with its chunk's length as weight, and the likeness of two texts is the weight they share
over that of the smaller one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

SHORTEST, USUAL, LONGEST = 16, 48, 192   # bytes of a chunk
STRICT, LOOSE = np.uint32((1 << 7) - 1), np.uint32((1 << 4) - 1)
SLICE_BYTES = 1 << 22

_GEAR = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 32, 256, dtype=np.uint64).astype(np.uint32)
_POWERS = np.cumprod(np.full(LONGEST, 0x9E3779B97F4A7C15, dtype=np.uint64))


def _gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash after each byte; every doubling step widens the window, up to 8 bytes."""
    hashes = _GEAR[data]
    for step in (1, 2, 4):
        hashes[step:] = hashes[step:] + (hashes[:-step] << np.uint32(step))
    return hashes ^ (hashes >> np.uint32(16))


def _boundaries(data: np.ndarray) -> np.ndarray:
    """Where chunks start, by one walk over the bytes at which a chunk may end."""
    hashes = _gear_hashes(data)
    loose = np.flatnonzero((hashes & LOOSE) == 0)
    strict = ((hashes[loose] & STRICT) == 0).tolist()
    starts, start = [0], 0
    for end, is_strict in zip((loose + 1).tolist(), strict):
        while end - start > LONGEST:
            start += LONGEST
            starts.append(start)
        if end - start >= (SHORTEST if is_strict else USUAL):
            starts.append(end)
            start = end
    while len(data) - start > LONGEST:
        start += LONGEST
        starts.append(start)
    if start == len(data):
        starts.pop()
    return np.array(starts, dtype=np.int64)


def chunk_set(text: str | None) -> dict[int, int]:
    """Digest and length of each distinct chunk; none for a null or empty text."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    chunks: dict[int, int] = {}
    for begin in range(0, len(data), SLICE_BYTES):
        part = data[begin:begin + SLICE_BYTES]
        starts = _boundaries(part)
        lengths = np.diff(np.append(starts, len(part)))
        places = np.arange(len(part)) - np.repeat(starts, lengths)
        sums = np.add.reduceat((part.astype(np.uint64) + np.uint64(1)) * _POWERS[places], starts)
        digests = (sums ^ (sums >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(24)
        chunks.update(zip(digests.tolist(), lengths.tolist()))
    return chunks


def _likeness(a: dict[int, int], b: dict[int, int]) -> float:
    if not a or not b:
        return float(not a and not b)
    return sum(a[d] for d in a.keys() & b.keys()) / min(sum(a.values()), sum(b.values()))


def _written_out(chunks: dict[int, int]) -> str:
    return "".join(f"{digest:010x}{length:02x}" for digest, length in sorted(chunks.items()))


def fingerprint_texts(rows: DataFrame, text: str = "text", others: tuple[str, ...] = ()) -> Column:
    """Column with a whole text's fingerprint and its likeness to other texts of the row.

    A struct of ``fingerprint`` and, for each column in ``others``, ``<name>_fingerprint``
    and ``<name>_likeness`` (0 to 1).  A fingerprint lists the chunks by digest, ten hex
    digits and two for the length; a null or empty text has the empty fingerprint, which is
    like only another empty one.
    """
    names = ["fingerprint"] + [f"{o}_{kind}" for o in others for kind in ("fingerprint", "likeness")]
    schema = ", ".join(f"`{n}` {'double' if n.endswith('_likeness') else 'string'}" for n in names)

    @pandas_udf(schema)
    def fingerprints(parts: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for part in parts:
            out = []
            for own, *rest in zip(*part):
                first = chunk_set(own)
                row = [_written_out(first)]
                for other in map(chunk_set, rest):
                    row += [_written_out(other), _likeness(first, other)]
                out.append(row)
            yield pd.DataFrame(out, columns=names)

    return fingerprints(*[F.col(c) for c in (text, *others)])

"""Language identification with bit-sliced Bloom filters of character n-grams.

One table of bit masks serves up to 64 languages, and further tables the next ones: bit
``i`` of every slot belongs to language ``i``, so looking up an n-gram's slots and combining their masks with AND returns the set
of languages that contain the n-gram.  Summed over a text, every language gets the number
of its n-grams; subtracting the hits that its filter's fill would give by chance makes
languages with filters of different fill comparable, and the largest share decides.

The filters hold the n-grams that occur in a given share of a language's training texts.
Texts are lower-cased, and everything but letters counts as a word boundary.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from grantlens.llm.common import bounded_sample

UNDETERMINED = "und"
MASK_BITS = 64      # languages of one table of masks
SLOT_BITS = 20
SLICE_CHARS = 1 << 20
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)
_SECOND = np.uint32(0x27D4EB2F)

_letters: np.ndarray | None = None


def _is_letter() -> np.ndarray:
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), dtype=bool)
    return _letters


def _grams(text: str) -> tuple[np.ndarray, int]:
    """Hashes of the trigrams of one slice that hold a letter, and its number of letters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _is_letter()[codes]
    # one boundary between words, however many other characters stand there
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    codes = np.where(letter, codes, np.uint32(32))[keep]
    if not len(codes):
        return np.empty(0, dtype=np.uint32), 0
    codes = np.concatenate([np.array([32], dtype=np.uint32), codes, np.array([32], dtype=np.uint32)])
    mixed = codes[:-2] * _MULTIPLIERS[0] + codes[1:-1] * _MULTIPLIERS[1] + codes[2:] * _MULTIPLIERS[2]
    mixed ^= mixed >> np.uint32(15)
    return (mixed * _SECOND)[codes[1:-1] != 32], int(letter.sum())


def text_grams(text: str | None) -> Iterator[tuple[np.ndarray, int]]:
    """The trigram hashes of a whole text, in slices that bound the memory."""
    for start in range(0, len(text or ""), SLICE_CHARS):
        yield _grams(text[start:start + SLICE_CHARS])


def _slots(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    shift = np.uint32(32 - SLOT_BITS)
    return grams >> shift, (grams * _MULTIPLIERS[1]) >> shift


@dataclass(frozen=True)
class LanguageFilters:
    languages: tuple[str, ...]
    masks: tuple[np.ndarray, ...]   # for every 64 languages, one bit mask per slot
    chance: np.ndarray              # per language, the share of foreign n-grams that its filter accepts

    def hits(self, grams: np.ndarray) -> np.ndarray:
        """For each language, how many of the n-grams it contains."""
        (first, second), counts = _slots(grams), []
        for masks in self.masks:
            found = masks[first] & masks[second]
            bits = min(len(self.languages) - len(counts), MASK_BITS)
            counts += [np.count_nonzero(found & found.dtype.type(1 << i)) for i in range(bits)]
        return np.array(counts, dtype=float)

    def predict(self, text: str | None) -> tuple[str, float]:
        hits, total, letters = np.zeros(len(self.languages)), 0, 0
        for grams, n_letters in text_grams(text):
            hits += self.hits(grams)
            total, letters = total + len(grams), letters + n_letters
        if not letters or not len(hits):
            return UNDETERMINED, 0.0
        share = np.clip((hits / total - self.chance) / (1 - self.chance), 0, 1)
        best = int(share.argmax())
        return self.languages[best], float(share[best])


def _sample_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for language, texts in batch.groupby("language")["text"]:
            grams = [np.unique(np.concatenate([g for g, _ in text_grams(t)] or [np.empty(0, np.uint32)]))
                     for t in texts]
            values, counts = np.unique(np.concatenate(grams), return_counts=True)
            yield pd.DataFrame({"language": language, "gram": values.astype(np.int64), "texts": counts})


def fit_language_filters(rows: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
                         texts_per_language: int = 2000, least_share: float = 0.01) -> LanguageFilters:
    """Learn the filters from labelled rows; rows without text or language are left out.

    At most about ``texts_per_language`` texts of each language are read.  An n-gram
    belongs to a language when at least ``least_share`` of these texts, and two of them
    where there are ten or more, contain it.
    """
    known = rows.where(F.col(text).isNotNull() & F.col(language).isNotNull() & (F.col(language) != UNDETERMINED))
    common = [r[0] for r in known.groupBy(language).count().orderBy(F.desc("count"), language).collect()]
    sample = (bounded_sample(known, language, key, texts_per_language)
              .select(F.col(language).alias("language"), F.col(text).alias("text")))
    counted = (sample.mapInPandas(_sample_grams, "language string, gram long, texts long")
               .groupBy("language", "gram").agg(F.sum("texts").alias("texts")))
    sizes = sample.groupBy("language").agg(F.count(F.lit(1)).alias("n"))
    least = F.greatest(least_share * F.col("n"), F.when(F.col("n") >= 10, 2).otherwise(1))
    found = (counted.join(F.broadcast(sizes), "language").where(F.col("texts") >= least)
             .select("language", "gram").toPandas())
    grams = {name: group.to_numpy().astype(np.uint32) for name, group in found.groupby("language")["gram"]}
    languages = tuple(name for name in common if name in grams)  # ties go to the more frequent
    kind = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64)
                if min(len(languages), MASK_BITS) <= 8 * t().itemsize)
    masks = tuple(np.zeros(1 << SLOT_BITS, dtype=kind) for _ in range(0, len(languages), MASK_BITS))
    chance = np.zeros(len(languages))
    for i, name in enumerate(languages):
        table, bit = masks[i // MASK_BITS], kind(1 << i % MASK_BITS)
        for slots in _slots(grams[name]):
            table[slots] |= bit
        chance[i] = (np.count_nonzero(table & bit) / len(table)) ** 2
    return LanguageFilters(languages, masks, chance)


def identify_language(rows: DataFrame, filters: LanguageFilters, text: str = "text",
                      prediction: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the predicted language of every whole text and its score from 0 to 1.

    The score is the share of the text's n-grams that the language contains, beyond
    chance.  A null or empty text, and one without a letter, is ``und`` with score 0.
    Columns that already carry the two names are replaced.
    """
    model = rows.sparkSession.sparkContext.broadcast(filters)

    @pandas_udf("language string, score double")
    def predict(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame([model.value.predict(t) for t in part], columns=["language", "score"])

    kept = [c for c in rows.columns if c not in (prediction, score)]
    return (rows.withColumn("_language", predict(F.col(text)))
            .select(*kept, F.col("_language.language").alias(prediction), F.col("_language.score").alias(score)))

"""Quality of texts by ordinal regression on graded ratings.

A cumulative-link model: one set of weights gives every text a position on a scale, and
ordered thresholds cut the scale into grades, so P(grade > k) = sigmoid(position - cut k).
All grades share the weights, which makes use of every rating.  It yields the expected
grade and the probability of reaching a given grade, by which texts are selected.

Features are hashed: each word, its shape (``Ab9!`` for a capital, letters, digits, signs)
and how often the word recurs, each weighted by its share of the text's words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from grantlens.llm.common import bounded_sample

FEATURES = 1 << 17
MEMO_WORDS = 400_000
_SHAPES = ((re.compile(r"[^\W\d_]+"), lambda m: "A" if m[0].isupper() else "b"), (re.compile(r"\d+"), "9"))


def _hashed(item: str) -> int:
    return crc32(item.encode("utf-8", "surrogatepass")) % FEATURES


class _WordFeatures(dict):
    """Feature numbers of a word: the word and its shape."""

    def __missing__(self, word: str) -> tuple[int, int]:
        if len(self) >= MEMO_WORDS:
            self.clear()
        shape = word
        for pattern, sign in _SHAPES:
            shape = pattern.sub(sign, shape)
        self[word] = found = (_hashed(word.lower()), _hashed("shape " + shape))
        return found


def _features(text: str | None, words: _WordFeatures) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and weights of a whole text; none for a text without words."""
    counts = Counter((text or "").split())
    if not counts:
        return np.empty(0, dtype=np.int64), np.empty(0)
    share = np.fromiter(counts.values(), dtype=np.float64, count=len(counts))
    share /= share.sum()
    numbers = np.array([words[w] for w in counts], dtype=np.int64)
    recurs = np.minimum(np.log2(np.fromiter(counts.values(), dtype=np.float64, count=len(counts)) * share * 64 + 1), 9)
    recurring = np.array([_hashed(f"recurs {k}") for k in range(10)])[recurs.astype(np.int64)]
    return np.concatenate([numbers[:, 0], numbers[:, 1], recurring]), np.tile(share, 3)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    cuts: np.ndarray       # ascending; one fewer than there are grades
    grades: np.ndarray

    def tails(self, text: str | None, words: _WordFeatures) -> np.ndarray:
        """Probability of each grade but the lowest, or better."""
        numbers, shares = _features(text, words)
        return 1 / (1 + np.exp(self.cuts - self.weights[numbers] @ shares))


def _fit(rows: np.ndarray, numbers: np.ndarray, shares: np.ndarray, grade: np.ndarray, n_grades: int,
         steps: int, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the likelihood with adaptive gradient steps; gaps between cuts stay positive."""
    n = len(grade)
    balance = n / (n_grades * np.maximum(np.bincount(grade, minlength=n_grades), 1))[grade]
    weights = np.zeros(FEATURES)
    share_above = [(np.mean(grade > k) * n + 1) / (n + 2) for k in range(n_grades - 1)]
    first, gaps = -np.log(share_above[0] / (1 - share_above[0])), np.zeros(n_grades - 2)
    sums = [np.full_like(weights, 1e-8), 1e-8, np.full_like(gaps, 1e-8)]
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    for _ in range(steps):
        cuts = np.concatenate([[-np.inf], first + np.concatenate([[0], np.cumsum(np.exp(gaps))]), [np.inf]])
        position = np.bincount(rows, weights[numbers] * shares, minlength=n)
        above, below = sigmoid(position - cuts[grade]), sigmoid(position - cuts[grade + 1])
        likelihood = np.maximum(above - below, 1e-9)
        d_above, d_below = above * (1 - above) / likelihood * balance, below * (1 - below) / likelihood * balance
        d_position = (d_above - d_below) / n
        d_cuts = np.array([(np.sum(d_below[grade == k]) - np.sum(d_above[grade == k + 1])) / n for k in range(n_grades - 1)])
        gradients = [np.bincount(numbers, d_position[rows] * shares, minlength=FEATURES) - penalty * weights,
                     d_cuts.sum(), np.cumsum(d_cuts[::-1])[::-1][1:] * np.exp(gaps)]
        sums = [s + g * g for s, g in zip(sums, gradients)]
        weights = weights + 2.0 * gradients[0] / np.sqrt(sums[0])
        first, gaps = first + 0.1 * gradients[1] / np.sqrt(sums[1]), gaps + 0.1 * gradients[2] / np.sqrt(sums[2])
    return weights, first + np.concatenate([[0], np.cumsum(np.exp(gaps))])


def fit_quality(texts: DataFrame, ratings: DataFrame, text: str = "text", key: str = "doc_id", grade: str = "grade",
                texts_per_grade: int = 2000, steps: int = 150, penalty: float = 1e-6) -> QualityModel:
    """Learn from ``ratings`` (``key`` and an integer ``grade``, higher is better).

    About ``texts_per_grade`` texts of each grade are read at most; that bound also allows
    broadcasting their ids.  Grades weigh equally in the fit, however rare they are, so the
    model's probabilities are those among texts of which each grade has the same share.
    With a single grade every text gets it; without any rating all results are null.
    """
    chosen = bounded_sample(ratings.where(F.col(grade).isNotNull() & F.col(key).isNotNull()), grade, key, texts_per_grade)
    chosen = chosen.select(F.col(key).alias("key"), F.col(grade).cast("int").alias("grade"))

    @pandas_udf("numbers binary, shares binary")
    def features(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words = _WordFeatures()
        for part in parts:
            out = []
            for text in part:
                numbers, shares = _features(text, words)
                numbers, place = np.unique(numbers, return_inverse=True)
                out.append((numbers.astype(np.int32).tobytes(),
                            np.bincount(place, shares, minlength=len(numbers)).astype(np.float32).tobytes()))
            yield pd.DataFrame(out, columns=["numbers", "shares"])

    sample = (texts.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")
              .select("grade", features("text").alias("f")).select("grade", "f.numbers", "f.shares").toPandas())
    grades, place = np.unique(sample["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(np.zeros(FEATURES), np.empty(0), grades.astype(np.float64) if len(grades) else np.array([np.nan]))
    rows = np.repeat(np.arange(len(sample), dtype=np.int32), [len(n) // 4 for n in sample["numbers"]])
    weights, cuts = _fit(rows, np.frombuffer(b"".join(sample["numbers"]), dtype=np.int32),
                         np.frombuffer(b"".join(sample["shares"]), dtype=np.float32), place, len(grades), steps, penalty)
    return QualityModel(weights, cuts, grades.astype(np.float64))


def grade_texts(texts: DataFrame, model: QualityModel, text: str = "text", selected_grade: int | None = None) -> DataFrame:
    """Add each whole text's ``expected_grade`` and ``tail_probability``.

    The latter is the probability of ``selected_grade`` (the best one unless given) or
    better.  A text without words, null or empty, gets the model's values for no evidence.
    Columns that already carry the two names are replaced.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)
    at = len(model.cuts) - 1 if selected_grade is None else int(np.searchsorted(model.grades, selected_grade)) - 1

    @pandas_udf("expected double, tail double")
    def judge(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words, m = _WordFeatures(), shared.value
        for part in parts:
            tails = np.array([m.tails(t, words) for t in part]).reshape(len(part), len(m.cuts))
            yield pd.DataFrame({"expected": m.grades[0] + tails @ np.diff(m.grades),
                                "tail": tails[:, at] if at >= 0 else np.where(np.isnan(m.grades[0]), np.nan, np.ones(len(part)))})

    kept = [c for c in texts.columns if c not in ("expected_grade", "tail_probability")]
    return (texts.withColumn("_judged", judge(F.col(text)))
            .select(*kept, F.col("_judged.expected").alias("expected_grade"), F.col("_judged.tail").alias("tail_probability")))

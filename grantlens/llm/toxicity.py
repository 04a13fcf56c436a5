"""Toxicity of texts whose insults may be disguised.

Writers hide insults by leetspeak (``1d10t``), spacing (``i d i o t``) and repetition
(``idiooot``).  This is treated as a noisy channel: every observed character spans a small
lattice of letters it may stand for, a character language model learned from all texts
weighs the paths, and a Viterbi search restores the likeliest word.  Restored and
plain words are then scored together.

The score comes from telling terms: words and word beginnings, each seen once or at least
twice in a text.  They are picked one after another from labelled texts.  Copies of a text
count once, and a text weighs less with every term already found in it, so words that
merely accompany an insult gain no place.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from grantlens.llm.common import bounded_sample, written

# What a sign may stand for besides itself.
LEET = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
        "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
SUBSTITUTION = math.log(0.3)   # cost of reading a sign as a letter
REPETITION = math.log(0.3)     # cost of reading a run of one letter as two
ORDER = 5                      # characters of an n-gram of the language model
LONGEST_DISGUISE = 40          # runs of one character that are read at once; longer tokens hold several words
MEMO_WORDS = 200_000           # restored tokens that a task remembers

BEGINNINGS = range(4, 10)      # letters of a word beginning that can be a term

# Runs of one sign can be very long: no pattern may match a run in more than one way, or from within.
_EDGES = re.compile(r"^(?:[^\w@$!|+]|[@$!|+]{2,})++|(?<!\W)\W+$")
_OUTSIDE = re.compile(r"^(?:[^\w@$!|+]|[@$!|+]{2,})++|(?<![^\w@$!|+])[^\w@$!|+]+$")   # closing signs may be letters
_CLOSING = re.compile(r"(?<!\W)\W+$")
_DISGUISED = re.compile(r"(.)\1\1|[\W\d_]", re.DOTALL)
_RUN = re.compile(r"(.)\1+", re.DOTALL)
_SPACED = re.compile(r"(?<!\S)(?:[^\s._*-][ ._*-]++){2,}[^\s._*-](?!\w)")


@dataclass(frozen=True)
class CharacterModel:
    """Counts of character n-grams up to ``ORDER``, with simple back-off."""

    counts: dict[str, int]
    total: int

    def log_probability(self, context: str, letter: str) -> float:
        penalty = 0.0
        for start in range(len(context) + 1):
            seen = self.counts.get(context[start:] + letter)
            if seen:
                base = self.counts.get(context[start:], self.total) if start < len(context) else self.total
                return penalty + math.log(seen / max(base, seen))
            penalty += math.log(0.4)
        return penalty - math.log(self.total + 1)


def _lattice(token: str) -> list[list[tuple[str, float]]]:
    """For each run of one character, the letters it may stand for, with the channel's cost."""
    lattice, end = [], len(_CLOSING.sub("", token))
    for run in re.finditer(r"(.)\1*", token, re.DOTALL):
        sign, repeated = run[1], len(run[0]) > 1
        letters = [(letter, SUBSTITUTION) for letter in LEET.get(sign, "")]
        if sign.isalpha():
            letters.append((sign, 0.0))
        if not letters:
            continue  # a separator within the word
        lattice.append(letters + [(a * 2, p + REPETITION) for a, p in letters if repeated]
                       + [("", 0.0)] * (run.start() >= end))   # a closing sign may be just that
    return lattice


def _likeliest(lattice: list[list[tuple[str, float]]], model: CharacterModel,
               several: bool) -> tuple[list[str], tuple[int, ...]]:
    """The likeliest word, or ``several`` words, and the places in the lattice where they begin."""
    paths = {"^": (0.0, "", (0,))}
    for place, letters in enumerate(lattice + [[("$", 0.0)]], 1):
        reached: dict[str, tuple[float, str, tuple[int, ...]]] = {}
        for context, (score, word, starts) in paths.items():
            for written, cost in letters:
                now, state = score + cost, context
                for letter in written:
                    now += model.log_probability(state, letter)
                    state = (state + letter)[1 - ORDER:]
                if state not in reached or reached[state][0] < now:
                    reached[state] = (now, word + written, starts)
                if several and place < len(lattice) and state != "^":
                    now += model.log_probability(state, "$")
                    if "^" not in reached or reached["^"][0] < now:
                        reached["^"] = (now, word + written + " ", starts + (place,))
        paths = reached
    _, words, starts = max(paths.values())
    return words[:-1].split(" "), starts


def restore(token: str, model: CharacterModel, several: bool = False) -> list[str]:
    """The likeliest plain words behind a lower-case token: one, unless it is long or may hold ``several``.

    Long tokens are read in windows; each begins with the first word that starts in the
    second half of the one before it.
    """
    lattice, found, at, half = _lattice(token), [], 0, LONGEST_DISGUISE // 2
    several = several or len(lattice) > LONGEST_DISGUISE
    while len(lattice) - at > LONGEST_DISGUISE:
        window = lattice[at:at + LONGEST_DISGUISE]
        if not any(letter and not cost for letters in window for letter, cost in letters):
            at += half    # signs and digits alone hide no word
            continue
        words, starts = _likeliest(window, model, several)
        found += [w for w, start in zip(words, starts) if start < half]
        at += next((start for start in starts if start >= half), half)
    return found + _likeliest(lattice[at:], model, several)[0]


@dataclass(frozen=True)
class ToxicityModel:
    terms: dict[str, float]   # share of toxic texts among those with the term
    rest: float               # share of toxic texts among those without any term
    characters: CharacterModel


def _readings(word: str) -> list[str]:
    """The word itself and, marked with ``*``, its beginnings."""
    return [word] + [word[:n] + "*" for n in BEGINNINGS if n < len(word)]


def _terms(readings: Counter) -> set[str]:
    """Terms of a text: its readings, and again with ``+`` where they occur at least twice."""
    return set(readings) | {r + "+" for r, n in readings.items() if n > 1}


class _Readings(dict):
    """Token to the readings of the word behind it that the model knows, filled as tokens appear.

    A token that begins with a blank was written with spaces and may hold several words.
    """

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.characters = model.characters
        self.known = {t.rstrip("+") for t in model.terms}
        self.collapsed = {_RUN.sub(r"\1", t) for t in self.known}

    def __missing__(self, token: str) -> tuple[str, ...]:
        if len(self) >= MEMO_WORDS:
            self.clear()
        word = _OUTSIDE.sub("", token)
        words, spaced = [word], token.startswith(" ")
        if any(c.isalpha() for c in word) and (
                spaced or _DISGUISED.search(word) or not self.collapsed.isdisjoint(_readings(_RUN.sub(r"\1", word)))):
            words = restore(word, self.characters, several=spaced)
        self[token] = found = tuple(r for word in words for r in _readings(word) if r in self.known)
        return found

    def of(self, text: str) -> Counter:
        lowered = text.lower()
        found = Counter(r for readings in filter(None, map(self.__getitem__, lowered.split())) for r in readings)
        for spaced in _SPACED.findall(lowered):
            found.update(self[" " + re.sub(r"[ ._*-]+", "", spaced)])
        return found


def _words(text: str | None) -> Counter:
    return Counter(w for w in (_EDGES.sub("", t) for t in (text or "").lower().split()) if w.isalpha())


def _text_terms(text: str | None) -> set[str]:
    readings: Counter = Counter()
    for word, n in _words(text).items():
        for r in _readings(word):
            readings[r] += n
    return _terms(readings)


def _count_items(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = {"toxic": Counter(), "clean": Counter()}
    for batch in batches:
        for text, label in zip(batch["text"], batch["toxic"]):
            counts["toxic" if label else "clean"].update(_text_terms(text))
    for kind, found in counts.items():
        if found:
            yield pd.DataFrame({"kind": kind, "item": list(found), "n": list(found.values())})


def character_model(texts: DataFrame, text: str = "text", least_share: float = 1e-6) -> CharacterModel:
    """Counts of character n-grams over the words of all texts.

    A word counts by the number of texts with it, up to a rounding: once for every power of
    two.  So names and typing errors that one text repeats gain little.  N-grams rarer than
    ``least_share`` of all letters are left out, which bounds the model: it has at most
    ``ORDER`` / ``least_share`` of them.
    """
    word = F.explode(F.array_distinct(F.split(F.lower(F.col(text)), r"[^\p{L}]+")))
    words = (texts.select(word.alias("word")).where("word <> ''").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
             .select(F.concat(F.lit("^"), "word", F.lit("$")).alias("word"), F.floor(F.log2("n") + 1).alias("n")))
    at = F.explode(F.sequence(F.lit(1), F.char_length("word")))
    length = F.explode(F.sequence(F.lit(1), F.least(F.lit(ORDER), F.char_length("word") - F.col("at") + 1)))
    grams = written(words.withColumn("at", at).withColumn("length", length)
                    .groupBy(F.substring("word", F.col("at"), F.col("length")).alias("gram")).agg(F.sum("n").alias("n")))
    total = grams.where(F.char_length("gram") == 1).agg(F.sum("n")).first()[0] or 1
    often = grams.where(F.col("n") >= max(3, least_share * total)).toPandas()
    return CharacterModel(dict(zip(often["gram"], often["n"].tolist())), total)


def _telling_terms(terms: list[str], held: np.ndarray, toxic: np.ndarray, stands_for: np.ndarray, n_terms: int,
                   least_share: float) -> tuple[dict[str, float], float]:
    """Pick terms one by one; ``held[i, j]`` says whether text i has term j.

    Text i was drawn for ``stands_for[i]`` labelled texts, and shares refer to all of these.
    A term must also point to toxic texts so clearly that chance would give less than one
    such term among all that were tried (a Chernoff bound on the weighted counts).  Chance
    works on the texts that were drawn, so the bound counts each of them once.
    """
    drawn_rate = float(toxic.mean()) if len(toxic) else 0.0
    chosen: dict[str, float] = {}
    if not 0 < drawn_rate < 1 or not terms:
        return chosen, drawn_rate
    rate = float(toxic @ stands_for / stands_for.sum())
    has = held.astype(np.float64)
    all_toxic, all_texts, represented = toxic @ has, has.sum(axis=0), stands_for @ has
    share = (toxic * stands_for) @ has / np.maximum(represented, 1)
    found, open_terms = np.zeros(len(toxic)), share >= least_share
    while open_terms.any():
        hits = (toxic / (1 + found)) @ has
        n = hits + all_texts - all_toxic
        p = np.clip(hits / np.maximum(n, 1e-9), 1e-9, 1 - 1e-9)
        evidence = n * (p * np.log(p / drawn_rate) + (1 - p) * np.log((1 - p) / (1 - drawn_rate)))
        evidence[~open_terms | (p <= drawn_rate)] = -1
        best = int(evidence.argmax())
        if evidence[best] < math.log(n_terms):
            break
        chosen[terms[best]] = float((share[best] * all_texts[best] + rate) / (all_texts[best] + 1))
        found += has[:, best]
        both = (has[:, best] * stands_for) @ has
        open_terms &= both < 0.7 * (represented + represented[best] - both)  # else another form of the same term
    left = found == 0
    share_left = toxic[left] @ stands_for[left] / max(stands_for[left].sum(), 1)
    return chosen, float((share_left * left.sum() + rate) / (left.sum() + 1))


def fit_toxicity(texts: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
                 label: str = "toxic", texts_per_label: int = 5000, candidates: int = 2000,
                 least_share: float = 0.75) -> ToxicityModel:
    """Learn telling terms from labelled texts, and the character model from all texts.

    ``labels`` holds ``key`` and ``label`` (1 for toxic).  About ``texts_per_label`` different
    texts of each label are read at most; that bound also allows broadcasting their ids.
    Each counts for as many texts as it was drawn from, so scores mean the same at every
    size of the input.  The ``candidates`` terms that lean most to toxic texts are weighed
    against each other; a term needs toxic texts to be at least ``least_share`` of those it
    occurs in.  Without labelled texts there are no terms, and every text gets the same score.
    """
    known = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
             .select(F.col(key).alias("_key"), (F.col(label).cast("int") > 0).cast("int").alias("toxic")))
    read = texts.select(F.col(key).alias("_key"), F.col(text).alias("text"), F.xxhash64(text).alias("content"))
    different = written(read.select("_key", "content").join(known, "_key")
                        .groupBy("content", "toxic").agg(F.min("_key").alias("_key")))
    stands_for = {r[0]: max(r[1] / texts_per_label, 1.0) for r in different.groupBy("toxic").count().collect()}
    chosen = bounded_sample(different, "toxic", "content", texts_per_label)
    sample = written(read.join(F.broadcast(chosen), ["_key", "content"])
                     .groupBy("content", "toxic").agg(F.first("text").alias("text")))
    counted = written(sample.select("text", "toxic").mapInPandas(_count_items, "kind string, item string, n long")
                      .groupBy("item").agg(*[F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).alias(k)
                                             for k in ("toxic", "clean")])
                      .where("toxic + clean >= 2"))
    all_toxic, all_clean = (F.col(k) * stands_for.get(i, 1.0) for k, i in (("toxic", 1), ("clean", 0)))
    leaning = all_toxic / (all_toxic + all_clean) * F.sqrt("toxic")
    terms = [r[0] for r in counted.where("toxic >= 2").orderBy(leaning.desc(), "item").limit(candidates).collect()]
    n_terms = counted.count()
    place = {t: i for i, t in enumerate(terms)}

    @pandas_udf("array<int>")
    def terms_of(part: pd.Series) -> pd.Series:
        return part.map(lambda t: [place[x] for x in _text_terms(t) if x in place])

    rows = sample.select("toxic", terms_of("text")).collect()
    held = np.zeros((len(rows), len(terms)), dtype=bool)
    for i, row in enumerate(rows):
        held[i, row[1]] = True
    telling, rest = _telling_terms(terms, held, np.array([float(r[0]) for r in rows]),
                                   np.array([stands_for[r[0]] for r in rows]), n_terms, least_share)
    return ToxicityModel(telling, rest, character_model(texts, text))


def score_toxicity(texts: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score",
                   found: str = "toxic_terms") -> DataFrame:
    """Add each whole text's score from 0 to 1 for being toxic, and the telling terms found in it.

    The strongest term sets the score, and every further one takes a tenth off the
    remaining doubt.  Null and empty texts get the score of texts without telling terms.
    Columns that already carry the two names are replaced.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("score double, terms array<string>")
    def judge(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        readings, weights, rest = _Readings(shared.value), shared.value.terms, shared.value.rest
        for part in parts:
            terms = [sorted(t for t in _terms(readings.of(x)) if t in weights) if x else [] for x in part]
            yield pd.DataFrame({"terms": terms, "score": [
                1 - (1 - max(weights[t] for t in ts)) * 0.9 ** (len(ts) - 1) if ts else rest for ts in terms]}
            )[["score", "terms"]]

    kept = [c for c in texts.columns if c not in (score, found)]
    return (texts.withColumn("_judged", judge(F.col(text)))
            .select(*kept, F.col("_judged.score").alias(score), F.col("_judged.terms").alias(found)))

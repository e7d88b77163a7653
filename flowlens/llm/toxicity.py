"""Find toxic passages as maximum-scoring segments of word log-odds.

Fitting compares how many toxic and how many clean labelled texts use a word.
Word starts count like words, since insults are inflected and compounded. The
log-odds are smoothed by a Dirichlet prior in proportion to a word's overall
share, and only words that stand out clearly keep a score; all others cost a
small penalty. In one pass over a text, every segment whose score
cannot be raised by moving its ends is found. Long texts reach high scores by
chance, so scores are turned into evidence by the extreme-value distribution of
the best segment in clean text, added up over a text's segments, and mapped to
a probability.

NULL and empty texts have no segments and get the lowest score. The model holds
at most ``MAX_WORDS`` words.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.staging import staged

WORD = re.compile(r"\w+")

#: Lengths of the word starts that count like words.
STARTS = (3, 4, 5, 6)

#: Labelled texts used for fitting, at most about so many of each label.
FIT_TEXTS = 15_000
#: Words with a score, at most.
MAX_WORDS = 20_000
#: Strength of the prior: the part of a word's uses that counts for both labels.
PRIOR = 0.05
#: Standard errors by which a word's log-odds must exceed zero.
SIGNIFICANT = 4.0
#: Standard errors taken off a score, so that rare words weigh less.
CAUTION = 2.0
#: Toxic texts that must hold a word.
LEAST_TEXTS = 3


@dataclass(frozen=True)
class Model:
    """Word scores, the cost of any other word, and the calibration."""

    scores: dict[str, float]
    penalty: float
    rate: float
    log_size: float
    bias: float
    slope: float

    @cached_property
    def openings(self) -> set[str]:
        """First letters of the scored words, to pass over most others fast."""
        return {w[: STARTS[0]] for w in self.scores}

    def hits(self, words: list[str]) -> list[tuple[int, float]]:
        """Place and score of the scored words: the best of word and starts."""
        known, found = self.openings, []
        for place, word in enumerate(words):
            if word[: STARTS[0]] in known:
                best = max(self.scores.get(term, 0.0) for term in terms(word))
                if best > 0:
                    found.append((place, best))
        return found


def terms(word: str) -> list[str]:
    """A word and its proper starts, which end in a star."""
    return [word, *[f"{word[:n]}*" for n in STARTS if len(word) > n]]


def segments(hits: list[tuple[int, float]], penalty: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments: first word, last word and score.

    ``hits`` are the scored words in order; every word between costs
    ``penalty``. Each hit opens a segment that absorbs earlier ones as long as
    that raises both its start and its end, so the work is linear in the hits.
    """
    # First, last, total before, total after, and the nearest earlier segment with a lower total before.
    found: list[tuple[int, int, float, float, int]] = []
    total, at = 0.0, 0
    for place, score in hits:
        total -= penalty * (place - at)
        at = place + 1
        first, before = place, total
        total += score
        while found:
            # The nearest earlier segment that starts from a lower total.
            k = len(found) - 1
            while k >= 0 and found[k][2] >= before:
                k = found[k][4]
            if k < 0 or found[k][3] >= total:
                break
            first, before = found[k][0], found[k][2]
            del found[k:]
        k = len(found) - 1
        while k >= 0 and found[k][2] >= before:
            k = found[k][4]
        found.append((first, place, before, total, k))
    return [(first, last, after - before) for first, last, before, after, _ in found]


def _passages(text: str | None, model: Model) -> list[tuple[int, int, float]]:
    """Segments with the evidence that they are no chance find."""
    words = WORD.findall((text or "").lower())
    by_chance = model.log_size + math.log(len(words) or 1)
    return [(a, b, e) for a, b, s in segments(model.hits(words), model.penalty) if (e := model.rate * s - by_chance) > 0]


def _term_counts(texts: DataFrame) -> DataFrame:
    """Per word or start: the toxic and the clean texts that hold it."""

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            within: tuple[Counter, Counter] = (Counter(), Counter())
            for text, toxic in zip(part["text"], part["toxic"]):
                words = set(WORD.findall((text or "").lower()))
                within[int(toxic)].update({term for word in words for term in terms(word)})
            names = list(within[0].keys() | within[1].keys())
            yield pd.DataFrame({"term": names, "clean": [within[0][w] for w in names], "toxic": [within[1][w] for w in names]})

    counted = texts.mapInPandas(count, "term string, clean long, toxic long")
    return counted.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def _root(f, low: float, high: float) -> float:
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if f(middle) < 0 else (low, middle)
    return (low + high) / 2


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Bias and slope by Newton's method, with a slight pull towards zero."""
    data, beta = np.column_stack([np.ones_like(x), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(data @ beta, -30, 30)))
        slope = data.T @ (weight * (y - p)) - 1e-3 * beta
        curve = (data * (weight * p * (1 - p))[:, None]).T @ data + 1e-3 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(beta[0]), float(beta[1])


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> Model:
    """Fit on ``labels`` (key and ``toxic``), at most FIT_TEXTS of each label.

    The texts are chosen by a hash of their key. Labels other than 0 and 1 are
    left out; without texts of both labels, no word gets a score.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select(F.col(key).alias("_key"), "toxic")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.lit(0.0)
    for label, size in sizes.items():
        share = F.when(F.col("toxic") == label, FIT_TEXTS / size).otherwise(share)
    chosen = known.where(F.pmod(F.xxhash64("_key"), F.lit(1_000_000)) < share * 1_000_000)
    # About 2 * FIT_TEXTS keys at most, so they can go to every executor.
    texts = staged(
        docs.select(F.col(key).alias("_doc"), F.col(text).alias("text"))
        .join(F.broadcast(chosen), F.col("_doc") == F.col("_key"))
        .select("text", "toxic").distinct(),
        "labelled-texts",
    )

    counts = staged(_term_counts(texts), "term-counts")
    clean_words, toxic_words = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not clean_words or not toxic_words:
        return Model({}, 1.0, 1.0, 0.0, -3.0, 1.0)
    prior, strength = PRIOR * (F.col("clean") + F.col("toxic")), PRIOR * (clean_words + toxic_words)
    in_toxic, in_clean = F.col("toxic") + prior, F.col("clean") + prior
    odds = F.log(in_toxic / (toxic_words + strength - in_toxic)) - F.log(in_clean / (clean_words + strength - in_clean))
    error = F.sqrt(1 / in_toxic + 1 / in_clean)
    kept = (
        counts.select("term", "clean", "toxic", (odds - CAUTION * error).alias("score"), (odds / error).alias("certain"))
        .where((F.col("certain") > SIGNIFICANT) & (F.col("toxic") >= LEAST_TEXTS))
        .orderBy(F.desc("certain"), "term")
        .limit(MAX_WORDS)
        .collect()
    )
    if not kept:
        return Model({}, 1.0, 1.0, 0.0, -3.0, 1.0)
    scores = {r["term"]: r["score"] for r in kept}

    # In clean text the average word must cost something, or segments never end.
    chance = np.array([(r["clean"] + 0.5) / clean_words for r in kept])
    gain = np.array([r["score"] for r in kept])
    penalty = max(0.1, 3 * float(chance @ gain))
    other = max(1e-9, 1 - chance.sum())
    rate = _root(lambda x: float(chance @ np.exp(x * gain)) + other * math.exp(-x * penalty) - 1, 1e-6, 50 / gain.max())
    plain = Model(scores, penalty, rate, math.log(max(float(chance.sum()), 1e-9)), 0.0, 1.0)

    measured = texts.select("toxic", _evidence(plain)("text").alias("found")).select(
        "toxic", F.aggregate("found", F.lit(0.0), lambda total, s: total + s["evidence"]).alias("evidence")
    )
    points = measured.toPandas()  # two numbers for each text used in fitting
    toxic = points["toxic"].to_numpy(dtype=float)
    weight = np.where(toxic == 1, sizes[1] / max(1, toxic.sum()), sizes[0] / max(1, (1 - toxic).sum()))
    bias, slope = _logistic(np.log1p(points["evidence"].to_numpy()), toxic, weight / weight.mean())
    return Model(scores, penalty, rate, plain.log_size, bias, max(slope, 0.0))


def _evidence(model: Model):
    shared = model

    @F.pandas_udf("array<struct<first_word:long,last_word:long,evidence:double>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"first_word": a, "last_word": b, "evidence": e} for a, b, e in _passages(t, shared)] for t in texts])

    return find


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with toxic ``passages`` and ``toxicity`` between 0 and 1."""
    found = docs.drop("passages", "toxicity").withColumn("passages", _evidence(model)(F.col(text)))
    return found.withColumn("toxicity", _probability(F.col("passages"), model))


def _probability(passages: Column, model: Model) -> Column:
    total = F.aggregate(passages, F.lit(0.0), lambda sum_, s: sum_ + s["evidence"])
    return 1 / (1 + F.exp(-(model.bias + model.slope * F.log1p(total))))

"""Draw the documents that most resemble a target collection.

Words and short runs of words are hashed into buckets. How much more frequent
a bucket is in the target than in the corpus is its gain, and the mean gain of
a document's features is its weight. A number drawn from the document's key by
a Gumbel distribution is added, so that taking the highest scores draws
documents without replacement, in proportion to their weights.

Gains are one small array that every task holds. The lowest score that is drawn
is found without sorting all scores: a quantile sketch gives a bracket around
it, exact counts outside the bracket validate it or have it widened, and only
the rows inside are sorted.

A NULL or empty text has no features and weight 0. Rows that repeat a key are
drawn one by one. A NULL key sorts first and draws its number from an empty
key. Of the given columns, results hold the key alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.staging import staged

BUCKETS = 10_000
#: Longest run of words that is one feature.
RUN = 2
#: Share of documents beside the wanted one that the first bracket takes in.
MARGIN = 0.001
#: Relative precision of the quantile sketch: one in so many.
PRECISION = 10_000

# A-Z become a-z; other bytes below 128 than letters and digits separate words.
_SPACED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def buckets_of(text: bytes | None, run: int = RUN, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """The number of words and the bucket of each feature, repeats included."""
    words = (text or b"").translate(_SPACED).split()
    spaced = [b" " + w for w in words]
    hashes = list(map(crc32, words))
    found = [*hashes]
    for longer in range(1, run):
        hashes = list(map(crc32, spaced[longer:], hashes))  # goes on where the shorter run ended
        found += hashes
    return len(words), np.array(found, dtype=np.int64) % buckets


def bucket_counts(docs: DataFrame, text: str = "text", run: int = RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for part in parts:
            for body in part["text"]:
                total += np.bincount(buckets_of(body, run, buckets)[1], minlength=buckets)
        yield pd.DataFrame({"bucket": np.arange(buckets), "n": total})

    counted = docs.select(F.col(text).cast("binary").alias("text")).mapInPandas(count, "bucket int, n long")
    result = np.zeros(buckets, dtype=np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row for each bucket
        result[row["bucket"]] = row["n"]
    return result


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares, rounded down."""
    size, s, t = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array(
        [math.floor(1000 * math.log((b + 1.0) * (s + size) / ((a + 1.0) * (t + size)))) for a, b in zip(corpus.tolist(), target.tolist())],
        dtype=np.int64,
    )


def _gumbel(key: Column, seed: int) -> Column:
    """Thousandths of a standard Gumbel number that depends on key and seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(share)))


def score(docs: DataFrame, gain: np.ndarray, seed: int = 7, run: int = RUN, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ``n_words``, ``n_features``, ``weight`` and ``score``."""

    def weigh(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for body in part["text"]:
                n_words, found = buckets_of(body, run, len(gain))
                rows.append((n_words, len(found), int(gain[found].sum()) // max(1, len(found))))
            table = pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])
            yield table.assign(key=part["key"].array)

    # Keys travel as text, since pandas turns nullable integers into floats.
    sent = docs.select(F.col(key).cast("string").alias("key"), F.col(text).cast("binary").alias("text"))
    found = sent.mapInPandas(weigh, "key string, n_words long, n_features long, weight long")
    kept = F.col("key").cast(docs.schema[key].dataType)
    return found.select(kept.alias(key), "n_words", "n_features", "weight", (F.col("weight") + _gumbel(F.col("key"), seed)).alias("score"))


def ranked(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` with its ``rank`` from 1 in the given order, sorted range by range."""
    at = F.monotonically_increasing_id()  # holds the range in its upper 31 bits, the place there in the lower 33
    table = staged(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", at), "ranked")
    part = F.shiftright("_at", 33)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each range
    ahead = table.groupBy(part.alias("_part")).count().select("_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_ahead"))
    rank = (F.col("_ahead") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1).alias("rank")
    return table.withColumn("_part", part).join(F.broadcast(ahead), "_part").select(*df.columns, rank)


def draw(scored: DataFrame, percent: int = 25, key: str = "doc_id") -> DataFrame:
    """``scored`` with ``drawn``: whether a row is among the highest scores.

    ``percent`` of the rows with a score are drawn, rounded down; smaller keys
    win ties.
    ``scored`` is read several times, so give a written table.
    """
    value, margin = F.col("score"), MARGIN
    while True:
        ends = [max(0.0, 1 - percent / 100 - margin), min(1.0, 1 - percent / 100 + margin)]
        n, bracket = scored.agg(F.count("score"), F.percentile_approx("score", ends, PRECISION)).first()
        wanted = n * percent // 100
        if not wanted:
            return scored.withColumn("drawn", F.lit(False))
        low, high = bracket
        above, inside = scored.agg(F.count_if(value > high), F.count_if(value.between(low, high))).first()
        if above < wanted <= above + inside:
            break
        margin *= 4
    order = ranked(scored.where(value.between(low, high)), F.desc("score"), F.asc(key))
    cut = order.withColumn("drawn", F.col("rank") <= wanted - above).drop("rank")
    rest = scored.where(value.isNull() | ~value.between(low, high))
    return rest.withColumn("drawn", F.coalesce(value > high, F.lit(False))).unionByName(cut)

"""The stages from raw documents to packed sequences, on odd rows and clashing columns."""

from __future__ import annotations

import random
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from flowlens.llm import toxicity

FILTERS = [pipeline.keep_good_quality, pipeline.drop_toxic, pipeline.drop_near_duplicates]


@pytest.fixture(scope="module")
def odd_documents(spark, data_root):
    """Given documents and repeated, empty and NULL ones, with columns that stages use themselves."""
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    empty = docs.limit(2).withColumn("text", F.lit(""))
    missing = docs.limit(2).withColumns({c: F.lit(None).cast(t) for c, t in docs.dtypes if c != "doc_id"})
    rows = docs.union(docs.limit(3)).union(empty).union(missing)
    clashing = {"n_words": F.lit("own"), "toxicity": F.lit(7), "toxic": F.lit(None).cast("int"), "component_id": F.col("doc_id") * 2, "failed": F.lit(True)}
    return rows.withColumns(clashing)


@pytest.mark.parametrize("stage", FILTERS)
def test_filters_return_rows_as_they_were(spark, medium, odd_documents, stage):
    kept = stage(spark, odd_documents, medium)
    assert kept.dtypes == odd_documents.dtypes
    given, left = (Counter(map(tuple, df.collect())) for df in (odd_documents, kept))
    assert 0 < left.total() < given.total() and left <= given
    assert stage(spark, odd_documents.limit(0), medium).count() == 0


def test_one_row_stays_of_near_copies_that_share_an_id(spark, small):
    words = [f"word{n}" for n in range(60)]  # made-up text
    copies = [" ".join(words), " ".join(words[:-1]), " ".join(words[1:])]
    rows = [(1, copies[0]), (1, copies[1]), (2, copies[2]), (2, copies[2]), (3, "something else altogether"), (4, ""), (4, None)]
    kept = pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), small).collect()
    assert len(kept) == 4 and sum(r["text"] in copies for r in kept) == 1


def test_all_stages_place_every_piece_once(spark, small):
    packed = pipeline.run(spark, small)
    overlap = packed.groupBy("sequence_id").agg(F.sum("length").alias("sum"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert overlap.where("sum != end OR end > 2048").count() == 0 and packed.count() > 0


def brute_segments(scores: list[float], start: int = 0) -> list[tuple[int, int]]:
    """The best segment, then those left and right of it."""
    sums = [(sum(scores[a : b + 1]), -a, b) for a in range(len(scores)) for b in range(a, len(scores))]
    if not sums or (best := max(sums))[0] <= 0:
        return []
    a, b = -best[1], best[2]
    return [*brute_segments(scores[:a], start), (start + a, start + b), *brute_segments(scores[b + 1 :], start + b + 1)]


def test_all_maximal_segments_are_found():
    rng = random.Random(8)
    for _ in range(150):
        scores = [rng.uniform(0.1, 3) if rng.random() < 0.4 else -0.7 for _ in range(rng.randint(0, 22))]
        hits = [(n, s) for n, s in enumerate(scores) if s > 0]
        assert [(a, b) for a, b, _ in toxicity.segments(hits, 0.7)] == brute_segments(scores)


def test_segments_take_linear_time():
    def seconds(n: int) -> float:
        start = time.process_time()
        toxicity.segments([(3 * k, 1.0) for k in range(n)], 0.7)  # each starts lower than all before
        return time.process_time() - start

    seconds(10_000)
    assert seconds(80_000) < 30 * max(seconds(10_000), 0.005)

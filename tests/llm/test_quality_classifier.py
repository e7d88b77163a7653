"""The quality classifier on small made-up documents."""

from __future__ import annotations

import random
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from flowlens.llm import quality_classifier

SCHEMA = "doc_id long, text string, lang string, source string, content int, Label string, quality string"


@pytest.fixture(scope="module")
def docs(spark):
    """Invented prose from one source, symbol junk from another, then odd rows."""
    rows = [
        (i, f"a plain sentence about river number {i * 7}" if i % 3 else f"$#|{i}%%>> <<{i * 11}&&|#", "en", "book" if i % 3 else "dump", 1, "x", "y")
        for i in range(240)
    ]
    odd = [(None, None, None, None, None, None, None), (900, "", None, "book", 1, None, None), (901, "long " * 50_000, "en", None, 1, "x", "y")]
    return spark.createDataFrame([*rows, *odd, rows[1]], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    """Labels of every second document; some twice, some of no use."""
    rows = [(i, int(i % 3 > 0)) for i in range(0, 240, 2)]
    return spark.createDataFrame([*rows, *rows[:5], (1, None), (3, 7), (5000, 1), (None, 1)], "doc_id long, quality int")


def test_unlabelled_documents_are_told_apart(docs, labels):
    rows = quality_classifier.score(docs, labels).collect()
    assert len(rows) == docs.count()
    assert all(0 <= r["quality"] <= 1 for r in rows)
    apart = [r for r in rows if r["doc_id"] is not None and r["doc_id"] < 240 and r["doc_id"] % 2]
    right = sum((r["quality"] >= 0.5) == (r["doc_id"] % 3 > 0) for r in apart)
    assert right >= 0.95 * len(apart)


def test_without_both_kinds_of_label_nothing_is_decided(docs, labels):
    for given in (labels.limit(0), labels.where("quality = 1")):
        assert {r["quality"] for r in quality_classifier.score(docs, given).collect()} == {0.5}
    assert quality_classifier.score(docs.limit(0), labels).count() == 0


def test_repeated_prose_is_not_good_prose(spark):
    """Made-up texts of words with equal letters; the bad ones say few words again and again."""
    draw = random.Random(5)
    words = ["".join(letters) for letters in permutations("rates")][:60]
    rows = [(i, " ".join(draw.sample(words, 40) if i % 2 else draw.sample(words, 8) * 5), "en", "web") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, quality int")
    found = quality_classifier.score(docs, labels).where("doc_id >= 300").collect()
    assert sum((r["quality"] >= 0.5) == (r["doc_id"] % 2 == 1) for r in found) >= 95


def test_rare_labels_count(spark):
    """Made-up texts; four of 20,000 have a label of the rarer kind."""
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 50 == 0, F.lit("#### $$$$ ||||")).otherwise(F.concat(F.lit("an even tone "), "id")).alias("text"),
        F.lit("en").alias("lang"),
        F.lit("web").alias("source"),
    )
    labels = docs.where("doc_id % 5000 = 0 OR doc_id % 50 = 1").select("doc_id", (F.col("doc_id") % 50).cast("int").alias("quality"))
    found = quality_classifier.score(docs, labels)
    assert found.where("(quality < 0.5) != (doc_id % 50 = 0)").count() <= 200


def test_pseudo_labels_weigh_no_more_than_true_ones(docs, labels):
    pool = quality_classifier.labelled_views(docs, labels.where("doc_id < 40")).withColumnRenamed("quality", "label")
    rows = pool.withColumn("weight", F.lit(1.0))
    models = {view: quality_classifier._fit_view(rows, view) for view in quality_classifier.VIEWS}
    true = {r["label"]: r["count"] for r in pool.where("label IS NOT NULL").groupBy("label").count().collect()}
    for taught in quality_classifier._taught(pool, models).values():
        sums = taught.where("label IS NOT NULL").groupBy("label").agg(F.sum("weight").alias("weight"), F.count("*").alias("n")).collect()
        assert all(r["weight"] <= 2 * true[r["label"]] + 1e-6 for r in sums)
        assert sum(r["n"] for r in sums) > sum(true.values())


@pytest.mark.parametrize("most_blocks", [quality_classifier.MOST_BLOCKS, 0])
def test_labels_reach_their_documents(spark, docs, labels, monkeypatch, most_blocks):
    monkeypatch.setattr(quality_classifier, "MOST_BLOCKS", most_blocks)
    many = docs.select("doc_id", "text", "lang", "source").union(
        spark.range(10_000, 15_000, numPartitions=3).select("id", F.lit("a made-up text"), F.lit("en"), F.lit("web"))
    )
    given = labels.union(spark.range(10_000, 15_000, 7).select("id", (F.col("id") % 2).cast("int")))
    best = given.where("quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    expected = many.select("doc_id").join(best, "doc_id", "left")
    found = quality_classifier.labelled_views(many, given).select("doc_id", F.col("quality").cast("int"))
    assert found.exceptAll(expected).count() == expected.exceptAll(found).count() == 0
    assert found.where("quality IS NOT NULL").count() > 800


def test_texts_and_features_are_not_shuffled(spark, docs, labels, capsys):
    """However large the labels are, by the planner's estimate, only they and ids move."""
    bound = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        quality_classifier._features(docs).explain()
        quality_classifier.labelled_views(docs, labels).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", bound)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan

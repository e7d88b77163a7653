"""Score document quality by co-training a text view and a metadata view.

The text view counts letters and words, and measures how much a text repeats its
words, passages and lines: junk often repeats ordinary prose. The metadata view
sees language, source and length.

Each view has a naive Bayes classifier of its own, which learns from sums over
all documents in one pass. In every round, each labels the unlabelled documents
that it is sure of, and the other one learns from those labels too. Together,
the pseudo-labels of a kind weigh no more than its true labels, however many
documents there are.

Pseudo-labels make a view overconfident. A part of the true labels is therefore
kept from both views, and a last classifier over the views' log-odds, fitted to
that part, calibrates and combines them.

NULL values count as empty ones. A document that is labelled several times takes
its best label. Unless both the views' part of the labels and the part kept back
hold both kinds, all labels serve for both; without labels of both kinds every
document scores one half.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel, NaiveBayes
from pyspark.ml.feature import FeatureHasher, HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.staging import staged

ROUNDS = 2
SURE = 0.95
#: One in so many labelled documents is kept from the views, to calibrate them.
KEPT_BACK = 4
#: Labels are sent out by blocks of so many documents, as long as there are at most
#: so many blocks (some 130 million documents, 150 MB); else features are shuffled once.
BLOCK = 1024
MOST_BLOCKS = 1 << 17
REPEATED = ("words", "passages", "lines")
VIEWS = {"content": "metadata", "metadata": "content"}


def _repeated(items: Column) -> Column:
    """Which tenth the share of array elements that an equal one precedes lies in."""
    return F.ceil(10 * (F.size(items) - F.size(F.array_distinct(items))) / F.greatest(F.size(items), F.lit(1))).cast("string")


def _features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the features of both views, all counts or shares, row by row."""
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        "doc_id",
        F.split(text, "").alias("letters"),
        F.split(F.lower(text), r"\s+").alias("words"),
        F.split(text, r"\n\s*").alias("lines"),
        F.coalesce("lang", F.lit("")).alias("lang"),
        F.coalesce("source", F.lit("")).alias("source"),
        F.round(2 * F.log1p(F.char_length(text))).cast("string").alias("size"),
    )
    passages = F.transform("words", lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)))
    filled = split.withColumn("passages", passages).withColumns({f"repeated_{part}": _repeated(F.col(part)) for part in REPEATED})
    stages = [
        HashingTF(inputCol="letters", outputCol="letter_counts", numFeatures=4096),
        Normalizer(inputCol="letter_counts", outputCol="letter_shares"),
        HashingTF(inputCol="words", outputCol="word_counts", numFeatures=16384),
        Normalizer(inputCol="word_counts", outputCol="word_shares"),
        FeatureHasher(inputCols=[f"repeated_{part}" for part in REPEATED], outputCol="repetition", numFeatures=1024),
        VectorAssembler(inputCols=["letter_shares", "word_shares", "repetition"], outputCol="content"),
        FeatureHasher(inputCols=["lang", "source", "size"], outputCol="metadata", numFeatures=1024),
    ]
    return Pipeline(stages=stages).fit(filled).transform(filled).select("doc_id", "content", "metadata")


def _known(places: DataFrame, labels: DataFrame) -> DataFrame:
    """For each block of rows with labels, a map from a row's place in it to its quality."""
    sound = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").cast("byte").alias("quality"))
    return places.join(sound, "doc_id").groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("place", "quality"))).alias("known"))


def labelled_views(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, the features of both views and ``quality`` where it is known.

    Texts and features stay where they are: only ids are joined to the labels,
    which then come to the features as a byte or two a document.
    """
    row = F.monotonically_increasing_id()  # consecutive within a partition
    places = {"block": row - row % BLOCK, "place": (row % BLOCK).cast("short")}
    views = staged(_features(docs).withColumns(places), "quality-views")
    known = staged(_known(views.select("doc_id", "block", "place"), labels), "quality-labels")
    few = known.count() <= MOST_BLOCKS
    joined = views.join(F.broadcast(known) if few else known, "block", "left")
    joined = joined.select("doc_id", F.col("known")[F.col("place")].cast("double").alias("quality"), *VIEWS)
    return joined if few else staged(joined, "quality-labelled-views")


def _fit_view(rows: DataFrame, view: str):
    learner = NaiveBayes(
        featuresCol=view, weightCol="weight", smoothing=0.1,
        probabilityCol=f"p_{view}", rawPredictionCol=f"raw_{view}", predictionCol=f"y_{view}",
    )
    return learner.fit(rows.where("label IS NOT NULL"))


def _guess(view: str) -> Column:
    """The label that a view's classifier is sure of; else NULL."""
    good = vector_to_array(f"p_{view}")[1]
    return F.when(good >= SURE, 1.0).when(good <= 1 - SURE, 0.0)


def _taught(pool: DataFrame, models: dict) -> dict[str, DataFrame]:
    """For each view, ``pool`` with true labels and those that the other view is sure of."""
    judged = PipelineModel(list(models.values())).transform(pool)
    guesses = {view: F.when(F.col("label").isNull(), _guess(view)) for view in VIEWS}
    judged = judged.select("label", *VIEWS, *(guess.alias(f"guess_{view}") for view, guess in guesses.items()))
    kinds = (0.0, 1.0)
    counts = judged.agg(*(F.count_if(F.col(c) == kind).alias(f"{c}_{kind:.0f}") for c in ("label", *(f"guess_{v}" for v in VIEWS)) for kind in kinds)).first()
    taught = {}
    for view, other in VIEWS.items():
        guess, weight = F.col(f"guess_{other}"), F.lit(1.0)
        for kind in kinds:
            share = counts[f"label_{kind:.0f}"] / max(counts[f"guess_{other}_{kind:.0f}"], 1)
            weight = F.when(guess == kind, min(1.0, share)).otherwise(weight)
        taught[view] = judged.select(view, weight.alias("weight"), F.coalesce("label", guess).alias("label"))
    return taught


def _with_odds(rows: DataFrame) -> DataFrame:
    """What each classifier makes of a document, as log-odds."""
    raw = {view: vector_to_array(f"raw_{view}") for view in VIEWS}
    return rows.withColumn("odds", array_to_vector(F.array(*(part[1] - part[0] for part in raw.values()))))


def fit(views: DataFrame) -> tuple[PipelineModel, LogisticRegressionModel] | None:
    """Both views' classifiers and the one that combines them, learned from all rows of ``views``.

    None unless both kinds of ``quality``, 0 and 1, are known.
    """
    back = F.pmod(F.xxhash64("doc_id"), F.lit(KEPT_BACK)) == 0
    known = views.where("quality IS NOT NULL").groupBy("quality").agg(F.count_if(back).alias("back"), F.count_if(~back).alias("seen")).collect()
    if len(known) < 2:
        return None
    apart = all(kind["back"] and kind["seen"] for kind in known)
    pool = (views.where(F.col("quality").isNull() | ~back) if apart else views).withColumnRenamed("quality", "label")
    taught = dict.fromkeys(VIEWS, pool.withColumn("weight", F.lit(1.0)))
    for step in range(ROUNDS + 1):
        models = {view: _fit_view(rows, view) for view, rows in taught.items()}
        if step < ROUNDS:
            taught = _taught(pool, models)
    both = PipelineModel(list(models.values()))
    judged = views.where(F.col("quality").isNotNull() & (back if apart else F.lit(True)))
    judged = staged(_with_odds(both.transform(judged)).select("odds", "quality"), "calibration")
    return both, LogisticRegression(featuresCol="odds", labelCol="quality", regParam=1e-3).fit(judged)


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``quality`` from 0 to 1; ``labels`` has ``quality`` 0 or 1."""
    views = labelled_views(docs, labels)
    models = fit(views)
    if models is None:
        return views.select("doc_id", F.lit(0.5).alias("quality"))
    both, combined = models
    scored = combined.transform(_with_odds(both.transform(views.drop("quality"))))
    return scored.select("doc_id", vector_to_array("probability")[1].alias("quality"))

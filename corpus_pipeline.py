"""Turn raw documents into packed training sequences.

Every stage takes all documents that the one before it kept. Stages but the
last return the columns of the documents; each result is written before the
next stage reads it. Documents travel whole, as one column, past what a stage
measures, so columns of any name come back as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm import jaccard_join, mixing, packing, quality_rules, queries, toxicity
from flowlens.staging import staged


def _whole(docs: DataFrame) -> DataFrame:
    return docs.select(F.struct("*").alias("_document"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    return quality_rules.ledger(_whole(docs), "_document.text").where(quality_rules.passes(2)).select("_document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    scored = toxicity.score(_whole(docs), queries.toxicity_model(spark, folder), "_document.text")
    return scored.where(F.col("toxicity") < 0.5).select("_document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, chosen by a hash of id and text."""
    rows = _whole(docs).withColumn("_row", F.xxhash64("_document.doc_id", "_document.text"))
    groups = jaccard_join.near_duplicates(rows, "_row", "_document.text")
    first = groups.where(F.col("_row") == F.col("component_id")).select("_row")
    return rows.join(first, "_row", "left_semi").select("_document.*").dropDuplicates(["doc_id", "text"])


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Small sources repeated, large ones thinned out, all in random order."""
    return mixing.mix(docs, mixing.tempered_rates(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every piece with their sequence and offset there."""
    return packing.pack(packing.pieces(docs))


STAGES = [
    ("quality rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

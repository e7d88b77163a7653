"""Every operator of this package applied to the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm import (
    importance_sampling,
    jaccard_join,
    license_scan,
    line_dedup,
    mixing,
    multi_index,
    packing,
    quality_classifier,
    quality_rules,
    token_alignment,
    toxicity,
    url_filter,
    warc,
)
from flowlens.session import new_run_dir
from flowlens.staging import staged


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with its host, path, deciding rule and verdict."""
    rules = spark.createDataFrame(list(url_filter.STANDARD_RULES), "host string, path string, verdict string")
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge(pages, rules).drop("url")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of a tokenised document with its place in a sequence."""
    cut = packing.pieces(_table(spark, folder, "documents"))
    return packing.pack(cut.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its licence phrases and labels."""
    found = license_scan.scan(_table(spark, folder, "documents"))
    phrases = F.filter("spans", lambda s: s["phrase"])
    starts = F.transform(phrases, lambda s: s["first_word"])

    def labels(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"),
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents, small sources repeated and large ones thinned out."""
    docs = _table(spark, folder, "documents")
    return mixing.mix(docs, mixing.tempered_rates(docs))


def held_out(key: str = "doc_id"):
    """Whether a document is kept out of fitting, to test on."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.Model:
    """The model that the folder's labels give, less those held out."""
    labels = _table(spark, folder, "labels").where(~held_out())
    return toxicity.fit(_table(spark, folder, "documents"), labels)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity and the number of its toxic passages."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_model(spark, folder))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learned from the labels not held out."""
    labels = _table(spark, folder, "labels").where(~held_out())
    return quality_classifier.score(_table(spark, folder, "documents"), labels)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return multi_index.search(_table(spark, folder, "embeddings"), lambda key: key % 20 == 0)


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measurements, failed rules and verdict."""
    entries = quality_rules.ledger(_table(spark, folder, "documents"))
    return entries.select(
        "doc_id",
        *quality_rules.MEASURES,
        "failed",
        (~quality_rules.passes(1)).alias("base_failed"),
        quality_rules.passes(2).alias("kept"),
    )


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near duplicates that it belongs to."""
    return jaccard_join.near_duplicates(_table(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it comes back from the archives it was written to.

    What the archives lost is kept beside them, in a table named ``archive-losses``.
    """
    archives = warc.write_archives(_table(spark, folder, "pages"), new_run_dir(spark, "warc"))
    found = staged(warc.read_archives(archives).drop("payload"), "archive-records")
    staged(warc.losses(archives, found), "archive-losses")
    return found.where(F.col("gap").isNull()).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "path", "start", "length"
    )


def resample_toward_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark, and the rank of those drawn.

    A quarter of the documents with at least 20 words are drawn.
    """
    docs = _table(spark, folder, "documents")
    gain = importance_sampling.gains(
        importance_sampling.bucket_counts(docs), importance_sampling.bucket_counts(_table(spark, folder, "benchmark"))
    )
    scored = staged(importance_sampling.score(docs, gain), "scored")
    drawn = staged(importance_sampling.draw(scored.where(F.col("n_words") >= 20)), "drawn")
    ranked = importance_sampling.ranked(drawn.where("drawn").drop("drawn"), F.desc("score"), F.asc("doc_id"))
    rest = drawn.where("NOT drawn").drop("drawn").unionByName(scored.where(F.col("n_words") < 20))
    return ranked.unionByName(rest.withColumn("rank", F.lit(None).cast("long"))).select("doc_id", "n_features", "weight", "score", "rank")


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    aligned = token_alignment.align(_table(spark, folder, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return token_alignment.count_links(staged(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned"))


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of lines, of dropped ones, and the digest of the rest."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    cut = line_dedup.apply_bitmaps(docs, line_dedup.keep_bitmaps(docs))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

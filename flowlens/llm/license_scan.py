"""Find licence statements by diagonal voting.

Every run of ``GRAM`` words in a text is hashed and joined to the places where
the same run stands in a template. A match votes for a diagonal: the word of
the text at which the whole template would start. A copied statement gathers
its votes on one diagonal, or on neighbouring ones where words were added or
left out. Diagonals at most ``DRIFT`` apart are merged, so no run of a span lies
further than that from its place in the template, and words that are merely
strewn over a text make none. A span counts once it holds enough of its
template's runs. Of spans that start so near to each other, the fullest counts.

Letters A-Z are compared in lower case; words are runs of ASCII letters, digits
and any characters beyond ASCII. NULL and empty texts have no words and no
spans. Rows that repeat whole are returned as often as they came in.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM = 2

#: Phrases that name a licence: label and words. All words must stand together.
PHRASES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)

#: Opening sentences of licence texts and notices: label and words. They are
#: found with some words changed as well. At most 64 runs of words each.
NOTICES = (
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("apache-2.0", "you may not use this file except in compliance with the license"),
    ("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("gpl-notice", "this program is free software you can redistribute it and or modify it under the terms of the gnu"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc", "this work is licensed under a creative commons attribution"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license"),
)

#: Share of a notice's runs that a span must hold.
NOTICE_SHARE = 0.7
#: Words that may be added to a span or missing from it, in all.
DRIFT = 3


def template_grams(spark: SparkSession) -> DataFrame:
    """One row per run of words in a template: its hash and place."""
    rows = [(label, words, 1.0, True) for label, words in PHRASES]
    rows += [(label, words, NOTICE_SHARE, False) for label, words in NOTICES]
    templates = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)],
        "template int, label string, words string, least double, phrase boolean",
    )
    hashes = _gram_hashes(F.split("words", " "))
    return templates.select(
        "template", "label", "least", "phrase", F.size(hashes).alias("grams"), F.posexplode(hashes).alias("at", "gram")
    ).withColumn("bit", F.expr("shiftleft(1L, at)"))


def _gram_hashes(words: Column) -> Column:
    return F.when(
        F.size(words) >= GRAM,
        F.transform(
            F.sequence(F.lit(0), F.size(words) - GRAM),
            lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(GRAM)]),
        ),
    ).otherwise(F.array().cast("array<bigint>"))


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its key, ``n_words`` and ``spans``.

    A span has its label, whether it is a bare phrase, its first word (from 0)
    and the share of the template found. The templates are broadcast: their
    number is fixed above.
    """
    body = F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    words = docs.select(
        F.col(key).alias("doc"),
        F.xxhash64(text).alias("content"),
        F.filter(F.split(body, BETWEEN_WORDS), lambda word: word != "").alias("words"),
    ).select("doc", "content", F.size("words").cast("long").alias("n_words"), _gram_hashes(F.col("words")).alias("hashes"))
    # The leading NULL matches no template: it carries the row itself along.
    placed = words.select("doc", "content", "n_words", F.posexplode(F.array_prepend("hashes", F.lit(None))).alias("place", "gram"))
    found = placed.join(F.broadcast(template_grams(docs.sparkSession)), "gram", "left").where(
        (F.col("place") == 0) | F.col("template").isNotNull()
    )

    row = ["doc", "content", "n_words"]
    what = ["template", "label", "least", "phrase", "grams"]
    diagonals = found.groupBy(*row, *what, (F.col("place") - 1 - F.col("at")).alias("diagonal")).agg(
        F.bit_or("bit").alias("votes"), F.count("*").alias("rows")
    )
    along = Window.partitionBy(*row, "template").orderBy("diagonal")
    merged = F.bit_or("votes").over(along.rangeBetween(0, DRIFT))
    shares = diagonals.withColumn("share", F.bit_count(F.when(F.col("phrase"), F.col("votes")).otherwise(merged)) / F.col("grams"))
    fullest = F.max(F.struct("share", "diagonal")).over(along.rangeBetween(-DRIFT, DRIFT))
    spans = shares.withColumn("stands", F.col("phrase") | (fullest["diagonal"] == F.col("diagonal")))
    held = F.when(
        F.col("stands") & (F.col("share") >= F.col("least")),
        F.struct("label", "phrase", F.greatest("diagonal", F.lit(0)).cast("long").alias("first_word"), "share"),
    )
    per_row = spans.groupBy(*row).agg(
        F.sort_array(F.collect_list(held)).alias("spans"),
        F.max(F.when(F.col("template").isNull(), F.col("rows"))).alias("rows"),
    )
    return per_row.select(
        F.col("doc").alias(key), "n_words", "spans", F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows"))).alias("copy")
    ).drop("copy")

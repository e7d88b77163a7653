"""Document operators against brute-force versions on small made-up tables."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.llm import jaccard_join, license_scan, mixing, packing, quality_rules, toxicity

SCHEMA = "doc_id long, text string, source string, failed string, offset int"
BASE = " ".join(f"w{i}" for i in range(60))

#: Invented texts: NULL, empty, blank, very short and long, repeated and near ones.
TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "two words",
    BASE,
    BASE,
    BASE.upper() + " more",
    BASE.replace("w30", "x"),
    BASE.replace("w5 ", "y ").replace("w55", "z"),
    "a b c a b c a b c",
    "same line\nsame line\n\n \nsame line",
    "#$% é ü | <b> *** 漢字",
    "Apache License and the GNU General Public License; MIT License, CC BY",
    "Licensed under the great Apache License, Version 2.0. cc by cc by",
    "word " * 30_000,
    "<|endoftext|> it's DON'T I'll 12.5 ﬁ é\x1c\x0bx",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "a" if i % 3 else None, "kept", 1) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_quality_measures(docs, empty):
    def expected(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        symbols = sum(c in "#*$%&|<>" for c in text)
        return len(words), sum(map(len, words)), symbols, len(lines), len(lines) - len(set(lines)), len(covered)

    entries = quality_rules.ledger(docs)
    rows = entries.collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        assert tuple(row[m] for m in quality_rules.MEASURES) == expected(row["text"])
    assert quality_rules.ledger(empty).count() == 0


def test_quality_ablations(docs, empty):
    entries = quality_rules.ledger(docs)
    failed = [r["failed"] for r in entries.collect()]
    for row in quality_rules.ablations(entries, 2).collect():
        bit = 1 << [r.name for r in quality_rules.RULES].index(row["rule"])
        assert row["fails"] == sum(bool(f & bit) for f in failed)
        assert row["alone"] == sum(f == bit for f in failed)
    assert {r["fails"] for r in quality_rules.ablations(quality_rules.ledger(empty), 1).collect()} == {0}


def test_license_phrases(docs, empty):
    found = license_scan.scan(docs).collect()
    assert len(found) == len(TEXTS) + 1
    for row in found:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(TEXTS[row["doc_id"]]))
        places = [
            (label, i)
            for label, phrase in license_scan.PHRASES
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        assert row["n_words"] == len(words)
        assert sorted((s["label"], s["first_word"]) for s in row["spans"] if s["phrase"]) == sorted(places)
    assert license_scan.scan(empty).count() == 0


def test_license_notice_with_an_added_word(docs):
    row = license_scan.scan(docs.where("doc_id = 14")).first()
    assert "apache-2.0" in {s["label"] for s in row["spans"]}


def test_strewn_words_are_no_notice(spark):
    """A made-up text with a filler word after every pair of the notice, beside two true copies."""
    notice = dict(license_scan.NOTICES)["mit-text"].split()
    strewn = " ".join(f"{a} {b} filler" for a, b in zip(notice[::2], notice[1::2]))
    changed = " ".join(["so", *notice[:5], "is", *notice[5:]])
    rows = [(1, strewn), (2, f"{changed} {' '.join(notice)} {strewn}"), (3, " ".join(reversed(notice)))]
    found = {r["doc_id"]: r["spans"] for r in license_scan.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1] == found[3] == []
    assert [(s["label"], s["first_word"]) for s in found[2]] == [("mit-text", 1), ("mit-text", len(notice) + 2)]


def test_common_shingles_are_found_across_partitions(spark):
    """Sixty made-up texts with one passage in common, each in a partition of its own."""
    texts = spark.range(0, 60, 1, 60).select("id", F.concat(F.lit("all share this one passage "), F.repeat(F.concat(F.lit("x"), "id", F.lit(" ")), 9)).alias("text"))
    found, uses = jaccard_join.common_shingles(texts, 60)
    assert len(found) == 1 and list(uses) == [60]


def test_near_duplicates(docs, empty):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())

    sets = {i: shingles(t) for i, t in enumerate(TEXTS)}
    part = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    part[a] = part[b] = min(part[a], part[b])
    rows = jaccard_join.near_duplicates(docs).collect()
    assert sorted(map(tuple, rows)) == sorted((i, len(sets[i]), part[i]) for i in [*sets, 5])
    assert jaccard_join.near_duplicates(empty).count() == 0


def test_divide_skip_searches_blocks(docs, monkeypatch):
    whole = sorted(map(tuple, jaccard_join.near_duplicates(docs).collect()))
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 60)
    assert sorted(map(tuple, jaccard_join.near_duplicates(docs).collect())) == whole


def test_long_chain_of_near_copies(spark, monkeypatch):
    """Each text shares enough with the next ones only, so blocks meet few others."""
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 500)
    chain = [(i, " ".join(f"w{k}" for k in range(5 * i, 5 * i + 60))) for i in range(300) if i != 200]
    found = jaccard_join.near_duplicates(spark.createDataFrame(chain, "doc_id long, text string"))
    assert {tuple(r) for r in found.collect()} == {(i, 56, 0 if i < 200 else 201) for i, _ in chain}


def test_sets_go_to_blocks_that_share_a_meeting_shingle(spark):
    placed = spark.createDataFrame([(1, 4, 0), (2, 4, 1), (3, 4, 2), (4, 4, 2), (5, 1, 0), (6, 1, 0)], "print long, blocks int, block int")
    meetings = spark.createDataFrame([(1, 10), (2, 10), (2, 20), (3, 20), (4, 30), (5, 40), (6, 40)], "print long, shingle long")
    found = sorted(map(tuple, jaccard_join.blocks_to_meet(meetings, placed).collect()))
    assert found == [(1, 0), (1, 1), (2, 0), (2, 1), (2, 2), (3, 1), (3, 2), (4, 2)]


def test_packing_round_trip(docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(TEXTS)}
    rows = packing.pack(packing.pieces(docs)).collect()
    for row in rows:
        piece = ids[row["doc_id"]][row["start"] : row["start"] + row["length"]]
        assert np.frombuffer(row["ids"], dtype="<u4").tolist() == piece
        assert row["doc_tokens"] == len(ids[row["doc_id"]])
    assert sum(r["length"] for r in rows) == sum(map(len, ids.values())) + len(ids[5])
    ends = Counter()
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends[row["sequence_id"]]
        ends[row["sequence_id"]] += row["length"]
    assert max(ends.values()) <= packing.CAPACITY
    assert packing.pack(packing.pieces(empty)).count() == 0


def test_cutting_plan_holds_every_piece():
    demand = {s: 20_000 // s for s in range(1, 129)}
    plan = packing.cutting_plan(demand, 128)
    held = Counter()
    for times, pattern in plan:
        assert sum(s * n for s, n in pattern.items()) <= 128
        held.update({s: times * n for s, n in pattern.items()})
    assert held == demand
    assert sum(times for times, _ in plan) <= 1.02 * sum(s * n for s, n in demand.items()) / 128 + 1


def test_mixing_rates(spark, docs, empty):
    many = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"), F.expr("if(id % 4 = 0, 'a', null)").alias("source"))
    rates = spark.createDataFrame([("a", 3.0), (None, 0.5)], "source string, rate double")
    mixed = mixing.mix(many, rates)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["a"] - 15_000) < 500 and abs(counts[None] - 7_500) < 350
    assert mixed.columns == many.columns
    repeats = mixed.where("source = 'a'").groupBy("doc_id").count().agg(F.variance("count"), F.count("*")).first()
    assert abs(repeats[1] - 5000 * (1 - np.exp(-3))) < 60
    assert mixing.mix(empty, mixing.tempered_rates(empty)).count() == 0
    assert mixing.mix(docs, mixing.tempered_rates(docs)).columns == docs.columns


def test_toxic_segments_match_a_search_over_all():
    hits = [(0, 2.0), (1, 1.0), (9, 3.0), (10, 2.5), (40, 1.0)]
    found = toxicity.segments(hits, 0.5)
    scores = dict(hits)
    value = lambda a, b: sum(scores.get(i, -0.5) for i in range(a, b + 1))
    best = max(((value(a, b), a, b) for a in range(41) for b in range(a, 41)))
    assert (best[1], best[2], best[0]) in found
    assert all(abs(value(a, b) - s) < 1e-9 for a, b, s in found)


def test_toxicity_on_held_out_labels(spark, small, empty):
    medium = os.path.join(os.path.dirname(small), "sf0.1")
    texts = spark.read.parquet(f"{medium}/documents.parquet")
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    apart = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit(texts, labels.where(~apart))
    rows = toxicity.score(texts, model).join(labels.where(apart), "doc_id").select("toxicity", "toxic").collect()
    right = sum((r["toxicity"] >= 0.5) == (r["toxic"] == 1) for r in rows)
    assert right >= 0.95 * len(rows)
    assert toxicity.score(empty, model).count() == 0
    assert toxicity.fit(empty, labels.limit(0)).scores == {}

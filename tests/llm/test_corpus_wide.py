"""Operators whose result for one document depends on all others, against plain versions.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from flowlens.llm import importance_sampling, line_dedup, queries, token_alignment

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def texts() -> list[str | None]:
    """Odd texts, then ones that share words, lines and whole passages."""
    rng = random.Random(5)
    words = "The the cat sat ON a mat größer 中文字 naïve don't 3.14 end. \t x".split(" ")
    lines = [" ".join(rng.choices(words, k=rng.randint(1, 9))) for _ in range(30)]
    odd = [None, "", "\n", " ", "\n\n", "  Shared line of text\t", "shared LINE of text", "a▁b", "<|endoftext|> </s> <0x0A>", "ÄÖÜäöü ÄÖÜ", "ÄÖÜäöü äöü", "İ" * 10, "é" * 9, "é" * 9, "é" * 10, "é" * 10]
    return odd + ["\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(120)] + ["word " * 5000, "\n".join(["again and again"] * 3000)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(n * 7 % 1000, text, "n") for n, text in enumerate(texts())]
    spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(6).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, lines) for lines in ("the cat sat", None, "größer end")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def documents(spark, folder) -> dict[int, str | None]:
    return {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def features(text: str | None) -> tuple[int, list[int]]:
    words = WORD.findall((text or "").translate(UPPER))
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]


def test_resampling_matches_sorting_all_scores(spark, folder):
    docs = documents(spark, folder)
    target = Counter(b for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect() for b in features(r["text"])[1])
    corpus = Counter(b for text in docs.values() for b in features(text)[1])
    s, t = corpus.total(), target.total()
    expected = {}
    for doc, text in docs.items():
        n_words, found = features(text)
        gain = [math.floor(1000 * math.log((target[b] + 1) * (s + 10000) / ((corpus[b] + 1) * (t + 10000)))) for b in found]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16)
        expected[doc] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n_words]
    long_enough = sorted((d for d, e in expected.items() if e[4] >= 20), key=lambda d: (-expected[d][2], d))
    for rank, doc in enumerate(long_enough[: 25 * len(long_enough) // 100], 1):
        expected[doc][3] = rank
    got = queries.resample_toward_benchmark(spark, folder).collect()
    assert {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in got} == {d: e[:4] for d, e in expected.items()}
    assert len(got) == len(docs)


@pytest.mark.parametrize("scores", [[], [5], [3] * 40, [None, *range(100)], [0] * 90 + list(range(10))])
def test_draw_takes_exactly_the_share_despite_ties(spark, scores):
    rows = [(n // 2, score) for n, score in enumerate(scores)]
    drawn = importance_sampling.draw(spark.createDataFrame(rows, "doc_id long, score long"), 30)
    given = sorted((r for r in rows if r[1] is not None), key=lambda r: (-r[1], r[0]))
    found = drawn.collect()
    assert sorted((r["doc_id"], r["score"]) for r in found if r["drawn"]) == sorted(given[: 30 * len(given) // 100])
    assert len(found) == len(rows)


def test_alignment_matches_overlapping_bytes(spark, folder):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    home = os.environ["TOKENIZER_DIR"]
    a_side = Tokenizer.from_file(os.path.join(home, "byte_bpe_50k.json"))
    a_side.encode_special_tokens = True
    letters = token_alignment.byte_letters()
    b_side = SentencePieceProcessor(model_file=os.path.join(home, "piece_bpe_32k.model"))

    def piece(i: int) -> bytes:
        shown = b_side.id_to_piece(i)
        return bytes([int(shown[3:5], 16)]) if b_side.is_byte(i) else shown.replace("▁", " ").encode()

    def spans(ids: list[int], pieces: list[bytes]) -> list[tuple[int, int, int]]:
        at, found = 0, []
        for i, p in zip(ids, pieces):
            found.append((i, at, at + len(p)))
            at += len(p)
        return found

    expected, held = {}, defaultdict(set)
    for doc, text in documents(spark, folder).items():
        a_ids, b_ids = (a_side.encode(f" {text}", add_special_tokens=False).ids, b_side.encode(text)) if text else ([], [])
        a_bytes = [bytes(letters[c] for c in a_side.id_to_token(i)) for i in a_ids]
        b_bytes = [piece(i) for i in b_ids]
        if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            a_ids, b_ids = [], []
        a, b = spans(a_ids, a_bytes), spans(b_ids, b_bytes)
        common = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups, links, start = [], [], 0
        for end in common:
            sides = [[t for t in side if start < t[2] <= end] for side in (a, b)]
            groups.append("|".join(",".join(str(t[0]) for t in side) for side in sides))
            links += [(x[0], y[0]) for x in sides[0] for y in sides[1] if x[1] < y[2] and y[1] < x[2]]
            start = end
        for pair in links:
            held[pair].add(doc)
        expected[doc] = (a_ids, b_ids, groups, links)
    highest = Counter()
    for (x, _), docs in held.items():
        highest[x] = max(highest[x], len(docs))
    got = queries.align_tokenizers(spark, folder).collect()
    assert len(got) == len(expected)
    for r in got:
        a_ids, b_ids, groups, links = expected[r["doc_id"]]
        counts = [(len(held[p]), highest[p[0]]) for p in links]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"]) == (len(a_ids), len(b_ids), len(groups), len(links))
        assert (r["groups_sha256"], r["count_sum"], r["n_best"]) == (digest, sum(n for n, _ in counts), sum(n == h for n, h in counts))


def test_links_of_random_token_ends():
    rng = random.Random(3)
    for size in [1, 2, 5, 40, 400] * 40:
        a, b = (sorted({*rng.sample(range(1, size + 1), rng.randint(0, size)), size}) for _ in range(2))
        left, right = token_alignment.link_ends(a, b)
        spans = [list(zip([0, *ends], ends)) for ends in (a, b)]
        expected = [(i, j) for i, x in enumerate(spans[0]) for j, y in enumerate(spans[1]) if x[0] < y[1] and y[0] < x[1]]
        assert list(zip(left.tolist(), right.tolist())) == expected


def kept_lines(docs: list[tuple]) -> list[tuple]:
    """Lines before dropping, dropped lines, and the remaining text of each row."""
    first, holders = {}, defaultdict(set)
    rows = [(doc, (text or "").split("\n")) for doc, text in docs]
    for doc, lines in rows:
        for line in lines:
            key = line.strip(" \t\n\x0b\x0c\r").translate(UPPER)
            first[key] = min(first.get(key, doc), doc, key=lambda d: (d is not None, d))
            holders[key].add(doc)
    result = []
    for doc, lines in rows:
        keys = [line.strip(" \t\n\x0b\x0c\r").translate(UPPER) for line in lines]
        kept = [line for line, k in zip(lines, keys) if len(k) < 10 or len(holders[k]) < 2 or first[k] == doc]
        result.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return result


def test_repeated_lines_stay_in_the_first_document_only(spark, folder):
    expected = [(d, n, gone, hashlib.sha256(text.encode()).hexdigest()) for d, n, gone, text in kept_lines(list(documents(spark, folder).items()))]
    got = queries.drop_repeated_lines(spark, folder)
    assert sorted(map(tuple, got.collect())) == sorted(expected)


@pytest.mark.parametrize("partitions", [1, 2, 37])
def test_a_line_spread_over_many_ranges(spark, partitions):
    rows = [(None if n == 3 else f"d{n // 3:03}", "A very common line\nown line number %d\nA VERY common line " % (n // 2)) for n in range(120)]
    docs = spark.createDataFrame([(*r, "extra", 1) for r in rows], "name string, body string, twin string, n_lines int")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        cut = line_dedup.apply_bitmaps(docs, line_dedup.keep_bitmaps(docs, key="name", text="body"), key="name", text="body")
        got = cut.select("name", "n_lines", "n_dropped", "body").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, kept_lines(rows)))
    assert cut.columns == ["name", "body", "twin", "n_lines", "n_dropped"]


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for query in (queries.resample_toward_benchmark, queries.align_tokenizers, queries.drop_repeated_lines):
        assert query(spark, str(tmp_path)).collect() == []

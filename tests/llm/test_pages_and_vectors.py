"""Page and vector operators on small made-up tables."""

from __future__ import annotations

import hashlib
from base64 import b32encode

import numpy as np
from pyspark.sql import functions as F

from flowlens.llm import multi_index, url_filter, warc

#: Invented pages: equal payloads, NULLs and a URL with a line break.
PAGES = [
    (1, "http://a.example.com/en/x?q", "<p>one</p>"),
    (2, "https://www.Example.com/en/", "<p>one</p>"),
    (3, None, None),
    (4, "no scheme", ""),
    (5, "http://b.net/es/1#top", "é" * 5000 + "\r\n\r\nWARC/1.1\r\n"),
    (6, "http://com", "x"),
    (7, "ftp://x.org\n/net/es/", "y"),
    (8, "http://notexample.com/en/", "z"),
]


def pages(spark, rows=PAGES):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_url_verdicts(spark):
    rules = spark.createDataFrame(list(url_filter.STANDARD_RULES), "host string, path string, verdict string")
    found = url_filter.judge(pages(spark, [*PAGES, PAGES[0]]).withColumnRenamed("html", "rule"), rules)
    rows = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found.collect()}
    assert found.count() == len(PAGES) + 1
    assert rows[1] == ("a.example.com", "/en/x", "example.com/en/", "block")
    assert rows[2] == ("www.example.com", "/en/", "www.example.com/en/", "allow")
    assert rows[3] == rows[4] == ("", "", None, "allow")
    assert rows[5] == ("b.net", "/es/1", "net/es/", "block")
    assert rows[6] == ("com", "", None, "allow")
    assert rows[8] == ("notexample.com", "/en/", "com/", "allow")
    assert url_filter.judge(pages(spark, []), rules).count() == 0


def test_filter_has_no_false_negatives(spark):
    listed = spark.range(2000).selectExpr("concat('h', id, '.org/') AS rule")
    table = url_filter.build_filter(listed)
    assert all(url_filter._may_hold(table, f"h{i}.org/") for i in range(2000))
    assert sum(url_filter._may_hold(table, f"g{i}.org/") for i in range(2000)) < 60


def test_archives_round_trip(spark, scratch):
    archives = warc.write_archives(pages(spark), f"{scratch}/archives")
    rows = {r["page_id"]: r for r in warc.read_archives(archives).collect()}
    assert len(rows) == len(PAGES)
    for key, _, html in PAGES:
        payload = (html or "").encode()
        row = rows[key]
        same = [k for k, _, h in PAGES if (h or "") == (html or "")]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), b32encode(hashlib.sha1(payload).digest()).decode())
        assert row["record_type"] == ("response" if key == max(same) else "revisit")
        assert row["refers_to"] == (None if key == max(same) else max(same))
        assert row["payload"] == (payload if key == max(same) else None)
    assert warc.read_archives(warc.write_archives(pages(spark, []), f"{scratch}/none")).count() == 0


def test_salvage_recovers_later_records():
    """The damage is made up for the test: cut, overwritten and foreign bytes."""
    made = [warc.record(i, None, b"payload %d " % i * 50, None, "1970-01-01T00:00:00Z") for i in range(6)]
    packed = [warc.member(r) for r in made]
    broken = bytearray(packed[1])
    broken[len(broken) // 2] ^= 255
    data = packed[0] + bytes(broken) + packed[2] + b"junk" + made[3] + made[4][:-80] + packed[5]
    rows = list(warc.salvage(data))
    assert [r["page_id"] for r in rows if "gap" not in r] == [0, 2, 3, 5]
    assert [r["length"] for r in rows if "gap" in r] == [len(packed[1]), 4, len(made[4]) - 80]
    assert sum(r["length"] for r in rows) == len(data)
    assert list(warc.salvage(b"")) == []


def test_salvage_inside_members():
    """The damage is made up for the test: members of six records, altered or cut."""
    random = np.random.default_rng(8)
    made = [warc.record(i, None, random.bytes(3000).hex().encode(), None, "1970-01-01T00:00:00Z") for i in range(7)]
    after = warc.member(made[6])

    def found(data):
        rows = list(warc.salvage(data + after))
        ends = {r["start"] + r["length"] for r in rows}
        assert len(data + after) in ends and {r["start"] for r in rows} <= ends | {0}
        return [r["page_id"] for r in rows if "gap" not in r], [r["gap"] for r in rows if "gap" in r]

    altered = made[2].replace(b"\r\n\r\n", b"\r\n\r\n?", 1)
    start = len(made[0] + made[1])
    lost = f"no valid record in unpacked bytes {start} to {start + len(altered)}"
    assert found(warc.member(b"".join([*made[:2], altered, *made[3:6]]))) == ([0, 1, 3, 4, 5, 6], [lost])
    whole = warc.member(b"".join(made[:6]))
    assert found(whole) == ([0, 1, 2, 3, 4, 5, 6], [])
    assert found(whole[: len(whole) * 7 // 12]) == ([0, 1, 2, 6], ["no valid record"])
    assert found(whole[:-8] + bytes(8)) == ([0, 1, 2, 3, 4, 5, 6], ["no valid record"])
    assert [r.get("page_id") for r in warc.salvage(whole[: len(whole) * 7 // 12])] == [0, 1, 2, None]


def test_salvage_passes_over_damage_once():
    """Made-up damage: many records with bare line feeds, with endless lengths, and many members cut short."""
    made = warc.record(1, None, b"some payload " * 99, None, "1970-01-01T00:00:00Z")
    bare = made.replace(b"\r\n", b"\n")
    endless = made.replace(b"Content-Length: 1", b"Content-Length: 999991")
    assert endless != made
    for damaged, copies in ((bare, 50_000), (endless, 50_000), (warc.member(made)[:-20], 5000)):
        rows = list(warc.salvage(damaged * copies + made))
        assert rows[-1]["page_id"] == 1 and "gap" not in rows[-1]
        assert sum(r["length"] for r in rows) == len(damaged) * copies + len(made)


def test_records_of_other_tools():
    """Made-up records with other digests, and without an HTTP header."""
    block = b"first part\r\n\r\nsecond part"

    def payload(stated, kind="text/plain"):
        head = f"WARC/1.0\r\nWARC-Type: resource\r\nContent-Type: {kind}\r\nWARC-Block-Digest: {stated}\r\nContent-Length: {len(block)}\r\n\r\n"
        found = warc.parse_record(head.encode() + block + b"\r\n\r\n", 0)
        return found and found[0]["payload"]

    for stated in (f"sha256:{hashlib.sha256(block).hexdigest()}", f"sha1:{hashlib.sha1(block).hexdigest()}", "blake3:00"):
        assert payload(stated) == block
        assert payload(stated, "application/http; msgtype=response") == b"second part"
    assert payload(f"sha256:{hashlib.sha256(b'').hexdigest()}") is None


def test_losses_are_listed(spark, scratch):
    """The damage is made up for the test: an archive's first bytes are overwritten."""
    archives = warc.write_archives(pages(spark).coalesce(1), f"{scratch}/archives")
    assert warc.losses(archives, warc.read_archives(archives)).count() == 0
    path = archives.first()["path"]
    with open(path, "r+b") as file:
        file.write(bytes(20))
    rows = warc.losses(archives, warc.read_archives(archives)).where(F.col("path") == path).collect()
    assert sorted(r["gap"] for r in rows) == ["1 records missing", "no valid record"]


def test_nearest_vectors(spark):
    random = np.random.default_rng(3)
    rows = [(i, random.normal(size=8).tolist()) for i in range(400)]
    rows += [(400 + i, rows[20][1]) for i in range(30)]
    bad = [(1000, None), (1020, [0.0] * 8), (1040, [float("nan")] * 8), (1060, [None] + [1.0] * 7), (1080, [1.0])]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>")
    found = multi_index.search(table, lambda key: key % 20 == 0).toPandas()
    ids = np.array([i for i, _ in rows])
    data = np.array([v for _, v in rows], dtype=np.float32).astype(float)
    hits = 0
    for query in ids[ids % 20 == 0]:
        scores = np.array([float(x) for x in (data * data[query]).sum(axis=1)])
        best = [int(i) for i in np.lexsort((ids, -scores)) if i != query][:20]
        mine = found[found.query_id == query].sort_values("rank")
        assert list(mine["rank"]) == list(range(1, 21)) and query not in set(mine["vec_id"])
        hits += len(set(best) & set(mine["vec_id"]))
    assert hits >= 0.9 * 20 * (ids % 20 == 0).sum()
    few = spark.createDataFrame(rows[:5], "vec_id long, embedding array<float>")
    assert multi_index.search(few, lambda key: key % 20 == 0).count() == 4
    assert multi_index.search(table.limit(0), lambda key: key % 20 == 0).count() == 0


def exact_neighbours(data, queries, k):
    """Ids of the ``k`` nearest rows of each query, by comparing it with every row."""
    ids = np.arange(len(data))
    return {q: set([int(i) for i in np.lexsort((ids, -(data @ data[q]))) if i != q][:k]) for q in queries}


def test_clustered_vectors_meet_few_blocks(spark, monkeypatch):
    """Clusters let queries skip most cells; small blocks and groups give the same result."""
    random = np.random.default_rng(4)
    centres = random.normal(size=(16, 8))
    centres /= np.linalg.norm(centres, axis=1)[:, None]
    data = (centres[random.integers(0, 16, 3000)] + random.normal(scale=0.05, size=(3000, 8))).round(6)
    table = spark.createDataFrame([(i, v) for i, v in enumerate(data.tolist())], "vec_id long, embedding array<double>")
    points = multi_index.usable(table, "vec_id", "embedding")
    assert multi_index.build(points)[0].share < 0.3

    def found():
        rows = multi_index.search(table, lambda key: key % 20 == 0).collect()
        return {(r["query_id"], r["rank"]): r["vec_id"] for r in rows}

    whole = found()
    monkeypatch.setattr(multi_index, "BLOCK", 100)
    monkeypatch.setattr(multi_index, "QUERY_BLOCK", 10)
    monkeypatch.setattr(multi_index, "SLICE", 3)
    assert found() == whole
    truth = exact_neighbours(data, range(0, 3000, 20), 20)
    hits = sum(vector in truth[query] for (query, _), vector in whole.items())
    assert len(whole) == 20 * len(truth) and hits >= 0.9 * len(whole)


def test_layout_bounds_every_block():
    sizes = np.array([5, 3, 0, 40, 2, 9, 1])
    block, blocks = multi_index.layout(sizes, 10)
    assert blocks.tolist() == [1, 1, 1, 4, 1, 1, 1]
    held = {}
    for first, n, size in zip(block, blocks, sizes):
        for b in range(first, first + n):
            held[b] = held.get(b, 0) + size / n
    assert max(held.values()) <= 10

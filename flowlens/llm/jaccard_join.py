"""Link documents whose word shingles overlap, by T-occurrence search.

Two documents link when the Jaccard similarity of their shingle sets is at
least ``SIMILARITY``. A partner must then hold at least T of a document's
shingles, which allows to skip most of them:

1. Each shingle's documents are counted. A shingle of a single document cannot
   be shared, and a document with fewer than T shared shingles has no partner.
2. Of the shared shingles, the rarest suffice to meet every partner: any two
   linked documents have one of these in common. Documents connected by them
   form a search group.
3. Within a group, DivideSkip finds the partners: a document's short inverted
   lists are merged to get candidates, and the long lists are only probed for
   these by binary search. Documents that are connected already are skipped.

Documents with the same set are one from the start. A large group is searched
in pairs of blocks, each with only those documents that meet one of the other
block, and very common shingles, found in a sample, are dealt out by document
instead of meeting in one task. The result does not depend on that.

Letters A-Z are compared in lower case, and words are runs of characters other
than ASCII white space. A text with fewer than five words is one shingle; NULL
and empty texts have none and link with nothing. Shingles are compared by
64-bit hashes, and sets by 64-bit fingerprints together with their sizes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.operators.components import connected_components
from flowlens.staging import staged

WORDS = 5
#: Similarity to link at, in hundredths.
SIMILARITY = 75
#: Bytes of text hashed at once.
SLICE_BYTES = 2 << 20
#: Bytes of text whose shingles meet in one task, about.
BUCKET_BYTES = 8 << 20
#: Documents in which common shingles are looked for, about.
SAMPLE = 20_000
#: Share of the documents from which on a shingle is dealt out by document.
COMMON = 0.002
#: Shingles of a search group searched in one task, about.
BLOCK_SHINGLES = 1_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95
_LETTERS = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
_LETTERS[65:91] = _LETTERS[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


@dataclass
class Sets:
    """Distinct shingles of several texts, in order of text and hash."""

    owner: np.ndarray
    shingles: np.ndarray
    sizes: np.ndarray
    prints: np.ndarray


def shingle_sets(data: np.ndarray, ends: np.ndarray) -> Sets:
    """The shingle sets of texts that lie end to end in ``data``.

    A word's hash is the part of a running polynomial sum that its letters
    contributed, moved to a common power, so all words are hashed at once.
    """
    texts, size = len(ends), len(data)
    starts = np.concatenate([[0], ends[:-1]])
    inside = ~_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edge = starts[(starts > 0) & (starts < size)]
    first[edge] = inside[edge]
    last[edge - 1] = inside[edge - 1]
    begin, stop = np.flatnonzero(first), np.flatnonzero(last) + 1

    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(_LETTERS[data] * _powers(_BASE, max(size, 1))[:size], out=sums[1:])
    back = _powers(pow(_BASE, -1, 1 << 64), max(size, 1))
    words = _mixed((sums[stop] - sums[begin]) * back[begin] if len(begin) else sums[:0])

    text = np.searchsorted(ends, begin, side="right")
    counts = np.bincount(text, minlength=texts)
    until = np.cumsum(counts)
    place = np.arange(len(begin)) - (until - counts)[text]
    heads = np.flatnonzero((place == 0) | (place + WORDS <= counts[text]))
    owner = text[heads]
    shingles = np.zeros(len(heads), dtype=np.uint64)
    for k in range(WORDS):
        there = heads + k < until[owner]
        shingles = _mixed(shingles + np.where(there, words[np.minimum(heads + k, len(words) - 1)], np.uint64(k)))
    order = np.lexsort((shingles, owner))
    owner, shingles = owner[order], shingles[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (shingles[1:] != shingles[:-1])
    owner, shingles = owner[new], shingles[new]
    sizes = np.bincount(owner, minlength=texts)
    total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(_mixed(shingles ^ _MIX), dtype=np.uint64)])
    upto = np.cumsum(sizes)
    prints = _mixed(total[upto] - total[upto - sizes] + sizes.astype(np.uint64))
    return Sets(owner, shingles, sizes, prints.view(np.int64))


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[int, Sets]]:
    """Each run of texts of about SLICE_BYTES: its first row and its sets."""
    text = batch.column("text").cast(pa.large_binary())
    ends = np.frombuffer(text.buffers()[1], dtype=np.int64)[text.offset : text.offset + len(text) + 1]
    data = np.frombuffer(text.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(text):
        to = max(row + 1, int(np.searchsorted(ends, ends[row] + SLICE_BYTES, side="right")) - 1)
        yield row, shingle_sets(data[ends[row] : ends[to]], ends[row + 1 : to + 1] - ends[row])
        row = to


def _least(size: np.ndarray) -> np.ndarray:
    """Shingles that any partner of a set of this size shares with it."""
    return -(-SIMILARITY * size // 100)


def fingerprints(texts: DataFrame) -> DataFrame:
    """``id``, ``n_shingles`` and ``print`` of each row of id and text."""
    kind = texts.schema["id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sets in _slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(row, len(sets.sizes)), pa.array(sets.sizes, pa.int64()), pa.array(sets.prints)],
                    ["id", "n_shingles", "print"],
                )

    return texts.mapInArrow(run, f"id {kind.simpleString()}, n_shingles long, print long")


def common_shingles(texts: DataFrame, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of many sampled documents, in order, and their counts.

    At most the mean set size over ``COMMON`` of them exist.
    """
    share = min(1.0, SAMPLE / max(rows, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sets in _slices(batch):
                found, counts = np.unique(sets.shingles, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["shingle", "n"])

    sample = texts.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)
    counted = sample.mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    table = counted.where(F.col("n") >= max(20, COMMON * share * rows)).toPandas()
    found = table["shingle"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(found)
    return found[order], (table["n"].to_numpy(dtype=np.int64)[order] / share).astype(np.int64)


def _packed(group: np.ndarray, groups: int, prints, sizes, shingles, uses=None) -> Iterator[tuple]:
    """One row for each group: its sets' prints and sizes, and their shingles.

    ``prints`` and ``sizes`` stand beside each shingle; runs of the same set
    are stored once with their length.
    """
    order = np.argsort(group, kind="stable")
    bounds = np.searchsorted(group[order], np.arange(groups + 1))
    for g in np.flatnonzero(np.diff(bounds)):
        at = order[bounds[g] : bounds[g + 1]]
        own = prints[at]
        heads = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
        runs = np.diff(np.append(heads, len(own))).astype(np.int32)
        row = (int(g), own[heads].tobytes(), sizes[at][heads].astype(np.int32).tobytes(), runs.tobytes(), shingles[at].tobytes())
        yield row if uses is None else (*row, uses[at].astype(np.int64).tobytes())


def _unpacked(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    def all_of(name: str, kind) -> np.ndarray:
        return np.frombuffer(b"".join(rows[name]), dtype=kind)

    runs = all_of("runs", np.int32)
    return np.repeat(all_of("prints", np.int64), runs), np.repeat(all_of("sizes", np.int32), runs), all_of("shingles", np.uint64)


PACKED = "bucket int, prints binary, sizes binary, runs binary, shingles binary"


def shared_shingles(texts: DataFrame) -> DataFrame:
    """Sets that may have a partner, with the shingles that others share.

    Columns: ``print``, ``size``, ``shingles`` (64-bit numbers, rarest first)
    and ``meeting``, those in which it meets every partner.
    """
    rows, size = texts.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    buckets = max(1, -(-(size or 0) // BUCKET_BYTES))
    common, common_uses = common_shingles(texts, rows)
    names = [part.split()[0] for part in PACKED.split(", ")]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sets in _slices(batch):
                prints = sets.prints[sets.owner]
                bucket = (sets.shingles >> np.uint64(20)) % np.uint64(buckets)
                spread = (sets.prints.view(np.uint64)[sets.owner] >> np.uint64(20)) % np.uint64(buckets)
                bucket = np.where(np.isin(sets.shingles, common), spread, bucket).astype(np.int64)
                packed = list(_packed(bucket, buckets, prints, sets.sizes[sets.owner], sets.shingles))
                if packed:
                    yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in packed], schema=schema)

    schema = pa.schema([("bucket", pa.int32()), *[(n, pa.binary()) for n in names[1:]]])

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        prints, sizes, shingles = _unpacked(rows)
        order = np.lexsort((prints, shingles))
        prints, sizes, shingles = prints[order], sizes[order], shingles[order]
        new = np.concatenate([[True], (shingles[1:] != shingles[:-1]) | (prints[1:] != prints[:-1])])
        prints, sizes, shingles = prints[new], sizes[new], shingles[new]
        heads = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]]))
        runs = np.diff(np.append(heads, len(shingles)))
        uses = np.repeat(runs, runs)
        if len(common):
            at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
            uses = np.where(common[at] == shingles, common_uses[at], uses)
        kept = uses > 1
        prints, sizes, shingles, uses = prints[kept], sizes[kept], shingles[kept], uses[kept]
        order = np.argsort(prints, kind="stable")
        prints, sizes, shingles, uses = prints[order], sizes[order], shingles[order], uses[order]
        bucket = ((prints.view(np.uint64) >> np.uint64(20)) % np.uint64(buckets)).astype(np.int64)
        return pd.DataFrame(list(_packed(bucket, buckets, prints, sizes, shingles, uses)), columns=[*names, "uses"])

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        prints, sizes, shingles = _unpacked(rows)
        uses = np.frombuffer(b"".join(rows["uses"]), dtype=np.int64)
        order = np.lexsort((shingles, uses, prints))
        prints, sizes, shingles = prints[order], sizes[order], shingles[order]
        heads = np.flatnonzero(np.concatenate([[True], prints[1:] != prints[:-1]]))
        found = []
        for a, b in zip(heads, np.append(heads[1:], len(prints))):
            extra = b - a - int(_least(sizes[a]))
            if extra >= 0:
                found.append((prints[a], sizes[a], shingles[a:b].tobytes(), shingles[a : a + extra + 1].view(np.int64)))
        return pd.DataFrame(found, columns=["print", "size", "shingles", "meeting"])

    dealt = texts.mapInArrow(deal, PACKED)
    counted = dealt.groupBy("bucket").applyInPandas(count, f"{PACKED}, uses binary")
    return counted.groupBy("bucket").applyInPandas(gather, "print long, size int, shingles binary, meeting array<long>")


def divide_skip(prints: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all sets which similar pairs connect.

    ``sets`` hold the shared shingles only; ``sizes`` count all.
    """
    every = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.lexsort((owner, every))
    every, owner = every[order], owner[order]
    heads = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
    tails = np.append(heads[1:], len(every))
    lists = every[heads]
    part, links = np.arange(len(sets)), []
    for x, own in enumerate(sets):
        at = np.searchsorted(lists, own)
        at = at[np.argsort(tails[at] - heads[at], kind="stable")]
        least = int(_least(sizes[x]))
        short, long = at[: len(at) - least + 1], at[len(at) - least + 1 :]
        merged = np.concatenate([owner[heads[i] : tails[i]] for i in short])
        near, shared = np.unique(merged[merged != x], return_counts=True)
        fits = (part[near] != part[x]) & (100 * np.minimum(sizes[near], sizes[x]) >= SIMILARITY * np.maximum(sizes[near], sizes[x]))
        near, shared = near[fits], shared[fits]
        for i in long if len(near) else ():
            entries = owner[heads[i] : tails[i]]
            shared = shared + (entries[np.minimum(np.searchsorted(entries, near), len(entries) - 1)] == near)
        for y in near[100 * shared >= SIMILARITY * (sizes[near] + sizes[x] - shared)]:
            if part[y] != part[x]:
                part[part == part[y]] = part[x]
                links.append((int(prints[x]), int(prints[y])))
    return links


def blocks_to_meet(meetings: DataFrame, placed: DataFrame) -> DataFrame:
    """``print`` and each ``other`` block of its group that holds one of its meeting shingles.

    Its own block is always among them.
    """
    held = meetings.join(placed.where("blocks > 1").select("print", "block"), "print")
    where = held.groupBy("shingle").agg(F.array_sort(F.collect_set("block")).alias("others"))
    # Shingles of a close group lie in the same blocks, so few different arrays are left.
    found = held.select("print", "shingle").join(where, "shingle").groupBy("print").agg(F.collect_set("others").alias("others"))
    return found.select("print", F.explode(F.array_distinct(F.flatten("others"))).alias("other"))


def link_sets(sets: DataFrame) -> DataFrame:
    """Pairs of prints that connect all similar sets of ``shared_shingles``."""
    meetings = sets.select("print", F.explode("meeting").alias("shingle"))
    hosts = meetings.groupBy("shingle").agg(F.min("print").alias("host"), F.count("*").alias("n")).where("n > 1")
    groups = connected_components(meetings.join(hosts, "shingle").select("print", "host"), "print", "host")
    grouped = staged(sets.drop("meeting").join(groups, F.col("print") == F.col("node")).drop("node"), "search-groups")

    # Small groups share tasks; a large one is cut into blocks that meet in pairs.
    amounts = grouped.groupBy("component").agg(F.sum(F.octet_length("shingles") / 8).alias("n"))
    blocks = amounts.select("component", F.ceil(F.col("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    total = amounts.agg(F.sum("n")).first()[0] or 0
    shared_tasks = max(1, int(4 * total // BLOCK_SHINGLES))
    placed = grouped.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int"))
    alone = F.col("blocks") == 1
    met = placed.where(alone).withColumn("other", F.lit(0)).unionByName(placed.join(blocks_to_meet(meetings, placed), "print"))
    tasks = {
        "task": F.when(alone, F.pmod(F.xxhash64("component"), F.lit(shared_tasks))).otherwise(F.col("component")),
        "low": F.when(alone, -1).otherwise(F.least("block", "other")),
        "high": F.greatest("block", "other"),
    }

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        found = divide_skip(
            rows["print"].to_numpy(), rows["size"].to_numpy(dtype=np.int64), [np.frombuffer(s, dtype=np.uint64) for s in rows["shingles"]]
        )
        return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)

    return met.withColumns(tasks).groupBy("task", "low", "high").applyInPandas(search, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every row.

    ``component_id`` is the smallest key reachable by links, its own included.
    Rows that share a key are separate documents.
    """
    texts = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    members = staged(fingerprints(texts), "fingerprints")
    links = link_sets(staged(shared_shingles(texts), "shared-shingles"))
    parts = connected_components(links, "a", "b").withColumnRenamed("node", "print")
    placed = members.where("n_shingles > 0").join(parts, "print", "left").withColumn("part", F.coalesce("component", "print"))
    placed = staged(placed.select("id", "n_shingles", "part"), "linked")
    least = placed.groupBy("part").agg(F.min("id").alias("component_id"), F.count("*").alias("n")).where("n > 1")
    linked = placed.join(least, "part", "left").select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
    alone = members.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return linked.union(alone).withColumnRenamed("id", key)

"""Allow or block pages by a list of canonical URLs.

A listed URL is a host and a path. It covers its host, all subdomains, and
every path that starts with its own; the longest listed URL that covers a page
decides. A blocked Bloom filter of the list answers for each of a page's
possible covers whether it may be listed, reading one 64-byte block each. Only
possible hits go on to an exact hash join with the list, which removes the
filter's false positives. Pages that nothing covers get the default verdict.

A NULL URL, or one without ``://``, has an empty host and path and is covered
by nothing. Every input row is returned once, repeated ones too.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.storage import without

#: Rules of the standard list: host and path, and the verdict.
STANDARD_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

#: Bits of the filter for each listed URL, and the most that it may take. A
#: list beyond that passes more false hits to the join; the result is the same.
BITS_PER_URL = 16
MAX_FILTER_BYTES = 32 << 20

WORDS = 8  # of 64 bits, in a block


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between the first ``://`` and the query, in two parts."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(text, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(text, pattern, 2)


def _slots(key: str, blocks: int) -> tuple[int, list[int]]:
    """A key's block, and the bit it sets in each word of the block."""
    h = xxhash.xxh3_128_intdigest(key.encode("utf-8", "surrogatepass"))
    return (h >> 64) % blocks, [h >> 6 * i & 63 for i in range(WORDS)]


def build_filter(listed: DataFrame) -> np.ndarray:
    """The blocked Bloom filter of column ``rule``, at most MAX_FILTER_BYTES."""
    size = min(listed.count() * BITS_PER_URL // 8, MAX_FILTER_BYTES)
    blocks = max(1, -(-size // (8 * WORDS)))

    def set_bits(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = [(block, *[np.int64(np.uint64(1 << b)) for b in bits]) for block, bits in (_slots(k, blocks) for k in part["rule"])]
            yield pd.DataFrame(rows, columns=["block", *[f"w{i}" for i in range(WORDS)]])

    schema = "block long, " + ", ".join(f"w{i} long" for i in range(WORDS))
    merged = (
        listed.select("rule").mapInPandas(set_bits, schema).groupBy("block").agg(*[F.bit_or(f"w{i}").alias(f"w{i}") for i in range(WORDS)])
    )
    table = np.zeros((blocks, WORDS), dtype=np.int64)
    for row in merged.toLocalIterator():
        table[row["block"]] = row[1:]
    return table.view(np.uint64)


def _may_hold(table: np.ndarray, key: str) -> bool:
    block, bits = _slots(key, len(table))
    return all(int(word) >> b & 1 for word, b in zip(table[block], bits))


def judge(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``; a URL listed with both
    verdicts is blocked. Input columns named like an added one are replaced.
    """
    spark = pages.sparkSession
    listed = rules.select(F.concat("host", "path").alias("rule"), "verdict").groupBy("rule").agg(F.max("verdict").alias("verdict"))
    table = spark.sparkContext.broadcast(build_filter(listed))
    # As many values as the longest listed path has characters, at most.
    lengths = [r[0] for r in rules.select(F.char_length("path")).distinct().sort(F.char_length("path")).collect()]

    def possible_covers(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = []
            for host, path in zip(part["_host"], part["_path"]):
                labels = host.split(".")
                hosts = [".".join(labels[i:]) for i in range(len(labels))] if host else []
                starts = [path[:n] for n in lengths if n <= len(path)]
                found.append([h + p for h in hosts for p in starts if _may_hold(table.value, h + p)])
            yield part.assign(rule=found)

    host, path = host_and_path(F.col(url))
    placed = without(pages, "host", "path", "rule", "verdict").withColumns({"_host": host, "_path": path})
    hits = placed.select("_host", "_path").distinct().mapInPandas(possible_covers, "_host string, _path string, rule array<string>")
    decided = (
        hits.select("_host", "_path", F.explode("rule").alias("rule"))
        .join(listed, "rule")
        .groupBy("_host", "_path")
        .agg(F.max_by(F.struct("rule", "verdict"), F.struct(F.char_length("rule"), "rule")).alias("best"))
    )
    return placed.join(decided, ["_host", "_path"], "left").select(
        *[placed[f"`{c}`"] for c in placed.columns if c not in ("_host", "_path")],
        F.col("_host").alias("host"),
        F.col("_path").alias("path"),
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )

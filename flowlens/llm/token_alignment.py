"""Align the tokens that two tokenizers cut from the same texts.

Both tokenizers cut a text's bytes. Wherever a token of each ends at the same
byte, a group of aligned tokens ends. Most groups hold one token of each, so
the arrays of token ends are equal over long stretches, apart from a shift of
their indexes: equal slices of doubling length are jumped over, and only the
irregular groups between them are walked token by token.

Two tokens are linked where their bytes overlap. :func:`count_links` tells how
many documents hold each pair of linked ids. Documents travel in blocks with a
table of the block's pairs, so that a pair that all documents hold is sent and
counted once for each block.

A text that is NULL or empty, or that a tokenizer does not give back byte for
byte, has no tokens: counts of zero and an empty ``groups``. Each row counts as
a document, those that repeat a key too. Of the given columns, results hold the
key alone.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Links of the documents that share a table of pairs, about.
BLOCK_LINKS = 4_000_000

# How byte-level vocabularies split a text before merging bytes.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# Tokenizers


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


class ByteTokens:
    """A byte-level tokenizer file whose ids are in order of merging."""

    def __init__(self, path: str) -> None:
        import tiktoken

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters, special = byte_letters(), {t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if i not in special}
        self.size = 1 + max([*ranks.values(), *special])
        self.bytes_of = [b""] * self.size
        for token, i in ranks.items():
            self.bytes_of[i] = token
        self.encode = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


class PieceTokens:
    """A model of pieces that adds a space in front of each text."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(self.size)]
        self.bytes_of = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.encode = lambda text: model.encode(text, num_threads=1)


# Alignment of one text


def link_ends(a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of all overlapping tokens, given where each token ends.

    Both lists rise strictly to the same last end.
    """
    runs, i, shift, n = [], 0, 0, len(a)
    while i < n:
        start, step = i, 1
        while i < n and a[i : i + step] == b[i + shift : i + shift + step]:
            i += step
            step *= 2
        while i < n and a[i] == b[i + shift]:
            i += 1
        i = min(i, n)
        runs += (start, i - start, shift)
        # The tokens of an irregular group, up to the next common end.
        j, open_ = i + shift, i < n
        while open_:
            runs += (i, 1, j - i)
            x, y = a[i], b[j]
            i += x <= y
            j += y <= x
            open_ = x != y
        shift = j - i
    first, length, shifts = np.array(runs, dtype=np.int64).reshape(-1, 3).T
    left = np.arange(length.sum()) + np.repeat(first - np.cumsum(length) + length, length)
    return left, left + np.repeat(shifts, length)


class Aligner:
    """Two tokenizers and what aligning their tokens takes."""

    def __init__(self, a: ByteTokens, b: PieceTokens) -> None:
        self.a, self.b = a, b
        self.lengths = [np.array([len(token) for token in side.bytes_of]) for side in (a, b)]
        # An id followed by a comma, a bar or a semicolon.
        self.names = np.array([f"{i}{mark}" for i in range(max(a.size, b.size)) for mark in ",|;"], dtype=object)

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Both sides' ids of a space and the text; none if a side would change it."""
        ids = (self.a.encode(" " + text), self.b.encode(text)) if text else ([], [])
        whole = f" {text}".encode()
        if any(b"".join(map(side.bytes_of.__getitem__, found)) != whole for side, found in zip((self.a, self.b), ids)):
            ids = [], []
        return np.array(ids[0], dtype=np.int64), np.array(ids[1], dtype=np.int64)

    def align(self, text: str | None) -> tuple[np.ndarray, np.ndarray, int, str, np.ndarray]:
        """Ids of both sides, the number of groups, the groups, and the linked pairs."""
        x, y = self.tokens(text)
        ends = self.lengths[0][x].cumsum(), self.lengths[1][y].cumsum()
        left, right = link_ends(ends[0].tolist(), ends[1].tolist())
        closing = ends[0][left] == ends[1][right]
        groups = self._written(x, y, left[closing], right[closing])
        return x, y, int(closing.sum()), groups, x[left] * self.b.size + y[right]

    def _written(self, x: np.ndarray, y: np.ndarray, last_x: np.ndarray, last_y: np.ndarray) -> str:
        """The groups as ``a1,a2|b1;a3|b2``, given each group's last tokens."""
        parts = np.empty(len(x) + len(y), dtype=object)
        closes_x, closes_y = np.zeros(len(x), dtype=int), np.zeros(len(y), dtype=int)
        closes_x[last_x] = closes_y[last_y] = 1
        # A token stands behind the other side's tokens of earlier groups, one of y behind its own group's x, too.
        parts[np.arange(len(x)) + np.r_[0, last_y + 1][np.cumsum(closes_x) - closes_x]] = self.names[3 * x + closes_x]
        if len(y):
            parts[np.arange(len(y)) + (last_x + 1)[np.cumsum(closes_y) - closes_y]] = self.names[3 * y + 2 * closes_y]
        return "".join(parts.tolist())[:-1]


# Alignment of all documents

_ROWS = "key string, n_a long, n_b long, n_groups long, n_links long, groups string, block long, links binary, pairs array<long>, holders array<int>"


def _block(rows: list[tuple], found: list[np.ndarray], times: list[np.ndarray], number: int) -> pd.DataFrame:
    """Documents whose links point into one table of pairs, which the first row holds."""
    pairs, places, holders = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
    table = pd.DataFrame(rows, columns=["key", "n_a", "n_b", "n_groups", "n_links", "groups"])
    cuts = np.cumsum([len(f) for f in found])[:-1]
    # Places rise, and their small differences take little room.
    table["links"] = [
        zlib.compress(np.concatenate([np.diff(p, prepend=0), t]).astype("<u4").tobytes(), 1) for p, t in zip(np.split(places, cuts), times)
    ]
    table["block"] = number
    table["pairs"], table["holders"] = None, None
    table.at[0, "pairs"], table.at[0, "holders"] = pairs, holders.astype(np.int32)
    return table[[column.split(" ")[0] for column in _ROWS.split(", ")]]


def align(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's aligned ``groups`` and counts, and what :func:`count_links` needs.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``, with ids in order. The tokenizer
    files lie on every executor, by default ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """

    def aligned(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        folder = os.environ.get("TOKENIZER_DIR", "")
        aligner = Aligner(
            ByteTokens(byte_level or os.path.join(folder, "byte_bpe_50k.json")), PieceTokens(pieces or os.path.join(folder, "piece_bpe_32k.model"))
        )
        number = TaskContext.get().partitionId() << 33
        rows, found, times, size = [], [], [], 0
        for part in parts:
            for doc, body in zip(part["key"], part["text"]):
                x, y, n_groups, groups, links = aligner.align(body)
                pairs, n = np.unique(links, return_counts=True)
                rows.append((doc, len(x), len(y), n_groups, len(links), groups))
                found.append(pairs)
                times.append(n)
                size += len(links)
                if size > BLOCK_LINKS:
                    yield _block(rows, found, times, number)
                    rows, found, times, size, number = [], [], [], 0, number + 1
        if rows:
            yield _block(rows, found, times, number)

    kind = docs.schema[key].dataType
    # Keys travel as text, since pandas turns nullable integers into floats.
    sent = docs.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text"))
    return sent.mapInPandas(aligned, _ROWS).withColumn("key", F.col("key").cast(kind)).withColumnRenamed("key", key)


def count_links(aligned: DataFrame, b_size: int = 32_000, key: str = "doc_id") -> DataFrame:
    """``aligned`` with ``count_sum`` and ``n_best`` in place of the links.

    The count of a pair of ids is the number of documents that link them.
    ``count_sum`` adds up the counts of a document's links; ``n_best`` is how
    many of them have the highest count that their first id has. ``b_size`` is
    the second tokenizer's number of ids. ``aligned`` is read twice, so give a
    written table.
    """
    held = aligned.where(F.col("pairs").isNotNull()).select("block", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "_pair"))
    held = held.select("block", "place", F.col("_pair.pairs").alias("pair"), F.col("_pair.holders").alias("holders"))
    counts = held.groupBy("pair").agg(F.sum("holders").alias("count")).withColumn("a", F.floor(F.col("pair") / b_size))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))  # at most one row for each id
    judged = counts.join(F.broadcast(highest), "a").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    told = held.join(judged, "pair").select(F.col("block").alias("of"), "place", "count", "best")

    results = [c for c in aligned.columns if c not in ("block", "links", "pairs", "holders")]

    def add_up(docs: pd.DataFrame, table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("place")
        count, best = table["count"].to_numpy(), table["best"].to_numpy(dtype=np.int64)
        sums = []
        for links in docs["links"]:
            places, times = np.frombuffer(zlib.decompress(links), dtype="<u4").reshape(2, -1).astype(np.int64)
            places = np.cumsum(places)
            sums.append((int((count[places] * times).sum()), int((best[places] * times).sum())))
        docs["count_sum"], docs["n_best"] = zip(*sums)
        return docs[[*results, "count_sum", "n_best"]]

    texts = aligned.select(F.col(key).cast("string").alias(key), *[c for c in aligned.columns if c not in (key, "pairs", "holders")])
    schema = T.StructType([*[texts.schema[c] for c in results], T.StructField("count_sum", T.LongType()), T.StructField("n_best", T.LongType())])
    added = texts.groupBy("block").cogroup(told.groupBy("of")).applyInPandas(add_up, schema)
    return added.withColumn(key, F.col(key).cast(aligned.schema[key].dataType))

"""Pack tokenised documents into sequences of one length with little padding.

A document longer than a sequence is cut into full sequences and a rest. The
rests are packed as a cutting-stock problem: their lengths, rounded up to a few
tokens, form a histogram of at most ``capacity / GRAIN`` classes, whatever the
number of documents. A linear program over patterns (how many pieces of each
class share a sequence) is solved by column generation: a knapsack over the
current prices of the classes finds the next useful pattern. Rounded down, the
patterns place almost every piece; first fit places the few left over.

Only the histogram and the patterns pass through the driver. Pieces get a rank
within their class, and each pattern takes a range of ranks, so pieces find
their sequence by a join. NULL and empty texts still hold the end id.
"""

from __future__ import annotations

import os
import sys
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.storage import without
from flowlens.llm.token_alignment import byte_letters
from flowlens.staging import staged

CAPACITY = 2048
#: Lengths are rounded up to a multiple of this many tokens.
GRAIN = 16
#: The linear program ends once it is proven this close to its optimum.
GAP = 0.001
#: Steps after which the inverted basis is corrected for rounding errors.
REFRESH = 50
#: Pieces of one class ranked in one task, about.
RANKED = 100_000
#: Bytes that a task's known words and their token ids may take, and the longest word kept.
CACHE_BYTES, LONGEST_KEPT = 128 << 20, 64
#: Bytes that Python needs for a kept word beside its letters and ids.
ENTRY_BYTES = 200
#: Bytes of token ids handed over at once.
BATCH_BYTES = 8 << 20


# Tokens


class WordIds(dict[str, bytes]):
    """Token ids of words, encoded when first looked up.

    For tokenizers that drop white space: such a tokenizer gives a text the
    ids of its words in a row. Ids are unsigned little-endian 32-bit numbers.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        letter_of = {byte: letter for letter, byte in byte_letters().items()}
        self.letters = str.maketrans({chr(byte): letter for byte, letter in letter_of.items()})
        self.held = 0

    def __missing__(self, word: str) -> bytes:
        mark = word[-1:] if word.endswith((".", ",")) else ""
        letters = word[: len(word) - len(mark)]
        plain = letters.lower() if letters.isascii() else self.tokenizer.normalizer.normalize_str(letters)
        if not (letters.isalpha() and plain.isalpha()):
            ids = self._packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        elif mark or plain != word:
            ids = self[plain] + (self[mark] if mark else b"")
        else:  # needs neither normalising nor splitting
            shown = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
            ids = self._packed([t.id for t in self.tokenizer.model.tokenize(shown)])
        if len(word) <= LONGEST_KEPT:
            self.held += 4 * len(word) + len(ids) + ENTRY_BYTES
            if self.held > CACHE_BYTES:
                self.clear()
                self.held = 0
            self[word] = ids
        return ids

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return array("I", ids).tobytes() if sys.byteorder == "little" else np.array(ids, dtype="<u4").tobytes()

    def of(self, text: str) -> bytes:
        """The ids of a whole text."""
        return b"".join([self[word] for word in text.replace("\n", " ").split(" ")])


def pieces(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, end_id: int = 1, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Each document's token ids and ``end_id``, cut at every ``capacity``.

    ``tokenizer`` is a file on every executor, by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names. ``ids`` holds
    unsigned little-endian 32-bit numbers.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordIds(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        rows, size = [], 0
        for part in parts:
            for doc, body in zip(part["doc"], part["text"]):
                ids = words.of(body or "") + end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    piece = ids[4 * start : 4 * (start + capacity)]
                    rows.append((doc, start, len(piece) // 4, total, piece))
                size += len(ids)
                if size > BATCH_BYTES:
                    yield pd.DataFrame(rows, columns=names)
                    rows, size = [], 0
        yield pd.DataFrame(rows, columns=names)

    names = ["doc", "start", "length", "doc_tokens", "ids"]
    kind = docs.schema[key].dataType.simpleString()
    # Keys travel as text, since pandas turns nullable integers into floats.
    cuts = docs.select(F.col(key).cast("string").alias("doc"), F.col(text).alias("text")).mapInPandas(
        cut, "doc string, start long, length long, doc_tokens long, ids binary"
    )
    return cuts.select(F.col("doc").cast(kind).alias(key), *names[1:])


# Patterns


def best_pattern(prices: np.ndarray) -> tuple[float, np.ndarray]:
    """The sizes that fill a knapsack of ``len(prices) - 1`` at the best price.

    ``prices[s]`` is the price of a piece of size ``s``. Returns the price and
    the number of pieces of each size.
    """
    room = len(prices) - 1
    best = np.zeros(room + 1)
    last = np.zeros(room + 1, dtype=int)
    for space in range(1, room + 1):
        totals = prices[1 : space + 1] + best[space - 1 :: -1]
        size = int(totals.argmax()) + 1
        if totals[size - 1] > best[space - 1]:
            best[space], last[space] = totals[size - 1], size
        else:
            best[space] = best[space - 1]
    counts, space = np.zeros(room + 1, dtype=int), room
    while space:
        size = last[space]
        counts[size] += 1 if size else 0
        space -= size or 1
    return best[room], counts


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A small product on one thread, since Spark keeps the others busy."""
    return np.einsum("ij,j...->i...", a, b)


def cutting_plan(demand: dict[int, int], room: int) -> list[tuple[int, dict[int, int]]]:
    """Patterns that hold every piece: times used, and pieces of each size."""
    sizes = np.array(sorted(demand), dtype=int)
    if not len(sizes):
        return []
    wanted = np.array([demand[s] for s in sizes], dtype=float)
    # Start with patterns of one size each: a feasible basis.
    columns = np.diag(room // sizes).astype(float)
    inverse = np.diag(1 / (room // sizes))
    amounts = _times(inverse, wanted)
    for step in range(1, 40 * len(sizes)):
        if step % REFRESH == 0:
            inverse = 2 * inverse - _times(_times(inverse, columns), inverse)
        prices = np.full(room + 1, -1.0)
        prices[sizes] = inverse.sum(axis=0)
        value, counts = best_pattern(prices)
        if value <= 1 + GAP:
            break
        entering = counts[sizes]
        change = _times(inverse, entering)
        ratio = np.full(len(sizes), np.inf)
        np.divide(amounts, change, out=ratio, where=change > 1e-9)
        leaving = int(ratio.argmin())
        row = inverse[leaving] / change[leaving]
        inverse -= np.outer(change, row)
        inverse[leaving] = row
        columns[:, leaving] = entering
        amounts = np.maximum(_times(inverse, wanted), 0)
    times = np.floor(amounts + 1e-6).astype(int)
    left = {int(s): demand[s] for s in sizes}
    plan = []
    for n, column in zip(times, columns.T):
        held = {int(s): int(a) for s, a in zip(sizes, np.rint(column)) if a}
        n = min([int(n), *(left[s] // a for s, a in held.items())])
        if n:
            plan.append((n, held))
            for s, a in held.items():
                left[s] -= n * a
    while any(left.values()):
        space, held = room, {}
        for s in sorted(left, reverse=True):
            if n := min(left[s], space // s):
                held[s] = n
                left[s] -= n
                space -= n * s
        plan.append((1, held))
    return plan


# Sequences


def pack(cut: DataFrame, capacity: int = CAPACITY, length: str = "length") -> DataFrame:
    """``cut`` with each piece's ``sequence_id`` and ``offset`` there.

    Lengths lie between 1 and ``capacity``. Other columns are kept; leave out
    large ones that can be joined later, since pieces are shuffled.
    """
    spark = cut.sparkSession
    size = F.ceil(F.col(length) / GRAIN).cast("int")
    own = ("sequence_id", "offset", "_piece", "_size", "_deal", "_rank", "_before", "_local")
    table = staged(without(cut, *own).withColumns({"_piece": F.monotonically_increasing_id(), "_size": size}), "pieces")
    histogram = {r["_size"]: r["count"] for r in table.groupBy("_size").count().collect()}

    slots, used = [], 0
    ranks = dict.fromkeys(histogram, 0)
    for times, held in cutting_plan(histogram, capacity // GRAIN):
        for s, copies in held.items():
            slots.append((s, ranks[s], ranks[s] + times * copies, used, copies))
            ranks[s] += times * copies
        used += times
    # At most one row for each size of each pattern.
    plan = spark.createDataFrame(slots, "_size int, _from long, _to long, _first long, _copies long")

    # A rank over all pieces of a size: those of earlier deals, then one's own.
    deals = max(1, sum(histogram.values()) // RANKED)
    dealt = table.withColumn("_deal", F.pmod(F.xxhash64("_piece"), F.lit(deals)))
    earlier = Window.partitionBy("_size").orderBy("_deal").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy("_size", "_deal").count().select(
        "_size", "_deal", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before")
    )
    local = F.row_number().over(Window.partitionBy("_size", "_deal").orderBy("_piece")) - 1
    ranked = dealt.withColumn("_local", local).join(before, ["_size", "_deal"]).withColumn("_rank", F.col("_before") + F.col("_local"))
    placed = ranked.join(
        F.broadcast(plan.withColumnRenamed("_size", "_of")),
        (F.col("_size") == F.col("_of")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")),
    ).withColumn("sequence_id", F.col("_first") + F.floor((F.col("_rank") - F.col("_from")) / F.col("_copies")))
    ahead = Window.partitionBy("sequence_id").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum(length).over(ahead), F.lit(0)).cast("long")).select(
        *[c for c in table.columns if c not in own], "sequence_id", "offset"
    )

"""Find lines that repeat across documents, and keep the first document's.

Each line is reduced to a 128-bit hash of its text without outer white space
and in lower case. The hashes are sorted over the cluster together with their
document and position, so a line's first document comes first, and one pass
over the sorted rows marks all later ones. Ranges are cut between any two rows:
a line that a third of all documents hold is spread over many tasks, and only
the run of equal hashes that opens a range has to be compared with the runs
that close earlier ranges.

The result is not text but a small bitmap for each document that loses lines.
:func:`apply_bitmaps` cuts the texts with it.

A NULL or empty text is one empty line. Rows that share a key count as one
document, and repeated rows lose the same lines. A NULL key is a key of its own
that comes before all others. Short lines always stay.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.llm.storage import without
from flowlens.staging import staged

#: Lines of fewer code points are never dropped.
SHORTEST = 10
#: Lines handed over at once.
BATCH_LINES = 100_000

_LOWER = bytes(range(256)).lower()


def line_key(line: bytes) -> bytes:
    """What two lines must share to count as equal."""
    return line.strip().translate(_LOWER)


def _long_enough(key: bytes, shortest: int) -> bool:
    return len(key) >= 4 * shortest or len(key) >= shortest and len(key.decode(errors="replace")) >= shortest


def _twin(text: str):
    """Tells texts with the same key apart."""
    return F.xxhash64(F.col(text))


def line_hashes(docs: DataFrame, key: str, text: str, shortest: int = SHORTEST) -> DataFrame:
    """``high, low, doc, twin, line``: the hash and place of each line that may go."""

    def hashed(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        digests, rows, lines = [], [], []
        for row, body in enumerate(batch.column("text").to_pylist()):
            for line, content in enumerate((body or b"").split(b"\n")):
                if _long_enough(compared := line_key(content), shortest):
                    digests.append(xxhash.xxh3_128_digest(compared))
                    rows.append(row)
                    lines.append(line)
            if len(lines) > BATCH_LINES:
                yield _placed(batch, digests, rows, lines)
                digests, rows, lines = [], [], []
        yield _placed(batch, digests, rows, lines)

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from hashed(batch)

    kind = docs.schema[key].dataType
    sent = docs.select(F.col(key).alias("doc"), _twin(text).alias("twin"), F.col(text).cast("binary").alias("text"))
    schema = T.StructType(
        [T.StructField(name, t) for name, t in (("high", T.LongType()), ("low", T.LongType()), ("doc", kind), ("twin", T.LongType()), ("line", T.IntegerType()))]
    )
    return sent.mapInArrow(hashes, schema)


def _placed(batch: pa.RecordBatch, digests: list[bytes], rows: list[int], lines: list[int]) -> pa.RecordBatch:
    halves = np.frombuffer(b"".join(digests), dtype="<i8").reshape(-1, 2)
    at = pa.array(rows, pa.int64())
    columns = [pa.array(halves[:, 0]), pa.array(halves[:, 1]), batch.column("doc").take(at), batch.column("twin").take(at), pa.array(lines, pa.int32())]
    return pa.RecordBatch.from_arrays(columns, names=["high", "low", "doc", "twin", "line"])


# What a row of the marked lines says.
LATER, OPENING, CLOSING = 0, 1, 2


def _differs(column: pa.Array) -> np.ndarray:
    """Whether each value but the first differs from the one before; NULLs are alike."""
    now, before = column.slice(1), column.slice(0, len(column) - 1)
    alike = pc.or_(pc.fill_null(pc.equal(now, before), False), pc.and_(pc.is_null(now), pc.is_null(before)))
    return ~alike.to_numpy(zero_copy_only=False)


def mark_later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted line hashes, the rows whose line an earlier document has.

    Rows of the range's first document in its first run of equal hashes come
    back as OPENING, since an earlier range may hold the same line. A CLOSING
    row names the first document of the range's last run.
    """
    last = first = None
    opening, later = True, False
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks()
        columns = {name: table.column(name).combine_chunks() for name in ("high", "low", "doc")}
        new_line = _differs(columns["high"]) | _differs(columns["low"])
        new_doc = _differs(columns["doc"]) & ~new_line
        if last is None:
            new_line, new_doc = np.r_[True, new_line], np.r_[False, new_doc]
        # Within a run, every row from the second document on is later.
        seen = np.cumsum(new_doc) + later
        before_run = np.maximum.accumulate(np.where(new_line, np.cumsum(new_doc) + later, 0))
        is_later = seen > before_run
        runs = np.cumsum(new_line) + (0 if last is None else 1)
        is_opening = (runs == 1) & ~is_later if opening else np.zeros(len(runs), dtype=bool)
        opening = opening and runs[-1] == 1
        if new_line.any():
            at = int(np.flatnonzero(new_line)[-1])
            first = batch.slice(at, 1)
        later = bool(is_later[-1])
        last = batch.slice(batch.num_rows - 1)
        kept = np.flatnonzero(is_later | is_opening)
        said = np.where(is_later, LATER, OPENING)[kept].astype(np.int8)
        yield _said(batch.take(pa.array(kept)), said)
    if first is not None:
        yield _said(first, np.array([CLOSING], dtype=np.int8))


def _said(batch: pa.RecordBatch, said: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, pa.array(said)], names=[*batch.schema.names, "said"])


def _bitmap(lines: np.ndarray) -> bytes:
    """One bit for each line up to the last dropped one or a little further, set where a line stays."""
    keep = np.ones(-(-(int(lines.max()) + 1) // 8) * 8, dtype=bool)
    keep[lines] = False
    return zlib.compress(np.packbits(keep).tobytes())


def _dropped(bitmap: bytes) -> np.ndarray:
    """Positions of the lines that a bitmap drops."""
    bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), dtype=np.uint8))
    return np.flatnonzero(bits == 0)


def keep_bitmaps(docs: DataFrame, shortest: int = SHORTEST, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, twin, keep`` of each document that loses lines; ``twin`` is its text's hash."""
    order = ["high", "low", "doc", "twin", "line"]
    rows = line_hashes(docs, key, text, shortest).repartitionByRange(*order).sortWithinPartitions(*order)
    marked = staged(rows.mapInArrow(mark_later, T.StructType([*rows.schema.fields, T.StructField("said", T.ByteType())])), "repeated-lines")
    # A struct, since a NULL key must come first. One row for each range.
    closing = marked.where(F.col("said") == CLOSING).groupBy("high", "low").agg(F.min(F.struct("doc")).alias("first"))
    opening = marked.where(F.col("said") == OPENING).join(F.broadcast(closing), ["high", "low"])
    continued = opening.where(~F.struct("doc").eqNullSafe(F.col("first"))).select("doc", "twin", "line")
    dropped = marked.where(F.col("said") == LATER).select("doc", "twin", "line").unionByName(continued)

    @F.pandas_udf("binary")
    def bitmaps(lines: pd.Series) -> pd.Series:
        return lines.map(_bitmap)

    return dropped.groupBy("doc", "twin").agg(F.collect_set("line").alias("lines")).select(
        F.col("doc").alias(key), "twin", bitmaps("lines").alias("keep")
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with their remaining text, ``n_lines`` before and ``n_dropped``."""

    @F.pandas_udf("kept string, dropped long")
    def cut(body: pd.Series, keep: pd.Series) -> pd.DataFrame:
        rows = []
        for whole, bitmap in zip(body, keep):
            if bitmap is None:
                rows.append((whole, 0))
                continue
            lines, gone = whole.split("\n"), set(_dropped(bitmap).tolist())
            rows.append(("\n".join([line for n, line in enumerate(lines) if n not in gone]), len(gone)))
        return pd.DataFrame(rows, columns=["kept", "dropped"])

    found = bitmaps.select(F.col(key).alias("_doc"), F.col("twin").alias("_twin"), F.col("keep").alias("_keep"))
    own = without(docs, "n_lines", "n_dropped", "_doc", "_twin", "_keep", "_cut")
    joined = own.join(found, F.col(key).eqNullSafe(F.col("_doc")) & (_twin(text) == F.col("_twin")), "left")
    whole = F.coalesce(F.col(text), F.lit(""))
    return joined.withColumn("_cut", cut(whole, F.col("_keep"))).select(
        *[F.col("_cut.kept").alias(c) if c == text else c for c in own.columns],
        F.size(F.split(whole, "\n", -1)).cast("long").alias("n_lines"),
        F.col("_cut.dropped").alias("n_dropped"),
    )

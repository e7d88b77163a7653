"""Exactly-once bookkeeping shared by the file-driven streams.

Capture files land in a folder as Parquet files of ``(path, line_no, line,
landed_at)`` rows; Spark's file source hands each landed file to one
micro-batch and records that in its checkpoint. A raw log path can be spread
over several landed files, and its lines can arrive twice (a re-delivered
file), so each stream keeps a **ledger** of the lines it has consumed, by path
and number, partitioned by micro-batch id:

* a batch only consumes lines that no *earlier* batch recorded, so a rerun
  of the same batch after a failure makes the same choice;
* one ledger row stands for 64 lines, and the ledger is divided by path, of
  which a batch reads only the parts that its own paths fall into;
* every output of batch ``N`` is written with dynamic partition overwrite
  into a ``batch_id=N`` partition, so a rerun replaces rather than appends.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens import schemas
from flowlens.sources.tables import read_if_written

#: Files per micro-batch unless a stream says otherwise. Bounding a batch
#: bounds the per-batch bookkeeping (ledger, arrival groups) as well.
DEFAULT_FILES_PER_TRIGGER = 1000

#: Parts that a ledger is divided into, by a hash of the log path.
LEDGER_PARTS = 32


def landed_lines(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of capture lines from Parquet files landing in ``landing``, oldest first."""
    reader = spark.readStream.schema(schemas.CONN_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def read_versioned(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """Rows of a ``batch_id``-partitioned table, optionally only batches before ``before``."""
    df = read_if_written(spark.read, path)
    if df is not None and before is not None:
        df = df.where(F.col("batch_id") < before)
    return df


def latest_version(spark: SparkSession, path: str, before: int) -> DataFrame | None:
    """The rows of the newest ``batch_id`` partition below ``before``.

    The newest version is found from the file listing, so reading the state
    costs one version's data however many batches came before.
    """
    df = read_versioned(spark, path)
    if df is None:
        return None
    ids = {int(m.group(1)) for f in df.inputFiles() if (m := re.search(r"/batch_id=(\d+)/", f))}
    ids = {i for i in ids if i < before}
    if not ids:
        return None
    return df.where(F.col("batch_id") == max(ids)).drop("batch_id")


def write_version(df: DataFrame, path: str, batch_id: int, partitions: tuple[str, ...] = ()) -> None:
    """Write ``df`` as batch ``batch_id`` of a versioned table, replacing an earlier attempt."""
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions, "batch_id")
        .parquet(path)
    )


def _in_blocks(lines: DataFrame) -> DataFrame:
    """``lines`` with the ledger row and the bit there that stand for each."""
    return lines.withColumns(
        {
            "part": F.pmod(F.xxhash64("path"), F.lit(LEDGER_PARTS)).cast("int"),
            "block": F.shiftright("line_no", 6),
            "bit": F.expr("shiftleft(1L, CAST(line_no & 63 AS INT))"),
        }
    )


def unseen_lines(batch: DataFrame, ledger: str, batch_id: int) -> DataFrame:
    """Lines of ``batch`` that no earlier batch consumed.

    Repeated ``(path, line_no)`` rows inside the batch are kept here; the
    cleaning step removes them.
    """
    seen = read_versioned(batch.sparkSession, ledger, batch_id)
    if seen is None:
        return batch
    keyed = _in_blocks(batch)
    parts = [r["part"] for r in keyed.select("part").distinct().collect()]  # at most LEDGER_PARTS
    known = seen.where(F.col("part").isin(parts)).groupBy("path", "block").agg(F.bit_or("bits").alias("bits"))
    known = known.join(keyed.select("path").distinct(), "path", "left_semi")
    fresh = F.coalesce(F.col("bits").bitwiseAND(F.col("bit")), F.lit(0)) == 0
    return keyed.join(known, ["path", "block"], "left").where(fresh).select(*batch.columns)


def record_lines(consumed: DataFrame, ledger: str, batch_id: int) -> None:
    """Record the lines batch ``batch_id`` consumed (idempotent for a rerun)."""
    blocks = _in_blocks(consumed).groupBy("part", "path", "block").agg(F.bit_or("bit").alias("bits"))
    write_version(blocks.hint("rebalance", "part"), ledger, batch_id, ("part",))

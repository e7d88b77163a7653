"""Incremental ingest: clean each newly landed capture file exactly once.

A Structured Streaming query over the landing folder; each micro-batch
keeps only log lines never consumed before, cleans them with the same
rules as the batch job, and appends the rows to the lake under
``year/month/day/batch_id``. Late files whose flows fall on days already
in the lake add new ``batch_id`` partitions to those days; nothing written
earlier is rewritten. ``arrived_in`` repeats the batch within each row, where it
outlasts a merging of files. The file source's checkpoint and the line ledger make
a restart resume where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlens import schemas
from flowlens.operators import captures
from flowlens.streaming.files import DEFAULT_FILES_PER_TRIGGER, landed_lines, record_lines, unseen_lines, write_version


#: Lake folder and number of each batch that this process wrote. Merged files are
#: deleted only if they are among these.
own_batches: set[tuple[str, int]] = set()


def ingest_batch(batch: DataFrame, batch_id: int, lake: str, ledger: str, quarantine: str | None) -> None:
    """Clean one micro-batch of landed lines into the lake (rerun-safe)."""
    lines = unseen_lines(batch, ledger, batch_id)
    cleaned = captures.clean_flows(lines).withColumn("arrived_in", F.lit(batch_id).cast("bigint"))
    own_batches.add((lake, batch_id))
    write_version(cleaned.hint("rebalance", *schemas.LAKE_PARTITIONS), lake, batch_id, tuple(schemas.LAKE_PARTITIONS))
    if quarantine:
        bad = captures.malformed_lines(captures.exclude_captures(lines))
        write_version(bad, quarantine, batch_id)
    record_lines(lines, ledger, batch_id)


def ingest_new_captures(
    spark: SparkSession,
    landing: str,
    lake: str,
    checkpoint: str,
    quarantine: str | None = None,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops once every landed file is done."""
    ledger = f"{checkpoint}/ledger"
    writer = (
        landed_lines(spark, landing, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, bid: ingest_batch(df, bid, lake, ledger, quarantine))
        .option("checkpointLocation", f"{checkpoint}/source")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()

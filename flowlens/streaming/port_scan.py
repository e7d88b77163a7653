"""Horizontal port-scan detection over five-minute event-time windows.

Cleaned flows stream in from landing files. Failed TCP connection attempts
(states S0, REJ, RSTOS0, SH) are grouped per originating host and tumbling
five-minute window; a window whose attempts reach at least 20 distinct
responder hosts is a scan.

A capture file can land months after its flows, so no window is ever closed.
Each micro-batch adds the targets it saw, with their attempts, to a table, and
readers count distinct targets per window. No task holds a window's set of
responders, however many there are. Lines delivered again are left out by
the ledger of consumed lines, and a rerun batch replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlens.functions import epoch_timestamp
from flowlens.operators import captures
from flowlens.streaming.files import DEFAULT_FILES_PER_TRIGGER, landed_lines, read_versioned, record_lines, unseen_lines, write_version

SCAN_STATES = ("S0", "REJ", "RSTOS0", "SH")
MIN_RESPONDERS = 20
WINDOW = "5 minutes"
RESULT_SCHEMA = (
    "originate_host string, window_start timestamp, window_end timestamp, responders bigint, ports bigint, attempts bigint"
)


def scan_attempts(flows: DataFrame) -> DataFrame:
    """Failed TCP attempts with a time: protocol ``tcp`` and a failed connection state."""
    failed = (F.col("protocol") == "tcp") & F.col("connection_state").isin(*SCAN_STATES)
    return flows.where(failed).withColumn("event_time", epoch_timestamp("timestamp")).where(F.col("event_time").isNotNull())


def window_targets(attempts: DataFrame) -> DataFrame:
    """Attempts per originator, five-minute window, responder host and port."""
    return (
        attempts.groupBy("originate_host", F.window("event_time", WINDOW).alias("w"), "response_host", "response_port")
        .agg(F.count(F.lit(1)).alias("attempts"))
        .select("originate_host", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "response_host", "response_port", "attempts")
    )


def scans(targets: DataFrame, min_responders: int = MIN_RESPONDERS) -> DataFrame:
    """Windows whose targets include at least ``min_responders`` distinct hosts."""
    counts = targets.groupBy("originate_host", "window_start", "window_end").agg(
        F.count_distinct("response_host").alias("responders"),
        F.count_distinct("response_port").alias("ports"),
        F.sum("attempts").alias("attempts"),
    )
    return counts.where(F.col("responders") >= min_responders)


def port_scan_windows(flows: DataFrame, min_responders: int = MIN_RESPONDERS) -> DataFrame:
    """Batch form: scan windows of cleaned flows."""
    return scans(window_targets(scan_attempts(flows)), min_responders)


def scan_batch(batch: DataFrame, batch_id: int, out: str, ledger: str) -> None:
    """Add one micro-batch's targets to ``out`` (rerun-safe).

    Only lines with a failed attempt enter the ledger; other lines never count.
    """
    lines = unseen_lines(batch, ledger, batch_id)
    attempts = scan_attempts(captures.clean_flows(lines, keep=["path", "line_no"]))
    write_version(window_targets(attempts), out, batch_id)
    record_lines(attempts.select("path", "line_no"), ledger, batch_id)


def stream_port_scan_windows(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that gathers scan targets in ``out``."""
    ledger = f"{checkpoint}/ledger"
    writer = (
        landed_lines(spark, landing, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, bid: scan_batch(df, bid, out, ledger))
        .option("checkpointLocation", f"{checkpoint}/source")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def published_scans(spark: SparkSession, out: str, min_responders: int = MIN_RESPONDERS) -> DataFrame:
    """Every scan window found so far, over all micro-batches."""
    targets = read_versioned(spark, out)
    if targets is None:
        return spark.createDataFrame([], RESULT_SCHEMA)
    return scans(targets, min_responders)

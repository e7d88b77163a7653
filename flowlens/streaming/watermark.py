"""Daily flow counts with an event-time watermark, counting late flows too.

Files land in arrival groups (files with the same ``landed_at``). For each
group the watermark is the largest event time of all groups that landed
strictly earlier, minus the allowed lateness (48 hours by default). Flows
older than the watermark when their group arrives are *late*: they are
counted separately instead of silently dropped, which Spark's built-in
watermarking would do. A day is emitted (closed) once the watermark passes
its end.

A group may be spread over several micro-batches, and a later group may be
processed first. So batches only count flows per group and second, and whether
a flow is late is decided when the counts are read, from all groups known by
then. Batch ``N`` writes version ``N`` of the counts: a rerun after a failure
replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlens.functions import epoch_date, parse_bigint
from flowlens.operators import captures
from flowlens.streaming.files import DEFAULT_FILES_PER_TRIGGER, landed_lines, read_versioned, record_lines, unseen_lines, write_version

DEFAULT_LATENESS_SECONDS = 48 * 3600
ARRIVALS_SCHEMA = "landed_at timestamp, event bigint, day date, flows bigint"


def watermark_batch(batch: DataFrame, batch_id: int, state: str) -> None:
    """Count one micro-batch's flows per arrival group and second (rerun-safe)."""
    lines = unseen_lines(batch, f"{state}/ledger", batch_id)
    events = captures.clean_flows(lines, keep=["landed_at"]).select(
        "landed_at", parse_bigint("timestamp").alias("event"), epoch_date("timestamp").alias("day")
    )
    counts = events.where(F.col("day").isNotNull()).groupBy("landed_at", "event", "day").agg(F.count(F.lit(1)).alias("flows"))
    write_version(counts, f"{state}/arrivals", batch_id)
    record_lines(lines, f"{state}/ledger", batch_id)


def stream_daily_flows_with_watermark(
    spark: SparkSession,
    landing: str,
    state: str,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that counts arriving flows under ``state``."""
    writer = (
        landed_lines(spark, landing, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, bid: watermark_batch(df, bid, state))
        .option("checkpointLocation", f"{state}/source")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _arrivals(spark: SparkSession, state: str) -> DataFrame:
    counts = read_versioned(spark, f"{state}/arrivals")
    return spark.createDataFrame([], ARRIVALS_SCHEMA) if counts is None else counts.drop("batch_id")


def group_watermarks(arrivals: DataFrame, lateness_seconds: int = DEFAULT_LATENESS_SECONDS) -> DataFrame:
    """``landed_at, watermark``: NULL for the first group.

    The running maximum is taken within each landing day, and over whole days
    before it, so no task sees all groups.
    """
    groups = arrivals.groupBy("landed_at").agg(F.max("event").alias("latest")).withColumn("landing_day", F.to_date("landed_at"))
    so_far = Window.rowsBetween(Window.unboundedPreceding, -1)
    before = groups.groupBy("landing_day").agg(F.max("latest").alias("latest")).select(
        "landing_day", F.max("latest").over(so_far.orderBy("landing_day")).alias("earlier_days")
    )
    same_day = F.max("latest").over(so_far.partitionBy("landing_day").orderBy("landed_at"))
    marked = groups.withColumn("same_day", same_day).join(before, "landing_day")
    return marked.select("landed_at", (F.greatest("same_day", "earlier_days") - lateness_seconds).alias("watermark"))


def daily_counts(spark: SparkSession, state: str, lateness_seconds: int = DEFAULT_LATENESS_SECONDS) -> DataFrame:
    """Current per-day counts: ``day, flows, late_flows``."""
    arrivals = _arrivals(spark, state)
    late = F.coalesce(F.col("event") < F.col("watermark"), F.lit(False))
    counted = arrivals.join(group_watermarks(arrivals, lateness_seconds), "landed_at").groupBy("day").agg(
        F.sum(F.when(late, 0).otherwise(F.col("flows"))).alias("flows"), F.sum(F.when(late, F.col("flows")).otherwise(0)).alias("late_flows")
    )
    return counted.orderBy("day")


def closed_days(spark: SparkSession, state: str, lateness_seconds: int = DEFAULT_LATENESS_SECONDS) -> DataFrame:
    """Days the watermark has passed: their counts are final."""
    newest = _arrivals(spark, state).agg(F.max("event").alias("newest"))
    day_end = (F.unix_date("day").cast("bigint") + 1) * 86400
    return daily_counts(spark, state, lateness_seconds).join(F.broadcast(newest), day_end <= F.col("newest") - lateness_seconds).drop("newest")

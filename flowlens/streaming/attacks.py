"""Continuously updated Attack-by-country counts.

Flow fact rows arrive as files; each row is located by the three-octet key
against the static lookups (a stream-static join with the lookup side
broadcast after a size check), filtered to ``Attack``, and counted per
country in Spark's checkpointed aggregation state. After every micro-batch
the full, current table of counts is published as a new version (readers
take the newest); a restart resumes from the checkpoint, so no delivered
row is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from flowlens.operators.enrich import add_iso3, attach_places
from flowlens.operators.reports import COUNTRY_KEYS, sort_by_count
from flowlens.streaming.files import DEFAULT_FILES_PER_TRIGGER, latest_version, write_version

PACKETS_SCHEMA = T.StructType(
    [
        T.StructField(n, T.LongType() if n == "missed_bytes" else T.DateType() if n == "insert_date" else T.StringType())
        for n in [
            "timestamp",
            "uid",
            "originate_network_id",
            "response_network_id",
            "protocol",
            "service",
            "duration",
            "connection_state",
            "missed_bytes",
            "history",
            "tunnel_parents",
            "label",
            "detailed_label",
            "insert_date",
        ]
    ]
)


def publish(counts: DataFrame, out: str, batch_id: int) -> None:
    """Publish the current full table as version ``batch_id``; readers take the newest."""
    write_version(counts.coalesce(1), out, batch_id)


def stream_attacks_by_country(
    spark: SparkSession,
    landing: str,
    located: DataFrame,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that keeps ``out`` equal to the Attack counts per country so far."""
    reader = spark.readStream.schema(PACKETS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    flows = reader.parquet(landing).where(F.col("detailed_label") == F.lit("Attack"))
    geo = attach_places(flows.select("response_network_id"), located, COUNTRY_KEYS)
    counts = (
        geo.where(F.col("country_name").isNotNull() & F.col("country_iso_code").isNotNull())
        .groupBy(*COUNTRY_KEYS)
        .agg(F.count(F.lit(1)).alias("count"))
    )
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(lambda df, bid: publish(df, out, bid))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def published_attacks_by_country(spark: SparkSession, out: str, codes: DataFrame) -> DataFrame:
    """The published counts with ``iso3``, in report order."""
    counts = latest_version(spark, out, 2**62)
    if counts is None:
        counts = spark.createDataFrame([], "country_name string, country_iso_code string, count bigint")
    return sort_by_count(add_iso3(counts, codes).select(*COUNTRY_KEYS, "count", "iso3"), COUNTRY_KEYS)

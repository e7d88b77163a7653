"""What each infected device does over time, read from the capture logs.

A device is a capture and an originating host, since captures reuse private
addresses. All jobs start from cleaned flows that keep their file's path. Busy
devices and pairs are spread over tasks: flows are first reduced within short
time ranges, and only one row for each range is brought together afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions import epoch_timestamp, parse_bigint
from flowlens.operators.captures import TS_TEXT, capture_of, clean_flows

DEVICE = ["capture", "originate_host"]
CONNECTION = [*DEVICE, "response_host", "response_port", "protocol"]
#: Seconds of a connection's flows that one task orders.
RANGE_SECONDS = 600


def device_flows(conn_lines: DataFrame) -> DataFrame:
    """Cleaned flows with their ``capture``."""
    return clean_flows(conn_lines, keep=["path"]).withColumn("capture", capture_of("path"))


def _timed(flows: DataFrame) -> DataFrame:
    """Flows whose timestamp is an integer, as ``second``."""
    return flows.withColumn("second", parse_bigint("timestamp")).where(F.col("second").isNotNull())


def beaconing_connections(conn_lines: DataFrame, fewest_flows: int = 10) -> DataFrame:
    """How evenly each device calls each server: mean and deviation of the intervals.

    Intervals are taken within ranges of ten minutes and between one range and
    the next. Their squared distances from the mean, which the first and last
    flow give, add up over the ranges.
    """
    at = F.col("ts").try_cast("decimal(38,12)")
    flows = device_flows(conn_lines).where(F.col("ts").rlike(TS_TEXT)).select(*CONNECTION, at.alias("at")).where(F.col("at").isNotNull())
    flows = flows.withColumn("range", F.floor(F.col("at") / RANGE_SECONDS))
    before = F.lag("at").over(Window.partitionBy(*CONNECTION, "range").orderBy("at"))
    interval = (F.col("at") - before).cast("double")
    ranges = flows.withColumn("interval", interval).groupBy(*CONNECTION, "range").agg(
        F.count(F.lit(1)).alias("flows"),
        F.min("at").alias("first"),
        F.max("at").alias("last"),
        F.coalesce(F.avg("interval"), F.lit(0.0)).alias("mean"),
        F.coalesce(F.var_pop("interval"), F.lit(0.0)).alias("variance"),
    )
    whole = Window.partitionBy(*CONNECTION)
    gap = F.col("first") - F.lag("last").over(whole.orderBy("range"))
    n = F.sum("flows").over(whole)
    span = (F.max("last").over(whole) - F.min("first").over(whole)).cast("double")
    known = ranges.withColumns({"gap": gap.cast("double"), "mean_interval": F.when(n > 1, span / (n - 1)), "n": n})
    inner = F.col("flows") - 1
    within = inner * (F.col("variance") + F.pow(F.col("mean") - F.col("mean_interval"), 2))
    between = F.coalesce(F.pow(F.col("gap") - F.col("mean_interval"), 2), F.lit(0.0))
    found = known.where(F.col("n") >= fewest_flows).groupBy(*CONNECTION).agg(
        F.sum("flows").alias("flows"), F.first("mean_interval").alias("mean_interval"), F.sum(within + between).alias("squares")
    )
    deviation = F.when(F.col("flows") > 1, F.sqrt(F.col("squares") / (F.col("flows") - 1)))
    irregularity = F.when(F.col("mean_interval") != 0, F.col("deviation") / F.col("mean_interval"))
    return found.withColumn("deviation", deviation).select(*CONNECTION, "flows", "mean_interval", "deviation", irregularity.alias("irregularity"))


def device_infection_timeline(conn_lines: DataFrame) -> DataFrame:
    """In which order each device's malicious behaviours first appeared."""
    flows = _timed(device_flows(conn_lines)).where((F.col("label") == "Malicious") & F.col("detailed_label").isNotNull())
    seen = flows.groupBy(*DEVICE, "detailed_label").agg(
        F.min("second").alias("first"), F.max("second").alias("last"), F.count(F.lit(1)).alias("flows")
    )
    device = Window.partitionBy(*DEVICE)  # one row for each label
    return seen.select(
        *DEVICE,
        "detailed_label",
        F.row_number().over(device.orderBy("first", "detailed_label")).alias("stage"),
        epoch_timestamp(F.col("first").cast("string")).alias("first_seen"),
        epoch_timestamp(F.col("last").cast("string")).alias("last_seen"),
        (F.col("first") - F.min("first").over(device)).alias("seconds_since_start"),
        "flows",
    )


def device_activity_sessions(conn_lines: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Each device's sessions of activity, ended by ``gap_seconds`` or more of silence.

    Sessions are cut on the distinct seconds in which a device was active, of
    which there are few even where flows are many.
    """
    flows = _timed(device_flows(conn_lines)).select(*DEVICE, "second", "response_host", (F.col("label") == "Malicious").alias("malicious"))
    seconds = flows.groupBy(*DEVICE, "second", "response_host").agg(F.count(F.lit(1)).alias("flows"), F.count_if("malicious").alias("malicious"))
    in_time = Window.partitionBy(*DEVICE).orderBy("second")
    silence = F.col("second") - F.lag("second").over(in_time)
    begins = F.when(silence.isNull() | (silence >= gap_seconds), F.col("second"))
    active = seconds.select(*DEVICE, "second").distinct().withColumn("begins", begins)
    active = active.withColumn("session", F.max("begins").over(in_time)).drop("begins")
    # A host is reduced to one row for each session before hosts are counted.
    per_host = seconds.join(active, [*DEVICE, "second"]).groupBy(*DEVICE, "session", "response_host").agg(
        F.max("second").alias("last"), F.sum("flows").alias("flows"), F.sum("malicious").alias("malicious")
    )
    return per_host.groupBy(*DEVICE, "session").agg(
        F.max("last").alias("last"), F.sum("flows").alias("flows"), F.count("response_host").alias("responders"), F.sum("malicious").alias("malicious")
    ).select(
        *DEVICE,
        epoch_timestamp(F.col("session").cast("string")).alias("session_start"),
        epoch_timestamp(F.col("last").cast("string")).alias("session_end"),
        "flows",
        "responders",
        "malicious",
    )

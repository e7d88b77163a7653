"""One-pass estimates: distinct responders, duration quantiles, heavy responders.

These use Spark's mergeable sketches (HyperLogLog++ for distinct counts, a
quantile summary for percentiles) inside ordinary aggregations, so partial
sketches are built map-side and only sketches cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions import parse_decimal

#: Relative standard deviation of the distinct-count sketch. 1% keeps every
#: estimate well inside a 5% bound.
DISTINCT_RSD = 0.01
#: Accuracy of the quantile summary: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_responders_by_day(packets: DataFrame, response: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per load day: estimated distinct responder networks and hosts."""
    networks = packets.groupBy("insert_date").agg(
        F.approx_count_distinct("response_network_id", rsd).cast("double").alias("networks")
    )
    hosts = (
        response.where(F.col("host").isNotNull())
        .groupBy("insert_date")
        .agg(F.approx_count_distinct("host", rsd).cast("double").alias("hosts"))
    )
    return networks.join(hosts, "insert_date", "left").select("insert_date", "networks", "hosts")


def approx_duration_quantiles_by_label(packets: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per detailed label: exact row count and approximate p50, p90, p99 of duration."""
    rows = packets.select("detailed_label", parse_decimal("duration").alias("d")).where(
        F.col("detailed_label").isNotNull() & F.col("d").isNotNull()
    )
    q = rows.groupBy("detailed_label").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy).alias("q")
    )
    return q.select("detailed_label", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_heavy_responders(packets: DataFrame, support: float = 0.01) -> DataFrame:
    """Responder networks with at least ``support`` of all flows, with counts and share.

    Flows are counted per network with a map-side partial aggregate; the
    total (NULL keys included) is the sum of those counts, taken as a scalar
    subquery over the same aggregate, so the flow table is scanned once.
    """
    per_network = packets.groupBy("response_network_id").agg(F.count(F.lit(1)).alias("flows"))
    total = per_network.agg(F.sum("flows")).scalar()
    return per_network.where(
        F.col("response_network_id").isNotNull() & (F.col("flows") >= F.lit(support) * total)
    ).select("response_network_id", F.col("flows").cast("double").alias("flows"), (F.col("flows") / total).alias("share"))

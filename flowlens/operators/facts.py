"""Splitting cleaned lake rows into the warehouse's three fact tables.

``packets`` holds one row per flow with both endpoints reduced to network
ids; ``originate_packets`` and ``response_packets`` hold the two endpoints.
All three are narrow projections of the same lake rows, so a day loads
with one scan and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens import schemas
from flowlens.functions import host_network_id


def lake_day(year: Column | str = "year", month: Column | str = "month", day: Column | str = "day") -> Column:
    """The lake row's day as a date, from its partition columns."""
    return F.make_date(year, month, day)


def stamp_insert_date(lake: DataFrame, day=None) -> DataFrame:
    """Add ``insert_date``: the given day, or each row's own lake day."""
    value = F.lit(day).cast("date") if day is not None else lake_day()
    return lake.withColumn("insert_date", value)


def packets(lake: DataFrame) -> DataFrame:
    """The 14-column flow fact from lake rows carrying ``insert_date``."""
    return lake.select(
        "timestamp",
        "uid",
        host_network_id("originate_host").alias("originate_network_id"),
        host_network_id("response_host").alias("response_network_id"),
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
    )


def _endpoint(side: str) -> list[Column]:
    local = "local_originate" if side == "originate" else "local_response"
    return [
        F.col("uid"),
        F.col(f"{side}_host").alias("host"),
        F.col(f"{side}_port").alias("port"),
        F.col(f"{side}_bytes").alias("bytes"),
        F.col(local).alias("local"),
        F.col(f"{side}_packets").alias("packets"),
        F.col(f"{side}_ip_bytes").alias("ip_bytes"),
        F.col("insert_date"),
    ]


def originate_packets(lake: DataFrame) -> DataFrame:
    """The originator side of each flow: uid, host, port, bytes, local, packets, ip_bytes, insert_date."""
    return lake.select(*_endpoint("originate"))


def response_packets(lake: DataFrame) -> DataFrame:
    """The responder side of each flow, with the same eight columns."""
    return lake.select(*_endpoint("response"))


def endpoint_facts(lake: DataFrame) -> DataFrame:
    """Both endpoint rows of each flow, tagged by ``side``, in one pass over the lake."""
    def side_struct(side: str) -> Column:
        return F.struct(F.lit(side).alias("side"), *_endpoint(side))

    return lake.select(F.inline(F.array(side_struct("originate"), side_struct("response"))))


def fact_tables(lake: DataFrame) -> dict[str, DataFrame]:
    """The three facts of lake rows carrying ``insert_date``."""
    return {
        "packets": packets(lake),
        "originate_packets": originate_packets(lake),
        "response_packets": response_packets(lake),
    }


def filter_label(df: DataFrame, value: str = "Attack") -> DataFrame:
    """Rows whose ``detailed_label`` equals ``value`` exactly (case-sensitive)."""
    return df.where(F.col("detailed_label") == F.lit(value))


__all__ = [
    "endpoint_facts",
    "fact_tables",
    "filter_label",
    "lake_day",
    "originate_packets",
    "packets",
    "response_packets",
    "stamp_insert_date",
]

PACKETS_COLUMNS = schemas.PACKETS_COLUMNS

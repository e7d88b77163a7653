"""Command-and-control servers that infected devices contacted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions import epoch_timestamp, parse_bigint
from flowlens.operators.enrich import assemble_flows, attach_owner_direct, attach_places


def command_server_directory(packets: DataFrame, originate: DataFrame, response: DataFrame, located: DataFrame, asn: DataFrame) -> DataFrame:
    """One row per server: flows, callers, ports, first and last contact, countries and owners.

    Places and owners are looked up for each server's networks, not for its
    flows, so several matches never multiply what is counted. Servers without
    a place or owner stay, with empty lists.
    """
    control = packets.where(F.col("detailed_label").startswith("C&C"))
    columns = ["timestamp", "uid", "response_network_id", "insert_date"]
    flows = assemble_flows(control, originate, response, columns, ["host", "port"]).where(F.col("response_host").isNotNull())
    second = parse_bigint("timestamp")
    # Each set of distinct values is built in two steps, so that a server's flows are spread over tasks.
    counts = flows.groupBy("response_host", "uid", "insert_date").agg(F.min(second).alias("first"), F.max(second).alias("last")).groupBy("response_host").agg(
        F.count(F.lit(1)).alias("flows"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    callers = flows.select("response_host", "originate_host").distinct().groupBy("response_host").agg(F.count("originate_host").alias("originators"))
    ports = flows.groupBy("response_host").agg(F.array_sort(F.collect_set("response_port")).alias("ports"))
    networks = flows.select("response_host", "response_network_id").distinct()
    places = _texts(attach_places(networks, located, ["country_iso_code"]), "country_iso_code", "countries")
    owners = _texts(attach_owner_direct(networks, asn), "autonomous_system_organization", "owners")
    joined = counts.join(callers, "response_host").join(ports, "response_host").join(places, "response_host").join(owners, "response_host")
    return joined.select(
        "response_host",
        "flows",
        "originators",
        "ports",
        epoch_timestamp(F.col("first").cast("string")).alias("first_seen"),
        epoch_timestamp(F.col("last").cast("string")).alias("last_seen"),
        "countries",
        "owners",
    )


def _texts(rows: DataFrame, column: str, name: str) -> DataFrame:
    """Each server's distinct values of a column, in order."""
    return rows.groupBy("response_host").agg(F.array_sort(F.collect_set(column)).alias(name))

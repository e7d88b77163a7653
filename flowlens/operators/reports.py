"""Traffic and attack reports.

Country, continent and owner reports first count flows per responder
network key (a map-side partial aggregate), then join those counts to the
lookups and sum. Each flow still contributes once per matching lookup row,
exactly as if every flow row had been joined, but only one row per network
crosses the shuffle, so a hot responder network cannot skew the job.

Ties in rankings break by key in code-point order, which is how Spark
compares strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.operators.enrich import (
    add_iso3,
    assemble_flows,
    attach_owner_via_block,
    attach_places,
)
from flowlens.operators.facts import filter_label
from flowlens.operators.sizing import BROADCAST_BYTES
from flowlens.sources.tables import in_day_range

COUNTRY_KEYS = ["country_name", "country_iso_code"]
ATTACK = "Attack"


def _is_attack() -> Column:
    return F.col("detailed_label") == F.lit(ATTACK)


def per_network(packets: DataFrame, group: list[str] | None = None, **measures: Column) -> DataFrame:
    """Count flows per non-NULL ``response_network_id`` (and ``group`` columns).

    ``measures`` adds further named aggregates; ``flows`` is always the row count.
    A NULL key matches no block, so those rows are dropped before the shuffle.
    """
    keys = (group or []) + ["response_network_id"]
    aggs = [F.count(F.lit(1)).alias("flows")] + [c.alias(n) for n, c in measures.items()]
    return packets.where(F.col("response_network_id").isNotNull()).groupBy(*keys).agg(*aggs)


def _sum_by(df: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    non_null = F.lit(True)
    for k in keys:
        non_null = non_null & F.col(k).isNotNull()
    return df.where(non_null).groupBy(*keys).agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])


def sort_by_count(counts: DataFrame, keys: list[str], count_col: str = "count") -> DataFrame:
    """All groups by count descending, ties by key ascending."""
    return counts.orderBy(F.col(count_col).desc(), *[F.col(k).asc() for k in keys])


def top_k(counts: DataFrame, keys: list[str], k: int = 5, count_col: str = "count") -> DataFrame:
    """The first ``k`` groups by count descending, with a 1-based ``rank``."""
    top = sort_by_count(counts, keys, count_col).limit(k)
    order = Window.orderBy(F.col(count_col).desc(), *[F.col(k_).asc() for k_ in keys])
    return top.select(F.row_number().over(order).cast("int").alias("rank"), *keys, count_col)


def country_counts(
    packets: DataFrame,
    located: DataFrame,
    codes: DataFrame,
    start=None,
    end=None,
    label: str | None = None,
    max_bytes: int | None = BROADCAST_BYTES,
) -> DataFrame:
    """Flows per responder country (optionally only one detailed label), with ``iso3``.

    Rows whose country name or code is NULL are dropped; sorted by count
    descending, then name and code.
    """
    flows = in_day_range(packets, start, end)
    if label is not None:
        flows = filter_label(flows, label)
    return countries_from_network_counts(per_network(flows), located, codes, max_bytes=max_bytes)


def countries_from_network_counts(
    counts: DataFrame, located: DataFrame, codes: DataFrame, measure: str = "flows", max_bytes: int | None = BROADCAST_BYTES
) -> DataFrame:
    """Country report from flows already counted per ``response_network_id`` (column ``measure``)."""
    per_key = counts.select("response_network_id", F.col(measure).alias("flows"))
    located_counts = attach_places(per_key, located, COUNTRY_KEYS, max_bytes)
    summed = _sum_by(located_counts, COUNTRY_KEYS, ["flows"]).withColumnRenamed("flows", "count")
    result = add_iso3(summed, codes, max_bytes).select(*COUNTRY_KEYS, "count", "iso3")
    return sort_by_count(result, COUNTRY_KEYS)


def flows_by_country(packets, located, codes, start=None, end=None, max_bytes=BROADCAST_BYTES) -> DataFrame:
    """All flows per responder country, every label counted."""
    return country_counts(packets, located, codes, start, end, None, max_bytes)


def attacks_by_country(packets, located, codes, start=None, end=None, max_bytes=BROADCAST_BYTES) -> DataFrame:
    """Flows labelled exactly ``Attack`` per responder country, with ``iso3`` for a world map."""
    return country_counts(packets, located, codes, start, end, ATTACK, max_bytes)


def attacks_by_country_daily(packets, located, start=None, end=None, max_bytes=BROADCAST_BYTES) -> DataFrame:
    """Attack flows per load day and responder country."""
    flows = filter_label(in_day_range(packets, start, end), ATTACK)
    located_counts = attach_places(per_network(flows, ["insert_date"]), located, COUNTRY_KEYS, max_bytes)
    return (
        _sum_by(located_counts, ["insert_date"] + COUNTRY_KEYS, ["flows"])
        .withColumnRenamed("flows", "count")
        .orderBy("insert_date", F.col("count").desc(), *COUNTRY_KEYS)
    )


def attack_rate_by_country(packets, located, start=None, end=None, max_bytes=BROADCAST_BYTES) -> DataFrame:
    """Per responder country: located flows, Attack flows and the Attack share."""
    flows = in_day_range(packets, start, end)
    counts = per_network(flows, attack_flows=F.count_if(_is_attack()))
    summed = _sum_by(attach_places(counts, located, COUNTRY_KEYS, max_bytes), COUNTRY_KEYS, ["flows", "attack_flows"])
    return summed.withColumn("attack_share", F.col("attack_flows") / F.col("flows")).orderBy(
        F.col("attack_share").desc(), *COUNTRY_KEYS
    )


def traffic_by_continent(packets, located, start=None, end=None, max_bytes=BROADCAST_BYTES) -> DataFrame:
    """Flows, malicious flows and Attack flows per responder continent."""
    flows = in_day_range(packets, start, end)
    counts = per_network(
        flows, malicious=F.count_if(F.col("label") == "Malicious"), attacks=F.count_if(_is_attack())
    )
    keys = ["continent_code", "continent_name"]
    located_counts = attach_places(counts, located, keys, max_bytes)
    return _sum_by(located_counts, keys, ["flows", "malicious", "attacks"]).orderBy(F.col("flows").desc(), *keys)


def owner_attack_counts(
    packets: DataFrame,
    located: DataFrame,
    asn: DataFrame,
    keys: list[str],
    start=None,
    end=None,
    max_bytes: int | None = BROADCAST_BYTES,
) -> DataFrame:
    """Attack flows summed by ``keys`` over owners found through the matched block."""
    flows = filter_label(in_day_range(packets, start, end), ATTACK)
    return owners_from_network_counts(per_network(flows), located, asn, keys, max_bytes=max_bytes)


def owners_from_network_counts(
    counts: DataFrame,
    located: DataFrame,
    asn: DataFrame,
    keys: list[str],
    measure: str = "flows",
    max_bytes: int | None = BROADCAST_BYTES,
) -> DataFrame:
    """Counts per ``response_network_id`` summed by ``keys`` over owners found through the matched block."""
    per_key = counts.select("response_network_id", F.col(measure).alias("flows"))
    geo = attach_places(per_key, located, ["city_network"] + COUNTRY_KEYS, max_bytes, keep_block_key=True)
    owned = attach_owner_via_block(geo, asn, max_bytes)
    return _sum_by(owned, keys, ["flows"]).withColumnRenamed("flows", "count")


def attacks_by_organization(packets, located, asn, start=None, end=None, max_bytes=BROADCAST_BYTES) -> DataFrame:
    """Attack flows per owner name (numbers sharing a name merge), via the matched block."""
    keys = ["autonomous_system_organization"]
    return sort_by_count(owner_attack_counts(packets, located, asn, keys, start, end, max_bytes), keys)


def top_attack_organizations(packets, located, asn, start=None, end=None, k=5, max_bytes=BROADCAST_BYTES) -> DataFrame:
    """The ``k`` owners receiving the most Attack flows."""
    keys = ["autonomous_system_organization"]
    return top_k(owner_attack_counts(packets, located, asn, keys, start, end, max_bytes), keys, k)


def attacks_by_country_and_organization(
    packets, located, asn, start=None, end=None, max_bytes=BROADCAST_BYTES
) -> DataFrame:
    """Attack flows per responder country and owner name."""
    keys = ["country_iso_code", "country_name", "autonomous_system_organization"]
    return sort_by_count(owner_attack_counts(packets, located, asn, keys, start, end, max_bytes), keys)


def flows_by_label(packets: DataFrame, start=None, end=None) -> DataFrame:
    """Flows per non-NULL detailed label; ``-`` (benign) is a label like any other."""
    flows = in_day_range(packets, start, end).where(F.col("detailed_label").isNotNull())
    counts = flows.groupBy("detailed_label").agg(F.count(F.lit(1)).alias("count"))
    return sort_by_count(counts, ["detailed_label"])


def top_labels(packets: DataFrame, start=None, end=None, k: int = 5) -> DataFrame:
    """The ``k`` most frequent detailed labels."""
    return top_k(flows_by_label(packets, start, end), ["detailed_label"], k)


def daily_label_trend(packets: DataFrame, start=None, end=None) -> DataFrame:
    """Flows per load day and detailed label, and each label's share of the day."""
    flows = in_day_range(packets, start, end).where(F.col("detailed_label").isNotNull())
    counts = flows.groupBy("insert_date", "detailed_label").agg(F.count(F.lit(1)).alias("flows"))
    day = Window.partitionBy("insert_date")
    return counts.withColumn("share", F.col("flows") / F.sum("flows").over(day)).orderBy(
        "insert_date", F.col("flows").desc(), "detailed_label"
    )


def protocol_service_mix(packets: DataFrame) -> DataFrame:
    """Flows and active days per protocol, service and label (NULL is its own group)."""
    return packets.groupBy("protocol", "service", "label").agg(
        F.count(F.lit(1)).alias("flows"), F.count_distinct("insert_date").alias("days")
    )


def bytes_by_label(packets: DataFrame, originate: DataFrame, response: DataFrame) -> DataFrame:
    """Traffic volume and mean duration per detailed label over assembled flows."""
    flows = assemble_flows(
        packets.where(F.col("detailed_label").isNotNull()),
        originate,
        response,
        packet_columns=["uid", "insert_date", "detailed_label", "duration"],
        endpoint_fields=["ip_bytes"],
    )
    duration = F.when(F.col("duration").rlike(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"), F.col("duration").try_cast("double"))
    return flows.groupBy("detailed_label").agg(
        F.count(F.lit(1)).alias("flows"),
        F.coalesce(F.sum("originate_ip_bytes"), F.lit(0)).cast("bigint").alias("originate_ip_bytes"),
        F.coalesce(F.sum("response_ip_bytes"), F.lit(0)).cast("bigint").alias("response_ip_bytes"),
        F.avg(duration).alias("mean_duration"),
    )


def top_attacked_hosts(packets: DataFrame, originate: DataFrame, response: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` responder hosts receiving the most Attack flows, with distinct originators and ports."""
    flows = assemble_flows(
        filter_label(packets, ATTACK),
        originate,
        response,
        packet_columns=["uid", "insert_date"],
        endpoint_fields=["host", "port"],
    ).where(F.col("response_host").isNotNull())
    counts = flows.groupBy("response_host").agg(
        F.count(F.lit(1)).alias("attack_flows"),
        F.count_distinct("originate_host").alias("originators"),
        F.count_distinct("response_port").alias("ports"),
    )
    top = counts.orderBy(F.col("attack_flows").desc(), "response_host").limit(k)
    order = Window.orderBy(F.col("attack_flows").desc(), "response_host")
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "response_host", "attack_flows", "originators", "ports"
    )


def originator_activity(packets: DataFrame, originate: DataFrame, response: DataFrame) -> DataFrame:
    """Per originating host and day: flows, distinct responders and ports, malicious share."""
    flows = assemble_flows(
        packets, originate, response, packet_columns=["uid", "insert_date", "label"], endpoint_fields=["host", "port"]
    ).where(F.col("originate_host").isNotNull())
    counts = flows.groupBy("originate_host", "insert_date").agg(
        F.count(F.lit(1)).alias("flows"),
        F.count_distinct("response_host").alias("responders"),
        F.count_distinct("response_port").alias("ports"),
        F.count_if(F.col("label") == "Malicious").alias("malicious"),
    )
    return counts.withColumn("malicious_share", F.col("malicious") / F.col("flows"))


def unresolved_responders(packets: DataFrame, blocks: DataFrame, asn: DataFrame) -> DataFrame:
    """Responder networks with traffic but no city block, ranked by flows, with owner presence."""
    counts = per_network(packets, attack_flows=F.count_if(_is_attack()))
    block_keys = blocks.select(F.col("network_id").alias("response_network_id")).where(
        F.col("response_network_id").isNotNull()
    )
    owner_keys = (
        asn.select(F.col("network_id").alias("response_network_id"))
        .where(F.col("response_network_id").isNotNull())
        .distinct()
        .withColumn("has_owner", F.lit(True))
    )
    missing = counts.join(block_keys, "response_network_id", "left_anti")
    return (
        missing.join(owner_keys, "response_network_id", "left")
        .select(
            "response_network_id", "flows", "attack_flows", F.coalesce("has_owner", F.lit(False)).alias("has_owner")
        )
        .orderBy(F.col("flows").desc(), "response_network_id")
    )


def preview_flows(packets: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` flows in a fixed total order, with a 1-based ``position``."""
    first = ["insert_date", "uid", "timestamp"]
    order = [F.col(c).asc_nulls_first() for c in first + [c for c in packets.columns if c not in first]]
    top = packets.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), *packets.columns)


__all__ = [
    "attack_rate_by_country",
    "attacks_by_country",
    "attacks_by_country_and_organization",
    "attacks_by_country_daily",
    "attacks_by_organization",
    "bytes_by_label",
    "country_counts",
    "daily_label_trend",
    "flows_by_country",
    "flows_by_label",
    "originator_activity",
    "per_network",
    "preview_flows",
    "protocol_service_mix",
    "sort_by_count",
    "top_attack_organizations",
    "top_attacked_hosts",
    "top_k",
    "top_labels",
    "traffic_by_continent",
    "unresolved_responders",
]


def weekly_attack_trend_by_country(packets: DataFrame, located: DataFrame, start=None, end=None, max_bytes=BROADCAST_BYTES) -> DataFrame:
    """Attack flows per week (starting Monday) and responder country, to follow campaigns."""
    flows = filter_label(in_day_range(packets, start, end), ATTACK).withColumn(
        "week_start", F.date_trunc("week", F.col("insert_date")).cast("date")
    )
    located_counts = attach_places(per_network(flows, ["week_start"]), located, COUNTRY_KEYS, max_bytes)
    return (
        _sum_by(located_counts, ["week_start"] + COUNTRY_KEYS, ["flows"])
        .withColumnRenamed("flows", "count")
        .orderBy("week_start", F.col("count").desc(), *COUNTRY_KEYS)
    )


def new_responder_networks_by_day(packets: DataFrame) -> DataFrame:
    """Per load day, responder networks first seen that day, with their flows and Attack flows that day.

    A network's daily counts are aggregated first; its first day and that
    day's counts come from one more aggregation per network, so no join is
    needed and no network's rows gather in one task.
    """
    daily = per_network(packets, ["insert_date"], attack_flows=F.count_if(_is_attack()))
    first = daily.groupBy("response_network_id").agg(
        F.min_by(F.struct("insert_date", "flows", "attack_flows"), F.col("insert_date")).alias("f")
    )
    return (
        first.groupBy(F.col("f.insert_date").alias("insert_date"))
        .agg(
            F.count(F.lit(1)).alias("new_networks"),
            F.sum("f.flows").cast("bigint").alias("new_network_flows"),
            F.sum("f.attack_flows").cast("bigint").alias("new_network_attack_flows"),
        )
        .orderBy("insert_date")
    )


def attacked_services(packets: DataFrame, originate: DataFrame, response: DataFrame) -> DataFrame:
    """Attack flows per responder port, protocol and service, with distinct target hosts.

    Shows which services attacks aim at. Only Attack flows enter the
    endpoint join, and the label filter reaches the flow scan.
    """
    flows = assemble_flows(
        filter_label(packets, ATTACK),
        originate,
        response,
        packet_columns=["uid", "insert_date", "protocol", "service"],
        endpoint_fields=["host", "port"],
    )
    return (
        flows.groupBy("response_port", "protocol", "service")
        .agg(F.count(F.lit(1)).alias("attack_flows"), F.count_distinct("response_host").alias("targets"))
        .orderBy(F.col("attack_flows").desc(), "response_port", "protocol", "service")
    )

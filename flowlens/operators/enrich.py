"""Joining flows to their endpoints and to the IP lookup tables.

Flows are located by **three-octet equality**: a flow's
``response_network_id`` (first three octets of the responder) is compared
with a block's ``network_id`` (first three octets of a block that starts at
``.0``). This is the lookup rule the reports are defined on; true
address-in-block containment is offered separately for comparison.

Lookup sides are broadcast only after their size is checked
(:func:`broadcast_if_small`); fact-to-fact joins shuffle on
``(uid, insert_date)``, because a uid is unique only within a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions import cidr_prefix_length, host_network_id, ipv4_to_long, mask_ipv4
from flowlens.operators.sizing import BROADCAST_BYTES, broadcast_if_small

PLACE_COLUMNS = [
    "locale_code",
    "continent_code",
    "continent_name",
    "country_iso_code",
    "country_name",
    "subdivision_1_iso_code",
    "subdivision_1_name",
    "subdivision_2_iso_code",
    "subdivision_2_name",
    "city_name",
    "metro_code",
    "time_zone",
    "is_in_european_union",
]

BLOCK_COLUMNS = [
    "network",
    "network_id",
    "geoname_id",
    "registered_country_geoname_id",
    "represented_country_geoname_id",
    "is_anonymous_proxy",
    "is_satellite_provider",
    "postal_code",
    "latitude",
    "longitude",
    "accuracy_radius",
]

GEO_COLUMNS = [
    "city_network",
    "geoname_id",
    "continent_code",
    "country_iso_code",
    "country_name",
    "city_name",
    "latitude",
    "longitude",
]


def locate_blocks(blocks: DataFrame, locations: DataFrame, max_bytes: int | None = BROADCAST_BYTES) -> DataFrame:
    """Each keyed block with its place; blocks without a place keep NULL place columns.

    ``blocks`` carries ``network_id`` (see ``read_city_blocks``). A repeated
    place id yields one row per matching place.
    """
    places = broadcast_if_small(locations.select("geoname_id", *PLACE_COLUMNS).withColumnRenamed("geoname_id", "place_id"), max_bytes)
    joined = blocks.join(places, blocks["geoname_id"] == places["place_id"], "left")
    return joined.select(*BLOCK_COLUMNS, *PLACE_COLUMNS)


def _located_side(located: DataFrame, columns: list[str], max_bytes: int | None) -> DataFrame:
    """The keyed part of the located blocks, renamed for joining to flows."""
    side = located.where(F.col("network_id").isNotNull()).select(
        F.col("network_id").alias("city_network_id"),
        F.col("network").alias("city_network"),
        *[c for c in columns if c != "city_network"],
    )
    return broadcast_if_small(side, max_bytes)


def attach_places(
    flows: DataFrame,
    located: DataFrame,
    columns: list[str] = GEO_COLUMNS,
    max_bytes: int | None = BROADCAST_BYTES,
    keep_block_key: bool = False,
) -> DataFrame:
    """Left-join located blocks to any frame with ``response_network_id``.

    One row per matching located row; unmatched rows (and NULL keys) appear
    once with NULL block and place columns. Works on flow rows and equally on
    flows pre-aggregated per network, which is how the reports use it.
    """
    side = _located_side(located, columns, max_bytes)
    joined = flows.join(side, flows["response_network_id"] == side["city_network_id"], "left")
    extra = ["city_network_id"] if keep_block_key else []
    return joined.select(*flows.columns, *columns, *extra)


def enrich_geo(packets: DataFrame, located: DataFrame, max_bytes: int | None = BROADCAST_BYTES) -> DataFrame:
    """Every flow with its responder's block and place (three-octet rule), unmatched kept."""
    flows = packets.select(
        "timestamp", "uid", "response_network_id", "protocol", "label", "detailed_label", "insert_date"
    )
    return attach_places(flows, located, GEO_COLUMNS, max_bytes)


def _asn_side(asn: DataFrame, max_bytes: int | None) -> DataFrame:
    side = asn.where(F.col("network_id").isNotNull()).select(
        F.col("network_id").alias("asn_network_id"),
        F.col("network").alias("asn_network"),
        "autonomous_system_number",
        "autonomous_system_organization",
    )
    return broadcast_if_small(side, max_bytes)


ASN_COLUMNS = ["asn_network", "autonomous_system_number", "autonomous_system_organization"]


def attach_owner_via_block(
    geo_rows: DataFrame, asn: DataFrame, max_bytes: int | None = BROADCAST_BYTES
) -> DataFrame:
    """Add the owner through the matched block's key (``city_network_id``).

    Rows without a block get NULL owner columns, even if an owner exists for
    the flow's own key; NULL never matches NULL.
    """
    side = _asn_side(asn, max_bytes)
    joined = geo_rows.join(side, geo_rows["city_network_id"] == side["asn_network_id"], "left")
    return joined.select(*[c for c in geo_rows.columns if c != "city_network_id"], *ASN_COLUMNS)


def enrich_asn(
    packets: DataFrame, located: DataFrame, asn: DataFrame, max_bytes: int | None = BROADCAST_BYTES
) -> DataFrame:
    """Geo-enriched flows with the owner found through the matched city block."""
    flows = packets.select("uid", "response_network_id", "label", "detailed_label", "insert_date")
    geo = attach_places(
        flows, located, ["city_network", "country_iso_code", "country_name"], max_bytes, keep_block_key=True
    )
    return attach_owner_via_block(geo, asn, max_bytes)


def attach_owner_direct(flows: DataFrame, asn: DataFrame, max_bytes: int | None = BROADCAST_BYTES) -> DataFrame:
    """Left-join owners on the flow's own ``response_network_id``."""
    side = _asn_side(asn, max_bytes)
    joined = flows.join(side, flows["response_network_id"] == side["asn_network_id"], "left")
    return joined.select(*flows.columns, *ASN_COLUMNS)


def enrich_asn_direct(packets: DataFrame, asn: DataFrame, max_bytes: int | None = BROADCAST_BYTES) -> DataFrame:
    """Every flow with the owner of its own responder network key."""
    flows = packets.select("uid", "response_network_id", "label", "detailed_label", "insert_date")
    return attach_owner_direct(flows, asn, max_bytes)


ENDPOINT_FIELDS = ["host", "port", "bytes", "local", "packets", "ip_bytes"]


def _prefixed(endpoints: DataFrame, prefix: str, fields: list[str]) -> DataFrame:
    return endpoints.select("uid", "insert_date", *[F.col(c).alias(f"{prefix}_{c}") for c in fields])


def assemble_flows(
    packets: DataFrame,
    originate: DataFrame,
    response: DataFrame,
    packet_columns: list[str] | None = None,
    endpoint_fields: list[str] = ENDPOINT_FIELDS,
) -> DataFrame:
    """Inner-join the flow fact with both endpoint facts on ``(uid, insert_date)``.

    Repeated rows multiply; a flow missing from either endpoint table is
    absent. Both joins use the same keys, so the second reuses the first's
    partitioning and each table is shuffled once.
    """
    cols = packet_columns or packets.columns
    left = packets.select(*cols)
    o = _prefixed(originate, "originate", endpoint_fields)
    r = _prefixed(response, "response", endpoint_fields)
    joined = left.join(o, ["uid", "insert_date"], "inner").join(r, ["uid", "insert_date"], "inner")
    ordered = cols + [f"originate_{c}" for c in endpoint_fields] + [f"response_{c}" for c in endpoint_fields]
    return joined.select(*ordered)


def fully_resolved_flows(
    packets: DataFrame,
    originate: DataFrame,
    response: DataFrame,
    blocks: DataFrame,
    locations: DataFrame,
    asn: DataFrame,
    max_bytes: int | None = BROADCAST_BYTES,
) -> DataFrame:
    """Flows that resolve through all six tables; one row per combination."""
    flows = packets.select("uid", "insert_date", "response_network_id", "detailed_label").where(
        F.col("response_network_id").isNotNull()
    )
    o = originate.select("uid", "insert_date")
    r = response.select("uid", "insert_date", F.col("host").alias("response_host"))
    blk = broadcast_if_small(
        blocks.where(F.col("network_id").isNotNull()).select(
            F.col("network_id").alias("block_key"), F.col("network").alias("city_network"), "geoname_id"
        ),
        max_bytes,
    )
    places = broadcast_if_small(
        locations.select(F.col("geoname_id").alias("place_id"), "country_iso_code"), max_bytes
    )
    owners = _asn_side(asn, max_bytes)
    joined = (
        flows.join(blk, flows["response_network_id"] == blk["block_key"], "inner")
        .join(places, F.col("geoname_id") == F.col("place_id"), "inner")
        .join(owners, F.col("response_network_id") == F.col("asn_network_id"), "inner")
        .join(o, ["uid", "insert_date"], "inner")
        .join(r, ["uid", "insert_date"], "inner")
    )
    return joined.select(
        "uid",
        "insert_date",
        "response_host",
        "detailed_label",
        "city_network",
        "geoname_id",
        "country_iso_code",
        "asn_network",
        "autonomous_system_number",
    )


def add_iso3(counts: DataFrame, codes: DataFrame, max_bytes: int | None = BROADCAST_BYTES) -> DataFrame:
    """Add ``iso3`` where ``iso2`` equals ``country_iso_code`` exactly, else NULL."""
    side = broadcast_if_small(codes.select("iso2", "iso3"), max_bytes)
    return counts.join(side, counts["country_iso_code"] == side["iso2"], "left").drop("iso2")


# --- containment ---------------------------------------------------------


def keyed_blocks_by_prefix(blocks: DataFrame) -> DataFrame:
    """IPv4 blocks as ``(prefix_length, start)`` with the block's columns."""
    address = ipv4_to_long(F.substring_index("network", "/", 1))
    plen = cidr_prefix_length("network")
    return (
        blocks.withColumn("prefix_length", plen)
        .withColumn("block_start", mask_ipv4(address, plen))
        .where(F.col("block_start").isNotNull() & F.col("prefix_length").between(0, 32))
    )


def containing_blocks(
    hosts: DataFrame, blocks: DataFrame, max_bytes: int | None = BROADCAST_BYTES
) -> DataFrame:
    """For each distinct ``host``, the containing block(s) of greatest prefix length.

    Each host is masked once per prefix length present among the blocks and
    equi-joined on ``(prefix_length, start)``; no range or nested-loop join
    is needed. Returns ``host, city_network, prefix_length, geoname_id``.
    """
    keyed = keyed_blocks_by_prefix(blocks).select(
        "prefix_length", "block_start", F.col("network").alias("city_network"), "geoname_id"
    )
    # A block's prefix length is one of at most 33 values (0-32); the few
    # lengths present are read once and each host is masked by each of them.
    lengths = sorted(r[0] for r in keyed.select("prefix_length").distinct().collect())
    ip = hosts.select("host").distinct().withColumn("ip", ipv4_to_long("host")).where(F.col("ip").isNotNull())
    candidates = ip.select(
        "host", "ip", F.explode(F.array(*[F.lit(n) for n in lengths]).cast("array<int>")).alias("prefix_length")
    ).withColumn("block_start", mask_ipv4(F.col("ip"), F.col("prefix_length")))
    matches = candidates.join(broadcast_if_small(keyed, max_bytes), ["prefix_length", "block_start"], "inner")
    best = Window.partitionBy("host")
    return (
        matches.withColumn("_longest", F.max("prefix_length").over(best))
        .where(F.col("prefix_length") == F.col("_longest"))
        .select("host", "city_network", "prefix_length", "geoname_id")
    )


def enrich_geo_by_containment(
    response: DataFrame, blocks: DataFrame, locations: DataFrame, max_bytes: int | None = BROADCAST_BYTES
) -> DataFrame:
    """Responder rows located by true containment, longest prefix wins."""
    rows = response.select("uid", "insert_date", "host")
    best = containing_blocks(rows, blocks, max_bytes)
    places = broadcast_if_small(
        locations.select(F.col("geoname_id").alias("place_id"), "country_iso_code", "country_name"), max_bytes
    )
    located = best.join(places, best["geoname_id"] == places["place_id"], "left").drop("place_id")
    # One row per matched host, derived at run time: adaptive execution sees
    # its real size after it is computed and broadcasts it when small, or
    # keeps a shuffle join and splits a hot responder's partition. A row
    # count here would compute the whole mapping twice.
    joined = rows.join(located, "host", "left")
    return joined.select(
        "uid", "insert_date", "host", "city_network", "prefix_length", "geoname_id", "country_iso_code", "country_name"
    )


def containment_vs_prefix_gap(
    response: DataFrame, blocks: DataFrame, max_bytes: int | None = BROADCAST_BYTES
) -> DataFrame:
    """Responder rows located by the three-octet rule, by containment, both or neither.

    Rows are counted per host first, so the rules are evaluated once per
    distinct host and the result is summed from the per-host counts.
    """
    per_host = response.groupBy("host").agg(F.count(F.lit(1)).alias("n"))
    keys = broadcast_if_small(
        blocks.select(F.col("network_id").alias("key")).where(F.col("key").isNotNull()).distinct(), max_bytes
    )
    contained = containing_blocks(per_host, blocks, max_bytes).select("host").distinct().withColumn("_in", F.lit(True))
    flagged = (
        per_host.withColumn("_key", host_network_id("host"))
        .join(keys, F.col("_key") == F.col("key"), "left")
        .join(contained, "host", "left")
    )
    return flagged.groupBy(
        F.col("key").isNotNull().alias("by_prefix"), F.coalesce(F.col("_in"), F.lit(False)).alias("by_containment")
    ).agg(F.sum("n").alias("rows"))

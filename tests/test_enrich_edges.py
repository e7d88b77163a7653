"""Lookup rules on hand-made blocks, places and flows."""

from __future__ import annotations

from pyspark.sql import functions as F

from flowlens.operators import enrich, reports
from flowlens.sources import lookups

FLOW = "timestamp string, uid string, originate_network_id string, response_network_id string, protocol string, service string, duration string, connection_state string, missed_bytes bigint, history string, tunnel_parents string, label string, detailed_label string, insert_date date"
BLOCK = "network string, geoname_id bigint, registered_country_geoname_id bigint, represented_country_geoname_id bigint, is_anonymous_proxy int, is_satellite_provider int, postal_code string, latitude double, longitude double, accuracy_radius int"
PLACE = "geoname_id bigint, locale_code string, continent_code string, continent_name string, country_iso_code string, country_name string, subdivision_1_iso_code string, subdivision_1_name string, subdivision_2_iso_code string, subdivision_2_name string, city_name string, metro_code string, time_zone string, is_in_european_union int"


# Flows, blocks, places and owners here are made up for the test.
def flows(spark, rows):
    import datetime as dt

    data = [
        ("1770000000", uid, "192.168.0", key, "tcp", "-", "1.0", "S0", 0, "S", "-", "Malicious", label, dt.date(2026, 2, 2))
        for uid, key, label in rows
    ]
    return spark.createDataFrame(data, FLOW)


def blocks(spark, rows):
    return lookups.read_city_blocks(
        spark.createDataFrame([(net, gid, None, None, 0, 0, None, 1.0, 2.0, 10) for net, gid in rows], BLOCK)
    )


def places(spark, rows):
    return spark.createDataFrame(
        [(gid, "en", "EU", "Europe", code, name, None, None, None, None, None, None, "UTC", 0) for gid, code, name in rows],
        PLACE,
    )


def asn(spark, rows):
    return lookups.read_asn(spark.createDataFrame(rows, "network string, autonomous_system_number bigint, autonomous_system_organization string"))


def test_wide_block_matches_only_its_first_24(spark):
    located = enrich.locate_blocks(blocks(spark, [("10.0.2.0/23", 1)]), places(spark, [(1, "DE", "Germany")]))
    geo = enrich.enrich_geo(flows(spark, [("a", "10.0.2", "Attack"), ("b", "10.0.3", "Attack")]), located)
    got = {r["uid"]: r["country_iso_code"] for r in geo.collect()}
    assert got == {"a": "DE", "b": None}


def test_owner_only_through_a_matched_block(spark):
    located = enrich.locate_blocks(blocks(spark, [("10.0.2.0/24", 1)]), places(spark, [(1, "DE", "Germany")]))
    owners = asn(spark, [("10.0.2.0/24", 1, "Org A"), ("10.0.9.0/24", 2, "Org B"), ("10.0.9.128/25", 3, "Org C")])
    f = flows(spark, [("a", "10.0.2", "Attack"), ("b", "10.0.9", "Attack"), ("c", None, "Attack")])
    chained = {r["uid"]: r["autonomous_system_organization"] for r in enrich.enrich_asn(f, located, owners).collect()}
    direct = {r["uid"]: r["autonomous_system_organization"] for r in enrich.enrich_asn_direct(f, owners).collect()}
    assert chained == {"a": "Org A", "b": None, "c": None}
    assert direct == {"a": "Org A", "b": "Org B", "c": None}


def test_repeated_place_ids_multiply_and_null_countries_drop(spark):
    located = enrich.locate_blocks(
        blocks(spark, [("10.0.1.0/24", 1), ("10.0.2.0/24", 2), ("10.0.3.0/24", 3)]),
        places(spark, [(1, "DE", "Germany"), (1, "DE", "Germany"), (2, None, None), (3, "ZZ", "Nowhere")]),
    )
    codes = spark.createDataFrame([("DE", "DEU")], "iso2 string, iso3 string")
    f = flows(spark, [("a", "10.0.1", "Attack"), ("b", "10.0.2", "Attack"), ("c", "10.0.3", "Attack"), ("d", "10.0.3", "attack")])
    got = [tuple(r) for r in reports.attacks_by_country(f, located, codes).collect()]
    assert got == [("Germany", "DE", 2, "DEU"), ("Nowhere", "ZZ", 1, None)]


def test_top_labels_break_ties_by_name_and_keep_dash(spark):
    f = flows(spark, [(f"u{i}", "10.0.0", label) for i, label in enumerate(["Z", "Y", "-", "C&C", "Attack", "B"])])
    got = [(r["rank"], r["detailed_label"]) for r in reports.top_labels(f).collect()]
    assert got == [(1, "-"), (2, "Attack"), (3, "B"), (4, "C&C"), (5, "Y")]


def test_containment_prefers_the_longest_prefix(spark):
    import datetime as dt

    b = spark.createDataFrame(
        [(n, g, None, None, 0, 0, None, None, None, 10) for n, g in [("10.0.0.0/16", 1), ("10.0.4.0/25", 2), ("10.0.4.128/25", 3)]],
        BLOCK,
    )
    p = places(spark, [(1, "AA", "A"), (2, "BB", "B"), (3, "CC", "C")])
    r = spark.createDataFrame(
        [(u, h, 1, "-", "-", 1, 1, dt.date(2026, 2, 2)) for u, h in [("x", "10.0.4.200"), ("y", "10.0.9.1"), ("z", "ff02::1"), ("w", "10.0.4.5")]],
        "uid string, host string, port int, bytes string, local string, packets bigint, ip_bytes bigint, insert_date date",
    )
    got = {row["uid"]: (row["city_network"], row["prefix_length"]) for row in enrich.enrich_geo_by_containment(r, b, p).collect()}
    assert got == {"x": ("10.0.4.128/25", 25), "y": ("10.0.0.0/16", 16), "z": (None, None), "w": ("10.0.4.0/25", 25)}


def test_a_uid_on_two_days_joins_per_day(spark):
    import datetime as dt

    endpoint = "uid string, host string, port int, bytes string, local string, packets bigint, ip_bytes bigint, insert_date date"
    days = [dt.date(2026, 5, 9), dt.date(2026, 10, 1)]
    p = flows(spark, [("U", "10.0.0", "Attack")]).drop("insert_date")
    p = p.withColumn("insert_date", F.explode(F.array(*[F.lit(d) for d in days])))
    o = spark.createDataFrame([("U", "192.168.0.1", 1, "-", "-", 1, 1, d) for d in days], endpoint)
    r = spark.createDataFrame([("U", "240.0.0.1", 2, "-", "-", 1, 1, d) for d in days], endpoint)
    assembled = enrich.assemble_flows(p, o, r)
    assert assembled.count() == 2
    assert len(set(assembled.columns)) == len(assembled.columns) == 26


def test_loaded_days_are_ordered_by_date_and_gaps_show(spark):
    import datetime as dt

    from flowlens.operators import quality

    def table(ds):
        return spark.createDataFrame([(d,) for d in ds], "insert_date date")

    p = table([dt.date(2026, 10, 1), dt.date(2026, 5, 9)])
    o = table([dt.date(2026, 5, 9), dt.date(2026, 10, 1)])
    r = table([dt.date(2026, 5, 9)])
    listed = {(x["table_name"], x["insert_date"]): (x["position"], x["day_label"]) for x in quality.list_loaded_days({"packets": p}).collect()}
    assert listed[("packets", dt.date(2026, 5, 9))] == (1, "2026_5_9")
    assert listed[("packets", dt.date(2026, 10, 1))] == (2, "2026_10_1")
    aligned = {x["insert_date"]: x["aligned"] for x in quality.partition_alignment(p, o, r).collect()}
    assert aligned == {dt.date(2026, 5, 9): True, dt.date(2026, 10, 1): False}

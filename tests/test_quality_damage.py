"""Each warehouse check reports damage deliberately put into otherwise clean tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from flowlens.operators import quality
from flowlens.plans.dimensions import reconcile_dimensions
from flowlens.sources import lookups
from flowlens.sources.jdbc import day_predicates
from flowlens.sources.tables import read_table


def facts(spark, small):
    return {
        "packets": read_table(spark, small, "packets"),
        "originate_packets": read_table(spark, small, "originate_packets"),
        "response_packets": read_table(spark, small, "response_packets"),
    }


def lookup_tables(spark, small):
    return (
        lookups.read_city_blocks(read_table(spark, small, "city_blocks")),
        read_table(spark, small, "city_locations"),
        lookups.read_asn(read_table(spark, small, "asn")),
    )


def test_parity_and_alignment_catch_a_missing_day(spark, small):
    t = facts(spark, small)
    first = t["packets"].agg(F.min("insert_date")).first()[0]
    damaged = t["response_packets"].where(F.col("insert_date") != first)
    parity = quality.fact_count_parity(t["packets"], t["originate_packets"], damaged).first()
    assert not parity["equal"] and parity["response_rows"] < parity["packets_rows"]
    rows = {r["insert_date"]: r for r in quality.partition_alignment(t["packets"], t["originate_packets"], damaged).collect()}
    assert not rows[first]["aligned"] and not rows[first]["in_response"] and rows[first]["in_packets"]
    review = {r["check_name"]: r for r in quality.review_warehouse_quality(
        quality.partition_alignment(t["packets"], t["originate_packets"], damaged),
        quality.fact_count_parity(t["packets"], t["originate_packets"], damaged),
        quality.join_probe(t["packets"].limit(0), t["originate_packets"], damaged, *lookup_tables(spark, small)),
    ).collect()}
    assert not review["partition_alignment"]["passed"] and review["partition_alignment"]["failures"] >= 1
    assert not review["join_probe"]["passed"] and review["join_probe"]["failures"] == 1


def test_duplicate_and_null_checks_catch_damage(spark, small):
    p = read_table(spark, small, "packets")
    row = p.where(F.col("originate_network_id").isNotNull() & F.col("response_network_id").isNotNull()).limit(1)
    damaged = p.unionByName(row).unionByName(row.withColumn("uid", F.lit(None).cast("string")))
    dups = quality.duplicate_keys({"packets": damaged})
    assert dups.where(F.col("occurrences") >= 2).count() >= 1
    nulls = {r["column_name"]: r["null_rows"] for r in quality.null_violations({"packets": damaged}).collect()}
    assert nulls["uid"] == 1
    rep = quality.duplicate_fact_rows({"packets": damaged}).collect()
    assert sum(r["extra_rows"] for r in rep) >= 1


def test_repeated_place_ids_and_orphans_are_reported(spark, small):
    places = read_table(spark, small, "city_locations")
    twice = places.unionByName(places.limit(1))
    dups = quality.duplicate_keys({"city_locations": twice}).collect()
    assert len(dups) >= 1
    blocks = lookups.read_city_blocks(read_table(spark, small, "city_blocks"))
    orphans = quality.orphan_block_places(blocks, places.limit(0))
    assert orphans.where(F.col("id_column") == "geoname_id").count() == blocks.select("network").where(
        F.col("network").isNotNull()
    ).join(blocks.where(F.col("geoname_id").isNotNull()).select("network"), "network", "left_semi").distinct().count()


def test_dimension_reconciliation_flags_a_lost_row(spark, small):
    asn = read_table(spark, small, "asn")
    report = reconcile_dimensions({"asn": asn}, {"asn": asn.limit(asn.count() - 1)}).first()
    assert not report["ok"] and report["source_rows"] == report["loaded_rows"] + 1


def test_probe_needs_every_table(spark, small):
    tables = [*facts(spark, small).values(), *lookup_tables(spark, small)]
    assert quality.join_probe(*tables).first()["ok"]
    for i, table in enumerate(tables):
        assert not quality.join_probe(*tables[:i], table.limit(0), *tables[i + 1 :]).first()["ok"]


def test_repeated_rows_are_told_from_rows_with_nulls_elsewhere(spark):
    day = dt.date(2026, 3, 1)
    rows = [("a", None, day), (None, "a", day), ("a", "a", day), ("b", None, day), ("b", None, day), ("b", None, day), ("c", "c", None), ("c", "c", None)]
    table = spark.createDataFrame(rows, "uid string, label string, insert_date date")
    found = quality.duplicate_fact_rows({"flows": table}).collect()
    assert {tuple(r) for r in found} == {("flows", day, 2, 1), ("flows", None, 1, 1)}


def test_day_predicates_split_a_range_per_day():
    got = day_predicates(dt.date(2026, 2, 27), dt.date(2026, 3, 1))
    assert got == [
        "insert_date = DATE '2026-02-27'",
        "insert_date = DATE '2026-02-28'",
        "insert_date = DATE '2026-03-01'",
    ]
    assert day_predicates(dt.date(2026, 3, 2), dt.date(2026, 3, 1)) == []

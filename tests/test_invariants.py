"""Invariants across the pipeline: nothing lost when splitting, joining or enriching."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from flowlens.operators import captures, enrich, facts
from flowlens.plans import jobs
from flowlens.plans.lake import read_lake_day
from flowlens.sources.tables import read_table


def test_split_and_reassemble_loses_no_flow(spark, small):
    lake_rows = facts.stamp_insert_date(captures.clean_flows(read_table(spark, small, "conn_lines"))).where(
        F.col("insert_date").isNotNull()
    )
    unique = lake_rows.groupBy("uid", "insert_date").count().where("count > 1").count() == 0
    assert unique
    t = facts.fact_tables(lake_rows)
    assembled = enrich.assemble_flows(t["packets"], t["originate_packets"], t["response_packets"])
    left = lake_rows.select("uid", "insert_date", "originate_host", "response_port", "response_ip_bytes", "detailed_label")
    right = assembled.select("uid", "insert_date", "originate_host", "response_port", "response_ip_bytes", "detailed_label")
    assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def test_left_enrichment_keeps_every_flow(spark, small):
    packets = read_table(spark, small, "packets")
    geo = jobs.enrich_geo(spark, small)
    assert geo.select("uid", "insert_date").distinct().count() == packets.select("uid", "insert_date").distinct().count()
    assert geo.count() >= packets.count()
    direct = jobs.enrich_asn_direct(spark, small)
    assert direct.count() >= packets.count()


def test_lake_day_reads_prune_partitions(spark, tmp_path):
    from flowlens.plans import lake

    df = spark.createDataFrame([], lake.LAKE_SCHEMA)
    lake.write_lake(df.unionByName(df), str(tmp_path / "lake"))
    rows = spark.createDataFrame(
        [tuple([None] * 23) + ("1770000000", 2026, 2, 2)], lake.LAKE_SCHEMA
    )
    lake.write_lake(rows, str(tmp_path / "lake"))
    day = read_lake_day(spark, str(tmp_path / "lake"), "2026-02-02")
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        day.explain("formatted")
    assert "PartitionFilters" in buffer.getvalue() and "year" in buffer.getvalue()
    assert day.count() == 1
    assert read_lake_day(spark, str(tmp_path / "lake"), "2026-02-03").count() == 0

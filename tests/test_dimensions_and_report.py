"""Dimension refresh from CSV files and the four-table report job."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from flowlens.operators import enrich
from flowlens.plans import dimensions, reporting
from flowlens.sources import lookups
from flowlens.sources.tables import read_table


def write_csvs(spark, folder, out):
    for name in ("asn", "city_blocks", "city_locations"):
        read_table(spark, folder, name).write.option("header", True).option("escape", '"').option(
            "emptyValue", '""'
        ).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{out}/{name}")


def test_refresh_loads_every_row_and_keeps_text_codes(spark, odd, scratch):
    write_csvs(spark, odd, scratch)
    report = {r["table_name"]: r for r in dimensions.refresh_dimensions(
        spark, f"{scratch}/asn", f"{scratch}/city_blocks", f"{scratch}/city_locations", f"{scratch}/wh"
    ).collect()}
    for name in ("asn", "city_blocks", "city_locations"):
        assert report[name]["ok"] and report[name]["source_rows"] == read_table(spark, odd, name).count()
    loaded = spark.read.parquet(f"{scratch}/wh/city_locations")
    original = read_table(spark, odd, "city_locations")
    assert sorted(map(tuple, loaded.collect()), key=repr) == sorted(map(tuple, original.collect()), key=repr)
    assert "network_id" in spark.read.parquet(f"{scratch}/wh/asn").columns


def test_refresh_fails_before_writing_when_a_file_is_missing(spark, small, scratch):
    write_csvs(spark, small, scratch)
    with pytest.raises(AnalysisException):
        dimensions.refresh_dimensions(
            spark, f"{scratch}/asn", f"{scratch}/missing", f"{scratch}/city_locations", f"{scratch}/wh"
        )
    assert not os.path.exists(f"{scratch}/wh")


def test_report_job_writes_four_tables(spark, small, scratch):
    packets = read_table(spark, small, "packets")
    located = enrich.locate_blocks(lookups.read_city_blocks(read_table(spark, small, "city_blocks")), read_table(spark, small, "city_locations"))
    asn = lookups.read_asn(read_table(spark, small, "asn"))
    codes = read_table(spark, small, "country_codes")
    out = f"{scratch}/reports"
    union = reporting.traffic_report(packets, located, asn, codes, "2026-03-01", "2026-03-31", out)
    assert sorted(os.listdir(out)) == ["attack_countries", "attack_owners", "countries", "labels"]
    counts = {r["report"]: r["n"] for r in union.groupBy("report").agg({"*": "count"}).withColumnRenamed("count(1)", "n").collect()}
    assert counts["labels"] <= 5 and counts["attack_owners"] <= 5
    in_range = packets.where("insert_date between date'2026-03-01' and date'2026-03-31'")
    assert union.where("report = 'labels' and rank = 1").first()["count"] == (
        in_range.groupBy("detailed_label").count().orderBy("count", ascending=False).first()["count"]
    )

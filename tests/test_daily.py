"""The daily job: mismatches stop it, and later runs tidy up after earlier ones."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from flowlens.plans import daily, jobs, lake
from flowlens.sources.tables import read_table


def rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_a_second_run_reports_the_same_and_leaves_nothing_staged(spark, odd, scratch):
    before = {f: os.path.getmtime(f"{odd}/{f}") for f in os.listdir(odd)}
    first = rows(jobs.warehouse_from_captures(spark, odd, home=scratch))
    assert first == rows(jobs.warehouse_from_captures(spark, odd, home=scratch))
    assert daily.open_days(spark, scratch).count() == 0
    assert daily.read_staged(spark, scratch).count() == 0
    assert sorted(os.listdir(f"{scratch}/reports")) == ["attack_countries", "attack_owners", "countries", "labels"]
    assert before == {f: os.path.getmtime(f"{odd}/{f}") for f in os.listdir(odd)}


def test_a_mismatch_stops_before_the_reports_and_a_later_process_expires(spark, small, scratch, monkeypatch):
    write = lake.write_fact_days
    monkeypatch.setattr(lake, "write_fact_days", lambda df, path: write(df.limit(5) if path.endswith("response_packets") else df, path))
    with pytest.raises(lake.LoadReconciliationError):
        jobs.warehouse_from_captures(spark, small, home=scratch)
    assert not os.path.exists(f"{scratch}/reports")
    staged = daily.open_days(spark, scratch).collect()
    assert staged and daily.read_staged(spark, scratch).count() == sum(r["staged_rows"] for r in staged)
    assert daily.expire_loaded_days(spark, scratch).count() == 0

    monkeypatch.setattr(lake, "write_fact_days", write)
    left = staged[0]["lake"]
    lake.load_days(spark, left, f"{scratch}/warehouse")
    monkeypatch.setattr(lake, "_WRITTEN_LAKES", set())  # as in a process that did not write the lake
    assert daily.expire_loaded_days(spark, scratch).count() == len(staged)
    assert daily.open_days(spark, scratch).count() == 0 and daily.read_staged(spark, scratch).count() == 0
    assert lake.read_lake(spark, left).count() > 0  # files of another process stay


def test_only_days_in_range_are_loaded(spark, small, scratch):
    day = dt.date(2026, 3, 5)
    jobs.warehouse_from_captures(spark, small, day, day, home=scratch)
    assert {r[0] for r in lake.read_fact(spark, f"{scratch}/warehouse", "packets").select("insert_date").distinct().collect()} == {day}
    assert day not in {r["day"] for r in daily.open_days(spark, scratch).collect()}
    assert spark.read.parquet(f"{scratch}/warehouse/asn").count() == read_table(spark, small, "asn").count()

"""Lakes fed batch by batch: merging their small files, and reloading the days that gained flows."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from flowlens.operators import captures
from flowlens.plans import compaction, lake, late_days
from flowlens.streaming import ingest, watermark
from tests.test_streaming import LINES, land, line

DAY = 86_400
MARCH = 1772323200  # 2026-03-01


# Log lines and landing times here are made up for the test.
def rounds() -> list[list[tuple]]:
    """Batches whose flows fall on a few days, one of them without a day."""
    found = []
    for n in range(4):
        flows = [line(MARCH + (n % 2) * DAY + i, f"U{i % 2}") for i in range(6)] + [line("x", "NODAY")]
        found.append([(f"Malware-Capture-1-1/bro/{n}.log", i, text, dt.datetime(2026, 3, 5 + n)) for i, text in enumerate(flows, 1)])
    return found


def take_in(spark, home, *batches):
    for rows in batches:
        land(spark, f"{home}/landing", rows)
        ingest.ingest_new_captures(spark, f"{home}/landing", f"{home}/lake", f"{home}/cp", max_files_per_trigger=1).awaitTermination()


def rows_of(df):
    return sorted(map(repr, map(tuple, df.collect())))


def data_files(folder) -> dict[str, float]:
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_merging_survives_a_stop_and_later_batches(spark, scratch, monkeypatch):
    first, second, third, fourth = rounds()
    take_in(spark, scratch, first, second, third)
    path = f"{scratch}/lake"
    before = rows_of(lake.read_lake(spark, path))

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(compaction, "_commit", stop)
        with pytest.raises(KeyboardInterrupt):
            compaction.compact(spark, path)
    assert rows_of(lake.read_lake(spark, path)) == before

    report = {r["day"]: r for r in compaction.compact(spark, path).collect()}
    assert {d: (r["rows_before"], r["rows_after"], r["files_after"], r["ok"]) for d, r in report.items()} == {
        1: (12, 12, 1, True), 2: (6, 6, 1, True), None: (3, 3, 1, True)
    }
    assert report[1]["files_before"] == 2 and report[None]["files_before"] == 3
    assert rows_of(lake.read_lake(spark, path)) == before

    merged = data_files(path)
    assert all(r["ok"] for r in compaction.compact(spark, path).collect())
    assert data_files(path) == merged  # nothing to merge, nothing written

    take_in(spark, scratch, fourth)
    assert merged.items() <= data_files(path).items()
    everything = captures.clean_flows(spark.createDataFrame(sum(rounds(), []), LINES))
    assert rows_of(lake.read_lake(spark, path)) == rows_of(everything)
    compaction.compact(spark, path)
    assert rows_of(lake.read_lake(spark, path)) == rows_of(everything)
    assert len([f for f in data_files(path) if "/_merged/" not in f]) == 3  # this process deletes what it wrote


def test_a_large_day_ends_in_several_files(spark, scratch):
    many = [("M/a.log", i, line(MARCH + i, f"U{i:05}"), dt.datetime(2026, 3, 5)) for i in range(4000)]
    take_in(spark, scratch, *[many[i::5] for i in range(5)])
    target = 20_000
    row = compaction.compact(spark, f"{scratch}/lake", target).first()
    size = sum(os.path.getsize(f) for f in data_files(f"{scratch}/lake") if "/_merged/" not in f)
    assert row["ok"] and row["rows_after"] == 4000 and 1 < row["files_after"] <= compaction.files_allowed(size, target)


def test_only_changed_days_are_reloaded(spark, scratch, monkeypatch):
    first, second, third, fourth = rounds()
    path, warehouse = f"{scratch}/lake", f"{scratch}/warehouse"
    take_in(spark, scratch, first, second)
    assert late_days.reload_changed_days(spark, path, warehouse).count() == 6
    untouched = {f: t for f, t in data_files(warehouse).items() if "insert_date=2026-03-02" in f}
    take_in(spark, scratch, third + first[:3])  # three lines delivered again
    compaction.compact(spark, path)

    write = lake.write_fact_days
    with monkeypatch.context() as m:  # stops after the first table
        m.setattr(lake, "write_fact_days", lambda df, to: write(df, to) if to.endswith("/packets") else 1 / 0)
        with pytest.raises(ZeroDivisionError):
            late_days.reload_changed_days(spark, path, warehouse)
    report = sorted(map(tuple, late_days.reload_changed_days(spark, path, warehouse).collect()))
    day = dt.date(2026, 3, 1)
    assert report == [(name, day, 6, 6, 12, True) for name in ("originate_packets", "packets", "response_packets")]
    assert untouched.items() <= data_files(warehouse).items()
    assert late_days.reload_changed_days(spark, path, warehouse).count() == 0

    lake.load_days(spark, path, f"{scratch}/whole")
    for name in ("packets", "originate_packets", "response_packets"):
        assert rows_of(lake.read_fact(spark, warehouse, name)) == rows_of(lake.read_fact(spark, f"{scratch}/whole", name))


def test_a_later_group_processed_first_keeps_its_late_flows(spark, scratch):
    older = [("M/1.log", 1, line(MARCH + 10 * DAY, "A"), dt.datetime(2026, 3, 12))]
    newer = [("M/2.log", 1, line(MARCH, "B"), dt.datetime(2026, 3, 12, 1)), ("M/2.log", 2, line(MARCH + 9 * DAY, "C"), dt.datetime(2026, 3, 13))]
    for rows in (newer, older):
        land(spark, f"{scratch}/landing", rows)
        watermark.stream_daily_flows_with_watermark(spark, f"{scratch}/landing", f"{scratch}/state").awaitTermination()
    got = [tuple(r) for r in watermark.daily_counts(spark, f"{scratch}/state").collect()]
    assert got == [(dt.date(2026, 3, 1), 0, 1), (dt.date(2026, 3, 10), 1, 0), (dt.date(2026, 3, 11), 1, 0)]

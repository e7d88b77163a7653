"""The lake and the daily load: round trips, reruns, reconciliation failures."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from flowlens.operators import captures
from flowlens.plans import lake
from flowlens.sources.tables import read_table


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory):
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    root = str(tmp_path_factory.mktemp("lake"))
    conn = read_table(spark, small, "conn_lines")
    return lake.clean_captures(spark, conn, f"{root}/lake"), root, conn


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_rerun_replaces_the_lake(spark, staged):
    s, root, conn = staged
    first = _rows(lake.read_lake(spark, s.path))
    lake.clean_captures(spark, conn, s.folder)
    assert _rows(lake.read_lake(spark, s.path)) == first


def test_lake_and_quarantine_come_from_one_parse(spark, staged):
    s, _, conn = staged
    kept = captures.exclude_captures(conn)
    assert _rows(lake.read_lake(spark, s.path).fillna("")) == _rows(captures.clean_flows(conn).fillna(""))
    assert _rows(lake.read_quarantine(spark, s.quarantine)) == _rows(captures.malformed_lines(kept))
    assert lake.read_quarantine(spark, s.quarantine).count() > 0


def test_load_day_replaces_only_that_day(spark, staged):
    s, root, _ = staged
    wh = f"{root}/wh-one"
    days = sorted(r[0] for r in lake.read_lake(spark, s.path).select(F.make_date("year", "month", "day")).distinct().collect() if r[0])
    d1, d2 = days[0].isoformat(), days[1].isoformat()
    one = _rows(lake.load_day(spark, s.path, wh, d1))
    lake.load_day(spark, s.path, wh, d2)
    again = _rows(lake.load_day(spark, s.path, wh, d1))
    assert one == again
    stored = lake.read_fact(spark, wh, "packets")
    assert {r[0] for r in stored.select("insert_date").distinct().collect()} == {days[0], days[1]}
    assert stored.count() == len(one) + lake.read_lake(spark, s.path).where(
        F.make_date("year", "month", "day") == F.lit(d2).cast("date")
    ).count()


def test_empty_day_writes_nothing(spark, staged):
    s, root, _ = staged
    wh = f"{root}/wh-empty"
    assert lake.load_day(spark, s.path, wh, "1999-01-01").count() == 0
    assert not os.path.exists(f"{wh}/packets")


def test_backfill_equals_daily_loads(spark, staged):
    s, root, _ = staged
    report = lake.load_days(spark, s.path, f"{root}/wh-all")
    assert report.where(~F.col("ok")).count() == 0
    assert report.count() == 3 * lake.staged_days(lake.read_lake(spark, s.path)).count()


def test_a_removed_row_fails_reconciliation_and_keeps_the_day(spark, staged, tmp_path):
    s, root, conn = staged
    private = lake.clean_captures(spark, conn, str(tmp_path / "lake"))
    rows = lake.read_lake(spark, private.path)
    from flowlens.operators import facts

    stamped = facts.stamp_insert_date(rows)
    tables = facts.fact_tables(stamped)
    victim = tables["packets"].orderBy("uid", "timestamp").first()
    tables["packets"] = tables["packets"].where(
        ~((F.col("uid") == victim["uid"]) & (F.col("insert_date") == victim["insert_date"]))
    )
    for name, df in list(tables.items()):
        df.write.parquet(str(tmp_path / name))
        tables[name] = spark.read.parquet(str(tmp_path / name))
    report = lake.expire_staged_days(spark, private, tables)
    bad = {r["day"]: r for r in report.collect()}
    assert not bad[victim["insert_date"]]["expired"]
    assert bad[victim["insert_date"]]["tables_ok"] == 2
    left = lake.read_lake(spark, private.path).select(F.make_date("year", "month", "day").alias("d")).distinct().collect()
    assert {r["d"] for r in left if r["d"]} == {victim["insert_date"]}
    with pytest.raises(lake.LoadReconciliationError):
        lake.raise_on_failures(lake.reconcile_days(lake.read_lake(spark, private.path), tables), "test")

"""Streams over small hand-made landing files, with stops and restarts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from flowlens.operators import captures, enrich
from flowlens.plans.lake import read_lake
from flowlens.sources import lookups
from flowlens.streaming import attacks, ingest, port_scan, watermark

LINES = "path string, line_no bigint, line string, landed_at timestamp"


# Log lines and landing times here are made up for the test.
def line(ts, uid, orig="192.168.0.9", resp="240.0.1.7", rport="23", state="SF", field21="-   Malicious   Attack"):
    return "\t".join(
        [f"{ts}.5", uid, orig, "1025", resp, rport, "tcp", "-", "1.0", "40", "0", state, "-", "-", "0", "S",
         "2", "120", "1", "52", field21]
    )


def land(spark, folder, rows):
    spark.createDataFrame(rows, LINES).coalesce(1).write.mode("append").parquet(folder)


def test_ingest_consumes_each_path_once_across_restarts(spark, scratch):
    t0 = dt.datetime(2026, 3, 1)
    a = [("Malware-Capture-1-1/bro/a.log", i, line(1772323200 + i, f"A{i}"), t0) for i in range(1, 4)]
    b = [("Malware-Capture-1-1/bro/b.log", 1, line(1772409600, "B1"), t0 + dt.timedelta(days=1))]
    honey = [("Honeypot-Capture-4-1/bro/c.log", 1, line(1772409600, "H1"), t0 + dt.timedelta(days=1))]

    def run():
        ingest.ingest_new_captures(spark, f"{scratch}/landing", f"{scratch}/lake", f"{scratch}/cp", f"{scratch}/q").awaitTermination()

    land(spark, f"{scratch}/landing", a)
    run()
    land(spark, f"{scratch}/landing", b + honey + a[:1])  # a.log delivered again
    run()
    run()  # nothing new
    uids = sorted(r["uid"] for r in read_lake(spark, f"{scratch}/lake").collect())
    assert uids == ["A1", "A2", "A3", "B1"]
    expected = sorted(r["uid"] for r in captures.clean_flows(spark.createDataFrame(a + b + honey, LINES)).collect())
    assert uids == expected


def test_a_path_spread_over_landed_files_is_kept_whole(spark, scratch):
    t0 = dt.datetime(2026, 3, 1)
    rows = [("Malware-Capture-1-1/bro/a.log", i, line(1772323200 + i, f"A{i}"), t0) for i in range(1, 9)]
    for i in range(0, 8, 2):
        land(spark, f"{scratch}/landing", rows[i : i + 2])
    land(spark, f"{scratch}/landing", rows[2:5])  # delivered again
    ingest.ingest_new_captures(
        spark, f"{scratch}/landing", f"{scratch}/lake", f"{scratch}/cp", max_files_per_trigger=1
    ).awaitTermination()
    assert sorted(r["uid"] for r in read_lake(spark, f"{scratch}/lake").collect()) == [f"A{i}" for i in range(1, 9)]


def test_late_flows_are_counted_not_dropped(spark, scratch):
    day = 86400
    base = 1772323200  # 2026-03-01
    first = [("Malware-Capture-1-1/bro/1.log", 1, line(base + 5 * day, "X1"), dt.datetime(2026, 3, 6))]
    # Lands later but holds a flow three days older than the first group's newest: late.
    second = [
        ("Malware-Capture-1-1/bro/2.log", 1, line(base + 2 * day, "X2"), dt.datetime(2026, 3, 7)),
        ("Malware-Capture-1-1/bro/2.log", 2, line(base + 4 * day, "X3"), dt.datetime(2026, 3, 7)),
    ]

    def run():
        watermark.stream_daily_flows_with_watermark(spark, f"{scratch}/landing", f"{scratch}/state").awaitTermination()

    land(spark, f"{scratch}/landing", first)
    run()
    land(spark, f"{scratch}/landing", second)
    run()
    got = {r["day"]: (r["flows"], r["late_flows"]) for r in watermark.daily_counts(spark, f"{scratch}/state").collect()}
    assert got == {dt.date(2026, 3, 6): (1, 0), dt.date(2026, 3, 3): (0, 1), dt.date(2026, 3, 5): (1, 0)}
    closed = {r["day"] for r in watermark.closed_days(spark, f"{scratch}/state").collect()}
    assert closed == {dt.date(2026, 3, 3)}


def test_a_group_split_over_batches_keeps_its_watermark(spark, scratch):
    day = 86400
    base = 1772323200
    g1 = [("Malware-Capture-1-1/bro/1.log", 1, line(base + 5 * day, "G1"), dt.datetime(2026, 3, 10))]
    g2 = [
        ("Malware-Capture-1-1/bro/2a.log", 1, line(base + 10 * day, "G2A"), dt.datetime(2026, 3, 11)),
        ("Malware-Capture-1-1/bro/2b.log", 1, line(base + 6 * day, "G2B"), dt.datetime(2026, 3, 11)),
    ]
    for rows in (g1, g2[:1], g2[1:]):
        land(spark, f"{scratch}/landing", rows)
    watermark.stream_daily_flows_with_watermark(
        spark, f"{scratch}/landing", f"{scratch}/state", max_files_per_trigger=1
    ).awaitTermination()
    got = {r["day"]: (r["flows"], r["late_flows"]) for r in watermark.daily_counts(spark, f"{scratch}/state").collect()}
    assert got == {dt.date(2026, 3, 6): (1, 0), dt.date(2026, 3, 11): (1, 0), dt.date(2026, 3, 7): (1, 0)}


def test_port_scan_windows_detect_a_scanner(spark, scratch):
    start = 1772323200  # a multiple of 300 seconds
    scan = [
        ("Malware-Capture-1-1/bro/s.log", i + 1, line(start + i, f"S{i}", orig="192.168.0.66", resp=f"240.0.2.{i}", state="S0"), dt.datetime(2026, 3, 2))
        for i in range(25)
    ]
    quiet = [
        ("Malware-Capture-1-1/bro/q.log", i + 1, line(start + i, f"Q{i}", orig="192.168.0.7", resp=f"240.0.3.{i}", state="SF"), dt.datetime(2026, 3, 2))
        for i in range(25)
    ]
    land(spark, f"{scratch}/landing", scan[:12] + quiet)
    port_scan.stream_port_scan_windows(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/cp").awaitTermination()
    assert port_scan.published_scans(spark, f"{scratch}/out").count() == 0
    land(spark, f"{scratch}/landing", scan[12:] + scan[:3])  # the rest, plus three repeated lines
    port_scan.stream_port_scan_windows(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/cp").awaitTermination()
    rows = port_scan.published_scans(spark, f"{scratch}/out").collect()
    assert [(r["originate_host"], r["responders"], r["ports"], r["attempts"]) for r in rows] == [("192.168.0.66", 25, 1, 25)]
    assert rows[0]["window_start"] == dt.datetime(2026, 3, 1, 0, 0)


def test_port_scan_of_a_file_that_lands_months_late(spark, scratch):
    def attempts(n, start, path, landed):
        return [(path, i + 1, line(start + i, f"S{i}", orig="192.168.0.66", resp=f"240.0.2.{i}", state="REJ"), landed) for i in range(n)]

    day = 86_400
    late = attempts(25, 1772323200, "Malware-Capture-1-1/bro/late.log", dt.datetime(2026, 9, 17))
    recent = attempts(5, 1772323200 + 200 * day, "Malware-Capture-1-1/bro/recent.log", dt.datetime(2026, 9, 17))
    for rows in (recent, late[:10], late[5:], late):
        land(spark, f"{scratch}/landing", rows)
        port_scan.stream_port_scan_windows(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/cp").awaitTermination()
    rows = port_scan.published_scans(spark, f"{scratch}/out").collect()
    assert [(r["window_start"], r["responders"], r["attempts"]) for r in rows] == [(dt.datetime(2026, 3, 1), 25, 25)]


def test_live_attack_counts_match_the_batch_report(spark, small, scratch):
    from flowlens.operators import reports
    from flowlens.sources.tables import read_table

    packets = read_table(spark, small, "packets")
    located = enrich.locate_blocks(lookups.read_city_blocks(read_table(spark, small, "city_blocks")), read_table(spark, small, "city_locations"))
    codes = read_table(spark, small, "country_codes")
    days = sorted(r[0] for r in packets.select("insert_date").distinct().collect())
    half = days[len(days) // 2]
    for part in (packets.where(F.col("insert_date") < half), packets.where(F.col("insert_date") >= half)):
        part.write.mode("append").parquet(f"{scratch}/landing")
        attacks.stream_attacks_by_country(spark, f"{scratch}/landing", located, f"{scratch}/out", f"{scratch}/cp").awaitTermination()
    live = [tuple(r) for r in attacks.published_attacks_by_country(spark, f"{scratch}/out", codes).collect()]
    batch = [tuple(r) for r in reports.attacks_by_country(packets, located, codes).collect()]
    assert live == batch

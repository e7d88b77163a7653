"""Reports on devices and servers over small rows, and searches against plain versions."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest

from flowlens.operators import devices, enrich, servers, spread
from flowlens.sources import lookups
from tests.test_streaming import LINES, line

START = 1772323200  # 2026-03-01, a multiple of ten minutes


# Log lines, hosts and contacts here are made up for the test.
def tree(spark, lines, path="Malware-Capture-1-1/bro/a.log"):
    return spark.createDataFrame([(path, n, text, dt.datetime(2026, 3, 2)) for n, text in enumerate(lines, 1)], LINES)


def at(second: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(START + second, dt.timezone.utc).replace(tzinfo=None)


def test_beaconing_intervals_over_many_ranges(spark):
    rng = random.Random(4)
    regular = [60 * n for n in range(60)]  # calls every minute, over six ranges
    busy = sorted([*(rng.randint(0, 9000) for _ in range(400)), 7, 7, 7])
    rare = list(range(9))
    together = [5] * 10
    times = {"240.0.0.1": regular, "240.0.0.2": busy, "240.0.0.3": rare, "240.0.0.4": together}
    lines = [line(START + s, "U", resp=host) for host, seconds in times.items() for s in seconds]
    rng.shuffle(lines)
    got = {r["response_host"]: r for r in devices.beaconing_connections(tree(spark, [*lines, line("x", "U", resp="240.0.0.1")])).collect()}
    assert set(got) == {"240.0.0.1", "240.0.0.2", "240.0.0.4"}
    assert (got["240.0.0.1"]["mean_interval"], got["240.0.0.1"]["deviation"], got["240.0.0.1"]["irregularity"]) == (60, 0, 0)
    assert (got["240.0.0.4"]["mean_interval"], got["240.0.0.4"]["deviation"], got["240.0.0.4"]["irregularity"]) == (0, 0, None)
    gaps = [b - a for a, b in zip(busy, busy[1:])]
    row = got["240.0.0.2"]
    assert row["flows"] == 403
    assert row["mean_interval"] == pytest.approx(statistics.fmean(gaps)) and row["deviation"] == pytest.approx(statistics.pstdev(gaps))


def test_timeline_orders_behaviours_with_ties_by_name(spark):
    def seen(second, label, orig="192.168.0.9", kind="Malicious"):
        return line(START + second, "U", orig=orig, field21=f"-   {kind}   {label}")

    lines = [seen(50, "Attack"), seen(9, "C&C"), seen(9, "Attack"), seen(9, "attack"), seen(1, "DDoS", kind="Benign"), seen(3, "DDoS", orig="10.0.0.1")]
    got = [tuple(r)[1:] for r in devices.device_infection_timeline(tree(spark, lines)).orderBy("originate_host", "stage").collect()]
    assert got == [
        ("10.0.0.1", "DDoS", 1, at(3), at(3), 0, 1),
        ("192.168.0.9", "Attack", 1, at(9), at(50), 0, 2),
        ("192.168.0.9", "C&C", 2, at(9), at(9), 0, 1),
        ("192.168.0.9", "attack", 3, at(9), at(9), 0, 1),
    ]


def test_a_session_ends_at_exactly_the_gap(spark):
    seconds = [0, 0, 1799, 3599, 3599 + 1800, 90_000]
    lines = [line(START + s, "U", resp=f"240.0.0.{n % 2}", field21="-   Malicious   -" if n else "-   Benign   -") for n, s in enumerate(seconds)]
    got = [tuple(r)[2:] for r in devices.device_activity_sessions(tree(spark, lines)).orderBy("session_start").collect()]
    assert got == [(at(0), at(1799), 3, 2, 2), (at(3599), at(3599), 1, 1, 1), (at(5399), at(5399), 1, 1, 1), (at(90_000), at(90_000), 1, 1, 1)]


def test_directory_counts_repeated_rows_once_and_keeps_unlocated_servers(spark):
    day = dt.date(2026, 3, 1)
    labels = {"U1": "C&C", "U2": "C&C-HeartBeat", "U3": "c&c", "U4": "C&C"}
    hosts = {"U1": "240.0.1.7", "U2": "240.0.1.7", "U3": "240.0.1.8", "U4": "2001:db8::1"}
    times = {"U1": "100", "U2": "x", "U3": "5", "U4": "-3"}
    packets = spark.createDataFrame(
        [(times[u], u, None if ":" in hosts[u] else "240.0.1", labels[u], day) for u in [*labels, "U1"]],
        "timestamp string, uid string, response_network_id string, detailed_label string, insert_date date",
    )
    ends = "uid string, host string, port int, insert_date date"
    originate = spark.createDataFrame([(u, "192.168.0.9", 1, day) for u in [*labels, "U1"]], ends)
    response = spark.createDataFrame([(u, hosts[u], None if u == "U4" else 23 - n, day) for n, u in enumerate(labels)], ends)
    blocks = spark.createDataFrame([("240.0.1.0/25", 1), ("240.0.1.0/24", 2), ("240.0.1.0/26", 2)], "network string, geoname_id long")
    for column in lookups.schemas.CITY_BLOCKS.fields[2:]:
        blocks = blocks.selectExpr("*", f"CAST(NULL AS {column.dataType.simpleString()}) AS {column.name}")
    places = spark.createDataFrame([(1, "NA"), (2, "DE"), (2, "DE")], "geoname_id long, country_iso_code string")
    for column in lookups.schemas.CITY_LOCATIONS.fields:
        if column.name not in places.columns:
            places = places.selectExpr("*", f"CAST(NULL AS {column.dataType.simpleString()}) AS {column.name}")
    asn = lookups.read_asn(spark.createDataFrame([("240.0.1.0/24", 7, "Ünit, Inc "), ("240.0.1.0/25", 8, None)], lookups.schemas.ASN))
    located = enrich.locate_blocks(lookups.read_city_blocks(blocks), places)
    got = [tuple(r) for r in servers.command_server_directory(packets, originate, response, located, asn).orderBy("response_host").collect()]
    epoch = dt.datetime(1970, 1, 1)
    assert got == [
        ("2001:db8::1", 1, 1, [], epoch - dt.timedelta(seconds=3), epoch - dt.timedelta(seconds=3), [], []),
        ("240.0.1.7", 2, 1, [22, 23], epoch + dt.timedelta(seconds=100), epoch + dt.timedelta(seconds=100), ["DE", "NA"], ["Ünit, Inc "]),
    ]


@pytest.mark.parametrize("seed", range(3))
def test_spread_matches_a_search_in_time_order(spark, seed):
    rng = random.Random(seed)
    rows = [(str(rng.randint(0, 25)), f"h{rng.randint(0, 14):02}", f"h{rng.randint(0, 14):02}", rng.choice(["Malicious"] * 4 + ["Benign"])) for _ in range(60)]
    rows += [("x", "h00", "h99", "Malicious"), *rows[:5]]
    known = sorted({(int(t), a, b) for t, a, b, label in rows if label == "Malicious" and t != "x"})
    first = {a for t, a, _ in known if t == known[0][0]}
    expected = {h: (None, None, 0) for h in first}
    for second in range(26):
        reached = {}
        for t, a, b in known:
            for source, host in ((a, b), (b, a)):
                if t == second and source in expected and host not in expected:
                    reached[host] = min(reached.get(host, source), source)
        expected |= {h: (second, s, expected[s][2] + 1) for h, s in reached.items()}
    flows = spark.createDataFrame(rows, "timestamp string, originate_host string, response_host string, label string")
    got = {r["host"]: (r["infected_at"] and r["infected_at"].minute * 60 + r["infected_at"].second, r["infected_by"], r["generation"]) for r in spread.infection_spread(flows).collect()}
    assert got == expected

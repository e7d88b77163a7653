"""Reports on a few made-up flows, with rows worked out by hand.

The flows hold NULLs, a repeated row, equal counts and a label in lower case.
"""

from __future__ import annotations

import datetime as dt

import pytest

from flowlens.operators import enrich, reports
from tests.test_enrich_edges import FLOW, asn, blocks, places

MONDAY, TUESDAY, NEXT_MONDAY = dt.date(2026, 2, 2), dt.date(2026, 2, 3), dt.date(2026, 2, 9)
FLOWS = [
    ("u1", MONDAY, "10.0.1", "tcp", "http", "Malicious", "Attack"),
    ("u2", MONDAY, "10.0.1", "tcp", "http", "Malicious", "Attack"),
    ("u3", MONDAY, "10.0.2", "udp", "dns", "Benign", "-"),
    ("u4", TUESDAY, "10.0.2", "tcp", "http", "Malicious", "Attack"),
    ("u5", TUESDAY, "10.0.3", "tcp", None, "Malicious", "Attack"),
    ("u6", TUESDAY, None, "tcp", "-", "Malicious", "Attack"),
    ("u7", NEXT_MONDAY, "10.0.2", "tcp", "ssh", "Malicious", "Attack"),
    ("u7", NEXT_MONDAY, "10.0.2", "tcp", "ssh", "Malicious", "Attack"),
    ("u8", NEXT_MONDAY, "10.0.4", "udp", "dns", None, None),
    ("u9", NEXT_MONDAY, "10.0.1", "tcp", "http", "Malicious", "attack"),
]
ENDPOINT = "uid string, host string, port int, bytes string, local string, packets bigint, ip_bytes bigint, insert_date date"


@pytest.fixture(scope="module")
def packets(spark):
    rows = [
        ("1770000000", uid, "192.168.0", network, protocol, service, "1.0", "S0", 0, "S", "-", label, detailed, day)
        for uid, day, network, protocol, service, label, detailed in FLOWS
    ]
    return spark.createDataFrame(rows, FLOW)


@pytest.fixture(scope="module")
def located(spark):
    """Germany, France and a place without a country, all in Europe; 10.0.4 has no block."""
    found = places(spark, [(1, "DE", "Germany"), (2, "FR", "France"), (3, None, None)])
    return enrich.locate_blocks(blocks(spark, [(f"10.0.{i}.0/24", i) for i in (1, 2, 3)]), found)


def rows(found) -> list[tuple]:
    return [tuple(row) for row in found.collect()]


def test_flows_and_attacks_per_country(spark, packets, located):
    codes = spark.createDataFrame([("DE", "DEU")], "iso2 string, iso3 string")
    assert rows(reports.flows_by_country(packets, located, codes)) == [("France", "FR", 4, None), ("Germany", "DE", 3, "DEU")]
    assert rows(reports.attacks_by_country(packets, located, codes)) == [("France", "FR", 3, None), ("Germany", "DE", 2, "DEU")]
    one_day = reports.attacks_by_country(packets, located, codes, MONDAY, MONDAY)
    assert rows(one_day) == [("Germany", "DE", 2, "DEU")]
    assert rows(reports.attack_rate_by_country(packets, located)) == [("France", "FR", 4, 3, 0.75), ("Germany", "DE", 3, 2, 2 / 3)]
    assert rows(reports.traffic_by_continent(packets, located)) == [("EU", "Europe", 8, 7, 6)]


def test_attacks_over_time(packets, located):
    assert rows(reports.attacks_by_country_daily(packets, located)) == [
        (MONDAY, "Germany", "DE", 2),
        (TUESDAY, "France", "FR", 1),
        (NEXT_MONDAY, "France", "FR", 2),
    ]
    assert rows(reports.weekly_attack_trend_by_country(packets, located)) == [
        (MONDAY, "Germany", "DE", 2),
        (MONDAY, "France", "FR", 1),
        (NEXT_MONDAY, "France", "FR", 2),
    ]
    assert rows(reports.new_responder_networks_by_day(packets)) == [(MONDAY, 2, 3, 2), (TUESDAY, 1, 1, 1), (NEXT_MONDAY, 1, 1, 0)]


def test_attacks_per_owner(spark, packets, located):
    """Two numbers share a name, and two names have equal counts."""
    owners = asn(spark, [("10.0.1.0/24", 1, "Org B"), ("10.0.2.0/24", 2, "Org C"), ("10.0.3.0/24", 3, "Org B")])
    assert rows(reports.attacks_by_organization(packets, located, owners)) == [("Org B", 3), ("Org C", 3)]
    assert rows(reports.top_attack_organizations(packets, located, owners, k=1)) == [(1, "Org B", 3)]
    both = reports.attacks_by_country_and_organization(packets, located, owners)
    assert rows(both) == [("FR", "France", "Org C", 3), ("DE", "Germany", "Org B", 2)]


def test_labels(packets):
    assert rows(reports.flows_by_label(packets)) == [("Attack", 7), ("-", 1), ("attack", 1)]
    assert rows(reports.top_labels(packets, k=2)) == [(1, "Attack", 7), (2, "-", 1)]
    assert rows(reports.daily_label_trend(packets)) == [
        (MONDAY, "Attack", 2, 2 / 3),
        (MONDAY, "-", 1, 1 / 3),
        (TUESDAY, "Attack", 3, 1.0),
        (NEXT_MONDAY, "Attack", 2, 2 / 3),
        (NEXT_MONDAY, "attack", 1, 1 / 3),
    ]
    assert set(rows(reports.protocol_service_mix(packets))) == {
        ("tcp", "http", "Malicious", 4, 3),
        ("udp", "dns", "Benign", 1, 1),
        ("tcp", None, "Malicious", 1, 1),
        ("tcp", "-", "Malicious", 1, 1),
        ("tcp", "ssh", "Malicious", 2, 1),
        ("udp", "dns", None, 1, 1),
    }


def test_attacked_hosts(spark, packets):
    """An endpoint row of another day with the same uid belongs to another flow."""

    def endpoints(found):
        return spark.createDataFrame([(uid, host, port, "-", "-", 1, 40, day) for uid, day, host, port in found], ENDPOINT)

    originate = endpoints([("u1", MONDAY, "192.168.0.1", 1), ("u2", MONDAY, "192.168.0.1", 2), ("u4", TUESDAY, "192.168.0.2", 3)])
    response = endpoints(
        [("u1", MONDAY, "10.0.1.5", 80), ("u2", MONDAY, "10.0.1.5", 81), ("u4", TUESDAY, "10.0.2.7", 80), ("u4", MONDAY, "10.0.2.8", 80)]
    )
    assert rows(reports.top_attacked_hosts(packets, originate, response)) == [(1, "10.0.1.5", 2, 1, 2), (2, "10.0.2.7", 1, 1, 1)]
    assert rows(reports.top_attacked_hosts(packets, originate, response, k=1)) == [(1, "10.0.1.5", 2, 1, 2)]

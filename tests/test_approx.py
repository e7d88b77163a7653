"""One-pass estimates stay within their stated bounds of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from flowlens.functions import parse_decimal
from flowlens.operators import approx
from flowlens.sources.tables import read_table


def test_distinct_responders_within_five_percent(spark, medium):
    p, r = read_table(spark, medium, "packets"), read_table(spark, medium, "response_packets")
    est = {row["insert_date"]: row for row in approx.approx_distinct_responders_by_day(p, r).collect()}
    nets = {row[0]: row[1] for row in p.groupBy("insert_date").agg(F.count_distinct("response_network_id")).collect()}
    hosts = {row[0]: row[1] for row in r.groupBy("insert_date").agg(F.count_distinct("host")).collect()}
    assert set(est) == set(nets)
    for day, row in est.items():
        assert abs(row["networks"] - nets[day]) <= 0.05 * nets[day]
        if day in hosts:
            assert abs(row["hosts"] - hosts[day]) <= 0.05 * hosts[day]
        else:
            assert row["hosts"] is None


def test_quantile_ranks_within_one_percent(spark, medium):
    p = read_table(spark, medium, "packets")
    est = {row["detailed_label"]: row for row in approx.approx_duration_quantiles_by_label(p).collect()}
    values = {}
    for row in p.select("detailed_label", parse_decimal("duration").alias("d")).collect():
        if row["detailed_label"] is not None and row["d"] is not None:
            values.setdefault(row["detailed_label"], []).append(row["d"])
    assert set(est) == set(values)
    for label, vs in values.items():
        vs.sort()
        n = len(vs)
        assert est[label]["n"] == n
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = est[label][col]
            lo = sum(1 for x in vs if x < v)
            hi = sum(1 for x in vs if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (label, col)


def test_heavy_responders_bounds(spark, medium):
    p = read_table(spark, medium, "packets")
    total = p.count()
    exact = {row[0]: row[1] for row in p.groupBy("response_network_id").count().collect() if row[0] is not None}
    got = {row["response_network_id"]: row for row in approx.approx_heavy_responders(p).collect()}
    for key, n in exact.items():
        if n >= 0.01 * total:
            assert key in got
        if n < 0.005 * total:
            assert key not in got
    for key, row in got.items():
        assert abs(row["flows"] - exact[key]) <= 0.001 * total
        assert abs(row["share"] - exact[key] / total) <= 0.001

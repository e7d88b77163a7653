"""Host contact components against a plain union-find."""

from __future__ import annotations

import datetime as dt

from flowlens.operators import graph
from flowlens.sources.tables import read_table

ENDPOINT = "uid string, host string, port int, bytes string, local string, packets bigint, ip_bytes bigint, insert_date date"


def union_find(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    return {v: (min(g), len(g)) for g in groups.values() for v in g}


def brute(originate, response):
    o = [(r["uid"], r["insert_date"], r["host"]) for r in originate.collect()]
    r_ = [(r["uid"], r["insert_date"], r["host"]) for r in response.collect()]
    vertices = {h for *_, h in o + r_ if h is not None}
    by_key = {}
    for u, d, h in r_:
        by_key.setdefault((u, d), []).append(h)
    edges = [(h, h2) for u, d, h in o if h is not None for h2 in by_key.get((u, d), []) if h2 is not None]
    return union_find(vertices, edges)


def test_chain_and_isolated_hosts(spark):
    day = dt.date(2026, 2, 2)
    o = spark.createDataFrame([(u, h, 1, "-", "-", 1, 1, day) for u, h in [("1", "a"), ("2", "c"), ("3", "z"), ("4", "q")]], ENDPOINT)
    r = spark.createDataFrame([(u, h, 1, "-", "-", 1, 1, day) for u, h in [("1", "b"), ("2", "b"), ("3", "z"), ("5", "lone")]], ENDPOINT)
    got = {row["host"]: (row["component"], row["component_size"]) for row in graph.host_contact_components(o, r).collect()}
    assert got == brute(o, r)
    assert got["c"] == ("a", 3) and got["lone"] == ("lone", 1) and got["q"] == ("q", 1)


def test_matches_union_find_on_table(spark, small):
    o, r = read_table(spark, small, "originate_packets"), read_table(spark, small, "response_packets")
    got = {row["host"]: (row["component"], row["component_size"]) for row in graph.host_contact_components(o, r).collect()}
    assert got == brute(o, r)


def test_long_chain_and_hub(spark):
    import random

    from flowlens.operators.components import connected_components

    names = [f"h{i:04d}" for i in range(1000)]
    random.Random(4).shuffle(names)
    chain = list(zip(names, names[1:]))
    hub = [("zz", f"y{i}") for i in range(300)]
    edges = spark.createDataFrame([*chain, *hub, ("x", "x"), (None, "x")], "a string, b string")
    found = {r["node"]: r["component"] for r in connected_components(edges, "a", "b").collect()}
    assert {found[n] for n in names} == {"h0000"}
    assert {found[b] for _, b in hub} == {"y0"} == {found["zz"]}
    assert len(found) == 1301

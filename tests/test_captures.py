"""Capture-tree parsing on small hand-made log lines, including malformed ones."""

from __future__ import annotations

import datetime as dt

import pytest

from flowlens.operators import captures

LANDED = dt.datetime(2026, 3, 1, 12, 0, 0)


# The log lines below, including the malformed ones, are made up for the test.
def flow(ts="1770000000.5", uid="C1", orig="192.168.0.9", oport="1025", resp="240.0.1.7", rport="23",
         missed="0", field21="-   Malicious   Attack", history="S", extra=()):
    fields = [ts, uid, orig, oport, resp, rport, "tcp", "-", "1.25", "40", "0", "S0", "-", "-", missed, history,
              "2", "120", "1", "52", field21, *extra]
    return "\t".join(fields)


def tree(spark, rows):
    data = [(path, n, line, LANDED) for path, n, line in rows]
    return spark.createDataFrame(data, "path string, line_no bigint, line string, landed_at timestamp")


@pytest.fixture()
def sample(spark):
    good = "Malware-Capture-1-1/bro/conn.log.labeled"
    honey = "Honeypot-Capture-4-1/bro/conn.log.labeled"
    near = "Honeypot-Capture-4-10/bro/conn.log.labeled"
    rows = [
        (good, 1, "#separator \\x09"),
        (good, 2, "#open\t2026-02-03-00-00-00"),
        (good, 3, flow(uid="C1")),
        (good, 3, flow(uid="C1")),  # the same line delivered twice
        (good, 4, flow(uid="C2", field21="-    Benign    -") + "\r"),  # four-space gaps, CRLF ending
        (good, 5, flow(uid="C3", field21="-  Malicious  Attack")),  # two-space gaps do not split
        (good, 6, flow(uid="C4", missed="3000000000")),  # large counter is fine as bigint
        (good, 7, flow(uid="C5", oport="-")),  # bad integer
        (good, 8, "1770000000.1\tC6\tshort"),  # cut line
        (good, 9, flow(uid="C7", history='"quoted#field')),  # quote and hash inside a field
        (good, 10, ""),
        (good, 11, flow(uid="C8", ts="17700x")),  # bad timestamp text, still well formed
        (good, 12, "#close\t2026-02-03-23-59-59"),
        (honey, 1, flow(uid="H1")),
        (near, 1, flow(uid="N1")),
    ]
    return tree(spark, rows)


def test_read_conn_log_keeps_malformed_lines_visible(sample):
    rows = {r["uid"]: r for r in captures.read_conn_log(sample).collect()}
    assert set(rows) == {"C1", "C2", "C3", "C4", "C5", "C6", "C7", "C8", "H1", "N1"}
    assert rows["C1"]["corrupt_record"] is None
    assert rows["C5"]["originate_port"] is None and rows["C5"]["corrupt_record"] is not None
    assert rows["C6"]["corrupt_record"] is not None and rows["C6"]["response_host"] is None
    assert rows["C4"]["missed_bytes"] == 3000000000
    assert rows["C7"]["history"] == '"quoted#field'
    assert rows["C2"]["tunnel_parents"] == "-    Benign    -"


def test_malformed_reasons(sample):
    got = {(r["line_no"], r["reason"], r["field_count"]) for r in captures.malformed_lines(sample).collect()}
    assert got == {(7, "bad_integer", 21), (8, "field_count", 3), (11, "bad_ts", 21)}


def test_clean_flows_drop_honeypots_and_unpack_labels(sample):
    rows = {r["uid"]: r for r in captures.clean_flows(sample).collect()}
    assert set(rows) == {"C1", "C2", "C3", "C4", "C7", "C8", "N1"}
    assert (rows["C2"]["label"], rows["C2"]["detailed_label"]) == ("Benign", "-")
    assert rows["C3"]["label"] is None and rows["C3"]["tunnel_parents"] == "-  Malicious  Attack"
    assert (rows["C1"]["year"], rows["C1"]["month"], rows["C1"]["day"]) == (2026, 2, 2)
    assert rows["C8"]["year"] is None


@pytest.mark.parametrize("buckets", [1, captures.PATH_BUCKETS])
def test_repeated_lines_count_once(sample, buckets, monkeypatch):
    monkeypatch.setattr(captures, "PATH_BUCKETS", buckets)
    lines = captures.data_lines(sample)
    deduped = captures.distinct_lines(lines, sample)
    keys = [(r["path"], r["line_no"]) for r in deduped.collect()]
    assert len(keys) == len(set(keys)) == 10


def test_unsplit_label_lines(sample):
    got = [(r["uid"], r["parts"]) for r in captures.unsplit_label_lines(sample).collect()]
    assert got == [("C3", 1)]


def test_exclusion_is_by_whole_segment(sample):
    paths = {r["path"].split("/")[0] for r in captures.exclude_captures(sample).collect()}
    assert paths == {"Malware-Capture-1-1", "Honeypot-Capture-4-10"}


def test_inventory(sample):
    rows = {r["path"]: r for r in captures.capture_file_inventory(sample).collect()}
    good = rows["Malware-Capture-1-1/bro/conn.log.labeled"]
    assert (good["total_lines"], good["comment_lines"], good["data_lines"], good["has_close"]) == (12, 3, 8, True)
    assert good["depth"] == 2 and not good["excluded"]
    assert good["first_day"] == dt.date(2026, 2, 2)
    assert rows["Honeypot-Capture-4-1/bro/conn.log.labeled"]["excluded"]


def test_late_lines_against_open_day(sample):
    got = [(r["flow_day"], r["open_day"], r["days_late"], r["late_flows"]) for r in captures.late_lines_by_file(sample).collect()]
    assert got == [(dt.date(2026, 2, 2), dt.date(2026, 2, 3), 1, 5)]


def test_duplicate_deliveries(sample):
    got = [(r["copies"], r["repeated_rows"]) for r in captures.duplicate_file_deliveries(sample).collect()]
    assert got == [(2, 1)]


def test_log_files_parse_like_the_line_table(spark, scratch):
    import os

    from flowlens.plans.lake import read_conn_log_files

    rel = "Malware-Capture-3-1/bro/conn.c.log"
    lines = ["#open\tx", flow(uid="F1"), flow(uid="F2", oport="-"), "1770000000.1\tF3\tcut", "#close\tx"]
    os.makedirs(os.path.join(scratch, os.path.dirname(rel)))
    with open(os.path.join(scratch, rel), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    from_files = sorted(tuple(r) for r in read_conn_log_files(spark, scratch).collect())
    table = tree(spark, [(rel, n + 1, line) for n, line in enumerate(lines)])
    from_table = sorted(tuple(r) for r in captures.read_conn_log(table).collect())
    assert from_files == from_table and len(from_files) == 3


def test_a_file_delivered_twice_shows_its_first_landing(spark):
    import datetime as dt

    from flowlens.operators import captures

    first, later = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 9)
    # Made-up lines of one file, listed at two times.
    rows = [("M/bro/a.log", 1, "#close", later), ("M/bro/a.log", 1, "#close", first), ("M/bro/a.log", 2, "", later)]
    table = spark.createDataFrame(rows, "path string, line_no bigint, line string, landed_at timestamp")
    row = captures.capture_file_inventory(table).first()
    assert (row["landed_at"], row["total_lines"]) == (first, 2)


def test_flows_without_a_day_are_not_counted_by_day(sample):
    rows = captures.flows_by_capture_day(sample).collect()
    assert all(r["day"] for r in rows)
    assert sum(r["flows"] for r in rows) == 6  # C8 has no numeric time

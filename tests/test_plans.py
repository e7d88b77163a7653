"""Physical plans: filters reach the scan, lookups broadcast, no Python rows or products."""

from __future__ import annotations

import pytest

from flowlens.plans import jobs


def plan_text(df) -> str:
    import contextlib
    import io

    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize(
    "name",
    [
        "attacks_by_country",
        "flows_by_country",
        "attacks_by_organization",
        "enrich_geo",
        "enrich_asn",
        "assemble_flows",
        "read_conn_log",
        "capture_file_inventory",
        "duplicate_keys",
        "null_violations",
        "enrich_geo_by_containment",
        "unresolved_responders",
        "review_warehouse_quality",
    ],
)
def test_no_products_or_python_rows(spark, small, name):
    text = plan_text(getattr(jobs, name)(spark, small))
    for op in FORBIDDEN:
        assert op not in text, (name, op)


def test_flagship_pushes_the_label_filter_and_broadcasts_lookups(spark, small):
    df = jobs.attacks_by_country(spark, small)
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(detailed_label), EqualTo(detailed_label,Attack)" in text
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_day_range_is_a_scan_filter(spark, small):
    text = plan_text(jobs.flows_in_day_range(spark, small, "2026-03-01", "2026-03-02"))
    assert "PushedFilters: [IsNotNull(insert_date), GreaterThanOrEqual(insert_date,2026-03-01), LessThanOrEqual(insert_date,2026-03-02)]" in text

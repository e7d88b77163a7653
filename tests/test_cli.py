"""The command line lists jobs and runs one."""

from __future__ import annotations

from flowlens.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    main(["--list"])
    out = capsys.readouterr().out
    assert "attacks_by_country" in out and "traffic_report" in out
    assert set(available_jobs()) >= {"attacks_by_country", "clean_captures", "host_contact_components"}


def test_runs_a_job_to_parquet(spark, small, scratch):
    main(["top_labels", small, "--out", f"{scratch}/labels"])
    rows = spark.read.parquet(f"{scratch}/labels").orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 5

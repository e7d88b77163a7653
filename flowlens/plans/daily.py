"""The daily job: raw captures and lookups in, a loaded warehouse and reports out.

Everything lies below one home folder that outlives a run::

    staged/<time>/      cleaned lake and quarantine of each run
    staging-record/     which lake days were staged, and which have expired
    warehouse/<table>/  three facts and three lookup tables
    reports/<report>/   the four traffic reports

A staged day is only needed until all three facts hold it completely. The
record says how many rows each run staged, so any later run can tell, and
expires days that an earlier one loaded but left behind when it stopped. An
expired day is no longer read. Its files go at once if the same process wrote
them; a later one leaves them to the store's own clean-up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens import schemas
from flowlens.operators import enrich, facts
from flowlens.plans import dimensions, lake, reporting
from flowlens.session import shared_dir
from flowlens.sources.tables import read_if_written

RECORD_SCHEMA = "lake string, day date, staged_rows bigint, event string"


def _record(events: DataFrame, home: str) -> None:
    """Add to the staging record. One file, so that events appear all at once."""
    events.select("lake", "day", "staged_rows", "event").coalesce(1).write.mode("append").parquet(f"{home}/staging-record")


def open_days(spark: SparkSession, home: str) -> DataFrame:
    """Staged days that have not expired: ``lake, day, staged_rows``."""
    events = read_if_written(spark.read.schema(RECORD_SCHEMA), f"{home}/staging-record")
    if events is None:
        events = spark.createDataFrame([], RECORD_SCHEMA)
    known = events.groupBy("lake", "day").agg(F.max("staged_rows").alias("staged_rows"), F.bool_or(F.col("event") == "expired").alias("expired"))
    return known.where("NOT expired").drop("expired")


def stage_captures(spark: SparkSession, conn_lines: DataFrame, home: str) -> lake.StagedLake:
    """Clean the captures into a lake of their own, and record its days."""
    staged = lake.clean_captures(spark, conn_lines, f"{home}/staged/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}")
    days = lake.staged_days(lake.read_lake(spark, staged.path))
    _record(days.withColumns({"lake": F.lit(staged.path), "event": F.lit("staged")}), home)
    return staged


def read_staged(spark: SparkSession, home: str) -> DataFrame:
    """Rows of the newest staged lake, without expired days."""
    still = open_days(spark, home)
    newest = still.agg(F.max("lake")).first()[0]
    if newest is None:
        return spark.createDataFrame([], lake.LAKE_SCHEMA)
    days = still.where(F.col("lake") == newest).select(F.col("day").alias("open_day"))
    return lake.read_lake(spark, newest).join(F.broadcast(days), facts.lake_day() == F.col("open_day"), "left_semi")


def expire_loaded_days(spark: SparkSession, home: str) -> DataFrame:
    """Expire every staged day that all three facts hold completely: ``lake, day``.

    A day is judged by the run that staged it last. Older lakes' copies of the
    day expire with it.
    """
    shared_dir(spark)
    still = open_days(spark, home)
    latest = still.groupBy("day").agg(F.max_by("staged_rows", "lake").alias("staged_rows"))
    loaded = {name: lake.read_fact(spark, f"{home}/warehouse", name) for name in schemas.FACT_TABLES}
    complete = lake.reconcile(latest, lake.fact_day_counts(loaded)).groupBy("day").agg(F.bool_and("ok").alias("ok")).where("ok")
    expired = still.join(complete, "day").select("lake", "day").checkpoint()
    # At most one row for each calendar day and run that was left open.
    per_lake: dict[str, list[dt.date]] = {}
    for row in expired.collect():
        per_lake.setdefault(row["lake"], []).append(row["day"])
    if per_lake:
        _record(expired.withColumns({"staged_rows": F.lit(None).cast("bigint"), "event": F.lit("expired")}), home)
    for path, days in per_lake.items():
        lake.remove_own_days(spark, path, days)
    return expired


def warehouse_from_captures(
    spark: SparkSession, conn_lines: DataFrame, lookups: dict[str, DataFrame], codes: DataFrame, home: str, start=None, end=None
) -> DataFrame:
    """Stage, load and reconcile the warehouse, then report on it.

    ``lookups`` holds ``asn``, ``city_blocks`` and ``city_locations`` with their
    network keys. Days in ``[start, end]`` are loaded and reported; flows without
    a day stay in the lake. Any table that does not hold what was staged for it
    stops the job before the reports, with the staged days kept for another try.
    """
    warehouse = f"{home}/warehouse"
    expire_loaded_days(spark, home)
    staged = stage_captures(spark, conn_lines, home)
    dimensions.refresh_dimension_frames(spark, lookups, warehouse)
    lake.load_days(spark, staged.path, warehouse, start, end)
    asn, blocks, locations = (spark.read.parquet(f"{warehouse}/{name}") for name in schemas.DIMENSION_TABLES)
    packets = lake.read_fact(spark, warehouse, "packets")
    report = reporting.traffic_report(packets, enrich.locate_blocks(blocks, locations), asn, codes, start, end, f"{home}/reports")
    expire_loaded_days(spark, home)
    return report

"""Reloading the fact days that late capture files changed.

Incremental ingest numbers its batches. The warehouse records the last batch it
was loaded from, so the days that later batches touched are known from the
lake's folders, and only those days are read and replaced. Days are replaced as
a whole, which makes another try after a stop safe. The counts from before are
stored first: after a stop midway they still say what the day held.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens import schemas
from flowlens.operators import facts
from flowlens.plans import lake as lakes
from flowlens.session import shared_dir
from flowlens.sources.tables import read_if_written

REPORT_SCHEMA = "table_name string, insert_date date, rows_before bigint, late_rows bigint, rows_after bigint, ok boolean"


def loaded_up_to(spark: SparkSession, warehouse: str) -> int:
    """The last ingest batch that the warehouse holds; -1 for a new warehouse."""
    loads = read_if_written(spark.read.schema("batch bigint"), f"{warehouse}/loaded-batches")
    last = None if loads is None else loads.agg(F.max("batch")).first()[0]
    return -1 if last is None else last


def _counts_before(spark: SparkSession, warehouse: str, done: int, days: list) -> DataFrame:
    """Rows per table and day before this reload, as first counted since batch ``done``."""
    path, schema = f"{warehouse}/counts-before", "done bigint, table_name string, insert_date date, loaded_rows bigint"
    keys = ["table_name", "insert_date"]
    stored = read_if_written(spark.read.schema(schema), path)
    stored = (spark.createDataFrame([], schema) if stored is None else stored).where(F.col("done") == done).select(*keys, "loaded_rows")
    named = spark.createDataFrame([(name, day) for name in schemas.FACT_TABLES for day in days], "table_name string, insert_date date")
    tables = {name: lakes.read_fact(spark, warehouse, name).where(F.col("insert_date").isin(days)) for name in schemas.FACT_TABLES}
    fresh = named.join(stored, keys, "left_anti").join(lakes.fact_day_counts(tables), keys, "left").fillna(0, "loaded_rows")
    fresh = fresh.select(*keys, "loaded_rows").checkpoint()
    before = stored.unionByName(fresh).checkpoint()
    fresh.select(F.lit(done).cast("bigint").alias("done"), *keys, "loaded_rows").coalesce(1).write.mode("append").parquet(path)
    return before


def reload_changed_days(spark: SparkSession, lake: str, warehouse: str) -> DataFrame:
    """Replace each fact day that gained flows since the last load; report them.

    ``lake`` is one that ingest keeps. Flows without a day are never loaded.
    Nothing is written when no day changed. A day whose tables do not hold the
    rows of before and the late ones stops the job, which then starts over from
    the same batch.
    """
    shared_dir(spark)
    done = loaded_up_to(spark, warehouse)
    data = lakes.live_rows(spark.read.option("basePath", lake).parquet(lake), lake)
    # Batches up to the last one loaded are left out by their folders' names.
    newer = data.where(((F.col("batch_id") > done) | (F.col("batch_id") < -1 - done)) & (F.col("arrived_in") > done))
    late = newer.groupBy(facts.lake_day().alias("insert_date")).agg(F.count(F.lit(1)).alias("late_rows"), F.max("arrived_in").alias("last")).checkpoint()
    found = late.collect()  # one row for each calendar day
    days = sorted(r["insert_date"] for r in found if r["insert_date"])
    if not days:
        return spark.createDataFrame([], REPORT_SCHEMA)
    before = _counts_before(spark, warehouse, done, days)
    parts = list({(day.year, day.month) for day in days})
    in_months = F.struct("year", "month").isin([F.struct(F.lit(y), F.lit(m)) for y, m in parts])
    rows = facts.stamp_insert_date(lakes.read_lake(spark, lake).where(in_months)).where(F.col("insert_date").isin(days))
    for name, df in facts.fact_tables(rows).items():
        lakes.write_fact_days(df, f"{warehouse}/{name}")
    loaded = {name: lakes.read_fact(spark, warehouse, name).where(F.col("insert_date").isin(days)) for name in schemas.FACT_TABLES}
    keys = ["table_name", "insert_date"]
    counted = before.withColumnRenamed("loaded_rows", "rows_before").join(
        lakes.fact_day_counts(loaded).withColumnRenamed("loaded_rows", "rows_after"), keys
    )
    report = counted.join(late.drop("last"), "insert_date").select(
        *keys, "rows_before", "late_rows", "rows_after", (F.col("rows_after") == F.col("rows_before") + F.col("late_rows")).alias("ok")
    ).checkpoint()
    lakes.raise_on_failures(report, "reload of changed days")
    last = max(r["last"] for r in found)
    spark.createDataFrame([(last,)], "batch bigint").coalesce(1).write.mode("append").parquet(f"{warehouse}/loaded-batches")
    return report

"""Relational database export and read-back over JDBC.

The warehouse can be mirrored into a relational database: the three
lookup dimensions are replaced as whole tables (truncating, so the target
definitions survive), and fact rows are appended in parallel batches and
verified per day. Reads split a day range into one query per day, so each
day is fetched by its own task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.plans.lake import LoadReconciliationError


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batchsize: int = 10_000,
    num_partitions: int | None = None,
) -> None:
    """Append ``df`` to ``table``; each task inserts its rows in batches of ``batchsize``."""
    writer = df.write.mode("append").option("batchsize", batchsize)
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    writer.jdbc(url, table, properties=dict(properties or {}))


def overwrite_jdbc(
    df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None, batchsize: int = 10_000
) -> None:
    """Replace the rows of ``table`` with ``df``, keeping the table's definition (truncate)."""
    (
        df.write.mode("overwrite")
        .option("truncate", True)
        .option("batchsize", batchsize)
        .jdbc(url, table, properties=dict(properties or {}))
    )


def read_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    """A whole database table or a parenthesised query."""
    return spark.read.jdbc(url, table, properties=dict(properties or {}))


def day_predicates(start: dt.date, end: dt.date, column: str = "insert_date") -> list[str]:
    """One ``column = DATE 'd'`` predicate per day of ``[start, end]``."""
    days = (end - start).days + 1
    return [f"{column} = DATE '{start + dt.timedelta(days=i)}'" for i in range(max(days, 0))]


def read_jdbc_days(
    spark: SparkSession,
    url: str,
    table: str,
    start: dt.date,
    end: dt.date,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rows of ``table`` with ``insert_date`` in ``[start, end]``, one read task per day."""
    predicates = day_predicates(start, end)
    if not predicates:
        return read_jdbc(spark, url, table, properties).where(F.lit(False))
    return spark.read.jdbc(url, table, predicates=predicates, properties=dict(properties or {}))


def _day_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("insert_date").agg(F.count(F.lit(1)).alias("n"))


def export_facts_jdbc(
    spark: SparkSession, facts: Mapping[str, DataFrame], url: str, properties: Mapping[str, str] | None = None
) -> DataFrame:
    """Append each fact table to the table of the same name, then verify per-day counts.

    Returns the per-table, per-day comparison; raises when any day's
    database count differs from the input's.
    """
    reports = []
    for name, df in facts.items():
        append_jdbc(df, url, name, properties)
        source = _day_counts(df).withColumnRenamed("n", "source_rows")
        target = _day_counts(read_jdbc(spark, url, name, properties)).withColumnRenamed("n", "loaded_rows")
        reports.append(
            source.join(target, "insert_date", "full")
            .select(
                F.lit(name).alias("table_name"),
                "insert_date",
                F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
                F.coalesce("loaded_rows", F.lit(0)).alias("loaded_rows"),
            )
            .withColumn("ok", F.col("source_rows") == F.col("loaded_rows"))
        )
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    bad = report.where(~F.col("ok")).limit(5).collect()
    if bad:
        raise LoadReconciliationError(f"database export did not reconcile: {[r.asDict() for r in bad]}")
    return report


def export_dimensions_jdbc(
    spark: SparkSession, dimensions: Mapping[str, DataFrame], url: str, properties: Mapping[str, str] | None = None
) -> DataFrame:
    """Replace each dimension table in the database; fail when a count differs."""
    rows = []
    for name, df in dimensions.items():
        overwrite_jdbc(df, url, name, properties)
        source = df.count()
        loaded = read_jdbc(spark, url, name, properties).count()
        rows.append((name, source, loaded, source == loaded))
    report = spark.createDataFrame(rows, "table_name string, source_rows bigint, loaded_rows bigint, ok boolean")
    if not all(r[3] for r in rows):
        raise LoadReconciliationError(f"dimension export did not reconcile: {rows}")
    return report

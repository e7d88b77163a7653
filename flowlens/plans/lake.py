"""The cleaned lake and the daily load into the warehouse facts.

``clean_captures`` turns the raw capture tree into Parquet partitioned by
``year/month/day``, with the lines that are no flows beside it; ``load_day`` and ``backfill`` copy lake days into the
three fact tables partitioned by ``insert_date`` with dynamic partition
overwrite, so a rerun replaces exactly the days it loads and leaves every
other day alone. Each load is reconciled against the staged lake counts
and fails loudly when a table does not hold every staged row.

Raw inputs are only ever read. The only files this module deletes are
lake partitions of a lake that the same run created (see
:class:`StagedLake`), and only after all three facts reconcile.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens import schemas
from flowlens.operators import captures, facts
from flowlens.session import shared_dir
from flowlens.sources.tables import read_if_written

_KINDS = {"string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType()}

# Lake rows: the 21 log columns (field 21 unpacked), labels, epoch seconds,
# and the UTC day as year/month/day partition columns.
LAKE_SCHEMA = T.StructType(
    [T.StructField(name, _KINDS[kind]) for name, kind in schemas.CONN_LOG_COLUMNS]
    + [
        T.StructField("label", T.StringType()),
        T.StructField("detailed_label", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
    ]
)


QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("field_count", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

PACKETS_SCHEMA = T.StructType(
    [
        T.StructField(name, T.LongType() if name == "missed_bytes" else T.DateType() if name == "insert_date" else T.StringType())
        for name in schemas.PACKETS_COLUMNS
    ]
)

ENDPOINT_SCHEMA = T.StructType(
    [
        T.StructField("uid", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("port", T.IntegerType()),
        T.StructField("bytes", T.StringType()),
        T.StructField("local", T.StringType()),
        T.StructField("packets", T.LongType()),
        T.StructField("ip_bytes", T.LongType()),
        T.StructField("insert_date", T.DateType()),
    ]
)


class LoadReconciliationError(RuntimeError):
    """A fact table does not hold exactly the staged rows of a day."""


@dataclass(frozen=True)
class StagedLake:
    """A lake folder written by this run; only such a lake may have days expired."""

    folder: str

    @property
    def path(self) -> str:
        """The cleaned flows."""
        return f"{self.folder}/kind=flows"

    @property
    def quarantine(self) -> str:
        """The malformed lines, each with its file, number and reason."""
        return f"{self.folder}/kind=malformed"


# Lake folders written by clean_captures in this process. Expiry deletes
# partitions only below one of these.
_WRITTEN_LAKES: set[str] = set()


def read_lake(spark: SparkSession, lake: str) -> DataFrame:
    """The lake's rows with their partition columns; empty when nothing was written yet."""
    df = read_if_written(spark.read.schema(LAKE_SCHEMA).option("basePath", lake), lake)
    if df is None:
        return spark.createDataFrame([], LAKE_SCHEMA)
    return live_rows(df, lake).select(*LAKE_SCHEMA.fieldNames())


# Days whose batches up to ``covered`` were merged into batch ``-1 - covered``.
MERGED_SCHEMA = "merged_year int, merged_month int, merged_day int, covered bigint"


def live_rows(df: DataFrame, lake: str) -> DataFrame:
    """Rows of a lake's listing or data that no merged file replaces.

    Lakes written as a whole have no batches, so all their rows are live.
    """
    if "batch_id" not in df.columns:
        return df
    merged = read_if_written(df.sparkSession.read.schema(MERGED_SCHEMA), f"{lake}/_merged")
    if merged is None:
        return df.where(F.col("batch_id") >= 0)
    days = ["merged_year", "merged_month", "merged_day"]
    latest = merged.groupBy(*days).agg(F.max("covered").alias("covered"))  # one row for each day
    same_day = [F.col(p).eqNullSafe(F.col(d)) for p, d in zip(schemas.LAKE_PARTITIONS, days)]
    covered = F.coalesce("covered", F.lit(-1))
    joined = df.join(F.broadcast(latest), same_day, "left")
    return joined.where((F.col("batch_id") > covered) | (F.col("covered").isNotNull() & (F.col("batch_id") == -1 - covered))).drop(*days, "covered")


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """Malformed lines with their file, number and reason; empty when there are none."""
    df = read_if_written(spark.read.schema(QUARANTINE_SCHEMA), quarantine)
    if df is None:
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return df.select(*QUARANTINE_SCHEMA.fieldNames())


def clean_captures(spark: SparkSession, conn_lines: DataFrame, folder: str, excluded=schemas.HONEYPOT_CAPTURES) -> StagedLake:
    """Write the cleaned lake and the quarantine of malformed lines; rerun-safe.

    Lines are parsed once and written by one job, so both parts appear
    together. The whole folder is replaced: a rerun never duplicates rows. Rows
    are rebalanced by day before the write: each day lands in few files, and
    adaptive execution splits a day that carries far more rows than others.
    """
    partitions = ["kind", *schemas.LAKE_PARTITIONS]
    (
        captures.sorted_lines(conn_lines, excluded)
        .hint("rebalance", *partitions)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partitions)
        .parquet(folder)
    )
    staged = StagedLake(folder)
    _WRITTEN_LAKES.add(staged.path)
    return staged


def write_lake(df: DataFrame, lake: str, mode: str = "append") -> None:
    """Write cleaned rows to a lake partitioned by ``year/month/day``.

    Rows are rebalanced by day first, so each day lands in few files and a
    heavy day is split by adaptive execution. With ``mode="overwrite"`` only
    the days present in ``df`` are replaced.
    """
    (
        df.hint("rebalance", *schemas.LAKE_PARTITIONS)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*schemas.LAKE_PARTITIONS)
        .parquet(lake)
    )


def read_lake_day(spark: SparkSession, lake: str, day) -> DataFrame:
    """One lake day, read through partition pruning; empty when the day is absent."""
    d = F.lit(day).cast("date")
    rows = read_lake(spark, lake)
    return rows.where((F.col("year") == F.year(d)) & (F.col("month") == F.month(d)) & (F.col("day") == F.dayofmonth(d)))


def staged_days(lake_rows: DataFrame) -> DataFrame:
    """Rows per lake day: ``day, staged_rows``."""
    return (
        lake_rows.where(F.col("year").isNotNull())
        .groupBy(facts.lake_day().alias("day"))
        .agg(F.count(F.lit(1)).alias("staged_rows"))
    )


def _lake_range(lake_rows: DataFrame, start=None, end=None) -> DataFrame:
    day = facts.lake_day()
    rows = lake_rows.where(F.col("year").isNotNull())
    if start is not None:
        rows = rows.where(day >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.where(day <= F.lit(end).cast("date"))
    return rows


def write_fact_days(df: DataFrame, path: str) -> None:
    """Replace, in the fact table at ``path``, exactly the days present in ``df``.

    Rows are rebalanced by day first, so each day is written by few tasks
    (few files per day) and adaptive execution splits a heavy day.
    """
    (
        df.hint("rebalance", "insert_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("insert_date")
        .parquet(path)
    )


def read_fact(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """A fact table of the warehouse folder; empty when never written."""
    schema = PACKETS_SCHEMA if table == "packets" else ENDPOINT_SCHEMA
    df = read_if_written(spark.read.schema(schema), f"{warehouse}/{table}")
    return spark.createDataFrame([], schema) if df is None else df.select(*schema.fieldNames())


def fact_day_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per ``(table_name, insert_date)`` of each given fact table."""
    parts = [
        df.groupBy("insert_date").agg(F.count(F.lit(1)).alias("loaded_rows")).withColumn("table_name", F.lit(name))
        for name, df in tables.items()
        if df is not None
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.select("table_name", "insert_date", "loaded_rows")


def reconcile(staged: DataFrame, loaded: DataFrame, table_names=schemas.FACT_TABLES) -> DataFrame:
    """Per table and staged day: staged rows, loaded rows (0 if none) and ``ok``."""
    # Each staged day is repeated once per table name (a fixed, tiny list).
    expanded = staged.withColumn("table_name", F.explode(F.array(*[F.lit(n) for n in table_names])))
    joined = expanded.join(
        loaded.withColumnRenamed("insert_date", "day"), ["table_name", "day"], "left"
    )
    return joined.select(
        "table_name",
        "day",
        "staged_rows",
        F.coalesce("loaded_rows", F.lit(0)).cast("bigint").alias("loaded_rows"),
        (F.col("staged_rows") == F.coalesce("loaded_rows", F.lit(0))).alias("ok"),
    )


def reconcile_days(lake_rows: DataFrame, fact_frames: dict[str, DataFrame]) -> DataFrame:
    """Staged lake counts per day against each fact table's rows for that day."""
    return reconcile(staged_days(lake_rows), fact_day_counts(fact_frames), tuple(fact_frames))


def raise_on_failures(report: DataFrame, what: str) -> None:
    """Raise when any report row has ``ok`` false."""
    bad = report.where(~F.col("ok")).limit(5).collect()
    if bad:
        raise LoadReconciliationError(f"{what} did not reconcile: {[r.asDict() for r in bad]}")


def load_days(
    spark: SparkSession, lake: str, warehouse: str, start=None, end=None, check: bool = True
) -> DataFrame:
    """Load every lake day in ``[start, end]`` into the three facts; return the reconciliation.

    One dynamic-overwrite write per table covers the whole range, so only the
    days in range are replaced. The report has one row per table and staged
    day; the run fails if any day does not reconcile.
    """
    rows = facts.stamp_insert_date(_lake_range(read_lake(spark, lake), start, end))
    tables = facts.fact_tables(rows)
    # One small row per staged day, kept in memory while the facts are written.
    staged = staged_days(_lake_range(read_lake(spark, lake), start, end)).cache()
    try:
        if staged.limit(1).count() == 0:
            return spark.createDataFrame(
                [], "table_name string, insert_date date, staged_rows bigint, loaded_rows bigint, ok boolean"
            )
        for name, df in tables.items():
            write_fact_days(df, f"{warehouse}/{name}")
        loaded = {name: _in_range(read_fact(spark, warehouse, name), start, end) for name in tables}
        # Checkpointed: the report stays valid however the tables change later.
        shared_dir(spark)
        report = reconcile(staged, fact_day_counts(loaded)).withColumnRenamed("day", "insert_date").checkpoint()
    finally:
        staged.unpersist()
    if check:
        raise_on_failures(report, "load")
    return report


def _in_range(df: DataFrame, start, end) -> DataFrame:
    if start is not None:
        df = df.where(F.col("insert_date") >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col("insert_date") <= F.lit(end).cast("date"))
    return df


def load_day(spark: SparkSession, lake: str, warehouse: str, day) -> DataFrame:
    """Load one lake day into the three facts, replacing only that day; reconcile.

    Returns the flow fact rows of the day as stored. A day without lake rows
    writes nothing and returns no rows.
    """
    report = load_days(spark, lake, warehouse, day, day)
    if report.limit(1).count() == 0:
        return spark.createDataFrame([], PACKETS_SCHEMA)
    return _in_range(read_fact(spark, warehouse, "packets"), day, day)


def expire_staged_days(spark: SparkSession, staged: StagedLake, fact_frames: dict[str, DataFrame]) -> DataFrame:
    """Delete lake days that all three facts hold completely; report every staged day.

    Only partitions of a lake written by this run are removed; a day that
    failed reconciliation is kept so it can be loaded again.
    """
    if staged.path not in _WRITTEN_LAKES:
        raise ValueError(f"{staged.path} was not written by clean_captures in this run; refusing to delete from it")
    shared_dir(spark)
    report = reconcile_days(read_lake(spark, staged.path), fact_frames)
    # The report is checkpointed before any deletion, so it never has to be
    # recomputed from lake files that are gone.
    per_day = (
        report.groupBy("day")
        .agg(F.count_if("ok").cast("int").alias("tables_ok"))
        .withColumn("expired", F.col("tables_ok") == F.lit(len(fact_frames)))
        .checkpoint()
    )
    # The expired days are at most one row per calendar day of the lake.
    remove_own_days(spark, staged.path, [r["day"] for r in per_day.where("expired").select("day").collect()])
    return per_day


def remove_own_days(spark: SparkSession, lake: str, days: list[dt.date]) -> None:
    """Delete the files of some lake days, if this process wrote the lake."""
    if lake not in _WRITTEN_LAKES:
        return
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for day in days:
        part = jvm.org.apache.hadoop.fs.Path(f"{lake}/year={day.year}/month={day.month}/day={day.day}")
        part.getFileSystem(conf).delete(part, True)


def read_conn_log_files(spark: SparkSession, root: str) -> DataFrame:
    """Every log line of a capture tree on disk as the 21 typed columns (see ``read_conn_log``)."""
    from flowlens.sources.capture_tree import read_capture_tree

    return captures.read_conn_log(read_capture_tree(spark, root))

"""Merging the small files that incremental ingest leaves in each lake day.

Every ingest batch adds files to the days its flows fall on, so a day ends up
with many small ones. Merging writes a day's rows anew as one more batch, checks
that they are the same rows, and then adds one line to the lake's record of
merged days. Until that line exists readers see the old files, from then on the
merged ones: a stop at any point neither loses nor doubles rows. Later batches
are untouched, and so is a day to which nothing was added.

Merged small files are deleted if this process wrote them. Others are no longer
read and are left to the store's own clean-up.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens import schemas
from flowlens.plans.lake import LAKE_SCHEMA, MERGED_SCHEMA, live_rows
from flowlens.streaming.ingest import own_batches

TARGET_BYTES = 128 << 20
DAY = schemas.LAKE_PARTITIONS
REPORT_SCHEMA = "year int, month int, day int, rows_before bigint, rows_after bigint, files_before bigint, files_after bigint, ok boolean"


class MergeError(RuntimeError):
    """Merged files do not hold the rows of the files they were to replace."""


def lake_files(spark: SparkSession, lake: str) -> DataFrame:
    """``path, length, year, month, day, batch_id`` of each data file; contents are not read."""
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(lake)
    return listed.select("path", "length", *DAY, F.col("batch_id").cast("bigint").alias("batch_id"))


def files_allowed(size: int, target: int) -> int:
    """Most files that a merged day of ``size`` bytes may have."""
    return 1 if size <= target else math.ceil(2 * size / target)


def _contents(rows: DataFrame) -> DataFrame:
    """Rows of each day and a sum over their contents that no order changes."""
    values = [F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in [*LAKE_SCHEMA.fieldNames(), "arrived_in"]]
    return rows.groupBy(*DAY).agg(F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*values).cast("decimal(38,0)")).alias("content"))


def _sizes(files: DataFrame) -> dict[tuple, tuple[int, int]]:
    """Files and bytes of each day: one entry for each calendar day."""
    rows = files.groupBy(*DAY).agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("size")).collect()
    return {tuple(r[c] for c in DAY): (r["files"], r["size"]) for r in rows}


def _write_merged(rows: DataFrame, days: dict[tuple, tuple[int, int]], lake: str) -> None:
    """Write the given days' rows as one batch each: ``days`` has files wanted and batch."""
    spark = rows.sparkSession
    plan = spark.createDataFrame([(*day, *wanted) for day, wanted in days.items()], "y int, m int, d int, files int, merged bigint")
    same_day = [F.col(a).eqNullSafe(F.col(b)) for a, b in zip(DAY, "ymd")]
    piece = F.pmod(F.xxhash64("uid", "ts", "response_host", "response_port"), F.col("files"))
    planned = rows.drop("batch_id").join(F.broadcast(plan), same_day).withColumn("piece", piece)
    (
        planned.repartition(sum(n for n, _ in days.values()), *DAY, "piece")
        .withColumnRenamed("merged", "batch_id")
        .drop("y", "m", "d", "files", "piece")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*DAY, "batch_id")
        .parquet(lake)
    )


def _commit(spark: SparkSession, lake: str, covered: dict[tuple, int]) -> None:
    """Let readers see the merged files. One file, so that it holds for all days or none."""
    rows = [(*day, last) for day, last in covered.items()]
    spark.createDataFrame(rows, MERGED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{lake}/_merged")


def _delete_own(spark: SparkSession, lake: str, batches: list[tuple]) -> None:
    """Delete merged batches of some days, given as ``year, month, day, batch_id``, that this process wrote."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    for *day, batch in batches:
        if (lake, batch) in own_batches:
            parts = [f"{name}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for name, v in zip(DAY, day)]
            folder = jvm.org.apache.hadoop.fs.Path("/".join([lake, *parts, f"batch_id={batch}"]))
            folder.getFileSystem(conf).delete(folder, True)


def compact(spark: SparkSession, lake: str, target: int = TARGET_BYTES) -> DataFrame:
    """Merge each day's files into ones of about ``target`` bytes, and report every day.

    A day of at most ``target`` bytes ends as one file, a larger one with at most
    twice its size divided by the target.
    """
    data = spark.read.option("basePath", lake).parquet(lake)
    live = live_rows(data, lake)
    files = live_rows(lake_files(spark, lake), lake)
    before, sizes = _contents(live).collect(), _sizes(files)  # one row for each calendar day
    small = {day for day, (n, size) in sizes.items() if n > files_allowed(size, target)}
    batches = [r for r in files.select(*DAY, "batch_id").distinct().collect() if tuple(r)[:3] in small]
    covered: dict[tuple, int] = {}
    for *day, batch in batches:  # a merged batch -1 - n covers all batches up to n
        covered[tuple(day)] = max(covered.get(tuple(day), 0), batch if batch >= 0 else -1 - batch)

    merged_sizes: dict[tuple, tuple[int, int]] = {}
    left = {day: sizes[day][1] for day in small}
    while left:
        _write_merged(live, {day: (math.ceil(size / target), -1 - covered[day]) for day, size in left.items()}, lake)
        merged_sizes |= _sizes(_of_batches(lake_files(spark, lake), covered))
        # Merged rows can take less room, and then need fewer files.
        left = {day: size for day in left for n, size in [merged_sizes[day]] if n > files_allowed(size, target)}

    after = {}
    if small:
        rewritten = spark.read.option("basePath", lake).parquet(lake)
        after = {tuple(r[c] for c in DAY): r for r in _contents(_of_batches(rewritten, covered)).collect()}
        for row in before:
            day = tuple(row[c] for c in DAY)
            if day in small and row != after.get(day):
                raise MergeError(f"merged files of {day} differ from the files they replace: {row}, {after.get(day)}")
        own_batches.update((lake, -1 - last) for last in covered.values())
        _commit(spark, lake, covered)
        _delete_own(spark, lake, [tuple(b) for b in batches])
    report = []
    for row in before:
        day = tuple(row[c] for c in DAY)
        n, size = merged_sizes.get(day, sizes[day])
        rows_after = after.get(day, row)["rows"]
        report.append((*day, row["rows"], rows_after, sizes[day][0], n, rows_after == row["rows"] and n <= files_allowed(size, target)))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def _of_batches(df: DataFrame, covered: dict[tuple, int]) -> DataFrame:
    """Of lake rows or files, those of the merged batches that cover the given days."""
    days = df.sparkSession.createDataFrame([(*day, -1 - last) for day, last in covered.items()], "y int, m int, d int, merged bigint")
    same = [F.col(a).eqNullSafe(F.col(b)) for a, b in zip([*DAY, "batch_id"], ["y", "m", "d", "merged"])]
    return df.join(F.broadcast(days), same, "left_semi")

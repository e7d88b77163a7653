"""Reading the warehouse and lookup tables stored as Parquet.

A table folder holds one Parquet dataset per table, ``{folder}/{name}.parquet``.
Reads are lazy: Spark prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a table folder."""
    return spark.read.parquet(table_path(folder, name))


def read_if_written(reader: DataFrameReader, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None while it has no files.

    Any other trouble in reading is raised: taking a damaged table for a new one
    would let rows in twice.
    """
    try:
        return reader.parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


class TableFolder:
    """Lazy access to the tables of one folder, by attribute name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)


def in_day_range(df: DataFrame, start=None, end=None, column: str = "insert_date") -> DataFrame:
    """Rows whose day column lies in the inclusive range ``[start, end]``.

    Either bound may be None for an open end. ``start`` after ``end`` gives
    no rows. The predicate is on a plain column, so it reaches the scan as a
    pushed filter or a partition filter.
    """
    c = F.col(column)
    if start is not None:
        df = df.where(c >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(c <= F.lit(end).cast("date"))
    return df

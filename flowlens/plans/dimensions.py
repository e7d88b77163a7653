"""Refreshing the three IP lookup dimensions from their source files.

All three sources are resolved before anything is written, so a missing
file fails the run with every dimension untouched. Each dimension is then
replaced as a whole and reconciled: the loaded row count must equal the
source row count, rows with NULL or repeated keys included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.plans.lake import LoadReconciliationError
from flowlens.sources import lookups


def replace_dimension(df: DataFrame, path: str) -> None:
    """Replace the dimension table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def reconcile_dimensions(sources: dict[str, DataFrame], loaded: dict[str, DataFrame]) -> DataFrame:
    """Per dimension: source rows, loaded rows and whether they are equal."""
    parts = []
    for name, src in sources.items():
        s = src.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), F.col("n").alias("source_rows"))
        l_ = loaded[name].agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table_name"), F.col("n").alias("loaded_rows")
        )
        parts.append(s.join(l_, "table_name"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.withColumn("ok", F.col("source_rows") == F.col("loaded_rows"))


def refresh_dimension_frames(spark: SparkSession, sources: dict[str, DataFrame], warehouse: str) -> DataFrame:
    """Write the given dimension frames to ``warehouse/{name}`` and reconcile."""
    for name, df in sources.items():
        replace_dimension(df, f"{warehouse}/{name}")
    loaded = {name: spark.read.parquet(f"{warehouse}/{name}") for name in sources}
    report = reconcile_dimensions(sources, loaded).cache()
    bad = report.where(~F.col("ok")).collect()
    if bad:
        raise LoadReconciliationError(f"dimension refresh did not reconcile: {[r.asDict() for r in bad]}")
    return report


def refresh_dimensions(
    spark: SparkSession, asn_csv: str, city_blocks_csv: str, city_locations_csv: str, warehouse: str
) -> DataFrame:
    """Three lookup CSVs to three dimension tables, reconciled.

    Reading resolves every path first: a missing file raises before any
    dimension is replaced.
    """
    sources = {
        "asn": lookups.read_asn_csv(spark, asn_csv),
        "city_blocks": lookups.read_city_blocks_csv(spark, city_blocks_csv),
        "city_locations": lookups.read_city_locations_csv(spark, city_locations_csv),
    }
    return refresh_dimension_frames(spark, sources, warehouse)

"""Connected components of a graph given as a table of edges.

Every round makes two kinds of stars. First each node hands its larger
neighbours to the smallest node it knows, then each node and its smaller
neighbours join the smallest of them. Paths shorten by a constant factor each
time, so long chains take few rounds, and no step gathers a node's neighbours
in one place: minima are pre-aggregated and joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.staging import staged


def _large_stars(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "near")
    least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
    return both.where("near > node").join(least, "node").select(F.col("near").alias("high"), F.col("least").alias("low"))


def _small_stars(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low"))).where("high > low").distinct()


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with.

    Nodes are of any one type with an order. NULL ends and loops count for
    nothing, so a node without another neighbour is not in the result.
    """
    a, b = F.col(left), F.col(right)
    table = staged(edges.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "edges")
    before = _mark(table)
    while True:
        table = staged(_small_stars(_large_stars(table).distinct()), "edges")
        after = _mark(table)
        if after == before:
            break
        before = after
    roots = table.select(F.col("low").alias("node")).distinct()
    return table.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )

"""Connected components of the host contact graph.

Vertices are hosts; an edge joins the two endpoints of a flow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.operators.components import connected_components


def contact_edges(originate: DataFrame, response: DataFrame) -> DataFrame:
    """Undirected host pairs of flows: endpoints matched on ``(uid, insert_date)``."""
    o = originate.select("uid", "insert_date", F.col("host").alias("a")).where(F.col("a").isNotNull())
    r = response.select("uid", "insert_date", F.col("host").alias("b")).where(F.col("b").isNotNull())
    pairs = o.join(r, ["uid", "insert_date"]).select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
    return pairs.where(F.col("src") != F.col("dst")).distinct()


def contact_vertices(originate: DataFrame, response: DataFrame) -> DataFrame:
    """Every non-NULL host of either endpoint table."""
    return (
        originate.select(F.col("host").alias("id"))
        .union(response.select(F.col("host").alias("id")))
        .where(F.col("id").isNotNull())
        .distinct()
    )


def host_contact_components(originate: DataFrame, response: DataFrame) -> DataFrame:
    """One row per host: its component (smallest host in it) and the component's size."""
    found = connected_components(contact_edges(originate, response), "src", "dst")
    hosts = contact_vertices(originate, response).join(found, F.col("id") == F.col("node"), "left")
    comps = hosts.select("id", F.coalesce("component", "id").alias("comp"))
    sizes = comps.groupBy("comp").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "comp").select(F.col("id").alias("host"), F.col("comp").alias("component"), "component_size")

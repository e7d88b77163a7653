"""How an infection could have spread from host to host, in the order of contacts.

A contact infects only if one side was infected in an earlier second. Each
round passes on the infections that the round before found or moved to an
earlier time, until none changes; a contact that came too early for one
infection is tried again only if the infecting host turns out to have been
infected earlier. Rounds are bounded by the longest chain of infections, not
by the number of hosts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions import epoch_timestamp, parse_bigint
from flowlens.staging import staged


def contacts(flows: DataFrame) -> DataFrame:
    """Malicious contacts in both directions: ``source`` can infect ``host`` at ``second``."""
    known = flows.where(F.col("label") == "Malicious").select(
        parse_bigint("timestamp").alias("second"), F.col("originate_host").alias("a"), F.col("response_host").alias("b")
    ).where("second IS NOT NULL AND a IS NOT NULL AND b IS NOT NULL").distinct()
    ways = F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("host")), F.struct(F.col("b").alias("source"), F.col("a").alias("host")))
    return known.select("second", F.inline(ways)).where("source != host").distinct()


def first_originators(flows: DataFrame) -> DataFrame:
    """Originating hosts of the earliest malicious flows, as ``host``."""
    timed = flows.where(F.col("label") == "Malicious").select("originate_host", parse_bigint("timestamp").alias("second"))
    earliest = timed.agg(F.min("second")).scalar()
    return timed.where((F.col("second") == earliest) & F.col("originate_host").isNotNull()).select(F.col("originate_host").alias("host")).distinct()


def infection_spread(flows: DataFrame, first: DataFrame | None = None) -> DataFrame:
    """Each infected host, when and by whom it was infected, and its generation.

    ``first`` lists the hosts infected from the start, by default the
    originators of the earliest contacts.
    """
    links = staged(contacts(flows), "contacts")
    start = staged((first_originators(flows) if first is None else first.select("host").distinct()), "first-infected")
    links = links.join(start, "host", "left_anti")  # these can't be infected again
    # NULL stands for the start, which is before every contact.
    infected = staged(start.withColumn("at", F.lit(None).cast("bigint")), "infected")
    moved = infected
    while moved.limit(1).count():
        spreading = moved.select(F.col("host").alias("source"), F.col("at").alias("since"))
        reached = links.join(spreading, "source").where("since IS NULL OR second > since").groupBy("host").agg(F.min("second").alias("reached"))
        earlier = infected.select("host", "at").join(reached, "host", "right").where("at IS NULL OR reached < at")
        moved = staged(earlier.select("host", F.col("reached").alias("at")), "newly-infected")
        infected = staged(infected.join(moved, "host", "left_anti").unionByName(moved), "infected")

    sources = infected.select(F.col("host").alias("source"), F.col("at").alias("since"))
    causes = links.join(infected, "host").where("second = at").join(sources, "source").where("since IS NULL OR since < at")
    tree = staged(causes.groupBy("host", "at").agg(F.min("source").alias("by")), "infections")
    return _with_generations(tree, start).select("host", epoch_timestamp(F.col("at").cast("string")).alias("infected_at"), F.col("by").alias("infected_by"), "generation")


def _with_generations(tree: DataFrame, start: DataFrame) -> DataFrame:
    """Steps from the start: each round doubles how far a host has looked back."""
    roots = start.select("host", F.col("host").alias("ancestor"), F.lit(0).alias("steps"))
    paths = tree.select("host", F.col("by").alias("ancestor"), F.lit(1).alias("steps")).unionByName(roots)
    while True:
        further = paths.select(F.col("host").alias("ancestor"), F.col("ancestor").alias("next"), F.col("steps").alias("more"))
        paths = staged(paths.join(further, "ancestor").select("host", F.col("next").alias("ancestor"), (F.col("steps") + F.col("more")).alias("steps")), "generations")
        if not paths.join(start, paths["ancestor"] == start["host"], "left_anti").limit(1).count():
            break
    known = start.select("host", F.lit(None).cast("bigint").alias("at"), F.lit(None).cast("string").alias("by")).unionByName(tree)
    return known.join(paths.select("host", F.col("steps").alias("generation")), "host")

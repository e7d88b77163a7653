"""Mix sources to target weights by Poisson replication.

A source's repetition rate is the number of times each of its documents should
appear on average. Every document draws its own count from the Poisson
distribution with that mean, by inverting the distribution at a number that a
seeded hash of the document gives, so a rerun draws the same. Documents are
then repeated by their counts and dealt out in random order over all
partitions. No pass over the data depends on another document's draw.

Sources are compared exactly; NULL is a source of its own. Documents of a
source without a rate are left out. Rows that repeat whole draw the same count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.storage import without
from flowlens.staging import staged

#: A larger mean is drawn as the sum of several means of at most this size.
PART = 32.0
#: Possible counts for one part; more have a chance below 1e-16.
COUNTS = 110


def tempered_rates(docs: DataFrame, temperature: float = 0.7, epochs: float = 1.0, source: str = "source") -> DataFrame:
    """Rates that give each source a weight of its size to a power.

    At 1 the mix stays as it is; towards 0 all sources weigh the same. The mix
    has ``epochs`` times as many documents as ``docs`` on average.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.count("*").alias("n"))
    weighed = staged(sizes.withColumn("weight", F.pow("n", F.lit(temperature))), "source-sizes")
    # One row, or none for an empty table.
    total = weighed.agg(F.sum("n").alias("n"), F.sum("weight").alias("weight")).first()
    if not total["n"]:
        return weighed.select("source", F.lit(0.0).alias("rate"))
    return weighed.select("source", (F.col("weight") / total["weight"] * total["n"] * epochs / F.col("n")).alias("rate"))


def _distribution(mean: Column) -> Column:
    """The chance of at most 0, 1, 2, ... for a Poisson mean up to ``PART``."""
    start = F.struct(F.exp(-mean).alias("term"), F.array(F.exp(-mean)).alias("sums"))
    steps = F.sequence(F.lit(1), F.lit(COUNTS))

    def add(state: Column, k: Column) -> Column:
        term = state["term"] * mean / k
        return F.struct(term.alias("term"), F.array_append(state["sums"], F.element_at(state["sums"], -1) + term).alias("sums"))

    return F.aggregate(steps, start, add, lambda state: F.filter(state["sums"], lambda p: p < 1 - 1e-16))


def mix(docs: DataFrame, rates: DataFrame, seed: int = 0, source: str = "source", key: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    """``docs`` repeated to their source's ``rate`` and shuffled globally.

    ``rates`` (``source``, ``rate``) is written first, so that the planner knows
    its size and broadcasts it only while it is small.
    """
    parts = F.greatest(F.ceil(F.col("rate") / PART), F.lit(1))
    table = staged(
        rates.where(F.col("rate") > 0).select(
            F.col("source").alias("_source"), parts.alias("_parts"), _distribution(F.col("rate") / parts).alias("_sums")
        ),
        "mixing-rates",
    )
    identity = F.xxhash64(*[F.col(c) for c in key], F.lit(seed))

    def draw(part: Column) -> Column:
        at = F.shiftrightunsigned(F.xxhash64(F.col("_id"), part), 11) / float(1 << 53)
        return F.size(F.filter("_sums", lambda p: p <= at))

    placed = without(docs, "_id", "_source", "_parts", "_sums", "_count", "_copy", "_drawn").withColumn("_id", identity)
    counted = placed.join(table, F.col(source).eqNullSafe(F.col("_source"))).withColumn(
        "_count", F.aggregate(F.sequence(F.lit(1).cast("long"), F.col("_parts")), F.lit(0), lambda n, part: n + draw(part))
    )
    repeated = counted.select(
        *[counted[f"`{c}`"] for c in placed.columns], F.posexplode(F.array_repeat(F.lit(True), F.col("_count"))).alias("_copy", "_drawn")
    )
    order = F.xxhash64("_id", "_copy", F.lit("order"))
    return repeated.withColumn("_id", order).repartition("_id").sortWithinPartitions("_id").drop("_id", "_copy", "_drawn")

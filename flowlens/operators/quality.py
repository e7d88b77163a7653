"""Warehouse checks that stand in for constraints the storage does not enforce.

Parquet tables have no primary keys, NOT NULL constraints or foreign keys,
so those rules are checked as data: each check returns a small report
DataFrame. Counts are computed with one aggregation per table; table-level
reports are combined with ``unionByName`` rather than joins of one-row
frames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions import cidr_block_size, day_label
from flowlens.operators.sizing import BROADCAST_BYTES, broadcast_if_small

#: Declared keys of the warehouse and lookup tables.
TABLE_KEYS = {
    "packets": ["uid", "originate_network_id", "response_network_id", "insert_date"],
    "originate_packets": ["uid", "insert_date"],
    "response_packets": ["uid", "insert_date"],
    "asn": ["network_id"],
    "city_blocks": ["network_id"],
    "city_locations": ["geoname_id"],
}

#: Columns declared NOT NULL (required and key columns).
REQUIRED_COLUMNS = {
    "packets": ["uid", "originate_network_id", "response_network_id", "insert_date"],
    "originate_packets": ["uid", "insert_date"],
    "response_packets": ["uid", "insert_date"],
    "asn": ["network_id"],
    "city_blocks": ["network_id", "geoname_id", "registered_country_geoname_id", "represented_country_geoname_id"],
    "city_locations": ["geoname_id"],
}


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def duplicate_keys(tables: Mapping[str, DataFrame], keys: Mapping[str, list[str]] = TABLE_KEYS) -> DataFrame:
    """Key values held by two or more rows, per table; keys with a NULL part are left out."""
    parts = []
    for name, df in tables.items():
        cols = keys[name]
        complete = F.lit(True)
        for c in cols:
            complete = complete & F.col(c).isNotNull()
        # Group on the typed key columns and build the text key only for the
        # few repeated keys, instead of formatting a string for every row.
        key_value = F.concat_ws("|", *[F.col(c).cast("string") for c in cols])
        parts.append(
            df.where(complete)
            .groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(name).alias("table_name"), key_value.alias("key_value"), "occurrences")
        )
    return _union(parts)


def null_violations(tables: Mapping[str, DataFrame], required: Mapping[str, list[str]] = REQUIRED_COLUMNS) -> DataFrame:
    """NULL counts of each required column, zero counts included, with the table's row count."""
    parts = []
    for name, df in tables.items():
        cols = required[name]
        counts = df.agg(
            F.count(F.lit(1)).alias("total_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]
        )
        stacked = counts.select(
            "total_rows",
            F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in cols])),
        )
        parts.append(stacked.select(F.lit(name).alias("table_name"), "column_name", "null_rows", "total_rows"))
    return _union(parts)


PLACE_ID_COLUMNS = ["geoname_id", "registered_country_geoname_id", "represented_country_geoname_id"]


def orphan_block_places(
    blocks: DataFrame, locations: DataFrame, max_bytes: int | None = BROADCAST_BYTES
) -> DataFrame:
    """Blocks whose place or country ids point at no place, one row per block and id column."""
    ids = blocks.select(
        "network",
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("id_column"), F.col(c).alias("missing_id")) for c in PLACE_ID_COLUMNS])
        ),
    ).where(F.col("missing_id").isNotNull())
    known = broadcast_if_small(locations.select(F.col("geoname_id").alias("missing_id")).distinct(), max_bytes)
    return ids.join(known, "missing_id", "left_anti").select("network", "id_column", "missing_id").distinct()


def owner_network_summary(asn: DataFrame) -> DataFrame:
    """Per owner name: distinct AS numbers, distinct blocks and IPv4 addresses held."""
    rows = asn.select("network", "autonomous_system_number", "autonomous_system_organization").distinct().where(
        F.col("autonomous_system_organization").isNotNull()
    )
    blocks = (
        rows.select("autonomous_system_organization", "network")
        .distinct()
        .groupBy("autonomous_system_organization")
        .agg(F.count(F.lit(1)).alias("blocks"), F.sum(cidr_block_size("network")).cast("bigint").alias("addresses"))
    )
    numbers = rows.groupBy("autonomous_system_organization").agg(
        F.count_distinct("autonomous_system_number").alias("as_numbers")
    )
    return numbers.join(blocks, "autonomous_system_organization").select(
        "autonomous_system_organization", "as_numbers", "blocks", "addresses"
    )


def _row_hash(df: DataFrame, seed: int) -> Column:
    # A hash skips NULLs, so each value goes with a mark of whether it is NULL.
    return F.xxhash64(F.lit(seed), *[c for name in df.columns for c in (F.col(name), F.col(name).isNull())])


def duplicate_fact_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Exact repeated rows per fact table and load day (NULL equals NULL).

    Rows are compared by two 64-bit hashes with different seeds, so the
    shuffle carries 20 bytes a row at any table size, after a partial count.
    Among 10^12 different rows, the chance that any two agree in both hashes
    is below one in 10^13.
    """
    parts = []
    for name, df in tables.items():
        hashed = df.select("insert_date", _row_hash(df, 1).alias("_h1"), _row_hash(df, 2).alias("_h2"))
        counted = hashed.groupBy("insert_date", "_h1", "_h2").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        parts.append(
            counted.groupBy("insert_date")
            .agg(F.sum(F.col("n") - 1).cast("bigint").alias("extra_rows"), F.count(F.lit(1)).alias("distinct_repeated"))
            .select(F.lit(name).alias("table_name"), "insert_date", "extra_rows", "distinct_repeated")
        )
    return _union(parts)


def uid_reuse_across_days(packets: DataFrame) -> DataFrame:
    """Uids present on two or more load days.

    Rows are first counted per ``(uid, insert_date)`` with a map-side
    partial count, so even a uid holding a large share of all rows reaches
    the second aggregation as one row per day.
    """
    per_day = packets.groupBy("uid", "insert_date").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_day.groupBy("uid")
        .agg(
            F.count("insert_date").alias("days"),
            F.min("insert_date").alias("first_day"),
            F.max("insert_date").alias("last_day"),
            F.sum("n").cast("bigint").alias("rows"),
        )
        .where(F.col("days") >= 2)
    )


def late_loaded_flows(packets: DataFrame) -> DataFrame:
    """Flows loaded under a day other than their event day, per load day and event day."""
    from flowlens.functions import epoch_date

    dated = packets.select("insert_date", epoch_date("timestamp").alias("event_day")).where(
        F.col("event_day").isNotNull() & (F.col("event_day") != F.col("insert_date"))
    )
    counts = dated.groupBy("insert_date", "event_day").agg(F.count(F.lit(1)).alias("flows"))
    return counts.select(
        "insert_date", "event_day", F.datediff("insert_date", "event_day").cast("int").alias("lag_days"), "flows"
    )


def missing_endpoint_rows(packets: DataFrame, originate: DataFrame, response: DataFrame) -> DataFrame:
    """Per load day, flows lacking an originator row, a responder row, or both.

    The three tables' keys are tagged and stacked, so one aggregation on
    ``(uid, insert_date)`` (with map-side partial counts) replaces three
    joins.
    """
    keys = ["uid", "insert_date"]
    zero, one = F.lit(0), F.lit(1)
    stacked = (
        packets.select(*keys, one.alias("p"), zero.alias("o"), zero.alias("r"))
        .unionByName(originate.select(*keys, zero.alias("p"), one.alias("o"), zero.alias("r")))
        .unionByName(response.select(*keys, zero.alias("p"), zero.alias("o"), one.alias("r")))
    )
    per_key = stacked.groupBy(*keys).agg(
        F.sum("p").alias("n"), F.max("o").alias("has_o"), F.max("r").alias("has_r")
    )
    no_o, no_r = F.col("has_o") == 0, F.col("has_r") == 0
    return (
        per_key.where((F.col("n") > 0) & (no_o | no_r))
        .groupBy("insert_date")
        .agg(
            F.sum(F.when(no_o, F.col("n")).otherwise(0)).cast("bigint").alias("no_originate"),
            F.sum(F.when(no_r, F.col("n")).otherwise(0)).cast("bigint").alias("no_response"),
            F.sum(F.when(no_o & no_r, F.col("n")).otherwise(0)).cast("bigint").alias("no_either"),
        )
    )


def fact_rows_by_day(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per fact table and load day."""
    return _union(
        [
            df.groupBy("insert_date")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "insert_date", "row_count")
            for name, df in tables.items()
        ]
    )


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Total rows of every table."""
    return _union(
        [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    )


def fact_count_parity(packets: DataFrame, originate: DataFrame, response: DataFrame) -> DataFrame:
    """One row: the three fact totals and whether they are equal."""
    tagged = _union(
        [
            packets.select(F.lit("packets").alias("t")),
            originate.select(F.lit("originate").alias("t")),
            response.select(F.lit("response").alias("t")),
        ]
    )
    counts = tagged.agg(
        F.count_if(F.col("t") == "packets").alias("packets_rows"),
        F.count_if(F.col("t") == "originate").alias("originate_rows"),
        F.count_if(F.col("t") == "response").alias("response_rows"),
    )
    return counts.withColumn(
        "equal", (F.col("packets_rows") == F.col("originate_rows")) & (F.col("originate_rows") == F.col("response_rows"))
    )


def partition_alignment(packets: DataFrame, originate: DataFrame, response: DataFrame) -> DataFrame:
    """Loaded days of the three facts side by side, matched by date."""
    tagged = _union(
        [
            packets.select("insert_date").distinct().withColumn("t", F.lit("packets")),
            originate.select("insert_date").distinct().withColumn("t", F.lit("originate")),
            response.select("insert_date").distinct().withColumn("t", F.lit("response")),
        ]
    )
    days = tagged.groupBy("insert_date").agg(
        F.bool_or(F.col("t") == "packets").alias("in_packets"),
        F.bool_or(F.col("t") == "originate").alias("in_originate"),
        F.bool_or(F.col("t") == "response").alias("in_response"),
    )
    return days.withColumn("aligned", F.col("in_packets") & F.col("in_originate") & F.col("in_response")).orderBy(
        "insert_date"
    )


def list_loaded_days(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each table's loaded days in date order, with label, bounds and 1-based position."""
    days = _union(
        [df.select("insert_date").distinct().withColumn("table_name", F.lit(name)) for name, df in tables.items()]
    )
    order = Window.partitionBy("table_name").orderBy("insert_date")
    return days.select(
        "table_name",
        "insert_date",
        day_label("insert_date").alias("day_label"),
        F.col("insert_date").alias("day_start"),
        F.date_add("insert_date", 1).alias("day_end"),
        F.row_number().over(order).cast("int").alias("position"),
    )


def join_probe(
    packets: DataFrame, originate: DataFrame, response: DataFrame, blocks: DataFrame, locations: DataFrame, asn: DataFrame
) -> DataFrame:
    """One row: ``ok`` is true when at least one flow resolves through all six tables.

    Only existence counts, so every join is a semi-join on narrow keys and no
    repeated row multiplies.
    """
    located = blocks.select("network_id", "geoname_id").join(locations.select("geoname_id"), "geoname_id", "left_semi")
    networks = located.select("network_id").join(asn.select("network_id"), "network_id", "left_semi")
    flows = packets.select("uid", "insert_date", F.col("response_network_id").alias("network_id"))
    resolved = flows.join(broadcast_if_small(networks), "network_id", "left_semi")
    for endpoint in (originate, response):
        resolved = resolved.join(endpoint.select("uid", "insert_date"), ["uid", "insert_date"], "left_semi")
    return resolved.limit(1).agg((F.count(F.lit(1)) > 0).alias("ok"))


def review_warehouse_quality(alignment: DataFrame, parity: DataFrame, probe: DataFrame) -> DataFrame:
    """Pass or fail, with a failure count, for alignment, count parity and the join probe."""
    a = alignment.agg(F.count_if(~F.col("aligned")).alias("failures")).select(
        F.lit("partition_alignment").alias("check_name"), (F.col("failures") == 0).alias("passed"), "failures"
    )
    counts = [F.col("packets_rows"), F.col("originate_rows"), F.col("response_rows")]
    p = parity.select(
        F.lit("fact_count_parity").alias("check_name"),
        F.col("equal").alias("passed"),
        (F.greatest(*counts) - F.least(*counts)).cast("bigint").alias("failures"),
    )
    j = probe.select(
        F.lit("join_probe").alias("check_name"),
        F.col("ok").alias("passed"),
        F.when(F.col("ok"), F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("failures"),
    )
    return _union([a, p, j])

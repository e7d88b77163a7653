"""The analysis job: four report tables for a date range.

Reports read only the days in range (the ``insert_date`` predicate reaches
the scan) and the flow table only once, write each table to its own
folder, and are returned together, tagged by report, for inspection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.operators import reports
from flowlens.sources.tables import in_day_range

REPORT_COLUMNS = [
    ("report", "string"),
    ("rank", "int"),
    ("country_name", "string"),
    ("country_iso_code", "string"),
    ("iso3", "string"),
    ("detailed_label", "string"),
    ("autonomous_system_organization", "string"),
    ("count", "bigint"),
]


def _tagged(df: DataFrame, report: str) -> DataFrame:
    present = set(df.columns)
    cols = [F.lit(report).alias("report")]
    for name, kind in REPORT_COLUMNS[1:]:
        cols.append((F.col(name) if name in present else F.lit(None)).cast(kind).alias(name))
    return df.select(*cols)


def traffic_report(
    packets: DataFrame,
    located: DataFrame,
    asn: DataFrame,
    codes: DataFrame,
    start=None,
    end=None,
    out: str | None = None,
) -> DataFrame:
    """Flows by country, top labels, attacks by country and top attacked owners.

    The flow table is read once: a single aggregation with two grouping
    sets counts flows and Attack flows per responder network and flows per
    detailed label. The four reports are derived from that small result.
    With ``out`` the result is kept in memory while each report is written
    to ``{out}/{report}`` (replacing it), and the returned union reads the
    written tables back.
    """
    rows = in_day_range(packets, start, end)
    counted = rows.groupingSets(
        [["response_network_id"], ["detailed_label"]], "response_network_id", "detailed_label"
    ).agg(
        F.count(F.lit(1)).alias("flows"),
        F.count_if(F.col("detailed_label") == F.lit(reports.ATTACK)).alias("attacks"),
        F.grouping_id().alias("grouping"),
    )
    if out:
        counted = counted.persist()
    networks = counted.where((F.col("grouping") == 1) & F.col("response_network_id").isNotNull())
    labels = counted.where((F.col("grouping") == 2) & F.col("detailed_label").isNotNull()).select(
        "detailed_label", F.col("flows").alias("count")
    )
    owner = ["autonomous_system_organization"]
    tables = {
        "countries": reports.countries_from_network_counts(networks, located, codes, "flows"),
        "labels": reports.top_k(labels, ["detailed_label"], 5),
        "attack_countries": reports.countries_from_network_counts(
            networks.where(F.col("attacks") > 0), located, codes, "attacks"
        ),
        "attack_owners": reports.top_k(
            reports.owners_from_network_counts(networks.where(F.col("attacks") > 0), located, asn, owner, "attacks"),
            owner,
            5,
        ),
    }
    if out:
        spark = packets.sparkSession
        for name, df in tables.items():
            df.coalesce(1).write.mode("overwrite").parquet(f"{out}/{name}")
        counted.unpersist()
        tables = {name: spark.read.parquet(f"{out}/{name}") for name in tables}
    result = None
    for name, df in tables.items():
        part = _tagged(df, name)
        result = part if result is None else result.unionByName(part)
    return result

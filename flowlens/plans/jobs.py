"""Runnable jobs over a folder of tables.

Each job takes a session and the folder that holds the tables
(``{folder}/{name}.parquet``) and returns a DataFrame. Jobs that write
(the lake, the facts, reports) put their output in a fresh folder under the
session's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import approx, captures, devices, enrich, facts, graph, learn, quality, reports, servers, spread
from flowlens.plans import daily, host_sketches, lake, reporting
from flowlens.session import new_run_dir, use_utc
from flowlens.sources import lookups
from flowlens.sources.tables import TableFolder, in_day_range


class Warehouse:
    """The warehouse and lookup tables of one folder, with keys added."""

    def __init__(self, spark: SparkSession, folder: str):
        use_utc(spark)
        self.spark = spark
        self.t = TableFolder(spark, folder)

    @property
    def conn_lines(self) -> DataFrame:
        return self.t.conn_lines

    @property
    def packets(self) -> DataFrame:
        return self.t.packets

    @property
    def originate(self) -> DataFrame:
        return self.t.originate_packets

    @property
    def response(self) -> DataFrame:
        return self.t.response_packets

    @property
    def asn(self) -> DataFrame:
        return lookups.read_asn(self.t.asn)

    @property
    def blocks(self) -> DataFrame:
        return lookups.read_city_blocks(self.t.city_blocks)

    @property
    def locations(self) -> DataFrame:
        return lookups.read_city_locations(self.t.city_locations)

    @property
    def codes(self) -> DataFrame:
        return self.t.country_codes

    @property
    def located(self) -> DataFrame:
        return enrich.locate_blocks(self.blocks, self.locations)


# --- lookups ---------------------------------------------------------------


def read_asn(spark: SparkSession, folder: str) -> DataFrame:
    """The owner lookup with its three-octet key."""
    return Warehouse(spark, folder).asn


def read_city_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """The block lookup with its three-octet key."""
    return Warehouse(spark, folder).blocks


def read_city_locations(spark: SparkSession, folder: str) -> DataFrame:
    """The place lookup, unchanged."""
    return Warehouse(spark, folder).locations


def locate_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks with their places."""
    return Warehouse(spark, folder).located


# --- enrichment ------------------------------------------------------------


def enrich_geo(spark: SparkSession, folder: str) -> DataFrame:
    """Every flow with its responder block and place."""
    w = Warehouse(spark, folder)
    return enrich.enrich_geo(w.packets, w.located)


def enrich_asn(spark: SparkSession, folder: str) -> DataFrame:
    """Geo-enriched flows with owners through the matched block."""
    w = Warehouse(spark, folder)
    return enrich.enrich_asn(w.packets, w.located, w.asn)


def enrich_asn_direct(spark: SparkSession, folder: str) -> DataFrame:
    """Every flow with the owner of its own network key."""
    w = Warehouse(spark, folder)
    return enrich.enrich_asn_direct(w.packets, w.asn)


def assemble_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Flows joined with both endpoints."""
    w = Warehouse(spark, folder)
    return enrich.assemble_flows(w.packets, w.originate, w.response)


def fully_resolved_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Flows resolving through all six tables."""
    w = Warehouse(spark, folder)
    return enrich.fully_resolved_flows(w.packets, w.originate, w.response, w.blocks, w.locations, w.asn)


def enrich_geo_by_containment(spark: SparkSession, folder: str) -> DataFrame:
    """Responders located by longest-prefix containment."""
    w = Warehouse(spark, folder)
    return enrich.enrich_geo_by_containment(w.response, w.blocks, w.locations)


def containment_vs_prefix_gap(spark: SparkSession, folder: str) -> DataFrame:
    """How the three-octet rule and containment differ on responder rows."""
    w = Warehouse(spark, folder)
    return enrich.containment_vs_prefix_gap(w.response, w.blocks)


# --- reports ---------------------------------------------------------------


def attacks_by_country(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Attack flows per responder country, with iso3."""
    w = Warehouse(spark, folder)
    return reports.attacks_by_country(w.packets, w.located, w.codes, start, end)


def flows_by_country(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """All flows per responder country, with iso3."""
    w = Warehouse(spark, folder)
    return reports.flows_by_country(w.packets, w.located, w.codes, start, end)


def attacks_by_country_daily(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Attack flows per day and responder country."""
    w = Warehouse(spark, folder)
    return reports.attacks_by_country_daily(w.packets, w.located, start, end)


def attack_rate_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Located flows, Attack flows and Attack share per country."""
    w = Warehouse(spark, folder)
    return reports.attack_rate_by_country(w.packets, w.located)


def traffic_by_continent(spark: SparkSession, folder: str) -> DataFrame:
    """Flows, malicious and Attack flows per continent."""
    w = Warehouse(spark, folder)
    return reports.traffic_by_continent(w.packets, w.located)


def attacks_by_organization(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Attack flows per owner name, through the matched block."""
    w = Warehouse(spark, folder)
    return reports.attacks_by_organization(w.packets, w.located, w.asn, start, end)


def top_attack_organizations(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """The five owners receiving the most Attack flows."""
    w = Warehouse(spark, folder)
    return reports.top_attack_organizations(w.packets, w.located, w.asn, start, end)


def attacks_by_country_and_organization(spark: SparkSession, folder: str) -> DataFrame:
    """Attack flows per country and owner name."""
    w = Warehouse(spark, folder)
    return reports.attacks_by_country_and_organization(w.packets, w.located, w.asn)


def flows_by_label(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Flows per detailed label."""
    return reports.flows_by_label(Warehouse(spark, folder).packets, start, end)


def top_labels(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """The five most frequent detailed labels."""
    return reports.top_labels(Warehouse(spark, folder).packets, start, end)


def daily_label_trend(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Flows and share per day and detailed label."""
    return reports.daily_label_trend(Warehouse(spark, folder).packets, start, end)


def protocol_service_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Flows and days per protocol, service and label."""
    return reports.protocol_service_mix(Warehouse(spark, folder).packets)


def bytes_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic volume and mean duration per detailed label."""
    w = Warehouse(spark, folder)
    return reports.bytes_by_label(w.packets, w.originate, w.response)


def top_attacked_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """The ten responder hosts receiving the most Attack flows."""
    w = Warehouse(spark, folder)
    return reports.top_attacked_hosts(w.packets, w.originate, w.response)


def originator_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per originating host and day activity profile."""
    w = Warehouse(spark, folder)
    return reports.originator_activity(w.packets, w.originate, w.response)


def unresolved_responders(spark: SparkSession, folder: str) -> DataFrame:
    """Responder networks with traffic but no city block."""
    w = Warehouse(spark, folder)
    return reports.unresolved_responders(w.packets, w.blocks, w.asn)


def attack_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Flows whose detailed label is exactly Attack."""
    return facts.filter_label(Warehouse(spark, folder).packets, "Attack")


def flows_in_day_range(spark: SparkSession, folder: str, start="2026-03-01", end="2026-03-31") -> DataFrame:
    """Flow fact rows loaded on days in ``[start, end]`` (default: March 2026)."""
    return in_day_range(Warehouse(spark, folder).packets, start, end)


def preview_flows(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ``n`` flows in a fixed order."""
    return reports.preview_flows(Warehouse(spark, folder).packets, n)


# --- capture tree ------------------------------------------------------------


def read_conn_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every log line as the 21 typed columns, malformed lines visible."""
    return captures.read_conn_log(Warehouse(spark, folder).conn_lines)


def malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine report of lines that cannot become flows."""
    return captures.malformed_lines(Warehouse(spark, folder).conn_lines)


def exclude_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines without the honeypot captures."""
    return captures.exclude_captures(Warehouse(spark, folder).conn_lines)


def capture_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """One audit row per capture file."""
    return captures.capture_file_inventory(Warehouse(spark, folder).conn_lines)


def unsplit_label_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Flow lines whose field 21 does not unpack into three parts."""
    return captures.unsplit_label_lines(Warehouse(spark, folder).conn_lines)


def late_lines_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Flows older than their file's open day, per file and flow day."""
    return captures.late_lines_by_file(Warehouse(spark, folder).conn_lines)


def flows_by_capture_day(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned flow volume per capture and day."""
    return captures.flows_by_capture_day(Warehouse(spark, folder).conn_lines)


def duplicate_file_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Files delivered more than once."""
    return captures.duplicate_file_deliveries(Warehouse(spark, folder).conn_lines)


# --- lake and daily load -------------------------------------------------------


def _build_lake(spark: SparkSession, folder: str, run: str) -> lake.StagedLake:
    return lake.clean_captures(spark, Warehouse(spark, folder).conn_lines, f"{run}/lake")


def clean_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned lake from the capture tree and return its rows."""
    staged = _build_lake(spark, folder, new_run_dir(spark, "clean_captures"))
    return lake.read_lake(spark, staged.path)


def endpoint_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Both endpoint rows of every cleaned lake row."""
    lake_rows = captures.clean_flows(Warehouse(spark, folder).conn_lines)
    return facts.endpoint_facts(facts.stamp_insert_date(lake_rows))


def load_day(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """Build the lake, load one day (default: the first lake day) into the facts, return its flow rows."""
    run = new_run_dir(spark, "load_day")
    staged = _build_lake(spark, folder, run)
    if day is None:
        first = lake.read_lake(spark, staged.path).agg(F.min(F.make_date("year", "month", "day"))).first()[0]
        if first is None:
            return spark.createDataFrame([], lake.PACKETS_SCHEMA)
        day = first.isoformat()
    return lake.load_day(spark, staged.path, f"{run}/warehouse", day)


def backfill_days(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Build the lake and load every day in ``[start, end]``; report per table and day."""
    run = new_run_dir(spark, "backfill_days")
    staged = _build_lake(spark, folder, run)
    return lake.load_days(spark, staged.path, f"{run}/warehouse", start, end)


def _given_facts(w: Warehouse) -> dict[str, DataFrame]:
    return {"packets": w.packets, "originate_packets": w.originate, "response_packets": w.response}


def reconcile_days(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Staged lake counts per day against the folder's fact tables.

    The report is written next to the lake. With ``strict`` the call then
    raises when any row is not ok.
    """
    w = Warehouse(spark, folder)
    run = new_run_dir(spark, "reconcile_days")
    staged = _build_lake(spark, folder, run)
    lake.reconcile_days(lake.read_lake(spark, staged.path), _given_facts(w)).write.parquet(f"{run}/reconciliation")
    report = spark.read.parquet(f"{run}/reconciliation")
    if strict:
        lake.raise_on_failures(report, "reconcile_days")
    return report


def expire_staged_days(spark: SparkSession, folder: str) -> DataFrame:
    """Build the lake, then remove its days that all three fact tables hold completely."""
    w = Warehouse(spark, folder)
    staged = _build_lake(spark, folder, new_run_dir(spark, "expire_staged_days"))
    return lake.expire_staged_days(spark, staged, _given_facts(w))


# --- warehouse checks ------------------------------------------------------------


def _all_tables(w: Warehouse) -> dict[str, DataFrame]:
    return {
        "packets": w.packets,
        "originate_packets": w.originate,
        "response_packets": w.response,
        "asn": w.asn,
        "city_blocks": w.blocks,
        "city_locations": w.locations,
    }


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Key values held by more than one row, per table."""
    return quality.duplicate_keys(_all_tables(Warehouse(spark, folder)))


def null_violations(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of required columns, per table."""
    return quality.null_violations(_all_tables(Warehouse(spark, folder)))


def orphan_block_places(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks whose place ids point at no place."""
    w = Warehouse(spark, folder)
    return quality.orphan_block_places(w.blocks, w.locations)


def owner_network_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per owner name: AS numbers, blocks and addresses."""
    return quality.owner_network_summary(Warehouse(spark, folder).asn)


def duplicate_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeated fact rows per table and day."""
    return quality.duplicate_fact_rows(_given_facts(Warehouse(spark, folder)))


def uid_reuse_across_days(spark: SparkSession, folder: str) -> DataFrame:
    """Uids loaded on more than one day."""
    return quality.uid_reuse_across_days(Warehouse(spark, folder).packets)


def late_loaded_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Flows loaded under a day other than their event day."""
    return quality.late_loaded_flows(Warehouse(spark, folder).packets)


def missing_endpoint_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Flows lacking an endpoint row, per day."""
    w = Warehouse(spark, folder)
    return quality.missing_endpoint_rows(w.packets, w.originate, w.response)


def fact_rows_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per fact table and day."""
    return quality.fact_rows_by_day(_given_facts(Warehouse(spark, folder)))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Total rows of every warehouse and lookup table."""
    return quality.table_row_counts(_all_tables(Warehouse(spark, folder)))


def fact_count_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the three facts hold the same number of rows."""
    w = Warehouse(spark, folder)
    return quality.fact_count_parity(w.packets, w.originate, w.response)


def partition_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """The facts' loaded days side by side."""
    w = Warehouse(spark, folder)
    return quality.partition_alignment(w.packets, w.originate, w.response)


def list_loaded_days(spark: SparkSession, folder: str) -> DataFrame:
    """Each fact's loaded days with label, bounds and position."""
    return quality.list_loaded_days(_given_facts(Warehouse(spark, folder)))


def join_probe(spark: SparkSession, folder: str) -> DataFrame:
    """Whether at least one flow resolves through all six tables."""
    w = Warehouse(spark, folder)
    return quality.join_probe(w.packets, w.originate, w.response, w.blocks, w.locations, w.asn)


def review_warehouse_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment, parity and join probe as pass or fail."""
    return quality.review_warehouse_quality(
        partition_alignment(spark, folder), fact_count_parity(spark, folder), join_probe(spark, folder)
    )


# --- analysis job ------------------------------------------------------------------


def traffic_report(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """The four report tables for a date range, written to a fresh folder and returned tagged."""
    w = Warehouse(spark, folder)
    out = new_run_dir(spark, "traffic_report")
    return reporting.traffic_report(w.packets, w.located, w.asn, w.codes, start, end, out)


def warehouse_from_captures(spark: SparkSession, folder: str, start=None, end=None, home: str | None = None) -> DataFrame:
    """The whole daily job: captures and lookups to a loaded, reconciled warehouse, then the reports.

    ``home`` keeps the warehouse from one run to the next; without it, a fresh
    folder is used.
    """
    w = Warehouse(spark, folder)
    lookups_ = {"asn": w.asn, "city_blocks": w.blocks, "city_locations": w.locations}
    home = home or new_run_dir(spark, "warehouse_from_captures")
    return daily.warehouse_from_captures(spark, w.conn_lines, lookups_, w.codes, home, start, end)


# --- estimates, graph --------------------------------------------------------------


def approx_distinct_responders_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct responder networks and hosts per day."""
    w = Warehouse(spark, folder)
    return approx.approx_distinct_responders_by_day(w.packets, w.response)


def approx_duration_quantiles_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate duration percentiles per detailed label."""
    return approx.approx_duration_quantiles_by_label(Warehouse(spark, folder).packets)


def approx_heavy_responders(spark: SparkSession, folder: str) -> DataFrame:
    """Responder networks receiving at least one percent of all flows."""
    return approx.approx_heavy_responders(Warehouse(spark, folder).packets)


def host_contact_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of the who-talked-to-whom host graph."""
    w = Warehouse(spark, folder)
    return graph.host_contact_components(w.originate, w.response)


def hosts_in_day_range(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct responder hosts of the 7 and 30 days that end with each load day."""
    path = f"{new_run_dir(spark, 'hosts_in_day_range')}/sketches"
    host_sketches.store_sketches(Warehouse(spark, folder).response, path)
    sketches = host_sketches.read_sketches(spark, path)
    return host_sketches.hosts_in_ranges(sketches, host_sketches.trailing_ranges(sketches))


# --- devices and servers -----------------------------------------------------------


def beaconing_connections(spark: SparkSession, folder: str) -> DataFrame:
    """How regularly each device calls the same server."""
    return devices.beaconing_connections(Warehouse(spark, folder).conn_lines)


def device_infection_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """In which order each device's malicious behaviours first appeared."""
    return devices.device_infection_timeline(Warehouse(spark, folder).conn_lines)


def device_activity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's sessions of activity separated by half an hour of silence."""
    return devices.device_activity_sessions(Warehouse(spark, folder).conn_lines)


def command_server_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Every command-and-control server with its callers, ports, places and owners."""
    w = Warehouse(spark, folder)
    return servers.command_server_directory(w.packets, w.originate, w.response, w.located, w.asn)


def infection_spread(spark: SparkSession, folder: str) -> DataFrame:
    """How an infection could have spread from the first infected device."""
    w = Warehouse(spark, folder)
    flows = enrich.assemble_flows(w.packets, w.originate, w.response, ["timestamp", "uid", "label", "insert_date"], ["host"])
    return spread.infection_spread(flows)


# --- learning ----------------------------------------------------------------------


def _assembled(w: Warehouse) -> DataFrame:
    return enrich.assemble_flows(w.packets, w.originate, w.response)


def flow_label_classifier(spark: SparkSession, folder: str, cutoff: str = "2026-04-15") -> DataFrame:
    """Malicious-or-benign predictions for flows from ``cutoff`` on, trained on earlier days.

    The fitted model and the accuracy/ROC report go to a fresh run folder.
    """
    run = new_run_dir(spark, "flow_label_classifier")
    return learn.flow_label_classifier(
        _assembled(Warehouse(spark, folder)), cutoff, model_path=f"{run}/model", metrics_path=f"{run}/metrics"
    )


def detailed_label_classifier(spark: SparkSession, folder: str, cutoff: str = "2026-04-15") -> DataFrame:
    """Detailed-label predictions for malicious flows from ``cutoff`` on."""
    run = new_run_dir(spark, "detailed_label_classifier")
    return learn.detailed_label_classifier(
        _assembled(Warehouse(spark, folder)), cutoff, model_path=f"{run}/model", metrics_path=f"{run}/metrics"
    )


def responder_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Responder networks scored by how unusual their busiest day is."""
    return learn.responder_anomaly_scores(Warehouse(spark, folder).packets)


# --- further reports ---------------------------------------------------------------


def weekly_attack_trend_by_country(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Attack flows per week and responder country."""
    w = Warehouse(spark, folder)
    return reports.weekly_attack_trend_by_country(w.packets, w.located, start, end)


def new_responder_networks_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Responder networks first seen on each day, with that day's flows."""
    return reports.new_responder_networks_by_day(Warehouse(spark, folder).packets)


def attacked_services(spark: SparkSession, folder: str) -> DataFrame:
    """Attack flows per responder port, protocol and service."""
    w = Warehouse(spark, folder)
    return reports.attacked_services(w.packets, w.originate, w.response)

"""Fixed schemas of the inputs and the warehouse.

Logs and lookup files are read positionally with these schemas; nothing is
inferred. Counters are 64-bit so that large values are not lost.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 columns of a connection log line, in file order.
CONN_LOG_COLUMNS = [
    ("ts", "string"),
    ("uid", "string"),
    ("originate_host", "string"),
    ("originate_port", "int"),
    ("response_host", "string"),
    ("response_port", "int"),
    ("protocol", "string"),
    ("service", "string"),
    ("duration", "string"),
    ("originate_bytes", "string"),
    ("response_bytes", "string"),
    ("connection_state", "string"),
    ("local_originate", "string"),
    ("local_response", "string"),
    ("missed_bytes", "bigint"),
    ("history", "string"),
    ("originate_packets", "bigint"),
    ("originate_ip_bytes", "bigint"),
    ("response_packets", "bigint"),
    ("response_ip_bytes", "bigint"),
    ("tunnel_parents", "string"),
]

# Raw capture tree as text rows: one row per line of a log file.
CONN_LINES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

# Honeypot captures hold mostly benign traffic and are left out of the lake.
HONEYPOT_CAPTURES = ("Honeypot-Capture-4-1", "Honeypot-Capture-5-1", "Honeypot-Capture-7-1")

LAKE_PARTITIONS = ["year", "month", "day"]

PACKETS_COLUMNS = [
    "timestamp",
    "uid",
    "originate_network_id",
    "response_network_id",
    "protocol",
    "service",
    "duration",
    "connection_state",
    "missed_bytes",
    "history",
    "tunnel_parents",
    "label",
    "detailed_label",
    "insert_date",
]

FACT_TABLES = ("packets", "originate_packets", "response_packets")
DIMENSION_TABLES = ("asn", "city_blocks", "city_locations")

# Lookup files (comma-separated, header row), read with these schemas.
ASN = T.StructType(
    [
        T.StructField("network", T.StringType()),
        T.StructField("autonomous_system_number", T.LongType()),
        T.StructField("autonomous_system_organization", T.StringType()),
    ]
)

CITY_BLOCKS = T.StructType(
    [
        T.StructField("network", T.StringType()),
        T.StructField("geoname_id", T.LongType()),
        T.StructField("registered_country_geoname_id", T.LongType()),
        T.StructField("represented_country_geoname_id", T.LongType()),
        T.StructField("is_anonymous_proxy", T.IntegerType()),
        T.StructField("is_satellite_provider", T.IntegerType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("accuracy_radius", T.IntegerType()),
    ]
)

CITY_LOCATIONS = T.StructType(
    [
        T.StructField("geoname_id", T.LongType()),
        T.StructField("locale_code", T.StringType()),
        T.StructField("continent_code", T.StringType()),
        T.StructField("continent_name", T.StringType()),
        T.StructField("country_iso_code", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("subdivision_1_iso_code", T.StringType()),
        T.StructField("subdivision_1_name", T.StringType()),
        T.StructField("subdivision_2_iso_code", T.StringType()),
        T.StructField("subdivision_2_name", T.StringType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("metro_code", T.StringType()),
        T.StructField("time_zone", T.StringType()),
        T.StructField("is_in_european_union", T.IntegerType()),
    ]
)

COUNTRY_CODES = T.StructType(
    [T.StructField("iso2", T.StringType()), T.StructField("iso3", T.StringType())]
)

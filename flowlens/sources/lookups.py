"""IP lookup sources: network owners (ASN), network blocks and places.

Lookup snapshots arrive as comma-separated files with a header row. They are
read with fixed schemas (no inference), and the two block tables gain the
three-octet ``network_id`` key that flows join on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens import schemas
from flowlens.functions import block_network_id


def _read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    # Quoted fields may hold commas; a field such as NA stays text because no
    # null marker is configured, and an empty field stays an empty string.
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def with_block_key(blocks: DataFrame) -> DataFrame:
    """Add ``network_id``, the three-octet key of blocks that start at ``.0``."""
    return blocks.withColumn("network_id", block_network_id("network"))


def read_asn(asn: DataFrame) -> DataFrame:
    """The owner lookup with its join key: rows unchanged, repeats kept."""
    return with_block_key(asn.select([f.name for f in schemas.ASN.fields]))


def read_city_blocks(city_blocks: DataFrame) -> DataFrame:
    """The block lookup with its join key: all ten columns unchanged."""
    return with_block_key(city_blocks.select([f.name for f in schemas.CITY_BLOCKS.fields]))


def read_city_locations(city_locations: DataFrame) -> DataFrame:
    """The place lookup, all 14 columns unchanged (codes such as NA stay text)."""
    return city_locations.select([f.name for f in schemas.CITY_LOCATIONS.fields])


def read_asn_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the owner CSV file(s) with their fixed schema and add the key."""
    return read_asn(_read_csv(spark, path, schemas.ASN))


def read_city_blocks_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the block CSV file(s) with their fixed schema and add the key."""
    return read_city_blocks(_read_csv(spark, path, schemas.CITY_BLOCKS))


def read_city_locations_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the place CSV file(s) with their fixed schema."""
    return read_city_locations(_read_csv(spark, path, schemas.CITY_LOCATIONS))


def read_country_codes_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a two-letter to three-letter country code CSV file."""
    return _read_csv(spark, path, schemas.COUNTRY_CODES)

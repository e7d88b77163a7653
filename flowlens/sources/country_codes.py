"""Two-letter to three-letter country codes.

Deployments that have no ``country_codes`` table can build one from the
ISO 3166 country list that ships with the JVM. The list is a fixed,
bounded lookup (about 250 rows), so it is created on the driver and
broadcast into joins like any small lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Codes in use that the JVM's ISO 3166 list does not carry (Kosovo).
EXTRA_CODES = [("XK", "XKX")]


def jvm_country_codes(spark: SparkSession) -> DataFrame:
    """``iso2, iso3`` for every country the JVM knows, plus ``EXTRA_CODES``."""
    locale = spark.sparkContext._jvm.java.util.Locale
    pairs = [(str(iso2), str(locale("", iso2).getISO3Country())) for iso2 in locale.getISOCountries()]
    known = {p[0] for p in pairs}
    pairs += [p for p in EXTRA_CODES if p[0] not in known]
    return spark.createDataFrame(sorted(pairs), "iso2 string, iso3 string")

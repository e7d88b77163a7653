"""Column expressions on hand-made edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from flowlens import functions as fx


def _one(spark, expr, value, kind="string"):
    return spark.createDataFrame([(value,)], f"v {kind}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_block_keys_only_for_blocks_starting_at_zero(spark):
    cases = {
        "10.0.0.0/8": "10.0.0",
        "1.2.30.0/24": "1.2.30",
        "1.2.3.128/25": None,
        "1.2.3.160/27": None,
        "1.2.3.80/28": None,
        "10.0.2.0/23": "10.0.2",
        None: None,
    }
    for network, key in cases.items():
        assert _one(spark, fx.block_network_id, network) == key, network


def test_host_keys(spark):
    cases = {"10.0.3.9": "10.0.3", "ff02::1": None, "1.2": None, None: None, "2001:db8::5": None}
    for host, key in cases.items():
        assert _one(spark, fx.host_network_id, host) == key, host


def test_epoch_day_is_utc_whatever_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert _one(spark, fx.epoch_date, "1704153599") == dt.date(2024, 1, 1)
        assert _one(spark, fx.epoch_date, "1704153600") == dt.date(2024, 1, 2)
        assert _one(spark, fx.epoch_date, "abc") is None
        assert _one(spark, fx.epoch_date, "99999999999999999999") is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_epoch_seconds_truncates(spark):
    assert _one(spark, fx.epoch_seconds, "1773059041.999999") == "1773059041"
    assert _one(spark, fx.epoch_seconds, "1773059041") == "1773059041"


def test_integer_parsing(spark):
    assert _one(spark, fx.parse_int, "3000000000") is None
    assert _one(spark, fx.parse_bigint, "3000000000") == 3000000000
    assert _one(spark, fx.parse_int, "-") is None
    assert _one(spark, fx.parse_int, "1.5") is None
    assert _one(spark, fx.parse_int, " 7") is None
    assert _one(spark, fx.parse_int, "-12") == -12


def test_decimal_parsing(spark):
    assert _one(spark, fx.parse_decimal, "2.50") == 2.5
    assert _one(spark, fx.parse_decimal, "-") is None
    assert _one(spark, fx.parse_decimal, "3") == 3.0


def test_split_item_past_end_is_null(spark):
    assert _one(spark, lambda c: fx.split_item(c, " {3,}", 2), "a    b   c") == "c"
    assert _one(spark, lambda c: fx.split_item(c, " {3,}", 2), "a  b  c") is None


def test_ipv4_numbers_and_masks(spark):
    assert _one(spark, fx.ipv4_to_long, "10.0.2.9") == 10 * 2**24 + 2 * 2**8 + 9
    assert _one(spark, fx.ipv4_to_long, "10.0.2.256") is None
    assert _one(spark, fx.ipv4_to_long, "ff02::1") is None
    df = spark.createDataFrame([(10 * 2**24 + 3 * 2**8 + 9, 23)], "a bigint, p int")
    assert df.select(fx.mask_ipv4(F.col("a"), F.col("p"))).first()[0] == 10 * 2**24 + 2 * 2**8
    assert _one(spark, fx.cidr_block_size, "1.2.3.0/22") == 1024


def test_day_labels_are_unpadded(spark):
    assert _one(spark, fx.day_label, dt.date(2026, 3, 9), "date") == "2026_3_9"


def test_jvm_country_codes(spark):
    from flowlens.sources.country_codes import jvm_country_codes

    codes = {r["iso2"]: r["iso3"] for r in jvm_country_codes(spark).collect()}
    assert codes["DE"] == "DEU" and codes["NA"] == "NAM" and codes["XK"] == "XKX"
    assert len(codes) >= 249

"""Scalar Column expressions used across the package.

All are built from Spark's own functions, so they run inside whole-stage
code generation and never leave the JVM. None depends on the session time
zone: days are computed from epoch seconds with integer arithmetic, so a
day is always the UTC calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
# Days since 1970-01-01 of 0001-01-01 and 9999-12-31, the range of a date.
FIRST_UNIX_DAY, LAST_UNIX_DAY = -719162, 2932896

_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_item(col: Column | str, pattern: str, index: int) -> Column:
    """Item ``index`` (from 0) of ``col`` split on regex ``pattern``; NULL past the end."""
    return F.get(F.split(_col(col), pattern, -1), F.lit(index))


def is_integer_text(col: Column | str) -> Column:
    """True when the text is a base-10 integer (optional sign, digits only)."""
    return _col(col).rlike(_INTEGER_TEXT)


def parse_int(col: Column | str) -> Column:
    """Text to ``int``; NULL unless a base-10 integer within the 32-bit range."""
    c = _col(col)
    return F.when(is_integer_text(c), c.try_cast("int"))


def parse_bigint(col: Column | str) -> Column:
    """Text to ``bigint``; NULL unless a base-10 integer within the 64-bit range."""
    c = _col(col)
    return F.when(is_integer_text(c), c.try_cast("bigint"))


def parse_decimal(col: Column | str) -> Column:
    """Text such as ``2.5`` to ``double``; NULL for ``-`` or any other text."""
    c = _col(col)
    return F.when(c.rlike(_DECIMAL_TEXT), c.try_cast("double"))


def epoch_seconds(ts: Column | str) -> Column:
    """The text before the first ``.`` of an epoch time: truncates, never rounds."""
    return F.substring_index(_col(ts), ".", 1)


def epoch_date(seconds_text: Column | str) -> Column:
    """UTC calendar date of integer epoch seconds given as text; NULL if not an integer."""
    secs = parse_bigint(seconds_text)
    unix_day = F.floor(secs / F.lit(86400))
    return F.when(
        unix_day.between(FIRST_UNIX_DAY, LAST_UNIX_DAY),
        F.date_from_unix_date(unix_day.cast("int")),
    )


def epoch_timestamp(seconds_text: Column | str) -> Column:
    """Integer epoch seconds given as text to a timestamp; NULL if not an integer."""
    secs = parse_bigint(seconds_text)
    return F.when(
        F.floor(secs / F.lit(86400)).between(FIRST_UNIX_DAY, LAST_UNIX_DAY),
        F.timestamp_seconds(secs),
    )


def host_network_id(host: Column | str) -> Column:
    """First three dot-separated parts of a host joined by ``.``.

    NULL when the host has fewer than three parts, such as an IPv6 address.
    """
    h = _col(host)
    return F.when(F.size(F.split(h, "[.]", -1)) >= 3, F.substring_index(h, ".", 3))


def block_network_id(network: Column | str) -> Column:
    """Three-octet join key of a CIDR block.

    The address before ``/`` must have four dot-separated parts with the
    fourth exactly ``0``; the key is then the first three parts. Any other
    block (``1.2.3.128/25``, ``1.2.3.80/28``) has no key: flows are matched
    to blocks on their first three octets only.
    """
    address = F.substring_index(_col(network), "/", 1)
    parts = F.split(address, "[.]", -1)
    return F.when(
        (F.size(parts) == 4) & (F.get(parts, F.lit(3)) == F.lit("0")),
        F.substring_index(address, ".", 3),
    )


def day_label(date: Column | str) -> Column:
    """Unpadded ``Y_M_D`` label of a day: 2026-03-09 gives ``2026_3_9``."""
    d = _col(date)
    return F.concat_ws("_", F.year(d), F.month(d), F.dayofmonth(d))


def ipv4_to_long(host: Column | str) -> Column:
    """An IPv4 address as a number; NULL unless four decimal octets 0-255."""
    h = _col(host)
    parts = F.split(h, "[.]", -1)
    octet = [F.get(parts, F.lit(i)) for i in range(4)]
    valid = (F.size(parts) == 4) & F.forall(parts, lambda p: p.rlike("^[0-9]{1,3}$") & (p.try_cast("int") <= 255))
    value = (
        octet[0].cast("bigint") * 16777216
        + octet[1].cast("bigint") * 65536
        + octet[2].cast("bigint") * 256
        + octet[3].cast("bigint")
    )
    return F.when(h.isNotNull() & valid, value)


def cidr_prefix_length(network: Column | str) -> Column:
    """The prefix length after ``/`` of a CIDR block, as an int."""
    return parse_int(F.substring_index(_col(network), "/", -1))


def prefix_size(prefix_length: Column) -> Column:
    """Number of IPv4 addresses under a prefix length: 2 to the power (32 - length)."""
    return F.pow(F.lit(2.0), F.lit(32) - prefix_length).cast("bigint")


def cidr_block_size(network: Column | str) -> Column:
    """Number of addresses in an IPv4 block: 2 to the power (32 - prefix length)."""
    return prefix_size(cidr_prefix_length(network))


def mask_ipv4(address: Column, prefix_length: Column) -> Column:
    """The first ``prefix_length`` bits of a numeric IPv4 address, the rest zero.

    Dividing by a power of two is exact in floating point, so the floor is
    the exact block start.
    """
    size = prefix_size(prefix_length)
    return (F.floor(address / size) * size).cast("bigint")

"""Scalar Column expressions: field parsing, days, network keys."""

from flowlens.functions.columns import (
    block_network_id,
    cidr_block_size,
    cidr_prefix_length,
    day_label,
    epoch_date,
    epoch_seconds,
    epoch_timestamp,
    host_network_id,
    ipv4_to_long,
    is_integer_text,
    mask_ipv4,
    parse_bigint,
    parse_decimal,
    parse_int,
    split_item,
)

__all__ = [
    "block_network_id",
    "cidr_block_size",
    "cidr_prefix_length",
    "day_label",
    "epoch_date",
    "epoch_seconds",
    "epoch_timestamp",
    "host_network_id",
    "ipv4_to_long",
    "is_integer_text",
    "mask_ipv4",
    "parse_bigint",
    "parse_decimal",
    "parse_int",
    "split_item",
]

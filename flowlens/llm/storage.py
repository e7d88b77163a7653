"""Columns that operators add."""

from __future__ import annotations

from pyspark.sql import DataFrame


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` less the columns whose names an operator is about to add."""
    added = {name.lower() for name in names}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in added])

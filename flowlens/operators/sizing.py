"""Size-checked broadcast of lookup sides.

Lookup tables grow with the address space, not with log volume, so they
are usually small enough to ship to every executor. Their size is taken from
the planner's estimate of the tables behind them, which starts no job; above
the bound the join is left to the planner, with adaptive skew splitting for
hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most bytes, over all tables that a lookup side reads, at which it is
#: broadcast. Parquet files expand several times in memory.
BROADCAST_BYTES = 128 << 20


def source_bytes(df: DataFrame) -> int:
    """The planner's size estimate of all tables that ``df`` reads, summed.

    Estimates of joins multiply their sides, so only the tables count. A
    source of unknown size counts as larger than any bound.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))


def broadcast_if_small(df: DataFrame, max_bytes: int | None = BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when its tables hold at most ``max_bytes``, else ``df``.

    For sides with no more rows than their tables. ``max_bytes=None`` skips
    the check and leaves the choice to the planner.
    """
    if max_bytes is not None and source_bytes(df) <= max_bytes:
        return F.broadcast(df)
    return df


def broadcast_if_few(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` narrow rows, else ``df``.

    For sides much smaller than what they are computed from, such as one row
    a file; counting them runs a job.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df

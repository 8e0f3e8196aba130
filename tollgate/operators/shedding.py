"""Overload shedding: a per-replica budget of requests per time window.

The gateway sheds load when its queue is full.  Queue occupancy depends on
how fast workers happen to drain it, which is not a function of the data, so
shedding is expressed as a budget: at most ``capacity`` requests per replica
and tumbling window of arrival time, shared by all tenants.  ``reject_new``
keeps the earliest and refuses the rest (``queue_full``); ``drop_oldest``
keeps the latest and evicts the earlier ones (``dropped_oldest``), which
were already acknowledged and so count as both received and rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def window_start(ts: str, window_us: int) -> Column:
    """Start of the epoch-aligned tumbling window holding ``ts``."""
    us = F.unix_micros(F.col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(window_us)))


def shed(
    df: DataFrame,
    capacity: int,
    window_us: int,
    policy: str = "reject_new",
    active: Column | None = None,
) -> DataFrame:
    """Adds window_start and kept: the first (reject_new) or last (drop_oldest)
    ``capacity`` requests per (shard, window) in arrival order are kept.

    Only rows where ``active`` is true take part (``kept`` is NULL for the
    others, which are spread by request_id).  Windows are short, so each
    (shard, window) group is small and the ranking spreads over many tasks.
    """
    act = F.coalesce(active, F.lit(True)) if active is not None else F.lit(True)
    order = [F.col("recv_ts"), F.col("request_id")]
    if policy == "drop_oldest":
        order = [c.desc() for c in order]
    spread = F.when(~F.col("_active"), F.col("request_id"))
    w = Window.partitionBy("shard", "window_start", "_spread").orderBy(*order)
    return (
        df.withColumns({"window_start": window_start("recv_ts", window_us), "_active": act})
        .withColumn("_spread", spread)
        .withColumn("_rank", F.row_number().over(w))
        .withColumn("kept", F.when(F.col("_active"), F.col("_rank") <= F.lit(capacity)))
        .drop("_rank", "_spread", "_active")
    )

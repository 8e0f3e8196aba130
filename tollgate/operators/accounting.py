"""Self-metrics as tables: counters, backlog and scrape snapshots.

The gateway exports three counters and a gauge.  Here they are aggregates
over the ledger and the delivery log:

- received events per (tenant, signal), over accepted and evicted requests;
- rejected requests per (tenant, reason) -- a request count, despite the
  counter's name;
- produced records per write result, after replayed deliveries are removed;
- queue depth per replica: accepted requests not yet delivered.

All are partial-then-final hash aggregates; the backlog is a running sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RECEIVED = ("accepted", "dropped_oldest")
REJECT_REASONS = ("unauthenticated", "rate_limit", "global_rate_limit", "queue_full", "dropped_oldest")

RECEIVED_METRIC = "collector_received_events_total"
REJECTED_METRIC = "collector_rejected_events_total"
PRODUCED_METRIC = "collector_produced_records_total"
DEPTH_METRIC = "collector_ingest_queue_depth"


def minute(ts: str = "recv_ts") -> Column:
    return F.date_trunc("minute", F.col(ts))


def received_rows(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("verdict").isin(*RECEIVED))


def rejected_rows(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("verdict").isin(*REJECT_REASONS)).withColumnRenamed("verdict", "reason")


def received_events(ledger: DataFrame) -> DataFrame:
    """Events per tenant name and signal; entries sharing a name add up."""
    out = received_rows(ledger).groupBy("tenant", "signal").agg(F.sum("n_events").cast("long").alias("events"))
    return out.where(F.col("events") != 0)


def rejected_requests(ledger: DataFrame) -> DataFrame:
    """Requests per tenant and reason over the five counted reasons."""
    return rejected_rows(ledger).groupBy("tenant", "reason").agg(F.count(F.lit(1)).alias("requests"))


def usage_per_minute(ledger: DataFrame) -> DataFrame:
    """Received requests and events per tenant, signal and arrival minute."""
    return (
        received_rows(ledger)
        .groupBy("tenant", "signal", minute().alias("minute"))
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("n_events").cast("long").alias("events"))
    )


def rejections_per_minute(ledger: DataFrame) -> DataFrame:
    """Rejected requests and their events per tenant, reason and minute."""
    return (
        rejected_rows(ledger)
        .groupBy("tenant", "reason", minute().alias("minute"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum(F.coalesce("n_events", F.lit(0))).cast("long").alias("events"),
        )
    )


def verdict_counts(ledger: DataFrame) -> DataFrame:
    """Requests and events per verdict and status."""
    return ledger.groupBy("verdict", "status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.coalesce("n_events", F.lit(0))).cast("long").alias("events"),
    )


def dedup_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per request_id: the lowest attempt, plus the number of rows.

    ``min_by`` is a partial aggregate, so a request with many replays is
    reduced on the map side before the shuffle.
    """
    kept = F.min_by(
        F.struct("attempt", "done_ts", "result", "error_text"), F.struct("attempt", "done_ts")
    )
    out = deliveries.groupBy("request_id").agg(kept.alias("k"), F.count(F.lit(1)).cast("int").alias("attempts"))
    return out.select(
        "request_id",
        F.col("k.attempt").alias("attempt"),
        F.col("k.done_ts").alias("done_ts"),
        F.col("k.result").alias("result"),
        F.col("k.error_text").alias("error_text"),
        "attempts",
    )


def produced_records(deduped: DataFrame) -> DataFrame:
    """Records per final write result; no tenant label."""
    return deduped.groupBy("result").agg(F.count(F.lit(1)).alias("records"))


def backlog_changes(ledger: DataFrame, deduped: DataFrame) -> DataFrame:
    """Net change of the queue depth per (shard, instant).

    +1 at recv_ts for each accepted request, -1 at done_ts of its delivery.
    """
    accepted = ledger.where(F.col("verdict") == "accepted").select("request_id", "shard", "recv_ts")
    ups = accepted.select("shard", F.col("recv_ts").alias("ts"), F.lit(1).alias("delta"))
    downs = accepted.join(deduped.select("request_id", "done_ts"), "request_id").select(
        "shard", F.col("done_ts").alias("ts"), F.lit(-1).alias("delta")
    )
    return ups.unionByName(downs).groupBy("shard", "ts").agg(F.sum("delta").cast("long").alias("delta"))


# Span of the blocks the backlog running sum is split into.
BACKLOG_BLOCK_US = 10 * 60 * 1_000_000


def backlog_depth(changes: DataFrame, block_us: int = BACKLOG_BLOCK_US) -> DataFrame:
    """Depth per (shard, ts) after each netted change, as a running sum.

    The sum is taken in two levels so that no task holds a whole replica's
    history: a running sum within each (shard, time block), plus the total
    of all earlier blocks of the shard, from a running sum over the small
    table of block totals.
    """
    blocked = changes.withColumn("_blk", F.floor(F.unix_micros("ts") / F.lit(block_us)).cast("long"))
    within = Window.partitionBy("shard", "_blk").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = blocked.withColumn("_local", F.sum("delta").over(within))
    earlier = Window.partitionBy("shard").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        blocked.groupBy("shard", "_blk").agg(F.sum("delta").alias("_total"))
        .withColumn("_offset", F.coalesce(F.sum("_total").over(earlier), F.lit(0)))
        .drop("_total")
    )
    return local.join(offsets, ["shard", "_blk"]).select(
        "shard", "ts", (F.col("_local") + F.col("_offset")).cast("long").alias("depth")
    )


def peak_backlog(depth: DataFrame) -> DataFrame:
    """Per shard: highest depth, the first time it was reached, and the last depth."""
    return depth.groupBy("shard").agg(
        F.max("depth").alias("peak_depth"),
        F.min_by("ts", F.struct(-F.col("depth"), F.col("ts"))).alias("peak_ts"),
        F.max_by("depth", "ts").alias("final_depth"),
    )


def _labels(*pairs: tuple[str, Column]) -> Column:
    return F.create_map(*[x for k, v in pairs for x in (F.lit(k), v)])


def metrics_snapshot(ledger: DataFrame, deliveries: DataFrame, as_of: Column) -> DataFrame:
    """The four self-metrics at one instant as (metric, labels, value).

    Ledger rows with recv_ts <= as_of and deliveries with done_ts <= as_of.
    Only label sets with a nonzero count appear, except queue depth, which
    has one row per shard seen by then.
    """
    led = ledger.where(F.col("recv_ts") <= as_of)
    dels = deliveries.where(F.col("done_ts") <= as_of)
    deduped = dedup_deliveries(dels)
    rec = received_events(led).select(
        F.lit(RECEIVED_METRIC).alias("metric"),
        _labels(("tenant", F.col("tenant")), ("signal", F.col("signal"))).alias("labels"),
        F.col("events").alias("value"),
    )
    rej = rejected_requests(led).select(
        F.lit(REJECTED_METRIC).alias("metric"),
        _labels(("tenant", F.col("tenant")), ("reason", F.col("reason"))).alias("labels"),
        F.col("requests").alias("value"),
    )
    prod = produced_records(deduped).select(
        F.lit(PRODUCED_METRIC).alias("metric"),
        _labels(("result", F.col("result"))).alias("labels"),
        F.col("records").alias("value"),
    )
    accepted = led.where(F.col("verdict") == "accepted")
    delivered = accepted.join(deduped.select("request_id"), "request_id", "left_semi")
    depth = (
        led.select("shard").distinct()
        .join(accepted.groupBy("shard").agg(F.count(F.lit(1)).alias("up")), "shard", "left")
        .join(delivered.groupBy("shard").agg(F.count(F.lit(1)).alias("down")), "shard", "left")
        .select(
            F.lit(DEPTH_METRIC).alias("metric"),
            _labels(("shard", F.col("shard").cast("string"))).alias("labels"),
            (F.coalesce("up", F.lit(0)) - F.coalesce("down", F.lit(0))).cast("long").alias("value"),
        )
    )
    return rec.unionByName(rej).unionByName(prod).unionByName(depth)


def daily_billing(ledger: DataFrame) -> DataFrame:
    """Per tenant name, signal and UTC day: accepted and evicted requests and
    the received events they carry (the received-events counter, by day)."""
    rows = received_rows(ledger)
    days = F.floor(F.unix_micros("recv_ts") / F.lit(86_400_000_000)).cast("int")
    return rows.groupBy("tenant", "signal", F.date_add(F.lit("1970-01-01").cast("date"), days).alias("day")).agg(
        F.count(F.when(F.col("verdict") == "accepted", 1)).alias("accepted_requests"),
        F.count(F.when(F.col("verdict") == "dropped_oldest", 1)).alias("evicted_requests"),
        F.sum("n_events").cast("long").alias("received_events"),
    )


def shard_load(ledger: DataFrame) -> DataFrame:
    """Per replica and arrival minute: requests, events, accepted and rejected
    requests, and the replica's share of that minute's requests.

    The share divides by the minute's total over all replicas, a window over
    one row per replica, so it stays small however many requests there are.
    """
    per = ledger.groupBy("shard", minute().alias("minute")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.coalesce("n_events", F.lit(0))).cast("long").alias("events"),
        F.count(F.when(F.col("verdict") == "accepted", 1)).alias("accepted"),
        F.count(F.when(F.col("verdict").isin(*REJECT_REASONS), 1)).alias("rejected"),
    )
    total = F.sum("requests").over(Window.partitionBy("minute"))
    return per.withColumn("share", F.round(F.col("requests") / total, 6))

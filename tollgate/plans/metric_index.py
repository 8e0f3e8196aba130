"""Self-metrics at any instant from an index by time, without reading the history before it.

The history is cut into hours.  For each hour the index holds the value that every
metric begins it with, and the changes within it.  A snapshot adds the changes up to
its instant to the values at the start of one hour, so it costs the same after a day
and after a year.

    <index>/opening/block=<hour>/   metric, labels, value
    <index>/changes/block=<hour>/   ts, metric, labels, value
    <index>/span                    the first and last hour
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.operators import accounting
from tollgate.plans import common
from tollgate.session import run_dir
from tollgate.sources import tables

BLOCK_US = 3600 * 1_000_000

_ROW = "metric string, labels array<struct<key: string, value: string>>, value bigint, block bigint"


def _change(rows: DataFrame, ts: str, metric: str, value: Column, **labels: str) -> DataFrame:
    entries = F.array(*(F.struct(F.lit(k).alias("key"), F.col(c).cast("string").alias("value")) for k, c in labels.items()))
    return rows.select(F.col(ts).alias("ts"), F.lit(metric).alias("metric"), entries.alias("labels"), value.cast("long").alias("value"))


def metric_changes(ledger: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every change of a self-metric: ts, metric, labels, value.

    A request counts with the lowest attempt that was done by the instant asked for.
    An earlier attempt whose row comes later therefore replaces what stood before.
    """
    received = _change(accounting.received_rows(ledger), "recv_ts", accounting.RECEIVED_METRIC, F.col("n_events"), tenant="tenant", signal="signal")
    rejected = _change(accounting.rejected_rows(ledger), "recv_ts", accounting.REJECTED_METRIC, F.lit(1), tenant="tenant", reason="reason")

    so_far = Window.partitionBy("request_id").orderBy("done_ts", "attempt").rowsBetween(Window.unboundedPreceding, -1)
    best = F.min(F.struct("attempt", "done_ts", "result")).over(so_far)
    kept = deliveries.select("request_id", "done_ts", "attempt", "result").withColumn("_best", best)
    kept = kept.where(F.col("_best").isNull() | (F.col("attempt") < F.col("_best.attempt"))).withColumn("_before", F.col("_best.result"))
    produced = _change(kept, "done_ts", accounting.PRODUCED_METRIC, F.lit(1), result="result")
    replaced = _change(kept.where("_best is not null"), "done_ts", accounting.PRODUCED_METRIC, F.lit(-1), result="_before")

    accepted = ledger.where(F.col("verdict") == "accepted")
    done = deliveries.groupBy("request_id").agg(F.min("done_ts").alias("done_ts"))
    left = accepted.join(done, "request_id").withColumn("left_ts", F.greatest("recv_ts", "done_ts"))
    # Requests that never waited count too: a replica has a queue once it was seen.
    entered = _change(ledger, "recv_ts", accounting.DEPTH_METRIC, (F.col("verdict") == "accepted").cast("int"), shard="shard")
    every = [received, rejected, produced, replaced, entered, _change(left, "left_ts", accounting.DEPTH_METRIC, F.lit(-1), shard="shard")]
    union = every[0]
    for part in every[1:]:
        union = union.unionByName(part)
    return union.groupBy("ts", "metric", "labels").agg(F.sum("value").alias("value"))


def write_index(ledger: DataFrame, deliveries: DataFrame, out: str) -> None:
    """Write the index of a ledger and its delivery log to ``out``, which must not exist yet."""
    spark = ledger.sparkSession
    changes = metric_changes(ledger, deliveries).withColumn("block", F.floor(F.unix_micros("ts") / F.lit(BLOCK_US)))
    changes.hint("rebalance", "block").write.partitionBy("block").parquet(f"{out}/changes")
    changes = spark.read.schema(f"ts timestamp, {_ROW}").parquet(f"{out}/changes")
    first, last = changes.agg(F.min("block"), F.max("block")).first()
    spark.createDataFrame([(first, last)], "first bigint, last bigint").coalesce(1).write.parquet(f"{out}/span")

    by_block = changes.groupBy("metric", "labels", "block").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("metric", "labels").orderBy("block")
    upto = by_block.withColumns({"value": F.sum("value").over(order), "_next": F.coalesce(F.lead("block").over(order), F.lit(last))})
    # A value holds from the hour after its change to the hour of the next one.
    opening = upto.where("block < _next").withColumn("block", F.explode(F.sequence(F.col("block") + 1, F.col("_next"))))
    opening.select("metric", "labels", "value", "block").hint("rebalance", "block").write.partitionBy("block").parquet(f"{out}/opening")


def snapshot_at(spark: SparkSession, index: str, as_of: dt.datetime) -> DataFrame:
    """The self-metrics at ``as_of`` (with time zone) as metric, labels, value; reads one hour of the index."""
    first, last = spark.read.schema("first bigint, last bigint").parquet(f"{index}/span").first()
    if first is None:
        return spark.createDataFrame([], "metric string, labels map<string, string>, value bigint")
    us = (as_of - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    block = F.col("block") == F.lit(min(us // BLOCK_US, last))
    opening = spark.read.schema(_ROW).parquet(f"{index}/opening").where(block)
    changes = spark.read.schema(f"ts timestamp, {_ROW}").parquet(f"{index}/changes").where(block & (F.col("ts") <= F.timestamp_micros(F.lit(us))))
    now = opening.unionByName(changes.drop("ts")).groupBy("metric", "labels").agg(F.sum("value").alias("value"))
    now = now.where((F.col("metric") == accounting.DEPTH_METRIC) | (F.col("value") != 0))
    return now.select("metric", F.map_from_entries("labels").alias("labels"), "value")


def index_self_metrics(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Index the self-metrics of the whole ledger by time and return them at ``as_of``, by default the latest arrival."""
    out = run_dir(spark, "index_self_metrics")
    ledger = common.written(common.ledger(spark, tables_dir), "index_self_metrics/ledger")
    write_index(ledger, tables.read_deliveries(spark, tables_dir), out)
    if as_of is None:
        latest = ledger.agg(F.unix_micros(F.max("recv_ts"))).first()[0] or 0
        as_of = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=latest)
    return snapshot_at(spark, out, as_of)

"""Counter, backlog and usage reports over the ledger and the delivery log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.operators import accounting
from tollgate.plans import common
from tollgate.session import cut_lineage
from tollgate.sources import tables


def _deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    common.prepare(spark)
    return tables.read_deliveries(spark, tables_dir)


def received_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounting.received_events(common.ledger(spark, tables_dir))


def rejected_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounting.rejected_requests(common.ledger(spark, tables_dir))


def usage_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounting.usage_per_minute(common.ledger(spark, tables_dir))


def rejections_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounting.rejections_per_minute(common.ledger(spark, tables_dir))


def tenant_daily_billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted and evicted requests and received events per tenant, signal and day."""
    return accounting.daily_billing(common.ledger(spark, tables_dir))


def shard_load_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load and verdict mix per replica and minute, with each replica's share."""
    return accounting.shard_load(common.ledger(spark, tables_dir))


def dedup_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounting.dedup_deliveries(_deliveries(spark, tables_dir))


DEDUP_DELIVERIES_SQL = """
SELECT request_id, attempt, done_ts, result, error_text, attempts FROM (
  SELECT *, CAST(count(*) OVER (PARTITION BY request_id) AS INTEGER) AS attempts,
         row_number() OVER (PARTITION BY request_id ORDER BY attempt, done_ts) AS rn
  FROM delivery_log) WHERE rn = 1
"""


def produced_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounting.produced_records(accounting.dedup_deliveries(_deliveries(spark, tables_dir)))


PRODUCED_RECORDS_SQL = f"""
SELECT result, count(*) AS records FROM ({DEDUP_DELIVERIES_SQL}) GROUP BY result
"""


def backlog_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    deduped = accounting.dedup_deliveries(_deliveries(spark, tables_dir))
    led = common.written(common.ledger(spark, tables_dir), "backlog_depth")
    changes = common.written(accounting.backlog_changes(led, deduped), "backlog_changes")
    return accounting.backlog_depth(changes)


def peak_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounting.peak_backlog(backlog_depth(spark, tables_dir))


def scrape_metrics_snapshot(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Self-metrics at ``as_of`` (default: the latest arrival) as a long table."""
    led = common.written(common.ledger(spark, tables_dir), "scrape_metrics_snapshot")
    dels = _deliveries(spark, tables_dir)
    if as_of is None:
        latest = tables.read_requests(spark, tables_dir).agg(F.max("recv_ts").alias("as_of")).first()
        as_of_col = F.lit(latest["as_of"])
    else:
        as_of_col = F.lit(as_of).cast("timestamp")
    return accounting.metrics_snapshot(led, dels, as_of_col)


SCRAPE_STEP_S = 10


def counter_timeseries(spark: SparkSession, tables_dir: str, step_s: int = SCRAPE_STEP_S) -> DataFrame:
    """The snapshot at every scrape instant (multiples of ``step_s``) over the data's span.

    Each counter row is spread over the instants from the first one at or
    after its label set's first event to the last instant, and its value is
    a running sum per label set; queue depth likewise per shard.
    """
    step_us = step_s * 1_000_000
    led = common.written(common.ledger(spark, tables_dir), "counter_timeseries")
    deduped_all = _deliveries(spark, tables_dir)
    span = tables.read_requests(spark, tables_dir).agg(
        F.unix_micros(F.min("recv_ts")).alias("lo"), F.unix_micros(F.max("recv_ts")).alias("hi")
    ).first()
    if span["lo"] is None:
        return spark.createDataFrame([], "scrape_ts timestamp, metric string, labels map<string,string>, value bigint")
    first_us = -(-span["lo"] // step_us) * step_us
    last_us = span["hi"] // step_us * step_us

    def at_instant(ts: str):
        """First scrape instant at or after ``ts``, in microseconds."""
        return (F.ceil(F.unix_micros(F.col(ts)) / step_us) * step_us).cast("long")

    # Increments per (metric, labels, instant at which they are first visible).
    rec = accounting.received_rows(led).select(
        F.lit(accounting.RECEIVED_METRIC).alias("metric"),
        F.create_map(F.lit("tenant"), "tenant", F.lit("signal"), "signal").alias("labels"),
        at_instant("recv_ts").alias("inst"), F.col("n_events").cast("long").alias("v"),
    )
    rej = accounting.rejected_rows(led).select(
        F.lit(accounting.REJECTED_METRIC).alias("metric"),
        F.create_map(F.lit("tenant"), "tenant", F.lit("reason"), "reason").alias("labels"),
        at_instant("recv_ts").alias("inst"), F.lit(1).cast("long").alias("v"),
    )
    # A replayed delivery row never counts: keep each request's lowest attempt.
    first_delivery = accounting.dedup_deliveries(deduped_all)
    prod = first_delivery.select(
        F.lit(accounting.PRODUCED_METRIC).alias("metric"),
        F.create_map(F.lit("result"), "result").alias("labels"),
        at_instant("done_ts").alias("inst"), F.lit(1).cast("long").alias("v"),
    )
    changes = accounting.backlog_changes(led, first_delivery).select(
        F.lit(accounting.DEPTH_METRIC).alias("metric"),
        F.create_map(F.lit("shard"), F.col("shard").cast("string")).alias("labels"),
        at_instant("ts").alias("inst"), F.col("delta").alias("v"),
    )
    seen_shards = led.select(
        F.lit(accounting.DEPTH_METRIC).alias("metric"),
        F.create_map(F.lit("shard"), F.col("shard").cast("string")).alias("labels"),
        at_instant("recv_ts").alias("inst"), F.lit(0).cast("long").alias("v"),
    )
    incr = rec.unionByName(rej).unionByName(prod).unionByName(changes).unionByName(seen_shards)
    # Labels as a sorted entry array: a groupable key that maps back 1:1.
    incr = incr.withColumn("lkey", F.array_sort(F.map_entries("labels"))).drop("labels")
    per_inst = common.written(
        incr.groupBy("metric", "lkey", "inst").agg(F.sum("v").alias("v")), "counter_increments"
    )
    firsts = per_inst.groupBy("metric", "lkey").agg(F.min("inst").alias("start"))
    grid = firsts.where(F.col("start") <= F.lit(last_us)).select(
        "metric", "lkey",
        F.explode(
            F.sequence(F.greatest("start", F.lit(first_us)), F.lit(last_us), F.lit(step_us))
        ).alias("inst"),
    )
    # Every increment up to an instant is visible at it; those after the last
    # instant are never scraped.
    per_inst = per_inst.where(F.col("inst") <= F.lit(last_us)).select(
        "metric", "lkey", F.greatest("inst", F.lit(first_us)).alias("inst"), "v"
    ).groupBy("metric", "lkey", "inst").agg(F.sum("v").alias("v"))
    w = Window.partitionBy("metric", "lkey").orderBy("inst").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    series = grid.join(per_inst, ["metric", "lkey", "inst"], "left").withColumn(
        "value", F.sum(F.coalesce("v", F.lit(0))).over(w).cast("long")
    )
    out = series.where(
        (F.col("metric") == accounting.DEPTH_METRIC) | (F.col("value") != 0)
    )
    return out.select(
        F.timestamp_micros("inst").alias("scrape_ts"), "metric", F.map_from_entries("lkey").alias("labels"), "value"
    )


def _minute_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    led = common.ledger(spark, tables_dir)
    return (
        accounting.received_rows(led)
        .groupBy("tenant", accounting.minute().alias("minute"))
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("n_events").cast("long").alias("events"))
    )


def _every_minute(usage: DataFrame) -> DataFrame:
    """``usage`` with a zero for each silent minute from a tenant's first one to the last of all tenants."""
    end = usage.agg(F.max("minute").alias("m1"))
    spans = usage.groupBy("tenant").agg(F.min("minute").alias("m0")).crossJoin(F.broadcast(end))  # one row
    every = spans.select("tenant", "m0", F.explode(F.sequence("m0", "m1", F.expr("INTERVAL 1 MINUTE"))).alias("minute"))
    return every.join(usage, ["tenant", "minute"], "left").fillna(0, ["requests", "events"])


FORECAST_HORIZON_MIN = 60


def tenant_traffic_forecast(spark: SparkSession, tables_dir: str, horizon_min: int = FORECAST_HORIZON_MIN) -> DataFrame:
    """Received events per tenant and minute for the next ``horizon_min`` minutes.

    The hour is the same for all tenants: it follows the last minute with any
    traffic.  A least-squares trend per tenant from its first minute on, silent
    minutes as zero, clamped at zero, with a band of two residual standard
    deviations.
    """
    return forecast(cut_lineage(_minute_usage(spark, tables_dir)), horizon_min)


def forecast(usage: DataFrame, horizon_min: int = FORECAST_HORIZON_MIN) -> DataFrame:
    """The forecast from events per tenant and minute."""
    full = _every_minute(usage)
    full = full.withColumns({
        "x": ((F.unix_seconds("minute") - F.unix_seconds("m0")) / 60).cast("double"),
        "y": F.coalesce("events", F.lit(0)).cast("double"),
    })
    fit = full.groupBy("tenant").agg(
        F.count(F.lit(1)).alias("n_minutes"),
        F.coalesce(F.regr_slope("y", "x"), F.lit(0.0)).alias("slope"),
        F.avg("x").alias("mx"), F.avg("y").alias("my"),
        F.max("minute").alias("last_minute"),
    )
    fit = fit.withColumn("intercept", F.col("my") - F.col("slope") * F.col("mx"))
    resid = full.join(fit.select("tenant", "slope", "intercept"), "tenant").groupBy("tenant").agg(
        F.coalesce(F.stddev_pop(F.col("y") - (F.col("intercept") + F.col("slope") * F.col("x"))), F.lit(0.0)).alias("sd")
    )
    ahead = fit.join(resid, "tenant").select(
        "tenant", "slope", "intercept", "sd", "last_minute", "n_minutes",
        F.explode(F.sequence(F.lit(1), F.lit(horizon_min))).alias("k"),
    )
    x_future = (F.col("n_minutes") - 1 + F.col("k")).cast("double")
    point = F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * x_future)
    return ahead.select(
        "tenant",
        (F.col("last_minute") + F.make_dt_interval(mins=F.col("k"))).alias("minute"),
        point.alias("forecast_events"),
        F.greatest(F.lit(0.0), point - 2 * F.col("sd")).alias("low_events"),
        (point + 2 * F.col("sd")).alias("high_events"),
    )


ANOMALY_Z = 3.0


def traffic_anomaly_flags(spark: SparkSession, tables_dir: str, z: float = ANOMALY_Z) -> DataFrame:
    """Tenant minutes whose request or event volume departs from the tenant's norm.

    The norm is the tenant's median minute and the spread its median absolute
    deviation (robust to the spikes being looked for), both from exact
    percentiles over the tenant's minutes; a minute is flagged when either
    volume lies more than ``z`` scaled deviations away.  Minutes without traffic
    count, so a tenant that falls silent is flagged too.
    """
    return anomalies(cut_lineage(_minute_usage(spark, tables_dir)), z)


def anomalies(usage: DataFrame, z: float = ANOMALY_Z) -> DataFrame:
    """The flags from requests and events per tenant and minute."""
    usage = _every_minute(usage)
    med = usage.groupBy("tenant").agg(
        F.percentile("requests", 0.5).alias("req_med"), F.percentile("events", 0.5).alias("ev_med")
    )
    dev = usage.join(med, "tenant").withColumns({
        "req_dev": F.abs(F.col("requests") - F.col("req_med")),
        "ev_dev": F.abs(F.col("events") - F.col("ev_med")),
    })
    mad = dev.groupBy("tenant").agg(
        F.percentile("req_dev", 0.5).alias("req_mad"), F.percentile("ev_dev", 0.5).alias("ev_mad")
    )
    scored = dev.join(mad, "tenant").withColumns({
        # 1.4826 scales a MAD to a standard deviation for normal data.
        "req_score": F.col("req_dev") / F.greatest(F.col("req_mad") * 1.4826, F.lit(1.0)),
        "ev_score": F.col("ev_dev") / F.greatest(F.col("ev_mad") * 1.4826, F.lit(1.0)),
    })
    return scored.select(
        "tenant", "minute", "requests", "events",
        F.round("req_score", 3).alias("requests_score"), F.round("ev_score", 3).alias("events_score"),
        ((F.col("req_score") > z) | (F.col("ev_score") > z)).alias("anomalous"),
    )

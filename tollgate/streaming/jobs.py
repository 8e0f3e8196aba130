"""Streaming jobs over the landed tables: each takes (spark, tables_dir).

Each job runs its query with ``trigger(availableNow=True)`` against a
checkpoint folder of its own (one per source folder), so calling it again
resumes where the last run stopped, and returns what the query has written.
Nothing but data moves a query's watermark: windows still open when the input
ends are reported as they stand, and later runs go on with them.
"""

from __future__ import annotations

import warnings
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate import schemas
from tollgate.operators import accounting, payloads, records, shedding, validation
from tollgate.plans import common
from tollgate.plans.ledger import admission_ledger, finish_ledger
from tollgate.policy import LANDING_POLICY
from tollgate.session import job_dir
from tollgate.sources import tables
from tollgate.streaming import admission as sa

WATERMARK = "10 minutes"
DELIVERY_WATERMARK = "5 minutes"


def _dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    return job_dir(spark, f"{job}/{sa.source_key(tables_dir)}")


def _ingest(spark: SparkSession, tables_dir: str) -> str:
    """Run (or resume) the continuous admission job over the landed requests."""
    common.prepare(spark)
    out = _dir(spark, "stream_ingest", tables_dir)
    tenants = tables.read_tenants(spark, tables_dir)
    common.require_valid(validation.validate_tenants(tenants), "tenant config")
    sa.run_ingest(spark, tables.table_path(tables_dir, "export_requests"), tenants, LANDING_POLICY, out)
    return out


def ingest_stream_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger written by the continuous admission job."""
    out = _ingest(spark, tables_dir)
    return sa.read_output(spark, out, "ledger", schemas.LEDGER)


def ingest_after_backlog(spark: SparkSession, tables_dir: str, last_request_id: int) -> DataFrame:
    """Judge requests up to ``last_request_id`` in batch, then go on with the later ones as a stream.

    The stream starts with the tokens, window counters and request ids that the
    batch run left, so both are one continuous run.  Ledger columns, and ``source``:
    batch or stream.  Calling it again goes on with what has landed since.
    """
    common.prepare(spark)
    out = _dir(spark, f"ingest_after_backlog/{last_request_id}", tables_dir)
    tenants = tables.read_tenants(spark, tables_dir)
    common.require_valid(validation.validate_tenants(tenants), "tenant config")
    backlog = tables.read_requests(spark, tables_dir).where(F.col("request_id") <= F.lit(last_request_id))
    decided = admission_ledger(backlog, tenants, LANDING_POLICY, common.bucket_store(spark, tables_dir)).shed
    decided.write.mode("ignore").parquet(f"{out}/backlog")
    decided = spark.read.schema(decided.schema).parquet(f"{out}/backlog")
    sa.start_after(decided, LANDING_POLICY).write(f"{out}/start")
    sa.run_ingest(spark, tables.table_path(tables_dir, "export_requests"), tenants, LANDING_POLICY, out,
                  start=sa.Start.read(spark, f"{out}/start"), after_id=last_request_id)
    live = sa.read_output(spark, out, "ledger", schemas.LEDGER)
    return finish_ledger(decided).withColumn("source", F.lit("batch")).unionByName(live.withColumn("source", F.lit("stream")))


def stream_publish_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the continuous job wrote for accepted requests (one per request)."""
    out = _ingest(spark, tables_dir)
    recs = spark.read.parquet(f"{out}/records")
    return recs.select("request_id", "key", "value", "headers", "topic")


def stream_rate_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tenant then global bucket decisions of the continuous job."""
    led = ingest_stream_ledger(spark, tables_dir)
    reached = led.where(F.col("verdict").isin("rate_limit", "global_rate_limit", "queue_full",
                                              "dropped_oldest", "accepted"))
    return reached.select(
        "request_id", "shard", "tenant_id", "n_events",
        F.when(F.col("verdict").isin("rate_limit", "global_rate_limit"), F.col("verdict")).alias("verdict"),
    )


def stream_shed_reject_new(spark: SparkSession, tables_dir: str) -> DataFrame:
    """reject_new shedding decisions of the continuous job."""
    led = ingest_stream_ledger(spark, tables_dir)
    shed = led.where(F.col("verdict").isin("accepted", "queue_full"))
    return shed.select(
        "request_id", "shard",
        shedding.window_start("recv_ts", LANDING_POLICY.window_us).alias("window_start"),
        (F.col("verdict") == "accepted").alias("kept"),
    )


def stream_shed_drop_oldest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """drop_oldest shedding on the stream, decided when the watermark closes a window.

    Windows still open at the end of the input are read from the query's state:
    the rows they hold are the ones kept so far.  The checkpoint stays as the
    data left it, so a later run still takes rows within the watermark.
    """
    common.prepare(spark)
    sa.use_rocksdb_state(spark)
    out = _dir(spark, "stream_shed_drop_oldest", tables_dir)
    policy = replace(LANDING_POLICY, overload="drop_oldest")
    src = sa.read_request_stream(spark, tables.table_path(tables_dir, "export_requests"))
    rows = sa.stream_admission(src, tables.read_tenants(spark, tables_dir), policy, watermark=WATERMARK)
    decided = rows.where(F.col("verdict").isin("accepted", "dropped_oldest")).select(
        "request_id", "shard", F.timestamp_micros("window_us").alias("window_start"),
        (F.col("verdict") == "accepted").alias("kept"),
    )
    q = (decided.writeStream.format("parquet").option("path", f"{out}/decisions")
         .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    late = sa.finish(q)
    if late:
        warnings.warn(f"{late} rows arrived behind the watermark and were dropped", stacklevel=2)
    closed = spark.read.schema(
        "request_id LONG, shard INT, window_start TIMESTAMP, kept BOOLEAN"
    ).parquet(f"{out}/decisions")
    held = sa.held_rows(spark, f"{out}/checkpoint").select(
        "request_id", "shard", F.timestamp_micros("window_us").alias("window_start"), F.lit(True).alias("kept")
    )
    return closed.unionByName(held)


def stream_dedup_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivery log as a stream, replays dropped within a 5 minute watermark."""
    common.prepare(spark)
    out = _dir(spark, "stream_dedup_deliveries", tables_dir)
    src = tables.stream_table(spark, tables.table_path(tables_dir, "delivery_log"), schemas.DELIVERIES)
    deduped = src.withWatermark("done_ts", DELIVERY_WATERMARK).dropDuplicatesWithinWatermark(["request_id"])
    q = (deduped.select("request_id", "attempt", "done_ts", "result").writeStream.format("parquet")
         .option("path", f"{out}/deliveries").option("checkpointLocation", f"{out}/checkpoint")
         .trigger(availableNow=True).start())
    sa.finish(q)
    return spark.read.schema("request_id LONG, attempt INT, done_ts TIMESTAMP, result STRING").parquet(
        f"{out}/deliveries"
    )


def _flatten_writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            pts = payloads.flatten_datapoints(batch).select(
                "request_id", "resource_idx", "scope_idx", "metric_idx", "point_idx", "metric_name", "kind",
                "time_unix_nano", "value",
            )
            sa._write_batch(pts, f"{out}/points", batch_id)
            bad = batch.where(F.col("decode_error").isNotNull()).select(
                "request_id", F.col("decode_error").alias("error")
            )
            sa._write_batch(bad, f"{out}/quarantine", batch_id)
        finally:
            batch.unpersist()

    return write


def stream_flatten_datapoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics payloads decoded and flattened continuously; malformed rows quarantined."""
    common.prepare(spark)
    out = _dir(spark, "stream_flatten_datapoints", tables_dir)
    src = sa.read_request_stream(spark, tables.table_path(tables_dir, "export_requests"))
    metrics = src.where(F.col("signal") == "metrics").select("request_id", "payload").dropDuplicates(["request_id"])
    decoded = payloads.decode_metrics(metrics)
    q = (decoded.writeStream.foreachBatch(_flatten_writer(out)).option("checkpointLocation", f"{out}/checkpoint")
         .trigger(availableNow=True).start())
    sa.finish(q)
    schema = T.StructType([
        T.StructField("request_id", T.LongType()), T.StructField("resource_idx", T.IntegerType()),
        T.StructField("scope_idx", T.IntegerType()), T.StructField("metric_idx", T.IntegerType()),
        T.StructField("point_idx", T.IntegerType()), T.StructField("metric_name", T.StringType()),
        T.StructField("kind", T.StringType()), T.StructField("time_unix_nano", T.LongType()),
        T.StructField("value", T.DoubleType()),
    ])
    return sa.read_output(spark, out, "points", schema)


def _ledger_stream(spark: SparkSession, ledger_dir: str) -> DataFrame:
    schema = T.StructType(schemas.LEDGER.fields + [T.StructField("batch_id", T.LongType())])
    return spark.readStream.schema(schema).parquet(ledger_dir).drop("batch_id")


def _per_minute(spark: SparkSession, tables_dir: str, job: str, verdicts: tuple[str, ...], label: str) -> DataFrame:
    """Requests and events per tenant, ``label`` and minute of ledger rows with ``verdicts``.

    Tumbling one-minute event-time windows with a 10 minute watermark.  Each
    micro-batch writes the windows it changed, and the newest row of a window
    counts, so open windows show what has arrived and later rows still add up.
    """
    ledger_dir = f"{_ingest(spark, tables_dir)}/ledger"
    out = _dir(spark, job, tables_dir)
    led = _ledger_stream(spark, ledger_dir).where(F.col("verdict").isin(*verdicts))
    agg = led.withWatermark("recv_ts", WATERMARK).groupBy(F.window("recv_ts", "1 minute"), "tenant", label).agg(
        F.count(F.lit(1)).alias("requests"), F.sum(F.coalesce("n_events", F.lit(0))).cast("long").alias("events")
    ).select("tenant", label, F.col("window.start").alias("minute"), "requests", "events")
    q = (agg.writeStream.outputMode("update").foreachBatch(_batch_writer(f"{out}/minutes"))
         .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    sa.finish(q)
    every = spark.read.schema(
        f"tenant STRING, {label} STRING, minute TIMESTAMP, requests BIGINT, events BIGINT, batch_id LONG"
    ).parquet(f"{out}/minutes")
    newest = every.groupBy("tenant", label, "minute").agg(F.max(F.struct("batch_id", "requests", "events")).alias("n"))
    return newest.select("tenant", label, "minute", "n.requests", "n.events")


def stream_usage_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received requests and events per tenant, signal and minute, on the ledger stream."""
    return _per_minute(spark, tables_dir, "stream_usage_per_minute", ("accepted", "dropped_oldest"), "signal")


def stream_rejections_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected requests and their events per tenant, reason and minute, on the ledger stream."""
    per = _per_minute(spark, tables_dir, "stream_rejections_per_minute", accounting.REJECT_REASONS, "verdict")
    return per.withColumnRenamed("verdict", "reason")


MAX_RECORD_BYTES = 8_192  # longest record value the default target of forwarding takes


def stream_forward_to_target(spark: SparkSession, tables_dir: str, target: sa.Target | None = None) -> DataFrame:
    """Admission as a stream into ``target``, with the outcome of every write.

    See ``forward_writer`` for what a target is; ``file_target`` and
    ``kafka_target`` are ready-made.  By default records go to Parquet files.
    """
    common.prepare(spark)
    out = _dir(spark, "stream_forward_to_target", tables_dir)
    tenants = tables.read_tenants(spark, tables_dir)
    common.require_valid(validation.validate_tenants(tenants), "tenant config")
    target = target or sa.file_target(f"{out}/records", MAX_RECORD_BYTES)
    sa.run_ingest(spark, tables.table_path(tables_dir, "export_requests"), tenants, LANDING_POLICY, out,
                  target=sa.forward_writer(target, out, LANDING_POLICY.topic))
    schema = T._parse_datatype_string(
        "request_id LONG, tenant STRING, signal STRING, value_bytes INT, result STRING, error_text STRING"
    )
    return sa.read_output(spark, out, "outcomes", schema)


TOPIC_EVENTS = (
    "tenant STRING, signal STRING, value_sha256 STRING, event_no INT, service_name STRING, time_unix_nano LONG, "
    "metric_name STRING, value DOUBLE, severity_number INT, body STRING"
)


def stream_topic_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every datapoint and log record on the output topic, once, in one table."""
    common.prepare(spark)
    out = _dir(spark, "stream_topic_events", tables_dir)
    topic = tables.stream_table(spark, tables.table_path(tables_dir, "topic_records"), schemas.TOPIC_RECORDS)
    return consume_topic(topic, out)


def consume_topic(topic: DataFrame, out: str) -> DataFrame:
    """Land the events of a topic stream under ``out``, resuming from its checkpoint.

    ``topic`` comes from ``stream_kafka_topic`` or landed files.  Records equal
    in tenant, signal and value are one record.  Those of another signal or
    encoding, or that do not decode, go to ``out/quarantine``.
    """
    spark = topic.sparkSession
    sa.use_rocksdb_state(spark)
    known = F.coalesce(F.col("signal").isin("metrics", "logs"), F.lit(False)) & F.coalesce(
        F.col("encoding") == records.ENCODING, F.lit(True)
    )
    recs = records.read_records(topic).select(
        "tenant", "signal", F.sha2("payload", 256).alias("value_sha256"), known.alias("known"), "payload"
    )
    # A copy with a wrong encoding header must not hide a good one.
    fresh = recs.dropDuplicates(["tenant", "signal", "value_sha256", "known"])
    q = (fresh.writeStream.foreachBatch(_topic_writer(out)).option("checkpointLocation", f"{out}/checkpoint")
         .trigger(availableNow=True).start())
    sa.finish(q)
    return sa.read_output(spark, out, "events", T._parse_datatype_string(TOPIC_EVENTS))


def _topic_writer(out: str):
    record = ["tenant", "signal", "value_sha256"]
    columns = [f.split()[0] for f in TOPIC_EVENTS.split(", ")]

    def numbered(events: DataFrame, *position: str) -> DataFrame:
        """Events with their place in the record; a window holds one record."""
        place = F.row_number().over(Window.partitionBy(*record).orderBy(*position)) - 1
        return events.withColumn("event_no", place.cast("int"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("request_id", F.lit(None).cast("long")).persist()
        of = {s: batch.where(F.col("known") & (F.col("signal") == s)) for s in ("metrics", "logs")}
        metrics = payloads.decode_metrics(of["metrics"]).persist()
        logs = payloads.decode_logs(of["logs"]).persist()
        try:
            points = numbered(payloads.flatten_datapoints(metrics, tuple(record)),
                              "resource_idx", "scope_idx", "metric_idx", "point_idx")
            lines = numbered(payloads.flatten_log_records(logs, tuple(record)),
                             "resource_idx", "scope_idx", "record_idx")
            events = points.select(*columns[:8], F.lit(None).cast("int").alias("severity_number"),
                                   F.lit(None).cast("string").alias("body"))
            events = events.unionByName(lines.select(
                *columns[:6], F.lit(None).cast("string").alias("metric_name"),
                F.lit(None).cast("double").alias("value"), "severity_number", "body",
            ))
            sa._write_batch(events, f"{out}/events", batch_id)
            bad = batch.where(~F.col("known")).select(*record, F.lit("unknown signal or encoding").alias("error"))
            for decoded in (metrics, logs):
                bad = bad.unionByName(decoded.where(F.col("decode_error").isNotNull()).select(
                    *record, F.col("decode_error").alias("error")))
            sa._write_batch(bad, f"{out}/quarantine", batch_id)
        finally:
            for df in (logs, metrics, batch):
                df.unpersist()

    return write


def _batch_writer(path: str):
    """foreachBatch sink: each micro-batch writes its rows to a ``batch_id=N``
    folder of its own (replaced only when Spark replays that batch); readers
    take the newest values."""

    def write(batch: DataFrame, batch_id: int) -> None:
        sa._write_batch(batch, path, batch_id)

    return write


def _latest_totals(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The complete totals of the newest micro-batch under ``path``."""
    every = spark.read.schema(f"{schema}, batch_id LONG").parquet(path)
    newest = every.agg(F.max("batch_id")).first()[0]
    return every.where(F.col("batch_id") == F.lit(newest)).drop("batch_id")


def stream_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received, rejected and produced counters as running totals over two streams.

    The totals live in the queries' state, so they survive a restart; each
    micro-batch writes the complete current values, and the newest are read.
    """
    ledger_dir = f"{_ingest(spark, tables_dir)}/ledger"
    out = _dir(spark, "stream_counters", tables_dir)
    led = _ledger_stream(spark, ledger_dir)
    received = led.where(F.col("verdict").isin("accepted", "dropped_oldest")).groupBy("tenant", "signal").agg(
        F.sum("n_events").cast("long").alias("value")
    ).select(F.lit("received").alias("metric"), "tenant", F.col("signal").alias("label"), "value")
    rejected = led.where(F.col("verdict").isin(
        "unauthenticated", "rate_limit", "global_rate_limit", "queue_full", "dropped_oldest"
    )).groupBy("tenant", "verdict").agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("rejected").alias("metric"), "tenant", F.col("verdict").alias("label"), "value"
    )
    dels = tables.stream_table(spark, tables.table_path(tables_dir, "delivery_log"), schemas.DELIVERIES)
    produced = (
        dels.withWatermark("done_ts", DELIVERY_WATERMARK).dropDuplicatesWithinWatermark(["request_id"])
        .groupBy("result").agg(F.count(F.lit(1)).alias("value"))
        .select(F.lit("produced").alias("metric"), F.lit(None).cast("string").alias("tenant"),
                F.col("result").alias("label"), "value")
    )
    for name_, df in (("received", received), ("rejected", rejected), ("produced", produced)):
        q = (df.writeStream.outputMode("complete").foreachBatch(_batch_writer(f"{out}/{name_}"))
             .option("checkpointLocation", f"{out}/checkpoint_{name_}").trigger(availableNow=True).start())
        sa.finish(q)
    schema = "metric STRING, tenant STRING, label STRING, value BIGINT"
    parts = [_latest_totals(spark, f"{out}/{n}", schema) for n in ("received", "rejected", "produced")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).where(F.col("value") != 0)

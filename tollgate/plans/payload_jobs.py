"""Jobs over payload contents: counts, flattened tables, stores and reports.

Payloads are decoded where they landed.  Replays are left out of the scan, so
each request is decoded once.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators import gates, payloads, points
from tollgate.plans import common
from tollgate.policy import LANDING_POLICY
from tollgate.session import run_dir
from tollgate.sources import tables


def _signal_rows(spark: SparkSession, tables_dir: str, signal: str) -> DataFrame:
    return common.payload_rows(spark, tables_dir, F.col("signal") == signal).drop("signal")


def decoded_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.decode_metrics(_signal_rows(spark, tables_dir, "metrics"))


def decoded_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.decode_logs(_signal_rows(spark, tables_dir, "logs"))


def _counted(spark: SparkSession, tables_dir: str, signal: str) -> DataFrame:
    """Event counts of every decodable request of ``signal``, replays collapsed.

    The count-only decoder runs where the rows land, so only narrow count
    rows cross the replay-collapsing shuffle; replays are exact copies and
    so have equal counts.
    """
    common.prepare(spark)
    req = tables.read_requests(spark, tables_dir).where(F.col("signal") == signal)
    counted = payloads.with_event_counts(req.select("request_id", "signal", "payload"), F.lit(True))
    return gates.collapse_replays(counted.where(F.col("decode_error").isNull()))


def count_datapoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Datapoints per metrics request, in total and per kind."""
    return _counted(spark, tables_dir, "metrics").select(
        "request_id", "n_events", "n_gauge", "n_sum", "n_histogram", "n_exp_histogram", "n_summary"
    )


def count_log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log records, resources and scopes per logs request."""
    return _counted(spark, tables_dir, "logs").select("request_id", "n_events", "n_resources", "n_scopes")


FLAT_POINT_COLUMNS = [
    "request_id", "resource_idx", "scope_idx", "metric_idx", "point_idx", "service_name",
    "metric_name", "unit", "kind", "start_time_unix_nano", "time_unix_nano", "value", "count",
]
FLAT_LOG_COLUMNS = [
    "request_id", "resource_idx", "scope_idx", "record_idx", "service_name", "scope_name",
    "time_unix_nano", "observed_time_unix_nano", "severity_number", "severity_text", "body",
    "trace_id", "span_id",
]


def flatten_datapoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per datapoint of every decodable metrics request."""
    return points.datapoints(_signal_rows(spark, tables_dir, "metrics"), FLAT_POINT_COLUMNS[1:])


def flatten_log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per log record of every decodable logs request."""
    return payloads.flatten_log_records(decoded_logs(spark, tables_dir)).select(*FLAT_LOG_COLUMNS)


def _store(df: DataFrame, spark: SparkSession, job: str, output_dir: str | None) -> DataFrame:
    out = output_dir or run_dir(spark, job)
    df.write.parquet(out)
    return spark.read.schema(df.schema).parquet(out)


def store_decoded_metrics(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the typed nested metrics table (decodable requests) and read it back."""
    dec = decoded_metrics(spark, tables_dir).where(F.col("decode_error").isNull()).drop("decode_error")
    return _store(dec, spark, "store_decoded_metrics", output_dir)


def store_decoded_logs(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the typed nested logs table (decodable requests) and read it back."""
    dec = decoded_logs(spark, tables_dir).where(F.col("decode_error").isNull()).drop("decode_error")
    return _store(dec, spark, "store_decoded_logs", output_dir)


def quarantine_malformed_requests(
    spark: SparkSession, tables_dir: str, max_bytes: int = LANDING_POLICY.max_bytes, output_dir: str | None = None
) -> DataFrame:
    """Routable requests within the size limit whose payload does not decode.

    Decode errors become rows of a quarantine folder; the job never fails on
    a bad payload.  No header value reaches the output.
    """
    f = common.facts(spark, tables_dir, replace(LANDING_POLICY, max_bytes=max_bytes))
    bad = f.where(F.col("decode_error").isNotNull() & ~F.col("oversize")).select(
        "request_id", "recv_ts", "shard", "signal", "payload_bytes", F.col("decode_error").alias("error")
    )
    return _store(bad, spark, "quarantine_malformed_requests", output_dir)


def encode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-encode every decodable metrics and logs request and check the counts.

    Each request is counted, decoded, serialized back to OTLP bytes and counted
    again where it landed; the first count travels along as a column.
    """
    parts = []
    for signal, decode in (("metrics", payloads.decode_metrics), ("logs", payloads.decode_logs)):
        landed = common.payload_rows(spark, tables_dir, F.col("signal") == signal)
        counted = payloads.with_event_counts(landed, F.lit(True), keep_payload=True).where(F.col("decode_error").isNull())
        decoded = decode(counted.select("request_id", "signal", "payload", F.col("n_events").alias("n_before")))
        again = payloads.with_event_counts(payloads.encode_payloads(decoded, signal), F.lit(True), keep_payload=True)
        same = F.col("decode_error").isNull() & (F.col("n_events") == F.col("n_before"))
        parts.append(again.select("request_id", "signal", "payload", F.col("n_before").alias("n_events"), same.alias("same_counts")))
    return parts[0].unionByName(parts[1])


def accepted_stage(spark: SparkSession, tables_dir: str, verdicts=("accepted",)) -> DataFrame:
    """Ledger rows with the given verdicts, with their per-kind event counts."""
    st = common.stages(spark, tables_dir)
    return st.shed.where(F.col("verdict").isin(*verdicts))


def datapoint_kind_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received datapoints per tenant name and metric kind."""
    rows = accepted_stage(spark, tables_dir, ("accepted", "dropped_oldest")).where(F.col("signal") == "metrics")
    kinds = F.array(*[
        F.struct(F.lit(k).alias("kind"), F.col(c).alias("n"))
        for k, c in (("gauge", "n_gauge"), ("sum", "n_sum"), ("histogram", "n_histogram"),
                     ("exponential_histogram", "n_exp_histogram"), ("summary", "n_summary"))
    ])
    per = rows.select("tenant", F.inline(kinds))
    out = per.groupBy("tenant", "kind").agg(F.sum("n").cast("long").alias("n_points"))
    return out.where(F.col("n_points") > 0)


def _accepted_payloads(spark: SparkSession, tables_dir: str, signal: str) -> DataFrame:
    acc = accepted_stage(spark, tables_dir).where(F.col("signal") == signal).select("request_id", "tenant", "recv_ts")
    rows = _signal_rows(spark, tables_dir, signal)
    return rows.join(acc, "request_id")


def accepted_points(spark: SparkSession, tables_dir: str, columns: list[str], kinds: Column | None = None) -> DataFrame:
    """Datapoints of accepted metrics requests: request_id, tenant, recv_ts and ``columns`` of ``operators.points``.

    Payloads are decoded where they landed, and only these columns meet the ledger.
    """
    rows = points.datapoints(_signal_rows(spark, tables_dir, "metrics"), columns)
    accepted = accepted_stage(spark, tables_dir).where(F.col("signal") == "metrics")
    return (rows if kinds is None else rows.where(kinds)).join(accepted.select("request_id", "tenant", "recv_ts"), "request_id")


def metric_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics each tenant sends (name, kind, unit) with point and request counts."""
    pts = accepted_points(spark, tables_dir, ["metric_name", "kind", "unit"])
    return pts.groupBy("tenant", "metric_name", "kind", "unit").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.countDistinct("request_id").alias("n_requests"),
        F.min("recv_ts").alias("first_seen"),
        F.max("recv_ts").alias("last_seen"),
    )


def log_severity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log records per tenant and severity number over accepted logs requests."""
    dec = payloads.decode_logs(_accepted_payloads(spark, tables_dir, "logs"))
    recs = payloads.flatten_log_records(dec, extra=("tenant",))
    return recs.groupBy("tenant", "severity_number").agg(F.count(F.lit(1)).alias("n_records"))


POINT_KEY = ["request_id", "resource_idx", "scope_idx", "metric_idx", "point_idx"]


def _attribute_set(col: str) -> Column:
    """Attributes without order and repeats."""
    return F.array_sort(F.array_distinct(F.coalesce(F.col(col), F.array())))


def downsample_series_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest point per series and minute of accepted metrics, for long-term storage."""
    dec = payloads.decode_metrics(_accepted_payloads(spark, tables_dir, "metrics"))
    return downsample(payloads.flatten_datapoints(dec, extra=("tenant",)))


def downsample(flat: DataFrame) -> DataFrame:
    """Thin flattened points (with ``tenant``) to one per series and minute.

    A series is one tenant, resource, scope, metric, kind and set of datapoint
    attributes.  Delta points add up over time, so each of them stays.
    ``n_points`` tells how many points a row stands for, so no total is lost.
    """
    # The digest stands for the wide series identity in the shuffle; JSON keeps
    # the name of each value's type, so the text "1" and the number 1 differ.
    series = F.sha2(F.to_json(F.struct(
        "tenant", _attribute_set("resource_attributes").alias("resource"),
        F.coalesce("scope_name", F.lit("")).alias("scope"), F.coalesce("scope_version", F.lit("")).alias("version"),
        "metric_name", "unit", "kind", _attribute_set("attributes").alias("attributes"),
    )), 256)
    nanos = F.col("time_unix_nano")
    minute = F.timestamp_seconds(((nanos - F.pmod(nanos, F.lit(60_000_000_000))) / 1_000_000_000).cast("long"))
    values = ["tenant", "service_name", "metric_name", "unit", "kind", "value", "count"]
    keyed = flat.select(
        series.alias("series"), minute.alias("minute"),
        F.when(F.col("is_delta"), F.struct(*POINT_KEY)).alias("alone"),
        F.struct("time_unix_nano", *POINT_KEY, *values).alias("point"),
    )
    latest = keyed.groupBy("series", "minute", "alone").agg(
        F.max("point").alias("point"), F.count(F.lit(1)).alias("n_points")
    )
    return latest.select(
        *[F.col("point")[c].alias(c) for c in [*POINT_KEY, *values[:5]]],
        "minute", F.col("point")["value"].alias("value"), F.col("point")["count"].alias("count"), "n_points",
    )


SERIES_RSD = 0.01  # HyperLogLog++ relative standard deviation of the series estimate


def approx_series_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct series per tenant and the exact datapoint count.

    A series is (service name, metric name, kind, set of datapoint
    attributes); attribute order and repeats do not matter.
    """
    pts = accepted_points(spark, tables_dir, ["service_name", "metric_name", "kind", "attributes_digest"])
    series = F.xxhash64("service_name", "metric_name", "kind", "attributes_digest")
    return pts.groupBy("tenant").agg(
        F.approx_count_distinct(series, SERIES_RSD).cast("long").alias("approx_series"),
        F.count(F.lit(1)).alias("exact_points"),
    )


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    common.prepare(spark)
    return tables.read_requests(spark, tables_dir)


def payload_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per KiB of payload per tenant and signal, over all decodable authenticated requests.

    Refused requests count as well: a bloated request costs its bytes either way.
    """
    sent = common.facts(spark, tables_dir).where(
        F.col("routed") & F.col("decode_error").isNull() & F.col("tenant_id").isNotNull()
    )
    size = F.sum("payload_bytes").cast("long")
    events = F.sum(F.coalesce("n_events", F.lit(0))).cast("long")
    return sent.groupBy("tenant", "signal").agg(
        F.count(F.lit(1)).alias("requests"),
        events.alias("events"),
        size.alias("payload_bytes"),
        F.when(size > 0, events * 1024.0 / size).alias("events_per_kib"),
    )

"""Output records, the topic read back, and reconciliation with the delivery log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators import accounting, records
from tollgate.plans import common, versions
from tollgate.policy import DEFAULT_TOPIC
from tollgate.session import run_dir
from tollgate.sources import tables

RECORD_COLUMNS = ["request_id", "key", "value", "headers", "topic"]


def accepted_with_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted ledger rows joined back to their original payload bytes.

    The accepted ids are written down first.  Spark then knows their size: it sends
    few of them to the payloads, and for many it shuffles each payload once.
    """
    led = common.ledger(spark, tables_dir).where(F.col("verdict") == "accepted")
    accepted = common.written(led.select("request_id", "tenant", "signal"), "accepted")
    payloads = common.payload_rows(spark, tables_dir, F.col("signal").isin("metrics", "logs"))
    return payloads.select("request_id", "payload").join(accepted, "request_id")


def to_records(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC,
               add_request_id: bool = False) -> DataFrame:
    """Kafka-shaped records for accepted requests, not written."""
    recs = records.to_records(accepted_with_payload(spark, tables_dir), topic, add_request_id)
    return recs.select(*RECORD_COLUMNS)


def write_records(recs: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Write records keyed by tenant.

    Parquet targets are partitioned by tenant and signal; the target must
    not exist yet, so no earlier output is ever replaced.  ``fmt="kafka"`` sends key, value, headers and topic with the
    given producer options (brokers, acks, compression, TLS and SASL).
    """
    if fmt == "kafka":
        recs.select("key", "value", "headers", "topic").write.format("kafka").options(**(options or {})).save()
        return
    recs.hint("rebalance", "tenant", "signal").write.partitionBy("tenant", "signal").parquet(target)


KAFKA_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.enable.idempotence": "true",
    "kafka.linger.ms": "25",
    "kafka.compression.type": "snappy",
    "kafka.request.timeout.ms": "10000",
}


def kafka_options(brokers: str, tls: bool = False, sasl_user: str | None = None,
                  sasl_password: str | None = None) -> dict:
    """Producer options for a Kafka or Event Hubs target; credentials pass literally."""
    return {**kafka_connection(brokers, tls, sasl_user, sasl_password), **KAFKA_PRODUCER_OPTIONS}


def kafka_connection(brokers: str, tls: bool = False, sasl_user: str | None = None,
                     sasl_password: str | None = None) -> dict:
    """Broker, TLS and SASL options, for producers and consumers alike."""
    opts = {"kafka.bootstrap.servers": brokers}
    sasl = sasl_user is not None
    opts["kafka.security.protocol"] = {(False, False): "PLAINTEXT", (True, False): "SSL",
                                       (False, True): "SASL_PLAINTEXT", (True, True): "SASL_SSL"}[(tls, sasl)]
    if tls:
        opts["kafka.ssl.enabled.protocols"] = "TLSv1.2,TLSv1.3"
    if sasl:
        user = sasl_user.replace("\\", "\\\\").replace('"', '\\"')
        pwd = (sasl_password or "").replace("\\", "\\\\").replace('"', '\\"')
        opts["kafka.sasl.mechanism"] = "PLAIN"
        opts["kafka.sasl.jaas.config"] = (
            "org.apache.kafka.common.security.plain.PlainLoginModule required "
            f'username="{user}" password="{pwd}";'
        )
    return opts


def publish_tenant_records(spark: SparkSession, tables_dir: str, target: str | None = None,
                           topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Write accepted requests as records under ``target`` and return them as written.

    A rerun replaces what ``published_records`` reads, at once and only when all is
    written; the files of earlier runs stay.
    """
    recs = records.to_records(accepted_with_payload(spark, tables_dir), topic)
    target = target or run_dir(spark, "publish_tenant_records")
    part = versions.new_part(target)
    write_records(recs, part)
    versions.finish(spark, target, part)
    return published_records(spark, target)


def published_records(spark: SparkSession, target: str) -> DataFrame:
    """The records of the newest finished run that published to ``target``."""
    parts = versions.finished(spark, target)
    if not parts:
        raise ValueError(f"nothing has been published to {target}")
    schema = "request_id LONG, key BINARY, value BINARY, headers ARRAY<STRUCT<key: STRING, value: BINARY>>, topic STRING, tenant STRING, signal STRING"
    return spark.read.schema(schema).parquet(parts[-1])


def read_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The output topic from the beginning, with tenant, signal, encoding and payload."""
    common.prepare(spark)
    return records.read_records(tables.read_topic(spark, tables_dir))


def _deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    common.prepare(spark)
    return accounting.dedup_deliveries(tables.read_deliveries(spark, tables_dir))


def reconcile_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted request with whether and how its write finished."""
    acc = common.ledger(spark, tables_dir).where(F.col("verdict") == "accepted")
    return records.reconcile(acc, _deduped(spark, tables_dir)).drop("error_text")


def undelivered_accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted requests never written or written with an error."""
    acc = common.ledger(spark, tables_dir).where(F.col("verdict") == "accepted")
    rec = records.reconcile(acc, _deduped(spark, tables_dir))
    bad = rec.where(~F.col("delivered") | (F.col("result") == "error"))
    return bad.select(
        "request_id", "tenant", "shard",
        F.when(~F.col("delivered"), "missing").otherwise("error").alias("state"),
        "error_text",
    )


def orphan_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery rows whose request the ledger did not accept, or that never landed."""
    led = common.written(common.ledger(spark, tables_dir).select("request_id", "verdict"), "orphan_deliveries")
    accepted = led.where(F.col("verdict") == "accepted").select("request_id")
    orphans = _deduped(spark, tables_dir).join(accepted, "request_id", "left_anti")
    return orphans.join(led, "request_id", "left").select("request_id", "result", "verdict")


def topic_duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests written to the topic more than once, by their request_id header."""
    recs = read_topic_records(spark, tables_dir).where(F.col("request_id").isNotNull())
    per = recs.groupBy("request_id").agg(
        F.count(F.lit(1)).cast("int").alias("copies"),
        (F.min(F.sha2("payload", 256)) == F.max(F.sha2("payload", 256))).alias("same_value"),
        F.min(F.struct("partition", "offset")).alias("first"),
    )
    return per.where(F.col("copies") > 1).select(
        "request_id", "copies", "same_value",
        F.col("first.partition").alias("partition"), F.col("first.offset").alias("first_offset"),
    )


def topic_delivery_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic request ids whose delivery is not ok or whose bytes differ from the landing."""
    recs = read_topic_records(spark, tables_dir).where(F.col("request_id").isNotNull())
    # Hash where the rows are read, so only digests cross the shuffles.
    first = recs.groupBy("request_id").agg(
        F.min_by(F.sha2("payload", 256), F.struct("partition", "offset")).alias("topic_sha")
    )
    landed = tables.read_requests(spark, tables_dir).select(
        "request_id", F.sha2(F.coalesce("payload", F.unhex(F.lit(""))), 256).alias("landed_sha")
    ).dropDuplicates(["request_id"])
    j = first.join(_deduped(spark, tables_dir).select("request_id", "result"), "request_id", "left").join(
        landed, "request_id", "left"
    )
    out = j.select(
        "request_id",
        F.coalesce("result", F.lit("missing")).alias("delivery"),
        F.when(F.col("landed_sha").isNotNull(), F.col("topic_sha") == F.col("landed_sha")).alias(
            "payload_match"
        ),
    )
    return out.where((F.col("delivery") != "ok") | ~F.coalesce(F.col("payload_match"), F.lit(False)))


def _content_sha(payload: str) -> Column:
    """Digest that stands for a payload's bytes in shuffles; NULL counts as empty."""
    return F.sha2(F.coalesce(payload, F.unhex(F.lit(""))), 256).alias("sha")


def republish_lost_records(spark: SparkSession, tables_dir: str, target: str | None = None,
                           topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Write again the acknowledged requests that the topic does not hold.

    Candidates are accepted requests without a successful delivery.  Many
    topic records carry no request id, so a candidate counts as present when a
    record has its tenant, signal and payload.  Once the written records are on
    the topic, a second run finds nothing.
    """
    lost = undelivered_accepted(spark, tables_dir).select("request_id", "tenant", "state")
    landed = tables.read_requests(spark, tables_dir).select("request_id", "signal", "payload")
    # Only the lost requests' payloads move on from this join.
    again = landed.join(lost, "request_id").dropDuplicates(["request_id"]).withColumn("sha", _content_sha("payload"))
    present = read_topic_records(spark, tables_dir).select("tenant", "signal", _content_sha("payload"))
    missing = again.join(present, ["tenant", "signal", "sha"], "left_anti")
    recs = records.to_records(missing, topic, keep=("state",))
    out = target or run_dir(spark, "republish_lost_records")
    write_records(recs, out)
    return spark.read.schema(recs.schema).parquet(out).select("request_id", "state", *RECORD_COLUMNS[1:])


def topic_completeness_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted requests against the topic by content, per tenant and signal.

    Both sides are counted per (tenant, signal, payload digest) in one
    aggregate, so no join pairs up equal payloads, however many there are.
    """
    acc = common.ledger(spark, tables_dir).where(F.col("verdict") == "accepted").select("request_id", "tenant")
    landed = tables.read_requests(spark, tables_dir).select("request_id", "signal", _content_sha("payload"))
    sent = acc.join(landed.dropDuplicates(["request_id"]), "request_id").select(
        "tenant", "signal", "sha", F.lit(1).alias("a"), F.lit(0).alias("r")
    )
    held = read_topic_records(spark, tables_dir).select(
        "tenant", "signal", _content_sha("payload"), F.lit(0).alias("a"), F.lit(1).alias("r")
    )
    per = sent.unionByName(held).groupBy("tenant", "signal", "sha").agg(F.sum("a").alias("a"), F.sum("r").alias("r"))

    def total(n: Column, when: Column) -> Column:
        return F.sum(F.when(when, n).otherwise(0)).cast("long")

    a, r = F.col("a"), F.col("r")
    return per.groupBy("tenant", "signal").agg(
        F.sum(a).cast("long").alias("accepted"),
        total(a, r > 0).alias("on_topic"),
        total(a, r == 0).alias("missing"),
        F.sum(r).cast("long").alias("records"),
        total(r - 1, r > 0).alias("repeated"),
        total(r, a == 0).alias("unexpected"),
    )


LATENCY_ACCURACY = 10_000  # percentile_approx rank error at most n / 10,000


def approx_delivery_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50/p95/p99 write latency (ms) per tenant over delivered requests."""
    rec = reconcile_deliveries(spark, tables_dir).where(F.col("delivered"))
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], LATENCY_ACCURACY)
    out = rec.groupBy("tenant").agg(F.count(F.lit(1)).alias("n_delivered"), q.alias("q"))
    return out.select(
        "tenant", "n_delivered",
        F.col("q")[0].cast("long").alias("p50_ms"),
        F.col("q")[1].cast("long").alias("p95_ms"),
        F.col("q")[2].cast("long").alias("p99_ms"),
    )


READ_TOPIC_RECORDS_SQL = """
SELECT "partition", "offset", "timestamp", decode(key) AS tenant,
  decode(list_filter(headers, lambda h: h.key = 'signal')[1].value) AS signal,
  decode(list_filter(headers, lambda h: h.key = 'encoding')[1].value) AS encoding,
  TRY_CAST(CASE WHEN regexp_full_match(decode(list_filter(headers, lambda h: h.key = 'request_id')[1].value),
                                     '[+-]?[0-9]+')
      THEN decode(list_filter(headers, lambda h: h.key = 'request_id')[1].value) END AS BIGINT) AS request_id,
  value AS payload
FROM topic_records
"""

TOPIC_DUPLICATE_RECORDS_SQL = f"""
WITH r AS ({READ_TOPIC_RECORDS_SQL})
SELECT request_id, CAST(count(*) AS INTEGER) AS copies, count(DISTINCT payload) = 1 AS same_value,
       arg_min("partition", ("partition", "offset")) AS "partition",
       arg_min("offset", ("partition", "offset")) AS first_offset
FROM r WHERE request_id IS NOT NULL GROUP BY request_id HAVING count(*) > 1
"""


"""Output records, the topic read back, and delivery reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.policy import DEFAULT_TOPIC

ENCODING = "otlp_proto_v1"


def _header(key: str, value: Column) -> Column:
    return F.struct(F.lit(key).alias("key"), value.cast("binary").alias("value"))


def to_records(accepted: DataFrame, topic: str = DEFAULT_TOPIC, add_request_id: bool = False,
               keep: tuple[str, ...] = ()) -> DataFrame:
    """One Kafka-shaped record per accepted request (needs tenant, signal, payload).

    key: the tenant name's UTF-8 bytes; value: the original payload bytes;
    headers: ``signal`` then ``encoding=otlp_proto_v1``, and with
    ``add_request_id`` a third ``request_id`` header so consumers can
    deduplicate the at-least-once sink.  Columns named in ``keep`` follow.
    """
    headers = [_header("signal", F.col("signal")), _header("encoding", F.lit(ENCODING))]
    if add_request_id:
        headers.append(_header("request_id", F.col("request_id").cast("string")))
    return accepted.select(
        "request_id",
        F.col("tenant").cast("binary").alias("key"),
        F.coalesce(F.col("payload"), F.unhex(F.lit(""))).alias("value"),
        F.array(*headers).alias("headers"),
        F.lit(topic).alias("topic"),
        "tenant",
        "signal",
        *keep,
    )


def _first_header(name: str) -> Column:
    hit = F.try_element_at(F.filter(F.col("headers"), lambda h: h["key"] == F.lit(name)), F.lit(1))
    return hit["value"].cast("string")


def read_records(topic_rows: DataFrame) -> DataFrame:
    """Topic rows with tenant, signal, encoding and request_id exposed.

    The request_id header is parsed as a decimal integer; anything else is NULL.
    """
    rid = _first_header("request_id")
    return topic_rows.select(
        "partition",
        "offset",
        "timestamp",
        F.col("key").cast("string").alias("tenant"),
        _first_header("signal").alias("signal"),
        _first_header("encoding").alias("encoding"),
        F.when(rid.rlike(r"^[+-]?[0-9]+$"), rid.try_cast("bigint")).alias("request_id"),
        F.col("value").alias("payload"),
    )


def reconcile(accepted: DataFrame, deduped: DataFrame) -> DataFrame:
    """Every accepted request with whether and how its write finished."""
    j = accepted.select("request_id", "tenant", "shard", "recv_ts").join(
        deduped.select("request_id", "result", "done_ts", "attempts", "error_text"), "request_id", "left"
    )
    return j.select(
        "request_id",
        "tenant",
        "shard",
        F.col("done_ts").isNotNull().alias("delivered"),
        "result",
        "done_ts",
        F.coalesce("attempts", F.lit(0)).cast("int").alias("attempts"),
        F.floor((F.unix_micros("done_ts") - F.unix_micros("recv_ts")) / 1000).cast("long").alias("latency_ms"),
        "error_text",
    )

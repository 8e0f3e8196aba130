"""Explicit schemas of the tables the engine reads and writes.

Sources are always read with these schemas, never inferred, so a landed file
with a drifted column fails fast instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

HEADER = T.StructType(
    [T.StructField("key", T.StringType(), True), T.StructField("value", T.BinaryType(), True)]
)
HEADERS = T.ArrayType(HEADER, containsNull=True)

# Landed OTLP export requests, one row per received RPC.
REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("recv_ts", T.TimestampType(), False),
        T.StructField("shard", T.IntegerType(), False),
        T.StructField("signal", T.StringType(), True),
        T.StructField("headers", HEADERS, False),
        T.StructField("payload", T.BinaryType(), True),
    ]
)

# Tenant entries the gateway runs with.
TENANTS = T.StructType(
    [
        T.StructField("tenant_id", T.IntegerType(), False),
        T.StructField("tenant", T.StringType(), True),
        T.StructField("api_key", T.StringType(), True),
        T.StructField("api_key2", T.StringType(), True),
        T.StructField("events_per_sec", T.DoubleType(), True),
        T.StructField("burst", T.LongType(), True),
    ]
)

# Proposed tenant configurations: one draft_id is one whole config.
TENANT_DRAFTS = T.StructType(
    [
        T.StructField("draft_id", T.LongType(), False),
        T.StructField("entry_no", T.IntegerType(), False),
        T.StructField("tenant", T.StringType(), True),
        T.StructField("api_key", T.StringType(), True),
        T.StructField("api_key2", T.StringType(), True),
        T.StructField("events_per_sec", T.DoubleType(), True),
        T.StructField("burst", T.LongType(), True),
    ]
)

# Outcome of each write of an admitted request to the output topic.
DELIVERIES = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("attempt", T.IntegerType(), False),
        T.StructField("done_ts", T.TimestampType(), False),
        T.StructField("result", T.StringType(), False),
        T.StructField("error_text", T.StringType(), True),
    ]
)

# Output topic records in Spark's Kafka source schema (with headers).
TOPIC_RECORDS = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
        T.StructField("headers", HEADERS, True),
    ]
)

# One verdict per request.
LEDGER = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("recv_ts", T.TimestampType(), False),
        T.StructField("shard", T.IntegerType(), False),
        T.StructField("signal", T.StringType(), True),
        T.StructField("tenant_id", T.IntegerType(), True),
        T.StructField("tenant", T.StringType(), False),
        T.StructField("n_events", T.LongType(), True),
        T.StructField("verdict", T.StringType(), False),
        T.StructField("status", T.StringType(), False),
    ]
)

LEDGER_COLUMNS = [f.name for f in LEDGER.fields]

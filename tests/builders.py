"""Small hand-built landed requests for tests (all values are made up)."""

from __future__ import annotations

import datetime as dt

from tollgate import schemas
from tollgate.functions.otlp_schema import classes

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def metrics_payload(points: int) -> bytes:
    """One resource, one scope, one gauge metric with ``points`` datapoints."""
    c = classes()
    req = c["ExportMetricsServiceRequest"]()
    m = req.resource_metrics.add().scope_metrics.add().metrics.add()
    m.name = "m"
    for i in range(points):
        m.gauge.data_points.add().as_int = i
    return req.SerializeToString()


def logs_payload(records: int) -> bytes:
    c = classes()
    req = c["ExportLogsServiceRequest"]()
    sl = req.resource_logs.add().scope_logs.add()
    for _ in range(records):
        sl.log_records.add().body.string_value = "x"
    return req.SerializeToString()


GENERATE = object()


def request(rid, seconds, n=1, key="k-a", signal="metrics", shard=0, payload=GENERATE, headers=None):
    if payload is GENERATE:
        payload = metrics_payload(n) if signal != "logs" else logs_payload(n)
    if headers is None:
        headers = [] if key is None else [("x-api-key", key.encode())]
    return (
        rid,
        T0 + dt.timedelta(seconds=seconds),
        shard,
        signal,
        [{"key": k, "value": v} for k, v in headers],
        payload,
    )


def requests_df(spark, rows):
    return spark.createDataFrame(rows, schemas.REQUESTS)


def tenants_df(spark, rows):
    """rows: (tenant_id, tenant, api_key, api_key2, events_per_sec, burst)."""
    return spark.createDataFrame(rows, schemas.TENANTS)

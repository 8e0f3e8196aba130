"""Reports on metric values against plain Python over the landed requests, and on points made up for the test."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.plain_ledger import ledger as plain_ledger
from tollgate.functions.otlp_schema import classes
from tollgate.operators import points
from tollgate.plans import common, metric_jobs, payload_jobs
from tollgate.plans.payload_jobs import POINT_KEY

EPOCH = dt.datetime(1970, 1, 1)


def attributes(of) -> frozenset:
    return frozenset((a.key, a.value.SerializeToString(deterministic=True)) for a in of)


def plain_points(d):
    """(tenant, point key, resource and scope, metric, kind, point) of accepted metrics requests."""
    verdicts, seen, cls = plain_ledger(d), set(), classes()["ExportMetricsServiceRequest"]
    for row in pq.read_table(f"{d}/export_requests.parquet").to_pylist():
        i = row["request_id"]
        if i in seen or row["signal"] != "metrics" or verdicts[i]["verdict"] != "accepted":
            continue
        seen.add(i)
        request = cls.FromString(row["payload"])
        request.DiscardUnknownFields()
        for r, resource in enumerate(request.resource_metrics):
            for s, scope in enumerate(resource.scope_metrics):
                sender = (attributes(resource.resource.attributes), scope.scope.name, scope.scope.version)
                for m, metric in enumerate(scope.metrics):
                    kind = metric.WhichOneof("data")
                    for p, point in enumerate(getattr(metric, kind).data_points if kind else []):
                        yield verdicts[i]["tenant"], (i, r, s, m, p), sender, metric, kind, point


def plain_increase(d):
    every, totals = [], defaultdict(dict)
    for tenant, key, sender, metric, kind, p in plain_points(d):
        if kind != "sum" or not metric.sum.is_monotonic or not p.WhichOneof("value"):
            continue
        group, series = (tenant, metric.name, metric.unit), (tenant, sender, metric.name, metric.unit, attributes(p.attributes))
        value = getattr(p, p.WhichOneof("value"))
        if metric.sum.aggregation_temporality == 1:
            every.append((group, series, p.time_unix_nano, value))
        else:
            of = totals[group, series, p.start_time_unix_nano]
            of[p.time_unix_nano] = max(of.get(p.time_unix_nano, ((), 0)), (key, value))
    for (group, series, _), of in totals.items():
        last = None
        for time, (_, value) in sorted(of.items()):
            every.append((group, series, time, value if last is None or value < last else value - last))
            last = value
    out = defaultdict(lambda: [set(), 0.0])
    for group, series, time, value in every:
        held = out[(*group, EPOCH + dt.timedelta(minutes=time // 60_000_000_000))]
        held[0].add(series)
        held[1] += value
    return {k: (len(s), v) for k, (s, v) in out.items()}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_counter_increase(spark, scale):
    d = data_dir(scale)
    want = plain_increase(d)
    got = {tuple(r[:4]): (r.n_series, r.increase) for r in metric_jobs.counter_increase_per_minute(spark, d).collect()}
    assert got.keys() == want.keys() and len(got) > 50
    assert all(got[k][0] == n and math.isclose(got[k][1], v, rel_tol=1e-9, abs_tol=1e-6) for k, (n, v) in want.items())


def plain_buckets(kind, p):
    if kind == "histogram":
        if len(p.bucket_counts) != len(p.explicit_bounds) + 1:
            return []
        edges = [p.min if p.HasField("min") else -math.inf, *p.explicit_bounds, p.max if p.HasField("max") else math.inf]
        return list(zip(edges, edges[1:], p.bucket_counts))
    base = 2.0 ** (2.0**-p.scale)
    up = [(base ** (p.positive.offset + i), base ** (p.positive.offset + i + 1), n) for i, n in enumerate(p.positive.bucket_counts)]
    down = [(-(base ** (p.negative.offset + i + 1)), -(base ** (p.negative.offset + i)), n) for i, n in enumerate(p.negative.bucket_counts)]
    return [*up, *down, (-p.zero_threshold, p.zero_threshold, p.zero_count)]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_quantile_bounds(spark, scale):
    d, held, latest = data_dir(scale), defaultdict(list), {}
    for tenant, key, sender, metric, kind, p in plain_points(d):
        if kind in ("histogram", "exponential_histogram"):
            group = (tenant, metric.name, metric.unit, kind)
            if getattr(metric, kind).aggregation_temporality == 1:
                held[group] += plain_buckets(kind, p)
            else:
                series = (group, sender, attributes(p.attributes), p.start_time_unix_nano)
                latest[series] = max(latest.get(series, ((),)), ((p.time_unix_nano, key), kind, p), key=lambda x: x[0])
    for (group, *_), (_, kind, p) in latest.items():
        held[group] += plain_buckets(kind, p)
    want = {}
    for group, found in held.items():
        n = sum(c for *_, c in found)
        row = [n]
        for percent in (50, 95, 99):
            for side in (0, 1):
                left = -(-percent * n // 100)
                for edge, c in sorted((b[side], b[2]) for b in found):
                    left -= c
                    if left <= 0:
                        break
                row.append(None if n == 0 or math.isinf(edge) else edge)
        if n:
            want[group] = row
    got = {tuple(r[:4]): list(r[4:]) for r in metric_jobs.histogram_quantile_bounds(spark, d).collect()}
    assert got.keys() == want.keys() and len(got) > 20
    for group, row in want.items():
        assert all((a is None) == (b is None) and (a is None or math.isclose(a, b, rel_tol=1e-9)) for a, b in zip(got[group], row)), group


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_cardinality_by_attribute(spark, scale):
    d, series = data_dir(scale), defaultdict(set)
    for tenant, _, (resource, *scope), metric, kind, p in plain_points(d):
        series[tenant, metric.name].add((tuple(scope), metric.unit, kind, resource, attributes(p.attributes)))
    want = {}
    for of, every in series.items():
        for place, at in (("resource", 3), ("point", 4)):
            for key in {k for s in every for k, _ in s[at]}:
                values = {v for s in every for k, v in s[at] if k == key}
                left = {(*s[:at], frozenset(a for a in s[at] if a[0] != key), *s[at + 1 :]) for s in every}
                want[(*of, place, key)] = (len(every), len(values), len(left))
    got = {tuple(r[:4]): tuple(r[4:]) for r in metric_jobs.cardinality_by_attribute(spark, d).collect()}
    assert got == want and any(n > left for n, _, left in want.values())


def test_series_with_and_without_an_attribute_fall_together(spark):
    rows = [("t", "m", "", "sum", "s", [], a) for a in ([("x", b"1"), ("y", b"1")], [("x", b"2"), ("y", b"1")], [("y", b"1")], [("x", b"1")])]
    kinds = "tenant string, metric_name string, unit string, kind string, scope string, {0} array<struct<key: string, value: binary>>, {1} array<struct<key: string, value: binary>>"
    found = metric_jobs.series_without(spark.createDataFrame(rows, kinds.format("resource_attributes", "attributes"))).collect()
    assert {r.attribute: (r.series, r.n_values, r.series_without) for r in found} == {"x": (4, 2, 2), "y": (4, 1, 3)}


def test_flat_points_match_the_nested_ones(spark):
    d = data_dir("odd")
    columns = [*POINT_KEY[1:], "service_name", "metric_name", "unit", "kind", "start_time_unix_nano", "time_unix_nano", "value", "count", "is_delta"]
    flat = points.datapoints(common.payload_rows(spark, d, F.col("signal") == "metrics"), columns).select("request_id", *columns)
    nested = payload_jobs.payloads.flatten_datapoints(payload_jobs.decoded_metrics(spark, d)).select("request_id", *columns)
    assert flat.count() > 1000 and flat.exceptAll(nested).isEmpty() and nested.exceptAll(flat).isEmpty()
    assert points.read_points(b"\xff\xff", columns) == []

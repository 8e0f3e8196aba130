"""OTLP decode, count, flatten and encode: byte vectors, round trips, whole tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.conftest import data_dir
from tollgate.functions.otlp_schema import classes
from tollgate.operators import payloads
from tollgate.plans import payload_jobs

VECTORS = [
    ("metrics", "0A 08 12 06 12 04 2A 02 0A 00", 1),  # one gauge point
    ("metrics", "0A 04 12 02 12 00", 0),  # a metric with no kind
    ("logs", "0A 06 12 04 12 00 12 00", 2),  # two log records
    ("metrics", "", 0),
    ("logs", "", 0),
]


def all_kinds_request():
    c = classes()
    req = c["ExportMetricsServiceRequest"]()
    rm = req.resource_metrics.add()
    kv = rm.resource.attributes.add()
    kv.key, kv.value.string_value = "service.name", "svc-é"
    sm = rm.scope_metrics.add()
    sm.scope.name = "scope"
    g = sm.metrics.add(name="g", unit="1")
    g.gauge.data_points.add(time_unix_nano=2**63 + 5, as_double=1.5)
    s = sm.metrics.add(name="s")
    s.sum.data_points.add(as_int=-7)
    s.sum.is_monotonic = True
    h = sm.metrics.add(name="h")
    hp = h.histogram.data_points.add(count=3, sum=2.5)
    hp.bucket_counts.extend([1, 2])
    hp.explicit_bounds.append(1.0)
    e = sm.metrics.add(name="e")
    ep = e.exponential_histogram.data_points.add(count=4, scale=-2)
    ep.positive.bucket_counts.extend([2**64 - 1])
    q = sm.metrics.add(name="q")
    qp = q.summary.data_points.add(count=9, sum=0.0)
    qp.quantile_values.add(quantile=0.5, value=1.0)
    sm.metrics.add(name="nokind")
    arr = qp.attributes.add()
    arr.key = "list"
    arr.value.array_value.values.add().int_value = 3
    return req


def test_spark_decode_flatten_and_encode(spark):
    req = all_kinds_request()
    df = spark.createDataFrame([(1, req.SerializeToString())], "request_id long, payload binary")
    dec = payloads.decode_metrics(df)
    counts = payloads.count_datapoints(dec).collect()[0]
    assert (counts.n_events, counts.n_gauge, counts.n_summary) == (5, 1, 1)
    flat = payloads.flatten_datapoints(dec).orderBy("metric_idx").collect()
    assert [r.kind for r in flat] == ["gauge", "sum", "histogram", "exponential_histogram", "summary"]
    assert flat[0].service_name == "svc-é" and flat[0].value == 1.5
    assert flat[1].value == -7.0 and flat[1]["count"] is None
    assert flat[2].value == 2.5 and flat[2]["count"] == 3
    assert flat[3].value is None
    enc = payloads.encode_payloads(dec, "metrics").collect()[0]
    back = classes()["ExportMetricsServiceRequest"]()
    back.ParseFromString(enc.payload)
    assert back == req


def test_log_flatten_fields(spark):
    c = classes()
    req = c["ExportLogsServiceRequest"]()
    sl = req.resource_logs.add().scope_logs.add()
    sl.scope.name = "s"
    r = sl.log_records.add(time_unix_nano=7, severity_number=9, severity_text="info")
    r.body.string_value = "  two  spaces ☃ "
    r.trace_id = bytes.fromhex("0A0B")
    sl.log_records.add().body.int_value = 4
    df = spark.createDataFrame([(1, req.SerializeToString())], "request_id long, payload binary")
    rows = payloads.flatten_log_records(payloads.decode_logs(df)).orderBy("record_idx").collect()
    assert rows[0].body == "  two  spaces ☃ " and rows[0].trace_id == "0a0b" and rows[0].span_id == ""
    assert rows[0].severity_text == "info" and rows[0].severity_number == 9
    assert rows[1].body is None and rows[1].severity_number == 0 and rows[1].service_name is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_flattened_rows_equal_counts(spark, scale):
    d = data_dir(scale)
    counts = {r.request_id: r.n_events for r in payload_jobs.count_datapoints(spark, d).collect()}
    flat = payload_jobs.flatten_datapoints(spark, d).groupBy("request_id").count().collect()
    assert {r.request_id: r["count"] for r in flat} == {k: v for k, v in counts.items() if v}
    logs = {r.request_id: r.n_events for r in payload_jobs.count_log_records(spark, d).collect()}
    flat_l = payload_jobs.flatten_log_records(spark, d).groupBy("request_id").count().collect()
    assert {r.request_id: r["count"] for r in flat_l} == {k: v for k, v in logs.items() if v}


def test_encode_payloads_round_trip_on_table(spark):
    d = data_dir("sf0.01")
    enc = payload_jobs.encode_payloads(spark, d)
    assert enc.where(~F.col("same_counts")).count() == 0
    # Decoding the new bytes and flattening gives the rows of the original.
    new = enc.where(F.col("signal") == "metrics").select("request_id", "payload")
    flat_new = payloads.flatten_datapoints(payloads.decode_metrics(new)).drop("attributes")
    flat_old = payload_jobs.flatten_datapoints(spark, d)
    cols = flat_old.columns
    assert flat_new.select(*cols).exceptAll(flat_old).count() == 0
    assert flat_old.exceptAll(flat_new.select(*cols)).count() == 0


class Requests:
    """Stands for a table, to call the function that a decoder hands to Spark."""

    columns = ["request_id", "payload"]
    schema = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("payload", T.BinaryType())])

    def mapInArrow(self, decode, schema):
        return decode

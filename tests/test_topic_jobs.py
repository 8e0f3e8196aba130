"""Topic audit, republishing, shared quotas, thinned series and the streaming consumers, against plain Python."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import T0, logs_payload, metrics_payload, request, requests_df, tenants_df
from tests.conftest import data_dir
from tests.plain_ledger import ledger as plain_ledger
from tollgate import schemas
from tollgate.functions.otlp_schema import classes
from tollgate.operators import payloads
from tollgate.operators.buckets import BucketState
from tollgate.plans import accounting_jobs, admission, delivery_jobs, payload_jobs
from tollgate.policy import LANDING_POLICY
from tollgate.sources import tables
from tollgate.streaming import admission as sa
from tollgate.streaming import jobs


def topic_contents(folder):
    """(tenant, signal, value) of every topic record."""
    out = []
    for r in pq.read_table(f"{folder}/topic_records.parquet").to_pylist():
        signal = next((h["value"] for h in r["headers"] if h["key"] == "signal"), None)
        out.append((r["key"].decode(), None if signal is None else signal.decode(), r["value"]))
    return out


def accepted_contents(folder):
    landed = {r["request_id"]: r for r in pq.read_table(f"{folder}/export_requests.parquet").to_pylist()}
    return {
        k: (v["tenant"], landed[k]["signal"], landed[k]["payload"] or b"")
        for k, v in plain_ledger(folder).items() if v["verdict"] == "accepted"
    }


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_topic_audit_matches_contents(spark, scale):
    folder = data_dir(scale)
    sent, held = Counter(accepted_contents(folder).values()), Counter(topic_contents(folder))
    want = defaultdict(lambda: [0] * 6)
    for key in sent | held:
        a, r = sent[key], held[key]
        row = (a, a if r else 0, 0 if r else a, r, max(r - 1, 0), 0 if a else r)
        want[key[:2]] = [x + y for x, y in zip(want[key[:2]], row)]
    got = {(r[0], r[1]): list(r[2:]) for r in delivery_jobs.topic_completeness_audit(spark, folder).collect()}
    assert got == dict(want)


def test_republished_records_are_those_the_topic_lacks(spark, tmp_path):
    folder = data_dir("sf0.01")
    held = set(topic_contents(folder))
    lost = {r.request_id: r.state for r in delivery_jobs.undelivered_accepted(spark, folder).collect()}
    want = {k: (lost[k], c[2]) for k, c in accepted_contents(folder).items() if k in lost and c not in held}
    again = delivery_jobs.republish_lost_records(spark, folder)
    assert want and {r.request_id: (r.state, bytes(r.value)) for r in again.collect()} == want
    # With the written records on the topic, a second run finds nothing.
    for name in ("export_requests", "tenant_configs", "delivery_log"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{folder}/{name}.parquet")
    topic = tables.read_topic(spark, folder)
    topic.unionByName(again.select("key", "value", "headers", "topic"), allowMissingColumns=True).write.parquet(
        str(tmp_path / "topic_records.parquet"))
    assert delivery_jobs.republish_lost_records(spark, str(tmp_path)).count() == 0


def test_shared_quota_matches_one_bucket_per_tenant(spark):
    folder = data_dir("sf0.01")
    rows = admission.common.reaching_tenant_bucket(admission.common.stages(spark, folder)).collect()
    shared, want = {}, {}
    for r in sorted(rows, key=lambda r: (r.recv_ts, r.request_id)):
        bucket = shared.setdefault(r.tenant_id, BucketState())
        t = want.setdefault(r.tenant_id, [set(), 0, 0, 0])
        us = int(r.recv_ts.timestamp()) * 1_000_000 + r.recv_ts.microsecond
        t[0].add(r.shard)
        t[1] += r.n_events
        t[2] += r.n_events * r.t_allowed
        t[3] += r.n_events * bucket.charge(us, r.n_events, round(r.events_per_sec * 1000), r.burst)
    got = {r.tenant_id: r for r in admission.replica_quota_excess(spark, folder).collect()}
    assert {k: (r.replicas, r.events, r.events_now, r.events_shared, r.excess) for k, r in got.items()} == {
        k: (len(s), n, now, one, now - one) for k, (s, n, now, one) in want.items()}
    assert any(r.excess for r in got.values())


def points_payload(points, delta=False):
    """One sum metric; points are (seconds, value, attributes)."""
    c = classes()
    req = c["ExportMetricsServiceRequest"]()
    m = req.resource_metrics.add().scope_metrics.add().metrics.add()
    m.name = "m"
    m.sum.aggregation_temporality = 1 if delta else 2
    for seconds, value, attributes in points:
        p = m.sum.data_points.add()
        p.time_unix_nano = seconds * 10**9
        p.as_int = value
        for k, v in attributes:
            kv = p.attributes.add()
            kv.key = k
            if isinstance(v, int):
                kv.value.int_value = v
            else:
                kv.value.string_value = v
    return req.SerializeToString()


def thinned(spark, *payload):
    rows = spark.createDataFrame([(i, "t", p) for i, p in enumerate(payload)],
                                 "request_id long, tenant string, payload binary")
    points = payloads.flatten_datapoints(payloads.decode_metrics(rows), extra=("tenant",))
    return sorted((r.value, r.n_points) for r in payload_jobs.downsample(points).collect())


def test_downsampling_keeps_the_latest_point_of_a_series(spark):
    ab, ba = [("a", "1"), ("b", "2")], [("b", "2"), ("a", "1"), ("a", "1")]
    assert thinned(spark, points_payload([(60, 1, ab), (119, 2, ba), (120, 3, ab)])) == [(2.0, 2), (3.0, 1)]
    # The number 1 and the text "1" are different values; so are texts that differ in case.
    assert thinned(spark, points_payload([(60, 1, [("a", 1)]), (60, 2, [("a", "1")]), (60, 3, [("A", "1")])])) == [
        (1.0, 1), (2.0, 1), (3.0, 1)]
    # At the same time the later request counts; delta points all stay.
    assert thinned(spark, points_payload([(60, 1, [])]), points_payload([(60, 2, [])])) == [(2.0, 2)]
    assert thinned(spark, points_payload([(60, 1, []), (60, 2, [])], delta=True)) == [(1.0, 1), (2.0, 1)]


def test_downsampling_loses_no_events(spark):
    folder = data_dir("sf0.01")
    got = payload_jobs.downsample_series_per_minute(spark, folder).groupBy("tenant").agg(F.sum("n_points"))
    want = accounting_jobs.received_events(spark, folder).where("signal = 'metrics' AND events > 0")
    assert dict(got.collect()) == {r.tenant: r.events for r in want.collect()}


def topic_rows(spark, rows):
    """Made-up topic records from (tenant, signal, encoding, value)."""
    def headers(signal, encoding):
        pairs = (("signal", signal), ("encoding", encoding))
        return [{"key": k, "value": v.encode()} for k, v in pairs if v is not None]

    return spark.createDataFrame(
        [(t.encode(), v, "topic", 0, i, T0, 0, headers(s, e)) for i, (t, s, e, v) in enumerate(rows)],
        schemas.TOPIC_RECORDS)


def test_topic_consumer_lands_each_event_once(spark, tmp_path):
    source, out = str(tmp_path / "topic"), str(tmp_path / "out")
    points, lines, ok = metrics_payload(3), logs_payload(2), "otlp_proto_v1"

    def run(rows):
        topic_rows(spark, rows).coalesce(1).write.mode("append").parquet(source)
        events = jobs.consume_topic(tables.stream_table(spark, source, schemas.TOPIC_RECORDS), out)
        return Counter((r.tenant, r.signal, r.value_sha256, r.event_no) for r in events.collect())

    def events(tenant, signal, value, n):
        return Counter((tenant, signal, hashlib.sha256(value).hexdigest(), i) for i in range(n))

    # A copy under another encoding is refused and does not hide the good one.
    first = run([("a", "metrics", "other", points), ("a", "metrics", ok, points), ("a", "metrics", ok, points),
                 ("a", "traces", ok, points), ("a", None, ok, lines), ("a", "logs", ok, b"\xff")])
    assert first == events("a", "metrics", points, 3)
    # After a restart earlier records are still known.
    second = run([("a", "metrics", None, points), ("b", "metrics", None, points), ("a", "logs", ok, lines),
                  ("a", "logs", ok, b"")])
    assert second == first + events("b", "metrics", points, 3) + events("a", "logs", lines, 2)
    assert spark.read.parquet(f"{out}/quarantine").count() == 4


def test_forwarding_keeps_one_outcome_per_request(spark, tmp_path):
    source, out = str(tmp_path / "requests"), str(tmp_path / "out")
    tenants = tenants_df(spark, [(0, "a", "k-a", None, 1000.0, 1000)])
    seen = []

    def target(recs, batch_id):
        seen.extend(r.request_id for r in recs.collect())
        answered = recs.where("request_id <> 3")  # one record gets no answer
        return answered.select("request_id", F.when(F.col("request_id") == 2, "refused").alias("error_text"))

    for rows in ([request(1, 0), request(2, 10), request(4, 11, key="unknown")], [request(2, 10), request(3, 20)]):
        requests_df(spark, rows).coalesce(1).write.mode("append").parquet(source)
        sa.run_ingest(spark, source, tenants, LANDING_POLICY, out, target=sa.forward_writer(target, out, "topic"))
    got = {r.request_id: (r.result, r.error_text) for r in spark.read.parquet(f"{out}/outcomes").collect()}
    assert sorted(seen) == [1, 2, 3]
    assert got == {1: ("ok", None), 2: ("error", "refused"), 3: ("error", "the target gave no answer")}


def test_file_target_refuses_long_values(spark, tmp_path):
    recs = spark.createDataFrame([(1, b"abc"), (2, b"abcd")], "request_id long, value binary")
    answers = sa.file_target(str(tmp_path / "records"), max_bytes=3)(recs, 0)
    assert dict(answers.collect()) == {1: None, 2: "MESSAGE_TOO_LARGE"}
    assert [r.request_id for r in spark.read.parquet(str(tmp_path / "records")).collect()] == [1]


def test_topic_is_read_from_its_start_with_headers():
    options = tables.kafka_source_options("t", delivery_jobs.kafka_connection("broker:9093", tls=True))
    assert options["startingOffsets"] == "earliest" and options["includeHeaders"] == "true"
    assert options["subscribe"] == "t" and options["kafka.security.protocol"] == "SSL"


def test_late_rows_count_after_a_finished_run(spark, tmp_path):
    folder = tmp_path / "landed"
    tenants_df(spark, [(0, "a", "k-a", None, 1000.0, 1000)]).write.parquet(str(folder / "tenant_configs.parquet"))
    source = str(folder / "export_requests.parquet")
    # The second run's rows are minutes older than the newest ones of the first.
    for rows in ([request(1, 0), request(2, 400)], [request(3, 1), *(request(i, i / 10) for i in (4, 5, 6))]):
        requests_df(spark, rows).coalesce(1).write.mode("append").parquet(source)
        usage = {r.minute.minute: r.requests for r in jobs.stream_usage_per_minute(spark, str(folder)).collect()}
        kept = {r.request_id: r.kept for r in jobs.stream_shed_drop_oldest(spark, str(folder)).collect()}
    assert usage == {0: 4, 6: 1}
    # Four requests share the first second, which keeps its latest three.
    assert LANDING_POLICY.capacity == 3
    assert kept == {i: i != 1 for i in range(1, 7)}

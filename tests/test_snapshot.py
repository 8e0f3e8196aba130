"""The self-metrics at one instant and over time, against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from tests.plain_ledger import ledger as plain_ledger
from tollgate.plans import accounting_jobs, common, metric_index
from tollgate.sources import tables


def plain_snapshot(d, as_of):
    first = {}
    for row in pq.read_table(f"{d}/delivery_log.parquet").to_pylist():
        kept = first.get(row["request_id"])
        if row["done_ts"] <= as_of and (kept is None or row["attempt"] < kept["attempt"]):
            first[row["request_id"]] = row
    out = Counter()
    for i, r in plain_ledger(d).items():
        if r["recv_ts"] > as_of:
            continue
        depth = ("collector_ingest_queue_depth", (("shard", str(r["shard"])),))
        out[depth] += r["verdict"] == "accepted" and i not in first
        if r["verdict"] == "accepted":
            out["collector_received_events_total", (("signal", r["signal"]), ("tenant", r["tenant"]))] += r["n_events"]
        elif r["verdict"] in ("unauthenticated", "rate_limit", "global_rate_limit", "queue_full"):
            out["collector_rejected_events_total", (("reason", r["verdict"]), ("tenant", r["tenant"]))] += 1
    for r in first.values():
        out["collector_produced_records_total", (("result", r["result"]),)] += 1
    return dict(out)


@pytest.mark.parametrize("scale, share", [("odd", 1), ("sf0.01", 1), ("sf0.01", 0.4)])
def test_snapshot(spark, scale, share):
    d = data_dir(scale)
    times = sorted(pq.read_table(f"{d}/export_requests.parquet", columns=["recv_ts"])["recv_ts"].to_pylist())
    as_of = times[int(share * len(times)) - 1]
    found = accounting_jobs.scrape_metrics_snapshot(spark, d, None if share == 1 else as_of.astimezone(dt.timezone.utc)).collect()
    got = {(r.metric, tuple(sorted(r.labels.items()))): r.value for r in found}
    assert len(got) == len(found) and got == plain_snapshot(d, as_of)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_any_instant_from_the_index(spark, tmp_path, monkeypatch, scale):
    """The index gives the values of the whole history from one block of it, whatever the instant."""
    d, index = data_dir(scale), str(tmp_path / "index")
    times = sorted(pq.read_table(f"{d}/export_requests.parquet", columns=["recv_ts"])["recv_ts"].to_pylist())
    monkeypatch.setattr(metric_index, "BLOCK_US", max((times[-1] - times[0]) // dt.timedelta(microseconds=7), 1))
    metric_index.write_index(common.ledger(spark, d), tables.read_deliveries(spark, d), index)
    day = dt.timedelta(days=1)
    for as_of in (times[0] - day, times[0], times[len(times) // 3], times[len(times) // 2], times[-1], times[-1] + day):
        found = metric_index.snapshot_at(spark, index, as_of)
        got = {(r.metric, tuple(sorted(r.labels.items()))): r.value for r in found.collect()}
        assert got == plain_snapshot(d, as_of)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PartitionFilters: [isnotnull(block") == plan.count("FileScan") > 0


def test_an_earlier_attempt_logged_later_replaces_the_other(spark, tmp_path):
    """Made-up deliveries: attempt 2 is done first, then attempt 1 with another result; a third changes nothing."""
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    hour = dt.timedelta(hours=1)
    ledger = spark.createDataFrame([(7, at, 0, "logs", "a", 5, "accepted")],
                                   "request_id long, recv_ts timestamp, shard int, signal string, tenant string, n_events long, verdict string")
    log = [(7, 2, at + hour, "error"), (7, 1, at + 3 * hour, "ok"), (7, 3, at + 4 * hour, "error")]
    deliveries = spark.createDataFrame(log, "request_id long, attempt int, done_ts timestamp, result string")
    metric_index.write_index(ledger, deliveries, str(tmp_path / "index"))
    seen = []
    for hours in range(6):
        now = metric_index.snapshot_at(spark, str(tmp_path / "index"), at + hours * hour).collect()
        results = {r.labels["result"]: r.value for r in now if "result" in r.labels}
        seen.append((next(r.value for r in now if "shard" in r.labels), results))
    assert seen == [(1, {}), (0, {"error": 1}), (0, {"error": 1}), *[(0, {"ok": 1})] * 3]


def test_an_index_without_history(spark, tmp_path):
    ledger = spark.createDataFrame([], "request_id long, recv_ts timestamp, shard int, signal string, tenant string, n_events long, verdict string")
    deliveries = spark.createDataFrame([], "request_id long, attempt int, done_ts timestamp, result string")
    metric_index.write_index(ledger, deliveries, str(tmp_path / "index"))
    assert metric_index.snapshot_at(spark, str(tmp_path / "index"), dt.datetime.now(dt.timezone.utc)).count() == 0

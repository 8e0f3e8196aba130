"""Values of admission, delivery and traffic jobs, from the plain-Python ledger or hand-made traffic."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.plain_ledger import ledger as plain_ledger
from tollgate.plans import accounting_jobs, admission, common, delivery_jobs, payload_jobs
from tollgate.plans.common import ConfigError
from tollgate.sources import tables
from tollgate.streaming.admission import finish

PRE_TENANT = ("unsupported_signal", "oversize", "malformed", "unauthenticated")


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def landed(request):
    folder = data_dir(request.param)
    return folder, plain_ledger(folder)


def test_verdict_counts_include_events_of_oversize_requests(spark, landed):
    folder, ref = landed
    want = Counter(r["verdict"] for r in ref.values())
    events = Counter()
    for r in ref.values():
        events[r["verdict"]] += r["n_events"] or 0
    got = {r.verdict: (r.requests, r.events) for r in admission.verdict_counts(spark, folder).collect()}
    assert got == {v: (n, events[v]) for v, n in want.items()}


def test_gates_and_limits_match_plain_ledger(spark, landed):
    folder, ref = landed
    empty = {r.request_id: r.empty for r in admission.flag_empty(spark, folder).collect()}
    assert empty == {k: r["verdict"] == "empty" for k, r in ref.items() if r["verdict"] not in PRE_TENANT}
    passed = {r.request_id: r.allowed for r in admission.global_rate_limit(spark, folder).collect()}
    late = ("global_rate_limit", "queue_full", "accepted")
    assert passed == {k: r["verdict"] != "global_rate_limit" for k, r in ref.items() if r["verdict"] in late}
    kept = {r.request_id: r.kept for r in admission.shed_reject_new(spark, folder).collect()}
    assert kept == {k: r["verdict"] == "accepted" for k, r in ref.items() if r["verdict"] in ("queue_full", "accepted")}
    bad = {r.request_id for r in payload_jobs.quarantine_malformed_requests(spark, folder).collect()}
    assert bad == {k for k, r in ref.items() if r["verdict"] == "malformed"}


def test_drop_oldest_matches_plain_ledger(spark, landed):
    folder, _ = landed
    ref = plain_ledger(folder, overload="drop_oldest")
    kept = {r.request_id: r.kept for r in admission.shed_drop_oldest(spark, folder).collect()}
    assert kept == {k: r["verdict"] == "accepted" for k, r in ref.items() if r["verdict"] in ("dropped_oldest", "accepted")}


def test_records_and_deliveries_match_plain_ledger(spark, landed):
    folder, ref = landed
    accepted = {k: r["tenant"] for k, r in ref.items() if r["verdict"] == "accepted"}
    assert {r.request_id: r.key.decode() for r in delivery_jobs.to_records(spark, folder, add_request_id=True).collect()} == accepted
    first = {}
    for r in sorted(pq.read_table(f"{folder}/delivery_log.parquet").to_pylist(), key=lambda r: r["attempt"]):
        first.setdefault(r["request_id"], r["result"])
    lost = {r.request_id for r in delivery_jobs.undelivered_accepted(spark, folder).collect()}
    assert lost == {k for k in accepted if first.get(k) != "ok"}
    found = {r.request_id: r.delivered for r in delivery_jobs.reconcile_deliveries(spark, folder).collect()}
    assert found == {k: k in first for k in accepted}
    assert {r.request_id for r in delivery_jobs.orphan_deliveries(spark, folder).collect()} == set(first) - set(accepted)


def test_numeric_tenant_names_stay_text(spark, tmp_path, monkeypatch):
    rows = spark.createDataFrame([(1, "007", "logs", b"a"), (2, "42", "logs", b"b")], "request_id long, tenant string, signal string, payload binary")
    monkeypatch.setattr(delivery_jobs, "accepted_with_payload", lambda *_: rows)
    back = delivery_jobs.publish_tenant_records(spark, "", str(tmp_path / "records")).collect()
    assert sorted(r.tenant for r in back) == ["007", "42"]


def test_unknown_draft_is_refused(spark):
    with pytest.raises(ConfigError):
        admission.draft_quota_impact(spark, data_dir("sf0.01"), draft_id=-5)


@pytest.fixture(scope="module")
def traffic(spark):
    """Two tenants with ten events a minute; ``gone`` stops after minute 50 of 60."""
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(t, start + dt.timedelta(minutes=m), 10, 10) for t, n in (("here", 60), ("gone", 50)) for m in range(n)]
    return spark.createDataFrame(rows, "tenant string, minute timestamp, requests long, events long")


def test_forecasts_cover_one_common_hour(traffic):
    got = accounting_jobs.forecast(traffic, 5).toPandas()
    assert got.groupby("tenant")["minute"].apply(list).map(str).nunique() == 1
    assert got[got.tenant == "here"]["forecast_events"].round(6).tolist() == [10.0] * 5
    assert got[got.tenant == "gone"]["forecast_events"].max() < 10


def test_silent_minutes_are_flagged(traffic):
    flagged = accounting_jobs.anomalies(traffic).where("anomalous").collect()
    assert Counter((r.tenant, r.events) for r in flagged) == {("gone", 0): 10}


class Held:
    """State of one key, kept in memory for the test."""

    def __init__(self):
        self.value = None

    def getValueState(self, *_):
        return self

    def exists(self):
        return self.value is not None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value


def test_a_timeout_raises_and_stops_the_query():
    class Slow:
        stopped = False
        recentProgress = ()

        def awaitTermination(self, _):
            return False

        def stop(self):
            self.stopped = True

    query = Slow()
    with pytest.raises(TimeoutError):
        finish(query, 1)
    assert query.stopped


def test_payload_density_counts_refused_requests(spark, landed):
    folder, ref = landed
    size = {r["request_id"]: len(r["payload"] or b"") for r in pq.read_table(f"{folder}/export_requests.parquet").to_pylist()}
    want = {}
    for k, r in ref.items():
        if r["verdict"] not in PRE_TENANT:
            n, events, total = want.get((r["tenant"], r["signal"]), (0, 0, 0))
            want[(r["tenant"], r["signal"])] = (n + 1, events + r["n_events"], total + size[k])
    got = {(r.tenant, r.signal): r for r in payload_jobs.payload_density(spark, folder).collect()}
    oversize = sum(r["verdict"] == "oversize" for r in ref.values())
    assert set(want) <= set(got) and sum(r.requests for r in got.values()) <= sum(w[0] for w in want.values()) + oversize
    if not oversize:
        assert {k: (r.requests, r.events, r.payload_bytes) for k, r in got.items()} == want


def test_draft_impact_counts_both_configs(spark):
    folder = data_dir("sf0.01")
    drafts = tables.read_drafts(spark, folder)
    draft = drafts.where(F.col("draft_id") == admission.first_valid_draft(drafts)).withColumnRenamed("entry_no", "tenant_id")
    want = Counter()
    for which, st in enumerate([common.stages(spark, folder), common.stages(spark, folder, tenants=draft, validate=False)]):
        for r in st.ledger.select("tenant", "verdict").collect():
            want[(r.tenant, r.verdict, which)] += 1
    got = admission.draft_quota_impact(spark, folder).collect()
    assert {(r.tenant, r.verdict) for r in got} == {k[:2] for k in want}
    assert all((r.requests_now, r.requests_draft) == (want[(r.tenant, r.verdict, 0)], want[(r.tenant, r.verdict, 1)]) for r in got)

"""Ledger reports checked against sums over the plain-Python ledger."""

import datetime as dt

import pytest

from tests.conftest import data_dir
from tests.plain_ledger import ledger as plain_ledger
from tollgate.plans import accounting_jobs

REJECTED = ("unauthenticated", "rate_limit", "global_rate_limit", "queue_full", "dropped_oldest")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_daily_billing_matches_plain_ledger(spark, scale):
    d = data_dir(scale)
    want = {}
    for r in plain_ledger(d).values():
        if r["verdict"] not in ("accepted", "dropped_oldest"):
            continue
        key = (r["tenant"], r["signal"], r["recv_ts"].date())
        acc, ev, n = want.get(key, (0, 0, 0))
        want[key] = (acc + (r["verdict"] == "accepted"), ev + (r["verdict"] == "dropped_oldest"), n + r["n_events"])
    got = {
        (r["tenant"], r["signal"], r["day"]): (r["accepted_requests"], r["evicted_requests"], r["received_events"])
        for r in accounting_jobs.tenant_daily_billing(spark, d).collect()
    }
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_shard_load_matches_plain_ledger(spark, scale):
    d = data_dir(scale)
    want, per_minute = {}, {}
    for r in plain_ledger(d).values():
        m = r["recv_ts"].replace(second=0, microsecond=0)
        req, ev, acc, rej = want.get((r["shard"], m), (0, 0, 0, 0))
        want[(r["shard"], m)] = (req + 1, ev + (r["n_events"] or 0), acc + (r["verdict"] == "accepted"),
                                 rej + (r["verdict"] in REJECTED))
        per_minute[m] = per_minute.get(m, 0) + 1
    rows = accounting_jobs.shard_load_balance(spark, d).collect()
    got = {}
    for r in rows:
        m = r["minute"].replace(tzinfo=dt.timezone.utc)
        got[(r["shard"], m)] = (r["requests"], r["events"], r["accepted"], r["rejected"])
        assert r["share"] == pytest.approx(r["requests"] / per_minute[m], abs=1e-6)
    assert got == want


def test_quota_headroom_matches_plain_buckets(spark):
    from tests.plain_ledger import Bucket, micros
    from tollgate.plans import admission

    d = data_dir("sf0.001")
    reached = ("rate_limit", "global_rate_limit", "queue_full", "dropped_oldest", "accepted")
    tenants = {t["tenant_id"]: t for t in admission.tables.read_tenants(spark, d).collect()}
    ref = plain_ledger(d)
    rows = sorted(((micros(r["recv_ts"]), rid, r) for rid, r in ref.items() if r["verdict"] in reached),
                  key=lambda x: (x[0], x[1]))
    buckets, want = {}, {}
    for us, _, r in rows:
        t = tenants[r["tenant_id"]]
        b = buckets.setdefault((r["shard"], r["tenant_id"]), Bucket(t["events_per_sec"], t["burst"]))
        ok = b.allow(us, r["n_events"])
        key = (r["shard"], r["tenant_id"], r["recv_ts"].replace(second=0, microsecond=0))
        n, rej, low = want.get(key, (0, 0, None))
        left = float(b.tokens)
        want[key] = (n + 1, rej + (not ok), left if low is None else min(low, left))
    got = {}
    for r in admission.tenant_quota_headroom(spark, d).collect():
        key = (r["shard"], r["tenant_id"], r["minute"].replace(tzinfo=dt.timezone.utc))
        got[key] = (r["requests"], r["rejected"], r["min_tokens"])
        assert r["peak_used_share"] == pytest.approx(1 - r["min_tokens"] / r["burst"], abs=1e-6)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][:2] == want[k][:2], k
        assert got[k][2] == pytest.approx(want[k][2], abs=1e-6), k

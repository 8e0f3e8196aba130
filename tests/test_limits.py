"""Limiter reports against brute force: least burst, least rate, throttle runs."""

import datetime as dt
import random
import uuid

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tollgate.operators import buckets
from tollgate.operators.buckets import BucketState
from tollgate.operators.limits import _MinRate
from tollgate.plans import admission
from tollgate.session import cut_lineage


def all_pass(rows, rate, burst):
    b = BucketState()
    rate_m = round(rate * 1000)
    return all(b.charge(t, n, rate_m, burst) for t, n in rows)


def brute_min_burst(rows, rate):
    b = max(n for _, n in rows)
    while not all_pass(rows, rate, b):
        b += 1
    return b


def least_rate(rows, burst):
    st_ = _MinRate(burst)
    for t, n in rows:
        st_.push(t, n)
    return st_.rate_per_sec()


rows_strategy = st.lists(
    st.tuples(st.integers(0, 5_000_000), st.integers(1, 30)), min_size=1, max_size=25
).map(lambda xs: sorted(xs))


@settings(max_examples=150, deadline=None)
@given(rows_strategy, st.integers(1, 80))
def test_least_rate_is_the_boundary(rows, burst):
    r = least_rate(rows, burst)
    if r is None:
        # Impossible at any rate: some instant's requests exceed the burst.
        per_instant = {}
        for t, n in rows:
            per_instant[t] = per_instant.get(t, 0) + n
        assert max(per_instant.values()) > burst
        return
    # Rates carry at most three decimals in the bucket, so check just above.
    assert all_pass(rows, r * 1.001 + 0.001, burst)
    if r > 0.01:
        assert not all_pass(rows, r * 0.999 - 0.001, burst)


def test_least_burst_matches_brute_force(spark):
    d = data_dir("sf0.01")
    rows = admission.min_burst_no_rejections(spark, d).collect()
    reach = admission.tenant_rate_limit(spark, d).collect()
    st_ = admission.common.stages(spark, d)
    meta = {
        (r.shard, r.tenant_id): (r.events_per_sec,)
        for r in admission.common.reaching_tenant_bucket(st_).select("shard", "tenant_id", "events_per_sec")
        .distinct().collect()
    }
    facts = admission.common.reaching_tenant_bucket(st_).select(
        "shard", "tenant_id", "recv_ts", "request_id", "n_events"
    ).collect()
    per = {}
    for f in sorted(facts, key=lambda x: (x.recv_ts, x.request_id)):
        us = int(f.recv_ts.timestamp() * 1_000_000)
        per.setdefault((f.shard, f.tenant_id), []).append((us, f.n_events))
    rejected = {}
    for r in reach:
        rejected[(r.shard, r.tenant_id)] = rejected.get((r.shard, r.tenant_id), 0) + (not r.allowed)
    assert len(rows) == len(per)
    for r in rows:
        key = (r.shard, r.tenant_id)
        assert r.min_burst == brute_min_burst(per[key], meta[key][0]), key
        assert r.rejected_now == rejected[key]


def test_least_rate_on_table_is_tight(spark):
    d = data_dir("sf0.01")
    st_ = admission.common.stages(spark, d)
    facts = admission.common.reaching_tenant_bucket(st_).select(
        "shard", "tenant_id", "recv_ts", "request_id", "n_events", "burst"
    ).collect()
    per, bursts = {}, {}
    for f in sorted(facts, key=lambda x: (x.recv_ts, x.request_id)):
        us = int(f.recv_ts.timestamp() * 1_000_000)
        per.setdefault((f.shard, f.tenant_id), []).append((us, f.n_events))
        bursts[(f.shard, f.tenant_id)] = f.burst
    for r in admission.min_rate_no_rejections(spark, d).collect():
        key = (r.shard, r.tenant_id)
        rows = per[key]
        if r.min_rate is None:
            assert not all_pass(rows, 1e9, bursts[key])
        else:
            assert all_pass(rows, r.min_rate * 1.001 + 0.001, bursts[key])


def test_throttle_episodes_match_runs(spark):
    d = data_dir("sf0.01")
    decisions = admission.tenant_rate_limit(spark, d).join(
        admission.common.stages(spark, d).facts.select("request_id", "recv_ts"), "request_id"
    ).collect()
    per = {}
    for r in sorted(decisions, key=lambda x: (x.recv_ts, x.request_id)):
        per.setdefault((r.shard, r.tenant_id), []).append(r)
    want = set()
    for key, rows in per.items():
        run = []
        for r in rows + [None]:
            if r is not None and not r.allowed:
                run.append(r)
                continue
            if run:
                want.add((key[0], key[1], run[0].request_id, len(run), sum(x.n_events for x in run)))
            run = []
    got = {(r.shard, r.tenant_id, r.first_request_id, r.n_requests, r.n_events)
           for r in admission.tenant_throttle_episodes(spark, d).collect()}
    assert got == want


def test_random_fold_order_free():
    rng = random.Random(7)
    rows = sorted((rng.randrange(10**7), rng.randrange(1, 50)) for _ in range(200))
    b1, b2 = BucketState(), BucketState()
    a = [b1.charge(t, n, 12_500, 60) for t, n in rows]
    b = [b2.charge(t, n, 12_500, 60) for t, n in rows]
    assert a == b


@pytest.mark.parametrize("n_events,burst", [(5, 4), (4, 4)])
def test_over_burst_needs_no_rate(n_events, burst):
    assert (least_rate([(0, n_events)], burst) is None) == (n_events > burst)


@pytest.mark.parametrize("rate", [0.0, 3.5, 40.0])
def test_divided_buckets_decide_as_whole_ones(spark, monkeypatch, tmp_path, rate):
    r = random.Random(int(rate))
    start, at, rows = dt.datetime(2024, 5, 1), 0.0, []
    for i in range(4000):
        at += r.choice([0, 0.01, 0.2, 0.5, 30 if i % 50 == 0 else 0.1])
        rows.append((i, start + dt.timedelta(seconds=at), r.choice([0, 0, 0, 1]), rate, 20, r.choice([1, 2, 5, 19, 20, 21]), r.random() < 0.9))
    df = spark.createDataFrame(rows, "request_id long, recv_ts timestamp, shard int, rate double, burst int, n_events long, on boolean")
    monkeypatch.setattr(buckets, "LARGE_BUCKET", 100)

    def store(x):
        path = str(tmp_path / uuid.uuid4().hex)
        x.write.parquet(path)
        return spark.read.parquet(path)

    whole = buckets.token_bucket(df, ["shard"], "rate", "burst", F.col("on"))
    parts = buckets.token_bucket(df, ["shard"], "rate", "burst", F.col("on"), store=store)
    assert parts.columns == whole.columns
    assert sorted(map(tuple, parts.collect())) == sorted(map(tuple, whole.collect()))
    # Each bucket has several parts, the one that is overloaded all the time (19 events a second arrive) too.
    blocks = buckets.in_blocks(df, ["shard"], F.col("on")).where("on").groupBy("shard", "_block").count().collect()
    assert len(blocks) > 60 and {r.shard for r in blocks} == {0, 1}
    assert max(r["count"] for r in blocks) < 200


def test_buckets_go_on_from_a_given_state(spark):
    r = random.Random(5)
    rows = [(i, dt.datetime(2024, 5, 1) + dt.timedelta(seconds=i * r.random()), i % 3, 0.7, 9, r.randint(1, 6)) for i in range(600)]
    df = spark.createDataFrame(rows, "request_id long, recv_ts timestamp, shard int, rate double, burst int, n_events long")
    whole = buckets.token_bucket(df, ["shard"], "rate", "burst", state_col="state")
    cut = sorted(r[1] for r in rows)[250]
    last = F.struct("recv_ts", "request_id")
    start = whole.where(F.col("recv_ts") < cut).groupBy("shard").agg(F.max_by("state", last).alias("_tokens"), F.unix_micros(F.max("recv_ts")).alias("_clock"))
    rest = buckets.token_bucket(df.where(F.col("recv_ts") >= cut), ["shard"], "rate", "burst", start=start, state_col="state")
    assert sorted(map(tuple, rest.collect())) == sorted(map(tuple, whole.where(F.col("recv_ts") >= cut).collect()))


def test_overloaded_buckets_settle_in_few_rounds(spark, monkeypatch):
    """Requests of 6 and 9 events against 2 a second: never full again, and most requests are refused."""
    r = random.Random(2)
    rows = [(i, dt.datetime(2024, 5, 1) + dt.timedelta(milliseconds=700 * i + r.randint(0, 99)), 0, 2.003, 50, r.choice([6, 9])) for i in range(3000)]
    df = spark.createDataFrame(rows, "request_id long, recv_ts timestamp, shard int, rate double, burst int, n_events long")
    monkeypatch.setattr(buckets, "LARGE_BUCKET", 300)
    rounds = []
    monkeypatch.setattr(buckets, "cut_lineage", lambda x: rounds.append(1) or cut_lineage(x))
    whole = buckets.token_bucket(df, ["shard"], "rate", "burst")
    parts = buckets.token_bucket(df, ["shard"], "rate", "burst", store=cut_lineage)
    assert sorted(map(tuple, parts.collect())) == sorted(map(tuple, whole.collect()))
    assert len(rounds) <= 5  # of 20 blocks

"""Backlog depth and its peaks, checked against a plain running sum per replica."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from tests.compare import rows_of
from tests.conftest import data_dir
from tests.plain_ledger import ledger as plain_ledger
from tollgate.operators import accounting
from tollgate.plans import accounting_jobs
from tollgate.sources import tables

CHANGES = T.StructType([
    T.StructField("shard", T.IntegerType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("delta", T.LongType()),
])
T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def brute_depth(changes):
    """(shard, ts) -> depth, by walking each shard's changes in time order."""
    out, run = {}, {}
    for shard, ts, delta in sorted(changes, key=lambda r: (r[0], r[1])):
        run[shard] = run.get(shard, 0) + delta
        out[(shard, ts)] = run[shard]
    return out


@pytest.mark.parametrize("block_us", [1, 7_000_000, 10**12])
def test_depth_is_running_sum_across_blocks(spark, block_us):
    # Made-up changes on two replicas, spread over many blocks and with a
    # replica whose depth dips below its start.
    rows = []
    for i in range(200):
        rows.append((i % 2, T0 + dt.timedelta(seconds=i * 3.5), 1 if i % 5 else -2))
    rows.append((1, T0 - dt.timedelta(days=1), 4))
    df = spark.createDataFrame(rows, CHANGES)
    got = {(r["shard"], r["ts"].replace(tzinfo=dt.timezone.utc)): r["depth"]
           for r in accounting.backlog_depth(df, block_us).collect()}
    assert got == brute_depth(rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_backlog_matches_ledger_and_first_deliveries(spark, scale):
    d = data_dir(scale)
    ref = plain_ledger(d)
    accepted = {rid: r for rid, r in ref.items() if r["verdict"] == "accepted"}
    first = {}
    for r in tables.read_deliveries(spark, d).collect():
        best = first.get(r["request_id"])
        if best is None or (r["attempt"], r["done_ts"]) < (best["attempt"], best["done_ts"]):
            first[r["request_id"]] = r
    changes = {}
    for rid, r in accepted.items():
        key = (r["shard"], r["recv_ts"])
        changes[key] = changes.get(key, 0) + 1
        if rid in first:
            key = (r["shard"], first[rid]["done_ts"].replace(tzinfo=dt.timezone.utc))
            changes[key] = changes.get(key, 0) - 1
    want = brute_depth([(s, t, v) for (s, t), v in changes.items()])
    got_df = accounting_jobs.backlog_depth(spark, d)
    got = {(r["shard"], r["ts"].replace(tzinfo=dt.timezone.utc)): r["depth"] for r in got_df.collect()}
    assert got == want

    peaks = {r["shard"]: r for r in accounting.peak_backlog(got_df).collect()}
    for shard in {s for s, _ in want}:
        series = sorted((t, v) for (s, t), v in want.items() if s == shard)
        top = max(v for _, v in series)
        assert peaks[shard]["peak_depth"] == top
        assert peaks[shard]["peak_ts"].replace(tzinfo=dt.timezone.utc) == min(t for t, v in series if v == top)
        assert peaks[shard]["final_depth"] == series[-1][1]
    assert rows_of(got_df)

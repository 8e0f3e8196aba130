"""Retries and absent tenants against a plain simulation of every single run."""

import datetime as dt
import random
from heapq import heapify, heappop, heappush

import pyarrow.parquet as pq
import pytest

from tests.builders import T0
from tests.conftest import data_dir
from tests.plain_ledger import Bucket, micros
from tests.plain_ledger import ledger as plain_ledger
from tollgate.operators import buckets, whatif
from tollgate.plans import admission
from tollgate.policy import LANDING_POLICY, Policy

COLUMNS = "shard int, recv_ts timestamp, request_id long, tenant string, tenant_id int, events_per_sec double, burst int, n_events long"


def simulate(rows, policy, delays=()):
    """(first verdict, attempts, last verdict, time of the last sending) by request id, one arrival after the other."""
    queue = [(micros(r[1]), r[2], 1, None, r) for r in rows]
    heapify(queue)
    tenants, shared, passed, out = {}, {}, {}, {}
    while queue:
        us, rid, attempt, first, row = heappop(queue)
        shard, _, _, _, entry, rate, burst, n = row
        window = (shard, us // policy.window_us)
        if not tenants.setdefault((shard, entry), Bucket(rate, burst)).allow(us, n):
            verdict = "rate_limit"
        elif policy.global_rate > 0 and not shared.setdefault(shard, Bucket(policy.global_rate, policy.global_burst)).allow(us, n):
            verdict = "global_rate_limit"
        else:
            passed[window] = passed.get(window, 0) + 1
            verdict = "accepted" if passed[window] <= policy.capacity else "queue_full"
        first = first or verdict
        out[rid] = (first, attempt, verdict, us)
        if verdict != "accepted" and attempt <= len(delays):
            heappush(queue, (us + delays[attempt - 1], rid, attempt + 1, first, row))
    return out


def impact(rows, policy):
    full, want = simulate(rows, policy), {}
    for tenant in {r[3] for r in rows}:
        without = simulate([r for r in rows if r[3] != tenant], policy)
        row = [sum(r[7] for r in rows if r[3] == tenant and full[r[2]][2] == "accepted"), 0, 0, 0, 0]
        for r in rows:
            if r[3] != tenant and (now := full[r[2]][2] == "accepted") != (without[r[2]][2] == "accepted"):
                row[3 if now else 1] += 1
                row[4 if now else 2] += r[7]
        want[tenant] = row
    return want


def judged_rows(folder):
    """Requests of a folder of landed tables that reach the tenant bucket."""
    entries = {t["tenant_id"]: t for t in pq.read_table(f"{folder}/tenant_configs.parquet").to_pylist()}
    known = ("accepted", "rate_limit", "global_rate_limit", "queue_full")
    return [
        (r["shard"], r["recv_ts"], i, r["tenant"], r["tenant_id"], e["events_per_sec"], e["burst"], r["n_events"])
        for i, r in plain_ledger(folder).items() if r["verdict"] in known for e in [entries[r["tenant_id"]]]
    ]


def busy_rows(seed, n=400):
    """Made-up requests of a few tenants, two of them of one name, that keep two replicas at their limits."""
    draw = random.Random(seed)
    limits = [("a", 5.0, 30), ("b", 2.5, 12), ("a", 0.125, 40), ("c", 50.0, 60), ("d", 0.001, 1)]
    rows = []
    for i in range(n):
        entry = draw.randrange(len(limits))
        at = T0 + dt.timedelta(milliseconds=draw.choice([250, 1000]) * draw.randrange(120))
        rows.append((draw.randrange(2), at, i, limits[entry][0], entry, *limits[entry][1:], draw.choice([1, 1, 2, 5, 9, 20, 70])))
    return rows


POLICIES = [
    Policy(global_rate=6.0, global_burst=25, capacity=2),
    Policy(global_rate=0.5, global_burst=5_000_000_000, capacity=1, window_s=2.5),
    Policy(capacity=1),
    Policy(),
]


def by_id(df):
    return {r.request_id: (r.first_verdict, r.attempts, r.verdict, micros(r.final_ts.astimezone(dt.timezone.utc))) for r in df.collect()}


@pytest.mark.parametrize("policy", POLICIES)
def test_retries_take_part_like_any_arrival(spark, policy):
    rows = busy_rows(1)
    df = spark.createDataFrame(rows, COLUMNS).repartition(3)
    got = by_id(whatif.with_retries(df, policy, 0.5, 3))
    assert got == simulate(rows, policy, [500_000, 1_000_000, 2_000_000])
    assert any(r[1] > 1 and r[2] == "accepted" for r in got.values())


@pytest.mark.parametrize("policy", POLICIES)
def test_absent_tenants_match_a_run_without_each(spark, policy):
    rows = busy_rows(2)
    decided = buckets.tenant_bucket(spark.createDataFrame(rows, COLUMNS)).withColumnRenamed("allowed", "t_allowed")
    got = {r.tenant: list(r)[1:] for r in whatif.neighbour_impact(decided, policy).collect()}
    assert got == impact(rows, policy)
    assert any(r[1] for r in got.values()) == (policy.capacity < 8192)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_landed_requests(spark, scale):
    folder = data_dir(scale)
    rows = judged_rows(folder)
    got = by_id(admission.admission_with_retries(spark, folder))
    assert got == simulate(rows, LANDING_POLICY, [1_000_000, 2_000_000, 4_000_000, 8_000_000])
    once = by_id(admission.admission_with_retries(spark, folder, retries=0))
    verdicts = {i: r["verdict"] for i, r in plain_ledger(folder).items()}
    assert once and all(r[0] == r[2] == verdicts[i] for i, r in once.items())
    impacts = {r.tenant: list(r)[1:] for r in admission.noisy_neighbour_impact(spark, folder).collect()}
    assert impacts == impact(rows, LANDING_POLICY)


def test_settings_without_an_answer_fail(spark):
    df = spark.createDataFrame([], COLUMNS)
    assert whatif.with_retries(df, Policy(), 1.0, 4).count() == 0
    for bad in ((Policy(overload="drop_oldest"), 1.0, 4), (Policy(), 0.0, 1), (Policy(), 1.0, -1)):
        with pytest.raises(ValueError):
            whatif.with_retries(df, *bad)

"""Admission under other circumstances: senders that try again, and tenants that are not there.

Both questions change what the shared bucket and the overload budget of a replica
see, and with it every later decision there.  So each replica is one fold over
narrow rows in arrival order, as its shared bucket is.  A fold holds the limiters,
the refused requests still to come again, or the runs that differ at the moment;
none of it grows with the history.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.operators.buckets import RATE_SCALE, SCALE, BucketState, rate_milli
from tollgate.policy import Policy


def _refusing(policy: Policy) -> Policy:
    if policy.overload != "reject_new":
        raise ValueError("the overload policy must be reject_new, which decides at once")
    return policy


def _by_replica(rows: DataFrame) -> DataFrame:
    return rows.repartition("shard").sortWithinPartitions("shard", "us", "request_id")


class _Replica:
    """Limiters of one replica, and the refused requests that will be sent again."""

    def __init__(self, policy: Policy, delays: list[int]):
        self.policy, self.delays = policy, delays
        self.rate, self.burst = round(policy.global_rate * RATE_SCALE), policy.global_burst
        self.tenants: dict[int, BucketState] = {}
        self.shared = BucketState()
        self.window, self.passed = None, 0
        self.waiting: list[tuple] = []

    def judge(self, us: int, tenant_id: int, n: int, rate: int, burst: int) -> str:
        if not self.tenants.setdefault(tenant_id, BucketState()).charge(us, n, rate, burst):
            return "rate_limit"
        if self.policy.global_enabled and not self.shared.charge(us, n, self.rate, self.burst):
            return "global_rate_limit"
        if us // self.policy.window_us != self.window:
            self.window, self.passed = us // self.policy.window_us, 0
        self.passed += 1
        return "accepted" if self.passed <= self.policy.capacity else "queue_full"

    def send(self, us: int, request_id: int, attempts: int, first: str | None, tenant: str, limits: tuple) -> Iterator[tuple]:
        """Judge one sending; yields the request's outcome if no other sending follows."""
        verdict = self.judge(us, *limits)
        first = first or verdict
        if verdict == "accepted" or attempts > len(self.delays):
            yield request_id, tenant, limits[1], first, attempts, verdict, us
        else:
            heappush(self.waiting, (us + self.delays[attempts - 1], request_id, attempts + 1, first, tenant, limits))

    def until(self, moment: tuple[int, int] | None) -> Iterator[tuple]:
        """Judge what is sent again before ``moment`` (time, request id), or all of it."""
        while self.waiting and (moment is None or self.waiting[0][:2] < moment):
            yield from self.send(*heappop(self.waiting))


_OUTCOME = "request_id bigint, tenant string, n_events bigint, first_verdict string, attempts int, verdict string, final_us bigint"
_OUTCOME_TYPES = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int32(), pa.string(), pa.int64()]


def with_retries(judged: DataFrame, policy: Policy, first_delay_s: float, retries: int) -> DataFrame:
    """The outcome of each request when refused ones are sent again up to ``retries`` times.

    The first retry comes ``first_delay_s`` after the refusal, and each delay doubles
    the last.  Every sending arrives at its own time and passes the tenant bucket, the
    shared bucket and the overload budget like any other.  ``judged`` holds the
    requests that reach the tenant bucket, with their tenant entry and event count.
    Returns request_id, tenant, n_events, first_verdict, attempts, verdict, final_ts.
    """
    policy = _refusing(policy)
    delays = [round(first_delay_s * 1_000_000) * 2**i for i in range(retries)]
    if retries < 0 or any(d <= 0 for d in delays):
        raise ValueError("retries must not be negative, and their delay must be positive")
    names = [f.split()[0] for f in _OUTCOME.split(", ")]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _OUTCOME_TYPES)], names=names)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, replica = None, _Replica(policy, delays)
        for batch in batches:
            done: list[tuple] = []
            for at, us, request_id, tenant, *limits in zip(*(c.to_pylist() for c in batch.columns)):
                if at != shard:
                    done.extend(replica.until(None))
                    shard, replica = at, _Replica(policy, delays)
                done.extend(replica.until((us, request_id)))
                done.extend(replica.send(us, request_id, 1, None, tenant, tuple(limits)))
            yield table(done)
        yield table(list(replica.until(None)))

    rows = judged.select(
        "shard", F.unix_micros("recv_ts").alias("us"), "request_id", "tenant", "tenant_id",
        F.col("n_events").cast("long").alias("n_events"), rate_milli("events_per_sec").alias("rate"), F.col("burst").cast("long").alias("burst"),
    )
    out = _by_replica(rows).mapInArrow(fold, _OUTCOME)
    return out.select(*names[:-1], F.timestamp_micros("final_us").alias("final_ts"))


class _Absences:
    """One replica's shared limiters as they are, and as they would be without each tenant.

    Place 0 of the arrays is the run as it is.  A run without a tenant differs from it
    only from that tenant's next request on, until both hold the same tokens
    when a new window begins; only such runs are kept.
    """

    def __init__(self, policy: Policy):
        self.policy = policy
        self.rate, self.full = round(policy.global_rate * RATE_SCALE), policy.global_burst * SCALE
        # Tokens before the cap can reach twice the burst.
        self.tokens = np.array([self.full], np.int64 if self.full < 2**62 else object)
        self.passed = np.zeros(1, np.int64)
        self.absent: list[str | None] = [None]
        self.place: dict[str, int] = {}
        self.clock, self.window = None, None
        self.totals: dict[str, list[int]] = {}

    def open_window(self, window: int) -> None:
        self.window = window
        stay = self.tokens != self.tokens[0]
        stay[0] = True
        self.tokens = self.tokens[stay]
        self.passed = np.zeros(len(self.tokens), np.int64)
        self.absent = [t for t, s in zip(self.absent, stay.tolist()) if s]
        self.place = {t: i for i, t in enumerate(self.absent) if i}

    def arrive(self, us: int, tenant: str, n: int, admitted: bool) -> None:
        """One request that reached the tenant bucket; ``admitted`` tells whether that let it pass."""
        own = self.totals.setdefault(tenant, [0] * 5)
        if not admitted:
            return
        if self.policy.global_enabled:
            gain = 0 if self.clock is None else min(self.full, self.rate * (us - self.clock))
            self.tokens = np.minimum(self.full, self.tokens + gain)
            self.clock = us
        if us // self.policy.window_us != self.window:
            self.open_window(us // self.policy.window_us)
        if tenant not in self.place:
            self.place[tenant] = len(self.absent)
            self.absent.append(tenant)
            self.tokens = np.append(self.tokens, self.tokens[:1])
            self.passed = np.append(self.passed, self.passed[:1])
        me = self.place[tenant]
        cost = n * SCALE if self.policy.global_enabled else 0
        passes = (self.tokens >= cost).astype(bool) if cost <= self.full else np.zeros(len(self.tokens), bool)
        passes[me] = False
        self.tokens[passes] -= cost
        self.passed += passes
        accepted = passes & (self.passed <= self.policy.capacity)
        own[0] += n * int(accepted[0])
        for i in np.flatnonzero(accepted != accepted[0]).tolist():
            if i != me:
                total, kind = self.totals[self.absent[i]], 1 if accepted[i] else 3
                total[kind] += 1
                total[kind + 1] += n


_IMPACT = ["accepted_events", "gained_requests", "gained_events", "lost_requests", "lost_events"]


def neighbour_impact(decided: DataFrame, policy: Policy) -> DataFrame:
    """What the requests of other tenants gain and lose when one tenant is left out, for each tenant name.

    ``decided`` holds the requests that reached the tenant bucket, with its decision
    ``t_allowed``, which no other tenant can change.  All runs are followed at once,
    so requests are read once however many tenants there are.
    """
    policy = _refusing(policy)

    def table(run: _Absences) -> pa.RecordBatch:
        columns = zip(*run.totals.values()) if run.totals else [()] * len(_IMPACT)
        arrays = [pa.array(list(run.totals), pa.string()), *(pa.array(c, pa.int64()) for c in columns)]
        return pa.RecordBatch.from_arrays(arrays, names=["tenant", *_IMPACT])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, run = None, _Absences(policy)
        for batch in batches:
            for at, us, _, tenant, n, admitted in zip(*(c.to_pylist() for c in batch.columns)):
                if at != shard:
                    yield table(run)
                    shard, run = at, _Absences(policy)
                run.arrive(us, tenant, n, admitted)
        yield table(run)

    rows = decided.select(
        "shard", F.unix_micros("recv_ts").alias("us"), "request_id", "tenant", F.col("n_events").cast("long").alias("n_events"), "t_allowed"
    )
    out = _by_replica(rows).mapInArrow(fold, "tenant string, " + ", ".join(f"{c} bigint" for c in _IMPACT))
    return out.groupBy("tenant").agg(*(F.sum(c).alias(c) for c in _IMPACT))

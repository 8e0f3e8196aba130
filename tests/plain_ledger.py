"""A slow, plain-Python admission ledger used as the brute-force check."""

from __future__ import annotations

import datetime as dt
import hashlib
from fractions import Fraction

import pyarrow.parquet as pq

from tollgate.functions.otlp_schema import request_class

STATUS = {
    "unsupported_signal": "UNIMPLEMENTED", "oversize": "RESOURCE_EXHAUSTED", "malformed": "INTERNAL",
    "unauthenticated": "UNAUTHENTICATED", "empty": "OK", "rate_limit": "RESOURCE_EXHAUSTED",
    "global_rate_limit": "RESOURCE_EXHAUSTED", "queue_full": "RESOURCE_EXHAUSTED",
    "dropped_oldest": "OK", "accepted": "OK",
}


def micros(t: dt.datetime) -> int:
    return (t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def count_events(signal, payload):
    msg = request_class(signal)()
    msg.ParseFromString(payload or b"")
    n = 0
    if signal == "metrics":
        for rm in msg.resource_metrics:
            for sm in rm.scope_metrics:
                for m in sm.metrics:
                    kind = m.WhichOneof("data")
                    if kind:
                        n += len(getattr(m, kind).data_points)
    else:
        for rl in msg.resource_logs:
            for sl in rl.scope_logs:
                n += len(sl.log_records)
    return n


class Bucket:
    def __init__(self, rate, burst):
        self.rate, self.burst = Fraction(str(rate)), Fraction(burst)
        self.tokens, self.last = None, None

    def allow(self, us, n):
        if self.tokens is None:
            self.tokens, self.last = self.burst, us
        elif us > self.last:
            self.tokens = min(self.burst, self.tokens + self.rate * Fraction(us - self.last, 1_000_000))
            self.last = us
        if n <= self.tokens:
            self.tokens -= n
            return True
        return False


def ledger(tables_dir, max_bytes=65536, g_rate=40.0, g_burst=600, capacity=3, window_us=1_000_000,
           overload="reject_new", tenants=None, order="arrival", backlog=None):
    """Verdict rows by request_id.

    ``order`` is "arrival" (recv_ts, then request_id) for the batch job or
    "landing" (request_id) for the streaming job, whose buckets give a row
    behind their clock no refill.  Requests up to the id ``backlog`` come first and in
    arrival order.
    """
    reqs = {}
    for r in pq.read_table(f"{tables_dir}/export_requests.parquet").to_pylist():
        reqs.setdefault(r["request_id"], r)
    if tenants is None:
        tenants = pq.read_table(f"{tables_dir}/tenant_configs.parquet").to_pylist()
    registry = {}
    for t in tenants:
        for key in (t["api_key"], t["api_key2"]):
            if key:
                registry[hashlib.sha256(key.encode()).digest()] = t
    out, running = {}, []
    for rid, r in reqs.items():
        sig, pay = r["signal"], r["payload"]
        size = len(pay or b"")
        row = {"recv_ts": r["recv_ts"], "shard": r["shard"], "signal": sig, "tenant": "unknown",
               "tenant_id": None, "n_events": None}
        out[rid] = row
        if sig not in ("metrics", "logs"):
            row["verdict"] = "unsupported_signal"
            continue
        if size > max_bytes:
            row["verdict"] = "oversize"
            try:
                row["n_events"] = count_events(sig, pay)
            except Exception:
                pass
            continue
        try:
            row["n_events"] = count_events(sig, pay)
        except Exception:
            row["verdict"] = "malformed"
            continue
        keys = [h["value"] for h in r["headers"] if h["key"].lower() == "x-api-key"]
        entry = registry.get(hashlib.sha256(keys[0]).digest()) if keys else None
        if entry is None:
            row["verdict"] = "unauthenticated"
            continue
        row["tenant"], row["tenant_id"] = entry["tenant"], entry["tenant_id"]
        if row["n_events"] == 0:
            row["verdict"] = "empty"
            continue
        running.append((micros(r["recv_ts"]), rid, entry))
    first = float("inf") if order == "arrival" else float("-inf") if backlog is None else backlog
    running.sort(key=lambda x: (x[1] > first, x[0] if x[1] <= first else 0, x[1]))
    tb, gb, passed = {}, {}, []
    for us, rid, e in running:
        b = tb.setdefault((out[rid]["shard"], e["tenant_id"]), Bucket(e["events_per_sec"], e["burst"]))
        if not b.allow(us, out[rid]["n_events"]):
            out[rid]["verdict"] = "rate_limit"
            continue
        if g_rate > 0:
            g = gb.setdefault(out[rid]["shard"], Bucket(g_rate, g_burst))
            if not g.allow(us, out[rid]["n_events"]):
                out[rid]["verdict"] = "global_rate_limit"
                continue
        passed.append((us, rid))
    windows = {}
    for us, rid in passed:
        windows.setdefault((out[rid]["shard"], us - us % window_us), []).append(rid)
    for ids in windows.values():
        keep = ids[:capacity] if overload == "reject_new" else ids[-capacity:]
        lost = "queue_full" if overload == "reject_new" else "dropped_oldest"
        for rid in ids:
            out[rid]["verdict"] = "accepted" if rid in keep else lost
    for row in out.values():
        row["status"] = STATUS[row["verdict"]]
    return out

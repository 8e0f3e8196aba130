"""Limiter reports over the tenant bucket's inputs and decisions.

- throttle episodes: maximal runs of consecutive rejections per bucket;
- the smallest burst at which a bucket would have rejected nothing;
- the smallest refill rate at which it would have rejected nothing.

With every request admitted, the bucket's deficit ``D = burst - tokens``
after request i follows ``D_i = n_i + max(0, D_{i-1} - rate * dt_i)`` and does
not depend on the burst.  Unrolled, ``D_i = max over j <= i of
(S_i - S_{j-1} - rate * (t_i - t_j))`` with S the running event sum.  So the
least burst is ``ceil(max D_i)`` -- two running aggregates, no fold -- and
the least rate is the largest slope ``(S_i - S_{j-1} - burst) / (t_i - t_j)``
over pairs j < i, found in one ordered pass per bucket with a convex hull
instead of visiting pairs.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tollgate.operators.buckets import SCALE, rate_milli

BUCKET = ["shard", "tenant_id"]


def _arrival() -> Window:
    return Window.partitionBy(*BUCKET).orderBy("recv_ts", "request_id")


def throttle_episodes(rows: DataFrame) -> DataFrame:
    """Runs of rejected requests per bucket, ended by an admitted request.

    Each row's run id is the number of admitted requests before it, one
    running count per bucket; rejected rows sharing a run id form an episode.
    """
    w = _arrival().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = rows.withColumn("_run", F.sum(F.col("t_allowed").cast("int")).over(w))
    order = F.struct("recv_ts", "request_id")
    return (
        runs.where(~F.col("t_allowed"))
        .groupBy(*BUCKET, "_run")
        .agg(
            F.min_by("request_id", order).alias("first_request_id"),
            F.min("recv_ts").alias("start_ts"),
            F.max("recv_ts").alias("end_ts"),
            F.count(F.lit(1)).alias("n_requests"),
            F.sum("n_events").cast("long").alias("n_events"),
        )
        .drop("_run")
    )


def min_burst(rows: DataFrame) -> DataFrame:
    """Least integer burst admitting every request of each bucket, at its rate."""
    w = _arrival().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dec = "decimal(38,0)"
    scale = F.lit(SCALE).cast(dec)
    t = F.unix_micros("recv_ts").cast(dec)
    r = rate_milli("events_per_sec").cast(dec)
    with_s = rows.withColumn("_s", F.sum(F.col("n_events").cast(dec)).over(w))
    # X_j = r * t_j - S_{j-1}, in 1e-9 event units; D_i = S_i - r * t_i + max X_j.
    with_x = with_s.withColumn("_x", r * t - (F.col("_s") - F.col("n_events").cast(dec)) * scale)
    with_d = with_x.withColumn("_d", F.col("_s") * scale - r * t + F.max("_x").over(w))
    return with_d.groupBy(*BUCKET).agg(
        F.first("tenant").alias("tenant"),
        F.first("burst").alias("current_burst"),
        F.expr(f"(max(_d) + {SCALE - 1}) div {SCALE}").cast("long").alias("min_burst"),
        F.count(F.when(~F.col("t_allowed"), 1)).alias("rejected_now"),
    )


class _SlopeHull:
    """Largest slope from earlier points to a new point on their right.

    Points (t, c) arrive with increasing t; the lower convex hull of them holds
    every candidate of the maximum, and the slope to a query point is
    unimodal along that hull, so each query is a binary search.
    """

    def __init__(self):
        self.pts: list[tuple[int, int]] = []

    @staticmethod
    def _cross(o, a, b) -> int:
        return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])

    def add(self, t: int, c: int) -> None:
        p = (t, c)
        pts = self.pts
        while len(pts) >= 2 and self._cross(pts[-2], pts[-1], p) <= 0:
            pts.pop()
        pts.append(p)

    def best(self, t: int, a: int) -> tuple[int, int] | None:
        """Max of (a - c) / (t - t_j) as a fraction (num, den > 0), or None if empty."""
        pts = self.pts
        if not pts:
            return None
        lo, hi = 0, len(pts) - 1

        def steeper(k: int) -> bool:  # slope via k+1 is at least slope via k
            (t1, c1), (t2, c2) = pts[k], pts[k + 1]
            return (a - c2) * (t - t1) >= (a - c1) * (t - t2)

        while lo < hi:
            mid = (lo + hi) // 2
            if steeper(mid):
                lo = mid + 1
            else:
                hi = mid
        tj, cj = pts[lo]
        return a - cj, t - tj


class _MinRate:
    """Streaming least-rate search over one bucket's rows in arrival order.

    Keeps the running event sum, the sum before the current instant and the
    hull of earlier instants; memory is the hull, not the bucket.
    """

    def __init__(self, burst: int):
        self.burst = burst
        self.hull = _SlopeHull()
        self.s = 0
        self.s_before = 0
        self.t = None
        self.num, self.den = 0, 1
        self.possible = True

    def push(self, t: int, n: int) -> None:
        if t != self.t:
            if self.t is not None:
                self.hull.add(self.t, self.s_before)
            self.t, self.s_before = t, self.s
        self.s += n
        # Requests at one instant get no refill between them.
        if self.s - self.s_before > self.burst:
            self.possible = False
            return
        q = self.hull.best(t, self.s - self.burst)
        if q is not None and q[0] * self.den > self.num * q[1]:
            self.num, self.den = q

    def rate_per_sec(self) -> float | None:
        if not self.possible:
            return None
        return max(0.0, self.num * 1_000_000 / self.den)


def min_rate(rows: DataFrame) -> DataFrame:
    """Least refill rate admitting every request of each bucket, at its burst.

    NULL when some requests cannot pass at any rate (more events than the
    burst, alone or at one instant).  Rows are clustered per bucket and
    sorted by arrival; an Arrow batch stage makes one pass per bucket.
    """
    narrow = rows.select(
        *BUCKET, "request_id", F.unix_micros("recv_ts").alias("_ts"), "n_events", "burst", "events_per_sec"
    )
    clustered = narrow.repartition(*BUCKET).sortWithinPartitions(*BUCKET, "_ts", "request_id")
    out_schema = T.StructType(
        [
            T.StructField("shard", T.IntegerType(), False),
            T.StructField("tenant_id", T.IntegerType(), True),
            T.StructField("current_rate", T.DoubleType(), True),
            T.StructField("min_rate", T.DoubleType(), True),
        ]
    )
    arrow_out = to_arrow_schema(out_schema)

    def to_batch(rows):
        cols = list(zip(*rows))
        arrays = [pa.array(list(c), type=arrow_out.field(i).type) for i, c in enumerate(cols)]
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_out)

    def per_bucket(batches):
        cur, state, rate = None, None, None
        for b in batches:
            results = []
            cols = [b.column(c).to_pylist() for c in ("shard", "tenant_id", "_ts", "n_events", "burst", "events_per_sec")]
            for shard, tid, t, n, burst, r in zip(*cols):
                if (shard, tid) != cur:
                    if cur is not None:
                        results.append((*cur, rate, state.rate_per_sec()))
                    cur, state, rate = (shard, tid), _MinRate(burst), r
                state.push(t, n)
            if results:
                yield to_batch(results)
        if cur is not None:
            yield to_batch([(*cur, rate, state.rate_per_sec())])

    return clustered.mapInArrow(per_bucket, out_schema)



def quota_headroom(rows: DataFrame) -> DataFrame:
    """Per tenant bucket and arrival minute: how close the bucket ran to empty.

    ``min_tokens`` is the fewest tokens left after any decision in the
    minute and ``peak_used_share`` the matching share of the burst in use,
    so a bucket nearing 1.0 is about to start rejecting.  A partial-then-final
    hash aggregate per (bucket, minute).
    """
    per = rows.groupBy(*BUCKET, F.date_trunc("minute", "recv_ts").alias("minute")).agg(
        F.first("tenant").alias("tenant"),
        F.first("burst").alias("burst"),
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(~F.col("t_allowed"), 1)).alias("rejected"),
        F.min("t_tokens").alias("min_tokens"),
    )
    return per.withColumn(
        "peak_used_share", F.round(1 - F.col("min_tokens") / F.col("burst").cast("double"), 6)
    )

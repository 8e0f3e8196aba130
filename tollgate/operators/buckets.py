"""Token buckets: per-tenant and per-replica admission limits.

A bucket holds at most ``burst`` tokens and refills at ``rate`` tokens per
second; it starts full.  Each request costs its event count, all or nothing:

    avail = min(burst, tokens + rate * seconds since the bucket's clock)
    admit if n <= avail, then tokens = avail - n; otherwise tokens = avail

A rejected request spends nothing, so every decision depends on the earlier
ones; it is not a window function.  The fold runs in arrival order over
narrow rows that Spark has clustered and sorted by bucket.  The arithmetic is
exact: times are integer microseconds, rates have at most three decimals, and
tokens are counted in units of 1e-9 event.

A row whose time lies behind the bucket's clock (possible on streams) gets no
refill and does not move the clock back.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal
from math import gcd

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tollgate.session import cut_lineage

SCALE = 10**9  # token units per event
RATE_SCALE = 1000  # rates carry at most three decimals
# events_per_sec * RATE_SCALE * microseconds == tokens in SCALE units
assert SCALE == RATE_SCALE * 1_000_000


def rate_milli(rate: str) -> Column:
    """Refill rate column in thousandths of an event per second, as an exact integer."""
    return F.round(F.col(rate) * RATE_SCALE).cast("long")


#: Requests of one bucket from which on its history is divided; a task folds about this many in seconds.
LARGE_BUCKET = 2_000_000

_STATE = "decimal(38,0)"


def in_blocks(df: DataFrame, keys: list[str], active: Column) -> DataFrame:
    """Adds ``_block``: the history of each bucket of over ``LARGE_BUCKET`` requests in spans of equal time.

    Other buckets have no block.  Requests of one time share a block.
    """
    us = F.unix_micros("recv_ts")
    size = df.where(active).groupBy(*keys).agg(F.count("*").alias("_size"), F.min(us).alias("_from"), F.max(us).alias("_to"))
    size = size.where(F.col("_size") > LARGE_BUCKET).withColumn("_parts", F.ceil(2 * F.col("_size") / LARGE_BUCKET))
    block = F.floor((us - F.col("_from")) * F.col("_parts") / (F.col("_to") - F.col("_from") + 1))
    return df.join(size, keys, "left").withColumn("_block", F.when(active, block)).select(*df.columns, "_block")


def block_starts(df: DataFrame, keys: list[str], rate: str, burst: str, active: Column, n_col: str = "n_events") -> DataFrame:
    """The state in which each block of ``in_blocks`` begins: keys, _block, _tokens, _clock; NULL for a new bucket.

    All blocks are folded at once from guessed tokens.  Where a block then turns
    out to begin with other tokens than guessed, it is folded again, until every
    block begins as the one before it ends.  That takes few rounds: of two runs of
    one block, the richer admits requests that the poorer refuses, until both hold
    the same tokens.  They can only meet if they differ by a multiple of the greatest
    common divisor of all costs.  What is left beyond such multiples depends on time
    alone while a bucket is not full, so that is the guess.
    """
    by_block = [*keys, "_block"]
    rows = df.where(active & F.col("_block").isNotNull())
    at = F.unix_micros("recv_ts")
    blocks = rows.groupBy(*by_block).agg(
        F.min(at).alias("_from"), F.max(at).alias("_to"), F.first(rate_milli(rate)).alias("_rate_m"), F.first(F.col(burst).cast("long")).alias("_burst")
    )
    past = Window.partitionBy(*keys).orderBy("_block")
    clock = F.lag("_to").over(past)
    refill = F.col("_rate_m").cast("decimal(18,0)") * (clock - F.min("_from").over(past)).cast("decimal(19,0)")
    ever = refill.cast(_STATE) + F.col("_burst").cast("decimal(19,0)") * F.lit(SCALE)
    divisor = F.udf(lambda costs: gcd(*costs) or 1, "long")
    costs = rows.where(F.col(n_col) <= F.col(burst)).groupBy(*keys).agg(F.collect_set(F.col(n_col).cast("long")).alias("_costs"))
    blocks = blocks.join(costs.select(*keys, divisor("_costs").alias("_divisor")), keys, "left")
    step = F.coalesce("_divisor", F.lit(1)).cast("decimal(18,0)") * F.lit(SCALE)
    guess = F.pmod(ever.cast(_STATE), step.cast(_STATE)).cast(_STATE)
    folded = cut_lineage(blocks.select(*by_block, guess.alias("_tokens"), clock.alias("_clock"), F.lit(None).cast(_STATE).alias("_end"), F.lit(True).alias("_again")))
    while not folded.where("_again").isEmpty():
        todo = folded.where("_again").select(*by_block, "_tokens", "_clock")
        fold = _folded(rows.join(todo, by_block), by_block, rate, burst, n_col, state=True)
        ends = fold.groupBy(*by_block).agg(F.max_by("_state", F.struct("recv_ts", "request_id")).alias("_new_end"))
        known = folded.join(ends, by_block, "left").withColumn("_end", F.coalesce("_new_end", "_end"))
        start = F.lag("_end").over(past)
        known = known.withColumns({"_start": start, "_again": start.isNotNull() & (start != F.col("_tokens"))})
        folded = cut_lineage(known.select(*by_block, F.coalesce("_start", "_tokens").alias("_tokens"), "_clock", "_end", "_again"))
    return folded.select(*by_block, "_tokens", "_clock")


class BucketState:
    """Tokens and clock of one bucket; ``None`` tokens means never used (full)."""

    __slots__ = ("tokens", "clock", "seen", "allowed")

    def __init__(self, tokens=None, clock=None, seen=0, allowed=0):
        self.tokens = tokens
        self.clock = clock
        self.seen = seen
        self.allowed = allowed

    def charge(self, ts_us: int, n: int, rate_m: int, burst: int) -> bool:
        cap = burst * SCALE
        if self.tokens is None:
            self.tokens, self.clock = cap, ts_us
        elif ts_us > self.clock:
            self.tokens = min(cap, self.tokens + rate_m * (ts_us - self.clock))
            self.clock = ts_us
        else:
            self.tokens = min(cap, self.tokens)
        self.seen += 1
        need = n * SCALE
        if need <= self.tokens:
            self.tokens -= need
            self.allowed += 1
            return True
        return False


def token_bucket(
    df: DataFrame,
    keys: list[str],
    rate: str,
    burst: str,
    active: Column | None = None,
    n_col: str = "n_events",
    allowed_col: str = "allowed",
    tokens_col: str = "tokens_after",
    partitions: int | None = None,
    store: Callable[[DataFrame], DataFrame] | None = None,
    start: DataFrame | None = None,
    state_col: str | None = None,
) -> DataFrame:
    """Adds ``allowed`` and ``tokens_after`` by folding each bucket in arrival order.

    ``keys`` name the bucket; ``rate`` and ``burst`` are columns (constant per
    bucket).  Only rows where ``active`` is true reach a bucket; the others
    pass through with NULL results and are spread over tasks by request_id,
    so rows that stopped at an earlier gate never pile up on one key.

    Rows are hash-clustered by bucket and sorted by (recv_ts, request_id)
    within each task, then folded in an Arrow batch stage that carries the
    current bucket's state across batches, so memory stays constant however
    large a bucket is.

    One task folds a whole bucket, unless ``store`` is given: it writes a table
    and reads it back, and buckets of more than ``LARGE_BUCKET`` requests are then
    folded in blocks by several tasks; see ``block_starts``.

    ``start`` holds the state in which buckets begin (keys, ``_tokens`` in 1e-9 of
    an event, ``_clock`` in microseconds); others begin full.  With ``state_col`` the
    exact tokens after each request are added under that name.
    """
    act = F.coalesce(active, F.lit(True)) if active is not None else F.lit(True)
    columns = df.columns
    if start is not None:
        df = df.join(start, keys, "left")
    elif store is not None:
        df = store(df)
        divided = in_blocks(df, keys, act)
        if not divided.where(F.col("_block").isNotNull()).isEmpty():
            df = store(divided)
            keys = [*keys, "_block"]
            df = df.join(block_starts(df, keys[:-1], rate, burst, act, n_col), keys, "left")
    out = _folded(df.withColumn("_active", act), keys, rate, burst, n_col, partitions, state_col is not None)
    names = {"_allowed": allowed_col, "_tokens_after": tokens_col} | ({"_state": state_col} if state_col else {})
    return out.select(*columns, *(F.col(c).alias(name) for c, name in names.items()))


def _folded(df: DataFrame, keys: list[str], rate: str, burst: str, n_col: str, partitions: int | None = None, state: bool = False) -> DataFrame:
    """Adds _allowed, _tokens_after and, if asked for, _state; drops the columns of the start state."""
    keep = [c for c in df.columns if c not in ("_active", "_tokens", "_clock")]
    begun = "_tokens" in df.columns
    active = F.col("_active") if "_active" in df.columns else F.lit(True)
    prepared = df.withColumn("_active", active)
    prepared = prepared.withColumns(
        {
            "_ts_us": F.unix_micros(F.col("recv_ts")),
            "_rate_m": rate_milli(rate),
            "_burst": F.col(burst).cast("long"),
            "_spread": F.when(~F.col("_active"), F.col("request_id")),
            **{f"_k{i}": F.when(F.col("_active"), F.col(k)) for i, k in enumerate(keys)},
        }
    )
    key_cols = [f"_k{i}" for i in range(len(keys))]
    # Without a fixed count, adaptive execution may merge small partitions;
    # it never splits one, so each bucket stays whole in one task.
    by_bucket = [*key_cols, "_spread"]
    shuffled = prepared.repartition(partitions, *by_bucket) if partitions else prepared.repartition(*by_bucket)
    clustered = shuffled.sortWithinPartitions(
        "_active", *key_cols, "_ts_us", "request_id"
    )
    added = [("_allowed", T.BooleanType()), ("_tokens_after", T.DoubleType()), *([("_state", T.DecimalType(38, 0))] if state else [])]
    out_schema = T.StructType([df.schema[c] for c in keep] + [T.StructField(name, kind, True) for name, kind in added])
    arrow_out = to_arrow_schema(out_schema)

    def fold_batches(batches):
        cur_key = object()
        st = BucketState()
        for b in batches:
            act_l = b.column("_active").to_pylist()
            key_lists = [b.column(k).to_pylist() for k in key_cols]
            ts = b.column("_ts_us").to_pylist()
            ns = b.column(n_col).to_pylist()
            rates = b.column("_rate_m").to_pylist()
            bursts = b.column("_burst").to_pylist()
            allowed, after = [], []
            for i, key in enumerate(zip(*key_lists)):
                if not act_l[i]:
                    allowed.append(None)
                    after.append(None)
                    continue
                if key != cur_key:
                    cur_key, st = key, BucketState()
                    if begun and b.column("_tokens")[i].is_valid:
                        st = BucketState(int(b.column("_tokens")[i].as_py()), b.column("_clock")[i].as_py())
                allowed.append(st.charge(ts[i], ns[i], rates[i], bursts[i]))
                after.append(st.tokens)
            arrays = [b.column(c) for c in keep] + [
                pa.array(allowed, type=pa.bool_()),
                pa.array([None if t is None else t / SCALE for t in after], type=pa.float64()),
            ]
            if state:
                arrays.append(pa.array([None if t is None else Decimal(t) for t in after], type=pa.decimal128(38, 0)))
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_out)

    return clustered.mapInArrow(fold_batches, out_schema)


def tenant_bucket(df: DataFrame, active: Column | None = None, **options) -> DataFrame:
    """Per (shard, tenant_id) bucket with the entry's events_per_sec and burst; ``options`` as for ``token_bucket``."""
    return token_bucket(df, ["shard", "tenant_id"], "events_per_sec", "burst", active, **options)


def global_bucket(df: DataFrame, rate: float, burst: int, active: Column | None = None, state_col: str | None = None, **options) -> DataFrame:
    """One shared bucket per shard.  ``rate`` <= 0 turns it off (all pass)."""
    if rate <= 0:
        act = F.coalesce(active, F.lit(True)) if active is not None else F.lit(True)
        none = {"tokens_after": F.lit(None).cast("double")} | ({state_col: F.lit(None).cast(_STATE)} if state_col else {})
        return df.withColumns({"allowed": F.when(act, F.lit(True)), **none})
    with_q = df.withColumns({"_g_rate": F.lit(float(rate)), "_g_burst": F.lit(int(burst)).cast("long")})
    out = token_bucket(with_q, ["shard"], "_g_rate", "_g_burst", active, state_col=state_col, **options)
    return out.drop("_g_rate", "_g_burst")

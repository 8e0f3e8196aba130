"""The admission ledger: one verdict and status per landed export request.

Plan, first failure wins:

    unsupported_signal -> oversize -> malformed -> unauthenticated -> empty
      -> tenant bucket (rate_limit) -> global bucket (global_rate_limit)
      -> overload shedding (queue_full | dropped_oldest) -> accepted

Requests are decoded where they land (count-only, in Arrow batches), before
any shuffle, so payload bytes never move: replays collapse on request_id over
narrow rows, and the registry joins by broadcast.  The stages form one chain;
every narrow row passes each stage once, so no Python fold runs twice and no
stage needs a join back.  Rows already decided are spread by request_id, so a
NULL tenant never becomes a hot key.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.operators import auth, buckets, gates, payloads, shedding
from tollgate.policy import Policy
from tollgate.sources.tables import payload_bytes

# Verdicts in gate order with the gRPC status each one answers with.
VERDICT_STATUS = {
    "unsupported_signal": "UNIMPLEMENTED",
    "oversize": "RESOURCE_EXHAUSTED",
    "malformed": "INTERNAL",
    "unauthenticated": "UNAUTHENTICATED",
    "empty": "OK",
    "rate_limit": "RESOURCE_EXHAUSTED",
    "global_rate_limit": "RESOURCE_EXHAUSTED",
    "queue_full": "RESOURCE_EXHAUSTED",
    "dropped_oldest": "OK",
    "accepted": "OK",
}
# Verdicts decided before a tenant is known; they are reported as 'unknown'.
PRE_TENANT = ("unsupported_signal", "oversize", "malformed", "unauthenticated")
# The received-events counter covers these; the rejected counter the next five.
RECEIVED = ("accepted", "dropped_oldest")
REJECT_REASONS = ("unauthenticated", "rate_limit", "global_rate_limit", "queue_full", "dropped_oldest")

FACT_COLUMNS = [
    "request_id", "recv_ts", "shard", "signal", "payload_bytes", "n_key_headers",
    "api_key_digest", "routed", "oversize",
]


# Columns carried through the buckets and shedding, for the ledger and the
# limiter and per-kind reports.
STAGE_COLUMNS = [
    "request_id", "recv_ts", "shard", "signal", "tenant_id", "tenant", "events_per_sec", "burst",
    "n_events", "n_gauge", "n_sum", "n_histogram", "n_exp_histogram", "n_summary", "verdict",
    "payload_bytes", "decode_error",
]


def request_facts(requests: DataFrame, max_bytes: int) -> DataFrame:
    """Narrow per-request facts, replays collapsed; headers and raw keys are gone.

    Columns: FACT_COLUMNS plus the event counts and ``decode_error`` of
    ``payloads.with_event_counts``.  Every routable payload is
    counted, those above the size limit too.
    """
    limit = gates.size_limit(max_bytes)
    keyed = gates.with_api_key(requests.select("request_id", "recv_ts", "shard", "signal", "headers", "payload"))
    narrow = keyed.select(
        "request_id", "recv_ts", "shard", "signal",
        payload_bytes().alias("payload_bytes"),
        "n_key_headers", "api_key_digest",
        gates.is_routed().alias("routed"),
        (payload_bytes() > F.lit(limit)).alias("oversize"),
        "payload",
    )
    counted = payloads.with_event_counts(narrow, F.col("routed"))
    return gates.collapse_replays(counted)


def authenticated_facts(facts: DataFrame, registry: DataFrame) -> DataFrame:
    """Facts with tenant entry columns (NULL when the key is missing or unknown)."""
    return auth.authenticate(facts, registry, "left")


def gate_verdict() -> Column:
    """Verdict of the stateless gates, NULL when the request goes on to the buckets."""
    return (
        F.when(~F.col("routed"), "unsupported_signal")
        .when(F.col("oversize"), "oversize")
        .when(F.col("decode_error").isNotNull(), "malformed")
        .when(F.col("tenant_id").isNull(), "unauthenticated")
        .when(F.col("n_events") == 0, "empty")
    )


@dataclass
class Stages:
    """The lazy DataFrames of one admission run, for the ledger and its reports.

    Each stage carries every request; ``verdict`` is NULL while a request is
    still in the running.  The per-stage decision columns are ``t_allowed``,
    ``t_tokens`` (tenant bucket), ``g_allowed``, ``g_tokens`` (global bucket)
    and ``window_start``, ``kept`` (shedding), NULL where a row did not take part.
    """

    facts: DataFrame
    tenant: DataFrame
    global_: DataFrame
    shed: DataFrame
    ledger: DataFrame


def _status() -> Column:
    pairs = [x for k, s in VERDICT_STATUS.items() for x in (F.lit(k), F.lit(s))]
    return F.create_map(*pairs)[F.col("verdict")]


def finish_ledger(df: DataFrame) -> DataFrame:
    """Final ledger columns: status from verdict; pre-tenant verdicts are 'unknown'."""
    pre = F.col("verdict").isin(*PRE_TENANT)
    return df.select(
        "request_id", "recv_ts", "shard", "signal",
        F.when(pre, F.lit(None).cast("int")).otherwise(F.col("tenant_id")).alias("tenant_id"),
        F.when(pre, F.lit("unknown")).otherwise(F.col("tenant")).alias("tenant"),
        F.col("n_events").cast("long").alias("n_events"),
        "verdict",
        _status().alias("status"),
    )


def limiter_state(decided: DataFrame, *per: str) -> tuple[DataFrame, DataFrame]:
    """Exact tokens and clock that rows with ``t_state`` and ``g_state`` leave in each tenant and global bucket."""
    order = F.struct("recv_ts", "request_id")

    def last(state: str, *keys: str) -> DataFrame:
        return decided.where(F.col(state).isNotNull()).groupBy(*keys, *per).agg(
            F.max_by(state, order).alias("_tokens"), F.unix_micros(F.max("recv_ts")).alias("_clock")
        )

    return last("t_state", "shard", "tenant_id"), last("g_state", "shard")


def admission_stages(facts: DataFrame, policy: Policy, store: Callable[[DataFrame], DataFrame] | None = None,
                     start: tuple[DataFrame, DataFrame] | None = None) -> Stages:
    """Run the gates, buckets and shedding over authenticated facts.

    With ``store``, which writes a table and reads it back, large buckets are
    spread over several tasks; see ``buckets.token_bucket``.  The tenant and global
    buckets go on from the state in ``start``, as ``limiter_state`` returns it.
    """
    gated = facts.withColumn("verdict", gate_verdict())
    return limited(gated, policy, store, start)


def limited(gated: DataFrame, policy: Policy, store: Callable[[DataFrame], DataFrame] | None = None,
            start: tuple[DataFrame, DataFrame] | None = None) -> Stages:
    """Buckets and shedding over requests with the verdict of the gates; see ``admission_stages``."""
    running = F.col("verdict").isNull()
    tenant_start, global_start = start or (None, None)
    # Only these columns cross the three shuffles of the buckets and the
    # shedding; the folds are opaque to column pruning, so narrow them here.
    decided = gated.select(*STAGE_COLUMNS)

    tenant = buckets.tenant_bucket(decided, active=running, store=store, start=tenant_start, state_col="t_state").withColumnsRenamed(
        {"allowed": "t_allowed", "tokens_after": "t_tokens"}
    )
    tenant = tenant.withColumn("verdict", F.when(running & ~F.col("t_allowed"), "rate_limit").otherwise(F.col("verdict")))

    glob = buckets.global_bucket(tenant, policy.global_rate, policy.global_burst, active=running, store=store,
                                 start=global_start, state_col="g_state")
    glob = glob.withColumnsRenamed({"allowed": "g_allowed", "tokens_after": "g_tokens"})
    glob = glob.withColumn(
        "verdict", F.when(running & ~F.col("g_allowed"), "global_rate_limit").otherwise(F.col("verdict"))
    )

    shed = shedding.shed(glob, policy.capacity, policy.window_us, policy.overload, active=running)
    lost = "dropped_oldest" if policy.overload == "drop_oldest" else "queue_full"
    shed = shed.withColumn(
        "verdict",
        F.when(running, F.when(F.col("kept"), "accepted").otherwise(lost)).otherwise(F.col("verdict")),
    )
    return Stages(gated, tenant, glob, shed, finish_ledger(shed))


def admission_ledger(requests: DataFrame, tenants: DataFrame, policy: Policy,
                     store: Callable[[DataFrame], DataFrame] | None = None) -> Stages:
    """Landed requests and tenant entries -> admission stages and ledger."""
    registry = auth.build_key_registry(tenants)
    facts = authenticated_facts(request_facts(requests, policy.size_limit), registry)
    return admission_stages(facts, policy, store)

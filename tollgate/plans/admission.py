"""Admission jobs: the ledger, its stages, and the limiter reports."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators import accounting, auth, buckets, limits, validation, whatif
from tollgate.plans import common
from tollgate.plans.ledger import admission_stages, authenticated_facts, finish_ledger, gate_verdict, request_facts
from tollgate.policy import LANDING_POLICY, Policy
from tollgate.schemas import LEDGER
from tollgate.session import run_dir
from tollgate.sources import tables


def ingest_batch_ledger(spark: SparkSession, tables_dir: str, policy: Policy = LANDING_POLICY,
                        output_dir: str | None = None) -> DataFrame:
    """Whole batch admission: validate the config, write the ledger and the
    quarantine of malformed requests, and return the ledger as written.

    Output goes to ``output_dir``, which must not exist yet, or to a new run
    folder under the shared work folder; nothing earlier is replaced.
    """
    # Requests are written down before each bucket, so that large buckets can be divided.
    st = common.stages(spark, tables_dir, policy, store=lambda df: common.written(df, "ingest_batch_ledger/steps"))
    out = output_dir or run_dir(spark, "ingest_batch_ledger")
    # The decoding and the folds run once: every request's narrow decision
    # row is written first (it also serves as the audit trail of the bucket
    # and shedding decisions), and both outputs are read from that table.
    st.shed.write.parquet(f"{out}/decisions")
    decided = spark.read.parquet(f"{out}/decisions")
    finish_ledger(decided).write.parquet(f"{out}/ledger")
    quarantine = decided.where(F.col("verdict") == "malformed").select(
        "request_id", "recv_ts", "shard", "signal", "payload_bytes", F.col("decode_error").alias("error")
    )
    quarantine.write.parquet(f"{out}/quarantine")
    return spark.read.schema(LEDGER).parquet(f"{out}/ledger")


def ledger_drop_oldest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger with drop_oldest overload shedding."""
    policy = replace(LANDING_POLICY, overload="drop_oldest")
    return common.ledger(spark, tables_dir, policy)


def verdict_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounting.verdict_counts(common.ledger(spark, tables_dir))


def flag_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authenticated, decodable requests within limits, with empty = no events."""
    f = common.facts(spark, tables_dir)
    ok = f.where(
        F.col("routed") & ~F.col("oversize") & F.col("decode_error").isNull() & F.col("tenant_id").isNotNull()
    )
    return ok.select("request_id", "tenant", "n_events", (F.col("n_events") == 0).alias("empty"))


def tenant_rate_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = common.stages(spark, tables_dir)
    return common.reaching_tenant_bucket(st).select(
        "request_id", "shard", "tenant_id", "n_events",
        F.col("t_allowed").alias("allowed"), F.col("t_tokens").alias("tokens_after"),
    )


def global_rate_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = common.stages(spark, tables_dir)
    return st.global_.where(F.col("g_allowed").isNotNull()).select(
        "request_id", "shard", "n_events",
        F.col("g_allowed").alias("allowed"), F.col("g_tokens").alias("tokens_after"),
    )


def shed_reject_new(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = common.stages(spark, tables_dir)
    return st.shed.where(F.col("kept").isNotNull()).select("request_id", "shard", "window_start", "kept")


def shed_drop_oldest(spark: SparkSession, tables_dir: str) -> DataFrame:
    policy = replace(LANDING_POLICY, overload="drop_oldest")
    st = common.stages(spark, tables_dir, policy)
    return st.shed.where(F.col("kept").isNotNull()).select(
        "request_id", "shard", "window_start", "tenant", "kept"
    )


def bucket_state_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens after the last request of every tenant and global bucket."""
    decided = common.written(common.stages(spark, tables_dir).global_, "bucket_state_snapshot")
    order = F.struct("recv_ts", "request_id")
    tenant = decided.where(F.col("t_allowed").isNotNull()).groupBy("shard", "tenant_id").agg(
        F.max_by("recv_ts", order).alias("last_ts"),
        F.max_by("t_tokens", order).alias("tokens"),
        F.count(F.lit(1)).alias("n_seen"),
        F.count(F.when(F.col("t_allowed"), 1)).alias("n_allowed"),
    ).select(F.lit("tenant").alias("scope"), "*")
    glob = decided.where(F.col("g_allowed").isNotNull() & F.col("g_tokens").isNotNull()).groupBy("shard").agg(
        F.max_by("recv_ts", order).alias("last_ts"),
        F.max_by("g_tokens", order).alias("tokens"),
        F.count(F.lit(1)).alias("n_seen"),
        F.count(F.when(F.col("g_allowed"), 1)).alias("n_allowed"),
    ).select(F.lit("global").alias("scope"), "shard", F.lit(None).cast("int").alias("tenant_id"),
             "last_ts", "tokens", "n_seen", "n_allowed")
    return tenant.select("scope", "shard", "tenant_id", "last_ts", "tokens", "n_seen", "n_allowed").unionByName(glob)


def requests_over_burst(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that can never pass: more events than their entry's burst."""
    st = common.stages(spark, tables_dir)
    return common.reaching_tenant_bucket(st).where(F.col("n_events") > F.col("burst")).select(
        "request_id", "tenant_id", "tenant", "n_events", "burst"
    )


def replica_quota_excess(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events each tenant entry gets through only because every replica keeps its own bucket.

    The requests that reached the replicas' buckets are judged again by one
    bucket per entry.  ``excess`` can be negative: refusing one large request
    leaves tokens for others.
    """
    rows = common.reaching_tenant_bucket(common.stages(spark, tables_dir)).select(
        "request_id", "recv_ts", "shard", "tenant_id", "tenant", "events_per_sec", "burst", "n_events", "t_allowed"
    )
    shared = buckets.token_bucket(rows, ["tenant_id"], "events_per_sec", "burst", store=common.bucket_store(spark, tables_dir))

    def events(admitted: Column) -> Column:
        return F.coalesce(F.sum(F.when(admitted, F.col("n_events"))), F.lit(0)).cast("long")

    return shared.groupBy("tenant_id", "tenant").agg(
        F.count_distinct("shard").cast("int").alias("replicas"),
        events(F.lit(True)).alias("events"),
        events(F.col("t_allowed")).alias("events_now"),
        events(F.col("allowed")).alias("events_shared"),
    ).withColumn("excess", F.col("events_now") - F.col("events_shared"))


def tenant_throttle_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximal runs of consecutive rate-limited requests per tenant bucket."""
    rows = common.reaching_tenant_bucket(common.stages(spark, tables_dir))
    return limits.throttle_episodes(rows)


def tenant_quota_headroom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tenant bucket and minute, the fewest tokens left and the share of burst in use."""
    rows = common.reaching_tenant_bucket(common.stages(spark, tables_dir))
    return limits.quota_headroom(rows)


def min_burst_no_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = common.reaching_tenant_bucket(common.stages(spark, tables_dir))
    return limits.min_burst(rows)


def min_rate_no_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = common.reaching_tenant_bucket(common.stages(spark, tables_dir))
    return limits.min_rate(rows)


def first_valid_draft(drafts: DataFrame) -> int:
    """The lowest draft_id whose config passes every rule."""
    bad = validation.validate_drafts(drafts).select("draft_id").distinct()
    row = drafts.select("draft_id").distinct().join(bad, "draft_id", "left_anti").agg(F.min("draft_id")).first()
    if row is None or row[0] is None:
        raise common.ConfigError("no proposed draft passes the config rules")
    return int(row[0])


def draft_quota_impact(spark: SparkSession, tables_dir: str, draft_id: int | None = None) -> DataFrame:
    """What-if: verdict counts per tenant under a proposed draft vs. the current config.

    Without ``draft_id`` the lowest valid draft is used.  The draft is
    validated first and the job fails on any violation.
    """
    common.prepare(spark)
    drafts = tables.read_drafts(spark, tables_dir)
    if draft_id is None:
        draft_id = first_valid_draft(drafts)
    entries = drafts.where(F.col("draft_id") == F.lit(draft_id))
    if entries.isEmpty():
        raise common.ConfigError(f"there is no draft {draft_id}")
    common.require_valid(validation.validate_drafts(entries), f"draft {draft_id}")
    as_tenants = entries.select(
        F.col("entry_no").alias("tenant_id"), "tenant", "api_key", "api_key2", "events_per_sec", "burst"
    )
    current = tables.read_tenants(spark, tables_dir)
    common.require_valid(validation.validate_tenants(current), "tenant config")
    # What a request holds does not depend on the config, so payloads are decoded once for both.
    facts = common.written(
        request_facts(tables.read_requests(spark, tables_dir), LANDING_POLICY.size_limit), "draft_quota_impact"
    )

    def judged(tenants: DataFrame) -> DataFrame:
        known = authenticated_facts(facts, auth.build_key_registry(tenants))
        return admission_stages(known, LANDING_POLICY).ledger

    def per(led: DataFrame, name: str) -> DataFrame:
        return led.groupBy("tenant", "verdict").agg(F.count(F.lit(1)).alias(name))

    out = per(judged(current), "requests_now").join(per(judged(as_tenants), "requests_draft"), ["tenant", "verdict"], "full")
    return out.select(
        "tenant", "verdict",
        F.coalesce("requests_now", F.lit(0)).cast("long").alias("requests_now"),
        F.coalesce("requests_draft", F.lit(0)).cast("long").alias("requests_draft"),
    )



def admission_with_retries(spark: SparkSession, tables_dir: str, policy: Policy = LANDING_POLICY,
                           first_delay_s: float = 1.0, retries: int = 4) -> DataFrame:
    """Each request's outcome when senders retry refusals with doubling delays: what is only late, and what is lost."""
    common.require_valid(validation.validate_tenants(tables.read_tenants(spark, tables_dir)), "tenant config")
    facts = common.facts(spark, tables_dir, policy)
    return whatif.with_retries(facts.where(gate_verdict().isNull()), policy, first_delay_s, retries)


def noisy_neighbour_impact(spark: SparkSession, tables_dir: str, policy: Policy = LANDING_POLICY) -> DataFrame:
    """For each tenant, the requests and events of others that are accepted only without it, or only with it."""
    return whatif.neighbour_impact(common.reaching_tenant_bucket(common.stages(spark, tables_dir, policy)), policy)

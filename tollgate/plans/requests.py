"""Jobs over landed requests and tenant entries: scan, gates, keys, validation.

Where a DuckDB query can state the result exactly, it sits beside the job as
a constant named for what it computes; the tables are views named after the
landed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.operators import auth, gates, validation
from tollgate.plans import common
from tollgate.policy import LANDING_POLICY
from tollgate.sources import tables


def scan_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed requests read with the fixed schema, one row per request_id."""
    common.prepare(spark)
    return gates.scan_summary(tables.read_requests(spark, tables_dir))


SCAN_REQUESTS_SQL = """
SELECT request_id, any_value(recv_ts) AS recv_ts, any_value(shard) AS shard,
       any_value(signal) AS signal,
       CAST(any_value(coalesce(octet_length(payload), 0)) AS INTEGER) AS payload_bytes,
       CAST(any_value(len(headers)) AS INTEGER) AS n_headers,
       CAST(count(*) AS INTEGER) AS copies
FROM export_requests GROUP BY request_id
"""


def _collapsed(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    common.prepare(spark)
    return gates.collapse_replays(tables.read_requests(spark, tables_dir), list(cols))


def route_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request labelled routable (metrics, logs) or unsupported_signal."""
    return gates.route_signals(_collapsed(spark, tables_dir, "request_id", "signal"))


ROUTE_SIGNALS_SQL = """
SELECT request_id, signal,
       coalesce(signal IN ('metrics', 'logs'), false) AS routed,
       CASE WHEN coalesce(signal IN ('metrics', 'logs'), false) THEN NULL
            ELSE 'unsupported_signal' END AS verdict
FROM (SELECT DISTINCT request_id, signal FROM export_requests)
"""


def flag_oversize(spark: SparkSession, tables_dir: str, max_bytes: int = LANDING_POLICY.max_bytes) -> DataFrame:
    """Requests whose payload is strictly larger than ``max_bytes``."""
    common.prepare(spark)
    sizes = tables.read_requests(spark, tables_dir).select("request_id", tables.payload_bytes().alias("payload_bytes"))
    return gates.flag_oversize(sizes.distinct(), max_bytes)


FLAG_OVERSIZE_SQL = """
SELECT request_id, CAST(coalesce(octet_length(payload), 0) AS INTEGER) AS payload_bytes,
       coalesce(octet_length(payload), 0) > 65536 AS oversize
FROM (SELECT request_id, any_value(payload) AS payload FROM export_requests GROUP BY request_id)
"""


def extract_api_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First x-api-key header per request, with its digest and header count."""
    common.prepare(spark)
    return gates.extract_api_key(tables.read_requests(spark, tables_dir))


# DuckDB: header names folded to ASCII lower case; keys hashed as raw bytes.
_KEYS_CTE = """
keyed AS (
  SELECT request_id, any_value(shard) AS shard, any_value(recv_ts) AS recv_ts,
         any_value(list_filter(headers, lambda h: lower(h.key) = 'x-api-key')) AS kh
  FROM export_requests GROUP BY request_id
), keys AS (
  SELECT request_id, shard, recv_ts, len(kh) AS n_key_headers,
         CASE WHEN len(kh) > 0 THEN kh[1].value END AS key_bytes
  FROM keyed
)"""

EXTRACT_API_KEY_SQL = f"""
WITH {_KEYS_CTE}
SELECT request_id, decode(key_bytes) AS api_key,
       CASE WHEN key_bytes IS NOT NULL THEN sha256(key_bytes) END AS api_key_digest,
       CAST(n_key_headers AS INTEGER) AS n_key_headers
FROM keys
"""


def build_key_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key digest -> tenant entry and quota; second keys share the entry."""
    common.prepare(spark)
    return auth.build_key_registry(tables.read_tenants(spark, tables_dir))


_REGISTRY_CTE = """
registry AS (
  SELECT sha256(api_key) AS key_digest, 1 AS key_slot, tenant_id, tenant, events_per_sec, burst
  FROM tenant_configs WHERE api_key IS NOT NULL AND api_key <> ''
  UNION ALL
  SELECT sha256(api_key2), 2, tenant_id, tenant, events_per_sec, burst
  FROM tenant_configs WHERE api_key2 IS NOT NULL AND api_key2 <> ''
)"""

BUILD_KEY_REGISTRY_SQL = f"""
WITH {_REGISTRY_CTE}
SELECT key_digest, CAST(key_slot AS INTEGER) AS key_slot, tenant_id, tenant, events_per_sec, burst
FROM registry
"""


def _keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    common.prepare(spark)
    req = tables.read_requests(spark, tables_dir).select("request_id", "recv_ts", "shard", "headers")
    return gates.collapse_replays(gates.with_api_key(req).drop("headers"))


def authenticate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose first key is registered, with tenant entry and quota."""
    registry = auth.build_key_registry(tables.read_tenants(spark, tables_dir))
    joined = auth.authenticate(_keyed(spark, tables_dir), registry, "inner")
    return joined.select("request_id", "tenant_id", "tenant", "key_slot", "events_per_sec", "burst")


AUTHENTICATE_SQL = f"""
WITH {_KEYS_CTE}, {_REGISTRY_CTE}
SELECT k.request_id, r.tenant_id, r.tenant, CAST(r.key_slot AS INTEGER) AS key_slot,
       r.events_per_sec, r.burst
FROM keys k JOIN registry r ON sha256(k.key_bytes) = r.key_digest
"""


def unauthenticated_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests with a missing or unknown key, told apart."""
    registry = auth.build_key_registry(tables.read_tenants(spark, tables_dir))
    bad = auth.unauthenticated(_keyed(spark, tables_dir), registry)
    return bad.select("request_id", "shard", "reason", "tenant")


UNAUTHENTICATED_REQUESTS_SQL = f"""
WITH {_KEYS_CTE}, {_REGISTRY_CTE}
SELECT request_id, shard,
       CASE WHEN n_key_headers = 0 THEN 'missing' ELSE 'invalid' END AS reason,
       'unknown' AS tenant
FROM keys k
WHERE k.key_bytes IS NULL OR sha256(k.key_bytes) NOT IN (SELECT key_digest FROM registry)
"""


def key_rotation_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per tenant entry and key slot, to see when an old key is unused."""
    registry = auth.build_key_registry(tables.read_tenants(spark, tables_dir))
    joined = auth.authenticate(_keyed(spark, tables_dir), registry, "inner")
    return joined.groupBy("tenant_id", "key_slot").agg(
        F.first("tenant").alias("tenant"),
        F.count(F.lit(1)).alias("requests"),
        F.max("recv_ts").alias("last_seen"),
    ).select("tenant_id", "tenant", "key_slot", "requests", "last_seen")


KEY_ROTATION_USAGE_SQL = f"""
WITH {_KEYS_CTE}, {_REGISTRY_CTE}
SELECT r.tenant_id, any_value(r.tenant) AS tenant, CAST(r.key_slot AS INTEGER) AS key_slot,
       count(*) AS requests, max(k.recv_ts) AS last_seen
FROM keys k JOIN registry r ON sha256(k.key_bytes) = r.key_digest
GROUP BY r.tenant_id, r.key_slot
"""

TOP_INVALID_KEYS = 20


def top_invalid_key_digests(spark: SparkSession, tables_dir: str, top: int = TOP_INVALID_KEYS) -> DataFrame:
    """The most frequent invalid keys, by digest only (a top-k report)."""
    registry = auth.build_key_registry(tables.read_tenants(spark, tables_dir))
    bad = auth.unauthenticated(_keyed(spark, tables_dir), registry).where(F.col("reason") == "invalid")
    per = bad.groupBy("api_key_digest").agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("shard").cast("int").alias("shards"),
        F.min("recv_ts").alias("first_seen"),
        F.max("recv_ts").alias("last_seen"),
    )
    ranked = per.orderBy(F.col("requests").desc(), F.col("api_key_digest")).limit(top)
    w = Window.orderBy(F.col("requests").desc(), F.col("api_key_digest"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "api_key_digest", "requests",
                         "shards", "first_seen", "last_seen")


TOP_INVALID_KEY_DIGESTS_SQL = f"""
WITH {_KEYS_CTE}, {_REGISTRY_CTE},
bad AS (
  SELECT sha256(key_bytes) AS api_key_digest, shard, recv_ts FROM keys
  WHERE key_bytes IS NOT NULL AND sha256(key_bytes) NOT IN (SELECT key_digest FROM registry)
), per AS (
  SELECT api_key_digest, count(*) AS requests, CAST(count(DISTINCT shard) AS INTEGER) AS shards,
         min(recv_ts) AS first_seen, max(recv_ts) AS last_seen
  FROM bad GROUP BY api_key_digest
)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, api_key_digest) AS INTEGER) AS rank, *
FROM per QUALIFY rank <= 20
"""


def replayed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request ids that landed more than once, and whether the copies are identical."""
    common.prepare(spark)
    req = tables.read_requests(spark, tables_dir)
    # Identity of a copy: two independent hashes over every column, bytes exact.
    cols = ("recv_ts", "shard", "signal", "headers", "payload")
    fingerprint = F.struct(F.xxhash64(*cols).alias("x"), F.hash(*cols).alias("m"))
    per = req.select("request_id", fingerprint.alias("fp")).groupBy("request_id").agg(
        F.count(F.lit(1)).cast("int").alias("copies"),
        (F.min("fp") == F.max("fp")).alias("identical"),
    )
    return per.where(F.col("copies") > 1)


REPLAYED_REQUESTS_SQL = """
SELECT request_id, CAST(count(*) AS INTEGER) AS copies,
       count(DISTINCT (recv_ts, shard, signal, headers, payload)) = 1 AS identical
FROM export_requests GROUP BY request_id HAVING count(*) > 1
"""


LANDING_BLOCK_IDS = 1_000_000  # request ids per block of the two-level running maximum


def late_requests(spark: SparkSession, tables_dir: str, block_ids: int = LANDING_BLOCK_IDS) -> DataFrame:
    """Requests that landed after a later-arriving request of the same replica.

    The latest arrival among earlier-landed requests is a running maximum in
    landing order, taken in two levels so no task holds a replica's whole
    history: within (shard, block of request ids), and over the small table
    of per-block maxima of the shard's earlier blocks.
    """
    common.prepare(spark)
    req = _collapsed(spark, tables_dir, "request_id", "shard", "recv_ts").withColumn(
        "_blk", F.floor(F.col("request_id") / F.lit(block_ids)).cast("long")
    )
    within = Window.partitionBy("shard", "_blk").orderBy("request_id").rowsBetween(Window.unboundedPreceding, -1)
    local = req.withColumn("_local", F.max("recv_ts").over(within))
    earlier = Window.partitionBy("shard").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        req.groupBy("shard", "_blk").agg(F.max("recv_ts").alias("_blk_max"))
        .withColumn("_earlier", F.max("_blk_max").over(earlier))
        .drop("_blk_max")
    )
    seen = local.join(blocks, ["shard", "_blk"]).withColumn("_max_before", F.greatest("_local", "_earlier"))
    late = seen.where(F.col("recv_ts") < F.col("_max_before"))
    return late.select(
        "request_id", "shard", "recv_ts",
        (F.unix_micros("_max_before") - F.unix_micros("recv_ts")).alias("lateness_us"),
    )


LATE_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT request_id, shard, recv_ts FROM export_requests),
m AS (
  SELECT *, max(recv_ts) OVER (PARTITION BY shard ORDER BY request_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
  FROM r
)
SELECT request_id, shard, recv_ts, epoch_us(mx) - epoch_us(recv_ts) AS lateness_us
FROM m WHERE recv_ts < mx
"""


def payload_size_stats(spark: SparkSession, tables_dir: str, limit_bytes: int = LANDING_POLICY.max_bytes) -> DataFrame:
    """Payload size totals per tenant and signal over authenticated requests."""
    registry = auth.build_key_registry(tables.read_tenants(spark, tables_dir))
    common.prepare(spark)
    req = tables.read_requests(spark, tables_dir).select(
        "request_id", "signal", "headers", tables.payload_bytes().alias("payload_bytes")
    )
    keyed = gates.collapse_replays(gates.with_api_key(req).drop("headers"))
    joined = auth.authenticate(keyed, registry, "inner")
    return joined.groupBy("tenant", "signal").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.sum("payload_bytes").cast("long").alias("total_bytes"),
        F.max("payload_bytes").cast("long").alias("max_bytes"),
        F.count(F.when(F.col("payload_bytes") > limit_bytes, 1)).alias("n_over_limit"),
    )


PAYLOAD_SIZE_STATS_SQL = f"""
WITH {_KEYS_CTE}, {_REGISTRY_CTE},
sizes AS (SELECT request_id, any_value(signal) AS signal,
                 any_value(coalesce(octet_length(payload), 0)) AS b
          FROM export_requests GROUP BY request_id)
SELECT r.tenant, s.signal, count(*) AS n_requests, CAST(sum(s.b) AS BIGINT) AS total_bytes,
       CAST(max(s.b) AS BIGINT) AS max_bytes, count(*) FILTER (WHERE s.b > 65536) AS n_over_limit
FROM keys k JOIN registry r ON sha256(k.key_bytes) = r.key_digest JOIN sizes s USING (request_id)
GROUP BY r.tenant, s.signal
"""

QUANTILE_ACCURACY = 10_000  # percentile_approx rank error at most n / 10,000


def approx_payload_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50/p95/p99 payload size per tenant (sketch, exact count)."""
    registry = auth.build_key_registry(tables.read_tenants(spark, tables_dir))
    common.prepare(spark)
    req = tables.read_requests(spark, tables_dir).select(
        "request_id", "headers", tables.payload_bytes().alias("payload_bytes")
    )
    keyed = gates.collapse_replays(gates.with_api_key(req).drop("headers"))
    joined = auth.authenticate(keyed, registry, "inner")
    q = F.percentile_approx("payload_bytes", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    out = joined.groupBy("tenant").agg(F.count(F.lit(1)).alias("n_requests"), q.alias("q"))
    return out.select(
        "tenant", "n_requests",
        F.col("q")[0].cast("long").alias("p50_bytes"),
        F.col("q")[1].cast("long").alias("p95_bytes"),
        F.col("q")[2].cast("long").alias("p99_bytes"),
    )


def validate_tenant_config(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule violation of the running tenant config."""
    common.prepare(spark)
    return validation.validate_tenants(tables.read_tenants(spark, tables_dir))


_RULES_SQL = """
WITH e AS (SELECT * FROM {table}),
k AS (
  SELECT {group_cols} {id} AS entry, api_key AS key FROM e WHERE api_key IS NOT NULL AND api_key <> ''
  UNION ALL
  SELECT {group_cols} {id}, api_key2 FROM e WHERE api_key2 IS NOT NULL AND api_key2 <> ''
), first_owner AS (SELECT {group_cols} key, min(entry) AS first FROM k GROUP BY {group_cols} key),
v AS (
  SELECT {egroup} e.{id} AS {id}, e.tenant, unnest([
    CASE WHEN e.tenant IS NULL OR e.tenant = '' OR e.api_key IS NULL OR e.api_key = ''
         THEN 'missing_name_or_key' END,
    CASE WHEN e.api_key <> '' AND f1.first < e.{id} THEN 'duplicate_api_key' END,
    CASE WHEN e.api_key2 <> '' AND e.api_key2 = e.api_key THEN 'same_keys' END,
    CASE WHEN e.api_key2 <> '' AND f2.first < e.{id} THEN 'duplicate_api_key2' END,
    CASE WHEN e.events_per_sec IS NULL OR e.events_per_sec <= 0 THEN 'bad_rate' END,
    CASE WHEN e.burst IS NULL OR e.burst <= 0 THEN 'bad_burst' END]) AS rule
  FROM e
  LEFT JOIN first_owner f1 ON f1.key = e.api_key {join1}
  LEFT JOIN first_owner f2 ON f2.key = e.api_key2 {join2}
)
SELECT * FROM v WHERE rule IS NOT NULL
"""

VALIDATE_TENANT_CONFIG_SQL = _RULES_SQL.format(
    table="tenant_configs", group_cols="", egroup="", id="tenant_id", join1="", join2=""
) + """
UNION ALL
SELECT NULL::INTEGER, NULL::VARCHAR, 'no_tenants' FROM (SELECT count(*) AS n FROM tenant_configs) WHERE n = 0
"""


def validate_tenant_drafts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule violation of every proposed draft."""
    common.prepare(spark)
    return validation.validate_drafts(tables.read_drafts(spark, tables_dir)).select(
        "draft_id", "entry_no", "tenant", "rule"
    )


VALIDATE_TENANT_DRAFTS_SQL = _RULES_SQL.format(
    table="tenant_drafts", group_cols="draft_id,", egroup="e.draft_id,", id="entry_no",
    join1="AND f1.draft_id = e.draft_id", join2="AND f2.draft_id = e.draft_id",
)

"""Tenant key registry and request authentication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest registry that is broadcast to every task; beyond it a shuffle join.
MAX_BROADCAST_KEYS = 2_000_000


def build_key_registry(tenants: DataFrame) -> DataFrame:
    """One row per API key digest; a second key shares its entry's bucket.

    NULL and empty keys are dropped, and raw keys never leave this step.
    """
    keys = tenants.select(
        "tenant_id",
        "tenant",
        "events_per_sec",
        "burst",
        F.posexplode(F.array("api_key", "api_key2")).alias("slot0", "key"),
    )
    return keys.where(F.col("key").isNotNull() & (F.col("key") != "")).select(
        F.sha2(F.col("key"), 256).alias("key_digest"),
        (F.col("slot0") + 1).cast("int").alias("key_slot"),
        F.col("tenant_id").cast("int").alias("tenant_id"),
        "tenant",
        F.col("events_per_sec").cast("double").alias("events_per_sec"),
        F.col("burst").cast("long").alias("burst"),
    )


def bounded_broadcast(small: DataFrame, max_rows: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Broadcast hint only after the row count is checked against a bound."""
    if small.count() <= max_rows:
        return F.broadcast(small)
    return small


def authenticate(requests: DataFrame, registry: DataFrame, how: str = "left") -> DataFrame:
    """Attach tenant entry and quota by key digest (``api_key_digest``).

    An empty key has the digest of zero bytes, which no registry row has,
    so it never matches.  ``how="inner"`` keeps only authenticated rows.
    """
    reg = bounded_broadcast(registry).withColumnRenamed("key_digest", "api_key_digest")
    return requests.join(reg, "api_key_digest", how)


def unauthenticated(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Requests whose key is missing or unknown, with reason missing/invalid."""
    reg = bounded_broadcast(registry.select(F.col("key_digest").alias("api_key_digest")))
    bad = requests.join(reg, "api_key_digest", "left_anti")
    return bad.withColumns(
        {
            "reason": F.when(F.col("n_key_headers") == 0, "missing").otherwise("invalid"),
            "tenant": F.lit("unknown"),
        }
    )

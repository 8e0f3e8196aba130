"""Request gates: replay collapse, signal routing, size limit, API key.

Gates label rows instead of dropping them, so the ledger can give every
request exactly one verdict.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.policy import DEFAULT_MAX_BYTES
from tollgate.sources.tables import payload_bytes

ROUTED_SIGNALS = ("metrics", "logs")
API_KEY_HEADER = "x-api-key"


def collapse_replays(requests: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per request_id.  Replays are exact copies, so any copy serves.

    A narrow input keeps the shuffle small; map-side partial aggregation
    collapses a heavily replayed id before it crosses the network.
    """
    if keep is not None:
        requests = requests.select(*keep)
    return requests.dropDuplicates(["request_id"])


def scan_summary(requests: DataFrame) -> DataFrame:
    """Requests with replays collapsed, plus payload size, header count and copies."""
    narrow = requests.select(
        "request_id",
        "recv_ts",
        "shard",
        "signal",
        payload_bytes().alias("payload_bytes"),
        F.size("headers").cast("int").alias("n_headers"),
    )
    return narrow.groupBy("request_id").agg(
        F.first("recv_ts").alias("recv_ts"),
        F.first("shard").alias("shard"),
        F.first("signal", ignorenulls=True).alias("signal"),
        F.first("payload_bytes").alias("payload_bytes"),
        F.first("n_headers").alias("n_headers"),
        F.count(F.lit(1)).cast("int").alias("copies"),
    )


def is_routed(signal: str = "signal") -> Column:
    """True exactly for 'metrics' and 'logs' (case-sensitive); NULL is false."""
    return F.coalesce(F.col(signal).isin(*ROUTED_SIGNALS), F.lit(False))


def route_signals(requests: DataFrame) -> DataFrame:
    """Label each request routable or ``unsupported_signal``."""
    return requests.select(
        "request_id",
        "signal",
        is_routed().alias("routed"),
        F.when(~is_routed(), F.lit("unsupported_signal")).alias("verdict"),
    )


def size_limit(max_bytes: int) -> int:
    return max_bytes if max_bytes > 0 else DEFAULT_MAX_BYTES


def flag_oversize(requests: DataFrame, max_bytes: int) -> DataFrame:
    """Flag payloads strictly larger than the limit (<= 0 means 4 MiB), by payload or payload_bytes."""
    size = F.col("payload_bytes") if "payload_bytes" in requests.columns else payload_bytes()
    return requests.select("request_id", size.alias("payload_bytes"), (size > F.lit(size_limit(max_bytes))).alias("oversize"))


def _ascii_lower(col: Column) -> Column:
    return F.translate(col, string.ascii_uppercase, string.ascii_lowercase)


def key_headers(headers: str = "headers") -> Column:
    """Headers named x-api-key, ignoring ASCII case, in arrival order."""
    return F.filter(F.col(headers), lambda h: _ascii_lower(h["key"]) == F.lit(API_KEY_HEADER))


def first_key_bytes(headers: str = "headers") -> Column:
    """Value bytes of the first x-api-key header, NULL when there is none."""
    return F.try_element_at(key_headers(headers), F.lit(1))["value"]


def with_api_key(requests: DataFrame, keep_raw_key: bool = False) -> DataFrame:
    """Adds api_key_digest (SHA-256 hex of the first key's bytes) and n_key_headers.

    Later key headers are ignored even when valid; values are never trimmed
    or case-folded.  The raw key is only kept on request.
    """
    out = requests.withColumn("_key", first_key_bytes()).withColumns(
        {
            "api_key_digest": F.sha2(F.col("_key"), 256),
            "n_key_headers": F.size(key_headers()).cast("int"),
        }
    )
    if keep_raw_key:
        out = out.withColumn("api_key", F.col("_key").cast("string"))
    return out.drop("_key")


def extract_api_key(requests: DataFrame) -> DataFrame:
    """First x-api-key value per request (replays collapsed), with its digest."""
    keyed = with_api_key(requests.select("request_id", "headers"), keep_raw_key=True)
    return collapse_replays(
        keyed, ["request_id", "api_key", "api_key_digest", "n_key_headers"]
    )

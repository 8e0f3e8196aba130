"""Shared steps of the jobs: ship the package, read tables, run admission."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators import auth, buckets, validation
from tollgate.plans import ledger as ledger_plan
from tollgate.policy import LANDING_POLICY, Policy
from tollgate.session import run_dir, ship_package
from tollgate.sources import tables


class ConfigError(ValueError):
    """A tenant config that breaks the gateway's rules."""


def prepare(spark: SparkSession) -> SparkSession:
    ship_package(spark)
    return spark


def require_valid(violations: DataFrame, what: str) -> None:
    """Fail when the (small) violations table has any row."""
    bad = violations.limit(21).collect()
    if bad:
        listed = ", ".join(f"{r['rule']}@{r[1]}" for r in bad[:20]) + (" and more" if len(bad) > 20 else "")
        raise ConfigError(f"{what} breaks the config rules: {listed}")


def facts(spark: SparkSession, tables_dir: str, policy: Policy = LANDING_POLICY) -> DataFrame:
    """Authenticated request facts (replays collapsed, headers dropped)."""
    prepare(spark)
    registry = auth.build_key_registry(tables.read_tenants(spark, tables_dir))
    base = ledger_plan.request_facts(tables.read_requests(spark, tables_dir), policy.size_limit)
    return ledger_plan.authenticated_facts(base, registry)


def stages(
    spark: SparkSession,
    tables_dir: str,
    policy: Policy = LANDING_POLICY,
    tenants: DataFrame | None = None,
    validate: bool = True,
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> ledger_plan.Stages:
    """Admission over the landed requests with the given (or landed) tenants."""
    prepare(spark)
    store = store or bucket_store(spark, tables_dir)
    tenants = tenants if tenants is not None else tables.read_tenants(spark, tables_dir)
    if validate:
        require_valid(validation.validate_tenants(tenants), "tenant config")
    return ledger_plan.admission_ledger(tables.read_requests(spark, tables_dir), tenants, policy, store)


def bucket_store(spark: SparkSession, tables_dir: str) -> Callable[[DataFrame], DataFrame] | None:
    """Where to write requests before their buckets are divided; None if too few landed for any large bucket."""
    if tables.read_requests(spark, tables_dir).count() <= buckets.LARGE_BUCKET:
        return None
    return lambda df: written(df, "buckets")


def ledger(spark: SparkSession, tables_dir: str, policy: Policy = LANDING_POLICY) -> DataFrame:
    return stages(spark, tables_dir, policy).ledger


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a table in a new run folder, for plans that read it more than once.

    The decoding and the bucket folds run in Python, where Spark cannot see
    that two branches share them, so without this each branch repeats them.
    """
    out = run_dir(df.sparkSession, job)
    df.write.parquet(out)
    return df.sparkSession.read.schema(df.schema).parquet(out)


def payload_rows(spark: SparkSession, tables_dir: str, wanted: Column | None = None) -> DataFrame:
    """(request_id, signal, payload) of each landed request, replays dropped.

    Replays are exact copies, so ``wanted`` filters the scan.  No payload is shuffled:
    ids alone tell which rows repeat an earlier one, and the few places where
    those landed are written down and then left out of the scan.
    """
    prepare(spark)
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("place")
    rows = tables.read_requests(spark, tables_dir).select("request_id", "signal", "payload", place)
    rows = rows if wanted is None else rows.where(wanted)
    places = rows.select("request_id", "place")
    first = places.groupBy("request_id").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    repeats = written(places.join(first, "request_id").where(F.col("place") != F.col("first")).select("place.*"), "replays")
    found = rows.select("request_id", "signal", "payload", "place.*").join(repeats, ["file", "row"], "left_anti")
    return found.select("request_id", "signal", "payload")


def reaching_tenant_bucket(st: ledger_plan.Stages) -> DataFrame:
    """Rows that reached the tenant bucket, with its decision."""
    return st.tenant.where(F.col("t_allowed").isNotNull())

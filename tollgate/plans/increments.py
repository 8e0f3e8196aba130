"""A ledger kept up to date run by run, as requests land in instalments.

A run takes in the requests that no earlier run has seen and goes on from the
limiter state that earlier runs stored at the end of every hour.  Requests that
landed late belong before others already judged, so each replica is judged
again from the hour of its earliest new request, and verdicts that change are
written once more under the new run.  What a run reads and judges depends on how
late requests are, not on the length of the history.

Each run writes a part of the ledger's folder (see ``plans.versions``) with

    facts       narrow facts of the requests it took in
    verdicts    ledger rows that are new or corrected
    limits      tokens of every bucket at the end of each hour judged
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.operators import auth, validation
from tollgate.plans import common, versions
from tollgate.plans.ledger import STAGE_COLUMNS, authenticated_facts, finish_ledger, gate_verdict, limited, limiter_state, request_facts
from tollgate.policy import Policy

#: Length of the spans at whose ends limiter state is stored.
SPAN_US = 3_600_000_000


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """One table of all finished runs; None before the first."""
    parts = versions.finished(spark, folder)
    return spark.read.parquet(*(f"{part}/{name}" for part in parts)) if parts else None


def _span(at: str = "recv_ts") -> Column:
    return F.floor(F.unix_micros(at) / F.lit(SPAN_US))


def _state_before(limits: DataFrame, since: DataFrame, keys: list[str]) -> DataFrame:
    """The newest stored state of each bucket before the span from which its replica is judged again."""
    state = limits.join(since, "shard").where(F.col("span") < F.col("since"))
    newest = F.max_by(F.struct("_tokens", "_clock"), F.struct("span", "run_no")).alias("state")
    return state.groupBy(*keys).agg(newest).select(*keys, "state.*")


def ingest_increment(landed: DataFrame, tenants: DataFrame, folder: str, policy: Policy) -> DataFrame:
    """Take newly landed requests into the ledger under ``folder`` and return the whole ledger; see ``read_ledger``.

    ``landed`` may hold requests that an earlier run took in, as replays do; they
    change nothing.  Tenant limits apply as they stand when a request is taken in.
    """
    if SPAN_US % policy.window_us:
        raise ValueError("an hour must hold a whole number of overload windows")
    spark = landed.sparkSession
    common.prepare(spark)
    common.require_valid(validation.validate_tenants(tenants), "tenant config")
    run_no, out = len(versions.finished(spark, folder)) + 1, versions.new_part(folder)
    facts, verdicts = _read(spark, folder, "facts"), _read(spark, folder, "verdicts")

    taken = authenticated_facts(request_facts(landed, policy.size_limit), auth.build_key_registry(tenants))
    taken = taken.withColumn("verdict", gate_verdict()).select(*STAGE_COLUMNS)
    if facts is not None:
        taken = taken.join(facts.select("request_id"), "request_id", "left_anti").select(*STAGE_COLUMNS)
    taken.write.parquet(f"{out}/facts")
    taken = spark.read.parquet(f"{out}/facts")
    if facts is not None and taken.isEmpty():
        return read_ledger(spark, folder)

    running = F.col("verdict").isNull()
    since = taken.where(running).groupBy("shard").agg(F.min(_span()).alias("since"))
    again, start = taken.where(running), None
    if facts is not None:
        earliest = taken.where(running).agg(F.min("recv_ts")).first()[0]
        recent = F.col("recv_ts") >= F.date_trunc("hour", F.lit(earliest))
        history = facts.where(running & recent).join(since, "shard").where(_span() >= F.col("since"))
        again = again.unionByName(history.select(*STAGE_COLUMNS))
        limits = _read(spark, folder, "limits")
        start = (_state_before(limits.where("tenant_id is not null"), since, ["shard", "tenant_id"]),
                 _state_before(limits.where("tenant_id is null"), since, ["shard"]))
    limited(again, policy, start=start).shed.write.parquet(f"{out}/judged")
    judged = spark.read.parquet(f"{out}/judged")

    tenant, global_ = limiter_state(judged.withColumn("span", _span()), "span")
    limits = tenant.unionByName(global_, allowMissingColumns=True).withColumn("run_no", F.lit(run_no))
    limits.write.parquet(f"{out}/limits")

    rows = finish_ledger(taken.where(~running).unionByName(judged.select(*STAGE_COLUMNS)))
    if verdicts is not None:
        before = _newest(verdicts.where(recent)).select("request_id", F.col("verdict").alias("before"))
        rows = rows.join(before, "request_id", "left").where(~F.col("verdict").eqNullSafe(F.col("before"))).drop("before")
    rows.withColumn("run_no", F.lit(run_no)).write.parquet(f"{out}/verdicts")
    versions.finish(spark, folder, out)
    return read_ledger(spark, folder)


def _newest(verdicts: DataFrame) -> DataFrame:
    order = Window.partitionBy("request_id").orderBy(F.desc("run_no"))
    return verdicts.withColumn("_newest", F.row_number().over(order)).where("_newest = 1").drop("_newest")


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger as it stands: its usual columns, the run that took each request in, and the verdict it gave then."""
    verdicts = _read(spark, folder, "verdicts")
    if verdicts is None:
        raise ValueError(f"no run has written a ledger to {folder}")
    runs = Window.partitionBy("request_id").orderBy("run_no").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = {"_last": F.max("run_no").over(runs), "first_verdict": F.first("verdict").over(runs), "_first": F.min("run_no").over(runs)}
    return verdicts.withColumns(first).where("run_no = _last").drop("_last", "run_no").withColumnRenamed("_first", "run_no")

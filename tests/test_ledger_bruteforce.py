"""The Spark ledger equals a plain-Python ledger on whole landed tables."""

import dataclasses

import pytest

from tests.conftest import data_dir
from tests.plain_ledger import ledger as plain_ledger
from tollgate.operators import buckets
from tollgate.plans import admission, common
from tollgate.policy import LANDING_POLICY


def spark_ledger(df):
    return {
        r["request_id"]: (r["verdict"], r["status"], r["tenant"], r["tenant_id"], r["n_events"], r["shard"])
        for r in df.collect()
    }


def expected(ref):
    return {k: (v["verdict"], v["status"], v["tenant"], v["tenant_id"], v["n_events"], v["shard"])
            for k, v in ref.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_batch_ledger_matches_plain_ledger(spark, scale):
    d = data_dir(scale)
    got = spark_ledger(common.ledger(spark, d))
    want = expected(plain_ledger(d))
    assert got.keys() == want.keys()
    diff = {k: (got[k], want[k]) for k in want if got[k] != want[k]}
    assert not diff, list(diff.items())[:10]


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_drop_oldest_ledger_matches_plain_ledger(spark, scale):
    d = data_dir(scale)
    got = spark_ledger(admission.ledger_drop_oldest(spark, d))
    want = expected(plain_ledger(d, overload="drop_oldest"))
    diff = {k: (got[k], want[k]) for k in want if got[k] != want[k]}
    assert not diff, list(diff.items())[:10]


def test_ledger_does_not_depend_on_partitioning(spark):
    d = data_dir("sf0.01")
    base = spark_ledger(common.ledger(spark, d))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        assert spark_ledger(common.ledger(spark, d)) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_ledger_with_global_limit_off(spark):
    d = data_dir("sf0.01")
    policy = dataclasses.replace(LANDING_POLICY, global_rate=0.0, global_burst=0)
    got = spark_ledger(common.ledger(spark, d, policy))
    want = expected(plain_ledger(d, g_rate=0.0))
    assert got == want


@pytest.mark.parametrize("scale,large", [("odd", buckets.LARGE_BUCKET), ("sf0.01", 40)])
def test_written_ledger_and_quarantine(spark, monkeypatch, scale, large, tmp_path):
    monkeypatch.setattr(buckets, "LARGE_BUCKET", large)
    d = data_dir(scale)
    out = str(tmp_path / "ledger-run")
    led = admission.ingest_batch_ledger(spark, d, output_dir=out)
    want = expected(plain_ledger(d))
    assert spark_ledger(led) == want
    assert led.count() == len(want)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert {r["request_id"] for r in quarantine.collect()} == {k for k, v in want.items() if v[0] == "malformed"}
    assert all(r["error"] for r in quarantine.collect())
    for name in ("ledger", "quarantine", "decisions"):
        cols = set(spark.read.parquet(f"{out}/{name}").columns)
        assert not cols & {"headers", "api_key", "api_key_digest", "payload"}, name

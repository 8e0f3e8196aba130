"""Streaming jobs: checked against the plain-Python ledger and the batch reports.

The continuous ledger takes rows in landing order, so its expected verdicts
come from the plain-Python ledger run in that order.  The restart test cuts the
landed table into files, runs the stream over the first few, stops, lands the
rest and resumes; the ledger must not change.
"""

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, rows_of
from tests.conftest import data_dir
from tests.plain_ledger import ledger as plain_ledger
from tollgate import schemas
from tollgate.operators import accounting
from tollgate.policy import LANDING_POLICY
from tollgate.sources import tables
from tollgate.streaming import admission as sa
from tollgate.streaming import jobs


def ledger_map(df):
    return {
        r["request_id"]: (r["verdict"], r["status"], r["tenant"], r["tenant_id"], r["n_events"], r["shard"])
        for r in df.collect()
    }


def expected(ref):
    return {k: (v["verdict"], v["status"], v["tenant"], v["tenant_id"], v["n_events"], v["shard"])
            for k, v in ref.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stream_ledger_matches_plain_ledger(spark, scale):
    d = data_dir(scale)
    led = jobs.ingest_stream_ledger(spark, d)
    got = ledger_map(led)
    assert led.count() == len(got), "one row per request_id"
    want = expected(plain_ledger(d, order="landing"))
    assert got.keys() == want.keys()
    diff = {k: (got[k], want[k]) for k in want if got[k] != want[k]}
    assert not diff, list(diff.items())[:10]


def test_stream_ledger_survives_stop_and_resume(spark, tmp_path):
    d = data_dir("sf0.01")
    table = pq.read_table(tables.table_path(d, "export_requests")).sort_by("request_id")
    landing = tmp_path / "landing"
    landing.mkdir()
    n = table.num_rows
    cuts = [0, n // 7, n // 3, n // 2, (4 * n) // 5, n]
    parts = [table.slice(a, b - a) for a, b in zip(cuts, cuts[1:])]
    tenants = tables.read_tenants(spark, d)
    out = str(tmp_path / "out")

    def land(i):
        pq.write_table(parts[i], str(landing / f"part-{i:03d}.parquet"))
        # Landed files keep increasing modification times, as on a real drop folder.
        os.utime(landing / f"part-{i:03d}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))

    land(0)
    land(1)
    sa.run_ingest(spark, str(landing), tenants, LANDING_POLICY, out, max_files=1, timeout_s=900)
    for i in range(2, len(parts)):
        land(i)
    sa.run_ingest(spark, str(landing), tenants, LANDING_POLICY, out, max_files=2, timeout_s=900)
    led = sa.read_output(spark, out, "ledger", schemas.LEDGER)
    got = ledger_map(led)
    assert led.count() == len(got)
    want = expected(plain_ledger(d, order="landing"))
    assert got == want
    recs = spark.read.parquet(f"{out}/records")
    accepted = {k for k, v in want.items() if v[0] == "accepted"}
    ids = [r[0] for r in recs.select("request_id").collect()]
    assert len(ids) == len(set(ids)) and set(ids) == accepted


def test_stream_state_carries_no_payload(spark):
    d = data_dir("sf0.001")
    rows = sa.read_request_stream(spark, tables.table_path(d, "export_requests"))
    decided = sa.stream_admission(rows, tables.read_tenants(spark, d), LANDING_POLICY)
    assert "payload" in rows.columns and "payload" not in decided.columns


def test_stream_records_hold_the_landed_payloads(spark, tmp_path):
    d = data_dir("sf0.001")
    landing = tmp_path / "landing [1]*"  # characters that a path pattern would read otherwise
    landing.mkdir()
    table = pq.read_table(tables.table_path(d, "export_requests"))
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), str(landing / "a b.parquet"))
    pq.write_table(table.slice(half), str(landing / "c%20d.parquet"))
    below = spark.read.schema(schemas.REQUESTS).option("recursiveFileLookup", True).parquet(str(tmp_path))
    places = below.select(F.col("_metadata.file_path").alias("landed_file"), F.col("_metadata.row_index").alias("landed_row"))
    got = sorted(bytes(r.payload or b"") for r in sa.with_payloads(places.where("landed_row = 3")).collect())
    assert got == sorted((table["payload"][i].as_py() or b"") for i in (3, half + 3))

    landed = {r["request_id"]: r["payload"] or b"" for r in table.to_pylist()}
    recs = jobs.stream_publish_records(spark, d).collect()
    assert recs and all(bytes(r["value"]) == landed[r["request_id"]] for r in recs)


def test_stream_usage_per_minute_matches_batch_report(spark):
    d = data_dir("sf0.001")
    got = rows_of(jobs.stream_usage_per_minute(spark, d))
    want = rows_of(accounting.usage_per_minute(jobs.ingest_stream_ledger(spark, d)).select(
        "tenant", "signal", "minute", "requests", "events"))
    assert got and got == want


def test_stream_counters_match_batch_counters(spark):
    d = data_dir("sf0.001")
    led = jobs.ingest_stream_ledger(spark, d)
    received = accounting.received_events(led).select(
        F.lit("received").alias("metric"), "tenant", F.col("signal").alias("label"), F.col("events").alias("value"))
    rejected = accounting.rejected_requests(led).select(
        F.lit("rejected").alias("metric"), "tenant", F.col("reason").alias("label"), F.col("requests").alias("value"))
    produced = accounting.produced_records(accounting.dedup_deliveries(tables.read_deliveries(spark, d))).select(
        F.lit("produced").alias("metric"), F.lit(None).cast("string").alias("tenant"),
        F.col("result").alias("label"), F.col("records").alias("value"))
    want = rows_of(received.unionByName(rejected).unionByName(produced))
    assert_same(rows_of(jobs.stream_counters(spark, d)), want)


def test_stream_publish_writes_each_accepted_request_once(spark):
    d = data_dir("odd")
    led = jobs.ingest_stream_ledger(spark, d)
    accepted = {r[0] for r in led.where(F.col("verdict") == "accepted").select("request_id").collect()}
    recs = jobs.stream_publish_records(spark, d)
    ids = [r[0] for r in recs.select("request_id").collect()]
    assert len(ids) == len(set(ids)) and set(ids) == accepted
    # A second run over the same input adds nothing.
    again = [r[0] for r in jobs.stream_publish_records(spark, d).select("request_id").collect()]
    assert sorted(again) == sorted(ids)


def test_stream_dedup_keeps_one_delivery_per_request(spark):
    d = data_dir("sf0.001")
    got = jobs.stream_dedup_deliveries(spark, d)
    ids = [r[0] for r in got.select("request_id").collect()]
    want = {r[0] for r in tables.read_deliveries(spark, d).select("request_id").distinct().collect()}
    assert len(ids) == len(set(ids)) and set(ids) == want


def test_stream_drop_oldest_keeps_latest_per_window(spark):
    d = data_dir("sf0.001")
    ref = plain_ledger(d, order="landing", overload="drop_oldest")
    window_us = LANDING_POLICY.window_us
    windows = {}
    for rid, r in ref.items():
        if r["verdict"] in ("accepted", "dropped_oldest"):
            us = int(r["recv_ts"].timestamp() * 1_000_000)
            windows.setdefault((r["shard"], us - us % window_us), []).append((us, rid))
    want = {}
    for rows in windows.values():
        rows.sort()
        for i, (_, rid) in enumerate(rows):
            want[rid] = i >= len(rows) - LANDING_POLICY.capacity
    got_df = jobs.stream_shed_drop_oldest(spark, d)
    got = {r["request_id"]: r["kept"] for r in got_df.collect()}
    assert got_df.count() == len(got)
    assert got == want


def test_stream_rejections_per_minute_matches_batch_report(spark):
    d = data_dir("sf0.001")
    got = rows_of(jobs.stream_rejections_per_minute(spark, d))
    want = rows_of(accounting.rejections_per_minute(jobs.ingest_stream_ledger(spark, d)).select(
        "tenant", "reason", "minute", "requests", "events"))
    assert got and got == want


def test_outputs_of_a_micro_batch_read_its_decisions_from_a_table(spark, tmp_path):
    decided = spark.range(5).withColumn("verdict", F.lit("accepted"))
    stored = sa._stored(decided, str(tmp_path), 7)
    assert stored.inputFiles() and all(f"{tmp_path}/decided/batch_id=7/" in f for f in stored.inputFiles())
    assert_same(rows_of(stored), rows_of(decided))


def test_records_of_a_tenant_lie_in_few_files(spark):
    d = data_dir("sf0.01")
    jobs.ingest_stream_ledger(spark, d)
    files = glob.glob(f"{jobs._dir(spark, 'stream_ingest', d)}/records/batch_id=0/**/*.parquet", recursive=True)
    groups = {os.path.dirname(f) for f in files}
    assert len(groups) > 4
    assert len(files) < len(groups) + int(spark.conf.get("spark.sql.shuffle.partitions"))

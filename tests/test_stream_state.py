"""State of the continuous admission job: its size, its micro-batches, and what it takes over from a batch run."""

import os
import random

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.plain_ledger import ledger as plain_ledger
from tollgate import schemas
from tollgate.plans.ledger import admission_ledger
from tollgate.policy import LANDING_POLICY
from tollgate.sources import tables
from tollgate.streaming import admission as sa
from tollgate.streaming import jobs


def verdicts(rows):
    rows = rows.collect()
    assert len(rows) == len({r.request_id for r in rows})
    return {r.request_id: (r.verdict, r.status, r.tenant, r.n_events) for r in rows}


def expected(ref):
    return {i: (r["verdict"], r["status"], r["tenant"], r["n_events"]) for i, r in ref.items()}


def land(table, folder, parts):
    """Files whose modification times grow in landing order."""
    folder.mkdir()
    cuts = [i * table.num_rows // parts for i in range(parts + 1)]
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        name = str(folder / f"part-{i:03d}.parquet")
        pq.write_table(table.slice(a, b - a), name)
        os.utime(name, (1_700_000_000 + i, 1_700_000_000 + i))


def test_stream_goes_on_from_a_batch_run(spark, tmp_path):
    """The stream's files repeat requests of the backlog, and the stream stops once in between."""
    d = data_dir("odd")
    requests, tenants = tables.read_requests(spark, d), tables.read_tenants(spark, d)
    ids = sorted(r[0] for r in requests.select("request_id").distinct().collect())
    last = ids[len(ids) // 3]
    decided = admission_ledger(requests.where(F.col("request_id") <= last), tenants, LANDING_POLICY).shed
    decided.write.parquet(str(tmp_path / "backlog"))
    sa.start_after(spark.read.parquet(str(tmp_path / "backlog")), LANDING_POLICY).write(str(tmp_path / "start"))
    start, out = sa.Start.read(spark, str(tmp_path / "start")), str(tmp_path / "out")
    table = pq.read_table(tables.table_path(d, "export_requests")).sort_by("request_id")
    land(table.slice(0, table.num_rows // 2), tmp_path / "landing", 2)
    sa.run_ingest(spark, str(tmp_path / "landing"), tenants, LANDING_POLICY, out, start=start)
    pq.write_table(table.slice(table.num_rows // 2), str(tmp_path / "landing" / "rest.parquet"))
    sa.run_ingest(spark, str(tmp_path / "landing"), tenants, LANDING_POLICY, out, start=start)
    want = expected(plain_ledger(d, order="landing", backlog=last))
    assert verdicts(sa.read_output(spark, out, "ledger", schemas.LEDGER)) == {i: w for i, w in want.items() if i > last}


def test_backlog_and_stream_are_one_ledger(spark):
    d = data_dir("sf0.01")
    ids = sorted(r[0] for r in tables.read_requests(spark, d).select("request_id").distinct().collect())
    last = ids[500]
    for _ in range(2):  # a second call finds nothing new
        ledger = jobs.ingest_after_backlog(spark, d, last)
        assert verdicts(ledger) == expected(plain_ledger(d, order="landing", backlog=last))
        assert ledger.where((F.col("request_id") <= last) != (F.col("source") == "batch")).isEmpty()

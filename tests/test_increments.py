"""The ledger kept run by run: equal to one run over everything, however the requests are cut."""

import pytest
from pyspark.sql import functions as F

from tests.builders import request, requests_df, tenants_df
from tests.conftest import data_dir
from tests.plain_ledger import ledger as plain_ledger
from tollgate.plans import increments, versions
from tollgate.policy import LANDING_POLICY, Policy
from tollgate.sources import tables


def as_map(ledger):
    rows = ledger.collect()
    assert len(rows) == len({r.request_id for r in rows})
    return {r.request_id: r for r in rows}


@pytest.mark.parametrize("scale, cuts", [("odd", [0.1, 0.15, 1]), ("sf0.01", [0.5, 0.9, 1])])
def test_runs_add_up_to_one_ledger(spark, tmp_path, scale, cuts):
    d = data_dir(scale)
    requests, tenants = tables.read_requests(spark, d), tables.read_tenants(spark, d)
    ids = sorted({r[0] for r in requests.select("request_id").collect()})
    want, low, folder = plain_ledger(d), -1, str(tmp_path / "ledger")
    for run, cut in enumerate(cuts, 1):
        high = ids[int(cut * len(ids)) - 1]
        landed = requests.where((F.col("request_id") > low) & (F.col("request_id") <= high))
        got = as_map(increments.ingest_increment(landed, tenants, folder, LANDING_POLICY))
        assert got.keys() == {i for i in ids if i <= high}
        assert all((r.run_no == run) == (i > low) for i, r in got.items())
        assert all(r.first_verdict == r.verdict for i, r in got.items() if i > low)
        low = high
    assert {i: (r.verdict, r.status, r.tenant, r.tenant_id, r.n_events) for i, r in got.items()} == {
        i: (w["verdict"], w["status"], w["tenant"], w["tenant_id"], w["n_events"]) for i, w in want.items()
    }
    # The last instalment lands again, with all that came before.
    again = increments.ingest_increment(requests, tenants, folder, LANDING_POLICY)
    assert as_map(again) == got and len(versions.finished(spark, folder)) == len(cuts)


def test_late_requests_correct_earlier_verdicts(spark, tmp_path):
    """A burst of 10 events, no refill: whoever comes first by arrival time gets them."""
    tenants = tenants_df(spark, [(1, "a", "k-a", None, 0.001, 10)])
    hour = 3600
    folder, policy = str(tmp_path / "ledger"), Policy()
    first = [request(1, 0, 4), request(2, 5 * hour, 6), request(3, 6 * hour, 1), request(4, 7 * hour, 900)]
    got = as_map(increments.ingest_increment(requests_df(spark, first), tenants, folder, policy))
    assert [got[i].verdict for i in (1, 2, 3, 4)] == ["accepted", "accepted", "accepted", "rate_limit"]
    late = [request(5, 2 * hour, 6), first[0]]
    got = as_map(increments.ingest_increment(requests_df(spark, late), tenants, folder, policy))
    assert {i: (r.run_no, r.first_verdict, r.verdict) for i, r in got.items()} == {
        1: (1, "accepted", "accepted"), 2: (1, "accepted", "accepted"), 3: (1, "accepted", "accepted"),
        4: (1, "rate_limit", "rate_limit"), 5: (2, "accepted", "accepted"),
    }
    late = [request(6, 4 * hour, 9, shard=0), request(7, 4 * hour, 9, shard=1)]
    got = as_map(increments.ingest_increment(requests_df(spark, late), tenants, folder, policy))
    assert (got[2].first_verdict, got[2].verdict, got[2].run_no) == ("accepted", "rate_limit", 1)
    assert (got[6].verdict, got[7].verdict) == ("accepted", "accepted")
    # Only the requests from the third hour on were judged again.
    judged = spark.read.parquet(f"{versions.finished(spark, folder)[-1]}/judged")
    assert {r[0] for r in judged.select("request_id").collect()} == {2, 3, 4, 6, 7}


def test_an_unfinished_run_counts_for_nothing(spark, tmp_path, monkeypatch):
    tenants, folder = tenants_df(spark, [(1, "a", "k-a", None, 1.0, 10)]), str(tmp_path / "ledger")
    rows = requests_df(spark, [request(1, 0, 4), request(2, 1, 8)])
    with monkeypatch.context() as broken:
        broken.setattr(increments, "limiter_state", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            increments.ingest_increment(rows, tenants, folder, Policy())
    got = as_map(increments.ingest_increment(rows, tenants, folder, Policy()))
    assert {i: (r.run_no, r.verdict) for i, r in got.items()} == {1: (1, "accepted"), 2: (1, "rate_limit")}

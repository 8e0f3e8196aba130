"""Written outputs: records read back whole, and replaced as a whole."""

import pytest

from tests.conftest import data_dir
from tests.plain_ledger import ledger as plain_ledger
from tollgate.plans import delivery_jobs


def test_published_records_read_back_once_per_accepted_request(spark, tmp_path):
    d = data_dir("odd")
    target = str(tmp_path / "records")
    back = delivery_jobs.publish_tenant_records(spark, d, target=target)
    rows = back.collect()
    ref = plain_ledger(d)
    accepted = {k for k, v in ref.items() if v["verdict"] == "accepted"}
    assert sorted(r["request_id"] for r in rows) == sorted(accepted)
    for r in rows:
        assert bytes(r["key"]).decode() == ref[r["request_id"]]["tenant"]
        assert [h["key"] for h in r["headers"]] == ["signal", "encoding"]
        assert bytes(r["headers"][0]["value"]).decode() == r["signal"]
        assert r["topic"] == "telemetry.otlp"
    assert not set(back.columns) & {"api_key", "headers_in", "api_key_digest"}


def test_a_rerun_replaces_what_readers_see(spark, tmp_path, monkeypatch):
    d, other, target = data_dir("sf0.001"), data_dir("odd"), str(tmp_path / "records")
    first = delivery_jobs.publish_tenant_records(spark, d, target=target)
    ids = {r[0] for r in first.select("request_id").collect()}
    with monkeypatch.context() as broken:
        broken.setattr(delivery_jobs.versions, "finish", lambda *a: 1 / 0)  # dies with all files written
        with pytest.raises(ZeroDivisionError):
            delivery_jobs.publish_tenant_records(spark, other, target=target)
    assert {r[0] for r in delivery_jobs.published_records(spark, target).select("request_id").collect()} == ids
    again = delivery_jobs.publish_tenant_records(spark, other, target=target)
    accepted = {k for k, v in plain_ledger(other).items() if v["verdict"] == "accepted"}
    assert sorted(r[0] for r in again.select("request_id").collect()) == sorted(accepted)
    # Readers of the first run still find its files.
    assert {r[0] for r in first.select("request_id").collect()} == ids


def test_nothing_published(spark, tmp_path):
    with pytest.raises(ValueError, match="nothing has been published"):
        delivery_jobs.published_records(spark, str(tmp_path / "none"))

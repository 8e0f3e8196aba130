"""Plan checks: what crosses the network, and what the scans read."""

import re

import pytest

from tests.conftest import data_dir
from tollgate.plans import accounting_jobs, common, delivery_jobs, metric_jobs, payload_jobs, requests


def formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def blocks(plan: str, head: str):
    """Node descriptions of the formatted plan whose first line names ``head``."""
    for block in plan.split("\n\n"):
        lines = block.strip().splitlines()
        if lines and lines[0].startswith("(") and head in lines[0]:
            yield block


def shuffle_inputs(plan: str):
    for block in blocks(plan, "Exchange"):
        if "BroadcastExchange" in block.splitlines()[0]:
            continue
        yield re.search(r"Input \[\d+\]: \[(.*)\]", block).group(1)


@pytest.fixture(scope="module")
def ledger_plan(spark):
    return formatted(common.ledger(spark, data_dir("sf0.001")))


def test_registry_is_broadcast(ledger_plan):
    assert "BroadcastHashJoin" in ledger_plan
    assert "SortMergeJoin" not in ledger_plan


def test_no_payload_header_or_key_crosses_a_shuffle(ledger_plan):
    inputs = list(shuffle_inputs(ledger_plan))
    assert len(inputs) >= 4  # replays, tenant bucket, global bucket, shedding
    for cols in inputs:
        assert not re.search(r"\b(payload|headers|api_key|api_key_digest)#", cols), cols


@pytest.mark.parametrize("job", [
    common.ledger, accounting_jobs.backlog_depth, accounting_jobs.usage_per_minute,
    accounting_jobs.shard_load_balance,
])
def test_no_request_sized_stage_runs_in_one_partition(spark, job):
    assert "SinglePartition" not in formatted(job(spark, data_dir("sf0.001")))


def test_scans_read_only_needed_columns(spark):
    plan = formatted(requests.route_signals(spark, data_dir("sf0.001")))
    schemas = [re.search(r"ReadSchema: (.*)", b).group(1) for b in blocks(plan, "Scan parquet")]
    assert schemas and all("payload" not in s and "headers" not in s for s in schemas), schemas


@pytest.mark.parametrize("job", [
    payload_jobs.flatten_datapoints, payload_jobs.flatten_log_records, payload_jobs.metric_catalog,
    payload_jobs.encode_payloads, delivery_jobs.to_records,
    payload_jobs.approx_series_cardinality, metric_jobs.counter_increase_per_minute,
])
def test_payloads_are_decoded_where_they_landed(spark, job):
    for cols in shuffle_inputs(formatted(job(spark, data_dir("sf0.001")))):
        assert not re.search(r"\b(payload|resource_metrics|resource_logs)#", cols), cols

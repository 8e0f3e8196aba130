"""Jobs whose result a DuckDB query states exactly, on the clean and the odd tables."""

import pytest

from tests.compare import assert_same, duck, rows_of
from tests.conftest import data_dir
from tollgate.plans import accounting_jobs, delivery_jobs, requests

CASES = [
    ("scan_requests", requests.scan_requests, requests.SCAN_REQUESTS_SQL),
    ("route_signals", requests.route_signals, requests.ROUTE_SIGNALS_SQL),
    ("flag_oversize", requests.flag_oversize, requests.FLAG_OVERSIZE_SQL),
    ("extract_api_key", requests.extract_api_key, requests.EXTRACT_API_KEY_SQL),
    ("build_key_registry", requests.build_key_registry, requests.BUILD_KEY_REGISTRY_SQL),
    ("authenticate", requests.authenticate, requests.AUTHENTICATE_SQL),
    ("unauthenticated_requests", requests.unauthenticated_requests, requests.UNAUTHENTICATED_REQUESTS_SQL),
    ("key_rotation_usage", requests.key_rotation_usage, requests.KEY_ROTATION_USAGE_SQL),
    ("top_invalid_key_digests", requests.top_invalid_key_digests, requests.TOP_INVALID_KEY_DIGESTS_SQL),
    ("replayed_requests", requests.replayed_requests, requests.REPLAYED_REQUESTS_SQL),
    ("late_requests", requests.late_requests, requests.LATE_REQUESTS_SQL),
    ("payload_size_stats", requests.payload_size_stats, requests.PAYLOAD_SIZE_STATS_SQL),
    ("validate_tenant_config", requests.validate_tenant_config, requests.VALIDATE_TENANT_CONFIG_SQL),
    ("validate_tenant_drafts", requests.validate_tenant_drafts, requests.VALIDATE_TENANT_DRAFTS_SQL),
    ("dedup_deliveries", accounting_jobs.dedup_deliveries, accounting_jobs.DEDUP_DELIVERIES_SQL),
    ("produced_records", accounting_jobs.produced_records, accounting_jobs.PRODUCED_RECORDS_SQL),
    ("read_topic_records", delivery_jobs.read_topic_records, delivery_jobs.READ_TOPIC_RECORDS_SQL),
    ("topic_duplicate_records", delivery_jobs.topic_duplicate_records, delivery_jobs.TOPIC_DUPLICATE_RECORDS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, scale, name, job, sql):
    d = data_dir(scale)
    assert_same(rows_of(job(spark, d)), duck(d, sql))


@pytest.mark.parametrize("block_ids", [1, 7, 1000])
def test_late_requests_across_blocks(spark, block_ids):
    d = data_dir("odd")
    got = rows_of(requests.late_requests(spark, d, block_ids=block_ids))
    assert_same(got, duck(d, requests.LATE_REQUESTS_SQL))

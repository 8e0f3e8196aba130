"""Hand-written admission cases: bucket rule, verdict order and kept quirks."""

from tests.builders import request, requests_df, tenants_df
from tollgate.plans.ledger import admission_ledger
from tollgate.policy import Policy

OPEN = Policy(max_bytes=65536, capacity=1000)


def verdicts(spark, rows, tenants, policy=OPEN):
    led = admission_ledger(requests_df(spark, rows), tenants_df(spark, tenants), policy).ledger
    return {r["request_id"]: (r["verdict"], r["status"], r["tenant"]) for r in led.collect()}


def test_one_bucket_sequence(spark):
    # 10 events/s, burst 20: starts full, rejection spends nothing, exact fit,
    # continuous refill, refill stops at the burst, a request equal to burst.
    tenants = [(0, "t", "k-a", None, 10.0, 20)]
    rows = [
        request(1, 0.0, 15), request(2, 0.0, 10), request(3, 0.0, 5),
        request(4, 0.5, 5), request(5, 100.0, 21), request(6, 100.0, 20),
    ]
    got = verdicts(spark, rows, tenants)
    assert [got[i][0] for i in range(1, 7)] == [
        "accepted", "rate_limit", "accepted", "accepted", "rate_limit", "accepted"
    ]


def test_tokens_after_sequence(spark):
    from tollgate.operators.buckets import BucketState, SCALE

    st = BucketState()
    out = []
    for ts_s, n in [(0, 15), (0, 10), (0, 5), (0.5, 5), (100, 21), (100, 20)]:
        ok = st.charge(int(ts_s * 1_000_000), n, 10_000, 20)
        out.append((ok, st.tokens / SCALE))
    assert out == [(True, 5), (False, 5), (True, 0), (True, 0), (False, 20), (True, 0)]


def test_global_rejection_spends_tenant_tokens(spark):
    tenants = [(0, "t", "k-a", None, 1.0, 20)]
    policy = Policy(max_bytes=65536, global_rate=1.0, global_burst=10, capacity=1000)
    got = verdicts(spark, [request(1, 0, 15), request(2, 0, 8)], tenants, policy)
    assert got[1][0] == "global_rate_limit"
    assert got[2][0] == "rate_limit"


def test_second_key_shares_bucket_across_signals(spark):
    tenants = [(0, "t", "k-a", "k-b", 1.0, 20)]
    rows = [request(1, 0, 15, key="k-a"), request(2, 0, 15, key="k-b", signal="logs")]
    got = verdicts(spark, rows, tenants)
    assert got[1][0] == "accepted" and got[2][0] == "rate_limit"


def test_entries_sharing_a_name_have_separate_buckets(spark):
    tenants = [(0, "same", "k-a", None, 1.0, 20), (1, "same", "k-b", None, 1.0, 20)]
    got = verdicts(spark, [request(1, 0, 20, key="k-a"), request(2, 0, 20, key="k-b")], tenants)
    assert got[1] == ("accepted", "OK", "same") and got[2] == ("accepted", "OK", "same")


def test_key_headers(spark):
    tenants = [(0, "t", "k-a", "", 100.0, 100)]
    rows = [
        # A stale key first: only the first header counts.
        request(1, 0, 1, headers=[("x-api-key", b"wrong"), ("X-API-Key", b"k-a")]),
        # Header names ignore case; values do not.
        request(2, 0, 1, headers=[("X-Api-Key", b"k-a")]),
        request(3, 0, 1, headers=[("x-api-key", b"K-A")]),
        # An empty value never matches, even an empty second key.
        request(4, 0, 1, headers=[("x-api-key", b"")]),
        # A trailing blank makes another key.
        request(5, 0, 1, headers=[("x-api-key", b"k-a ")]),
        # Empty payload with no key: unauthenticated, not empty.
        request(6, 0, payload=b"", key=None),
    ]
    got = verdicts(spark, rows, tenants)
    assert got[1][0] == "unauthenticated"
    assert got[2][0] == "accepted"
    assert {got[i][0] for i in (3, 4, 5, 6)} == {"unauthenticated"}
    assert got[6][2] == "unknown"


def test_gate_order_and_statuses(spark):
    tenants = [(0, "t", "k-a", None, 100.0, 1000)]
    big = b"\x0a\xff" + b"\x00" * 70000
    rows = [
        request(1, 0, 1, signal="traces"),
        request(2, 0, 1, signal="Logs"),
        request(3, 0, payload=big),
        request(4, 0, payload=bytes.fromhex("0AFF")),
        request(5, 0, payload=b""),
        request(6, 0, payload=bytes.fromhex("0A04120212 00".replace(" ", ""))),
        request(7, 0, 1),
    ]
    got = verdicts(spark, rows, tenants)
    assert got[1][:2] == ("unsupported_signal", "UNIMPLEMENTED")
    assert got[2][:2] == ("unsupported_signal", "UNIMPLEMENTED")
    assert got[3][:2] == ("oversize", "RESOURCE_EXHAUSTED")
    assert got[4][:2] == ("malformed", "INTERNAL")
    assert got[5] == ("empty", "OK", "t")
    assert got[6] == ("empty", "OK", "t")
    assert got[7] == ("accepted", "OK", "t")


def test_size_limit_boundary(spark):
    from tollgate.operators import gates

    df = requests_df(spark, [request(1, 0, payload=b"x" * 10), request(2, 0, payload=b"x" * 11),
                             request(3, 0, payload=None)])
    got = {r["request_id"]: (r["payload_bytes"], r["oversize"]) for r in gates.flag_oversize(df, 10).collect()}
    assert got == {1: (10, False), 2: (11, True), 3: (0, False)}


def test_shedding_policies(spark):
    tenants = [(0, "t", "k-a", None, 100.0, 1000)]
    rows = [request(1, 0.1, 1), request(2, 0.2, 1), request(3, 0.3, 1)]
    reject = verdicts(spark, rows, tenants, Policy(max_bytes=65536, capacity=2))
    assert [reject[i][0] for i in (1, 2, 3)] == ["accepted", "accepted", "queue_full"]
    drop = verdicts(spark, rows, tenants, Policy(max_bytes=65536, capacity=2, overload="drop_oldest"))
    assert drop[1] == ("dropped_oldest", "OK", "t")
    assert [drop[i][0] for i in (2, 3)] == ["accepted", "accepted"]


def test_request_larger_than_burst_never_passes(spark):
    tenants = [(0, "t", "k-a", None, 1000.0, 5)]
    got = verdicts(spark, [request(1, 0, 6), request(2, 3600, 6)], tenants)
    assert got[1][0] == got[2][0] == "rate_limit"

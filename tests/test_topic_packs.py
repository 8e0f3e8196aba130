"""Packs of topic records against plain Python: same events, same borders, nothing lost."""

import datetime as dt
import random

import pyarrow.parquet as pq
import pytest

from tests.builders import T0, logs_payload, metrics_payload
from tests.conftest import data_dir
from tests.plain_ledger import count_events
from tollgate import schemas
from tollgate.plans import topic_packs


def header(record, name):
    value = next((h["value"] for h in record["headers"] if h["key"] == name), None)
    return None if value is None else bytes(value).decode()


def plain_packs(rows, max_bytes):
    """Packs by (tenant, signal, number), and the number of records set aside."""
    seen, packs, aside = set(), {}, 0
    for r in sorted(rows, key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        tenant, signal, value = None if r["key"] is None else bytes(r["key"]).decode(), header(r, "signal"), bytes(r["value"])
        try:
            if signal not in ("metrics", "logs") or header(r, "encoding") not in (None, "otlp_proto_v1"):
                raise ValueError("not a known record")
            n = count_events(signal, value)
        except Exception:
            aside += 1
            continue
        if (tenant, signal, value) in seen:
            continue
        seen.add((tenant, signal, value))
        of = packs.setdefault((tenant, signal), [])
        if not of or len(of[-1][0]) + len(value) > max_bytes:
            of.append([b"", 0, 0, r["timestamp"], None])
        of[-1] = [of[-1][0] + value, of[-1][1] + 1, of[-1][2] + n, of[-1][3], r["timestamp"]]
    return {(*k, i): p for k, ps in packs.items() for i, p in enumerate(ps)}, aside


def as_map(df):
    return {
        (r.tenant, r.signal, r.pack_no): [bytes(r.value), r.n_records, r.n_events, *(t.astimezone(dt.timezone.utc) for t in (r.first_ts, r.last_ts))]
        for r in df.collect()
    }


@pytest.mark.parametrize("scale, max_bytes", [("sf0.01", 65536), ("odd", 65536), ("odd", 700), ("odd", 0)])
def test_packs_of_the_topic(spark, tmp_path, scale, max_bytes):
    folder, out = data_dir(scale), str(tmp_path / "packs")
    want, aside = plain_packs(pq.read_table(f"{folder}/topic_records.parquet").to_pylist(), max_bytes or 4 * 1024 * 1024)
    got = topic_packs.compact_topic_records(spark, folder, max_bytes, out)
    assert as_map(got) == want
    assert spark.read.parquet(f"{out}/quarantine").count() == aside
    # Each pack decodes as one request that holds the events of all its records.
    assert all(count_events(k[1], p[0]) == p[2] for k, p in want.items())


def test_small_batches_and_odd_records(spark, tmp_path):
    """Made-up records: empty and long payloads, copies, no tenant, and several batches for one tenant."""
    draw = random.Random(3)
    rows = []
    for i in range(300):
        signal = draw.choice(["metrics", "metrics", "logs", "traces"])
        value = draw.choice([b"", b"\xff", (logs_payload if signal == "logs" else metrics_payload)(draw.randrange(60))])
        headers = [{"key": "signal", "value": signal.encode()}] + draw.choice([[], [{"key": "encoding", "value": b"json"}]])
        at = T0 + dt.timedelta(seconds=draw.randrange(90))
        rows.append({"key": draw.choice([b"a", b"a", None]), "value": value, "headers": headers, "topic": "t", "partition": i % 3,
                     "offset": i, "timestamp": at, "timestampType": 0})
    topic = spark.createDataFrame([tuple(r[f.name] for f in schemas.TOPIC_RECORDS) for r in rows], schemas.TOPIC_RECORDS)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "7")
    try:
        got = as_map(topic_packs.compact(topic, 300, str(tmp_path / "packs")))
    finally:
        spark.conf.set(size, before)
    assert got == plain_packs(rows, 300)[0] and max(k[2] for k in got) > 3

"""Continuous admission: the ledger computed on a stream of landed requests.

    readStream (explicit schema) -> key digest, count-only decode (Arrow)
      -> replay drop (request_id) -> registry join (stream-static broadcast)
      -> tenant bucket -> global bucket -> shedding      (transformWithState)
      -> foreachBatch: ledger, records, delivery rows, quarantine

Every stateful stage keeps its state in the query's checkpoint, so stopping
and resuming the query neither loses nor double-counts a request.  Rows are
taken in landing order (request_id ascending) within each micro-batch; with
input files in landing order the ledger does not depend on how the stream
is cut into micro-batches or where it was restarted.

Payloads are read to count their events and then left behind: the stateful
stages carry narrow rows with the place where each request landed, and the
payloads of accepted requests are fetched from there as they are written.

Writes are idempotent per micro-batch: each batch replaces its own
``batch_id=N`` folder, so a replayed batch adds no rows.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import time
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tollgate import schemas
from tollgate.operators import auth, gates, payloads, records
from tollgate.operators.buckets import rate_milli
from tollgate.plans.ledger import finish_ledger, gate_verdict, limiter_state
from tollgate.policy import Policy
from tollgate.sources.tables import BATCH_BYTES, payload_bytes, stream_table
from tollgate.operators import buckets as _bucket_state
from tollgate.streaming import processors as _processors
from tollgate.streaming.processors import (
    HELD_SCHEMA,
    PASS_PREFIX,
    ID_STRIPES,
    PACKED_WINDOWS,
    STRIPE_IDS,
    BucketProcessor,
    DropOldestProcessor,
    RejectNewProcessor,
    SeenProcessor,
    windows_held,
)

# Stateful processors are also set up in a Python process on the driver
# side that does not see files shipped with addPyFile; send their code along.
cloudpickle.register_pickle_by_value(_processors)
cloudpickle.register_pickle_by_value(_bucket_state)

PASS_SPREAD = 4  # spread keys per shuffle partition for rows that skip a stage


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """The stateful processors keep several state variables per key, which
    only the RocksDB state store supports; the setting is read when a query
    first starts and is then fixed by its checkpoint."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) != ROCKSDB_PROVIDER:
        spark.conf.set(key, ROCKSDB_PROVIDER)


def source_key(path: str) -> str:
    """A short stable folder name for one source path."""
    return hashlib.sha1(path.encode()).hexdigest()[:12]


def read_request_stream(spark: SparkSession, path: str, max_files: int | None = None, max_bytes: int = BATCH_BYTES) -> DataFrame:
    """Landed requests as a stream, with the file and row where each one lies.

    ``path`` is a folder of Parquet files or one file.
    """
    return stream_table(spark, path, schemas.REQUESTS, max_files, max_bytes).select("*", *_place())


def _place() -> list[Column]:
    return [F.col("_metadata.file_path").alias("landed_file"), F.col("_metadata.row_index").alias("landed_row")]


def with_payloads(rows: DataFrame) -> DataFrame:
    """Decided rows of one micro-batch with their payloads, read from where they landed.

    ``rows`` should be stored, as they are read twice.  Their files are ones that the
    source has listed for this micro-batch.
    """
    spark = rows.sparkSession
    # Paths come URL-encoded, and the reader takes patterns, so characters with a meaning there are escaped.
    files = [re.sub(r"([\\{}\[\]*?])", r"\\\1", unquote(r[0])) for r in rows.select("landed_file").distinct().collect()]
    if not files:
        return rows.withColumn("payload", F.lit(None).cast("binary"))
    landed = spark.read.schema(schemas.REQUESTS).parquet(*files).select("payload", *_place())
    return rows.join(landed, ["landed_file", "landed_row"], "left")


def _pass_key(active: Column, key: Column) -> Column:
    groups = PASS_SPREAD * int(SparkSession.active().conf.get("spark.sql.shuffle.partitions"))
    spread = F.concat(F.lit(PASS_PREFIX), F.pmod(F.xxhash64("request_id"), F.lit(groups)).cast("string"))
    return F.when(active, key).otherwise(spread)


@dataclass(frozen=True)
class Start:
    """What earlier admission leaves to a stream, each with its ``group_key``.

    ``tenant`` and ``global_`` hold tokens (1e-9 of an event) and clock of every
    bucket, ``kept`` the requests kept per window, ``seen`` ranges of request ids.
    """

    tenant: DataFrame
    global_: DataFrame
    kept: DataFrame
    seen: DataFrame

    def write(self, folder: str) -> None:
        for name in ("tenant", "global_", "kept", "seen"):
            getattr(self, name).write.mode("ignore").parquet(f"{folder}/{name}")

    @staticmethod
    def read(spark: SparkSession, folder: str) -> Start:
        return Start(*(spark.read.parquet(f"{folder}/{name}") for name in ("tenant", "global_", "kept", "seen")))


def _bucket_key() -> Column:
    return F.concat_ws(":", F.col("shard").cast("string"), F.col("tenant_id").cast("string"))


def _windows_key(window_us: int, windows: int = PACKED_WINDOWS) -> Column:
    pack = F.floor(F.col("window_us") / F.lit(window_us * windows)).cast("string")
    return F.concat_ws(":", F.col("shard").cast("string"), pack)


def _ids_key() -> Column:
    stripe = F.pmod("request_id", F.lit(ID_STRIPES))
    return F.concat_ws(":", stripe.cast("string"), F.floor((F.col("request_id") - stripe) / F.lit(ID_STRIPES * STRIPE_IDS)).cast("string"))


def start_after(decided: DataFrame, policy: Policy) -> Start:
    """The state that a batch run leaves: ``decided`` are its decisions, with the exact tokens after each request."""
    tenant, global_ = limiter_state(decided)

    def buckets(state: DataFrame, key: Column) -> DataFrame:
        return state.select(key.alias("group_key"), F.col("_tokens").alias("tokens"), F.col("_clock").alias("clock"))

    window = F.unix_micros("recv_ts")
    kept = decided.where("kept").withColumn("window_us", window - F.pmod(window, F.lit(policy.window_us)))
    kept = kept.groupBy(_windows_key(policy.window_us).alias("group_key"), "window_us").agg(F.count("*").alias("n"))
    place = F.pmod(F.floor(F.col("window_us") / F.lit(policy.window_us)), F.lit(PACKED_WINDOWS)).cast("int")
    pairs = F.array_sort(F.collect_list(F.struct(place.alias("window"), "n"))).alias("kept")
    kept = kept.groupBy("group_key").agg(pairs).select("group_key", F.col("kept.window").alias("windows"), F.col("kept.n").alias("counts"))

    # Numbers without a gap keep their distance from their row number.
    ids = decided.select(_ids_key().alias("group_key"), F.floor(F.col("request_id") / F.lit(ID_STRIPES)).alias("number"))
    row = F.row_number().over(Window.partitionBy("group_key").orderBy("number"))
    ranges = ids.withColumn("range", F.col("number") - row).groupBy("group_key", "range").agg(F.min("number").alias("first"), (F.max("number") + 1).alias("end"))
    seen = ranges.groupBy("group_key").agg(F.array_sort(F.collect_list(F.struct("first", "end"))).alias("seen"))
    seen = seen.select("group_key", F.col("seen.first").alias("firsts"), F.col("seen.end").alias("ends"))
    return Start(buckets(tenant, _bucket_key()), buckets(global_, F.col("shard").cast("string")), kept, seen)


def stream_facts(requests: DataFrame, registry: DataFrame, policy: Policy, bounded: bool = False, seen: DataFrame | None = None) -> DataFrame:
    """Gate facts for each new request of the stream, replays dropped.

    Without a watermark a replay may land any time later, so ranges of all ids
    seen stay in the state.  With one (``bounded``), replays are exact
    copies with the original recv_ts: a copy within the watermark meets the
    kept id in state, a later one falls behind the watermark, and ids leave
    the state once the watermark passes them.
    """
    limit = policy.size_limit
    keyed = gates.with_api_key(requests)
    narrow = keyed.select(
        "request_id", "recv_ts", "shard", "signal",
        payload_bytes().alias("payload_bytes"), "n_key_headers", "api_key_digest",
        gates.is_routed().alias("routed"), (payload_bytes() > F.lit(limit)).alias("oversize"),
        "landed_file", "landed_row", "payload",
    )
    counted = payloads.with_event_counts(narrow, F.col("routed"))
    if bounded:
        fresh = counted.dropDuplicatesWithinWatermark(["request_id"])
    else:
        fresh = _stateful(counted, _ids_key(), SeenProcessor(), start=seen)
    reg = auth.bounded_broadcast(registry).withColumnRenamed("key_digest", "api_key_digest")
    joined = fresh.join(reg, "api_key_digest", "left")
    return joined.withColumns(
        {
            "verdict": gate_verdict(),
            "ts_us": F.unix_micros("recv_ts"),
            "rate_m": rate_milli("events_per_sec"),
        }
    ).drop("api_key_digest", "n_key_headers", "key_slot")


def _stateful(df: DataFrame, key: Column, processor, time_mode: str = "None",
              schema: T.StructType | None = None, start: DataFrame | None = None) -> DataFrame:
    keyed = df.withColumn("group_key", key)
    out_schema = schema or keyed.schema
    return keyed.groupBy("group_key").transformWithStateInPandas(
        processor, out_schema, "Append", time_mode, start and start.groupBy("group_key")
    ).drop("group_key")


def stream_ledger_rows(facts: DataFrame, policy: Policy, event_time: bool = False, start: Start | None = None) -> DataFrame:
    """Tenant bucket, global bucket and shedding over stream facts.

    With ``drop_oldest`` shedding the decision is taken when the watermark
    closes a window (``event_time`` must be set, and the stream must carry a
    watermark on recv_ts); the output then has only the columns of a held row.
    """
    running = F.col("verdict").isNull()
    tenant = _stateful(facts, _pass_key(running, _bucket_key()), BucketProcessor("rate_m", "burst", "rate_limit"),
                       start=start and start.tenant)
    if policy.global_enabled:
        glob_in = tenant.withColumns(
            {"rate_m": F.lit(round(policy.global_rate * 1000)).cast("long"),
             "g_burst": F.lit(int(policy.global_burst)).cast("long")}
        )
        glob = _stateful(
            glob_in, _pass_key(running, F.col("shard").cast("string")),
            BucketProcessor("rate_m", "g_burst", "global_rate_limit"), start=start and start.global_,
        ).drop("g_burst")
    else:
        glob = tenant
    us = F.col("ts_us")
    with_window = glob.withColumn("window_us", us - F.pmod(us, F.lit(policy.window_us)))
    if policy.overload == "drop_oldest":
        if not event_time:
            raise ValueError("drop_oldest shedding on a stream needs event time (a watermark)")
        held = T._parse_datatype_string(HELD_SCHEMA)
        out_schema = T.StructType(held.fields + [T.StructField("verdict", T.StringType(), True)])
        narrow = with_window.select(*[f.name for f in held.fields], "verdict")
        shed = _stateful(
            narrow, _pass_key(running, _windows_key(policy.window_us, windows_held(policy.capacity))),
            DropOldestProcessor(policy.capacity, policy.window_us), "EventTime", out_schema,
        )
        return shed.withColumn("recv_ts", F.timestamp_micros("ts_us"))
    return _stateful(with_window, _pass_key(running, _windows_key(policy.window_us)),
                     RejectNewProcessor(policy.capacity, policy.window_us), start=start and start.kept)


def stream_admission(requests: DataFrame, tenants: DataFrame, policy: Policy,
                     watermark: str | None = None, start: Start | None = None) -> DataFrame:
    """Ledger rows (plus landing place, decode_error, window) of a stream from ``read_request_stream``.

    With ``start`` the first micro-batch goes on from the state of earlier admission.
    """
    if watermark is not None:
        requests = requests.withWatermark("recv_ts", watermark)
    facts = stream_facts(requests, auth.build_key_registry(tenants), policy, watermark is not None, start and start.seen)
    return stream_ledger_rows(facts, policy, watermark is not None, start)


def _write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/batch_id={batch_id}")


def _stored(decided: DataFrame, out_dir: str, batch_id: int) -> DataFrame:
    """Decided rows of one micro-batch as a table, for sinks that read them more than once.

    A table has no history.  Each task over persisted rows would report on every stateful
    stage behind them to Spark's driver, once more for each output.
    """
    _write_batch(decided, f"{out_dir}/decided", batch_id)
    return decided.sparkSession.read.schema(decided.schema).parquet(f"{out_dir}/decided/batch_id={batch_id}")


def ingest_writer(out_dir: str, topic: str):
    """foreachBatch sink: ledger, records of accepted rows, ok delivery rows, quarantine."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = _stored(batch, out_dir, batch_id)
        _write_batch(finish_ledger(batch), f"{out_dir}/ledger", batch_id)
        accepted = batch.where(F.col("verdict") == "accepted")
        # In ranges a tenant's records lie in few files, and those of a busy tenant are still written by several tasks.
        recs = records.to_records(with_payloads(accepted), topic).repartitionByRange("tenant", "signal", "request_id")
        _write_batch(recs, f"{out_dir}/records", batch_id, ("tenant", "signal"))
        # The records of this batch are committed: log their delivery.
        done = accepted.select(
            "request_id", F.lit(1).alias("attempt"),
            F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp").alias("done_ts"),
            F.lit("ok").alias("result"), F.lit(None).cast("string").alias("error_text"),
        )
        _write_batch(done, f"{out_dir}/deliveries", batch_id)
        bad = batch.where(F.col("verdict") == "malformed").select(
            "request_id", "recv_ts", "shard", "signal", "payload_bytes", F.col("decode_error").alias("error")
        )
        _write_batch(bad, f"{out_dir}/quarantine", batch_id)

    return write


Target = Callable[[DataFrame, int], DataFrame]


def forward_writer(target: Target, out_dir: str, topic: str):
    """foreachBatch sink: hand accepted requests' records to ``target``, keep its answers.

    ``target(records, batch_id)`` stores what it can and returns (request_id,
    error_text), with NULL for a stored record.  A refusal is final.  The
    answers of a batch replace those of its earlier attempt, so each request
    keeps one row though the target may see a record again after a restart.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.where(F.col("verdict") == "accepted").persist()
        try:
            recs = records.to_records(with_payloads(batch), topic)
            answers = target(recs, batch_id).select("request_id", "error_text", F.lit(True).alias("answered"))
            sent = recs.select("request_id", "tenant", "signal", F.octet_length("value").alias("value_bytes"))
            error = F.when(F.col("answered"), F.col("error_text")).otherwise("the target gave no answer")
            outcome = sent.join(answers, "request_id", "left").select(
                "request_id", "tenant", "signal", "value_bytes",
                F.when(error.isNull(), "ok").otherwise("error").alias("result"), error.alias("error_text"),
            )
            _write_batch(outcome, f"{out_dir}/outcomes", batch_id)
        finally:
            batch.unpersist()

    return write


def _size_answers(recs: DataFrame, max_bytes: int | None) -> DataFrame:
    too_large = F.lit(False) if max_bytes is None else F.octet_length("value") > F.lit(max_bytes)
    return recs.withColumn("error_text", F.when(too_large, "MESSAGE_TOO_LARGE"))


def file_target(path: str, max_bytes: int | None = None) -> Target:
    """Records as Parquet under ``path``; values longer than ``max_bytes`` are refused."""

    def store(recs: DataFrame, batch_id: int) -> DataFrame:
        answered = _size_answers(recs, max_bytes)
        _write_batch(answered.where(F.col("error_text").isNull()).drop("error_text"), path, batch_id)
        return answered.select("request_id", "error_text")

    return store


def kafka_target(options: dict[str, str], max_bytes: int | None = None) -> Target:
    """Records sent to Kafka with producer ``options``; values longer than ``max_bytes`` are refused.

    A failing broker fails the batch, and the next run sends it again.
    """

    def send(recs: DataFrame, batch_id: int) -> DataFrame:
        answered = _size_answers(recs, max_bytes)
        stored = answered.where(F.col("error_text").isNull())
        stored.select("key", "value", "headers", "topic").write.format("kafka").options(**options).save()
        return answered.select("request_id", "error_text")

    return send


PROGRESS_POLL_S = 10  # a query keeps the progress of its latest batches only


def finish(query: StreamingQuery, timeout_s: int | None = None) -> int:
    """Wait for a query to process its input; a result is never returned half done.

    Returns the number of rows dropped behind the watermark.
    """
    late: dict[int, int] = {}
    end = None if timeout_s is None else time.monotonic() + timeout_s
    done = False
    while not done:
        left = PROGRESS_POLL_S if end is None else min(PROGRESS_POLL_S, end - time.monotonic())
        if left <= 0:
            query.stop()
            raise TimeoutError(f"the stream had more than {timeout_s} s of work; run it again to go on")
        done = query.awaitTermination(left)
        for p in query.recentProgress:
            late[p.batchId] = sum(op.numRowsDroppedByWatermark for op in p.stateOperators)
    if query.exception() is not None:
        raise query.exception()
    return sum(late.values())


def held_rows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Rows that the open windows of a stopped drop_oldest query hold in its state."""
    ops = spark.read.format("state-metadata").load(checkpoint)
    # The shedding stage is the last of the query's processors.
    last = ops.where(F.lower("operatorName").contains("transformwithstate")).agg(F.min("operatorId")).first()[0]
    state = (spark.read.format("statestore").option("operatorId", last).option("stateVarName", "held")
             .load(checkpoint))
    return state.select("list_element.*")


def run_ingest(spark: SparkSession, source: str, tenants: DataFrame, policy: Policy, out_dir: str,
               max_files: int | None = None, timeout_s: int | None = None,
               target: Callable[[DataFrame, int], None] | None = None, max_bytes: int = BATCH_BYTES,
               start: Start | None = None, after_id: int | None = None) -> None:
    """Process everything available in ``source`` (resuming from the checkpoint) and stop.

    Without ``timeout_s`` this waits as long as it takes.  When a given timeout
    passes, the query is stopped and TimeoutError raised; the next call resumes.
    ``target(batch, batch_id)`` takes the decided rows of each micro-batch
    instead of the Parquet output, and gets payloads by ``with_payloads``; it may
    see a batch again after a failure.  ``start`` is the state that earlier
    admission left; requests up to ``after_id`` are skipped.
    """
    use_rocksdb_state(spark)
    requests = read_request_stream(spark, source, max_files, max_bytes)
    if after_id is not None:
        requests = requests.where(F.col("request_id") > F.lit(after_id))
    stream = stream_admission(requests, tenants, policy, start=start)
    query = (
        stream.writeStream.foreachBatch(target or ingest_writer(out_dir, policy.topic))
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    finish(query, timeout_s)


def read_output(spark: SparkSession, out_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """One output table of the stream job (all micro-batches)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())]))
    return reader.parquet(f"{out_dir}/{name}").drop("batch_id")

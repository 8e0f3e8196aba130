"""Compaction of the output topic: the same events in fewer and larger records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators import packs, payloads, records
from tollgate.plans import common
from tollgate.policy import DEFAULT_MAX_BYTES, DEFAULT_TOPIC
from tollgate.session import run_dir
from tollgate.sources import tables

#: The landing tables' largest request, and so the size of their packs.
PACK_BYTES = 65536


def compact_topic_records(spark: SparkSession, tables_dir: str, max_bytes: int = PACK_BYTES, output_dir: str | None = None) -> DataFrame:
    """Repack the topic into records of up to ``max_bytes`` per tenant and signal, losing no event.

    ``max_bytes`` of 0 or less means 4 MiB.  See ``compact``.
    """
    common.prepare(spark)
    return compact(tables.read_topic(spark, tables_dir), max_bytes, output_dir or run_dir(spark, "compact_topic_records"))


def compact(topic: DataFrame, max_bytes: int, out: str) -> DataFrame:
    """Write the packs of ``topic`` under ``out``, which must not exist yet, and return them.

    Records equal in tenant, signal and payload are one record.  Those of another
    signal or encoding, or that do not decode, go to ``out/quarantine`` as they are.
    ``out/records`` holds the packs with the key, headers and topic to publish them.

    Payloads are counted where they lie; only digests and sizes cross the shuffles that
    decide which record goes where, and each kept payload then moves to its pack.
    """
    spark = topic.sparkSession
    limit = max_bytes if max_bytes > 0 else DEFAULT_MAX_BYTES
    rows = records.read_records(topic).drop("request_id").withColumn("digest", F.sha2("payload", 256))
    known = F.col("signal").isin("metrics", "logs") & F.coalesce(F.col("encoding") == records.ENCODING, F.lit(True))
    sized = rows.withColumns({"size": F.octet_length("payload").cast("long"), "known": F.coalesce(known, F.lit(False))})
    counted = payloads.with_event_counts(sized, F.col("known"))
    counted.select("tenant", "signal", *packs.PLACE, "digest", "size", "n_events", "known", "decode_error").write.parquet(f"{out}/counts")
    counted = spark.read.parquet(f"{out}/counts")
    good = F.col("known") & F.col("decode_error").isNull()

    id_columns = [*packs.PLACE, "digest"]
    error = F.when(F.col("known"), F.col("decode_error")).otherwise("unknown signal or encoding").alias("error")
    rows.join(counted.where(~good).select(*id_columns, error), id_columns).write.parquet(f"{out}/quarantine")

    first = F.min(F.struct(*packs.PLACE)).alias("first")
    single = counted.where(good).groupBy("tenant", "signal", "digest").agg(first, F.first("size").alias("size"), F.first("n_events").alias("n_events"))
    numbered = packs.number_packs(single.select("tenant", "signal", "first.*", "digest", "size", "n_events"), limit)
    places = common.written(numbered.select(*id_columns, "n_events", "pack_no"), "compact_topic_records/places")
    packed = packs.join_payloads(rows.join(places, id_columns))
    published = records.to_records(
        packed.withColumns({"request_id": F.lit(None).cast("long"), "payload": F.col("value")}), DEFAULT_TOPIC,
        keep=("pack_no", "n_records", "n_events", "first_ts", "last_ts"),
    )
    published.drop("request_id").write.parquet(f"{out}/records")
    return spark.read.parquet(f"{out}/records").select(
        "tenant", "signal", "pack_no", "value", "n_records", "n_events", "first_ts", "last_ts"
    )

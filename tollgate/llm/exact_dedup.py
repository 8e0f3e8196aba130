"""Exact deduplication with stateful streaming over content digests.

Two texts are equal when they are identical after each run of white space is
replaced by one blank; a null text counts as empty.  A stream reads one narrow
row per document (digest, document id, locator) and keeps for every digest ever
seen the document that stays and the number of documents.  That state lies on
disk and never expires.  A digest alone does not decide: where one comes up
again, the full normalised texts behind it are compared, and where they differ
the texts themselves are grouped.

Of equal texts the smallest id stays, a null id only if there is no other.  Of
repeated rows with one id, exactly one stays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.llm.rows import only, row_key
from tollgate.session import cut_lineage, run_dir

#: State on disk; many small stores would otherwise reserve more disk than they fill.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalized(text: str) -> Column:
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(c: Column) -> Column:
    return F.sha2(c, 256)


def _rank(doc_id: str, locator: str) -> Column:
    """Orders documents by id, those without one last, and equal ids by locator."""
    return F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("doc_id"), F.col(locator).alias("locator"))


def remember(spark: SparkSession, feed: str, folder: str) -> DataFrame:
    """Stream the feed through the keyed state: digest, the document that stays, group size.

    ``folder`` holds the state; calling again with the same one goes on from
    there and reads only the files that the feed has gained.
    """
    known = {k: spark.conf.get(k, None) for k in STATE_STORE}
    for k, v in STATE_STORE.items():
        spark.conf.set(k, v)
    try:
        def states(rows: DataFrame) -> DataFrame:
            return rows.groupBy("digest").agg(F.min(_rank("doc_id", "locator")).alias("keep"), F.count("*").alias("group_size"))

        landed = spark.read.parquet(feed)
        states(landed.limit(0)).write.mode("ignore").parquet(f"{folder}/state/batch=-1")  # a feed without rows starts no batch
        state = states(spark.readStream.schema(landed.schema).parquet(feed))

        def save(changed: DataFrame, batch: int) -> None:
            changed.write.mode("overwrite").parquet(f"{folder}/state/batch={batch}")

        query = state.writeStream.outputMode("update").option("checkpointLocation", f"{folder}/progress")
        query.trigger(availableNow=True).foreachBatch(save).start().awaitTermination()
    finally:
        for k, v in known.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    # A digest is saved again whenever it grows: its size only rises and its first document only falls.
    saved = spark.read.parquet(f"{folder}/state")
    return saved.groupBy("digest").agg(F.min("keep").alias("keep"), F.max("group_size").alias("group_size"))


def decide(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, digest of the normalised text, and its row key."""
    spark = docs.sparkSession
    folder = run_dir(spark, "exact_dedup")
    digests = docs.select(F.col(doc_id).alias("doc_id"), digest(normalized(text)).alias("digest"), *row_key(doc_id, text))
    digests.withColumn("locator", F.monotonically_increasing_id()).write.parquet(f"{folder}/feed")
    feed = spark.read.parquet(f"{folder}/feed")
    # As a table of its own, so that a join on a digest with many copies can be split.
    state = cut_lineage(remember(spark, f"{folder}/feed", folder))
    rows = feed.join(state, "digest").select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("keep.locator") == F.col("locator")).alias("kept"),
        "digest",
        "_k",
        "_h",
    )
    # As eight bytes a digest, Spark can send the hits to the texts instead of moving all texts.
    state.where("group_size > 1").select(F.xxhash64("digest").alias("hit")).write.parquet(f"{folder}/hits")
    differing = unequal_digests(docs, text, digest, spark.read.parquet(f"{folder}/hits"))
    if differing:
        rows = rows.where(~F.col("digest").isin(differing)).unionByName(_by_text(docs, doc_id, text, digest, differing))
    return rows


def unequal_digests(docs: DataFrame, text: str, digest: Callable[[Column], Column], hits: DataFrame) -> list:
    """Digests that stand for more than one text, found by comparing all bytes.

    Only texts whose digest came up again take part; ``hits`` has the hashes of those
    digests.  Each task first merges its own copies, so a frequent text crosses the
    shuffle once per task.  With SHA-256 the result is empty.
    """
    texts = docs.select(normalized(text).alias("body")).withColumn("digest", digest(F.col("body")))
    again = texts.join(hits, F.xxhash64("digest") == F.col("hit"), "left_semi")
    different = again.groupBy("digest", "body").agg(F.lit(1).alias("one")).groupBy("digest").agg(F.count("*").alias("texts"))
    return [r.digest for r in different.where("texts > 1").select("digest").collect()]


def _by_text(docs: DataFrame, doc_id: str, text: str, digest: Callable[[Column], Column], differing: list) -> DataFrame:
    """The same decisions for the few documents whose digests collide, by their texts."""
    body = docs.select(F.col(doc_id).alias("doc_id"), normalized(text).alias("body"), F.monotonically_increasing_id().alias("locator"), *row_key(doc_id, text))
    body = body.withColumn("digest", digest(F.col("body"))).where(F.col("digest").isin(differing))
    same = Window.partitionBy("digest", "body")
    order = same.orderBy(F.col("doc_id").asc_nulls_last(), "locator")
    return body.select(
        "doc_id",
        F.first("doc_id").over(order).alias("keep_id"),
        F.count("*").over(same).alias("group_size"),
        (F.row_number().over(order) == 1).alias("kept"),
        "digest",
        "_k",
        "_h",
    )


def keep_first(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that stay, with all their columns."""
    return only(docs, decide(docs, doc_id, text).where("kept"), doc_id, text)

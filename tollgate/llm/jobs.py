"""The corpus jobs over landed tables: each takes the session and the folder of the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm import bit_signatures, collocations, decontaminate, exact_dedup, lang_id, near_dup, packing, periodic, pii, quality, substring_dedup, toxicity
from tollgate.session import ship_package
from tollgate.sources.tables import table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def crc_of(column: str):
    """Stable number of an id, for splitting rows into training and held-out folds."""
    return F.crc32(F.col(column).cast("string"))


def predicted_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document by a network trained on four fifths of the labelled ones."""
    docs = read(spark, tables_dir, "documents")
    held_out = F.coalesce(crc_of("doc_id") % 5 == 0, F.lit(False))
    network = lang_id.train(docs.where(~held_out))
    return lang_id.predict(docs, network, {"doc_id": F.col("doc_id"), "held_out": held_out})


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the one that stays among its exact copies."""
    rows = exact_dedup.decide(read(spark, tables_dir, "documents"))
    return rows.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and number of near duplicates of every document."""
    return near_dup.near_duplicates(read(spark, tables_dir, "documents")).drop("_k", "_h")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in a ten-word window of a benchmark item, and those items.

    ``n_near_items`` counts further items of which a window occurs with words one place off.
    """
    found = decontaminate.overlaps(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"), slop=1)
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
        F.size("near_items").cast("bigint").alias("n_near_items"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of token sequences with little padding."""
    return packing.pack(read(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    held_out = F.coalesce(crc_of("doc_id") % 4 == 2, F.lit(False))
    scorer = toxicity.train(docs, labels.where(~held_out))
    found = toxicity.score(docs, scorer, {"doc_id": F.col("doc_id"), "held_out": held_out})
    return found.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def pseudonymized(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms under ``key`` or the session's ``spark.tollgate.pseudonym.key``."""
    key = key or spark.conf.get("spark.tollgate.pseudonym.key", "")
    return pii.pseudonymize(read(spark, tables_dir, "documents"), key).select("doc_id", "text", "n_pseudonyms")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; its source is the site, and the site's part in one language the path."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    return quality.quality(docs, quality.train(docs, labels), F.col("doc_id"), F.col("source"), F.col("lang"))


def without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in passages that occur elsewhere, and what stays without them."""
    return substring_dedup.remove_repeats(read(spark, tables_dir, "documents"))


def phrases_of_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases that are most typical of every language."""
    return collocations.collocations(read(spark, tables_dir, "documents"))


def alike_by_bits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their word triples."""
    return bit_signatures.near_duplicates(read(spark, tables_dir, "documents"))


def repetition(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in every document: their number, the strongest one, and digests of all runs and of the text without them."""
    ship_package(docs.sparkSession)
    rows = periodic.periodic_runs(docs).withColumn("strongest", periodic.strongest())
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return rows.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "strongest.*",
        F.floor(F.col("strongest.length") * 1000 / F.col("strongest.period")).cast("bigint").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )

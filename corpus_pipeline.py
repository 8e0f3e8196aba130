"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, and its result is
written as Parquet before the next one reads it, so a lost executor or a
restart repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm import decontaminate, exact_dedup, jobs, lang_id, near_dup, packing
from tollgate.llm.rows import only, row_key
from tollgate.session import run_dir, ship_package


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled documents know; those without a letter go."""
    ship_package(spark)
    network = lang_id.train(docs)
    k, h = row_key()
    found = lang_id.predict(docs, network, {"_k": k, "_h": h})
    return only(docs, found.where(F.col("lang_pred") != lang_id.UNKNOWN))


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    ship_package(spark)
    return exact_dedup.keep_first(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    ship_package(spark)
    return near_dup.keep_one(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no ten-word passage of a benchmark item."""
    return decontaminate.clean(docs, jobs.read(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents as pieces of token sequences."""
    ship_package(spark)
    return packing.pack(docs)


STAGES = [
    ("language ID", known_language),
    ("exact dedup", without_exact_copies),
    ("n-gram Jaccard join", without_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = jobs.read(spark, sf_dir, "documents")
    folder = run_dir(spark, "pipeline")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs

"""Rows of a documents table as narrow keys, connected groups, and groups inside Arrow streams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.session import cut_lineage


def row_key(doc_id: str = "doc_id", text: str = "text") -> tuple[Column, Column]:
    """Id and text hash, never null, as ``_k`` and ``_h``: rows that share both are copies of one row."""
    return F.coalesce(F.col(doc_id).cast("string"), F.lit("")).alias("_k"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("_h")


def only(docs: DataFrame, stay: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose key is in ``stay``, one of each set of repeated rows, with their columns."""
    k, h = row_key(doc_id, text)
    found = docs.select(F.struct("*").alias("_doc"), k, h).join(stay.select("_k", "_h").distinct(), ["_k", "_h"], "left_semi")
    copy = F.row_number().over(Window.partitionBy("_k", "_h").orderBy("_h"))
    return found.withColumn("_copy", copy).where("_copy = 1").select("_doc.*")


def components(edges: DataFrame) -> DataFrame:
    """Connected groups of an undirected graph given as columns a, b: one row (node, root) per node.

    The root is the smallest node of the group.  Alternates two steps that hang
    each node's neighbours under its smallest one, until nothing changes; the
    edges never outnumber those given, and no node's neighbours are gathered.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = cut_lineage(edges)
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = edges.groupBy("a").agg(F.min("b").alias("m"))
        below = edges.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        edges = cut_lineage(below.unionByName(low.select("a", F.col("m").alias("b"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Groups of consecutive rows with equal ``keys`` from batches that are sorted by them."""
    open_parts: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        cols = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(batch.num_rows, bool)
        for c in cols:
            change[1:] |= c[1:] != c[:-1]
        cuts = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
        if open_parts and tuple(c[0] for c in cols) != last:
            yield pa.Table.from_batches(open_parts)
            open_parts = []
        for start, end in zip(cuts, cuts[1:]):
            open_parts.append(batch.slice(start, end - start))
            if end < batch.num_rows:
                yield pa.Table.from_batches(open_parts)
                open_parts = []
        last = tuple(c[-1] for c in cols)
    if open_parts:
        yield pa.Table.from_batches(open_parts)

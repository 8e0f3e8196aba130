"""Near duplicates: a join of documents by the Jaccard similarity of their word n-grams.

1. Each document becomes a short MinHash signature; documents with the same
   n-grams are one *set* from here on.
2. Sets that agree in all values of a band are candidates.  Their signatures are
   compared a few values at a time, and a pair is dropped as soon as the
   posterior probability that it reaches the threshold falls below a tolerance.
3. Connected candidates come together once, with all their n-grams, and every
   pair of them is verified exactly.

Pairs are never written out: a task returns how many documents each set is
linked to and one link per set that holds its group together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.llm import text as tx
from tollgate.llm.rows import components, only, row_key, runs
from tollgate.session import cut_lineage, run_dir

WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 14, 4
HASHES = 64
STEP = 16
#: A pair is dropped when it reaches the threshold with less than this probability.
TOLERANCE = 1e-4
#: Sets of one group that a task verifies against as many others; larger groups take several tasks.
BLOCK = 512
#: The same for signatures of one band bucket, which are far smaller.
BUCKET_BLOCK = 8192

_FOLD = tx.lower_ascii()
_IN_WORD = tx.word_bytes(bytes([*range(48), *range(58, 97), *range(123, 128)]))
_RNG = np.random.default_rng(11)
_MULTIPLY = _RNG.integers(1, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ADD = _RNG.integers(1, 1 << 63, HASHES, dtype=np.uint64)


def shingles(texts: pa.Array, k: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word k-grams, text after text, and where each text's begin.

    Words ignore the case of A-Z and ASCII punctuation.  A text of fewer than k
    words, but not none, has one gram of all its words.
    """
    words = tx.split_words(texts, _IN_WORD, _FOLD)
    counts, first = words.counts, words.first[:-1]
    use = words.inside(k)
    grams = words.grams(k)
    for n in range(1, k):
        short = first[counts == n]
        if len(short):
            grams[short] = words.grams(n)[short]
            use[short] = True
    per_text = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    return grams[use], np.concatenate([[0], np.cumsum(per_text)])


def signatures(grams: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """MinHash values, band keys and a 128-bit digest of each text that has grams."""
    some = np.flatnonzero(np.diff(at))
    starts = at[some]
    if not len(some):
        return np.zeros((0, HASHES), np.uint32), np.zeros((0, BANDS), np.int64), np.zeros((0, 2), np.uint64)
    low = np.empty((len(some), HASHES), np.uint32)
    for i in range(HASHES):
        low[:, i] = np.minimum.reduceat(((grams * _MULTIPLY[i] + _ADD[i]) >> np.uint64(32)).astype(np.uint32), starts)
    bands = np.zeros((len(some), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for r in range(BAND_ROWS):
        bands = tx.mix(bands ^ low[:, r : BANDS * BAND_ROWS : BAND_ROWS].astype(np.uint64))
    digest = np.stack([np.add.reduceat(grams, starts), np.add.reduceat(tx.mix(grams), starts)], 1)
    return low, bands.view(np.int64), digest


@lru_cache
def fewest_matches(threshold: float = SIMILARITY, tolerance: float = TOLERANCE) -> list[int]:
    """For 16, 32, ... compared values: the fewest matches with which a pair may still reach the threshold.

    With a uniform prior, the similarity after m matches in n values is
    Beta(m + 1, n - m + 1), whose tail is a binomial sum.
    """
    out = []
    for n in range(STEP, HASHES + 1, STEP):
        tail, m = 0.0, -1
        while tail < tolerance:
            m += 1
            tail += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def candidates(sigs: np.ndarray) -> np.ndarray:
    """The group of each signature, where pairs that survive the pruning are linked."""
    least = fewest_matches()
    n = len(sigs)
    group = np.full(n, -1)
    free = np.arange(n)
    for seed in range(n):
        if group[seed] >= 0:
            continue
        group[seed] = seed
        free = free[free != seed]
        todo = [seed]
        while todo and len(free):
            one = todo.pop()
            pairs, same = free, np.zeros(len(free), int)
            for step, need in enumerate(least):
                cols = slice(step * STEP, (step + 1) * STEP)
                same = same + (sigs[pairs, cols] == sigs[one, cols]).sum(1)
                pairs, same = pairs[same >= need], same[same >= need]
            group[pairs] = seed
            todo.extend(pairs.tolist())
            free = free[group[free] < 0]
    return group


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in tx.slices(batches, "text"):
        grams, at = shingles(part.column("text"))
        low, bands, digest = signatures(grams, at)
        some = np.flatnonzero(np.diff(at))
        raw, flat = np.ascontiguousarray(digest).tobytes(), (low & 0xFF).astype(np.uint8).tobytes()
        none = [None] * part.num_rows
        cols = {"digest": list(none), "signature": list(none), "bands": list(none)}
        for i, row in enumerate(some.tolist()):
            cols["digest"][row] = raw[i * 16 : i * 16 + 16]
            cols["signature"][row] = flat[i * HASHES : (i + 1) * HASHES]
            cols["bands"][row] = bands[i]
        yield pa.RecordBatch.from_arrays(
            [
                part.column("doc_id"),
                part.column("_k"),
                part.column("_h"),
                pa.array(cols["digest"], pa.binary()),
                pa.array(cols["signature"], pa.binary()),
                pa.array(cols["bands"], pa.list_(pa.int64())),
            ],
            names=["doc_id", "_k", "_h", "digest", "signature", "bands"],
        )


def in_blocks(rows: DataFrame, size: Column, block: int) -> DataFrame:
    """Rows of groups of ``size`` members, repeated so that any two of a group meet.

    Each row falls on a ``side`` of its group and comes once for every side that
    it has to meet; the rows of one pair of sides (i, j) are about two blocks at most.
    """
    sides = F.ceil(size / block).cast("int")
    rows = rows.withColumn("side", F.pmod(F.xxhash64("node"), sides).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), sides - 1)))
    return rows.withColumn("i", F.least("side", "other")).withColumn("j", F.greatest("side", "other")).drop("other")


def band_buckets(sets: DataFrame, folder: str, block: int) -> DataFrame:
    """Signatures by band value; values that very many different texts share are divided.

    Only the few large buckets are written down, so the join with them is
    usually a broadcast that Spark chooses by the size of the files.
    """
    spark = sets.sparkSession
    rows = sets.select(F.explode("bands").alias("band"), "node", "signature")
    rows.groupBy("band").agg(F.count("*").alias("in_band")).where(F.col("in_band") > block).write.parquet(f"{folder}/large_buckets")
    rows = rows.join(spark.read.parquet(f"{folder}/large_buckets"), "band", "left")
    return in_blocks(rows, F.coalesce("in_band", F.lit(1)), block).select("band", "i", "j", "node", "signature")


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate links of each band bucket, as one link per set to the first of its group."""
    a, b = [], []
    for bucket in runs(batches, ["band", "i", "j"]):
        if bucket.num_rows < 2:
            continue
        ids = bucket.column("node").to_numpy()
        sigs = np.frombuffer(b"".join(bucket.column("signature").to_pylist()), np.uint8).reshape(-1, HASHES)
        group = candidates(sigs)
        linked = group != np.arange(len(ids))
        a.append(ids[linked])
        b.append(ids[group[linked]])
        if len(a) >= 4096:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])
            a, b = [], []
    if a:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct n-grams of each candidate's text, once for all repeated rows that a task reads."""
    seen: set[int] = set()
    for part in tx.slices(batches, "text"):
        new = []
        for node in part.column("node").to_pylist():
            new.append(node not in seen)
            seen.add(node)
        part = part.filter(pa.array(new, pa.bool_()))
        grams, at = shingles(part.column("text"))
        sets = [np.unique(grams[i:j]).tobytes() for i, j in zip(at, at[1:])]
        yield pa.RecordBatch.from_arrays([part.column("node"), part.column("grams_of"), part.column("size"), part.column("copies"), pa.array(sets, pa.binary())], names=["node", "cluster", "size", "copies", "grams"])


def overlaps(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many grams each pair of sets shares, exactly, by products of membership matrices."""
    _, where = np.unique(np.concatenate(sets), return_inverse=True)
    of = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(where, kind="stable")
    where, of = where[order], of[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(where[-1]) + 1 if len(where) else 0, columns):
        i, j = np.searchsorted(where, [low, low + columns])
        member = np.zeros((len(sets), columns), np.float32)
        member[of[i:j], where[i:j] - low] = 1
        shared += member @ member.T
    return shared


def _roots(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row of a symmetric link matrix is connected with."""
    root = ids.copy()
    while True:
        best = np.minimum(root, np.where(linked, root[None, :], np.iinfo(np.int64).max).min(1))
        if (best == root).all():
            return root
        root = best


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in runs(batches, ["cluster", "i", "j"]):
        # Repeated rows that several tasks read come once from each, next to each other.
        node = group.column("node").to_numpy()
        group = group.filter(pa.array(np.append(True, node[1:] != node[:-1])))
        ids, copies, side = (group.column(c).to_numpy() for c in ("node", "copies", "side"))
        sets = [np.frombuffer(x, np.uint64) for x in group.column("grams").to_pylist()]
        size = np.array([len(s) for s in sets], np.float32)
        shared = overlaps(sets)
        linked = shared >= np.float32(SIMILARITY) * (size[:, None] + size[None, :] - shared) - 1e-3
        np.fill_diagonal(linked, False)
        i, j = group.column("i")[0].as_py(), group.column("j")[0].as_py()
        counted = linked if i == j else linked & (side[:, None] != side[None, :])
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(_roots(linked, ids)), pa.array(counted @ copies)], names=["a", "b", "links"])


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, class_id, class_size, n_links, kept, and its row key.

    ``n_links`` counts the other documents whose similarity is at least 0.8;
    documents connected by such links form a class, named by its smallest
    doc_id, and that document is the one ``kept``.  A text without words (null,
    empty) has no links and stays.  Repeated rows link to each other.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "near_dup")
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), *row_key(doc_id, text))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    described = docs.mapInArrow(_describe, f"doc_id {id_type}, _k string, _h bigint, digest binary, signature binary, bands array<bigint>")
    described.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/documents")
    described = spark.read.parquet(f"{folder}/documents")

    sets = described.where("digest is not null").groupBy("digest").agg(
        F.min("row").alias("node"), F.count("*").alias("copies"), F.min_by(F.struct("_k", "_h", "signature", "bands"), "row").alias("s")
    )
    sets.select("digest", "node", "copies", "s.*").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    buckets = band_buckets(sets, folder, BUCKET_BLOCK).repartition("band", "i", "j").sortWithinPartitions("band", "i", "j", "node")
    clusters = components(buckets.mapInArrow(_match, "a bigint, b bigint")).withColumnRenamed("root", "cluster")
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("size"))
    members = sets.select("node", "copies", "_k", "_h").join(clusters, "node").join(sizes, "cluster")

    wanted = docs.select("text", "_k", "_h").join(members.withColumnRenamed("cluster", "grams_of"), ["_k", "_h"])
    grams = wanted.mapInArrow(_sets, "node bigint, cluster bigint, size bigint, copies bigint, grams binary")
    grams = in_blocks(grams, F.col("size"), BLOCK)
    grams = grams.repartition("cluster", "i", "j").sortWithinPartitions("cluster", "i", "j", "node")
    grams.mapInArrow(_verify, "a bigint, b bigint, links bigint").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    found = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")).join(components(links.select("a", "b")), "node", "left")
    of_set = sets.select("digest", "node", "copies").join(found, "node", "left")
    of_set = of_set.select("digest", F.coalesce("root", "node").alias("class"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    rows = described.select("doc_id", "_k", "_h", "digest", "row").join(of_set, "digest", "left")
    rows = rows.withColumn("class", F.coalesce("class", "row")).withColumn("n_links", F.coalesce("n_links", F.lit(0)).cast("bigint"))
    first = F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("doc_id"), F.col("row").alias("row"))
    classes = rows.groupBy("class").agg(F.min(first).alias("first"), F.count("*").alias("class_size"))
    classes = cut_lineage(classes)  # so that the join on a large class can be split
    return rows.join(classes, "class").select(
        "doc_id", F.col("first.doc_id").alias("class_id"), "class_size", "n_links", (F.col("first.row") == F.col("row")).alias("kept"), "_k", "_h"
    )


def keep_one(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each class, with all columns."""
    return only(docs, near_duplicates(docs, doc_id, text).where("kept"), doc_id, text)

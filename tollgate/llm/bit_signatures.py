"""Near duplicates by b-bit MinHash: two bits of each minimum are enough to compare documents.

1. Each document becomes its set of word shingles; documents with equal sets are
   one *set* from here on.  Of 128 minima only the lowest two bits are kept,
   packed into 32 bytes; hashes of five whole minima each are the band keys.
2. Sets with an equal band key are candidates.  The bits in which two signatures
   agree, less those that agree by chance, estimate their similarity.
3. Connected candidates come together with their full shingle sets, and only
   links that hold on these count.

No pairs are written: a search from set to set finds the connected groups, and
each set names the first of its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm import text as tx
from tollgate.llm.near_dup import band_buckets, in_blocks
from tollgate.llm.rows import components, row_key, runs
from tollgate.session import cut_lineage, run_dir

SHINGLE = 3
PERCENT = 85
BITS = 2
HASHES = 128
BANDS, BAND_ROWS = 25, 5
#: Estimates may lie this many standard deviations below the threshold.
SLACK = 5
#: Signatures that a task compares with as many others, and shingles that it verifies against as many.
BUCKET_BLOCK = 8192
SHINGLE_BLOCK = 1 << 19

_FOLD = tx.lower_ascii()
_IN_WORD = tx.word_bytes(tx.SPACES)
_RNG = np.random.default_rng(29)
_MULTIPLY = _RNG.integers(1, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ADD = _RNG.integers(1, 1 << 63, HASHES, dtype=np.uint64)
_PER_WORD = 64 // BITS
_ONE_OF_EACH = np.uint64(sum(1 << i for i in range(0, 64, BITS)))


def shingle_sets(texts: pa.Array, k: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct word k-grams, text after text, and where each text's begin.

    A text of fewer than k words, but not none, has its whole word sequence as the only one.
    """
    words = tx.split_words(texts, _IN_WORD, _FOLD)
    grams, sets = words.grams(k), []
    shorter = {n: words.grams(n) for n in range(1, k) if (words.counts == n).any()}
    for first, n in zip(words.first.tolist(), words.counts.tolist()):
        sets.append(np.unique(grams[first : first + n - k + 1]) if n >= k else shorter[n][first : first + 1] if n else grams[:0])
    at = np.cumsum([0, *map(len, sets)])
    return np.concatenate([grams[:0], *sets]), at


def signatures(grams: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed low bits of the minima, and the band keys, of the sets that begin at ``starts``."""
    packed = np.zeros((len(starts), HASHES // _PER_WORD), np.uint64)
    bands = np.zeros((len(starts), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    if not len(starts):
        return packed, bands.view(np.int64)
    for i in range(HASHES):
        least = np.minimum.reduceat(((grams * _MULTIPLY[i] + _ADD[i]) >> np.uint64(32)).astype(np.uint32), starts).astype(np.uint64)
        packed[:, i // _PER_WORD] |= (least & np.uint64((1 << BITS) - 1)) << np.uint64(i % _PER_WORD * BITS)
        if i < BANDS * BAND_ROWS:
            bands[:, i // BAND_ROWS] = tx.mix(bands[:, i // BAND_ROWS] ^ least)
    return packed, bands.view(np.int64)


def similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated similarity of a packed signature with others, corrected for values that agree by chance."""
    differ = one ^ others
    for shift in range(1, BITS):
        differ = differ | (differ >> np.uint64(shift))
    agree = 1 - np.bitwise_count(differ & _ONE_OF_EACH).sum(1) / HASHES
    chance = 0.5**BITS
    return (agree - chance) / (1 - chance)


def least_estimate(percent: int = PERCENT) -> float:
    """The estimate from which on a pair may reach the threshold."""
    chance = 0.5**BITS
    agree = chance + (1 - chance) * percent / 100
    return percent / 100 - SLACK * (agree * (1 - agree) / HASHES) ** 0.5 / (1 - chance)


def connected(n: int, neighbours) -> np.ndarray:
    """The first member of each one's group, where ``neighbours(i, free)`` marks those of ``free`` linked to i."""
    group, free = np.arange(n), np.arange(n)
    while len(free):
        seed, free = free[0], free[1:]
        todo = [seed]
        while todo and len(free):
            near = neighbours(todo.pop(), free)
            group[free[near]] = seed
            todo.extend(free[near].tolist())
            free = free[~near]
    return group


def verified(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """Groups of sets connected by links that hold on the full sets.

    Each shingle lists the sets that hold it, so one pass over a set's shingles
    gives its exact intersections with all others.
    """
    size = np.array([len(s) for s in sets])
    _, shingle, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    by_shingle = np.repeat(np.arange(len(sets)), size)[np.argsort(shingle, kind="stable")]
    begin, at = np.cumsum(holders) - holders, np.cumsum(size) - size

    def neighbours(i: int, free: np.ndarray) -> np.ndarray:
        own = shingle[at[i] : at[i] + size[i]]
        n = holders[own]
        listed = np.repeat(begin[own] - np.cumsum(n) + n, n) + np.arange(n.sum())
        shared = np.bincount(by_shingle[listed], minlength=len(sets))[free]
        return 100 * shared >= percent * (size[i] + size[free] - shared)

    return connected(len(sets), neighbours)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in tx.slices(batches, "text"):
        grams, at = shingle_sets(part.column("text"))
        size = np.diff(at)
        some = np.flatnonzero(size)
        packed, bands = signatures(grams, at[some])
        columns: dict[str, list] = {name: [None] * len(size) for name in ("digest", "signature", "bands")}
        if len(some):
            digests = np.stack([np.add.reduceat(grams, at[some]), np.add.reduceat(tx.mix(grams), at[some])], 1)
            for i, row in enumerate(some.tolist()):
                columns["digest"][row], columns["signature"][row], columns["bands"][row] = digests[i].tobytes(), packed[i].tobytes(), bands[i]
        kinds = {"digest": pa.binary(), "signature": pa.binary(), "bands": pa.list_(pa.int64())}
        yield pa.RecordBatch.from_arrays(
            [*(part.column(c) for c in ("doc_id", "_k", "_h")), pa.array(size, pa.int64()), *(pa.array(columns[c], kind) for c, kind in kinds.items())],
            names=["doc_id", "_k", "_h", "n_shingles", *kinds],
        )


def _links(ids: np.ndarray, group: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[group])], names=["a", "b"])


def _estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidates of each band key, each with the first of its group."""
    least, found = least_estimate(), []
    for bucket in runs(batches, ["band", "i", "j"]):
        if bucket.num_rows > 1:
            bits = np.frombuffer(b"".join(bucket.column("signature").to_pylist()), np.uint64).reshape(bucket.num_rows, -1)
            group = connected(len(bits), lambda i, free: similarity(bits[i], bits[free]) >= least)
            linked = group != np.arange(len(group))
            ids = bucket.column("node").to_numpy()
            found.append((ids[linked], ids[group[linked]]))
        if len(found) >= 4096:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["a", "b"])
            found = []
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["a", "b"])


def _with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in tx.slices(batches, "text"):
        grams, at = shingle_sets(part.column("text"))
        sets = [grams[i:j].tobytes() for i, j in zip(at, at[1:])]
        yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("node", "cluster", "size")), pa.array(sets, pa.binary())], names=["node", "cluster", "size", "shingles"])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for cluster in runs(batches, ["cluster", "i", "j"]):
        ids = cluster.column("node").to_numpy()
        once = np.append(True, ids[1:] != ids[:-1])  # repeated rows bring one set several times
        sets = [np.frombuffer(x, np.uint64) for x, use in zip(cluster.column("shingles").to_pylist(), once) if use]
        yield _links(ids[once], verified(sets))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked when at least 85% of the distinct word triples of both
    together are in both; ``component_id`` is the smallest doc_id reachable over
    links, and that document is ``kept``.  A text without words (null, empty) has
    no shingles and no links and stays.  Repeated rows are linked, and one stays.
    Null ids come last.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "bit_signatures")
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), *row_key(doc_id, text))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    described = docs.mapInArrow(_describe, f"doc_id {id_type}, _k string, _h bigint, n_shingles bigint, digest binary, signature binary, bands array<bigint>")
    described.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/documents")
    described = spark.read.parquet(f"{folder}/documents")

    first = F.min_by(F.struct("_k", "_h", "n_shingles", "signature", "bands"), "row").alias("first")
    sets = described.where("digest is not null").groupBy("digest").agg(F.min("row").alias("node"), first)
    sets.select("digest", "node", "first.*").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    buckets = band_buckets(sets, folder, BUCKET_BLOCK).repartition("band", "i", "j").sortWithinPartitions("band", "i", "j")
    clusters = components(buckets.mapInArrow(_estimate, "a bigint, b bigint")).withColumnRenamed("root", "cluster")
    members = sets.select("node", "_k", "_h", "n_shingles").join(clusters, "node")
    members = members.join(members.groupBy("cluster").agg(F.sum("n_shingles").alias("size")), "cluster")

    wanted = docs.select("text", "_k", "_h").join(members.drop("n_shingles"), ["_k", "_h"])
    whole = in_blocks(wanted.mapInArrow(_with_shingles, "node bigint, cluster bigint, size bigint, shingles binary"), F.col("size"), SHINGLE_BLOCK)
    whole = whole.repartition("cluster", "i", "j").sortWithinPartitions("cluster", "i", "j", "node")
    groups = components(whole.mapInArrow(_verify, "a bigint, b bigint"))

    of_set = sets.select("digest", "node").join(groups, "node", "left").select("digest", F.coalesce("root", "node").alias("class"))
    rows = described.select("doc_id", "n_shingles", "digest", "row").join(of_set, "digest", "left").withColumn("class", F.coalesce("class", "row"))
    smallest = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("doc_id"), F.col("row").alias("row"))).alias("first")
    classes = cut_lineage(rows.groupBy("class").agg(smallest))  # so that the join on a large class can be split
    return rows.join(classes, "class").select("doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), (F.col("first.row") == F.col("row")).alias("kept"))

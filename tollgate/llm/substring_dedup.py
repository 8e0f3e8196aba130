"""Removal of passages that occur more than once anywhere in the corpus.

Every window of ``WINDOW`` consecutive words is judged.  Windows that are equal
share their *anchor*, the 8-word group with the smallest hash in them, so the
corpus is divided by anchor: consecutive windows with one anchor form a run, and
only runs whose anchor occurs elsewhere are looked at again.  Their words go to
a shard chosen by the anchor, each distinct run once.  A shard builds an
FM-index of its runs and streams the same runs through it; backward search over
the wavelet tree gives matching statistics, from which follow the windows that
occur at least twice.

An anchor that very many distinct runs share, as in a common notice within
ever new surroundings, would fill one shard.  The windows of its runs are counted
by their digests instead, so that no task holds all runs of an anchor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm import text as tx
from tollgate.llm.fm_index import FMIndex
from tollgate.llm.rows import row_key
from tollgate.session import cut_lineage, run_dir

WINDOW = 35
ANCHOR = 8
#: Distinct runs of one anchor from which on their windows are counted one by one.
COMMON = 5_000
#: Bytes of passages from which on an index is closed at the next anchor.
INDEX_BYTES = 2_000_000

_IN_WORD = tx.word_bytes(tx.SPACES)
_RUN = "anchor:bigint,span:bigint,start:int,windows:int"
_PACKED_SLICE = tx.SLICE_BYTES // 3


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest value, the first of equal ones, in each stretch of ``width`` values."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    at, size = np.arange(len(values)), 1

    def better(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(values[b] < values[a], b, a)

    while size * 2 <= width:
        at = better(at[:-size], at[size:])
        size *= 2
    return better(at[:n], at[width - size : width - size + n])


def window_runs(words: tx.Words) -> tuple[np.ndarray, ...]:
    """Runs of consecutive windows with one anchor: text, first word, number of windows, anchor hash, hash of all words."""
    grams = words.grams(ANCHOR)
    anchor = lowest(grams, WINDOW - ANCHOR + 1)
    start = np.flatnonzero(words.inside(WINDOW))
    anchor = anchor[start]
    new = np.ones(len(start), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    windows = np.diff(np.append(first, len(start)))
    begin = start[first]
    return np.searchsorted(words.first, begin, "right") - 1, begin, windows, grams[anchor[first]], words.spans(begin, begin + windows + WINDOW - 1)


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document as it is, without removals, and the anchors of its runs."""
    for part in tx.slices(batches, "text"):
        words = tx.split_words(part.column("text"), _IN_WORD)
        raw, off = tx.bytes_of(part.column("text"))
        raw = raw.tobytes()
        whole = [_digest(raw[a:b].split()) for a, b in zip(off.tolist(), off[1:].tolist())]
        doc, _, _, anchor, _ = window_runs(words)
        at = pa.array(np.searchsorted(doc, np.arange(part.num_rows + 1)).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), part.column("row"), pa.array(words.counts), pa.array(whole), pa.ListArray.from_arrays(at, pa.array(anchor.view(np.int64)))],
            names=["doc_id", "row", "n_words", "sha256", "anchors"],
        )


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts in compressed form, as they are about to cross several shuffles."""
    squeeze = zstandard.ZstdCompressor(level=1).compress
    for part in tx.slices(batches, "text"):
        packed = [squeeze((t or "").encode()) for t in part.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("row"), pa.array(packed, pa.binary())], names=["doc_id", "row", "packed"])


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of each document whose anchors are among those it shares."""
    unpack = zstandard.ZstdDecompressor().decompress
    for part in tx.slices(batches, "packed", _PACKED_SLICE):
        words = tx.split_words(pa.array([unpack(x) for x in part.column("packed").to_pylist()], pa.binary()), _IN_WORD)
        doc, begin, windows, anchor, span = window_runs(words)
        shared = np.unique(part.column("anchors").flatten().to_numpy())
        use = np.isin(anchor.view(np.int64), shared)
        doc, begin, windows, anchor, span = (x[use] for x in (doc, begin, windows, anchor, span))
        rows = pa.StructArray.from_arrays(
            [pa.array(anchor.view(np.int64)), pa.array(span.view(np.int64)), pa.array((begin - words.first[doc]).astype(np.int32)), pa.array(windows.astype(np.int32))],
            names=["anchor", "span", "start", "windows"],
        )
        at = pa.array(np.searchsorted(doc, np.arange(part.num_rows + 1)).astype(np.int32))
        yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.ListArray.from_arrays(at, rows)], names=["doc_id", "row", "packed", "runs"])


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of the runs that a document stands for."""
    names = ["anchor", "span", "twice", "words"]
    unpack = zstandard.ZstdDecompressor().decompress
    for part in tx.slices(batches, "packed", _PACKED_SLICE):
        rows: list[tuple] = []
        for packed, runs in zip(part.column("packed").to_pylist(), part.column("runs").to_pylist()):
            words = unpack(packed).split()
            for r in runs:
                rows.append((r["anchor"], r["span"], r["twice"], b" ".join(words[r["start"] : r["start"] + r["windows"] + WINDOW - 1])))
        if rows:
            kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of all windows of the runs that a document stands for, and where in the run they begin."""
    names = ["window", "anchor", "span", "at", "twice"]
    unpack = zstandard.ZstdDecompressor().decompress
    for part in tx.slices(batches, "packed", _PACKED_SLICE):
        rows: list[tuple] = []
        for packed, runs in zip(part.column("packed").to_pylist(), part.column("runs").to_pylist()):
            words = unpack(packed).split()
            for r in runs:
                for at in range(r["windows"]):
                    window = b" ".join(words[r["start"] + at : r["start"] + at + WINDOW])
                    rows.append((hashlib.blake2b(window, digest_size=16).digest(), r["anchor"], r["span"], at, r["twice"]))
        if rows:
            kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int32(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def count_windows(windows: DataFrame) -> DataFrame:
    """What repeated windows cover of each run, as ``_search`` returns it.

    Equal windows are counted where they are before they cross a shuffle, and
    the join with the repeated ones can be split where one window is in very many runs.
    """
    times = F.sum(F.when(F.col("twice"), 2).otherwise(1))
    again = windows.groupBy("window").agg(times.alias("times")).where("times > 1").select("window")
    covered = windows.join(cut_lineage(again), "window").groupBy("anchor", "span")
    return covered.agg(F.min("at").alias("low"), (F.max("at") + WINDOW).cast("int").alias("high"))


def repeated(index: FMIndex, text: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of each passage that repeated windows cover; empty (start = end) where there are none.

    A passage is shorter than two windows, so the first and the last repeated
    window together cover all between them.  A window whose last words are rare
    rules out every window that holds them.
    """
    first, last = start.copy(), end.copy()
    todo = np.flatnonzero(end - start >= WINDOW)
    none = np.ones(len(start), bool)
    while len(todo):
        reach = index.repeated_from(text, first[todo], first[todo] + WINDOW)
        good = reach == first[todo]
        none[todo[good]] = False
        first[todo] = reach
        todo = todo[~good]
        todo = todo[first[todo] + WINDOW <= end[todo]]
    first[none] = last[none] = start[none]
    todo = np.flatnonzero(~none)
    while len(todo):
        good = index.repeated_from(text, last[todo] - WINDOW, last[todo]) == last[todo] - WINDOW
        todo = todo[~good]
        last[todo] -= 1
    return first, last


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index the passages of a shard and find their repeated words."""

    def shard(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts).combine_chunks()
        words = tx.split_words(rows.column("words").chunk(0), _IN_WORD)
        _, symbol = np.unique(words.hashes, return_inverse=True)
        start = words.first[:-1] + np.arange(rows.num_rows)
        text = np.zeros(len(symbol) + rows.num_rows, np.int64)
        text[np.arange(len(symbol)) + words.text_of()] = symbol + 1
        end = start + words.counts
        # A run that occurs more than once in the corpus stands in the index twice.
        twice = np.flatnonzero(rows.column("twice").to_numpy(zero_copy_only=False))
        again = np.concatenate([text, *[text[start[i] : end[i] + 1] for i in twice]])
        low, high = repeated(FMIndex(again, WINDOW), text, start, end)
        found = np.flatnonzero(high > low)
        return pa.RecordBatch.from_arrays(
            [
                *[rows.column(c).take(pa.array(found)).combine_chunks() for c in ("anchor", "span")],
                pa.array((low[found] - start[found]).astype(np.int32)),
                pa.array((high[found] - start[found]).astype(np.int32)),
            ],
            names=["anchor", "span", "low", "high"],
        )

    held: list[pa.RecordBatch] = []
    size, last = 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column("anchor").to_numpy()
        before = np.concatenate([[0], np.cumsum(pc.binary_length(batch.column("words")).to_numpy())])
        borders = np.flatnonzero(np.append(key[0] != last, key[1:] != key[:-1]))
        begin, last = 0, key[-1]
        while len(full := borders[(borders >= begin) & (size + before[borders] - before[begin] >= INDEX_BYTES)]):
            yield shard([*held, batch.slice(begin, full[0] - begin)])
            held, size, begin = [], 0, int(full[0])
        held.append(batch.slice(begin))
        size += int(before[-1] - before[begin])
    if held:
        yield shard(held)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor().decompress
    for part in tx.slices(batches, "packed", _PACKED_SLICE):
        total, removed, digests = [], [], []
        for packed, spans in zip(part.column("packed").to_pylist(), part.column("spans").to_pylist()):
            words = unpack(packed).split()
            keep = np.ones(len(words), bool)
            for s in spans:
                keep[s["low"] : s["high"]] = False
            left = [words[i] for i in np.flatnonzero(keep).tolist()]
            total.append(len(words))
            removed.append(len(words) - len(left))
            digests.append(_digest(left))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests, pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept_sha256"],
        )


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and the digest of the words that stay.

    A word goes if a window of 35 words that covers it also starts anywhere
    else, in the same document or another.  A repeated row repeats all its
    windows.  A null text has no words.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "substring_dedup")
    k, h = row_key(doc_id, text)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(k, h).alias("row"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    rows.mapInArrow(_describe, f"doc_id {id_type}, row bigint, n_words bigint, sha256 string, anchors array<bigint>").write.parquet(f"{folder}/documents")
    described = spark.read.parquet(f"{folder}/documents")
    anchors = described.select("row", F.explode("anchors").alias("anchor"))
    shared = anchors.groupBy("anchor").agg(F.count("*").alias("uses")).where("uses > 1").select("anchor")
    # Cutting the lineage of what is joined lets Spark split the join where one anchor has very many rows.
    by_row = anchors.join(cut_lineage(shared), "anchor").groupBy("row").agg(F.collect_set("anchor").alias("anchors"))
    texts = rows.mapInArrow(_pack, f"doc_id {id_type}, row bigint, packed binary").join(by_row, "row").select("doc_id", "row", "packed", "anchors")
    texts.mapInArrow(_find_runs, f"doc_id {id_type}, row bigint, packed binary, runs array<struct<{_RUN}>>").write.parquet(f"{folder}/shared")
    texts = spark.read.parquet(f"{folder}/shared")

    places = texts.select("row", F.explode("runs").alias("r")).select("row", "r.*")
    distinct = places.groupBy("anchor", "span").agg(F.count("*").alias("n"), F.min(F.struct("row", "start", "windows")).alias("first"))
    common = cut_lineage(distinct.groupBy("anchor").agg(F.count("*").alias("kinds")).where(F.col("kinds") > COMMON))
    distinct = cut_lineage(distinct).join(common, "anchor", "left")

    def with_text(runs: DataFrame) -> DataFrame:
        entry = F.struct("anchor", "span", "first.start", "first.windows", (F.col("n") > 1).alias("twice"))
        return runs.groupBy("first.row").agg(F.collect_list(entry).alias("runs")).join(texts.select("row", "packed"), "row").select("packed", "runs")

    passages = with_text(distinct.where("kinds is null")).mapInArrow(_passages, "anchor bigint, span bigint, twice boolean, words binary")
    passages = passages.repartition("anchor").sortWithinPartitions("anchor")
    found = passages.mapInArrow(_search, "anchor bigint, span bigint, low int, high int")
    if not common.isEmpty():
        windows = with_text(distinct.where("kinds is not null")).mapInArrow(_windows, "window binary, anchor bigint, span bigint, at int, twice boolean")
        windows.write.parquet(f"{folder}/windows")
        found = found.unionByName(count_windows(spark.read.parquet(f"{folder}/windows")))

    spans = places.join(found, ["anchor", "span"]).groupBy("row").agg(F.collect_list(F.struct((F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))).alias("spans"))
    spans.write.parquet(f"{folder}/spans")
    spans = spark.read.parquet(f"{folder}/spans")

    changed = texts.drop("runs").join(spans, "row")
    changed = changed.mapInArrow(_cut, f"doc_id {id_type}, n_words bigint, n_removed bigint, kept_sha256 string")
    same = described.join(spans.select("row"), "row", "left_anti").select("doc_id", "n_words", F.lit(0).cast("bigint").alias("n_removed"), F.col("sha256").alias("kept_sha256"))
    return same.unionByName(changed)

"""Benchmark decontamination with a positional inverted index over the corpus.

The index is a table with one row per block of documents: the terms of the
block, and for each term the ascending positions at which it occurs.  Blocks
are independent, so building and searching shuffle nothing.  A phrase is found
by taking the postings of its rarest term, shifted to where the phrase would
start, and intersecting them with the shifted postings of its other terms; a
``slop`` above 0 also accepts terms that lie that many words off their place.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm import text as tx
from tollgate.llm.rows import only, row_key
from tollgate.session import run_dir

WINDOW = 10
#: Characters of test items that are searched at once; more are searched in parts over one stored index.
#: Each window takes about 600 bytes on the driver, so a part stays below 400 MB.
PART_CHARS = 3_000_000

_FOLD = tx.lower_ascii()
_IN_WORD = tx.word_bytes(bytes([*range(48), *range(58, 97), *range(123, 128)]))


@dataclass
class Phrases:
    """Distinct word windows of test items, as positions in the sorted ``terms``."""

    terms: np.ndarray
    words: list[np.ndarray]
    items: list[list[str]]


def phrases(item_ids: list, texts: list[str | None], window: int = WINDOW) -> Phrases:
    """Every window of consecutive words of each item; a shorter item is one window, an empty one none."""
    words = tx.split_words(pa.array(texts, pa.string()), _IN_WORD, _FOLD)
    of: dict[bytes, set] = defaultdict(set)
    for i, (a, b) in enumerate(zip(words.first, words.first[1:])):
        for at in range(a, max(b - window, a) + 1 if b > a else a):
            of[words.hashes[at : min(at + window, b)].tobytes()].add(item_ids[i])
    terms = np.unique(words.hashes)
    return Phrases(terms, [np.searchsorted(terms, np.frombuffer(k, np.uint64)) for k in of], [sorted(str(x) for x in v if x is not None) for v in of.values()])


def build_index(docs: DataFrame, terms: np.ndarray | None) -> DataFrame:
    """Positional postings of ``docs`` (columns doc_id, text, _k, _h), of the given sorted term hashes or of all."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.slices(batches, "text"):
            words = tx.split_words(part.column("text"), _IN_WORD, _FOLD)
            known = terms if terms is not None else np.unique(words.hashes)
            slot = np.minimum(np.searchsorted(known, words.hashes), max(len(known) - 1, 0))
            position = np.flatnonzero(known[slot] == words.hashes) if len(known) else np.zeros(0, np.int64)
            slot = slot[position].astype(np.uint16 if len(known) < 1 << 16 else np.int64)
            order = np.argsort(slot, kind="stable")
            present, starts = np.unique(slot[order], return_index=True)
            lists = [pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column(c)) for c in ("doc_id", "_k", "_h")]
            blobs = [known[present], np.append(starts, len(order)).astype(np.int32), position[order].astype(np.int32), words.first.astype(np.int64)]
            yield pa.RecordBatch.from_arrays(
                [*lists, *[pa.array([x.tobytes()], pa.binary()) for x in blobs]],
                names=["doc_id", "_k", "_h", "terms", "starts", "positions", "first_word"],
            )

    return docs.mapInArrow(
        run, f"doc_id array<{id_type}>, _k array<string>, _h array<bigint>, terms binary, starts binary, positions binary, first_word binary"
    )


def occurrences(postings: list[np.ndarray], slop: int = 0) -> np.ndarray:
    """Where a phrase starts, given the positions of each of its words in order."""
    rarest = min(range(len(postings)), key=lambda k: len(postings[k]))
    found = postings[rarest] - rarest
    for k in sorted(range(len(postings)), key=lambda k: len(postings[k])):
        if not len(found):
            break
        if k != rarest:
            shifted = postings[k] - k
            at = np.searchsorted(shifted, found - slop)
            found = found[(at < len(shifted)) & (shifted[np.minimum(at, len(shifted) - 1)] <= found + slop)]
    return found


def search(index: DataFrame, wanted: Phrases, slop: int = 0) -> DataFrame:
    """One row per document: doc_id, n_words, the merged word ``spans`` that phrases cover, and the ``items`` they are from.

    ``near_items`` are further items of which a phrase occurs with words up to ``slop``
    off their place.  ``block`` and ``row`` number the documents of the index.
    """
    id_type = index.schema["doc_id"].dataType.elementType.simpleString()
    lengths = np.array([len(w) for w in wanted.words])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield block({n: batch.column(n)[i] for n in batch.schema.names})

    def block(row: dict) -> pa.RecordBatch:
        terms = np.frombuffer(row["terms"].as_py(), np.uint64)
        starts, positions = (np.frombuffer(row[c].as_py(), np.int32) for c in ("starts", "positions"))
        first = np.frombuffer(row["first_word"].as_py(), np.int64)
        slot = np.searchsorted(terms, wanted.terms)
        here = np.zeros(len(wanted.terms), bool)
        here[slot < len(terms)] = terms[slot[slot < len(terms)]] == wanted.terms[slot < len(terms)]
        spans, items, near = defaultdict(list), defaultdict(set), defaultdict(set)
        complete = np.logical_and.reduceat(here[np.concatenate(wanted.words)], np.cumsum(lengths) - lengths) if len(lengths) else []
        for w in np.flatnonzero(complete):
            lists = [positions[starts[s] : starts[s + 1]] for s in slot[wanted.words[w]]]
            for distance in sorted({0, slop}):
                for at in occurrences(lists, distance).tolist():
                    doc = int(np.searchsorted(first, at, "right")) - 1
                    if at < 0 or at + lengths[w] > first[doc + 1]:
                        continue
                    if distance:
                        near[doc].update(wanted.items[w])
                    else:
                        spans[doc].append((at - int(first[doc]), at - int(first[doc]) + int(lengths[w])))
                        items[doc].update(wanted.items[w])
        n = len(first) - 1
        return pa.RecordBatch.from_arrays(
            [
                *[row[c].values for c in ("doc_id", "_k", "_h")],
                pa.array(np.diff(first)),
                pa.array([merged(spans[d]) if d in spans else [] for d in range(n)], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                pa.array([sorted(items[d]) if d in items else [] for d in range(n)], pa.list_(pa.string())),
                pa.array([sorted(near[d] - items[d]) if d in near else [] for d in range(n)], pa.list_(pa.string())),
                pa.array([row["block"].as_py()] * n, pa.int64()),
                pa.array(range(n), pa.int32()),
            ],
            names=["doc_id", "_k", "_h", "n_words", "spans", "items", "near_items", "block", "row"],
        )

    kinds = "spans array<struct<start:bigint,end:bigint>>, items array<string>, near_items array<string>, block bigint, row int"
    return index.mapInArrow(run, f"doc_id {id_type}, _k string, _h bigint, n_words bigint, {kinds}")


def merged(spans: list[tuple[int, int]]) -> list[dict]:
    """Spans as few disjoint ones, in order."""
    out: list[dict] = []
    for a, b in sorted(spans):
        if out and a <= out[-1]["end"]:
            out[-1]["end"] = max(b, out[-1]["end"])
        else:
            out.append({"start": a, "end": b})
    return out


def overlaps(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", part_chars: int = PART_CHARS, slop: int = 0) -> DataFrame:
    """What test items occur in each row of ``docs``, repeated ones included: see ``search`` for the columns.

    Words are runs of letters, digits and non-ASCII characters, without the case
    of A-Z; a null text has none.  Test items are far smaller than the corpus;
    where they exceed ``part_chars`` the index keeps all terms and the items are
    searched part by part, with the same result.
    """
    spark = docs.sparkSession
    items = items.select(F.col(item_id).alias("i"), F.col(item_text).alias("t")).where("t is not null")
    chars = items.agg(F.sum(F.length("t"))).first()[0] or 0
    parts = -(-chars // part_chars) or 1
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), *row_key(doc_id, text))
    folder = run_dir(spark, "decontaminate")

    def part(n: int) -> Phrases:
        got = items.where(F.pmod(F.xxhash64("t"), F.lit(parts)) == n).toPandas()
        return phrases(got["i"].tolist(), got["t"].tolist())

    one = part(0) if parts == 1 else None
    index = build_index(rows, one.terms if one else None).withColumn("block", F.monotonically_increasing_id())
    index.write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    if one:
        return search(index, one, slop).drop("block", "row")
    for n in range(parts):
        search(index, part(n), slop).write.parquet(f"{folder}/found/part={n}")
    found = spark.read.parquet(f"{folder}/found").groupBy("block", "row").agg(
        *(F.first(c).alias(c) for c in ("doc_id", "_k", "_h", "n_words")),
        *(F.flatten(F.collect_list(c)).alias(c) for c in ("spans", "items", "near_items")),
    )
    every = F.array_sort(F.array_distinct("items"))
    near = F.array_sort(F.array_except("near_items", "items"))
    found = found.withColumns({"items": every, "near_items": near}).drop("block", "row")
    last = "element_at(a, -1)"
    joined = f"""aggregate(array_sort(spans), cast(array() as array<struct<start:bigint,end:bigint>>), (a, x) ->
        if(size(a) > 0 and {last}.end >= x.start,
           concat(slice(a, 1, size(a) - 1), array(named_struct('start', {last}.start, 'end', greatest({last}.end, x.end)))),
           concat(a, array(x))))"""
    return found.withColumn("spans", F.expr(joined))


def clean(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents in which no window of a test item occurs, with all columns; repeated rows come once."""
    return only(docs, overlaps(docs, items, doc_id, text).where(F.size("spans") == 0), doc_id, text)

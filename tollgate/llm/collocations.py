"""Collocations: phrases whose words occur together far more often than apart.

1. Spark counts the words of every language.
2. Every word that another one follows is the start of a suffix, which is cut
   after the longest phrase length.  Tasks merge equal suffixes and send them to
   buckets by their two leading words, so all occurrences of a phrase meet.
3. Each bucket sorts pointers to its suffixes with a multikey three-way
   quicksort.  A partition of equal words is a phrase and its size the phrase's
   count; a partition too small to hold a frequent phrase is abandoned unsorted.
4. Joins of the frequent phrases with their own parts give the scores.

Phrases do not cross the ends of lines, sentences or clauses.  Words ignore the
case of A-Z.  A null text has no words; a null language counts as ``und``.
Repeated rows count each time.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.llm import text as tx
from tollgate.session import run_dir

NO_LANGUAGE = "und"
PIECE_ENDS = b".,;:!?\x0a\x0b\x0c\x0d"
#: Suffixes that a task merges before it sends them on, and about as many as a bucket holds.
BUFFER = 1 << 20
BUCKET = 1 << 18
#: First parts of the ranking of one language, each ranked by a task of its own.
RANKING_PARTS = 32

_FOLD = tx.lower_ascii()
_IN_WORD = tx.word_bytes(b"\x20\x09" + PIECE_ENDS)
_ENDS_PIECE = np.isin(np.arange(256), list(PIECE_ENDS))
_BETWEEN_WORDS = r"[\x09-\x0D\x20.,;:!?]+"


def suffixes(texts: pa.Array, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """The text of each suffix of two words or more, and its first ``longest`` word hashes, 0 after its end."""
    words = tx.split_words(texts, _IN_WORD, _FOLD)
    n = len(words.hashes)
    if n < 2:
        return np.zeros(0, int), np.zeros((longest, 0), np.uint64)
    ends, of = np.cumsum(_ENDS_PIECE[words.data], dtype=np.int64), words.text_of()
    follows = np.append((ends[words.starts[1:]] == ends[words.ends[:-1] - 1]) & (of[1:] == of[:-1]), False)
    out = np.zeros((longest, n), np.uint64)
    out[0], inside = words.hashes, np.ones(n, bool)
    for k in range(1, longest):
        inside = inside[:-1] & follows[k - 1 : -1]
        out[k, : n - k] = np.where(inside, words.hashes[k:], 0)
    return of[follows], out[:, follows]


def merged(words: np.ndarray, counts: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes in the order of ``first`` and then their words, equal ones as one with their total count."""
    if not len(counts):
        return words, counts, first
    order = np.lexsort([*words[::-1], first])
    words, counts, first = words[:, order], counts[order], first[order]
    new = np.flatnonzero(np.append(True, (words[:, 1:] != words[:, :-1]).any(0)))
    return words[:, new], np.add.reduceat(counts, new), first[new]


def frequent(words: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Multikey three-way quicksort of pointers to suffixes; all partitions advance together.

    ``words`` holds one row per depth.  Yields (length, pointers, totals) of the
    phrases of two words or more that occur ``least`` times.
    """
    cell = (tx.mix(words[0] + tx.mix(words[1])) >> np.uint64(42)).astype(np.int64)
    at = np.flatnonzero(np.bincount(cell, counts, 1 << 22)[cell] >= least)
    start, depth = np.zeros(min(1, len(at)), int), np.zeros(1, int)
    while len(start):
        size = np.diff(np.append(start, len(at)))
        part = np.repeat(np.arange(len(start)), size)
        value = words[depth[part], at]
        pivot = value[start + size // 2][part]
        part = part * 3 + (value >= pivot) + (value > pivot)
        order = np.argsort(part, kind="stable")
        at, part = at[order], part[order]
        start = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        equal = part[start] % 3 == 1
        depth = depth[part[start] // 3]
        total = np.add.reduceat(counts[at], start)
        stay = (total >= least) & ~(equal & (words[depth, at[start]] == 0))
        depth = depth + equal
        for length in range(2, len(words) + 1):
            found = stay & equal & (depth == length)
            if found.any():
                yield length, at[start[found]], total[found]
        stay &= depth < len(words)
        at = at[np.repeat(stay, np.diff(np.append(start, len(at))))]
        size = np.diff(np.append(start, len(part)))[stay]
        start, depth = np.cumsum(size) - size, depth[stay]


def _send(buckets: int, longest: int):
    """Suffixes of a task's documents, merged and packed, one row for each language and bucket."""

    def flush(held: dict[str, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for lang, parts in held.items():
            words = np.concatenate(parts, 1)
            to = (tx.mix(words[0] ^ tx.mix(words[1] + np.uint64(1))) % np.uint64(buckets)).astype(np.int64)
            words, counts, to = merged(words, np.ones(len(to), np.int64), to)
            cuts = np.flatnonzero(np.append(True, to[1:] != to[:-1])) if len(to) else []
            rows = [(int(to[i]), words[:, i:j].tobytes(), counts[i:j].tobytes()) for i, j in zip(cuts, [*cuts[1:], len(to)])]
            for at in range(0, len(rows), 256):
                bucket, packed, number = zip(*rows[at : at + 256])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(bucket), pa.string()), pa.array(bucket, pa.int64()), pa.array(packed, pa.binary()), pa.array(number, pa.binary())],
                    names=["lang", "bucket", "suffixes", "counts"],
                )

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[np.ndarray]] = {}
        size = 0
        for part in tx.slices(batches, "text"):
            of, words = suffixes(part.column("text"), longest)
            langs = part.column("lang").dictionary_encode()
            code = langs.indices.to_numpy()[of]
            for i, lang in enumerate(langs.dictionary.to_pylist()):
                held.setdefault(lang, []).append(words[:, code == i])
            size += len(of)
            if size >= BUFFER:
                yield from flush(held)
                held, size = {}, 0
        yield from flush(held)

    return send


def _count(longest: int, least: int):
    """Frequent phrases of each bucket, from rows sorted by language and bucket."""

    def phrases(lang: str, words: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        for length, at, total in frequent(words, counts, least):
            flat = pa.array(np.ascontiguousarray(words[:length, at].T).reshape(-1).view(np.int64))
            of = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * length, pa.int32()), flat)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), of, pa.array(total)], names=["lang", "words", "a"])

    def one(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        return np.concatenate([p[0] for p in parts], 1), np.concatenate([p[1] for p in parts])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, parts, size, limit = None, [], 0, 4 * BUCKET
        for batch in batches:
            for now, packed, number in zip(zip(*(c.to_pylist() for c in batch.columns[:2])), batch.column("suffixes"), batch.column("counts")):
                if now != key:
                    if parts:
                        yield from phrases(key[0], *one(parts))
                    key, parts, size, limit = now, [], 0, 4 * BUCKET
                parts.append((np.frombuffer(packed.as_buffer(), np.uint64).reshape(longest, -1), np.frombuffer(number.as_buffer(), np.int64)))
                size += len(parts[-1][1])
                if size > limit:  # a very common pair: what stays in memory are its different continuations
                    words, counts = one(parts)
                    words, counts, _ = merged(words, counts, np.zeros(len(counts), np.int8))
                    parts, size, limit = [(words, counts)], len(counts), max(limit, 2 * len(counts))
        if parts:
            yield from phrases(key[0], *one(parts))

    return count


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in tx.slices(batches, "word"):
        ids = tx.split_words(part.column("word"), _IN_WORD).hashes.view(np.int64)
        yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array(ids), part.column("word"), part.column("f")], names=["lang", "id", "word", "f"])


def _part(start: Column | int, length: Column | int) -> Column:
    return F.slice("words", start, length)


def _without_absorbed(phrases: DataFrame, percent: int) -> DataFrame:
    """Phrases without those that mostly occur inside one longer phrase."""
    size = F.size("words")
    inner = phrases.where(size > 2).withColumn("length", F.explode(F.sequence(F.lit(2), size - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)))
    inner = inner.groupBy("lang", _part(F.col("start"), F.col("length")).alias("words")).agg(F.max("a").alias("longer"))
    rest = phrases.join(inner, ["lang", "words"], "left")
    return rest.where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * percent)).drop("longer")


def _scored(phrases: DataFrame, parts: DataFrame) -> DataFrame:
    """Each phrase at its weakest cut: the counts l and r of both parts and 1,000,000 a a / (l r), rounded down."""
    size = F.size("words")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.withColumns({"left": _part(1, F.col("k")), "right": _part(F.col("k") + 1, size - F.col("k"))})
    cuts = cuts.join(parts.select("lang", F.col("words").alias("left"), F.col("f").alias("l")), ["lang", "left"])
    cuts = cuts.join(parts.select("lang", F.col("words").alias("right"), F.col("f").alias("r")), ["lang", "right"])
    cuts = cuts.withColumn("score", F.expr("(cast(a as decimal(15,0)) * cast(a as decimal(15,0)) * 1000000) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))"))
    weakest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "words", "a").agg(weakest).select("lang", "words", "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, absorbed: int = 50, top: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of every language: lang, rank, phrase, a, l, r, n, score.

    A phrase has 2 to ``longest`` words and occurs ``a`` >= ``least`` times among
    the ``n`` words of its language.  ``l`` and ``r`` count its two parts at the
    cut where they are bound most loosely.  A phrase of which ``absorbed`` percent
    or more lie inside one longer phrase is left out.  Equal scores rank by ``a``
    and then by the phrase.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "collocations")
    docs = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = docs.select("lang", F.explode(F.split(lower, _BETWEEN_WORDS)).alias("word")).where("word <> ''")
    words.groupBy("lang", "word").agg(F.count("*").alias("f")).write.parquet(f"{folder}/vocabulary")
    vocabulary = spark.read.parquet(f"{folder}/vocabulary")
    total = vocabulary.agg(F.sum("f")).first()[0] or 0
    hashed = vocabulary.where(F.col("f") >= least).mapInArrow(_hashed, "lang string, id bigint, word string, f bigint")
    hashed.write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")

    sent = docs.mapInArrow(_send(total // BUCKET + 1, longest), "lang string, bucket bigint, suffixes binary, counts binary")
    sent = sent.repartition("lang", "bucket").sortWithinPartitions("lang", "bucket")
    sent.mapInArrow(_count(longest, least), "lang string, words array<bigint>, a bigint").write.parquet(f"{folder}/phrases")
    phrases = spark.read.parquet(f"{folder}/phrases")

    parts = words.select("lang", F.array("id").alias("words"), "f").unionByName(phrases.select("lang", "words", F.col("a").alias("f")))
    scored = _scored(_without_absorbed(phrases, absorbed), parts)
    scored = scored.withColumn("part", F.pmod(F.xxhash64("words"), F.lit(RANKING_PARTS)))
    best = F.rank().over(Window.partitionBy("lang", "part").orderBy(F.desc("score"), F.desc("a")))
    scored = scored.withColumn("best", best).where(F.col("best") <= top)
    best = F.rank().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a")))
    scored = scored.withColumn("best", best).where(F.col("best") <= top).drop("part", "best")

    spelled = scored.select("*", F.posexplode("words").alias("at", "id")).join(words.drop("f"), ["lang", "id"])
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"])
    spelled = spelled.groupBy("lang", "words", "a", "l", "r", "score").agg(F.array_join(in_order, " ").alias("phrase"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("bigint")
    n = vocabulary.groupBy("lang").agg(F.sum("f").alias("n"))
    return spelled.withColumn("rank", rank).where(F.col("rank") <= top).join(n, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

"""Packing of tokenized documents into training sequences, as a cutting-stock problem.

Each document becomes token ids with an end mark and is cut into pieces: whole
sequences first, then a multiple of ``GRAIN`` tokens, then a short tail.  So few
different lengths remain that a histogram describes the corpus.  Column
generation covers that histogram: a linear program over patterns (how many
pieces of each length share a sequence) gives prices, and a knapsack over the
prices gives the next pattern.  The rounded patterns hold numbered slots for
each length, and the n-th piece of a length takes the n-th slot.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tollgate.llm import text as tx
from tollgate.session import run_dir

LENGTH = 4096
GRAIN = 64
END = 2
#: Distinct words whose ids a task keeps at hand.
CACHED_WORDS = 400_000

_IN_WORD = tx.word_bytes(tx.SPACES)
#: Letters with their composed lower-case forms, then ASCII punctuation without the apostrophe.
_PLAIN = re.compile(r"([a-zß-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the others from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {**{b: chr(b) for b in shown}, **{b: chr(256 + n) for n, b in enumerate(hidden)}}


_BYTES = _byte_letters()


class WordTokenizer:
    """Token ids of whole texts, for a tokenizer that never joins text across white space.

    Distinct words are tokenized once and their ids looked up afterwards.  Plain
    words, of letters and closing punctuation, go straight to the tokenizer's
    model where that gives the same ids.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.closing: dict[str, list[int]] = {"": []}
        self.plain = True
        trial = ["The", "Über,", "garçon!!", "naïve###", "straße.\")", "LICENSE:", "ÀÿÖøé|", "a_b"]
        self.plain = self.encode(trial) == [self._whole(w) for w in trial]
        self._forget()

    def _whole(self, word: str) -> list[int]:
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _model(self, part: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(part if part.isascii() else part.encode().decode("latin-1").translate(_BYTES))]

    def encode(self, words: list[str]) -> list[list[int]]:
        """The ids of each word."""
        if not self.plain:
            return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        out = []
        for word in words:
            found = _PLAIN.fullmatch(word.lower())
            if found is None:
                out.append(self._whole(word))
                continue
            letters, closing = found.groups()
            if closing not in self.closing:
                if len(self.closing) > 10_000:
                    self.closing = {"": []}
                self.closing[closing] = self._model(closing)
            out.append(self._model(letters) + self.closing[closing])
        return out

    def _forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids begin."""
        words = tx.split_words(texts, _IN_WORD)
        distinct, at, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.slots) > CACHED_WORDS:
            self._forget()
        slot = np.fromiter(map(self.slots.get, distinct.tolist(), repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(slot < 0)
        if len(new):
            raw = words.data.tobytes()
            found = [raw[a:b].decode() for a, b in zip(words.starts[at[new]].tolist(), words.ends[at[new]].tolist())]
            found = self.encode(found)
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            slot[new] = np.arange(len(self.slots), len(self.slots) + len(new))
            self.slots.update(zip(distinct[new].tolist(), slot[new].tolist()))
            self.starts = np.append(self.starts, len(self.ids) + np.cumsum(lengths) - lengths)
            self.lengths = np.append(self.lengths, lengths)
            self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum())))
        slot = slot[which]
        n = self.lengths[slot] if len(slot) else np.zeros(0, np.int64)
        ends = np.concatenate([[0], np.cumsum(n)])
        source = np.repeat((self.starts[slot] if len(slot) else n) - ends[:-1], n) + np.arange(ends[-1])
        return self.ids[source], ends[words.first]


def piece_lengths(n: int, length: int = LENGTH, grain: int = GRAIN) -> list[int]:
    """Where a document of n tokens is cut."""
    rest = n % length
    return [length] * (n // length) + [x for x in (rest - rest % grain, rest % grain) if x]


def _knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """The most valuable number of pieces of each size within the capacity, by dynamic programming."""
    value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(sizes.min()), capacity + 1):
        fits = sizes <= room
        gain = np.where(fits, value[room - np.where(fits, sizes, 0)] + prices, -1.0)
        best = int(gain.argmax())
        value[room], last[room] = (gain[best], best) if gain[best] > value[room - 1] + 1e-12 else (value[room - 1], -2)
    count, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0 and last[room] != -1:
        if last[room] == -2:
            room -= 1
        else:
            count[last[room]] += 1
            room -= sizes[last[room]]
    return count


def patterns(demand: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """(number of sequences, pieces of each length in one): together exactly the demanded pieces."""
    sizes = np.array(sorted(k for k, n in demand.items() if n), np.int64)
    if not len(sizes):
        return []
    need = np.array([demand[s] for s in sizes.tolist()], np.float64)
    unit = int(np.gcd.reduce(np.append(sizes, capacity)))
    basis = np.diag(capacity // sizes).astype(np.float64)
    for _ in range(40 * len(sizes)):
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        column = _knapsack(sizes // unit, np.maximum(prices, 0), capacity // unit).astype(np.float64)
        if column @ prices <= 1 + 1e-7:
            break
        amount, change = np.linalg.solve(basis, np.stack([need, column], 1)).T
        ratio = np.where(change > 1e-9, np.maximum(amount, 0) / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(ratio.argmin())] = column
    whole = np.floor(np.linalg.solve(basis, need) + 1e-6).astype(np.int64).clip(0)
    out = [(int(n), {int(s): int(c) for s, c in zip(sizes, basis[:, k]) if c}) for k, n in enumerate(whole) if n]
    rest = Counter({int(s): int(n) for s, n in zip(sizes, need)})
    for n, pattern in out:
        for s, c in pattern.items():
            rest[s] -= n * c
    return out + _largest_first({s: n for s, n in rest.items() if n}, capacity)


def _largest_first(rest: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Fill sequences one by one with the largest piece that fits: for the few that rounding leaves."""
    out = []
    while rest:
        room, pattern = capacity, {}
        for s in sorted(rest, reverse=True):
            n = min(room // s, rest[s])
            if n:
                pattern[s] = n
                room -= n * s
                rest[s] -= n
        rest = {s: n for s, n in rest.items() if n}
        out.append((1, pattern))
    return out


def slots(plan: list[tuple[int, dict[int, int]]]) -> dict[int, np.ndarray]:
    """For each length, rows of (first slot, pieces a sequence, first sequence, offset) in slot order."""
    table: dict[int, list] = {}
    used: Counter = Counter()
    sequence = 0
    for n, pattern in plan:
        offset = 0
        for s, count in sorted(pattern.items(), reverse=True):
            table.setdefault(s, []).append((used[s], count, sequence, offset))
            used[s] += n * count
            offset += s * count
        sequence += n
    return {s: np.array(rows, np.int64) for s, rows in table.items()}


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenized_pieces(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Cut pieces of every document (columns doc_id, text), numbered by length within each task."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, seen, task = WordTokenizer(tokenizer), Counter(), TaskContext.get().partitionId()
        for part in tx.slices(batches, "text", 2 * tx.SLICE_BYTES):
            ids, at = encode(part.column("text"))
            rows = []
            for d, (a, b) in enumerate(zip(at.tolist(), at[1:].tolist())):
                whole, start = np.append(ids[a:b], np.uint32(END)).astype("<u4"), 0
                for n in piece_lengths(len(whole)):
                    rows.append((d, start, n, zlib.crc32(whole[start : start + n]), len(whole), task, seen[n]))
                    seen[n] += 1
                    start += n
            d, *cols = np.array(rows, np.int64).T
            yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(d)), *map(pa.array, cols)], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "place"])

    return docs.mapInArrow(run, f"doc_id {id_type}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, task bigint, place bigint")


def pack(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """One row per piece: which tokens of which document lie where in which sequence.

    A null or empty text is its end mark alone.  Repeated rows are packed each
    time they occur.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "packing")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    tokenized_pieces(rows, tokenizer or default_tokenizer()).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")

    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    demand = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = [(demand[LENGTH], {LENGTH: 1})] if LENGTH in demand else []
    for part in (lambda s: GRAIN <= s < LENGTH, lambda s: s < GRAIN):
        plan += patterns({s: n for s, n in demand.items() if part(s)}, LENGTH)
    table = slots(plan)

    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    ranked = pieces.join(by_task.select("task", "length", before.alias("before")), ["task", "length"])
    ranked = ranked.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("before") + F.col("place")).alias("rank"))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
            for s in np.unique(length).tolist():
                own = np.flatnonzero(length == s)
                first, count, base, begin = table[s][np.searchsorted(table[s][:, 0], rank[own], "right") - 1].T
                sequence[own] = base + (rank[own] - first) // count
                offset[own] = begin + (rank[own] - first) % count * s
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)], names=[*batch.schema.names[:5], "sequence_id", "offset"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranked.schema.fields[:5])
    return ranked.mapInArrow(assign, f"{kinds}, sequence_id bigint, offset bigint")

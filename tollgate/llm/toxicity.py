"""Toxicity scores from a fuzzy lexicon and the context of its words.

The lexicon holds words and word stems that labelled toxic texts share and
clean ones lack.  Its trie is intersected with Levenshtein automata: one
deterministic automaton that accepts every word within a few edits of an entry,
so a misspelled term costs no more than a clean word.  A hit inside quotation
marks or near a reporting verb counts apart from one aimed at the reader, and a
logistic model learns what each kind of hit is worth.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.llm import text as tx

#: Largest expected number of labelled texts of each class that training reads.
SAMPLE_TOXIC, SAMPLE_CLEAN = 1200, 3000
CONTEXT = 5
#: Words that report what someone said, and words that address the reader.
REPORTING = ["said", "says", "called", "calls", "wrote", "writes", "quoted", "quote", "term", "word", "phrase", "insult", "slur"]
ADDRESSING = ["you", "your", "youre", "u", "ur"]

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_IN_WORD = tx.word_bytes(bytes([*range(48), *range(58, 65), *range(91, 97), *range(123, 128)]))
_LOWER = tx.lower_ascii()


def lexicon(toxic: list[str], clean: list[str]) -> list[tuple[str, bool]]:
    """Words, and stems that begin many words (True), found in toxic texts and hardly ever in clean ones.

    Each is in at least 1.5% of the toxic texts, which bounds their number whatever the size of the corpus.
    """

    def terms(text: str) -> set[tuple[str, bool]]:
        words = {w for w in _WORD.findall(text.lower()) if len(w) >= 4}
        return {(w, False) for w in words} | {(w[:n], True) for w in words for n in range(4, min(len(w), 8))}

    bad = Counter(t for x in set(toxic) for t in terms(x))
    least = max(3, 0.015 * len(toxic))
    bad = Counter({t: n for t, n in bad.items() if n >= least})
    good = Counter(t for x in set(clean) for t in terms(x) & bad.keys())
    telling = [t for t, n in bad.items() if n / (len(toxic) + 1) > 30 * (good[t] + 0.5) / (len(clean) + 1)]
    chosen: list[tuple[str, bool]] = []
    for word, stem in sorted(telling, key=lambda t: (-bad[t], t[1], -len(t[0]), t[0])):
        begun = any(s and word.startswith(w) for w, s in chosen)
        no_more = stem and any(w.startswith(word) and bad[(word, True)] <= 1.2 * bad[(w, s)] for w, s in chosen)
        if not begun and not no_more:
            chosen.append((word, stem))
    return chosen


def edits_allowed(word: str) -> int:
    return 0 if len(word) < 5 else 1


@dataclass
class Automaton:
    """Deterministic automaton over byte classes; ``accept`` is the fewest edits of a state at a word's end, or 9."""

    classes: np.ndarray
    table: np.ndarray
    accept: np.ndarray

    def run(self, words: tx.Words, of: np.ndarray) -> np.ndarray:
        """The fewest edits between an entry and each of the words numbered ``of``; 9 where none is near."""
        state = np.ones(len(of), np.int64)
        at, end = words.starts[of], words.ends[of]
        alive = np.arange(len(of))
        while len(alive):
            state[alive] = self.table[state[alive], self.classes[words.data[at[alive]]]]
            at[alive] += 1
            alive = alive[(at[alive] < end[alive]) & (state[alive] > 0)]
        return self.accept[state]


def automaton(entries: list[tuple[str, bool]]) -> Automaton:
    """Intersect the trie of the entries with the Levenshtein automata of words near them.

    A state is the set of trie nodes reached, each with the edits spent and those
    allowed on its branch; state 0 is the empty set, which nothing leaves.
    """
    children: list[dict[int, int]] = [{}]
    ends: dict[int, bool] = {}
    budget = [0]
    for word, stem in entries:
        node = 0
        for byte in word.encode():
            if byte not in children[node]:
                children.append({})
                budget.append(0)
                children[node][byte] = len(children) - 1
            budget[node] = max(budget[node], edits_allowed(word))
            node = children[node][byte]
        budget[node] = max(budget[node], edits_allowed(word))
        ends[node] = ends.get(node, False) or stem

    letters = sorted({b for c in children for b in c})
    classes = np.zeros(256, np.int64)
    classes[letters] = np.arange(1, len(letters) + 1)

    def closed(spots: dict[int, int]) -> frozenset:
        todo = list(spots.items())
        while todo:
            node, spent = todo.pop()
            for child in children[node].values():
                if spent + 1 <= budget[child] and spots.get(child, 9) > spent + 1:
                    spots[child] = spent + 1
                    todo.append((child, spent + 1))
        return frozenset(spots.items())

    def step(state: frozenset, byte: int) -> frozenset:
        spots: dict[int, int] = {}

        def reach(node: int, spent: int) -> None:
            if spent <= budget[node] and spots.get(node, 9) > spent:
                spots[node] = spent

        for node, spent in state:
            if ends.get(node):
                reach(node, spent)
            reach(node, spent + 1)
            for letter, child in children[node].items():
                reach(child, spent + (letter != byte))
        return closed(spots)

    start = closed({0: 0})
    number, todo, table = {frozenset(): 0, start: 1}, deque([start]), {}
    while todo:
        state = todo.popleft()
        row = []
        for byte in [0, *letters]:
            after = step(state, byte)
            if after not in number:
                number[after] = len(number)
                todo.append(after)
            row.append(number[after])
        table[number[state]] = row
    table[0] = [0] * (len(letters) + 1)
    accept = np.full(len(number), 9)
    for state, n in number.items():
        accept[n] = min((spent for node, spent in state if node in ends), default=9)
    return Automaton(classes, np.array([table[n] for n in range(len(number))], np.int64), accept)


@dataclass
class Scorer:
    automaton: Automaton
    weights: np.ndarray

    def features(self, texts: pa.Array) -> np.ndarray:
        """For each text: hits as spelled and misspelled, each aimed or reported, how dense, and a constant."""
        words = tx.split_words(texts, _IN_WORD, _LOWER)
        _, at, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        edits = self.automaton.run(words, at)[which] if len(at) else np.zeros(0, int)
        hit = np.flatnonzero(edits < 9)
        doc = np.searchsorted(words.first, hit, "right") - 1
        _, offsets = tx.bytes_of(texts)
        marks = np.concatenate([[0], np.cumsum(words.data == 34)])
        quoted = (marks[words.starts[hit]] - marks[offsets[doc]]) % 2 == 1
        quoted &= marks[offsets[doc + 1]] > marks[words.ends[hit]]

        def near(cues: list[str]) -> np.ndarray:
            known = tx.split_words(pa.array([" ".join(cues)]), _IN_WORD).hashes
            seen = np.concatenate([[0], np.cumsum(np.isin(words.hashes, known))])
            low, high = np.maximum(hit - CONTEXT, words.first[doc]), np.minimum(hit + CONTEXT + 1, words.first[doc + 1])
            return seen[high] > seen[low]

        reported = quoted | (near(REPORTING) & ~near(ADDRESSING))
        kind = 2 * (edits[hit] > 0) + reported
        count = np.zeros((len(texts), 4))
        np.add.at(count, (doc, kind), 1.0)
        dense = count[:, :1] / np.maximum(words.counts[:, None], 20) * 20
        return np.concatenate([np.log1p(count), np.minimum(dense, 1), np.ones((len(texts), 1))], 1)

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.weights, -30, 30)))


def fit(texts: list[str], toxic: np.ndarray, steps: int = 3000) -> Scorer:
    """Learn the lexicon and the weights of the hits from labelled texts."""
    bad = [t for t, y in zip(texts, toxic) if y]
    good = [t for t, y in zip(texts, toxic) if not y]
    scorer = Scorer(automaton(lexicon(bad, good)), np.array([2.0, 0.5, 1.0, 0.2, 1.0, -3.0]))
    if not bad or not good:
        return scorer
    x = np.concatenate([scorer.features(pa.array(texts[i : i + 200], pa.string())) for i in range(0, len(texts), 200)])
    w = scorer.weights
    prior = np.array([2.0, 0.5, 0.5, 0.1, 0.0, -3.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w - 0.5 * (x.T @ (p - toxic) / len(x) + 1e-3 * (w - prior))
    scorer.weights = w
    return scorer


def train(docs: DataFrame, labels: DataFrame, toxic: int = SAMPLE_TOXIC, clean: int = SAMPLE_CLEAN) -> Scorer:
    """Fit on a bounded sample of ``labels`` (doc_id, toxic), drawn from all of them by the hash of the id."""
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
    sizes = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    share = F.when(F.col("toxic") == 1, toxic / max(sizes.get(1, 0), toxic)).otherwise(clean / max(sizes.get(0, 0), clean))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn), "doc_id").select("text", "toxic").toPandas()
    rows = rows.sort_values(["toxic", "text"])
    return fit(rows["text"].tolist(), rows["toxic"].to_numpy())


def score(docs: DataFrame, scorer: Scorer, keys: dict[str, Column], text: str = "text") -> DataFrame:
    """The ``keys`` of every document with its score, 0 to 1; a null or empty text scores as one without hits."""
    rows = docs.select(*[c.alias(k) for k, c in keys.items()], F.col(text).alias("_text"))
    names = list(keys)
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.slices(batches, "_text"):
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(scorer.scores(part.column("_text")))], names=[*names, "score"])

    return rows.mapInArrow(run, f"{kinds}, score double")

"""Periodic runs: stretches of text that repeat the same words over and over.

A run is a stretch of words with a smallest period, such as "buy now buy now buy
now", that no neighbouring word extends.  Words are appended one by one to the
suffix automaton of a text.  A link-cut tree over the automaton's suffix links
keeps, as paths of one colour, where every suffix of the text so far occurred
last.  Recolouring the path of a new word passes each of those places once: one
that lies no further back than the suffix is long closes a square, and equal
squares in a row are a run.

Only stretches in which every word belongs to a repeated passage go through the
automaton, since a run leaves no other word in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.llm import text as tx

LEAST_WORDS = 24
LEAST_PERIODS = 3

_IN_WORD = tx.word_bytes(tx.SPACES)


def automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix automaton: longest string and suffix link of each state, and the state of each prefix.

    State 0 is none and state 1 the empty string.
    """
    longest, link, step, prefixes = [0, 0], [0, 0], [{}, {}], []
    last = 1
    for word in words:
        new = len(longest)
        longest.append(longest[last] + 1)
        link.append(1)
        step.append({})
        at = last
        while at and word not in step[at]:
            step[at][word] = new
            at = link[at]
        if at:
            target = step[at][word]
            if longest[target] == longest[at] + 1:
                link[new] = target
            else:
                copy = len(longest)
                longest.append(longest[at] + 1)
                link.append(link[target])
                step.append(step[target].copy())
                while at and step[at].get(word) == target:
                    step[at][word] = copy
                    at = link[at]
                link[target] = link[new] = copy
        prefixes.append(new)
        last = new
    return longest, link, prefixes


class LastOccurrences:
    """Link-cut tree over suffix links; each preferred path has one colour, where its suffixes ended last.

    Paths are splay trees ordered by depth, and a path's colour lies at the root
    of its splay tree.
    """

    def __init__(self, link: list[int]) -> None:
        self.up = [0 if to <= 1 else to for to in link]
        self.above, self.below = [0] * len(link), [0] * len(link)
        self.colour = [-1] * len(link)

    def _inside(self, x: int) -> bool:
        """Whether x has a parent in its own splay tree."""
        p = self.up[x]
        return p > 0 and (self.above[p] == x or self.below[p] == x)

    def _lift(self, x: int) -> None:
        """Swap x with its parent in the splay tree."""
        up, above, below = self.up, self.above, self.below
        p = up[x]
        top = up[p]
        if above[p] == x:
            child = above[p] = below[x]
            below[x] = p
        else:
            child = below[p] = above[x]
            above[x] = p
        if child:
            up[child] = p
        up[p], up[x] = x, top
        if top:
            if above[top] == p:
                above[top] = x
            elif below[top] == p:
                below[top] = x

    def _splay(self, x: int) -> None:
        """Make x the root of its splay tree, which keeps its colour."""
        root = x
        while self._inside(root):
            root = self.up[root]
        colour = self.colour[root]
        while self._inside(x):
            p = self.up[x]
            if self._inside(p):
                self._lift(p if (self.above[self.up[p]] == p) == (self.above[p] == x) else x)
            self._lift(x)
        self.colour[x] = colour

    def recolour(self, x: int, colour: int) -> Iterator[tuple[int, int]]:
        """Give the path from x to the root a new colour; yields its former colours, each with the deepest state that had it."""
        lower = 0
        while x:
            self._splay(x)
            before, cut = self.colour[x], self.below[x]
            if before >= 0:
                yield before, x
            if cut:
                self.colour[cut] = before
            self.below[x] = lower
            lower, x = x, self.up[x]
        self.colour[lower] = colour


def find_runs(words: list[int], least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """All runs of ``least_words`` words and ``least_periods`` periods or more: (start, length, period), in order."""
    longest, link, prefixes = automaton(words)
    places = LastOccurrences(link)
    found: dict[tuple[int, int], int] = {}
    for at, state in enumerate(prefixes):
        for before, common in places.recolour(state, at):
            period, length = at - before, at - before + longest[common]
            if length >= least_periods * period and length >= least_words:
                found[at - length + 1, period] = length
    return sorted((start, length, period) for (start, period), length in found.items())


def repeated_stretches(words: tx.Words, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of each stretch that is covered by passages of ``gram`` words which their text repeats."""
    start = np.flatnonzero(words.inside(gram))
    if not len(start):
        return start, start
    passage = tx.mix(words.grams(gram)[start] + words.text_of()[start].astype(np.uint64))
    order = np.argsort(passage)
    same = passage[order][1:] == passage[order][:-1]
    start = np.sort(start[order[np.append(same, False) | np.append(False, same)]])
    apart = start[1:] >= start[:-1] + gram
    return start[np.append(True, apart)[: len(start)]], start[np.append(apart, True)[: len(start)]] + gram


def _without_repetition(text: str | None, runs: list[tuple[int, int, int]]) -> str:
    """The words of a text, one blank apart, with one period of each run."""
    words = (text or "").encode().split()
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        words = [word for word, stays in zip(words, keep.tolist()) if stays]
    return b" ".join(words).decode()


def _search(least_words: int, least_periods: int):
    # A run less its first period has at least this many words, all of which lie one period after equal ones.
    gram = -(-least_words * (least_periods - 1) // least_periods)
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.slices(batches, "text"):
            words = tx.split_words(part.column("text"), _IN_WORD)
            found: list[list[tuple[int, int, int]]] = [[] for _ in range(part.num_rows)]
            for start, end in zip(*(side.tolist() for side in repeated_stretches(words, gram))):
                if end - start >= least_words:
                    of = int(np.searchsorted(words.first, start, "right")) - 1
                    ids = np.unique(words.hashes[start:end], return_inverse=True)[1].tolist()
                    first = start - int(words.first[of])
                    found[of].extend((first + at, length, period) for at, length, period in find_runs(ids, least_words, least_periods))
            texts = [_without_repetition(text, runs) for text, runs in zip(part.column("text").to_pylist(), found)]
            runs = [[dict(zip(("start", "length", "period"), r)) for r in runs] for runs in found]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(words.counts, pa.int64()), pa.array(runs, pa.list_(run)), pa.array(texts, pa.string())],
                names=["doc_id", "n_words", "runs", "text"],
            )

    return search


def periodic_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, runs, and the text with each run cut to its first period.

    ``runs`` lists start word, length and period, all in words, of every run of at
    least ``least_words`` words and ``least_periods`` (two or more) periods, by start and
    period.  The text's words are one blank apart.  A null text has no words.
    Memory grows with the longest repetitive stretch of one text.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string"
    return rows.mapInArrow(_search(least_words, least_periods), schema)


def strongest(runs: str = "runs") -> Column:
    """The run of the greatest exact length / period; of equal ones the first. Null without runs."""
    return F.aggregate(
        runs,
        F.get(runs, F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )

"""Collocations, near duplicates by bit signatures and periodic runs against plain Python, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tollgate.llm import bit_signatures, collocations, periodic

COLUMNS = "doc_id bigint, text string, lang string, cluster string, words int, size int, word string, runs int, row int"
_random = random.Random(8)
VOCABULARY = ["".join(_random.choices("abcdeiLMNOrstu", k=_random.randint(1, 5))) for _ in range(60)]


def prose(n: int, seed: int) -> str:
    r = random.Random(seed)
    return "".join(r.choice(VOCABULARY) + r.choice([" ", " ", " ", "  ", ", ", ". ", "\n", "\t"]) for _ in range(n))


LONG = prose(20_000, 1)
BASE = prose(200, 2)
TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "one two",
    "One\ttwo",
    "ünï cödé 漢字 " * 20,
    "a " * 23 + "b",
    "a " * 24 + "b " + "a " * 30,
    "x y z " * 8 + "x y q",
    LONG,
    "begin " + LONG,
    BASE,
    BASE.replace(" ", "\n"),
    BASE + " and one more",
    BASE.upper(),
    prose(400, 3) + "tick tock " * 40 + prose(400, 4),
    *(prose(300, 10 + i) for i in range(12)),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, one repeated row, a missing id and a missing language, and columns named like internal ones."""
    rows = [(i, t, ["en", "de", None][i % 3], "c", 1, 2, "w", 3, 4) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[12], (None, BASE, "en", "c", 1, 2, "w", 3, 4)], COLUMNS).repartition(3)


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_collocations(rows, longest: int, least: int, absorbed: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for text, lang in rows:
        of = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", lower(text)):
            words = re.findall(r"[^ \t]+", piece)
            of.update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in found.items() for i, j in combinations(range(len(p) + 1), 2) if 1 < j - i < len(p) and 100 * a >= absorbed * f[p[i:j]]}
        n, ranked = sum(a for p, a in f.items() if len(p) == 1), []
        for p, a in found.items():
            if p not in inside:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        ranked = sorted(ranked)[:top]
        out += [(lang, i, p.decode(), -a, l, r, n, -score) for i, (score, a, p, l, r) in enumerate(ranked, 1)]
    return sorted(out)


@pytest.mark.parametrize("longest, least, absorbed, top", [(3, 10, 50, 2000), (4, 3, 80, 25), (2, 2, 50, 7)])
def test_collocations(docs, longest, least, absorbed, top):
    want = plain_collocations([(r.text, r.lang) for r in docs.select("text", "lang").collect()], longest, least, absorbed, top)
    got = sorted(map(tuple, collocations.collocations(docs, longest, least, absorbed, top).collect()))
    assert want and got == want


def test_scores_are_exact_for_huge_counts(spark):
    """Counts whose products pass 64 bits."""
    a, l, r = 9 * 10**12 + 7, 9 * 10**12 + 11, 10**15 + 1
    phrases = spark.createDataFrame([("en", [1, 2], a)], "lang string, words array<bigint>, a bigint")
    parts = spark.createDataFrame([("en", [1], l), ("en", [2], r)], "lang string, words array<bigint>, f bigint")
    assert collocations._scored(phrases, parts).first().score == 1_000_000 * a * a // (l * r)


def test_common_pairs_are_merged_while_read():
    """A bucket with more suffixes than are held at once counts them all."""
    words = np.array([[1] * 6, [2] * 6, [3, 4, 5, 3, 4, 6]], np.uint64)
    assert {(n, int(words[n - 1, at[0]])): total.tolist() for n, at, total in collocations.frequent(words, np.array([5, 1, 1, 5, 1, 1]), 10)} == {(2, 2): [14], (3, 3): [10]}


def test_near_duplicates(docs):
    rows = docs.select("doc_id", "text").collect()
    sets = []
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(r.text))
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    root = list(range(len(rows)))

    def find(i: int) -> int:
        return i if root[i] == i else find(root[i])

    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
            root[find(j)] = find(i)
    smallest = {}
    for i, r in enumerate(rows):
        if r.doc_id is not None:
            smallest[find(i)] = min(smallest.get(find(i), r.doc_id), r.doc_id)
    want = sorted((str(r.doc_id), len(sets[i]), smallest[find(i)]) for i, r in enumerate(rows))
    got = bit_signatures.near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in got) == want
    # One document of each group stays, of repeated rows too.
    assert sorted(r.doc_id for r in got if r.kept) == sorted({find(i): smallest[find(i)] for i in range(len(rows))}.values())


def test_estimates_are_corrected_for_chance():
    rng = np.random.default_rng(1)
    for share in (0.0, 0.5, 0.85, 1.0):
        common, found = int(4000 * share), []
        for _ in range(20):
            grams = rng.integers(0, 1 << 63, 8000 - common, dtype=np.uint64)
            both = np.concatenate([grams[:4000], grams[:common], grams[4000:]])
            bits, _ = bit_signatures.signatures(both, np.array([0, 4000]))
            found.append(bit_signatures.similarity(bits[0], bits[1:])[0])
        assert abs(np.mean(found) - common / (8000 - common)) < 0.04


def plain_runs(words: list, least_words: int, least_periods: int) -> list[tuple[int, int, int]]:
    found: list[tuple[int, int, int]] = []
    for period in range(1, len(words) // least_periods + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            if end > at and length >= max(least_words, least_periods * period):
                if not any(s <= at and at + length <= s + n for s, n, _ in found):
                    found.append((at, length, period))
            at = end + 1
    return sorted(found)


def test_runs_of_random_words():
    r = random.Random(3)
    for _ in range(400):
        words = []
        while len(words) < 70:
            words += [r.randint(1, r.choice([1, 2, 4])) for _ in range(r.randint(1, 8))] * r.randint(1, 5)
        for least_words, least_periods in ((24, 3), (5, 2), (1, 4)):
            assert periodic.find_runs(words, least_words, least_periods) == plain_runs(words, least_words, least_periods)


def test_periodic_runs(docs):
    rows = periodic.periodic_runs(docs).withColumn("best", periodic.strongest()).collect()
    texts = dict(enumerate(TEXTS)) | {None: BASE}
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        words = (texts[row.doc_id] or "").encode().split()
        runs = plain_runs(words, 24, 3) if len(words) < 5000 else []
        keep = [not any(s + q <= i < s + n for s, n, q in runs) for i in range(len(words))]
        assert (row.n_words, [tuple(r) for r in row.runs]) == (len(words), runs)
        assert row.text == b" ".join(w for w, k in zip(words, keep) if k).decode()
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0]), default=None)
        assert (row.best and tuple(row.best)) == best
    assert sum(len(r.runs) for r in rows) == 5


def test_empty_table(docs):
    none = docs.limit(0)
    for found in (collocations.collocations(none), bit_signatures.near_duplicates(none), periodic.periodic_runs(none)):
        assert found.collect() == []

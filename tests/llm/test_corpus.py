"""Each corpus operator against a plain-Python version, on small documents made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tollgate.llm import decontaminate, exact_dedup, lang_id, licenses, near_dup, packing, pii, quality, substring_dedup, toxicity
from tollgate.llm import text as tx
from tollgate.llm.fm_index import FMIndex

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, _k string, row int, digest string"
_random = random.Random(5)
VOCABULARY = ["".join(_random.choices("abcdefghilmnorstu", k=_random.randint(2, 7))) for _ in range(400)]


def prose(n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


PASSAGE = prose(60, 1)
ITEM = prose(25, 2)
BASE = prose(300, 3)
TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "One, two three",
    "one  two\nthree",
    "one two three",
    "ünï cödé — 漢字 " * 9,
    prose(80, 4) + " " + PASSAGE + " " + prose(50, 5),
    prose(30, 6) + "\n" + PASSAGE.replace(" ", "\n"),
    prose(12, 7) + " " + ITEM.upper() + ", " + prose(12, 8),
    "again and " * 70,
    BASE,
    BASE + " " + prose(8, 9),
    BASE.replace(" ", "  "),
    prose(30_000, 10),
    prose(40, 11),
    prose(40, 11),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty and very long texts, copies, a repeated row, a missing id, and columns named like internal ones."""
    rows = [(i, t, ["en", None][i % 2], "s" if i % 3 else None, 0, "x", 1, "y") for i, t in enumerate(TEXTS)]
    rows += [rows[-1], (None, PASSAGE, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="module")
def plain(docs):
    return [(r.doc_id, r.text) for r in docs.collect()]


def rows_of(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def ascii_words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)


def test_repeated_passages_go(docs, none, plain, monkeypatch):
    words = [(d, (t or "").encode().split()) for d, t in plain]
    seen = Counter(tuple(w[a : a + 35]) for _, w in words for a in range(len(w) - 34))
    expected = []
    for d, w in words:
        keep = [True] * len(w)
        for a in range(len(w) - 34):
            if seen[tuple(w[a : a + 35])] > 1:
                keep[a : a + 35] = [False] * 35
        expected.append((d, len(w), keep.count(False), sha(b" ".join(x for x, k in zip(w, keep) if k).decode())))
    assert rows_of(substring_dedup.remove_repeats(docs)) == sorted(expected, key=str)
    monkeypatch.setattr(substring_dedup, "COMMON", 0)
    assert rows_of(substring_dedup.remove_repeats(docs)) == sorted(expected, key=str)
    assert substring_dedup.remove_repeats(none).count() == 0


def test_a_common_notice_fills_no_index(spark, monkeypatch):
    notice = prose(40, 21)
    rows = [(i, " ".join([*(f"a{i}x{n}" for n in range(40)), notice, *(f"b{i}x{n}" for n in range(40))])) for i in range(60)]
    search = substring_dedup._search

    def bounded(batches):
        held = list(batches)
        assert sum(b.num_rows for b in held) <= 5
        yield from search(iter(held))

    monkeypatch.setattr(substring_dedup, "COMMON", 5)
    monkeypatch.setattr(substring_dedup, "_search", bounded)
    got = substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id int, text string"))
    assert rows_of(got, "doc_id", "n_words", "n_removed") == sorted(((i, 120, 40) for i in range(60)), key=str)


def test_index_counts_patterns():
    symbols = np.array([1, 2, 1, 2, 3, 1, 2, 0], np.int64)
    index = FMIndex(symbols, 4)
    text = np.array([1, 2, 3, 2, 1, 2])
    assert index.repeated_from(text, np.array([0, 0, 3]), np.array([2, 3, 6])).tolist() == [0, 3, 4]


@pytest.mark.parametrize("part_chars", [decontaminate.PART_CHARS, 40])
def test_benchmark_passages_are_found(spark, docs, none, plain, part_chars):
    items = [(1, ITEM), (2, "ONE two"), (3, None), (4, ""), (5, prose(30, 99)), (10, ITEM)]
    windows = defaultdict(set)
    for i, t in items:
        w = ascii_words(t)
        for a in range(max(len(w) - 9, 1) if w else 0):
            windows[tuple(w[a : a + 10])].add(str(i))
    expected = set()
    for d, t in plain:
        w, hit, found = ascii_words(t), set(), set()
        for n in {len(k) for k in windows}:
            for a in range(len(w) - n + 1):
                if tuple(w[a : a + n]) in windows:
                    hit |= set(range(a, a + n))
                    found |= windows[tuple(w[a : a + n])]
        expected.add((d, len(w), len(hit), ",".join(sorted(found))))
    table = spark.createDataFrame(items, "item_id int, text string")
    got = decontaminate.overlaps(docs, table, part_chars=part_chars).collect()
    assert {(r.doc_id, r.n_words, sum(s.end - s.start for s in r.spans), ",".join(sorted(r["items"]))) for r in got} == expected
    assert len(got) == docs.count()  # repeated rows included
    assert decontaminate.overlaps(none, table).count() == 0
    assert decontaminate.clean(docs, table.limit(0)).columns == docs.columns


def test_items_without_an_id_count(spark):
    docs = spark.createDataFrame([(1, f"{prose(12, 7)} {ITEM}"), (2, prose(40, 8))], "doc_id int, text string")
    items = spark.createDataFrame([(None, ITEM)], "item_id int, text string")
    assert [r.doc_id for r in decontaminate.clean(docs, items).collect()] == [2]


def test_phrases_may_be_loose():
    lists = [np.array([3, 20]), np.array([5, 21]), np.array([6, 30])]
    assert decontaminate.occurrences(lists).tolist() == []
    assert decontaminate.occurrences(lists, slop=1).tolist() == [3]


@pytest.mark.parametrize("part_chars", [decontaminate.PART_CHARS, 40])
def test_near_passages_are_kept_apart_from_exact_ones(spark, part_chars):
    words = ITEM.split()[:10]
    moved = " ".join([*words[:4], words[5], words[4], *words[6:]])
    rows = [(1, "begin " + " ".join(words) + " end"), (2, "begin " + moved + " end"), (2, "begin " + moved + " end"), (3, " ".join(words[:8]) + " other words")]
    items = spark.createDataFrame([(7, " ".join(words)), (8, prose(12, 98))], "item_id int, text string")
    found = decontaminate.overlaps(spark.createDataFrame(rows, "doc_id int, text string"), items, part_chars=part_chars, slop=1).collect()
    assert sorted((r.doc_id, r["items"], r.near_items) for r in found) == [(1, ["7"], []), (2, [], ["7"]), (2, [], ["7"]), (3, [], [])]


def shingles(text: str | None) -> frozenset:
    w = ascii_words(text)
    return frozenset(tuple(w[a : a + 5]) for a in range(max(1, len(w) - 4))) if w else frozenset()


def test_near_duplicates_are_linked(docs, none, plain):
    sets = [shingles(t) for _, t in plain]
    links = Counter()
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links.update([a, b])
    got = near_dup.near_duplicates(docs)
    assert rows_of(got, "doc_id", "n_links") == sorted(((d, links[i]) for i, (d, _) in enumerate(plain)), key=str)
    assert {r.doc_id: r.class_id for r in got.collect()}[13] == 12
    assert near_dup.keep_one(docs).columns == docs.columns
    assert near_dup.near_duplicates(none).count() == 0


def test_repeated_rows_with_a_near_copy_count_once(spark):
    rows = [(1, BASE), (1, BASE), (2, BASE + " " + prose(8, 9)), (None, BASE), (None, BASE)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").repartition(3)
    got = near_dup.near_duplicates(docs)
    assert rows_of(got, "doc_id", "class_size", "n_links") == sorted(((d, 5, 4) for d, _ in rows), key=str)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    texts = [" ".join([*BASE.split()[: 300 - i], *prose(i, i).split()]) for i in range(0, 45, 5)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    columns = ("doc_id", "class_id", "class_size", "n_links")
    whole = rows_of(near_dup.near_duplicates(rows), *columns)
    assert max(r[3] for r in whole) > 4
    monkeypatch.setattr(near_dup, "BLOCK", 2)
    monkeypatch.setattr(near_dup, "BUCKET_BLOCK", 2)
    assert rows_of(near_dup.near_duplicates(rows), *columns) == whole


def test_pruning_keeps_what_may_be_similar():
    assert near_dup.fewest_matches() == sorted(near_dup.fewest_matches())
    assert 0.45 < near_dup.fewest_matches()[-1] / near_dup.HASHES < 0.8


def test_exact_copies(docs, none, plain):
    same = defaultdict(list)
    for d, t in plain:
        same[re.sub("[\x20\x09-\x0d]+", " ", t or "")].append(d)
    expected = [(d, min((x for x in ids if x is not None), default=None), len(ids), sha(t)) for t, ids in same.items() for d in ids]
    got = exact_dedup.decide(docs)
    assert rows_of(got, "doc_id", "keep_id", "group_size", "digest") == sorted(expected, key=str)
    assert got.where("kept").count() == len(same) == exact_dedup.keep_first(docs).count()
    assert exact_dedup.decide(none).count() == 0


def test_colliding_digests_do_not_merge_texts(docs):
    weak = exact_dedup.decide(docs, digest=lambda c: (F.length(c) % 3).cast("string"))
    right = exact_dedup.decide(docs)
    columns = ("doc_id", "keep_id", "group_size")
    assert rows_of(weak, *columns) == rows_of(right, *columns)
    assert weak.where("kept").count() == right.where("kept").count()


def test_toxic_words_misspelled_and_quoted():
    # The insults and sentences are made up for this test.
    bad = [f"{prose(20, i)} you utter blockhead {prose(5, i)} blockhead" for i in range(40)]
    good = [prose(25, 100 + i) for i in range(80)]
    scorer = toxicity.fit(bad + good, np.array([1] * 40 + [0] * 80))
    scores = scorer.scores(pa.array(["you blockhead, blockhead", "you blokhead and blockhaed", prose(30, 7), None, ""], pa.string()))
    assert scores[0] > 0.5 > 0.3 > max(scores[2:]) and scores[0] > scores[1] > scores[2]
    aimed, said = scorer.features(pa.array(["you blockhead", 'he said "blockhead" then']))
    assert aimed[0] > 0 == aimed[1] and said[1] > 0 == said[0]


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_automaton_equals_edit_distance():
    entries, r = ["abcab", "bbcaa", "cabbac"], random.Random(3)
    words = list({"".join(r.choices("abcd", k=r.randint(1, 8))) for _ in range(3000)})
    machine = toxicity.automaton([(e, False) for e in entries])
    found = machine.run(tx.split_words(pa.array([" ".join(words)]), tx.word_bytes(tx.SPACES)), np.arange(len(words)))
    best = [min(distance(w, e) for e in entries) for w in words]
    assert found.tolist() == [d if d <= 1 else 9 for d in best]


def test_packing_loses_no_token(docs, none, plain):
    encode = packing.Tokenizer.from_file(packing.default_tokenizer()).encode
    ids = Counter((d, np.array([*encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()) for d, t in plain)
    pieces = packing.pack(docs).toPandas()
    assert pieces["length"].sum() == sum(len(x) // 4 * n for (_, x), n in ids.items())
    known = {(d, a, n, zlib.crc32(x[4 * a : 4 * (a + n)])) for d, x in ids for a, n in zip(np.cumsum([0, *packing.piece_lengths(len(x) // 4)]), packing.piece_lengths(len(x) // 4))}
    assert {(None if p.doc_id != p.doc_id else p.doc_id, p.start, p.length, p.ids_crc32) for p in pieces.itertuples()} == known
    for _, group in pieces.sort_values("offset").groupby("sequence_id"):
        assert group["offset"].tolist() == [0, *group["length"].cumsum().tolist()[:-1]]
        assert group["length"].sum() <= packing.LENGTH
    assert packing.pack(none).count() == 0


def test_words_get_the_ids_of_whole_texts():
    words = packing.WordTokenizer(packing.default_tokenizer())
    texts = ["It's THE Éclair,fin... <|endoftext|> x<|endoftext|>y", "a b 漢字! é straße", "12ab3 don't--stop_now'", ""]
    ids, at = words(pa.array(texts))
    whole = [words.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == whole


def test_patterns_hold_exactly_the_demand():
    demand = {64 * k: 37 * k % 101 + 5 for k in range(1, 64)}
    plan = packing.patterns(demand, 4096)
    held = Counter()
    for n, pattern in plan:
        assert sum(s * c for s, c in pattern.items()) <= 4096
        held.update({s: n * c for s, c in pattern.items()})
    assert held == demand
    assert sum(n for n, _ in plan) <= 1.02 * sum(s * n for s, n in demand.items()) / 4096 + 1


def test_quality_shrinks_sparse_sites(spark, none):
    noise = ["%%% ### " * 30 + str(i) for i in range(60)]
    rows = [(i, noise[i] if i < 60 else prose(80, i), "bad" if i < 60 else "good") for i in range(160)]
    rows += [(200, prose(60, 900), "new"), (201, None, None), (202, "", None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, site string")
    labels = spark.createDataFrame([(i, int(i >= 60)) for i in range(160)], "doc_id int, quality int")
    model = quality.train(docs, labels)
    found = {r.doc_id: r for r in quality.quality(docs, model, F.col("doc_id"), F.col("site"), F.lit(None)).collect()}
    assert len(found) == 163
    assert not found[3].keep and found[100].keep
    assert found[3].host_posterior < found[200].host_posterior < found[100].host_posterior
    assert quality.quality(none, None, F.col("doc_id"), F.col("source"), F.col("lang")).count() == 0


def test_pseudonyms_keep_format_and_links(spark, docs, none):
    # All numbers and addresses are made up for this test.
    texts = ["+1 (212) 555-0147, 4111 1111 1111 1111; 10.1.2.3 on 2020-02-29", "call +1 (212) 555-0147", "4111 1111 1111 1112 is no card, 300.1.1.1 no address", "a.b@c.example.org"]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    first, second, third, fourth = (r.text for r in pii.pseudonymize(table, "k").collect())
    phone, card, address, date = re.fullmatch(r"(\+1 \(\d{3}\) \d{3}-\d{4}), (\d{4} \d{4} \d{4} \d{4}); ([\d.]+) on (\d{4}-\d\d-\d\d)", first).groups()
    assert second == f"call {phone}" and phone not in texts[1] and third == texts[2] and "c.example.org" not in fourth
    digits = [int(x) for x in re.sub(" ", "", card)][::-1]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert all(int(x) < 256 for x in address.split(".")) and "1900" <= date < "2100"
    numbers = spark.range(1000).select(pii.permute_digits(F.format_string("%03d", "id"), F.lit("k"), "t"))
    assert numbers.distinct().count() == 1000
    assert pii.pseudonymize(docs, "k").drop("n_pseudonyms").columns == docs.columns
    assert pii.pseudonymize(none, "k").count() == 0


CARD = "4111 1111 1111 1111"


def luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0


@pytest.mark.parametrize("before, card, after", [
    ("", CARD, " 12/25"), ("", CARD, " 123"), ("pay ", CARD.replace(" ", ""), " 123"), ("", CARD.replace(" ", "-"), " 123"),
    ("12 ", CARD, ", ok"), ("1234567 ", CARD, ""), ("", CARD, " 12x"), ("1 2 ", CARD, " 3 4 6"), ("", "378282246310005", " 0000"),
])
def test_no_card_number_stays(spark, before, card, after):
    """Numbers made up for the test, with what often stands around them."""
    changed = spark.createDataFrame([(before + card + after,)], "text string")
    new = pii.pseudonymize(changed, "k").first()
    assert new.n_pseudonyms == 1 and new.text.startswith(before) and new.text.endswith(after)
    kept = new.text[len(before) : len(new.text) - len(after)]
    assert kept != card and re.sub(r"\d", "0", kept) == re.sub(r"\d", "0", card) and luhn(re.sub(r"\D", "", kept))


def test_more_kinds_of_personal_data(spark):
    # Made up for the test: two numbers in use, three that are not, a date written month first, and a very long row of digits.
    numbers = ["123-45-6789", "899-99-9999", "000-12-3456", "666-12-3456", "123-00-4567"]
    rows = [*numbers, "12/25/2020", "1 2 3 " * 1_000, "7" * 100_000 + "x"]
    got = [r.text for r in pii.pseudonymize(spark.createDataFrame([(r,) for r in rows], "text string"), "k").collect()]
    assert [a == b for a, b in zip(got, rows)][:6] == [False, False, True, True, True, False]
    assert re.fullmatch(r"\d\d/\d\d/\d{4}", got[5]) and [len(x) for x in got] == [len(x) for x in rows]
    every = spark.range(665, 669).selectExpr("format_string('%03d-01-0001', id) text")
    assert pii.pseudonymize(every, "k").select("text").distinct().count() == 4


def test_pseudonyms_need_a_key(spark, docs):
    with pytest.raises(ValueError, match="secret key"):
        pii.pseudonymize(docs, "")


def test_languages_are_told_apart(spark, docs, none):
    r = random.Random(1)
    parts = {"xx": ["ka", "to", "mi", "ru"], "yy": ["sch", "ön", "über", "lich"]}
    rows = [(i, lang, " ".join("".join(r.choices(parts[lang], k=3)) for _ in range(60))) for i in range(160) for lang in parts]
    table = spark.createDataFrame(rows, "doc_id int, lang string, text string")
    network = lang_id.train(table.where("doc_id < 120"))
    found = lang_id.predict(table.where("doc_id >= 120"), network, {"lang": F.col("lang")}).collect()
    assert sum(x.lang == x.lang_pred for x in found) >= 0.95 * len(found)
    odd = {x.doc_id: x for x in lang_id.predict(docs, network, {"doc_id": F.col("doc_id")}).collect()}
    assert [odd[i].lang_pred for i in (0, 1, 2)] == ["und"] * 3 and odd[15].lang_pred in parts
    assert lang_id.train(none) is None and lang_id.predict(none, None, {"doc_id": F.col("doc_id")}).count() == 0


def test_licenses_come_from_the_nearest_directory(spark, none):
    files = [
        ("a/LICENSE", "Released under the MIT License."),
        ("a/x.py", "code"),
        ("a/b/COPYING", "GNU General Public License Version 3, 29 June 2007"),
        ("a/b/c/y.py", None),
        ("a/b/c/z.py", "code " * 50 + "\nLicensed under the Apache License, Version 2.0.\n" + "code " * 50),
        ("q/y.py", ""),
        (None, "text"),
    ]
    table = spark.createDataFrame(files, "path string, text string")
    found = {r.doc_id: (r.license, r.how) for r in licenses.licenses(table, F.col("path"), F.col("path")).collect()}
    assert found["a/x.py"] == ("MIT", "inherited") and found["a/b/c/y.py"] == ("GPL-3.0", "inherited")
    assert found["a/b/c/z.py"] == ("Apache-2.0", "stated") and found["q/y.py"] == found[None] == (None, "none")
    assert licenses.licenses(none, F.col("doc_id"), F.col("source")).count() == 0


GNU = """# This program is free software: you can redistribute it and/or
# modify it under the terms of the GNU {} as published by the
# Free Software Foundation, either version {} of the License, or (at your option)
# any later version."""


@pytest.mark.parametrize("text, license", [
    ("// SPDX-License-Identifier: MIT", "MIT"),
    ("/* SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0 */", "GPL-2.0-only WITH Classpath-exception-2.0"),
    (GNU.format("General Public License", "2"), "GPL-2.0"),
    (GNU.format("General Public License", "3"), "GPL-3.0"),
    (GNU.format("Lesser General Public License", "2.1"), "LGPL-2.1"),
    ("Copyright 2020 A. All rights reserved.\n\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted provided that", "BSD-3-Clause"),
    ("words " * 300 + "Licensed under the Apache License, Version 2.0 (the License); " + "words " * 300, "Apache-2.0"),
    ("(c) 2020 A.\nAll rights reserved.", "proprietary"),
    ("Licensed under the Whatever License, version 7", None),
    ("Licensed under the GNU General Public License, version 9", None),
    ("we read the license", None),
])
def test_licenses_of_headers(text, license):
    assert licenses.stated(text)[0] == license


COMMON = "/usr/share/common-licenses"


@pytest.mark.skipif(not os.path.isdir(COMMON), reason="this system has no collection of licence texts")
def test_licenses_of_whole_texts():
    names = {"BSD": "BSD-3-Clause", "Artistic": "Artistic-1.0", "GPL-1": "GPL-1.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2": "LGPL-2.0", "LGPL-3": "LGPL-3.0"}
    for file in sorted(os.listdir(COMMON)):
        name = names.get(file, file)
        if name in licenses.TEMPLATES:
            with open(os.path.join(COMMON, file), encoding="utf-8") as text:
                assert licenses.stated(text.read())[0] == name


def test_pipeline_packs_what_is_left(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    packed = corpus_pipeline.run(spark, folder)
    whole = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").distinct().count()
    assert 0.7 * whole < packed.select("doc_id").distinct().count() < whole

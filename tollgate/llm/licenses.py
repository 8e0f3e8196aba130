"""Licences of files: their own statement, or that of the nearest directory above.

Passages that begin like a template are compared with it by the cosine of their
TF-IDF vectors, over line ends and comment marks; SPDX identifiers are taken as
they are.  A licence file speaks for its directory; a file that states nothing
inherits from the nearest directory on its path that has one.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from math import log, sqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.session import cut_lineage, run_dir

#: How licence texts begin and how files refer to them, by SPDX identifier.
TEMPLATES = {
    "AGPL-3.0": ["GNU Affero General Public License Version 3, 19 November 2007", "Licensed under the GNU Affero General Public License, version 3"],
    "Apache-2.0": ["Apache License Version 2.0, January 2004", "Licensed under the Apache License, Version 2.0"],
    "Artistic-1.0": ["The Artistic License Preamble The intent of this document is to state the conditions under which a Package may be copied"],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted", "Licensed under the BSD 3-Clause License"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "Licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["Creative Commons Legal Code CC0 1.0 Universal"],
    "GFDL-1.2": ["GNU Free Documentation License Version 1.2, November 2002"],
    "GFDL-1.3": ["GNU Free Documentation License Version 1.3, 3 November 2008"],
    "GPL-1.0": ["GNU General Public License Version 1, February 1989"],
    "GPL-2.0": ["GNU General Public License Version 2, June 1991", "Licensed under the GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License Version 3, 29 June 2007", "Licensed under the GNU General Public License, version 3"],
    "LGPL-2.0": ["GNU Library General Public License Version 2, June 1991"],
    "LGPL-2.1": ["GNU Lesser General Public License Version 2.1, February 1999", "Licensed under the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License Version 3, 29 June 2007", "Licensed under the GNU Lesser General Public License, version 3"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "MPL-1.1": ["Mozilla Public License Version 1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"],
    "MPL-2.0": ["Mozilla Public License Version 2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}
#: The notice of files under a GNU licence, whose name and version fill the gaps.
GNU_NOTICE = "modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License"
GNU_NAMES = {
    "AGPL-3.0": ("Affero General Public License", "3"),
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
}
#: What a text without any licence may say.
RESERVED, PROPRIETARY = re.compile(r"(?i)all\s+rights\s+reserved"), "proprietary"

LIKELY = r"(?i)licen[sc]e|rights\s+reserved|permission is|redistribution|creative commons"
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice)[^/]*$"
SIMILARITY = 0.85

_IDENTIFIER = re.compile(r"SPDX-License-Identifier:[ \t]*(\(?[\w.+-]+\)?(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(?[\w.+-]+\)?)*)")
_WORD = re.compile(r"[a-z]+|[0-9]+(?:\.[0-9]+)*")


def _unit(terms: list[str], idf: dict[str, float], other: float) -> dict[str, float]:
    weights = {w: n * idf.get(w, other) for w, n in Counter(terms).items()}
    norm = sqrt(sum(x * x for x in weights.values())) or 1.0
    return {w: x / norm for w, x in weights.items()}


@lru_cache
def _vectors() -> tuple[dict[str, float], float, dict[tuple[str, str], list]]:
    """Term weights, the weight of an unknown term, and by their first two words all templates.

    Each has its licence, length, unit vector, and the numbers that a passage must share.
    """
    notes = [(name, t) for name, texts in TEMPLATES.items() for t in texts]
    notes += [(name, GNU_NOTICE.format(*gaps)) for name, gaps in GNU_NAMES.items()]
    texts = [(name, _WORD.findall(t.lower())) for name, t in notes]
    seen = Counter(w for _, terms in texts for w in set(terms))
    idf = {w: log((1 + len(texts)) / (1 + n)) + 1 for w, n in seen.items()}
    other = log(1 + len(texts)) + 1
    by_start = defaultdict(list)
    for name, terms in texts:
        numbers = {w for w in terms if w[0].isdigit()}
        by_start[terms[0], terms[1]].append((name, len(terms), _unit(terms, idf, other), numbers))
    return idf, other, dict(by_start)


def stated(text: str) -> tuple[str | None, float, int]:
    """The licence that a text states best, the cosine, and the length of the statement in characters."""
    identifier = _IDENTIFIER.search(text)
    if identifier:
        return identifier[1], 1.0, len(identifier[0])
    idf, other, by_start = _vectors()
    found = list(_WORD.finditer(text.lower()))
    words = [m[0] for m in found]
    best: tuple[str | None, float, int] = (None, 0.0, 0)
    for at, start in enumerate(zip(words, words[1:])):
        for name, length, template, numbers in by_start.get(start, ()):
            passage = words[at : at + length]
            if numbers <= set(passage):
                own = _unit(passage, idf, other)
                cosine = sum(x * own.get(w, 0.0) for w, x in template.items())
                if cosine >= SIMILARITY and cosine > best[1] + 1e-9:
                    best = (name, cosine, found[at + len(passage) - 1].end() - found[at].start())
    if best[0] is None and (reserved := RESERVED.search(text)):
        return PROPRIETARY, 1.0, len(reserved[0])
    return best


def _state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [stated(text) if text else (None, 0.0, 0) for text in batch.column("text").to_pylist()]
        shares = [length / max(size or 0, 1) for (_, _, length), size in zip(found, batch.column("size").to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("path"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()), pa.array(shares, pa.float64())],
            names=["doc_id", "path", "stated", "score", "share"],
        )


def _above(path: Column) -> Column:
    """Directory of a path; the root is empty."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def licenses(files: DataFrame, doc_id: Column, path: Column, text: str = "text") -> DataFrame:
    """One row per file: doc_id, license, how (``stated``, ``inherited`` or ``none``), licensed_at, score.

    A licence file is one named so, or one that is mostly a licence notice.  Of
    several in a directory the most similar to its template counts, then the
    first path.  ``All rights reserved`` counts as ``proprietary`` where a text names no
    licence.  A null path is a file without a directory; a null text states
    nothing.  Repeated rows come back as often as they are there.
    """
    spark = files.sparkSession
    folder = run_dir(spark, "licenses")
    likely = F.when(F.col(text).rlike(LIKELY), F.col(text))
    rows = files.select(doc_id.alias("doc_id"), F.coalesce(path, F.lit("")).alias("path"), likely.alias("text"), F.length(text).alias("size"))
    kinds = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, path string, stated string, score double, share double"
    rows.mapInArrow(_state, kinds).withColumn("directory", _above(F.col("path"))).write.parquet(f"{folder}/stated")
    rows = spark.read.parquet(f"{folder}/stated")

    speaks = rows.where(F.col("stated").isNotNull() & (F.col("path").rlike(LICENSE_FILE) | (F.col("share") > 0.5)))
    best = F.min(F.struct((-F.col("score")).alias("s"), "path", "stated")).alias("b")
    speaks = speaks.groupBy(F.col("directory").alias("licensed_at")).agg(best).select("licensed_at", F.col("b.stated").alias("given"))

    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = rows.select("directory").distinct().select("directory", F.explode(F.array_distinct(above)).alias("licensed_at"))
    nearest = nearest.join(speaks, "licensed_at").groupBy("directory").agg(F.max_by(F.struct("given", "licensed_at"), F.length("licensed_at")).alias("n"))
    found = rows.join(cut_lineage(nearest), "directory", "left")
    how = F.when(F.col("stated").isNotNull(), "stated").when(F.col("n").isNotNull(), "inherited").otherwise("none")
    return found.select(
        "doc_id",
        F.coalesce("stated", "n.given").alias("license"),
        how.alias("how"),
        F.when(F.col("stated").isNotNull(), F.col("path")).otherwise(F.col("n.licensed_at")).alias("licensed_at"),
        "score",
    )

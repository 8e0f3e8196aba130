"""Text quality by hierarchical empirical Bayes.

A logistic model gives each document its own evidence.  Documents of one site,
and of one path on it, share what they have in common: grouped sums of the
evidence become posterior means, a sparse path shrinking toward its site and a
sparse site toward the whole corpus.  How strongly they shrink is estimated from
how much groups differ beyond chance.  A document's final quality joins its own
evidence with that of the others on its path.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.llm import text as tx
from tollgate.session import run_dir

#: Largest expected number of labelled texts of each class that training reads.
SAMPLE_PER_CLASS = 2000
#: Most that the neighbourhood can move a document's log-odds.
STRONGEST = 2.0

_IN_WORD = tx.word_bytes(tx.SPACES)


def features(texts: pa.Array) -> np.ndarray:
    """Shares of symbols, capitals, digits, repeated words and pairs, and the lengths of words and text."""
    words = tx.split_words(texts, _IN_WORD)
    raw, off = tx.bytes_of(texts)
    size = np.maximum(np.diff(off), 1)

    def share(table: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(table[raw])])
        return (sums[off[1:]] - sums[off[:-1]]) / size

    kinds = np.zeros((4, 256), bool)
    kinds[0, list(b"#$%&*+/<=>@[]^_`{|}~!?")] = True
    kinds[1, 65:91] = True
    kinds[2, 48:58] = True
    kinds[3, list(b".,;:")] = True
    n = np.maximum(words.counts, 1)

    def repeated(k: int) -> np.ndarray:
        grams, of = words.grams(k), words.text_of()
        use = words.inside(k)
        key = np.unique(tx.mix(grams[use] + of[use].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
        return 1 - np.bincount(of[use][key], minlength=len(texts)) / np.maximum(np.bincount(of[use], minlength=len(texts)), 1)

    return np.stack([*[share(k) for k in kinds], repeated(1), repeated(3), np.log(size / n), np.log1p(words.counts), np.ones(len(texts))], 1)


def fit(texts: list[str], good: np.ndarray, steps: int = 4000) -> dict[str, np.ndarray]:
    """Logistic regression on standardised features, with equal weight for both classes."""
    x = np.concatenate([features(pa.array(texts[i : i + 200], pa.string())) for i in range(0, len(texts), 200)])
    mean, scale = x.mean(0), x.std(0) + 1e-6
    mean[-1], scale[-1] = 0, 1
    x = (x - mean) / scale
    weight = np.where(good == 1, 0.5 / max(good.sum(), 1), 0.5 / max((1 - good).sum(), 1))
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= x.T @ (weight * (p - good)) + 1e-3 * w
    w[-1] += np.log(max(good.mean(), 1e-3) / max(1 - good.mean(), 1e-3))
    return {"mean": mean, "scale": scale, "weights": w}


def train(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> dict[str, np.ndarray] | None:
    """Fit on a bounded sample of ``labels`` (doc_id, quality 0 or 1); None without rows of both kinds."""
    known = labels.select("doc_id", F.col("quality").cast("int").alias("good")).where("doc_id is not null and quality in (0, 1)")
    sizes = {r.good: r.n for r in known.groupBy("good").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return None
    share = F.when(F.col("good") == 1, min(1.0, per_class / sizes[1])).otherwise(min(1.0, per_class / sizes[0]))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).groupBy("doc_id").agg(F.min("good").alias("good"))
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn), "doc_id").select("text", "good").toPandas()
    if rows["good"].nunique() < 2:
        return None
    rows = rows.sort_values(["good", "text"])
    return fit(rows["text"].tolist(), rows["good"].to_numpy().astype(float))


def evidence(docs: DataFrame, model: dict[str, np.ndarray] | None, keys: dict[str, Column], text: str = "text") -> DataFrame:
    """The ``keys`` of every document and ``own``, the probability of good quality by its text alone."""
    rows = docs.select(*[c.alias(k) for k, c in keys.items()], F.col(text).alias("_text"))
    names = list(keys)
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.slices(batches, "_text"):
            own = np.full(part.num_rows, 0.5)
            if model is not None:
                z = ((features(part.column("_text")) - model["mean"]) / model["scale"]) @ model["weights"]
                own = 1 / (1 + np.exp(-np.clip(z, -7, 7)))
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(own)], names=[*names, "own"])

    return rows.mapInArrow(run, f"{kinds}, own double")


def strength(groups: DataFrame, centre: Column) -> float:
    """How many documents the prior of a group is worth: few where groups truly differ, many where not.

    ``groups`` has n and total, and ``centre`` is the mean that each group is
    expected to have; the variance of group means beyond that of chance decides.
    """
    mean, noise = F.col("total") / F.col("n"), centre * (1 - centre)
    r = groups.where("n > 1").agg(F.sum(F.col("n") * (mean - centre) ** 2).alias("spread"), F.sum(noise).alias("chance"), F.sum(F.col("n") * noise).alias("total"), F.sum("n").alias("n")).first()
    if not r.n or not r.total:
        return 20.0
    between = max(r.spread - r.chance, 0.0) / r.n
    return float(np.clip((r.total / r.n) / max(between, 1e-9) - 1, 2.0, 1000.0))


def quality(docs: DataFrame, model: dict[str, np.ndarray] | None, doc_id: Column, host: Column, path: Column, text: str = "text") -> DataFrame:
    """One row per document: doc_id, own evidence, posterior means of its site and path, quality and keep.

    A document without a host belongs to the unnamed host, one without a path to
    the host's unnamed path.  A document never counts as its own neighbour.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "quality")
    keys = {"doc_id": doc_id, "host": F.coalesce(host.cast("string"), F.lit("")), "path": F.coalesce(path.cast("string"), F.lit(""))}
    evidence(docs, model, keys, text).write.parquet(f"{folder}/evidence")
    rows = spark.read.parquet(f"{folder}/evidence")

    paths = rows.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("own").alias("total"))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    whole = hosts.agg((F.sum("total") / F.sum("n")).alias("mean")).first()["mean"]
    centre = F.lit(float(whole if whole is not None else 0.5))
    prior = strength(hosts, centre)
    hosts = hosts.select("host", ((F.col("total") + prior * centre) / (F.col("n") + prior)).alias("host_posterior"))
    paths = paths.join(hosts, "host")
    local = strength(paths, F.col("host_posterior"))

    near = (F.col("total") - F.col("own") + local * F.col("host_posterior")) / (F.col("n") - 1 + local)
    odds = lambda p: F.log(p / (1 - p))
    shift = F.greatest(F.least(odds(F.col("path_posterior")) - odds(centre), F.lit(STRONGEST)), F.lit(-STRONGEST))
    found = rows.join(paths, ["host", "path"]).withColumn("path_posterior", F.least(F.greatest(near, F.lit(1e-4)), F.lit(1 - 1e-4)))
    found = found.withColumn("quality", 1 / (1 + F.exp(-(odds(F.col("own")) + shift))))
    return found.select("doc_id", "own", "host_posterior", "path_posterior", "quality", (F.col("quality") >= 0.5).alias("keep"))

"""Language identification with a small convolutional network over bytes.

A text is cut into windows of a fixed number of bytes that together cover all
of it.  Filters of several widths slide over the byte embeddings of a window,
each filter keeps its highest response, and a softmax layer gives the language
probabilities; a text gets the mean over its windows, weighted by their letters.
The network is trained in numpy on labelled texts and then applied by Spark
tasks to batches of windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.llm import text as tx

UNKNOWN = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
DEPTH = 8
#: Largest expected number of labelled texts per language that a training run reads.
SAMPLE_PER_LANGUAGE = 400


def _folding() -> np.ndarray:
    """Lower-case ASCII letters; digits, ASCII punctuation and control characters become a blank."""
    table = np.full(256, 32, np.uint8)
    table[128:] = np.arange(128, 256)
    table[97:123] = np.arange(97, 123)
    table[65:91] = np.arange(97, 123)
    return table


_FOLD = _folding()


def fold_bytes(data: np.ndarray) -> np.ndarray:
    """Bytes without case or punctuation, accented Latin capitals included."""
    out = _FOLD[data]
    capital = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] < 0x9F)
    out[1:][capital] += 0x20
    return out


def windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as rows of ``WINDOW`` folded bytes, padded with 0, and the text of each row."""
    raw, off = tx.bytes_of(texts)
    data = fold_bytes(raw) if len(raw) else raw
    rows = -(-np.diff(off) // WINDOW)
    at = np.concatenate([[0], np.cumsum(rows)])
    flat = np.zeros(int(at[-1]) * WINDOW, np.uint8)
    for i in np.flatnonzero(rows):
        flat[at[i] * WINDOW : at[i] * WINDOW + off[i + 1] - off[i]] = data[off[i] : off[i + 1]]
    return flat.reshape(-1, WINDOW), np.repeat(np.arange(len(rows)), rows)


@dataclass
class ByteNetwork:
    """Byte embedding, filters of several widths, max pooling, softmax."""

    labels: list[str]
    seed: int = 7
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.weights:
            return
        rng = np.random.default_rng(self.seed)
        pooled = FILTERS * len(WIDTHS)
        self.weights = {
            "embed": rng.normal(0, 0.5, (256, DEPTH)).astype(np.float32),
            "filters": (rng.normal(0, 0.35, (max(WIDTHS) * DEPTH, pooled)) * self._mask()).astype(np.float32),
            "bias": np.zeros(pooled, np.float32),
            "dense": rng.normal(0, 0.2, (pooled, len(self.labels))).astype(np.float32),
            "prior": np.zeros(len(self.labels), np.float32),
        }

    @staticmethod
    def _mask() -> np.ndarray:
        """A filter narrower than the widest has zeros behind its own width."""
        width = np.repeat(WIDTHS, FILTERS)
        return (np.arange(max(WIDTHS) * DEPTH)[:, None] < width * DEPTH).astype(np.float32)

    def _patches(self, x: np.ndarray) -> np.ndarray:
        e = self.weights["embed"][x]
        n = x.shape[1] - max(WIDTHS) + 1
        return np.concatenate([e[:, j : j + n] for j in range(max(WIDTHS))], axis=2)

    def _forward(self, x: np.ndarray):
        w = self.weights
        patches = self._patches(x)
        b, n, k = patches.shape
        response = (patches.reshape(b * n, k) @ w["filters"]).reshape(b, n, -1)
        return patches, response

    def _output(self, peak: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(peak + self.weights["bias"], 0)
        z = hidden @ self.weights["dense"] + self.weights["prior"]
        z = np.exp(z - z.max(1, keepdims=True))
        return hidden, z / z.sum(1, keepdims=True)

    def probabilities(self, x: np.ndarray, rows: int = 16) -> np.ndarray:
        """Language probabilities of each window, a few windows at a time to stay in the cache."""
        peaks = [self._forward(x[i : i + rows])[1].max(1) for i in range(0, len(x), rows)]
        if not peaks:
            return np.zeros((0, len(self.labels)), np.float32)
        return self._output(np.concatenate(peaks))[1]

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 12, rows: int = 32, rate: float = 0.01) -> ByteNetwork:
        """Train with Adam on windows ``x`` and label numbers ``y``."""
        rng = np.random.default_rng(self.seed)
        w = self.weights
        m1 = {k: np.zeros_like(v) for k, v in w.items()}
        m2 = {k: np.zeros_like(v) for k, v in w.items()}
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for i in range(0, len(x), rows):
                pick = order[i : i + rows]
                step += 1
                for k, g in self._gradients(x[pick], y[pick]).items():
                    m1[k] = 0.9 * m1[k] + 0.1 * g
                    m2[k] = 0.99 * m2[k] + 0.01 * g * g
                    w[k] -= (rate * (m1[k] / (1 - 0.9**step)) / (np.sqrt(m2[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
        return self

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        patches, response = self._forward(x)
        best = response.argmax(1)
        hidden, p = self._output(np.take_along_axis(response, best[:, None], 1)[:, 0])
        p[np.arange(len(y)), y] -= 1
        p /= len(y)
        back = (p @ w["dense"].T) * (hidden > 0)
        seen = patches[np.arange(len(x))[:, None], best]
        filters = np.einsum("bf,bfk->kf", back, seen) * self._mask()
        into = back[:, :, None] * w["filters"].T[None]
        embed = np.zeros_like(w["embed"])
        for j in range(max(WIDTHS)):
            value = x[np.arange(len(x))[:, None], best + j]
            np.add.at(embed, value, into[:, :, j * DEPTH : (j + 1) * DEPTH])
        return {"embed": embed, "filters": filters, "bias": back.sum(0), "dense": hidden.T @ p, "prior": p.sum(0)}


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE) -> ByteNetwork | None:
    """Train on a bounded sample: about ``per_language`` texts of each language, a window from each.

    Every labelled text can be drawn, whatever its place in the table, and the
    window comes from a place in the text that its hash decides.  Rows without
    text or language are left out; None if nothing remains.
    """
    rows = labelled.select(F.col(text).alias("t"), F.col(lang).alias("l")).where("t is not null and l is not null")
    counts = {r.l: r.n for r in rows.groupBy("l").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(v) for k, n in counts.items() for v in (k, int(1e6 * min(1.0, per_language / n)))])
    lucky = F.pmod(F.xxhash64("t"), F.lit(1_000_000)) < F.element_at(share, F.col("l"))
    at = F.pmod(F.xxhash64("t", F.lit(1)), F.greatest(F.length("t") - WINDOW, F.lit(1))).cast("int") + 1
    sample = rows.where(lucky & F.col("t").rlike(r"\p{L}")).select(F.substring("t", at, F.lit(WINDOW)).alias("t"), "l").toPandas()
    if not len(sample):
        return None
    sample = sample.sort_values(["l", "t"])
    labels = sorted(set(sample["l"]))
    x, of = windows(pa.array(sample["t"], pa.string()))
    y = np.searchsorted(labels, sample["l"].to_numpy())[of]
    useful = ((x != 32) & (x != 0)).sum(1) >= 24
    x, y = (x[useful], y[useful]) if useful.any() else (x, y)
    return ByteNetwork(labels).fit(x, y)


def predict(docs: DataFrame, network: ByteNetwork | None, keys: dict[str, Column], text: str = "text") -> DataFrame:
    """One row per document: the ``keys``, lang_pred and score, the probability of that language.

    A null text, a text without any letter, or a missing network gives ``und``
    with score 0.  Every window of a text counts, however long the text is.
    """
    rows = docs.select(*[c.alias(k) for k, c in keys.items()], F.col(text).alias("_text"), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("_letters"))
    names = list(keys)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name in names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.slices(batches, "_text"):
            has = part.column("_letters").to_numpy(zero_copy_only=False)
            best, score = np.zeros(len(has), int), np.zeros(len(has))
            labels = network.labels if network else [UNKNOWN]
            if network:
                x, of = windows(part.column("_text"))
                weight = ((x != 32) & (x != 0)).sum(1) + 1e-3
                total = np.zeros((len(has), len(labels)))
                np.add.at(total, of, network.probabilities(x) * weight[:, None])
                total /= np.maximum(total.sum(1, keepdims=True), 1e-9)
                best, score = total.argmax(1), total.max(1)
                has = has & (score > 0)
            name = np.where(has, np.array(labels, object)[best], UNKNOWN)
            yield pa.RecordBatch.from_arrays(
                [*[part.column(k) for k in names], pa.array(name, pa.string()), pa.array(np.where(has, np.minimum(score, 1.0), 0.0))],
                names=[*names, "lang_pred", "score"],
            )

    return rows.mapInArrow(run, f"{schema}, lang_pred string, score double")

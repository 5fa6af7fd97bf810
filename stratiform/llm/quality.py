"""A text-quality classifier: random-indexing word vectors, pooled per document, and a small calibrated network.

Every token has a fixed sparse random index vector.  A token's word vector is the
sum of the index vectors of its neighbours over the whole corpus.  A document is
the mean of its tokens' vectors, which a two-layer network turns into a
probability, with a temperature fitted on rows the network has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratiform.llm.text import mix, run_hashes, slices, unused, utf8

TOKENS = 8192
WIDTH = 32
TRAIN_ROWS = 20_000

# Blank 0, letter 1, capital 2, digit 3, symbol 4; capitals and digits are alike within their class.
KIND = np.full(256, 4, np.uint8)
KIND[[0x20, *range(0x09, 0x0E)]] = 0
KIND[ord("a"):ord("z") + 1] = 1
KIND[0x80:] = 1
KIND[ord("A"):ord("Z") + 1] = 2
KIND[ord("0"):ord("9") + 1] = 3
ALIKE = np.arange(256, dtype=np.uint8)
ALIKE[ord("A"):ord("Z") + 1] = ord("A")
ALIKE[ord("0"):ord("9") + 1] = ord("0")


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(codes, first): a code below TOKENS for every run of one kind of character, and each row's first run."""
    codes, first = [], [np.zeros(1, np.int64)]
    for i, j in slices(offsets):
        part, edges = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        kind = KIND[part]
        change = np.ones(len(part) + 1, bool)
        change[1:-1] = kind[1:] != kind[:-1]
        change[edges] = True
        cuts = np.flatnonzero(change)
        starts, ends = cuts[:-1], cuts[1:]
        word = kind[starts] > 0 if len(part) else np.zeros(0, bool)
        starts, ends = starts[word], ends[word]
        codes.append((run_hashes(ALIKE[part], starts, ends) % np.uint64(TOKENS)).astype(np.int32))
        first.append(np.searchsorted(starts, edges[1:]) + first[-1][-1])
    return np.concatenate(codes) if codes else np.zeros(0, np.int32), np.concatenate(first)


def _index_places() -> list[tuple[np.ndarray, np.ndarray]]:
    """Two places with a sign each per token: its index vector."""
    noise = mix(np.arange(1, 2 * TOKENS + 1, dtype=np.uint64)).reshape(2, TOKENS)
    return [((n % np.uint64(WIDTH)).astype(np.int64), np.where(n >> np.uint64(63), -1.0, 1.0)) for n in noise]


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Vectors of all TOKENS codes from the neighbours in every document; TOKENS x WIDTH numbers reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, total = _index_places(), np.zeros(TOKENS * WIDTH)
        for batch in batches:
            codes, first = tokens(*utf8(batch.column(0)))
            same = np.ones(max(len(codes) - 1, 0), bool)
            inner = first[1:-1]
            same[inner[(inner > 0) & (inner < len(codes))] - 1] = False
            left, right = codes[:-1][same].astype(np.int64), codes[1:][same].astype(np.int64)
            for place, sign in index:
                for word, near in ((left, right), (right, left)):
                    total += np.bincount(word * WIDTH + place[near], sign[near], TOKENS * WIDTH)
        table = total.reshape(TOKENS, WIDTH).astype(np.int64)
        used = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c) for c in table[used].T)],
                                         ["code", *(f"v{i}" for i in range(WIDTH))])

    schema = ", ".join(["code long", *(f"v{i} long" for i in range(WIDTH))])
    sums = docs.select(text).mapInArrow(count, schema).groupBy("code").agg(*[F.sum(f"v{i}") for i in range(WIDTH)])
    out = np.zeros((TOKENS, WIDTH), np.float32)
    for code, *values in sums.collect():
        out[code] = values
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def pooled(data: np.ndarray, offsets: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Per row the mean vector of its tokens and the logarithm of their number."""
    rows = len(offsets) - 1
    out = np.zeros((rows, WIDTH + 1), np.float32)
    for i, j in slices(offsets, 1 << 19):
        codes, first = tokens(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
        n = np.diff(first)
        full = np.flatnonzero(n)
        if len(full):
            out[i + full, :WIDTH] = np.add.reduceat(vectors[codes], first[:-1][full]) / n[full, None]
        out[i:j, WIDTH] = np.log1p(n)
    return out


@dataclass
class Model:
    """Word vectors, the scaling of pooled features, both layers and the temperature."""

    vectors: np.ndarray
    middle: np.ndarray
    spread: np.ndarray
    layers: list
    temperature: float = 1.0
    learned: bool = True

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((features - self.middle) / self.spread @ w1 + b1, 0) @ w2 + b2

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -50, 50)))


def _fit(features: np.ndarray, labels: np.ndarray, vectors: np.ndarray, hidden: int = 32, steps: int = 600) -> Model:
    """Train with Adam on four fifths of the rows and fit the temperature on the rest."""
    random = np.random.default_rng(0)
    held = np.arange(len(labels)) % 5 == 4
    x, y = features[~held].astype(np.float64), labels[~held]
    model = Model(vectors, x.mean(axis=0), x.std(axis=0) + 1e-6, [])
    x = (x - model.middle) / model.spread
    layers = [random.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], hidden)), np.zeros(hidden),
              random.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in layers]
    for step in range(1, steps + 1):
        take = random.integers(0, len(y), min(len(y), 2048))
        xs, w1, b1, w2, b2 = x[take], *layers
        inner = np.maximum(xs @ w1 + b1, 0)
        slope = (1 / (1 + np.exp(-np.clip(inner @ w2 + b2, -50, 50))) - y[take]) / len(take)
        back = np.outer(slope, w2) * (inner > 0)
        for p, g, m in zip(layers, [xs.T @ back + 1e-4 * w1, back.sum(0), inner.T @ slope, slope.sum(keepdims=True)], moments):
            m[0] += 0.1 * (g - m[0])
            m[1] += 0.001 * (g * g - m[1])
            p -= 0.01 * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8)
    model.layers = layers
    if held.any():
        z, t = model.logits(features[held]), labels[held]
        loss = lambda heat: np.mean(np.logaddexp(0, np.where(t == 1, -z, z) / heat))
        model.temperature = float(min(np.geomspace(0.25, 8, 60), key=loss))
    return model


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          rows: int = TRAIN_ROWS) -> Model:
    """Learn word vectors from all ``docs`` and the network from at most ``rows`` labelled ones.

    Labelled rows are taken in the order of a hash of their key.  NULL keys and
    labels are ignored.  Without labels every document scores 0.5 and the model's ``learned`` is False.
    """
    vectors = word_vectors(docs, text)
    chosen = (labels.select(F.col(key).alias("_key"), F.col(label).cast("double").alias("_label")).dropna()
              .groupBy("_key").agg(F.max("_label").alias("_label")).orderBy(F.xxhash64("_key"), "_key").limit(rows))
    sample = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_key")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pooled(*utf8(batch.column("_text")), vectors)
            yield pa.RecordBatch.from_arrays([batch.column("_key"), batch.column("_label"), pa.array(list(found), pa.list_(pa.float32()))],
                                             ["key", "label", "features"])

    got = sample.select(F.col("_key").cast("string"), "_label", "_text").mapInArrow(features, "key string, label double, features array<float>").toPandas()
    got = got.sort_values("key", kind="stable")
    if got.empty:
        return Model(vectors, np.zeros(WIDTH + 1), np.ones(WIDTH + 1), [np.zeros((WIDTH + 1, 1)), np.zeros(1), np.zeros(1), np.zeros(1)], learned=False)
    return _fit(np.stack(got["features"].to_numpy()), got["label"].to_numpy(), vectors)


def score(docs: DataFrame, model: Model, text: str = "text", name: str = "score") -> DataFrame:
    """Add ``name``: the probability that a text is good (NULL and empty texts score as a text without words)."""
    kept = [c for c in docs.columns if c.lower() != name.lower()]
    plain = unused(docs.columns, "_text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.scores(pooled(*utf8(batch.column(plain)), model.vectors))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(found.astype(np.float64))], [*kept, name])

    schema = docs.select(*kept, F.lit(0.0).alias(name)).schema
    return docs.select(*kept, F.col(text).alias(plain)).mapInArrow(run, schema)

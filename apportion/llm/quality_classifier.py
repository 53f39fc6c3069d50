"""Quality classifier: random-indexing word vectors, pooled per document, and a two-layer network.

Every word has a sparse random index vector. A word's own vector is the sum of the index vectors of
its neighbours over the whole corpus, so words used alike get similar vectors. A document is the mean
and the spread of its words' vectors. The network is fitted on labelled documents, and its
probabilities are calibrated by a temperature on documents held back from the fit.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.llm.tables import read
from apportion.llm.words import Words, mix, word_chunks

DIMENSIONS = 32
BUCKETS = 1 << 15
"""Word buckets; they bound the table of word vectors, whatever the vocabulary."""
MAX_TRAINING_ROWS = 6_000
"""Labelled documents that the network is fitted on: about this many, drawn evenly."""
HIDDEN = 32
THRESHOLD = 0.3


def _buckets(words: Words) -> np.ndarray:
    return (words.hashes >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Two positions and signs of each bucket's index vector."""
    h = mix(np.arange(1, 2 * BUCKETS + 1, dtype=np.uint64)).reshape(2, BUCKETS)
    return (h % np.uint64(DIMENSIONS)).astype(np.int64), np.where(h >> np.uint64(63), 1.0, -1.0)


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Vector of every word bucket, from each word's two neighbours in all texts; rows have length 1."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        positions, signs = _index_vectors()
        total = np.zeros(BUCKETS * DIMENSIONS)
        for batch in batches:
            for part in word_chunks(batch[0]):
                word = _buckets(part)
                row = np.repeat(np.arange(len(part.counts)), part.counts)
                pair = np.flatnonzero(row[1:] == row[:-1])
                for a, b in ((word[pair], word[pair + 1]), (word[pair + 1], word[pair])):
                    for at, sign in zip(positions, signs):
                        total += np.bincount(a * DIMENSIONS + at[b], sign[b], len(total))
        rows = total.reshape(BUCKETS, DIMENSIONS)
        used = np.flatnonzero(np.abs(rows).sum(1))
        yield pa.record_batch({"bucket": used.astype(np.int32), "vector": pa.array(list(rows[used]), pa.list_(pa.float64()))})

    sums = docs.select(text).mapInArrow(gather, "bucket int, vector array<double>").groupBy("bucket").agg(
        *[F.sum(F.get("vector", F.lit(i))).alias(f"v{i}") for i in range(DIMENSIONS)]).toPandas()
    table = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    table[sums["bucket"]] = sums.drop(columns="bucket")
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of each text's word vectors, and the logarithm of its number of words."""
    out = []
    for part in word_chunks(texts):
        values = vectors[_buckets(part)]
        counts, full = part.counts, np.flatnonzero(part.counts)
        rows = np.zeros((len(counts), 2 * DIMENSIONS + 1), np.float32)
        if len(full):
            n = counts[full][:, None]
            mean = np.add.reduceat(values, part.bounds[full], axis=0) / n
            square = np.add.reduceat(values * values, part.bounds[full], axis=0) / n
            rows[full] = np.concatenate([mean, np.sqrt(np.maximum(square - mean * mean, 0)), np.log1p(n)], 1)
        out.append(rows)
    return np.concatenate(out) if out else np.zeros((0, 2 * DIMENSIONS + 1), np.float32)


@dataclass
class Network:
    """Two dense layers on standardised features; a temperature tempers the logit."""

    centre: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.centre) / self.scale @ self.w1 + self.b1) @ self.w2 + self.b2

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, epochs: int = 60, seed: int = 5) -> Network:
    """Fit by Adam with both labels weighing the same; a fifth of the rows only sets the temperature.

    With one label or none there is nothing to tell apart: every text then gets that label's share.
    """
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(x))
    held, used = order[: len(x) // 5], order[len(x) // 5 :]
    width = x.shape[1]
    net = Network(x.mean(0) if len(x) else np.zeros(width), (x.std(0) if len(x) else np.ones(width)) + 1e-3,
                  rng.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), 0.0)
    if len(np.unique(y[used])) < 2:
        net.b2 = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        return net
    weight = np.where(y == 1, 0.5 / max(y[used].mean(), 1e-9), 0.5 / max(1 - y[used].mean(), 1e-9))
    names = ("w1", "b1", "w2", "b2")
    m, v, step = {n: 0.0 for n in names}, {n: 0.0 for n in names}, 0
    z = (x - net.centre) / net.scale
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(used), max(1, len(used) // 128)):
            hidden = np.tanh(z[rows] @ net.w1 + net.b1)
            p = 1 / (1 + np.exp(-np.clip(hidden @ net.w2 + net.b2, -30, 30)))
            error = weight[rows] * (p - y[rows]) / len(rows)
            back = np.outer(error, net.w2) * (1 - hidden**2)
            slopes = {"w1": z[rows].T @ back + 1e-4 * net.w1, "b1": back.sum(0), "w2": hidden.T @ error + 1e-4 * net.w2, "b2": error.sum()}
            step += 1
            for n in names:
                m[n] = 0.9 * m[n] + 0.1 * slopes[n]
                v[n] = 0.999 * v[n] + 0.001 * slopes[n] ** 2
                rate = 0.005 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                setattr(net, n, getattr(net, n) - rate * m[n] / (np.sqrt(v[n]) + 1e-8))
    if len(held):
        logits = net.logits(x[held])
        loss = lambda t: np.logaddexp(0, np.where(y[held] == 1, -1, 1) * logits / t).mean()
        net.temperature = float(min(np.geomspace(0.25, 8, 41), key=loss))
    return net


def score_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """Add `score`, the calibrated probability of label 1, and `predicted`, 1 from a score of THRESHOLD on.

    `labels` holds the key and a 0 or 1 label of the documents to learn from; null labels are ignored. The
    score depends on the text alone. A null or empty text is scored as one without words. With labels of
    one kind or none, all texts get the same score. Existing columns of the new names are replaced.
    """
    spark = docs.sparkSession
    vectors = word_vectors(docs, text)
    shared = spark.sparkContext.broadcast(vectors)  # BUCKETS x DIMENSIONS numbers: 4 MB

    marked = labels.where(F.col(label).isNotNull()).select(F.col(key).alias("_key"), F.col(label).cast("double").alias("_label"))
    share = min(1.0, MAX_TRAINING_ROWS / max(marked.count(), 1))
    drawn = marked.where(F.pmod(F.xxhash64("_key"), F.lit(1_000_000)) < share * 1_000_000)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"x": pa.array(list(pooled(batch["_text"], shared.value)), pa.list_(pa.float32())),
                                   "y": batch["_label"]})

    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(drawn, "_key").select("_text", "_label")
    sample = rows.mapInArrow(features, "x array<float>, y double").toPandas()
    x = np.array(sample["x"].tolist(), np.float64).reshape(len(sample), 2 * DIMENSIONS + 1)
    order = np.lexsort(np.column_stack([x, sample["y"]]).T) if len(x) else []  # rows arrive in any order
    network = fit(x[order], sample["y"].to_numpy(np.float64)[order])

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(network.probability(pooled(pa.array(texts, pa.large_string()), shared.value)), dtype="float64")

    return docs.withColumn("score", score(F.col(text))).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels; the rest is held out."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    docs, labels = read(spark, data_dir, "documents", "doc_id", "text"), read(spark, data_dir, "labels", "doc_id", "quality")
    return score_quality(docs, labels.where(~held_out)).select("doc_id", held_out.alias("held_out"), "score", "predicted")

"""Vector code compression: each part of a vector becomes the number of the nearest entry of a codebook.

Everything is whole numbers. Parts and entries are padded with zeros to a power of two and go through a
Walsh-Hadamard transform, which scales every squared distance by exactly that length. Squared differences are
then added up in sequency order, from slow to fast sign changes, and an entry is dropped once its sum exceeds
the whole distance of another. The result is the same as comparing all components, on any machine.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.llm.tables import keep, read

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
STEPS = 4
"""Runs of components between which entries are dropped."""
CHUNK_ROWS = 4096


def sequency_order(size: int) -> np.ndarray:
    """Rows of the natural-order transform by their number of sign changes."""
    signs = transform(np.eye(size, dtype=np.int64))
    return np.argsort((signs[:, 1:] != signs[:, :-1]).sum(1), kind="stable")


def transform(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row in natural order; a row's length is a power of two."""
    n, size = rows.shape
    half = 1
    while half < size:
        pairs = rows.reshape(n, -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(n, size)
        half *= 2
    return rows


def power_of_two(n: int) -> int:
    """The least power of two that is not below n."""
    return 1 << max(n - 1, 0).bit_length()


def padded(rows: np.ndarray, size: int) -> np.ndarray:
    """Rows with zeros behind them, `size` long."""
    out = np.zeros((len(rows), size), rows.dtype)
    out[:, : rows.shape[1]] = rows
    return out


def exact(values: np.ndarray, width: int) -> np.ndarray:
    """Whole numbers as 64-bit ones, or as Python's where sums of `width` transformed squares could exceed these."""
    small = not values.size or np.abs(values).max() < (1 << 29) // max(width, 1) ** 1.5
    return values.astype(np.int64 if small else object)


def nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the nearest entry, ties to the lower index, and its squared distance."""
    if object in (rows.dtype, entries.dtype):
        rows, entries = rows.astype(object), entries.astype(object)
    size = power_of_two(entries.shape[1])
    order = sequency_order(size)
    x, y = transform(padded(rows, size))[:, order], transform(padded(entries, size))[:, order]
    step = -(-size // STEPS)
    sums = ((x[:, None, :step] - y[None, :, :step]) ** 2).sum(2)
    # The entry that leads after the first run sets the bound that all others have to keep to.
    lead = sums.argmin(1)
    bound = ((x - y[lead]) ** 2).sum(1)
    row, entry = np.nonzero(sums <= bound[:, None])
    sums = sums[row, entry]
    for at in range(step, size, step):
        sums = sums + ((x[row, at : at + step] - y[entry, at : at + step]) ** 2).sum(1)
        near = sums <= bound[row]
        row, entry, sums = row[near], entry[near], sums[near]
    starts = np.searchsorted(row, np.arange(len(rows)))
    least = np.minimum.reduceat(sums, starts)
    best = np.flatnonzero(sums == least[row])
    return entry[best[np.searchsorted(row[best], np.arange(len(rows)))]], least // size


def _whole(vectors: pa.Array, dims: int, parts: int) -> np.ndarray:
    """Scaled whole components of some vectors, cut into equal parts: vector, part, component."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
    scaled = np.floor(flat * SCALE)
    if scaled.size and np.abs(scaled).max() >= 1 << 53:
        scaled = np.array([[int(v) for v in row] for row in scaled], object)
    else:
        scaled = scaled.astype(np.int64)
    width = -(-dims // parts)
    return padded(exact(scaled, power_of_two(width)), width * parts).reshape(len(flat), parts, width)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), CHUNK_ROWS):
            yield batch.slice(at, CHUNK_ROWS)


def usable(vectors: DataFrame, vector: str = "embedding") -> tuple[DataFrame, int]:
    """The rows that can be coded, and their number of components.

    Left out are vectors that are null, empty or hold null or non-finite components. If lengths differ, the
    one that most rows have counts, the longer one on a tie, and other vectors are left out too.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & F.coalesce(finite, F.lit(False)))
    most = whole.groupBy(F.size(vector).alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    dims = most["dims"] if most else 0
    return whole.where(F.size(vector) == dims), dims


def fit_codebooks(whole: DataFrame, dims: int, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                  key: str = "vec_id", vector: str = "embedding") -> np.ndarray:
    """Codebooks of every part position, as whole numbers: part, entry, component.

    They start as the vectors with the smallest keys, fewer than `entries` if there are not as many. Each
    round moves an entry to the rounded-down mean of the parts nearest to it; an unused one stays. A round is
    one pass over all vectors, from which only sums come back.
    """
    if not dims:
        return np.zeros((parts, 0, 0), np.int64)
    first = whole.orderBy(F.asc_nulls_last(key), vector).select(vector).limit(entries).toArrow()
    books = _whole(first[vector].combine_chunks(), dims, parts).transpose(1, 0, 2)
    for _ in range(rounds):
        known = books

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((parts, known.shape[1], known.shape[2] + 1), object)
            for batch in _chunks(batches):
                rows = _whole(batch["vector"], dims, parts)
                for p in range(parts):
                    code, _ = nearest(rows[:, p], known[p])
                    for e in np.unique(code):
                        mine = rows[code == e, p]
                        total[p, e] += np.append(mine.sum(0).astype(object), len(mine))
            used = np.flatnonzero(total)
            yield pa.record_batch({"cell": pa.array(used, pa.int64()), "total": [str(v) for v in total.ravel()[used]]})

        found = whole.select(F.col(vector).alias("vector")).mapInArrow(sums, "cell long, total string").groupBy("cell").agg(
            F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()  # one row for each codebook component
        total = np.zeros(parts * books.shape[1] * (books.shape[2] + 1), object)
        for r in found:
            total[r.cell] = int(r.total)
        total = total.reshape(parts, books.shape[1], -1)
        count = total[..., -1:]
        moved = np.where(count > 0, total[..., :-1] // np.maximum(count, 1), books.astype(object))
        books = exact(moved, power_of_two(moved.shape[2]))
    return books


def encode(whole: DataFrame, dims: int, books: np.ndarray, vector: str = "embedding") -> DataFrame:
    """Add code, two hexadecimal digits for each part, and error, the squared distances summed over parts.

    Existing columns of these names are replaced. An error beyond 64 bits is null.
    """
    names = [c for c in whole.columns if c not in ("code", "error")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _chunks(batches):
            rows = _whole(batch[vector], dims, len(books))
            found = [nearest(rows[:, p], books[p]) for p in range(len(books))]
            codes = np.stack([code for code, _ in found], 1).astype(np.uint8)
            errors = [e if e < 1 << 63 else None for e in sum(error.astype(object) for _, error in found)]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in names], pa.array([c.tobytes().hex() for c in codes], pa.string()),
                                              pa.array(errors, pa.int64())], [*names, "code", "error"])

    fields = [whole.schema[c] for c in names]
    schema = type(whole.schema)(fields).add("code", "string").add("error", "long")
    return whole.select(*[F.col(f"`{c}`") for c in names]).mapInArrow(run, schema)


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(str(int(v)) for v in books.ravel()).encode()).hexdigest()


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every usable embedding, with the error of all that share its label."""
    whole, dims = usable(read(spark, data_dir, "embeddings", "vec_id", "embedding", "label"))
    books = fit_codebooks(whole, dims)
    coded = keep(encode(whole, dims, books).drop("embedding"))
    by_label = coded.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))

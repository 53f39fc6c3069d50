"""MinHash near-dedup with sequential Bayesian verification.

Texts are sets of word shingles. MinHash signatures are banded, and texts that share a band are
candidates. Within a bucket, signatures are compared one batch of hashes after another; a pair is
dropped as soon as the posterior probability that its similarity reaches the threshold falls below the
accepted miss probability. What survives is connected into families, and in each family the links are
confirmed on the full shingle sets.

Neither step lists pairs. Texts already connected need no further comparison, so a bucket or family is
searched outwards from one text at a time, always against those not reached yet, and yields a spanning
forest. Identical texts are one node from the start.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.llm.components import connected_components
from apportion.llm.tables import keep, read, small_batches
from apportion.llm.words import mix, span_hash, word_chunks

BAND_ROWS, BANDS, BATCH = 5, 32, 32
HASHES = BAND_ROWS * BANDS
MISS = 1e-7
"""Accepted probability of dropping a pair that is similar enough."""
BUCKET_TEXTS = 4096
"""Signatures compared in one task; a larger bucket is cut into tiles that meet pairwise."""
FAMILY_SHINGLES = 2_000_000
"""Shingles compared in one task; a larger family is cut into tiles that meet pairwise."""

_random = np.random.default_rng(8)
_FACTORS = _random.integers(1, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 1 << 63, HASHES, dtype=np.uint64)


@cache
def needed_matches(threshold: float, miss: float = MISS) -> tuple[int, ...]:
    """Fewest equal hashes after each batch with which a pair goes on.

    With an even prior, the similarity after m of n equal hashes is Beta(m + 1, n - m + 1) distributed.
    Its probability of reaching the threshold is a binomial tail of n + 1 draws.
    """
    def reaches(m: int, n: int) -> float:
        return sum(comb(n + 1, i) * threshold**i * (1 - threshold) ** (n + 1 - i) for i in range(m + 1))

    return tuple(next(m for m in range(n + 1) if reaches(m, n) >= miss) for n in range(BATCH, HASHES + 1, BATCH))


def shingle_hashes(hashes: np.ndarray, bounds: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every row's shingles in a row, and each row's range of them.

    A row with fewer words than a shingle has its whole sequence as its only one; an empty row has none.
    """
    counts = np.diff(bounds)
    sizes = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    upto = np.append(0, np.cumsum(sizes))
    starts = np.repeat(bounds[:-1] - upto[:-1], sizes) + np.arange(upto[-1])
    return span_hash(hashes, starts, starts + np.repeat(np.minimum(counts, words), sizes)), upto


def _distinct(shingles: np.ndarray, upto: np.ndarray) -> list[np.ndarray]:
    return [np.unique(shingles[a:b]) for a, b in zip(upto[:-1], upto[1:])]


def _signatures(shingles: np.ndarray, upto: np.ndarray) -> np.ndarray:
    """MinHash signature of each row that has shingles, in rows of HASHES 32-bit values."""
    full = np.flatnonzero(np.diff(upto))
    out = np.zeros((len(upto) - 1, HASHES), np.uint32)
    if not len(full):
        return out
    edges = upto[full]
    # A few rows at a time keep the hashed shingles in the processor's cache.
    step = 1 << 16
    at = 0
    while at < len(full):
        end = max(at + 1, int(np.searchsorted(edges, edges[at] + step, "right")) - 1) if at + 1 < len(full) else len(full)
        last = edges[end] if end < len(full) else upto[-1]
        part, starts = shingles[edges[at] : last], edges[at:end] - edges[at]
        for j in range(HASHES):
            out[full[at:end], j] = np.minimum.reduceat(part * _FACTORS[j] + _SHIFTS[j], starts) >> np.uint64(32)
        at = end
    return out


def sketch(docs: DataFrame, words: int, key: str, text: str) -> DataFrame:
    """Per row with a key its id, the hashes of its word sequence, the size of its shingle set and its signature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in word_chunks(batch["text"], lower=True):
                shingles, upto = shingle_hashes(part.hashes, part.bounds, words)
                signatures = _signatures(shingles, upto)
                rows = slice(part.first_row, part.first_row + len(upto) - 1)
                a, b = part.bounds[:-1], part.bounds[1:]
                yield pa.record_batch({
                    "id": batch["id"][rows],
                    "h1": span_hash(part.hashes, a, b).view(np.int64),
                    "h2": span_hash(mix(part.hashes + np.uint64(1)), a, b).view(np.int64),
                    "n_shingles": pa.array([len(s) for s in _distinct(shingles, upto)], pa.int64()),
                    "signature": pa.array([s.tobytes() for s in signatures], pa.binary())})

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null").mapInArrow(
        run, "id long, h1 long, h2 long, n_shingles long, signature binary")


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n = len(batch)
        if n:
            rows = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint32).astype(np.uint64)
            rows += np.repeat(np.tile(np.arange(BANDS, dtype=np.uint64) << np.uint64(32), n), BAND_ROWS)
            at = np.arange(n * BANDS) * BAND_ROWS
            yield pa.record_batch({"bucket": span_hash(rows, at, at + BAND_ROWS).view(np.int64),
                                   "id": np.repeat(batch["id"].to_numpy(), BANDS)})


def _tiles(df: DataFrame, group: str, n_tiles: str) -> DataFrame:
    """Spread each group's rows over tasks so that any two rows of it meet in at least one.

    A group of one tile goes to one task. One of n tiles goes to n (n - 1) / 2, a task for each two
    tiles, so a task's size is bounded whatever the group's.
    """
    own = F.pmod(F.xxhash64("id"), F.col(n_tiles)).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col(n_tiles).cast("int") - 1), lambda t: (t != own) | (F.col(n_tiles) == 1))
    return df.withColumn("_other", F.explode(others)).withColumn(
        "task", F.xxhash64(group, F.least(own, "_other"), F.greatest(own, "_other"))).drop("_other", n_tiles)


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of all rows with one key after another, from batches that are sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if a == b:
                continue
            if held and held[0][key][0].as_py() != keys[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def spanning_links(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect what `near` connects among n items, without comparing items already reached.

    `near(i, rest)` tells which items of `rest` are linked with item i.
    """
    rest, links, queue = np.arange(1, n), [], [0]
    while queue or len(rest):
        if not queue:
            queue, rest = [int(rest[0])], rest[1:]
        i = queue.pop()
        if len(rest):
            hit = near(i, rest)
            queue += rest[hit].tolist()
            links += [(i, j) for j in rest[hit].tolist()]
            rest = rest[~hit]
    return links


def _links(found: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pa.record_batch({"a": pairs[:, 0], "b": pairs[:, 1]})


def _compare_signatures(threshold: float) -> Callable:
    needed = needed_matches(threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int]] = []
        for bucket in _groups(batches, "task"):
            ids = bucket["id"].to_numpy()
            rows = np.frombuffer(b"".join(bucket["signature"].to_pylist()), np.uint32).reshape(len(ids), HASHES)

            def near(i: int, rest: np.ndarray) -> np.ndarray:
                alive, matches = np.arange(len(rest)), np.zeros(len(rest), np.int64)
                for k, least in enumerate(needed):
                    part = slice(k * BATCH, (k + 1) * BATCH)
                    matches[alive] += (rows[rest[alive], part] == rows[i, part]).sum(1)
                    alive = alive[matches[alive] >= least]
                hit = np.zeros(len(rest), bool)
                hit[alive] = True
                return hit

            found += [(ids[i], ids[j]) for i, j in spanning_links(len(ids), near)]
            if len(found) > 50_000:
                yield _links(found)
                found = []
        yield _links(found)

    return run


def _confirm(words: int, percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for family in _groups(batches, "task"):
            ids = family["id"].to_numpy()
            sets = []
            for column in family["text"].chunks:
                for part in word_chunks(column, lower=True):
                    sets += _distinct(*shingle_hashes(part.hashes, part.bounds, words))
            sizes = np.array([len(s) for s in sets])
            terms, codes = np.unique(np.concatenate(sets), return_inverse=True)
            upto = np.append(0, np.cumsum(sizes))
            wanted = np.zeros(len(terms), bool)
            state = {"rest": None}

            def near(i: int, rest: np.ndarray) -> np.ndarray:
                # `rest` only ever shrinks, so its shingles are gathered anew once a fifth of it is gone.
                held = state["rest"]
                if held is None or len(rest) < 0.8 * len(held):
                    held = state["rest"] = rest
                    state["codes"] = np.concatenate([codes[upto[j] : upto[j + 1]] for j in rest])
                    state["at"] = np.append(0, np.cumsum(sizes[rest])[:-1])
                mine = codes[upto[i] : upto[i + 1]]
                wanted[mine] = True
                common = np.add.reduceat(wanted[state["codes"]], state["at"], dtype=np.int64)[np.searchsorted(held, rest)]
                wanted[mine] = False
                return 100 * common >= percent * (sizes[i] + sizes[rest] - common)

            yield _links([(ids[i], ids[j]) for i, j in spanning_links(len(ids), near)])

    return run


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add n_shingles, component_id and kept to every row.

    Rows are linked if their sets of `words`-word shingles, with A to Z in lower case, overlap by at least
    `percent` per cent of their union. component_id is the smallest key reachable over links, and kept
    marks the row that has it. A text with fewer words than a shingle counts as one shingle; a null text
    or one without words is linked with nothing. Rows that share a key are one node. A row without a key
    is linked with nothing either: it is kept, and its n_shingles and component_id are null. An empty table
    gives an empty one. Existing columns of the new names are replaced.
    """
    small_batches(docs.sparkSession)
    sketches = keep(sketch(docs, words, key, text))
    # Identical word sequences are one node, named after the smallest key; the rest hang on it.
    nodes = keep(sketches.where("n_shingles > 0").groupBy("h1", "h2").agg(
        F.min(F.struct("id", "n_shingles", "signature")).alias("first")).select("h1", "h2", "first.*"))
    banded = nodes.select("id", "signature").mapInArrow(_band_keys, "bucket long, id long")
    shared = banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").withColumn(
        "n_tiles", F.ceil(F.col("n") / BUCKET_TEXTS))
    members = _tiles(banded.join(shared.drop("n"), "bucket"), "bucket", "n_tiles").select("task", "id")
    compared = members.join(nodes.select("id", "signature"), "id")
    similar = compared.repartition("task").sortWithinPartitions("task").mapInArrow(
        _compare_signatures(percent / 100), "a long, b long")
    families = connected_components(similar)

    sized = keep(families.join(nodes.select(F.col("id").alias("node"), "n_shingles"), "node"))
    tiles = sized.groupBy("component").agg(F.ceil(F.sum("n_shingles") / FAMILY_SHINGLES).alias("n_tiles"))
    placed = _tiles(sized.join(tiles, "component").withColumnRenamed("node", "id"), "component", "n_tiles").select("task", "id")
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    links = (placed.join(texts, "id").repartition("task").sortWithinPartitions("task")
             .mapInArrow(_confirm(words, percent), "a long, b long"))
    merged = connected_components(links)

    of_node = nodes.select("h1", "h2", F.col("id").alias("node")).join(merged, "node", "left").select(
        "h1", "h2", F.coalesce("component", "node").alias("component"))
    new = sketches.select("id", "h1", "h2", "n_shingles").join(of_node, ["h1", "h2"], "left").groupBy(F.col("id").alias("__node")).agg(
        F.max("n_shingles").alias("n_shingles"), F.coalesce(F.min("component"), F.first("id")).alias("component_id"))
    names = [c for c in docs.columns if c not in ("n_shingles", "component_id", "kept")]
    rows = docs.select(*[F.col(f"`{c}`") for c in names], F.col(key).cast("long").alias("__row"))
    return (rows.join(new, F.col("__row").eqNullSafe(F.col("__node")), "left")
            .withColumn("kept", F.col("__row").eqNullSafe(F.col("component_id"))).drop("__row", "__node"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of every document under two-word shingles and 80 per cent overlap."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    return near_duplicates(docs, words=2).select("doc_id", "n_shingles", "component_id", "kept")

"""Approximate nearest neighbours by a navigable small-world graph per shard.

Vectors are dealt to shards of bounded size. Each shard becomes one row of an index table: its vectors
and the layers of its graph as flat neighbour arrays. A query descends every shard's layers and the
shards' results are merged. Queries travel in blocks, many at a time, and each step of the search moves
all of a block's queries at once.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apportion.llm.tables import blocks, keep, read

SHARD_VECTORS = 8192
QUERY_BLOCK = 512
LINKS, LAYER_SHRINK = 16, 16
CANDIDATES = 48
BEAM = 160
"""Best vectors held per query while a shard's bottom layer is searched."""
ENTRY_POINTS = 8


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not null, all components finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _spread(points: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Neighbours of each member among the members: near ones that lie in different directions first.

    A near vector is passed over at first if it is nearer to a chosen neighbour than to the member
    itself; links that remain free then go to the nearest of those. Unused links are -1.
    """
    n = len(members)
    links = np.full((n, 2 * LINKS), -1, np.int32)
    if n < 2:
        return links
    own = points[members]
    k = min(CANDIDATES, n - 1)
    for at in range(0, n, 512):
        rows = np.arange(at, min(at + 512, n))
        near = own[rows] @ own.T
        near[np.arange(len(rows)), rows] = -np.inf
        best = np.argpartition(-near, k - 1, 1)[:, :k]
        best = np.take_along_axis(best, np.argsort(-np.take_along_axis(near, best, 1), 1, kind="stable"), 1)
        score = np.take_along_axis(near, best, 1)
        among = np.einsum("qid,qjd->qij", own[best], own[best])
        chosen = np.zeros((len(rows), k), bool)
        for j in range(k):
            blocked = (chosen & (among[:, j] > score[:, j, None])).any(1)
            chosen[:, j] = ~blocked & (chosen.sum(1) < LINKS)
        rank = np.argsort(~chosen, 1, kind="stable")[:, :LINKS]
        links[rows, : rank.shape[1]] = np.take_along_axis(best, rank, 1)
    # Links go both ways as far as there is room, so that no vector is left out of reach.
    source, target = np.repeat(np.arange(n), LINKS), links[:, :LINKS].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    nth = np.arange(len(target)) - np.searchsorted(target, target)
    fits = nth < LINKS
    links[target[fits], LINKS + nth[fits]] = source[fits]
    return members[links].astype(np.int32) * (links >= 0) - (links < 0)


def build_graph(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Layers of a small-world graph: each layer's size, and all neighbour arrays in a row.

    Vectors are in random order. The bottom layer holds all, each one above the first sixteenth of the
    last. Lengths are evened out by one more dimension, so that near means a large inner product.
    """
    squares = (vectors.astype(np.float64) ** 2).sum(1)
    points = np.column_stack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))]).astype(np.float32)
    sizes = [len(vectors)]
    while sizes[-1] > 4 * LAYER_SHRINK:
        sizes.append(sizes[-1] // LAYER_SHRINK)
    layers = [_spread(points, np.arange(n)) for n in sizes]
    return np.array(sizes, np.int32), np.concatenate(layers)


def search_graph(queries: np.ndarray, vectors: np.ndarray, sizes: np.ndarray, links: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """The nearest vectors found for each query, best first, and their inner products; -1 where none."""
    q = np.arange(len(queries))[:, None]
    top = int(sizes[-1])
    scores = queries @ vectors[:top].T
    best = np.argsort(-scores, 1)[:, :ENTRY_POINTS]
    ends = np.cumsum(sizes)
    for layer in range(len(sizes) - 1, -1, -1):
        graph = links[ends[layer] - sizes[layer] : ends[layer]]
        width = beam if layer == 0 else 2 * ENTRY_POINTS
        held = np.full((len(queries), width), -1, np.int32)
        score = np.full(held.shape, -np.inf, np.float32)
        held[:, : best.shape[1]] = best
        score[:, : best.shape[1]] = np.where(best >= 0, np.einsum("qd,qkd->qk", queries, vectors[best]), -np.inf)
        seen = np.zeros((len(queries), sizes[layer] + 1), bool)  # the last column stands for no vector
        seen[q, held] = True
        done = held < 0
        active = np.arange(len(queries))
        while len(active):
            open_score = np.where(done[active], -np.inf, score[active])
            step = np.argsort(-open_score, 1)[:, :4]
            moving = np.isfinite(np.take_along_axis(open_score, step, 1))
            on = moving.any(1)
            active, step, moving = active[on], step[on], moving[on]
            if not len(active):
                break
            rows = active[:, None]
            done[rows, step] = True
            near = np.where(moving[:, :, None], graph[held[rows, step]], -1).reshape(len(active), -1)
            near = np.sort(near, 1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            near[seen[rows, near]] = -1
            seen[rows, near] = True
            found = np.where(near >= 0, np.einsum("qd,qkd->qk", queries[active], vectors[near]), -np.inf)
            every = np.concatenate([score[active], found], 1)
            keep_at = np.argpartition(-every, width - 1, 1)[:, :width]
            held[active] = np.take_along_axis(np.concatenate([held[active], near], 1), keep_at, 1)
            done[active] = np.take_along_axis(np.concatenate([done[active], near < 0], 1), keep_at, 1)
            score[active] = np.take_along_axis(every, keep_at, 1)
        order = np.argsort(-score, 1, kind="stable")
        best, score = np.take_along_axis(held, order, 1), np.take_along_axis(score, order, 1)
        if layer:
            best = best[:, :ENTRY_POINTS]
    return best, score


def build_index(vectors: DataFrame, key: str, vector: str, per_vector: int) -> DataFrame:
    """One row per shard: its vectors, the ids that share each one, and its graph in flat arrays.

    Equal vectors are one point of the graph. It keeps the `per_vector` smallest ids that share it, which
    is all that a search for fewer neighbours can return. Vectors of different lengths never share a shard.
    """
    rows = vectors.where(usable(F.col(vector)) & F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<float>").alias("v"))
    order = Window.partitionBy("v").orderBy("id")
    points = keep(rows.distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_vector)
                  .groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    n_shards = blocks(points.count(), SHARD_VECTORS)

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        ids = np.array([i[0] for i in shard["ids"]], np.uint64)
        shard = shard.iloc[np.argsort(ids * np.uint64(0x9E3779B97F4A7C15))]  # random, but the same on every run
        data = np.array(shard["v"].tolist(), np.float32)
        sizes, links = build_graph(data)
        return pd.DataFrame({"shard": [shard["shard"].iloc[0]], "size": [data.shape[1]], "vectors": [data.tobytes()],
                             "ids": [np.concatenate(shard["ids"].to_numpy()).astype(np.int64).tobytes()],
                             "shared": [np.array([len(i) for i in shard["ids"]], np.int32).tobytes()],
                             "layers": [sizes.tobytes()], "links": [links.tobytes()]})

    dealt = points.withColumn("shard", F.pmod(F.xxhash64("v"), F.lit(n_shards)).cast("int"))
    return dealt.groupBy("shard", F.size("v").alias("size")).applyInPandas(
        lambda shard: build(shard), "shard int, size int, vectors binary, ids binary, shared binary, layers binary, links binary")


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The k nearest of each query in one shard, scored in double precision."""
    for batch in batches:
        for row in batch.to_pylist():
            size = row["size"]
            queries = np.frombuffer(row["queries"], np.float32).reshape(-1, size)
            vectors = np.frombuffer(row["vectors"], np.float32).reshape(-1, size)
            own, ids = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
            shared, layers = np.frombuffer(row["shared"], np.int32), np.frombuffer(row["layers"], np.int32)
            found, _ = search_graph(queries, vectors, layers, np.frombuffer(row["links"], np.int32).reshape(-1, 2 * LINKS))
            first = np.append(0, np.cumsum(shared))
            at, column = np.nonzero(found >= 0)
            point = found[at, column]
            score = np.einsum("nd,nd->n", queries[at].astype(np.float64), vectors[point].astype(np.float64))
            n = shared[point]
            each = np.repeat(first[point] - np.append(0, np.cumsum(n)[:-1]), n) + np.arange(n.sum())
            at, score, vec = np.repeat(at, n), np.repeat(score, n), ids[each]
            other = vec != own[at]
            at, score, vec = at[other], score[other], vec[other]
            order = np.lexsort((vec, -score, at))
            at, score, vec = at[order], score[order], vec[order]
            top = np.arange(len(at)) - np.searchsorted(at, at) < k
            yield pa.record_batch({"query_id": own[at[top]], "vec_id": vec[top], "score": score[top]})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k vectors with the largest inner products found for each query, itself left out.

    Returns query_id, rank from 1, vec_id and score, the inner product in double precision; ties go to the
    smaller id. A vector that is null, all zero, or holds a null or non-finite component takes no part,
    neither do rows without an id or vectors of another length than the query's. A query without candidates has no rows.
    """
    index = keep(build_index(vectors, key, vector, k + 1))
    asked = queries.where(usable(F.col(vector)) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<float>").alias("v")).distinct()
    n_blocks = blocks(asked.count(), QUERY_BLOCK)

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"size": [len(block["v"].iloc[0])], "query_ids": [block["id"].to_numpy(np.int64).tobytes()],
                             "queries": [np.array(block["v"].tolist(), np.float32).tobytes()]})

    packed = asked.groupBy(F.pmod(F.xxhash64("id"), F.lit(n_blocks)).alias("block"), F.size("v").alias("size")).applyInPandas(
        lambda block: pack(block), "size int, query_ids binary, queries binary")
    # Every block of queries visits every shard of its vector length; both sides are few, large rows.
    met = index.join(packed, "size").repartition(F.xxhash64("shard", "query_ids"))
    found = met.mapInArrow(lambda batches: _search(batches, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all embeddings."""
    vectors = read(spark, data_dir, "embeddings", "vec_id", "embedding")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))

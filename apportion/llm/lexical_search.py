"""Ranked lexical search by scanning texts with an Aho-Corasick automaton of all query terms.

No index of the documents is built. The terms of all items form one automaton, which is broadcast and run
over every text; each term is guarded by a blank on either side, so it only matches whole. Its matches give
a document's term frequencies, and the items of each matched term share in its weight. A first scan counts
in how many documents each term stands, a second one scores. Tasks keep only their best documents per item.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apportion.llm.tables import blocks, keep, read
from apportion.llm.terms import BYTES, terms

BLOCK_TERMS = 500_000
"""Item terms that are broadcast at once; more items are searched in further passes over the texts."""
PIECE = 1 << 20
SPREAD = 64
"""Groups in which an item's best documents are ranked before the last ranking."""


class ItemTerms:
    """The terms of a block of items, and for each term the items that hold it."""

    def __init__(self, item_of: np.ndarray, words: list[str]):
        self.words, term_of = np.unique(np.array(words, object), return_inverse=True)
        order = np.argsort(term_of, kind="stable")
        self.items = item_of[order]
        self.upto = np.searchsorted(term_of[order], np.arange(len(self.words) + 1))

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for i, word in enumerate(self.words):
            found.add_word(f" {word.encode().decode('latin-1')} ", i)
        found.make_automaton()
        return found


def _pieces(text: str) -> Iterator[str]:
    """A text that begins and ends with a blank, in pieces that do so too."""
    at = 0
    while at < len(text) - 1:
        end = text.find(" ", at + PIECE)
        end = len(text) - 1 if end < 0 else end
        yield text[at : end + 1]
        at = end


def _counts(text: bytes | None, automaton: ahocorasick.Automaton) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of terms in a text, the item terms in it and how often each occurs."""
    plain = b" " + (text or b"").translate(BYTES) + b" "
    inside = np.frombuffer(plain, np.uint8) != 32
    n_terms = int(np.count_nonzero(inside[1:] & ~inside[:-1]))
    hits = [np.fromiter(map(itemgetter(1), automaton.iter(piece)), np.int64) for piece in _pieces(plain.decode("latin-1"))]
    return n_terms, *np.unique(np.concatenate(hits), return_counts=True)


def _best(items: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Rows with the k highest scores of each item, ties to smaller ids; sorted by item, then rank."""
    order = np.lexsort((ids, -scores, items))
    of = items[order]
    return order[np.arange(len(of)) - np.searchsorted(of, of) < k]


def _statistics(texts: DataFrame, shared) -> dict[int, int]:
    """Documents that hold each item term; under -1 the documents with any term, under -2 the terms of all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value.automaton()
        df, n_docs, n_all = np.zeros(len(shared.value.words), np.int64), 0, 0
        for batch in batches:
            for text in batch["text"]:
                n, found, _ = _counts(text.as_py(), automaton)
                df[found] += 1
                n_docs, n_all = n_docs + (n > 0), n_all + n
        seen = np.flatnonzero(df)
        yield pa.record_batch({"term": np.append(seen, [-1, -2]), "n": np.append(df[seen], [n_docs, n_all])})

    counted = texts.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {r.term: r.n for r in counted.collect()}  # at most one row for each term of the block


def _search_block(texts: DataFrame, shared, k: int) -> DataFrame:
    stats = _statistics(texts, shared)
    n_docs, n_all = stats.get(-1, 0), max(stats.get(-2, 0), 1)
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * stats.get(i, 0) + 1))) for i in range(len(shared.value.words))], np.int64)
    n_items = int(shared.value.items.max(initial=-1)) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, automaton = shared.value, shared.value.automaton()
        best = [np.zeros(0, np.int64)] * 3  # items, scores, ids
        least = np.zeros(n_items, np.int64)  # a document must exceed or tie this to be among an item's best
        fresh: list[list[np.ndarray]] = []
        held = 0

        def settle() -> None:
            nonlocal best, fresh, held
            merged = [np.concatenate(column) for column in zip(best, *fresh)]
            best = [column[_best(*merged, k)] for column in merged]
            full = np.flatnonzero(np.arange(len(best[0])) - np.searchsorted(best[0], best[0]) == k - 1)
            least[best[0][full]] = best[1][full]
            fresh, held = [], 0

        for batch in batches:
            ids = batch["id"].to_numpy()
            for i, text in enumerate(batch["text"]):
                n, found, tf = _counts(text.as_py(), automaton)
                if not len(found):
                    continue
                length = 50 + 50 * n * n_docs // n_all
                share = weights[found] * (1_000_000_000 * tf // (1000 * tf + 20 * length))
                sizes = known.upto[found + 1] - known.upto[found]
                starts = np.repeat(known.upto[found] - np.cumsum(sizes) + sizes, sizes)
                # Whole numbers below 2**53, so the sums in doubles are exact.
                scores = np.bincount(known.items[starts + np.arange(len(starts))], np.repeat(share, sizes), n_items).astype(np.int64)
                items = np.flatnonzero((scores > 0) & (scores >= least))
                fresh.append([items, scores[items], np.full(len(items), ids[i])])
                held += len(items)
                if held > 200_000:
                    settle()
        settle()
        yield pa.record_batch({"item": best[0], "score": best[1], "doc_id": best[2]})

    return texts.where("id is not null").mapInArrow(run, "item long, score long, doc_id long")


def search(docs: DataFrame, items: DataFrame, k: int = 50, doc_key: str = "doc_id", item_key: str = "item_id", text: str = "text") -> DataFrame:
    """The k best documents of every item: item_id, rank (from 1), doc_id and score.

    A term adds its weight, which falls with the number of documents that hold it, times its frequency in
    the document, damped and set against the document's length. Scores are whole numbers; equal ones go by
    ascending doc_id, and documents with a score of 0 are left out. Null or empty texts have no terms. A
    document without an id counts in the statistics but cannot be listed; a repeated row is listed as often
    as it is there. Rows of `items` that share an id, null included, are one item.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_key).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    pairs = keep(items.select(F.col(item_key).alias("item_id"), F.explode(terms(F.col(text))).alias("term")).distinct())
    parts = blocks(pairs.count(), BLOCK_TERMS)
    out = spark.createDataFrame([], pairs.select("item_id").schema.add("rank", "integer").add("doc_id", "long").add("score", "long"))
    for part in range(parts):
        block = pairs.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).toArrow()
        if not len(block):
            continue
        names = block["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        shared = spark.sparkContext.broadcast(ItemTerms(names.indices.to_numpy().astype(np.int64), block["term"].to_pylist()))
        listed = spark.createDataFrame(pa.table({"item": pa.array(range(len(names.dictionary)), pa.int64()), "item_id": names.dictionary}))
        found = _search_block(texts, shared, k)
        order = [F.desc("score"), F.asc("doc_id")]
        group = F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD))
        near_best = found.withColumn("n", F.row_number().over(Window.partitionBy("item", group).orderBy(*order))).where(F.col("n") <= k)
        ranked = near_best.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= k)
        out = out.union(ranked.join(listed, "item").select("item_id", "rank", "doc_id", "score"))
    return out


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search(read(spark, data_dir, "documents", "doc_id", "text"), read(spark, data_dir, "benchmark", "item_id", "text"))

"""Benchmark decontamination: find the passages of test items in training texts, and cut them or their documents.

The normalised word windows of all test items form a broadcast hash set. A text need not look up each of its
own windows: any window of 10 words holds 5 words that start at a multiple of 6, so only those are probed.
Where a probe meets five words of a test window, the windows around it are compared word by word. All of it
is built-in expressions and hash joins; texts are never shuffled to be searched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.llm.tables import blocks, keep, read
from apportion.llm.terms import terms

WINDOW = 10
BROADCAST_WINDOWS = 200_000
"""Test windows that are broadcast at once, about 100 bytes each. More of them take further passes over the texts."""


def _probe(length: int) -> tuple[int, int]:
    """Words in a probe, and the distance of probes at which every window of `length` words holds one."""
    size = (length + 1) // 2
    return size, length - size + 1


def _hash(length: int, words: Column, at: Column) -> Column:
    return F.xxhash64(F.lit(length), *[F.get(words, at + i) for i in range(_probe(length)[0])])


def test_windows(items: DataFrame, key: str = "item_id", text: str = "text", size: int = WINDOW) -> DataFrame:
    """Every distinct window of `size` words with its length and the ids of its items, as strings.

    An item with fewer words is one window; one without words has none. Rows that share an id are one item.
    An item without an id counts as a find but is not listed.
    """
    listed = items.select(F.col(key).cast("string").alias("item"), terms(F.col(text)).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(size))
    every = F.transform(F.sequence(F.lit(1), F.size("words") - length + 1), lambda i: F.array_join(F.slice("words", i, length), " "))
    return listed.select("item", length.alias("length"), F.explode(every).alias("window")).groupBy("length", "window").agg(
        F.array_sort(F.collect_set("item")).alias("items"))


def _probes(windows: DataFrame, lengths: list[int]) -> DataFrame:
    """Hashes of all word runs that a probe may meet inside a test window."""
    parts = []
    for length in lengths:
        offsets = F.sequence(F.lit(0), F.lit(_probe(length)[1] - 1))
        hashes = F.transform(offsets, lambda i: _hash(length, F.col("words"), i))
        parts.append(windows.where(F.col("length") == length).select(F.split("window", " ").alias("words"), "length")
                     .select("length", F.explode(hashes).alias("hash")))
    return reduce(DataFrame.union, parts).distinct()


def _finds(texts: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """Where test windows stand in texts (columns key, print, words): first word, one past the last, items."""
    def starts(length: int) -> Column:
        size, step = _probe(length)
        at = F.sequence(F.lit(0), F.greatest(F.size("words") - size, F.lit(0)), F.lit(step))
        return F.transform(at, lambda i: F.struct(i.alias("at"), _hash(length, F.col("words"), i).alias("hash")))

    probed = texts.select("key", "print", "words", F.explode(F.concat(*[starts(n) for n in lengths])).alias("p"))
    met = probed.join(F.broadcast(_probes(windows, lengths)), F.col("p.hash") == F.col("hash"))
    step = F.col("length") - F.floor((F.col("length") + 1) / 2).cast("int") + 1
    first, last = F.greatest(F.col("p.at") - step + 1, F.lit(0)), F.least(F.col("p.at"), F.size("words") - F.col("length"))
    around = met.where(first <= last).select("key", "print", "words", F.col("length").alias("n"), F.explode(F.sequence(first, last)).alias("at"))
    here = around.withColumn("here", F.array_join(F.slice("words", F.col("at") + 1, F.col("n")), " "))
    return here.join(F.broadcast(windows.select("window", "items")), F.col("here") == F.col("window")).select(
        "key", "print", F.struct("at", (F.col("at") + F.col("n")).alias("end")).alias("span"), "items")


def _covered(spans: Column) -> Column:
    """Positions of the words inside any of the spans, which are in order."""
    def new(span: Column, i: Column) -> Column:
        start = F.when(i == 0, span["at"]).otherwise(F.greatest(span["at"], F.get(spans, F.greatest(i - 1, F.lit(0)))["end"]))
        return F.when(start < span["end"], F.sequence(start, span["end"] - 1)).otherwise(F.array().cast("array<int>"))

    return F.array_distinct(F.flatten(F.transform(spans, new)))


def _searched(docs: DataFrame, items: DataFrame, size: int, key: str, text: str) -> DataFrame:
    """The rows with __n_words, __hit_words and __items."""
    words = terms(F.col(text))
    rows = docs.withColumns({"__n_words": F.size(words).cast("long"), "__key": F.col(key), "__print": F.xxhash64(text)})
    windows = keep(test_windows(items, size=size))
    sizes = sorted(tuple(r) for r in windows.groupBy("length").count().collect())  # one row for each length up to `size`
    no_words, no_items = F.array().cast("array<int>"), F.array().cast("array<string>")
    if not sizes:
        return rows.withColumns({"__hit_words": no_words, "__items": no_items})
    texts = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("print"), words.alias("words"))
    parts = blocks(sum(n for _, n in sizes), BROADCAST_WINDOWS)
    finds = reduce(DataFrame.union, [
        _finds(texts, windows.where(F.pmod(F.xxhash64("window"), F.lit(parts)) == part), [length for length, _ in sizes])
        for part in range(parts)])
    # Windows of one passage mostly have the same items, so few lists are left for each text.
    found = finds.groupBy("key", "print").agg(F.array_sort(F.collect_set("span")).alias("spans"), F.collect_set("items").alias("lists"))
    found = found.select(F.col("key").alias("__same_key"), F.col("print").alias("__same_print"), _covered(F.col("spans")).alias("__hit"),
                         F.array_sort(F.array_distinct(F.flatten("lists"))).alias("__in"))
    same = F.col("__key").eqNullSafe(F.col("__same_key")) & F.col("__print").eqNullSafe(F.col("__same_print"))
    return rows.join(found, same, "left").withColumns({"__hit_words": F.coalesce("__hit", no_words), "__items": F.coalesce("__in", no_items)})


def find_test_passages(docs: DataFrame, items: DataFrame, size: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add n_words, hit_words (positions of words inside test windows) and items (their ids as strings) to every row.

    Both arrays are empty where nothing is found. A null text or one without words has no finds. Rows that
    are equal in key and text, null keys included, get equal results. Without test items nothing is found,
    and an empty table gives an empty one. Existing columns of the new names are replaced.
    """
    new = ("n_words", "hit_words", "items")
    return _searched(docs, items, size, key, text).select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in new], *[F.col(f"__{c}").alias(c) for c in new])


def remove_test_passages(docs: DataFrame, items: DataFrame, whole_documents: bool = False, size: int = WINDOW,
                         key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without the words inside test windows, or without the documents that hold any.

    A word goes with the characters between it and the word before; the rest of the text is unchanged.
    Columns are those of the input.
    """
    found = _searched(docs, items, size, key, text)
    if whole_documents:
        return found.where(F.size("__hit_words") == 0).select(*[F.col(f"`{c}`") for c in docs.columns])
    between = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
    pieces = F.regexp_extract_all(F.col(text), F.lit(rf"[{between}]*[^{between}]+|[{between}]+$"), F.lit(0))
    left = F.array_except(F.sequence(F.lit(0), F.size("__pieces") - 1), "__hit_words")
    cut = F.array_join(F.transform(left, lambda i: F.get("__pieces", i)), "")
    return found.withColumn("__pieces", F.when(F.size("__hit_words") > 0, pieces)).withColumn(
        text, F.when(F.col("__pieces").isNull(), F.col(text)).otherwise(cut)).select(*[F.col(f"`{c}`") for c in docs.columns])


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words stand in ten-word windows of benchmark items, and in which items."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    found = find_test_passages(docs, read(spark, data_dir, "benchmark", "item_id", "text"))
    return found.select("doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"))
